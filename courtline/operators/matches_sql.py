"""Reference SQL (DuckDB dialect) for the per-match jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE

MATCH = "date, tournament, round, player1_name, player2_name"
_W = f"PARTITION BY {MATCH}"

MATCH_SUMMARY_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT {MATCH}, count(*) AS points,
  count(*) FILTER (WHERE pt_winner = 1) AS side1_won,
  count(*) FILTER (WHERE pt_winner = 2) AS side2_won,
  count(*) FILTER (WHERE svr = 1 AND coalesce(contains(first_serve, '*'), false)) AS side1_aces,
  count(*) FILTER (WHERE svr = 2 AND coalesce(contains(first_serve, '*'), false)) AS side2_aces,
  max(point_id) AS last_point
FROM cleaned GROUP BY ALL"""

RUNNING_POINTS_WON_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT {MATCH}, point_id, pt_winner,
  count(*) FILTER (WHERE pt_winner = 1) OVER ({_W} ORDER BY point_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS side1_won_so_far,
  count(*) FILTER (WHERE pt_winner = 2) OVER ({_W} ORDER BY point_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS side2_won_so_far
FROM cleaned WHERE point_id IS NOT NULL"""

LONGEST_POINT_STREAKS_SQL = f"""WITH {CLEANED_POINTS_CTE},
e AS (SELECT DISTINCT {MATCH}, point_id, pt_winner FROM cleaned WHERE point_id IS NOT NULL AND pt_winner IN (1, 2)),
c1 AS (SELECT *, count(*) OVER ({_W}, point_id) AS n FROM e),
c2 AS (SELECT *, max(n) OVER ({_W}) AS worst FROM c1),
g AS (
  SELECT c2.*, row_number() OVER ({_W} ORDER BY point_id) - row_number() OVER ({_W}, pt_winner ORDER BY point_id) AS grp
  FROM c2 WHERE worst = 1
),
runs AS (SELECT {MATCH}, pt_winner, grp, count(*) AS len FROM g GROUP BY ALL)
SELECT {MATCH},
  CAST(coalesce(max(len) FILTER (WHERE pt_winner = 1), 0) AS INTEGER) AS side1_longest,
  CAST(coalesce(max(len) FILTER (WHERE pt_winner = 2), 0) AS INTEGER) AS side2_longest
FROM runs GROUP BY ALL"""

_OUTCOMES_CTE = f"""
pp AS (
  SELECT {MATCH}, point_id, min(pt_winner) AS wmin, max(pt_winner) AS wmax
  FROM cleaned WHERE player1_name IS NOT NULL AND player2_name IS NOT NULL GROUP BY ALL
),
lastp AS (SELECT {MATCH}, max(point_id) AS last_point FROM pp GROUP BY ALL),
outcomes AS (
  SELECT l.*, CAST(CASE WHEN p.wmin = p.wmax AND p.wmin IN (1, 2) THEN p.wmin END AS INTEGER) AS winner_side
  FROM lastp l LEFT JOIN pp p
    ON p.date = l.date AND p.tournament = l.tournament AND p.round IS NOT DISTINCT FROM l.round
   AND p.player1_name = l.player1_name AND p.player2_name = l.player2_name AND p.point_id = l.last_point
),
outcomes_named AS (
  SELECT *, CASE winner_side WHEN 1 THEN player1_name WHEN 2 THEN player2_name END AS winner,
    CASE winner_side WHEN 1 THEN player2_name WHEN 2 THEN player1_name END AS loser
  FROM outcomes
)"""

MATCH_OUTCOMES_SQL = f"WITH {CLEANED_POINTS_CTE},{_OUTCOMES_CTE}\nSELECT * FROM outcomes_named"

HEAD_TO_HEAD_SQL = f"""WITH {CLEANED_POINTS_CTE},{_OUTCOMES_CTE}
SELECT least(player1_name, player2_name) AS player_a, greatest(player1_name, player2_name) AS player_b,
  count(*) AS matches,
  count(*) FILTER (WHERE winner = least(player1_name, player2_name)) AS a_wins,
  count(*) FILTER (WHERE winner = greatest(player1_name, player2_name)) AS b_wins
FROM outcomes_named WHERE player1_name <> player2_name GROUP BY ALL"""

POINT_NUMBER_GAPS_SQL = f"""WITH {CLEANED_POINTS_CTE},
pp AS (SELECT {MATCH}, point_id, count(*) AS n FROM cleaned WHERE point_id IS NOT NULL GROUP BY ALL),
m AS (
  SELECT {MATCH}, min(point_id) AS first_point, max(point_id) AS last_point, count(*) AS distinct_points,
    count(*) FILTER (WHERE n > 1) AS conflicting_points
  FROM pp GROUP BY ALL
)
SELECT {MATCH}, first_point, last_point, distinct_points,
  CAST(last_point AS BIGINT) - first_point + 1 - distinct_points AS missing_points, conflicting_points
FROM m
WHERE first_point <> 1 OR CAST(last_point AS BIGINT) - first_point + 1 - distinct_points > 0 OR conflicting_points > 0"""
