"""Reference SQL (DuckDB dialect) for the point-statistics jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE
from courtline.operators.star_sql import ROUND_GROUP_CASE

POINTS_BY_TOURNAMENT_YEAR_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT tournament, CAST(year(date) AS INTEGER) AS year, count(*) AS points,
  count(DISTINCT (date, tournament, round, player1_name, player2_name)) AS matches,
  count(*) FILTER (WHERE coalesce(contains(first_serve, '*'), false)) AS aces
FROM cleaned GROUP BY ALL"""

SECOND_SERVE_ERROR_BY_TOURNAMENT_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT tournament, CAST(year(date) AS INTEGER) AS year, {ROUND_GROUP_CASE} AS round_group,
  count(*) AS second_serves, count(*) FILTER (WHERE contains(second_serve, '@')) AS errors,
  count(*) FILTER (WHERE contains(second_serve, '@')) / count(*) * 100 AS rate_pct
FROM cleaned WHERE second_serve IS NOT NULL GROUP BY ALL"""

APPROACH_RATE_BY_ROUND_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, round, count(*) AS approaches,
  count(*) FILTER (WHERE pt_winner = svr) AS won_by_server,
  count(*) FILTER (WHERE pt_winner = svr) / count(*) * 100 AS rate_pct
FROM cleaned WHERE contains(first_serve, '+') GROUP BY ALL"""

POINTS_BY_GAME_SCORE_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT pts AS game_score, count(*) AS points, count(*) FILTER (WHERE pt_winner = svr) AS server_won,
  count(*) FILTER (WHERE pt_winner = svr) / count(*) * 100 AS server_won_pct
FROM cleaned GROUP BY ALL"""
