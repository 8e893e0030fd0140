"""Reference SQL (DuckDB dialect) for the per-player jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE

_SERVED = """
served AS (
  SELECT *, CASE svr WHEN 1 THEN player1_name WHEN 2 THEN player2_name END AS server
  FROM cleaned WHERE (CASE svr WHEN 1 THEN player1_name WHEN 2 THEN player2_name END) IS NOT NULL
)"""


def _sv(col: str, success: bool) -> str:
    attempt = f"coalesce(substring({col}, 2, 1) = '+', false)"
    if not success:
        return attempt
    letters = " OR ".join(f"coalesce(contains({col}, '{c}'), false)" for c in "vzopjk")
    return f"({attempt} AND ({letters}))"


_STATS = f"""
stats AS (
  SELECT server AS player, CAST(year(date) AS INTEGER) AS year, count(*) AS service_points,
    count(*) FILTER (WHERE pt_winner = svr) AS service_points_won,
    count(*) FILTER (WHERE coalesce(contains(first_serve, '*'), false)) AS aces,
    count(*) FILTER (WHERE second_serve IS NOT NULL) AS second_serve_points,
    count(*) FILTER (WHERE coalesce(contains(second_serve, '@'), false)) AS second_serve_errors
  FROM served GROUP BY ALL
)"""

PLAYER_SERVE_STATS_SQL = f"""WITH {CLEANED_POINTS_CTE},{_SERVED},{_STATS}
SELECT *, service_points_won / service_points * 100 AS won_pct FROM stats"""

SERVE_VOLLEY_BY_PLAYER_SQL = f"""WITH {CLEANED_POINTS_CTE},{_SERVED},
sv AS (
  SELECT server AS player,
    count(*) FILTER (WHERE {_sv('first_serve', False)} OR {_sv('second_serve', False)}) AS attempts,
    count(*) FILTER (WHERE {_sv('first_serve', True)} OR {_sv('second_serve', True)}) AS successes
  FROM served GROUP BY ALL
)
SELECT *, successes / attempts * 100 AS rate_pct FROM sv WHERE attempts > 0"""

TOP_ACE_PLAYERS_BY_YEAR_SQL = f"""WITH {CLEANED_POINTS_CTE},{_SERVED},{_STATS},
ranked AS (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY aces DESC, player ASC) AS INTEGER) AS rank, player, aces
  FROM stats WHERE year BETWEEN 2021 AND 2025
)
SELECT * FROM ranked WHERE rank <= 10"""

PLAYER_ACTIVITY_BY_YEAR_SQL = f"""WITH {CLEANED_POINTS_CTE},
c AS (SELECT row_number() OVER () AS rid, * FROM cleaned),
pp AS (
  SELECT DISTINCT rid, player, date, tournament, round, player1_name, player2_name
  FROM (SELECT *, unnest([player1_name, player2_name]) AS player FROM c) WHERE player IS NOT NULL
)
SELECT player, CAST(year(date) AS INTEGER) AS year,
  count(DISTINCT (date, tournament, round, player1_name, player2_name)) AS matches,
  count(DISTINCT tournament) AS tournaments, count(*) AS points
FROM pp GROUP BY ALL"""
