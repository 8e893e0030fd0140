"""Reference SQL (DuckDB dialect) for the serving and rally-length jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE
from courtline.operators.star_sql import FACT_CTE

SERVE_DIRECTION_BY_YEAR_SQL = f"""WITH {FACT_CTE},
d AS (SELECT *, substring(rally_1st_serve, 1, 1) AS direction FROM fact
      WHERE substring(rally_1st_serve, 1, 1) IN ('4', '5', '6', '0'))
SELECT year, direction, count(*) AS serves, count(*) FILTER (WHERE rally_2nd_serve IS NULL) AS first_serves_in,
  count(*) FILTER (WHERE point_winner_id = server_id) AS server_won,
  count(*) FILTER (WHERE rally_2nd_serve IS NULL) / count(*) * 100 AS first_in_pct,
  count(*) FILTER (WHERE point_winner_id = server_id) / count(*) * 100 AS server_won_pct
FROM d GROUP BY ALL"""

FIRST_SERVE_STATS_BY_PLAYER_SQL = f"""WITH {CLEANED_POINTS_CTE},
s AS (
  SELECT *, CASE svr WHEN 1 THEN player1_name WHEN 2 THEN player2_name END AS server,
    coalesce(pt_winner = svr, false) AS won, second_serve IS NULL AS first_in
  FROM cleaned
)
SELECT server AS player, CAST(year(date) AS INTEGER) AS year, count(*) AS service_points,
  count(*) FILTER (WHERE first_in) AS first_serves_in, count(*) FILTER (WHERE first_in AND won) AS won_on_first,
  count(*) FILTER (WHERE NOT first_in) AS second_serve_points, count(*) FILTER (WHERE NOT first_in AND won) AS won_on_second,
  count(*) FILTER (WHERE first_in) / count(*) * 100 AS first_in_pct,
  count(*) FILTER (WHERE first_in AND won) / NULLIF(count(*) FILTER (WHERE first_in), 0) * 100 AS first_won_pct,
  count(*) FILTER (WHERE NOT first_in AND won) / NULLIF(count(*) FILTER (WHERE NOT first_in), 0) * 100 AS second_won_pct
FROM s WHERE server IS NOT NULL GROUP BY ALL"""

RALLY_LENGTH_BY_YEAR_SQL = f"""WITH {FACT_CTE},
r AS (
  SELECT year, coalesce(point_winner_id = server_id, false) AS won,
    length(regexp_replace(coalesce(rally_2nd_serve, rally_1st_serve), '[^fbrsvzopuylmhijktq]', '', 'g')) AS shots
  FROM fact WHERE coalesce(rally_2nd_serve, rally_1st_serve) IS NOT NULL
)
SELECT year, CASE WHEN shots = 0 THEN '0' WHEN shots <= 2 THEN '1-2' WHEN shots <= 4 THEN '3-4'
  WHEN shots <= 8 THEN '5-8' ELSE '9+' END AS rally_length,
  count(*) AS points, count(*) FILTER (WHERE won) AS server_won, count(*) FILTER (WHERE won) / count(*) * 100 AS server_won_pct
FROM r GROUP BY ALL"""
