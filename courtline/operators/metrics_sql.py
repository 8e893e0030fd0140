"""Reference SQL (DuckDB dialect) for the yearly report and its entries, used to
test the Spark jobs."""

from __future__ import annotations

from courtline.operators.cleaning_sql import int_sql
from courtline.operators.star_sql import DIM_MATCH_CTE, FACT_CTE, ROUND_GROUP_CASE
from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE

YEARS_CTE = "years AS (SELECT * FROM (VALUES (2021), (2022), (2023), (2024), (2025)) t(year))"
GROUPS_CTE = "groups AS (SELECT * FROM (VALUES ('Late Round'), ('Early Round')) g(round_group))"


def has(col: str, text: str) -> str:
    return f"coalesce(contains({col}, '{text}'), false)"


def sv_attempt(col: str) -> str:
    return f"coalesce(substring({col}, 2, 1) = '+', false)"


def sv_success(col: str) -> str:
    letters = " OR ".join(has(col, c) for c in ("v", "z", "o", "p", "j", "k"))
    return f"({sv_attempt(col)} AND ({letters}))"


ACE = has("rally_1st_serve", "*")
SV_ATTEMPT = f"({sv_attempt('rally_1st_serve')} OR {sv_attempt('rally_2nd_serve')})"
SV_SUCCESS = f"({sv_success('rally_1st_serve')} OR {sv_success('rally_2nd_serve')})"
APPROACH = has("rally_1st_serve", "+")
LATE = "round_group = 'Late Round'"


def _per_year(select: str, where: str = "TRUE") -> str:
    return (
        f"WITH {FACT_CTE}, {YEARS_CTE},\n"
        f"f AS (SELECT * FROM fact WHERE {where})\n"
        f"SELECT y.year, {select}\nFROM years y LEFT JOIN f ON f.year = y.year GROUP BY y.year"
    )


def _per_year_group(select: str) -> str:
    return (
        f"WITH {FACT_CTE}, {YEARS_CTE}, {GROUPS_CTE}\n"
        f"SELECT y.year, g.round_group, {select}\n"
        "FROM years y CROSS JOIN groups g LEFT JOIN fact f ON f.year = y.year AND f.round_group = g.round_group\n"
        "GROUP BY y.year, g.round_group"
    )


def _rate(num: str, den: str) -> str:
    return f"{num} AS numerator, {den} AS denominator, {num} / NULLIF({den}, 0) * 100 AS rate_pct"


POINTS_PER_YEAR_SQL = _per_year("count(f.year) AS points")
ACES_PER_YEAR_SQL = _per_year(f"count(f.year) FILTER (WHERE {ACE}) AS aces")
LATE_ROUND_POINTS_PER_YEAR_SQL = _per_year("count(f.year) AS points", LATE)
SERVE_VOLLEY_RATE_PER_YEAR_SQL = _per_year(
    _rate(f"count(f.year) FILTER (WHERE {SV_SUCCESS})", f"count(f.year) FILTER (WHERE {SV_ATTEMPT})")
)
SECOND_SERVE_ERROR_RATE_LATE_SQL = _per_year(
    _rate(
        f"count(f.year) FILTER (WHERE {has('rally_2nd_serve', '@')})",
        "count(f.year) FILTER (WHERE rally_2nd_serve IS NOT NULL)",
    ),
    LATE,
)
APPROACH_RATE_BY_ROUND_GROUP_SQL = _per_year_group(
    _rate(
        f"count(f.year) FILTER (WHERE {APPROACH} AND point_winner_id = 1)",
        f"count(f.year) FILTER (WHERE {APPROACH})",
    )
)
APPROACH_RATE_SERVER_WINS_SQL = _per_year_group(
    _rate(
        f"count(f.year) FILTER (WHERE {APPROACH} AND point_winner_id = server_id)",
        f"count(f.year) FILTER (WHERE {APPROACH})",
    )
)
_BREAK = "game_score IN ('0-40', '15-40', '30-40', '40-AD')"
BREAK_POINTS_BY_YEAR_SQL = _per_year_group(
    f"count(f.year) FILTER (WHERE {_BREAK}) AS break_points, "
    f"count(f.year) FILTER (WHERE {_BREAK} AND point_winner_id IS NOT NULL AND point_winner_id <> server_id) AS converted, "
    f"count(f.year) FILTER (WHERE {_BREAK} AND point_winner_id IS NOT NULL AND point_winner_id <> server_id)"
    f" / NULLIF(count(f.year) FILTER (WHERE {_BREAK}), 0) * 100 AS rate_pct"
)

_REPORT_BODY = f"""
entries AS (
  SELECT y.year,
    count(f.year) AS q1,
    count(f.year) FILTER (WHERE {ACE}) AS q2,
    count(f.year) FILTER (WHERE {LATE}) AS q3,
    count(f.year) FILTER (WHERE {SV_ATTEMPT}) AS q4_den,
    count(f.year) FILTER (WHERE {SV_SUCCESS}) AS q4_num,
    count(f.year) FILTER (WHERE {LATE} AND rally_2nd_serve IS NOT NULL) AS q5_den,
    count(f.year) FILTER (WHERE {LATE} AND {has('rally_2nd_serve', '@')}) AS q5_num,
    count(f.year) FILTER (WHERE {LATE} AND {APPROACH}) AS q6l_den,
    count(f.year) FILTER (WHERE {LATE} AND {APPROACH} AND point_winner_id = 1) AS q6l_num,
    count(f.year) FILTER (WHERE NOT ({LATE}) AND {APPROACH}) AS q6e_den,
    count(f.year) FILTER (WHERE NOT ({LATE}) AND {APPROACH} AND point_winner_id = 1) AS q6e_num
  FROM years y LEFT JOIN fact f ON f.year = y.year GROUP BY y.year
),
report AS (
  SELECT year, 'Q1' AS query, 'All Rounds' AS scope, q1 AS points, CAST(NULL AS DOUBLE) AS rate_pct FROM entries
  UNION ALL SELECT year, 'Q2', 'All Rounds', q2, NULL FROM entries
  UNION ALL SELECT year, 'Q3', 'Late Round', q3, NULL FROM entries
  UNION ALL SELECT year, 'Q4', 'All Rounds', q4_den, q4_num / NULLIF(q4_den, 0) * 100 FROM entries
  UNION ALL SELECT year, 'Q5', 'Late Round', q5_den, q5_num / NULLIF(q5_den, 0) * 100 FROM entries
  UNION ALL SELECT year, 'Q6', 'Late Round', q6l_den, q6l_num / NULLIF(q6l_den, 0) * 100 FROM entries
  UNION ALL SELECT year, 'Q6', 'Early Round', q6e_den, q6e_num / NULLIF(q6e_den, 0) * 100 FROM entries
),
curated AS (
  SELECT year, 'Q1' AS query, 'All Rounds' AS scope, q1 AS curated_count FROM entries
  UNION ALL SELECT year, 'Q2', 'All Rounds', q2 FROM entries
  UNION ALL SELECT year, 'Q3', 'Late Round', q3 FROM entries
  UNION ALL SELECT year, 'Q4', 'All Rounds', q4_num FROM entries
  UNION ALL SELECT year, 'Q5', 'Late Round', q5_num FROM entries
  UNION ALL SELECT year, 'Q6', 'Late Round', q6l_num FROM entries
  UNION ALL SELECT year, 'Q6', 'Early Round', q6e_num FROM entries
)"""

YEARLY_REPORT_SQL = f"WITH {FACT_CTE}, {YEARS_CTE},{_REPORT_BODY}\nSELECT * FROM report"

YOY_RATE_CHANGES_SQL = f"""WITH {FACT_CTE}, {YEARS_CTE},{_REPORT_BODY}
SELECT r.year, r.query, r.scope, r.points, p.points AS prev_points, r.points - p.points AS points_change,
  r.rate_pct, p.rate_pct AS prev_rate_pct, r.rate_pct - p.rate_pct AS rate_change_pct
FROM report r LEFT JOIN report p ON p.year = r.year - 1 AND p.query = r.query AND p.scope = r.scope"""

_RAW_COUNTS_BODY = f"""
raw_entries AS (
  SELECT y.year,
    count(p.match_id) AS q1,
    count(p.match_id) FILTER (WHERE {has('first_serve', '*')}) AS q2,
    count(p.match_id) FILTER (WHERE {sv_success('first_serve')} OR {sv_success('second_serve')}) AS q4,
    count(p.match_id) FILTER (WHERE second_serve IS NOT NULL AND {has('second_serve', '@')}) AS q5,
    count(p.match_id) FILTER (WHERE {has('first_serve', '+')} AND {int_sql('pt_winner')} = 1) AS q6
  FROM years y LEFT JOIN point_rows p ON starts_with(p.match_id, CAST(y.year AS VARCHAR))
  GROUP BY y.year
),
raw AS (
  SELECT year, 'Q1' AS query, 'All Rounds' AS scope, q1 AS raw_count FROM raw_entries
  UNION ALL SELECT year, 'Q2', 'All Rounds', q2 FROM raw_entries
  UNION ALL SELECT year, 'Q3', 'Late Round', q1 FROM raw_entries
  UNION ALL SELECT year, 'Q4', 'All Rounds', q4 FROM raw_entries
  UNION ALL SELECT year, 'Q5', 'Late Round', q5 FROM raw_entries
  UNION ALL SELECT year, 'Q6', 'Late Round', q6 FROM raw_entries
  UNION ALL SELECT year, 'Q6', 'Early Round', q6 FROM raw_entries
)"""

RAW_COUNTS_SQL = f"WITH {YEARS_CTE},{_RAW_COUNTS_BODY}\nSELECT * FROM raw"

RAW_VS_CURATED_COUNTS_SQL = f"""WITH {FACT_CTE}, {YEARS_CTE},{_REPORT_BODY},{_RAW_COUNTS_BODY}
SELECT r.year, r.query, r.scope, r.raw_count, c.curated_count, r.raw_count - c.curated_count AS difference
FROM raw r JOIN curated c USING (year, query, scope)"""

POINTS_ROLLUP_YEAR_ROUND_GROUP_SQL = f"""WITH {FACT_CTE}
SELECT CASE GROUPING(year, round_group) WHEN 0 THEN 'year_group' WHEN 1 THEN 'year' WHEN 2 THEN 'group' ELSE 'total' END AS level,
  year, round_group, count(*) AS points, count(*) FILTER (WHERE {ACE}) AS aces
FROM fact GROUP BY CUBE (year, round_group)"""

RALLY_POINT_FLAGS_SQL = f"""WITH {FACT_CTE}
SELECT match_key, year, round_group, point_id,
  {ACE} AS is_ace,
  {SV_ATTEMPT} AS sv_attempt,
  {SV_SUCCESS} AS sv_success,
  {APPROACH} AS is_approach,
  {APPROACH} AND coalesce(point_winner_id = 1, false) AS approach_won_side1,
  {APPROACH} AND coalesce(point_winner_id = server_id, false) AS approach_won_server,
  rally_2nd_serve IS NOT NULL AS is_second_serve,
  {has('rally_2nd_serve', '@')} AS second_serve_error
FROM fact"""

FACT_PARTITION_EXTRACT_SQL = f"WITH {FACT_CTE}\nSELECT * FROM fact WHERE year = 2023 AND round_group = 'Late Round'"

ROUND_CODE_INVENTORY_SQL = f"""WITH {DIM_MATCH_CTE},
m AS (SELECT round, count(*) AS matches FROM dim_match GROUP BY round),
p AS (SELECT round, count(*) AS points FROM cleaned GROUP BY round)
SELECT p.round, {ROUND_GROUP_CASE.replace('round', 'p.round')} AS round_group, coalesce(m.matches, 0) AS matches, p.points
FROM p LEFT JOIN m ON m.round IS NOT DISTINCT FROM p.round"""

TOURNAMENT_LATE_ROUND_SHARE_SQL = f"""WITH {CLEANED_POINTS_CTE}
SELECT tournament, CAST(year(date) AS INTEGER) AS year, count(*) AS points,
  count(*) FILTER (WHERE round IN ('F', 'SF', 'Q')) AS late_points,
  count(*) FILTER (WHERE round IN ('F', 'SF', 'Q')) / count(*) * 100 AS late_share_pct
FROM cleaned GROUP BY ALL"""

STAGE_ROW_COUNTS_SQL = f"""WITH {FACT_CTE}
SELECT 'raw' AS stage, (SELECT count(*) FROM point_rows) AS row_count
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'dim_match', (SELECT count(*) FROM dim_match)
UNION ALL SELECT 'dim_player', (SELECT count(*) FROM (SELECT player1_name FROM cleaned UNION SELECT player2_name FROM cleaned))
UNION ALL SELECT 'fact_point', (SELECT count(*) FROM fact)"""
