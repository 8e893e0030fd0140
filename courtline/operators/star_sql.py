"""Reference SQL (DuckDB dialect) for the star schema, used to test the Spark jobs."""

from __future__ import annotations

from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE

ROUND_GROUP_CASE = "CASE WHEN round IN ('F', 'SF', 'Q') THEN 'Late Round' ELSE 'Early Round' END"

DIM_MATCH_CTE = (
    CLEANED_POINTS_CTE
    + f""",
dim_match AS (
  SELECT date, tournament, round, player1_name, player2_name,
    sha256(concat_ws('|', strftime(date, '%Y-%m-%d'), tournament, player1_name, player2_name)) AS match_key,
    CAST(year(date) AS INTEGER) AS year,
    {ROUND_GROUP_CASE} AS round_group
  FROM (SELECT DISTINCT date, tournament, round, player1_name, player2_name FROM cleaned)
)"""
)

FACT_CTE = (
    DIM_MATCH_CTE
    + """,
fact AS (
  SELECT d.match_key, d.year, d.round_group, c.point_id, c.set1, c.set2, c.gm1, c.gm2,
    c.pts AS game_score, c.gm_num AS game_number_in_match, c.svr AS server_id,
    c.first_serve AS rally_1st_serve, c.second_serve AS rally_2nd_serve, c.pt_winner AS point_winner_id
  FROM cleaned c JOIN dim_match d
    ON c.date = d.date AND c.tournament = d.tournament
   AND c.player1_name = d.player1_name AND c.player2_name = d.player2_name
)"""
)

DIM_MATCH_BUILD_SQL = "WITH " + DIM_MATCH_CTE + "\nSELECT * FROM dim_match"
# player_id values are open (unique only), so this SQL leaves them out.
DIM_PLAYER_BUILD_SQL = (
    "WITH "
    + CLEANED_POINTS_CTE
    + """
SELECT player_name, sha256(player_name) AS player_key
FROM (SELECT player1_name AS player_name FROM cleaned UNION SELECT player2_name FROM cleaned)"""
)
STAR_SCHEMA_ETL_SQL = "WITH " + FACT_CTE + "\nSELECT * FROM fact"
