"""Reference SQL (DuckDB dialect) for cleaned points, used to test the Spark jobs.

The constants are common-table-expression bodies over a ``point_rows`` view;
queries put them after ``WITH``.
"""

from __future__ import annotations




def int_sql(col: str) -> str:
    """Text to integer: a trimmed base-10 integer in the 32-bit range, else NULL."""
    return f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({col}) AS INTEGER) END"


def date_sql(text: str) -> str:
    """Eight-digit yyyyMMdd text to a date, else NULL."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN CAST(try_strptime({text}, '%Y%m%d') AS DATE) END"


# Raw rows with the match id split on '-' and every column parsed, nothing removed.
PARSED_POINTS_CTE = f"""
raw_tokens AS (
  SELECT *, string_split(match_id, '-') AS tok FROM point_rows
),
parsed_points AS (
  SELECT
    {int_sql('pt')} AS point_id,
    {int_sql('set1')} AS set1,
    {int_sql('set2')} AS set2,
    {int_sql('gm1')} AS gm1,
    {int_sql('gm2')} AS gm2,
    pts,
    {int_sql('gm_num')} AS gm_num,
    {int_sql('svr')} AS svr,
    first_serve,
    second_serve,
    {int_sql('pt_winner')} AS pt_winner,
    {date_sql('tok[1]')} AS date,
    tok[3] AS tournament,
    tok[4] AS round,
    tok[5] AS player1_name,
    tok[6] AS player2_name
  FROM raw_tokens
)"""

# Cleaned points: complete rows, one per distinct 16-column point.
CLEANED_POINTS_CTE = (
    PARSED_POINTS_CTE
    + """,
cleaned AS (
  SELECT DISTINCT * FROM parsed_points
  WHERE tournament IS NOT NULL AND date IS NOT NULL AND pt_winner IS NOT NULL
)"""
)

RAW_INGESTION_SQL = "WITH " + CLEANED_POINTS_CTE + "\nSELECT * FROM cleaned"
