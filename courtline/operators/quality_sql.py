"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import date_sql, int_sql
from courtline.operators.star_sql import FACT_CTE

RAW = (
    "match_id", "pt", "set1", "set2", "gm1", "gm2", "pts", "gm_num", "tbset", "svr",
    "first_serve", "second_serve", "notes", "pt_winner",
)
INTS = ("pt", "set1", "set2", "gm1", "gm2", "gm_num", "svr", "pt_winner")


def _col_check(c: str) -> str:
    invalid = (
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND ({int_sql(c)}) IS NULL)" if c in INTS else "0"
    )
    typ = "int" if c in INTS else "string"
    return (
        f"SELECT '{c}' AS column_name, '{typ}' AS type, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS null_count, CAST({invalid} AS BIGINT) AS invalid_count "
        "FROM point_rows"
    )


RAW_SCHEMA_VALIDATION_SQL = "\nUNION ALL ".join(_col_check(c) for c in RAW)

REJECTED_ROWS_QUARANTINE_SQL = f"""
WITH t AS (SELECT *, string_split(match_id, '-') AS tok FROM point_rows)
SELECT {', '.join(RAW)}, reason FROM (
  SELECT *, CASE WHEN ({date_sql('tok[1]')}) IS NULL THEN 'missing_date'
    WHEN tok[3] IS NULL THEN 'missing_tournament'
    WHEN ({int_sql('pt_winner')}) IS NULL THEN 'missing_winner' END AS reason
  FROM t
) WHERE reason IS NOT NULL"""

_KEYS = ", ".join(c for c in RAW if c != "notes")
DUPLICATE_POINT_GROUPS_SQL = f"""
SELECT {_KEYS}, count(*) AS copies, count(DISTINCT notes) + max(CASE WHEN notes IS NULL THEN 1 ELSE 0 END) AS notes_variants
FROM point_rows GROUP BY ALL HAVING count(*) > 1"""

MATCH_ID_ANOMALIES_SQL = f"""
WITH ids AS (SELECT match_id, count(*) AS rows FROM point_rows GROUP BY match_id),
t AS (SELECT *, string_split(match_id, '-') AS tok, CAST(len(string_split(match_id, '-')) AS INTEGER) AS token_count FROM ids),
i AS (
  SELECT match_id, token_count, list_filter([
    CASE WHEN match_id IS NULL THEN 'null_id' END,
    CASE WHEN token_count < 6 THEN 'too_few_tokens' END,
    CASE WHEN token_count > 6 THEN 'too_many_tokens' END,
    CASE WHEN match_id IS NOT NULL AND ({date_sql('tok[1]')}) IS NULL THEN 'bad_date' END,
    CASE WHEN regexp_matches(match_id, '^\\s|\\s$') THEN 'edge_whitespace' END
  ], lambda x: x IS NOT NULL) AS issues, rows
  FROM t
)
SELECT * FROM i WHERE len(issues) > 0"""

MATCH_KEY_COLLISIONS_SQL = f"""WITH {FACT_CTE},
k AS (
  SELECT match_key, count(*) AS dim_rows, list_sort(list_distinct(list(round) FILTER (WHERE round IS NOT NULL))) AS rounds
  FROM dim_match GROUP BY match_key HAVING count(*) > 1
),
f AS (SELECT match_key, count(*) AS fact_rows FROM fact GROUP BY match_key)
SELECT k.match_key, k.dim_rows, k.rounds, coalesce(f.fact_rows, 0) AS fact_rows
FROM k LEFT JOIN f USING (match_key)"""
