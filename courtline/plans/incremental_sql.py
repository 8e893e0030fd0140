"""Reference SQL (DuckDB dialect) for the correction jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import CLEANED_POINTS_CTE, int_sql
from courtline.operators.star_sql import FACT_CTE

_RAW = (
    "match_id, pt, set1, set2, gm1, gm2, pts, gm_num, tbset, svr, first_serve, second_serve, notes, pt_winner"
)

CORRECTED_ROWS_CTE = f"""
c AS (SELECT *, lower(trim(action)) AS act, {int_sql('pt')} AS pt_key FROM point_corrections),
decided AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, pt_key ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM c WHERE act IN ('update', 'delete') AND match_id IS NOT NULL AND pt_key IS NOT NULL
  ) WHERE rn = 1
),
corrected_rows AS (
  SELECT {_RAW} FROM point_rows p
  WHERE NOT EXISTS (SELECT 1 FROM decided d WHERE d.match_id = p.match_id AND d.pt_key = {int_sql('p.pt')})
  UNION ALL
  SELECT {_RAW} FROM decided WHERE act = 'update'
)"""

POINT_CORRECTIONS_MERGE_SQL = (
    "WITH "
    + CORRECTED_ROWS_CTE
    + ",\n"
    + CLEANED_POINTS_CTE.replace("FROM point_rows", "FROM corrected_rows")
    + "\nSELECT * FROM cleaned"
)

FACT_PARTITION_REFRESH_SQL = (
    "WITH " + CORRECTED_ROWS_CTE + ",\n" + FACT_CTE.replace("FROM point_rows", "FROM corrected_rows") + "\nSELECT * FROM fact"
)
