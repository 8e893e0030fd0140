"""Reference SQL (DuckDB dialect) for the feed and landing jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import int_sql

LIVE_POINTS_CTE = """
live AS (
  SELECT match_id, pt, feed_seq, svr, score, first_serve, second_serve, pt_winner, event_at, received_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, pt ORDER BY received_at, feed_seq) AS rn
    FROM point_feed WHERE pt IS NOT NULL
  ) WHERE rn = 1
)"""

LIVE_POINTS_QUERY = f"WITH {LIVE_POINTS_CTE}\nSELECT * FROM live"

FEED_VS_DELIVERY_RECONCILIATION_SQL = f"""WITH {LIVE_POINTS_CTE},
d AS (
  SELECT match_id, {int_sql('pt')} AS pt, {int_sql('pt_winner')} AS w FROM point_rows
  WHERE match_id IS NOT NULL AND ({int_sql('pt')}) IS NOT NULL
),
dp AS (SELECT match_id, pt, bool_or(w IS NULL) AS wnull, min(w) AS wmin, max(w) AS wmax FROM d GROUP BY ALL),
j AS (
  SELECT coalesce(l.match_id, dp.match_id) AS match_id, l.pt IS NOT NULL AS in_live, dp.pt IS NOT NULL AS in_del,
    l.pt IS NOT NULL AND dp.pt IS NOT NULL AND (l.pt_winner IS NULL OR dp.wnull OR dp.wmin <> l.pt_winner OR dp.wmax <> l.pt_winner) AS mism
  FROM live l FULL OUTER JOIN dp ON l.match_id = dp.match_id AND l.pt = dp.pt
)
SELECT match_id, count(*) FILTER (WHERE in_live) AS live_points, count(*) FILTER (WHERE in_del) AS delivered_points,
  count(*) FILTER (WHERE in_live AND in_del) AS common_points, count(*) FILTER (WHERE mism) AS winner_mismatches
FROM j GROUP BY match_id
HAVING count(*) FILTER (WHERE in_live) > 0 AND count(*) FILTER (WHERE in_del) > 0"""

RAW_TYPED_LANDING_SQL = f"""
SELECT match_id, {int_sql('pt')} AS pt, {int_sql('set1')} AS set1, {int_sql('set2')} AS set2,
  {int_sql('gm1')} AS gm1, {int_sql('gm2')} AS gm2, pts, {int_sql('gm_num')} AS gm_num, tbset,
  {int_sql('svr')} AS svr, first_serve, second_serve, notes, {int_sql('pt_winner')} AS pt_winner
FROM point_rows"""

STREAM_LATE_EVENTS_QUARANTINE_SQL = """
SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(event_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM point_feed WHERE epoch_us(received_at) - epoch_us(event_at) > 600000000"""

STREAM_POINT_INGEST_SQL = LIVE_POINTS_QUERY

STREAM_YEARLY_COUNTS_SQL = f"""WITH {LIVE_POINTS_CTE}
SELECT CAST(year(event_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS points,
  count(*) FILTER (WHERE contains(first_serve, '*')) AS aces
FROM live GROUP BY ALL"""

STREAM_MATCH_TALLY_WINDOWED_SQL = f"""WITH {LIVE_POINTS_CTE}
SELECT match_id, to_timestamp(floor(epoch(event_at) / 600) * 600) AS window_start, count(*) AS points,
  count(*) FILTER (WHERE pt_winner = 1) AS side1_won, count(*) FILTER (WHERE pt_winner = 2) AS side2_won
FROM live WHERE epoch_us(received_at) - epoch_us(event_at) <= 600000000
GROUP BY ALL"""

STREAM_LIVE_MATCH_STATE_SQL = f"""WITH {LIVE_POINTS_CTE}
SELECT match_id, count(*) AS points, count(*) FILTER (WHERE pt_winner = 1) AS side1_won,
  count(*) FILTER (WHERE pt_winner = 2) AS side2_won, max(pt) AS last_pt,
  arg_max_null(score, pt) AS last_score, arg_max_null(event_at, pt) AS last_event_at, max(received_at) AS last_received_at
FROM live GROUP BY match_id"""
