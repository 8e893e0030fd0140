"""Reference SQL (DuckDB dialect) for the match-sheet jobs, used to test them."""

from __future__ import annotations

from courtline.operators.cleaning_sql import PARSED_POINTS_CTE, date_sql
from courtline.operators.star_sql import DIM_MATCH_CTE


def surface_sql(col: str) -> str:
    return f"upper(substring(trim({col}), 1, 1)) || lower(substring(trim({col}), 2))"


def agreed_sql(expr: str) -> str:
    return f"CASE WHEN min({expr}) = max({expr}) THEN min({expr}) END"


MATCH_SHEETS_CLEAN_SQL = f"""
WITH s AS (
  SELECT match_id, charted_by, player1, player2, upper(trim(pl1_hand)) AS pl1_hand, upper(trim(pl2_hand)) AS pl2_hand,
    match_date, tournament, round, {surface_sql('surface')} AS surface, best_of
  FROM match_sheets
)
SELECT match_id,
  {agreed_sql('player1')} AS player1, {agreed_sql('player2')} AS player2,
  {agreed_sql('pl1_hand')} AS pl1_hand, {agreed_sql('pl2_hand')} AS pl2_hand,
  {agreed_sql('match_date')} AS match_date, {agreed_sql('tournament')} AS tournament,
  {agreed_sql('round')} AS round, {agreed_sql('surface')} AS surface, {agreed_sql('best_of')} AS best_of,
  count(*) AS sheets, count(DISTINCT charted_by) AS distinct_charters,
  coalesce(min(player1) <> max(player1), false) OR coalesce(min(player2) <> max(player2), false)
  OR coalesce(min(pl1_hand) <> max(pl1_hand), false) OR coalesce(min(pl2_hand) <> max(pl2_hand), false)
  OR coalesce(min(match_date) <> max(match_date), false) OR coalesce(min(tournament) <> max(tournament), false)
  OR coalesce(min(round) <> max(round), false) OR coalesce(min(surface) <> max(surface), false)
  OR coalesce(min(best_of) <> max(best_of), false) AS conflict
FROM s GROUP BY match_id"""

_SHEET_COLS = (
    "match_id, player1, player2, pl1_hand, pl2_hand, gender, match_date, tournament, round, "
    "start_time, court, surface, umpire, best_of, final_tb, charted_by"
)


def _differs(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"


MATCH_SHEET_CONFLICTS_SQL = f"""
WITH d AS (SELECT {_SHEET_COLS}, count(*) AS copies FROM match_sheets GROUP BY ALL)
SELECT match_id, sum(copies) AS sheets, count(*) AS distinct_sheets,
  list_filter([{', '.join(_differs(c.strip()) for c in _SHEET_COLS.split(',')[1:])}], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY match_id HAVING count(*) > 1"""

_KEPT = f"""{PARSED_POINTS_CTE.replace('SELECT\n    ', 'SELECT\n    match_id,\n    ', 1)},
kept AS (
  SELECT DISTINCT * FROM parsed_points
  WHERE tournament IS NOT NULL AND date IS NOT NULL AND pt_winner IS NOT NULL
)"""

ACES_BY_SURFACE_YEAR_SQL = f"""WITH {_KEPT},
surf AS (
  SELECT match_id, coalesce({agreed_sql(surface_sql('surface'))}, 'Unknown') AS surface
  FROM match_sheets GROUP BY match_id
)
SELECT coalesce(s.surface, 'Unknown') AS surface, CAST(year(k.date) AS INTEGER) AS year, count(*) AS points,
  count(*) FILTER (WHERE contains(k.first_serve, '*')) AS aces,
  count(*) FILTER (WHERE contains(k.first_serve, '*')) / count(*) * 100 AS ace_rate_pct
FROM kept k LEFT JOIN surf s ON s.match_id = k.match_id GROUP BY ALL"""


def _hand(c: str) -> str:
    v = agreed_sql(f"upper(trim({c}))")
    return f"CASE WHEN {v} IN ('R', 'L') THEN {v} ELSE 'U' END"


HAND_MATCHUP_SERVE_RATES_SQL = f"""WITH {_KEPT},
hands AS (SELECT match_id, {_hand('pl1_hand')} AS h1, {_hand('pl2_hand')} AS h2 FROM match_sheets GROUP BY match_id),
x AS (
  SELECT coalesce(CASE WHEN k.svr = 1 THEN h.h1 ELSE h.h2 END, 'U') AS server_hand,
    coalesce(CASE WHEN k.svr = 1 THEN h.h2 ELSE h.h1 END, 'U') AS returner_hand, k.pt_winner = k.svr AS won
  FROM kept k LEFT JOIN hands h ON h.match_id = k.match_id WHERE k.svr IN (1, 2)
)
SELECT server_hand, returner_hand, count(*) AS service_points, count(*) FILTER (WHERE won) AS won,
  count(*) FILTER (WHERE won) / count(*) * 100 AS won_pct
FROM x GROUP BY ALL"""

CHARTER_COVERAGE_SQL = """
WITH c AS (
  SELECT DISTINCT charted_by, match_id, CAST(year(match_date) AS INTEGER) AS year FROM match_sheets
  WHERE charted_by IS NOT NULL AND match_date IS NOT NULL
),
p AS (SELECT match_id, count(*) AS n FROM point_rows WHERE match_id IS NOT NULL GROUP BY match_id)
SELECT charted_by, year, count(*) AS matches, coalesce(sum(n), 0)::BIGINT AS point_rows
FROM c LEFT JOIN p USING (match_id) GROUP BY ALL"""

ORPHAN_POINTS_VS_SHEETS_SQL = """
WITH p AS (SELECT match_id, count(*) AS point_rows FROM point_rows WHERE match_id IS NOT NULL GROUP BY match_id),
s AS (SELECT match_id, count(*) AS sheets FROM match_sheets WHERE match_id IS NOT NULL GROUP BY match_id)
SELECT coalesce(p.match_id, s.match_id) AS match_id,
  CASE WHEN s.match_id IS NULL THEN 'points_only' ELSE 'sheet_only' END AS side,
  coalesce(p.point_rows, 0) AS point_rows, coalesce(s.sheets, 0) AS sheets
FROM p FULL OUTER JOIN s ON p.match_id = s.match_id
WHERE p.match_id IS NULL OR s.match_id IS NULL"""

DIM_MATCH_ENRICHED_SQL = f"""WITH {DIM_MATCH_CTE},
st AS (SELECT *, string_split(match_id, '-') AS tok FROM match_sheets),
sk AS (
  SELECT {date_sql('tok[1]')} AS date, tok[3] AS tournament, tok[4] AS round, tok[5] AS player1_name,
    tok[6] AS player2_name, surface, best_of
  FROM st
),
sm AS (
  SELECT date, tournament, round, player1_name, player2_name, count(*) AS sheets,
    {agreed_sql(surface_sql('surface'))} AS surface, {agreed_sql('best_of')} AS best_of
  FROM sk GROUP BY ALL
)
SELECT d.*, coalesce(sm.sheets, 0) AS sheets, coalesce(sm.surface, 'Unknown') AS surface, sm.best_of
FROM dim_match d LEFT JOIN sm
  ON sm.date = d.date AND sm.tournament = d.tournament AND sm.round = d.round
 AND sm.player1_name = d.player1_name AND sm.player2_name = d.player2_name"""

