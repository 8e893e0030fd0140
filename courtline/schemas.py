"""Fixed schemas and column lists of the point tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns of a raw delivery, in header order.
RAW_COLUMNS = (
    "match_id",
    "pt",
    "set1",
    "set2",
    "gm1",
    "gm2",
    "pts",
    "gm_num",
    "tbset",
    "svr",
    "first_serve",
    "second_serve",
    "notes",
    "pt_winner",
)
# Raw columns that are integers in the typed schema.
RAW_INT_COLUMNS = ("pt", "set1", "set2", "gm1", "gm2", "gm_num", "svr", "pt_winner")

RAW_TYPED_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in RAW_INT_COLUMNS else T.StringType(), True) for c in RAW_COLUMNS]
)
RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Columns that identify a match inside the cleaned points.
MATCH_COLUMNS = ("date", "tournament", "round", "player1_name", "player2_name")
# Columns on which points join the match dimension (the round is not one of them).
MATCH_JOIN_COLUMNS = ("date", "tournament", "player1_name", "player2_name")

CLEANED_COLUMNS = (
    "point_id",
    "set1",
    "set2",
    "gm1",
    "gm2",
    "pts",
    "gm_num",
    "svr",
    "first_serve",
    "second_serve",
    "pt_winner",
    *MATCH_COLUMNS,
)

DIM_MATCH_COLUMNS = (*MATCH_COLUMNS, "match_key", "year", "round_group")
DIM_PLAYER_COLUMNS = ("player_name", "player_key", "player_id")

FACT_COLUMNS = (
    "match_key",
    "year",
    "round_group",
    "point_id",
    "set1",
    "set2",
    "gm1",
    "gm2",
    "game_score",
    "game_number_in_match",
    "server_id",
    "rally_1st_serve",
    "rally_2nd_serve",
    "point_winner_id",
)
FACT_PARTITION_COLUMNS = ("year", "round_group")

FEED_COLUMNS = (
    "feed_seq",
    "match_id",
    "pt",
    "svr",
    "score",
    "first_serve",
    "second_serve",
    "pt_winner",
    "event_at",
    "received_at",
)
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType(), False),
        T.StructField("match_id", T.StringType(), False),
        T.StructField("pt", T.IntegerType(), False),
        T.StructField("svr", T.IntegerType(), True),
        T.StructField("score", T.StringType(), True),
        T.StructField("first_serve", T.StringType(), True),
        T.StructField("second_serve", T.StringType(), True),
        T.StructField("pt_winner", T.IntegerType(), True),
        T.StructField("event_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

SHEET_COLUMNS = (
    "match_id",
    "player1",
    "player2",
    "pl1_hand",
    "pl2_hand",
    "gender",
    "match_date",
    "tournament",
    "round",
    "start_time",
    "court",
    "surface",
    "umpire",
    "best_of",
    "final_tb",
    "charted_by",
)

# Years the yearly report covers by default.
REPORT_YEARS = (2021, 2022, 2023, 2024, 2025)
