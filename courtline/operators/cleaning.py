"""Typing, match-id expansion and cleaning of raw charted points.

Cleaning keeps the source's rules exactly: the match id is split on every
``-`` (so a hyphenated given name shifts the later tokens), text is neither
trimmed nor case-folded, rows missing a date, tournament or winner are dropped
and rows equal in all 16 cleaned columns are kept once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.parsing import parse_int, parse_yyyymmdd
from courtline.schemas import CLEANED_COLUMNS, MATCH_COLUMNS, RAW_COLUMNS, RAW_INT_COLUMNS
from courtline.sources.files import tasks_for

# Columns whose NULL removes a point during cleaning.
REQUIRED_COLUMNS = ("tournament", "date", "pt_winner")
# Point numbers of a match that are deduplicated in one task.
POINT_BLOCK = 64


def as_int(df: DataFrame, name: str) -> Column:
    """The column as an int: typed columns pass through, text is parsed."""
    if isinstance(df.schema[name].dataType, T.IntegerType):
        return F.col(name)
    return parse_int(name)


def type_raw_points(raw: DataFrame) -> DataFrame:
    """Typed raw points: integer columns parsed, text kept exactly, every row kept."""
    return raw.select(*[as_int(raw, c).alias(c) if c in RAW_INT_COLUMNS else F.col(c) for c in RAW_COLUMNS])


def match_id_parts(match_id: str | Column = "match_id") -> dict[str, Column]:
    """date, tournament, round, player1_name, player2_name read from the match id.

    Token 0 is a ``yyyyMMdd`` date, tokens 2 to 5 are the named parts; a missing
    token or an invalid date is NULL. Token 1 (gender) and tokens after 5 are ignored.
    """
    tokens = F.split(F.col(match_id) if isinstance(match_id, str) else match_id, "-")
    return {
        "date": parse_yyyymmdd(F.get(tokens, 0)),
        "tournament": F.get(tokens, 2),
        "round": F.get(tokens, 3),
        "player1_name": F.get(tokens, 4),
        "player2_name": F.get(tokens, 5),
    }


def parse_points(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw points (text or typed) -> the 16 cleaned columns, before any row is
    removed; ``keep`` names raw columns to carry along in front."""
    parts = match_id_parts("match_id")
    cols = {
        "point_id": as_int(raw, "pt"),
        "set1": as_int(raw, "set1"),
        "set2": as_int(raw, "set2"),
        "gm1": as_int(raw, "gm1"),
        "gm2": as_int(raw, "gm2"),
        "pts": F.col("pts"),
        "gm_num": as_int(raw, "gm_num"),
        "svr": as_int(raw, "svr"),
        "first_serve": F.col("first_serve"),
        "second_serve": F.col("second_serve"),
        "pt_winner": as_int(raw, "pt_winner"),
        **parts,
    }
    return raw.select(*keep, *[cols[c].alias(c) for c in CLEANED_COLUMNS])


def drop_incomplete(points: DataFrame) -> DataFrame:
    """Remove points whose tournament, date or winner is NULL (empty strings pass)."""
    return points.dropna(how="any", subset=list(REQUIRED_COLUMNS))


def complete_points(raw: DataFrame) -> DataFrame:
    """The raw delivery's complete points in the 16 cleaned columns, repeats included."""
    return drop_incomplete(parse_points(raw))


def in_blocks(points: DataFrame, match: Sequence[str], number: Column, same: Sequence[str], rows: int) -> DataFrame:
    """Points spread by match and ``block`` (a new column) of point numbers, so
    that points equal in the columns ``same`` meet.

    Neighbouring points stay together, which lets the shuffle and a written table
    compress well, while even a match holding a large share of all rows spreads over
    many tasks. Rows without a point number spread by all columns of ``same``.
    ``rows``, about how many points there are, sets the number of tasks.
    """
    block = F.coalesce(F.floor(number / POINT_BLOCK), F.xxhash64(*same))
    return points.withColumn("block", block).repartition(tasks_for(points.sparkSession, rows), *match, "block")


def clean_points(raw: DataFrame, rows: int | None = None) -> DataFrame:
    """Raw delivery -> cleaned points: parse, drop incomplete rows, then keep
    one row per distinct 16-column point (NULLs compare equal). ``rows``, about how
    many raw rows there are, is counted if not given."""
    points = complete_points(raw)
    rows = raw.count() if rows is None else rows
    return in_blocks(points, MATCH_COLUMNS, F.col("point_id"), CLEANED_COLUMNS, rows).dropDuplicates().drop("block")
