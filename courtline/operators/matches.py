"""Per-match analytics over cleaned points.

A match is a distinct (date, tournament, round, player1_name, player2_name),
NULLs equal. One match can hold a large share of all points, so nothing here
puts a whole match into one task: per-match results come from aggregations with
map-side partial aggregation, and ordered work (running tallies, streaks) is
cut into blocks of point numbers. Each block is ordered on its own and the
blocks are then stitched together in point order through small per-block
summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtline.functions.rally import is_ace
from courtline.schemas import MATCH_COLUMNS

M = list(MATCH_COLUMNS)
# Point numbers per ordering block; bounds the rows one window task orders.
POINT_BLOCK = 1 << 16


def _block(point_id: str = "point_id", size: int = POINT_BLOCK):
    return F.floor(F.col(point_id) / F.lit(size)).cast("long")


def match_summary(cleaned: DataFrame) -> DataFrame:
    """Points played, points and aces won by each side, and the last point number."""
    ace = is_ace("first_serve")
    return cleaned.groupBy(*M).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("pt_winner") == 1).alias("side1_won"),
        F.count_if(F.col("pt_winner") == 2).alias("side2_won"),
        F.count_if((F.col("svr") == 1) & ace).alias("side1_aces"),
        F.count_if((F.col("svr") == 2) & ace).alias("side2_aces"),
        F.max("point_id").alias("last_point"),
    )


def running_points_won(
    cleaned: DataFrame, block_size: int = POINT_BLOCK, match: Sequence[str] = MATCH_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """For every point, the points each side had won in its match up to and
    including this point number (rows sharing a number get equal tallies).
    ``match`` names the columns that tell matches apart, ``keep`` further ones to carry along.

    Computed as a two-level prefix sum: totals per block of point numbers, offsets
    of each block from them (a window over the blocks of one match), then a
    window over the points inside each block. An offset goes into its block as a
    row before the first point, so points are ordered once and joined with nothing.
    """
    match = list(match)
    won = [F.when(F.col("pt_winner") == side, 1).otherwise(0).cast("long").alias(f"won{side}") for side in (1, 2)]
    points = cleaned.where(F.col("point_id").isNotNull()).select(
        *match, "point_id", "pt_winner", *keep, _block("point_id", block_size).alias("block"), *won
    )
    blocks = points.groupBy(*match, "block").agg(F.sum("won1").alias("b1"), F.sum("won2").alias("b2"))
    before = Window.partitionBy(*match).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*match, "block", *(F.sum(f"b{side}").over(before).alias(f"won{side}") for side in (1, 2)))
    # Only matches of several blocks have offsets; their point_id is NULL, which sorts first.
    counted = points.unionByName(offsets.where("won1 > 0 or won2 > 0"), allowMissingColumns=True)
    # A range window takes in all rows of the current point number.
    upto = Window.partitionBy(*match, "block").orderBy("point_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tallies = [F.sum(f"won{side}").over(upto).alias(f"side{side}_won_so_far") for side in (1, 2)]
    return counted.select(*match, "point_id", "pt_winner", *keep, *tallies).where("point_id is not null")


def longest_point_streaks(cleaned: DataFrame, block_size: int = POINT_BLOCK) -> DataFrame:
    """Longest run of consecutive points won by each side in every match.

    Points are the distinct (point_id, pt_winner) with a winner of 1 or 2, in
    point order, gaps ignored; matches where one point number carries two
    winners are left out. Runs are found inside blocks of point numbers. Only
    a block's first and last run can go on in another block, so a second
    window over those two per block joins the runs that cross an edge.
    """
    in_block = Window.partitionBy(*M, "block")
    per_point = (
        cleaned.where(F.col("point_id").isNotNull() & F.col("pt_winner").isin(1, 2))
        .withColumn("block", _block("point_id", block_size))
        .groupBy(*M, "block", "point_id")
        .agg(F.min("pt_winner").alias("side"), (F.min("pt_winner") != F.max("pt_winner")).alias("conflict"))
        .withColumn("turned", F.col("side") != F.lag("side").over(in_block.orderBy("point_id")))
    )
    run = F.count_if("turned").over(in_block.orderBy("point_id")).alias("run")
    runs = (
        per_point.select(*M, "block", "side", "conflict", run)
        .groupBy(*M, "block", "run")
        .agg(F.first("side").alias("side"), F.count(F.lit(1)).alias("length"), F.max("conflict").alias("conflict"))
    )
    piece = F.struct("run", "side", "length")
    blocks = runs.groupBy(*M, "block").agg(
        F.array_distinct(F.array(F.min(piece), F.max(piece))).alias("edges"), *_longest_by_side(), F.max("conflict").alias("conflict")
    )
    in_match = Window.partitionBy(*M).orderBy("block", "run")
    edges = blocks.select("*", F.inline("edges")).drop("edges")
    goes_on = (F.lag("side").over(in_match) == F.col("side")) & (F.lag("block").over(in_match) != F.col("block"))
    joined = (
        edges.withColumn("begins", ~F.coalesce(goes_on, F.lit(False)))
        .withColumn("run", F.count_if("begins").over(in_match))
        .groupBy(*M, "run")
        .agg(
            F.first("side").alias("side"),
            F.sum("length").alias("length"),
            F.max("side1_longest").alias("inside1"),
            F.max("side2_longest").alias("inside2"),
            F.max("conflict").alias("conflict"),
        )
    )
    return (
        joined.groupBy(*M)
        .agg(*_longest_by_side(), F.max("inside1").alias("inside1"), F.max("inside2").alias("inside2"), F.max("conflict").alias("conflict"))
        .where(~F.col("conflict"))
        .select(*M, *(F.greatest(f"side{k}_longest", f"inside{k}").cast("int").alias(f"side{k}_longest") for k in (1, 2)))
    )


def _longest_by_side() -> list[Column]:
    return [F.max(F.when(F.col("side") == k, F.col("length")).otherwise(0)).alias(f"side{k}_longest") for k in (1, 2)]


def match_outcomes(cleaned: DataFrame) -> DataFrame:
    """Winner and loser of each match with both names: the side that won the
    last recorded point, when every row of that point number agrees."""
    # The last point won by each side, and by neither, tell who won the last one; each task
    # reduces its points to one row per match before any are shuffled.
    winner = {"by1": F.col("pt_winner") == 1, "by2": F.col("pt_winner") == 2, "by_other": ~F.col("pt_winner").isin(1, 2)}
    last = (
        cleaned.where(F.col("player1_name").isNotNull() & F.col("player2_name").isNotNull())
        .groupBy(*M)
        .agg(F.max("point_id").alias("last_point"), *(F.max(F.when(won, F.col("point_id"))).alias(c) for c, won in winner.items()))
    )
    by1, by2, by_other = (F.coalesce(F.col(c) == F.col("last_point"), F.lit(False)) for c in winner)
    side = F.when(by1 & ~by2 & ~by_other, 1).when(by2 & ~by1 & ~by_other, 2)
    return last.withColumn("winner_side", side.cast("int")).select(
        *M,
        "last_point",
        "winner_side",
        F.when(F.col("winner_side") == 1, F.col("player1_name"))
        .when(F.col("winner_side") == 2, F.col("player2_name"))
        .alias("winner"),
        F.when(F.col("winner_side") == 1, F.col("player2_name"))
        .when(F.col("winner_side") == 2, F.col("player1_name"))
        .alias("loser"),
    )


def head_to_head(outcomes: DataFrame) -> DataFrame:
    """Matches and wins for every unordered pair of distinct players who met."""
    a = F.least("player1_name", "player2_name")
    b = F.greatest("player1_name", "player2_name")
    return (
        outcomes.where(F.col("player1_name") != F.col("player2_name"))
        .select(a.alias("player_a"), b.alias("player_b"), "winner")
        .groupBy("player_a", "player_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("winner") == F.col("player_a")).alias("a_wins"),
            F.count_if(F.col("winner") == F.col("player_b")).alias("b_wins"),
        )
    )


def point_number_gaps(cleaned: DataFrame) -> DataFrame:
    """Matches whose point numbers do not run from 1 without gaps or conflicting repeats."""
    per_point = (
        cleaned.where(F.col("point_id").isNotNull()).groupBy(*M, "point_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_match = per_point.groupBy(*M).agg(
        F.min("point_id").alias("first_point"),
        F.max("point_id").alias("last_point"),
        F.count(F.lit(1)).alias("distinct_points"),
        F.count_if(F.col("n") > 1).alias("conflicting_points"),
    )
    missing = (F.col("last_point").cast("long") - F.col("first_point") + 1 - F.col("distinct_points")).alias(
        "missing_points"
    )
    return per_match.select(
        *M, "first_point", "last_point", "distinct_points", missing, "conflicting_points"
    ).where((F.col("first_point") != 1) | (F.col("missing_points") > 0) | (F.col("conflicting_points") > 0))
