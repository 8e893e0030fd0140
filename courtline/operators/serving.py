"""Serving and rally-length statistics read from the rally codes.

The first character of a rally code is the serve direction (4 wide, 5 body,
6 down the T, 0 unknown). The code actually played out is the second-serve
code when there was one, else the first-serve code; its length in shots is
the number of shot letters it holds (fault letters and marks are not shots).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import ci, safe_rate
from courtline.operators.players import served_points

# Serve direction digits, in the charting code's order.
SERVE_DIRECTIONS = ("4", "5", "6", "0")
# Letters that mark a shot in a rally code (a serve is not among them).
SHOT_LETTERS = "fbrsvzopuylmhijktq"
# Rally-length buckets by shots after the serve: (label, lowest, highest).
RALLY_BUCKETS = (("0", 0, 0), ("1-2", 1, 2), ("3-4", 3, 4), ("5-8", 5, 8), ("9+", 9, None))


def serve_direction(code: str | Column) -> Column:
    """The serve direction digit, or NULL when the code starts with anything else."""
    first = F.substring(ci(code), 1, 1)
    return F.when(first.isin(list(SERVE_DIRECTIONS)), first)


def shots_in(code: str | Column) -> Column:
    """Number of shot letters in a rally code (0 for NULL)."""
    return F.coalesce(F.regexp_count(ci(code), F.lit(f"[{SHOT_LETTERS}]")), F.lit(0))


def rally_bucket(shots: Column) -> Column:
    expr = None
    for label, lo, hi in RALLY_BUCKETS:
        cond = shots >= lo if hi is None else shots.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def serve_direction_by_year(fact: DataFrame) -> DataFrame:
    """Per year and first-serve direction: serves, first serves in (no second
    serve followed), and points the server won."""
    won = F.coalesce(F.col("point_winner_id") == F.col("server_id"), F.lit(False))
    return (
        fact.withColumn("direction", serve_direction("rally_1st_serve"))
        .where(F.col("direction").isNotNull())
        .groupBy("year", "direction")
        .agg(
            F.count(F.lit(1)).alias("serves"),
            F.count_if(F.col("rally_2nd_serve").isNull()).alias("first_serves_in"),
            F.count_if(won).alias("server_won"),
        )
        .withColumns(
            {
                "first_in_pct": safe_rate("first_serves_in", "serves"),
                "server_won_pct": safe_rate("server_won", "serves"),
            }
        )
    )


def first_serve_stats_by_player(cleaned: DataFrame) -> DataFrame:
    """Per server and year: service points, first serves in, and points won
    behind the first and behind the second serve."""
    won = F.coalesce(F.col("pt_winner") == F.col("svr"), F.lit(False))
    first_in = F.col("second_serve").isNull()
    return (
        served_points(cleaned)
        .groupBy(F.col("server").alias("player"), F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("service_points"),
            F.count_if(first_in).alias("first_serves_in"),
            F.count_if(first_in & won).alias("won_on_first"),
            F.count_if(~first_in).alias("second_serve_points"),
            F.count_if(~first_in & won).alias("won_on_second"),
        )
        .withColumns(
            {
                "first_in_pct": safe_rate("first_serves_in", "service_points"),
                "first_won_pct": safe_rate("won_on_first", "first_serves_in"),
                "second_won_pct": safe_rate("won_on_second", "second_serve_points"),
            }
        )
    )


def rally_length_by_year(fact: DataFrame) -> DataFrame:
    """Per year and rally-length bucket (shots after the serve in the code
    played out): points and the server's win share."""
    played = F.coalesce(F.col("rally_2nd_serve"), F.col("rally_1st_serve"))
    won = F.coalesce(F.col("point_winner_id") == F.col("server_id"), F.lit(False))
    return (
        fact.where(played.isNotNull())
        .select("year", rally_bucket(shots_in(played)).alias("rally_length"), won.alias("won"))
        .groupBy("year", "rally_length")
        .agg(F.count(F.lit(1)).alias("points"), F.count_if("won").alias("server_won"))
        .withColumn("server_won_pct", safe_rate("server_won", "points"))
    )


def rally_length_by_player(cleaned: DataFrame, longest_short: int = 4) -> DataFrame:
    """Per player and year: points in short rallies (up to ``longest_short``
    shots, the serve included) and in longer ones, and how many the player won.

    Each point counts for both named players. Points are summed per pair of
    players first, so a frequent player's points meet as a few sums.
    """
    code = F.coalesce("second_serve", "first_serve")
    short = shots_in(F.expr("substring(coalesce(second_serve, first_serve), 2)")) + 1 <= longest_short
    kinds = {"short": short, "long": ~short}
    counts = {f"{kind}_points": F.count_if(chosen) for kind, chosen in kinds.items()}
    for side in (1, 2):
        counts |= {f"{kind}_won{side}": F.count_if(chosen & (F.col("pt_winner") == side)) for kind, chosen in kinds.items()}
    pairs = (
        cleaned.where(code != "")
        .groupBy("player1_name", "player2_name", F.year("date").alias("year"))
        .agg(*(column.alias(name) for name, column in counts.items()))
    )
    sides = [
        F.struct(
            F.col(f"player{side}_name").alias("player"),
            *(F.col(f"{kind}_won{side}").alias(f"{kind}_won") for kind in kinds),
        )
        for side in (1, 2)
    ]
    summed = ("short_points", "short_won", "long_points", "long_won")
    return (
        pairs.select("year", "short_points", "long_points", F.inline(F.array(*sides)))
        .where("player is not null")
        .groupBy("player", "year")
        .agg(*(F.sum(c).alias(c) for c in summed))
        .select(
            "player",
            "year",
            "short_points",
            "short_won",
            safe_rate("short_won", "short_points").alias("short_won_pct"),
            "long_points",
            "long_won",
            safe_rate("long_won", "long_points").alias("long_won_pct"),
        )
    )
