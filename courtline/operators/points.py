"""Point-level statistics over cleaned points, grouped by tournament, round or score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import round_group, safe_rate
from courtline.functions.rally import is_ace, is_approach, second_serve_error
from courtline.schemas import MATCH_COLUMNS


def points_by_tournament_year(cleaned: DataFrame) -> DataFrame:
    """Points, distinct matches and aces per tournament and year.

    Matches are counted as groups of a first aggregation (NULLs equal), so the
    distinct count needs no separate distinct pass.
    """
    per_match = cleaned.groupBy(*MATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("points"), F.count_if(is_ace("first_serve")).alias("aces")
    )
    return per_match.groupBy("tournament", F.year("date").alias("year")).agg(
        F.sum("points").cast("long").alias("points"),
        F.count(F.lit(1)).alias("matches"),
        F.sum("aces").cast("long").alias("aces"),
    )


def second_serve_error_by_tournament(cleaned: DataFrame) -> DataFrame:
    """Second-serve unforced-error rate per tournament, year and round group."""
    return (
        cleaned.where(F.col("second_serve").isNotNull())
        .groupBy("tournament", F.year("date").alias("year"), round_group("round").alias("round_group"))
        .agg(
            F.count(F.lit(1)).alias("second_serves"),
            F.count_if(second_serve_error("second_serve")).alias("errors"),
        )
        .withColumn("rate_pct", safe_rate("errors", "second_serves"))
    )


def approach_rate_by_round(cleaned: DataFrame) -> DataFrame:
    """Approaches and those won by the server per year and exact round code."""
    return (
        cleaned.where(is_approach("first_serve"))
        .groupBy(F.year("date").alias("year"), "round")
        .agg(
            F.count(F.lit(1)).alias("approaches"),
            F.count_if(F.coalesce(F.col("pt_winner") == F.col("svr"), F.lit(False))).alias("won_by_server"),
        )
        .withColumn("rate_pct", safe_rate("won_by_server", "approaches"))
    )


def points_by_game_score(cleaned: DataFrame) -> DataFrame:
    """How often the server won, per game score before the point."""
    return (
        cleaned.groupBy(F.col("pts").alias("game_score"))
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.count_if(F.coalesce(F.col("pt_winner") == F.col("svr"), F.lit(False))).alias("server_won"),
        )
        .withColumn("server_won_pct", safe_rate("server_won", "points"))
    )
