"""Players' records before each match, as features for forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.parsing import safe_rate
from courtline.operators.joins import join_null_safe
from courtline.operators.matches import match_outcomes
from courtline.schemas import MATCH_COLUMNS

FORM_DAYS = 364
SUMS = ("matches", "wins", "service_points", "service_points_won")


def player_form_before_match(cleaned: DataFrame, days: int = FORM_DAYS) -> DataFrame:
    """Per match and side: the player's record over the ``days`` days before it.

    Matches of the same day do not count, so the rows hold nothing that was not
    known that morning. Records are summed per player and day first; the
    sliding window then orders days, not matches, however busy a player is.
    """
    keys = list(MATCH_COLUMNS)
    served = [F.col("svr") == side for side in (1, 2)]
    won = F.col("pt_winner") == F.col("svr")
    service = cleaned.groupBy(*keys).agg(
        *(F.count_if(s).alias(f"service{side}") for side, s in enumerate(served, 1)),
        *(F.count_if(s & won).alias(f"held{side}") for side, s in enumerate(served, 1)),
    )
    sides = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"player{side}_name").alias("player"),
            F.lit(1).alias("matches"),
            F.coalesce(F.col("winner_side") == side, F.lit(False)).cast("int").alias("wins"),
            F.col(f"service{side}").alias("service_points"),
            F.col(f"held{side}").alias("service_points_won"),
        )
        for side in (1, 2)
    ]
    appearances = join_null_safe(match_outcomes(cleaned), service, keys).select(*keys, F.inline(F.array(*sides)))
    daily = appearances.groupBy("player", "date").agg(*(F.sum(c).alias(c) for c in SUMS))
    before = Window.partitionBy("player").orderBy("day").rangeBetween(-days, -1)
    form = daily.withColumn("day", F.unix_date("date")).select(
        "player",
        "date",
        *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in SUMS),
        (F.col("day") - F.max("day").over(before)).alias("days_since_last"),
    )
    return appearances.drop(*SUMS).join(form, ["player", "date"]).select(
        *keys,
        "side",
        "player",
        *SUMS,
        safe_rate("service_points_won", "service_points").alias("won_pct"),
        "days_since_last",
    )
