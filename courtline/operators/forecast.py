"""The chance that side 1 wins a match as it stands before each point."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import parse_int
from courtline.operators.cleaning import match_id_parts
from courtline.operators.matches import running_points_won

FIRST_SCORED_YEAR = 2024
# A side's part of the game score as points won; AD counts as one more than 40.
GAME_POINTS = {"0": 0, "15": 1, "30": 2, "40": 3, "AD": 4}
FEATURES = (
    "sets_ahead",
    "games_ahead",
    "points_ahead",
    "serving",
    "won_ahead",
    "sets_ahead_late",
    "games_ahead_late",
    "points_ahead_late",
    "won_ahead_early",
)


def match_winners(points: DataFrame) -> DataFrame:
    """(match_id, winner): the side that won the last charted point, where that is 1 or 2."""
    last = points.groupBy("match_id").agg(F.max_by("pt_winner", "pt").alias("winner"))
    return last.select("match_id", parse_int("winner").alias("winner")).where("winner in (1, 2)")


def _game_points(part: Column) -> Column:
    in_game = F.create_map(*(F.lit(x) for pair in GAME_POINTS.items() for x in pair))
    return F.coalesce(F.try_element_at(in_game, part), F.least(part.try_cast("int"), F.lit(30)), F.lit(0))


def match_states(points: DataFrame) -> DataFrame:
    """The state of the match before every current point of a dated match.

    Everything comes from the point's own score, server and sets, and from the
    points won earlier in the match. A missing counter counts as even.
    """
    numbers = {c: F.coalesce(parse_int(c), F.lit(0)) for c in ("set1", "set2", "gm1", "gm2", "svr")}
    dated = (
        points.withColumns({"date": match_id_parts()["date"], "pt_winner": parse_int("pt_winner"), **numbers})
        .where("date is not null")
        .withColumnRenamed("pt", "point_id")
    )
    tallies = running_points_won(dated, match=["match_id"], keep=["date", *numbers, "pts"])
    # The tally includes the point itself, which is not known yet.
    before = {f"won{k}": F.col(f"side{k}_won_so_far") - F.coalesce((F.col("pt_winner") == k).cast("int"), F.lit(0)) for k in (1, 2)}
    parts = F.split("pts", "-")
    server_ahead = _game_points(F.get(parts, 0)) - _game_points(F.get(parts, 1))
    sign = F.when(F.col("svr") == 1, 1).when(F.col("svr") == 2, -1).otherwise(0)
    # Later sets leave less time to come back.
    late = F.least(F.col("set1") + F.col("set2"), F.lit(4)).cast("double")
    total = F.col("won1") + F.col("won2")
    won_ahead = (F.col("won1") - F.col("won2")) / F.sqrt(total + 10.0)
    return (
        tallies.withColumnRenamed("point_id", "pt")
        .withColumns(before)
        .withColumns(
            {
                "sets_ahead": F.greatest(F.least(F.col("set1") - F.col("set2"), F.lit(3)), F.lit(-3)).cast("double"),
                "games_ahead": F.greatest(F.least(F.col("gm1") - F.col("gm2"), F.lit(6)), F.lit(-6)).cast("double"),
                "points_ahead": (sign * F.coalesce(server_ahead, F.lit(0))).cast("double"),
                "serving": sign.cast("double"),
                "won_ahead": won_ahead,
                "late": late,
            }
        )
        .withColumns({f"{c}_late": F.col(c) * F.col("late") for c in ("sets_ahead", "games_ahead", "points_ahead")})
        .withColumn("won_ahead_early", F.col("won_ahead") / (1 + F.col("late")))
        .select("match_id", "pt", "date", *FEATURES)
    )


def fit_match_winner(states: DataFrame, winners: DataFrame, before_year: int = FIRST_SCORED_YEAR) -> PipelineModel:
    """A logistic regression on the decided matches dated before ``before_year``.

    Which side is called 1 says nothing, so there is no intercept.
    """
    train = states.where(F.year("date") < before_year).join(winners, "match_id")
    train = train.withColumn("label", (F.col("winner") == 1).cast("double"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assemble, LogisticRegression(maxIter=60, regParam=0.01, fitIntercept=False)]).fit(train)


def win_probabilities(model: PipelineModel, states: DataFrame, from_year: int = FIRST_SCORED_YEAR) -> DataFrame:
    """(match_id, pt, p_side1_wins) of every point of matches dated ``from_year`` or later."""
    scored = model.transform(states.where(F.year("date") >= from_year))
    return scored.select("match_id", "pt", vector_to_array("probability")[1].alias("p_side1_wins"))


def forecast_report(scored: DataFrame, states: DataFrame, winners: DataFrame, before_year: int = FIRST_SCORED_YEAR) -> dict:
    """Log loss over the scored points of decided matches, and that of always
    predicting the share of training points whose match side 1 won."""
    won = (F.col("winner") == 1).cast("double")
    trained = states.where(F.year("date") < before_year).join(winners, "match_id")
    share = trained.agg(F.avg(won)).first()[0]
    share = 0.5 if share is None else min(max(share, 1e-9), 1 - 1e-9)
    p = F.least(F.greatest("p_side1_wins", F.lit(1e-15)), F.lit(1 - 1e-15))
    row = (
        scored.join(winners, "match_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count("*").alias("points"),
            F.avg(-F.when(won == 1, F.log(p)).otherwise(F.log(1 - p))).alias("log_loss"),
            F.avg(-F.when(won == 1, math.log(share)).otherwise(math.log(1 - share))).alias("base_log_loss"),
        )
        .first()
    )
    return row.asDict()
