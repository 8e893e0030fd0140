"""Shots read from the rally codes of the point fact, one row per stroke."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.serving import SHOT_LETTERS

# Marks that can close a code: winner, forced and unforced error, and the kinds of fault.
ENDINGS = "*#@nwdxge!"
STROKE = rf"\+?[{SHOT_LETTERS}][0-9]*"


def shot_fact(fact: DataFrame) -> DataFrame:
    """One row per shot of every first and second serve code.

    Shot 1 is the serve; its direction, the code's first character, stands in
    ``digits``. A ``+`` right behind it makes the serve an approach, any other
    ``+`` the shot it precedes. ``hitter`` alternates from the server and is
    NULL without one. ``ending`` is set on a code's last shot only.
    """
    code = F.col("play.code")
    follows = F.substring(code, 2, 1) == "+"
    rest = (
        F.when(follows, F.expr("substring(play.code, 3)"))
        .when(code.startswith("+"), code)
        .otherwise(F.expr("substring(play.code, 2)"))
    )
    serve = F.struct(F.lit("serve").alias("shot"), F.substring(code, 1, 1).alias("digits"), follows.alias("approach"))

    def stroke(text):
        letter = F.ltrim(text, F.lit("+"))
        return F.struct(
            F.left(letter, F.lit(1)).alias("shot"),
            F.regexp_replace(letter, "^.", "").alias("digits"),
            text.startswith("+").alias("approach"),
        )

    last = F.right(code, F.lit(1))
    plays = F.array(*(F.struct(F.lit(n).alias("serve"), F.col(c).alias("code")) for n, c in ((1, "rally_1st_serve"), (2, "rally_2nd_serve"))))
    number = F.col("place") + 1
    return (
        fact.select("match_key", "year", "round_group", "point_id", "server_id", F.explode(plays).alias("play"))
        .where("play.code != ''")
        .withColumn("strokes", F.concat(F.array(serve), F.transform(F.regexp_extract_all(rest, F.lit(STROKE), F.lit(0)), stroke)))
        .select("*", F.posexplode("strokes").alias("place", "stroke"))
        .select(
            "match_key",
            "year",
            "round_group",
            "point_id",
            "play.serve",
            number.alias("shot_number"),
            F.when(F.col("server_id").isin(1, 2), F.when(number % 2 == 1, F.col("server_id")).otherwise(3 - F.col("server_id"))).alias(
                "hitter"
            ),
            "stroke.*",
            F.when((number == F.size("strokes")) & F.lit(ENDINGS).contains(last), last).alias("ending"),
        )
    )
