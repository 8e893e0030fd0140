"""Match sheets: cleaning, conflicts and joins of sheet metadata to points.

Sheets are small next to points (one per submitted match), but a match id can
hold a large share of the points. Points are therefore aggregated per match id
before they meet the sheets, so every join here is between per-match rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.parsing import ci, safe_rate
from courtline.functions.rally import is_ace
from courtline.operators.cleaning import drop_incomplete, in_blocks, match_id_parts, parse_points
from courtline.schemas import DIM_MATCH_COLUMNS, MATCH_COLUMNS, SHEET_COLUMNS

UNKNOWN_SURFACE = "Unknown"
UNKNOWN_HAND = "U"


def normalise_surface(c: str | Column) -> Column:
    """Trimmed, first letter upper-case and the rest lower-case ('clay ' -> 'Clay')."""
    t = F.trim(ci(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def normalise_hand(c: str | Column) -> Column:
    return F.upper(F.trim(ci(c)))


def agreed(c: Column) -> Column:
    """Aggregate: the value when all non-NULL values agree, else NULL."""
    return F.when(F.min(c) == F.max(c), F.min(c))


def disagree(c: Column) -> Column:
    """Aggregate: the non-NULL values are not all equal."""
    return F.coalesce(F.min(c) != F.max(c), F.lit(False))


def match_sheets_clean(sheets: DataFrame) -> DataFrame:
    """One row per match id: agreed values (NULL where sheets disagree),
    normalised surface and hands, submission and charter counts, and a
    conflict flag."""
    cols = {
        "player1": F.col("player1"),
        "player2": F.col("player2"),
        "pl1_hand": normalise_hand("pl1_hand"),
        "pl2_hand": normalise_hand("pl2_hand"),
        "match_date": F.col("match_date"),
        "tournament": F.col("tournament"),
        "round": F.col("round"),
        "surface": normalise_surface("surface"),
        "best_of": F.col("best_of"),
    }
    prepared = sheets.select("match_id", "charted_by", *[v.alias(k) for k, v in cols.items()])
    conflict = F.lit(False)
    for k in cols:
        conflict = conflict | disagree(F.col(k))
    return prepared.groupBy("match_id").agg(
        *[agreed(F.col(k)).alias(k) for k in cols],
        F.count(F.lit(1)).alias("sheets"),
        F.countDistinct("charted_by").alias("distinct_charters"),
        conflict.alias("conflict"),
    )


def match_sheet_conflicts(sheets: DataFrame) -> DataFrame:
    """Match ids whose sheets are not all identical, with the columns that differ.

    Sheets are first reduced to distinct rows with their copy counts; a column
    differs when its distinct rows hold two values, NULL counting as a value.
    """
    distinct_rows = sheets.groupBy(*SHEET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    others = [c for c in SHEET_COLUMNS if c != "match_id"]
    differs = {
        c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        for c in others
    }
    per_id = distinct_rows.groupBy("match_id").agg(
        F.sum("copies").cast("long").alias("sheets"),
        F.count(F.lit(1)).alias("distinct_sheets"),
        F.array(*[F.when(F.coalesce(d, F.lit(False)), F.lit(c)) for c, d in differs.items()]).alias("_cols"),
    )
    return per_id.where(F.col("distinct_sheets") > 1).select(
        "match_id", "sheets", "distinct_sheets", F.filter("_cols", lambda x: x.isNotNull()).alias("differing_columns")
    )


def sheet_surface_by_match_id(sheets: DataFrame) -> DataFrame:
    """match_id -> surface agreed by its sheets, else 'Unknown'."""
    s = normalise_surface("surface")
    return sheets.groupBy("match_id").agg(F.coalesce(agreed(s), F.lit(UNKNOWN_SURFACE)).alias("surface"))


def sheet_hands_by_match_id(sheets: DataFrame) -> DataFrame:
    """match_id -> agreed hand of each side ('R' or 'L'), else 'U'."""

    def hand(c):
        v = agreed(normalise_hand(c))
        return F.when(v.isin("R", "L"), v).otherwise(F.lit(UNKNOWN_HAND))

    return sheets.groupBy("match_id").agg(hand("pl1_hand").alias("hand1"), hand("pl2_hand").alias("hand2"))


def kept_points_with_id(raw: DataFrame) -> DataFrame:
    """Rows that cleaning keeps, with their match id, deduplicated on the match
    id plus the 16 cleaned columns."""
    points = drop_incomplete(parse_points(raw, keep=("match_id",)))
    return in_blocks(points, ["match_id"], F.col("point_id"), points.columns, raw.count()).dropDuplicates().drop("block")


def aces_by_surface_year(kept: DataFrame, sheets: DataFrame) -> DataFrame:
    """Points and aces per surface and year; points aggregate per match id
    before they are joined to the per-match surface."""
    per_match = kept.groupBy("match_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("points"), F.count_if(is_ace("first_serve")).alias("aces")
    )
    joined = per_match.join(sheet_surface_by_match_id(sheets), "match_id", "left")
    return (
        joined.groupBy(F.coalesce("surface", F.lit(UNKNOWN_SURFACE)).alias("surface"), "year")
        .agg(F.sum("points").cast("long").alias("points"), F.sum("aces").cast("long").alias("aces"))
        .withColumn("ace_rate_pct", safe_rate("aces", "points"))
    )


def hand_matchup_serve_rates(kept: DataFrame, sheets: DataFrame) -> DataFrame:
    """Share of service points won by server hand against returner hand."""
    per_side = (
        kept.where(F.col("svr").isin(1, 2))
        .groupBy("match_id", "svr")
        .agg(
            F.count(F.lit(1)).alias("service_points"),
            F.count_if(F.col("pt_winner") == F.col("svr")).alias("won"),
        )
    )
    joined = per_side.join(sheet_hands_by_match_id(sheets), "match_id", "left").select(
        "service_points",
        "won",
        F.coalesce(F.when(F.col("svr") == 1, F.col("hand1")).otherwise(F.col("hand2")), F.lit(UNKNOWN_HAND)).alias(
            "server_hand"
        ),
        F.coalesce(F.when(F.col("svr") == 1, F.col("hand2")).otherwise(F.col("hand1")), F.lit(UNKNOWN_HAND)).alias(
            "returner_hand"
        ),
    )
    return (
        joined.groupBy("server_hand", "returner_hand")
        .agg(F.sum("service_points").cast("long").alias("service_points"), F.sum("won").cast("long").alias("won"))
        .withColumn("won_pct", safe_rate("won", "service_points"))
    )


def point_rows_per_match_id(raw: DataFrame) -> DataFrame:
    """Raw rows per non-NULL match id, repeats included."""
    return raw.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(F.count(F.lit(1)).alias("point_rows"))


def charter_coverage(sheets: DataFrame, raw: DataFrame) -> DataFrame:
    """Per charter and year: distinct matches charted and raw rows delivered for them."""
    charted = (
        sheets.where(F.col("charted_by").isNotNull() & F.col("match_date").isNotNull())
        .select("charted_by", "match_id", F.year("match_date").alias("year"))
        .distinct()
    )
    joined = charted.join(point_rows_per_match_id(raw), "match_id", "left")
    return joined.groupBy("charted_by", "year").agg(
        F.count(F.lit(1)).alias("matches"), F.coalesce(F.sum("point_rows"), F.lit(0)).cast("long").alias("point_rows")
    )


def orphan_points_vs_sheets(raw: DataFrame, sheets: DataFrame) -> DataFrame:
    """Match ids with points but no sheet, or a sheet but no points (a union and
    one aggregation, no join)."""
    p = raw.where(F.col("match_id").isNotNull()).select("match_id", F.lit(1).alias("p"), F.lit(0).alias("s"))
    s = sheets.where(F.col("match_id").isNotNull()).select("match_id", F.lit(0).alias("p"), F.lit(1).alias("s"))
    per_id = p.unionByName(s).groupBy("match_id").agg(
        F.sum("p").cast("long").alias("point_rows"), F.sum("s").cast("long").alias("sheets")
    )
    return per_id.where((F.col("point_rows") == 0) | (F.col("sheets") == 0)).select(
        "match_id",
        F.when(F.col("sheets") == 0, F.lit("points_only")).otherwise(F.lit("sheet_only")).alias("side"),
        "point_rows",
        "sheets",
    )


def dim_match_enriched(dim_match: DataFrame, sheets: DataFrame) -> DataFrame:
    """The match dimension with sheet count, agreed surface and best-of.

    Sheets map to a dimension row by the five parts of their match id, parsed
    as for points; a NULL part never matches.
    """
    parts = match_id_parts("match_id")
    keyed = sheets.select(*[parts[c].alias(c) for c in MATCH_COLUMNS], "surface", "best_of").dropna(
        subset=list(MATCH_COLUMNS)
    )
    per_match = keyed.groupBy(*MATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("sheets"),
        agreed(normalise_surface("surface")).alias("surface"),
        agreed(F.col("best_of")).alias("best_of"),
    )
    return dim_match.join(per_match, list(MATCH_COLUMNS), "left").select(
        *DIM_MATCH_COLUMNS,
        F.coalesce("sheets", F.lit(0)).cast("long").alias("sheets"),
        F.coalesce("surface", F.lit(UNKNOWN_SURFACE)).alias("surface"),
        F.col("best_of").cast("int").alias("best_of"),
    )

