"""Data-quality checks on the raw delivery and the star schema.

Each check is one or two aggregations; groups are reduced before they are
inspected, so a repeated row or a hot match id costs one partial-aggregation
slot, not a task of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.parsing import parse_int, parse_yyyymmdd
from courtline.operators.cleaning import as_int, in_blocks, match_id_parts
from courtline.schemas import RAW_COLUMNS, RAW_INT_COLUMNS


class SchemaMismatch(ValueError):
    """The delivery's columns differ from the fixed 14-column schema."""


def check_raw_columns(raw: DataFrame) -> None:
    """Fail when the delivery lacks a schema column or adds one."""
    got = list(raw.columns)
    missing = [c for c in RAW_COLUMNS if c not in got]
    extra = [c for c in got if c not in RAW_COLUMNS]
    if missing or extra:
        raise SchemaMismatch(f"delivery columns differ from the fixed schema: missing {missing}, extra {extra}")


def raw_schema_validation(raw: DataFrame) -> DataFrame:
    """Per schema column: rows, NULL-or-empty values, and values that do not fit its type."""
    check_raw_columns(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in RAW_COLUMNS:
        col = F.col(c)
        empty = col.isNull() | (col == "")
        aggs.append(F.count_if(empty).alias(f"{c}__null"))
        if c in RAW_INT_COLUMNS:
            aggs.append(F.count_if(~empty & parse_int(c).isNull()).alias(f"{c}__invalid"))
    totals = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit("int" if c in RAW_INT_COLUMNS else "string").alias("type"),
            F.col("rows").alias("rows"),
            F.col(f"{c}__null").alias("null_count"),
            (F.col(f"{c}__invalid") if c in RAW_INT_COLUMNS else F.lit(0).cast("long")).alias("invalid_count"),
        )
        for c in RAW_COLUMNS
    ]
    return totals.select(F.inline(F.array(*entries)))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, as raw text, with the first reason that
    applies: missing date, missing tournament, missing winner."""
    parts = match_id_parts("match_id")
    reason = (
        F.when(parts["date"].isNull(), F.lit("missing_date"))
        .when(parts["tournament"].isNull(), F.lit("missing_tournament"))
        .when(as_int(raw, "pt_winner").isNull(), F.lit("missing_winner"))
    )
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_point_groups(raw: DataFrame) -> DataFrame:
    """Raw rows repeated apart from the note: copies and distinct notes per group."""
    keys = [c for c in RAW_COLUMNS if c != "notes"]
    # With a group's rows in order of their notes, the last one's ranks are the group's counts.
    by_note = Window.partitionBy("block", *keys).orderBy("notes")
    counts = {
        "copies": F.row_number().over(by_note).cast("long"),
        "notes_variants": F.dense_rank().over(by_note).cast("long"),
        "more": F.lead(F.lit(True)).over(by_note),
    }
    points = in_blocks(raw, ["match_id"], as_int(raw, "pt"), keys, raw.count()).withColumns(counts)
    return points.where("copies > 1 and more is null").select(*keys, "copies", "notes_variants")


def match_id_anomalies(raw: DataFrame) -> DataFrame:
    """Distinct match ids with a wrong token count, an invalid date, edge white
    space, or no id at all, with their issues in a fixed order."""
    ids = raw.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))
    mid = F.col("match_id")
    tokens = F.split(mid, "-")
    count = F.when(mid.isNotNull(), F.size(tokens))
    issues = F.array(
        F.when(mid.isNull(), F.lit("null_id")),
        F.when(count < 6, F.lit("too_few_tokens")),
        F.when(count > 6, F.lit("too_many_tokens")),
        F.when(mid.isNotNull() & parse_yyyymmdd(F.get(tokens, 0)).isNull(), F.lit("bad_date")),
        F.when(mid.rlike(r"^\s|\s$"), F.lit("edge_whitespace")),
    )
    return (
        ids.select(
            "match_id",
            count.cast("int").alias("token_count"),
            F.filter(issues, lambda x: x.isNotNull()).alias("issues"),
            "rows",
        )
        .where(F.size("issues") > 0)
    )


def match_key_collisions(dim_match: DataFrame, fact: DataFrame) -> DataFrame:
    """Match keys held by several dimension rows, with their rounds and fact rows."""
    shared = (
        dim_match.groupBy("match_key")
        .agg(F.count(F.lit(1)).alias("dim_rows"), F.array_sort(F.collect_set("round")).alias("rounds"))
        .where(F.col("dim_rows") > 1)
    )
    per_key = fact.groupBy("match_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    return shared.join(per_key, "match_key", "left").select(
        "match_key", "dim_rows", "rounds", F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows")
    )
