"""File sources and sinks.

Deliveries arrive as 14-column CSV files with a header. Columns are found by
the header: this library's own names in any order, or the charting project's
names (``Pt``, ``Gm#``, ``1st`` ...) in theirs; any other header is refused. A value
that does not fit its type becomes NULL and the row survives. Curated tables are
Parquet; the fact is partitioned by ``year`` and ``round_group`` so that scoped
queries read only their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courtline.schemas import RAW_COLUMNS, RAW_TYPED_SCHEMA

# How the charting project names the 14 columns, in order.
CHARTING_HEADER = ("match_id", "Pt", "Set1", "Set2", "Gm1", "Gm2", "Pts", "Gm#", "TbSet", "Svr", "1st", "2nd", "Notes", "PtWinner")
# Notes may hold line breaks, so a file is read as a whole; deliver large exports as several files.
# Columns are bound by position, so Spark must refuse a folder's files whose headers differ.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False}
# Grouped on all columns, this many points take about 150 MB.
POINTS_PER_TASK = 250_000


class DeliveryHeaderError(ValueError):
    """A delivery's CSV header names other columns than the 14 known ones."""


def delivery_columns(names: Sequence[str]) -> list[str]:
    """This library's column names in the order of a delivery's header."""
    lowered = [n.strip().lower() for n in names]
    if sorted(lowered) == sorted(RAW_COLUMNS):
        return lowered
    if lowered == [n.lower() for n in CHARTING_HEADER]:
        return list(RAW_COLUMNS)
    raise DeliveryHeaderError(f"unknown delivery header {list(names)}")


def read_delivery_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed CSV scan of the 14 columns (PERMISSIVE: bad integers become NULL)."""
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    columns = delivery_columns(names)
    schema = StructType([StructField(name, RAW_TYPED_SCHEMA[c].dataType) for name, c in zip(names, columns)])
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, mode="PERMISSIVE")
    return reader.csv(path).toDF(*columns).select(*RAW_COLUMNS)


def read_delivery_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Untyped CSV scan: every column is text and takes its name from the header."""
    found = spark.read.options(**CSV_OPTIONS).csv(path)
    return found.toDF(*delivery_columns(found.columns)).select(*RAW_COLUMNS)


def spread(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Spread a scan over the cluster when its input splits are too few.

    A large table arrives in many splits and is returned unchanged; a file with
    a single row group would otherwise run all per-row work (parsing, partial
    aggregation) in one task, so it is round-robin repartitioned to the
    session's parallelism first. Filters and column pruning still reach the
    scan below the repartition.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < max(1, int(target * min_share)):
        return df.repartition(target)
    return df


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Over how many tasks to spread ``rows`` points, so that the points one task groups
    or sorts fit its memory however large the table is."""
    return max(spark.sparkContext.defaultParallelism, 1 + rows // POINTS_PER_TASK)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with the stored schema."""
    return spark.read.parquet(path)


def read_partitions(
    spark: SparkSession,
    path: str,
    year: int,
    round_group: str | None = None,
    groups: Sequence[str] = ("Late Round", "Early Round"),
) -> DataFrame:
    """Read the fact rows of one year and, optionally, one round group.

    The conditions are on partition columns, so the scan lists and reads only
    the matching directories (``PartitionFilters`` in the plan). A round group
    outside ``groups`` (or None) means all rounds.
    """
    cond: Column = F.col("year") == F.lit(year)
    if round_group in groups:
        cond = cond & (F.col("round_group") == F.lit(round_group))
    return spark.read.parquet(path).where(cond)


def write_table(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing the target table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], placed: bool = False) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing every partition.

    The ``rebalance`` hint lets adaptive execution size the write tasks: rows of
    one partition value are spread over several tasks when that value is large
    (a hot year) and small values are coalesced, so files come out near the
    advisory size instead of one file per task per partition. Rows that are ``placed``
    by partition value already are written where they are.
    """
    (
        (df if placed else df.hint("rebalance", *partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_csv_single(df: DataFrame, path: str) -> None:
    """Write one CSV file with a header into the folder ``path``, replacing it.

    The frame must already be small (a report); it is gathered into one task
    so that readers outside Spark get a single file.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
