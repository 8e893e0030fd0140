"""Exact histogram of encoded document lengths, and what every context limit would keep."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tokens import encoded, vocabulary_path
from courtline.session import ship_code


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row ``n_tokens`` per row of ``documents`` (text); NULL and empty texts have 0."""
    path = vocabulary or vocabulary_path()

    def run(batches):
        for batch in batches:
            counts = pa.array([len(ids) for ids in encoded(batch["text"], path)], pa.int64())
            yield pa.RecordBatch.from_arrays([counts], names=["n_tokens"])

    ship_code(documents.sparkSession)
    return documents.select("text").mapInArrow(run, "n_tokens long")


def context_limits(counts: DataFrame) -> DataFrame:
    """What a context limit of each occurring length keeps of ``counts`` (n_tokens).

    Per length: documents of just that length; documents and tokens of longer
    ones (suffix sums of the histogram); ``truncated_tokens``, the total if every
    document is cut at the limit; ``quantile``, the share of documents that fit.
    Between two lengths the truncated total grows by ``longer_documents`` per
    token, so the table answers every limit. No rows for no documents.

    The sums run over the histogram, whose size is the number of distinct
    lengths and not that of documents.
    """
    lengths = counts.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("context_limit")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = F.col("context_limit") * F.col("documents")
    return (
        lengths.withColumns(
            {
                "longer_documents": F.coalesce(F.sum("documents").over(longer), F.lit(0)),
                "longer_tokens": F.coalesce(F.sum(tokens).over(longer), F.lit(0)),
                "all_documents": F.sum("documents").over(everything),
                "all_tokens": F.sum(tokens).over(everything),
            }
        )
        .withColumn(
            "truncated_tokens",
            F.col("all_tokens") - F.col("longer_tokens") + F.col("context_limit") * F.col("longer_documents"),
        )
        .withColumn("quantile", 1 - F.col("longer_documents") / F.col("all_documents"))
        .drop("all_documents", "all_tokens")
    )


def document_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Context-limit table of all documents."""
    return context_limits(token_counts(spark.read.parquet(f"{data_dir}/documents.parquet")))
