"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import line_dedup, ngram_join, packing, toxicity
from courtline.llm.text import scratch_table


def toxicity_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold."""
    return toxicity.without_toxic(spark, docs, data_dir)


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated lines out; documents that held nothing else go."""
    return line_dedup.with_own_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each_group(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and place them in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", toxicity_filter),
    ("line_dedup", line_deduplication),
    ("near_duplicates", near_duplicates),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, data_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
