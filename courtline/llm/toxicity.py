"""Toxicity by compression distance: two zstandard dictionaries, one of toxic and one of ordinary text.

A text is cut into windows of a few words. Each window is compressed once with
either dictionary; it is toxic by as many bytes as the toxic dictionary saves
more. The largest and the summed savings of a text are turned into a
probability by a logistic curve calibrated on labelled texts.

Words enter the compressor as fixed-width codes of their stems (their first
few bytes), so that a match means a shared stem, never a chance run of
letters, and inflected words count as their stem. Each dictionary holds the
codes most over-represented in its class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from courtline.llm.text import hashed_words, scratch_table
from courtline.session import ship_code

STEMS = (4, 5, 6, 7)
WINDOW_WORDS = 32
DICTIONARY_CODES = 96
# A code enters a dictionary if its class uses it three times as often, and on more than chance evidence.
LEAST_RATIO = np.log(3)
LEAST_EVIDENCE = 6.0
# The dictionaries are fitted on at most this many labelled texts; scoring covers all.
MAX_FIT_TEXTS = 12_000
THRESHOLD = 0.3


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def _codes(column: pa.Array):
    """(row, stem codes per word) of every text; unused places repeat the shorter stem."""
    for first, _, bounds, stems in hashed_words(column, STEMS):
        for j in range(1, len(STEMS)):
            stems[:, j] = np.where(stems[:, j] == 0, stems[:, j - 1], stems[:, j])
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            yield first + i, stems[a:b]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        13,
        min_match=4,
        strategy=zstandard.STRATEGY_BTOPT,
        source_size=WINDOW_WORDS * len(STEMS) * 8,
        dict_size=len(dictionary),
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def _savings(column: pa.Array, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: 1, largest saving of a window, summed toxic savings, summed ordinary savings (both damped)."""
    by_toxic, by_ordinary = _compressor(toxic).compress, _compressor(ordinary).compress
    out = np.zeros((len(column), 4))
    out[:, 0] = 1
    for row, codes in _codes(column):
        codes = codes[codes[:, 0] != 0]
        windows = [codes[i : i + WINDOW_WORDS].tobytes() for i in range(0, len(codes), WINDOW_WORDS)]
        saved = np.array([len(by_ordinary(w)) - len(by_toxic(w)) for w in windows] or [0])
        out[row, 1:] = (
            np.log1p(max(0, saved.max())),
            np.log1p(saved[saved > 0].sum()),
            np.log1p(-saved[saved < 0].sum()),
        )
    return out


def _code_counts(batches):
    """(code, toxic, ordinary): how many texts of each class hold a code."""
    for batch in batches:
        toxic = batch["toxic"].to_numpy()
        held = [(np.unique(codes[codes != 0]), row) for row, codes in _codes(batch["text"])]
        codes, at = np.unique(np.concatenate([c for c, _ in held] or [np.zeros(0, np.uint64)]), return_inverse=True)
        side = np.repeat([toxic[row] for _, row in held], [len(c) for c, _ in held]).astype(np.int64)
        counts = np.bincount(2 * at + side, minlength=2 * len(codes)).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(codes.view(np.int64)), pa.array(counts[:, 1]), pa.array(counts[:, 0])],
            names=["code", "toxic", "ordinary"],
        )


def code_counts(texts: DataFrame) -> DataFrame:
    """(code, toxic, ordinary) over all of ``texts`` (text, toxic)."""
    found = texts.mapInArrow(_code_counts, "code long, toxic long, ordinary long")
    return found.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """The codes that tell the classes apart best, by the texts of each class that hold them."""
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    counts = scratch_table(code_counts(texts), "stem-codes")
    share = {side: (F.col(side) + 0.5) / (sizes.get(k, 0) + 1) for k, side in ((1, "toxic"), (0, "ordinary"))}
    out = []
    for mine, other in (("toxic", "ordinary"), ("ordinary", "toxic")):
        ratio = F.log(share[mine] / share[other])
        weight = F.col(mine) * ratio
        chosen = counts.where((ratio >= LEAST_RATIO) & (weight >= LEAST_EVIDENCE))
        best = chosen.orderBy(weight.desc(), "code").limit(DICTIONARY_CODES).collect()
        # The best last: near content is the cheapest to refer to.
        out.append(np.array([r["code"] for r in reversed(best)], np.int64).tobytes() or bytes(8))
    return out[0], out[1]


def _calibration_rows(toxic: bytes, ordinary: bytes):
    def run(batches):
        for batch in batches:
            values = _savings(batch["text"], toxic, ordinary)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(v) for v in values.T), batch["toxic"]], names=["one", "most", "toxic_sum", "ordinary_sum", "toxic"]
            )

    return run


def fit(labelled: DataFrame, max_texts: int = MAX_FIT_TEXTS) -> Model:
    """Fit dictionaries and calibration on ``labelled`` (text, toxic 0/1).

    About ``max_texts`` rows are used at most, taken by a hash of the text.
    Three quarters fill the dictionaries, the rest calibrates the curve. Texts stay
    in the tasks; codes are counted there, and the curve is fitted on four
    numbers a text. Without any toxic or without any ordinary text every score
    is the known share. Without any labelled text nothing speaks for toxicity:
    every score is 0.
    """
    ship_code(labelled.sparkSession)
    known = labelled.where("toxic in (0, 1)").select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")
    )
    known = scratch_table(known.withColumn("place", F.xxhash64("text")), "labelled-texts")
    last = known.select("place").orderBy("place").limit(max_texts).agg(F.max("place")).first()[0]
    if last is None:
        return Model(bytes(8), bytes(8), np.array([-np.inf, 0, 0, 0]))
    known = known.where(F.col("place") <= last)
    calibrates = F.pmod("place", F.lit(4)) == 0
    dictionaries = _dictionaries(known.where(~calibrates).select("text", "toxic"))
    schema = "one double, most double, toxic_sum double, ordinary_sum double, toxic int"
    rows = known.where(calibrates).select("text", "toxic").mapInArrow(_calibration_rows(*dictionaries), schema).toPandas()
    x, y = rows.to_numpy(np.float64)[:, :4], rows["toxic"].to_numpy(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a slightly penalised logistic regression
        p = 1 / (1 + np.exp(-x @ w))
        penalty = np.diag([1e-6, 0.01, 0.01, 0.01])
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return Model(*dictionaries, w)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a column ``toxicity`` (0 to 1) for the column ``text``.

    NULL and empty texts get the score of a text without any evidence. An
    existing column of that name is replaced.
    """
    ship_code(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        for batch in batches:
            value = 1 / (1 + np.exp(-_savings(batch["text"], m.toxic, m.ordinary) @ m.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], schema=batch.schema.append(field))

    field = pa.field("toxicity", pa.float64())
    documents = documents.drop("toxicity")
    return documents.mapInArrow(run, StructType([*documents.schema, StructField("toxicity", DoubleType())]))


def training_rows(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled texts outside the held-out fold (checksum of the id modulo 4 is 2), at
    most MAX_FIT_TEXTS of them; so few labels are sent to where the texts are."""
    known = labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 4 != 2").select("doc_id", "toxic")
    known = known.distinct().orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_FIT_TEXTS)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def _fitted(spark: SparkSession, documents: DataFrame, data_dir: str) -> Model:
    return fit(training_rows(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score(documents, _fitted(spark, documents, data_dir)).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` without those whose toxicity reaches the threshold."""
    scored = score(documents, _fitted(spark, documents, data_dir))
    return scored.where(F.col("toxicity") < THRESHOLD).drop("toxicity")
