"""Exact top-k inner-product search by reading sorted lists without random access.

Every dimension is a list of the candidates sorted by their value there. For
one query a list is read from its large end where the query is positive and
from its small end where it is negative. A candidate's score lies between two
bounds: read values count as they are, for unread ones the list's last read
value bounds from above and the list's far end from below. Once no candidate
outside a short list of contenders can reach the k-th best lower bound, the
contenders' remaining values are filled in and their scores are final.

Queries and candidates meet in blocks of fixed size; all queries of a block
read the lists together, so bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import ship_code

TOP = 20
SCALE = 64
QUERY_EVERY = 20
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
# Share of each list that has been read when the bounds are looked at.
DEPTHS = (0.5, 0.85)
QUERY_ROWS = 512


def _bounds(queries: np.ndarray, values: np.ndarray, lists: np.ndarray, depth: int):
    """Lower and upper bounds of all scores after ``depth`` entries of every list, from both ends."""
    high, low = lists[-depth], lists[depth - 1]
    top, bottom = lists[-1], lists[0]
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    upper = plus @ np.maximum(np.where(values >= high, values, high), values).T
    upper += minus @ np.where(values <= low, values, low).T
    lower = plus @ np.where(values >= high, values, bottom).T
    lower += minus @ np.where(values <= low, values, top).T
    return lower, upper


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query ids, candidate ids, scores): per query the k best candidates with
    another id; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    limit = np.abs(queries).max(initial=1) * np.abs(values).max(initial=1) * values.shape[1]
    number = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else np.int64
    queries, values = queries.astype(number), values.astype(number)
    lists = np.sort(values, axis=0)
    found = []

    def settle(rows: np.ndarray, contenders: np.ndarray | None) -> None:
        """Final scores; of all candidates where ``contenders`` is None."""
        scores = queries[rows] @ values.T if contenders is None else None
        for i, row in enumerate(rows):
            at = np.flatnonzero(contenders[i] if scores is None else ids != query_ids[row])
            score = values[at] @ queries[row] if scores is None else scores[i, at]
            if len(at) > k:
                near = score >= np.partition(score, len(at) - k)[len(at) - k]
                at, score = at[near], score[near]
            best = np.argsort(-score, kind="stable")[:k]
            found.append((np.full(len(best), query_ids[row]), ids[at[best]], score[best].astype(np.int64)))

    for first in range(0, len(queries), QUERY_ROWS):
        rows = np.arange(first, min(first + QUERY_ROWS, len(queries)))
        for share in DEPTHS:
            if len(ids) <= 4 * k or not len(rows):
                break
            lower, upper = _bounds(queries[rows], values, lists, max(1, int(share * len(ids))))
            own = query_ids[rows][:, None] == ids
            lower = np.where(own, -np.inf, lower) if own.any() else lower
            kth = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
            contenders = (upper >= kth[:, None]) & ~own
            done = contenders.sum(axis=1) <= 4 * k
            settle(rows[done], contenders[done])
            rows = rows[~done]
        settle(rows, None)
    return found


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query.

    Both tables hold (vec_id, vector) with whole-number vectors. A candidate
    with the query's own id is left out; ties go to the smaller vec_id. Rows
    without an id or vector take no part. Both tables are cut into blocks of a
    bounded size, and each query block meets each candidate block in one task.
    """
    ship_code(queries.sparkSession)
    present = "vec_id is not null and vector is not null"
    queries, candidates = queries.where(present), candidates.where(present)
    blocks = -(-max(1, candidates.count()) // CANDIDATE_BLOCK)
    query_blocks = -(-max(1, queries.count()) // QUERY_BLOCK)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own)
        return df.select("vec_id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    left = dealt(queries, "q", query_blocks, "c", blocks).withColumn("q", F.col("q").cast("int"))
    right = dealt(candidates, "c", blocks, "q", query_blocks).withColumn("c", F.col("c").cast("int"))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        vectors = [t["vector"].combine_chunks() for t in (ours, theirs)]
        width = max([0, *(v.value_lengths().to_numpy().max(initial=0) for v in vectors)])
        found = []
        if len(ours) and len(theirs) and width:
            a, b = (_matrix(v, width) for v in vectors)
            found = best_in_block(ours["vec_id"].to_numpy(), a, theirs["vec_id"].to_numpy(), b, k)
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.groupBy("q", "c").cogroup(right.select("vec_id", "vector", "q", F.col("c")).groupBy("q", "c"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.applyInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, by inner product of
    components scaled to whole numbers. Vectors with a missing or non-finite
    component take no part."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .where(usable)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    )
    return top_scores(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
