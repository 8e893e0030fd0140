"""Near-duplicate embeddings by lattice hashing.

Random projections turn a vector into a few points of eight dimensions, and each
point is decoded to the nearest point of the E8 lattice, which packs eight
dimensions more densely than any grid. The lattice points together name a cell.
Vectors at a small angle share a cell in at least one of several independent
tables with high probability; each vector also visits the neighbouring cells
that it almost fell into.

Cells only propose: vectors are linked where their cosine, computed in double
precision, reaches the bound. In a cell a search that follows links keeps a
spanning tree, so a cell full of copies costs one comparison a vector. The
trees join into groups, and links are counted inside each group, between
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.streams import whole_runs
from courtline.llm.text import broadcast_if_small, mixed, scratch_table
from courtline.operators.graph import connected_components
from courtline.session import ship_code

COSINE = 0.95
TABLES = 16
# Lattice points per cell name. One more makes chance meetings about a hundred times rarer.
POINTS = 3
# Size of a lattice cell against the projections of a vector of length one.
CELL_SIZE = 2.0
BLOCK = 4096
SEED = 12
CHUNK = 1024

USABLE = """vec_id is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))
    and exists(vector, x -> x != 0)"""


def nearest_lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row (of eight numbers), and the nearest one of the other half.

    E8 is the whole-number points with an even sum and the same set shifted by
    one half. Both halves' nearest points are found by rounding; an odd sum is
    mended at the number that was rounded furthest.
    """
    found = []
    for shift in (0.0, 0.5):
        point = np.rint(x - shift)
        rest = x - shift - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        at = np.abs(rest[odd]).argmax(axis=1)
        point[odd, at] += np.where(rest[odd, at] >= 0, 1, -1)
        found.append(point + shift)
    far = [((x - point) ** 2).sum(axis=1) for point in found]
    first = (far[0] <= far[1])[:, None]
    return np.where(first, *found), np.where(first, *found[::-1])


def cells(unit: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Cell numbers of unit vectors, of shape (rows, tables, 1 + POINTS): the own cell, then its neighbours."""
    rng = np.random.default_rng(SEED)
    names = rng.integers(1, 1 << 62, 8, np.int64).view(np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(unit), tables, 1 + POINTS), np.uint64)
    for t in range(tables):
        projected = unit @ rng.normal(scale=1 / CELL_SIZE, size=(unit.shape[1], 8 * POINTS))
        pair = nearest_lattice_points(projected.reshape(-1, 8))
        own, other = (
            mixed(((2 * p).astype(np.int64).view(np.uint64) * names).sum(axis=1)).reshape(-1, POINTS) for p in pair
        )
        place = mixed(np.arange(1, POINTS + 1, dtype=np.uint64) + np.uint64(t * POINTS)) | np.uint64(1)
        own, other = own * place, other * place
        out[:, t, 0] = own.sum(axis=1)
        out[:, t, 1:] = out[:, t, :1] - own + other
    return mixed(out)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cell_rows(batches):
    for batch in batches:
        for part in (batch.slice(i, CHUNK) for i in range(0, batch.num_rows, CHUNK)):
            found = cells(_unit(part["vector"]))
            each = found.shape[1] * found.shape[2]
            own = np.zeros(found.shape, bool)
            own[:, :, 0] = True
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.ravel().view(np.int64)), pa.array(own.ravel()), pa.array(np.repeat(part["node"], each))],
                names=["cell", "own", "node"],
            )


def spanning_links(unit: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """(row, rows joined to it): a tree for every linked group of rows."""
    unseen = np.arange(len(unit))
    while len(unseen) > 1:
        start, unseen = int(unseen[0]), unseen[1:]
        open_ = [np.array([start])]
        while open_ and len(unseen):
            rows = open_.pop()
            near = (unit[rows] @ unit[unseen].T >= cosine).any(axis=0)
            found, unseen = unseen[near], unseen[~near]
            if len(found):
                yield start, found
                open_ += [found[i : i + CHUNK] for i in range(0, len(found), CHUNK)]


def link_counts(unit: np.ndarray, copies: np.ndarray, block: np.ndarray, cosine: float) -> np.ndarray:
    """Per row, the copies it is linked with: in the other block, or in its own if there is only one."""
    out = np.zeros(len(unit), np.int64)
    for side in np.unique(block):
        ours = np.flatnonzero(block == side)
        theirs = ours if len(ours) == len(unit) else np.flatnonzero(block != side)
        for i in range(0, len(ours), CHUNK):
            rows = ours[i : i + CHUNK]
            near = unit[rows] @ unit[theirs].T >= cosine
            if theirs is ours:
                near[np.arange(len(rows)), i + np.arange(len(rows))] = False
            out[rows] = near @ copies[theirs]
    return out


def _block_pairs(members: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """``members`` dealt out so that every two of a group meet: small groups
    stay whole, larger ones are cut into blocks and each pair of blocks is one unit of work."""
    n = F.ceil(F.col(size) / block).cast("int")
    return (
        members.withColumn("block", F.pmod(F.xxhash64("node"), n).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop(size, "other")
        .repartition(group, "low", "high")
        .sortWithinPartitions(group, "low", "high")
    )


def near_groups(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, vector).

    ``n_links`` counts the other rows linked with it and ``component_id`` is the
    smallest vec_id reachable over links, its own included. Equal vectors are
    one until the end, so any number of copies costs nothing. A shorter vector
    counts as filled up with zeros. Vectors that are NULL, zero or hold a NULL or non-finite
    component, and rows without an id, are linked with nothing. Repeated rows
    are rows of their own, linked with each other. An empty table gives an
    empty result.

    The lattice misses a link at exactly cosine 0.95 about once in thirty
    times, and closer ones far less often; inside a group all links are counted.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    vectors = vectors.select("vec_id", "vector")
    width = vectors.where(USABLE).agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.expr(f"concat(vector, array_repeat(cast(0 as float), {width} - size(vector)))")
    rows = vectors.select("vec_id", F.when(F.expr(USABLE), filled).alias("vector"))

    distinct = rows.where("vector is not null").groupBy("vector")
    distinct = scratch_table(distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    entries = distinct.select("node", "vector").mapInArrow(_cell_rows, "cell long, own boolean, node long")
    shared = entries.groupBy("cell").agg(F.count("*").alias("size"), F.max("own").alias("own"))
    shared = scratch_table(shared.where("own and size > 1").select("cell", "size"), "cells")
    meetings = _block_pairs(
        entries.select("cell", "node").join(broadcast_if_small(shared), "cell").join(distinct, "node").drop("copies"),
        "cell",
        "size",
        block,
    )

    def trees(batches):
        for group in whole_runs(batches, ["cell", "low", "high"]):
            nodes = group["node"].to_numpy()
            for start, found in spanning_links(_unit(group["vector"]), cosine):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), nodes[start])), pa.array(nodes[found])], names=["src", "dst"]
                )

    links = scratch_table(meetings.mapInArrow(trees, "src long, dst long").distinct(), "links")
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    groups = scratch_table(connected_components(links), "groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    inside = _block_pairs(groups.join(sizes, "component").join(distinct, "node"), "component", "size", block)

    def counted(batches):
        for group in whole_runs(batches, ["component", "low", "high"]):
            n = link_counts(
                _unit(group["vector"]), group["copies"].to_numpy(), group["block"].to_numpy(), cosine
            )
            yield pa.RecordBatch.from_arrays([group["node"].combine_chunks(), pa.array(n)], names=["node", "n"])

    counts = inside.mapInArrow(counted, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    copied = distinct.where("copies > 1")
    return (
        rows.join(copied, "vector", "left")
        .select(F.coalesce("node", F.when(F.col("vector").isNotNull(), F.col("vec_id"))).alias("node"), "vec_id", "copies")
        .join(groups.join(counts, "node"), "node", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            F.coalesce("component", "node", "vec_id").alias("component_id"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; one of each group is kept."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return near_groups(vectors.select("vec_id", "vector")).withColumn("kept", F.expr("vec_id = component_id"))
