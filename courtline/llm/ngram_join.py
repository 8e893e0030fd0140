"""Exact Jaccard join of word-shingle sets, and the groups its links form.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8. The join indexes only a prefix of every set (its
rarest shingles) and uses relations between sets to skip work:

* documents with equal sets are one set from the start;
* an index list is cut by position: an entry deep in its prefix can only
  match sets small enough, all others are skipped;
* in every list a few pivot sets, those nearest to the rest, are compared
  first. A set that a pivot answers for belongs to the pivot's group and is
  not compared with the others of that group. For sets the pivots did not
  settle, answers follow from how each set differs from the list's first
  pivot: a set that does not link with the pivot links with another set only
  if both differ from the pivot in the same shingles. So the differences
  are indexed, again by prefixes, and sets are compared where they meet. For
  sets far from the pivot, the distances to it bound all other distances
  (Jaccard distance is a metric), and only pairs within reach are compared;
* before two whole sets are brought together, their sketches are: a few bits a
  shingle from which a least number of differences follows. Most pairs that
  only share a passage are too far apart by that number alone.

No link between groups is lost: whatever is skipped is already connected or
provably too far apart. Shingles are 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import broadcast_if_small, hashed_words, mixed, only_result_stays, scratch_table
from courtline.operators.graph import connected_components
from courtline.session import ship_code

WIDTH = 5
# A link needs 100 * intersection >= PERCENT * union.
PERCENT = 80
# Shingles are counted over this share of each set, in hash order: the prefix
# and room for what takes the place of frequent shingles.
COUNTED_SHARE = 0.35
FREQUENT = 50
COUNTERS = 1 << 20
COUNTER_CHUNKS = 64
SET_BYTES = 5
PIVOTS = 4
# Differences from a pivot are indexed for sets at most this Jaccard distance away.
NEAR = 0.75
# Lists longer than this compare every set with the first pivot, matches being possible or not.
LONG_LIST = 50


def shingle_sets(column: pa.Array, width: int = WIDTH):
    """(row, sorted distinct shingle hashes) of every text; fewer words than
    ``width`` make one shingle, no words none."""
    for first, words, bounds, _ in hashed_words(column):
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            rolled = mixed(rolled + words[k : k + len(rolled)])
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b - a >= width:
                yield first + i, np.unique(rolled[a : b - width + 1])
            else:
                yield first + i, np.frombuffer(xxhash.xxh3_64_digest(words[a:b].tobytes()), np.uint64)[: b - a]


def _prefix(n: int) -> int:
    """How many first shingles of a set of ``n`` must hold one of any match."""
    return n - -(-PERCENT * n // 100) + 1


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of ``shingles`` falls into each of at least as many cells, as bits."""
    cells = max(8, 1 << (len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles that at least are in only one of two sets with these sketches."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _describe(batches):
    for batch in batches:
        sizes, nodes, sketches = [0] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows
        for row, s in shingle_sets(batch["text"]):
            if len(s):
                sizes[row], nodes[row], sketches[row] = len(s), _node(s), sketch(s)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                batch["text_key"],
                pa.array(sizes, pa.int64()),
                pa.array(nodes, pa.int64()),
                pa.array(sketches, pa.binary()),
            ],
            names=["doc_id", "text_key", "n_shingles", "node", "sketch"],
        )


def _counted(batches):
    """Shingles of a whole partition counted by their last bits, in even chunks."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        parts = [s[: max(_prefix(len(s)), int(COUNTED_SHARE * len(s)))] for _, s in shingle_sets(batch["text"])]
        total += np.bincount(_counter(np.concatenate(parts or [np.zeros(0, np.uint64)])), minlength=COUNTERS)
    yield _chunks(total)


def _chunks(total: np.ndarray) -> pa.RecordBatch:
    chunks = [c.astype("<u4").tobytes() for c in np.split(np.minimum(total, (1 << 32) - 1), COUNTER_CHUNKS)]
    return pa.RecordBatch.from_arrays([pa.array(range(COUNTER_CHUNKS), pa.int32()), pa.array(chunks)], names=["chunk", "counts"])


def _summed(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
            total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
    counts = [np.minimum(c, (1 << 32) - 1).astype("<u4").tobytes() for c in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(counts, pa.binary())], names=["chunk", "counts"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _frequent(texts: DataFrame) -> np.ndarray:
    """How often the frequent shingles occur, by counter; 0 for all others.

    Every text is counted, in a fixed number of counters that shingles share.
    A frequent shingle stands out from what a counter usually holds. The counts
    only order the prefixes, so any of them give the same links.
    """
    schema = "chunk int, counts binary"
    rows = texts.mapInArrow(_counted, schema).repartition("chunk").mapInArrow(_summed, schema).collect()
    counts = np.zeros((COUNTER_CHUNKS, COUNTERS // COUNTER_CHUNKS), np.uint32)
    for row in rows:
        counts[row["chunk"]] = np.frombuffer(row["counts"], "<u4")
    counts = counts.ravel()
    return np.where(counts >= 2 * np.median(counts) + FREQUENT, counts, 0).astype(np.uint32)


def _postings(frequent):
    def run(batches):
        counts = frequent.value
        for batch in batches:
            out = [[np.zeros(0, np.int64)] for _ in range(5)]
            for _, s in shingle_sets(batch["text"]):
                if not len(s):
                    continue
                n, k = len(s), _prefix(len(s))
                count = counts[_counter(s)]
                first = s[np.argsort(count, kind="stable")[:k]]
                columns = (first.view(np.int64), _node(s), n, np.arange(k), np.count_nonzero(count) * 1000 // n)
                for part, value in zip(out, columns):
                    part.append(np.broadcast_to(value, k).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(part)) for part in out], names=["token", "node", "size", "pos", "shared"]
            )

    return run


def _packed(shingles: np.ndarray) -> bytes:
    """Sorted shingles as the first SET_BYTES bytes of each, as two sets travel for every
    compared pair. Even in a pair of sets of 20,000, the odds that any two different
    shingles look alike are below one in 2,000."""
    return shingles.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes()


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, SET_BYTES)
    whole = np.zeros((len(raw), 8), np.uint8)
    whole[:, :SET_BYTES] = raw
    return whole.view(">u8").ravel().astype(np.uint64)


def _sets(batches):
    for batch in batches:
        found = [(_node(s), _packed(s)) for _, s in shingle_sets(batch["text"]) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.binary())],
            names=["node", "shingles"],
        )


def _compare(batches):
    for batch in batches:
        linked, away, size, sizes, differences = [], [], [], [], []
        for x, y, first in zip(batch["left_set"], batch["right_set"], batch["first"].to_pylist()):
            x, y = _unpacked(x), _unpacked(y)
            both = len(np.intersect1d(x, y, assume_unique=True))
            union = len(x) + len(y) - both
            linked.append(100 * both >= PERCENT * union)
            away.append(1 - both / union)
            size.append(len(x))
            sizes.append(len(x) + len(y))
            wanted = first and away[-1] <= NEAR
            differences.append(np.setxor1d(x, y, assume_unique=True).view(np.int64) if wanted else None)
        yield pa.RecordBatch.from_arrays(
            [
                batch["left"],
                batch["right"],
                pa.array(linked, pa.bool_()),
                pa.array(away, pa.float64()),
                pa.array(size, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(differences, pa.list_(pa.int64())),
            ],
            names=["left", "right", "linked", "away", "size", "sizes", "differences"],
        )


def _in_reach(a: str, b: str):
    """Whether entries ``a`` and ``b`` of one list can match, from sizes and positions alone."""
    least = F.expr(f"({a}.size + {b}.size) * {PERCENT}")
    return (
        (F.expr(f"{a}.size * 100 >= {b}.size * {PERCENT}"))
        & (F.expr(f"{b}.size * 100 >= {a}.size * {PERCENT}"))
        & (F.expr(f"least({a}.size - {a}.pos, {b}.size - {b}.pos) * {100 + PERCENT}") >= least)
    )


def _may_link(batches):
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("first", "sizes", "left_sketch", "right_sketch"))
        kept = [
            first or (100 - PERCENT) * sizes >= (100 + PERCENT) * least_difference(x, y)
            for first, sizes, x, y in zip(*columns)
        ]
        yield batch.select(["left", "right", "first"]).filter(pa.array(kept, pa.bool_()))


def _worth_comparing(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """``pairs`` (left, right, first) without those whose sketches rule out a link;
    where ``first`` is set the distance is wanted in any case."""
    sketches = described.where("node is not null").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    return (
        pairs.join(sketches.toDF("left", "left_size", "left_sketch"), "left")
        .join(sketches.toDF("right", "right_size", "right_sketch"), "right")
        .select("left", "right", "first", F.expr("left_size + right_size").alias("sizes"), "left_sketch", "right_sketch")
        .mapInArrow(_may_link, "left long, right long, first boolean")
    )


@only_result_stays
def _compared(pairs: DataFrame, texts: DataFrame, described: DataFrame) -> DataFrame:
    """Each pair (left, right, first) with its distance, whether it links and, for near
    sets where ``first`` asks for it, the shingles that only one of them has.
    Only texts in a pair are read again."""
    nodes = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    keys = scratch_table(
        described.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key")), "set-keys"
    )
    sets = texts.join(broadcast_if_small(keys.select("text_key")), "text_key", "left_semi").select("text").mapInArrow(
        _sets, "node long, shingles binary"
    )
    sets = scratch_table(sets.dropDuplicates(["node"]), "sets")
    left = sets.select(F.col("node").alias("left"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("right"), F.col("shingles").alias("right_set"))
    return scratch_table(
        pairs.join(left, "left").join(right, "right").mapInArrow(
            _compare,
            "left long, right long, linked boolean, away double, size long, sizes long, differences array<long>",
        ),
        "compared-sets",
    )


def _groups(links: DataFrame) -> DataFrame:
    both = links.select(F.explode(F.expr("array(struct(left as src, right as dst), struct(right as src, left as dst))")))
    return scratch_table(connected_components(both.select("col.*")), "set-groups")


@only_result_stays
def _labelled(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, component) of every row; rows of one
    component are connected by links."""
    spark = documents.sparkSession
    ship_code(spark)
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    described = scratch_table(
        texts.mapInArrow(_describe, "doc_id long, text_key long, n_shingles long, node long, sketch binary"),
        "described-sets",
    )
    frequent = spark.sparkContext.broadcast(_frequent(texts.select("text")))
    postings = texts.select("text").mapInArrow(
        _postings(frequent), "token long, node long, size long, pos long, shared long"
    )
    in_list = Window.partitionBy("token")
    lists = (
        postings.repartition("token")
        .groupBy("token", "node")
        .agg(*(F.first(c).alias(c) for c in ("size", "pos", "shared")))
        .withColumn("members", F.count("*").over(in_list))
        .where("members > 1")
        .withColumn("rank", F.row_number().over(in_list.orderBy(F.desc("shared"), "size", "node")))
    )
    lists = scratch_table(lists, "index-lists")

    a, b = lists.alias("a"), lists.where(F.col("rank") <= PIVOTS).alias("b")
    # Ranks follow one order in all lists, so a pair has the same pivot in all of them.
    first = F.expr(f"b.rank = 1 and a.rank > {PIVOTS}")
    pairs = (
        a.join(
            b,
            F.expr("a.token = b.token and a.rank > b.rank")
            & (_in_reach("a", "b") | first & (F.col("a.members") > LONG_LIST)),
        )
        .groupBy(F.col("a.node").alias("left"), F.col("b.node").alias("right"))
        .agg(F.max(first).alias("first"))
    )
    compared = _compared(scratch_table(_worth_comparing(pairs, described), "pivot-pairs"), texts, described)
    links = compared.where("linked").select("left", "right")
    groups = _groups(links)

    rest = _unsettled_near(compared, groups).unionByName(_unsettled_far(lists, compared, groups)).distinct()
    rest = scratch_table(_worth_comparing(rest.withColumn("first", F.lit(False)), described), "unsettled-pairs")
    if not rest.isEmpty():
        more = _compared(rest, texts, described).where("linked").select("left", "right")
        if not more.isEmpty():
            groups = _groups(links.unionByName(more))

    labelled = described.join(groups, "node", "left").select(
        "doc_id", "text_key", "n_shingles", "node", F.coalesce("component", "node").alias("component")
    )
    return scratch_table(labelled, "labelled-documents")


def similarity_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links, the row's own
    included. NULL and empty texts have no shingles and link with nothing. Rows
    that share a doc_id are treated as separate texts; a NULL doc_id stays
    NULL unless a linked row has one. Other columns are ignored.
    """
    rows = _labelled(documents)
    smallest = rows.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _shared_differences():
    """How many of a set's differences from its pivot any set that links with it has too,
    unless both link with the pivot.

    Sets link when they differ in at most ``slack`` of their summed sizes. Two sets differ
    in the differences that only one of them has, and no set is larger than the pivot and
    its own differences together; both least numbers follow from this.
    """
    slack = (100 - PERCENT) / (100 + PERCENT)
    beyond = F.col("differ") - slack * F.col("sizes")
    return F.when(beyond > 1e-9, F.greatest(F.lit(1), F.ceil(beyond / (1 + slack) - 1e-9))).otherwise(
        F.floor(F.col("differ") * (1 - slack) / 2 - 1e-9) + 1
    )


def _unsettled_near(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups near one first pivot that share enough differences from it to link."""
    entries = (
        compared.where("differences is not null")
        .join(groups.toDF("left", "component"), "left", "left")
        .join(groups.toDF("right", "pivot_component"), "right", "left")
        .select(
            F.col("right").alias("pivot"),
            F.col("left").alias("node"),
            F.coalesce("component", "left").alias("component"),
            F.expr("coalesce(component, left) = coalesce(pivot_component, right)").alias("settled"),
            "size",
            F.size("differences").alias("differ"),
            "sizes",
            F.explode("differences").alias("shingle"),
        )
    )
    entries = scratch_table(entries, "differences")
    held = entries.groupBy("pivot", "shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    # Differences rare around the pivot come first; ``rest`` counts those from one on.
    rarest_last = Window.partitionBy("pivot", "node").orderBy(F.desc("holders"), "shingle")
    entries = (
        entries.join(held, ["pivot", "shingle"])
        .withColumn("rest", F.row_number().over(rarest_last))
        .where(F.col("rest") >= _shared_differences())
    )
    entries = scratch_table(entries, "difference-lists")
    enough = F.expr(
        f"2 * least(a.rest, b.rest) * {100 + PERCENT}"
        f" >= (a.differ + b.differ) * {100 + PERCENT} - (a.size + b.size) * {100 - PERCENT}"
    )
    met = F.expr(
        "a.pivot = b.pivot and a.shingle = b.shingle and a.component != b.component and (b.settled or a.node < b.node)"
    )
    return entries.where("not settled").alias("a").join(entries.alias("b"), met & enough).select(*_ordered())


def _ordered():
    return F.expr("least(a.node, b.node)").alias("left"), F.expr("greatest(a.node, b.node)").alias("right")


def _unsettled_far(lists: DataFrame, compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of different groups in a long list, one of them far from the list's first pivot,
    that their distances to it leave within reach."""
    long_lists = lists.where(F.col("members") > PIVOTS + 1).join(groups, "node", "left")
    long_lists = long_lists.withColumn("component", F.coalesce("component", "node"))
    first = long_lists.where("rank = 1").select("token", F.col("node").alias("pivot"))
    away = compared.select(F.col("left").alias("node"), F.col("right").alias("pivot"), "away")
    entries = long_lists.where(F.col("rank") > PIVOTS).join(first, "token").join(away, ["node", "pivot"], "left")
    entries = entries.withColumn("far", F.coalesce(F.col("away") > NEAR, F.lit(True)))
    within = F.expr(f"coalesce(abs(a.away - b.away) <= {1 - PERCENT / 100} + 1e-9, true)")
    met = F.expr("a.token = b.token and a.component != b.component and (not b.far or a.node < b.node)")
    return entries.where("far").alias("a").join(entries.alias("b"), met & within & _in_reach("a", "b")).select(*_ordered())


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, any others) with one row of each similarity group.

    The row with the group's smallest doc_id stays. Texts without words link
    with nothing and stay. Of fully repeated rows (equal doc_id and text) one stays.
    """
    rows = _labelled(documents)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    chosen = rows.where("node is not null").groupBy("component").agg(F.min(first).alias("chosen"))
    gone = rows.join(chosen, "component").where(first != F.col("chosen")).select("doc_id", "text_key").distinct()
    repeated = rows.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")

    keyed = documents.withColumn("set_text_key", F.xxhash64("text"))

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = broadcast_if_small(right.toDF("other_id", "other_key"))
        return left.join(right, F.expr("doc_id <=> other_id and set_text_key = other_key"), how)

    kept = joined(keyed, scratch_table(gone, "near-copies"), "left_anti")
    repeated = scratch_table(repeated, "repeated-rows")
    if not repeated.isEmpty():
        once = joined(kept, repeated, "left_semi").dropDuplicates(["doc_id", "set_text_key"])
        kept = joined(kept, repeated, "left_anti").unionByName(once)
    return kept.drop("set_text_key")


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity groups of all documents."""
    return similarity_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
