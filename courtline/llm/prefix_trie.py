"""Prefix trie of conversations from vertical bitmaps.

A conversation is the sequence of its turns; every distinct beginning is a node
of the trie. Nodes show which openings conversations share and how many tokens
a trainer or server saves by handling a shared opening once.

Equal conversations are one sequence with a count. The distinct sequences are
sorted and cut into shards. Each shard indexes (position, turn) to a bitset of its
sequences and walks depth first: the bitset of a node and the posting of a turn
have in common the sequences of a child. Sorting leaves few nodes in more than
one shard, those that the last sequence of one and the first of the next have
in common. Their parts are added up, and each such pair of neighbours says by
how much the sums count too often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.streams import key_runs
from courtline.llm.text import broadcast_if_small, scratch_table
from courtline.session import ship_code

WORDS = r"[^\x20\x09-\x0D]+"
DIGEST = 16
SHARD_SEQUENCES = 4096
SHARD_TURNS = 1 << 18
ROOT = bytes(DIGEST)

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"]
NODE = """node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, n_ends long, first_end long"""
# Nodes that other shards may hold too are open. The ends of a partition come as rows with a path.
PART = f"{NODE}, open boolean, path binary, words array<int>, last boolean"
PART_ARROW = pa.schema(
    [
        *((c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in NODE.split(",")),
        ("open", pa.bool_()),
        ("path", pa.binary()),
        ("words", pa.list_(pa.int32())),
        ("last", pa.bool_()),
    ]
)


class _Nodes:
    """The nodes of one shard as columns; a node stands behind its parent."""

    def __init__(self) -> None:
        self.ids: list[bytes] = []
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.words: list[int] = []
        self.smallest: list[int] = []
        self.open: list[bool] = []
        self.first_ends: list[int | None] = []
        self.sums: dict[str, list[int]] = {name: [] for name in SUMS}

    def add(self, node: bytes, parent: int, depth: int, words: int, shared: bool) -> None:
        self.ids.append(node)
        self.parents.append(parent)
        self.depths.append(depth)
        self.words.append(words)
        self.smallest.append(1 << 63)
        self.open.append(shared)
        self.first_ends.append(None)
        for column in self.sums.values():
            column.append(0)

    def add_up(self) -> None:
        """Carry members, childless nodes and savings from every node to its parent."""
        convs, _, leaves, saved, _ = self.sums.values()
        for at in range(len(self.ids) - 1, -1, -1):
            saved[at] += (convs[at] - 1) * self.words[at]
            leaves[at] = leaves[at] or 1
            up = self.parents[at]
            if up >= 0:
                convs[up] += convs[at]
                leaves[up] += leaves[at]
                saved[up] += saved[at]
                self.smallest[up] = min(self.smallest[up], self.smallest[at])

    def batch(self) -> pa.RecordBatch:
        up = self.parents
        none = [None] * len(up)
        # The smallest conversation of an open parent is known only once its parts are together.
        settled = [None if p < 0 or self.open[p] else self.smallest[p] for p in up]
        columns = [self.ids, [None if p < 0 else self.ids[p] for p in up], self.depths, self.smallest, settled]
        columns += [*self.sums.values(), self.first_ends, self.open, none, none, none]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PART_ARROW)], schema=PART_ARROW)


def shard_nodes(paths: list[list[bytes]], words: list[list[int]], copies: list[int], first: list[int]) -> _Nodes:
    """The trie of sorted distinct sequences; ``copies`` and ``first`` are the
    number and the smallest id of the conversations that are such a sequence."""
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, path in enumerate(paths):
        ended[len(path)] = ended.get(len(path), 0) | 1 << i
        for at, turn in enumerate(path):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
    edges = 1 | 1 << len(paths) - 1
    nodes = _Nodes()
    todo = [((1 << len(paths)) - 1, ROOT, -1, 0)]
    while todo:
        members, node, parent, depth = todo.pop()
        place, one = len(nodes.ids), members.bit_length() - 1
        nodes.add(node, parent, depth, words[one][depth - 1] if depth else 0, bool(members & edges))
        ending = members & ended.get(depth, 0)
        if ending:  # one at most, as the sequences are distinct
            at = ending.bit_length() - 1
            nodes.smallest[place] = nodes.first_ends[place] = first[at]
            nodes.sums["n_convs"][place] = nodes.sums["n_ends"][place] = copies[at]
        rest = members ^ ending
        while rest:
            turn = paths[rest.bit_length() - 1][depth]
            child = rest & postings[depth, turn]
            todo.append((child, hashlib.md5(node + turn).digest(), place, depth + 1))
            nodes.sums["n_children"][place] += 1
            rest ^= child
    nodes.add_up()
    return nodes


def _turns(path: bytes) -> list[bytes]:
    return [path[i : i + DIGEST] for i in range(0, len(path), DIGEST)]


def _corrections(before: bytes, after: bytes, words: list[int]) -> pa.RecordBatch:
    """What the nodes that two neighbours in different shards share count too
    often or too rarely; ``words`` are those of the turns of ``after``."""
    a, b = _turns(before), _turns(after)
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    ids, saved = [ROOT], sum(words[:shared])
    rows = []
    for depth in range(shared + 1):
        if depth:
            ids.append(hashlib.md5(ids[-1] + b[depth - 1]).digest())
        # One child too many where both go on together; a leaf too many if ``before`` ends inside ``after``.
        sums = (0, -(depth < shared), -(len(a) == shared), saved, 0)
        rows.append((ids[-1], ids[-2] if depth else None, depth, None, None, *sums, None, True, None, None, None))
        saved -= words[depth - 1] if depth else 0
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PART_ARROW)], schema=PART_ARROW)


def _edge(path: bytes, words: list[int], last: bool) -> pa.RecordBatch:
    columns = [[None]] * (len(PART_ARROW) - 3) + [[path], [words], [last]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PART_ARROW)], schema=PART_ARROW)


def _parts(batches: Iterable[pa.RecordBatch], shard_sequences: int) -> Iterator[pa.RecordBatch]:
    """Nodes of one sorted partition shard by shard, and the partition's first and last sequence."""
    shard: list[tuple] = []
    turns, last = 0, None
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("path", "words", "copies", "first"))):
            if shard and (len(shard) == shard_sequences or turns + len(row[1]) > SHARD_TURNS):
                yield _shard_batch(shard)
                yield _corrections(last[0], *row[:2])
                shard, turns = [], 0
            elif last is None:
                yield _edge(*row[:2], False)
            shard.append(row)
            turns += len(row[1])
            last = row
    if shard:
        yield _shard_batch(shard)
        yield _edge(*last[:2], True)


def _shard_batch(shard: list[tuple]) -> pa.RecordBatch:
    paths, words, copies, first = map(list, zip(*shard))
    return shard_nodes([_turns(p) for p in paths], words, copies, first).batch()


def _partition_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("before", "path", "words"))):
            yield _corrections(*row)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words, node_id): the digests of each conversation's turns
    in order, their word counts, and the node where it ends."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    return (
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("t")).alias("t"))
        .select(
            "conv_id",
            F.unhex(F.array_join("t.digest", "")).alias("path"),
            F.col("t.words").alias("words"),
            F.aggregate("t.digest", F.lit(ROOT), lambda node, d: F.unhex(F.md5(F.concat(node, F.unhex(d))))).alias("node_id"),
        )
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_sequences: int = SHARD_SEQUENCES
) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (conv_id, turn, role, text), and which conversation ends at which node.

    The first table has one row per node: ``node_id``, ``parent_id``, ``depth``
    (turns from the beginning), ``conv_id`` (the smallest conversation that
    begins like this; its turn number ``depth`` is the node's last),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes in the subtree), ``saved_tokens`` (words that need not be processed
    again in the subtree), ``n_ends`` and ``first_end`` (conversations that end
    here). The second holds (node_id, conv_id) of every conversation.

    Turns are ordered by ``turn``, NULL first, ties by a digest of their
    content; repeated rows are turns of their own. NULL roles and texts are
    empty ones. Rows without a conv_id belong to no conversation. Ids in
    ``conversations`` count even without turns: they end at the root. Without
    any conversation both tables are empty. A conversation passes through a
    task as 20 bytes a turn.
    """
    spark = turns.sparkSession
    ship_code(spark)
    found = scratch_table(sequences(turns, conversations), "sequences")
    distinct = found.groupBy("path").agg(
        F.first("words").alias("words"), F.count("*").alias("copies"), F.min("conv_id").alias("first")
    )
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    parts = scratch_table(ordered.mapInArrow(lambda batches: _parts(batches, shard_sequences), PART), "trie-parts")
    # Two sequences per partition: few enough for one ordered pass.
    neighbours = (
        parts.where("path is not null")
        .withColumn("before", F.lag("path").over(Window.orderBy("path", "last")))
        .where("before is not null and not last")
    )
    columns = [F.min(c).alias(c) for c in ("parent_id", "depth", "conv_id", "parent_conv_id", "first_end")]
    open_nodes = (
        parts.where("open")
        .unionByName(neighbours.mapInArrow(_partition_corrections, PART))
        .groupBy("node_id")
        .agg(*columns, *(F.sum(c).alias(c) for c in SUMS))
    )
    open_nodes = scratch_table(open_nodes, "trie-open-nodes")
    names = ["node_id", "parent_id", "depth", "conv_id", "parent_conv_id", *SUMS, "first_end"]
    nodes = open_nodes.select(names).unionByName(parts.where("not open").select(names))
    parents = open_nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("open_parent"))
    nodes = nodes.join(broadcast_if_small(parents), "parent_id", "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).select(names)
    return nodes, found.select("node_id", "conv_id")


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(node_id, sha256) of the node's conversation ids in ascending order, joined by commas.

    Ids are hashed as they stream by in order, so a list may be of any length.
    """
    ship_code(ends.sparkSession)

    def run(batches):
        digest = None
        for ids, ended in key_runs(batches, ["node_id"]):
            text = ",".join(map(str, ids["conv_id"].to_pylist()))
            if digest is None:
                digest = hashlib.sha256(text.encode())
            else:
                digest.update(f",{text}".encode())
            if ended:
                yield pa.RecordBatch.from_pydict({"node_id": [ids["node_id"][0].as_py()], "sha256": [digest.hexdigest()]})
                digest = None

    ordered = ends.select("node_id", "conv_id").repartition("node_id").sortWithinPartitions("node_id", "conv_id")
    return ordered.mapInArrow(run, "node_id binary, sha256 string")
