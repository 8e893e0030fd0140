"""The conversation trie against a plain one. All conversations are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from courtline.llm import prefix_trie


def plain_trie(conversations):
    """(smallest id, depth) -> the node's numbers, from every beginning of every conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(turns[depth - 1])
        ends[tuple(turns)].append(conv_id)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not children[n] for n in below)
        parent = min(members[node[:-1]]) if node else None
        ended = ends.get(node, [])
        out[min(ids), len(node)] = (parent, len(ids), len(children[node]), leaves, saved, len(ended), min(ended, default=None))
    return out


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_plain_one(spark, shard):
    rng = random.Random(2)
    lines = [("user", "hi there"), ("assistant", "yes"), ("user", ""), ("", " a  b c\t"), ("user", "yes")]
    conversations = {i: [rng.choice(lines) for _ in range(rng.randint(0, 5))] for i in range(120)}
    for i in range(200, 260):  # one long opening that half of the conversations share
        conversations[i] = [lines[0]] * 30 + [rng.choice(lines) for _ in range(rng.randint(0, 2))]
    rows = [(c, n, *turn, "x") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rows = [(c, n or None, role or None, text or None, x) for c, n, role, text, x in rows] + [(None, 1, "user", "hi", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    # Small tables would end up in one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(shard > 3).lower())
    try:
        nodes, ends = prefix_trie.prefix_trie(turns, ids, shard)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    columns = ["parent_conv_id", *prefix_trie.SUMS, "first_end"]
    got = nodes.collect()
    assert {(r["conv_id"], r["depth"]): tuple(r[c] for c in columns) for r in got} == plain_trie(conversations)
    assert len(got) == len({r["node_id"] for r in got})
    assert ends.count() == len(conversations)


def test_digests_of_id_lists(spark):
    import hashlib

    rows = [(b"a", i) for i in (10, 9, 2, 111)] + [(b"b", -5)]
    got = prefix_trie.id_list_digests(spark.createDataFrame(rows, "node_id binary, conv_id long")).collect()
    expected = {b"a": "2,9,10,111", b"b": "-5"}
    assert {bytes(r[0]): r[1] for r in got} == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in expected.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [t.count() for t in prefix_trie.prefix_trie(turns)] == [0, 0]
