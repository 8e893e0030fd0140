"""Operators that relate rows to each other. All texts here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from courtline.llm import line_dedup, packing, topk_search
from courtline.llm.tokens import encoding, vocabulary_path


def one_edit(a, b):
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :])


def passages(lines, at):
    """The short line ``at`` with enough lines before and after it; at an end of the text the other side's passage."""
    filled = [i for i, line in enumerate(lines) if line.strip()]
    k, found = filled.index(at), []
    for side, near in (("before", filled[k::-1]), ("after", filled[k:])):
        text = ""
        for i in near:
            text += lines[i] + "\n"
            if len(text) >= line_dedup.MIN_CHARS:
                found.append((side, text))
                break
    before, after = (found[0], found[-1]) if found else [("all", k, *(lines[i] for i in filled))] * 2
    return [("first", before), ("second", after)]


def test_lines_equal_brute_force(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choices("abc é", k=rng.randint(18, 60))) for _ in range(40)]
    texts = [None, "", "short\nshort"]
    for _ in range(80):
        chosen = []
        for line in rng.choices(lines, k=rng.randint(1, 6)):
            at, kind = rng.randrange(len(line)), rng.randrange(6)
            chosen.append(line[:at] + ["", "x", "yz"][kind] + line[at + 1 :] if kind < 3 else line)
        texts.append("\n".join([*chosen, "short"]))
    texts += ["a\nb", "short\nshort", "b\na\n", "a\nb"]
    poem = [rng.choice(["sun", "moon", "rain", "tall tree", " ", ""]) for _ in range(30)]
    texts += ["\n".join(poem), "\n".join(["my copy", *poem[5:20], "ends"]), "\n".join(poem), "moon\nrain"]
    seen, seen_passages, expected = [], set(), {}
    for i, text in enumerate(texts):
        kept = []
        lines_here = (text or "").split("\n")
        for at, line in enumerate(lines_here):
            if len(line) < line_dedup.MIN_CHARS:
                mine = passages(lines_here, at) if line.strip() else []
                if not seen_passages.intersection(mine):
                    kept.append(line)
                seen_passages.update(mine)
            elif not any(one_edit(line, other) for other in seen):
                kept.append(line)
            seen += [line] if len(line) >= line_dedup.MIN_CHARS else []
        expected[i] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, removed_lines int")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == expected


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-30, 30, (700, 8))
    vectors[100:300] = vectors[100]  # many equal candidates
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (None, [1] * 8), (9001, [5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk_search.top_scores(table.where("vec_id % 50 = 0"), table, 20).collect()
    ids = np.append(np.arange(700), 9001)
    padded = np.vstack([vectors, [5] + [0] * 7])
    expected = set()
    for q in range(0, 700, 50):
        scores = padded @ padded[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:20]
        expected |= {(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in got if r["query_id"] != 9000} == expected
    assert topk_search.top_scores(table.limit(0), table).count() == 0


def test_packing_keeps_every_token_and_wastes_little(spark):
    rng = random.Random(6)
    texts = [None, "", "a"] + [" ".join(rng.choices(["red", "blue", "sun"], k=rng.randint(1, 900))) for _ in range(150)]
    texts += ["red " * 3000] * 2
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    size = packing.SEQUENCE_TOKENS
    rows = [r.asDict() for r in packing.packed_documents(docs).collect()]
    encode = encoding(vocabulary_path()).encode
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["start"] for r in mine] == [sum(x["length"] for x in mine[:k]) for k in range(len(mine))]
        assert sum(r["length"] for r in mine) == len(encode(text or "")) + 1
        assert all(r["length"] == size for r in mine[1:])
    used = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(used.values()) <= size
    assert len(used) <= -(-sum(used.values()) // size) + 1


def test_packing_nothing(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 7])
def test_packing_compares_whole_solutions(n):
    # Filling up the first sequence without waste (512 + 256 + 256) costs a sequence later.
    histogram, used = {512: n, 426: 3 * n, 341: 2 * n, 256: 2 * n}, Counter()
    places = packing.completed_bins(histogram)
    for length, count in histogram.items():
        rows = places[places[:, 0] == length]
        for number in range(count):
            _, first, sequence, _ = rows[np.searchsorted(rows[:, 1], number, "right") - 1]
            used[sequence + number - first] += length
    assert max(used.values()) <= packing.SEQUENCE_TOKENS
    assert len(used) == 3 * n
