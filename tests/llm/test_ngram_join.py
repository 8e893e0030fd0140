import random
import re

import numpy as np
import pytest

from courtline.llm import ngram_join, text


def expected_groups(rows):
    """Brute force over all pairs."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(doc, smallest.get(root(i), doc))
    return sorted((doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows))


def random_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(3000)]
    passage = rng.choices(vocabulary, k=40)
    texts = ["", None, "  \n", "one", "ONE", "one two three four", "One two three  four", "a b c d e", "a b c d e f"]
    for family in range(6):
        base = rng.choices(vocabulary, k=rng.choice([12, 60, 150]))
        for _ in range([70, 9, 7, 3, 2, 12][family]):
            words = list(base)
            for _ in range(rng.randint(0, len(words) // 30 + 1)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    for _ in range(120):
        words = rng.choices(vocabulary, k=rng.randint(1, 90))
        texts.append(" ".join(words + passage if rng.random() < 0.6 else words))
    texts += texts[10:14]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,frequent,pivots", [(1, 50, 4), (2, 5, 1), (3, 10**9, 1)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, frequent, pivots):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "PIVOTS", pivots)
    rows = random_rows(seed)
    # A column of the caller's own with a name the join uses itself.
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, ngram_join.similarity_groups(docs).collect())) == expected_groups(rows)


@pytest.mark.parametrize("near,long_list", [(0.75, 50), (0.75, 5), (0.3, 5), (0.0, 5)])
def test_one_large_group_on_the_edge_of_linking(spark, monkeypatch, near, long_list):
    """Texts that keep most lines of one passage: many are about as near to each other as a link asks for."""
    monkeypatch.setattr(ngram_join, "NEAR", near)
    monkeypatch.setattr(ngram_join, "LONG_LIST", long_list)
    rng = random.Random(7)
    lines = [[f"v{rng.randrange(900)}" for _ in range(8)] for _ in range(12)]
    rows = []
    for i in range(260):
        words = [w for line in lines if rng.random() < 0.85 for w in line]
        rows.append((i, " ".join(words + [f"own{i}x{k}" for k in range(rng.randint(0, 14))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = expected_groups(rows)
    assert 20 < len({group for _, _, group in expected}) < 240
    assert sorted(map(tuple, ngram_join.similarity_groups(docs).collect())) == expected


def test_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(5)
    for shared, left, right in [(0, 1, 1), (7, 0, 2), (300, 40, 9), (900, 0, 200), (0, 700, 600), (50, 2000, 3)]:
        values = rng.integers(0, 1 << 63, shared + left + right).astype(np.uint64)
        a, b = values[: shared + left], np.concatenate([values[:shared], values[shared + left :]])
        least = ngram_join.least_difference(ngram_join.sketch(a), ngram_join.sketch(b))
        assert least <= left + right
        assert shared or min(left, right) < 100 or least > (left + right) / 4


def test_texts_that_share_only_a_passage_are_compared_with_one_pivot_at_most(spark, monkeypatch):
    sizes = {}

    def measured(df, name, write=ngram_join.scratch_table):
        table = write(df, name)
        sizes[name] = sizes.get(name, 0) + table.count()
        return table

    monkeypatch.setattr(ngram_join, "scratch_table", measured)
    rows = [(i, " ".join([f"p{k}" for k in range(60)] + [f"own{i}x{k}" for k in range(240)])) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similarity_groups(docs).collect())) == expected_groups(rows)
    assert sizes["compared-sets"] < len(rows)


def test_only_the_result_stays_on_disk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(text, "work_root", lambda spark, *parts: "/".join([str(tmp_path), *parts]))
    rows = [(i, " ".join(f"w{k}" for k in range(i % 2, 60))) for i in range(8)]
    found = ngram_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [p.name.rsplit("-", 1)[0] for p in (tmp_path / "scratch").iterdir()] == ["labelled-documents"]
    assert {r.component_id for r in found.collect()} == {0}


def test_empty_table(spark):
    assert ngram_join.similarity_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "c"), (None, "d")], "doc_id long, text string")
    got = ngram_join.similarity_groups(docs).collect()
    assert sorted(map(str, map(tuple, got))) == ["(4, 1, 4)", "(4, 1, 4)", "(None, 1, 4)", "(None, 1, None)"]
