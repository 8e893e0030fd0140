"""Near-duplicate vectors against all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from courtline.llm import lattice_dedup


def brute_force(rows, cosine=0.95):
    """vec_id -> (links, smallest reachable id), over all pairs."""
    width = max((len(v) for _, v in rows if v), default=0)
    good = [
        (i, np.array([*v, *[0] * (width - len(v))], float))
        for i, v in rows
        if i is not None and v and None not in v and np.isfinite(v).all() and any(v)
    ]
    unit = np.array([v / np.linalg.norm(v) for _, v in good]).reshape(len(good), width)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    group = np.array([i for i, _ in good])
    while True:
        lower = np.array([min([g, *group[n]]) for g, n in zip(group, near)])
        if (lower == group).all():
            break
        group = lower
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n.sum()), int(g)) for (i, _), n, g in zip(good, near, group)}


def families(rng, dim=32):
    """Vectors of no relation, chains of neighbours, a large family of near copies, and exact copies."""
    out = [rng.normal(size=dim) for _ in range(150)]
    for base in rng.normal(size=(12, dim)):
        for step in range(6):
            base = base + rng.normal(size=dim) * 0.12
            out.append(base)
    hot = rng.normal(size=dim)
    out += [hot + rng.normal(size=dim) * 0.08 for _ in range(120)]
    out += [hot * 3, hot * 3, hot * 3]
    return [[float(np.float32(x)) for x in v] for v in out]


@pytest.mark.parametrize("block", [40, 4096])
def test_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    rows = list(enumerate(families(rng)))
    rows += [(1000, None), (1001, [0.0] * 32), (1002, [1.0, None]), (1003, [float("nan")] * 32), (1004, []), (1005, [2.0])]
    rows += [(1006, [float("inf")] + [0.0] * 31), (1007, [5.0, 0.1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<float>, node string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in lattice_dedup.near_groups(table, block=block).collect()}
    expected = brute_force(rows)
    assert got.keys() == expected.keys()
    found, links = (sum(n for n, _ in x.values()) for x in (got, expected))
    assert found >= 0.99 * links
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(got[i] != expected[i] for i in got) <= 4
    assert got[1005] == (1, 1005) and got[1000] == (0, 1000)


def test_repeated_rows_and_nothing(spark):
    schema = "vec_id long, vector array<float>"
    rows = [(1, [1.0, 2.0])] * 3 + [(None, [1.0, 2.0]), (2, [2.0, -1.0])]
    got = sorted(map(tuple, lattice_dedup.near_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, 2, 1)] * 3 + [(2, 0, 2), (None, 0, None)]
    assert lattice_dedup.near_groups(spark.createDataFrame([], schema)).count() == 0


def test_lattice_points_are_the_nearest(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(scale=1.5, size=(200, 8))
    near, other = lattice_dedup.nearest_lattice_points(x)
    for point in (near, other):
        doubled = 2 * point
        assert (doubled % 2 == (doubled % 2)[:, :1]).all() and (point.sum(axis=1) % 2 == 0).all()
    # No step to a neighbouring lattice point comes closer.
    steps = [s * np.eye(8)[i] + r * np.eye(8)[j] for i in range(8) for j in range(i) for s in (1, -1) for r in (1, -1)]
    signs = np.array([[1 if n >> k & 1 else -1 for k in range(8)] for n in range(256) if n.bit_count() % 2 == 0])
    far = ((x - near) ** 2).sum(axis=1)
    for step in [*steps, *(signs / 2)]:
        assert (((x - near - step) ** 2).sum(axis=1) >= far - 1e-9).all()


def test_recall_on_the_embeddings(spark, sf0001):
    """Shaken copies of the table's vectors at a cosine close to the bound are found."""
    vectors = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    unit = np.stack(vectors["embedding"]).astype(float)[:400]
    rng = np.random.default_rng(8)
    side = rng.normal(size=unit.shape)
    side -= (side * unit).sum(axis=1, keepdims=True) * unit
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    shaken = 0.952 * unit + np.sqrt(1 - 0.952**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate([*unit, *shaken])]
    got = lattice_dedup.near_groups(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    assert got.where("n_links > 0").count() >= 0.9 * len(rows)
