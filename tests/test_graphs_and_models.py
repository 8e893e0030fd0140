"""Graph jobs against brute force on invented graphs, sketches within their
bounds, and the point-winner model's quality bar."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from courtline.operators import graph
from courtline.plans import jobs


def _outcomes(spark, games):
    rows = [
        (dt.date(2024, 1, 1) + dt.timedelta(days=i), "T", "R32", a, b, 1, 1, a if w == 1 else b, b if w == 1 else a)
        for i, (a, b, w) in enumerate(games)
    ]
    return spark.createDataFrame(
        rows,
        "date date, tournament string, round string, player1_name string, player2_name string, "
        "last_point int, winner_side int, winner string, loser string",
    )


def test_components_on_a_long_chain(spark):
    # A path of 40 invented players plus a separate pair: labels must travel the whole path.
    names = [f"p{i:02d}" for i in range(40)]
    links = [(a, b) for a, b in zip(names, names[1:])] + [("x1", "x2")]
    df = spark.createDataFrame(links + [(b, a) for a, b in links], "src string, dst string")
    comp = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert all(comp[n] == "p00" for n in names) and comp["x1"] == comp["x2"] == "x1"


def test_pagerank_matches_linear_solve(spark):
    rnd = random.Random(3)
    players = [f"q{i}" for i in range(12)]
    games = [(rnd.choice(players), rnd.choice(players), rnd.choice([1, 2])) for _ in range(60)]
    games = [(a, b, w) for a, b, w in games if a != b]
    ranks = {r.player: r.rank for r in graph.player_pagerank(_outcomes(spark, games)).collect()}
    nodes = sorted(ranks)
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, s in games:
        winner, loser = (a, b) if s == 1 else (b, a)
        w[idx[loser], idx[winner]] += 1
    m = np.zeros((n, n))
    for u in range(n):
        m[:, u] = w[u] / w[u].sum() if w[u].sum() else 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert max(abs(ranks[p] - want[idx[p]]) for p in nodes) < 1e-9
    assert abs(sum(ranks.values()) - 1) < 1e-9


def test_elo_matches_sequential_replay(spark):
    rnd = random.Random(5)
    players = [f"e{i}" for i in range(8)] + ["solo1", "solo2"]
    games = [(rnd.choice(players[:8]), rnd.choice(players[:8]), rnd.choice([1, 2])) for _ in range(50)]
    games = [(a, b, w) for a, b, w in games if a != b] + [("solo1", "solo2", 2)]
    got = {r.player: (r.rating, r.matches) for r in graph.player_elo_ratings(_outcomes(spark, games)).collect()}
    rating, played = defaultdict(lambda: 1500.0), defaultdict(int)
    for a, b, s in games:  # rows are already in date, then tournament... order
        winner, loser = (a, b) if s == 1 else (b, a)
        e = 1 / (1 + 10 ** ((rating[loser] - rating[winner]) / 400))
        rating[winner] += 32 * (1 - e)
        rating[loser] -= 32 * (1 - e)
        played[winner] += 1
        played[loser] += 1
    assert set(got) == set(rating)
    assert all(abs(got[p][0] - rating[p]) < 1e-9 and got[p][1] == played[p] for p in rating)


def test_heavy_hitter_bounds(spark, sf0001):
    fact = jobs.star_schema_etl(spark, sf0001)
    exact = {r.rally_1st_serve: r["count"] for r in fact.where("rally_1st_serve IS NOT NULL").groupBy("rally_1st_serve").count().collect()}
    n = sum(exact.values())
    got = {r.code: r.estimated_count for r in jobs.approx_first_serve_code_heavy_hitters(spark, sf0001).collect()}
    assert {c for c, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_distinct_and_quantile_sketches(spark, sf0001):
    cleaned = jobs.raw_ingestion(spark, sf0001)
    for r in jobs.approx_distinct_players_by_year(spark, sf0001).collect():
        exact = (
            cleaned.where(f"year(date) = {r.year}")
            .selectExpr("explode(array(player1_name, player2_name)) AS p")
            .where("p IS NOT NULL").distinct().count()
        )
        assert abs(r.players_estimate - exact) <= 0.05 * exact
    summary = jobs.match_summary(spark, sf0001)
    for r in jobs.approx_points_per_match_quantiles(spark, sf0001).collect():
        pts = sorted(x.points for x in summary.where(f"year(date) = {r.year}").collect())
        m = len(pts)
        assert m == r.matches
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert any(abs(i + 1 - q * m) <= 0.01 * m + 1 for i, x in enumerate(pts) if x == v)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_point_winner_model_quality(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    scored = jobs.point_winner_model(spark, d)
    assert scored.where("p_server_win < 0 OR p_server_win > 1 OR p_server_win IS NULL").count() == 0
    m = jobs.point_winner_model_metrics(spark, d)
    assert m["log_loss"] <= 0.98 * m["base_log_loss"] and m["auc"] >= 0.55


def test_style_clusters_cover_each_player_once(spark, sf0001):
    rows = jobs.player_style_clusters(spark, sf0001).collect()
    assert len({r.player for r in rows}) == len(rows)
    assert all(0 <= r.ace_rate <= 1 and 0 <= r.approach_rate <= 1 for r in rows)
