"""A hand-made delivery that pins the cleaning and report semantics.

All rows are invented for the test; the header uses the charting project's own
column names, which the typed reader ignores because it binds by position.
"""

from __future__ import annotations

import pytest

from courtline.operators import metrics
from courtline.operators.cleaning import clean_points, drop_incomplete, parse_points
from courtline.operators.star import build_dim_match, build_dim_player, build_fact
from courtline.sources.files import read_delivery_csv, read_delivery_text_csv

EDGE_CSV = """match_id,Pt,Set1,Set2,Gm1,Gm2,Pts,Gm#,Tbset,Svr,1st,2nd,Notes,PtWinner
20220710-M-Alpha-F-Ann-Bo,1,0,0,0,0,0-0,1,t,1,4*,,,1
20220710-M-Alpha-F-Ann-Bo,1,0,0,0,0,0-0,1,t,1,4*,,"let, replayed",1
20220710-M-Alpha-F-Ann-Bo,2,0,0,0,0,15-0,1,t,1,6f1b2*,,,2
20220710-M-Alpha-F-Ann-Bo,3,0,0,0,0,15-15,1,t,1,4+f2v1*,,,1
20220710-M-Alpha-F-Ann-Bo,4,0,0,0,0,30-15,1,t,1,4+n,5f2v1@,,2
20220710-M-Alpha-F-Ann-Bo,5,0,0,1,0,0-0,2,t,2,6n,4+b2k1*,,2
20220710-M-Alpha-F-Ann-Bo,6,0,0,1,0,0-15,2,t,2,4f1+b2z3#,,,2
20220705-M-Alpha-QF-Ann-Cy,1,0,0,0,0,0-0,1,t,1,4d,5f2b1@,,2
20220705-M-Alpha-Q-Bo-Di,bad,0,0,0,0,0-0,1,t,1,,,,1
20230301-M-Beta-RR-Cy-Di,1,0,0,0,0,0-0,1,t,2,5+b3n@,,,1
20230301-M-Beta-SF-Cy-Di,2,0,0,0,0,0-0,1,t,1,5*,,,1
20230302-M-Beta-R16-Eva-Lu-Ann,1,0,0,0,0,0-0,1,t,1,6*,,,1
20230303-M-Beta-R32,1,0,0,0,0,0-0,1,t,1,4*,,,1
20231345-M-Beta-F-Ann-Bo,1,0,0,0,0,0-0,1,t,1,4*,,,1
20230304-M,1,0,0,0,0,0-0,1,t,1,4*,,,1
20220710-M-Alpha-F-Ann-Bo,7,0,0,1,0,0-30,2,t,2,4*,,,
,1,0,0,0,0,0-0,1,t,1,4*,,,1
20200101-M-Gamma-R64-Ann-Bo,1,0,0,0,0,0-0,1,t,1,4*,,,1
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "delivery.csv"
    path.write_text(EDGE_CSV)
    raw = read_delivery_csv(spark, str(path))
    cleaned = clean_points(raw).cache()
    dim_match = build_dim_match(cleaned).cache()
    fact = build_fact(cleaned, dim_match).cache()
    return {
        "raw": raw,
        "text": read_delivery_text_csv(spark, str(path)),
        "cleaned": cleaned,
        "dim_match": dim_match,
        "dim_player": build_dim_player(cleaned),
        "fact": fact,
    }


def test_stage_counts(edge):
    assert edge["raw"].count() == 18
    assert drop_incomplete(parse_points(edge["raw"])).count() == 14
    assert edge["cleaned"].count() == 13
    assert edge["dim_match"].count() == 8
    assert edge["dim_match"].select("match_key").distinct().count() == 7
    assert edge["dim_player"].count() == 7
    assert edge["fact"].count() == 14
    assert edge["fact"].select("year", "round_group").distinct().count() == 5


def test_null_name_reaches_dimensions_not_fact(edge):
    names = {r.player_name for r in edge["dim_player"].collect()}
    assert None in names and {"Eva", "Lu"} <= names
    ids = [r.player_id for r in edge["dim_player"].collect()]
    assert len(set(ids)) == len(ids)


def _by_year(df, col):
    return {r.year: r[col] for r in df.collect()}


def test_yearly_entries(edge):
    fact = edge["fact"]
    assert _by_year(metrics.points_per_year(fact), "points") == {2021: 0, 2022: 8, 2023: 5, 2024: 0, 2025: 0}
    assert _by_year(metrics.aces_per_year(fact), "aces")[2022] == 3
    assert _by_year(metrics.late_round_points_per_year(fact), "points")[2022] == 7
    sv = {r.year: (r.numerator, r.denominator, r.rate_pct) for r in metrics.serve_volley_rate_per_year(fact).collect()}
    assert sv[2022][:2] == (2, 3) and sv[2023] == (0, 2, 0.0) and sv[2021] == (0, 0, None)
    ss = {r.year: (r.numerator, r.denominator) for r in metrics.second_serve_error_rate_late(fact).collect()}
    assert ss[2022] == (1, 2) and ss[2023] == (0, 0)
    side1 = {(r.year, r.round_group): (r.numerator, r.denominator) for r in metrics.approach_rate_by_round_group(fact).collect()}
    server = {(r.year, r.round_group): r.numerator for r in metrics.approach_rate_server_wins(fact).collect()}
    assert side1[(2022, "Late Round")] == (1, 3) and server[(2022, "Late Round")] == 2
    assert side1[(2023, "Early Round")] == (1, 1) and server[(2023, "Early Round")] == 0
    assert side1[(2022, "Early Round")] == (0, 0)
    report = metrics.yearly_report(fact)
    assert report.count() == 35
    assert report.where("rate_pct IS NULL AND query IN ('Q4','Q5','Q6') AND points > 0").count() == 0


def test_raw_counts(edge):
    raw = {(r.year, r.query, r.scope): r.raw_count for r in metrics.raw_counts(edge["text"]).collect()}
    assert [raw[(2022, q, s)] for q, s in [("Q1", "All Rounds"), ("Q2", "All Rounds"), ("Q4", "All Rounds"), ("Q5", "Late Round")]] == [10, 5, 2, 2]
    assert [raw[(2023, q, s)] for q, s in [("Q1", "All Rounds"), ("Q2", "All Rounds"), ("Q4", "All Rounds"), ("Q5", "Late Round")]] == [6, 5, 0, 0]
    assert raw[(2022, "Q3", "Late Round")] == raw[(2022, "Q1", "All Rounds")]
    assert raw[(2024, "Q1", "All Rounds")] == 0
