"""Shots, rally lengths and players' form, against plain Python over the written tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from courtline.operators.matches import match_outcomes
from courtline.operators.serving import SHOT_LETTERS
from courtline.operators.shots import ENDINGS, shot_fact
from courtline.plans import jobs

FOLDERS = ["sf0.001", "odd"]
CODES = ["", "4", "4*", "5+", "6+f1b2*", "4f+v12#", "4f++s", "+f3", "4F2b!", "0x", "4fr12b3n@", "4f2b3"]


def plain_shots(code, server):
    """(number, hitter, shot, digits, approach, ending) read character by character."""
    shots = [["serve", code[0], code[1:2] == "+"]]
    for at, letter in enumerate(code):
        if at and letter in SHOT_LETTERS:
            digits = ""
            while code[at + 1 + len(digits) : at + 2 + len(digits)] in tuple("0123456789"):
                digits += code[at + 1 + len(digits)]
            shots.append([letter, digits, code[at - 1] == "+" and at != 2])
    for number, shot in enumerate(shots, 1):
        hitter = None if server not in (1, 2) else server if number % 2 else 3 - server
        ending = code[-1] if number == len(shots) and code[-1] in ENDINGS else None
        yield (number, hitter, *shot, ending)


def shots_of(rows):
    return Counter(
        (r["match_key"], r["year"], r["round_group"], r["point_id"], serve, *shot)
        for r in rows
        for serve, code in ((1, r["rally_1st_serve"]), (2, r["rally_2nd_serve"]))
        if code
        for shot in plain_shots(code, r["server_id"])
    )


def test_shots_of_odd_codes(spark):
    """All codes are made up for the test."""
    rows = [("k", 2023, "Late Round", i, s, a, b) for i, a in enumerate(CODES) for s, b in ((1, None), (2, "4f*"), (None, ""), (3, a))]
    schema = "match_key string, year int, round_group string, point_id int, server_id int, rally_1st_serve string, rally_2nd_serve string"
    fact = spark.createDataFrame(rows, schema)
    assert Counter(map(tuple, shot_fact(fact).collect())) == shots_of(fact.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_shot_table_equals_plain_reading(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert Counter(map(tuple, jobs.shot_fact_build(spark, data_dir).collect())) == shots_of(
        jobs.star_schema_etl(spark, data_dir).collect()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_rally_lengths_equal_plain_count(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = defaultdict(Counter)
    for r in jobs.raw_ingestion(spark, data_dir).collect():
        code = r["first_serve"] if r["second_serve"] is None else r["second_serve"]
        kind = "short" if 1 + sum(c in SHOT_LETTERS for c in (code or "")[1:]) <= 4 else "long"
        for side in (1, 2):
            if code and r[f"player{side}_name"] is not None:
                count = expected[r[f"player{side}_name"], r["date"].year]
                count[f"{kind}_points"] += 1
                count[f"{kind}_won"] += r["pt_winner"] == side
    got = {(r["player"], r["year"]): r for r in jobs.rally_length_by_player(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for key, r in got.items():
        for kind in ("short", "long"):
            points, won = expected[key][f"{kind}_points"], expected[key][f"{kind}_won"]
            pct = pytest.approx(won / points * 100) if points else None
            assert (r[f"{kind}_points"], r[f"{kind}_won"], r[f"{kind}_won_pct"]) == (points, won, pct)


@pytest.mark.parametrize("folder", FOLDERS)
def test_form_sees_only_the_year_before(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    cleaned = jobs.raw_ingestion(spark, data_dir)
    match = ("date", "tournament", "round", "player1_name", "player2_name")
    served = defaultdict(Counter)
    for r in cleaned.collect():
        served[tuple(r[c] for c in match)][r["svr"], r["pt_winner"] == r["svr"]] += 1
    seen = defaultdict(list)
    outcomes = [(tuple(r[c] for c in match), r["winner_side"]) for r in match_outcomes(cleaned).collect()]
    for key, winner in outcomes:
        for side in (1, 2):
            held, lost = served[key][side, True], served[key][side, False]
            seen[key[2 + side]].append((key[0], winner == side, held + lost, held))
    expected = {}
    for key, _ in outcomes:
        for side in (1, 2):
            earlier = [a for a in seen[key[2 + side]] if 1 <= (key[0] - a[0]).days <= 364]
            wins, points, held = (sum(a[i] for a in earlier) for i in (1, 2, 3))
            last = min(((key[0] - a[0]).days for a in earlier), default=None)
            pct = pytest.approx(held / points * 100) if points else None
            expected[*key, side] = (key[2 + side], len(earlier), wins, points, held, pct, last)
    got = {tuple(r[:6]): tuple(r[6:]) for r in jobs.player_form_before_match(spark, data_dir).collect()}
    assert got == expected
