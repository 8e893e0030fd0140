"""The version history and what builds on it, against plain Python over the same rows."""

from __future__ import annotations

import re

import duckdb
import pytest
from courtline.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def integer(text):
    """A 32-bit integer written as text, or None."""
    text = (text or "").strip()
    return int(text) if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31 else None


def delivered(data_root, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.sql(f"select delivered_at::timestamp as at, * from '{data_root}/{folder}/point_deliveries.parquet' order by row_seq")
    return [dict(zip(rows.columns, r)) for r in rows.fetchall()]


def as_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


def following_score(p):
    """(set1, set2, gm1, gm2, points of side 1, of side 2) after a point, or None if its score is impossible."""
    winner, server = integer(p["pt_winner"]) - 1, integer(p["svr"]) - 1
    parts = p["pts"].split("-") if p["pts"] else []
    if len(parts) != 2:
        return None
    score = parts if server == 0 else parts[::-1]
    sets, games = [integer(p["set1"]), integer(p["set2"])], [integer(p["gm1"]), integer(p["gm2"])]
    mine, other = score[winner], score[1 - winner]
    tiebreak = games == [6, 6] and p["tbset"] == "1"
    if tiebreak:
        if not (mine.isdecimal() and other.isdecimal()):
            return None
        a, b = int(mine), int(other)
        if max(a, b) > 6 and abs(a - b) > 1:
            return None
        won, after = a + 1 >= 7 and a + 1 - b >= 2, (str(a + 1), other)
    else:
        steps = {(a, b): (c, b) for a, c in (("0", "15"), ("15", "30"), ("30", "40")) for b in ("0", "15", "30", "40")}
        steps |= {("40", "40"): ("AD", "40"), ("40", "AD"): ("40", "40")}
        ends = [("40", "0"), ("40", "15"), ("40", "30"), ("AD", "40")]
        won, after = (mine, other) in ends, steps.get((mine, other))
        if not won and after is None:
            return None
    if won:
        after = ("0", "0")
        games[winner] += 1
        if tiebreak or (max(games) >= 6 and abs(games[0] - games[1]) >= 2):
            sets[winner] += 1
            games = [0, 0]
    return (*sets, *games, *(after if winner == 0 else after[::-1]))


def test_forecast_beats_a_constant(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    report = jobs.match_win_probability_metrics(spark, data_dir)
    assert report["matches"] >= 100 and report["log_loss"] <= 0.92 * report["base_log_loss"]
    scored = jobs.match_win_probability(spark, data_dir)
    current = jobs.loaded_history(spark, data_dir).current().where("match_id rlike '^202[4-9]'")
    assert scored.count() == scored.dropDuplicates(["match_id", "pt"]).count() == scored.join(current, ["match_id", "pt"]).count()
    assert scored.where("p_side1_wins between 0 and 1").count() == scored.count()
