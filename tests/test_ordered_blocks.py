"""Running tallies and streaks are computed in blocks of point numbers; with a
tiny block size every match spans many blocks, and the results must equal a
brute-force computation over the same invented rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from courtline.operators.matches import longest_point_streaks, running_points_won
from courtline.schemas import CLEANED_COLUMNS

SCHEMA = (
    "point_id int, set1 int, set2 int, gm1 int, gm2 int, pts string, gm_num int, svr int, first_serve string, "
    "second_serve string, pt_winner int, date date, tournament string, round string, player1_name string, "
    "player2_name string"
)


def _rows():
    rnd = random.Random(7)
    matches = [
        (dt.date(2023, 6, 14), "T", "RR", "A", "B"),
        (dt.date(2023, 6, 14), "T", "F", "A", "B"),
        (dt.date(2024, 1, 1), "U", None, None, "C"),
        (dt.date(2024, 1, 2), "U", "SF", "D", "E"),
    ]
    rows = []
    for i, m in enumerate(matches):
        n = [60, 9, 25, 40][i]
        for pid in range(1, n + 1):
            if pid % 11 == 0:
                continue  # a gap in numbering
            w = rnd.choice([1, 2]) if i != 3 else (1 if pid < 30 else 2)
            rows.append((pid, 0, 0, 0, 0, "0-0", 1, 1, "4*", None, w, *m))
        rows.append((5, 0, 0, 0, 0, "15-0", 1, 1, "5*", None, 2, *matches[0]))  # conflicting repeat
        rows.append((None, 0, 0, 0, 0, "0-0", 1, 1, "4*", None, 1, *m))  # no point number
        rows.append((-3, 0, 0, 0, 0, "0-0", 1, 1, "4*", None, 1, *m))  # negative number
    return rows


@pytest.fixture(scope="module")
def cleaned(spark):
    return spark.createDataFrame(_rows(), SCHEMA).select(*CLEANED_COLUMNS)


def _key(r):
    return (r["date"], r["tournament"], r["round"], r["player1_name"], r["player2_name"])


def test_running_tally_matches_brute_force(cleaned):
    rows = [r.asDict() for r in cleaned.collect() if r.point_id is not None]
    want = {}
    for r in rows:
        same = [o for o in rows if _key(o) == _key(r) and o["point_id"] <= r["point_id"]]
        want.setdefault((_key(r), r["point_id"], r["pt_winner"]), []).append(
            (sum(o["pt_winner"] == 1 for o in same), sum(o["pt_winner"] == 2 for o in same))
        )
    got = {}
    for r in running_points_won(cleaned, block_size=4).collect():
        got.setdefault((_key(r), r.point_id, r.pt_winner), []).append((r.side1_won_so_far, r.side2_won_so_far))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def _longest(seq, side):
    best = cur = 0
    for w in seq:
        cur = cur + 1 if w == side else 0
        best = max(best, cur)
    return best


def test_streaks_match_brute_force(cleaned):
    rows = [r.asDict() for r in cleaned.collect() if r.point_id is not None and r.pt_winner in (1, 2)]
    by_match = {}
    for r in rows:
        by_match.setdefault(_key(r), set()).add((r["point_id"], r["pt_winner"]))
    want = {}
    for k, entries in by_match.items():
        ids = [p for p, _ in entries]
        if len(ids) != len(set(ids)):
            continue
        seq = [w for _, w in sorted(entries)]
        want[k] = (_longest(seq, 1), _longest(seq, 2))
    for size in (3, 1 << 16):
        got = {_key(r): (r.side1_longest, r.side2_longest) for r in longest_point_streaks(cleaned, size).collect()}
        assert got == want


def test_streaks_and_tallies_run_without_python(cleaned):
    for result in (longest_point_streaks(cleaned), running_points_won(cleaned)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "Pandas" not in plan and "Arrow" not in plan and "Python" not in plan
