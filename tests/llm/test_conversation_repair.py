"""Conversation repair against every possible edit string. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from courtline.llm.conversation_repair import Repair, repair_reports, repaired_turns

SPACE = " \t\n\x0b\f\r"
REPORTED = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        ends = text.rstrip(SPACE)[-1:]
        out.append("blank" if not ends else "duplicate" if (role, text) in seen else "" if ends in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, edits, repaired turns) by trying all edits of every turn with up to two inserts before each."""
    found = []
    choices = [["", "I", "II"], *[[i + e for i in ("", "I", "II") for e in "KRD"]] * len(rows)]
    for last, *steps in itertools.product(*choices):
        cost, out, at = 0, [], 0
        for letter in "".join(steps) + last:
            if letter == "I":
                out.append((None, ""))
                cost += 3
                continue
            fault = faults(rows)[at]
            role, text = rows[at]
            at += 1
            if letter == "D":
                cost += 4
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += 3 * (fault == "truncated") + 3 * (letter == "R")
            out.append((None if letter == "R" else role, text))
        else:
            # Inserted turns and new roles take what the pattern needs at their place.
            shift = bool(out) and out[0][0] is not None and out[0][0].startswith("s")
            named = [(("user", "assistant")[(i - shift) % 2] if r is None else r, t) for i, (r, t) in enumerate(out)]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in named)):
                found.append((cost, "".join(steps) + last, named))
    return min(found)


def test_repairs_equal_trying_everything(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "cut", "", " \t", "Why? ", "é."]
    roles = ["system", "user", "user", "assistant", "assistant", "", "tool"]
    conversations = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for i in range(150)}
    rows = [(c, 2 * n, role, text, 0) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    reports = {r["conv_id"]: tuple(r[c] for c in REPORTED) for r in repair_reports(table).collect()}
    repaired = {}
    for r in sorted(repaired_turns(table).collect(), key=lambda r: (r["conv_id"], r["position"])):
        repaired.setdefault(r["conv_id"], []).append((r["edit"], r["role"], r["text"]))
    assert len(reports) == len(conversations)
    for c, turns in conversations.items():
        cost, audit, named = cheapest(turns)
        found = faults(turns)
        initials = [role[:1] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in named).encode()).hexdigest()
        counts = [found.count(name) for name in ("blank", "duplicate", "truncated")]
        assert reports[c] == (len(turns) - 1, *counts, illegal, cost, audit, digest), turns
        assert "".join(e for e, _, _ in repaired[c]) == audit
        assert [(r, t) for e, r, t in repaired[c] if e != "D"] == named


def test_sound_conversations_leave_memory():
    repair, kept = Repair(), []
    for n in range(20_000):
        kept += repair.read("user" if n % 2 == 0 else "assistant", f"Turn {n}.", 0)
        assert n + 1 - len(kept) <= 4
    assert len(kept + repair.finish()) == 20_000 and repair.cost == 0


def test_long_ties_take_the_first_letters():
    # Any of the turns could be the one that gets an answer inserted.
    repair = Repair()
    edits = [e for _ in range(3001) for e in repair.read("user", "Hello.", 0)] + repair.finish()
    assert repair.cost == 3 * 1501
    assert "".join(letter for letter, _, _ in edits) == "KI" + "KR" * 1500


def test_nulls_repeats_and_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (4, None, None, "Hi."), (5, 1, "user", "Hi."), (5, 1, "user", "Hi."), (5, 2, "assistant", "Yes.")]
    got = {r["conv_id"]: (r["gaps"], r["duplicate"], r["cost"], r["audit"]) for r in repair_reports(spark.createDataFrame(rows, schema)).collect()}
    assert got == {4: (0, 0, 4, "D"), 5: (0, 1, 4, "KDK")}
    assert repair_reports(spark.createDataFrame([], schema)).count() == 0
    assert repaired_turns(spark.createDataFrame([], schema)).count() == 0
