"""Cheapest repair of conversation structure by a Viterbi search with coalescing survivors.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Every turn is kept, given another role or deleted, and empty
turns can be inserted; each edit has a cost. Of equally cheap repairs, the one
whose edit letters come first in the alphabet is taken.

The search reads a conversation turn by turn and keeps the best repair so far
for each state of the pattern. These survivors are the tips of a tree of back
pointers. Branches that no survivor stands on are taken off, and once all
survivors share the first edits, these are final and leave memory. Equally
cheap survivors are compared by all their edits: as they are read, survivors
carry their rank in the order of their complete edit strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.streams import key_runs
from courtline.session import ship_code

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\x0b\f\r"
LEGAL = {"su", "ua", "au"}

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
# Inserts that complete a conversation in each state.
CLOSING = ["", "II", "I", ""]
# How much more the rest of a repair can cost from one state (row) than from another (column), whatever follows.
MOST_EXTRA = [[0, 0, 3, 0], [6, 0, 3, 6], [7, 3, 0, 3], [4, 0, 3, 0]]
SOUND, CUT_OFF, MUST_GO = 0, 1, 2


def _wanted(state: int) -> str:
    """The role that an inserted turn, or one given another role, takes."""
    return "a" if state == 2 else "u"


def _moves(role: str, fault: int) -> list[tuple[int, str, int, int]]:
    """(state before, edits, state after, cost) of every way past one turn."""
    found = [(state, "D", state, DELETE) for state in range(4)]
    if fault == MUST_GO:
        return found
    extra = TRUNCATED if fault == CUT_OFF else 0
    for state in range(4):
        for edits, at in (("", state), ("I", NEXT[state, _wanted(state)])):
            cost = extra + INSERT * len(edits)
            if (at, role) in NEXT:
                found.append((state, edits + "K", NEXT[at, role], cost))
            found.append((state, edits + "R", NEXT[at, _wanted(at)], cost + REROLE))
    return found


MOVES = {(role, fault): _moves(role, fault) for role in ("s", "u", "a", "") for fault in (SOUND, CUT_OFF, MUST_GO)}


class _Step:
    """The edits at one turn; ``after`` holds the steps that build on it."""

    __slots__ = ("edits", "turn", "before", "after")

    def __init__(self, edits: str, turn: tuple[str, str] | None, before: _Step | None) -> None:
        self.edits, self.turn, self.before, self.after = edits, turn, before, []


class Repair:
    """Repairs one conversation; ``read`` and ``finish`` return the edits that
    have become final, as (letter, role, text)."""

    def __init__(self) -> None:
        self.root = _Step("", None, None)
        # Per state: cost, rank among the survivors' complete edit strings, last step.
        self.survivors = {0: (0, 0, self.root)}
        self.state = 0
        self.cost = 0

    def read(self, role: str, text: str, fault: int) -> list[tuple[str, str, str]]:
        best: dict[int, tuple[int, int, str, _Step]] = {}
        kind = role[:1] if role[:1] in ("s", "u", "a") else ""
        for state, edits, to, cost in MOVES[kind, fault]:
            if state in self.survivors:
                before, rank, step = self.survivors[state]
                way = (before + cost, rank, edits, step)
                if to not in best or way[:3] < best[to][:3]:
                    best[to] = way
        # No edit string continues another at this point, so the order of the longer strings follows.
        order = {to: i for i, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
        old = [step for _, _, step in self.survivors.values()]
        self.survivors = {}
        for to, (cost, _, edits, step) in best.items():
            beaten = any(
                (other[0] + MOST_EXTRA[state][to], order[state]) < (cost, order[to])
                for state, other in best.items()
                if state != to
            )
            if not beaten:
                new = _Step(edits, (role, text), step)
                step.after.append(new)
                self.survivors[to] = (cost, order[to], new)
        for step in old:
            while not step.after and step.before is not None:
                step.before.after.remove(step)
                step.before, step = None, step.before
        return self._final()

    def _final(self) -> list[tuple[str, str, str]]:
        out = []
        while len(self.root.after) == 1:
            self.root = self.root.after[0]
            self.root.before = None
            out += self._edited(self.root.edits, *self.root.turn)
        return out

    def _edited(self, edits: str, role: str = "", text: str = "") -> Iterator[tuple[str, str, str]]:
        for letter in edits:
            if letter in "IR":
                wanted = _wanted(self.state)
                yield letter, "assistant" if wanted == "a" else "user", text if letter == "R" else ""
            else:
                wanted = role[:1]
                yield letter, role, text
            if letter != "D":
                self.state = NEXT[self.state, wanted]

    def finish(self) -> list[tuple[str, str, str]]:
        def total(state: int) -> tuple[int, int]:
            cost, rank, _ = self.survivors[state]
            return cost + INSERT * len(CLOSING[state]), rank

        state = min(self.survivors, key=total)
        self.cost = total(state)[0]
        steps, step = [], self.survivors[state][2]
        while step is not self.root:
            steps.append(step)
            step = step.before
        out = [edit for step in reversed(steps) for edit in self._edited(step.edits, *step.turn)]
        return out + list(self._edited(CLOSING[state]))


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with their first fault, each conversation in order in one partition.

    ``fault`` is ``blank``, ``duplicate`` (role and text stand earlier in the
    conversation), ``truncated`` (no full stop, exclamation or question mark at
    the end) or NULL.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role, text).repartition("conv_id")
    stripped = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(stripped == "", "blank")
        .when(F.expr("row_number() over (partition by conv_id, role, text order by turn nulls first)") > 1, "duplicate")
        .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("fault", fault).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text"
    )


FAULTS = {None: SOUND, "truncated": CUT_OFF, "blank": MUST_GO, "duplicate": MUST_GO}


def _rows(table: pa.Table) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in ("turn", "role", "text", "fault")))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text): every conversation after its cheapest repair.

    ``edit`` is K for a kept turn, R for one with a new role, I for an inserted
    and D for a deleted one, which keeps its row so that the change can be
    reviewed. Turns are read by ``turn`` (NULL first), then role and text;
    NULL roles and texts are empty ones, and rows without a conv_id are left
    out. A repeated row is a duplicate. An empty table gives an empty one.
    Only edits that later turns can still change stay in memory.
    """
    ship_code(turns.sparkSession)

    def run(batches):
        repair, position = Repair(), 0
        for run_, ended in key_runs(batches, ["conv_id"]):
            edits = [e for _, role, text, fault in _rows(run_) for e in repair.read(role, text, FAULTS[fault])]
            edits += repair.finish() if ended else []
            columns = [[run_["conv_id"][0].as_py()] * len(edits), range(position, position + len(edits))]
            columns += list(zip(*edits)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
            repair, position = (Repair(), 0) if ended else (repair, position + len(edits))

    names = ["conv_id", "position", "edit", "role", "text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    schema = "conv_id long, position long, edit string, role string, text string"
    return marked_turns(turns).mapInArrow(run, schema)


class _Report:
    """Counts of one conversation's faults and the trace of its repair."""

    def __init__(self) -> None:
        self.repair, self.audit, self.digest = Repair(), [], hashlib.sha256()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        self.illegal = self.turns = 0
        self.lowest = self.last_turn = self.last_role = None
        self.written = False

    def read(self, rows: Iterable[tuple]) -> None:
        for turn, role, text, fault in rows:
            self.faults[fault] += 1
            if self.last_role is not None and self.last_role + role[:1] not in LEGAL:
                self.illegal += 1
            self.last_role = role[:1]
            if turn is not None and turn != self.last_turn:
                self.lowest = turn if self.lowest is None else self.lowest
                self.last_turn, self.turns = turn, self.turns + 1
            self._take(self.repair.read(role, text, FAULTS[fault]))

    def _take(self, edits: list[tuple[str, str, str]]) -> None:
        for letter, role, text in edits:
            self.audit.append(letter)
            if letter != "D":
                self.digest.update(f"{chr(10) * self.written}{role}:{text}".encode())
                self.written = True

    def row(self) -> tuple:
        self._take(self.repair.finish())
        gaps = 0 if self.lowest is None else self.last_turn - self.lowest + 1 - self.turns
        counts = [self.faults[name] for name in ("blank", "duplicate", "truncated")]
        return gaps, *counts, self.illegal, self.repair.cost, "".join(self.audit), self.digest.hexdigest()


REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the cost and the letters
    of its cheapest repair, and a digest of the repaired ``role:text`` lines.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles cannot follow each other.
    Everything else is as in :func:`repaired_turns`.
    """
    ship_code(turns.sparkSession)

    def run(batches):
        report = _Report()
        ids, rows = [], []
        for run_, ended in key_runs(batches, ["conv_id"]):
            report.read(_rows(run_))
            if ended:
                ids.append(run_["conv_id"][0].as_py())
                rows.append(report.row())
                report = _Report()
            if len(rows) == 1000:
                yield table(ids, rows)
                ids, rows = [], []
        yield table(ids, rows)

    def table(ids, rows):
        columns = [ids, *zip(*rows)] if rows else [[]] * 9
        types = [pa.int64()] * 7 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = [column.split()[0] for column in REPORT.split(",")]
    return marked_turns(turns).mapInArrow(run, REPORT)
