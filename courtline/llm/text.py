"""Shared text helpers: hashed words over Arrow buffers, and scratch tables.

Words are the runs of bytes other than ASCII white space; A-Z is folded to
lower case. Whole Arrow string columns are hashed with NumPy, about a megabyte
of text at a time, so memory does not depend on the size of a batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.plans import fs
from courtline.session import work_root

CHUNK_BYTES = 1 << 20
# Tables of a few numbers per row are broadcast up to this many rows (tens of megabytes).
BROADCAST_ROWS = 1_000_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the scratch tables written by the innermost function whose only_result_stays.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(1, 257, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(
    column: pa.Array, stems: tuple[int, ...] = ()
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, bounds, stem hashes) of consecutive rows.

    Row ``first + i`` has the words ``bounds[i]:bounds[i + 1]``. NULL counts as
    an empty text. ``stems`` asks for one column each: the hash of a word's first
    k bytes, or of its last k for -k; 0 where the word is shorter.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        text = data[offsets[first] : offsets[last]]
        edges = offsets[first : last + 1] - offsets[first]
        in_word = ~_SPACE[text]
        starts, ends = in_word.copy(), in_word.copy()
        starts[1:] &= ~in_word[:-1]
        ends[:-1] &= ~in_word[1:]
        inner = edges[(edges > 0) & (edges < len(text))]
        starts[inner] = in_word[inner]
        ends[inner - 1] = in_word[inner - 1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        power, inverse = _power_tables(len(text) + 1)
        folded = _FOLDED[text]
        total = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(folded * power[: len(text)], out=total[1:])
        hashes = mixed((total[end] - total[start]) * inverse[start])
        parts = np.zeros((len(start), len(stems)), np.uint64)
        for j, k in enumerate(stems):
            long_enough = np.flatnonzero(end - start >= abs(k))
            a = start[long_enough] if k > 0 else end[long_enough] + k
            parts[long_enough, j] = mixed((total[a + abs(k)] - total[a]) * inverse[a])
        yield first, hashes, np.searchsorted(start, edges), parts
        first = last


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared work folder and read back.

    Cuts lineage: a lost executor costs a reread, not a recomputation. The file
    sizes also let Spark see how large the table is when it picks joins.
    """
    spark = df.sparkSession
    path = work_root(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
    # The table stands for the plan from here on, so the plan's shuffle files can go at once.
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    return spark.read.schema(df.schema).parquet(path)


def only_result_stays(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorates a function that returns the scratch table it writes last. The others it
    wrote on the way are removed then, so they take up no disk while work goes on."""

    @wraps(build)
    def run(*args) -> DataFrame:
        outer, steps = _steps.get(), []
        entered = _steps.set(steps)
        try:
            table = build(*args)
        finally:
            _steps.reset(entered)
        *passing, result = steps
        for path in passing:
            fs.remove(table.sparkSession, path)
        if outer is not None:
            outer.append(result)
        return table

    return run


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """``table``, marked for a broadcast join if counting shows that it is small.

    For written tables of a few numbers per row; larger ones are joined by a shuffle.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]
