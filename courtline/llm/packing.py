"""Packing of encoded documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into full pieces, with the shorter
rest first. What remains is bin packing over piece lengths, which are whole
numbers up to the sequence length: however many documents there are, a
histogram of that many counts describes them. Bin completion runs on the
histogram, as branch and bound over whole solutions that starts from a best-fit
packing: around the largest piece left it branches over undominated fillings of
the free room, each applied to many sequences at once, and gives a branch up
when its tokens alone need as many sequences as the best solution so far. Spark
then deals the resulting places out to the pieces.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.text import scratch_table
from courtline.llm.tokens import encoded, vocabulary_path
from courtline.session import ship_code

SEQUENCE_TOKENS = 1024
END_ID = 2
# Fillings looked at per search; past that the best one so far is used.
SEARCH_NODES = 20_000
# Steps of the search over whole solutions; past that the best one so far is used.
SEARCH_STEPS = 3_000
# Other fillings tried at a step, besides the one with the least waste.
ALTERNATIVES = 4
# Pieces of one length are numbered in this many independent groups.
NUMBERING_GROUPS = 1024


def pieces(documents: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document (doc_id, text).

    A document is its token ids and an end id; NULL and empty texts are the
    end id alone. Repeated rows give repeated pieces.
    """
    path = vocabulary or vocabulary_path()

    def run(batches):
        for batch in batches:
            row, piece, start, length, check = [], [], [], [], []
            for i, ids in enumerate(encoded(batch["text"], path)):
                ids = np.append(ids, END_ID).astype("<u4")
                first = len(ids) % size or size
                edges = [0, *range(first, len(ids) + 1, size)]
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    check.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, check)),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    ship_code(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _filling(counts: np.ndarray, room: int) -> list[int]:
    """The lengths that fill ``room`` best, longest first.

    Depth first over lengths in falling order, so a filling is met before those
    it dominates (one long piece replaced by several short ones).
    """
    best: list[int] = []
    best_waste, nodes = room, SEARCH_NODES
    lengths = np.flatnonzero(counts[: room + 1])[::-1]
    left = counts.copy()

    def search(chosen: list[int], free: int, at: int) -> bool:
        nonlocal best, best_waste, nodes
        if free < best_waste:
            best, best_waste = list(chosen), free
        if best_waste == 0:
            return True
        for k in range(at, len(lengths)):
            size = int(lengths[k])
            if size > free or not left[size]:
                continue
            # Pieces no longer than this one cannot bring the waste below the best.
            if int(left[lengths[k:]] @ lengths[k:]) <= free - best_waste:
                return False
            nodes -= 1
            if nodes < 0:
                return True
            left[size] -= 1
            chosen.append(size)
            done = search(chosen, free - size, k)
            chosen.pop()
            left[size] += 1
            if done:
                return True
        return False

    search([], room, 0)
    return best


def _fillings(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Undominated (filling, times) around the largest piece left, without the one of least waste.

    One for each of the longest second pieces, as often as the counts allow;
    then the filling of least waste, half as often.
    """
    largest = int(np.flatnonzero(counts)[-1])
    first, times = _least_waste(counts, size)
    left = counts.copy()
    left[largest] -= 1
    found = [first]
    for second in np.flatnonzero(left[: size - largest + 1])[::-1][:ALTERNATIVES]:
        shorter = left[: second + 1].copy()
        shorter[second] -= 1
        filling = [largest, int(second), *_filling(shorter, size - largest - int(second))]
        if not any(len(f) >= len(filling) and all(a >= b for a, b in zip(f, filling)) for f in found):
            found.append(filling)
    others = sorted(found[1:], key=sum, reverse=True)
    return [(f, _times(counts, f)) for f in others] + [(first, times // 2)] * (times > 1)


def _times(counts: np.ndarray, filling: list[int]) -> int:
    """How many sequences the counts allow to fill like this."""
    return min(int(counts[length]) // filling.count(length) for length in set(filling))


def _least_waste(counts: np.ndarray, size: int) -> tuple[list[int], int]:
    """The filling of least waste around the largest piece left, as often as the counts allow."""
    largest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[largest] -= 1
    filling = [largest, *_filling(left, size - largest)]
    return filling, _times(counts, filling)


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """(filling, times) of a packing that puts each piece, longest first, where the least room stays."""
    open_: dict[int, list[tuple[list[int], int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = min((r for r, groups in open_.items() if r >= length and groups), default=size)
            filling, times = open_[room].pop() if open_.get(room) else ([], n)
            copies = min(room // length, n)
            used = min(times, n // copies)
            open_.setdefault(room - copies * length, []).append((filling + [length] * copies, used))
            if filling and used < times:
                open_[room].append((filling, times - used))
            n -= used * copies
    return [group for groups in open_.values() for group in groups]


def _solution(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """(filling, times) of a packing into few sequences.

    Depth first, the filling of least waste first. Solutions that leave it once
    are searched before those that leave it more often.
    """
    lengths = np.arange(size + 1)
    best = _best_fit(counts, size)
    fewest = sum(times for _, times in best)
    least = -(-int(counts @ lengths) // size)
    steps, departures = SEARCH_STEPS, 1
    while fewest > least and steps > 0 and departures <= len(lengths):
        open_, cut_off = [(counts, 0, None, departures, None)], False
        while open_ and steps > 0 and fewest > least:
            left, sequences, path, departing, choice = open_.pop()
            if choice is None:
                if not left.any():
                    if sequences < fewest:
                        fewest, best = sequences, []
                        while path:
                            path, filling, times = path
                            best.append((filling, times))
                    continue
                if sequences - (-int(left @ lengths) // size) >= fewest:
                    continue
                choice = _least_waste(left, size)
                if departing:
                    open_.append((left, sequences, path, departing - 1, "others"))
                cut_off |= not departing
            elif choice == "others":
                open_ += [(left, sequences, path, departing, other) for other in reversed(_fillings(left, size))]
                continue
            steps -= 1
            filling, times = choice
            rest = left - np.bincount(filling, minlength=size + 1) * times
            open_.append((rest, sequences + times, (path, filling, times), departing, None))
        if not cut_off:
            break
        departures += 1
    return best


def completed_bins(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all pieces: rows (length, first number, first sequence, offset).

    The pieces of a length from ``first number`` on take that offset in
    consecutive sequences, until the length's next row begins.
    """
    counts = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    numbered = np.zeros(size + 1, np.int64)
    places, sequence = [], 0
    for filling, times in _solution(counts, size):
        offset = 0
        for length in filling:
            places.append((length, numbered[length], sequence, offset))
            numbered[length] += times
            offset += length
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 4)


def packed(cut: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``cut`` (as from :func:`pieces`) with a sequence_id and an offset for each piece."""
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    places = cut.sparkSession.sparkContext.broadcast(completed_bins(histogram, size))

    # Number the pieces of each length: within groups, after the counts of the groups before.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS))
    grouped = cut.withColumn("group", group)
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    inside = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        grouped.withColumn("number", F.row_number().over(inside) - 1)
        .join(offsets, ["length", "group"])
        .select(*cut.columns, (F.col("number") + F.col("before")).alias("number"))
    )

    names = [*cut.columns, "sequence_id", "offset"]

    def place(batches):
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, number = (batch[c].to_numpy() for c in ("length", "number"))
            row = table[np.searchsorted(keys, (length << 48) + number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 2] + number - row[:, 1]), pa.array(row[:, 3])],
                names=names,
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in cut.dtypes)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(documents: DataFrame) -> DataFrame:
    """Cut, encode and pack ``documents`` (doc_id, text); texts are encoded once."""
    return packed(scratch_table(pieces(documents), "pieces"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences over all documents."""
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
