"""Runs of equal keys in a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def key_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, bool]]:
    """(rows, whether the run ends here) for every run of rows with equal ``keys``.

    A run that spans batches comes in several pieces, each as large as its
    part of a batch, so memory does not depend on the length of a run. The last
    piece of a run may be empty. NULL equals NULL.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            same = all(held[k][-1].as_py() == table[k][0].as_py() for k in keys)
            yield (held, False) if same else (held, True)
        new = np.zeros(len(table) - 1, bool)
        for k in keys:
            column = table[k].combine_chunks()
            a, b = column[:-1], column[1:]
            equal = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
            new |= ~equal.to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(table)]
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield table.slice(a, b - a), True
        held = table.slice(edges[-2])
    if held is not None:
        yield held, True


def whole_runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of equal ``keys`` as one table; for runs of a bounded length."""
    pieces = []
    for piece, ended in key_runs(batches, keys):
        pieces.append(piece)
        if ended:
            yield pa.concat_tables(pieces) if len(pieces) > 1 else pieces[0]
            pieces = []
