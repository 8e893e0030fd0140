"""The staged load: raw delivery -> cleaned points -> star schema -> reports.

Each stage reads its input from the previous stage's written table, so lineage
is cut at every stage and a lost executor only repeats work inside the stage it
was running. A stage is complete when its Spark write committed (``_SUCCESS``).
On restart, complete stages are skipped and the first incomplete stage is
redone from its start, together with every stage after it; running the load
twice on the same input therefore gives the same tables.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.literals import literal_rows
from courtline.operators.cleaning import clean_points
from courtline.operators.quality import check_raw_columns
from courtline.operators.star import build_dim_match, build_dim_player, build_own_fact, fact_in_order, shared_pairings
from courtline.plans import fs
from courtline.schemas import CLEANED_COLUMNS, DIM_MATCH_COLUMNS, DIM_PLAYER_COLUMNS, FACT_PARTITION_COLUMNS
from courtline.sources.files import spread, tasks_for, write_partitioned, write_table

STAGES = ("cleaned", "dim_match", "dim_player", "fact")
_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


class Warehouse:
    """The tables of one load, in folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Where the load writes table ``name``."""
        return f"{self.root}/{name}"

    def _pointer(self, name: str) -> str:
        return f"{self.root}/_{name}.current"

    def current_path(self, name: str) -> str:
        """Where readers find table ``name``: the load's folder, or the version
        a maintenance job (such as compaction) switched readers to."""
        text = fs.read_text(self.spark, self._pointer(name))
        return f"{self.root}/{text.strip()}" if text and text.strip() else self.path(name)

    def switch(self, name: str, folder: str) -> None:
        """Point readers of ``name`` at ``folder`` (below the root) in one small write."""
        fs.write_text(self.spark, self._pointer(name), folder)

    def committed(self, name: str) -> bool:
        return fs.is_committed(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a written table; fails when it is missing or was never committed."""
        if not self.committed(name):
            raise FileNotFoundError(f"table {name!r} is missing or incomplete under {self.root}")
        return self.spark.read.parquet(self.current_path(name))

    def cleaned(self) -> DataFrame:
        return self.read("cleaned").select(*CLEANED_COLUMNS)

    def dim_match(self) -> DataFrame:
        return self.read("dim_match").select(*DIM_MATCH_COLUMNS)

    def dim_player(self) -> DataFrame:
        return self.read("dim_player").select(*DIM_PLAYER_COLUMNS)

    def fact(self) -> DataFrame:
        return fact_in_order(self.read("fact"))

    def stage_counts(self) -> dict[str, int]:
        text = fs.read_text(self.spark, self.path("_stage_counts.json"))
        return json.loads(text) if text else {}

    def record_count(self, stage: str, rows: int) -> None:
        counts = self.stage_counts()
        counts[stage] = int(rows)
        fs.write_text(self.spark, self.path("_stage_counts.json"), json.dumps(counts, sort_keys=True))


# The row counts that each stage leaves.
STAGE_COUNTS = {
    "cleaned": ("raw", "cleaned"),
    "dim_match": ("dim_match",),
    "dim_player": ("dim_player",),
    "fact": ("fact_point",),
}


def record_counts(wh: Warehouse, stage: str, raw_rows: Callable[[], int]) -> None:
    """Count a written stage, and for the first one its raw input too."""
    for name in STAGE_COUNTS[stage]:
        wh.record_count(name, raw_rows() if name == "raw" else wh.read(stage).count())


def ingest(wh: Warehouse, raw: DataFrame) -> None:
    """Clean the raw delivery and write the cleaned points, replacing the table;
    record raw and cleaned row counts. A delivery whose columns are not the
    fixed 14-column schema is refused before anything is written."""
    check_raw_columns(raw)
    # Cleaning hashes every row on all 16 columns; spread a poorly split input first.
    rows = raw.count()
    write_table(clean_points(spread(raw), rows), wh.path("cleaned"))
    record_counts(wh, "cleaned", lambda: rows)


def build_star(wh: Warehouse, stage: str) -> None:
    """Write one dimension or the partitioned fact from the written cleaned points."""
    cleaned = wh.cleaned()
    if stage == "dim_match":
        write_table(build_dim_match(cleaned), wh.path("dim_match"))
    elif stage == "dim_player":
        write_table(build_dim_player(cleaned), wh.path("dim_player"))
    else:
        # The join reads a written table, whose file size lets Spark decide to broadcast it.
        write_table(shared_pairings(wh.dim_match()), wh.path("shared_pairings"))
        # A task sorts its points by partition before it writes them, so each gets a bounded share.
        tasks = tasks_for(wh.spark, wh.stage_counts()["cleaned"])
        fact = build_own_fact(cleaned, wh.read("shared_pairings"))
        placed = fact.repartitionByRange(tasks, *FACT_PARTITION_COLUMNS, "match_key", "point_id")
        write_partitioned(placed, wh.path("fact"), FACT_PARTITION_COLUMNS, placed=True)
        wh.switch("fact", "fact")
    record_counts(wh, stage, cleaned.count)


def run_load(wh: Warehouse, raw_loader: Callable[[], DataFrame], force: bool = False) -> list[str]:
    """Run every incomplete stage (and all stages after it) in order.

    Returns the stages that ran. A stage that was written but not counted, as
    a stop in between leaves it, is counted now. ``raw_loader`` is only called
    when the ingestion stage has to run or its input has to be counted.
    """
    with _lock_for(wh.root):
        ran: list[str] = []
        redo = force
        for stage in STAGES:
            if redo or not wh.committed(stage):
                redo = True
                if stage == "cleaned":
                    ingest(wh, raw_loader())
                else:
                    build_star(wh, stage)
                ran.append(stage)
            elif not set(STAGE_COUNTS[stage]) <= wh.stage_counts().keys():
                record_counts(wh, stage, lambda: raw_loader().count())
        return ran


def stage_row_counts(wh: Warehouse) -> DataFrame:
    """(stage, row_count) for raw rows, cleaned points, both dimensions and the fact."""
    counts = wh.stage_counts()
    order = ("raw", "cleaned", "dim_match", "dim_player", "fact_point")
    missing = [s for s in order if s not in counts]
    if missing:
        raise RuntimeError(f"stage counts missing for {missing}; run the load first")
    return literal_rows(wh.spark, [(s, counts[s]) for s in order], "stage string, row_count long")
