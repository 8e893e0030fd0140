"""Points are the bulk of the data: jobs shuffle them once, by match and block of
point numbers, or reduce them before anything is shuffled."""

from __future__ import annotations

import datetime
import re

from courtline.operators.cleaning import clean_points
from courtline.operators.matches import match_outcomes, running_points_won
from courtline.operators.quality import duplicate_point_groups
from courtline.operators.sheets import kept_points_with_id
from courtline.plans import fs
from courtline.plans.pipeline import Warehouse, run_load
from courtline.schemas import RAW_COLUMNS
from courtline.sources import files
from courtline.sources.files import write_partitioned

RAW_DDL = ", ".join(f"{c} string" for c in RAW_COLUMNS)
# A match made up for these tests.
MATCH = "20240105-M-Test_Open-F-Ann_One-Bea_Two"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def raw(spark, *rows):
    """Raw points from (pt, notes)."""
    return spark.createDataFrame([(MATCH, pt, "0", "0", "0", "0", "0-0", "1", "1", "1", "4*", None, notes, "1") for pt, notes in rows], RAW_DDL)


def test_repeated_points_are_found_in_one_shuffle(spark):
    found = duplicate_point_groups(raw(spark, ("1", "a"), ("1", None), ("1", "a"), ("2", "a"), ("x", "a"), ("x", "b")))
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert {(r["pt"], r["copies"], r["notes_variants"]) for r in found.collect()} == {("1", 3, 2), ("x", 2, 2)}


def test_kept_points_meet_by_match_and_block(spark):
    found = kept_points_with_id(raw(spark, ("1", "a"), ("1", "b"), ("2", None), ("x", None), ("y", None)))
    assert re.search(r"Exchange hashpartitioning\(match_id#\d+, block#\d+L?,", plan(found))
    assert sorted(r["point_id"] or 0 for r in found.collect()) == [0, 1, 2]


def test_placed_rows_are_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(400).selectExpr("id % 2 as year", "id").repartitionByRange(4, "year", "id")
    write_partitioned(rows, str(tmp_path / "placed"), ["year"], placed=True)
    assert len(fs.data_files(spark, str(tmp_path / "placed"))) >= 4
    assert spark.read.parquet(str(tmp_path / "placed")).count() == 400


def tasks_by_block(df) -> set[int]:
    """Over how many tasks points are spread by match and block."""
    return {int(n) for n in re.findall(r"block#\d+L?, (\d+)\)", plan(df))}


def test_more_points_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(files, "POINTS_PER_TASK", 10)
    points = raw(spark, *((str(n), None) for n in range(200)))
    assert tasks_by_block(clean_points(points)) == {21}
    assert clean_points(points).count() == 200


def test_a_large_fact_partition_is_written_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "POINTS_PER_TASK", 10)
    load = Warehouse(spark, str(tmp_path))
    run_load(load, lambda: raw(spark, *((str(n), None) for n in range(200))))
    assert len(fs.data_files(spark, load.path("fact"))) > 10
    assert load.fact().count() == 200


def test_more_kept_points_are_deduplicated_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(files, "POINTS_PER_TASK", 10)
    found = kept_points_with_id(raw(spark, *((str(n), None) for n in range(200))))
    assert tasks_by_block(found) == {21}
    assert found.count() == 200
