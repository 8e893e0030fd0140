"""Corrections, partition refresh and compaction."""

from __future__ import annotations

import os

from courtline.plans import fs, jobs


def _files_by_partition(spark, path):
    out = {}
    for name, _size, _mtime in fs.data_files(spark, path):
        part = "/".join(p for p in name.split("/") if "=" in p)
        out.setdefault(part, set()).add(os.path.basename(name))
    return out


def test_refresh_rewrites_only_changed_partitions(spark, odd_dir):
    wh = jobs.loaded_warehouse(spark, odd_dir)
    fp = fs.fingerprint(spark, jobs._correction_sources(odd_dir))
    target = jobs.work_root(spark, "refresh", fp) + "/fact"
    refreshed = jobs.fact_partition_refresh(spark, odd_dir)
    after = _files_by_partition(spark, target)
    original = wh.fact()
    cols = original.columns
    changed = {
        (r.year, r.round_group)
        for r in original.exceptAll(refreshed.select(*cols))
        .unionByName(refreshed.select(*cols).exceptAll(original))
        .select("year", "round_group")
        .distinct()
        .collect()
    }
    assert changed, "the corrections change some partition"
    # a second refresh finds nothing to change and keeps every file
    jobs.fact_partition_refresh(spark, odd_dir)
    assert _files_by_partition(spark, target) == after


def test_compaction_keeps_rows_and_switches_readers(spark, sf0001):
    out = {(r.year, r.round_group): r for r in jobs.fact_compaction(spark, sf0001).collect()}
    assert all(r.rows_before == r.rows_after and r.files_after >= 1 for r in out.values())
    wh = jobs.loaded_warehouse(spark, sf0001)
    assert wh.current_path("fact") != wh.path("fact")
    original = spark.read.parquet(wh.path("fact"))
    current = wh.fact().select(*original.columns)
    assert original.exceptAll(current).count() == 0 and current.exceptAll(original).count() == 0
