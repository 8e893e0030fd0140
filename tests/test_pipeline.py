"""The staged load resumes after a stop and gives the same tables when rerun."""

from __future__ import annotations

from compare import assert_same, duck

from courtline.operators import metrics_sql
from courtline.plans import fs
from courtline.plans.jobs import read_point_rows
from courtline.plans.pipeline import STAGES, Warehouse, ingest, run_load, stage_row_counts


def test_resume_after_first_stage(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ingest(wh, read_point_rows(spark, sf0001))  # the load stopped after ingestion
    ran = run_load(wh, lambda: read_point_rows(spark, sf0001))
    assert ran == ["dim_match", "dim_player", "fact"]
    assert run_load(wh, lambda: read_point_rows(spark, sf0001)) == []
    con = duck(sf0001)
    from courtline.operators.metrics import yearly_report

    assert_same(yearly_report(wh.fact()), con, metrics_sql.YEARLY_REPORT_SQL, None, "report")
    assert_same(stage_row_counts(wh), con, metrics_sql.STAGE_ROW_COUNTS_SQL, None, "counts")


def test_interrupted_stage_is_redone(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_load(wh, lambda: read_point_rows(spark, sf0001))
    # A stage folder without a committed write, as a stop mid-write leaves it.
    broken = Warehouse(spark, str(tmp_path / "broken"))
    fs.write_text(spark, broken.path("cleaned") + "/part-00000.parquet.inprogress", "")
    assert not broken.committed("cleaned")
    ran = run_load(broken, lambda: read_point_rows(spark, sf0001))
    assert ran == list(STAGES)
    a, b = broken.fact(), wh.fact()
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_fact_fails(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "empty"))
    try:
        wh.fact()
    except FileNotFoundError:
        return
    raise AssertionError("reading a missing fact must fail")


def test_delivery_with_other_columns_is_refused(spark, sf0001, tmp_path):
    import pytest

    from courtline.operators.quality import SchemaMismatch

    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_point_rows(spark, sf0001).withColumnRenamed("notes", "remarks")
    with pytest.raises(SchemaMismatch):
        ingest(wh, raw)
    assert not wh.committed("cleaned")
