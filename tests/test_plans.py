"""Physical plans: scoped reads prune partitions, filters reach the scan, the
report scans the fact once, and no report plan runs Python."""

from __future__ import annotations

import re

import pytest

from courtline.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==", 1)[0]


@pytest.mark.parametrize(
    "name", ["late_round_points_per_year", "second_serve_error_rate_late", "fact_partition_extract"]
)
def test_scoped_jobs_prune_partitions(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    segments = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert any("round_group" in s and "= Late Round" in s for s in segments), plan


def test_report_scans_fact_once_without_python(spark, sf0001):
    plan = _plan(jobs.yearly_report(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<rally_1st_serve:string,rally_2nd_serve:string,point_winner_id:int>" in plan


def test_count_of_partition_reads_no_data_column(spark, sf0001):
    plan = _plan(jobs.late_round_points_per_year(spark, sf0001))
    assert "ReadSchema: struct<>" in plan


def test_raw_year_prefix_is_pushed(spark, sf0001):
    plan = _plan(jobs.raw_counts(spark, sf0001))
    assert "StringStartsWith(match_id,2021)" in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["points_per_year", "raw_vs_curated_counts", "break_points_by_year"])
def test_report_jobs_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_join_splits_the_hot_match(spark, data_root):
    """With broadcast off and skew thresholds scaled down to these tables, the
    fact join runs as a sort-merge join whose skewed partitions are split."""
    from courtline.operators.star import build_fact

    wh = jobs.loaded_warehouse(spark, f"{data_root}/sf0.1")
    scaled = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    saved = {k: spark.conf.get(k, None) for k in scaled}
    try:
        for k, v in scaled.items():
            spark.conf.set(k, v)
        plan = _plan(build_fact(wh.cleaned(), wh.dim_match()).select("match_key", "point_id"))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan
