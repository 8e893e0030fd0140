"""Properties that hold on any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtline.operators import metrics
from courtline.operators.cleaning import clean_points
from courtline.plans import jobs
from courtline.schemas import CLEANED_COLUMNS


def test_cleaning_is_idempotent_and_partition_independent(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/point_rows.parquet")
    once = clean_points(raw)
    assert once.count() == once.dropDuplicates().count()
    spread = clean_points(raw.repartition(7, "notes"))
    assert once.exceptAll(spread).count() == 0 and spread.exceptAll(once).count() == 0
    assert once.columns == list(CLEANED_COLUMNS)


def test_rates_are_bounded(spark, odd_dir):
    fact = jobs.star_schema_etl(spark, odd_dir)
    for df in (
        metrics.serve_volley_rate_per_year(fact),
        metrics.second_serve_error_rate_late(fact),
        metrics.approach_rate_by_round_group(fact),
        metrics.approach_rate_server_wins(fact),
    ):
        assert df.where(F.col("numerator") > F.col("denominator")).count() == 0
        assert df.where((F.col("denominator") == 0) & F.col("rate_pct").isNotNull()).count() == 0


def test_groups_add_up(spark, odd_dir):
    fact = jobs.star_schema_etl(spark, odd_dir)
    by_group = {(r.year, r.round_group): r.denominator for r in metrics.approach_rate_by_round_group(fact).collect()}
    total = fact.where(F.col("rally_1st_serve").contains("+")).groupBy("year").count()
    for r in total.where(F.col("year").between(2021, 2025)).collect():
        assert by_group[(r.year, "Late Round")] + by_group[(r.year, "Early Round")] == r["count"]
    q1 = {r.year: r.points for r in metrics.points_per_year(fact).collect()}
    q3 = {r.year: r.points for r in metrics.late_round_points_per_year(fact).collect()}
    assert all(q3[y] <= q1[y] for y in q1)


def test_raw_equals_curated_on_clean_unique_input(spark, tmp_path):
    # Made-up clean delivery: unique points, valid ids, one round per pairing.
    rows = [
        ("20220710-M-Alpha-F-Ann-Bo", str(i), "0", "0", "0", "0", "0-0", "1", "1", "1",
         ["4*", "4+f2v1*", "6f1b2", "4+n"][i % 4], None, None, str(1 + i % 2))
        for i in range(1, 41)
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "match_id", "pt", "set1", "set2", "gm1", "gm2", "pts", "gm_num", "tbset", "svr",
        "first_serve", "second_serve", "notes", "pt_winner")))
    from courtline.operators.star import build_dim_match, build_fact

    cleaned = clean_points(raw)
    fact = build_fact(cleaned, build_dim_match(cleaned))
    both = metrics.raw_vs_curated_counts(metrics.raw_counts(raw), metrics.curated_counts(fact))
    for r in both.where(F.col("query").isin("Q1", "Q2", "Q4")).collect():
        assert r.difference == 0, r
