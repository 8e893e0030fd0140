"""Runnable jobs.

Each job takes a session and the folder holding the input tables
(``point_rows.parquet``, ``match_sheets.parquet``, ``point_feed.parquet``,
``point_corrections.parquet``, ``point_deliveries.parquet``) and returns its result as a DataFrame. Jobs that
need curated tables run the staged load first (see
:mod:`courtline.plans.pipeline`); the load's tables live below the session's
checkpoint folder, keyed by a fingerprint of the input files, so later jobs on
the same input reuse them and a changed input gets a fresh load.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import (
    feed,
    forecast,
    form,
    graph,
    matches,
    metrics,
    models,
    players,
    points,
    quality,
    scores,
    serving,
    sheets,
    shots,
    sketches,
)
from courtline.operators.cleaning import clean_points, type_raw_points
from courtline.operators.star import build_dim_match, build_dim_player, build_own_fact, fact_in_order, shared_pairings
from courtline.plans import fs, incremental
from courtline.plans.history import PointHistory
from courtline.plans.pipeline import Warehouse, run_load
from courtline.plans.pipeline import stage_row_counts as _stage_row_counts
from courtline.schemas import FACT_PARTITION_COLUMNS
from courtline.session import work_root
from courtline.sources.files import read_delivery_text_csv, read_partitions, write_csv_single, write_partitioned, write_table
from courtline.streaming import live as streams


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery, every column as text."""
    return spark.read.parquet(table_path(data_dir, "point_rows"))


def read_match_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "match_sheets"))


def read_point_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "point_feed"))


def read_point_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "point_corrections"))


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The load's tables for this input (not built yet)."""
    src = table_path(data_dir, "point_rows")
    return Warehouse(spark, work_root(spark, "warehouse", fs.fingerprint(spark, [src])))


def published(spark: SparkSession, sources: list[str], name: str, build) -> DataFrame:
    """Write ``build()`` as the Parquet table ``name`` for these input files
    (once per input), and return the table read back."""
    path = work_root(spark, "tables", fs.fingerprint(spark, sources), name)
    with fs.path_lock(path):
        if not fs.is_committed(spark, path):
            build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Run the staged load if it is incomplete and return its tables."""
    wh = warehouse_for(spark, data_dir)
    run_load(wh, lambda: read_point_rows(spark, data_dir))
    return wh


# --- the load -----------------------------------------------------------------


def load_csv_delivery(spark: SparkSession, csv_path: str) -> Warehouse:
    """Load a CSV delivery (a file or a folder of them) into cleaned points, both
    dimensions, the fact and the yearly report. Empty fields are missing values."""
    wh = Warehouse(spark, work_root(spark, "csv-load", fs.fingerprint(spark, [csv_path])))

    def delivered() -> DataFrame:
        rows = read_delivery_text_csv(spark, csv_path)
        return rows.select(*(F.nullif(c, F.lit("")).alias(c) for c in rows.columns))

    ran = run_load(wh, delivered)
    if ran or not wh.committed("yearly_report"):
        write_table(metrics.yearly_report(wh.fact()), wh.path("yearly_report"))
    return wh


def yearly_report_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The yearly report of a CSV delivery, loaded first if it is new."""
    return load_csv_delivery(spark, csv_path).read("yearly_report")


def raw_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned points: typed, match id split, incomplete and repeated rows removed."""
    return loaded_warehouse(spark, data_dir).cleaned()


def star_schema_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point fact built with both dimensions, read back from its partitions."""
    return loaded_warehouse(spark, data_dir).fact()


def dim_match_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).dim_match()


def dim_player_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_warehouse(spark, data_dir).dim_player()


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage_row_counts(loaded_warehouse(spark, data_dir))


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion, star schema and yearly report in order, resumable after a stop."""
    return metrics.yearly_report(loaded_warehouse(spark, data_dir).fact())


def fact_partition_extract(
    spark: SparkSession, data_dir: str, year: int = 2023, round_group: str | None = "Late Round"
) -> DataFrame:
    """Fact rows of one year and optionally one round group, read by partition."""
    wh = loaded_warehouse(spark, data_dir)
    return fact_in_order(read_partitions(spark, wh.current_path("fact"), year, round_group))


def limit_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact is readable: at most one arbitrary fact row."""
    return loaded_warehouse(spark, data_dir).fact().limit(1)


# --- yearly report over the fact ---------------------------------------------------


def _fact(spark, data_dir):
    return loaded_warehouse(spark, data_dir).fact()


def points_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.points_per_year(_fact(spark, data_dir))


def aces_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.aces_per_year(_fact(spark, data_dir))


def late_round_points_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_round_points_per_year(_fact(spark, data_dir))


def serve_volley_rate_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.serve_volley_rate_per_year(_fact(spark, data_dir))


def second_serve_error_rate_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.second_serve_error_rate_late(_fact(spark, data_dir))


def approach_rate_by_round_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approach_rate_by_round_group(_fact(spark, data_dir))


def approach_rate_server_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approach_rate_server_wins(_fact(spark, data_dir))


def break_points_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.break_points_by_year(_fact(spark, data_dir))


def yearly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.yearly_report(_fact(spark, data_dir))


def yoy_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.yoy_rate_changes(metrics.yearly_report(_fact(spark, data_dir)))


def rally_point_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rally_point_flags(_fact(spark, data_dir))


def points_rollup_year_round_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.points_rollup_year_round_group(_fact(spark, data_dir))


def raw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.raw_counts(read_point_rows(spark, data_dir))


def raw_vs_curated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.raw_vs_curated_counts(
        metrics.raw_counts(read_point_rows(spark, data_dir)), metrics.curated_counts(_fact(spark, data_dir))
    )


def round_code_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return metrics.round_code_inventory(wh.cleaned(), wh.dim_match())


def tournament_late_round_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.tournament_late_round_share(loaded_warehouse(spark, data_dir).cleaned())




# --- per-match, per-player and point statistics over cleaned points -------------


def _cleaned(spark, data_dir):
    return loaded_warehouse(spark, data_dir).cleaned()


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_summary(_cleaned(spark, data_dir))


def running_points_won(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.running_points_won(_cleaned(spark, data_dir))


def longest_point_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.longest_point_streaks(_cleaned(spark, data_dir))


def match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_outcomes(_cleaned(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.head_to_head(matches.match_outcomes(_cleaned(spark, data_dir)))


def point_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.point_number_gaps(_cleaned(spark, data_dir))


def player_serve_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_serve_stats(_cleaned(spark, data_dir))


def serve_volley_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.serve_volley_by_player(_cleaned(spark, data_dir))


def top_ace_players_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.top_ace_players_by_year(players.player_serve_stats(_cleaned(spark, data_dir)))


def player_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return players.player_activity_by_year(_cleaned(spark, data_dir))


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return players.player_name_variants(wh.dim_player(), wh.cleaned())


def points_by_tournament_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.points_by_tournament_year(_cleaned(spark, data_dir))


def second_serve_error_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.second_serve_error_by_tournament(_cleaned(spark, data_dir))


def approach_rate_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.approach_rate_by_round(_cleaned(spark, data_dir))


def points_by_game_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.points_by_game_score(_cleaned(spark, data_dir))


# --- match sheets ------------------------------------------------------------------


def match_sheets_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match id, written as a table."""
    src = table_path(data_dir, "match_sheets")
    return published(
        spark, [src], "match_sheets_clean", lambda: sheets.match_sheets_clean(read_match_sheets(spark, data_dir))
    )


def match_sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.match_sheet_conflicts(read_match_sheets(spark, data_dir))


def dim_match_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match dimension with sheet facts, written as a table."""
    wh = loaded_warehouse(spark, data_dir)
    srcs = [table_path(data_dir, "point_rows"), table_path(data_dir, "match_sheets")]
    return published(
        spark,
        srcs,
        "dim_match_enriched",
        lambda: sheets.dim_match_enriched(wh.dim_match(), read_match_sheets(spark, data_dir)),
    )


def aces_by_surface_year(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = sheets.kept_points_with_id(read_point_rows(spark, data_dir))
    return sheets.aces_by_surface_year(kept, read_match_sheets(spark, data_dir))


def hand_matchup_serve_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = sheets.kept_points_with_id(read_point_rows(spark, data_dir))
    return sheets.hand_matchup_serve_rates(kept, read_match_sheets(spark, data_dir))


def charter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.charter_coverage(read_match_sheets(spark, data_dir), read_point_rows(spark, data_dir))


def orphan_points_vs_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.orphan_points_vs_sheets(read_point_rows(spark, data_dir), read_match_sheets(spark, data_dir))


# --- data quality --------------------------------------------------------------------


def raw_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_schema_validation(read_point_rows(spark, data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cleaning drops, with the reason, written to their own table."""
    src = table_path(data_dir, "point_rows")
    return published(
        spark, [src], "rejected_rows", lambda: quality.rejected_rows(read_point_rows(spark, data_dir))
    )


def duplicate_point_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_point_groups(read_point_rows(spark, data_dir))


def match_id_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_id_anomalies(read_point_rows(spark, data_dir))


def match_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, data_dir)
    return quality.match_key_collisions(wh.dim_match(), wh.fact())


# --- sketches ------------------------------------------------------------------------


def approx_distinct_players_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_players_by_year(_cleaned(spark, data_dir))


def approx_distinct_matches_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_matches_by_tournament(_cleaned(spark, data_dir))


def approx_points_per_match_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_points_per_match_quantiles(matches.match_summary(_cleaned(spark, data_dir)))


def approx_first_serve_code_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent first-serve codes from one pass of partition summaries over the fact."""
    summaries = sketches.first_serve_code_summaries(_fact(spark, data_dir)).checkpoint()
    total = summaries.agg(F.sum("n")).first()[0] or 0
    return sketches.heavy_hitters(summaries, int(total))


# --- live feed -------------------------------------------------------------------------


def feed_vs_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    live = feed.first_messages(read_point_feed(spark, data_dir))
    return feed.feed_vs_delivery(live, read_point_rows(spark, data_dir))


# --- landing and export ----------------------------------------------------------------


def raw_typed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw delivery as typed Parquet, every row kept, written as its own table."""
    src = table_path(data_dir, "point_rows")
    return published(spark, [src], "raw_typed", lambda: type_raw_points(read_point_rows(spark, data_dir)))


REPORT_SCHEMA = "year int, query string, scope string, points long, rate_pct double"


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly report as one CSV file with a header (ordered by year,
    query, scope) and return the rows read back from that file."""
    src = table_path(data_dir, "point_rows")
    path = work_root(spark, "exports", fs.fingerprint(spark, [src]), "yearly_report_csv")
    report = metrics.yearly_report(_fact(spark, data_dir))
    write_csv_single(report.coalesce(1).sortWithinPartitions("year", "query", "scope"), path)
    return spark.read.schema(REPORT_SCHEMA).option("header", True).csv(path)


# --- corrections and partition maintenance -----------------------------------------


def _correction_sources(data_dir: str) -> list[str]:
    return [table_path(data_dir, "point_rows"), table_path(data_dir, "point_corrections")]


def applied_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of deciding corrections (id, point key, action), written as a table."""
    return published(
        spark,
        _correction_sources(data_dir),
        "applied_corrections",
        lambda: incremental.decided_corrections(read_point_corrections(spark, data_dir)).select(
            "correction_id", "match_id", "pt_key", "action"
        ),
    )


def point_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned points after applying re-delivered rows as updates and deletes,
    written in one commit; the log of applied corrections follows once they are."""

    def build():
        decided = incremental.decided_corrections(read_point_corrections(spark, data_dir))
        raw = read_point_rows(spark, data_dir)
        return clean_points(incremental.apply_corrections(raw, decided), raw.count())

    corrected = published(spark, _correction_sources(data_dir), "corrected_cleaned", build)
    applied_corrections(spark, data_dir)
    return corrected


def fact_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a copy of the fact in line with the corrected points, rewriting
    only the partitions whose rows change; dimensions are rebuilt from the
    corrected points."""
    wh = loaded_warehouse(spark, data_dir)
    fp = fs.fingerprint(spark, _correction_sources(data_dir))
    root = work_root(spark, "refresh", fp)
    target = f"{root}/fact"
    if not fs.is_committed(spark, target):
        write_partitioned(wh.fact(), target, ("year", "round_group"))
    corrected = point_corrections_merge(spark, data_dir)
    dim_path = f"{root}/dim_match"
    if not fs.is_committed(spark, dim_path):
        build_dim_match(corrected).write.mode("overwrite").parquet(dim_path)
    if not fs.is_committed(spark, f"{root}/dim_player"):
        build_dim_player(corrected).write.mode("overwrite").parquet(f"{root}/dim_player")
    shared_path = f"{root}/shared_pairings"
    if not fs.is_committed(spark, shared_path):
        write_table(shared_pairings(spark.read.parquet(dim_path)), shared_path)
    new_fact = build_own_fact(corrected, spark.read.parquet(shared_path))
    parts = incremental.changed_partitions(spark.read.parquet(target), new_fact)
    table = f"courtline_refresh_{fp}"
    incremental.register_fact_table(spark, table, target)
    incremental.refresh_partitions(spark, table, target, new_fact, parts)
    spark.catalog.refreshByPath(target)
    return fact_in_order(spark.read.parquet(target))


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact into fewer, larger files per partition as a new
    version and switch readers to it at once; report rows and files."""
    wh = loaded_warehouse(spark, data_dir)
    before_path = wh.current_path("fact")
    if before_path != wh.path("fact"):
        # Already compacted: report the current version without rewriting it again.
        before_path = wh.path("fact")
    before = spark.read.parquet(before_path).groupBy("year", "round_group").agg(F.count(F.lit(1)).alias("rows_before"))
    folder = "fact_compacted_" + fs.fingerprint(spark, [before_path])
    after_path = wh.path(folder)
    if not fs.is_committed(spark, after_path):
        write_partitioned(spark.read.parquet(before_path), after_path, ("year", "round_group"))
    wh.switch("fact", folder)
    after = spark.read.parquet(after_path).groupBy("year", "round_group").agg(F.count(F.lit(1)).alias("rows_after"))
    files = incremental.partition_files(spark, after_path, ("year", "round_group")).select(
        F.col("year").cast("int").alias("year"), "round_group", F.col("files").alias("files_after")
    )
    return before.join(after, ["year", "round_group"], "full").join(files, ["year", "round_group"], "left").select(
        "year",
        "round_group",
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
        F.coalesce("files_after", F.lit(0)).cast("long").alias("files_after"),
    )


# --- streaming ---------------------------------------------------------------------------


# A table written by Spark may be a folder of many files; each micro-batch takes up to this many.
FILES_PER_BATCH = 64


def _stream_root(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    return work_root(spark, "streams", fs.fingerprint(spark, [table_path(data_dir, table)]), name)


def stream_point_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live points from the feed folder, re-sends dropped; resumable."""
    root = _stream_root(spark, data_dir, "point_feed", "point_ingest")
    return streams.ingest_live_points(
        spark, data_dir, root, "point_feed.parquet", files_per_trigger=FILES_PER_BATCH
    )


def stream_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "point_feed", "yearly_counts")
    return streams.yearly_counts_stream(
        spark, data_dir, root, "point_feed.parquet", files_per_trigger=FILES_PER_BATCH
    )


def stream_live_match_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "point_feed", "live_match_state")
    return streams.live_match_state_stream(
        spark, data_dir, root, "point_feed.parquet", files_per_trigger=FILES_PER_BATCH
    )


def stream_match_tally_windowed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "point_feed", "match_tally")
    return streams.match_tally_windowed_stream(
        spark, data_dir, root, "point_feed.parquet", files_per_trigger=FILES_PER_BATCH
    )


def stream_late_events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _stream_root(spark, data_dir, "point_feed", "late_events")
    return streams.late_events_stream(spark, data_dir, root, "point_feed.parquet")


def stream_csv_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned points from raw deliveries streamed out of the landing folder; resumable."""
    root = _stream_root(spark, data_dir, "point_rows", "landing_ingest")
    return streams.ingest_landing_stream(
        spark, data_dir, root, "point_rows.parquet", files_per_trigger=FILES_PER_BATCH
    )


# --- graphs --------------------------------------------------------------------------------


def player_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.player_graph_components(_cleaned(spark, data_dir))


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.player_pagerank(matches.match_outcomes(_cleaned(spark, data_dir)))


def player_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.player_elo_ratings(matches.match_outcomes(_cleaned(spark, data_dir)))


# --- models --------------------------------------------------------------------------------


def point_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on points up to 2024, save the model, score 2025 points and
    record log loss and AUC next to the model."""
    cleaned = _cleaned(spark, data_dir)
    root = work_root(spark, "models", fs.fingerprint(spark, [table_path(data_dir, "point_rows")]), "point_winner")
    model_path = f"{root}/model"
    saved = f"{root}/model_saved"  # written last: the model's own folder exists before it is complete
    if fs.exists(spark, saved):
        model = PipelineModel.load(model_path)
    else:
        model = models.train_point_winner(cleaned)
        model.write().overwrite().save(model_path)
        fs.write_text(spark, saved, "")
    scored_path = f"{root}/scored"
    if not fs.is_committed(spark, scored_path):
        models.score_points(model, cleaned).select(
            *models.MATCH_COLUMNS, "point_id", "p_server_win", "label"
        ).write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    metrics_path = f"{root}/metrics.json"
    if not fs.exists(spark, metrics_path):
        report = models.log_loss_and_auc(scored, models.train_share(cleaned))
        fs.write_text(spark, metrics_path, json.dumps(report, sort_keys=True))
    return models.scored_output(scored)


def point_winner_model_metrics(spark: SparkSession, data_dir: str) -> dict:
    """The recorded evaluation of :func:`point_winner_model` (runs it if needed)."""
    point_winner_model(spark, data_dir)
    root = work_root(spark, "models", fs.fingerprint(spark, [table_path(data_dir, "point_rows")]), "point_winner")
    return json.loads(fs.read_text(spark, f"{root}/metrics.json"))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.player_style_clusters(_cleaned(spark, data_dir))


# --- serving and rally length ----------------------------------------------------------


def serve_direction_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.serve_direction_by_year(_fact(spark, data_dir))


def first_serve_stats_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.first_serve_stats_by_player(_cleaned(spark, data_dir))


def rally_length_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.rally_length_by_year(_fact(spark, data_dir))


def rally_length_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.rally_length_by_player(_cleaned(spark, data_dir))


# Points whose shots one task sorts and writes.
POINTS_PER_SHOT_TASK = 400_000


def shot_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stroke of every fact point, written by year and round group."""
    wh = loaded_warehouse(spark, data_dir)
    path = wh.path("shots")
    # A point has several shots, so points are placed for the write before they are taken apart.
    tasks = 1 + wh.stage_counts()["fact_point"] // POINTS_PER_SHOT_TASK
    placed = wh.fact().repartitionByRange(tasks, *FACT_PARTITION_COLUMNS, "match_key", "point_id")
    write_partitioned(shots.shot_fact(placed), path, FACT_PARTITION_COLUMNS, placed=True)
    found = spark.read.parquet(path)
    return found.select("match_key", *FACT_PARTITION_COLUMNS, *(c for c in found.columns[1:] if c not in FACT_PARTITION_COLUMNS))


def player_form_before_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.player_form_before_match(_cleaned(spark, data_dir))


# --- versions of charted points ----------------------------------------------------------


def loaded_history(spark: SparkSession, data_dir: str) -> PointHistory:
    """The version history of the delivered points, with every delivery loaded."""
    source = table_path(data_dir, "point_deliveries")
    root = work_root(spark, "point-history", fs.fingerprint(spark, [source]))
    history = PointHistory(spark, root)
    with fs.path_lock(root):
        history.load(spark.read.parquet(source))
    return history


def point_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every charted point and when it was valid."""
    return loaded_history(spark, data_dir).versions()


def score_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.score_sequence_audit(loaded_history(spark, data_dir).current())


def match_scorelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.match_scorelines(loaded_history(spark, data_dir).current())


def tiebreak_points_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.tiebreak_points_by_year(loaded_history(spark, data_dir).current())


def _win_model_root(spark: SparkSession, data_dir: str) -> str:
    source = fs.fingerprint(spark, [table_path(data_dir, "point_deliveries")])
    return work_root(spark, "models", source, "match_winner")


def match_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that side 1 wins before every point since 2024, from matches before.

    Saves the trained model, the scored points and the log loss on them."""
    root = _win_model_root(spark, data_dir)
    scored, report = f"{root}/scored", f"{root}/metrics.json"  # the report is written last
    with fs.path_lock(root):
        if not fs.exists(spark, report):
            points = loaded_history(spark, data_dir).current()
            forecast.match_states(points).write.mode("overwrite").parquet(f"{root}/states")
            forecast.match_winners(points).write.mode("overwrite").parquet(f"{root}/winners")
            states, winners = (spark.read.parquet(f"{root}/{name}") for name in ("states", "winners"))
            model = forecast.fit_match_winner(states, winners)
            model.write().overwrite().save(f"{root}/model")
            write_table(forecast.win_probabilities(model, states), scored)
            found = forecast.forecast_report(spark.read.parquet(scored), states, winners)
            fs.write_text(spark, report, json.dumps(found, sort_keys=True))
    return spark.read.parquet(scored)


def match_win_probability_metrics(spark: SparkSession, data_dir: str) -> dict:
    """Log loss of :func:`match_win_probability`, and that of a constant forecast."""
    match_win_probability(spark, data_dir)
    return json.loads(fs.read_text(spark, f"{_win_model_root(spark, data_dir)}/metrics.json"))
