"""Each job against DuckDB SQL that states its result over the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from courtline.operators import (
    cleaning_sql,
    feed_sql,
    matches_sql,
    metrics_sql,
    players_sql,
    points_sql,
    quality_sql,
    serving_sql,
    sheets_sql,
    star_sql,
)
from courtline.plans import incremental_sql, jobs

CASES = {
    "raw_ingestion": cleaning_sql.RAW_INGESTION_SQL,
    "star_schema_etl": star_sql.STAR_SCHEMA_ETL_SQL,
    "dim_match_build": star_sql.DIM_MATCH_BUILD_SQL,
    "dim_player_build": star_sql.DIM_PLAYER_BUILD_SQL,
    "stage_row_counts": metrics_sql.STAGE_ROW_COUNTS_SQL,
    "full_refresh_run": metrics_sql.YEARLY_REPORT_SQL,
    "fact_partition_extract": metrics_sql.FACT_PARTITION_EXTRACT_SQL,
    "points_per_year": metrics_sql.POINTS_PER_YEAR_SQL,
    "aces_per_year": metrics_sql.ACES_PER_YEAR_SQL,
    "late_round_points_per_year": metrics_sql.LATE_ROUND_POINTS_PER_YEAR_SQL,
    "serve_volley_rate_per_year": metrics_sql.SERVE_VOLLEY_RATE_PER_YEAR_SQL,
    "second_serve_error_rate_late": metrics_sql.SECOND_SERVE_ERROR_RATE_LATE_SQL,
    "approach_rate_by_round_group": metrics_sql.APPROACH_RATE_BY_ROUND_GROUP_SQL,
    "approach_rate_server_wins": metrics_sql.APPROACH_RATE_SERVER_WINS_SQL,
    "break_points_by_year": metrics_sql.BREAK_POINTS_BY_YEAR_SQL,
    "yearly_report": metrics_sql.YEARLY_REPORT_SQL,
    "yoy_rate_changes": metrics_sql.YOY_RATE_CHANGES_SQL,
    "rally_point_flags": metrics_sql.RALLY_POINT_FLAGS_SQL,
    "points_rollup_year_round_group": metrics_sql.POINTS_ROLLUP_YEAR_ROUND_GROUP_SQL,
    "raw_counts": metrics_sql.RAW_COUNTS_SQL,
    "raw_vs_curated_counts": metrics_sql.RAW_VS_CURATED_COUNTS_SQL,
    "round_code_inventory": metrics_sql.ROUND_CODE_INVENTORY_SQL,
    "tournament_late_round_share": metrics_sql.TOURNAMENT_LATE_ROUND_SHARE_SQL,
    "match_summary": matches_sql.MATCH_SUMMARY_SQL,
    "running_points_won": matches_sql.RUNNING_POINTS_WON_SQL,
    "longest_point_streaks": matches_sql.LONGEST_POINT_STREAKS_SQL,
    "match_outcomes": matches_sql.MATCH_OUTCOMES_SQL,
    "head_to_head": matches_sql.HEAD_TO_HEAD_SQL,
    "point_number_gaps": matches_sql.POINT_NUMBER_GAPS_SQL,
    "player_serve_stats": players_sql.PLAYER_SERVE_STATS_SQL,
    "serve_volley_by_player": players_sql.SERVE_VOLLEY_BY_PLAYER_SQL,
    "top_ace_players_by_year": players_sql.TOP_ACE_PLAYERS_BY_YEAR_SQL,
    "player_activity_by_year": players_sql.PLAYER_ACTIVITY_BY_YEAR_SQL,
    "points_by_tournament_year": points_sql.POINTS_BY_TOURNAMENT_YEAR_SQL,
    "second_serve_error_by_tournament": points_sql.SECOND_SERVE_ERROR_BY_TOURNAMENT_SQL,
    "approach_rate_by_round": points_sql.APPROACH_RATE_BY_ROUND_SQL,
    "points_by_game_score": points_sql.POINTS_BY_GAME_SCORE_SQL,
    "match_sheets_clean": sheets_sql.MATCH_SHEETS_CLEAN_SQL,
    "match_sheet_conflicts": sheets_sql.MATCH_SHEET_CONFLICTS_SQL,
    "dim_match_enriched": sheets_sql.DIM_MATCH_ENRICHED_SQL,
    "aces_by_surface_year": sheets_sql.ACES_BY_SURFACE_YEAR_SQL,
    "hand_matchup_serve_rates": sheets_sql.HAND_MATCHUP_SERVE_RATES_SQL,
    "charter_coverage": sheets_sql.CHARTER_COVERAGE_SQL,
    "orphan_points_vs_sheets": sheets_sql.ORPHAN_POINTS_VS_SHEETS_SQL,
    "raw_schema_validation": quality_sql.RAW_SCHEMA_VALIDATION_SQL,
    "rejected_rows_quarantine": quality_sql.REJECTED_ROWS_QUARANTINE_SQL,
    "duplicate_point_groups": quality_sql.DUPLICATE_POINT_GROUPS_SQL,
    "match_id_anomalies": quality_sql.MATCH_ID_ANOMALIES_SQL,
    "match_key_collisions": quality_sql.MATCH_KEY_COLLISIONS_SQL,
    "feed_vs_delivery_reconciliation": feed_sql.FEED_VS_DELIVERY_RECONCILIATION_SQL,
    "raw_typed_landing": feed_sql.RAW_TYPED_LANDING_SQL,
    "report_csv_export": metrics_sql.YEARLY_REPORT_SQL,
    "point_corrections_merge": incremental_sql.POINT_CORRECTIONS_MERGE_SQL,
    "fact_partition_refresh": incremental_sql.FACT_PARTITION_REFRESH_SQL,
    "stream_point_ingest": feed_sql.STREAM_POINT_INGEST_SQL,
    "stream_yearly_counts": feed_sql.STREAM_YEARLY_COUNTS_SQL,
    "stream_live_match_state": feed_sql.STREAM_LIVE_MATCH_STATE_SQL,
    "stream_match_tally_windowed": feed_sql.STREAM_MATCH_TALLY_WINDOWED_SQL,
    "stream_late_events_quarantine": feed_sql.STREAM_LATE_EVENTS_QUARANTINE_SQL,
    "stream_csv_drop_ingest": cleaning_sql.RAW_INGESTION_SQL,
    "serve_direction_by_year": serving_sql.SERVE_DIRECTION_BY_YEAR_SQL,
    "first_serve_stats_by_player": serving_sql.FIRST_SERVE_STATS_BY_PLAYER_SQL,
    "rally_length_by_year": serving_sql.RALLY_LENGTH_BY_YEAR_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    columns = [c for c in df.columns if c != "player_id"]
    assert_same(df, duck(data_dir), CASES[name], columns, name)
