"""Every job with a fixed result returns what its plain SQL returns: on sample, awkward and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barwright.catalog import JOBS
from barwright.statements import load_statement
from tests.compare import assert_same_rows, run_sql

STATEMENT_BY_JOB = {
    "extract_raw_segments": "raw_segment_bars",
    "export_vendor_segments": "vendor_segment_listing",
    "extract_requested_bars": "requested_bars",
    "rejected_requests": "unusable_requests",
    "year_segments": "request_years",
    "merge_raw_segments": "merged_rows",
    "quarantine_bad_lines": "quarantined_lines",
    "parse_utc_timestamps": "parsed_times",
    "segment_profile": "segment_profile",
    "merged_shape": "merged_shape",
    "preview_rows": "first_rows",
    "time_bounds": "time_bounds",
    "rolling_window": "bars_in_window",
    "dedup_timestamps": "numbered_first_arrivals",
    "minute_grid": "minute_grid",
    "align_to_grid": "flagged_grid",
    "clean_bars": "clean_bars",
    "fill_from_prior_close": "flat_filled_bars",
    "fill_with_limit": "briefly_filled_bars",
    "select_synthetic_bars": "synthetic_bars",
    "row_reconciliation": "row_reconciliation",
    "null_cell_counts": "null_cell_counts",
    "consolidate_sources": "consolidated_bars",
    "clean_raw_segments": "clean_segment_bars",
    "clean_bars_unfilled": "unfilled_bars",
    "publish_missing_timestamps": "gap_list_lines",
    "publish_metadata": "dataset_metadata",
    "publish_gap_summary": "gap_summaries",
    "artifact_manifest": "artifact_manifest",
    "build_deliverables": "segment_delivery_report",
    "quotes_to_deliverables": "clean_quote_bars",
    "publish_requested_datasets": "requested_datasets",
    "merge_downloads": "download_ledger",
    "upsert_bar_corrections": "corrected_bars",
    "apply_late_downloads": "late_download_changes",
    "refresh_rolling_window": "refreshed_bars",
    "bar_revision_history": "bar_versions",
    "bars_known_at": "bars_known_at",
    "gap_stats": "gap_stats",
    "flag_counts": "flag_counts",
    "coverage_rollup": "coverage_rollup",
    "gap_profile_by_hour": "gap_profile_by_hour",
    "gap_runs": "gap_runs",
    "market_wide_outages": "market_wide_outages",
    "gap_causes": "gap_causes",
    "refetch_requests": "refetch_requests",
    "fill_error_by_gap_length": "fill_error_by_gap_length",
    "patch_gaps_from_quotes": "quote_patches",
    "bar_rule_violations": "bar_rule_violations",
    "duplicate_conflicts": "duplicate_conflicts",
    "stale_price_runs": "stale_price_runs",
    "price_spikes": "price_spikes",
    "reconcile_bars_with_quotes": "bar_quote_agreement",
    "segment_seams": "segment_seams",
    "clock_shift_detection": "clock_shifts",
    "check_csv_columns": "csv_column_faults",
    "audit_deliverable_files": "deliverable_file_audit",
    "read_metadata": "stored_metadata",
    "validate_deliveries": "delivery_validation",
    "repair_delivery_metadata": "metadata_repairs",
    "repair_delivered_bars": "mended_rows",
    "delivered_row_defects": "delivered_row_defects",
    "gap_list_consistency": "gap_list_consistency",
    "delivery_restatements": "delivery_restatements",
    "resample_bars": "resampled_bars",
    "trading_day_bars": "trading_day_bars",
    "close_panel": "close_panel",
    "realized_volatility": "realized_volatility",
    "weekend_opening_gaps": "weekend_opening_gaps",
    "rolling_price_bands": "rolling_price_bands",
    "crossover_backtest": "crossover_results",
    "max_drawdown": "max_drawdown",
    "stop_target_outcomes": "trade_exits",
    "return_correlations": "return_correlations",
    "triangular_rate_check": "triangle_deviations",
    "quotes_asof_bars": "quotes_asof_bars",
    "bid_ask_spreads": "bid_ask_spreads",
    "approx_quoted_minutes": "quoted_minute_counts",
    "stream_minute_bars": "live_minute_bars",
    "stream_quote_sessions": "quote_sessions",
    "stream_latest_quotes": "latest_quotes",
    "stream_feed_health": "feed_health",
    "stream_segment_ingest": "ingested_line_counts",
    "stream_clean_bars": "live_clean_bars",
}


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job.__name__ in STATEMENT_BY_JOB]
)
def test_job_matches_its_sql(spark, job, sample_dir, awkward_dir, empty_dir):
    query = load_statement(STATEMENT_BY_JOB[job.__name__])

    def compare(data_dir):
        assert_same_rows(job(spark, data_dir), run_sql(query, data_dir))

    with ThreadPoolExecutor() as pool:
        list(pool.map(compare, [sample_dir, awkward_dir, empty_dir]))


def test_every_listed_job_exists():
    assert set(STATEMENT_BY_JOB) <= {job.__name__ for job in JOBS}
