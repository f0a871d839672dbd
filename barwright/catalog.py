"""Registry of the jobs available from the command line, in pipeline order."""

from __future__ import annotations

from barwright.plans.audit.files import audit_deliverable_files
from barwright.plans.audit.metadata import read_metadata
from barwright.plans.audit.repair import repair_delivered_bars
from barwright.plans.audit.rows import (
    delivered_row_defects,
    delivery_restatements,
    gap_list_consistency,
)
from barwright.plans.audit.validation import (
    repair_delivery_metadata,
    validate_deliveries,
)
from barwright.plans.cleaning.accounting import null_cell_counts, row_reconciliation
from barwright.plans.cleaning.consolidation import consolidate_sources
from barwright.plans.cleaning.continuous import (
    clean_bars,
    fill_from_prior_close,
    fill_with_limit,
    select_synthetic_bars,
)
from barwright.plans.cleaning.steps import (
    align_to_grid,
    dedup_timestamps,
    minute_grid,
    rolling_window,
)
from barwright.plans.extraction.requests import (
    extract_requested_bars,
    rejected_requests,
    year_segments,
)
from barwright.plans.extraction.resumable import continue_extraction
from barwright.plans.extraction.segments import (
    export_vendor_segments,
    extract_raw_segments,
)
from barwright.plans.gaps.causes import gap_causes, refetch_requests
from barwright.plans.gaps.coverage import (
    coverage_rollup,
    flag_counts,
    gap_profile_by_hour,
    gap_stats,
)
from barwright.plans.gaps.remedies import (
    fill_error_by_gap_length,
    patch_gaps_from_quotes,
)
from barwright.plans.gaps.runs import gap_runs, market_wide_outages
from barwright.plans.ingestion.merge import (
    merge_raw_segments,
    parse_utc_timestamps,
    quarantine_bad_lines,
)
from barwright.plans.ingestion.profiles import (
    merged_shape,
    preview_rows,
    segment_profile,
    time_bounds,
)
from barwright.plans.maintenance.downloads import (
    merge_downloads,
    upsert_bar_corrections,
)
from barwright.plans.maintenance.history import bar_revision_history, bars_known_at
from barwright.plans.maintenance.late_downloads import apply_late_downloads
from barwright.plans.maintenance.refresh import refresh_rolling_window
from barwright.plans.models.anomalies import bar_anomaly_scores
from barwright.plans.models.missing_bars import missing_bar_risk
from barwright.plans.models.regimes import market_regimes
from barwright.plans.models.volatility import volatility_forecast
from barwright.plans.publishing.delivery import artifact_manifest
from barwright.plans.publishing.end_to_end import (
    build_deliverables,
    quotes_to_deliverables,
)
from barwright.plans.publishing.fingerprints import dataset_fingerprints
from barwright.plans.publishing.requested import publish_requested_datasets
from barwright.plans.publishing.single_files import (
    clean_bars_unfilled,
    clean_raw_segments,
    publish_gap_summary,
    publish_metadata,
    publish_missing_timestamps,
)
from barwright.plans.quality.columns import check_csv_columns
from barwright.plans.quality.prices import (
    price_spikes,
    reconcile_bars_with_quotes,
    stale_price_runs,
)
from barwright.plans.quality.raw_files import clock_shift_detection, segment_seams
from barwright.plans.quality.rules import bar_rule_violations, duplicate_conflicts
from barwright.plans.research.backtest import crossover_backtest, max_drawdown
from barwright.plans.research.clipping import sigma_clipped_returns
from barwright.plans.research.correlations import return_correlations
from barwright.plans.research.cross_rates import (
    currency_conversion_routes,
    triangular_rate_check,
)
from barwright.plans.research.exits import stop_target_outcomes
from barwright.plans.research.indicators import (
    exponential_indicators,
    rolling_price_bands,
)
from barwright.plans.research.quote_feed import approx_quoted_minutes, quotes_asof_bars
from barwright.plans.research.resampling import (
    close_panel,
    resample_bars,
    trading_day_bars,
)
from barwright.plans.research.returns import (
    approx_return_quantiles,
    realized_volatility,
    weekend_opening_gaps,
)
from barwright.plans.research.spreads import bid_ask_spreads
from barwright.plans.research.swings import price_swings
from barwright.streaming.bars import stream_clean_bars
from barwright.streaming.quotes import (
    stream_feed_health,
    stream_latest_quotes,
    stream_minute_bars,
    stream_quote_sessions,
)
from barwright.streaming.segments import stream_segment_ingest

JOBS = (
    extract_raw_segments,
    export_vendor_segments,
    extract_requested_bars,
    rejected_requests,
    year_segments,
    continue_extraction,
    merge_raw_segments,
    quarantine_bad_lines,
    parse_utc_timestamps,
    segment_profile,
    merged_shape,
    preview_rows,
    time_bounds,
    rolling_window,
    dedup_timestamps,
    minute_grid,
    align_to_grid,
    clean_bars,
    fill_from_prior_close,
    fill_with_limit,
    select_synthetic_bars,
    row_reconciliation,
    null_cell_counts,
    consolidate_sources,
    clean_raw_segments,
    clean_bars_unfilled,
    publish_missing_timestamps,
    publish_metadata,
    publish_gap_summary,
    artifact_manifest,
    build_deliverables,
    quotes_to_deliverables,
    publish_requested_datasets,
    dataset_fingerprints,
    merge_downloads,
    upsert_bar_corrections,
    apply_late_downloads,
    refresh_rolling_window,
    bar_revision_history,
    bars_known_at,
    gap_stats,
    flag_counts,
    coverage_rollup,
    gap_profile_by_hour,
    gap_runs,
    market_wide_outages,
    gap_causes,
    refetch_requests,
    fill_error_by_gap_length,
    patch_gaps_from_quotes,
    bar_rule_violations,
    duplicate_conflicts,
    stale_price_runs,
    price_spikes,
    reconcile_bars_with_quotes,
    segment_seams,
    clock_shift_detection,
    check_csv_columns,
    audit_deliverable_files,
    read_metadata,
    validate_deliveries,
    repair_delivery_metadata,
    repair_delivered_bars,
    delivered_row_defects,
    gap_list_consistency,
    delivery_restatements,
    resample_bars,
    trading_day_bars,
    close_panel,
    realized_volatility,
    approx_return_quantiles,
    weekend_opening_gaps,
    sigma_clipped_returns,
    rolling_price_bands,
    exponential_indicators,
    crossover_backtest,
    max_drawdown,
    stop_target_outcomes,
    price_swings,
    return_correlations,
    triangular_rate_check,
    currency_conversion_routes,
    quotes_asof_bars,
    bid_ask_spreads,
    approx_quoted_minutes,
    volatility_forecast,
    missing_bar_risk,
    market_regimes,
    bar_anomaly_scores,
    stream_minute_bars,
    stream_quote_sessions,
    stream_latest_quotes,
    stream_feed_health,
    stream_segment_ingest,
    stream_clean_bars,
)
