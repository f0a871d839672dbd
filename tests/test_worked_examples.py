"""Tests on small synthetic datasets with hand-computed results, covering both sides of each boundary."""

import json
import math
from operator import itemgetter

import pytest

from barwright.plans.audit.files import audit_deliverable_files
from barwright.plans.audit.metadata import read_metadata
from barwright.plans.audit.repair import repair_delivered_bars
from barwright.plans.audit.rows import delivered_row_defects, gap_list_consistency
from barwright.plans.cleaning import steps
from barwright.plans.cleaning.consolidation import consolidate_sources
from barwright.plans.cleaning.continuous import fill_from_prior_close, fill_with_limit
from barwright.plans.cleaning.steps import align_to_grid, dedup_timestamps, minute_grid
from barwright.plans.extraction.requests import rejected_requests
from barwright.plans.extraction.segments import extract_raw_segments
from barwright.plans.gaps.causes import gap_causes, refetch_requests
from barwright.plans.gaps.coverage import flag_counts
from barwright.plans.gaps.runs import market_wide_outages
from barwright.plans.maintenance.downloads import upsert_bar_corrections
from barwright.plans.maintenance.history import bars_known_at
from barwright.plans.publishing.delivery import artifact_manifest
from barwright.plans.quality.columns import check_csv_columns
from barwright.plans.quality.prices import stale_price_runs
from barwright.plans.quality.raw_files import clock_shift_detection
from barwright.plans.research.backtest import crossover_backtest, max_drawdown
from barwright.plans.research.correlations import return_correlations
from barwright.plans.research.exits import ExitRule, stop_target_outcomes
from barwright.plans.research.indicators import exponential_indicators
from tests.examples import (
    DELIVERY,
    STEM,
    at_minute,
    make_delivered_rows,
    make_bar_series,
    make_stored_file,
)
from tests.files import read_file_contents
from tests.tables import (
    MINUTE,
    bar,
    make_quote,
    collect_records,
    make_segment_tables,
    collect_tuples,
    utc,
)


@pytest.mark.parametrize("most_odd_times", [0, steps.MAX_ODD_TIMES_PER_DAY])
def test_dedup_keeps_first_arrival_and_sorts_null_timestamps_last(
    spark, tables, monkeypatch, most_odd_times
):
    monkeypatch.setattr(steps, "MAX_ODD_TIMES_PER_DAY", most_odd_times)
    data = tables(
        vendor_bars=[
            bar(None),
            bar(at_minute(1), None),
            bar(at_minute(1), 2.0),
            bar(at_minute(0.5), 3.0),
            bar(None),
        ]
    )
    result_df = dedup_timestamps(spark, data).select(
        "row_no", "ts", "bar_id", "close", "copies"
    )
    assert collect_tuples(result_df, "row_no") == [
        (1, at_minute(0.5), 4, 3.0, 1),
        (2, at_minute(1), 2, None, 2),
        (3, None, 1, 1.0, 2),
    ]


def test_minute_grid_is_anchored_to_first_bar(spark, tables):
    data = tables(
        vendor_bars=[
            bar(at_minute(-0.5), 1.0),
            bar(at_minute(0.5), 2.0, open=None),
            bar(at_minute(2), 3.0),
        ]
    )
    assert collect_tuples(minute_grid(spark, data), "ts") == [
        ("AAABBB", at_minute(minute)) for minute in (-0.5, 0.5, 1.5)
    ]
    aligned_df = align_to_grid(spark, data).select(
        "ts", "close", "missing_bar", "day_of_week"
    )
    assert collect_tuples(aligned_df, "ts") == [
        (at_minute(-0.5), 1.0, False, 6),
        (at_minute(0.5), 2.0, True, 0),
        (at_minute(1.5), None, True, 0),
    ]


def test_flag_counts_are_ordered_by_descending_frequency(spark, tables):
    last_minute_by_pair = {"AAABBB": 4, "CCCDDD": 3, "EEEFFF": 1}
    data = tables(
        vendor_bars=[
            bar(at_minute(minute), pair=pair)
            for pair, last in last_minute_by_pair.items()
            for minute in (0, last)
        ]
    )
    assert collect_tuples(flag_counts(spark, data)) == [
        ("AAABBB", True, 3, 1),
        ("AAABBB", False, 2, 2),
        ("CCCDDD", False, 2, 1),
        ("CCCDDD", True, 2, 2),
        ("EEEFFF", False, 2, 1),
    ]


def test_limited_forward_fill_covers_five_minutes_from_sunday_bar(spark, tables):
    data = tables(
        vendor_bars=[bar(at_minute(-4), 1.0), bar(at_minute(3), 2.0, volume=None)]
    )
    assert collect_tuples(
        fill_with_limit(spark, data).select("ts", "close", "volume", "missing_bar"),
        "ts",
    ) == [
        (at_minute(0), 1.0, 1.0, True),
        (at_minute(1), 1.0, 1.0, True),
        (at_minute(2), None, None, True),
        (at_minute(3), 2.0, None, False),
    ]


def test_gap_is_filled_with_flat_bar_at_prior_close(spark, tables):
    data = tables(
        vendor_bars=[bar(at_minute(0), 1.0, high=3.0, close=2.0), bar(at_minute(2))]
    )
    assert collect_tuples(fill_from_prior_close(spark, data), "ts")[1] == (
        "AAABBB",
        at_minute(1),
        2.0,
        2.0,
        2.0,
        2.0,
        0.0,
        True,
    )


def test_missing_minutes_are_classified_by_first_matching_cause(spark, tables):
    closures = [
        {"currency": "BBB", "start_ts": at_minute(-9), "end_ts": at_minute(2)},
        {"currency": None, "start_ts": at_minute(1), "end_ts": at_minute(3)},
        {"currency": "CCC", "start_ts": at_minute(0), "end_ts": at_minute(9)},
        {"currency": None, "start_ts": at_minute(0), "end_ts": None},
    ]
    data = tables(
        vendor_bars=[
            bar("2024-01-05 21:58"),
            bar(at_minute(3), open=None),
            bar(at_minute(5)),
        ],
        market_closures=closures,
    )
    assert collect_tuples(gap_causes(spark, data).drop("pair"), "cause") == [
        ("closure", 3, at_minute(0), at_minute(2)),
        ("friday_close", 120, utc("2024-01-05 22:00"), utc("2024-01-05 23:59")),
        ("null_open", 1, at_minute(3), at_minute(3)),
        ("unexplained", 2, utc("2024-01-05 21:59"), at_minute(4)),
        ("weekend", 2880, utc("2024-01-06 00:00"), at_minute(-1)),
    ]


def test_gaps_at_most_one_hour_apart_merge_into_one_refetch_request(spark, tables):
    data = tables(
        vendor_bars=[
            bar(at_minute(minute))
            for minute in range(-3, 130)
            if minute not in (-2, 1, 61, 122)
        ]
    )
    assert collect_tuples(refetch_requests(spark, data), "start_ts") == [
        ("AAABBB", at_minute(1), at_minute(61), 2),
        ("AAABBB", at_minute(122), at_minute(122), 1),
    ]


def test_outage_requires_at_least_three_pairs_and_80_percent_missing(spark, tables):
    pair_count_by_minute = {0: 5, 1: 1, 2: 0, 3: 2, 4: 1, 5: 5, 6: 0, 7: 2}
    data = tables(
        vendor_bars=[
            bar(at_minute(m), pair=f"PAIR{n}")
            for m, count in pair_count_by_minute.items()
            for n in range(count)
        ]
    )
    assert collect_tuples(market_wide_outages(spark, data), "outage_start") == [
        (at_minute(1), at_minute(2), 2, 5),
        (at_minute(4), at_minute(4), 1, 4),
    ]


def test_stale_run_requires_five_flat_bars_and_can_span_midnight(spark, tables):
    data = tables(
        vendor_bars=make_bar_series([1.0] * 5 + [2.0] * 4 + [None, 2.0], start=-2)
    )
    assert collect_tuples(stale_price_runs(spark, data)) == [
        ("AAABBB", at_minute(-2), at_minute(2), 5, 1.0)
    ]


def test_max_drawdown_breaks_ties_by_earliest_occurrence(spark, tables):
    rows = (
        make_bar_series([2.0, 4.0, 4.0, 1.0, 3.0, 4.0, 1.0])
        + make_bar_series([1.0, 2.0], "RISING")
        + make_bar_series([2.0, 1.0], "SINKER")
    )
    assert collect_tuples(max_drawdown(spark, tables(vendor_bars=rows)), "pair") == [
        ("AAABBB", 0.75, at_minute(1), at_minute(3), at_minute(5)),
        ("RISING", 0.0, at_minute(0), at_minute(0), at_minute(1)),
        ("SINKER", 0.5, at_minute(0), at_minute(1), None),
    ]


def test_crossover_signal_takes_effect_on_next_bar(spark, tables):
    """The position is long from 20 to 1, where the fast SMA (8.4) crosses below the slow SMA (9.6), then short to 0.5."""
    data = tables(vendor_bars=make_bar_series([10.0] * 20 + [20.0, 1.0, 1.0, 0.5]))
    assert collect_tuples(crossover_backtest(spark, data).drop("pair"), "fast") == [
        (5, 20, 24, 2, 2, 2, pytest.approx(0.1)),
        (10, 60, 24, 0, 0, 0, 1.0),
        (30, 240, 24, 0, 0, 0, 1.0),
    ]


def test_trades_exit_at_stop_target_or_timeout(spark, tables):
    rows = [
        bar(at_minute(0), 4.0),
        bar(at_minute(1), 5.0),
        bar(at_minute(2), 6.0, high=8.0),
        bar(at_minute(4), 6.0, high=10.0, low=2.5),
    ]
    rows += [bar(at_minute(5), 0.0), bar(at_minute(7), 7.0), bar(at_minute(11), 99.0)]
    result_df = stop_target_outcomes(
        spark,
        tables(vendor_bars=rows),
        rule=ExitRule(upper=2.0, lower=0.5, max_minutes=3),
    )
    assert collect_tuples(result_df.drop("pair"), "ts") == [
        (at_minute(0), 4.0, "upper", at_minute(2), 6.0, 2),
        (at_minute(1), 5.0, "both", at_minute(4), 6.0, 2),
        (at_minute(2), 6.0, "lower", at_minute(4), 6.0, 1),
        (at_minute(4), 6.0, "timeout", at_minute(7), 7.0, 1),
        (at_minute(7), 7.0, "no_data", None, None, 0),
        (at_minute(11), 99.0, "no_data", None, None, 0),
    ]


def test_ema_is_numerically_stable_for_extreme_prices(spark, tables):
    closes = {"GIANTS": [1.0] * 900 + [1e300] + [1.0] * 700, "DWARFS": [1e-290] * 1600}
    data = tables(
        vendor_bars=[
            row
            for pair, values in closes.items()
            for row in make_bar_series(values, pair)
        ]
    )
    result_rows = collect_records(exponential_indicators(spark, data), "ts")
    for pair, values in closes.items():
        ema = values[0]
        expected = [ema := 2 / 13 * value + 11 / 13 * ema for value in values]
        assert [
            row["ema_12"] for row in result_rows if row["pair"] == pair
        ] == pytest.approx(expected, rel=1e-11, abs=0)


def test_correlation_is_defined_for_tiny_variance_and_null_for_zero_variance(
    spark, tables
):
    closes = [math.exp(0.001 * step + 1e-10 * (step % 2)) for step in range(40)]
    rows = (
        make_bar_series(closes, "AAABBB", -20)
        + make_bar_series(closes, "AAACCC", -20)
        + make_bar_series([1.5] * 40, "AAADDD", -20)
    )
    assert collect_tuples(
        return_correlations(spark, tables(vendor_bars=rows)), "pair_a", "pair_b"
    ) == [
        ("AAABBB", "AAACCC", 39, pytest.approx(1.0)),
        ("AAABBB", "AAADDD", 39, None),
        ("AAACCC", "AAADDD", 39, None),
    ]


def test_volume_sums_are_accurate_at_extreme_magnitudes(spark, tables):
    sizes = [
        (minute, size) for minute, size in enumerate([1e-20, 1e30]) for _ in range(2)
    ]
    data = tables(
        fx_quotes=[
            make_quote(at_minute(minute), size=size, seq=n * 10**6)
            for n, (minute, size) in enumerate(sizes)
        ]
    )
    assert collect_tuples(
        extract_raw_segments(spark, data).select("volume"), "volume"
    ) == [(2e-20,), (2e30,)]


def test_consolidation_prefers_agreeing_sources_over_outlier(spark, tables, out):
    lines = [
        f"{at_minute(minute)},{price},{price},{price},{price}"
        for minute, price in enumerate([5000, 5000, 2, 4])
    ]
    data = tables(
        vendor_bars=[
            *make_bar_series([5001.0, 5002.0, 1.0, 0.0]),
            bar(at_minute(3), 4.0),
            bar(at_minute(4.5)),
        ],
        fx_quotes=[
            make_quote(at_minute(1), 5000.5),
            make_quote(at_minute(2), 3.0),
            make_quote(at_minute(3), 4.0, side="ask"),
        ],
        **make_segment_tables(
            [("AAABBB", "\n".join(["timestamp,open,high,low,close", *lines]))]
        ),
    )
    result_df = consolidate_sources(spark, data, str(out)).select(
        "ts", "close", "source", "n_sources", "status"
    )
    assert collect_tuples(result_df, "ts") == [
        (at_minute(0), 5001.0, "vendor", 2, "confirmed"),
        (at_minute(1), 5000.0, "files", 3, "confirmed"),
        (at_minute(2), 1.0, "vendor", 3, "disputed"),
        (at_minute(3), 4.0, "files", 1, "single"),
    ]
    outvoted_df = spark.read.parquet(f"{out}/outvoted_bars").select("ts", "source")
    assert collect_tuples(outvoted_df, "ts", "source") == [
        (at_minute(1), "vendor"),
        (at_minute(2), "files"),
        (at_minute(2), "quotes"),
    ]


def test_snapshot_and_upsert_use_latest_fetch_with_inclusive_cutoff(spark, tables):
    def make_fetched_bar(minutes_after_cutoff, minute, price):
        return bar(
            at_minute(minute),
            price,
            fetched_at=utc("2025-11-24 00:00") + minutes_after_cutoff * MINUTE,
        )

    rows = [make_fetched_bar(-1, minute, 1.0) for minute in range(3)]
    data = tables(
        vendor_bars=[
            make_fetched_bar(0, 1, 1.0),
            make_fetched_bar(0, 2, 2.0),
            make_fetched_bar(0, 2, 3.0),
            make_fetched_bar(1, 3, 4.0),
            *rows,
        ]
    )
    assert collect_tuples(bars_known_at(spark, data).select("ts", "close"), "ts") == [
        (at_minute(0), 1.0),
        (at_minute(1), 1.0),
        (at_minute(2), 3.0),
    ]
    assert collect_tuples(
        upsert_bar_corrections(spark, data).select("ts", "bar_id", "action"), "ts"
    ) == [
        (at_minute(0), 5, "kept"),
        (at_minute(1), 1, "unchanged"),
        (at_minute(2), 3, "updated"),
        (at_minute(3), 4, "inserted"),
    ]


def test_rejected_requests_report_first_failed_check(spark, tables):
    valid_request = {
        "pair": "AAABBB",
        "interval_minutes": 1,
        "side": "ask",
        "start_ts": at_minute(0),
        "end_ts": at_minute(0),
    }
    overrides = [
        {},
        {"interval_minutes": 0, "side": None},
        {"side": "Bid"},
        {"end_ts": None},
        {"end_ts": at_minute(-1)},
    ]
    result_df = rejected_requests(
        spark,
        tables(extract_requests=[valid_request | override for override in overrides]),
    )
    assert collect_tuples(result_df.select("request_id", "reason"), "request_id") == [
        (2, "bad_interval"),
        (3, "bad_side"),
        (4, "open_range"),
        (5, "reversed_range"),
    ]


def test_file_names_use_weekday_date_range_and_url_encoded_pair(spark, tables):
    rows = [
        bar("2024-01-07 22:00", pair="A/B C"),
        bar("2024-01-13 00:00", pair="A/B C"),
        bar("2024-01-07 22:00"),
    ]
    stem = "A%2FB+C_1m_UTC_2024-01-08_2024-01-12"
    assert collect_tuples(
        artifact_manifest(spark, tables(vendor_bars=rows)), "kind"
    ) == [
        ("A/B C", "bars", f"{stem}.csv"),
        ("A/B C", "gap_list", f"{stem}_missing_timestamps.txt"),
        ("A/B C", "gap_summary", f"{stem}_gap_summary.txt"),
        ("A/B C", "metadata", f"{stem}_meta.json"),
    ]


def test_clock_shift_detection_requires_at_least_ten_matches(spark, tables):
    def make_shifted_file(shift_hours, n_rows):
        return "AAABBB", "\n".join(
            [
                "timestamp,close",
                *[f"{at_minute(60 * shift_hours + n)},{n + 1}" for n in range(n_rows)],
            ]
        )

    segment_tables = make_segment_tables(
        [
            make_shifted_file(14, 10),
            make_shifted_file(-12, 9),
            make_shifted_file(0, 10),
            make_shifted_file(15, 10),
        ]
    )
    data = tables(
        vendor_bars=make_bar_series([n + 1.0 for n in range(10)]), **segment_tables
    )
    assert collect_tuples(
        clock_shift_detection(spark, data).drop("pair"), "file_id"
    ) == [
        (1, 10, 14, 10, 0, True),
        (2, 9, -12, 9, 0, False),
        (3, 10, 0, 10, 10, False),
        (4, 10, 0, 0, 0, False),
    ]


def test_csv_headers_are_validated_against_required_columns(spark, tables):
    files = [
        "timestamp,open,close\n1,2,3\n\n1,2\n,,,",
        "UTC, Open ,close",
        "close,open,UTC",
        "open,CLOSE,open,",
        None,
    ]
    data = tables(**make_segment_tables([("AAABBB", text) for text in files]))
    assert collect_tuples(
        check_csv_columns(spark, data, required="timestamp,open,close").drop("pair"),
        "file_id",
    ) == [
        (1, "exact", "", "", "", 2),
        (2, "renamed", "", "", "", 0),
        (3, "reordered", "", "timestamp,close", "", 0),
        (4, "different", "timestamp,close", "open", "CLOSE,open,", 0),
        (5, "absent", None, None, None, None),
    ]


def test_all_defects_are_reported_for_each_delivered_row(spark, tables):
    rows = make_delivered_rows(
        ("2024-01-05T23:59:00Z", {}),
        ("2024-01-08T00:00:00Z", {"missing_bar": None}),
        ("2024-01-08 00:01:00", {"volume": math.nan}),
        ("2024-01-07T23:59:00Z", {}),
        ("2024-01-08T00:02:00Z", {}),
        ("2024-01-08T00:02:00Z", {}),
    )
    result_df = delivered_row_defects(spark, tables(delivered_bars=rows)).drop(
        "delivery_id"
    )
    assert collect_tuples(result_df, "line_no", "defect") == [
        (2, "hole_after"),
        (2, "null_flag"),
        (3, "bad_timestamp"),
        (3, "null_measure"),
        (4, "out_of_order"),
        (4, "weekend"),
        (6, "repeated"),
    ]


def test_read_metadata_accepts_only_strict_json_objects(spark, tables):
    contents = [
        '{"total_rows": 3, "pair": 5}',
        '{"total_rows": NaN}',
        '{"x": Infinity}',
        "{'pair': 'A'}",
        "[]",
    ]
    files = [
        make_stored_file("_meta.json", content, n)
        for n, content in enumerate(contents, start=1)
    ]
    result_df = read_metadata(
        spark, tables(deliveries=[DELIVERY] * 6, stored_files=files)
    )
    assert collect_tuples(
        result_df.select("delivery_id", "status", "total_rows", "meta_pair"),
        "delivery_id",
    ) == [
        (1, "ok", 3, None),
        *[(n, "unreadable", None, None) for n in range(2, 6)],
        (6, "absent", None, None),
    ]


def test_misnamed_file_is_reported_as_missing_and_unexpected(spark, tables):
    data = tables(
        deliveries=[DELIVERY],
        stored_files=[
            make_stored_file(".csv", None),
            make_stored_file("_meta.JSON", "{}"),
        ],
    )
    assert collect_tuples(
        audit_deliverable_files(spark, data).select("kind", "present"), "kind"
    ) == [
        ("bars", True),
        ("gap_list", False),
        ("gap_summary", False),
        ("metadata", False),
        ("unexpected", True),
    ]


def test_repair_produces_valid_delivery_and_is_idempotent(spark, tables, tmp_path):
    rows = make_delivered_rows(
        ("2024-01-08T00:02:00Z", {"close": 3.0, "missing_bar": None}),
        ("2024-01-05T23:59:00Z", {}),
        ("2024-01-07T23:59:00Z", {"close": 2.0}),
        ("2024-01-08T00:01:00Z", {"close": math.nan}),
        ("2024-01-08T00:01:00Z", {}),
        ("2024-01-08T00:01:30Z", {}),
        ("noon", {}),
    )
    original_gap_list = (
        "2024-01-06T00:00:00Z\njunk\n2024-01-06T00:00:00Z\n2024-01-08T00:01:00Z"
    )
    files = [
        make_stored_file("_meta.json", '{"source": "Süd"}'),
        make_stored_file("_missing_timestamps.txt", original_gap_list),
    ]

    def run_repair(run_name, **input_tables):
        result_df = repair_delivered_bars(
            spark,
            tables(deliveries=[DELIVERY], **input_tables),
            str(tmp_path / run_name),
        )
        kinds = ("bars", "gap_list", "metadata", "gap_summary")
        output_files = {
            file: text
            for kind in kinds
            for file, text in read_file_contents(
                tmp_path / run_name / "reissued" / kind
            ).items()
        }
        return collect_records(result_df, "line_no"), output_files

    repaired_rows, output_files = run_repair(
        "first",
        delivered_bars=[*rows, {**rows[0], "delivery_id": 9}],
        stored_files=files,
    )
    assert list(
        map(
            itemgetter("timestamp", "close", "missing_bar", "old_line_no", "action"),
            repaired_rows,
        )
    ) == [
        ("2024-01-05T23:59:00Z", 1.0, False, 2, "kept"),
        ("2024-01-08T00:00:00Z", 2.0, True, None, "added"),
        ("2024-01-08T00:01:00Z", 2.0, False, 4, "mended"),
        ("2024-01-08T00:02:00Z", 3.0, True, 1, "mended"),
    ]
    dropped_rows = collect_records(
        spark.read.parquet(f"{tmp_path}/first/reissued/dropped_rows"), "line_no"
    )
    reasons = [row["reason"] for row in dropped_rows]
    assert reasons == [
        "unknown_delivery",
        "weekend",
        "repeated",
        "off_grid",
        "bad_timestamp",
    ]
    assert json.loads(output_files[f"{STEM}_meta.json"])["source"] == "Süd"

    reissued_tables = {
        "delivered_bars": [
            {**row, "ts_text": row["timestamp"]} for row in repaired_rows
        ],
        "stored_files": [
            make_stored_file(name.removeprefix(STEM), text)
            for name, text in output_files.items()
        ],
    }
    consistency_df = gap_list_consistency(
        spark, tables(deliveries=[DELIVERY], **reissued_tables)
    )
    assert collect_tuples(consistency_df.select("listed", "listed_weekend", "ok")) == [
        (3, 1, True)
    ]
    rerun_rows, rerun_files = run_repair("second", **reissued_tables)
    assert ([row["action"] for row in rerun_rows], rerun_files) == (
        ["kept"] * 4,
        output_files,
    )
