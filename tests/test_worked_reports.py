"""Tests for profiles, quality reports and research series on small synthetic datasets with hand-computed results."""

import json
import math
from datetime import date

from pytest import approx

from barwright.plans.audit.rows import delivery_restatements
from barwright.plans.audit.validation import validate_deliveries
from barwright.plans.cleaning.accounting import null_cell_counts, row_reconciliation
from barwright.plans.gaps.coverage import gap_profile_by_hour
from barwright.plans.gaps.remedies import fill_error_by_gap_length
from barwright.plans.gaps.runs import gap_runs
from barwright.plans.ingestion.merge import quarantine_bad_lines
from barwright.plans.ingestion.profiles import merged_shape, preview_rows, time_bounds
from barwright.plans.quality.prices import price_spikes, reconcile_bars_with_quotes
from barwright.plans.quality.raw_files import segment_seams
from barwright.plans.quality.rules import duplicate_conflicts
from barwright.plans.research.cross_rates import triangular_rate_check
from barwright.plans.research.indicators import rolling_price_bands
from barwright.plans.research.quote_feed import quotes_asof_bars
from barwright.plans.research.resampling import close_panel, trading_day_bars
from barwright.plans.research.returns import realized_volatility, weekend_opening_gaps
from barwright.plans.research.spreads import bid_ask_spreads
from tests.examples import (
    DELIVERY,
    at_minute,
    make_delivered_rows,
    make_bar_series,
    make_stored_file,
)
from tests.tables import bar, make_quote, make_segment_tables, collect_tuples, utc

MONDAY = date(2024, 1, 8)


def test_quarantined_lines_report_first_failed_check(spark, tables):
    lines = [
        "UTC,Open",
        "UTC,Open",
        "junk,1,2",
        "31/02/2024 10:00,x",
        "01/02/2024 10:00,1d",
        "",
        ",NA",
    ]
    segment_tables = make_segment_tables([("AAABBB", "\n".join(lines))])
    segment_tables["segment_lines"].append(
        {"file_id": 9, "line_no": 9, "line": "stray"}
    )
    assert collect_tuples(
        quarantine_bad_lines(spark, tables(**segment_tables)).select(
            "line_no", "pair", "reason"
        ),
        "line_no",
    ) == [
        (1, "AAABBB", "repeated_header"),
        (2, "AAABBB", "too_many_fields"),
        (3, "AAABBB", "bad_timestamp"),
        (4, "AAABBB", "bad_number"),
        (9, None, "no_header"),
    ]


def test_merged_shape_uses_row_order_not_timestamp_order(spark, tables):
    files = [
        f"UTC, Close\n{at_minute(5)},1\njunk,1",
        None,
        f"Remark,timestamp,open\nx,{at_minute(9)},1\nx,{at_minute(2)},1",
    ]
    result_df = merged_shape(
        spark, tables(**make_segment_tables([("AAABBB", text) for text in files]))
    )
    assert collect_tuples(result_df) == [
        ("AAABBB", 2, 3, 4, "timestamp,close,Remark,open", at_minute(5), at_minute(2))
    ]


def test_segment_boundaries_are_classified_as_overlap_contiguous_or_gap(spark, tables):
    minutes_by_file = [(5, 6), (0, 5, 5), (7,), (8.5,)]
    files = [
        (
            "AAABBB",
            "\n".join(["timestamp", *[str(at_minute(minute)) for minute in minutes]]),
        )
        for minutes in minutes_by_file
    ]
    result_df = segment_seams(spark, tables(**make_segment_tables(files)))
    assert collect_tuples(
        result_df.select("file_id", "covered_until", "seam", "shadowed_rows"), "file_id"
    ) == [
        (1, at_minute(5), "overlap", 0),
        (2, None, "first", 2),
        (3, at_minute(6), "contiguous", 0),
        (4, at_minute(7), "hole", 0),
    ]


def test_reconciliation_and_profiles_account_for_all_raw_rows_and_nulls(spark, tables):
    rows = [
        bar(None, math.nan),
        bar(at_minute(3)),
        bar(at_minute(3), 2.0, volume=None),
        bar(at_minute(1.5)),
        bar(at_minute(-1), volume=None),
    ]
    data = tables(vendor_bars=[*rows, bar(at_minute(1), open=None)])
    assert collect_tuples(row_reconciliation(spark, data)) == [
        ("AAABBB", 6, 1, 1, 1, 1, 1, 1, 2, 4)
    ]
    assert collect_tuples(time_bounds(spark, data)) == [
        ("AAABBB", 6, at_minute(-1), at_minute(3), None, at_minute(1), 3)
    ]
    preview_df = preview_rows(spark, data).select("row_no", "ts", "open")
    assert collect_tuples(preview_df, "row_no") == [
        (1, None, None),
        (2, at_minute(3), 1.0),
    ]
    assert collect_tuples(null_cell_counts(spark, data).drop("pair"), "stage") == [
        ("filled", 4, 0, 0, 0, 0, 1, 1),
        ("raw", 6, 2, 1, 1, 1, 2, 7),
        ("unfilled", 4, 3, 2, 2, 2, 2, 11),
    ]


def test_duplicates_conflict_only_when_values_differ(spark, tables):
    rows = [
        bar(at_minute(0), None),
        bar(at_minute(0), math.nan),
        bar(at_minute(1)),
        bar(at_minute(1)),
        bar(at_minute(1), close=2.0, volume=None),
    ]
    result_df = duplicate_conflicts(spark, tables(vendor_bars=rows))
    assert collect_tuples(result_df) == [
        ("AAABBB", at_minute(1), 3, 2, 3, "close,volume", 1.0, 2.0)
    ]


def test_gaps_are_ranked_by_weekday_minutes_and_profiled_by_hour(spark, tables):
    data = tables(
        vendor_bars=[
            bar(at_minute(-10), volume=-1.0),
            bar(at_minute(1), volume=2.0),
            bar(at_minute(4), volume=4.0),
        ]
    )
    assert collect_tuples(gap_runs(spark, data).drop("pair"), "gap_rank") == [
        (at_minute(2), at_minute(3), 2, 2, 1),
        (at_minute(-9), at_minute(0), 10, 1, 2),
    ]
    profile_df = gap_profile_by_hour(spark, data).drop("pair")
    assert collect_tuples(profile_df, "day_of_week") == [
        (0, 0, 5, 3, 0.6, 3.0),
        (6, 23, 10, 9, 0.9, None),
    ]


def test_fill_error_is_bucketed_by_gap_length(spark, tables):
    rows = [
        bar(at_minute(minute), price)
        for minute, price in [(0, 1.0), (1, 2.0), (4, 1.0), (10, 2.0), (17, 2.5)]
    ]
    assert collect_tuples(
        fill_error_by_gap_length(spark, tables(vendor_bars=rows)).drop("pair"),
        "gap_class",
    ) == [
        ("0", 1, 10_000, 10_000, 10_000),
        ("2-5", 2, 7500, 7500, 10_000),
        ("6-60", 1, 2500, 2500, 2500),
    ]


def test_price_spike_requires_deviation_above_50_bps_from_median(spark, tables):
    data = tables(vendor_bars=make_bar_series([1000.0, 1005.0, 1000.0, 994.0, 1000.0]))
    assert collect_tuples(price_spikes(spark, data)) == [
        ("AAABBB", at_minute(3), 994.0, 1000.0, -60.0)
    ]


def test_bars_are_reconciled_with_last_bid_in_same_minute(spark, tables):
    bids = [
        make_quote(at_minute(0.9), 5000.0),
        make_quote(at_minute(0.1), 1.0),
        make_quote(at_minute(1), 5000.0),
        make_quote(at_minute(3)),
    ]
    data = tables(
        vendor_bars=make_bar_series([5001.0, 5002.0, 1.0]),
        fx_quotes=[*bids, make_quote(at_minute(2), side="ask")],
    )
    assert collect_tuples(reconcile_bars_with_quotes(spark, data)) == [
        ("AAABBB", MONDAY, 2, 1, 1, 1, 4.0)
    ]


def test_delivery_is_valid_only_if_all_checks_pass(spark, tables):
    def make_delivery_files(delivery_id, total_rows):
        meta = {
            "pair": "AAABBB",
            "from": "b",
            "to": "a",
            "total_rows": total_rows,
            "missing_bars": 1,
        }
        suffixes = [".csv", "_gap_summary.txt", "_missing_timestamps.txt", "_meta.json"]
        return [
            make_stored_file(suffix, json.dumps(meta), delivery_id)
            for suffix in suffixes
        ]

    rows = [
        row
        for n in (1, 2)
        for row in make_delivered_rows(
            ("b", {}), ("a", {"missing_bar": True}), delivery_id=n
        )
    ]
    data = tables(
        deliveries=[DELIVERY] * 3,
        delivered_bars=rows,
        stored_files=make_delivery_files(1, 2) + make_delivery_files(2, 3),
    )
    assert collect_tuples(
        validate_deliveries(spark, data).drop("pair"), "delivery_id"
    ) == [
        (1, 2, 1, 1, 0, "b", "a", True, True, True, True, True),
        (2, 2, 1, 1, 0, "b", "a", True, True, True, False, False),
        (3, 0, 0, 0, 0, None, None, False, False, False, False, False),
    ]


def test_restatement_assigns_one_change_type_per_minute(spark, tables):
    missing_flag = {"missing_bar": True}
    old_rows = make_delivered_rows(
        ("a", {}), ("b", missing_flag), ("c", {}), ("d", {}), ("e", {"low": None})
    )
    new_row_specs = [
        ("b", {"low": 0.5}),
        ("c", missing_flag),
        ("d", {"low": 0.5}),
        ("e", {"low": math.nan}),
        ("e", {}),
        ("f", {}),
    ]
    data = tables(
        deliveries=[DELIVERY] * 2,
        delivered_bars=old_rows + make_delivered_rows(*new_row_specs, delivery_id=2),
    )
    assert collect_tuples(delivery_restatements(spark, data)) == [
        (2, "AAABBB", 1, 1, 1, 1, 1, 1, 1)
    ]


def test_trading_day_rolls_over_at_5pm_new_york_with_and_without_dst(spark, tables):
    timestamps = [
        "2024-01-08 21:59",
        "2024-01-08 22:00",
        "2024-01-09 21:59",
        "2024-07-08 20:59",
        "2024-07-08 21:00",
    ]
    result_df = trading_day_bars(
        spark, tables(vendor_bars=[bar(ts, n + 1.0) for n, ts in enumerate(timestamps)])
    )
    assert collect_tuples(
        result_df.select("trading_date", "open", "close", "volume"), "trading_date"
    ) == [
        (MONDAY, 1.0, 1.0, 1.0),
        (date(2024, 1, 9), 2.0, 3.0, 2.0),
        (date(2024, 7, 8), 4.0, 4.0, 1.0),
        (date(2024, 7, 9), 5.0, 5.0, 1.0),
    ]


def test_close_panel_orders_pairs_by_descending_observed_bar_count(spark, tables):
    data = tables(
        vendor_bars=[
            bar(at_minute(1), 1.0),
            bar(at_minute(0), 2.0, "CCCDDD"),
            bar(at_minute(2), 3.0, "CCCDDD"),
        ]
    )
    assert [
        row[1:5] + row[-1:]
        for row in collect_tuples(close_panel(spark, data), "timestamp")
    ] == [
        ("CCCDDD,AAABBB", 2.0, None, None, 1),
        ("CCCDDD,AAABBB", 2.0, 1.0, None, 1),
        ("CCCDDD,AAABBB", 3.0, None, None, 1),
    ]


def test_returns_span_midnight_but_not_gaps(spark, tables):
    data = tables(vendor_bars=make_bar_series([1.0, 16.0, 2.0, None, 99.0], start=-1))
    ln2 = math.log(2)
    expected = ("AAABBB", MONDAY, 2, approx(5 * ln2), approx(3 * ln2), approx(4 * ln2))
    assert collect_tuples(realized_volatility(spark, data)) == [expected]


def test_weekend_gap_uses_sunday_open_and_ignores_saturday_bars(spark, tables):
    prices = {
        "2024-01-05 21:59": 4.0,
        "2024-01-06 12:00": 9.0,
        "2024-01-07 22:00": 5.0,
        "2024-01-08 00:00": 3.0,
    }
    result_df = weekend_opening_gaps(
        spark,
        tables(vendor_bars=[bar(*ts_and_price) for ts_and_price in prices.items()]),
    )
    assert collect_tuples(result_df) == [
        ("AAABBB", date(2024, 1, 6), 4.0, utc("2024-01-07 22:00"), 2500.0, -2500.0, 1)
    ]


def test_rolling_bands_require_full_20_row_window(spark, tables):
    result_rows = collect_tuples(
        rolling_price_bands(
            spark, tables(vendor_bars=make_bar_series([4.0, 6.0] * 10))
        ),
        "timestamp",
    )
    assert [row[2:] for row in (result_rows[0], result_rows[18], result_rows[19])] == [
        (4.0, None, None, None, 4.0, 4.0),
        (4.0, None, None, None, 6.0, 4.0),
        (6.0, 5.0, approx(7.0), approx(3.0), 6.0, 4.0),
    ]


def test_triangular_rate_check_flags_deviation_above_5_bps(spark, tables):
    legs = (
        make_bar_series([2001.0, 2002.0, 9.0], "XXXYYY")
        + make_bar_series([1.0] * 3, "YYYZZZ")
        + make_bar_series([2000.0] * 2, "XXXZZZ")
    )
    result_df = triangular_rate_check(spark, tables(vendor_bars=legs))
    assert collect_tuples(result_df) == [
        ("XXXYYY", "YYYZZZ", "XXXZZZ", MONDAY, 2, 1, 7.5, 10.0)
    ]


def test_asof_join_matches_quotes_to_completed_bars_only(spark, tables):
    data = tables(
        vendor_bars=make_bar_series([1.0, 2.0]),
        fx_quotes=[make_quote(at_minute(minute)) for minute in (0.99, 1, 1.99, 9000)],
    )
    assert [
        row[-1] for row in collect_tuples(quotes_asof_bars(spark, data), "seq")
    ] == [None, 1.0, 1.0, 2.0]


def test_spreads_match_opposite_side_quotes_within_one_minute(spark, tables):
    quotes = [
        make_quote(at_minute(59), 3.0),
        make_quote(at_minute(60), 5.0, side="ask"),
        make_quote(at_minute(60), 15.0),
        make_quote(at_minute(61.1), side="ask"),
    ]
    assert collect_tuples(bid_ask_spreads(spark, tables(fx_quotes=quotes))) == [
        ("AAABBB", at_minute(60), 2, 1, -2500, -10_000, 5000)
    ]
