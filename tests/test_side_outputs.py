"""Tests for side outputs: tables that jobs write in addition to the DataFrame they return."""

from barwright.plans.gaps.remedies import patch_gaps_from_quotes
from barwright.plans.quality.rules import bar_rule_violations
from barwright.plans.research.quote_feed import approx_quoted_minutes
from barwright.plans.research.resampling import resample_bars
from tests.tables import bar, make_quote, collect_records, collect_tuples, utc


def test_raw_bars_are_split_into_passing_and_failing_tables(spark, tables, out):
    data_dir = tables(
        vendor_bars=[
            bar("2024-01-08 00:00"),
            bar("2024-01-06 00:00", volume=-1.0),
            bar(None),
        ]
    )
    bar_rule_violations(spark, data_dir, str(out))
    assert collect_tuples(
        spark.read.parquet(f"{out}/passing_bars").select("bar_id")
    ) == [(1,)]
    failing_df = spark.read.parquet(f"{out}/failing_bars").select("bar_id", "rules")
    assert collect_tuples(failing_df, "bar_id") == [
        (2, ["market_closed", "negative_volume"]),
        (3, ["null_ts"]),
    ]


def test_patched_bars_are_written_with_vendor_bars(spark, tables, out):
    bars = [
        bar("2024-01-08 00:00", 1.0),
        bar("2024-01-08 00:01", 1.0, open=None),
        bar("2024-01-08 00:03", 1.0),
    ]
    quotes = [make_quote(f"2024-01-08 00:0{minute}:30", 2.0) for minute in (0, 1, 4)]
    patch_gaps_from_quotes(spark, tables(vendor_bars=bars, fx_quotes=quotes), str(out))
    assert collect_tuples(
        spark.read.parquet(f"{out}/patched_bars").select("ts", "close", "origin"), "ts"
    ) == [
        (utc("2024-01-08 00:00"), 1.0, "vendor"),
        (utc("2024-01-08 00:01"), 2.0, "quotes"),
        (utc("2024-01-08 00:03"), 1.0, "vendor"),
    ]


def test_resampled_bars_are_partitioned_by_interval_and_pair(spark, tables, out):
    data_dir = tables(
        vendor_bars=[
            bar(f"2024-01-08 00:0{minute}", minute + 1.0) for minute in (0, 3, 5)
        ]
    )
    resample_bars(spark, data_dir, str(out), intervals=[4, 6])
    partition_df = spark.read.parquet(
        f"{out}/resampled_bars/interval_minutes=4/pair=AAABBB"
    )
    assert collect_tuples(
        partition_df.select("open", "close", "volume", "filled_bars")
    ) == [(1.0, 4.0, 2.0, 2), (6.0, 6.0, 1.0, 1)]


def test_daily_quoted_minutes_bitmap_is_180_bytes(spark, tables, out):
    data_dir = tables(
        fx_quotes=[
            make_quote("2024-01-08 00:00"),
            make_quote("2024-01-08 23:59"),
            make_quote("2024-01-08 23:59:59"),
        ]
    )
    assert set(
        collect_tuples(
            approx_quoted_minutes(spark, data_dir, str(out)).select(
                "n_rows", "approx_bars"
            )
        )
    ) == {(3, 2)}
    (summary,) = collect_records(spark.read.parquet(f"{out}/quote_summaries"))
    assert len(summary["minutes"]) == 180
