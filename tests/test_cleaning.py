"""Tests for the bar cleaning rules, using cases small enough to verify by hand."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from barwright.operators.bars import deduplicate_bars
from barwright.operators.grid import align, compute_grid_spans
from barwright.plans.cleaning.continuous import (
    clean_bars,
    cleaned_vendor_bars,
    select_synthetic_bars,
)
from barwright.plans.cleaning.steps import rolling_window
from barwright.plans.gaps.coverage import gap_stats, compute_grid_statistics
from barwright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.tables import bar, collect_records, collect_tuples, utc


def test_handles_edge_cases_independently_per_pair(spark, tables):
    input_dir = tables(
        vendor_bars=[
            bar("2024-01-08 10:00", 1.0, "SINGLE"),
            bar("2024-01-06 10:00", 2.0, "SATURD"),
            bar("2024-01-06 10:05", 2.0, "SATURD"),
            bar("2024-01-08 10:01", 3.0, "NOOPEN", open=math.nan),
            bar("2024-01-08 10:03", 4.0, "NOOPEN"),
            bar("2024-01-08 00:00:30", 5.0, "OFFSET"),
            bar("2024-01-08 00:02:00", 6.0, "OFFSET"),
            bar(None, 7.0, "NODATE"),
        ]
    )
    assert collect_tuples(
        clean_bars(spark, input_dir).drop("high", "low", "volume"), "pair", "timestamp"
    ) == [
        ("NOOPEN", "2024-01-08T10:01:00Z", None, 3.0, True),
        ("NOOPEN", "2024-01-08T10:02:00Z", None, 3.0, True),
        ("NOOPEN", "2024-01-08T10:03:00Z", 4.0, 4.0, False),
        ("OFFSET", "2024-01-08T00:00:30Z", 5.0, 5.0, False),
        ("OFFSET", "2024-01-08T00:01:30Z", 5.0, 5.0, True),
        ("SINGLE", "2024-01-08T10:00:00Z", 1.0, 1.0, False),
    ]


def test_fills_full_grid_between_bars_five_years_apart(spark, tables):
    input_dir = tables(
        vendor_bars=[bar("2020-11-22 22:00", 1.0), bar("2025-11-21 21:59", 2.0)]
    )
    (stats,) = collect_records(gap_stats(spark, input_dir))
    assert (stats["expected"], stats["actual"], stats["weekday_expected"]) == (
        2_628_000,
        2,
        1_879_080,
    )

    by_close = cleaned_vendor_bars(spark, input_dir).groupBy("close")
    summary_df = by_close.agg(
        count("*"), F.min("ts"), count_distinct(col("missing_bar"))
    )
    assert collect_tuples(summary_df, "close") == [
        (1.0, 1_879_079, utc("2020-11-23 00:00"), 1),
        (2.0, 1, utc("2025-11-21 21:59"), 1),
    ]


def test_long_single_pair_history_does_not_skew_partitions(spark, tables):
    input_dir = tables(vendor_bars=[bar("2023-01-02 00:00"), bar("2025-01-01 00:00")])
    sizes = [
        size
        for _, size in collect_tuples(
            cleaned_vendor_bars(spark, input_dir).groupBy(spark_partition_id()).count()
        )
    ]
    assert max(sizes) < sum(sizes) / 5


def test_clean_bars_output_is_partitioned_by_pair_and_year(spark, tables, out):
    input_dir = tables(vendor_bars=[bar("2024-12-31 23:58"), bar("2025-01-01 00:00")])
    clean_bars(spark, input_dir, str(out), fill=False)
    partition_df = spark.read.parquet(f"{out}/clean_bars/pair=AAABBB/year=2024")
    assert collect_tuples(partition_df.select("ts", "close")) == [
        (utc("2024-12-31 23:58"), 1.0),
        (utc("2024-12-31 23:59"), None),
    ]


def test_result_is_independent_of_partitioning_and_ansi_mode(
    spark, awkward_dir, configure
):
    expected = cleaned_vendor_bars(spark, awkward_dir).toArrow()
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.ansi.enabled", "false")
    assert_same_rows(cleaned_vendor_bars(spark, awkward_dir), expected)


def test_synthetic_flag_selects_synthetic_or_real_bars(spark, tables):
    input_dir = tables(vendor_bars=[bar("2024-01-07 23:58"), bar("2024-01-08 00:01")])
    columns = ["timestamp", "source_ts", "age_minutes"]
    synthetic_df, real_df = (
        select_synthetic_bars(spark, input_dir, synthetic=flag).select(*columns)
        for flag in (True, False)
    )
    assert collect_tuples(synthetic_df) == [
        ("2024-01-08T00:00:00Z", utc("2024-01-07 23:58"), 2)
    ]
    assert collect_tuples(real_df) == [
        ("2024-01-08T00:01:00Z", utc("2024-01-08 00:01"), 0)
    ]


def test_rolling_window_includes_full_start_and_end_days(spark, tables):
    timestamps = [
        "2023-02-27 23:59:59",
        "2023-02-28 00:00",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00",
        None,
    ]
    filtered_df = rolling_window(
        spark,
        tables(vendor_bars=map(bar, timestamps)),
        as_of=date(2024, 2, 29),
        years=1,
    )
    assert collect_tuples(filtered_df.select("bar_id"), "bar_id") == [(2,), (3,)]


def test_grid_statistics_raise_on_row_count_mismatch(spark, tables):
    input_dir = tables(vendor_bars=[bar("2024-01-08 00:00"), bar("2024-01-08 00:02")])
    bars_df = deduplicate_bars(read_table(spark, input_dir, "vendor_bars"))
    with pytest.raises(Exception, match="AAABBB has 2 aligned rows for 3 grid minutes"):
        compute_grid_statistics(
            align(bars_df).filter(~col("missing_bar")), compute_grid_spans(bars_df)
        ).collect()
