"""Find runs of consecutive missing minutes, per pair and market-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from barwright.functions import clock
from barwright.operators.bars import deduplicate_bars
from barwright.operators.grid import (
    explode_minutes,
    build_grid_days,
    grid_time,
    minutes_covered,
    find_missing_runs,
)
from barwright.operators.intervals import merge_intervals
from barwright.operators.ordered import with_balanced_chunks, with_row_numbers
from barwright.session import get_shuffle_partitions
from barwright.sources.tables import read_table


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return one row per pair and maximal run of missing grid minutes, with its bounds and lengths.

    The daily runs of a multi-day gap share the same preceding real bar, which is used as the grouping key.
    """
    daily_runs = find_missing_runs(
        bars, {"after_bar": when(isnotnull("open"), col("ts"))}
    )
    return (
        daily_runs.groupBy("pair", "after_bar")
        .agg(
            F.min(grid_time("first_minute")).alias("gap_start"),
            F.max(grid_time("last_minute")).alias("gap_end"),
            F.sum(minutes_covered()).alias("n_minutes"),
            F.sum(
                when(clock.is_weekday(col("day")), minutes_covered()).otherwise(0)
            ).alias("weekday_minutes"),
        )
        .drop("after_bar")
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group missing minutes into gaps, ranked within each pair by missing weekday minutes, descending."""
    gaps = find_gaps(deduplicate_bars(read_table(spark, data_dir, "vendor_bars")))
    sort_order = [desc("weekday_minutes"), "gap_start"]
    ranked_gaps = with_row_numbers(
        with_balanced_chunks(gaps, ["pair"], sort_order), ["pair"], "chunk", "serial"
    )
    return ranked_gaps.select(*gaps.columns, col("row_no").alias("gap_rank"))


def market_wide_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    min_active: int = 3,
    min_missing_percent: int = 80,
) -> DataFrame:
    """Find intervals of trading time in which nearly all active pairs are missing at once.

    These indicate a vendor or connection failure rather than low liquidity. A pair is active at a
    minute boundary if its grid contains that exact timestamp.
    """
    bars = deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    span_cols = ["phase", "first_minute", "last_minute"]
    active_spans = build_grid_days(bars).select(
        *span_cols, lit(1).alias("active"), lit(0).alias("missing")
    )
    missing_spans = find_missing_runs(bars).select(
        *span_cols, lit(0).alias("active"), lit(1).alias("missing")
    )
    agg_exprs = (F.sum("active").alias("active"), F.sum("missing").alias("missing"))
    # Most spans are whole days shared by many pairs, so pre-aggregate before exploding them into minutes.
    spans = (
        active_spans.union(missing_spans)
        .groupBy(*span_cols)
        .agg(*agg_exprs)
        .filter(col("phase") == 0)
    )
    minutes = explode_minutes(
        spans.repartition(get_shuffle_partitions(spark), "first_minute")
    )
    minutes = (
        minutes.filter(clock.is_trading_minute(col("minute")))
        .groupBy("minute")
        .agg(*agg_exprs)
    )

    is_outage = (col("active") >= min_active) & (
        100 * col("missing") >= min_missing_percent * col("active")
    )
    ts = clock.minute_to_timestamp(col("minute"))
    outage_minutes = minutes.filter(is_outage).select(
        ts.alias("start"),
        ts.alias("end"),
        lit(1).alias("n_minutes"),
        col("missing").alias("peak_missing"),
    )
    outages = merge_intervals(
        outage_minutes, [], max_gap_seconds=60, n_minutes=F.sum, peak_missing=F.max
    )
    return outages.withColumnsRenamed({"start": "outage_start", "end": "outage_end"})
