"""Resample minute bars to longer intervals or trading days, and pivot them into a multi-pair panel."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    from_utc_timestamp,
    isnotnull,
    lit,
    max_by,
    min_by,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES, valid_volume_or_null
from barwright.operators.bars import deduplicate_bars, priced_bars
from barwright.operators.fill import continuous_bars, forward_fill
from barwright.operators.grid import daily_coverage
from barwright.plans.cleaning.continuous import cleaned_vendor_bars
from barwright.session import resolve_output_folder
from barwright.sources.tables import read_table, write_table

# The FX trading day ends at this local hour.
MARKET_ZONE = "America/New_York"
MARKET_DAY_END = 17


def _ohlcv_aggregates() -> list[Column]:
    """Return OHLCV aggregate expressions that combine bars in ``minute`` order, ignoring nulls."""

    def minute_if_not_null(col_name: str) -> Column:
        return when(isnotnull(col_name), col("minute"))

    return [
        min_by("open", minute_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", minute_if_not_null("close")).alias("close"),
        coalesce(F.sum("volume"), lit(0.0)).alias("volume"),
    ]


def resample(bars: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Resample continuous minute bars to each of ``intervals`` (in minutes), ignoring gap-filled values.

    The input is scanned once and pre-aggregated to the greatest common divisor of the intervals.
    """

    def downsample(source_bars: DataFrame, interval_minutes: Column) -> DataFrame:
        buckets = source_bars.withColumn(
            "interval_minutes", interval_minutes
        ).withColumn("minute", clock.epoch_minute("ts"))
        bucket_start = clock.bucket_start("ts", col("interval_minutes")).alias("ts")
        counts = [F.sum(name).alias(name) for name in ("real_bars", "filled_bars")]
        return buckets.groupBy("pair", "interval_minutes", bucket_start).agg(
            *_ohlcv_aggregates(), *counts
        )

    is_filled = col("missing_bar")
    real_measures = {name: when(~is_filled, col(name)) for name in MEASURES}
    minute_bars = bars.withColumns(
        {
            **real_measures,
            "real_bars": (~is_filled).cast("int"),
            "filled_bars": is_filled.cast("int"),
        }
    )
    return downsample(
        downsample(minute_bars, lit(math.gcd(*intervals))),
        explode(lit(sorted(set(intervals)))),
    )


def resample_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    intervals: Sequence[int] = (5, 15, 60, 1440),
) -> DataFrame:
    """Resample the cleaned minute bars to longer intervals, ignoring gap-filled prices and volume.

    The result is written to ``<out_dir>/resampled_bars``, partitioned by interval and pair.
    """
    bars = resample(cleaned_vendor_bars(spark, data_dir), intervals)
    return write_table(
        bars,
        f"{resolve_output_folder(spark, out_dir)}/resampled_bars",
        ["interval_minutes", "pair"],
        ["ts"],
    )


def trading_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars per FX trading day, which ends at 17:00 New York time. Sunday evening counts as Monday."""
    local_ts = from_utc_timestamp("ts", MARKET_ZONE)
    trading_day = clock.floor_div(
        unix_micros(local_ts) + (24 - MARKET_DAY_END) * clock.HOUR, clock.DAY
    )
    return (
        priced_bars(read_table(spark, data_dir, "vendor_bars"))
        .withColumn("volume", valid_volume_or_null())
        .groupBy("pair", clock.epoch_day_to_date(trading_day).alias("trading_date"))
        .agg(*_ohlcv_aggregates(), count("*").alias("n_bars"))
    )


def close_panel(spark: SparkSession, data_dir: str, *, width: int = 6) -> DataFrame:
    """Pivot the cleaned closes of the top ``width`` pairs by real bar count into one row per timestamp.

    ``pairs`` lists the pairs in column order. Only the selected pairs are cleaned.
    """
    raw_bars = read_table(spark, data_dir, "vendor_bars")
    weekday_coverage = daily_coverage(deduplicate_bars(raw_bars)).filter(
        clock.is_weekday(col("day"))
    )
    ranking = (
        weekday_coverage.groupBy("pair")
        .agg(F.sum("real_bars").alias("real_bars"))
        .orderBy(desc("real_bars"), "pair")
    )
    top_pairs = [row.pair for row in ranking.take(width)]

    rank = array_position(lit(top_pairs).cast("array<string>"), col("pair"))
    close_cols = [
        F.max(when(rank == position, col("close"))).alias(f"close_{position}")
        for position in range(1, width + 1)
    ]
    panel = (
        continuous_bars(
            deduplicate_bars(raw_bars.filter(col("pair").isin(top_pairs))),
            forward_fill(["close"]),
        )
        .groupBy(unix_seconds("ts").alias("second"))
        .agg(*close_cols, count_if(~col("missing_bar")).cast("int").alias("n_real"))
    )
    timestamp = clock.format_iso(timestamp_seconds("second")).alias("timestamp")
    return panel.select(
        timestamp,
        lit(",".join(top_pairs)).alias("pairs"),
        *panel.drop("second").columns,
    )
