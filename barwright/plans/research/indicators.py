"""Technical indicators computed over each pair's full history, without look-ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, least, stddev_pop, when

from barwright.functions import clock
from barwright.functions.measures import is_price
from barwright.operators.bars import priced_bars
from barwright.operators.fill import forward_fill
from barwright.operators.ordered import running_last, with_running_aggregates
from barwright.operators.sliding import (
    Trailing,
    block_window,
    split_into_blocks,
    with_trailing_aggregates,
)
from barwright.operators.smoothing import SmoothingSpec, with_exponential_smoothing
from barwright.plans.cleaning.continuous import cleaned_vendor_bars
from barwright.session import materialize
from barwright.sources.tables import read_table

BAND_ROWS, BAND_DEVIATIONS = 20, 2
CHANNEL_ROWS = clock.MINUTES_PER_DAY


def read_delivered_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bars with a valid close, including forward-filled ones, for :func:`split_into_blocks`."""
    bars = cleaned_vendor_bars(spark, data_dir, forward_fill(["close"])).filter(
        is_price(col("close"))
    )
    return materialize(bars.select("pair", "ts", "close", "missing_bar")).withColumn(
        "day", clock.day_number("ts")
    )


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations) and the high and low of the last 1,440 closes.

    Windows are row-based over the delivered bars, so they span weekends. The bands are null
    before a pair's twentieth row.
    """
    blocks = split_into_blocks(
        read_delivered_closes(spark, data_dir), before=CHANNEL_ROWS - 1
    )
    channel_aggs = {
        "channel_high": Trailing("close", CHANNEL_ROWS, greatest),
        "channel_low": Trailing("close", CHANNEL_ROWS, least),
    }
    band_window = block_window().rowsBetween(1 - BAND_ROWS, 0)
    rolling_stats = {
        "mean": avg("close").over(band_window),
        "deviation": stddev_pop("close").over(band_window),
    }
    mean = when(col("row_no") >= BAND_ROWS, col("mean"))
    band_offset = BAND_DEVIATIONS * col("deviation")
    return (
        with_trailing_aggregates(blocks, channel_aggs)
        .withColumns(rolling_stats)
        .filter(~col("borrowed"))
        .select(
            "pair",
            clock.format_iso("ts").alias("timestamp"),
            "close",
            mean.alias(f"mean_{BAND_ROWS}"),
            (mean + band_offset).alias("upper_band"),
            (mean - band_offset).alias("lower_band"),
            *channel_aggs,
        )
    )


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages of the close and the 14-bar average true range.

    The indicators use all of each pair's priced bars, across gaps and weekends. History is never
    truncated for performance.
    """
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars"))
    with_prior_close = with_running_aggregates(
        bars, ["pair"], "day", "minute", prior_close=running_last(col("close"))
    )
    range_cols = ("high", "low", "prior_close")
    series = with_prior_close.select(
        "pair",
        "day",
        "minute",
        "close",
        (greatest(*range_cols) - least(*range_cols)).alias("range"),
    )
    smoothing_specs = {
        "ema_12": SmoothingSpec("close", 2 / 13),
        "ema_26": SmoothingSpec("close", 2 / 27),
        "atr_14": SmoothingSpec("range", 1 / 14),
    }
    smoothed = with_exponential_smoothing(series, smoothing_specs)
    return smoothed.select(
        "pair", clock.minute_to_timestamp(col("minute")).alias("ts"), *smoothing_specs
    )
