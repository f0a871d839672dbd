"""Price anomaly checks: stale prices, spikes and mismatches between bars and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    get,
    greatest,
    least,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
)

from barwright.functions import clock
from barwright.functions.measures import PRICES, change_bps
from barwright.operators.bars import priced_bars
from barwright.operators.columns import with_columns_once
from barwright.operators.intervals import merge_intervals
from barwright.operators.quotes import filter_valid_messages
from barwright.operators.sliding import block_window, split_into_blocks
from barwright.sources.tables import read_table


def stale_price_runs(
    spark: SparkSession, data_dir: str, *, min_bars: int = 5
) -> DataFrame:
    """Find stale prices: runs of at least ``min_bars`` consecutive minutes of flat bars at the same price."""
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars"))
    flat_bars = bars.filter(least(*PRICES) == greatest(*PRICES)).select(
        "pair",
        col("close").alias("price"),
        col("ts").alias("start"),
        col("ts").alias("end"),
        lit(1).alias("n_bars"),
    )
    runs = merge_intervals(
        flat_bars, ["pair", "price"], max_gap_seconds=60, n_bars=F.sum
    )
    return runs.filter(col("n_bars") >= min_bars).select(
        "pair",
        col("start").alias("run_start"),
        col("end").alias("run_end"),
        "n_bars",
        "price",
    )


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 10,
    tolerance: float = 0.005,
) -> DataFrame:
    """Find closes whose relative deviation from the centred rolling median exceeds ``tolerance``.

    The window covers the bar itself and ``neighbours`` priced bars on either side, regardless of time gaps.
    """
    blocks = split_into_blocks(
        priced_bars(read_table(spark, data_dir, "vendor_bars")),
        before=neighbours,
        after=neighbours,
    )
    centred_window = block_window().rowsBetween(-neighbours, neighbours)
    windowed_bars = blocks.withColumn(
        "nearby", collect_list("close").over(centred_window)
    )
    bars = with_columns_once(
        windowed_bars.filter(~col("borrowed")), closes=sort_array("nearby")
    )

    median_low, median_high = (
        get("closes", shiftright(size("closes") - offset, 1)) for offset in (1, 0)
    )
    close = col("close")
    median = (median_low + median_high) / 2
    return bars.filter(F.abs(close - median) > tolerance * median).select(
        "pair",
        "ts",
        "close",
        median.alias("median_close"),
        change_bps(close, median).alias("deviation_bps"),
    )


def reconcile_bars_with_quotes(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.0002
) -> DataFrame:
    """Reconcile vendor closes with each minute's last bid, per pair and UTC date.

    A minute is ``mismatched`` if the two differ by more than ``tolerance``, as a fraction of the bid.
    """
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars")).select(
        "pair", "minute", "close"
    )
    # Resent quotes can't change the last bid, so deduplication is unnecessary.
    last_bids = (
        filter_valid_messages(read_table(spark, data_dir, "fx_quotes"), ["bid"])
        .groupBy("pair", clock.epoch_minute("ts").alias("minute"))
        .agg(max_by("price", struct("ts", "seq")).alias("bid"))
    )
    close, bid = col("close"), col("bid")
    return (
        bars.join(last_bids, ["pair", "minute"], "full")
        .groupBy(
            "pair",
            clock.utc_date(clock.minute_to_timestamp(col("minute"))).alias("bar_date"),
        )
        .agg(
            count_if(close.isNotNull() & bid.isNotNull()).alias("both_minutes"),
            count_if(bid.isNull()).alias("bar_only"),
            count_if(close.isNull()).alias("quote_only"),
            count_if(F.abs(close - bid) > tolerance * bid).alias("mismatched"),
            F.max(F.abs(change_bps(close, bid))).alias("max_diff_bps"),
        )
    )
