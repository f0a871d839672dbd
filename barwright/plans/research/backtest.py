"""Backtests of simple strategies: moving-average crossovers and buy-and-hold maximum drawdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lag,
    last,
    lit,
    ln,
    max_by,
    struct,
    when,
)

from barwright.functions.measures import sum_of
from barwright.operators.bars import priced_bars
from barwright.operators.ordered import running_max, with_running_aggregates
from barwright.operators.sliding import (
    Trailing,
    block_window,
    split_into_blocks,
    with_trailing_aggregates,
)
from barwright.plans.research.indicators import read_delivered_closes
from barwright.sources.tables import read_table

# Window sizes of each rule's fast and slow moving averages, in bars.
CROSSOVER_RULES = ((5, 20), (10, 60), (30, 240))
# A fast/slow ratio between these thresholds is treated as floating-point noise and produces no signal.
SHORT_BELOW, LONG_ABOVE = 0.999999999, 1.000000001

RULE_KEY = ["pair", "fast", "slow"]


def _compute_signals(closes: DataFrame, rules: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute the ``log_return`` and the ``signal`` at the close (1, -1 or null) for each bar and rule."""
    window_sizes = {size for rule in rules for size in rule}
    rolling_sums = {
        f"sum_{size}": Trailing("close", size, sum_of) for size in window_sizes
    }

    def build_signal(fast: int, slow: int) -> Column:
        ratio = (col(f"sum_{fast}") / fast) / (col(f"sum_{slow}") / slow)
        side = (
            when(col("missing_bar"), None)
            .when(ratio > LONG_ABOVE, 1)
            .when(ratio < SHORT_BELOW, -1)
        )
        return struct(
            lit(fast).alias("fast"), lit(slow).alias("slow"), side.alias("signal")
        )

    return (
        with_trailing_aggregates(
            split_into_blocks(closes, before=max(window_sizes)), rolling_sums
        )
        .withColumn("log_return", ln(col("close") / lag("close").over(block_window())))
        .filter(~col("borrowed"))
        .select(
            "pair",
            "block",
            "row_no",
            "log_return",
            inline(array(*[build_signal(*rule) for rule in rules])),
        )
    )


def backtest(closes: DataFrame, rules: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute the trade count, exposure and growth for each pair and rule.

    Each block is aggregated independently of its opening position. That position only affects the bars
    before the block's first signal, so their count and return are tracked separately and applied once
    positions have been carried forward across blocks.
    """
    prior_bars_window = (
        Window.partitionBy(*RULE_KEY, "block")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    signal = col("signal")
    prev_position = col("held")
    log_return = coalesce("log_return", lit(0.0))
    position = coalesce(signal, prev_position)
    block_stats = (
        _compute_signals(closes, rules)
        .withColumn("held", last(signal, ignorenulls=True).over(prior_bars_window))
        .groupBy(*RULE_KEY, "block")
        .agg(
            count("*").alias("bars"),
            count_if(signal != prev_position).alias("reversals"),
            count_if(position == 1).alias("long"),
            count_if(position == -1).alias("short"),
            F.sum(coalesce(prev_position, lit(0)) * log_return).alias("gain"),
            count_if(position.isNull()).alias("early_bars"),
            F.sum(when(prev_position.isNull(), log_return)).alias("early_return"),
            F.max(when(prev_position.isNull(), signal)).alias("first_signal"),
            max_by(position, "row_no").alias("last_signal"),
        )
    )

    prior_blocks_window = (
        Window.partitionBy(*RULE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_position = col("inherited")

    def count_pre_signal_bars(side: int) -> Column:
        return when(opening_position == side, col("early_bars")).otherwise(0)

    return (
        block_stats.withColumn(
            "inherited", last("last_signal", ignorenulls=True).over(prior_blocks_window)
        )
        .fillna({"inherited": 0})
        .groupBy(*RULE_KEY)
        .agg(
            F.sum("bars").alias("n_bars"),
            (
                F.sum("reversals") + count_if(col("first_signal") != opening_position)
            ).alias("n_trades"),
            F.sum(col("long") + count_pre_signal_bars(1)).alias("long_bars"),
            F.sum(col("short") + count_pre_signal_bars(-1)).alias("short_bars"),
            exp(F.sum(col("gain") + opening_position * col("early_return"))).alias(
                "growth"
            ),
        )
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest moving-average crossover rules on every pair's delivered bars, ignoring transaction costs.

    A rule goes long when its fast average is above the slow one and short when it is below, but
    never trades on filled bars. ``growth`` is the ratio of final to initial capital.
    """
    return backtest(read_delivered_closes(spark, data_dir), CROSSOVER_RULES)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's maximum drawdown, as a fraction of the preceding peak, and its recovery timestamp.

    Ties resolve to the earliest peak and trough. For a pair with no drawdown, both are its first bar.
    """
    close, ts = col("close"), col("ts")
    # Taking the max of these structs breaks ties on close by the earliest and the latest bar, respectively.
    first_peak_key = struct(close, (-col("minute")).alias("age"), ts)
    last_peak_key = struct(close, ts)
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars"))
    bars = with_running_aggregates(
        bars,
        ["pair"],
        "day",
        "minute",
        peak=running_max(first_peak_key),
        left_peak=running_max(last_peak_key),
    )
    bars = bars.withColumns(
        {
            "peak": coalesce("peak", first_peak_key),
            "left_peak": coalesce("left_peak", last_peak_key),
        }
    )

    # A drawdown period covers the bars after the price was last at its peak, up to and including the recovery bar.
    peak = col("peak.close")
    last_peak_ts = col("left_peak.ts")
    in_drawdown = close < peak
    drawdown = struct(
        when(in_drawdown, -((peak - close) / peak)).otherwise(0.0).alias("change"),
        when(in_drawdown, ts).otherwise(last_peak_ts).alias("trough_ts"),
    )
    drawdown_periods = bars.groupBy(
        "pair", col("peak.ts").alias("peak_ts"), last_peak_ts.alias("since")
    ).agg(
        F.min(drawdown).alias("fall"),
        F.min(when(~in_drawdown & (ts > last_peak_ts), ts)).alias("recovered_ts"),
    )
    max_drawdowns = drawdown_periods.groupBy("pair").agg(
        F.min(struct("fall.*", "peak_ts", "recovered_ts")).alias("worst")
    )
    return max_drawdowns.select(
        "pair",
        F.abs("worst.change").alias("drawdown"),
        "worst.peak_ts",
        "worst.trough_ts",
        "worst.recovered_ts",
    )
