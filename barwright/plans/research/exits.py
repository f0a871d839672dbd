"""Exit simulation for a trade entered at each bar: profit target, stop loss or timeout.

Joining each bar to its full price path would produce hundreds of rows per bar. Instead, bars are grouped into time
blocks with a lookahead overlap of the time limit, and each block runs a vectorized search in logarithmic steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from barwright.functions import clock
from barwright.operators.bars import priced_bars
from barwright.session import register_module_by_value, get_shuffle_partitions
from barwright.sources.tables import read_table

register_module_by_value(__name__)

EXIT_SCHEMA = (
    "pair STRING, minute BIGINT, entry_price DOUBLE, outcome STRING, exit_minute BIGINT, exit_close DOUBLE, "
    "bars_held BIGINT"
)


@dataclass(frozen=True)
class ExitRule:
    """Exit when a bar reaches ``upper`` or ``lower`` times the entry price, or after ``max_minutes``."""

    upper: float = 1.001
    lower: float = 0.999
    max_minutes: int = 240

    def __post_init__(self) -> None:
        if self.lower > self.upper or self.max_minutes < 1:
            raise ValueError(
                "lower must not exceed upper, and max_minutes must be at least 1"
            )


def _find_block_exits(rule: ExitRule, block: pa.Table) -> pa.Table:
    block = block.sort_by("minute")
    minute, high, low, close = (
        block[name].to_numpy() for name in ("minute", "high", "low", "close")
    )
    entry_idx = np.flatnonzero(block["is_own"].to_numpy())
    upper = rule.upper * close[entry_idx]
    lower = rule.lower * close[entry_idx]
    path_end = (
        np.searchsorted(minute, minute[entry_idx] + rule.max_minutes, side="right") - 1
    )

    # Build a sparse table of the max high and min low over the 1, 2, 4, ... bars starting at each index.
    sparse_table = [(1, high, low)]
    while 2 * sparse_table[-1][0] <= min(rule.max_minutes, len(minute)):
        length, highs, lows = sparse_table[-1]
        highs = np.maximum(highs[:-length], highs[length:])
        lows = np.minimum(lows[:-length], lows[length:])
        sparse_table.append((2 * length, highs, lows))
    first_touch = entry_idx + 1
    for length, highs, lows in reversed(sparse_table):
        idx = np.minimum(first_touch, len(highs) - 1)
        first_touch += length * (
            (first_touch + length - 1 <= path_end)
            & (highs[idx] < upper)
            & (lows[idx] > lower)
        )

    exit_idx = np.minimum(first_touch, path_end)
    no_data = path_end == entry_idx
    hit_upper = high[exit_idx] >= upper
    hit_lower = low[exit_idx] <= lower
    outcome = np.select(
        [no_data, hit_upper & hit_lower, hit_upper, hit_lower],
        ["no_data", "both", "upper", "lower"],
        "timeout",
    )
    return pa.table(
        {
            "pair": block["pair"].take(entry_idx),
            "minute": minute[entry_idx],
            "entry_price": close[entry_idx],
            "outcome": outcome,
            "exit_minute": pa.array(minute[exit_idx], mask=no_data),
            "exit_close": pa.array(close[exit_idx], mask=no_data),
            "bars_held": exit_idx - entry_idx,
        }
    )


def stop_target_outcomes(
    spark: SparkSession, data_dir: str, *, rule: ExitRule = ExitRule()
) -> DataFrame:
    """Compute the exit reason and exit time of a trade entered at the close of each priced bar.

    ``outcome`` is the first barrier hit after entry: ``upper``, ``lower``, or ``both`` within one bar. Otherwise it
    is ``timeout`` at the last bar within ``max_minutes`` of elapsed time, or ``no_data`` if there is no such bar.
    """
    minute = col("minute")
    block_minutes = max(clock.MINUTES_PER_WEEK, rule.max_minutes)
    primary_block = clock.floor_div(minute, block_minutes)
    target_blocks = sequence(
        clock.floor_div(minute - rule.max_minutes, block_minutes), primary_block
    )
    return (
        priced_bars(read_table(spark, data_dir, "vendor_bars"))
        .select(
            "pair",
            "minute",
            "high",
            "low",
            "close",
            explode(target_blocks).alias("block"),
        )
        .withColumn("is_own", col("block") == primary_block)
        .repartition(get_shuffle_partitions(spark), "pair", "block")
        .groupBy("pair", "block")
        .applyInArrow(lambda block: _find_block_exits(rule, block), EXIT_SCHEMA)
        .withColumns(
            {
                name: clock.minute_to_timestamp(col(name))
                for name in ("minute", "exit_minute")
            }
        )
        .withColumnsRenamed({"minute": "ts", "exit_minute": "exit_ts"})
    )
