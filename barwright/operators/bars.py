"""Deduplicate raw bars by pair and timestamp, and derive time series from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    flatten,
    get,
    isnotnull,
    lag,
    lit,
    ln,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES, PRICES, all_of, is_price

BAR_KEY = ["pair", "ts"]
# Orders the versions of a bar from oldest to newest.
RECENCY_ORDER = ["fetched_at", "bar_id"]


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_func: Callable[..., Column] = min_by,
) -> DataFrame:
    """Return ``columns`` of one row per key, selected by ``agg_func`` (``min_by`` or ``max_by``) on ``order_by``.

    ``copies`` holds the row count per key. Partial aggregation removes duplicates before the shuffle,
    so even a key with a billion duplicates shuffles only one row per input split.
    """
    row_count = count("*").alias("copies")
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Keeping structs out of the aggregation buffer allows a hash aggregate, which avoids a sort.
        return grouped.agg(
            *[agg_func(name, order_by[0]).alias(name) for name in columns], row_count
        )
    selected_row = agg_func(struct(*columns), struct(*order_by)).alias("winner")
    return grouped.agg(selected_row, row_count).select(*keys, "winner.*", "copies")


def deduplicate_bars(
    raw_bars: DataFrame,
    arrival_order: Sequence[str] = ("bar_id",),
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Keep the first row to arrive for each pair and timestamp. Rows with a null key are dropped."""
    keyed_bars = raw_bars.filter(isnotnull("pair") & isnotnull("ts"))
    return deduplicate_by_key(keyed_bars, BAR_KEY, arrival_order, columns).drop(
        "copies"
    )


def filter_rolling_window(bars: DataFrame, as_of: date, years: int) -> DataFrame:
    """Keep bars from midnight ``years`` calendar years before ``as_of`` through the end of ``as_of``."""
    return bars.filter(
        clock.in_date_range(col("ts"), clock.subtract_years(as_of, years), as_of)
    )


def has_valid_prices() -> Column:
    """Return whether all four prices of the bar are finite and positive."""
    return all_of(is_price(col(name)) for name in PRICES)


def priced_bars(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate by first arrival and keep bars usable for research: minute-aligned, with four valid prices.

    Adds the ``minute`` and ``day`` numbers. The result has at most 1,440 rows per pair and day.
    """
    bars = deduplicate_bars(
        raw_bars.filter(clock.minute_offset_micros("ts") == 0)
    ).filter(has_valid_prices())
    return bars.withColumns(
        {"minute": clock.epoch_minute("ts"), "day": clock.day_number("ts")}
    )


def with_minute_return(priced_bars: DataFrame) -> DataFrame:
    """Add ``log_return``, the one-minute close-to-close log return; null if the previous minute is missing.

    The window is partitioned by pair and day, so the 23:59 bar is replicated into the next day's partition.
    """
    day, minute = col("day"), col("minute")
    partition_days = sequence(day, clock.floor_div(minute + 1, clock.MINUTES_PER_DAY))
    day_window = Window.partitionBy("pair", "day_served").orderBy("minute")
    is_consecutive = lag("minute").over(day_window) == minute - 1
    return (
        priced_bars.withColumn("day_served", explode(partition_days))
        .withColumn(
            "log_return",
            when(is_consecutive, ln(col("close") / lag("close").over(day_window))),
        )
        .filter(col("day_served") == day)
        .drop("day_served")
    )


def minute_returns(priced_bars: DataFrame) -> DataFrame:
    """Return ``pair``, ``day``, ``minute`` and ``log_return`` for bars with a non-null return."""
    returns = with_minute_return(priced_bars).filter(isnotnull("log_return"))
    return returns.select("pair", "day", "minute", "log_return")


def build_day_vectors(df: DataFrame, value_col: str) -> DataFrame:
    """Build a ``values`` array per pair and day, with one element per minute and nulls for missing minutes."""

    def null_array(length: Column) -> Column:
        return array_repeat(lit(None).cast("double"), length)

    def left_pad_entry(entry: Column, index: Column) -> Column:
        previous_slot = coalesce(get("entries", index - 1)["slot"], lit(-1))
        return concat(
            null_array(entry["slot"] - previous_slot - 1), array(entry[value_col])
        )

    slot = pmod("minute", lit(clock.MINUTES_PER_DAY)).cast("int").alias("slot")
    days = df.groupBy("pair", "day").agg(
        sort_array(collect_list(struct(slot, value_col))).alias("entries")
    )
    trailing_nulls = null_array(
        clock.MINUTES_PER_DAY - 1 - element_at("entries", -1)["slot"]
    )
    values = concat(flatten(transform("entries", left_pad_entry)), trailing_nulls)
    return days.select("pair", "day", values.alias("values"))
