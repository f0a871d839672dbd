"""Aggregate quote messages into bars.

A *partial bar* stores its first and last quotes, so partial bars can be merged in any order,
including across batches. Timestamp ties are broken by ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    isnotnull,
    shiftright,
    struct,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import is_finite, is_price, sum_ascending

SIDES = ("bid", "ask")
FEED_KEY = ("pair", "side")
SEQ_BLOCK_BITS = 14


def filter_valid_messages(
    messages: DataFrame, sides: Sequence[str] = SIDES
) -> DataFrame:
    """Keep messages with a pair, a timestamp, a side in ``sides`` and a valid price. Duplicates are retained."""
    is_valid = (
        isnotnull("pair")
        & isnotnull("ts")
        & col("side").isin(*sides)
        & is_price(col("price"))
    )
    return messages.filter(is_valid)


def deduplicate_valid_quotes(messages: DataFrame) -> DataFrame:
    """Return the distinct valid messages. Resent messages are exact duplicates."""
    return filter_valid_messages(messages).distinct()


def partial_bars(
    valid: DataFrame, interval_minutes: Column | int = 1, keys: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Aggregate ``valid`` messages into partial bars, counting duplicates once. ``ts`` is the bucket start.

    Deduplicating first would shuffle all quotes twice. Instead, each bucket's quotes are collected into
    one set per block of 16,384 sequence numbers, which bounds the set size however large the bucket is.
    """
    size = when(is_finite(col("size")), col("size")).otherwise(0.0)
    quotes = valid.select(
        *keys,
        clock.bucket_start("ts", interval_minutes).alias("ts"),
        shiftright("seq", SEQ_BLOCK_BITS).alias("block"),
        struct("ts", "seq", "price").alias("quote"),
        struct("seq", size.alias("size")).alias("lot"),
    )
    distinct_lots = collect_set("lot")
    return (
        quotes.groupBy(*keys, "ts", "block")
        .agg(
            F.min("quote").alias("first_quote"),
            F.max("quote").alias("last_quote"),
            F.max("quote.price").alias("high"),
            F.min("quote.price").alias("low"),
            sum_ascending(distinct_lots["size"]).alias("volume"),
            F.size(distinct_lots).cast("long").alias("n_quotes"),
        )
        .drop("block")
    )


def merge_partial_bars(partial: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Merge partial bars into one per key and ``ts``. The inputs must not share any quotes.

    To sum volumes in a deterministic order, this collects one value per partial bar rather than per quote.
    """
    return partial.groupBy(*keys, "ts").agg(
        F.min("first_quote").alias("first_quote"),
        F.max("last_quote").alias("last_quote"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        sum_ascending(collect_list("volume")).alias("volume"),
        F.sum("n_quotes").alias("n_quotes"),
    )


def finalize_bars(partial: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Convert partial bars to the final schema: ``keys``, ``ts``, the OHLCV columns and ``n_quotes``."""
    open_price = col("first_quote.price").alias("open")
    close_price = col("last_quote.price").alias("close")
    return partial.select(
        *keys, "ts", open_price, "high", "low", close_price, "volume", "n_quotes"
    )


def aggregate_quotes_to_bars(
    valid: DataFrame, interval_minutes: Column | int = 1, keys: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Aggregate ``valid`` messages into OHLCV bars per key and interval."""
    return finalize_bars(
        merge_partial_bars(partial_bars(valid, interval_minutes, keys), keys), keys
    )
