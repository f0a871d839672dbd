"""Hourly bid-ask spread statistics.

Each hour includes a lookback overlap with the previous one, so hours can be processed independently.
A normal hour needs one window and one median. Skewed hours, which are too large for a single task,
are detected by an initial count and use chunked versions of both. The number of shuffle partitions
scales with the quote count, so per-task memory doesn't grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import BASIS_POINTS
from barwright.operators.joins import lookup_join
from barwright.operators.ordered import (
    running_last,
    exact_median,
    rank_distinct_values,
    with_balanced_chunks,
    with_running_aggregates,
)
from barwright.operators.quotes import SIDES, filter_valid_messages
from barwright.session import materialize, estimate_shuffle_partitions
from barwright.sources.tables import read_table

MAX_QUOTES_PER_TASK = 100_000
HOUR_KEY = ["pair", "hour_ts"]
QUOTE_ORDER = ["ts", "seq"]


def _pivot_quote_side() -> dict[str, Column]:
    """Return expressions that pivot a quote's timestamp and price into per-side columns, null for the other side."""
    return {
        f"{side}_{name}": when(col("side") == side, col(name))
        for side in SIDES
        for name in ("ts", "price")
    }


def _compute_spreads(top_of_book: DataFrame, max_age_micros: int) -> DataFrame:
    """Compute the spread at each non-overlap quote whose latest bid and ask are at most ``max_age_micros`` apart."""
    bid, ask = col("bid_price"), col("ask_price")
    is_recent = F.abs(unix_micros("ask_ts") - unix_micros("bid_ts")) <= max_age_micros
    spread = 2 * BASIS_POINTS * (ask - bid) / (ask + bid)
    return top_of_book.filter(is_recent & (col("ts") >= col("hour_ts"))).select(
        *HOUR_KEY, spread.alias("spread")
    )


def _aggregate_spreads(
    spreads: DataFrame, frequency: Column, median: Column
) -> DataFrame:
    return spreads.groupBy(*HOUR_KEY).agg(
        F.sum(frequency).alias("n_spreads"),
        F.sum(when(col("spread") < 0, frequency).otherwise(0)).alias("crossed"),
        median.alias("median_bps"),
        F.min("spread").alias("min_bps"),
        F.max("spread").alias("max_bps"),
    )


def _summarize_normal_hours(
    messages: DataFrame, max_age_micros: int, num_partitions: int
) -> DataFrame:
    running_window = (
        Window.partitionBy(*HOUR_KEY)
        .orderBy(*QUOTE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_by_side = {
        name: last(value, ignorenulls=True).over(running_window)
        for name, value in _pivot_quote_side().items()
    }
    top_of_book = (
        messages.repartition(num_partitions, *HOUR_KEY)
        .distinct()
        .withColumns(latest_by_side)
    )
    return _aggregate_spreads(
        _compute_spreads(top_of_book, max_age_micros), lit(1), F.median("spread")
    )


def _summarize_skewed_hours(messages: DataFrame, max_age_micros: int) -> DataFrame:
    side_cols = _pivot_quote_side()
    chunked = with_balanced_chunks(messages.distinct(), HOUR_KEY, QUOTE_ORDER)
    with_prior_quotes = with_running_aggregates(
        chunked,
        HOUR_KEY,
        "chunk",
        "serial",
        **{name: running_last(side_cols[name]) for name in side_cols},
    )
    top_of_book = with_prior_quotes.withColumns(
        {name: coalesce(side_cols[name], name) for name in side_cols}
    )
    return _aggregate_spreads(
        rank_distinct_values(
            _compute_spreads(top_of_book, max_age_micros), HOUR_KEY, "spread"
        ),
        col("cases"),
        exact_median("spread"),
    )


def compute_hourly_spreads(
    messages: DataFrame, max_age_seconds: int, max_quotes: int = MAX_QUOTES_PER_TASK
) -> DataFrame:
    """Compute spread statistics per pair and hour, splitting hours with more than ``max_quotes`` across tasks."""
    max_age_micros = max_age_seconds * clock.SECOND
    target_hours = sequence(
        *[
            clock.floor_div(unix_micros("ts") + age, clock.HOUR)
            for age in (0, max_age_micros)
        ]
    )
    bucketed_quotes = (
        filter_valid_messages(messages)
        .withColumn("hour", explode(target_hours))
        .select(
            "pair",
            timestamp_micros(col("hour") * clock.HOUR).alias("hour_ts"),
            *QUOTE_ORDER,
            "side",
            "price",
        )
    )
    hourly_counts = materialize(bucketed_quotes.groupBy(*HOUR_KEY).count())
    num_partitions = estimate_shuffle_partitions(
        messages.sparkSession, hourly_counts.agg(F.sum("count")).first()[0] or 0
    )
    skewed_hours = hourly_counts.filter(col("count") > max_quotes)
    if skewed_hours.isEmpty():
        return _summarize_normal_hours(bucketed_quotes, max_age_micros, num_partitions)
    normal_quotes, skewed_quotes = (
        lookup_join(bucketed_quotes, skewed_hours, HOUR_KEY, how, salt_by="seq")
        for how in ("left_anti", "left_semi")
    )
    return _summarize_normal_hours(normal_quotes, max_age_micros, num_partitions).union(
        _summarize_skewed_hours(skewed_quotes, max_age_micros)
    )


def bid_ask_spreads(
    spark: SparkSession, data_dir: str, *, max_age_seconds: int = 60
) -> DataFrame:
    """Compute each pair's bid-ask spread per UTC hour, a trading cost that bid-only bars don't capture.

    Each quote is matched with the latest quote on the opposite side, unless that is older than
    ``max_age_seconds``. Spreads are in basis points of the mid price. Negative spreads are counted
    in ``crossed`` and included in the statistics.
    """
    return compute_hourly_spreads(
        read_table(spark, data_dir, "fx_quotes"), max_age_seconds
    )
