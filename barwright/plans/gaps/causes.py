"""Classify missing minutes by cause and build vendor refetch requests for the recoverable ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_micros,
    when,
)

from barwright.functions import clock
from barwright.functions.naming import base_currency, quote_currency
from barwright.operators.bars import deduplicate_bars
from barwright.operators.grid import (
    GRID_PARTITION_KEY,
    build_grid_days,
    grid_time,
    minutes_covered,
    find_missing_runs,
)
from barwright.operators.intervals import merge_intervals
from barwright.operators.joins import join_group_summary
from barwright.sources.tables import read_table


def _group_closures_by_day(grid_days: DataFrame, closures: DataFrame) -> DataFrame:
    """Collect each affected grid day's closures into ``closed``, an array of ``[start, stop)`` minute ranges."""
    daily_closures = (
        closures.filter(col("start_ts") < col("end_ts"))
        .select("currency", "start_ts", "end_ts")
        .distinct()
    )
    daily_closures = daily_closures.withColumn(
        "day",
        explode(sequence(clock.day_number("start_ts"), clock.day_number("end_ts"))),
    )
    # A null currency means "all currencies". Wrap the join key in a struct to make the join null-safe.
    currencies = array(base_currency("pair"), quote_currency("pair"), lit(None))
    currency_days = grid_days.withColumn("currency", explode(currencies))
    currency_days, daily_closures = (
        df.withColumn("currency", struct("currency"))
        for df in (currency_days, daily_closures)
    )

    def ceil_to_grid_minute(ts_col: str) -> Column:
        return clock.floor_div(unix_micros(ts_col) - col("phase") - 1, clock.MINUTE) + 1

    closure_range = struct(
        ceil_to_grid_minute("start_ts").alias("start"),
        ceil_to_grid_minute("end_ts").alias("stop"),
    )
    affected_days = currency_days.join(
        daily_closures.hint("merge"), ["currency", "day"]
    )
    return affected_days.groupBy(*GRID_PARTITION_KEY).agg(
        collect_set(closure_range).alias("closed")
    )


def classify_gap_causes(bars: DataFrame, closures: DataFrame) -> DataFrame:
    """Return the missing minute ranges in ``bars`` with their ``cause``, split wherever it may change.

    Ranges are never exploded into minutes, so a multi-year gap costs one row per day.
    """
    start = col("first_minute")
    stop = col("last_minute") + 1
    closing_minute = col("day") * clock.MINUTES_PER_DAY + clock.WEEKLY_BREAK_MINUTE
    closure_ranges = coalesce("closed", array())
    bounds = concat(
        array(start, start + 1, closing_minute, stop),
        closure_ranges["start"],
        closure_ranges["stop"],
    )
    split_points = sort_array(
        array_distinct(F.filter(bounds, lambda minute: minute.between(start, stop)))
    )

    minute = col("minute")
    cause = (
        when(~clock.is_weekday(col("day")), "weekend")
        .when(~clock.is_trading_minute(minute), "friday_close")
        .when(
            exists(
                closure_ranges,
                lambda closure: (closure["start"] <= minute)
                & (minute < closure["stop"]),
            ),
            "closure",
        )
        .when(col("has_bar") & (minute == start), "null_open")
        .otherwise("unexplained")
    )
    return (
        join_group_summary(
            find_missing_runs(bars),
            _group_closures_by_day(build_grid_days(bars), closures),
            GRID_PARTITION_KEY,
            "left",
        )
        .withColumn("cuts", split_points)
        .select("*", posexplode("cuts").alias("cut", "minute"))
        .filter(minute < stop)
        .select(
            "pair",
            "phase",
            minute.alias("first_minute"),
            (get("cuts", col("cut") + 1) - 1).alias("last_minute"),
            cause.alias("cause"),
        )
    )


def gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pair's missing minutes by cause, so ``unexplained`` ones can be reported to the vendor.

    Each minute gets the first matching cause: ``weekend``, ``friday_close`` from 22:00 UTC, an
    announced ``closure`` of either currency or of the whole market, or a bar with a ``null_open``.
    """
    bars = deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    return (
        classify_gap_causes(bars, read_table(spark, data_dir, "market_closures"))
        .groupBy("pair", "cause")
        .agg(
            F.sum(minutes_covered()).alias("n_minutes"),
            F.min(grid_time("first_minute")).alias("first_ts"),
            F.max(grid_time("last_minute")).alias("last_ts"),
        )
    )


def refetch_requests(
    spark: SparkSession, data_dir: str, *, bridge_minutes: int = 60
) -> DataFrame:
    """Merge gaps not explained by a weekend or closure into download requests.

    Missing minutes at most ``bridge_minutes`` apart share a request, whose bounds are
    inclusive. ``n_missing`` is the number of minutes the request could recover.
    """
    bars = deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    gaps = classify_gap_causes(bars, read_table(spark, data_dir, "market_closures"))
    recoverable_gaps = gaps.filter(
        col("cause").isin("null_open", "unexplained")
    ).select(
        "pair",
        grid_time("first_minute").alias("start"),
        grid_time("last_minute").alias("end"),
        minutes_covered().alias("n_missing"),
    )
    requests = merge_intervals(
        recoverable_gaps, ["pair"], 60 * bridge_minutes, n_missing=F.sum
    )
    return requests.withColumnsRenamed({"start": "start_ts", "end": "end_ts"})
