"""Build each pair's continuous minute grid and align bars to it.

A pair's grid runs in 60-second steps from its earliest bar to its latest. The earliest bar need
not fall on a minute boundary; its offset from that boundary is the grid's ``phase``, and bars with
a different phase are off-grid.

Processing is split into *grid partitions*, keyed by pair, phase and UTC day. Each holds at most 1,440
distinct timestamps, so neither a high-volume pair nor many misaligned timestamps cause skew. Values
propagate across days through a summary table with one row per day, and nothing is broadcast.

All functions expect bars that are unique by ``pair`` and ``ts``, with a non-null ``ts``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from barwright.functions import clock
from barwright.session import get_shuffle_partitions

GRID_PARTITION_KEY = ["pair", "phase", "day"]


def with_grid_columns(bars: DataFrame) -> DataFrame:
    """Add each bar's ``phase``, ``day`` number and ``minute`` number."""
    return bars.withColumns(
        {
            "phase": clock.minute_offset_micros("ts"),
            "day": clock.day_number("ts"),
            "minute": clock.epoch_minute("ts"),
        }
    )


def repartition_by_grid_key(df: DataFrame) -> DataFrame:
    """Repartition by grid key. An explicit count stops Spark from coalescing small partitions that explode later."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *GRID_PARTITION_KEY)


def grid_time(minute: Column | str) -> Column:
    """Convert a grid minute number to a timestamp. Requires a ``phase`` column."""
    return clock.minute_to_timestamp(
        col(minute) if isinstance(minute, str) else minute, col("phase")
    )


def minutes_covered() -> Column:
    """Return the number of grid minutes in a span, day or run."""
    return col("last_minute") - col("first_minute") + 1


def compute_grid_spans(bars: DataFrame) -> DataFrame:
    """Return the ``phase``, ``first_minute`` and ``last_minute`` of each pair's grid."""
    return _bounds_to_spans(
        bars.groupBy("pair").agg(
            F.min("ts").alias("earliest"), F.max("ts").alias("latest")
        )
    )


def _bounds_to_spans(bounds: DataFrame) -> DataFrame:
    phase = clock.minute_offset_micros("earliest")
    return bounds.select(
        "pair",
        phase.alias("phase"),
        clock.epoch_minute("earliest").alias("first_minute"),
        clock.floor_div(unix_micros("latest") - phase, clock.MINUTE).alias(
            "last_minute"
        ),
    )


def split_spans(spans: DataFrame, bucket_minutes: int, bucket_col: str) -> DataFrame:
    """Split each span at multiples of ``bucket_minutes``, storing the bucket number in ``bucket_col``."""
    first = col("first_minute")
    last = col("last_minute")
    buckets = sequence(
        clock.floor_div(first, bucket_minutes), clock.floor_div(last, bucket_minutes)
    )
    start = col(bucket_col) * bucket_minutes
    return spans.withColumn(bucket_col, explode(buckets)).withColumns(
        {
            "first_minute": greatest(first, start),
            "last_minute": least(last, start + bucket_minutes - 1),
        }
    )


def build_grid_days(bars: DataFrame) -> DataFrame:
    """Return one row per pair and grid day with its first and last minute, including days without bars."""
    return split_spans(compute_grid_spans(bars), clock.MINUTES_PER_DAY, "day")


def daily_coverage(bars: DataFrame) -> DataFrame:
    """Count the ``expected`` grid minutes and the ``real_bars`` (non-null open) per pair and ``day``."""
    bar_counts = (
        with_grid_columns(bars)
        .groupBy(*GRID_PARTITION_KEY)
        .agg(count("open").alias("real_bars"))
    )
    days = (
        build_grid_days(bars)
        .join(bar_counts, GRID_PARTITION_KEY, "left")
        .fillna({"real_bars": 0})
    )
    return days.select("pair", "day", minutes_covered().alias("expected"), "real_bars")


def build_grid_runs(
    bars: DataFrame,
    carry: Mapping[str, Column] | None = None,
    *,
    weekdays_only: bool = False,
) -> DataFrame:
    """Build the run-length encoded grid, which stays compact however long the gaps between bars are.

    A *run* covers ``first_minute`` to ``last_minute`` within one grid partition. Only its first minute
    can hold a bar; ``has_bar`` indicates whether it does, and the bar columns are null otherwise.
    Each expression in ``carry`` becomes a column that is forward-filled over the pair's on-grid
    bars. Weekend bars feed those columns even when ``weekdays_only`` is set.
    """
    carry = dict(carry or {})
    partitioned_bars = (
        repartition_by_grid_key(with_grid_columns(bars)).withColumns(carry).drop("ts")
    )
    day_starts = (
        _days_with_carried_values(partitioned_bars, list(carry))
        if carry
        else build_grid_days(bars)
    )
    if weekdays_only:
        day_starts = day_starts.filter(clock.is_weekday(col("day")))
    # Day starts and bar starts are co-partitioned, so their union needs no further shuffle.
    bar_starts = partitioned_bars.withColumnRenamed(
        "minute", "first_minute"
    ).withColumn("has_bar", lit(True))
    run_starts = (
        repartition_by_grid_key(day_starts)
        .withColumn("has_bar", lit(False))
        .unionByName(bar_starts, allowMissingColumns=True)
    )

    day_window = Window.partitionBy(*GRID_PARTITION_KEY).orderBy(
        "first_minute", "has_bar"
    )
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only on-grid partitions have a day-start row, so off-grid bars get a null end and are filtered out.
    day_end = F.first("last_minute").over(running_window)
    run_end = when(
        day_end.isNotNull(),
        coalesce(lead("first_minute").over(day_window) - 1, day_end),
    )
    filled_cols = {
        name: F.last(name, ignorenulls=True).over(running_window) for name in carry
    }
    return run_starts.withColumns({**filled_cols, "last_minute": run_end}).filter(
        minutes_covered() > 0
    )


def _days_with_carried_values(
    partitioned_bars: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows of :func:`build_grid_days` with the last non-null value of each of ``columns`` before that day.

    Both the grid span and the values come from one summary row per grid partition, to avoid rescanning the bars.
    Spark reuses a shuffle only between consumers of the same columns. The summary therefore references
    ``open``, as the missing-bar flags do, and both of its consumers read the whole struct.
    """
    summary = struct(
        grid_time(F.min("minute")).alias("earliest"),
        grid_time(F.max("minute")).alias("latest"),
        count("open").alias("real_bars"),
        *[
            max_by(name, when(isnotnull(name), col("minute"))).alias(name)
            for name in columns
        ],
    )
    summaries = (
        partitioned_bars.groupBy(*GRID_PARTITION_KEY)
        .agg(summary.alias("summary"))
        .repartition("pair", "phase")
    )
    first_partition = F.min(struct("summary", "day"))
    bounds = first_partition["summary"]["earliest"].alias("earliest"), F.max(
        "summary.latest"
    ).alias("latest")
    days = split_spans(
        _bounds_to_spans(summaries.groupBy("pair").agg(*bounds)),
        clock.MINUTES_PER_DAY,
        "day",
    )

    is_day_end = isnotnull("summary")
    # This window spans a pair's full history, but contains at most two rows per day.
    history_window = (
        Window.partitionBy("pair", "phase")
        .orderBy("day", is_day_end)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        days.unionByName(summaries, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(f"summary.{name}", ignorenulls=True).over(history_window)
                for name in columns
            }
        )
        .filter(~is_day_end)
        .drop("summary")
    )


def find_missing_runs(
    bars: DataFrame, carry: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the grid runs trimmed to exclude real bars. In the result, ``has_bar`` marks a bar with a null open."""
    is_real = isnotnull("open")
    trimmed = {
        "first_minute": col("first_minute") + is_real.cast("long"),
        "has_bar": col("has_bar") & ~is_real,
    }
    return (
        build_grid_runs(bars, carry).withColumns(trimmed).filter(minutes_covered() > 0)
    )


def explode_minutes(runs: DataFrame) -> DataFrame:
    """Explode each run or grid day into one row per ``minute``."""
    return runs.withColumn("minute", explode(sequence("first_minute", "last_minute")))


def missing_minutes(bars: DataFrame) -> DataFrame:
    """Return ``pair`` and ``ts`` for every grid minute without a real bar, including weekends."""
    return explode_minutes(find_missing_runs(bars)).select(
        "pair", grid_time("minute").alias("ts")
    )


def align(
    bars: DataFrame,
    carry: Mapping[str, Column] | None = None,
    *,
    weekdays_only: bool = False,
) -> DataFrame:
    """Return one row per pair and grid minute, with the columns of its bar, or nulls if it has none.

    ``missing_bar`` flags minutes without a bar or with a null open. See :func:`build_grid_runs`
    for ``carry`` and ``weekdays_only``.
    """
    is_run_start = col("minute") == col("first_minute")
    bar_cols = [
        when(is_run_start, col(name)).alias(name)
        for name in bars.columns
        if name not in ("pair", "ts")
    ]
    minutes = explode_minutes(build_grid_runs(bars, carry, weekdays_only=weekdays_only))
    aligned = minutes.select(
        "pair", grid_time("minute").alias("ts"), *bar_cols, *(carry or {})
    )
    return aligned.withColumn("missing_bar", isnull("open"))
