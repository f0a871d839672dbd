"""Merge overlapping or nearby time intervals, such as runs, outages and sessions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros, when

from barwright.functions import clock


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap_seconds: int,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Merge each key's intervals (``start`` to ``end``) that are at most ``max_gap_seconds`` apart.

    Input intervals must not cross midnight UTC; merged ones may. ``aggregations`` maps additional
    columns to their aggregate function, such as ``sum`` or ``max``.

    The first pass merges within each day. The second merges across days, where only intervals near
    midnight (at most two per day) share a window partition for their key.
    """
    max_gap_micros = max_gap_seconds * clock.SECOND
    start = unix_micros("start")
    end = unix_micros("end")

    def merge_within_scope(df: DataFrame, scope: Column) -> DataFrame:
        scope_window = Window.partitionBy(*keys, "scope").orderBy("start", "end")
        previous_max_end = F.max(end).over(
            scope_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("scope", scope)
            .withColumn(
                "opens_run",
                previous_max_end.isNull() | (start - previous_max_end > max_gap_micros),
            )
            .withColumn("run", count_if("opens_run").over(scope_window))
            .groupBy(*keys, "scope", "run")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *[
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ],
            )
            .drop("scope", "run")
        )

    daily_intervals = merge_within_scope(intervals, clock.day_number("start"))
    is_final = clock.floor_div(start - max_gap_micros, clock.DAY) == clock.floor_div(
        end + max_gap_micros, clock.DAY
    )
    return merge_within_scope(daily_intervals, when(is_final, start))
