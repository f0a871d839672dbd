"""Running aggregates, row numbers and exact medians for keys that are too large for one task.

A window over a whole key runs in a single task, so each key is split into *chunks* of consecutive
rows, such as one day. Windows are evaluated within each chunk, and one summary row per chunk
propagates state between chunks. Keys and chunk numbers must not be null, and chunk numbers
must increase with the ``order`` column, which must be unique within the key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    when,
)

from barwright.functions.clock import floor_div
from barwright.functions.measures import all_of
from barwright.operators.joins import join_group_summary
from barwright.session import materialize, get_shuffle_partitions

ID_CHUNK_BITS = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``.

    ``aggregate`` is applied over a window, ``summarize`` reduces a whole chunk given each row's
    position, and ``combine`` merges the result within a chunk with that of the preceding chunks.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_last(value: Column) -> RunningAggregate:
    """Build a running aggregate for the last non-null ``value``."""
    return RunningAggregate(
        value,
        aggregate=lambda column: last(column, ignorenulls=True),
        summarize=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        combine=coalesce,
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running aggregate for the maximum ``value``."""
    return RunningAggregate(
        value,
        aggregate=F.max,
        summarize=lambda column, _: F.max(column),
        combine=greatest,
    )


def with_id_chunks(df: DataFrame, id_col: str) -> DataFrame:
    """Assign each row to a ``chunk`` of at most 65,536 rows, based on an integer ID that is unique within the key."""
    return df.withColumn("chunk", shiftright(id_col, ID_CHUNK_BITS))


def with_balanced_chunks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add an increasing ``serial`` ID and its ``chunk``, for a unique ordering with no natural chunk boundaries.

    A distributed sort bounds the chunk size regardless of skew. Range partitioning samples its
    boundaries randomly, so the result is materialized to give every consumer the same chunks.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *keys, *order
    )
    sorted_df = partitioned.sortWithinPartitions(*keys, *order).withColumn(
        "serial", monotonically_increasing_id()
    )
    return with_id_chunks(materialize(sorted_df), "serial")


def _keyed(df: DataFrame, keys: Sequence[str], chunk: str) -> DataFrame:
    # Filter nulls explicitly: Spark infers this filter for only one side of the join, which prevents shuffle reuse.
    return df.filter(all_of(isnotnull(name) for name in (*keys, chunk)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each of ``aggregates``, computed over all preceding rows of the key; null for the first row."""
    df = _keyed(df, keys, chunk)
    preceding_chunks = (
        Window.partitionBy(*keys)
        .orderBy(chunk)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, chunk)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    summary_cols, carry_cols, result_cols = [], {}, {}
    for name, spec in aggregates.items():
        summary_cols.append(spec.summarize(spec.value, col(order)).alias(f"_{name}"))
        carry_cols[f"_{name}"] = spec.aggregate(col(f"_{name}")).over(preceding_chunks)
        result_cols[name] = spec.combine(
            spec.aggregate(spec.value).over(preceding_rows), col(f"_{name}")
        )

    chunk_summaries = (
        df.groupBy(*keys, chunk).agg(*summary_cols).withColumns(carry_cols)
    )
    return (
        join_group_summary(df, chunk_summaries, [*keys, chunk])
        .withColumns(result_cols)
        .drop(*carry_cols)
    )


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], chunk: str, order: str, weight: Column | int = 1
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within the key, and ``row_count``, the key's total.

    Each row counts as ``weight`` rows, so ``row_no`` is the cumulative weight up to and including that row.
    """
    df = _keyed(df, keys, chunk)
    weight = lit(weight)
    key_window = Window.partitionBy(*keys)
    chunk_sizes = df.groupBy(*keys, chunk).agg(F.sum(weight).alias("_size"))
    offsets = chunk_sizes.select(
        *keys,
        chunk,
        (F.sum("_size").over(key_window.orderBy(chunk)) - col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(key_window).alias("row_count"),
    )
    running_window = (
        Window.partitionBy(*keys, chunk)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_no = col("_offset") + F.sum(weight).over(running_window)
    return (
        join_group_summary(df, offsets, [*keys, chunk])
        .withColumn("row_no", row_no)
        .drop("_offset")
    )


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's distinct values with their count (``cases``) and cumulative rank, for :func:`exact_median`."""
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("cases"))
    return with_row_numbers(
        with_balanced_chunks(counts, keys, [value_col]),
        keys,
        "chunk",
        "serial",
        col("cases"),
    )


def exact_median(value_col: str) -> Column:
    """Compute the exact median in constant memory, as an aggregate over :func:`rank_distinct_values`.

    Spark's built-in ``median`` holds all of a group's distinct values in one task.
    """
    rows_below = col("row_no") - col("cases")
    count = col("row_count")
    lower, upper = (
        F.max(when(rows_below <= floor_div(n, 2), col(value_col)))
        for n in (count - 1, count)
    )
    return (lower + upper) / 2
