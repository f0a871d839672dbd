"""Row-based sliding windows over each pair's full history.

The history is split into blocks of consecutive rows. Each block includes copies of the rows its
windows need from adjacent blocks, so blocks can be processed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, greatest, lag, least, lit, sequence

from barwright.functions.clock import floor_div
from barwright.operators.ordered import with_row_numbers
from barwright.session import get_shuffle_partitions

MIN_BLOCK_ROWS = 3000
BLOCK_TO_OVERLAP_RATIO = 8
RADIX = 4


class Trailing(NamedTuple):
    """An aggregate that applies ``combine`` (such as ``greatest``) to ``column`` over the trailing ``width`` rows."""

    column: str
    width: int
    combine: Callable[..., Column]


def block_window() -> WindowSpec:
    """Return a window partitioned by pair and block, in time order."""
    return Window.partitionBy("pair", "block").orderBy("row_no")


def split_into_blocks(df: DataFrame, *, before: int, after: int = 0) -> DataFrame:
    """Number each pair's rows and partition them into overlapping blocks for :func:`block_window`.

    ``df`` must have ``pair``, ``day`` and a unique ``ts``. Adds ``row_no``, ``row_count``, ``block`` and
    ``borrowed``, which flags overlap rows copied from adjacent blocks. Drop those after applying the windows.
    """
    block_size = max(MIN_BLOCK_ROWS, BLOCK_TO_OVERLAP_RATIO * (before + after))
    row_no = col("row_no")
    first_block = floor_div(greatest(row_no - after, lit(1)), block_size)
    last_block = floor_div(least(row_no + before, col("row_count")), block_size)
    return (
        with_row_numbers(df, ["pair"], "day", "ts")
        .withColumn("block", explode(sequence(first_block, last_block)))
        .withColumn("borrowed", col("block") != floor_div(row_no, block_size))
        .repartition(get_shuffle_partitions(df.sparkSession), "pair", "block")
    )


def with_trailing_aggregates(
    blocks: DataFrame, specs: Mapping[str, Trailing]
) -> DataFrame:
    """Add trailing aggregates at a per-row cost of O(log width).

    Spark recomputes a sliding frame for every row. Instead, partial aggregates over 4, 16, 64, ...
    rows are built hierarchically, and each window combines a few of them. Unlike differencing
    cumulative sums, this keeps an outlier from degrading the precision of windows that don't contain it.
    """

    def span_col_name(spec: Trailing, span: int) -> str:
        return (
            spec.column
            if span == 1
            else f"_{spec.combine.__name__}_{spec.column}_{span}"
        )

    def combine_spans(spec: Trailing, width: int, span: int) -> Column:
        partials, offset = [], 0
        while offset < width:
            while offset + span > width:
                span //= RADIX
            partial = col(span_col_name(spec, span))
            partials.append(
                lag(partial, offset).over(block_window()) if offset else partial
            )
            offset += span
        return spec.combine(*partials) if len(partials) > 1 else partials[0]

    base_cols, span = blocks.columns, 1
    while wider := [spec for spec in specs.values() if spec.width >= span * RADIX]:
        blocks = blocks.withColumns(
            {
                span_col_name(s, span * RADIX): combine_spans(s, span * RADIX, span)
                for s in wider
            }
        )
        span *= RADIX
    return blocks.select(
        *base_cols,
        *[
            combine_spans(spec, spec.width, span).alias(name)
            for name, spec in specs.items()
        ],
    )
