"""The OHLCV measures of a bar, with related predicates and calculations."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    isnull,
    lit,
    nanvl,
    sort_array,
    when,
)

PRICES = ("open", "high", "low", "close")
MEASURES = (*PRICES, "volume")
BASIS_POINTS = 10_000


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR."""
    return reduce(operator.or_, conditions)


def sum_of(*values: Column) -> Column:
    """Return the row-wise sum of ``values``, or null if any value is null."""
    return reduce(operator.add, values)


def sum_ascending(values: Column) -> Column:
    """Sum an array of doubles in ascending order, so the result is independent of input order."""
    return aggregate(sort_array(values), lit(0.0), lambda acc, x: acc + x)


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the true conditions, in argument order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_price(value: Column) -> Column:
    """Check whether ``value`` is finite and positive."""
    return (value > 0) & (value < math.inf)


def valid_volume_or_null() -> Column:
    """Return the bar's volume if it is finite and non-negative, otherwise null."""
    volume = col("volume")
    return when((volume >= 0) & (volume < math.inf), volume)


def measures_without_nan() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces NaN with null in the OHLCV columns."""
    return {name: nanvl(name, lit(None).cast("double")) for name in MEASURES}


def count_null_measures() -> Column:
    """Count the null OHLCV values in each row."""
    return sum_of(*[isnull(name).cast("long") for name in MEASURES])


def change_bps(value: Column, base: Column) -> Column:
    """Return the relative change from ``base`` to ``value``, in basis points."""
    return BASIS_POINTS * (value - base) / base


def range_bps() -> Column:
    """Return a bar's absolute high-low range, in basis points of its close."""
    return BASIS_POINTS * F.abs(col("high") - col("low")) / col("close")
