"""Helpers for column expressions that would otherwise be expensive to build or evaluate."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced.

    Spark inlines a projected expression into every filter that references it, which would repeat the
    same line parsing for each predicate. Wrapping the columns in a single-row generator prevents this.
    """
    columns_struct = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(columns_struct)))


def filter_in_values(df: DataFrame, column: Column, values: Iterable[str]) -> DataFrame:
    """Keep rows whose string ``column`` is in a large set of ``values``, using a filter that allows file pruning.

    ``isin`` would make one JVM call for each of thousands of values. Hex-encoded SQL literals need no escaping.
    """
    literals = ["NULL", *(f"'{value.encode().hex().upper()}'" for value in values)]
    return (
        df.withColumn("_hex", F.hex(column))
        .filter(f"_hex IN ({', '.join(literals)})")
        .drop("_hex")
    )
