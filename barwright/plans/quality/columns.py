"""Validate CSV files against their required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, when

from barwright.functions.headers import field_count, find_header_errors, classify_header
from barwright.sources.raw_csv import RAW_HEADER, read_segments


def check_csv_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    required: str = RAW_HEADER,
    file_list: str | None = None,
) -> DataFrame:
    """Compare each listed file's header with the ``required`` header, and count its ragged lines.

    ``layout`` is ``exact``, ``renamed`` (matches apart from aliases and spaces), ``reordered``, ``different`` or
    ``absent``. A line is ragged if it is non-empty and its field count differs from the header's.
    Delivery validation applies the same checks to the final CSV.
    """
    files, lines = read_segments(spark, data_dir, file_list)
    width_counts = (
        lines.filter(col("line") != "")
        .groupBy("file_id", field_count("line").alias("width"))
        .count()
    )
    ragged_count = F.sum(
        when(col("width") != field_count("header"), col("count")).otherwise(0)
    )
    file_stats = (
        files.join(width_counts, "file_id", "left")
        .groupBy("file_id", "pair", "header")
        .agg(ragged_count.alias("ragged"))
    )

    header = col("header")
    errors = {
        name: array_join(col_names, ",")
        for name, col_names in find_header_errors(header, required).items()
    }
    errors["ragged_lines"] = col("ragged")
    error_columns = [
        when(header.isNotNull(), error).alias(name) for name, error in errors.items()
    ]
    return file_stats.select(
        "file_id",
        "pair",
        classify_header(header, required).alias("layout"),
        *error_columns,
    )
