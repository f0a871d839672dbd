"""Parse lines from CSV files with varying headers into typed bars, recording a reason for each rejected line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    size,
    split,
    when,
)

from barwright.functions import parsing
from barwright.functions.headers import normalize_header
from barwright.functions.measures import MEASURES, any_of
from barwright.operators.bars import deduplicate_bars
from barwright.operators.columns import with_columns_once
from barwright.operators.joins import lookup_join

LINE_KEY = ["file_id", "line_no"]


def read_lines(
    lines: DataFrame, files: DataFrame, measures: tuple[str, ...] = MEASURES
) -> DataFrame:
    """Parse the timestamp and ``measures`` of each non-empty line using its file's header.

    Adds the file's ``pair`` and ``header`` (null if unknown), ``extra_fields``, the timestamp as
    ``ts_text``, ``form`` and ``ts``, and each measure both as ``<name>_text`` and as a number.
    Column positions are resolved once per file rather than once per line.
    """
    header_names = normalize_header("header")
    file_layouts = files.select(
        "file_id",
        "pair",
        "header",
        size(header_names).alias("n_names"),
        *[
            array_position(header_names, name).cast("int").alias(f"{name}_at")
            for name in ("timestamp", *measures)
        ],
    )
    joined_lines = lookup_join(
        lines.filter(col("line") != ""),
        file_layouts,
        ["file_id"],
        "left",
        salt_by="line_no",
    )

    def extract_field(name: str) -> Column:
        return parsing.clean_field(get("fields", col(f"{name}_at") - 1))

    split_lines = with_columns_once(
        with_columns_once(joined_lines, fields=split("line", ",")),
        ts_text=extract_field("timestamp"),
        **{f"{name}_text": extract_field(name) for name in measures},
    )
    parsed_lines = with_columns_once(
        with_columns_once(
            split_lines, layout=parsing.detect_time_layout(col("ts_text"))
        ),
        ts=parsing.parse_time(col("ts_text"), col("layout")),
        **{name: parsing.parse_number(col(f"{name}_text")) for name in measures},
    )
    ts_format = (
        when(isnull("ts_text"), "empty")
        .when(isnull("ts"), "bad")
        .otherwise(col("layout"))
    )
    return parsed_lines.withColumns(
        {"form": ts_format, "extra_fields": size("fields") > col("n_names")}
    )


def validate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse each non-empty line into a typed bar, setting ``reason`` and the raw ``line`` if it is invalid."""
    reason = (
        when(isnull("header"), "no_header")
        .when(col("line") == col("header"), "repeated_header")
        .when(col("extra_fields"), "too_many_fields")
        .when(col("form") == "bad", "bad_timestamp")
        .otherwise("bad_number")
    )
    has_invalid_number = any_of(
        isnotnull(f"{name}_text") & isnull(name) for name in MEASURES
    )
    is_invalid = (
        isnull("header")
        | col("extra_fields")
        | (col("form") == "bad")
        | has_invalid_number
    )
    return read_lines(lines, files).select(
        *LINE_KEY,
        "pair",
        "ts",
        *MEASURES,
        when(is_invalid, reason).alias("reason"),
        when(is_invalid, col("line")).alias("line"),
    )


def get_valid_rows(validated_lines: DataFrame) -> DataFrame:
    """Return the bars that passed validation. ``ts`` may be null."""
    return validated_lines.filter(isnull("reason")).select(
        *LINE_KEY, "pair", "ts", *MEASURES
    )


def deduplicate_lines(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate stored valid rows by pair and timestamp, keeping the earliest line of the earliest file.

    To avoid a sort, file ID and line number are packed into one integer when their ranges fit.
    """
    bounds = valid_rows.agg(
        *[agg_func(name) for name in LINE_KEY for agg_func in (F.min, F.max)]
    ).first()
    first_file, last_file, first_line, last_line = (value or 0 for value in bounds)
    lines_per_file = last_line - first_line + 1
    if (last_file - first_file + 1) * lines_per_file >= 2**63:
        return deduplicate_bars(valid_rows, LINE_KEY)
    arrival_order = (col("file_id") - first_file) * lines_per_file + (
        col("line_no") - first_line
    )
    return deduplicate_bars(
        valid_rows.withColumn("arrival", arrival_order), ["arrival"]
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return validated_lines.filter(isnotnull("reason")).select(
        *LINE_KEY, "pair", "reason", "line"
    )
