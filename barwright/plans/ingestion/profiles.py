"""Profile incoming data before cleaning: row and column counts, row previews and time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from barwright.functions.headers import parse_header, normalize_header
from barwright.functions.measures import MEASURES
from barwright.operators.lines import LINE_KEY, validate_lines, get_valid_rows
from barwright.operators.ordered import (
    running_max,
    with_id_chunks,
    with_running_aggregates,
)
from barwright.sources.raw_csv import read_segments
from barwright.sources.tables import read_table


def segment_profile(
    spark: SparkSession, data_dir: str, *, file_list: str | None = None
) -> DataFrame:
    """Report the row count and columns of each listed raw file, distinguishing missing from header-only files."""
    files, lines = read_segments(spark, data_dir, file_list)
    line_counts = (
        lines.filter(col("line") != "")
        .groupBy("file_id")
        .agg(count("*").alias("n_lines"))
    )
    is_missing = isnull("header")
    column_names = parse_header("header")
    return files.join(line_counts, "file_id", "left").select(
        "file_id",
        "pair",
        "label",
        when(is_missing, "absent")
        .when(isnull("n_lines"), "empty")
        .otherwise("loaded")
        .alias("status"),
        coalesce(when(~is_missing, col("n_lines")), lit(0)).alias("n_rows"),
        when(is_missing, 0).otherwise(size(column_names)).alias("n_cols"),
        when(~is_missing, concat_ws(",", column_names)).alias("column_names"),
    )


def merged_shape(
    spark: SparkSession, data_dir: str, *, file_list: str | None = None
) -> DataFrame:
    """Report the row count, union of columns, and first and last timestamps of each pair's merged raw files.

    ``first_ts`` and ``last_ts`` follow file order, so they show whether the file list is chronological.
    """
    files, lines = read_segments(spark, data_dir, file_list)
    column_stats = (
        files.select(
            "pair",
            "file_id",
            posexplode(normalize_header("header")).alias("position", "name"),
        )
        .groupBy("pair", "name")
        .agg(
            F.min(struct("file_id", "position")).alias("first_seen"),
            count_if(col("position") == 0).alias("files_led"),
        )
    )
    header_stats = column_stats.groupBy("pair").agg(
        F.sum("files_led").alias("n_files"),
        sort_array(collect_list(struct("first_seen", "name")))["name"].alias("names"),
    )
    row_stats = (
        get_valid_rows(validate_lines(lines, files))
        .groupBy("pair")
        .agg(
            count("*").alias("n_rows"),
            min_by("ts", struct(*LINE_KEY)).alias("first_ts"),
            max_by("ts", struct(*LINE_KEY)).alias("last_ts"),
        )
    )
    return header_stats.join(row_stats, "pair", "left").select(
        "pair",
        "n_files",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        size("names").alias("n_cols"),
        concat_ws(",", "names").alias("column_names"),
        "first_ts",
        "last_ts",
    )


def preview_rows(
    spark: SparkSession, data_dir: str, *, rows_per_pair: int = 2
) -> DataFrame:
    """Return the first ``rows_per_pair`` raw rows of each pair, by load order.

    Spark applies the rank limit before the shuffle, so only a few rows per pair and input split are shuffled.
    """
    row_no = row_number().over(Window.partitionBy("pair").orderBy("bar_id"))
    raw_bars = read_table(spark, data_dir, "vendor_bars")
    return raw_bars.select(
        "pair", row_no.alias("row_no"), "bar_id", "ts", *MEASURES
    ).filter(col("row_no") <= rows_per_pair)


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's time range, first and last timestamps in load order, and late-arriving row count.

    A row is late if one with a later timestamp was loaded before it.
    """
    raw_bars = with_id_chunks(read_table(spark, data_dir, "vendor_bars"), "bar_id")
    bars_with_max_ts = with_running_aggregates(
        raw_bars, ["pair"], "chunk", "bar_id", newest_before=running_max(col("ts"))
    )
    return bars_with_max_ts.groupBy("pair").agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        min_by("ts", "bar_id").alias("first_ts"),
        max_by("ts", "bar_id").alias("last_ts"),
        count_if(col("ts") < col("newest_before")).alias("late_rows"),
    )
