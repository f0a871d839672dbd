"""Coverage reports for each pair's minute grid: overall, by calendar period and by hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    get,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    stack,
)

from barwright.functions import clock
from barwright.functions.measures import valid_volume_or_null
from barwright.operators.bars import deduplicate_bars
from barwright.operators.grid import (
    align,
    repartition_by_grid_key,
    daily_coverage,
    build_grid_days,
    compute_grid_spans,
    minutes_covered,
    split_spans,
    with_grid_columns,
)
from barwright.sources.tables import read_table


def compute_grid_statistics(aligned_bars: DataFrame, spans: DataFrame) -> DataFrame:
    """Count expected, real and missing minutes per pair; fail if the row count doesn't match the grid in ``spans``."""
    is_missing = col("missing_bar")
    is_weekday = clock.is_weekday(clock.day_number("ts"))
    stats = aligned_bars.groupBy("pair").agg(
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        count("*").alias("expected"),
        count_if(~is_missing).alias("actual"),
        count_if(is_missing).alias("filled"),
        count_if(is_weekday).alias("weekday_expected"),
        count_if(is_weekday & ~is_missing).alias("weekday_actual"),
        count_if(is_weekday & is_missing).alias("weekday_filled"),
    )
    error_message = format_string(
        "%s has %s aligned rows for %s grid minutes",
        "pair",
        "expected",
        minutes_covered(),
    )
    row_count_check = assert_true(
        col("expected") == minutes_covered(), error_message
    ).isNull()
    return (
        stats.join(spans, "pair", "full").filter(row_count_check).select(*stats.columns)
    )


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's expected, real and missing minutes, on the full grid and on weekdays only."""
    bars = deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    return compute_grid_statistics(align(bars), compute_grid_spans(bars))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's grid minutes by ``missing_bar`` flag, including weekends and omitting zero counts.

    Rows are ordered by pair and ``frequency_rank``. The more frequent value ranks 1; false ranks first in a tie.
    """
    coverage = daily_coverage(
        deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    )
    n_real = col("real_bars")
    n_missing = col("expected") - col("real_bars")
    flags = coverage.select(
        "pair",
        stack(lit(2), lit(False), n_real, lit(True), n_missing).alias(
            "missing_bar", "n"
        ),
    )
    counts = (
        flags.filter(col("n") > 0)
        .groupBy("pair", "missing_bar")
        .agg(F.sum("n").alias("n"))
    )
    rank = row_number().over(
        Window.partitionBy("pair").orderBy(desc("n"), "missing_bar")
    )
    return counts.withColumn("frequency_rank", rank).orderBy("pair", "frequency_rank")


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of weekday minutes with a real bar per pair by day, month and year, and in total.

    ``*`` stands for all periods or all pairs.
    """
    coverage = daily_coverage(
        deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    )
    date_str = clock.epoch_day_to_date(col("day")).cast("string")
    weekday_coverage = coverage.filter(clock.is_weekday(col("day"))).withColumns(
        {"year": date_str.substr(1, 4), "month": date_str.substr(1, 7), "day": date_str}
    )
    rollup_level = bit_count(grouping_id())
    totals = weekday_coverage.rollup("pair", "year", "month", "day").agg(
        get(lit(["day", "month", "year", "pair", "all"]), rollup_level).alias("grain"),
        F.sum("expected").alias("expected"),
        F.sum("real_bars").alias("real_bars"),
    )
    return totals.select(
        "grain",
        coalesce("pair", lit("*")).alias("pair"),
        coalesce("day", "month", "year", lit("*")).alias("period"),
        "expected",
        "real_bars",
        (col("expected") - col("real_bars")).alias("missing_bars"),
        (col("real_bars") / col("expected")).alias("coverage"),
    )


def gap_profile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing minutes and the mean volume of real bars per pair and UTC hour of the week."""
    bars = deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    group_keys = ["pair", "phase", "day_of_week", "hour_of_day"]

    def with_hour_of_week(df: DataFrame, minute_col: str) -> DataFrame:
        day_of_week = clock.day_of_week(col("day"))
        hour = clock.hour_of_day(col(minute_col))
        return df.withColumns({"day_of_week": day_of_week, "hour_of_day": hour})

    hourly_spans = split_spans(
        repartition_by_grid_key(build_grid_days(bars)), 60, "hour"
    )
    expected_counts = (
        with_hour_of_week(hourly_spans, "first_minute")
        .groupBy(*group_keys)
        .agg(F.sum(minutes_covered()).alias("n_minutes"))
    )
    real_bar_stats = (
        with_hour_of_week(with_grid_columns(bars.filter(isnotnull("open"))), "minute")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("real_bars"),
            avg(valid_volume_or_null()).alias("mean_volume"),
        )
    )
    n_missing = col("n_minutes") - coalesce("real_bars", lit(0))
    return expected_counts.join(real_bar_stats, group_keys, "left").select(
        "pair",
        "day_of_week",
        "hour_of_day",
        "n_minutes",
        n_missing.alias("missing_bars"),
        (n_missing / col("n_minutes")).alias("missing_share"),
        "mean_volume",
    )
