"""Check each pair's raw files for overlaps, gaps and time zone offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
)

from barwright.functions import clock
from barwright.operators.bars import BAR_KEY, priced_bars
from barwright.operators.lines import validate_lines, get_valid_rows
from barwright.operators.ordered import (
    running_max,
    with_balanced_chunks,
    with_running_aggregates,
)
from barwright.session import materialize
from barwright.sources.raw_csv import read_segments
from barwright.sources.tables import read_table

# Range of whole-hour UTC offsets used by real time zones.
WESTMOST_HOURS, EASTMOST_HOURS = -12, 14


def segment_seams(
    spark: SparkSession, data_dir: str, *, file_list: str | None = None
) -> DataFrame:
    """Classify the time boundaries between each pair's raw files as ``overlap``, ``contiguous`` or ``hole`` (a gap).

    ``shadowed_rows`` counts a file's rows whose pair and timestamp also appear in an earlier listed file.
    """
    files, lines = read_segments(spark, data_dir, file_list)
    rows = get_valid_rows(validate_lines(lines, files)).filter(isnotnull("ts"))
    key_counts = materialize(
        rows.groupBy("file_id", *BAR_KEY).agg(count("*").alias("copies"))
    )

    # Count the retained rows per file, which avoids a join back to the row-level data.
    first_file_per_key = key_counts.groupBy(*BAR_KEY).agg(
        F.min("file_id").alias("file_id"), min_by("copies", "file_id").alias("kept")
    )
    retained_counts = first_file_per_key.groupBy("file_id").agg(
        F.sum("kept").alias("kept")
    )
    file_ranges = key_counts.groupBy("file_id", "pair").agg(
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        F.sum("copies").alias("n_rows"),
    )

    chunked = with_balanced_chunks(file_ranges, ["pair"], ["earliest", "file_id"])
    coverage = with_running_aggregates(
        chunked, ["pair"], "chunk", "serial", covered_until=running_max(col("latest"))
    )
    gap_micros = unix_micros("earliest") - unix_micros("covered_until")
    boundary_type = (
        when(gap_micros.isNull(), "first")
        .when(gap_micros <= 0, "overlap")
        .when(gap_micros <= clock.MINUTE, "contiguous")
    )
    return coverage.join(retained_counts, "file_id", "left").select(
        "file_id",
        "pair",
        "earliest",
        "latest",
        "covered_until",
        boundary_type.otherwise("hole").alias("seam"),
        (col("n_rows") - coalesce("kept", lit(0))).alias("shadowed_rows"),
    )


def clock_shift_detection(
    spark: SparkSession, data_dir: str, *, min_matches: int = 10
) -> DataFrame:
    """Detect raw files with an undeclared UTC offset by matching their closes against the vendor bars.

    ``shift_hours`` is the offset with the most exact matches. A file is ``suspect`` if that offset has at
    least ``min_matches`` matches, and more than twice as many as a zero offset.
    """
    files, lines = read_segments(spark, data_dir)
    rows = get_valid_rows(validate_lines(lines, files)).filter(
        isnotnull("ts") & isnotnull("close")
    )
    rows = materialize(
        rows.groupBy("file_id", *BAR_KEY, "close").agg(count("*").alias("copies"))
    )

    # Whole-hour shifts preserve the minute of the hour and span at most three days. Using both as join
    # keys covers every shift with three probes per row and at most 24 matches per probe.
    minute = clock.epoch_minute("ts")
    day_bounds = [
        clock.floor_div(minute - 60 * hours, clock.MINUTES_PER_DAY)
        for hours in (EASTMOST_HOURS, WESTMOST_HOURS)
    ]
    probes = rows.filter(clock.minute_offset_micros("ts") == 0).select(
        "file_id",
        "pair",
        "close",
        "copies",
        minute.alias("stated"),
        explode(sequence(*day_bounds)).alias("day"),
    )
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars"))
    shift_hours = clock.floor_div(col("stated") - col("minute"), 60).cast("int")
    match_counts = (
        probes.withColumn("past_hour", pmod("stated", lit(60)))
        .join(
            bars.withColumn("past_hour", pmod("minute", lit(60))),
            ["pair", "day", "past_hour", "close"],
        )
        .filter(shift_hours.between(WESTMOST_HOURS, EASTMOST_HOURS))
        .groupBy("file_id", shift_hours.alias("shift"))
        .agg(F.sum("copies").alias("votes"))
    )
    best_shifts = match_counts.groupBy("file_id").agg(
        min_by("shift", struct(-col("votes"), F.abs("shift"), "shift")).alias(
            "shift_hours"
        ),
        F.max("votes").alias("matches"),
        F.sum(when(col("shift") == 0, col("votes"))).alias("matches_unshifted"),
    )
    is_suspect = (col("matches") >= min_matches) & (
        col("matches") > 2 * col("matches_unshifted")
    )
    row_counts = rows.groupBy("file_id", "pair").agg(F.sum("copies").alias("n_rows"))
    return (
        row_counts.join(best_shifts, "file_id", "left")
        .fillna(0)
        .withColumn("suspect", is_suspect)
    )
