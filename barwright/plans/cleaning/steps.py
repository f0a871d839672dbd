"""The initial cleaning steps as standalone jobs, for inspecting intermediate results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.operators.bars import (
    BAR_KEY,
    deduplicate_bars,
    deduplicate_by_key,
    filter_rolling_window,
)
from barwright.operators.grid import (
    align,
    repartition_by_grid_key,
    explode_minutes,
    build_grid_days,
    grid_time,
)
from barwright.operators.ordered import with_balanced_chunks, with_row_numbers
from barwright.plans.extraction.segments import LAST_DATE
from barwright.sources.tables import read_table

MAX_DAY_SENTINEL = 2**62
MAX_ODD_TIMES_PER_DAY = 1_000_000


def rolling_window(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DATE, years: int = 5
) -> DataFrame:
    """Filter the raw bars to the coverage window: ``years`` calendar years up to and including the ``as_of`` date."""
    raw = read_table(spark, data_dir, "vendor_bars")
    return filter_rolling_window(raw, as_of, years).select(
        "bar_id", "pair", "ts", *MEASURES
    )


def dedup_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row received for each pair and timestamp, and assign row numbers in time order.

    The entire first row is kept, even if a later one is more complete. A pair's null timestamps count
    as a single key, which sorts last.
    """
    raw = read_table(spark, data_dir, "vendor_bars")
    deduplicated = deduplicate_by_key(raw, BAR_KEY, ["bar_id"], ["bar_id", *MEASURES])
    by_day = deduplicated.withColumn(
        "day", coalesce(clock.day_number("ts"), lit(MAX_DAY_SENTINEL))
    )
    # Only timestamps that aren't minute-aligned can make a day too large for one task. If so, sort into balanced chunks.
    unaligned_counts = (
        raw.filter(clock.minute_offset_micros("ts") != 0)
        .groupBy("pair", clock.day_number("ts"))
        .count()
    )
    if unaligned_counts.filter(col("count") > MAX_ODD_TIMES_PER_DAY).isEmpty():
        numbered = with_row_numbers(by_day, ["pair"], "day", "ts")
    else:
        numbered = with_row_numbers(
            with_balanced_chunks(by_day, ["pair"], ["day", "ts"]),
            ["pair"],
            "chunk",
            "serial",
        )
    return numbered.select("pair", "row_no", "ts", "bar_id", *MEASURES, "copies")


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each pair's expected bar timestamps: every 60 seconds from its first bar to its last."""
    days = build_grid_days(deduplicate_bars(read_table(spark, data_dir, "vendor_bars")))
    return explode_minutes(repartition_by_grid_key(days)).select(
        "pair", grid_time("minute").alias("ts")
    )


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each pair's bars to its continuous minute grid, weekends included, and flag the missing minutes."""
    aligned = align(deduplicate_bars(read_table(spark, data_dir, "vendor_bars")))
    return aligned.withColumn("day_of_week", clock.day_of_week(clock.day_number("ts")))
