"""Build continuous weekday minute bars from vendor data with each fill strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from barwright.functions import clock
from barwright.operators.bars import deduplicate_bars
from barwright.operators.fill import (
    FillStrategy,
    to_delivery_format,
    continuous_bars,
    forward_fill,
    limited_forward_fill,
    no_fill,
    prior_close_fill,
    forward_fill_with_source,
)
from barwright.session import resolve_output_folder
from barwright.sources.tables import read_table, write_table

PARTITION_COLUMNS = ["pair", "year"]


def with_year(bars: DataFrame) -> DataFrame:
    """Add the UTC ``year`` partition column."""
    return bars.withColumn("year", year(clock.utc_date("ts")))


def cleaned_vendor_bars(
    spark: SparkSession, data_dir: str, fill: FillStrategy | None = None
) -> DataFrame:
    """Deduplicate, align, flag and fill the vendor bars, excluding weekends; ``ts`` remains a timestamp."""
    return continuous_bars(
        deduplicate_bars(read_table(spark, data_dir, "vendor_bars")), fill
    )


def write_clean_bars(bars: DataFrame, out_dir: str) -> DataFrame:
    """Write continuous bars to ``<out_dir>/clean_bars``, partitioned by pair and year, and read them back."""
    return write_table(
        with_year(bars), f"{out_dir}/clean_bars", PARTITION_COLUMNS, ["ts"]
    )


def clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, fill: bool = True
) -> DataFrame:
    """Turn the vendor's bars into one row per pair and weekday minute, ready for backtests.

    Duplicate timestamps keep the first row received. Minutes with no bar or a null open are
    flagged as ``missing_bar`` and forward-filled unless ``fill`` is false. Volume is
    forward-filled too, so exclude flagged rows from volume sums. The result is written as a table
    partitioned by pair and year.
    """
    bars = cleaned_vendor_bars(spark, data_dir, forward_fill() if fill else no_fill())
    return to_delivery_format(
        write_clean_bars(bars, resolve_output_folder(spark, out_dir))
    )


def fill_from_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps with flat, zero-volume bars at the prior close, so no price range or volume is duplicated."""
    return cleaned_vendor_bars(spark, data_dir, prior_close_fill())


def fill_with_limit(
    spark: SparkSession, data_dir: str, *, max_minutes: int = 5
) -> DataFrame:
    """Forward-fill for at most ``max_minutes``, so long outages remain visible as nulls."""
    return cleaned_vendor_bars(spark, data_dir, limited_forward_fill(max_minutes))


def select_synthetic_bars(
    spark: SparkSession, data_dir: str, *, synthetic: bool = True
) -> DataFrame:
    """Select the filled bars, each with the timestamp and age of the real bar it was filled from.

    With ``synthetic=False``, select the real bars instead, which are their own source.
    """
    bars = cleaned_vendor_bars(spark, data_dir, forward_fill_with_source()).filter(
        col("missing_bar") == synthetic
    )
    age = clock.epoch_minute("ts") - clock.epoch_minute("source_ts")
    return to_delivery_format(
        bars.withColumn("age_minutes", age), "source_ts", "age_minutes"
    ).drop("missing_bar")
