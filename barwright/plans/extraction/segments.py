"""Extract raw segments, one CSV per pair and calendar year, from quotes or vendor bars."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    timestamp_micros,
    transform,
    unix_micros,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.functions.naming import date_span_label, raw_file_name
from barwright.operators.quotes import (
    SIDES,
    aggregate_quotes_to_bars,
    filter_valid_messages,
)
from barwright.session import resolve_output_folder
from barwright.sources.raw_csv import SegmentFolder
from barwright.sources.tables import read_table

# Inclusive bounds of the five-year range covered by the datasets.
FIRST_DATE = date(2020, 11, 22)
LAST_DATE = date(2025, 11, 22)


@dataclass(frozen=True)
class ExtractionConfig:
    """Extraction settings: ``pairs`` (all if ``None``), bar interval, quote side and date range."""

    pairs: Sequence[str] | None = None
    interval_minutes: int = 1
    side: str = "bid"
    first_date: date = FIRST_DATE
    last_date: date = LAST_DATE

    def __post_init__(self) -> None:
        if self.interval_minutes < 1:
            raise ValueError("interval_minutes must be at least 1")
        if self.side not in SIDES:
            raise ValueError(f"side must be one of {SIDES}")
        if self.first_date > self.last_date:
            raise ValueError("first_date must not lie after last_date")

    def label(self, year: Column) -> Column:
        """Return the segment label for ``year``: its first and last date, clipped to the configured range."""
        start_date = greatest(make_date(year, lit(1), lit(1)), lit(self.first_date))
        end_date = least(make_date(year, lit(12), lit(31)), lit(self.last_date))
        return date_span_label(start_date, end_date)

    def label_of(self, ts: Column | str) -> Column:
        """Return the segment label for the bar that contains ``ts``."""
        return self.label(
            F.year(clock.utc_date(clock.bucket_start(ts, self.interval_minutes)))
        )

    def bars(self, messages: DataFrame) -> DataFrame:
        """Aggregate quotes into the configured bars, each with the segment ``label`` for its start date."""
        if self.pairs is not None:
            messages = messages.filter(col("pair").isin(*self.pairs))
        # The last bar may extend past last_date.
        lookahead = timedelta(
            days=math.ceil((self.interval_minutes - 1) / clock.MINUTES_PER_DAY)
        )
        quotes = messages.filter(
            clock.in_date_range(col("ts"), self.first_date, self.last_date + lookahead)
        )
        bars = aggregate_quotes_to_bars(
            filter_valid_messages(quotes, [self.side]), self.interval_minutes
        )
        bars_in_range = bars.filter(
            clock.in_date_range(col("ts"), self.first_date, self.last_date)
        )
        return bars_in_range.select(
            "pair", self.label_of("ts").alias("label"), "ts", *MEASURES
        )


def extract_raw_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extraction: ExtractionConfig = ExtractionConfig(),
) -> DataFrame:
    """Aggregate the quote feed into bars and write one raw CSV per pair and calendar year.

    Weekend minutes are kept and minutes without quotes produce no bar; gap filling is left to the
    cleaning stage. Overwrites the files in ``<out_dir>/raw`` and returns the bars read back from them.
    """
    folder = SegmentFolder(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/raw",
        extraction.interval_minutes,
    )
    folder.write(extraction.bars(read_table(spark, data_dir, "fx_quotes")))
    return folder.read()


def export_vendor_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_date: date = FIRST_DATE,
    last_date: date = LAST_DATE,
) -> DataFrame:
    """Export the vendor's bars, uncleaned and in load order, as one raw CSV per pair and calendar year.

    A segment ends at 23:59:00 on its last date. Overwrites the files in ``<out_dir>/raw`` and returns
    one row per pair and segment, including empty segments, with the file's row count and time bounds.
    """
    config = ExtractionConfig(first_date=first_date, last_date=last_date)
    raw_bars = read_table(spark, data_dir, "vendor_bars")

    # Round up to exclude timestamps after 23:59:00 on a segment's last date.
    rounded_up_ts = timestamp_micros(unix_micros("ts") + (clock.MINUTE - 1))
    year = F.year(clock.utc_date("ts"))
    in_segment = (
        clock.in_date_range(col("ts"), first_date, last_date)
        & clock.in_date_range(rounded_up_ts, first_date, last_date)
        & (F.year(clock.utc_date(rounded_up_ts)) == year)
    )
    folder = SegmentFolder(spark, f"{resolve_output_folder(spark, out_dir)}/raw")
    folder.write(
        raw_bars.filter(in_segment).withColumn("label", config.label(year)),
        col("bar_id"),
    )

    agg_exprs = (
        count("*").alias("n_rows"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
    )
    segment_stats = folder.read().groupBy("pair", "label").agg(*agg_exprs)
    labels = transform(
        sequence(lit(first_date.year), lit(last_date.year)), config.label
    )
    expected_segments = (
        raw_bars.select("pair").distinct().withColumn("label", explode(labels))
    )
    expected_segments = expected_segments.withColumn(
        "file_name", raw_file_name("pair", 1, "label")
    )
    return expected_segments.join(segment_stats, ["pair", "label"], "left").fillna(
        {"n_rows": 0}
    )
