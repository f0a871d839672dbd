"""Batch-process a table of extraction requests, each with its own pair, interval, side and time range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    make_date,
    row_number,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.functions.naming import date_span_label, raw_file_name
from barwright.operators.joins import lookup_join, salted_join
from barwright.operators.quotes import (
    FEED_KEY,
    SIDES,
    finalize_bars,
    merge_partial_bars,
    partial_bars,
    filter_valid_messages,
)
from barwright.session import materialize, resolve_output_folder
from barwright.sources.tables import read_table, save_parquet, write_table

SERIES_KEY = [*FEED_KEY, "interval_minutes"]
BARS_PER_PAGE = 512
# Caps the lookup rows per key, and therefore the comparisons per quote, regardless of the number of requests.
RANGES_PER_KEY = 16


def request_rejection_reason() -> Column:
    """Return the reason a request is invalid, or null if it is valid."""
    return (
        when(isnull("interval_minutes") | (col("interval_minutes") < 1), "bad_interval")
        .when(isnull("side") | ~col("side").isin(*SIDES), "bad_side")
        .when(isnull("start_ts") | isnull("end_ts"), "open_range")
        .when(col("start_ts") > col("end_ts"), "reversed_range")
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid extraction requests, each with its rejection reason."""
    requests = read_table(spark, data_dir, "extract_requests")
    return requests.withColumn("reason", request_rejection_reason()).filter(
        isnotnull("reason")
    )


def _covering_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's ``ranges`` into at most ``RANGES_PER_KEY`` disjoint minute ranges ``[since, until)``.

    The widest gaps are excluded and the rest are covered. The windows process one row per distinct start minute.
    """
    key_window = Window.partitionBy(*keys)
    gap = col("since") - col("reached")
    start_window = key_window.orderBy("since")
    gap_window = key_window.orderBy(gap.desc_nulls_first(), "since")
    end_bounds = {
        "reached": F.max("until").over(
            start_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "last": F.max("until").over(
            start_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return (
        ranges.groupBy(*keys, "since")
        .agg(F.max("until").alias("until"))
        .withColumns(end_bounds)
        .filter(gap.isNull() | (gap > 0))
        .withColumn("rank", row_number().over(gap_window))
        .filter(col("rank") <= RANGES_PER_KEY)
        .select(
            *keys,
            "since",
            coalesce(lead("reached").over(start_window), "last").alias("until"),
        )
    )


def _build_series_bars(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Build bars for each *series* (pair, side and interval) over the ranges that cover its requests.

    Quotes outside all ranges are dropped before the shuffle. The rest are pre-aggregated to minutes once, and
    each minute is rolled up into the intervals whose ranges include it.
    """
    interval = col("interval_minutes")

    def next_bar_minute(micros: Column) -> Column:
        return (
            clock.floor_div(micros, interval.cast("long") * clock.MINUTE) + 1
        ) * interval

    def filter_to_ranges(df: DataFrame, ranges: DataFrame, salt_by: str) -> DataFrame:
        joined = lookup_join(
            df.withColumn("minute", clock.epoch_minute("ts")),
            ranges,
            FEED_KEY,
            salt_by=salt_by,
        )
        return joined.filter(
            (col("minute") >= col("since")) & (col("minute") < col("until"))
        )

    since = next_bar_minute(unix_micros("start_ts") - 1)
    until = next_bar_minute(unix_micros("end_ts"))
    requested_ranges = requests.filter(since < until).select(
        *SERIES_KEY, since.alias("since"), until.alias("until")
    )
    series_ranges = materialize(_covering_ranges(requested_ranges, SERIES_KEY))
    feed_ranges = materialize(_covering_ranges(series_ranges, FEED_KEY))

    minute_partials = partial_bars(
        filter_to_ranges(filter_valid_messages(messages), feed_ranges, "seq")
    )
    series_partials = filter_to_ranges(minute_partials, series_ranges, "ts")
    return finalize_bars(
        merge_partial_bars(
            series_partials.withColumn("ts", clock.bucket_start("ts", interval)),
            SERIES_KEY,
        ),
        SERIES_KEY,
    )


def answer_requests(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """For each valid request, return the bars of its series that start within its time range.

    Each series is computed once, even when requests overlap. Requests are then split into pages of
    consecutive bars, so they can be matched to the bars with an equi-join.
    """
    requests = requests.filter(request_rejection_reason().isNull())
    start, end = col("start_ts"), col("end_ts")

    def page_index(ts: Column | str) -> Column:
        return clock.floor_div(
            clock.epoch_minute(ts), col("interval_minutes").cast("long") * BARS_PER_PAGE
        )

    bars = materialize(
        _build_series_bars(requests, messages).withColumn("page", page_index("ts"))
    )
    page_bounds = materialize(
        bars.groupBy(*SERIES_KEY).agg(
            F.min("page").alias("lowest"), F.max("page").alias("highest")
        )
    )
    first_page = greatest("lowest", page_index(start))
    last_page = least("highest", page_index(end))
    requests = lookup_join(
        requests, page_bounds, SERIES_KEY, salt_by="request_id"
    ).filter(first_page <= last_page)
    pages = requests.withColumn("page", explode(sequence(first_page, last_page)))
    join_keys = [*SERIES_KEY, "page"]
    joined = salted_join(pages, bars, join_keys, salt_by="request_id")
    return joined.filter(col("ts").between(start, end)).select(
        "request_id", "pair", "ts", *MEASURES, "n_quotes"
    )


def extract_requested_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the bars for every request from the quote feed.

    Bars are written to ``<out_dir>/requested_bars``. The files are sorted by request, so filters
    on ``request_id`` benefit from data skipping without a partition per request. Invalid requests are written to
    ``<out_dir>/rejected_requests``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    save_parquet(rejected_requests(spark, data_dir), f"{out_dir}/rejected_requests")
    bars = answer_requests(
        read_table(spark, data_dir, "extract_requests"),
        read_table(spark, data_dir, "fx_quotes"),
    )
    return write_table(
        bars.sortWithinPartitions("request_id", "ts"), f"{out_dir}/requested_bars"
    )


def year_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's range into calendar years, with the label and raw file name of each segment.

    A year ends at 23:59:00 on 31 December, the start of its last minute bar.
    """
    requests = read_table(spark, data_dir, "extract_requests").filter(
        (col("interval_minutes") >= 1) & (col("start_ts") <= col("end_ts"))
    )

    def year_start_minute(year: Column) -> Column:
        return (
            unix_date(make_date(year, lit(1), lit(1))).cast("long")
            * clock.MINUTES_PER_DAY
        )

    year = col("segment_year")
    years = sequence(
        F.year(clock.utc_date("start_ts")), F.year(clock.utc_date("end_ts"))
    )
    start = greatest("start_ts", clock.minute_to_timestamp(year_start_minute(year)))
    end = least("end_ts", clock.minute_to_timestamp(year_start_minute(year + 1) - 1))
    label = date_span_label(clock.utc_date(start), clock.utc_date(end))
    return (
        requests.withColumn("segment_year", explode(years))
        .filter(start <= end)
        .select(
            "request_id",
            "segment_year",
            start.alias("segment_start"),
            end.alias("segment_end"),
            label.alias("label"),
            raw_file_name("pair", col("interval_minutes"), label).alias("file_name"),
        )
    )
