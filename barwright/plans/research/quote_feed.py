"""Quote feed analysis: an as-of join of quotes to bars, and counts of the minutes the feed covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    substring,
    when,
)

from barwright.functions import clock
from barwright.operators.bars import priced_bars
from barwright.operators.joins import HotKeys, salted_join
from barwright.operators.ordered import running_last, with_running_aggregates
from barwright.operators.quotes import filter_valid_messages
from barwright.session import resolve_output_folder
from barwright.sources.tables import read_table, write_table


def quotes_asof_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each valid quote to the latest priced bar completed by its timestamp, with no staleness limit.

    All quotes in a minute match the same bar, so the lookup runs once per quoted minute.
    """
    messages = filter_valid_messages(read_table(spark, data_dir, "fx_quotes"))
    messages = messages.select(
        "seq", "pair", "ts", clock.epoch_minute("ts").alias("minute")
    )
    join_keys = ["pair", "minute"]
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars")).select(
        "pair", "minute", "ts", "close"
    )

    # Sort a minute's quotes before its bar, because the bar is only complete when the minute ends.
    minute = col("minute")
    is_bar = isnotnull("ts")
    timeline = (
        messages.select(*join_keys)
        .distinct()
        .unionByName(bars, allowMissingColumns=True)
    )
    timeline = timeline.withColumns(
        {
            "day": clock.floor_div(minute, clock.MINUTES_PER_DAY),
            "position": 2 * minute + is_bar.cast("long"),
        }
    )
    asof_bars = with_running_aggregates(
        timeline,
        ["pair"],
        "day",
        "position",
        bar_ts=running_last(col("ts")),
        bar_close=running_last(col("close")),
    )
    asof_bars = asof_bars.filter(~is_bar).select(
        "pair", "minute", "bar_ts", "bar_close"
    )
    quotes = salted_join(
        messages.distinct(),
        asof_bars,
        join_keys,
        salt_by="seq",
        hot=HotKeys(messages, join_keys),
    )
    return quotes.select("seq", "pair", "ts", "bar_ts", "bar_close")


def summarize_daily_quotes(messages: DataFrame) -> DataFrame:
    """Count valid bid messages and build a bitmap of the minutes they cover, per pair and UTC date.

    At 180 bytes, the bitmap is smaller than a cardinality sketch and can be merged losslessly.
    """
    minute_of_day = pmod(clock.epoch_minute("ts"), lit(clock.MINUTES_PER_DAY))
    bitmap = substring(
        bitmap_construct_agg(minute_of_day), 1, clock.MINUTES_PER_DAY // 8
    )
    return (
        filter_valid_messages(messages, ["bid"])
        .groupBy("pair", clock.utc_date("ts").alias("quote_date"))
        .agg(count("*").alias("n_rows"), bitmap.alias("minutes"))
    )


def approx_quoted_minutes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the minute bars the quote archive would produce per pair and month, per pair, and overall.

    Counts are rolled up from the small daily summaries written to ``<out_dir>/quote_summaries``, whose
    bitmaps make ``approx_bars`` exact despite its name. ``*`` denotes all periods or all pairs.
    """
    summaries = summarize_daily_quotes(read_table(spark, data_dir, "fx_quotes"))
    stored_summaries = write_table(
        summaries, f"{resolve_output_folder(spark, out_dir)}/quote_summaries"
    )
    totals = (
        stored_summaries.withColumn("period", clock.format_month(col("quote_date")))
        .rollup("pair", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(bitmap_count("minutes")).alias("approx_bars"),
        )
    )
    grain = (
        when(isnull("pair"), "all").when(isnull("period"), "pair").otherwise("month")
    )
    return totals.select(grain.alias("grain"), "*").fillna("*")
