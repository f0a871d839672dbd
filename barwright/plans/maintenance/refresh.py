"""Refresh the rolling window of the published datasets for a new as-of date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, when

from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.functions.parsing import parse_delivered_time
from barwright.operators.bars import deduplicate_bars, filter_rolling_window
from barwright.operators.columns import with_columns_once
from barwright.operators.fill import to_delivery_format, continuous_bars, forward_fill
from barwright.operators.joins import lookup_join
from barwright.session import resolve_output_folder
from barwright.sources.deliverables import (
    DEFAULT_SOURCE,
    metadata_json,
    format_metadata_note,
    profile_rows,
    format_rolling_period,
)
from barwright.sources.partitions import BY_YEAR
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table


def roll_window_forward(
    deliveries: DataFrame,
    delivered_bars: DataFrame,
    raw: DataFrame,
    as_of: date,
    years: int,
) -> DataFrame:
    """Build continuous bars for the window, preferring published bars and falling back to vendor bars.

    Published rows that were gap-filled are excluded from the input. ``origin`` records the source of
    each row: ``published``, ``vendor`` or ``filled``.
    """
    observed_bars = with_columns_once(
        delivered_bars.filter(~col("missing_bar")),
        ts=parse_delivered_time(col("ts_text")),
    )
    # Deduplication keeps the lowest precedence value, so bitwise NOT makes the latest delivery and line sort first.
    published_bars = lookup_join(
        observed_bars,
        deliveries.select("delivery_id", "pair"),
        ["delivery_id"],
        salt_by="line_no",
    ).withColumns(
        {
            "is_vendor": lit(False),
            "batch": bitwise_not("delivery_id"),
            "position": bitwise_not("line_no"),
        }
    )
    vendor_bars = raw.withColumns(
        {"is_vendor": lit(True), "batch": lit(0), "position": col("bar_id")}
    )

    precedence = ["is_vendor", "batch", "position"]
    columns = ["pair", "ts", *MEASURES, *precedence]
    candidates = filter_rolling_window(
        published_bars.select(*columns).union(vendor_bars.select(*columns)),
        as_of,
        years,
    )
    value_columns = [*MEASURES, "is_vendor"]
    bars = continuous_bars(
        deduplicate_bars(candidates, precedence, value_columns),
        forward_fill(value_columns),
    )
    origin = (
        when(col("missing_bar"), "filled")
        .when(col("is_vendor"), "vendor")
        .otherwise("published")
    )
    return bars.withColumn("origin", origin).drop("is_vendor")


def refresh_rolling_window(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = date(2025, 11, 24),
    years: int = 5,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Roll the published datasets forward to ``as_of``: add new vendor bars, expire old minutes and refill gaps.

    The ``bars`` and ``metadata`` tables in ``<out_dir>/rolling_dataset`` switch to the new window
    in a single commit. Nothing is written if they are already at that window.
    """
    snapshot = Snapshot(
        spark, f"{resolve_output_folder(spark, out_dir)}/rolling_dataset"
    )
    window_params = {"as_of": as_of.isoformat(), "years": years, "source": source}
    if snapshot.notes != window_params:
        inputs = [
            read_table(spark, data_dir, name)
            for name in ("deliveries", "delivered_bars", "vendor_bars")
        ]
        snapshot.replace(
            "bars",
            BY_YEAR.assign(roll_window_forward(*inputs, as_of, years)),
            BY_YEAR.columns,
        )
        formatted_bounds = {
            name: clock.format_iso(name)
            for name in ("first_timestamp", "last_timestamp")
        }
        profile = profile_rows(snapshot.read("bars"), "pair", "ts", "ts").withColumns(
            formatted_bounds
        )
        document = metadata_json(
            source, format_metadata_note(period=format_rolling_period(years))
        )
        snapshot.replace("metadata", profile.withColumn("document", document))
        snapshot.commit(**window_params)
    return to_delivery_format(snapshot.read("bars"), "origin")
