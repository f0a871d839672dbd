"""Clean vendor bars as they arrive and publish them to an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, when
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions import clock
from barwright.functions.measures import MEASURES, measures_without_nan
from barwright.operators.bars import BAR_KEY
from barwright.operators.fill import continuous_bars
from barwright.operators.ordered import (
    running_max,
    with_id_chunks,
    with_running_aggregates,
)
from barwright.session import materialize, resolve_output_folder
from barwright.sources.snapshots import Snapshot
from barwright.streaming.batches import apply_batches, backfill

MIN_CHUNK_SENTINEL = -(2**62)


def _publish_batch(batch: DataFrame, store: Snapshot) -> None:
    incoming = batch.withColumns(measures_without_nan()).select(
        "bar_id", *BAR_KEY, *MEASURES
    )
    # Sort each pair's last published minute first, so it acts as the high-water mark and seeds the forward fill.
    last_published = store.read("last_values", like=incoming.drop("bar_id"))
    last_published = last_published.withColumns(
        {"chunk": lit(MIN_CHUNK_SENTINEL), "published": lit(True)}
    )
    combined = with_id_chunks(incoming, "bar_id").unionByName(
        last_published, allowMissingColumns=True
    )

    ts = col("ts")
    on_minute = clock.minute_offset_micros("ts") == 0
    reason = (
        when(ts.isNull(), "undated")
        .when(~on_minute, "off_minute")
        .when(ts <= col("newest"), "not_newer")
    )
    validated = with_running_aggregates(
        combined, ["pair"], "chunk", "bar_id", newest=running_max(when(on_minute, ts))
    )
    validated = materialize(
        validated.select(*incoming.columns, "published", reason.alias("reason"))
    )

    accepted = validated.filter(isnull("reason")).drop("bar_id", "reason")
    bars = continuous_bars(accepted).filter(isnull("published")).drop("published")
    last_values = [
        max_by(name, when(isnotnull(name), ts)).alias(name) for name in MEASURES
    ]
    store.append(
        "bars",
        bars.withColumn("month", clock.format_month(clock.utc_date(ts))),
        ["month"],
    )
    store.append("rejected", validated.filter(isnotnull("reason")).drop("published"))
    store.replace(
        "last_values", accepted.groupBy("pair").agg(F.max(ts).alias("ts"), *last_values)
    )


def maintain_clean_bars(raw: DataFrame, folder: str) -> DataStreamWriter:
    """Append gap-filled weekday minute bars to the ``bars`` table in ``folder``, and invalid rows to ``rejected``.

    A row is accepted if its timestamp is minute-aligned and later than every previously accepted
    row for its pair. Within a batch, ``bar_id`` defines the arrival order.
    """
    return apply_batches(raw, folder, _publish_batch)


def stream_clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream vendor bars, in load order, into flagged and forward-filled weekday minute bars.

    Unlike the batch cleaning job, this ignores late rows because their minutes are already published.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_bars"
    return (
        backfill(spark, data_dir, "vendor_bars", folder, maintain_clean_bars, batches)
        .read("bars")
        .drop("month")
    )
