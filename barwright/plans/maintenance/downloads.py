"""Merge overlapping downloads into a bar table: insert-only (first arrival wins) or upsert (latest version wins).

Both tables are partitioned by date and pair bucket, and a batch reads only the affected partitions.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from barwright.errors import require_empty
from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.operators.bars import (
    BAR_KEY,
    RECENCY_ORDER,
    deduplicate_bars,
    deduplicate_by_key,
)
from barwright.operators.batches import split_into_batches
from barwright.operators.joins import lookup_join, salted_join
from barwright.session import materialize, resolve_output_folder
from barwright.sources.partitions import BY_DATE
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table

ARRIVAL_ORDER = ["download_id", "bar_id"]


def merge_download_batch(batch: DataFrame, folder: str) -> None:
    """Merge complete downloads into the ``bars`` table in ``folder`` and append one ``ledger`` row per download.

    The merge is insert-only. Downloads already in the ledger are skipped and both tables are committed
    atomically, so a batch is idempotent and safe to interrupt. Replaying a download with a different
    row count raises a ``DataError``, because later downloads may already have inserted the same bar keys.
    """
    snapshot = Snapshot(batch.sparkSession, folder)
    if "ledger" in snapshot:
        incoming_counts = batch.groupBy("download_id").agg(
            count("*").alias("offered_rows")
        )
        already_merged = materialize(
            incoming_counts.join(
                snapshot.read("ledger").select("download_id", "n_rows"), "download_id"
            )
        )
        require_empty(
            already_merged.filter(col("offered_rows") != col("n_rows")),
            "download has changed since it was merged",
        )
        batch = lookup_join(
            batch, already_merged, ["download_id"], "left_anti", salt_by="bar_id"
        )
        if batch.isEmpty():
            return
    affected_partitions = BY_DATE.touched_by(batch)

    incoming_bars = BY_DATE.assign(
        deduplicate_bars(batch, ARRIVAL_ORDER, [*ARRIVAL_ORDER, *MEASURES])
    )
    snapshot.append(
        "bars",
        incoming_bars.join(
            snapshot.read("bars", affected_partitions, like=incoming_bars),
            BAR_KEY,
            "left_anti",
        ),
        BY_DATE.columns,
    )
    snapshot.append(
        "ledger", _build_ledger_rows(batch, snapshot.read("bars", affected_partitions))
    )
    snapshot.commit()


def _build_ledger_rows(batch: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count each download's rows by merge outcome, comparing them with the post-merge ``stored_bars``."""
    has_timestamp = isnotnull("ts")
    measures = struct(*MEASURES)
    stored_values = stored_bars.select(
        *BAR_KEY, col("bar_id").alias("kept_id"), measures.alias("kept")
    )
    n_inserted = count_if(col("bar_id") == col("kept_id"))
    matches_stored = measures.eqNullSafe(col("kept"))
    return (
        salted_join(batch, stored_values, BAR_KEY, "left", salt_by="bar_id")
        .groupBy("download_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(~has_timestamp).alias("undated"),
            n_inserted.alias("inserted"),
            (count_if(matches_stored) - n_inserted).alias("repeated"),
            count_if(has_timestamp & ~matches_stored).alias("conflicting"),
        )
    )


def merge_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Merge all downloads, oldest first and in ``batches``, into a bar table in which the first arrival wins.

    Returns the ledger, which counts each download's rows that had no timestamp, were inserted,
    duplicated the stored bar, or conflicted with it.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/merged_downloads"
    for batch in split_into_batches(
        read_table(spark, data_dir, "vendor_bars"), "download_id", batches
    ):
        merge_download_batch(batch, folder)
    return Snapshot(spark, folder).read("ledger")


def upsert_corrections(batch: DataFrame, folder: str) -> None:
    """Upsert a batch into the ``bars`` table in ``folder``, keeping the latest fetch per pair and timestamp.

    A row that is not newer than the stored one is ignored, so batches can be replayed or arrive out of
    order. Only partitions with a newer row are rewritten. Each bar records the ``action`` of the batch
    that last wrote it: ``inserted``, ``updated`` or ``unchanged``.
    """
    snapshot = Snapshot(batch.sparkSession, folder)
    batch = batch.filter(isnotnull("ts"))
    changes = deduplicate_by_key(
        batch, BAR_KEY, RECENCY_ORDER, [*RECENCY_ORDER, *MEASURES], max_by
    ).drop("copies")
    changes = BY_DATE.assign(changes.withColumn("action", lit("inserted")))
    if "bars" not in snapshot:
        snapshot.replace("bars", changes, BY_DATE.columns)
        snapshot.commit()
        return

    recency = struct(*RECENCY_ORDER)
    measures = struct(*MEASURES)
    stored_bars = snapshot.read("bars", BY_DATE.touched_by(batch))
    stored_bars = stored_bars.select(
        *BAR_KEY, recency.alias("stored_recency"), measures.alias("stored")
    )
    is_new = isnull("stored_recency")
    action = (
        when(is_new, "inserted")
        .when(measures.eqNullSafe(col("stored")), "unchanged")
        .otherwise("updated")
    )
    changes = materialize(
        changes.join(stored_bars, BAR_KEY, "left")
        .filter(is_new | (recency > col("stored_recency")))
        .withColumn("action", action)
        .select(*changes.columns)
    )
    if affected_partitions := BY_DATE.touched_by(changes):
        unmatched_bars = snapshot.read("bars", affected_partitions).join(
            changes, BAR_KEY, "left_anti"
        )
        snapshot.replace(
            "bars",
            unmatched_bars.unionByName(changes),
            BY_DATE.columns,
            partitions=affected_partitions,
        )
        snapshot.commit()


def upsert_bar_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2025, 11, 24),
) -> DataFrame:
    """Load the bars fetched before ``cutoff``, then upsert the later ones as corrections.

    Returns the stored table. ``action`` records how the corrections affected each bar, or ``kept``
    if the bar had no correction.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/corrected_bars"
    raw_bars = read_table(spark, data_dir, "vendor_bars")
    is_correction = col("fetched_at") >= clock.utc_literal(cutoff)
    upsert_corrections(raw_bars.filter(~is_correction), folder)
    upsert_corrections(raw_bars.filter(is_correction), folder)
    action = when(is_correction, col("action")).otherwise("kept")
    return (
        Snapshot(spark, folder)
        .read("bars")
        .select(*BAR_KEY, "bar_id", *MEASURES, action.alias("action"))
    )
