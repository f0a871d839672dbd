"""Incremental updates of the stored clean bars for late-arriving downloads.

An *anchor* is an on-grid bar with all five measures, so forward fill never crosses it. A late bar therefore only
affects the clean bars between its surrounding anchors, unless it changes the grid's phase. Alongside ``bars``, the
``lanes`` table stores each day's first anchor, so the affected range can be found without scanning the history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES, count_null_measures
from barwright.operators.bars import BAR_KEY, deduplicate_bars
from barwright.operators.fill import to_delivery_format, continuous_bars
from barwright.operators.grid import GRID_PARTITION_KEY, with_grid_columns
from barwright.operators.joins import lookup_join
from barwright.session import materialize, resolve_output_folder
from barwright.sources.partitions import BY_MONTH
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table

PAIR_DAY_KEY = ["pair", "day"]


def _truncate_to_seconds(ts: str) -> Column:
    """Truncate a timestamp to whole seconds, as clean bars are keyed at the precision that clients see."""
    return timestamp_seconds(unix_seconds(ts))


def _summarize_pair_days(bars: DataFrame) -> DataFrame:
    anchor = F.min(when(count_null_measures() == 0, col("ts"))).alias("anchor")
    return (
        with_grid_columns(bars)
        .groupBy(*GRID_PARTITION_KEY)
        .agg(F.min("ts").alias("earliest"), F.max("ts").alias("latest"), anchor)
    )


def rebuild_clean_state(raw: DataFrame, folder: str) -> None:
    """Clean all of ``raw`` and overwrite the tables in ``folder``."""
    snapshot = Snapshot(raw.sparkSession, folder)
    bars = materialize(deduplicate_bars(raw))
    clean_bars = continuous_bars(bars).withColumn("ts", _truncate_to_seconds("ts"))
    snapshot.replace("bars", BY_MONTH.assign(clean_bars), BY_MONTH.columns)
    snapshot.replace("lanes", _summarize_pair_days(bars))
    snapshot.commit()


def find_affected_days(summaries: DataFrame, late_bars: DataFrame) -> DataFrame:
    """Return one row per ``pair`` and ``day`` of each range (``since`` to ``until``) that ``late_bars`` can affect."""
    late_summaries = materialize(
        _summarize_pair_days(late_bars.filter(isnotnull("ts"))).withColumn(
            "is_late", lit(True)
        )
    )
    stored_summaries = lookup_join(
        summaries,
        late_summaries.select("pair").distinct(),
        ["pair"],
        "left_semi",
        salt_by="earliest",
    )
    summaries = late_summaries.unionByName(
        stored_summaries.withColumn("is_late", lit(False))
    )
    grid_bounds = summaries.groupBy("pair").agg(
        F.min("earliest").alias("grid_start"),
        F.max("latest").alias("grid_end"),
        clock.minute_offset_micros(F.min(when(~col("is_late"), col("earliest")))).alias(
            "old_phase"
        ),
    )
    on_both_grids = (col("phase") == col("old_phase")) & (
        col("phase") == clock.minute_offset_micros("grid_start")
    )
    days = (
        lookup_join(summaries, materialize(grid_bounds), ["pair"], salt_by="earliest")
        .groupBy(*PAIR_DAY_KEY, "grid_start", "grid_end")
        .agg(
            bool_or("is_late").alias("is_late"),
            F.min(when(on_both_grids, col("anchor"))).alias("anchor"),
        )
    )

    def nearest_anchor(order: Column) -> Column:
        # Ignore anchors on days with late rows, since a late row may have replaced the anchor.
        valid_anchor = when(~col("is_late"), col("anchor"))
        return last(valid_anchor, ignorenulls=True).over(
            Window.partitionBy("pair").orderBy(order)
        )

    since = coalesce(nearest_anchor(asc("day")), "grid_start")
    until = coalesce(nearest_anchor(desc("day")), "grid_end")
    ranges = (
        days.withColumns({"since": since, "until": until})
        .filter("is_late")
        .select("pair", "since", "until")
    )
    return ranges.distinct().withColumn(
        "day", explode(sequence(*map(clock.day_number, ("since", "until"))))
    )


def update_clean_state(raw: DataFrame, late_bars: DataFrame, folder: str) -> DataFrame:
    """Apply ``late_bars`` to the tables in ``folder`` and return the changes made to ``bars``.

    ``raw`` contains all rows, including the late ones, and the tables must already reflect all other rows. Only the
    ranges from :func:`find_affected_days` are reprocessed, and only changed partitions are rewritten.
    """
    snapshot = Snapshot(raw.sparkSession, folder)
    affected_days = materialize(find_affected_days(snapshot.read("lanes"), late_bars))
    start_seconds, end_seconds = affected_days.agg(
        F.min(unix_seconds("since")), F.max(unix_seconds("until")) + 1
    ).first()
    in_bounds = col("ts").between(
        *[
            timestamp_seconds(lit(bound).cast("long"))
            for bound in (start_seconds, end_seconds)
        ]
    )

    def filter_to_affected_ranges(
        df: DataFrame, since: Column, salt_by: str
    ) -> DataFrame:
        candidates = df.filter(in_bounds).withColumn("day", clock.day_number("ts"))
        return lookup_join(
            candidates, affected_days, PAIR_DAY_KEY, salt_by=salt_by
        ).filter(col("ts").between(since, col("until")))

    # Clean each range as a separate series. Adjacent ranges share an anchor and produce the same row for it.
    series = filter_to_affected_ranges(raw, col("since"), "bar_id").withColumn(
        "pair", struct("pair", "since")
    )
    values = struct(*MEASURES, "missing_bar")
    new_bars = continuous_bars(deduplicate_bars(series))
    new_bars = new_bars.select(
        "pair.*", _truncate_to_seconds("ts").alias("ts"), values.alias("new")
    )
    months = BY_MONTH.touched_by(
        affected_days.withColumn(
            "ts", clock.minute_to_timestamp(col("day") * clock.MINUTES_PER_DAY)
        )
    )
    old_bars = filter_to_affected_ranges(
        snapshot.read("bars", months), _truncate_to_seconds("since"), "ts"
    )
    old_bars = old_bars.select(*BAR_KEY, "since", values.alias("old"))

    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    differences = old_bars.join(new_bars, [*BAR_KEY, "since"], "full").filter(
        ~equal_null("old", "new")
    )
    differences = differences.select(
        *BAR_KEY, change_type.alias("change"), coalesce("new", "old").alias("row")
    )
    snapshot.replace(
        "changes",
        BY_MONTH.assign(differences.select(*BAR_KEY, "change", "row.*")),
        BY_MONTH.columns,
    )

    changes = snapshot.read("changes")
    changed_partitions = list(snapshot.partitions("changes"))
    if changed_partitions:
        unchanged_bars = snapshot.read("bars", changed_partitions).join(
            changes, BAR_KEY, "left_anti"
        )
        upserts = changes.filter(col("change") != "delete").drop("change")
        snapshot.replace(
            "bars",
            unchanged_bars.unionByName(upserts),
            BY_MONTH.columns,
            partitions=changed_partitions,
        )
    if (
        _update_day_summaries(snapshot, raw.filter(in_bounds), affected_days)
        or changed_partitions
    ):
        snapshot.commit()
    return changes


def _update_day_summaries(snapshot: Snapshot, raw: DataFrame, days: DataFrame) -> bool:
    """Upsert the summaries for ``days`` into the ``lanes`` table and return whether any changed."""
    affected_bars = lookup_join(
        raw.withColumn("day", clock.day_number("ts")),
        days,
        PAIR_DAY_KEY,
        "left_semi",
        salt_by="bar_id",
    )
    upserts = materialize(
        _summarize_pair_days(deduplicate_bars(affected_bars)).subtract(
            snapshot.read("lanes")
        )
    )
    if upserts.isEmpty():
        return False
    snapshot.replace(
        "lanes",
        snapshot.read("lanes")
        .join(upserts, GRID_PARTITION_KEY, "left_anti")
        .unionByName(upserts),
    )
    return True


def apply_late_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: datetime = datetime(2025, 11, 24, 12),
) -> DataFrame:
    """Apply the downloads fetched since ``cutoff`` to the stored clean bars, and return the change feed.

    If nothing is stored yet, the bars fetched before ``cutoff`` are cleaned and stored first. A
    ``delete`` carries the old values, an ``insert`` or ``update`` the new ones.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/current_bars"
    raw = read_table(spark, data_dir, "vendor_bars")
    is_late = col("fetched_at") >= clock.utc_literal(cutoff)
    if "bars" not in Snapshot(spark, folder):
        rebuild_clean_state(raw.filter(~is_late), folder)
    changes = to_delivery_format(
        update_clean_state(raw, raw.filter(is_late), folder), "change"
    )
    return changes.select("pair", "timestamp", "change", *MEASURES, "missing_bar")
