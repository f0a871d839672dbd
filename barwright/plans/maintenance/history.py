"""Bar version history (SCD Type 2) and point-in-time queries for reproducing past results."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.operators.bars import BAR_KEY, RECENCY_ORDER, deduplicate_by_key
from barwright.operators.joins import HotKeys, join_group_summary
from barwright.operators.ordered import with_balanced_chunks
from barwright.session import resolve_output_folder
from barwright.sources.tables import read_table, write_table


def _build_versions(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicates of ``measures`` within each group, then add ``version_no`` and ``valid_to``."""
    window = Window.partitionBy(*group_keys).orderBy(*RECENCY_ORDER)
    return (
        df.withColumn(
            "is_change", ~equal_null("measures", lag("measures").over(window))
        )
        .filter("is_change")
        .withColumns(
            {
                "version_no": row_number().over(window),
                "valid_to": lead("fetched_at").over(window),
            }
        )
    )


def _build_versions_chunked(df: DataFrame) -> DataFrame:
    """Apply :func:`_build_versions` in chunks, for skewed bar keys with too many rows for one task.

    Each chunk's first row is a candidate version. One summary row per chunk is then used to drop
    that candidate if it duplicates the previous chunk's last version.
    """
    chunk_keys = [*BAR_KEY, "chunk"]
    candidates = _build_versions(
        with_balanced_chunks(df, BAR_KEY, RECENCY_ORDER), chunk_keys
    )
    chunk_summaries = candidates.groupBy(*chunk_keys).agg(
        count("*").alias("n_candidates"),
        min_by(struct("measures", "fetched_at", "valid_to"), "version_no").alias(
            "first"
        ),
        max_by("measures", "version_no").alias("last_measures"),
    )

    running_window = Window.partitionBy(*BAR_KEY).orderBy("chunk")
    later_chunks_window = (
        Window.partitionBy(*BAR_KEY)
        .orderBy(desc("chunk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    first_change_ts = when(is_continuation, col("first.valid_to")).otherwise(
        col("first.fetched_at")
    )
    chunk_boundaries = chunk_summaries.withColumn(
        "continues",
        equal_null("first.measures", lag("last_measures").over(running_window)),
    ).select(
        *chunk_keys,
        "continues",
        (
            F.sum(col("n_candidates") - is_continuation.cast("long")).over(
                running_window
            )
            - col("n_candidates")
        ).alias("offset"),
        F.min(first_change_ts).over(later_chunks_window).alias("later_change"),
    )
    adjusted_cols = {
        "version_no": col("version_no") + col("offset"),
        "valid_to": coalesce("valid_to", "later_change"),
    }
    return (
        join_group_summary(candidates, chunk_boundaries, chunk_keys)
        .filter((col("version_no") > 1) | ~is_continuation)
        .withColumns(adjusted_cols)
    )


def build_version_history(raw_bars: DataFrame) -> DataFrame:
    """Return one row per change in a bar's measures, with its version number and validity interval."""
    bars = raw_bars.filter(isnotnull("ts")).select(
        *BAR_KEY, *RECENCY_ORDER, struct(*MEASURES).alias("measures")
    )
    if hot_keys := HotKeys(bars, BAR_KEY):
        bars = hot_keys.with_tasks(bars)
        is_hot_key = col("_tasks") > 1
        regular_versions = _build_versions(bars.filter(~is_hot_key), BAR_KEY)
        hot_key_versions = _build_versions_chunked(bars.filter(is_hot_key))
        versions = regular_versions.unionByName(
            hot_key_versions, allowMissingColumns=True
        )
    else:
        versions = _build_versions(bars, BAR_KEY)
    return versions.select(
        *BAR_KEY,
        col("version_no").cast("int"),
        "measures.*",
        col("fetched_at").alias("valid_from"),
        "valid_to",
    )


def get_versions_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """Return the version of each bar that was current as of ``moment``."""
    as_of_ts = clock.utc_literal(moment)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (isnull("valid_to") | (col("valid_to") > as_of_ts))
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all bar versions to ``<out_dir>/bar_history``. Reverting to earlier values creates a new version."""
    history = build_version_history(read_table(spark, data_dir, "vendor_bars"))
    return write_table(history, f"{resolve_output_folder(spark, out_dir)}/bar_history")


def bars_known_at(
    spark: SparkSession, data_dir: str, *, moment: datetime = datetime(2025, 11, 24)
) -> DataFrame:
    """Return the latest version of each bar fetched by ``moment``, to rerun an analysis on point-in-time data.

    No stored history is required. If one exists, ``get_versions_as_of`` returns the same bars by filtering it.
    """
    raw_bars = read_table(spark, data_dir, "vendor_bars")
    fetched_bars = raw_bars.filter(
        isnotnull("ts") & (col("fetched_at") <= clock.utc_literal(moment))
    )
    return deduplicate_by_key(
        fetched_bars, BAR_KEY, RECENCY_ORDER, MEASURES, max_by
    ).drop("copies")
