"""Write and validate the four files that make up each delivery."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, every, isnotnull, struct, when

from barwright.functions.headers import classify_header
from barwright.functions.measures import all_of
from barwright.session import run_concurrently, materialize
from barwright.sources.deliverables import (
    FILLED,
    FINAL_HEADER,
    Deliverables,
    with_file_names,
)

REPORTED_COUNTS = ["total_rows", "real_bars", "filled_bars", "null_cells", "gap_lines"]
CHECKS = ["files_ok", "metadata_ok", "columns_ok", "content_ok"]


class DeliveryWriteResult(NamedTuple):
    """The written files with their ``digest`` (``listed``) and each delivery's :data:`CHECKS` (``checked``)."""

    listed: DataFrame
    checked: DataFrame


def passes_all_checks() -> Column:
    """Return a condition that is true if a delivery passes all :data:`CHECKS`."""
    return all_of(col(name) for name in CHECKS)


def write_deliveries(
    files: Deliverables,
    deliveries: DataFrame,
    bars: DataFrame,
    gaps: DataFrame,
    *,
    treatment: str = FILLED,
    details: Sequence[str] = (),
) -> DeliveryWriteResult:
    """Write continuous ``bars`` and the timestamps in ``gaps``, then metadata and summaries from the stored CSVs.

    ``deliveries`` must be materialized and have one row per delivery: its key, ``pair``, ``stem``, ``n_gaps``,
    ``source``, ``note`` and ``interval_minutes``. The columns named in ``details`` are added to the metadata.
    """
    # Write an empty gap list for deliveries without gaps, to overwrite any stale list from an earlier run.
    keys_without_gaps = deliveries.filter(col("n_gaps") == 0).select(files.key)
    run_concurrently(
        files.spark,
        lambda: files.write_bars(bars),
        lambda: files.write_gap_lists(
            gaps.unionByName(keys_without_gaps, allowMissingColumns=True)
        ),
    )
    written_files = files.of(deliveries) if files.keep_others else files
    profile = materialize(written_files.profile())
    source = col("source")
    delivery_profiles = profile.join(deliveries, files.key)
    run_concurrently(
        files.spark,
        lambda: files.write_metadata(delivery_profiles, source, col("note"), details),
        lambda: files.write_gap_summaries(
            delivery_profiles, source, treatment, col("interval_minutes")
        ),
    )
    files.name_files(deliveries)

    file_stats = materialize(written_files.survey())
    file_key = [files.key, "kind", "file_name"]
    manifest = with_file_names(deliveries).join(
        file_stats.select(*file_key, "digest"), file_key, "left"
    )
    return DeliveryWriteResult(
        manifest, _apply_delivery_checks(manifest, written_files, file_stats, profile)
    )


def check_deliveries(manifest: DataFrame, files: Deliverables) -> DataFrame:
    """Return current counts and check results for each delivery in :attr:`DeliveryWriteResult.listed`.

    ``files_ok``: all four files exist. ``metadata_ok``: the metadata matches the CSV. ``columns_ok``: the CSV
    has exactly the published header, and a matching field count on every line. ``content_ok``: no file has
    changed since it was written, and the gap list's line count equals the number of gaps.
    """
    return _apply_delivery_checks(manifest, files, files.survey(), files.profile())


def _apply_delivery_checks(
    manifest: DataFrame, files: Deliverables, file_stats: DataFrame, profile: DataFrame
) -> DataFrame:
    def get_file_stat(kind: str, col_name: str) -> Column:
        return F.max(when(col("kind") == kind, col(col_name)))

    comparison = manifest.join(
        file_stats.withColumnRenamed("digest", "found"),
        [files.key, "kind", "file_name"],
        "left",
    )
    deliveries = comparison.groupBy(
        *manifest.drop("kind", "file_name", "digest").columns
    ).agg(
        every(isnotnull("found")).alias("files_ok"),
        every(equal_null("digest", "found")).alias("unchanged"),
        get_file_stat("gap_list", "n_lines").alias("gap_lines"),
        get_file_stat("bars", "first_line").alias("header"),
        F.sum("ragged_lines").alias("ragged_lines"),
    )
    metadata_stats = struct(
        "record.pair",
        "record.from",
        "record.to",
        "record.total_rows",
        "record.missing_bars",
    )
    csv_stats = struct(
        "pair", "first_timestamp", "last_timestamp", "total_rows", "filled_bars"
    )
    checks = {
        "metadata_ok": metadata_stats.eqNullSafe(csv_stats),
        "columns_ok": (classify_header(col("header"), FINAL_HEADER) == "exact")
        & (col("ragged_lines") == 0),
        "content_ok": col("unchanged") & (col("gap_lines") == col("n_gaps")),
    }
    return (
        deliveries.join(profile, files.key, "left")
        .join(files.read_metadata().hint("merge"), files.key, "left")
        .fillna(0, REPORTED_COUNTS)
        .withColumns(checks)
        .drop("record", "unchanged")
    )
