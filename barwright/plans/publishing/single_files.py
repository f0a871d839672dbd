"""Jobs that publish one kind of deliverable for every pair, overwriting existing files of that kind.

They reject an output folder that contains complete deliveries, since writing there would invalidate its manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from barwright.functions.naming import delivery_stem
from barwright.operators.bars import deduplicate_bars
from barwright.operators.fill import continuous_bars, forward_fill, no_fill
from barwright.operators.grid import missing_minutes
from barwright.operators.lines import deduplicate_lines
from barwright.plans.ingestion.merge import ingest_segments
from barwright.plans.publishing.delivery import build_delivery_stems, open_manifest
from barwright.session import materialize, resolve_output_folder, materialize_as_parquet
from barwright.sources.deliverables import (
    DEFAULT_SOURCE,
    Deliverables,
    format_metadata_note,
)
from barwright.sources.raw_csv import read_segments
from barwright.sources.tables import read_table


def _get_output_deliverables(spark: SparkSession, out_dir: str | None) -> Deliverables:
    if out_dir and "files" in open_manifest(spark, out_dir):
        raise FileExistsError(
            f"{out_dir} holds complete deliveries; choose another folder"
        )
    return Deliverables(spark, resolve_output_folder(spark, out_dir))


def _publish_profiled_csvs(
    spark: SparkSession, data_dir: str, files: Deliverables
) -> DataFrame:
    """Write the vendor bars as final CSVs, and return the profile and ``stem`` of each stored file."""
    files.write_bars(
        continuous_bars(deduplicate_bars(read_table(spark, data_dir, "vendor_bars")))
    )
    first_date, last_date = (
        substring_index(name, "T", 1) for name in ("first_timestamp", "last_timestamp")
    )
    return materialize(
        files.profile()
        .drop("null_cells")
        .withColumn("stem", delivery_stem("pair", first_date, last_date))
    )


def publish_final_csvs(
    bars: DataFrame, files: Deliverables, *, fill: bool = True
) -> DataFrame:
    """Write deduplicated ``bars`` as one final CSV per pair and read them back. The input is scanned twice."""
    files.write_bars(continuous_bars(bars, forward_fill() if fill else no_fill()))
    files.name_files(build_delivery_stems(bars), "bars")
    return files.read_bars()


def clean_raw_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_list: str | None = None,
    fill: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Convert raw CSV segments to one final CSV of continuous weekday minutes per pair, with gaps flagged and filled.

    For duplicate timestamps, the first line of the earliest listed file is kept. Invalid lines are written to
    ``<out_dir>/quarantine``. Returns the rows read back from the files in ``<out_dir>/bars``.
    """
    files = _get_output_deliverables(spark, out_dir)
    rows = ingest_segments(
        read_segments(spark, data_dir, file_list), files.root, strict=strict
    )
    return publish_final_csvs(deduplicate_lines(rows), files, fill=fill)


def clean_bars_unfilled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the vendor bars as continuous weekday minutes, with gaps flagged but not filled.

    Intended for clients who apply their own fill logic. Returns the rows read back from ``<out_dir>/bars``.
    """
    files = _get_output_deliverables(spark, out_dir)
    return publish_final_csvs(
        materialize_as_parquet(
            deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
        ),
        files,
        fill=False,
    )


def publish_missing_timestamps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each pair's full list of missing minutes, weekends included, and return its numbered lines."""
    files = _get_output_deliverables(spark, out_dir)
    bars = materialize_as_parquet(
        deduplicate_bars(read_table(spark, data_dir, "vendor_bars"), columns=["open"])
    )
    files.write_gap_lists(missing_minutes(bars))
    files.name_files(build_delivery_stems(bars), "gap_list")
    return files.read_gap_lists(numbered=True).select("pair", "line_no", "timestamp")


def publish_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Publish each pair's final CSV and its metadata JSON, and return the metadata as read back.

    Time ranges and counts are computed from the stored CSV, so they describe what the client receives.
    """
    files = _get_output_deliverables(spark, out_dir)
    profile = _publish_profiled_csvs(spark, data_dir, files)
    files.write_metadata(profile, source, format_metadata_note())
    files.name_files(profile, "bars", "metadata")
    return (
        files.read_metadata()
        .select(col("record.*"))
        .withColumnsRenamed({"from": "from_ts", "to": "to_ts"})
    )


def publish_gap_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Publish each pair's final CSV and a readable summary of its coverage and fills, and return the summaries."""
    files = _get_output_deliverables(spark, out_dir)
    profile = _publish_profiled_csvs(spark, data_dir, files)
    files.write_gap_summaries(profile, source)
    files.name_files(profile, "bars", "gap_summary")
    return files.read_gap_summaries()
