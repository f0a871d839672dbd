"""Validate published deliveries against their metadata, and repair metadata that doesn't match."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    equal_null,
    every,
    octet_length,
    when,
)

from barwright.functions.measures import all_of
from barwright.plans.audit.files import FILE_KEY, file_audit
from barwright.plans.audit.metadata import stored_metadata
from barwright.session import resolve_output_folder
from barwright.sources.deliverables import metadata_json, profile_rows
from barwright.sources.tables import read_table, save_parquet, write_table

COUNT_COLUMNS = ["total_rows", "real_bars", "filled_bars", "null_cells"]
BOUND_COLUMNS = ["first_timestamp", "last_timestamp"]
METADATA_CHECKS = ["pair_ok", "bounds_ok", "counts_ok"]


class PublishedTables(NamedTuple):
    """The published data: registered ``deliveries``, their CSV ``rows`` and the ``stored`` files."""

    deliveries: DataFrame
    rows: DataFrame
    stored: DataFrame


def read_published(spark: SparkSession, data_dir: str) -> PublishedTables:
    """Read the three tables that describe published deliveries."""
    return PublishedTables(
        *[
            read_table(spark, data_dir, name)
            for name in ("deliveries", "delivered_bars", "stored_files")
        ]
    )


def compare_with_metadata(published: PublishedTables) -> DataFrame:
    """Return one row per delivery with its CSV profile, its metadata and three consistency checks between them."""
    metadata = stored_metadata(
        published.deliveries, published.stored
    ).withColumnRenamed("total_rows", "stated_rows")
    column_pairs_by_check = {
        "pair_ok": [("meta_pair", "pair")],
        "bounds_ok": [("from_ts", "first_timestamp"), ("to_ts", "last_timestamp")],
        "counts_ok": [("stated_rows", "total_rows"), ("missing_bars", "filled_bars")],
    }
    checks = {
        name: (col("status") == "ok")
        & all_of(equal_null(*columns) for columns in column_pairs)
        for name, column_pairs in column_pairs_by_check.items()
    }
    return (
        published.deliveries.select("delivery_id", "pair")
        .join(
            profile_rows(published.rows, "delivery_id", "ts_text", "line_no"),
            "delivery_id",
            "left",
        )
        .fillna(0, COUNT_COLUMNS)
        .join(metadata, "delivery_id")
        .withColumns(checks)
    )


def validate_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every published delivery, and write the report to ``<out_dir>/delivery_validation``.

    A delivery is ``ok`` if its four files exist, its metadata matches its CSV, and the CSV is
    non-empty and has no nulls. Corrupt data is reported as a failed check and never fails the job.
    """
    published = read_published(spark, data_dir)
    files = file_audit(published.deliveries, published.stored)
    file_checks = files.groupBy("delivery_id").agg(every("present").alias("files_ok"))
    checks = ["files_ok", *METADATA_CHECKS]
    is_valid = (
        all_of(col(name) for name in checks)
        & (col("null_cells") == 0)
        & (col("total_rows") > 0)
    )
    report = (
        compare_with_metadata(published)
        .join(file_checks, "delivery_id")
        .select(
            "delivery_id",
            "pair",
            *COUNT_COLUMNS,
            *BOUND_COLUMNS,
            *checks,
            is_valid.alias("ok"),
        )
    )
    return write_table(
        report, f"{resolve_output_folder(spark, out_dir)}/delivery_validation"
    )


def metadata_repairs(published: PublishedTables) -> DataFrame:
    """Build the corrected fields and JSON ``content`` for each non-empty delivery with invalid or missing metadata."""
    is_valid = all_of(col(name) for name in METADATA_CHECKS)
    return (
        compare_with_metadata(published)
        .filter((col("total_rows") > 0) & ~is_valid)
        .select(
            "delivery_id",
            when(col("status") == "absent", "create")
            .otherwise("update")
            .alias("action"),
            "pair",
            col("first_timestamp").alias("from_ts"),
            col("last_timestamp").alias("to_ts"),
            "total_rows",
            col("filled_bars").alias("missing_bars"),
            "source",
            "file_name",
            metadata_json(col("source"), col("note")).alias("content"),
        )
    )


def repair_delivery_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite any delivery metadata that no longer matches its CSV, and return the repairs.

    The input is not modified: ``<out_dir>/repaired_files`` is a copy of the stored files with
    the corrected documents upserted. Their ``source`` and ``note`` are preserved where readable.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    published = read_published(spark, data_dir)
    repairs = write_table(metadata_repairs(published), f"{out_dir}/metadata_repairs")
    upserts = repairs.withColumns(
        {"size_bytes": octet_length("content"), "modified_at": current_timestamp()}
    )
    unchanged = published.stored.join(repairs, FILE_KEY, "left_anti")
    save_parquet(
        unchanged.unionByName(upserts.select(*unchanged.columns)),
        f"{out_dir}/repaired_files",
    )
    return repairs.drop("file_name", "content")
