"""Reconcile each published delivery's expected files with the files in storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barwright.functions.naming import (
    DELIVERABLE_SUFFIXES,
    deliverable_name,
    deliverable_names,
    delivery_stem,
)
from barwright.sources.tables import read_table

FILE_KEY = ["delivery_id", "file_name"]


def registered_stem() -> Column:
    """Build the file name stem from a row of the deliveries table."""
    return delivery_stem("pair", col("from_date"), col("to_date"))


def join_stored_file(
    deliveries: DataFrame, stored_files: DataFrame, kind: str
) -> DataFrame:
    """Add each delivery's expected ``file_name`` for ``kind``, a ``present`` flag and the file's ``content``."""
    files = stored_files.filter(col("file_name").endswith(DELIVERABLE_SUFFIXES[kind]))
    files = files.select(*FILE_KEY, "content", lit(True).alias("present"))
    expected_files = deliveries.withColumn(
        "file_name", deliverable_name(registered_stem(), kind)
    )
    # Avoid a broadcast: text compresses so well that its on-disk size understates its in-memory size.
    return expected_files.join(files.hint("merge"), FILE_KEY, "left").fillna(
        {"present": False}
    )


def file_audit(deliveries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return one row per expected or stored file. Files that are stored but not expected have kind ``unexpected``."""
    expected_files = deliveries.select(
        "delivery_id", deliverable_names(registered_stem())
    )
    listing = stored_files.select(*FILE_KEY, lit(True).alias("present"), "size_bytes")
    return expected_files.join(listing, FILE_KEY, "full").fillna(
        {"kind": "unexpected", "present": False}
    )


def audit_deliverable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's four expected files with the storage listing, and report unexpected files."""
    return file_audit(
        read_table(spark, data_dir, "deliveries"),
        read_table(spark, data_dir, "stored_files"),
    )
