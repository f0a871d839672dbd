"""Input table schemas and helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.functions.measures import MEASURES, measures_without_nan

MEASURES_SCHEMA = ", ".join(f"{name} DOUBLE" for name in MEASURES)

SCHEMAS = {
    "fx_quotes": "seq BIGINT, pair STRING, ts TIMESTAMP, side STRING, price DOUBLE, size DOUBLE",
    "vendor_bars": (
        f"bar_id BIGINT, pair STRING, ts TIMESTAMP, {MEASURES_SCHEMA}, download_id BIGINT, fetched_at TIMESTAMP"
    ),
    "segment_files": "file_id BIGINT, pair STRING, label STRING, file_name STRING, header STRING",
    "segment_lines": "file_id BIGINT, line_no BIGINT, line STRING",
    "extract_requests": (
        "request_id BIGINT, pair STRING, interval_minutes INT, side STRING, start_ts TIMESTAMP, end_ts TIMESTAMP"
    ),
    "deliveries": "delivery_id BIGINT, pair STRING, from_date DATE, to_date DATE, published_at TIMESTAMP",
    "delivered_bars": f"delivery_id BIGINT, line_no BIGINT, ts_text STRING, {MEASURES_SCHEMA}, missing_bar BOOLEAN",
    "stored_files": "delivery_id BIGINT, file_name STRING, size_bytes BIGINT, modified_at TIMESTAMP, content STRING",
    "market_closures": "closure_id BIGINT, currency STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, reason STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, replacing NaN measures with null in bar tables."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return (
        df.withColumns(measures_without_nan())
        if set(MEASURES) <= set(df.columns)
        else df
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame from literal rows. Uses Arrow so its tasks need no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def save_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as Parquet, overwriting any table at ``path``.

    Partitioned output is rebalanced first, which gives small partitions one file each and splits
    large ones across multiple tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(
            *partition_by, *sort_by
        )
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by)
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` with :func:`save_parquet` and read it back from storage."""
    save_parquet(df, path, partition_by, sort_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return restore_empty_pair(stored_df, partition_by).select(*df.columns)


def restore_empty_pair(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Restore empty ``pair`` partition values, which Spark reads as null. Safe because a pair is never null."""
    return (
        df.withColumn("pair", coalesce("pair", lit("")))
        if "pair" in partition_by
        else df
    )
