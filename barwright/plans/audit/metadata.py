"""Parse the metadata JSON of published deliveries, tolerating missing or malformed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from barwright.functions.parsing import get_json_field, parse_json_object
from barwright.operators.columns import with_columns_once
from barwright.plans.audit.files import join_stored_file
from barwright.sources.tables import read_table

# Maps each metadata key to its output column name and SQL type.
METADATA_FIELDS = {
    "pair": ("meta_pair", "STRING"),
    "from": ("from_ts", "STRING"),
    "to": ("to_ts", "STRING"),
    "total_rows": ("total_rows", "BIGINT"),
    "missing_bars": ("missing_bars", "BIGINT"),
    "source": ("source", "STRING"),
    "note": ("note", "STRING"),
}


def stored_metadata(deliveries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return one row per delivery with its metadata ``file_name``, parse ``status`` and parsed fields."""
    files = join_stored_file(deliveries, stored_files, "metadata")
    documents = with_columns_once(
        files, document=parse_json_object(col("content"), list(METADATA_FIELDS))
    )
    status = (
        when(~col("present"), "absent")
        .when(isnull("document"), "unreadable")
        .otherwise("ok")
    )
    fields = [
        get_json_field(col("document"), key, dtype).alias(name)
        for key, (name, dtype) in METADATA_FIELDS.items()
    ]
    return documents.select("delivery_id", "file_name", status.alias("status"), *fields)


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every delivery's metadata into typed columns; ``status`` is ``ok``, ``absent`` or ``unreadable``.

    A key that is missing or has the wrong JSON type yields null without affecting the other fields.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    stored_files = read_table(spark, data_dir, "stored_files")
    return stored_metadata(deliveries, stored_files).drop("file_name", "note")
