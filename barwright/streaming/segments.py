"""Ingest raw segment lines as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from barwright.operators.lines import get_rejected_lines, validate_lines, get_valid_rows
from barwright.session import materialize, resolve_output_folder
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table
from barwright.streaming.batches import apply_batches, backfill


def maintain_segment_rows(
    lines: DataFrame, folder: str, files: DataFrame
) -> DataStreamWriter:
    """Parse each line using its header in ``files`` and append it to ``bars`` or ``quarantine`` in ``folder``."""

    def route_lines(batch: DataFrame, store: Snapshot) -> None:
        validated = materialize(validate_lines(batch, files))
        store.append("bars", get_valid_rows(validated))
        store.append("quarantine", get_rejected_lines(validated))

    return apply_batches(lines, folder, route_lines)


def stream_segment_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stream raw segment lines exactly once into bar and quarantine tables, and return per-file totals."""
    folder = f"{resolve_output_folder(spark, out_dir)}/segment_rows"
    build_writer = partial(
        maintain_segment_rows, files=read_table(spark, data_dir, "segment_files")
    )
    store = backfill(spark, data_dir, "segment_lines", folder, build_writer, batches)
    return (
        store.read("bars")
        .unionByName(store.read("quarantine"), allowMissingColumns=True)
        .groupBy("file_id", "pair")
        .agg(
            count_if(isnull("reason")).alias("good_rows"),
            count("reason").alias("bad_lines"),
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
        )
    )
