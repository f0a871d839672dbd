"""Apply micro-batches to stored tables exactly once, and backfill streams from an archive.

Quotes are accepted however late they arrive, so a watermark could never evict state. A state store
would grow with the full history, so state is instead kept in tables partitioned by time and pair
bucket. Each batch reads only the partitions it affects.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from barwright.errors import require_empty
from barwright.operators.batches import split_into_batches
from barwright.session import materialize_as_parquet
from barwright.sources.filesystem import Folder
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import SCHEMAS, read_table, save_parquet

# The column that defines arrival order for each streamable table.
ARRIVAL_ORDER = {
    "fx_quotes": "seq",
    "vendor_bars": "bar_id",
    "segment_lines": "file_id",
}
# Tables whose streaming results depend on arrival order.
ORDER_SENSITIVE_TABLES = {"vendor_bars"}


def read_landing_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive under ``landing_dir``, using the schema of input table ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )


def apply_batches(
    stream: DataFrame, folder: str, batch_fn: Callable[[DataFrame, Snapshot], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on each micro-batch to update the tables in ``folder``.

    Changes are committed together with the batch ID, so a batch that Spark replays after a
    failure is reapplied only if it was not committed.
    """

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = Snapshot(spark, folder)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.notes.get("stream_id", stream_id) != stream_id:
            raise ValueError(
                f"the tables in {folder} were kept by a stream with another checkpoint"
            )
        if batch_id <= store.notes.get("batch_id", -1):
            # Upstream stateful operators must still process the batch.
            batch.write.format("noop").mode("append").save()
            return
        batch_fn(batch, store)
        store.commit(stream_id=stream_id, batch_id=batch_id)

    return stream.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    n_batches: int,
) -> Snapshot:
    """Replay an archived table through a stream, unchanged and in arrival order, and return the resulting tables.

    Each batch is copied to ``<folder>/landing``, and the stream then resumes from its checkpoint
    until it has caught up. A backfill is safe to rerun, even after an interruption or if the archive has
    grown: it copies only the rows not yet in the landing folder, including resent duplicates.
    """
    landing = Folder(spark, f"{folder}/landing")
    source = f"{data_dir}/{table}"
    if not landing.contains("_source"):
        landing.create("_source", source)
    if (recorded_source := landing.read_last("_source")) != source:
        raise ValueError(f"{folder} holds a different backfill: {recorded_source}")

    def process_available() -> None:
        writer = build_writer(read_landing_stream(spark, landing.path, table), folder)
        writer.trigger(availableNow=True).start().awaitTermination()

    pending = read_table(spark, data_dir, table)
    if n_landed := len(landing.glob("[0-9]*")):
        process_available()
        pending = _find_pending_rows(pending, landing.path, table)
        if pending.isEmpty():
            return Snapshot(spark, folder)
    for batch_no, batch in enumerate(
        split_into_batches(pending, ARRIVAL_ORDER[table], n_batches), start=n_landed
    ):
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        save_parquet(batch, f"{landing.path}/{staging_dir}")
        landing.rename(staging_dir, str(batch_no))
        process_available()
    return Snapshot(spark, folder)


def _find_pending_rows(archive: DataFrame, landing_dir: str, table: str) -> DataFrame:
    landed = (
        archive.sparkSession.read.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
    pending = materialize_as_parquet(archive.exceptAll(landed))
    order_column = ARRIVAL_ORDER[table]
    if table in ORDER_SENSITIVE_TABLES:
        out_of_order = pending.filter(
            col(order_column) < lit(landed.agg(F.max(order_column)).first()[0])
        )
        require_empty(
            out_of_order, "a new row belongs before rows that have been streamed"
        )
    return pending
