"""Executor-side I/O for folders with too many small text files for the driver to handle.

Spark's writer commits files sequentially on the driver, and each scan holds every file's status in driver
memory. Here a DataFrame lists the files instead, and each task opens the files for its own rows.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    from_csv,
    inline,
    lit,
    posexplode,
    raise_error,
    rtrim,
    split,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from barwright.session import register_module_by_value, get_shuffle_partitions
from barwright.sources.filesystem import Folder
from barwright.sources.textfiles import TextFiles

register_module_by_value(__name__)

BLOCK_CHARS = 1 << 20
BLOCK_SCHEMA = "value STRING, file_name STRING, first_line_no BIGINT, text STRING"

Batches = Iterator[pa.RecordBatch]


def _folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(Folder(spark, folder).path, safe="/:@")


def _partition_path(folder: str, key: str, value: str) -> str:
    return f"{folder}/{key}={quote(value, safe='')}"


def _probe_folder(uri: str, batches: Batches) -> Batches:
    try:
        fs, folder = FileSystem.from_uri(uri)
        is_accessible = fs.get_file_info(folder).type == FileType.Directory
    except (OSError, ImportError, ValueError, pa.ArrowException):
        is_accessible = False
    return (batch for batch in batches if is_accessible)


def tasks_can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether a task can access the existing ``folder`` through Arrow, which lacks some Hadoop connectors."""
    probe_df = spark.range(1, numPartitions=1)
    return not probe_df.mapInArrow(
        partial(_probe_folder, _folder_uri(spark, folder)), probe_df.schema
    ).isEmpty()


def _write_pages(uri: str, key: str, batches: Batches) -> Batches:
    """Write each file under a hidden temporary name, then rename it, so retries and speculative tasks are safe."""
    fs, folder = FileSystem.from_uri(uri)
    temp_name = f"_draft-{uuid.uuid4().hex}"
    pages = (page for batch in batches for page in zip(*batch.to_pydict().values()))
    for (value, file_name), file_pages in groupby(pages, itemgetter(0, 1)):
        partition_dir = _partition_path(folder, key, value)
        fs.create_dir(partition_dir)
        with fs.open_output_stream(f"{partition_dir}/{temp_name}") as stream:
            for *_, text in file_pages:
                stream.write((text or b"") + b"\n")
        fs.move(f"{partition_dir}/{temp_name}", f"{partition_dir}/{file_name}")
    yield from ()


def _iter_folder_blocks(
    fs: FileSystem, partition_dir: str, whole: bool
) -> Iterator[dict]:
    for file in fs.get_file_info(FileSelector(partition_dir, allow_not_found=True)):
        if not file.is_file or file.base_name.startswith((".", "_")):
            continue
        stream = fs.open_input_stream(file.path, compression=None)
        with io.TextIOWrapper(
            stream, "utf-8", "replace", newline="" if whole else None
        ) as reader:
            line_no = 1
            while text := (
                reader.read() if whole else reader.read(BLOCK_CHARS) + reader.readline()
            ):
                yield {
                    "file_name": file.base_name,
                    "first_line_no": line_no,
                    "text": text.removesuffix("\n"),
                }
                line_no += text.count("\n")


def _read_blocks(uri: str, key: str, whole: bool, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    blocks, buffered_chars = [], 0
    for value in (value for batch in batches for value in batch[key].to_pylist()):
        for block in _iter_folder_blocks(
            fs, _partition_path(folder, key, value), whole
        ):
            blocks.append({"value": value, **block})
            buffered_chars += len(block["file_name"]) + len(block["text"])
            if buffered_chars >= BLOCK_CHARS:
                yield pa.RecordBatch.from_pylist(blocks)
                blocks, buffered_chars = [], 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


@dataclass(frozen=True)
class TaskFiles(TextFiles):
    """Executor-side :class:`TextFiles` with a single partition key.

    ``names`` maps each partition value to a storage-safe ``file_name``. Reads return all data files in those
    partitions, regardless of name. A write always overwrites the whole folder.
    """

    names: DataFrame = field(kw_only=True)

    def write_documents(
        self, df: DataFrame, text: Column, *, keep_others: bool = False
    ) -> None:
        """Write each row's ``text`` to its own file."""
        self._save_pages(
            df.select(*self.keys, lit(0).alias("page"), text.alias("text")), keep_others
        )

    def _save_pages(self, pages: DataFrame, keep_others: bool) -> None:
        if keep_others:
            raise ValueError("files that tasks write replace the whole folder")
        self._save(pages.limit(0), keep_others)
        # Repartition explicitly: AQE may split a join's own shuffle partitions, giving one file multiple writers.
        pages, names = (
            df.repartition(get_shuffle_partitions(self.spark), *self.keys)
            for df in (pages, self.names)
        )
        sorted_pages = self._in_file_order(
            pages.join(names.dropna().hint("merge"), list(self.keys))
        )
        encoded = sorted_pages.select(
            *self.keys, "file_name", col("text").cast("binary")
        )
        write_df = encoded.mapInArrow(
            partial(_write_pages, _folder_uri(self.spark, self.folder), *self.keys),
            encoded.schema,
        )
        write_df.write.format("noop").mode("append").save()

    def _blocks(self, *, whole: bool = False) -> DataFrame:
        keys_df = (
            self.names.select(*self.keys)
            .repartition(get_shuffle_partitions(self.spark), *self.keys)
            .distinct()
        )
        read_fn = partial(
            _read_blocks, _folder_uri(self.spark, self.folder), *self.keys, whole
        )
        return keys_df.mapInArrow(read_fn, BLOCK_SCHEMA).withColumnRenamed(
            "value", *self.keys
        )

    def _csv_rows(self, lines: DataFrame, schema: str, mode: str) -> DataFrame:
        data_lines = lines.filter((col("position.serial") > 1) & (trim("line") != ""))
        return data_lines.select(
            inline(array(from_csv("line", schema, {"mode": mode}))),
            *self.keys,
            "position",
        )

    def read_csv(self, schema: str) -> DataFrame:
        """Read the files as CSV, failing on any header or value that doesn't match ``schema``."""
        is_valid = (col("position.serial") > 1) | (
            col("line") == ",".join(StructType.fromDDL(schema).names)
        )
        error_message = format_string(
            "the CSV header of %s does not conform to the schema", "file_name"
        )
        lines = self.inspect_lines().filter(
            when(is_valid, True).otherwise(raise_error(error_message))
        )
        return self._csv_rows(lines, schema, "FAILFAST").drop("position")

    def inspect_csv(self, schema: str) -> DataFrame:
        """Read the files as CSV with each row's ``position``, for validation. Malformed values become null."""
        return self._csv_rows(self.inspect_lines(), schema, "PERMISSIVE")

    def inspect_lines(self) -> DataFrame:
        """Read one row per ``line``, with its ``file_name`` and a ``position`` whose ``serial`` is the line number."""
        lines = self._blocks().select(
            "*", posexplode(split("text", "\n")).alias("offset", "line")
        )
        block_start = col("first_line_no")
        position = struct(
            block_start.alias("file_block_start"),
            (block_start + col("offset")).alias("serial"),
        )
        return lines.select("line", *self.keys, "file_name", position.alias("position"))

    def read_lines(self, *, numbered: bool = False) -> DataFrame:
        """Read one row per ``line``, with ``line_no`` if ``numbered``."""
        lines = self.inspect_lines().select(
            "line", *self.keys, col("position.serial").alias("line_no")
        )
        return lines if numbered else lines.drop("line_no")

    def read_documents(self) -> DataFrame:
        """Read one row per file, stripping trailing newlines from its ``text``."""
        return self._blocks(whole=True).select(
            rtrim("text", lit("\n")).alias("text"), *self.keys
        )
