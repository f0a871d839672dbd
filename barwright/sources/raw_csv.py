"""Read raw CSV segments from external sources, and read and write the pipeline's own segments."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    trim,
    when,
)

from barwright.errors import require_empty
from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.functions.naming import raw_file_name
from barwright.operators.columns import filter_in_values
from barwright.operators.joins import lookup_join
from barwright.session import materialize
from barwright.sources.tables import MEASURES_SCHEMA, read_table
from barwright.sources.textfiles import (
    TextFiles,
    csv_line,
    list_files,
    name_files,
    percent_decode,
    with_line_numbers,
)

RAW_HEADER = ",".join(["timestamp", *MEASURES])
RAW_FILE_NAME_PATTERN = r"\A(.*)_[0-9]+m_raw_(.*)\.csv\z"


class Segments(NamedTuple):
    """CSV segments as two DataFrames: ``files`` with their headers, and their data ``lines``."""

    files: DataFrame
    lines: DataFrame


def read_segments(
    spark: SparkSession, data_dir: str, file_list: str | None = None
) -> Segments:
    """Read input segments from the ``segment_files`` and ``segment_lines`` tables in ``data_dir``.

    If ``file_list`` is given (a manifest with one file name per line, in order of precedence),
    read the listed CSV files from ``data_dir`` instead.
    """
    if file_list is not None:
        return read_csv_folder(data_dir, read_file_list(spark, file_list))
    lines = _repartition_for_parsing(read_table(spark, data_dir, "segment_lines"))
    return Segments(read_table(spark, data_dir, "segment_files"), lines)


def _repartition_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits, since parsing a line costs far more than shuffling it."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "file_id", "line_no")
        if 2 * lines.rdd.getNumPartitions() <= cores
        else lines
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, only: Sequence[str] | None = None
) -> DataFrame:
    lines = spark.read.schema("line STRING").text(path, recursiveFileLookup=True)
    lines = lines.withColumn("file_name", percent_decode("_metadata.file_name"))
    return with_line_numbers(
        lines if only is None else filter_in_values(lines, col("file_name"), only),
        ["file_name"],
    )


def read_file_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse a manifest into ``file_id``, ``pair``, ``label`` and ``file_name``.

    File names must have the form ``EURUSD_1m_raw_<label>.csv``.
    """
    name = trim("line")
    name_error = raise_error(concat(lit("not the name of a raw segment: "), name))
    pair = when(
        name.rlike(RAW_FILE_NAME_PATTERN),
        regexp_extract(name, RAW_FILE_NAME_PATTERN, 1),
    ).otherwise(name_error)
    return (
        _read_numbered_lines(spark, path)
        .filter(name != "")
        .select(
            col("line_no").alias("file_id"),
            pair.alias("pair"),
            regexp_extract(name, RAW_FILE_NAME_PATTERN, 2).alias("label"),
            name.alias("file_name"),
        )
    )


def read_csv_folder(folder: str, manifest: DataFrame) -> Segments:
    """Read the files in ``manifest``, searching ``folder`` recursively. Missing files get a null header.

    All files are read in one scan as plain text, since Spark's CSV reader would apply one header to
    all of them. Unlisted files are never opened, and listed names must be unique under ``folder``.
    """
    spark = manifest.sparkSession
    manifest = materialize(manifest)
    name_counts = (
        list_files(spark, folder).groupBy(col("name").alias("file_name")).count()
    )
    name_counts = materialize(name_counts.join(manifest, "file_name", "left_semi"))
    require_empty(name_counts.filter(col("count") > 1), "ambiguous file name")

    # Safe to collect: these names are a subset of the file listing Spark holds to plan any scan of the folder.
    raw_lines = _read_numbered_lines(
        spark, folder, only=[row.file_name for row in name_counts.collect()]
    )
    lines = lookup_join(
        raw_lines,
        manifest.select("file_name", "file_id"),
        ["file_name"],
        salt_by="line_no",
    )
    lines = lines.select("file_id", (col("line_no") - 1).alias("line_no"), "line")
    headers = lines.filter(col("line_no") == 0).select(
        "file_id", col("line").alias("header")
    )
    return Segments(
        materialize(manifest.join(headers, "file_id", "left")),
        lines.filter(col("line_no") > 0),
    )


class SegmentFolder:
    """Output segments stored at ``<folder>/pair=<pair>/label=<label>/<pair>_<interval>m_raw_<label>.csv``."""

    def __init__(
        self, spark: SparkSession, folder: str, interval_minutes: int = 1
    ) -> None:
        self._files = TextFiles(spark, folder, ("pair", "label"))
        self._file_name = raw_file_name("pair", interval_minutes, "label")

    def write(
        self,
        bars: DataFrame,
        position: Column | None = None,
        *,
        keep_others: bool = False,
    ) -> None:
        """Write labelled ``bars`` sorted by timestamp, or by the unique integer ``position`` if given."""
        position = clock.epoch_minute("ts") if position is None else position
        line = csv_line(clock.format_with_offset("ts"), *MEASURES)
        self._files.write_lines(
            bars, line, position, header=RAW_HEADER, keep_others=keep_others
        )
        name_files(self._files.listing(), self._file_name, self._files.folder)

    def read(self) -> DataFrame:
        """Read the stored bars as ``pair``, ``label``, ``ts`` and the five measure columns."""
        df = self._files.read_csv(f"timestamp STRING, {MEASURES_SCHEMA}")
        return df.select(
            "pair", "label", col("timestamp").cast("timestamp").alias("ts"), *MEASURES
        )
