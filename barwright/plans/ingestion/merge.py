"""Merge raw CSV segments into one typed table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from barwright.errors import require_empty
from barwright.operators.lines import (
    LINE_KEY,
    get_rejected_lines,
    validate_lines,
    get_valid_rows,
    read_lines,
)
from barwright.session import resolve_output_folder, materialize_as_parquet
from barwright.sources.raw_csv import Segments, read_segments
from barwright.sources.tables import save_parquet, write_table


def find_missing_files(files: DataFrame) -> DataFrame:
    """Return the files that are listed but were never received."""
    return files.filter(isnull("header")).select("file_id", "pair", "file_name")


def ingest_segments(
    segments: Segments, out_dir: str, *, strict: bool = False
) -> DataFrame:
    """The good rows of ``segments``, after writing ``<out_dir>/quarantine`` and ``<out_dir>/absent_files``.

    Each line is parsed once. With ``strict``, an absent file or a bad line raises a ``DataError``.
    """
    missing_files = find_missing_files(segments.files)
    save_parquet(missing_files, f"{out_dir}/absent_files")
    if strict:
        require_empty(missing_files, "absent file")
    validated_lines = materialize_as_parquet(
        validate_lines(segments.lines, segments.files)
    )
    quarantined_lines = write_table(
        get_rejected_lines(validated_lines), f"{out_dir}/quarantine"
    )
    if strict:
        require_empty(quarantined_lines, "unreadable line")
    return get_valid_rows(validated_lines)


def merge_raw_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_list: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Merge all raw CSV segments, whose headers may differ, into the typed table ``<out_dir>/merged``.

    Columns are matched by name and timestamps are converted to UTC. Rows are not deduplicated. With
    ``file_list``, ``data_dir`` is a folder of CSV files instead of tables.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    valid_rows = ingest_segments(
        read_segments(spark, data_dir, file_list), out_dir, strict=strict
    )
    return write_table(valid_rows, f"{out_dir}/merged")


def quarantine_bad_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_list: str | None = None,
) -> DataFrame:
    """Quarantine each malformed raw line with its rejection reason, so bad data is not mistaken for a gap."""
    files, lines = read_segments(spark, data_dir, file_list)
    return write_table(
        get_rejected_lines(validate_lines(lines, files)),
        f"{resolve_output_folder(spark, out_dir)}/quarantine",
    )


def parse_utc_timestamps(
    spark: SparkSession,
    data_dir: str,
    *,
    file_list: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each raw line's timestamp string, its detected format and the parsed UTC timestamp.

    With ``strict``, an unparseable timestamp raises a ``DataError`` that includes the offending text.
    """
    files, lines = read_segments(spark, data_dir, file_list)
    timestamps = read_lines(lines, files, measures=()).filter(isnotnull("header"))
    timestamps = timestamps.select(*LINE_KEY, "ts_text", "form", "ts")
    if strict:
        require_empty(timestamps.filter(col("form") == "bad"), "unreadable time")
    return timestamps
