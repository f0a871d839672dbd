"""Tests for ingesting raw CSV files from a directory, using synthetic valid and corrupted files."""

from pathlib import Path

import pytest

from barwright.errors import DataError
from barwright.operators.lines import deduplicate_lines
from barwright.plans.ingestion.merge import merge_raw_segments, parse_utc_timestamps
from barwright.plans.ingestion.profiles import segment_profile
from barwright.sources.raw_csv import read_file_list
from barwright.sources.tables import MEASURES_SCHEMA, create_small_table
from tests.tables import MINUTE, make_segment_tables, collect_tuples, utc

HEADER = "timestamp,open,high,low,close,volume"


@pytest.fixture
def csv_folder(tmp_path):
    """Return a function that writes ``{name: content}`` files and returns the directory and file list paths.

    A file whose content is ``None`` is listed but not written.
    """

    def write_files(files):
        raw_dir = tmp_path / "raw files"
        file_list = tmp_path / "list.txt"
        raw_dir.mkdir()
        for name, text in files.items():
            if text is not None:
                (raw_dir / name).write_bytes(text.encode())
        file_list.write_text("\n".join(files) + "\n\n")
        return str(raw_dir), str(file_list)

    return write_files


def test_merges_files_with_different_headers_by_column_name(spark, csv_folder, out):
    raw_dir, file_list = csv_folder(
        {
            "AAABBB_1m_raw_z.csv": f"﻿{HEADER}\r\n2024-01-08 00:00:00+00:00,1,2,3,4,5\r\n\r\njunk,1,2,3,4,5\r\n",
            "A+B C_1m_raw_a.csv": "UTC,Close,Open,Remark\n08/01/2024 00:01,4,1,fine",
            "AAABBB_1m_raw_lost.csv": None,
            "AAABBB_1m_raw_bare.csv": f"{HEADER}\n",
        }
    )
    assert collect_tuples(
        merge_raw_segments(spark, raw_dir, str(out), file_list=file_list), "file_id"
    ) == [
        (1, 1, "AAABBB", utc("2024-01-08 00:00"), 1.0, 2.0, 3.0, 4.0, 5.0),
        (2, 1, "A+B C", utc("2024-01-08 00:01"), 1.0, None, None, 4.0, None),
    ]
    assert collect_tuples(spark.read.parquet(f"{out}/quarantine")) == [
        (1, 3, "AAABBB", "bad_timestamp", "junk,1,2,3,4,5")
    ]
    assert collect_tuples(spark.read.parquet(f"{out}/absent_files")) == [
        (3, "AAABBB", "AAABBB_1m_raw_lost.csv")
    ]
    status_df = segment_profile(spark, raw_dir, file_list=file_list).select(
        "file_id", "status"
    )
    assert collect_tuples(status_df, "file_id") == [
        (1, "loaded"),
        (2, "loaded"),
        (3, "absent"),
        (4, "empty"),
    ]


def test_preserves_line_numbers_across_input_splits(spark, csv_folder, configure):
    lines = [
        f"{utc('2024-01-08 00:00') + line_no * MINUTE},{line_no}"
        for line_no in range(1, 1001)
    ]
    raw_dir, file_list = csv_folder(
        {"AAABBB_1m_raw_long.csv": "\n".join([HEADER, *lines])}
    )
    configure("spark.sql.files.maxPartitionBytes", "3000")
    merged_df = merge_raw_segments(spark, raw_dir, file_list=file_list)
    assert collect_tuples(merged_df.select("line_no", "open"), "line_no") == [
        (line_no, line_no) for line_no in range(1, 1001)
    ]


def test_does_not_open_unlisted_files(spark, csv_folder):
    raw_dir, file_list = csv_folder(
        {"AAABBB_1m_raw_2024.csv": f"{HEADER}\n2024-01-08 00:00:00,1,1,1,1,1"}
    )
    (Path(raw_dir) / "unreadable.csv.gz").write_text("not gzip")
    assert merge_raw_segments(spark, raw_dir, file_list=file_list).count() == 1


def test_rejects_file_list_entry_without_pair(spark, csv_folder):
    _, file_list = csv_folder({"notes.csv": HEADER})
    with pytest.raises(Exception, match="not the name of a raw segment: notes.csv"):
        read_file_list(spark, file_list).collect()


def test_rejects_ambiguous_file_name(spark, csv_folder):
    raw_dir, file_list = csv_folder({"AAABBB_1m_raw_a.csv": HEADER})
    Path(raw_dir, "older").mkdir()
    Path(raw_dir, "older", "AAABBB_1m_raw_a.csv").write_text(HEADER)
    with pytest.raises(DataError, match="ambiguous file name"):
        segment_profile(spark, raw_dir, file_list=file_list)


def test_strict_mode_raises_on_missing_file_or_malformed_line(spark, tables):
    valid_file = ("AAABBB", f"{HEADER}\n2024-01-08T00:00:00Z,1,1,1,1,NA")
    assert (
        merge_raw_segments(
            spark, tables(**make_segment_tables([valid_file])), strict=True
        ).count()
        == 1
    )
    with pytest.raises(DataError, match="absent file.*AAABBB_1m_raw_2.csv"):
        merge_raw_segments(
            spark,
            tables(**make_segment_tables([valid_file, ("AAABBB", None)])),
            strict=True,
        )

    malformed_dir = tables(
        **make_segment_tables(
            [valid_file, ("AAABBB", f"{HEADER}\n2024-02-30T00:00:00Z,1,1,1,1,1")]
        )
    )
    with pytest.raises(DataError, match="unreadable line.*bad_timestamp"):
        merge_raw_segments(spark, malformed_dir, strict=True)
    with pytest.raises(DataError, match="2024-02-30T00:00:00Z"):
        parse_utc_timestamps(spark, malformed_dir, strict=True)


@pytest.mark.parametrize("far", [9, 2**62])
def test_deduplication_keeps_lowest_file_id_and_line_no_at_any_magnitude(spark, far):
    positions = [(far, -far), (-far, far), (-far, 0), (0, -far)]
    rows = [
        (*position, "AAABBB", utc("2024-01-08 00:00"), *[float(index)] * 5)
        for index, position in enumerate(positions)
    ]
    lines_df = create_small_table(
        spark,
        rows,
        f"file_id BIGINT, line_no BIGINT, pair STRING, ts TIMESTAMP, {MEASURES_SCHEMA}",
    )
    assert collect_tuples(deduplicate_lines(lines_df).select("close")) == [(2.0,)]
