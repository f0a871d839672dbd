"""Tests for client deliverables, including recovery from interrupted runs and corrupted files."""

import json
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import least, lit

from barwright.errors import DataError
from barwright.functions.naming import DELIVERABLE_SUFFIXES
from barwright.plans.cleaning.continuous import cleaned_vendor_bars
from barwright.plans.extraction.segments import ExtractionConfig
from barwright.plans.publishing.delivery import (
    artifact_manifest,
    read_manifest,
    validate_published,
)
from barwright.plans.publishing.end_to_end import (
    build_deliverables,
    quotes_to_deliverables,
)
from barwright.plans.publishing.fingerprints import (
    dataset_fingerprints,
    compute_monthly_fingerprints,
    verify_fingerprints,
)
from barwright.plans.publishing.requested import publish_requested_datasets
from barwright.plans.publishing.single_files import (
    clean_bars_unfilled,
    clean_raw_segments,
    publish_gap_summary,
    publish_metadata,
    publish_missing_timestamps,
)
from barwright.sources.deliverables import Deliverables
from barwright.sources.filesystem import rename_files
from barwright.sources.tables import create_small_table
from barwright.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.files import (
    stopped_at,
    read_file_contents,
    list_visible_files,
    get_modification_times,
)
from tests.tables import (
    bar,
    make_quote,
    collect_records,
    make_segment_tables,
    collect_tuples,
    utc,
)

# Friday to Monday, with a Sunday bar, a duplicate timestamp, empty cells and an off-grid row.
WEEKEND_FILES = [
    (
        "AAABBB",
        """timestamp,open,high,low,close,volume
2024-01-05 23:56:00+00:00,1.0940,1.0945,1.0938,1.0942,10.5
2024-01-05 23:58:00+00:00,1.0942,1.0948,1.0941,1.0947,20.0
2024-01-07 23:59:00+00:00,1.0950,1.0955,1.0949,1.0953,5.25""",
    ),
    (
        "AAABBB",
        """UTC,Close,Open,High,Low,Volume,extra
08.01.2024 00:03:00,,1.0960,1.0966,1.0958,40.0,x
05.01.2024 23:58:00,9.0,9.0,9.0,9.0,9.0,x
08.01.2024 00:01:00,1.0957,,1.0959,1.0951,30.0,x
08.01.2024 00:01:30,8.0,8.0,8.0,8.0,8.0,x""",
    ),
]
STEM = "AAABBB_1m_UTC_2024-01-05_2024-01-08"


def make_segment_file(pair, *minutes):
    return pair, "\n".join(
        [
            "UTC,Open,High,Low,Close,Volume",
            *[f"09/01/2024 10:0{m},1,1,1,1,1" for m in minutes],
        ]
    )


def read_delivered_files(folder):
    return {
        name: text
        for kind in DELIVERABLE_SUFFIXES
        for name, text in read_file_contents(folder / kind).items()
    }


def test_delivery_writes_all_four_files(spark, tables, out):
    weekend_only = ("SATURD", "UTC,Open\n06/01/2024 10:00,1\n06/01/2024 10:05,1")
    data = tables(**make_segment_tables([*WEEKEND_FILES, weekend_only]))
    report = build_deliverables(spark, data, str(out), source="Süd")

    assert read_file_contents(out / "bars") == {
        f"{STEM}.csv": """timestamp,open,high,low,close,volume,missing_bar
2024-01-05T23:56:00Z,1.094,1.0945,1.0938,1.0942,10.5,False
2024-01-05T23:57:00Z,1.094,1.0945,1.0938,1.0942,10.5,True
2024-01-05T23:58:00Z,1.0942,1.0948,1.0941,1.0947,20.0,False
2024-01-05T23:59:00Z,1.0942,1.0948,1.0941,1.0947,20.0,True
2024-01-08T00:00:00Z,1.095,1.0955,1.0949,1.0953,5.25,True
2024-01-08T00:01:00Z,1.095,1.0959,1.0951,1.0957,30.0,True
2024-01-08T00:02:00Z,1.095,1.0959,1.0951,1.0957,30.0,True
2024-01-08T00:03:00Z,1.096,1.0966,1.0958,1.0957,40.0,False
"""
    }
    gaps = read_file_contents(out / "gap_list")[
        f"{STEM}_missing_timestamps.txt"
    ].splitlines()
    assert (len(gaps), gaps[0], gaps[-1]) == (
        2884,
        "2024-01-05T23:57:00Z",
        "2024-01-08T00:02:00Z",
    )
    assert gaps == sorted(set(gaps))

    metadata = read_file_contents(out / "metadata")[f"{STEM}_meta.json"]
    assert metadata.startswith('{\n  "pair"')
    assert list(json.loads(metadata).items())[:6] == [
        ("pair", "AAABBB"),
        ("from", "2024-01-05T23:56:00Z"),
        ("to", "2024-01-08T00:03:00Z"),
        ("total_rows", 8),
        ("missing_bars", 5),
        ("source", "Süd"),
    ]
    summary = read_file_contents(out / "gap_summary")[f"{STEM}_gap_summary.txt"]
    assert summary.startswith("AAABBB 1-minute Süd (UTC)\n")
    assert "- Real bars: 3\n- Filled bars: 5\n" in summary

    assert collect_tuples(report.drop("first_timestamp", "last_timestamp")) == [
        ("AAABBB", STEM, 8, 3, 5, 0, 2884, True, True, True)
    ]
    for row in collect_records(read_manifest(spark, str(out))):
        assert list(read_file_contents(out / row["kind"])) == [row["file_name"]]


def test_rerun_after_interruption_processes_only_incomplete_pairs(spark, tables, out):
    build_deliverables(
        spark,
        tables(
            **make_segment_tables([*WEEKEND_FILES, make_segment_file("CCCDDD", 0, 2)])
        ),
        str(out),
    )
    original_mtimes = {
        path: mtime
        for path, mtime in get_modification_times(out).items()
        if path.name.startswith("AAABBB")
    }

    data = tables(
        **make_segment_tables(
            [
                *WEEKEND_FILES,
                make_segment_file("CCCDDD", 0, 1, 2),
                make_segment_file("EEEFFF", 5),
            ]
        )
    )
    with stopped_at(Deliverables, "write_gap_lists"):
        build_deliverables(spark, data, str(out))
    assert {row["pair"] for row in collect_records(read_manifest(spark, str(out)))} == {
        "AAABBB"
    }

    report = build_deliverables(spark, data, str(out)).select("pair", "gap_lines", "ok")
    assert collect_tuples(report, "pair") == [
        ("AAABBB", 2884, True),
        ("CCCDDD", 0, True),
        ("EEEFFF", 0, True),
    ]
    assert len(original_mtimes) == 4
    assert original_mtimes.items() <= get_modification_times(out).items()


def test_validation_detects_corrupted_files_and_rerun_repairs_them(spark, tables, out):
    def swap_lines(text):
        lines = text.splitlines(keepends=True)
        return "".join([*lines[:2], lines[3], lines[2], *lines[4:]])

    # Synthetic corruption: (file kind, corruption function, checks expected to fail besides the content check).
    corruptions = {
        "BLANKS": ("bars", lambda text: text.replace(",1.0,", ",,", 1), []),
        "COLUMN": (
            "bars",
            lambda text: text.replace("high,low", "low,high"),
            ["columns_ok"],
        ),
        "CUTOFF": ("gap_list", lambda text: text.splitlines(keepends=True)[0], []),
        "EDITED": (
            "metadata",
            lambda text: json.dumps({**json.loads(text), "total_rows": 4}),
            ["metadata_ok"],
        ),
        "LOSSES": ("gap_summary", lambda text: "", ["files_ok"]),
        "PRICED": ("bars", lambda text: text.replace("1.0", "1.1", 1), []),
        "RAGGED": (
            "bars",
            lambda text: text.replace("True", "True,1", 1),
            ["columns_ok"],
        ),
        "TURNED": ("bars", swap_lines, []),
    }
    data = tables(
        **make_segment_tables(
            [make_segment_file(pair, 0, 5) for pair in (*corruptions, "SOUNDS")]
        )
    )
    first_report = collect_tuples(build_deliverables(spark, data, str(out)), "pair")
    published = read_delivered_files(out)
    for pair, (kind, corrupt, _) in corruptions.items():
        (path,) = list_visible_files(out / kind / f"pair={pair}")
        path.write_text(corrupt(path.read_text()))

    report = collect_records(validate_published(spark, str(out)))
    failed_checks = {
        row["pair"]: [name for name, value in row.items() if value is False]
        for row in report
    }
    assert failed_checks == {"SOUNDS": []} | {
        pair: [*checks, "content_ok", "ok"]
        for pair, (*_, checks) in corruptions.items()
    }
    assert (
        collect_tuples(build_deliverables(spark, data, str(out)), "pair")
        == first_report
    )
    assert read_delivered_files(out) == published


def test_subset_rerun_reports_only_its_pairs_and_single_file_jobs_are_rejected(
    spark, tables, out
):
    files = [make_segment_file("AAABBB", 0, 2), make_segment_file("EUR USD", 0, 2)]
    build_deliverables(spark, tables(**make_segment_tables(files)), str(out))
    published = read_delivered_files(out)
    data = tables(
        **make_segment_tables(files[:1]),
        vendor_bars=[bar("2024-01-09 10:00", pair=pair) for pair, _ in files],
    )

    assert collect_tuples(
        build_deliverables(spark, data, str(out)).select("pair", "ok")
    ) == [("AAABBB", True)]
    bar_writing_jobs = (
        clean_raw_segments,
        clean_bars_unfilled,
        publish_metadata,
        publish_gap_summary,
    )
    for job in (*bar_writing_jobs, publish_missing_timestamps):
        with pytest.raises(FileExistsError, match="complete deliveries"):
            job(spark, data, str(out))
    assert read_delivered_files(out) == published
    for manifest in (artifact_manifest(spark, data), read_manifest(spark, str(out))):
        assert {row["file_name"] for row in collect_records(manifest)} == set(published)


def test_new_side_and_range_update_metadata_and_leave_other_pairs_unchanged(
    spark, tables, out
):
    feeds = [
        (pair, side, price)
        for pair in ("AAABBB", "CCCDDD")
        for side, price in (("bid", 1.0), ("ask", 2.0))
    ]
    data = tables(
        fx_quotes=[
            make_quote("2024-01-09 10:00", price, pair, side=side)
            for pair, side, price in feeds
        ]
    )
    quotes_to_deliverables(spark, data, str(out))
    original_mtimes = {
        path: mtime
        for path, mtime in get_modification_times(out).items()
        if path.name.startswith("CCCDDD")
    }

    ask_config = ExtractionConfig(
        ["AAABBB"], side="ask", first_date=date(2024, 1, 1), last_date=date(2024, 1, 31)
    )
    bars_df = quotes_to_deliverables(spark, data, str(out), extraction=ask_config)
    assert collect_tuples(bars_df.select("pair", "close")) == [("AAABBB", 2.0)]
    assert len(original_mtimes) == 5
    assert original_mtimes.items() <= get_modification_times(out).items()
    documents = map(json.loads, read_file_contents(out / "metadata").values())
    sides_and_ranges = [
        (document["side"], document["note"].split(" weekday")[0])
        for document in documents
    ]
    assert sides_and_ranges == [
        ("ask", "2024-01-01 to 2024-01-31"),
        ("bid", "Rolling 5-year"),
    ]


def test_publishes_one_dataset_per_request_and_rerun_removes_stale_datasets(
    spark, tables, out
):
    def request(minutes, start="2024-01-05 00:00", end="2024-01-09 00:00", side="ask"):
        return {
            "pair": "AAABBB",
            "interval_minutes": minutes,
            "side": side,
            "start_ts": utc(start),
            "end_ts": utc(end),
        }

    prices = {"2024-01-05 22:10": 1.0, "2024-01-07 23:30": 2.0, "2024-01-08 01:59": 6.0}
    quotes = [make_quote(ts, price, side="ask") for ts, price in prices.items()]
    requests = [
        request(60),
        request(1440),
        request(0),
        request(60, side="bid"),
        request(5, "2024-01-06", "2024-01-08"),
    ]
    result_df = publish_requested_datasets(
        spark, tables(fx_quotes=quotes, extract_requests=requests), str(out)
    )

    stats_df = result_df.select(
        "from_ts", "to_ts", "total_rows", "missing_bars", "mean_close", "gap_lines"
    )
    assert collect_tuples(stats_df, "to_ts") == [
        ("2024-01-05T00:00:00Z", "2024-01-08T00:00:00Z", 2, 0, 3.5, 1),
        ("2024-01-05T22:00:00Z", "2024-01-08T01:00:00Z", 4, 2, 2.5, 49),
    ]
    folder = out / "requested_datasets"
    undelivered = spark.read.parquet(str(folder / "undelivered")).select(
        "request_id", "reason"
    )
    assert collect_tuples(undelivered, "request_id") == [
        (3, "bad_interval"),
        (4, "no_quotes"),
        (5, "weekend_only"),
    ]
    summary = read_delivered_files(folder)[
        "AAABBB_60m_UTC_2024-01-05_2024-01-08_gap_summary.txt"
    ]
    assert summary.startswith("AAABBB 60-minute quotes (UTC)")

    rerun = publish_requested_datasets(
        spark, tables(fx_quotes=quotes, extract_requests=requests[:1]), str(out)
    )
    assert collect_tuples(rerun.select("request_id", "side", "interval_minutes")) == [
        (1, "ask", 60)
    ]
    assert len(read_delivered_files(folder)) == 4


def test_digest_is_independent_of_input_partitioning(spark, tables, out, configure):
    clean_bars_unfilled(
        spark,
        tables(vendor_bars=[bar("2024-01-08 00:00"), bar("2024-01-08 10:00")]),
        str(out),
    )
    baseline = collect_tuples(Deliverables(spark, str(out)).survey())
    configure("spark.sql.files.maxPartitionBytes", "3000")
    assert collect_tuples(Deliverables(spark, str(out)).survey()) == baseline
    assert baseline[0][-2:] == (602, 0)


def test_quotes_to_deliverables_is_idempotent(spark, tables, out):
    data = tables(
        fx_quotes=[
            make_quote("2024-01-07 23:59:30", 1.5),
            make_quote("2024-01-08 00:01:10", 2.0),
        ]
    )
    first_result = quotes_to_deliverables(spark, data, str(out)).toArrow()
    delivered = read_file_contents(out / "bars")
    assert first_result["missing_bar"].to_pylist() == [True, False]
    assert_same_rows(quotes_to_deliverables(spark, data, str(out)), first_result)
    assert read_file_contents(out / "bars") == delivered


def test_failed_delivery_validation_raises_data_error(spark, tables):
    data = tables(fx_quotes=[make_quote("2024-01-08 00:01:10")])
    with mock.patch.object(Deliverables, "write_gap_summaries"), pytest.raises(
        DataError, match="'files_ok': False"
    ):
        quotes_to_deliverables(spark, data)


def test_unfilled_gaps_are_empty_fields_and_rerun_overwrites_files(spark, tables, out):
    clean_bars_unfilled(
        spark, tables(vendor_bars=[bar("2024-01-09 00:00", pair="CCCDDD")]), str(out)
    )
    clean_bars_unfilled(
        spark,
        tables(vendor_bars=[bar("2024-01-08 00:00"), bar("2024-01-08 00:02")]),
        str(out),
    )
    (text,) = read_file_contents(out / "bars").values()
    assert text.splitlines()[2] == "2024-01-08T00:01:00Z,,,,,,True"


def test_names_output_files_on_hadoop_only_filesystem(spark, tables, tmp_path):
    mount_dir = tmp_path / "mounted"
    mount_dir.mkdir()
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./data", mount_dir.as_uri()
    )
    data = tables(vendor_bars=[bar("2024-01-08 00:00"), bar("2024-01-08 00:02")])
    lines = publish_missing_timestamps(spark, data, "viewfs://tests/data/out")
    assert collect_tuples(lines) == [("AAABBB", 1, "2024-01-08T00:01:00Z")]
    assert list(read_file_contents(mount_dir)) == [
        "AAABBB_1m_UTC_2024-01-08_2024-01-08_missing_timestamps.txt"
    ]


def test_renames_files_in_directories_with_special_characters(spark, out):
    folder = out / "pair=A%2FÉ+"
    folder.mkdir(parents=True)
    for number in range(40):
        (folder / f"part-{number}").write_text(str(number))
    renames = [
        (f"file:{folder}/part-{number}", f"{number}.csv") for number in range(40)
    ]
    rename_files(
        create_small_table(spark, renames, "path STRING, new_name STRING"), str(out)
    )
    assert read_file_contents(out) == {
        f"{number}.csv": str(number) for number in range(40)
    }


def test_fingerprints_cover_every_delivered_month(spark, any_dir):
    fingerprints = dataset_fingerprints(spark, any_dir)
    assert_same_rows(
        fingerprints.drop("fingerprint"),
        run_sql(load_statement("monthly_row_counts"), any_dir),
    )
    assert fingerprints.select("fingerprint").distinct().count() == fingerprints.count()


def test_fingerprints_ignore_session_timezone_and_detect_modified_data(
    spark, tables, configure
):
    data = tables(
        vendor_bars=[bar("2024-01-31 23:58", 1.0), bar("2024-02-01 00:02", 2.0)]
    )
    expected_fingerprints = dataset_fingerprints(spark, data)
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    rebuilt_bars = cleaned_vendor_bars(spark, data)
    assert_same_rows(compute_monthly_fingerprints(rebuilt_bars), expected_fingerprints)
    with pytest.raises(DataError, match="2024-02"):
        verify_fingerprints(
            rebuilt_bars.withColumn("close", least("close", lit(1.5))),
            expected_fingerprints,
        )
