import math
from datetime import date
from random import Random

import pytest

from barwright.plans.extraction.requests import extract_requested_bars, year_segments
from barwright.plans.extraction.resumable import (
    continue_extraction,
    extract_remaining_segments,
)
from barwright.plans.extraction.segments import (
    ExtractionConfig,
    export_vendor_segments,
    extract_raw_segments,
)
from barwright.sources.raw_csv import SegmentFolder
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.files import (
    stopped_at,
    read_file_contents,
    list_visible_files,
    get_modification_times,
)
from tests.tables import bar, make_quote, collect_tuples, utc

HEADER = "timestamp,open,high,low,close,volume\n"
QUOTES = [
    make_quote("2024-01-01 00:01:10", 1.5),
    make_quote("2024-01-01 00:00:30", 1.25, size=2.0),
    make_quote("2024-01-01 00:00:30", 1.0),
    make_quote("2023-12-31 23:59:59", 2.0),
    make_quote("2024-01-01 00:00:00", 3.0, side="ask"),
    make_quote("2024-01-01 00:04:59", 4.0, side="ask"),
    make_quote("2025-01-01 00:00:00", 5.0, "CCCDDD"),
]


def test_writes_named_sorted_segment_files_and_overwrites_on_rerun(spark, tables, out):
    input_dir = tables(fx_quotes=QUOTES)
    extract_raw_segments(spark, input_dir, str(out))
    assert read_file_contents(out / "raw") == {
        "AAABBB_1m_raw_2023-01-01_2023-12-31.csv": HEADER
        + "2023-12-31 23:59:00+00:00,2.0,2.0,2.0,2.0,1.0\n",
        "AAABBB_1m_raw_2024-01-01_2024-12-31.csv": HEADER
        + "2024-01-01 00:00:00+00:00,1.25,1.25,1.0,1.0,3.0\n2024-01-01 00:01:00+00:00,1.5,1.5,1.5,1.5,1.0\n",
        "CCCDDD_1m_raw_2025-01-01_2025-11-22.csv": HEADER
        + "2025-01-01 00:00:00+00:00,5.0,5.0,5.0,5.0,1.0\n",
    }

    subset_config = ExtractionConfig(
        ["AAABBB"], 5, "ask", date(2024, 1, 1), date(2024, 6, 30)
    )
    extract_raw_segments(spark, input_dir, str(out), extraction=subset_config)
    assert read_file_contents(out / "raw") == {
        "AAABBB_5m_raw_2024-01-01_2024-06-30.csv": HEADER
        + "2024-01-01 00:00:00+00:00,3.0,4.0,3.0,4.0,2.0\n"
    }


def test_bar_starting_on_last_date_is_not_truncated(spark, tables):
    input_dir = tables(
        fx_quotes=[
            make_quote("2024-01-04 12:00", 1.0),
            make_quote("2024-01-10 23:59", 2.0),
            make_quote("2024-01-11 00:00"),
        ]
    )
    weekly_config = ExtractionConfig(
        interval_minutes=7 * 1440,
        first_date=date(2024, 1, 4),
        last_date=date(2024, 1, 4),
    )
    bars_df = weekly_config.bars(read_table(spark, input_dir, "fx_quotes"))
    assert collect_tuples(bars_df.select("ts", "open", "close")) == [
        (utc("2024-01-04 00:00"), 1.0, 2.0)
    ]


@pytest.mark.parametrize(
    "choice",
    [{"interval_minutes": 0}, {"side": "Bid"}, {"first_date": date(2026, 1, 1)}],
)
def test_rejects_invalid_extraction_config(choice):
    with pytest.raises(ValueError):
        ExtractionConfig(**choice)


def test_vendor_bars_are_exported_uncleaned_in_load_order(spark, tables, out):
    rows = [
        bar("2024-01-08 00:01"),
        bar("2024-01-08 00:00:00.25", 2.0, open=None),
        bar("2024-01-08 00:01"),
    ]
    input_dir = tables(
        vendor_bars=[{**row, "bar_id": 5000 * i - 7000} for i, row in enumerate(rows)]
    )
    assert export_vendor_segments(spark, input_dir, str(out)).count() == 6
    assert read_file_contents(out / "raw")[
        "AAABBB_1m_raw_2024-01-01_2024-12-31.csv"
    ].splitlines()[1:] == [
        "2024-01-08 00:01:00+00:00,1.0,1.0,1.0,1.0,1.0",
        "2024-01-08 00:00:00.250000+00:00,,2.0,2.0,2.0,1.0",
        "2024-01-08 00:01:00+00:00,1.0,1.0,1.0,1.0,1.0",
    ]


def test_resumes_interrupted_extraction_without_rewriting_committed_segments(
    spark, tables, out
):
    input_dir = tables(fx_quotes=QUOTES)
    quotes_df = read_table(spark, input_dir, "fx_quotes")
    with stopped_at(Snapshot, "append", call=2):
        extract_remaining_segments(quotes_df, str(out))
    committed_file, uncommitted_file = list_visible_files(out / "raw")
    committed_mtime = committed_file.stat().st_mtime_ns
    uncommitted_file.write_text(HEADER + "2024-01-0")

    status_df = continue_extraction(spark, input_dir, str(out)).select(
        "label", "n_bars", "written_by"
    )
    assert collect_tuples(status_df, "label") == [
        ("2023-01-01_2023-12-31", 1, 1),
        ("2024-01-01_2024-12-31", 2, 2),
        ("2025-01-01_2025-11-22", 1, 2),
    ]
    assert committed_file.stat().st_mtime_ns == committed_mtime
    assert_same_rows(
        SegmentFolder(spark, f"{out}/raw").read(), ExtractionConfig().bars(quotes_df)
    )

    mtimes_before_rerun = get_modification_times(out / "raw")
    assert extract_remaining_segments(quotes_df, str(out)) == []
    assert get_modification_times(out / "raw") == mtimes_before_rerun
    with pytest.raises(ValueError, match="different extraction"):
        extract_remaining_segments(quotes_df, str(out), ExtractionConfig(side="ask"))


def test_quarantines_invalid_requests(spark, tables, out):
    request = {
        "pair": "AAABBB",
        "interval_minutes": 5,
        "side": "bid",
        "start_ts": utc("2024-01-01 00:00"),
    }
    end_times = [
        utc("2024-01-01 00:00"),
        utc("9999-12-31 00:00"),
        None,
        utc("2023-01-01 00:00"),
    ]
    input_dir = tables(
        fx_quotes=QUOTES,
        extract_requests=[{**request, "end_ts": end_ts} for end_ts in end_times],
    )
    bars_df = extract_requested_bars(spark, input_dir, str(out))
    assert collect_tuples(
        bars_df.select("request_id", "close", "n_quotes"), "request_id"
    ) == [(1, 1.5, 3), (2, 1.5, 3)]
    rejected_df = spark.read.parquet(f"{out}/rejected_requests").select(
        "request_id", "reason"
    )
    assert collect_tuples(rejected_df, "request_id") == [
        (3, "open_range"),
        (4, "reversed_range"),
    ]


def test_splits_five_year_range_into_six_segments(spark, tables):
    time_range = {
        "start_ts": utc("2020-11-22 00:00"),
        "end_ts": utc("2025-11-22 23:59"),
    }
    segments_df = year_segments(
        spark,
        tables(
            extract_requests=[{"pair": "AAABBB", "interval_minutes": 1, **time_range}]
        ),
    )
    full_years = [f"{year}-01-01_{year}-12-31" for year in range(2021, 2025)]
    labels = [
        label for (label,) in collect_tuples(segments_df.select("label"), "label")
    ]
    assert labels == ["2020-11-22_2020-12-31", *full_years, "2025-01-01_2025-11-22"]


def test_volume_sums_are_identical_across_partitionings(spark, tables):
    rng = Random(0)
    sizes = [rng.random() * 10 ** rng.randint(-3, 6) for _ in range(3000)]
    rows = [
        make_quote("2024-01-08 00:00", seq=100 * i, size=size)
        for i, size in enumerate(sizes)
    ]
    outliers = [
        make_quote("2024-01-08 00:01", seq=-(10**exponent), size=1e30)
        for exponent in (1, 9)
    ]
    quotes_df = read_table(
        spark, tables(fx_quotes=[*rows, *rows[::7], *outliers]), "fx_quotes"
    )

    partitioned_dfs = [
        quotes_df,
        quotes_df.repartition(3, "size"),
        quotes_df.repartition(7, "seq"),
    ]
    (volumes,) = {
        tuple(collect_tuples(ExtractionConfig().bars(df).select("volume"), "volume"))
        for df in partitioned_dfs
    }
    assert volumes == ((pytest.approx(math.fsum(sizes), rel=1e-14),), (2e30,))
