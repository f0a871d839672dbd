"""Tests for stored tables under repeated, out-of-order and interrupted updates."""

from datetime import date, timedelta
from random import Random

import pytest

from barwright.errors import DataError
from barwright.operators.fill import to_delivery_format
from barwright.plans.cleaning.continuous import cleaned_vendor_bars
from barwright.plans.maintenance.downloads import merge_downloads, upsert_corrections
from barwright.plans.maintenance.history import bar_revision_history, get_versions_as_of
from barwright.plans.maintenance.late_downloads import (
    apply_late_downloads,
    find_affected_days,
    rebuild_clean_state,
)
from barwright.plans.maintenance.refresh import refresh_rolling_window
from barwright.sources.partitions import PAIR_BUCKETS
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table
from barwright.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.files import stopped_at, get_modification_times
from tests.tables import MINUTE, bar, collect_tuples, utc

LATE_FETCH_TIME = utc("2025-11-25 00:00")


def get_last_written_periods(snapshot):
    """Return the period of each ``bars`` partition written by the latest commit."""
    partitions = snapshot.partitions("bars").items()
    latest_prefix = f"write=v{snapshot.version}-"
    return sorted(
        name.split("/")[0]
        for name, writes in partitions
        if writes[-1].startswith(latest_prefix)
    )


def test_rejects_already_merged_download_with_new_rows(spark, tables, out):
    rows = [bar(f"2024-01-08 00:0{minute}") for minute in range(4)]
    merge_downloads(spark, tables(vendor_bars=rows[:2]), str(out))
    with pytest.raises(DataError, match="'offered_rows': 4, 'n_rows': 2"):
        merge_downloads(spark, tables(vendor_bars=rows), str(out))


def test_merge_downloads_is_resumable_and_idempotent(spark, tables, out):
    data_dir = tables(
        vendor_bars=[
            bar("2024-01-08 00:00", 9.0, download_id=2),
            bar("2024-01-08 00:00", 1.0, download_id=1),
            bar("2024-01-08 00:00", 1.0, download_id=2),
            bar("2024-02-08 00:00", 2.0, download_id=2),
            bar(None, 3.0, download_id=2),
        ]
    )

    def read_stored_state():
        snapshot = Snapshot(spark, f"{out}/merged_downloads")
        return collect_tuples(
            snapshot.read("bars").select("close"), "close"
        ), collect_tuples(snapshot.read("ledger"), "download_id")

    with stopped_at(Snapshot, "commit", call=2):
        merge_downloads(spark, data_dir, str(out))
    assert read_stored_state() == ([(1.0,)], [(1, 1, 0, 1, 0, 0)])
    for _ in range(2):
        merge_downloads(spark, data_dir, str(out), batches=1)
        assert read_stored_state() == (
            [(1.0,), (2.0,)],
            [(1, 1, 0, 1, 0, 0), (2, 4, 1, 1, 1, 1)],
        )


def test_upsert_ignores_duplicate_and_stale_corrections(spark, tables, out):
    def upsert(*rows):
        upsert_corrections(
            read_table(spark, tables(vendor_bars=rows), "vendor_bars"), str(out)
        )
        return Snapshot(spark, str(out))

    original_rows = [
        bar("2024-02-07 00:00", 1.0),
        bar("2024-02-08 00:00", 2.0),
        bar("2024-02-08 00:00", 4.0, "STEADY"),
    ]
    correction = bar("2024-02-08 00:00", 3.0, fetched_at=LATE_FETCH_TIME)
    upsert(*original_rows)
    snapshot = upsert(correction)
    stored_rows = collect_tuples(
        snapshot.read("bars").select("close", "action"), "close"
    )
    assert stored_rows == [(1.0, "inserted"), (3.0, "updated"), (4.0, "inserted")]
    assert (len(snapshot.partitions("bars")), get_last_written_periods(snapshot)) == (
        3,
        ["date=2024-02-08"],
    )
    assert (
        upsert(correction).version == upsert(*original_rows).version == snapshot.version
    )


def test_late_downloads_rewrite_only_affected_pairs_and_are_idempotent(
    spark, tables, out
):
    data_dir = tables(
        vendor_bars=[
            bar("2024-01-08 00:00", 1.0),
            bar("2024-01-08 00:03", 2.0),
            bar("2024-01-08 00:01", 3.0, fetched_at=LATE_FETCH_TIME),
            bar("2024-01-08 00:00", 4.0, "STEADY"),
            bar("2025-01-01 00:00", 5.0, "SHIFTS"),
            bar("2024-12-31 23:59:30", 6.0, "SHIFTS", fetched_at=LATE_FETCH_TIME),
        ]
    )
    changes_df = apply_late_downloads(spark, data_dir, str(out)).select(
        "timestamp", "change", "close", "missing_bar"
    )
    assert collect_tuples(changes_df, "timestamp") == [
        ("2024-01-08T00:01:00Z", "update", 3.0, False),
        ("2024-01-08T00:02:00Z", "update", 3.0, True),
        ("2024-12-31T23:59:30Z", "insert", 6.0, False),
        ("2025-01-01T00:00:00Z", "delete", 5.0, False),
    ]
    snapshot = Snapshot(spark, f"{out}/current_bars")
    assert_same_rows(
        snapshot.read("bars").drop("month", "bucket"),
        cleaned_vendor_bars(spark, data_dir),
    )
    assert (len(snapshot.partitions("bars")), get_last_written_periods(snapshot)) == (
        3,
        ["month=2024-01", "month=2024-12"],
    )

    assert apply_late_downloads(spark, data_dir, str(out)).isEmpty()
    assert Snapshot(spark, f"{out}/current_bars").version == snapshot.version


def test_single_late_bar_reprocesses_only_three_days_of_history(spark, tables, out):
    history = [
        bar(utc("2020-11-23 12:00") + timedelta(days=day)) for day in range(5 * 365)
    ]
    data_dir = tables(
        vendor_bars=[*history, bar("2023-03-15 18:00", 2.0, fetched_at=LATE_FETCH_TIME)]
    )
    raw_df = read_table(spark, data_dir, "vendor_bars")
    snapshot_dir = f"{out}/current_bars"
    rebuild_clean_state(raw_df.filter("close = 1"), snapshot_dir)

    affected_days_df = find_affected_days(
        Snapshot(spark, snapshot_dir).read("lanes"), raw_df.filter("close = 2")
    )
    assert (
        collect_tuples(affected_days_df.select("since", "until"))
        == [(utc("2023-03-14 12:00"), utc("2023-03-16 12:00"))] * 3
    )
    assert apply_late_downloads(spark, data_dir, str(out)).count() == 18 * 60
    assert get_last_written_periods(Snapshot(spark, snapshot_dir)) == ["month=2023-03"]


def test_incremental_late_loads_match_full_rebuild(spark, tables, out):
    rng = Random(0)

    def make_random_bar(pair):
        offset_seconds = rng.choice([0] * 12 + [0.5])
        ts = utc("2024-01-25 00:00") + timedelta(
            hours=12 * rng.randrange(24), seconds=offset_seconds
        )
        null_fields = dict.fromkeys(
            rng.sample(["open", "close", "volume"], rng.choice([0, 0, 1, 2]))
        )
        return bar(
            ts,
            rng.random(),
            pair,
            fetched_at=LATE_FETCH_TIME + rng.choice([-1] * 8 + [0, 1]) * MINUTE,
            **null_fields,
        )

    rows = [
        make_random_bar(f"PAIR{index}") for index in range(24) for _ in range(index + 1)
    ]
    for cutoff in (LATE_FETCH_TIME, LATE_FETCH_TIME + MINUTE):
        data_dir = tables(
            vendor_bars=[
                {**row, "bar_id": bar_id}
                for bar_id, row in enumerate(rows)
                if row["fetched_at"] <= cutoff
            ]
        )
        apply_late_downloads(spark, data_dir, str(out), cutoff=cutoff)
        stored_df = Snapshot(spark, f"{out}/current_bars").read("bars")
        assert_same_rows(
            to_delivery_format(stored_df),
            to_delivery_format(cleaned_vendor_bars(spark, data_dir)),
        )


def test_refresh_partition_count_does_not_grow_with_pair_count(spark, tables, out):
    data_dir = tables(
        vendor_bars=[
            bar("2024-01-08 00:00", pair=f"PAIR{index}") for index in range(2000)
        ]
    )
    assert refresh_rolling_window(spark, data_dir, str(out)).count() == 2000
    assert (
        len(Snapshot(spark, f"{out}/rolling_dataset").partitions("bars"))
        == PAIR_BUCKETS
    )


def test_refresh_commits_bars_and_metadata_atomically(spark, tables, out):
    data_dir = tables(
        vendor_bars=[bar("2024-01-08 23:59", 1.0), bar("2024-01-09 00:01", 2.0)]
    )

    def refresh(day):
        return refresh_rolling_window(
            spark, data_dir, str(out), as_of=date(2025, 1, day), years=1
        )

    def read_published_state():
        snapshot = Snapshot(spark, f"{out}/rolling_dataset")
        return snapshot.read("bars").count(), collect_tuples(
            snapshot.read("metadata").select("first_timestamp", "total_rows")
        )

    refresh(8)
    with stopped_at(Snapshot, "replace", call=2):
        refresh(9)
    assert read_published_state() == (3, [("2024-01-08T23:59:00Z", 3)])
    refresh(9)
    assert read_published_state() == (1, [("2024-01-09T00:01:00Z", 1)])

    mtimes = get_modification_times(out)
    assert refresh(9).count() == 1
    assert get_modification_times(out) == mtimes


def test_revision_history_handles_thousands_of_fetches_of_one_bar(spark, tables):
    rng = Random(0)
    prices = (
        [1.0] * 900
        + [2.0] * 700
        + [rng.choice([1.0, 3.0, None]) for _ in range(400)]
        + [1.0] * 1000
    )
    data_dir = tables(
        vendor_bars=[
            bar(LATE_FETCH_TIME, price, fetched_at=LATE_FETCH_TIME + i // 2 * MINUTE)
            for i, price in enumerate(prices)
        ]
    )
    history_df = bar_revision_history(spark, data_dir)
    assert_same_rows(history_df, run_sql(load_statement("bar_versions"), data_dir))

    as_of_times = [
        LATE_FETCH_TIME - MINUTE,
        LATE_FETCH_TIME + 449 * MINUTE,
        LATE_FETCH_TIME + 450 * MINUTE,
    ]
    assert [
        collect_tuples(get_versions_as_of(history_df, as_of).select("close"))
        for as_of in as_of_times
    ] == [[], [(1.0,)], [(2.0,)]]
