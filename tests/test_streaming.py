"""Streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import re
from unittest import mock

import pytest

from barwright.errors import DataError
from barwright.operators.quotes import finalize_bars
from barwright.session import ROWS_PER_TASK_SETTING
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table
from barwright.statements import load_statement
from barwright.streaming import quotes
from barwright.streaming.bars import stream_clean_bars
from barwright.streaming.batches import read_landing_stream
from barwright.streaming.quotes import (
    maintain_feed_health,
    maintain_minute_bars,
    maintain_quote_sessions,
    read_sessions,
    stream_feed_health,
    stream_latest_quotes,
    stream_minute_bars,
    stream_quote_sessions,
)
from barwright.streaming.segments import stream_segment_ingest
from tests.compare import assert_same_rows, get_executed_plan, run_sql
from tests.examples import at_minute
from tests.files import stopped_at, list_visible_files
from tests.tables import (
    MINUTE,
    bar,
    make_quote,
    make_segment_tables,
    collect_tuples,
    utc,
    write_tables,
)

STREAMS = [
    (stream_minute_bars, "quoted_minute_bars"),
    (stream_quote_sessions, "quote_sessions"),
    (stream_latest_quotes, "latest_quotes"),
    (stream_feed_health, "feed_health"),
    (stream_segment_ingest, "ingested_line_counts"),
    (stream_clean_bars, "live_clean_bars"),
]


@pytest.mark.parametrize(("job", "name"), STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, out, job, name
):
    original_commit = Snapshot.commit

    def commit_then_fail(snapshot, **metadata):
        original_commit(snapshot, **metadata)
        raise RuntimeError("made-up stop")

    with stopped_at(Snapshot, "commit", call=2):
        job(spark, awkward_dir, str(out), batches=2)
    with (
        mock.patch.object(Snapshot, "commit", commit_then_fail),
        pytest.raises(Exception, match="made-up stop"),
    ):
        job(spark, awkward_dir, str(out), batches=2)
    assert_same_rows(
        job(spark, awkward_dir, str(out), batches=2),
        run_sql(load_statement(name), awkward_dir),
    )


def test_running_stream_drops_duplicates_and_merges_sessions_on_late_quote(
    spark, tables, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    before_midnight = make_quote("2024-01-08 23:56", seq=1)
    after_midnight = make_quote("2024-01-09 00:06", seq=2)
    query = maintain_quote_sessions(
        read_landing_stream(spark, str(landing_dir), "fx_quotes"), str(out)
    ).start()

    def ingest_and_read_sessions(*messages):
        read_table(spark, tables(fx_quotes=messages), "fx_quotes").write.parquet(
            str(landing_dir), "append"
        )
        query.processAllAvailable()
        return collect_tuples(
            read_sessions(Snapshot(spark, str(out))).drop("pair"), "session_start"
        )

    try:
        assert ingest_and_read_sessions(before_midnight, after_midnight) == [
            (before_midnight["ts"], before_midnight["ts"], 1),
            (after_midnight["ts"], after_midnight["ts"], 1),
        ]
        assert ingest_and_read_sessions(
            after_midnight, make_quote("2024-01-09 00:01", seq=3)
        ) == [(before_midnight["ts"], after_midnight["ts"], 3)]
        earlier = make_quote("2024-01-08 23:51", seq=4)
        assert ingest_and_read_sessions(before_midnight, earlier) == [
            (earlier["ts"], after_midnight["ts"], 4)
        ]
    finally:
        query.stop()


def test_late_rows_are_routed_to_side_output(spark, tables, out):
    timestamps = ["2024-01-07 23:59", None, "2024-01-08 00:01", "2024-01-08 00:05:30"]
    timestamps += ["2024-01-08 00:00", "2024-01-08 00:01"]
    data_dir = tables(
        vendor_bars=[bar(ts, price) for price, ts in enumerate(timestamps, start=1)]
    )
    assert collect_tuples(
        stream_clean_bars(spark, data_dir, str(out)).select(
            "ts", "close", "missing_bar"
        ),
        "ts",
    ) == [
        (utc("2024-01-08 00:00"), 1.0, True),
        (utc("2024-01-08 00:01"), 3.0, False),
    ]
    rejected_df = (
        Snapshot(spark, f"{out}/live_bars").read("rejected").select("bar_id", "reason")
    )
    assert collect_tuples(rejected_df, "bar_id") == [
        (2, "undated"),
        (4, "off_minute"),
        (5, "not_newer"),
        (6, "not_newer"),
    ]


def test_stream_rejects_tables_written_under_another_checkpoint(
    spark, tables, tmp_path, out
):
    landing_dir = str(tmp_path / "landing")
    read_table(
        spark, tables(fx_quotes=[make_quote("2024-01-08 00:00")]), "fx_quotes"
    ).write.parquet(landing_dir)

    def run_stream(checkpoint):
        writer = maintain_feed_health(
            read_landing_stream(spark, landing_dir, "fx_quotes"), str(out)
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / checkpoint)
        ).awaitTermination()

    run_stream("original")
    with pytest.raises(Exception, match="another checkpoint"):
        run_stream("replacement")


def write_growing_archive(archive_dir, n_rows):
    """Write an archive where every fifth message duplicates the first and the single segment file grows with `n_rows`."""
    timestamps = [utc("2024-01-08 23:50") + 3 * i * MINUTE for i in range(n_rows)]
    messages = [make_quote(ts, i + 1.0, seq=i) for i, ts in enumerate(timestamps)]
    return write_tables(
        archive_dir,
        fx_quotes=[messages[i if i % 5 else 0] for i in range(n_rows)],
        vendor_bars=[bar(ts, i + 1.0) for i, ts in enumerate(timestamps)],
        **make_segment_tables(
            [
                (
                    "AAABBB",
                    "\n".join(["timestamp,open", *[f"{ts},1" for ts in timestamps]]),
                )
            ]
        ),
    )


@pytest.mark.parametrize(("job", "name"), STREAMS)
def test_restarted_stream_picks_up_rows_appended_to_archive(
    spark, tmp_path, out, job, name
):
    with stopped_at(Snapshot, "commit"):
        job(spark, write_growing_archive(tmp_path / "archive", 6), str(out), batches=2)
    data_dir = write_growing_archive(tmp_path / "archive", 12)
    assert_same_rows(
        job(spark, data_dir, str(out), batches=1),
        run_sql(load_statement(name), data_dir),
    )


def test_backfill_rejects_different_archive_and_bars_before_high_water_mark(
    spark, tmp_path, tables, out
):
    rows = [bar("2024-01-08 00:01", bar_id=5)]
    stream_clean_bars(
        spark, write_tables(tmp_path / "archive", vendor_bars=rows), str(out)
    )
    with pytest.raises(ValueError, match="different backfill"):
        stream_clean_bars(spark, tables(vendor_bars=rows), str(out))
    updated_archive_dir = write_tables(
        tmp_path / "archive", vendor_bars=[*rows, bar("2024-01-08 00:00", bar_id=4)]
    )
    with pytest.raises(DataError, match="belongs before"):
        stream_clean_bars(spark, updated_archive_dir, str(out))


@pytest.mark.parametrize(
    ("job", "folder", "table", "period"),
    [
        (stream_minute_bars, "minute_bars", "bars", "hour=2024-01-01T00"),
        (stream_quote_sessions, "quote_sessions", "sessions", "date=2024-01-01"),
    ],
)
def test_late_quote_rewrites_only_its_own_partition(
    spark, tmp_path, out, job, folder, table, period
):
    timestamps = [utc("2024-01-01 00:00") + 720 * i * MINUTE for i in range(8)]
    archive = [
        make_quote(ts, pair=pair)
        for ts in timestamps
        for pair in ("AAABBB", "CCCDDD", "EEEFFF")
    ]

    def ingest_and_list_partitions(messages):
        result_df = job(
            spark,
            write_tables(tmp_path / "archive", fx_quotes=messages),
            str(out),
            batches=1,
        )
        assert sum(n for (n,) in collect_tuples(result_df.select("n_quotes"))) == len(
            messages
        )
        return Snapshot(spark, f"{out}/{folder}").partitions(table)

    before = ingest_and_list_partitions(archive)
    after = ingest_and_list_partitions([*archive, make_quote("2024-01-01 00:02")])
    (rewritten,) = [name for name in after if after[name] != before[name]]
    assert rewritten.startswith(period)
    assert sum(name.startswith(period) for name in after) > 1


def test_compaction_limits_files_read_per_batch(spark, tables, out):
    data_dir = tables(
        fx_quotes=[make_quote(f"2024-01-08 00:00:0{second}") for second in range(4)]
    )
    with mock.patch.object(quotes, "MAX_WRITES_PER_PARTITION", 2):
        assert collect_tuples(
            stream_minute_bars(spark, data_dir, str(out), batches=4).select("n_quotes")
        ) == [(4,)]
    snapshot = Snapshot(spark, f"{out}/minute_bars")
    assert [
        len(writes)
        for table in ("seen", "bars")
        for writes in snapshot.partitions(table).values()
    ] == [2, 1]
    assert snapshot.read("seen").count() == 4


def test_hours_and_pairs_are_written_to_one_file_per_date(spark, tables, out):
    timestamps = [utc("2024-01-08 00:00") + 60 * hour * MINUTE for hour in range(48)]
    data_dir = tables(
        fx_quotes=[
            make_quote(ts, pair=pair)
            for ts in timestamps
            for pair in ("AAABBB", "CCCDDD", "EEEFFF")
        ]
    )
    assert stream_minute_bars(spark, data_dir, str(out), batches=1).count() == 144
    assert [
        len(list_visible_files(out / "minute_bars" / table))
        for table in ("seen", "bars")
    ] == [2, 2]


@pytest.mark.parametrize(("copies", "n_shuffles"), [(2, 1), (40, 2)])
def test_quotes_are_shuffled_once_unless_duplicates_exceed_block_limit(
    spark, tables, out, configure, copies, n_shuffles
):
    messages = [
        make_quote(at_minute(0), seq=seq) for seq in [*range(20), *[0] * copies]
    ]
    configure(ROWS_PER_TASK_SETTING, "2")
    with (
        mock.patch.object(quotes, "MAX_MESSAGES_PER_BLOCK", 50, create=True),
        mock.patch.object(
            quotes, "materialize", wraps=quotes.materialize
        ) as materialize_spy,
        mock.patch.object(
            quotes, "merge_partial_bars", wraps=quotes.merge_partial_bars
        ) as merge_spy,
    ):
        bars_df = stream_minute_bars(
            spark, tables(fx_quotes=messages), str(out), batches=1
        )
    assert collect_tuples(bars_df.select("volume", "n_quotes")) == [(20.0, 20)]
    assert Snapshot(spark, f"{out}/minute_bars").read("seen").count() == 20

    plans = "".join(
        get_executed_plan(call.args[0])
        for call in [*materialize_spy.call_args_list, *merge_spy.call_args_list]
    )
    assert plans.count("- Exchange ") == n_shuffles
    assert re.search(
        rf"hashpartitioning\(pair#\d+, side#\d+, .*seq.*, {len(messages) // 2}\)", plans
    )


def test_cross_batch_deduplication_keeps_out_of_order_and_null_seq_quotes(
    spark, tables, tmp_path, out
):
    landing_dir = str(tmp_path / "landing")

    def ingest_and_read_bars(*messages):
        read_table(spark, tables(fx_quotes=messages), "fx_quotes").write.parquet(
            landing_dir, "append"
        )
        writer = maintain_minute_bars(
            read_landing_stream(spark, landing_dir, "fx_quotes"), str(out)
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        return collect_tuples(
            finalize_bars(Snapshot(spark, str(out)).read("bars")).select(
                "high", "close", "volume", "n_quotes"
            )
        )

    invalid = [
        make_quote(None, seq=2),
        make_quote(at_minute(0), None, seq=2),
        make_quote(at_minute(0), pair=None, seq=2),
        make_quote(at_minute(0), side=None),
    ]
    first = make_quote(at_minute(0), 1.0, seq=1)
    fifth = make_quote(at_minute(0), 5.0, seq=5, size=None)
    assert ingest_and_read_bars(*invalid) == []
    assert ingest_and_read_bars(first, first, fifth, {**first, "price": 7.0}) == [
        (7.0, 5.0, 1.0, 2)
    ]

    out_of_order, sixth, null_seq = (
        make_quote(at_minute(0), 6.0, seq=seq) for seq in (3, 6, None)
    )
    next_batch = [
        first,
        {**fifth, "price": 9.0},
        out_of_order,
        out_of_order,
        sixth,
        sixth,
        null_seq,
    ]
    assert ingest_and_read_bars(*next_batch) == [(7.0, 6.0, 4.0, 5)]
    assert ingest_and_read_bars(out_of_order, sixth) == [(7.0, 6.0, 4.0, 5)]
