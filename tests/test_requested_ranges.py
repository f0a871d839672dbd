"""Bar aggregation is limited to the requested time ranges, and every request still gets all of its bars."""

from unittest import mock

import pytest

from barwright.operators.joins import BROADCAST_LIMIT_CONF_KEY
from barwright.plans.extraction import requests
from barwright.plans.extraction.requests import extract_requested_bars
from barwright.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.examples import at_minute
from tests.tables import make_quote, utc


def make_request(minutes, start, end, **overrides):
    time_range = {"start_ts": at_minute(start), "end_ts": at_minute(end)}
    return {
        "pair": "AAABBB",
        "interval_minutes": minutes,
        "side": "bid",
        **time_range,
        **overrides,
    }


def test_quotes_outside_requested_ranges_are_filtered_before_shuffle(spark, tables):
    request_rows = [
        make_request(1, 0, 1),
        make_request(1, 500, 500),
        make_request(5, 0, 0),
        make_request(5, 989, 990),
    ]
    data_dir = tables(
        fx_quotes=[make_quote(at_minute(minute)) for minute in range(1000)],
        extract_requests=request_rows,
    )
    with (
        mock.patch.object(
            requests, "partial_bars", wraps=requests.partial_bars
        ) as partial_bars_spy,
        mock.patch.object(
            requests, "merge_partial_bars", wraps=requests.merge_partial_bars
        ) as merge_spy,
    ):
        assert extract_requested_bars(spark, data_dir).count() == 5
    assert partial_bars_spy.call_args.args[0].count() == 5 + 1 + 5
    assert merge_spy.call_args.args[0].count() == 2 + 1 + 5 + 5


@pytest.mark.parametrize(("ranges_per_key", "broadcast_bytes"), [(16, 10**6), (2, 0)])
def test_edge_case_and_sparse_requests_return_complete_bars(
    spark, tables, configure, ranges_per_key, broadcast_bytes
):
    configure(BROADCAST_LIMIT_CONF_KEY, str(broadcast_bytes))
    quotes = [make_quote(at_minute(i / 2), 1.0 + i % 13, seq=i) for i in range(1200)]
    quotes += [
        *quotes[::7],
        make_quote(None),
        make_quote(at_minute(1), None),
        make_quote(at_minute(1), pair=None),
        make_quote("1969-12-31 23:58:30"),
    ]
    sparse = [make_request(1, i**2, i**2 + 1) for i in range(24)]
    nested = [
        make_request(5, 0, 100),
        make_request(5, 10, 20),
        make_request(5, 30, 40),
        make_request(5, 105, 105),
        make_request(5, 115, 130),
    ]
    unaligned = [
        make_request(7, 0.5, 20.5),
        make_request(15, 1, 14),
        make_request(60, 59.99, 60),
        make_request(60, 180.01, 240),
    ]
    pre_epoch = [
        make_request(minutes, 0, 0, start_ts=utc("1969-12-31 23:57"))
        for minutes in (3, 2**31 - 1)
    ]
    duplicates = [make_request(1, 3, 4, request_id=0)] * 2
    invalid = [
        make_request(0, 0, 9),
        make_request(1, 9, 0),
        *[{**make_request(1, 0, 9), name: None} for name in make_request(1, 0, 9)],
    ]
    data_dir = tables(
        fx_quotes=quotes,
        extract_requests=[
            *sparse,
            *nested,
            *unaligned,
            *pre_epoch,
            *duplicates,
            *invalid,
        ],
    )

    with mock.patch.object(requests, "RANGES_PER_KEY", ranges_per_key, create=True):
        result_df = extract_requested_bars(spark, data_dir)
    expected = run_sql(
        f"FROM ({load_statement('requested_bars')}) WHERE request_id > 0", data_dir
    )
    assert_same_rows(result_df.filter("request_id > 0"), expected)
    assert [row.n_quotes for row in result_df.filter("request_id = 0").collect()] == [
        2
    ] * 4
