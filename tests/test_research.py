"""Compare jobs that are hard to express in SQL with Python reference implementations over each pair's full history."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest

from barwright.operators.bars import minute_returns, priced_bars
from barwright.plans.research.clipping import sigma_clip, sigma_clipped_returns
from barwright.plans.research.correlations import compute_correlations
from barwright.plans.research.cross_rates import currency_conversion_routes
from barwright.plans.research.indicators import exponential_indicators
from barwright.plans.research.returns import approx_return_quantiles
from barwright.plans.research.spreads import compute_hourly_spreads
from barwright.plans.research.swings import price_swings
from barwright.session import ROWS_PER_TASK_SETTING
from barwright.sources.tables import read_table
from barwright.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.tables import MINUTE, bar, make_quote, collect_records, collect_tuples, utc


def query_rows_by_pair(statement_name, data_dir):
    """Run a SQL statement and return its rows grouped by pair, sorted by pair and timestamp."""
    rows_by_pair = defaultdict(list)
    for row in (
        run_sql(load_statement(statement_name), data_dir)
        .sort_by([("pair", "ascending"), ("ts", "ascending")])
        .to_pylist()
    ):
        rows_by_pair[row["pair"]].append({**row, "ts": utc(row["ts"].isoformat())})
    return rows_by_pair


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(x, rel=1e-9, abs=1e-18) if isinstance(x, float) else x
            for x in expected_row
        )


def test_exponential_indicators_match_the_recurrence(spark, any_dir):
    expected = []
    for pair, bars in query_rows_by_pair("priced_bars", any_dir).items():
        state, prev_close = None, []
        for row in bars:
            true_range_prices = [row["high"], row["low"], *prev_close]
            inputs = (
                row["close"],
                row["close"],
                max(true_range_prices) - min(true_range_prices),
            )
            state = [
                w * x + (1 - w) * s
                for w, x, s in zip((2 / 13, 2 / 27, 1 / 14), inputs, state or inputs)
            ]
            prev_close = [row["close"]]
            expected.append((pair, row["ts"], *state))
    assert_close(
        collect_tuples(exponential_indicators(spark, any_dir), "pair", "ts"), expected
    )


def reference_swings(data_dir, fall=0.999, rise=1.001):
    swings = []
    for pair, (extreme, *rest) in query_rows_by_pair("priced_bars", data_dir).items():
        rising, swing_no = True, 0
        for row in rest:
            close = row["close"]
            extreme_close = extreme["close"]
            if close > extreme_close if rising else close < extreme_close:
                extreme = row
            elif (
                close <= fall * extreme_close
                if rising
                else close >= rise * extreme_close
            ):
                swing_no += 1
                swings.append(
                    (
                        pair,
                        swing_no,
                        "peak" if rising else "trough",
                        extreme["ts"],
                        extreme_close,
                        row["ts"],
                    )
                )
                rising, extreme = not rising, row
    return swings


def test_price_swings_match_single_pass_reference(spark, any_dir):
    assert collect_tuples(
        price_swings(spark, any_dir), "pair", "swing_no"
    ) == reference_swings(any_dir)


@pytest.mark.parametrize(("fall", "rise"), [(0.999, 1.001), (0.9995, 1.003)])
def test_price_swings_carry_state_across_low_volatility_and_sparse_days(
    spark, tables, fall, rise
):
    rng, rows = Random(0), []
    for pair_index in range(24):
        ticks = 10_000
        max_step = rng.choice([1, 3, 12])
        interval_minutes = rng.choice([7, 200, 700, 2000])
        for bar_index in range(400):
            ticks += rng.randint(-max_step, max_step)
            rows.append(
                bar(
                    utc("2024-01-01 00:00") + bar_index * interval_minutes * MINUTE,
                    ticks / 10_000,
                    f"PAIR{pair_index:02d}",
                )
            )
    data_dir = tables(vendor_bars=rows)
    result_df = price_swings(spark, data_dir, fall=fall, rise=rise)
    assert collect_tuples(result_df, "pair", "swing_no") == reference_swings(
        data_dir, fall, rise
    )


def reference_clipping_limits(data_dir):
    limits = []
    for pair, rows in query_rows_by_pair("minute_returns", data_dir).items():
        returns, passes = [row["log_return"] for row in rows], 0
        while True:
            mean, sigma = statistics.mean(returns), statistics.pstdev(returns)
            inliers = [value for value in returns if abs(value - mean) <= 4 * sigma]
            if len(inliers) == len(returns):
                break
            returns, passes = inliers, passes + 1
        limits.append(
            (
                pair,
                len(rows),
                len(returns),
                passes,
                sigma,
                mean - 4 * sigma,
                mean + 4 * sigma,
            )
        )
    return limits


def test_sigma_clipping_matches_iterative_filtering(spark, any_dir):
    assert_close(
        collect_tuples(sigma_clipped_returns(spark, any_dir), "pair"),
        reference_clipping_limits(any_dir),
    )


def test_sigma_clipping_stays_exact_with_a_coarse_histogram(spark, sample_dir):
    returns_df = minute_returns(
        priced_bars(read_table(spark, sample_dir, "vendor_bars"))
    )
    assert_close(
        collect_tuples(sigma_clip(returns_df, 4.0, bins_per_side=2), "pair"),
        reference_clipping_limits(sample_dir),
    )


def test_correlations_match_sql_when_base_currency_is_split_into_tiles(spark, tables):
    rng = Random(0)
    pairs = [
        *[f"AAA{letter * 3}" for letter in "BCDEFGH"],
        "ZOLVAR",
        "ZOLAAA",
        "ZOLBBB",
        "ZOLCCC",
        "ZZZAAA",
    ]
    timestamps = [utc("2024-01-08 23:20") + i * MINUTE for i in range(80)]
    rows = [
        bar(ts, 1 + rng.random() / 500, pair)
        for pair in pairs
        for ts in timestamps
        if rng.random() < 0.9
    ]
    data_dir = tables(vendor_bars=rows)
    returns_df = minute_returns(priced_bars(read_table(spark, data_dir, "vendor_bars")))
    result_df = compute_correlations(
        returns_df, "ZOLVAR", min_minutes=30, pairs_per_tile=2
    )
    assert_same_rows(
        result_df, run_sql(load_statement("return_correlations"), data_dir)
    )


def reference_routes(data_dir):
    closes = {
        pair: rows[-1]["close"]
        for pair, rows in query_rows_by_pair("priced_bars", data_dir).items()
    }
    pairs = [
        p
        for p in closes
        if len(p) == 6
        and p.isascii()
        and p.isalpha()
        and p.isupper()
        and p[:3] != p[3:]
    ]
    rates = {(p[3:], p[:3]): 1 / closes[p] for p in pairs} | {
        (p[:3], p[3:]): closes[p] for p in pairs
    }
    routes = {"VAR": (0, None, 1.0)}
    for hops in range(len(rates)):
        for (currency, neighbour), rate in sorted(rates.items()):
            if neighbour in routes and routes[neighbour][0] == hops:
                routes.setdefault(
                    currency, (hops + 1, neighbour, rate * routes[neighbour][2])
                )
    return [
        (currency, *routes.get(currency, [None] * 3))
        for currency in sorted({base for base, _ in rates})
    ]


def test_conversion_routes_match_breadth_first_search(spark, any_dir):
    assert_close(
        collect_tuples(currency_conversion_routes(spark, any_dir), "currency"),
        reference_routes(any_dir),
    )


def test_conversion_routes_follow_long_chains_and_break_ties_by_name(spark, tables):
    chain = ["VAR", *[f"CH{letter}" for letter in "ZYXWVUTSR"]]
    pairs = [
        a + b if i % 2 else b + a for i, (a, b) in enumerate(zip(chain, chain[1:]))
    ]
    pairs += ["CHRBBB", "AAACHR", "TOPBBB", "AAATOP", "TOPAAA", "FAROFF"]
    data_dir = tables(
        vendor_bars=[
            bar("2024-01-08 00:00", 1 + i / 7, pair) for i, pair in enumerate(pairs)
        ]
    )
    actual = collect_tuples(currency_conversion_routes(spark, data_dir), "currency")
    assert_close(actual, reference_routes(data_dir))
    assert ("TOP", 11, "AAA") in [route[:3] for route in actual]


def test_return_quantiles_are_observed_values_within_rank_error_bound(spark, any_dir):
    returns = query_rows_by_pair("minute_returns", any_dir)
    groups = {
        pair: sorted(row["log_return"] for row in rows)
        for pair, rows in returns.items()
    }
    if groups:
        groups["*"] = sorted(value for values in groups.values() for value in values)
    actual = collect_records(approx_return_quantiles(spark, any_dir))

    assert len(actual) == 7 * len(groups)
    for row in actual:
        values, estimate = groups[row["pair"]], row["estimate"]
        tolerance = 2 * math.ulp(estimate)
        ranks = range(
            bisect_left(values, estimate - tolerance) + 1,
            bisect_right(values, estimate + tolerance) + 1,
        )
        assert (row["grain"], row["n_returns"]) == (
            "all" if row["pair"] == "*" else "pair",
            len(values),
        )
        assert (
            min(abs(rank - len(values) * row["permille"] / 1000) for rank in ranks)
            <= len(values) / 2000 + 1
        )


@pytest.mark.parametrize("max_quotes", [0, 90])
def test_spreads_match_sql_when_skewed_hours_are_split(spark, awkward_dir, max_quotes):
    result_df = compute_hourly_spreads(
        read_table(spark, awkward_dir, "fx_quotes"), 60, max_quotes
    )
    assert_same_rows(result_df, run_sql(load_statement("bid_ask_spreads"), awkward_dir))


@pytest.mark.parametrize("n_hours", [60, 120])
def test_partition_count_scales_with_quote_count(spark, tables, configure, n_hours):
    configure(ROWS_PER_TASK_SETTING, "10")
    timestamps = [
        utc("2024-01-08 00:00") + 60 * hour * MINUTE for hour in range(n_hours)
    ]
    data_dir = tables(
        fx_quotes=[
            make_quote(ts, price, side=side)
            for ts in timestamps
            for side, price in (("bid", 1), ("ask", 3))
        ]
    )
    result_df = compute_hourly_spreads(read_table(spark, data_dir, "fx_quotes"), 60)
    assert result_df.rdd.getNumPartitions() == 2 * n_hours // 10
    assert (
        collect_tuples(result_df.select("n_spreads", "median_bps"))
        == [(1, 10_000)] * n_hours
    )
