"""Tests that the models score exactly the holdout set, outperform their baselines on it and have no look-ahead bias."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array_join

from barwright.plans.models.anomalies import bar_anomaly_scores, build_bar_features
from barwright.plans.models.missing_bars import missing_bar_risk
from barwright.plans.models.regimes import market_regimes
from barwright.plans.models.volatility import volatility_forecast
from barwright.session import ROWS_PER_TASK_SETTING
from barwright.sources.tables import read_table
from barwright.statements import load_statement
from tests.compare import assert_same_rows, run_sql
from tests.tables import MINUTE, bar, collect_records, collect_tuples, utc

START = utc("2024-01-08 00:00")


def split(statement_name, data_dir):
    """Return the training set as a pandas DataFrame and the holdout set as an Arrow table."""
    table = run_sql(load_statement(statement_name), data_dir)
    pdf = table.to_pandas()
    return pdf[~pdf["held_out"]], table.filter(table["held_out"]).drop_columns(
        "held_out"
    )


def test_forecasts_volatility_for_holdout_quarter_hours(
    spark, any_dir, sample_dir, out
):
    train_pdf, holdout = split("quarter_hour_ranges", any_dir)
    result = volatility_forecast(spark, any_dir, str(out)).toArrow()
    assert_same_rows(result.drop_columns("forecast_bps"), holdout)
    result = result.to_pandas()
    assert result["forecast_bps"].between(0, np.inf, inclusive="left").all()

    if any_dir == sample_dir:
        pair_means = (
            result["pair"].map(train_pdf.groupby("pair")["actual_bps"].mean()).fillna(0)
        )
        model_mae, baseline_mae = (
            (prediction - result["actual_bps"]).abs().mean()
            for prediction in (result["forecast_bps"], pair_means)
        )
        assert model_mae <= 0.9 * baseline_mae
        report_df = spark.read.parquet(f"{out}/volatility/report").select(
            "model", "baseline"
        )
        assert collect_tuples(report_df) == [pytest.approx((model_mae, baseline_mae))]
        assert (out / "volatility" / "model").is_dir()


def test_scores_missing_bar_risk_for_holdout_trading_minutes(spark, any_dir, out):
    train_pdf, holdout = split("trading_minutes", any_dir)
    result = missing_bar_risk(spark, any_dir, str(out)).toArrow()
    assert_same_rows(result.drop_columns("probability"), holdout)
    result = result.to_pandas()
    assert result["probability"].between(0, 1).all()

    if len(result):
        predictions = (result["probability"], train_pdf["missing_bar"].mean())
        model_brier, baseline_brier = (
            ((prediction - result["missing_bar"]) ** 2).mean()
            for prediction in predictions
        )
        assert model_brier <= 0.9 * baseline_brier
        report_df = spark.read.parquet(f"{out}/missing_bars/report").select(
            "model", "baseline"
        )
        assert collect_tuples(report_df) == [
            pytest.approx((model_brier, baseline_brier))
        ]


def test_volatility_forecast_has_no_lookahead_bias(spark, tables):
    def compute_forecasts(range_multiplier):
        rng = Random(0)
        ranges = [
            rng.random() / 1000 * (range_multiplier if step >= 540 else 1)
            for step in range(600)
        ]
        data_dir = tables(
            vendor_bars=[
                bar(START + step * MINUTE, high=1 + price_range)
                for step, price_range in enumerate(ranges)
            ]
        )
        return dict(
            collect_tuples(
                volatility_forecast(spark, data_dir).select("block_ts", "forecast_bps")
            )
        )

    baseline = compute_forecasts(1)
    perturbed = compute_forecasts(50)
    for block_ts, forecast in baseline.items():
        assert (perturbed[block_ts] == pytest.approx(forecast, rel=1e-6)) == (
            block_ts <= START + 540 * MINUTE
        )


def test_missing_bar_risk_has_no_lookahead_bias(spark, tables):
    def compute_risks(outage_steps):
        present_steps = [
            step
            for step in range(1000)
            if step % 40 not in (10, 11, 12, 13) and step not in outage_steps
        ]
        data_dir = tables(
            vendor_bars=[bar(START + step * MINUTE) for step in present_steps]
        )
        return dict(
            collect_tuples(
                missing_bar_risk(spark, data_dir).select("ts", "probability")
            )
        )

    baseline = compute_risks([])
    with_outage = compute_risks(range(900, 920))
    outage_start = START + 900 * MINUTE
    assert all(
        with_outage[ts] == risk for ts, risk in baseline.items() if ts <= outage_start
    )
    assert with_outage[outage_start + MINUTE] > baseline[outage_start + MINUTE]


@pytest.mark.parametrize("n_bars", [1, 5, 30])
def test_models_handle_minimal_input(spark, tables, n_bars):
    data_dir = tables(
        vendor_bars=[bar(START + step * MINUTE) for step in range(n_bars)]
    )
    assert collect_tuples(
        volatility_forecast(spark, data_dir).select("forecast_bps")
    ) == [(0.0,)] * (n_bars >= 5)
    assert set(
        collect_tuples(missing_bar_risk(spark, data_dir).select("probability"))
    ) == {(0.0,)}


def test_regimes_are_compact_clusters_ordered_by_volatility(spark, any_dir, out):
    result = market_regimes(spark, any_dir, str(out)).toArrow()
    assert_same_rows(
        result.drop_columns("regime"), run_sql(load_statement("hourly_ranges"), any_dir)
    )
    if not len(result):
        return
    hourly_pdf = result.to_pandas()
    features = np.column_stack(
        [hourly_pdf["n_bars"], np.log1p(hourly_pdf["range_bps"])]
    )
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            standardized[hourly_pdf["regime"] == regime].mean(axis=0)
            for regime in range(4)
        ]
    )

    assert hourly_pdf.groupby("regime")["range_bps"].mean().is_monotonic_increasing
    assert (
        ((standardized[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == hourly_pdf["regime"]
    ).mean() >= 0.98
    assert ((standardized - centroids[hourly_pdf["regime"]]) ** 2).sum() <= 0.4 * (
        standardized**2
    ).sum()
    saved_centroids = np.array(
        collect_tuples(spark.read.parquet(f"{out}/regimes/centres"), "regime")
    )
    assert saved_centroids[:, 1:] == pytest.approx(centroids, abs=0.05)
    scaling = {
        name: moments
        for name, *moments in collect_tuples(
            spark.read.parquet(f"{out}/regimes/scaling")
        )
    }
    assert scaling["n_bars"] == pytest.approx(
        [features[:, 0].mean(), features[:, 0].std()]
    )


@pytest.mark.parametrize(
    "highs", [[1.0, 1.0], [1.0, 1.3, 1.1, 1.1], [1.0] * 40 + [1.001, 1.00101, 1.2]]
)
def test_low_cardinality_input_gets_one_regime_per_distinct_point(spark, tables, highs):
    rows = [
        bar(START + (60 * hour + m) * MINUTE, high=high)
        for hour, high in enumerate(highs)
        for m in range(10)
    ]
    result = collect_records(market_regimes(spark, tables(vendor_bars=rows)), "hour_ts")
    assert [row["regime"] for row in result] == [
        sorted(set(highs)).index(high) for high in highs
    ]


def test_clustering_warns_on_high_unexplained_variance(spark, tables, monkeypatch):
    monkeypatch.setattr("barwright.plans.models.regimes.MAX_STARTS", 1)
    feature_grid = [(n_bars, high) for n_bars in (10, 20) for high in (1.1, 1.2)]
    rows = [
        bar(START + (60 * h + m) * MINUTE, high=high)
        for h, (n, high) in enumerate(feature_grid)
        for m in range(n)
    ]
    with pytest.warns(UserWarning, match="of the variance is unexplained"):
        market_regimes(spark, tables(vendor_bars=rows), regimes=2)


def test_every_bar_gets_a_finite_anomaly_score(spark, any_dir):
    result = bar_anomaly_scores(spark, any_dir).toArrow()
    keys = ["bar_id", "pair", "ts"]
    assert_same_rows(
        result.select(keys), run_sql(load_statement("utc_bars"), any_dir).select(keys)
    )
    assert np.isfinite(result["score"].to_numpy()).all()


def test_injected_anomalies_score_highest_with_correct_main_factor(spark, tables):
    rng = Random(0)
    prices = dict.fromkeys(["AAABBB", "AAACCC", "AAADDD", "AAAEEE", "AAAFFF"], 1.0)
    rows = []
    injected_anomalies = {100: "price_range", 200: "traded_volume", 300: "peer_gap"}
    for step in range(400):
        market_return = 2e-4 if step == 300 else rng.gauss(0, 2e-4)
        for pair in prices:
            anomaly = injected_anomalies.get(step) if pair == "AAABBB" else None
            pair_return = rng.gauss(
                -market_return if anomaly == "peer_gap" else market_return, 4e-5
            )
            price = prices[pair] = prices[pair] * (1 + pair_return)
            half_range = rng.uniform(1e-4, 2e-4) * (
                40 if anomaly == "price_range" else 1
            )
            volume = rng.uniform(50, 100) * (500 if anomaly == "traded_volume" else 1)
            rows.append(
                bar(
                    START + step * MINUTE,
                    price,
                    pair,
                    high=price + half_range,
                    low=price - half_range,
                    volume=volume,
                )
            )

    top_rows = collect_records(
        bar_anomaly_scores(spark, tables(vendor_bars=rows)), "score"
    )[-3:]
    main_factors = {(row["pair"], row["ts"]): row["main_factor"] for row in top_rows}
    assert main_factors == {
        ("AAABBB", START + step * MINUTE): factor
        for step, factor in injected_anomalies.items()
    }


def test_post_gap_spike_revision_spike_and_frozen_prices_rank_in_top_percentile(
    spark, tables
):
    rng, price, rows = Random(1), 1.0, {}

    def make_valid_bar(step, close):
        half_range = close * rng.uniform(1e-4, 2e-4)
        return bar(
            START + step * MINUTE,
            close,
            high=close + half_range,
            low=close - half_range,
            volume=rng.uniform(50, 100),
        )

    for step in range(1000):
        price *= 1 + rng.gauss(0, 2e-4) * (step not in range(601, 606))
        rows[step] = make_valid_bar(step, price)
    del rows[199], rows[201]
    rows[200] = make_valid_bar(200, 10 * rows[200]["close"])
    rows[1000] = make_valid_bar(400, 10 * rows[400]["close"])
    rows |= {step: {**rows[600], "ts": rows[step]["ts"]} for step in range(601, 606)}

    data_dir = tables(
        vendor_bars=[{**row, "bar_id": bar_id} for bar_id, row in rows.items()]
    )
    result = collect_records(bar_anomaly_scores(spark, data_dir), "score")
    injected_anomalies = {200: "price_move", 1000: "price_move"} | dict.fromkeys(
        range(600, 606), "frozen_prices"
    )
    assert {
        row["bar_id"]: row["main_factor"] for row in result[-8:]
    } == injected_anomalies
    assert result[-9]["score"] < 10 < result[-8]["score"]


def test_partition_count_scales_with_rows_without_changing_features(
    spark, tables, configure
):
    pairs = ("AAABBB", "BBBCCC", "AAACCC")
    rows = [
        bar(START + (1400 + step) * MINUTE, 1 + step // 4 / 1000, pair)
        for pair in pairs
        for step in range(80)
    ]
    raw_df = read_table(spark, tables(vendor_bars=rows), "vendor_bars")
    rules_as_text = {"broken_rules": array_join("broken_rules", ",")}
    expected = build_bar_features(raw_df).withColumns(rules_as_text).toArrow()
    assert expected["run_length"].to_pylist() == [4] * len(rows)

    configure(ROWS_PER_TASK_SETTING, "20")
    result_df = build_bar_features(raw_df).withColumns(rules_as_text)
    assert result_df.rdd.getNumPartitions() == len(rows) // 20
    assert_same_rows(result_df, expected)
