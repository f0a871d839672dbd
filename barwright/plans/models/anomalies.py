"""Anomaly scoring for vendor bars."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count_if,
    equal_null,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    log1p,
    log2,
    min_by,
    percentile_approx,
    size,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import (
    BASIS_POINTS,
    PRICES,
    is_finite,
    is_price,
    true_condition_names,
    range_bps,
    sum_of,
    valid_volume_or_null,
)
from barwright.functions.naming import base_currency, quote_currency
from barwright.operators.bars import BAR_KEY, has_valid_prices
from barwright.operators.joins import lookup_join, salted_join
from barwright.operators.ordered import (
    running_last,
    with_id_chunks,
    with_running_aggregates,
)
from barwright.plans.quality.rules import bar_quality_rules
from barwright.session import (
    resolve_output_folder,
    materialize_as_parquet,
    estimate_shuffle_partitions,
)
from barwright.sources.tables import (
    read_table,
    save_parquet,
    create_small_table,
    write_table,
)

FEATURES = ("price_move", "price_range", "traded_volume", "peer_gap")
MINUTE_KEY = ["pair", "minute"]
DAY_KEY = ["pair", "day"]
# The distance between the 10th and 90th percentile of a normal distribution, in standard deviations.
NORMAL_DECILE_RANGE = 2.563
MIN_SCALE = 0.05
# Values beyond these limits are outliers and are clipped so that they don't distort the model.
MAX_PEER_RETURN, MAX_TRAINING_SCORE = 0.002, 4.0
RIDGE_PENALTY = 0.05
# A Student's t-distribution with few degrees of freedom accounts for the heavy tails of market data.
DEGREES_OF_FREEDOM = 4


def _build_price_timeline(raw: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per pair and observed minute, with its first valid ``prices`` and lagged values.

    ``previous`` and ``second_previous`` are the last two preceding minutes with prices, with no lookback limit.
    ``run`` is the first minute of the current run of unchanged OHLC prices.
    """

    def get_first_valid_prices(bars: DataFrame, *keys: str) -> DataFrame:
        prices = [min_by(name, "arrival").alias(name) for name in PRICES]
        return bars.groupBy(*keys).agg(F.min("arrival").alias("arrival"), *prices)

    timestamped_bars = raw.filter(isnotnull("minute")).withColumn(
        "arrival", when(has_valid_prices(), col("bar_id"))
    )
    # Pre-aggregate by chunk so that heavily duplicated bars don't skew the shuffle by day.
    chunk_key = [*MINUTE_KEY, "chunk"]
    chunk_prices = get_first_valid_prices(
        with_id_chunks(timestamped_bars, "bar_id").repartition(
            num_partitions, *chunk_key
        ),
        *chunk_key,
    )
    with_day = chunk_prices.withColumn(
        "day", clock.floor_div(col("minute"), clock.MINUTES_PER_DAY)
    )
    minutes = get_first_valid_prices(
        with_day.repartition(num_partitions, *DAY_KEY), *DAY_KEY, "minute"
    )
    minutes = minutes.select(
        *DAY_KEY, "minute", when(isnotnull("arrival"), struct(*PRICES)).alias("prices")
    )

    has_prices = isnotnull("prices")
    current = when(has_prices, struct("minute", "prices"))
    changed_at = when(
        has_prices & ~equal_null("prices", "previous.prices"), col("minute")
    )
    timeline = with_running_aggregates(
        minutes, ["pair"], "day", "minute", previous=running_last(current)
    )
    running_aggs = {
        "second_previous": running_last(when(has_prices, col("previous"))),
        "run": running_last(changed_at),
    }
    timeline = with_running_aggregates(
        materialize_as_parquet(timeline).repartition(num_partitions, *DAY_KEY),
        ["pair"],
        "day",
        "minute",
        **running_aggs,
    )
    return materialize_as_parquet(
        timeline.withColumn("run", when(has_prices, coalesce(changed_at, "run")))
    )


def _scaled_log_return(close: Column, lag_column: str) -> Column:
    """Compute the log return since the minute in ``lag_column``, scaled to one minute assuming a random walk."""
    return (ln(close) - ln(f"{lag_column}.prices.close")) / sqrt(
        col("minute") - col(f"{lag_column}.minute")
    )


def _compute_peer_returns(timeline: DataFrame, num_partitions: int) -> DataFrame:
    """Compute ``peer_return``: the mean one-minute return of other pairs sharing a currency, in this pair's direction."""
    log_return = _scaled_log_return(col("prices.close"), "previous")
    clipped_return = greatest(
        lit(-MAX_PEER_RETURN), least(log_return, lit(MAX_PEER_RETURN))
    )
    returns = timeline.filter(col("previous.minute") == col("minute") - 1).select(
        *MINUTE_KEY, clipped_return.alias("own")
    )
    legs = stack(lit(2), base_currency("pair"), lit(1), quote_currency("pair"), lit(-1))
    sign = col("sign")
    currency_window = Window.partitionBy("minute", "currency")
    totals = {
        "gain": F.sum(sign * col("own")).over(currency_window),
        "pairs": F.count("*").over(currency_window),
    }
    peer_return = try_divide(
        F.sum(sign * col("gain")) - 2 * first("own"), F.sum("pairs") - 2
    )
    # Each minute has at most one row per pair, so one shuffle by minute covers both the window and the aggregation.
    return (
        returns.repartition(num_partitions, "minute")
        .select("*", legs.alias("currency", "sign"))
        .withColumns(totals)
        .groupBy(*MINUTE_KEY)
        .agg(peer_return.alias("peer_return"))
    )


def build_bar_features(raw: DataFrame) -> DataFrame:
    """Compute the features (null where unknown), ``run_length`` and ``broken_rules`` for every raw bar."""
    raw = raw.withColumn("minute", clock.epoch_minute("ts"))
    num_partitions = estimate_shuffle_partitions(raw.sparkSession, raw.count())
    timeline = _build_price_timeline(raw, num_partitions)
    repeats = timeline.filter(col("run") < col("minute"))
    runs = repeats.groupBy("pair", "run").agg((F.count("*") + 1).alias("run_length"))
    context = lookup_join(
        timeline,
        materialize_as_parquet(runs),
        ["pair", "run"],
        "left",
        salt_by="minute",
        width=num_partitions,
    )
    peer_returns = _compute_peer_returns(timeline, num_partitions).repartition(
        num_partitions, *MINUTE_KEY
    )
    context = context.repartition(num_partitions, *MINUTE_KEY).join(
        peer_returns.hint("merge"), MINUTE_KEY, "left"
    )

    close = when(is_price(col("close")), col("close"))
    one_step_return = _scaled_log_return(close, "previous")
    two_step_return = _scaled_log_return(close, "second_previous")
    # Don't treat the reversion after a spike as a separate anomaly.
    is_rebound = (F.abs(one_step_return) > MAX_PEER_RETURN) & (
        F.abs(two_step_return) < F.abs(one_step_return) / 2
    )
    log_return = when(is_rebound, two_step_return).otherwise(one_step_return)
    features = {
        "price_move": BASIS_POINTS * log_return,
        "price_range": when(col("close") > 0, log1p(range_bps())),
        "traded_volume": log1p(valid_volume_or_null()),
        "peer_gap": BASIS_POINTS * (log_return - col("peer_return")),
    }
    run_length = coalesce(
        when(struct(*PRICES) == col("prices"), col("run_length")), lit(1)
    )
    return salted_join(
        raw, context, MINUTE_KEY, "left", salt_by="bar_id", width=num_partitions
    ).select(
        "bar_id",
        *BAR_KEY,
        *[
            when(is_finite(value), value).alias(name)
            for name, value in features.items()
        ],
        run_length.alias("run_length"),
        true_condition_names(**bar_quality_rules()).alias("broken_rules"),
    )


def _compute_pair_baselines(features: DataFrame) -> DataFrame:
    """Compute each feature's ``centre`` and ``scale`` per pair, using quantiles for robustness to outliers.

    ``repeat_surprise`` is the negative log-probability that new prices are repeated by the pair's next bar.
    """

    def compute_baseline(name: str) -> Column:
        deciles = percentile_approx(
            when(size("broken_rules") == 0, col(name)), [0.1, 0.5, 0.9]
        )
        scale = greatest(
            (deciles[2] - deciles[0]) / NORMAL_DECILE_RANGE, lit(MIN_SCALE)
        )
        return struct(deciles[1].alias("centre"), scale.alias("scale")).alias(
            f"{name}_norm"
        )

    n_runs = F.sum(1 / col("run_length"))
    repeat_rate = (n_runs - count_if(col("run_length") == 1) + 1) / (n_runs + 2)
    return features.groupBy("pair").agg(
        *map(compute_baseline, FEATURES), (-ln(repeat_rate)).alias("repeat_surprise")
    )


class MarketModel(NamedTuple):
    """A whitening matrix for the standardized features and the negative log-probability of violating each rule."""

    whitening: list[list[float]]
    rule_surprise: dict[str, float]

    def feature_score(self) -> Column:
        """Return the negative log-likelihood of the bar's features, relative to the distribution's mode."""
        components = [
            sum_of(*[weight * col(name) for weight, name in zip(row, FEATURES)])
            for row in self.whitening
        ]
        return _negative_log_likelihood(
            sum_of(*[component * component for component in components])
        )

    def rule_score(self) -> Column:
        """Sum the negative log-probabilities of the bar's rule violations."""
        violations = {
            rule: array_contains("broken_rules", rule).cast("int")
            for rule in self.rule_surprise
        }
        return sum_of(
            *[
                surprisal * violations[rule]
                for rule, surprisal in self.rule_surprise.items()
            ]
        )


def _negative_log_likelihood(squared_distance: Column) -> Column:
    return (
        (DEGREES_OF_FREEDOM + len(FEATURES))
        / 2
        * log1p(squared_distance / DEGREES_OF_FREEDOM)
    )


def _fit_market_model(standardized: DataFrame) -> MarketModel:
    clipped = [
        greatest(lit(-MAX_TRAINING_SCORE), least(name, lit(MAX_TRAINING_SCORE)))
        for name in FEATURES
    ]
    mean_products = array(
        *[coalesce(avg(x * y), lit(0.0)) for x in clipped for y in clipped]
    )
    violation_aggs = struct(
        *[
            count_if(array_contains("broken_rules", rule)).alias(rule)
            for rule in bar_quality_rules()
        ]
    )
    n_bars, moments, violation_counts = standardized.agg(
        F.count("*"), mean_products, violation_aggs
    ).first()

    covariance = np.reshape(moments, (len(FEATURES), -1)) + RIDGE_PENALTY * np.eye(
        len(FEATURES)
    )
    return MarketModel(
        whitening=np.linalg.inv(np.linalg.cholesky(covariance)).tolist(),
        rule_surprise={
            rule: -math.log((count + 1) / (n_bars + 2))
            for rule, count in violation_counts.asDict().items()
        },
    )


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every bar, including revisions and bars without a timestamp, to rank anomalies for review.

    The return since the previous close, range, volume and deviation from related pairs are standardized
    against the pair's baseline. Each rule violation adds to the score according to its rarity, as does
    each doubling in length of the bar's run of stale prices. ``score`` is the combined negative
    log-likelihood: about 2 for a typical bar and over 10 for a suspicious one. ``main_factor``
    names the largest contributor. The model is saved to ``<out_dir>/anomalies``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/anomalies"
    features = materialize_as_parquet(
        build_bar_features(read_table(spark, data_dir, "vendor_bars"))
    )
    baselines = write_table(_compute_pair_baselines(features), f"{folder}/pair_norms")
    z_scores = {
        name: (col(name) - col(f"{name}_norm.centre")) / col(f"{name}_norm.scale")
        for name in FEATURES
    }
    standardized = (
        lookup_join(features, baselines, ["pair"], salt_by="bar_id")
        .withColumns(z_scores)
        .fillna(0.0, list(FEATURES))
    )

    model = _fit_market_model(standardized)
    schema = "features ARRAY<STRING>, whitening ARRAY<ARRAY<DOUBLE>>, rule_surprise MAP<STRING, DOUBLE>"
    save_parquet(
        create_small_table(spark, [(FEATURES, *model)], schema),
        f"{folder}/market_model",
    )

    event_scores = {
        "broken_rule": model.rule_score(),
        "frozen_prices": col("repeat_surprise") * log2("run_length"),
    }
    factors = {
        name: _negative_log_likelihood(col(name) ** 2) for name in FEATURES
    } | event_scores
    main_factor = greatest(
        *[
            struct(value.alias("size"), lit(name).alias("name"))
            for name, value in factors.items()
        ]
    )
    score = sum_of(model.feature_score(), *event_scores.values())
    return standardized.select(
        "bar_id",
        *BAR_KEY,
        score.alias("score"),
        main_factor["name"].alias("main_factor"),
    )
