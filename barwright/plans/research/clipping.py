"""Compute outlier bounds for returns by iterative sigma clipping.

Clipping often takes ten or more iterations, each of which would need a full scan. Instead, one scan
aggregates a pair's remaining returns into a bounded-size histogram with the exact moments, minimum
and maximum of every bin. Iterations then run on the histogram, and are exact as long as they remove
whole bins. A pair's returns are rescanned only when a bound falls inside a bin.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, try_divide, var_pop

from barwright.operators.bars import minute_returns, priced_bars
from barwright.operators.joins import lookup_join
from barwright.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)
from barwright.sources.tables import read_table

register_module_by_value(__name__)

BINS_PER_SIDE = 16_384
PROGRESS_COLUMNS = ["pair", "n_returns", "n_rounds", "lowest", "highest"]
STATE_SCHEMA = (
    "pair STRING, n_returns BIGINT, n_rounds INT, lowest DOUBLE, highest DOUBLE, "
    "n_kept BIGINT, mean DOUBLE, sigma DOUBLE, settled BOOLEAN"
)


def _clip_histogram(bins: pd.DataFrame, deviations: float) -> pd.DataFrame:
    """Sigma-clip one pair's histogram until it converges (``settled``) or a bound falls inside a bin."""
    state = bins.iloc[0][PROGRESS_COLUMNS].to_dict()
    bin_count, bin_mean, bin_variance, bin_min, bin_max = (
        bins[["n", "mean", "variance", "smallest", "largest"]].to_numpy().T
    )
    keep_mask = np.ones(len(bins), dtype=bool)
    while True:
        min_value = bin_min[keep_mask].min()
        max_value = bin_max[keep_mask].max()
        mean, sigma = min_value, 0.0
        if min_value < max_value:
            mean = np.average(bin_mean[keep_mask], weights=bin_count[keep_mask])
            sigma = np.sqrt(
                np.average(
                    bin_variance[keep_mask] + (bin_mean[keep_mask] - mean) ** 2,
                    weights=bin_count[keep_mask],
                )
            )
        lower = mean - deviations * sigma
        upper = mean + deviations * sigma
        converged = lower <= min_value and max_value <= upper
        state.update(
            lowest=max(min_value, lower),
            highest=min(max_value, upper),
            n_kept=int(bin_count[keep_mask].sum()),
        )
        state.update(
            n_rounds=state["n_rounds"] + (not converged),
            mean=mean,
            sigma=sigma,
            settled=converged,
        )

        keep_mask &= (bin_max >= lower) & (bin_min <= upper)
        needs_rescan = (keep_mask & ((bin_min < lower) | (bin_max > upper))).any()
        if converged or needs_rescan:
            return pd.DataFrame([state])


def _build_histograms(
    returns: DataFrame, states: DataFrame, bins_per_side: int
) -> DataFrame:
    """Bin the remaining returns of each pair in ``states``, using narrower bins towards the bounds."""
    value = col("log_return")
    lower = col("lowest")
    upper = col("highest")
    scaled_value = try_divide(2 * value - lower - upper, upper - lower)
    return (
        lookup_join(
            returns, states.select(*PROGRESS_COLUMNS), ["pair"], salt_by="minute"
        )
        .where(value.between(lower, upper))
        .groupBy(
            *PROGRESS_COLUMNS,
            floor(bins_per_side * scaled_value * F.abs(scaled_value)).alias("bin"),
        )
        .agg(
            count("*").alias("n"),
            avg(value).alias("mean"),
            var_pop(value).alias("variance"),
            F.min(value).alias("smallest"),
            F.max(value).alias("largest"),
        )
    )


def sigma_clip(
    returns: DataFrame, deviations: float, bins_per_side: int = BINS_PER_SIDE
) -> DataFrame:
    """Per pair, drop returns more than ``deviations`` standard deviations from the mean until convergence."""
    if deviations <= 1:
        raise ValueError("deviations must exceed 1, or every return could be removed")
    returns = materialize(returns.select("pair", "minute", "log_return"))
    pending_states = materialize(
        returns.groupBy("pair").agg(
            count("*").alias("n_returns"),
            lit(0).alias("n_rounds"),
            F.min("log_return").alias("lowest"),
            F.max("log_return").alias("highest"),
        )
    )
    converged_states = []
    while not converged_states or not pending_states.isEmpty():
        histograms = _build_histograms(returns, pending_states, bins_per_side)
        by_pair = histograms.repartition(
            get_shuffle_partitions(returns.sparkSession), "pair"
        ).groupBy("pair")
        states = materialize(
            by_pair.applyInPandas(
                lambda bins: _clip_histogram(bins, deviations), STATE_SCHEMA
            )
        )
        converged_states.append(states.where("settled"))
        pending_states = states.where(~col("settled"))

    half_width = deviations * col("sigma")
    return reduce(DataFrame.union, converged_states).select(
        "pair",
        "n_returns",
        "n_kept",
        "n_rounds",
        "sigma",
        (col("mean") - half_width).alias("lower_limit"),
        (col("mean") + half_width).alias("upper_limit"),
    )


def sigma_clipped_returns(
    spark: SparkSession, data_dir: str, *, deviations: float = 4.0
) -> DataFrame:
    """Compute bounds on each pair's one-minute returns that are robust to the outliers they should detect.

    ``n_rounds`` counts the clipping iterations that removed at least one return.
    """
    return sigma_clip(
        minute_returns(priced_bars(read_table(spark, data_dir, "vendor_bars"))),
        deviations,
    )
