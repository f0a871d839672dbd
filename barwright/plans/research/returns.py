"""Price return statistics. Only priced bars are used, since gap-filled minutes would understate volatility."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    sqrt,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import change_bps
from barwright.operators.bars import minute_returns, priced_bars
from barwright.sources.tables import read_table

QUANTILE_ACCURACY = 10_000


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per pair and UTC date: the square root of the sum of squared minute log returns."""
    log_return = col("log_return")
    downside_return = least(log_return, lit(0.0))
    return (
        minute_returns(priced_bars(read_table(spark, data_dir, "vendor_bars")))
        .groupBy("pair", clock.epoch_day_to_date(col("day")).alias("bar_date"))
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            sqrt(F.sum(downside_return * downside_return)).alias("downside_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
        )
    )


def approx_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    permilles: Sequence[int] = (1, 10, 50, 500, 950, 990, 999),
) -> DataFrame:
    """Estimate quantiles of one-minute returns per pair and across all pairs (reported as pair ``*``).

    Each estimate is an observed return with a relative rank error of at most 1/10,000.
    Only small mergeable quantile sketches are shuffled, which avoids a full sort of the returns.
    """
    quantiles = percentile_approx(
        "log_return", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    pair_quantiles = (
        minute_returns(priced_bars(read_table(spark, data_dir, "vendor_bars")))
        .rollup("pair")
        .agg(count("*").alias("n_returns"), quantiles.alias("estimates"))
    )
    by_permille = explode(map_from_arrays(lit(list(permilles)), "estimates")).alias(
        "permille", "estimate"
    )
    return pair_quantiles.select("pair", "n_returns", by_permille).select(
        when(isnull("pair"), "all").otherwise("pair").alias("grain"),
        coalesce("pair", lit("*")).alias("pair"),
        "permille",
        "n_returns",
        "estimate",
    )


def weekend_opening_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap from each Friday's last close to the market reopen and to Monday's first open.

    The difference between the two gaps is the Sunday price move, which weekday-only data omits.
    """
    weekday = clock.day_of_week(col("day"))
    nearest_saturday = col("day") + 1 - pmod(weekday - clock.FRIDAY, lit(7))

    def ts_on_days(*weekdays: int) -> Column:
        return when(weekday.isin(*weekdays), col("ts"))

    weekends = (
        priced_bars(read_table(spark, data_dir, "vendor_bars"))
        .filter(weekday.isin(clock.FRIDAY, clock.SUNDAY, clock.MONDAY))
        .groupBy("pair", clock.epoch_day_to_date(nearest_saturday).alias("saturday"))
        .agg(
            max_by("close", ts_on_days(clock.FRIDAY)).alias("friday_close"),
            F.min(ts_on_days(clock.SUNDAY, clock.MONDAY)).alias("reopen_ts"),
            min_by("open", ts_on_days(clock.SUNDAY, clock.MONDAY)).alias("reopen"),
            min_by("open", ts_on_days(clock.MONDAY)).alias("monday_open"),
            count(ts_on_days(clock.SUNDAY)).alias("sunday_bars"),
        )
    )
    return weekends.dropna(subset=["friday_close", "reopen_ts"]).select(
        "pair",
        "saturday",
        "friday_close",
        "reopen_ts",
        change_bps(col("reopen"), col("friday_close")).alias("reopen_gap_bps"),
        change_bps(col("monday_open"), col("friday_close")).alias("monday_gap_bps"),
        "sunday_bars",
    )
