"""Forecast volatility, measured as the median bar range, for the next quarter hour."""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    expm1,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log1p,
    median,
    pmod,
    sin,
)

from barwright.functions import clock
from barwright.functions.measures import range_bps
from barwright.operators.bars import priced_bars
from barwright.operators.joins import lookup_join
from barwright.operators.sliding import block_window, split_into_blocks
from barwright.plans.models.evaluation import (
    fit_and_predict,
    is_training,
    write_error_report,
)
from barwright.session import materialize, resolve_output_folder
from barwright.sources.tables import read_table

QUARTER_MINUTES, MIN_BARS = 15, 5
# Window sizes, in quarter hours, for the moving averages of the log range.
LOOKBACK_WINDOWS = (1, 4, 16, 96)
DAILY_HARMONICS = (1, 2, 3)
# Ranges are modelled on a log scale and capped at this value, far above any realistic range.
MAX_LEVEL = 20.0


def _encode_time_of_day(ts: Column) -> list[Column]:
    angle = (
        2
        * math.pi
        * pmod(clock.epoch_minute(ts), lit(clock.MINUTES_PER_DAY))
        / clock.MINUTES_PER_DAY
    )
    return [
        trig_fn(harmonic * angle)
        for harmonic in DAILY_HARMONICS
        for trig_fn in (sin, cos)
    ]


def build_quarter_hour_features(bars: DataFrame) -> DataFrame:
    """Compute the median range of each quarter hour with enough bars, plus ``inputs`` known before it starts."""
    quarter_hours = (
        bars.groupBy(
            "pair", "day", clock.bucket_start("ts", QUARTER_MINUTES).alias("ts")
        )
        .agg(median(range_bps()).alias("actual_bps"), count("*").alias("n_bars"))
        .filter(col("n_bars") >= MIN_BARS)
        .withColumn("label", least(log1p("actual_bps"), lit(MAX_LEVEL)))
    )
    previous_ts = lag("ts").over(block_window())
    features = [
        *[
            avg("label").over(block_window().rowsBetween(-lookback, -1))
            for lookback in LOOKBACK_WINDOWS
        ],
        *_encode_time_of_day(col("ts")),
        *_encode_time_of_day(col("previous_ts")),
        isnull("previous_ts").cast("double"),
    ]
    return (
        split_into_blocks(materialize(quarter_hours), before=max(LOOKBACK_WINDOWS))
        .withColumn("previous_ts", previous_ts)
        .withColumn("inputs", array(*[coalesce(value, lit(0.0)) for value in features]))
        .filter(~col("borrowed"))
        .select(
            "pair",
            "ts",
            "actual_bps",
            "label",
            "inputs",
            is_training().alias("is_training"),
        )
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to forecast each quarter hour's median bar range, and test it on the last 30% of every pair.

    A single regression across all pairs predicts the log range from its moving averages and the time
    of day. Writes the ``model`` to ``<out_dir>/volatility``, along with a ``report`` comparing its
    error to a baseline that always predicts the pair's training mean.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/volatility"
    examples = materialize(
        build_quarter_hour_features(
            priced_bars(read_table(spark, data_dir, "vendor_bars"))
        )
    )
    train_df = examples.filter("is_training")
    test_df = examples.filter(~col("is_training"))

    predictions = fit_and_predict(
        LinearRegression(regParam=1e-3, solver="normal"),
        train_df,
        test_df,
        f"{folder}/model",
    )
    forecast_bps = expm1(greatest(lit(0.0), least("prediction", lit(MAX_LEVEL))))
    forecasts = predictions.select(
        "pair",
        col("ts").alias("block_ts"),
        "actual_bps",
        forecast_bps.alias("forecast_bps"),
    )

    pair_means = train_df.groupBy("pair").agg(avg("actual_bps").alias("mean_bps"))
    with_baseline = lookup_join(
        forecasts, pair_means, ["pair"], "left", salt_by="block_ts"
    ).fillna({"mean_bps": 0.0})
    errors = [
        F.abs(col(name) - col("actual_bps")) for name in ("forecast_bps", "mean_bps")
    ]
    write_error_report(
        with_baseline, f"{folder}/report", "mean_absolute_error", *errors
    )
    return forecasts
