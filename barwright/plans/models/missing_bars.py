"""Predict the probability that a trading minute has no bar."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    lag,
    least,
    lit,
    log2,
    when,
)

from barwright.functions import clock
from barwright.operators.bars import deduplicate_bars
from barwright.operators.grid import align
from barwright.operators.sliding import block_window, split_into_blocks
from barwright.plans.models.evaluation import (
    fit_and_predict,
    is_training,
    write_error_report,
)
from barwright.session import materialize, resolve_output_folder
from barwright.sources.tables import read_table

# Window sizes, in trading minutes, for the gap count features.
LOOKBACK_WINDOWS = (30, 240)


def _log2_bucket(count: Column) -> Column:
    """Bucket ``count`` on a log2 scale, with zero in bucket 0."""
    return ceil(log2(count + 1))


def build_trading_minute_features(bars: DataFrame) -> DataFrame:
    """Build bucketed ``inputs`` for each grid minute in trading hours, using only data known before that minute.

    The features are the hour of day, the current gap length and the number of gaps started in each lookback window.
    """
    minutes = (
        align(bars)
        .filter(clock.is_trading_minute(clock.epoch_minute("ts")))
        .select("pair", "ts", "missing_bar")
    )
    blocks = split_into_blocks(
        materialize(minutes).withColumn("day", clock.day_number("ts")),
        before=max(LOOKBACK_WINDOWS),
    )

    is_missing = col("missing_bar")
    row_no = col("row_no")
    preceding_window = block_window().rowsBetween(Window.unboundedPreceding, -1)
    last_observed_row = coalesce(
        F.max(when(~is_missing, row_no)).over(preceding_window), lit(0)
    )
    gap_count = count_if(is_missing & (col("gap_so_far") == 0)).over(preceding_window)
    recent_gaps = [
        col("gaps_begun") - lag("gaps_begun", lookback, 0).over(block_window())
        for lookback in LOOKBACK_WINDOWS
    ]
    features = [
        clock.hour_of_day(clock.epoch_minute("ts")),
        *map(_log2_bucket, [col("gap_so_far"), *recent_gaps]),
    ]
    return (
        blocks.withColumn(
            "gap_so_far",
            least(row_no - 1 - last_observed_row, lit(max(LOOKBACK_WINDOWS))),
        )
        .withColumn("gaps_begun", gap_count)
        .withColumn("inputs", array(*features))
        .filter(~col("borrowed"))
        .select(
            "pair", "ts", "missing_bar", "inputs", is_training().alias("is_training")
        )
    )


def missing_bar_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict missing trading minutes, and score the last 30% of every pair.

    A missing minute with a low ``probability`` is unexpected and worth investigating. The features have low
    cardinality, so the training set is aggregated into a small weighted table before fitting a regression
    tree. Writes the ``model`` to ``<out_dir>/missing_bars``, along with a ``report`` comparing its error
    to a baseline that always predicts the overall missing rate.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/missing_bars"
    examples = materialize(
        build_trading_minute_features(
            deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
        )
    )
    label = col("missing_bar").cast("double")
    train_counts = materialize(
        examples.filter("is_training").groupBy("inputs", label.alias("label")).count()
    )

    tree = DecisionTreeRegressor(
        weightCol="count", maxDepth=5, minWeightFractionPerNode=0.002, seed=0
    )
    predictions = fit_and_predict(
        tree, train_counts, examples.filter(~col("is_training")), f"{folder}/model"
    )
    risks = predictions.select(
        "pair", "ts", "missing_bar", col("prediction").alias("probability")
    )

    missing_rate = (
        train_counts.agg(F.sum(col("label") * col("count")) / F.sum("count")).first()[0]
        or 0.0
    )
    errors = [
        (prediction - label) ** 2
        for prediction in (col("probability"), lit(missing_rate))
    ]
    write_error_report(risks, f"{folder}/report", "mean_squared_error", *errors)
    return risks
