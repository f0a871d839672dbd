"""Shared forecasting helpers: chronological train/test split, model persistence and error reporting."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from barwright.functions.clock import floor_div
from barwright.sources.tables import save_parquet

TRAINING_TENTHS = 7


def is_training() -> Column:
    """Return whether a numbered row is in the training set, the earliest 70% of its pair's rows."""
    return col("row_no") <= floor_div(TRAINING_TENTHS * col("row_count"), 10)


def fit_and_predict(
    estimator: Estimator, train_df: DataFrame, test_df: DataFrame, model_path: str
) -> DataFrame:
    """Fit ``estimator``, save the model, and add the reloaded model's ``prediction`` to ``test_df``.

    Both DataFrames need an ``inputs`` array column. If ``train_df`` is empty, the prediction is 0.
    """
    if train_df.isEmpty():
        return test_df.withColumn("prediction", lit(0.0))
    features = array_to_vector(col("inputs"))
    model = estimator.fit(train_df.withColumn("features", features))
    model.write().overwrite().save(model_path)
    return (
        type(model)
        .load(model_path)
        .transform(test_df.withColumn("features", features))
        .drop("features")
    )


def write_error_report(
    test_df: DataFrame,
    path: str,
    metric: str,
    model_error: Column,
    baseline_error: Column,
) -> None:
    """Write the mean model error and mean baseline error over the held-out ``test_df``."""
    report = test_df.agg(
        lit(metric).alias("metric"),
        count("*").alias("n_rows"),
        avg(model_error).alias("model"),
        avg(baseline_error).alias("baseline"),
    )
    save_parquet(report, path)
