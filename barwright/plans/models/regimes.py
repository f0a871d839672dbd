"""Cluster hours into market regimes, such as low volatility, high volatility and low liquidity."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    median,
    stddev_pop,
    struct,
)

from barwright.functions import clock
from barwright.functions.measures import range_bps, sum_of
from barwright.operators.bars import priced_bars
from barwright.session import materialize, resolve_output_folder
from barwright.sources.tables import read_table, save_parquet, create_small_table

MIN_BARS = 10
# Run k-means up to MAX_STARTS times while the fraction of unexplained variance exceeds ACCEPTED_RESIDUAL.
MAX_STARTS, ACCEPTED_RESIDUAL = 8, 0.35


def _fit_scaling(
    hourly_stats: DataFrame, features: Mapping[str, Column]
) -> dict[str, tuple[float, float]]:
    """Compute the mean and standard deviation of each feature."""
    moments = hourly_stats.agg(
        *[
            struct(avg(value), stddev_pop(value)).alias(name)
            for name, value in features.items()
        ]
    )
    return {
        name: (mean or 0.0, stddev or 0.0)
        for name, (mean, stddev) in moments.first().asDict().items()
    }


def _fit_centres(points: DataFrame, k: int) -> list[list[float]]:
    """Fit up to ``k`` centres to distinct, weighted ``points`` with k-means, retrying poor fits with new seeds."""
    if len(sample := points.take(k + 1)) <= k:
        return [row.point for row in sample]
    squared_norm = aggregate("point", lit(0.0), lambda acc, x: acc + x * x)
    cost_threshold = (
        ACCEPTED_RESIDUAL * points.agg(F.sum(squared_norm * col("count"))).first()[0]
    )
    vectors = points.withColumn("features", array_to_vector(col("point")))

    results = []
    for seed in range(MAX_STARTS):
        model = KMeans(k=k, weightCol="count", maxIter=300, tol=1e-3, seed=seed).fit(
            vectors
        )
        empty_clusters = k - sum(size > 0 for size in model.summary.clusterSizes)
        results.append(
            (
                empty_clusters,
                model.summary.trainingCost,
                [c.tolist() for c in model.clusterCenters()],
            )
        )
        if not empty_clusters and model.summary.trainingCost <= cost_threshold:
            break
    empty_clusters, cost, centres = min(results)
    if empty_clusters or cost > cost_threshold:
        residual = ACCEPTED_RESIDUAL * cost / cost_threshold
        reason = f"{residual:.0%} of the variance is unexplained, and {empty_clusters} of {k} regimes are empty"
        warnings.warn(
            f"the hours form no tight regimes: after {MAX_STARTS} starts, {reason}",
            stacklevel=3,
        )
    return centres


def nearest_centre(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centre closest to ``point``."""
    distances = array(
        *[
            sum_of(*[(point[axis] - x) ** 2 for axis, x in enumerate(centre)])
            for centre in centres
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def market_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, regimes: int = 4
) -> DataFrame:
    """Cluster every pair's hours by completeness and median price range; regime 0 is the least volatile.

    Hours with fewer than ten priced bars are excluded. The ``scaling`` of the two features and the cluster
    ``centres`` are written to ``<out_dir>/regimes`` so that new hours can be labelled.
    If the best clustering leaves too much variance unexplained or has an empty cluster, it is returned with a warning.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/regimes"
    hourly_stats = materialize(
        priced_bars(read_table(spark, data_dir, "vendor_bars"))
        .groupBy("pair", clock.bucket_start("ts", 60).alias("hour_ts"))
        .agg(count("*").alias("n_bars"), median(range_bps()).alias("range_bps"))
        .filter(col("n_bars") >= MIN_BARS)
    )
    features = {"n_bars": col("n_bars"), "log_range": log1p("range_bps")}
    scaling = _fit_scaling(hourly_stats, features)
    z_scores = [
        (features[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in scaling.items()
    ]
    standardized = hourly_stats.withColumn("point", array(*z_scores))
    centres = _fit_centres(materialize(standardized.groupBy("point").count()), regimes)
    if not centres:
        return hourly_stats.withColumn("regime", lit(0))

    clusters = standardized.groupBy(
        nearest_centre(col("point"), centres).alias("cluster")
    )
    clusters_by_volatility = (
        clusters.agg(avg("range_bps").alias("mean"))
        .orderBy("mean", "cluster")
        .take(regimes)
    )
    centres = [centres[row.cluster] for row in clusters_by_volatility]

    centre_rows = [(regime, *centre) for regime, centre in enumerate(centres)]
    scaling_rows = [(name, *moments) for name, moments in scaling.items()]
    save_parquet(
        create_small_table(
            spark, centre_rows, "regime INT, n_bars DOUBLE, log_range DOUBLE"
        ),
        f"{folder}/centres",
    )
    save_parquet(
        create_small_table(
            spark, scaling_rows, "feature STRING, mean DOUBLE, deviation DOUBLE"
        ),
        f"{folder}/scaling",
    )
    return standardized.select(
        *hourly_stats.columns, nearest_centre(col("point"), centres).alias("regime")
    )
