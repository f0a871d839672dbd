"""Correlations between the minute returns of related currency pairs.

A self-join on minute would produce one row per minute for every combination of two pairs. Instead, each
pair's returns are packed into one vector per day, and the required sums come from matrix products over tiles
of these vectors. A base currency with many pairs is split into several tiles, so a task holds at most two at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from barwright.functions.naming import base_currency
from barwright.operators.bars import build_day_vectors, minute_returns, priced_bars
from barwright.operators.joins import lookup_join, join_group_summary
from barwright.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)
from barwright.sources.tables import read_table

register_module_by_value(__name__)

PAIRS_PER_TILE = 256
MAIN_PAIR_TILE = -1
# A centred sum of squares below this fraction of the raw sum has lost precision to cancellation and is recomputed.
RECOMPUTE_THRESHOLD = 1e-3

CELL_KEY = ["base", "day", "left_tile", "right_tile"]
CORRELATION_KEY = ["pair_a", "pair_b"]
MOMENT_COLUMNS = ["mean_a", "mean_b", "spread_aa", "spread_bb", "spread_ab"]
MOMENTS_SCHEMA = "pair_a STRING, pair_b STRING, n_minutes BIGINT, " + ", ".join(
    f"{name} DOUBLE" for name in MOMENT_COLUMNS
)


def _compute_cell_moments(cell: pa.Table) -> pa.Table:
    """Compute means and centred sums of products over one day's shared minutes, per pair combination in the cell."""
    cell = cell.sort_by("pair")
    vectors = pc.list_flatten(cell["values"]).to_numpy().reshape(len(cell), -1)
    mask = np.isfinite(vectors).astype(float)
    values = np.nan_to_num(vectors)
    counts = mask @ mask.T
    sums = values @ mask.T
    squares = values**2 @ mask.T
    products = values @ values.T

    tiles = cell["tile"].to_numpy()
    is_diagonal_cell = cell["left_tile"][0] == cell["right_tile"][0]
    a, b = np.nonzero(
        np.triu((counts > 0) & (is_diagonal_cell | (tiles[:, None] != tiles)), k=1)
    )
    n = counts[a, b]
    totals = sums[[a, b], [b, a]]
    raw_sum_sq = squares[[a, b], [b, a]]
    centred_sum_sq = raw_sum_sq - totals**2 / n
    moments = np.vstack(
        [totals / n, centred_sum_sq, products[a, b] - totals.prod(axis=0) / n]
    )
    for idx in np.flatnonzero(
        (centred_sum_sq < RECOMPUTE_THRESHOLD * raw_sum_sq).any(axis=0)
    ):
        moments[:, idx] = _compute_exact_moments(vectors[[a[idx], b[idx]]])
    combinations = {
        "pair_a": cell["pair"].take(a),
        "pair_b": cell["pair"].take(b),
        "n_minutes": n.astype(int),
    }
    return pa.table({**combinations, **dict(zip(MOMENT_COLUMNS, moments))})


def _compute_exact_moments(vectors: np.ndarray) -> list[float]:
    """Compute the moments of two series, shifting each by its first value so that constant series are exact."""
    shared = vectors[:, np.isfinite(vectors).all(axis=0)]
    shifted = shared - shared[:, :1]
    a, b = shifted - shifted.mean(axis=1, keepdims=True)
    return [*(shared[:, 0] + shifted.mean(axis=1)), a @ a, b @ b, a @ b]


def compute_correlations(
    returns: DataFrame,
    main_pair: str,
    min_minutes: int,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Compute Pearson correlations among pairs with the same base currency, and of every pair with ``main_pair``."""
    day_vectors = materialize(build_day_vectors(returns, "log_return"))
    vectors_with_base = day_vectors.withColumn("base", base_currency("pair"))
    tiles = materialize(
        vectors_with_base.groupBy("base", "day")
        .agg(ceil(count("*") / pairs_per_tile).alias("n_tiles"))
        .withColumn("other_tile", explode(sequence(lit(0), col("n_tiles") - 1)))
    )
    tile = pmod(xxhash64("pair"), "n_tiles")
    tiled_vectors = lookup_join(
        vectors_with_base, tiles, ["base", "day"], salt_by="pair"
    ).withColumns(
        {
            "tile": tile,
            "left_tile": least(tile, "other_tile"),
            "right_tile": greatest(tile, "other_tile"),
        }
    )
    # Replicate the main pair to each tile of every other base currency.
    other_base_tiles = tiles.filter(col("base") != main_pair[:3])
    main_pair_replicas = join_group_summary(
        other_base_tiles, day_vectors.filter(col("pair") == main_pair), ["day"]
    ).withColumns(
        {
            "tile": lit(MAIN_PAIR_TILE),
            "left_tile": col("other_tile"),
            "right_tile": col("other_tile"),
        }
    )
    daily_moments = (
        tiled_vectors.unionByName(main_pair_replicas)
        .repartition(get_shuffle_partitions(returns.sparkSession), *CELL_KEY)
        .groupBy(*CELL_KEY)
        .applyInArrow(_compute_cell_moments, MOMENTS_SCHEMA)
        .withColumns(
            {
                mean_col: col(mean_col)
                - F.min(mean_col).over(Window.partitionBy(CORRELATION_KEY))
                for mean_col in MOMENT_COLUMNS[:2]
            }
        )
    )

    def merge_comoments(first: str, second: str) -> Column:
        """Add the within-day and between-day centred sums of products; exactly 0 for a constant series."""
        n = col("n_minutes")
        x = col(f"mean_{first}")
        y = col(f"mean_{second}")
        return F.sum(f"spread_{first}{second}") + (
            F.sum(n * x * y) - F.sum(n * x) * F.sum(n * y) / F.sum(n)
        )

    pearson = try_divide(
        merge_comoments("a", "b"),
        sqrt(merge_comoments("a", "a") * merge_comoments("b", "b")),
    )
    correlation = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    correlations = daily_moments.groupBy(*CORRELATION_KEY).agg(
        F.sum("n_minutes").alias("n_minutes"), correlation.alias("correlation")
    )
    return correlations.filter(col("n_minutes") >= min_minutes)


def return_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    main_pair: str = "ZOLVAR",
    min_minutes: int = 30,
    max_return: float = 0.005,
) -> DataFrame:
    """Correlate minute returns between pairs with the same base currency, and between every pair and ``main_pair``.

    Returns whose absolute value exceeds ``max_return`` are excluded as outliers. Two pairs must share at
    least ``min_minutes`` minutes, and their correlation is null if either return series is constant.
    """
    returns = minute_returns(priced_bars(read_table(spark, data_dir, "vendor_bars")))
    return compute_correlations(
        returns.filter(F.abs("log_return") <= max_return), main_pair, min_minutes
    )
