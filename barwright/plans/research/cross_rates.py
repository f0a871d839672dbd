"""Cross-rate analysis on the currency graph: triangular consistency checks and shortest conversion routes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    stack,
)

from barwright.functions import clock
from barwright.functions.measures import change_bps
from barwright.functions.naming import base_currency, is_currency_pair, quote_currency
from barwright.operators.bars import build_day_vectors, priced_bars
from barwright.operators.joins import lookup_join
from barwright.session import materialize
from barwright.sources.tables import read_table

TRIANGLE_KEY = ["first_leg", "second_leg", "cross_pair"]


def _read_currency_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_bars(
        read_table(spark, data_dir, "vendor_bars").filter(is_currency_pair(col("pair")))
    )


def find_triangles(pairs: DataFrame) -> DataFrame:
    """Find all triangles of ``first_leg`` XY, ``second_leg`` YZ and ``cross_pair`` XZ in the distinct ``pairs``.

    Each cross pair searches for Y only among the neighbours of its lower-degree endpoint, X or Z.
    This avoids a join explosion between pairs that share a high-degree currency.
    """
    edges = pairs.select(
        base_currency("pair").alias("x"), quote_currency("pair").alias("z")
    )
    x_has_lower_degree = count("*").over(Window.partitionBy("x")) <= count("*").over(
        Window.partitionBy("z")
    )
    cross_pairs = edges.withColumn("fewer_at_x", x_has_lower_degree)
    first_legs = edges.withColumnRenamed("z", "y")
    second_legs = edges.withColumnRenamed("x", "y")
    from_x = (
        cross_pairs.filter("fewer_at_x")
        .join(first_legs, "x")
        .join(second_legs, ["y", "z"])
    )
    from_z = (
        cross_pairs.filter(~col("fewer_at_x"))
        .join(second_legs, "z")
        .join(first_legs, ["x", "y"])
    )
    return (
        from_x.unionByName(from_z)
        .select(concat("x", "y"), concat("y", "z"), concat("x", "z"))
        .toDF(*TRIANGLE_KEY)
    )


def triangular_rate_check(
    spark: SparkSession, data_dir: str, *, tolerance_bps: float = 5.0
) -> DataFrame:
    """Compare each quoted cross rate with the rate implied by the product of its two legs, per UTC date.

    ``breaches`` counts the minutes in which they differ by more than ``tolerance_bps``. The three
    pairs are joined as daily arrays rather than as per-minute rows.
    """
    day_vectors = materialize(
        build_day_vectors(_read_currency_bars(spark, data_dir), "close")
    )
    first, second, cross = (
        day_vectors.withColumnsRenamed({"pair": leg, "values": f"{leg}_close"})
        for leg in TRIANGLE_KEY
    )
    triangles = materialize(find_triangles(day_vectors.select("pair").distinct()))
    triangle_days = (
        lookup_join(cross, triangles, ["cross_pair"], salt_by="day")
        .join(first.hint("merge"), ["first_leg", "day"])
        .join(second.hint("merge"), ["second_leg", "day"])
    )
    minute_closes = triangle_days.select(
        *TRIANGLE_KEY,
        "day",
        inline(arrays_zip(*[f"{leg}_close" for leg in TRIANGLE_KEY])),
    )
    deviation_bps = F.abs(
        change_bps(
            col("first_leg_close") * col("second_leg_close"), col("cross_pair_close")
        )
    )
    return (
        minute_closes.dropna()
        .groupBy(*TRIANGLE_KEY, clock.epoch_day_to_date(col("day")).alias("bar_date"))
        .agg(
            count("*").alias("n_minutes"),
            count_if(deviation_bps > tolerance_bps).alias("breaches"),
            avg(deviation_bps).alias("mean_bps"),
            F.max(deviation_bps).alias("max_bps"),
        )
    )


def find_conversion_routes(bars: DataFrame, main_currency: str) -> DataFrame:
    """Find each currency's shortest route to ``main_currency``, using the latest closes in priced ``bars``.

    Runs a breadth-first search until the frontier is empty. There are at most 17,576 three-letter
    codes, which bounds the broadcast size.
    """
    latest_closes = bars.groupBy("pair").agg(max_by("close", "ts").alias("close"))
    base = base_currency("pair")
    quote = quote_currency("pair")
    close = col("close")
    bidirectional_edges = stack(
        lit(2), base, quote, close, lit(False), quote, base, 1 / close, lit(True)
    )
    edges = materialize(
        latest_closes.select(
            bidirectional_edges.alias("currency", "next_currency", "worth", "inverted")
        )
        .groupBy("currency", "next_currency")
        .agg(min_by("worth", "inverted").alias("worth"))
    )
    currencies = edges.select("currency").distinct()

    root_columns = {
        "hops": lit(0),
        "next_currency": lit(None).cast("string"),
        "rate": lit(1.0),
    }
    layers = [
        materialize(
            currencies.filter(col("currency") == main_currency).withColumns(
                root_columns
            )
        )
    ]
    while not layers[-1].isEmpty():
        frontier = layers[-1].select(col("currency").alias("next_currency"), "rate")
        # Edges are bidirectional, so any visited neighbour must be in one of the last two layers.
        visited = reduce(DataFrame.union, layers[-2:]).select("currency")
        candidates = edges.join(broadcast(frontier), "next_currency").join(
            broadcast(visited), "currency", "left_anti"
        )
        layer = candidates.groupBy("currency").agg(
            lit(len(layers)).alias("hops"),
            F.min("next_currency").alias("next_currency"),
            min_by(col("worth") * col("rate"), "next_currency").alias("rate"),
        )
        layers.append(materialize(layer))
    return currencies.join(reduce(DataFrame.union, layers), "currency", "left")


def currency_conversion_routes(
    spark: SparkSession, data_dir: str, *, main_currency: str = "VAR"
) -> DataFrame:
    """Compute each currency's rate to ``main_currency`` over the fewest hops, with nulls if there is no route.

    Ties are broken alphabetically by next currency, and a direct quote takes precedence over
    an inverted one.
    """
    return find_conversion_routes(_read_currency_bars(spark, data_dir), main_currency)
