"""Row reconciliation and null counts for the cleaning pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from barwright.functions import clock
from barwright.functions.measures import MEASURES, sum_of
from barwright.operators.bars import deduplicate_bars
from barwright.operators.fill import forward_fill
from barwright.operators.grid import (
    GRID_PARTITION_KEY,
    build_grid_days,
    build_grid_runs,
    minutes_covered,
    with_grid_columns,
)
from barwright.sources.tables import read_table


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts: each raw row is delivered or dropped (null timestamp, duplicate, off-grid or weekend).

    ``added_rows`` counts the delivered minutes that had no raw row. Counts are
    computed per day, without generating the grid.
    """
    raw = read_table(spark, data_dir, "vendor_bars")
    bars = deduplicate_bars(raw)
    partition_counts = (
        with_grid_columns(bars)
        .groupBy(*GRID_PARTITION_KEY)
        .agg(F.count("*").alias("n_bars"), F.count("open").alias("n_real"))
    )
    is_on_grid = isnotnull("first_minute")
    is_weekday = clock.is_weekday(col("day"))

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value))

    n_bars, n_real = col("n_bars"), col("n_real")
    outcome_counts = (
        partition_counts.join(build_grid_days(bars), GRID_PARTITION_KEY, "full")
        .groupBy("pair")
        .agg(
            F.sum(n_bars).alias("distinct_times"),
            sum_if(n_bars, ~is_on_grid).alias("off_grid"),
            sum_if(n_bars, is_on_grid & ~is_weekday).alias("weekend"),
            sum_if(n_bars - n_real, is_on_grid & is_weekday).alias("null_open"),
            sum_if(n_real, is_on_grid & is_weekday).alias("delivered_real"),
            sum_if(minutes_covered(), is_weekday).alias("delivered_rows"),
        )
    )
    raw_counts = raw.groupBy("pair").agg(
        F.count("*").alias("raw_rows"), F.count("ts").alias("dated")
    )
    return (
        raw_counts.join(outcome_counts, "pair", "left")
        .fillna(0)
        .select(
            "pair",
            "raw_rows",
            (col("raw_rows") - col("dated")).alias("undated"),
            (col("dated") - col("distinct_times")).alias("duplicates"),
            "off_grid",
            "weekend",
            "null_open",
            "delivered_real",
            (col("delivered_rows") - col("delivered_real") - col("null_open")).alias(
                "added_rows"
            ),
            "delivered_rows",
        )
    )


def null_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's null measures at three stages: ``raw``, ``unfilled`` on the grid, and ``filled``."""
    raw = read_table(spark, data_dir, "vendor_bars")
    raw_counts = raw.groupBy("pair").agg(
        F.count("*").alias("raw_rows"),
        *[F.count(name).alias(f"raw_{name}") for name in MEASURES],
    )
    fill = forward_fill()
    grid_counts = (
        build_grid_runs(deduplicate_bars(raw), fill.carry, weekdays_only=True)
        .groupBy("pair")
        .agg(
            F.sum(minutes_covered()).alias("grid_rows"),
            *[F.count(name).alias(f"unfilled_{name}") for name in MEASURES],
            *[
                F.sum(when(fill.output[name].isNotNull(), minutes_covered())).alias(
                    f"filled_{name}"
                )
                for name in MEASURES
            ],
        )
    )

    def build_stage_stats(stage: str, n_rows: Column) -> Column:
        null_counts = {
            measure: n_rows - col(f"{stage}_{measure}") for measure in MEASURES
        }
        return struct(
            lit(stage).alias("stage"),
            n_rows.alias("n_rows"),
            *[count.alias(f"null_{measure}") for measure, count in null_counts.items()],
            sum_of(*null_counts.values()).alias("null_cells"),
        )

    raw_rows = col("raw_rows")
    grid_rows = col("grid_rows")
    stages = array(
        build_stage_stats("raw", raw_rows),
        build_stage_stats("unfilled", grid_rows),
        build_stage_stats("filled", grid_rows),
    )
    return (
        raw_counts.join(grid_counts, "pair", "left")
        .fillna(0)
        .select("pair", inline(stages))
    )
