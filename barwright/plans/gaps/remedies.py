"""Gap remediation: measure forward-fill error and backfill missing minutes from the quote feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES, change_bps
from barwright.operators.bars import BAR_KEY, deduplicate_bars, priced_bars
from barwright.operators.grid import compute_grid_spans, grid_time
from barwright.operators.joins import lookup_join
from barwright.operators.ordered import (
    running_last,
    exact_median,
    rank_distinct_values,
    with_running_aggregates,
)
from barwright.operators.quotes import aggregate_quotes_to_bars, filter_valid_messages
from barwright.session import materialize, resolve_output_folder
from barwright.sources.tables import read_table, write_table

# Gap length buckets: inclusive upper bound in minutes -> label.
GAP_CLASSES = {0: "0", 1: "1", 5: "2-5", 60: "6-60", 1440: "61-1440"}
LONGEST_GAP_CLASS = "1441+"


def _gap_class(gap_minutes: Column) -> Column:
    cases = [
        when(gap_minutes <= upper_bound, label)
        for upper_bound, label in GAP_CLASSES.items()
    ]
    return coalesce(*cases, lit(LONGEST_GAP_CLASS))


def fill_error_by_gap_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price jump across gaps, by gap length, to show how long a forward fill stays reliable.

    The jump is the absolute change from the close before the gap to the open after it, in basis points.
    """
    bars = priced_bars(read_table(spark, data_dir, "vendor_bars"))
    bars_with_prior = with_running_aggregates(
        bars,
        ["pair"],
        "day",
        "minute",
        prior_minute=running_last(col("minute")),
        prior_close=running_last(col("close")),
    )
    jumps = bars_with_prior.filter(isnotnull("prior_minute")).select(
        "pair",
        _gap_class(col("minute") - col("prior_minute") - 1).alias("gap_class"),
        F.abs(change_bps(col("open"), col("prior_close"))).alias("jump"),
    )
    group_keys = ["pair", "gap_class"]
    return (
        rank_distinct_values(jumps, group_keys, "jump")
        .groupBy(*group_keys)
        .agg(
            F.sum("cases").alias("n_gaps"),
            (F.sum(col("jump") * col("cases")) / F.sum("cases")).alias("mean_bps"),
            exact_median("jump").alias("median_bps"),
            F.max("jump").alias("max_bps"),
        )
    )


def patched_bars(bars: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the real grid bars plus missing minutes backfilled from available bids; ``origin`` gives the source."""
    spans = materialize(compute_grid_spans(bars))
    real_bars = lookup_join(
        bars.filter(isnotnull("open")), spans, ["pair"], salt_by="ts"
    )
    real_bars = real_bars.filter(
        clock.minute_offset_micros("ts") == col("phase")
    ).select(*BAR_KEY, struct(*MEASURES).alias("real"))

    # Shift bids back by the grid's phase so that grid minutes align with whole-minute buckets.
    bids = lookup_join(
        filter_valid_messages(messages, ["bid"]), spans, ["pair"], salt_by="seq"
    )
    bids = bids.withColumn("ts", timestamp_micros(unix_micros("ts") - col("phase")))
    bids = bids.filter(
        clock.epoch_minute("ts").between(col("first_minute"), col("last_minute"))
    )
    quote_bars = aggregate_quotes_to_bars(bids, keys=["pair", "phase"]).select(
        "pair",
        grid_time(clock.epoch_minute("ts")).alias("ts"),
        struct(*MEASURES).alias("quoted"),
        "n_quotes",
    )

    is_patch = isnull("real")
    return real_bars.join(quote_bars, BAR_KEY, "full").select(
        *BAR_KEY,
        *[coalesce("real", "quoted")[name].alias(name) for name in MEASURES],
        when(is_patch, col("n_quotes")).alias("n_quotes"),
        when(is_patch, "quotes").otherwise("vendor").alias("origin"),
    )


def patch_gaps_from_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing vendor bars from the quote feed, before falling back to a forward fill.

    Writes both real and backfilled bars to ``<out_dir>/patched_bars`` and returns the backfilled ones.
    """
    bars = deduplicate_bars(read_table(spark, data_dir, "vendor_bars"))
    patched = patched_bars(bars, read_table(spark, data_dir, "fx_quotes"))
    stored_bars = write_table(
        patched, f"{resolve_output_folder(spark, out_dir)}/patched_bars"
    )
    return stored_bars.filter(col("origin") == "quotes").drop("origin")
