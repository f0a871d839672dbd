"""Consolidate potentially conflicting sources into one bar per minute."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import MEASURES, measures_without_nan
from barwright.operators.bars import BAR_KEY, deduplicate_bars, has_valid_prices
from barwright.operators.lines import LINE_KEY, validate_lines, get_valid_rows
from barwright.operators.quotes import aggregate_quotes_to_bars, filter_valid_messages
from barwright.session import resolve_output_folder, materialize_as_parquet
from barwright.sources.raw_csv import read_segments
from barwright.sources.tables import read_table, save_parquet, write_table


def select_by_consensus(
    sources: Mapping[str, DataFrame], tolerance: float
) -> DataFrame:
    """Return the ``winner``, ``n_sources``, ``status`` and ``outvoted`` candidates per pair and whole minute.

    ``sources`` maps names to deduplicated bars, highest priority first. Only bars with four valid prices
    are candidates. Two candidates agree if their closes differ by at most ``tolerance`` times the lower close.
    """

    def build_candidates(priority: int, name: str) -> DataFrame:
        valid_bars = (
            sources[name]
            .filter((clock.minute_offset_micros("ts") == 0) & has_valid_prices())
            .withColumns(measures_without_nan())
        )
        candidate = struct(
            lit(priority).alias("preference"), *MEASURES, lit(name).alias("source")
        )
        return valid_bars.select(*BAR_KEY, candidate.alias("offer"))

    def closes_match(left: Column, right: Column) -> Column:
        return F.abs(left["close"] - right["close"]) <= tolerance * least(
            left["close"], right["close"]
        )

    candidates = reduce(
        DataFrame.union,
        [build_candidates(*ranked_source) for ranked_source in enumerate(sources)],
    )
    by_minute = candidates.groupBy(*BAR_KEY).agg(
        sort_array(collect_list("offer")).alias("offers")
    )
    confirmed = F.filter(
        "offers",
        lambda bar: size(F.filter("offers", lambda other: closes_match(bar, other)))
        > 1,
    )
    winner = coalesce("first_seconded", col("offers")[0])
    status = (
        when(size("offers") == 1, "single")
        .when(isnull("first_seconded"), "disputed")
        .otherwise("confirmed")
    )
    return by_minute.withColumn("first_seconded", get(confirmed, 0)).select(
        *BAR_KEY,
        winner.alias("winner"),
        size("offers").alias("n_sources"),
        status.alias("status"),
        F.filter("offers", lambda bar: ~closes_match(bar, winner)).alias("outvoted"),
    )


def consolidate_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: float = 0.0002,
) -> DataFrame:
    """Select each minute's bar from the vendor, the raw files and the bid quotes, in that priority order.

    Picks the highest-priority bar whose close is confirmed by another source, falling back to the highest-priority
    bar. Gaps are not filled. The result is written to ``<out_dir>/consolidated_bars``, and candidates that disagree
    with the selected bar to ``<out_dir>/outvoted_bars``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    files, lines = read_segments(spark, data_dir)
    sources = {
        "vendor": deduplicate_bars(read_table(spark, data_dir, "vendor_bars")),
        "files": deduplicate_bars(
            get_valid_rows(validate_lines(lines, files)), LINE_KEY
        ),
        "quotes": aggregate_quotes_to_bars(
            filter_valid_messages(read_table(spark, data_dir, "fx_quotes"), ["bid"])
        ),
    }
    consensus = materialize_as_parquet(select_by_consensus(sources, tolerance))
    outvoted = consensus.select(
        *BAR_KEY, inline("outvoted"), col("winner.source").alias("lost_to")
    )
    save_parquet(outvoted.drop("preference"), f"{out_dir}/outvoted_bars")
    bars = consensus.select(*BAR_KEY, "winner.*", "n_sources", "status").drop(
        "preference"
    )
    return write_table(bars, f"{out_dir}/consolidated_bars")
