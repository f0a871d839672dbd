"""Row-level data quality rules and conflicting-duplicate detection for raw bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import (
    MEASURES,
    PRICES,
    any_of,
    is_finite,
    true_condition_names,
)
from barwright.operators.bars import BAR_KEY
from barwright.session import resolve_output_folder
from barwright.sources.tables import read_table, save_parquet, write_table


def bar_quality_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. Only finite values are compared."""
    finite = {name: when(is_finite(col(name)), col(name)) for name in MEASURES}
    high, low = finite["high"], finite["low"]
    return {
        "null_ts": isnull("ts"),
        "off_minute": clock.minute_offset_micros("ts") != 0,
        "market_closed": ~clock.is_trading_minute(clock.epoch_minute("ts")),
        "missing_measure": any_of(value.isNull() for value in finite.values()),
        "nonpositive_price": any_of(finite[name] <= 0 for name in PRICES),
        "high_below_low": high < low,
        "outside_range": any_of(
            (finite[name] > high) | (finite[name] < low) for name in ("open", "close")
        ),
        "negative_volume": finite["volume"] < 0,
    }


def bar_rule_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each raw bar's timestamp, prices and volume, and return one row per rule violation.

    The bars are split between ``<out_dir>/passing_bars`` and ``<out_dir>/failing_bars``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    raw_bars = read_table(spark, data_dir, "vendor_bars")
    rules = bar_quality_rules()
    has_violation = coalesce(any_of(rules.values()), lit(False))
    save_parquet(raw_bars.filter(~has_violation), f"{out_dir}/passing_bars")
    failing_bars = write_table(
        raw_bars.filter(has_violation).withColumn(
            "rules", true_condition_names(**rules)
        ),
        f"{out_dir}/failing_bars",
    )
    return failing_bars.select("bar_id", explode("rules").alias("rule"), "pair", "ts")


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the minutes whose duplicate bars have conflicting values, to show what deduplication discards."""
    raw_bars = read_table(spark, data_dir, "vendor_bars").filter(isnotnull("ts"))
    versions = raw_bars.groupBy(*BAR_KEY, *MEASURES).agg(
        count("*").alias("copies"), F.min("bar_id").alias("bar_id")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    return (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("bar_id").alias("kept_bar_id"),
            concat_ws(
                ",", *[when(has_conflict(name), name) for name in MEASURES]
            ).alias("differing"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(col("versions") > 1)
    )
