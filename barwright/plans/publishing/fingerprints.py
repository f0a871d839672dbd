"""Content fingerprints for verifying that a dataset build is reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, equal_null, trunc, unix_seconds

from barwright.errors import require_empty
from barwright.functions import clock
from barwright.functions.fingerprint import fingerprint
from barwright.functions.measures import MEASURES
from barwright.plans.cleaning.continuous import cleaned_vendor_bars, write_clean_bars
from barwright.session import resolve_output_folder
from barwright.sources.tables import write_table


def compute_monthly_fingerprints(bars: DataFrame) -> DataFrame:
    """Compute row counts and a ``fingerprint`` of continuous bars per pair and UTC month, at second precision."""
    return (
        bars.groupBy("pair", trunc(clock.utc_date("ts"), "month").alias("period"))
        .agg(
            count("*").alias("n_rows"),
            count_if("missing_bar").alias("filled_bars"),
            fingerprint(unix_seconds("ts"), *MEASURES, "missing_bar").alias(
                "fingerprint"
            ),
        )
        .withColumn("period", clock.format_month(col("period")))
    )


def verify_fingerprints(bars: DataFrame, expected: DataFrame) -> None:
    """Raise a ``DataError`` unless ``bars`` have exactly the ``expected`` months and fingerprints."""
    actual = compute_monthly_fingerprints(bars).select(
        "pair", "period", col("fingerprint").alias("found")
    )
    comparison = expected.join(actual, ["pair", "period"], "full")
    require_empty(
        comparison.filter(~equal_null("fingerprint", "found")),
        "bars don't match their fingerprint",
    )


def dataset_fingerprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean bars along with a fingerprint per pair and month.

    The fingerprints come from a second, independent build and are then checked against the stored
    bars, which verifies both the reproducibility of the build and the integrity of the write.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    bars = cleaned_vendor_bars(spark, data_dir)
    stored_bars = write_clean_bars(bars, out_dir)
    fingerprints = write_table(
        compute_monthly_fingerprints(bars), f"{out_dir}/fingerprints"
    )
    verify_fingerprints(stored_bars, fingerprints)
    return fingerprints
