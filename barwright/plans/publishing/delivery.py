"""Publishing complete deliveries: four files per pair, a manifest, and a validation of the result."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat_ws, lit, when

from barwright.functions import clock
from barwright.functions.fingerprint import fingerprint
from barwright.functions.measures import MEASURES
from barwright.functions.naming import delivery_stem
from barwright.operators.bars import deduplicate_bars
from barwright.operators.fill import continuous_bars, forward_fill, no_fill
from barwright.operators.grid import daily_coverage, build_grid_days, missing_minutes
from barwright.operators.joins import lookup_join
from barwright.plans.publishing.issuing import (
    CHECKS,
    REPORTED_COUNTS,
    check_deliveries,
    passes_all_checks,
    write_deliveries,
)
from barwright.session import materialize, materialize_as_parquet
from barwright.sources.deliverables import (
    DEFAULT_SOURCE,
    FILLED,
    UNFILLED,
    Deliverables,
    format_metadata_note,
    format_rolling_period,
    with_file_names,
)
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table

MANIFEST_COLUMNS = [
    "pair",
    "stem",
    "made_from",
    "n_gaps",
    "kind",
    "file_name",
    "digest",
]


def _stem_from_date_range() -> Column:
    day = col("day")
    weekday = when(clock.is_weekday(day), day)
    first_date, last_date = (
        clock.epoch_day_to_date(coalesce(agg_fn(weekday), agg_fn(day)))
        for agg_fn in (F.min, F.max)
    )
    return delivery_stem("pair", first_date, last_date).alias("stem")


def build_delivery_stems(bars: DataFrame) -> DataFrame:
    """Build each pair's file name ``stem`` from the first and last weekday of its grid, falling back to weekend days."""
    return build_grid_days(bars).groupBy("pair").agg(_stem_from_date_range())


def artifact_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the four files per pair that publishing the vendor bars would produce, without writing them."""
    days = build_grid_days(deduplicate_bars(read_table(spark, data_dir, "vendor_bars")))
    stems = (
        days.filter(clock.is_weekday(col("day")))
        .groupBy("pair")
        .agg(_stem_from_date_range())
    )
    return with_file_names(stems).drop("stem")


def open_manifest(spark: SparkSession, out_dir: str) -> Snapshot:
    """Open the manifest in ``out_dir``. Its ``files`` table exists once a delivery has been published there."""
    return Snapshot(spark, f"{out_dir}/manifest")


def read_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per file of each complete delivery: ``pair``, ``stem``, ``kind``, ``file_name`` and ``digest``."""
    return open_manifest(spark, out_dir).read("files").drop("made_from", "n_gaps")


def _plan_deliveries(bars: DataFrame, metadata: Mapping[str, str]) -> DataFrame:
    """Return ``stem``, ``n_gaps``, ``metadata`` and the input fingerprint (``made_from``) per pair with a weekday minute."""
    coverage = (
        daily_coverage(bars)
        .groupBy("pair")
        .agg(
            _stem_from_date_range(),
            F.sum(col("expected") - col("real_bars")).alias("n_gaps"),
            bool_or(clock.is_weekday(col("day"))).alias("has_weekdays"),
        )
    )
    metadata_columns = {name: lit(value) for name, value in metadata.items()}
    input_fingerprint = concat_ws(
        " ", fingerprint("ts", *MEASURES), *metadata_columns.values()
    )
    pair_fingerprints = bars.groupBy("pair").agg(
        input_fingerprint.alias("made_from"), lit(1).alias("interval_minutes")
    )
    return (
        coverage.filter("has_weekdays")
        .drop("has_weekdays")
        .join(pair_fingerprints, "pair")
        .withColumns(metadata_columns)
    )


def publish_deliveries(
    bars: DataFrame,
    out_dir: str,
    *,
    fill: bool = True,
    source: str = DEFAULT_SOURCE,
    period: str = format_rolling_period(),
    **extra_metadata: str,
) -> DataFrame:
    """Update and validate the deliveries for only the pairs in ``bars``, which must be deduplicated.

    Other pairs' deliveries in ``out_dir`` are unchanged. ``period`` appears in the metadata note, and
    ``extra_metadata`` adds metadata keys. The report has the same schema as that of :func:`validate_published`.

    The manifest lists only complete deliveries: a pair is removed before its files are modified and added
    back once all four are written. It also stores fingerprints of each delivery's inputs and files, so a
    rerun skips completed pairs and rewrites those that are incomplete, changed or corrupt.
    """
    spark = bars.sparkSession
    deliverables = Deliverables(spark, out_dir, keep_others=True)
    manifest = open_manifest(spark, out_dir)
    gap_treatment = FILLED if fill else UNFILLED
    metadata = {
        "source": source,
        "note": format_metadata_note(gap_treatment, period),
        **extra_metadata,
    }

    bars = materialize_as_parquet(bars)
    pending = materialize(_plan_deliveries(bars, metadata))
    completed = None
    if "files" in manifest:
        entries = manifest.read("files")
        current_entries = entries.join(pending, ["pair", "made_from"], "left_semi")
        completed = materialize(
            _build_validation_report(
                check_deliveries(current_entries, deliverables.of(pending)), fill
            ).filter(passes_all_checks())
        )
        pending = materialize(pending.join(completed, "pair", "left_anti"))
        if pending.isEmpty():
            return completed
        manifest.replace("files", entries.join(pending, "pair", "left_anti"))
        manifest.commit()
        bars = lookup_join(
            bars, pending.select("pair"), ["pair"], "left_semi", salt_by="ts"
        )

    output_bars = continuous_bars(bars, forward_fill() if fill else no_fill())
    gaps = lookup_join(
        missing_minutes(bars),
        pending.select("pair"),
        ["pair"],
        "left_semi",
        salt_by="ts",
    )
    write_result = write_deliveries(
        deliverables,
        pending,
        output_bars,
        gaps,
        treatment=gap_treatment,
        details=list(extra_metadata),
    )
    manifest.append("files", write_result.listed.select(*MANIFEST_COLUMNS))
    manifest.commit()
    report = _build_validation_report(write_result.checked, fill)
    return report if completed is None else report.unionByName(completed)


def validate_published(
    spark: SparkSession, out_dir: str, *, filled: bool = True
) -> DataFrame:
    """Validate the stored files listed in the manifest of ``out_dir`` and return one row per delivery.

    ``ok`` means that all four files exist unmodified, the CSV has the expected columns, the
    metadata matches the CSV and, if the deliveries were ``filled``, there are no null values.
    """
    return _build_validation_report(
        check_deliveries(
            open_manifest(spark, out_dir).read("files"), Deliverables(spark, out_dir)
        ),
        filled,
    )


def _build_validation_report(check_results: DataFrame, filled: bool) -> DataFrame:
    is_valid = passes_all_checks() & ((col("null_cells") == 0) | lit(not filled))
    summary_columns = [
        "pair",
        "stem",
        "first_timestamp",
        "last_timestamp",
        *REPORTED_COUNTS,
    ]
    return check_results.select(*summary_columns, *CHECKS, is_valid.alias("ok"))
