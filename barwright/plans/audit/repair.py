"""Repair the final CSVs of published deliveries and reissue their other files to match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)

from barwright.errors import require_empty
from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.functions.parsing import parse_delivered_time
from barwright.operators.bars import deduplicate_bars
from barwright.operators.columns import with_columns_once
from barwright.operators.fill import continuous_bars
from barwright.operators.joins import lookup_join
from barwright.plans.audit.files import registered_stem, join_stored_file
from barwright.plans.audit.metadata import stored_metadata
from barwright.plans.publishing.issuing import passes_all_checks, write_deliveries
from barwright.session import materialize, resolve_output_folder, materialize_as_parquet
from barwright.sources.deliverables import (
    DEFAULT_SOURCE,
    Deliverables,
    format_metadata_note,
)
from barwright.sources.tables import read_table, save_parquet, write_table

VALUE_COLUMNS = [*MEASURES, "missing_bar"]


def _is_weekday() -> Column:
    return clock.is_weekday(clock.day_number("ts"))


def _cast_delivery_id_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("delivery_id", col("delivery_id").cast("string"))


def mended_rows(delivered_rows: DataFrame) -> DataFrame:
    """Rebuild each delivery as continuous weekday minutes, with each row's ``old_line_no`` and repair ``action``.

    ``delivered_rows`` must include a parsed ``ts``. Duplicate timestamps keep the first line. Nulls are
    forward-filled and other measures are unchanged. A row stays real only if it was real and has an open price.
    """
    series = delivered_rows.withColumns(
        {"pair": col("delivery_id"), "old_flag": col("missing_bar")}
    )
    deduplicated = deduplicate_bars(
        series, ["line_no"], ["line_no", *MEASURES, "old_flag"]
    )
    bars = continuous_bars(
        deduplicated.withColumn("old", struct(*MEASURES, "old_flag"))
    )
    is_missing = col("missing_bar") | coalesce("old_flag", lit(True))
    is_unchanged = struct(*MEASURES, is_missing).eqNullSafe(col("old"))
    action = (
        when(isnull("line_no"), "added").when(is_unchanged, "kept").otherwise("mended")
    )
    repaired = bars.withColumns({"missing_bar": is_missing, "action": action})
    repaired = repaired.withColumnsRenamed(
        {"pair": "delivery_id", "line_no": "old_line_no"}
    )
    return repaired.select("delivery_id", "ts", *VALUE_COLUMNS, "old_line_no", "action")


def _find_dropped_rows(
    delivered_rows: DataFrame, registered_rows: DataFrame, repaired: DataFrame
) -> DataFrame:
    """Return the ``delivered_rows`` missing from ``repaired``, each with the first ``reason`` that applies."""
    retained_keys = repaired.filter(isnotnull("old_line_no")).select(
        "delivery_id", col("old_line_no").alias("line_no")
    )
    grid_phases = materialize(
        registered_rows.groupBy("delivery_id").agg(
            clock.minute_offset_micros(F.min("ts")).alias("grid_phase")
        )
    )
    reason = (
        when(isnull("ts"), "bad_timestamp")
        .when(isnull("grid_phase"), "unknown_delivery")
        .when(clock.minute_offset_micros("ts") != col("grid_phase"), "off_grid")
        .when(~_is_weekday(), "weekend")
        .otherwise("repeated")
    )
    dropped = delivered_rows.join(
        retained_keys, ["delivery_id", "line_no"], "left_anti"
    )
    with_reason = lookup_join(
        dropped, grid_phases, ["delivery_id"], "left", salt_by="line_no"
    ).withColumn("reason", reason)
    return with_reason.drop("ts", "grid_phase")


def _parse_weekend_gaps(deliveries: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Parse missing weekend minutes from the original gap lists, since final CSVs exclude weekends."""
    gap_lists = join_stored_file(deliveries, stored_files, "gap_list")
    lines = gap_lists.select(
        "delivery_id", explode(split("content", "\n")).alias("line")
    )
    parsed = with_columns_once(lines, ts=parse_delivered_time(col("line")))
    return parsed.filter(~_is_weekday()).drop("line").distinct()


def repair_delivered_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair every delivery's final CSV, reissue its other three files, and return the rows as read back.

    Missing minutes are marked ``added``, and rows with a null or an incorrect flag ``mended``. The originals are
    not modified: new files are written to ``<out_dir>/reissued`` under their registered names, alongside
    ``dropped_rows`` and the ``validation`` report. The source, note and listed weekend gaps are
    preserved where readable. Raises a ``DataError`` if a reissued delivery fails validation.
    """
    files = Deliverables(
        spark, f"{resolve_output_folder(spark, out_dir)}/reissued", key="delivery_id"
    )
    deliveries = read_table(spark, data_dir, "deliveries")
    stored_files = read_table(spark, data_dir, "stored_files")
    delivered_rows = materialize_as_parquet(
        read_table(spark, data_dir, "delivered_bars").withColumn(
            "ts", parse_delivered_time(col("ts_text"))
        )
    )
    registered_rows = lookup_join(
        delivered_rows,
        deliveries.select("delivery_id"),
        ["delivery_id"],
        "left_semi",
        salt_by="line_no",
    )
    repaired = materialize_as_parquet(mended_rows(registered_rows))
    save_parquet(
        _find_dropped_rows(delivered_rows, registered_rows, repaired),
        f"{files.root}/dropped_rows",
    )

    deliveries = materialize(
        deliveries.join(repaired.select("delivery_id").distinct(), "delivery_id")
    )
    gaps = (
        repaired.filter("missing_bar")
        .select("delivery_id", "ts")
        .union(_parse_weekend_gaps(deliveries, stored_files))
    )
    to_reissue = (
        deliveries.join(
            stored_metadata(deliveries, stored_files).select(
                "delivery_id", "source", "note"
            ),
            "delivery_id",
        )
        .join(
            gaps.groupBy("delivery_id").agg(count("*").alias("n_gaps")),
            "delivery_id",
            "left",
        )
        .fillna(
            {
                "n_gaps": 0,
                "source": DEFAULT_SOURCE,
                "note": format_metadata_note(period="Reissued"),
            }
        )
        .withColumns({"stem": registered_stem(), "interval_minutes": lit(1)})
    )
    to_reissue = materialize(_cast_delivery_id_to_string(to_reissue))
    files = files.in_tasks(to_reissue)
    write_result = write_deliveries(
        files,
        to_reissue,
        _cast_delivery_id_to_string(repaired),
        _cast_delivery_id_to_string(gaps),
    )
    report = write_table(write_result.checked, f"{files.root}/validation")
    require_empty(
        report.filter(~passes_all_checks()), "reissued delivery failed validation"
    )

    lineage = repaired.select(
        "delivery_id",
        clock.format_iso("ts").alias("timestamp"),
        "old_line_no",
        "action",
    )
    written = files.read_bars(numbered=True).withColumn(
        "delivery_id", col("delivery_id").cast("long")
    )
    # Force a sort-merge join: Spark can't estimate how many lines the tasks will read and might broadcast them.
    with_lineage = written.join(lineage.hint("merge"), ["delivery_id", "timestamp"])
    return with_lineage.select(*written.columns, "old_line_no", "action")
