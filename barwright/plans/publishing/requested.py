"""Publish a separate cleaned, validated dataset for each extraction request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from barwright.errors import require_empty
from barwright.functions import clock
from barwright.functions.measures import MEASURES
from barwright.functions.naming import delivery_stem
from barwright.operators.fill import continuous_bars
from barwright.operators.joins import lookup_join
from barwright.plans.extraction.requests import (
    answer_requests,
    request_rejection_reason,
)
from barwright.plans.publishing.issuing import passes_all_checks, write_deliveries
from barwright.session import materialize, resolve_output_folder, materialize_as_parquet
from barwright.sources.deliverables import METADATA_SCHEMA, Deliverables
from barwright.sources.tables import read_table, save_parquet, write_table

# Request fields recorded in the metadata in addition to the standard keys.
REQUEST_DETAILS = {
    "side": "STRING",
    "interval_minutes": "INT",
    "requested_from": "STRING",
    "requested_to": "STRING",
}
REQUEST_NOTE_TEMPLATE = (
    "%d-minute %s bars requested from %s to %s, weekday-only (Sat/Sun excluded); "
    "missing weekday bars forward-filled and flagged via missing_bar."
)


def build_request_grids(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Build continuous bars at each request's interval, with gaps flagged and filled and weekends included.

    Timestamps are rescaled so that one interval maps to one minute, which lets the minute-grid fill be reused.
    """
    intervals = requests.select("request_id", "interval_minutes")
    bars = lookup_join(
        answer_requests(requests, messages), intervals, ["request_id"], salt_by="ts"
    )
    interval_index = clock.floor_div(clock.epoch_minute("ts"), col("interval_minutes"))
    rescaled_bars = bars.select(
        struct(*intervals.columns).alias("pair"),
        clock.minute_to_timestamp(interval_index).alias("ts"),
        *MEASURES,
    )
    restored_ts = clock.minute_to_timestamp(
        clock.epoch_minute("ts") * col("pair.interval_minutes")
    ).alias("ts")
    return continuous_bars(rescaled_bars, weekdays_only=False).select(
        "pair.request_id", restored_ts, *MEASURES, "missing_bar"
    )


def publish_requested_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "quotes",
) -> DataFrame:
    """Publish four validated files per extraction request, and return dataset summaries read from those files.

    The metadata also records the request's side, interval and range. Afterwards ``<out_dir>/requested_datasets``
    contains only this run's datasets, the ``validation`` report, and the ``undelivered`` requests with
    their rejection reasons. Raises a ``DataError`` if a dataset fails validation.
    """
    files = Deliverables(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/requested_datasets",
        key="request_id",
    )
    requests = read_table(spark, data_dir, "extract_requests")
    id_as_string = {"request_id": col("request_id").cast("string")}
    grids = materialize_as_parquet(
        build_request_grids(
            requests, read_table(spark, data_dir, "fx_quotes")
        ).withColumns(id_as_string)
    )

    is_weekday = clock.is_weekday(clock.day_number("ts"))
    weekday_date = when(is_weekday, clock.utc_date("ts"))
    grid_stats = grids.groupBy("request_id").agg(
        F.min(weekday_date).alias("first_date"),
        F.max(weekday_date).alias("last_date"),
        count_if("missing_bar").alias("n_gaps"),
    )
    empty_reason = when(isnull("n_gaps"), "no_quotes").when(
        isnull("first_date"), "weekend_only"
    )
    start = clock.format_iso("start_ts")
    end = clock.format_iso("end_ts")
    delivery_columns = {
        "reason": coalesce(request_rejection_reason(), empty_reason),
        "stem": delivery_stem(
            "pair", col("first_date"), col("last_date"), col("interval_minutes")
        ),
        "source": lit(source),
        "note": format_string(
            REQUEST_NOTE_TEMPLATE, "interval_minutes", "side", start, end
        ),
        "requested_from": start,
        "requested_to": end,
    }
    outcomes = materialize(
        requests.withColumns(id_as_string)
        .join(grid_stats, "request_id", "left")
        .withColumns(delivery_columns)
    )
    undelivered = outcomes.filter(isnotnull("reason")).withColumn(
        "request_id", col("request_id").cast("long")
    )
    save_parquet(
        undelivered.select(*requests.columns, "reason"), f"{files.root}/undelivered"
    )

    deliveries = outcomes.filter(isnull("reason"))
    gaps = grids.filter("missing_bar").select("request_id", "ts")
    files = files.in_tasks(deliveries)
    write_result = write_deliveries(
        files, deliveries, grids.filter(is_weekday), gaps, details=list(REQUEST_DETAILS)
    )
    report = write_table(write_result.checked, f"{files.root}/validation")
    require_empty(
        report.filter(~passes_all_checks() | (col("null_cells") > 0)),
        "dataset failed validation",
    )
    return _join_written_details(files, report)


def _join_written_details(files: Deliverables, report: DataFrame) -> DataFrame:
    schema = ", ".join([METADATA_SCHEMA, *map(" ".join, REQUEST_DETAILS.items())])
    mean_closes = (
        files.read_bars().groupBy("request_id").agg(avg("close").alias("mean_close"))
    )
    metadata_fields = [
        "pair",
        *REQUEST_DETAILS,
        "from",
        "to",
        "total_rows",
        "missing_bars",
        "note",
    ]
    # Hint sort-merge joins: Spark can't estimate the size of text read inside tasks, and might broadcast it.
    return (
        report.join(files.read_metadata(schema).hint("merge"), "request_id")
        .join(mean_closes.hint("merge"), "request_id")
        .withColumn("request_id", col("request_id").cast("long"))
        .select(
            "request_id",
            *[f"record.{key}" for key in metadata_fields],
            "header",
            "mean_close",
            "gap_lines",
        )
        .withColumnsRenamed(
            {"from": "from_ts", "to": "to_ts", "header": "column_names"}
        )
    )
