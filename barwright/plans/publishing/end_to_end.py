"""End-to-end pipelines from raw segments or quotes to validated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.errors import require_empty
from barwright.operators.joins import lookup_join
from barwright.operators.lines import deduplicate_lines
from barwright.plans.extraction.segments import FIRST_DATE, LAST_DATE, ExtractionConfig
from barwright.plans.ingestion.merge import ingest_segments
from barwright.plans.publishing.delivery import publish_deliveries
from barwright.session import resolve_output_folder, materialize_as_parquet
from barwright.sources.deliverables import (
    DEFAULT_SOURCE,
    Deliverables,
    format_rolling_period,
)
from barwright.sources.raw_csv import SegmentFolder, read_segments
from barwright.sources.tables import read_table, write_table


def build_deliverables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_list: str | None = None,
    fill: bool = True,
    source: str = DEFAULT_SOURCE,
    strict: bool = False,
) -> DataFrame:
    """Clean raw CSV segments, publish every pair's four files, and return the validation report.

    Safe to rerun after an interruption: only incomplete, changed or corrupt deliveries are rewritten.
    Existing deliveries for pairs that are no longer in the input are kept but not reported. The full report,
    with a column for every check, is written to ``<out_dir>/validation``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    ingested_rows = ingest_segments(
        read_segments(spark, data_dir, file_list), out_dir, strict=strict
    )
    report = publish_deliveries(
        deduplicate_lines(ingested_rows), out_dir, fill=fill, source=source
    )
    return write_table(report, f"{out_dir}/validation").drop("columns_ok", "content_ok")


def quotes_to_deliverables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extraction: ExtractionConfig = ExtractionConfig(),
    fill: bool = True,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Extract minute bars from quotes, store the raw segments, and publish validated deliveries from them.

    Raises a ``DataError`` if a delivery fails validation. Returns the rows of the final CSVs delivered by this
    run. Other pairs' raw segments and deliveries are unchanged; their metadata records which quote side they use.
    """
    if extraction.interval_minutes != 1:
        raise ValueError("deliveries consist of one-minute bars")
    out_dir = resolve_output_folder(spark, out_dir)
    extracted_bars = materialize_as_parquet(
        extraction.bars(read_table(spark, data_dir, "fx_quotes"))
    )
    folder = SegmentFolder(spark, f"{out_dir}/raw")
    segment_key = ["pair", "label"]
    folder.write(extracted_bars, keep_others=True)
    raw = lookup_join(
        folder.read(),
        extracted_bars.select(*segment_key).distinct(),
        segment_key,
        "left_semi",
        salt_by="ts",
    ).drop("label")

    date_range = extraction.first_date, extraction.last_date
    period = (
        format_rolling_period()
        if date_range == (FIRST_DATE, LAST_DATE)
        else " to ".join(map(str, date_range))
    )
    report = publish_deliveries(
        raw, out_dir, fill=fill, source=source, period=period, side=extraction.side
    )
    report = write_table(report, f"{out_dir}/validation")
    require_empty(report.filter(~col("ok")), "delivery failed validation")
    return Deliverables(spark, out_dir).of(report).read_bars()
