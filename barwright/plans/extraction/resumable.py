"""Resumable extraction that checkpoints its progress between runs."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from barwright.operators.joins import lookup_join
from barwright.plans.extraction.segments import ExtractionConfig
from barwright.session import materialize, resolve_output_folder
from barwright.sources.raw_csv import SegmentFolder
from barwright.sources.snapshots import Snapshot
from barwright.sources.tables import read_table

SEGMENT_KEY = ["pair", "label"]


def extract_remaining_segments(
    messages: DataFrame,
    out_dir: str,
    extraction: ExtractionConfig = ExtractionConfig(),
    through_year: int | None = None,
) -> list[str]:
    """Write the segments not yet marked as finished in ``out_dir``, and return their labels.

    Years are written oldest first, all pairs at once, and each is committed only when its files are
    complete. Uncommitted output from an interrupted run is overwritten. ``through_year``
    ends the run early, to spread a backfill over several sessions.
    """
    spark = messages.sparkSession
    progress = Snapshot(spark, f"{out_dir}/progress")
    config_json = json.dumps(asdict(extraction), default=str)
    if progress.notes.get("extraction", config_json) != config_json:
        raise ValueError(
            f"{out_dir} holds a different extraction: {progress.notes['extraction']}"
        )
    run_id = progress.notes.get("run", 0) + 1
    progress.commit(extraction=config_json, run=run_id)

    messages = messages.withColumn("label", extraction.label_of("ts"))
    if through_year is not None:
        messages = messages.filter(col("label") < f"{through_year + 1:04d}")
    if "finished" in progress:
        messages = lookup_join(
            messages,
            progress.read("finished").select(*SEGMENT_KEY),
            SEGMENT_KEY,
            "left_anti",
            salt_by="seq",
        )
    pending_bars = materialize(extraction.bars(messages.drop("label")))
    segments = materialize(
        pending_bars.select(*SEGMENT_KEY)
        .distinct()
        .withColumn("written_by", lit(run_id))
    )
    # Safe to collect: there is only one label per calendar year in the range.
    labels = sorted(segments.agg(collect_set("label")).first()[0])

    folder = SegmentFolder(spark, f"{out_dir}/raw", extraction.interval_minutes)
    for label in labels:
        folder.write(pending_bars.filter(col("label") == label), keep_others=True)
        progress.append("finished", segments.filter(col("label") == label))
        progress.commit()
    return labels


def read_extraction_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per segment file in ``out_dir``; ``written_by`` is the run that finished it, or null."""
    bars = SegmentFolder(spark, f"{out_dir}/raw").read()
    segments = bars.groupBy(*SEGMENT_KEY).agg(
        count("*").alias("n_bars"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        F.sum("volume").alias("volume"),
    )
    schema_template = bars.select(*SEGMENT_KEY, lit(0).alias("written_by"))
    return segments.join(
        Snapshot(spark, f"{out_dir}/progress").read("finished", like=schema_template),
        SEGMENT_KEY,
        "left",
    )


def continue_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    extraction: ExtractionConfig = ExtractionConfig(),
    through_year: int | None = None,
) -> DataFrame:
    """Resume extracting unfinished raw segments into ``out_dir``, and return the status of all segments."""
    out_dir = resolve_output_folder(spark, out_dir)
    extract_remaining_segments(
        read_table(spark, data_dir, "fx_quotes"), out_dir, extraction, through_year
    )
    return read_extraction_status(spark, out_dir)
