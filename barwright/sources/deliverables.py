"""Content, writers and readers for the four files in each client delivery.

Files are stored at ``<root>/<kind>/<key>=<value>/<stem><suffix>``, so each kind is also a partitioned Spark
table. The partition key is the pair, or an ID when a pair can have multiple deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    from_csv,
    from_json,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
)

from barwright.functions import clock
from barwright.functions.headers import field_count
from barwright.functions.measures import MEASURES, count_null_measures
from barwright.functions.naming import (
    DELIVERABLE_SUFFIXES,
    deliverable_name,
    deliverable_names,
    storable_name,
)
from barwright.sources.tables import MEASURES_SCHEMA
from barwright.sources.taskfiles import TaskFiles, tasks_can_open
from barwright.sources.textfiles import TextFiles, csv_line, digest_files, name_files

DEFAULT_SOURCE = "vendor"

# The published formats: CSV columns, metadata keys and wording, and the layout of the gap summary.
FINAL_HEADER = ",".join(["timestamp", *MEASURES, "missing_bar"])
FINAL_SCHEMA = f"timestamp STRING, {MEASURES_SCHEMA}, missing_bar BOOLEAN"
METADATA_SCHEMA = "pair STRING, `from` STRING, `to` STRING, total_rows BIGINT, missing_bars BIGINT, source STRING, note STRING"
FILLED, UNFILLED = "forward-filled", "left empty"
METADATA_NOTE_TEMPLATE = "{period} weekday-only data (Sat/Sun excluded); missing weekday minutes {treatment} and flagged via missing_bar."
GAP_SUMMARY_TEMPLATE = """\
%s %d-minute %s (UTC)

Coverage:
- From: %s
- To  : %s

Counts (Weekdays Only):
- Total rows in file: %d
- Real bars: %d
- Filled bars: %d

Notes:
- Weekends excluded.
- Missing weekday %s %s."""


def format_rolling_period(years: int = 5) -> str:
    """Return the rolling window label used in the metadata note."""
    return f"Rolling {years}-year"


def format_metadata_note(
    treatment: str = FILLED, period: str = format_rolling_period()
) -> str:
    """Return the client-facing note describing how the data was prepared."""
    return METADATA_NOTE_TEMPLATE.format(period=period, treatment=treatment)


def with_file_names(deliveries: DataFrame) -> DataFrame:
    """Explode each ``stem`` into four rows, with each file's ``kind`` and stored ``file_name``."""
    return deliveries.select("*", deliverable_names("stem")).withColumn(
        "file_name", storable_name("file_name")
    )


def profile_rows(
    df: DataFrame, key: str, timestamp_col: str, position: Column | str
) -> DataFrame:
    """Profile each delivered file: first and last timestamp strings by ``position``, row counts and null count."""
    return df.groupBy(key).agg(
        min_by(timestamp_col, position).alias("first_timestamp"),
        max_by(timestamp_col, position).alias("last_timestamp"),
        count("*").alias("total_rows"),
        count_if(~col("missing_bar")).alias("real_bars"),
        count_if("missing_bar").alias("filled_bars"),
        F.sum(count_null_measures()).alias("null_cells"),
    )


def metadata_json(
    source: Column | str, note: Column | str, extra_cols: Sequence[str] = ()
) -> Column:
    """Build the metadata JSON from a :func:`profile_rows` row that also has ``pair`` and any ``extra_cols``."""
    record = {
        "pair": col("pair"),
        "from": col("first_timestamp"),
        "to": col("last_timestamp"),
        "total_rows": col("total_rows"),
        "missing_bars": col("filled_bars"),
        "source": lit(source),
        "note": lit(note),
    }
    metadata_struct = struct(
        *[value.alias(key) for key, value in record.items()], *extra_cols
    )
    return to_json(metadata_struct, {"pretty": "true", "ignoreNullFields": "false"})


def gap_summary_text(
    source: Column | str, treatment: str, interval_minutes: Column | int = 1
) -> Column:
    """Build the gap summary text from a :func:`profile_rows` row that also has ``pair``."""
    first_ts, last_ts = (
        clock.format_utc(col(name).cast("timestamp"), suffix=" UTC")
        for name in ("first_timestamp", "last_timestamp")
    )
    interval = lit(interval_minutes)
    count_cols = ("total_rows", "real_bars", "filled_bars")
    unit = when(interval == 1, "minutes").otherwise("bars")
    return format_string(
        GAP_SUMMARY_TEMPLATE,
        "pair",
        interval,
        lit(source),
        first_ts,
        last_ts,
        *count_cols,
        unit,
        lit(treatment),
    )


@dataclass(frozen=True)
class Deliverables:
    """Reader and writer for the deliverables under ``root``, partitioned by the string column ``key``.

    With ``keep_others``, a write overwrites only the deliveries present in its input.
    """

    spark: SparkSession
    root: str
    _: KW_ONLY
    key: str = "pair"
    keep_others: bool = False
    only: Sequence[str] | None = None
    stems: DataFrame | None = None

    def of(self, deliveries: DataFrame) -> Deliverables:
        """Return a copy that reads only ``deliveries``.

        Collecting the keys is safe because there are fewer keys than files in Spark's own listing.
        """
        return replace(
            self, only=[value for (value,) in deliveries.select(self.key).collect()]
        )

    def in_tasks(self, deliveries: DataFrame) -> Deliverables:
        """Return a copy that does file I/O on executors, scaling to any number of materialized ``deliveries``.

        Tasks read and write the files, named from each ``stem``, without involving the driver. ``root`` must
        exist. Falls back to Spark's reader and writer if it is only accessible through Hadoop connectors.
        """
        if not tasks_can_open(self.spark, self.root):
            return self
        return replace(self, stems=deliveries.select(self.key, "stem"))

    def files(self, kind: str) -> TextFiles:
        """Return the :class:`TextFiles` for one kind of deliverable."""
        if self.stems is None:
            return TextFiles(self.spark, f"{self.root}/{kind}", (self.key,), self.only)
        names = self.stems.select(
            self.key, storable_name(deliverable_name("stem", kind)).alias("file_name")
        )
        return TaskFiles(self.spark, f"{self.root}/{kind}", (self.key,), names=names)

    def name_files(self, stems: DataFrame, *kinds: str) -> None:
        """Rename the files of the given ``kinds`` (default: all) using each delivery's ``stem``."""
        if self.stems is not None:
            # Files written directly by tasks already have their final names.
            return
        kinds = kinds or tuple(DELIVERABLE_SUFFIXES)
        listings = [
            self.files(kind).listing().withColumn("kind", lit(kind)) for kind in kinds
        ]
        names = stems.select(self.key, deliverable_names("stem"))
        name_files(
            reduce(DataFrame.union, listings).join(names, [self.key, "kind"]),
            "file_name",
            self.root,
        )

    def survey(self) -> DataFrame:
        """Return one row per stored file with its ``kind``, ``file_name``, ``first_line``, ``digest`` and line counts.

        ``n_lines`` excludes empty lines. ``ragged_lines`` counts final CSV lines with the wrong number of fields.
        """
        scans = [
            self.files(kind).inspect_lines().withColumn("kind", lit(kind))
            for kind in DELIVERABLE_SUFFIXES
        ]
        is_non_empty = col("line") != ""
        is_ragged = (
            is_non_empty
            & (col("kind") == "bars")
            & (field_count("line") != len(FINAL_HEADER.split(",")))
        )
        lines = reduce(DataFrame.unionByName, scans)
        return digest_files(
            lines,
            [self.key, "kind", "file_name"],
            n_lines=is_non_empty,
            ragged_lines=is_ragged,
        )

    def write_bars(self, bars: DataFrame) -> None:
        """Write continuous bars as one time-ordered CSV per delivery."""
        line = csv_line(
            clock.format_iso("ts"),
            *MEASURES,
            when(col("missing_bar"), "True").otherwise("False"),
        )
        self.files("bars").write_lines(
            bars,
            line,
            clock.epoch_minute("ts"),
            header=FINAL_HEADER,
            keep_others=self.keep_others,
        )

    def read_bars(self, *, numbered: bool = False) -> DataFrame:
        """Read the final CSVs with their partition key. If ``numbered``, add ``line_no``, not counting the header."""
        if not numbered:
            return (
                self.files("bars")
                .read_csv(FINAL_SCHEMA)
                .select(self.key, *FINAL_HEADER.split(","))
            )
        lines = (
            self.files("bars")
            .read_lines(numbered=True)
            .withColumn("line_no", col("line_no") - 1)
        )
        fields = from_csv("line", FINAL_SCHEMA, {"mode": "FAILFAST"})
        return lines.filter(col("line_no") > 0).select(
            self.key, "line_no", inline(array(fields))
        )

    def profile(self) -> DataFrame:
        """Profile each stored final CSV with :func:`profile_rows`."""
        return profile_rows(
            self.files("bars").inspect_csv(FINAL_SCHEMA),
            self.key,
            "timestamp",
            "position",
        )

    def write_gap_lists(self, gaps: DataFrame) -> None:
        """Write each delivery's missing timestamps (``ts``), one per line. A single null produces a blank list."""
        self.files("gap_list").write_lines(
            gaps,
            clock.format_iso("ts"),
            clock.epoch_minute("ts"),
            keep_others=self.keep_others,
        )

    def read_gap_lists(self, *, numbered: bool = False) -> DataFrame:
        """Read the gap lists as one row per ``timestamp``, with ``line_no`` if ``numbered``."""
        lines = self.files("gap_list").read_lines(numbered=numbered)
        return lines.filter(col("line") != "").withColumnRenamed("line", "timestamp")

    def write_metadata(
        self,
        profile: DataFrame,
        source: Column | str,
        note: Column | str,
        extra_cols: Sequence[str] = (),
    ) -> None:
        """Write one JSON document per row of ``profile``, with ``extra_cols`` after the standard keys."""
        document = metadata_json(source, note, extra_cols)
        self.files("metadata").write_documents(
            profile, document, keep_others=self.keep_others
        )

    def read_metadata(self, schema: str = METADATA_SCHEMA) -> DataFrame:
        """Read each metadata file's partition key and parsed ``record``. Malformed files yield null fields."""
        return (
            self.files("metadata")
            .read_documents()
            .select(self.key, from_json("text", schema).alias("record"))
        )

    def write_gap_summaries(
        self,
        profile: DataFrame,
        source: Column | str,
        treatment: str = FILLED,
        interval_minutes: Column | int = 1,
    ) -> None:
        """Write one summary per row of ``profile``."""
        summary = gap_summary_text(source, treatment, interval_minutes)
        self.files("gap_summary").write_documents(
            profile, summary, keep_others=self.keep_others
        )

    def read_gap_summaries(self) -> DataFrame:
        """Read each gap summary file's partition key and ``summary`` text."""
        return (
            self.files("gap_summary")
            .read_documents()
            .select(self.key, col("text").alias("summary"))
        )
