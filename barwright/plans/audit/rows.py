"""Row-level checks of published CSVs: within a file, against its gap list and against the previous delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    when,
)

from barwright.functions import clock
from barwright.functions.measures import (
    MEASURES,
    true_condition_names,
    count_null_measures,
)
from barwright.functions.parsing import parse_delivered_time
from barwright.operators.bars import deduplicate_by_key
from barwright.operators.joins import lookup_join
from barwright.operators.ordered import (
    running_last,
    with_id_chunks,
    with_running_aggregates,
)
from barwright.plans.audit.files import join_stored_file
from barwright.session import materialize
from barwright.sources.tables import read_table

ROW_KEY = ["delivery_id", "line_no"]
TIME_KEY = ["delivery_id", "ts"]


def _is_weekday(ts: Column | str) -> Column:
    return clock.is_weekday(clock.day_number(ts))


def _next_weekday_minute(ts: Column) -> Column:
    """Return the next Monday-to-Friday timestamp after ``ts``, advancing in 60-second steps."""
    minute = clock.epoch_minute(ts) + 1
    day = clock.floor_div(minute, clock.MINUTES_PER_DAY)
    next_monday = (day + 7 - clock.day_of_week(day)) * clock.MINUTES_PER_DAY
    return clock.minute_to_timestamp(
        when(clock.is_weekday(day), minute).otherwise(next_monday),
        clock.minute_offset_micros(ts),
    )


def _find_duplicate_or_gap_times(rows: DataFrame) -> DataFrame:
    """Find each delivery's timestamps that are duplicated or precede a gap (``hole_after``), with their ``first_line``."""
    timestamped = rows.filter(isnotnull("ts"))
    ts_counts = timestamped.groupBy(*TIME_KEY).agg(
        F.min("line_no").alias("first_line"), count("*").alias("copies")
    )
    successors = ts_counts.select(
        "delivery_id", col("ts").alias("successor"), col("copies").alias("successors")
    )
    with_successor = ts_counts.withColumn("successor", _next_weekday_minute(col("ts")))
    anomalies = with_successor.join(
        successors, ["delivery_id", "successor"], "left"
    ).filter(isnull("successors") | (col("copies") > 1))
    last_timestamps = materialize(
        timestamped.groupBy("delivery_id").agg(F.max("ts").alias("last_ts"))
    )
    has_gap_after = isnull("successors") & (col("ts") < col("last_ts"))
    return lookup_join(
        anomalies, last_timestamps, ["delivery_id"], salt_by="ts"
    ).select(*TIME_KEY, "first_line", has_gap_after.alias("hole_after"))


def delivered_row_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check published CSVs row by row for timestamp format, ordering, continuity, weekend rows and nulls.

    Returns one row per line and defect, so valid files produce no rows.
    """
    rows = materialize(
        read_table(spark, data_dir, "delivered_bars").select(
            *ROW_KEY,
            parse_delivered_time(col("ts_text")).alias("ts"),
            isnull("missing_bar").alias("null_flag"),
            (count_null_measures() > 0).alias("null_measure"),
        )
    )
    ts = col("ts")
    chunked = with_id_chunks(rows, "line_no")
    with_previous_ts = with_running_aggregates(
        chunked, ["delivery_id"], "chunk", "line_no", above=running_last(ts)
    )
    row_defects = true_condition_names(
        bad_timestamp=ts.isNull(),
        null_flag=col("null_flag"),
        null_measure=col("null_measure"),
        weekend=~_is_weekday(ts),
        out_of_order=ts < col("above"),
    )
    time_defects = true_condition_names(
        repeated=col("line_no") > col("first_line"), hole_after=col("hole_after")
    )
    duplicate_or_gap_rows = lookup_join(
        rows,
        materialize(_find_duplicate_or_gap_times(rows)),
        TIME_KEY,
        salt_by="line_no",
    )
    return with_previous_ts.select(
        *ROW_KEY, explode(row_defects).alias("defect")
    ).union(duplicate_or_gap_rows.select(*ROW_KEY, explode(time_defects)))


def gap_list_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's list of missing minutes matches the rows flagged in its CSV.

    The list also contains weekend minutes, which the CSV excludes; these don't count as mismatches.
    """
    deliveries = read_table(spark, data_dir, "deliveries")
    gap_lists = join_stored_file(
        deliveries, read_table(spark, data_dir, "stored_files"), "gap_list"
    )
    lines = gap_lists.select(
        "delivery_id",
        explode(split("content", "\n")).alias("text"),
        lit(True).alias("in_list"),
    )
    flagged_rows = read_table(spark, data_dir, "delivered_bars").filter("missing_bar")
    gap_entries = lines.filter(col("text") != "").union(
        flagged_rows.select("delivery_id", "ts_text", lit(False))
    )
    gap_times = gap_entries.groupBy(
        "delivery_id", parse_delivered_time(col("text")).alias("ts")
    ).agg(count_if("in_list").alias("lines"), bool_or(~col("in_list")).alias("flagged"))

    has_ts = isnotnull("ts")
    is_listed = col("lines") > 0
    is_flagged = col("flagged")
    counts = gap_times.groupBy("delivery_id").agg(
        F.sum(when(~has_ts, col("lines"))).alias("bad_lines"),
        count_if(has_ts & is_listed).alias("listed"),
        count_if(is_listed & ~_is_weekday("ts")).alias("listed_weekend"),
        count_if(has_ts & ~is_listed).alias("flagged_not_listed"),
        count_if(_is_weekday("ts") & ~is_flagged).alias("listed_not_flagged"),
    )
    n_errors = col("bad_lines") + col("flagged_not_listed") + col("listed_not_flagged")
    report = gap_lists.select("delivery_id", col("present").alias("list_present")).join(
        counts, "delivery_id", "left"
    )
    return report.fillna(0).withColumn("ok", n_errors == 0)


def delivery_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery with the pair's previous one, and count the minutes added, dropped and restated.

    Minutes are matched on their timestamp string; duplicates keep the first line.
    """
    deliveries = with_id_chunks(
        read_table(spark, data_dir, "deliveries"), "delivery_id"
    )
    predecessors = with_running_aggregates(
        deliveries,
        ["pair"],
        "chunk",
        "delivery_id",
        previous_id=running_last(col("delivery_id")),
    )
    predecessors = materialize(
        predecessors.filter(isnotnull("previous_id")).select(
            "delivery_id", "pair", "previous_id"
        )
    )

    key_cols = ["delivery_id", "ts_text"]
    value_cols = [*MEASURES, "missing_bar"]
    rows = read_table(spark, data_dir, "delivered_bars").dropna(subset=key_cols)
    current = deduplicate_by_key(rows, key_cols, ["line_no"], value_cols).select(
        *key_cols, struct(*value_cols).alias("now")
    )
    previous = current.withColumnsRenamed(
        {"delivery_id": "previous_id", "now": "before"}
    )
    previous = lookup_join(
        previous, predecessors.drop("pair"), ["previous_id"], salt_by="ts_text"
    ).select(*key_cols, "before")

    was_filled = col("before.missing_bar")
    is_filled = col("now.missing_bar")
    change_types = {
        "added": isnull("before"),
        "dropped": isnull("now"),
        "now_real": was_filled & ~is_filled,
        "now_filled": ~was_filled & is_filled,
        "revised": ~equal_null("before", "now"),
        "unchanged": lit(True),
    }
    counts = (
        current.join(previous, key_cols, "full")
        .withColumn(
            "fate",
            coalesce(
                *[when(condition, name) for name, condition in change_types.items()]
            ),
        )
        .groupBy("delivery_id")
        .agg(*[count_if(col("fate") == name).alias(name) for name in change_types])
    )
    return predecessors.join(counts, "delivery_id", "left").fillna(0)
