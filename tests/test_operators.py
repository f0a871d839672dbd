"""Tests that the chunked operators match a sequential reference computation over each key."""

import statistics
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, spark_partition_id, when

from barwright.functions import clock
from barwright.functions.measures import sum_of
from barwright.operators.batches import split_into_batches
from barwright.operators.intervals import merge_intervals
from barwright.operators.joins import (
    BROADCAST_LIMIT_CONF_KEY,
    HotKeys,
    lookup_join,
    salted_join,
)
from barwright.operators.ordered import (
    running_max,
    running_last,
    exact_median,
    rank_distinct_values,
    with_balanced_chunks,
    with_running_aggregates,
    with_row_numbers,
)
from barwright.operators.sliding import (
    Trailing,
    split_into_blocks,
    with_trailing_aggregates,
)
from barwright.sources.tables import create_small_table
from tests.compare import assert_same_rows, get_executed_plan
from tests.tables import MINUTE, collect_records, collect_tuples, utc


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(0)
    keys = rng.choices(["hot", "warm", "rare"], [90, 9, 1], k=2000) + ["single"]
    rows = [
        (key, row_id, rng.choice([None, None, 0.0, rng.random()]))
        for row_id, key in enumerate(keys)
    ]
    return create_small_table(spark, rows, "key STRING, serial BIGINT, value DOUBLE")


def test_balanced_chunks_split_a_hot_key(skewed):
    chunk_sizes_df = (
        with_balanced_chunks(skewed, ["key"], ["serial"])
        .groupBy("key", "chunk")
        .count()
    )
    assert max(row["count"] for row in collect_records(chunk_sizes_df)) < 2001 / 5


def test_running_aggregates_and_row_numbers_span_chunk_boundaries(skewed):
    chunked_df = with_balanced_chunks(skewed, ["key"], ["serial"])
    value = col("value")
    aggregated_df = with_running_aggregates(
        chunked_df,
        ["key"],
        "chunk",
        "serial",
        last=running_last(value),
        top=running_max(value),
    )
    result = collect_records(
        with_row_numbers(aggregated_df, ["key"], "chunk", "serial"), "key", "serial"
    )

    assert len(result) == 2001
    for _, group in groupby(result, key=lambda row: row["key"]):
        rows, prior_values = list(group), []
        for row_no, row in enumerate(rows, start=1):
            assert (row["row_no"], row["row_count"]) == (row_no, len(rows))
            assert (row["last"], row["top"]) == (
                (prior_values[-1], max(prior_values)) if prior_values else (None, None)
            )
            if row["value"] is not None:
                prior_values.append(row["value"])


def test_median_is_exact_for_odd_even_and_tied_groups(spark):
    rng = Random(1)
    groups = {
        size: [float(rng.randint(0, size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 999, 1000)
    }
    df = create_small_table(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "size INT, x DOUBLE",
    )
    medians_df = (
        rank_distinct_values(df, ["size"], "x").groupBy("size").agg(exact_median("x"))
    )
    assert dict(collect_tuples(medians_df)) == {
        size: statistics.median(values) for size, values in groups.items()
    }


def test_trailing_windows_span_block_boundaries(spark):
    rng = Random(2)
    values = [float(rng.randint(1, 10**6)) for _ in range(7000)]
    rows = [
        ("AAABBB", utc("2024-01-01 00:00") + 3 * step * MINUTE, x)
        for step, x in enumerate(values)
    ]
    series_df = create_small_table(
        spark, rows, "pair STRING, ts TIMESTAMP, x DOUBLE"
    ).withColumn("day", clock.day_number("ts"))
    windows = {
        "one": Trailing("x", 1, sum_of),
        "sum": Trailing("x", 30, sum_of),
        "max": Trailing("x", 275, greatest),
    }
    result = collect_records(
        with_trailing_aggregates(
            split_into_blocks(series_df, before=274), windows
        ).filter(~col("borrowed")),
        "ts",
    )

    assert len({row["block"] for row in result}) > 1
    assert [row["one"] for row in result] == values
    for end, row in enumerate(result, start=1):
        assert row["sum"] == (sum(values[end - 30 : end]) if end >= 30 else None)
        assert row["max"] == max(values[max(end - 275, 0) : end])


def test_merges_intervals_across_multiple_days(spark):
    rng = Random(3)
    starts = sorted(
        utc("2024-01-01 00:00") + timedelta(hours=rng.randrange(1200))
        for _ in range(200)
    )
    intervals = [
        (start, start + timedelta(hours=rng.choice([0] * 20 + [1, 2, 70])), 1)
        for start in starts
    ]
    expected = []
    for start, end, _ in intervals:
        if expected and start - expected[-1][1] <= timedelta(hours=2):
            expected[-1] = (
                expected[-1][0],
                max(end, expected[-1][1]),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))

    daily_intervals = []
    for start, end, n in intervals:
        while (midnight := start.replace(hour=0) + timedelta(days=1)) <= end:
            daily_intervals.append((start, midnight - timedelta.resolution, 0))
            start = midnight
        daily_intervals.append((start, end, n))
    intervals_df = create_small_table(
        spark, daily_intervals, "start TIMESTAMP, end TIMESTAMP, n BIGINT"
    )
    assert (
        collect_tuples(
            merge_intervals(intervals_df, [], max_gap_seconds=7200, n=F.sum), "start"
        )
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_falls_back_to_salting_above_broadcast_limit(
    spark, skewed, configure, how
):
    lookup_df = create_small_table(
        spark,
        [("hot", 1), ("rare", 2), ("rare", 3), ("unused", 4)],
        "key STRING, fact INT",
    )
    broadcast_df = lookup_join(skewed, lookup_df, ["key"], how, salt_by="serial")
    configure(BROADCAST_LIMIT_CONF_KEY, "10")
    salted_df = lookup_join(skewed, lookup_df, ["key"], how, salt_by="serial")

    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert_same_rows(broadcast_df, skewed.join(lookup_df, "key", how))
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = create_small_table(
        spark, [("hot", 1), ("warm", 2)], "key STRING, fact INT"
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], salt_by="serial")
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize(
    ("width", "tasks"), [("200", [1, 2, 40]), ("20000", [2, 8, 157])]
)
def test_replicates_only_hot_keys_in_proportion_to_row_count(
    spark, configure, width, tasks
):
    configure("spark.sql.shuffle.partitions", width)
    row_id = col("id")
    key = (
        when(row_id < 40_000, -1)
        .when(row_id < 42_000, -2)
        .when(row_id < 42_300, -3)
        .otherwise(row_id % 40_000)
    )
    df = spark.range(400_000, numPartitions=1).select(key.alias("key"))
    hot_keys = HotKeys(df, ["key"])
    assert not HotKeys(df.filter(col("key") >= 0), ["key"])

    result = collect_tuples(
        hot_keys.with_tasks(spark.range(-3, 40_000).toDF("key")), "key"
    )
    assert [n for _, n in result] == tasks + [1] * 40_000


@pytest.mark.parametrize(
    ("serials", "count"),
    [([5], 3), ([-(2**63), 0, 0, 2**63 - 1], 3), (list(range(10)), 4)],
)
def test_batches_contain_every_row_exactly_once_in_order(spark, serials, count):
    batches = split_into_batches(
        create_small_table(spark, [(n,) for n in serials], "n BIGINT"), "n", count
    )
    assert len(batches) <= count
    assert [n for batch in batches for (n,) in collect_tuples(batch, "n")] == serials
