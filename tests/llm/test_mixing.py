"""Test that source mixes meet their targets, are subsets of larger-budget mixes, and don't depend on row order."""

import re
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from barwright.llm.jobs import TRAINING_MIX, source_mix
from barwright.llm.mixing import (
    MixConfig,
    compute_mix_counts,
    mix_documents,
    compute_source_thresholds,
)
from barwright.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.compare import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_records, collect_tuples


def reference_targets(sizes, weights, budget):
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        remaining_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_meets_training_targets(mix_counts, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    for row in mix_counts:
        rows_by_source[row["source"]].append(row)
    assert Counter((row["doc_id"], row["size"]) for row in mix_counts) == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in docs
    )
    for source, target in reference_targets(sizes, weights, 1.5).items():
        rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_sample_sources_meet_targets_within_half_a_document(spark, sample_dir):
    mix_df = source_mix(spark, sample_dir)
    assert_meets_training_targets(
        collect_records(mix_df), read_stored_rows(sample_dir, "documents")
    )
    assert not re.search("Python|Pandas|Arrow|Sort", get_executed_plan(mix_df))


def test_handles_edge_case_sources_and_texts_with_broadcast_disabled(spark, configure):
    configure(BROADCAST_LIMIT_CONF_KEY, "0")
    rng = Random(0)
    sources = rng.choices(
        [None, "", "Z", "a", "é", "￿", "😀"], [40, 1, 20, 2, 10, 5, 20], k=300
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        (500, None, "wordless"),
        *[(501, "a repeat", "Z")] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    counts = collect_records(compute_mix_counts(docs_df, TRAINING_MIX))
    assert_meets_training_targets(counts, collect_records(docs_df))

    sampled_df = mix_documents(docs_df.repartition(5, "text"), TRAINING_MIX)
    assert sampled_df.dtypes == docs_df.dtypes
    assert Counter(collect_tuples(sampled_df.select("doc_id"))) == Counter(
        (row["doc_id"],) for row in counts for _ in range(row["copies"])
    )


def test_refines_oversized_buckets_and_copies_are_monotonic_in_budget(spark):
    source = when(col("id") % 3 == 0, "small").otherwise("large")
    docs_df = spark.range(150_000).select(
        col("id").alias("doc_id"), lit("w").alias("text"), source.alias("source")
    )
    counts_df = compute_mix_counts(
        docs_df, MixConfig({"small": 1, "large": 1}, budgets=(0.1, 0.5, 1.5))
    )
    totals_df = counts_df.groupBy("budget", "source").sum("taken")
    assert [row[-1] for row in collect_tuples(totals_df, "budget", "source")] == [
        7500,
        7500,
        37_500,
        37_500,
        125_000,
        100_000,
    ]
    copies_df = counts_df.groupBy("doc_id").agg(
        sort_array(collect_list(struct("budget", "copies"))).alias("mixes")
    )
    assert copies_df.where(col("mixes.copies") != sort_array("mixes.copies")).isEmpty()


def test_partially_samples_large_duplicate_group_at_threshold(spark):
    doc_id = when(col("id") < 1000, col("id")).alias("doc_id")
    docs_df = spark.range(0, 60_000, 1, 2).select(
        doc_id, lit("w w").alias("text"), lit(None).alias("source")
    )
    docs_df = with_conflicting_columns(
        docs_df.withColumn("source", col("source").cast("string"))
    )
    counts_df = (
        compute_mix_counts(docs_df, MixConfig([1], budgets=(0.4, 1.5)))
        .groupBy("budget")
        .agg(count("*"), F.sum("taken"))
    )
    assert collect_tuples(counts_df, "budget") == [
        (0.4, 60_000, 48_000),
        (1.5, 60_000, 180_000),
    ]
    assert mix_documents(docs_df, TRAINING_MIX).count() == 90_000


def test_unconfigured_sources_get_zero_target_even_if_budget_is_unmet(spark):
    docs_df = make_documents(
        spark, [(1, "abc", "books"), (2, "abcde", None), (3, "abcdefg", "spam")]
    )
    thresholds_df = compute_source_thresholds(
        docs_df,
        MixConfig({"books": 5, None: 1}, budgets=(9,), max_epochs=3),
        col("n_chars"),
    )
    targets = collect_tuples(
        thresholds_df.select("source", "target", "epochs"), "source"
    )
    assert targets == [("books", 9, 3), ("spam", 0, 0), (None, 15, 3)]


def test_empty_input_returns_empty_mix(spark):
    assert (
        collect_tuples(compute_mix_counts(make_documents(spark, []), TRAINING_MIX))
        == []
    )
