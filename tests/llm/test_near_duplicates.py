"""Test near-duplicate components against a brute-force all-pairs comparison. Texts and edits are synthetic."""

import math
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barwright.llm.components import (
    EDGE_SALT_BUCKETS,
    connected_components,
    find_spanning_edges,
)
from barwright.llm.jobs import near_duplicate_components
from barwright.llm.minhash import HASHES_PER_BATCH, SimilarityConfig
from barwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from barwright.operators.joins import BROADCAST_LIMIT_CONF_KEY
from barwright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    prose,
    run_corpus_sql,
    get_shingles,
    label_connected_components,
    with_conflicting_columns,
)
from tests.tables import collect_tuples


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_components(spark, sample_dir),
        run_corpus_sql("shingle_components", sample_dir),
    )


def test_handles_large_clusters_chains_and_edge_cases_with_small_blocks(
    spark, configure
):
    configure(BROADCAST_LIMIT_CONF_KEY, "0")
    rng = Random(0)
    base = prose(rng, 100)
    passage = prose(rng, 80)
    long_text = prose(rng, 40_000)
    texts = [base] * 40 + [
        apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [f"{passage} {prose(rng, rng.randint(5, 30))}" for _ in range(40)]
    texts += [long_text, apply_random_edits(rng, long_text, 500), prose(rng, 100)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    # Sharing 17 of 20 shingles is exactly at the 0.85 Jaccard threshold; 16 of 19 is just below it.
    at_threshold = prose(rng, 22).split()
    below_threshold = prose(rng, 21).split()
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:19],
            below_threshold,
            below_threshold[:18],
        )
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords\n",
        "words two",
        "É b",
        "é b",
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    components = brute_force_components(texts_by_id, 3, "0.85")
    expected = [
        (i, len(get_shingles(texts_by_id[i], 3)), label, label == i)
        for i, label in components.items()
    ]

    unrelated_text = prose(rng, 12)
    base_label = components[next(iter(texts_by_id))]
    edge_case_rows = [
        (None, base),
        (None, prose(rng, 9)),
        (900, unrelated_text),
        (900, unrelated_text),
        (900, base),
    ]
    expected += [
        (None, 98, base_label, False),
        (None, 7, None, True),
        *[(900, 10, 900, True)] * 2,
        (900, 98, base_label, False),
    ]

    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts_by_id.items(), *edge_case_rows])
    )
    components_df = find_near_duplicates(
        docs_df, SimilarityConfig(3, 0.85), block_documents=16
    )
    assert sorted(collect_tuples(components_df), key=repr) == sorted(expected, key=repr)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = Random(1)
    text, other = prose(rng, 200), prose(rng, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(rng, text, 2)),
        (4, other),
        (4, other),
        (4, other.upper()),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduped_df.select("doc_id", "node"), "doc_id") == [
        (2, "node"),
        (4, "node"),
        (5, "node"),
        (6, "node"),
    ]


def test_empty_input_returns_no_components(spark):
    assert collect_tuples(find_near_duplicates(make_documents(spark, []))) == []


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashing_preserves_set_and_intersection_sizes(width):
    rng = Random(width)
    fragments = ["a", "A", "b", " ", " ", "\n", "é", "\x00", "abcdefgh"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(80)]
    hashes, sizes = SimilarityConfig(width).shingles([text.encode() for text in texts])
    actual = [
        set(doc_hashes.tolist())
        for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    expected = [get_shingles(text, width) for text in texts]
    assert sizes.tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(3, 0.85), SimilarityConfig(5, 0.7, 0.01, 4)],
)
def test_false_negative_rate_at_threshold_is_within_configured_bound(similarity):
    def compute_pruning_probability(jaccard):
        match_prob = jaccard + (1 - jaccard) / 256
        n = HASHES_PER_BATCH
        batch_pmf = [
            math.comb(n, m) * match_prob**m * (1 - match_prob) ** (n - m)
            for m in range(n + 1)
        ]
        surviving_mass, pruned_mass = np.ones(1), 0.0
        for min_matches in similarity.fewest_matches():
            surviving_mass = np.convolve(surviving_mass, batch_pmf)
            pruned_mass += surviving_mass[:min_matches].sum()
            surviving_mass[:min_matches] = 0
        return pruned_mass

    lsh_miss_prob = (
        1 - similarity.threshold**similarity.band_rows
    ) ** similarity.n_bands
    assert (
        lsh_miss_prob + compute_pruning_probability(similarity.threshold)
        <= similarity.miss_probability
    )
    assert compute_pruning_probability(similarity.threshold - 0.35) > 0.999


@pytest.mark.parametrize("shares", [3, EDGE_SALT_BUCKETS])
def test_connected_components_on_long_path_and_star_graphs(spark, shares):
    nodes = Random(2).sample(range(10_000), 400)
    edges = [
        *pairwise(nodes[:100]),
        *pairwise(sorted(nodes[100:200])),
        *[(10_000, leaf) for leaf in nodes[200:]],
    ]
    edges_df = create_small_table(
        spark, [*edges, *edges[:9], (-1, -1)], "node BIGINT, other BIGINT"
    )
    components_df = connected_components(edges_df, shares)
    assert collect_tuples(components_df, "node") == sorted(
        label_connected_components([*nodes, 10_000], edges).items()
    )


def test_large_similar_group_needs_linear_comparisons_with_bounded_blocks(spark):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_edge_predicate(rows):
        kinds = rows["kind"].to_numpy()

        def is_same_kind(left, right):
            n_comparisons.add(len(left))
            return kinds[left] == kinds[right]

        return is_same_kind

    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    nodes_df = spark.range(5000).select(
        col("id").alias("node"), (col("id") < 3).alias("kind")
    )
    members_df = nodes_df.select(
        "node", zero.alias("group"), one.alias("weight"), zero.alias("centrality")
    )
    edges = collect_tuples(
        find_spanning_edges(members_df, nodes_df, make_edge_predicate, block_weight=100)
    )
    assert set(label_connected_components(range(5000), edges).values()) == {0, 3}
    assert n_comparisons.value < 5 * 5000
