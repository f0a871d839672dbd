"""Tests that indexed top-k search exactly matches brute-force search."""

import math
from random import Random

import numpy as np
import pytest

from barwright.llm.corpus import SCHEMAS
from barwright.llm.jobs import nearest_vectors
from barwright.llm.search import (
    IndexShard,
    build_index,
    quantize_embeddings,
    search_top_k,
)
from barwright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import run_corpus_sql, with_conflicting_columns
from tests.tables import collect_tuples


def make_vectors(spark, rows):
    embeddings_df = create_small_table(
        spark, [(*row, None) for row in rows], SCHEMAS["embeddings"]
    )
    return quantize_embeddings(with_conflicting_columns(embeddings_df))


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in rows
    }
    for query_id, query in sorted(vectors.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)
        )


def test_sample_nearest_vectors_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        nearest_vectors(spark, sample_dir),
        run_corpus_sql("highest_inner_products", sample_dir),
    )


def test_handles_ties_outliers_and_invalid_vectors_across_shards_and_blocks(spark):
    rng = Random(0)
    vectors = [
        [rng.gauss(0, scale) for _ in range(12)] for scale in [0.01, 0.3, 0.3, 2] * 80
    ]
    vectors += [vectors[1]] * 100 + [[0.0] * 12, [], [0.5], [0.1] * 20]
    vectors += [[1e6, rng.randint(-9, 9) / 256] for _ in range(12)]
    rows = list(zip(rng.sample(range(-999, 999), len(vectors)), vectors))
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [-math.inf], [1e30]]
    vectors_df = make_vectors(
        spark, [*rows, rows[0], (None, [1.0]), *enumerate(invalid_vectors, start=2000)]
    )

    top_k_df = search_top_k(
        build_index(vectors_df, vectors_per_shard=60),
        vectors_df,
        3,
        queries_per_block=300,
    )
    assert collect_tuples(top_k_df, "query_id", "rank") == list(
        brute_force_top_k(rows, 3)
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [0.0])], [(1, []), (2, [])], [(1, [0.5]), (2, [-0.5]), (3, [-0.001])]],
)
def test_handles_fewer_than_k_candidates(spark, rows):
    vectors_df = make_vectors(spark, rows)
    assert collect_tuples(
        search_top_k(build_index(vectors_df), vectors_df, 5), "query_id", "rank"
    ) == list(brute_force_top_k(rows, 5))


def test_pruning_leaves_few_candidates_to_rescore(spark):
    rows = enumerate(np.random.default_rng(0).normal(0, 0.125, (2000, 64)).tolist())
    (row,) = build_index(make_vectors(spark, rows)).toArrow().to_struct_array()
    shard = IndexShard(row)
    candidates = shard.possible_members(shard.ids[:50], shard.vectors[:50], 5)
    assert 5 <= min(map(len, candidates)) <= max(map(len, candidates)) < 100
