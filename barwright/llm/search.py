"""Exact score-at-a-time top-k inner-product search over an impact-ordered index (Anh and Moffat, 2006).

Vectors are hash-partitioned into shards of bounded size. Within a shard, a posting segment lists the vectors
with the same quantized impact in one dimension. A search accumulates segments in descending order of absolute
impact. A vector's score can still change by at most the norm of its unprocessed residual times the norm of
the query, so a vector whose upper bound is below the k-th lower bound is safely pruned. Once few candidates
remain, the scan terminates early and they are rescored with exact integer arithmetic.

Queries are grouped into blocks, and each (block, shard) pair is processed in one task. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from barwright.llm.arrays import run_starts, start_offsets
from barwright.session import get_shuffle_partitions, materialize_as_parquet

VECTORS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 2048
QUERY_BATCH_SIZE = 256
IMPACT_LEVELS = 32
# Postings are split into this many equal tiers, and pruning is attempted after each one.
TIERS = 8
INDEX_SCHEMA = (
    "shard BIGINT, ids ARRAY<BIGINT>, components ARRAY<BIGINT>, unit BIGINT, "
    "dimensions ARRAY<BIGINT>, impacts ARRAY<BIGINT>, sizes ARRAY<BIGINT>, postings ARRAY<INT>"
)
HIT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` component x to floor(scale * x), and materialize ``vec_id`` and ``vector``.

    Drops rows with a null id, vector or component, a non-finite component, or a squared norm that could
    overflow a long. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_embeddings = embeddings.filter(
        isnotnull("vec_id") & (squared_norm_bound < 2.0**63)
    )
    vectors = valid_embeddings.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )
    return materialize_as_parquet(
        vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def build_index(
    vectors: DataFrame, vectors_per_shard: int = VECTORS_PER_SHARD
) -> DataFrame:
    """Materialize an index of :func:`quantize_embeddings` output, with one row of vectors and ordered segments per shard."""
    n_shards = max(math.ceil(vectors.count() / vectors_per_shard), 1)
    sharded_vectors = vectors.select(
        pmod(xxhash64("vec_id"), lit(n_shards)).alias("shard"), "vec_id", "vector"
    )
    return materialize_as_parquet(
        sharded_vectors.groupBy("shard").applyInArrow(_index_shard, INDEX_SCHEMA)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``queries`` also comes from :func:`quantize_embeddings`. A query never matches its own id, and ties go to the
    smaller id. If there are fewer than ``k`` candidates, all are returned. Shorter vectors are zero-padded.
    """
    if k < 1:
        raise ValueError("k must be positive")
    last_block = max(math.ceil(queries.count() / queries_per_block), 1) - 1
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks = queries.groupBy(pmod(F.hash("vec_id"), lit(last_block + 1)).alias("block"))
    blocks = blocks.agg(collect_list(struct("vec_id", "vector")).alias("queries"))

    def replicate_for_join(rows: DataFrame, key_column: str, max_key: int) -> DataFrame:
        replicated = rows.withColumn(
            key_column, explode(sequence(lit(0), lit(max_key)))
        )
        replicated = replicated.withColumns(
            {key: col(key).cast("long") for key in ("shard", "block")}
        )
        return replicated.repartition(
            get_shuffle_partitions(rows.sparkSession), "shard", "block"
        ).hint("merge")

    tiles = replicate_for_join(index, "block", last_block).join(
        replicate_for_join(blocks, "shard", last_shard), ["shard", "block"]
    )
    hits = tiles.mapInArrow(partial(_search_tiles, k), HIT_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _index_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_matrix(rows["vector"])
    step_size = max(math.ceil(np.abs(vectors).max(initial=0) / IMPACT_LEVELS), 1)
    quantized = np.rint(vectors / step_size).astype(np.int64)
    vector_indices, dimensions = np.nonzero(quantized)
    impacts = quantized[vector_indices, dimensions]
    order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
    starts = run_starts(impacts[order], dimensions[order])
    shard = {
        "shard": rows["shard"][0].as_py(),
        "ids": rows["vec_id"].to_numpy(),
        "components": vectors.ravel(),
        "unit": step_size,
        "dimensions": dimensions[order[starts]],
        "impacts": impacts[order[starts]],
        "sizes": np.diff(starts, append=len(order)),
        "postings": vector_indices[order].astype(np.int32),
    }
    return pa.Table.from_pylist([shard])


def _search_tiles(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        shard = IndexShard(tile)
        queries = tile["queries"].values
        width = shard.vectors.shape[1]
        query_ids = queries.field("vec_id").to_numpy()
        query_vectors = _to_matrix(queries.field("vector"), width)[:, :width]
        for batch_indices in np.array_split(
            np.arange(len(query_ids)), math.ceil(len(query_ids) / QUERY_BATCH_SIZE)
        ):
            hits = []
            for query_index, candidates in zip(
                batch_indices,
                shard.possible_members(
                    query_ids[batch_indices], query_vectors[batch_indices], k
                ),
            ):
                scores = shard.vectors[candidates] @ query_vectors[query_index]
                top_k = np.argsort(-scores, kind="stable")[:k]
                hits.append(
                    [
                        np.full(len(top_k), query_ids[query_index]),
                        shard.ids[candidates[top_k]],
                        scores[top_k],
                    ]
                )
            yield pa.record_batch(
                list(np.hstack(hits)), names=["query_id", "vec_id", "score"]
            )


class IndexShard:
    """One row of the index, unpacked for searching."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.ids, components, dimensions, impacts, sizes, postings = (
            row[name].values.to_numpy()
            for name in (
                "ids",
                "components",
                "dimensions",
                "impacts",
                "sizes",
                "postings",
            )
        )
        self.vectors = components.reshape(len(self.ids), -1)
        values = impacts * row["unit"].as_py()
        starts = start_offsets(sizes)
        postings = postings.astype(np.intp)
        self._tiers: list[list[tuple[int, float, np.ndarray]]] = [
            [] for _ in range(TIERS)
        ]
        for dimension, value, start, size in zip(
            dimensions, values.tolist(), starts, sizes
        ):
            tier = self._tiers[start * TIERS // len(postings)]
            tier.append((dimension, float(value), postings[start : start + size]))

        # Residuals include the quantization error. The tolerance covers rounding in 32-bit accumulators.
        residuals = self.vectors.astype(np.float64)
        tolerance = (
            np.linalg.norm(residuals, axis=1) * (residuals.shape[1] + 8) * 2.0**-21
        )
        self._unread_lengths = []
        for segments in self._tiers:
            for dimension, value, vector_indices in segments:
                residuals[vector_indices, dimension] -= value
            self._unread_lengths.append(
                (np.linalg.norm(residuals, axis=1) + tolerance).astype(np.float32)
            )

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return, for each query, the indices of the candidate vectors that can't be pruned from its top ``k``."""
        candidates: dict[int, np.ndarray] = {}
        active_queries = np.arange(len(queries))
        query_norms = np.linalg.norm(queries, axis=1).astype(np.float32)
        scores = np.where(
            self.ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
        )
        kth = max(len(self.ids) - k, 0)
        # Rescoring this many candidates is cheaper than scanning another tier.
        rescore_threshold = max(k, len(self.ids) // (4 * TIERS))

        for tier, (segments, residual_norms) in enumerate(
            zip(self._tiers, self._unread_lengths), start=1
        ):
            weights = queries[active_queries].T.astype(np.float32, order="C")
            for dimension, value, vector_indices in segments:
                scores[vector_indices] += value * weights[dimension]

            partial_scores = scores.T.copy()
            margin = np.outer(query_norms[active_queries], residual_norms)
            kth_lower_bound = np.partition(partial_scores - margin, kth, axis=1)[
                :, [kth]
            ]
            is_candidate = (partial_scores + margin >= kth_lower_bound) & (
                partial_scores > -np.inf
            )
            is_done = (is_candidate.sum(axis=1) <= rescore_threshold) | (tier == TIERS)
            candidates.update(
                zip(
                    active_queries[is_done].tolist(),
                    map(np.flatnonzero, is_candidate[is_done]),
                )
            )
            active_queries = active_queries[~is_done]
            scores = scores.compress(~is_done, axis=1)
            if not len(active_queries):
                break
        return [candidates[query_index] for query_index in range(len(queries))]
