"""Train a Kneser-Ney language model and score documents with it.

N-grams are not pruned. Workers memory-map the model's tables and score without a shuffle. If the tables are
too large for one machine, the lookup keys are shuffled to the shards instead.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cache, lru_cache, partial
from itertools import product
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from barwright.llm.arrays import split_text_batches
from barwright.llm.corpus import encode_utf8
from barwright.llm.kneser_ney import SCORE_SCHEMA, KneserNey, estimate_discounts
from barwright.llm.ngram_tables import (
    BLOCK_FIELDS,
    BLOCK_SCHEMA,
    ShardId,
    ShardFiles,
    TableWriter,
    search_sorted_keys,
    pack_block,
    shard_ranges,
    token_windows,
    unpacked,
)
from barwright.session import create_scratch_folder, materialize_as_parquet
from barwright.sources.filesystem import Folder

MANIFEST = "model.json"
TEXT_BYTES_PER_SHARD = 2**24
SLICE_BYTES = 2**22
MAX_MAPPED_BYTES = 16 * 2**30
SHARD_STATS_SCHEMA = (
    "length BIGINT, capped_count BIGINT, grams BIGINT, count BIGINT, frequency BIGINT"
)
ROUTED_SCHEMA = f"{BLOCK_SCHEMA}, part BIGINT"
ROUTED_FIELDS = BLOCK_FIELDS.append(pa.field("part", pa.int64()))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. If ``folder`` isn't ``mounted`` on every worker, Spark distributes it for memory mapping."""

    folder: str
    mounted: bool
    smoothing: KneserNey

    def score(
        self, docs: DataFrame, max_mapped_bytes: int = MAX_MAPPED_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of ``text``, with null treated as empty. ``base_score`` is the same under
        an add-one unigram baseline, and ``n_known`` counts the tokens seen in training. ``max_mapped_bytes``
        selects the execution strategy and does not affect the result.
        """
        texts = docs.select(
            col("doc_id").cast("long"), encode_utf8("text").alias("text")
        )
        scores = (
            self._mapped(texts)
            if self.smoothing.n_bytes <= max_mapped_bytes
            else self._routed(texts)
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def _mapped(self, texts: DataFrame) -> DataFrame:
        if not self.mounted:
            texts.sparkSession.sparkContext.addFile(
                quote(self.folder, safe="/:@"), recursive=True
            )
        return texts.mapInArrow(
            partial(_score_with_mmap, self.smoothing, self.folder, self.mounted),
            SCORE_SCHEMA,
        )

    def _routed(self, texts: DataFrame) -> DataFrame:
        """Partition the texts, look up each partition's distinct keys in the shards, and score with the matches."""
        smoothing = self.smoothing
        partition_id = pmod(
            xxhash64(monotonically_increasing_id()),
            lit(_estimate_num_partitions(texts, SLICE_BYTES)),
        )
        partitioned_df = materialize_as_parquet(texts.withColumn("part", partition_id))
        requests = partitioned_df.groupBy("part").applyInArrow(
            lambda rows: _build_lookup_requests(smoothing, rows), ROUTED_SCHEMA
        )
        requests_by_shard = requests.repartitionById(
            smoothing.shards, "number"
        ).sortWithinPartitions(*ShardId._fields)
        shard_subsets = requests_by_shard.mapInArrow(
            partial(_fetch_shard_subsets, self.folder), ROUTED_SCHEMA
        )
        cogrouped = partitioned_df.groupBy("part").cogroup(
            shard_subsets.groupBy("part")
        )
        return cogrouped.applyInArrow(
            lambda rows, blocks: _score_with_shard_subsets(smoothing, rows, blocks),
            SCORE_SCHEMA,
        )


def train_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Train a model on ``text`` and write it to a new ``folder`` (by default, an application-scoped scratch folder).

    One shard is created per ``shard_bytes`` of text to bound task memory. Null text is treated as empty, and rows
    are not deduplicated. A model trained on no rows contains only the unknown token and scores every text 0.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = docs.sparkSession
    model_dir = Folder(spark, folder or create_scratch_folder(spark))
    if model_dir.contains("*"):
        raise FileExistsError(f"{model_dir.path} is not empty")
    model_dir.create("_STARTED", "")
    texts = docs.select(encode_utf8("text").alias("text"))
    n_shards = _estimate_num_partitions(texts, shard_bytes)
    TableWriter(model_dir.path, order, n_shards).count(texts)

    stats_df = spark.range(n_shards).mapInArrow(
        partial(_compute_shard_stats, model_dir.path, order), SHARD_STATS_SCHEMA
    )
    sums = np.zeros((3, order, 6), np.int64)
    for length, capped_count, *totals in (
        stats_df.groupBy(stats_df.columns[:2]).sum(*stats_df.columns[2:]).collect()
    ):
        sums[:, length - 1, capped_count] = totals
    counts_of_counts, counts, frequencies = sums.tolist()
    smoothing = KneserNey(
        order,
        n_shards,
        n_bytes=model_dir.size(),
        n_tokens=sum(frequencies[0]),
        n_types=sum(counts_of_counts[0]),
        discounts=[estimate_discounts(histogram) for histogram in counts_of_counts],
        empty_context=[
            sum(counts[0]),
            counts_of_counts[0][1],
            counts_of_counts[0][2],
            sum(counts_of_counts[0][3:]),
        ],
    )
    model_dir.create(MANIFEST, json.dumps(asdict(smoothing)))
    return load_model(spark, model_dir.path)


def load_model(
    spark: SparkSession, folder: str, mounted: bool | None = None
) -> LanguageModel:
    """Load the model that :func:`train_model` wrote to ``folder``. ``mounted`` defaults to true for ``file:`` paths."""
    model_dir = Folder(spark, folder)
    manifest = model_dir.read_last(MANIFEST)
    if manifest is None:
        raise FileNotFoundError(f"{model_dir.path} holds no finished model")
    mounted = model_dir.path.startswith("file:") if mounted is None else mounted
    return LanguageModel(model_dir.path, mounted, KneserNey(**json.loads(manifest)))


def _estimate_num_partitions(texts: DataFrame, bytes_per_partition: int) -> int:
    return math.ceil(
        (texts.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / bytes_per_partition
    )


def _compute_shard_stats(
    folder: str, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bucket n-grams by count (1, 2, 3, 4, 5+) per shard and order, and yield each bucket's size and value sums."""
    files = ShardFiles(folder)
    shard_numbers = [number for batch in batches for number in batch["id"].to_pylist()]
    for length, shard_number in product(range(1, order + 1), shard_numbers):
        if columns := files.read(ShardId("grams", length, shard_number)):
            weights = {
                "grams": None,
                "count": columns[1],
                "frequency": columns[2] if length == 1 else None,
            }
            capped_counts = np.minimum(columns[1], 5).astype(np.intp)
            sums = {
                name: np.bincount(capped_counts, weight, 6).astype(np.int64)
                for name, weight in weights.items()
            }
            yield pa.record_batch(
                {"length": [length] * 6, "capped_count": np.arange(6), **sums}
            )


def _score_with_mmap(
    smoothing: KneserNey, folder: str, mounted: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_shard = cache(
        ShardFiles(
            folder if mounted else f"file:{SparkFiles.get(folder.rpartition('/')[2])}"
        ).read
    )
    return (
        smoothing.score(batch, read_shard)
        for batch in split_text_batches(batches, SLICE_BYTES)
    )


def _build_lookup_requests(smoothing: KneserNey, rows: pa.Table) -> pa.Table:
    windows, _ = token_windows(rows["text"].to_pylist(), smoothing.order)
    blocks = []
    for kind, length, keys in smoothing.wanted_keys(windows):
        unique_keys = np.unique(keys)
        for shard_number, key_range in shard_ranges(unique_keys, smoothing.shards):
            blocks.append(
                {
                    **pack_block(
                        ShardId(kind, length, shard_number),
                        unique_keys[None, key_range],
                    ),
                    "part": rows["part"][0].as_py(),
                }
            )
    return pa.Table.from_pylist(blocks, ROUTED_FIELDS)


def _fetch_shard_subsets(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_shard = lru_cache(maxsize=1)(ShardFiles(folder).read)
    for requests in batches:
        blocks = []
        for request in requests.to_pylist():
            shard, (lookup_keys,) = unpacked(request)
            if columns := read_shard(shard):
                indices, found_mask = search_sorted_keys(columns[0], lookup_keys)
                if found_mask.any():
                    entries = np.array(
                        [column[indices[found_mask]] for column in columns], np.uint64
                    )
                    blocks.append(
                        {**pack_block(shard, entries), "part": request["part"]}
                    )
        yield pa.RecordBatch.from_pylist(blocks, ROUTED_FIELDS)


def _score_with_shard_subsets(
    smoothing: KneserNey, rows: pa.Table, blocks: pa.Table
) -> pa.Table:
    shard_subsets = dict(map(unpacked, blocks.to_pylist()))
    batches = split_text_batches(rows.to_batches(), SLICE_BYTES)
    return pa.Table.from_batches(
        smoothing.score(batch, lambda shard: shard_subsets.get(shard, []))
        for batch in batches
    )
