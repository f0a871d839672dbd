"""Best-fit bin packing of documents into training sequences, separating duplicates and capping sources per bin.

Only documents longer than a sequence are split, into full-length chunks and a remainder (Ding et al., 2024).
Chunks are hash-partitioned into shards of bounded size, and each shard is packed with best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from barwright.llm.corpus import (
    ROW_KEY,
    WORD,
    to_doc_key,
    explode_copies,
    split_copies_into_runs,
    row_key,
    word_count,
)
from barwright.operators.columns import with_columns_once
from barwright.session import get_shuffle_partitions, materialize_as_parquet

PIECE_COLUMNS = ["doc_id", "copy", "start", "n_tokens", "source", "cluster"]
PLACED_SCHEMA = (
    "doc_id BIGINT, copy BIGINT, start BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT, "
    "bin_id BIGINT, offset BIGINT"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of ``capacity`` tokens, each from at most ``max_sources`` sources.

    A larger ``pieces_per_shard`` leaves fewer partially filled sequences but uses more memory per task.
    """

    capacity: int = 2048
    max_sources: int = 4
    pieces_per_shard: int = 8192

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_sources, self.pieces_per_shard) < 1:
            raise ValueError(
                "capacity, max_sources and pieces_per_shard must be positive"
            )


@dataclass
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents (``doc_id``, ``text``, ``source``) via :func:`pack_items`, using word tokens and text-hash clusters."""
    items = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("n_tokens"),
        xxhash64("text").alias("cluster"),
    )
    return pack_items(items, config)


def build_sequence_texts(
    chunks: DataFrame, docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Build sequence texts from the ``chunks`` that :func:`pack_documents` returned for the same ``docs`` and ``config``.

    Returns one row per ``bin_id`` with ``n_tokens``, the space-joined words in ``text``, and the document
    boundaries in ``doc_ids`` and ``offsets`` for an attention mask. Texts are split before the shuffle to
    avoid shuffling the whole document with each chunk. Documents with no words are omitted.
    """
    doc_words = docs.select(*row_key(), "text")
    doc_words = with_columns_once(
        doc_words, words=regexp_extract_all("text", lit(WORD), 0)
    ).drop("text")
    starts = sequence(lit(0), greatest(size("words") - 1, lit(0)), lit(config.capacity))

    def extract_chunk(start: Column) -> Column:
        text = concat_ws(" ", F.slice("words", start + 1, config.capacity))
        return struct(start.cast("long").alias("start"), text.alias("text"))

    chunk_key = [*ROW_KEY, "start"]
    chunk_texts = materialize_as_parquet(
        doc_words.select(
            *ROW_KEY, inline(transform(starts, extract_chunk))
        ).dropDuplicates(chunk_key)
    )
    key_columns = {"doc_key": to_doc_key("doc_id"), "text_key": col("cluster")}
    packed_chunks = (
        chunks.filter(isnotnull("bin_id"))
        .withColumns(key_columns)
        .join(chunk_texts.hint("merge"), chunk_key)
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "text")))
    return packed_chunks.groupBy("bin_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        concat_ws(" ", sorted_chunks["text"]).alias("text"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def pack_items(items: DataFrame, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Assign every token of ``items`` (``doc_id``, ``n_tokens``, ``source``, and a BIGINT ``cluster``) to a bin.

    Returns one row per chunk, with its ``source`` and ``cluster``: tokens ``start`` to ``start + n_tokens`` of
    a ``copy`` of ``doc_id`` are assigned to ``bin_id`` at ``offset``. The result is deterministic.

    No bin contains two chunks from the same cluster. Duplicate rows become numbered copies and go to separate
    bins even if their cluster is null. Null counts as a distinct source. A document whose ``n_tokens`` is null
    or not positive yields one empty chunk with no bin. Other columns are ignored.
    """
    length = greatest(col("n_tokens").cast("long"), lit(0)).alias("length")
    item_columns = [
        col("doc_id").cast("long"),
        col("source").cast("string"),
        col("cluster").cast("long"),
        length,
    ]
    item_counts = items.select(*item_columns)
    item_counts = materialize_as_parquet(
        item_counts.groupBy(*item_counts.columns).agg(F.count("*").alias("copies"))
    )
    chunk_count_df = item_counts.agg(
        F.sum(col("copies") * greatest(ceil(col("length") / config.capacity), lit(1)))
    )
    n_shards = math.ceil((chunk_count_df.first()[0] or 1) / config.pieces_per_shard)

    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(config.capacity))
    chunks = split_copies_into_runs(item_counts).withColumn("start", explode(starts))
    chunks = chunks.withColumns(
        {
            "n_tokens": least(col("length") - col("start"), lit(config.capacity)),
            "shard": pmod(xxhash64(*chunks.columns), lit(n_shards)),
        }
    )
    sharded_chunks = explode_copies(
        chunks.repartition(get_shuffle_partitions(items.sparkSession), "shard")
    )
    return sharded_chunks.groupBy("shard").applyInArrow(
        lambda rows: _pack_shard(config, rows), PLACED_SCHEMA
    )


def pack_best_fit(
    chunks: Sequence[tuple[int, Hashable, Hashable]], config: PackingConfig
) -> list[tuple[int, int]]:
    """Pack (length, cluster, source) chunks in input order and return the bin number and offset of each.

    Bins are sorted by remaining capacity and track their sources and clusters in bitmaps. The search starts
    at the fullest bin with enough capacity and scans forward to the first compatible one. For consecutive
    identical chunks it resumes from the previous position, so packing many copies takes linear time.
    """
    repeated_clusters = [
        cluster
        for cluster, count in Counter(cluster for _, cluster, _ in chunks).items()
        if count > 1
    ]
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)}
    source_bits = {
        source: 1 << bit
        for bit, source in enumerate({source for _, _, source in chunks})
    }

    bins: list[_Bin] = []
    remaining_capacity = attrgetter("room")
    placements, previous_chunk, position = [], None, 0
    for chunk in chunks:
        length, cluster, source = (
            chunk[0],
            cluster_bits.get(chunk[1], 0),
            source_bits[chunk[2]],
        )
        position = (
            position + 1
            if chunk == previous_chunk
            else bisect_left(bins, length, key=remaining_capacity)
        )
        while position < len(bins) and (
            bins[position].clusters & cluster
            or (bins[position].sources | source).bit_count() > config.max_sources
        ):
            position += 1
        target_bin = (
            bins.pop(position)
            if position < len(bins)
            else _Bin(len(bins), config.capacity)
        )
        placements.append((target_bin.number, config.capacity - target_bin.room))
        target_bin.room -= length
        target_bin.sources |= source
        target_bin.clusters |= cluster
        bins.insert(
            bisect_left(bins, target_bin.room, key=remaining_capacity), target_bin
        )
        previous_chunk = chunk
    return placements


def _pack_shard(config: PackingConfig, rows: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("cluster", "source", "doc_id", "start", "copy")
    ]
    rows = rows.sort_by([("n_tokens", "descending"), *tie_breakers])
    records = zip(
        *(
            rows[name].to_pylist()
            for name in ("n_tokens", "cluster", "source", "doc_id")
        )
    )
    chunks = [
        (length, ("own", doc_id) if cluster is None else cluster, source)
        for length, cluster, source, doc_id in records
        if length
    ]
    bin_numbers, offsets = placements = np.zeros((2, len(rows)), np.int64)
    placements[:, : len(chunks)] = np.reshape(pack_best_fit(chunks, config), (-1, 2)).T
    is_empty = np.arange(len(rows)) >= len(chunks)
    bin_ids = pa.array(bin_numbers + (rows["shard"][0].as_py() << 32), mask=is_empty)
    packed_chunks = rows.select(PIECE_COLUMNS).append_column("bin_id", bin_ids)
    return packed_chunks.append_column("offset", pa.array(offsets, mask=is_empty))
