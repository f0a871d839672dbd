"""Cross-document line deduplication using line hashes and per-document keep bitmaps.

Text is split on ``\\n``; null or empty text is treated as one empty line. Each line is normalized by
trimming ASCII whitespace and lowercasing A to Z. If a normalized line has at least ``min_chars`` code
points, all its occurrences are kept in the lowest-id document that contains it and removed from all others.

Rows with the same id are treated as one document, so duplicate rows do not remove lines from each other.
Null ids sort last.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    size,
    when,
)

from barwright.llm.arrays import columns_to_numpy, run_start_per_row, split_text_batches
from barwright.llm.corpus import (
    ROW_KEY,
    WORD,
    to_doc_id,
    join_on_row_key,
    row_key,
    encode_utf8,
)
from barwright.operators.columns import with_columns_once
from barwright.session import get_shuffle_partitions, materialize_as_parquet

MIN_CHARS = 10
SLICE_BYTES = 2**22
LINE_HASH = ["hash_high", "hash_low"]
LINE_SCHEMA = "hash_high BIGINT, hash_low BIGINT, doc_key BIGINT, text_key BIGINT, position INT, n_lines INT"


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Materialize a keep bitmap for each distinct (id, text) in ``docs`` that has lines to remove.

    The result contains ``doc_id``, the row key, ``n_lines``, ``n_dropped`` and ``keep``, a zlib-compressed
    bitmap with one bit per line, set if the line is retained. Text is never shuffled.

    The 128-bit line hashes are range-partitioned and sorted by hash, document and position, which spreads
    very frequent lines across partitions to avoid skew. Each partition is deduplicated in a streaming pass,
    except for its first and last hash, which may continue in an adjacent partition.
    """
    texts = docs.select(*row_key(), encode_utf8("text").alias("text"))
    lines = materialize_as_parquet(
        texts.mapInArrow(partial(_hash_lines, min_chars), LINE_SCHEMA)
    )
    sort_keys = [*LINE_HASH, *ROW_KEY, "position"]
    sorted_lines = lines.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    flagged_lines = materialize_as_parquet(
        sorted_lines.mapInArrow(
            _stream_first_occurrences, f"{LINE_SCHEMA}, is_repeat BOOLEAN"
        )
    )

    boundary_lines = flagged_lines.filter(~col("is_repeat")).distinct()
    min_doc_key = F.min("doc_key").over(Window.partitionBy(LINE_HASH))
    resolved_boundary_lines = boundary_lines.withColumn(
        "is_repeat", col("doc_key") > min_doc_key
    )
    duplicate_lines = flagged_lines.unionByName(resolved_boundary_lines).filter(
        "is_repeat"
    )
    dropped_positions = duplicate_lines.groupBy(*ROW_KEY, "n_lines").agg(
        collect_set("position").alias("dropped")
    )
    return materialize_as_parquet(
        dropped_positions.select(
            to_doc_id("doc_key").alias("doc_id"),
            *ROW_KEY,
            col("n_lines").cast("long"),
            size("dropped").cast("long").alias("n_dropped"),
            arrow_udf(_encode_bitmaps, "binary")("n_lines", "dropped").alias("keep"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply keep bitmaps to ``docs``, returning each original ``row`` as a struct, ``n_dropped`` and ``kept_text``.

    Text without a bitmap, including null text, is unchanged. Text with every line removed becomes empty.
    """
    has_bitmap = isnotnull("keep")
    filtered_text = arrow_udf(_filter_lines, "binary")(
        when(has_bitmap, encode_utf8("row.text")), "keep"
    ).cast("string")
    return join_on_row_key(
        docs, bitmaps.select(*ROW_KEY, "n_dropped", "keep"), "left"
    ).select(
        "row",
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
        coalesce(filtered_text, "row.text").alias("kept_text"),
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, *, keep_emptied: bool = True
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, preserving all columns of ``docs``.

    If ``keep_emptied`` is false, also drop rows that had lines removed and have no words left.
    """
    deduplicated = with_columns_once(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars)), text=col("kept_text")
    )
    if not keep_emptied:
        deduplicated = deduplicated.filter(
            (col("n_dropped") == 0) | col("text").rlike(WORD)
        )
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _hash_lines(
    min_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        # Duplicate rows share a bitmap, so they only need to be hashed once.
        batch = batch.take(
            np.unique(columns_to_numpy(batch, *ROW_KEY), axis=1, return_index=True)[1]
        )
        digests, locations = [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            lines = text.lower().split(b"\n")
            for position, key in enumerate(map(bytes.strip, lines)):
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    digests.append(blake2b(key, digest_size=16).digest())
                    locations.append((row_index, position, len(lines)))
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        row_indices, positions, line_counts = (
            np.array(locations, np.int32).reshape(-1, 3).T
        )
        keys = {name: batch[name].take(row_indices) for name in ROW_KEY}
        yield pa.record_batch(
            {
                **dict(zip(LINE_HASH, hashes.T)),
                **keys,
                "position": positions,
                "n_lines": line_counts,
            }
        )


def _stream_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield lines already seen in an earlier document, plus lines with the first or last hash of each batch.

    A boundary hash may span batches, so its first occurrence cannot be determined locally. Each boundary
    leaves one document's lines unresolved; these are compared with the other boundaries downstream.
    """
    for batch in filter(len, batches):
        *line_hash, doc_key = columns_to_numpy(batch, *LINE_HASH, "doc_key")
        run_start = run_start_per_row(*line_hash)
        is_repeat = doc_key != doc_key[run_start]
        is_boundary = (run_start == 0) | (run_start == run_start[-1])
        yield batch.append_column("is_repeat", pa.array(is_repeat)).filter(
            is_repeat | is_boundary
        )


def _encode_bitmaps(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
    bitmaps = []
    for n_lines, positions in zip(line_counts.to_pylist(), dropped.to_pylist()):
        keep_mask = np.ones(n_lines, bool)
        keep_mask[positions] = False
        bitmaps.append(zlib.compress(np.packbits(keep_mask).tobytes()))
    return pa.array(bitmaps, pa.binary())


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def apply_bitmap(text: bytes, bitmap: bytes) -> bytes:
        keep_mask = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return b"\n".join(compress(text.split(b"\n"), keep_mask.tolist()))

    pairs = zip(texts.to_pylist(), bitmaps.to_pylist())
    return pa.array(
        [
            None if bitmap is None else apply_bitmap(text, bitmap)
            for text, bitmap in pairs
        ],
        pa.binary(),
    )
