"""N-gram count tables, built in Spark and stored as sorted hash arrays for lookup.

There are two tables per order ``k``, each range-partitioned into shards by its 64-bit key:

- ``grams-k`` stores each n-gram's ``count``. Below the highest order, this is the Kneser-Ney continuation
  count: the number of distinct words preceding the n-gram. Unigrams also store their raw ``frequency``.
- ``contexts-k`` stores, for each prefix of ``k - 1`` words, the ``total`` count of the n-grams with that
  prefix, and how many of them have a count of one, two, or more.

N-grams are pre-aggregated within each slice of text and shuffled as compressed blocks. They are partitioned
by the hash of the full n-gram, so frequent words and phrases do not cause skew.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame

from barwright.llm.arrays import (
    hash_words,
    concat_ranges,
    run_starts,
    hash_sequences,
    start_offsets,
    split_text_batches,
)

# Sentinel hashes for the begin and end tokens, which cannot occur in text.
BEGIN, END = 1, 2
SLICE_BYTES = 2**23
VALUE_COLUMNS = {
    "grams": ("count", "frequency"),
    "contexts": ("total", "ones", "twos", "more"),
}
BLOCK_SCHEMA = "kind STRING, length INT, number INT, height INT, width INT, data BINARY"
BLOCK_FIELDS = pa.schema(
    {
        "kind": "string",
        **dict.fromkeys(["length", "number", "height", "width"], "int32"),
        "data": "binary",
    }
)


class ShardId(NamedTuple):
    """Identifies a shard of a table."""

    kind: str
    length: int
    number: int


# Returns a shard's sorted keys and value columns, or an empty sequence if the shard is empty.
ShardReader = Callable[[ShardId], Sequence[np.ndarray]]


def token_windows(
    texts: Sequence[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram ending at each token, as one array per position, and the token count of each text.

    A text's tokens are its words followed by one ``END`` token. Each text is left-padded with ``BEGIN`` tokens.
    """
    words, n_words = hash_words(texts)
    text_starts = start_offsets(n_words + order) + order - 1
    padded = np.full(len(words) + order * len(texts), BEGIN, np.uint64)
    padded[concat_ranges(text_starts, n_words)] = words
    padded[text_starts + n_words] = END
    token_indices = concat_ranges(text_starts, n_words + 1)
    return [padded[token_indices - lag] for lag in reversed(range(order))], n_words + 1


def shard_ranges(sorted_keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Return the shard number and corresponding slice of ``sorted_keys`` for each shard the keys map to."""
    shard_numbers = ((sorted_keys >> 32) * np.uint64(n_shards)) >> 32
    starts = run_starts(shard_numbers)
    return zip(shard_numbers[starts].tolist(), map(slice, starts, [*starts[1:], None]))


def pack_block(shard: ShardId, matrix: np.ndarray) -> dict:
    """Serialize a shard id and a matrix of 64-bit values into a compressed :data:`BLOCK_FIELDS` row."""
    data = pa.Codec("zstd", compression_level=3).compress(
        matrix.tobytes(), asbytes=True
    )
    return {
        **shard._asdict(),
        "height": matrix.shape[0],
        "width": matrix.shape[1],
        "data": data,
    }


def unpacked(block: dict) -> tuple[ShardId, np.ndarray]:
    """Deserialize a block created by :func:`pack_block` into its shard id and matrix."""
    data = pa.decompress(
        block["data"], 8 * block["height"] * block["width"], "zstd", asbytes=True
    )
    return ShardId(*map(block.get, ShardId._fields)), np.frombuffer(
        data, np.uint64
    ).reshape(block["height"], -1)


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_keys`` for ``query_keys``, returning the positions and a mask of the keys found."""
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    return positions, sorted_keys[positions] == query_keys


def look_up(
    read_shard: ShardReader, n_shards: int, kind: str, length: int, keys: np.ndarray
) -> np.ndarray:
    """Return a table's values for ``keys``, with one row per value column and one column per key (0 if missing)."""
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    values = np.zeros((len(_stored_value_columns(kind, length)), len(unique_keys)))
    for shard_number, key_slice in shard_ranges(unique_keys, n_shards):
        if len(columns := read_shard(ShardId(kind, length, shard_number))):
            positions, is_present = search_sorted_keys(
                columns[0], unique_keys[key_slice]
            )
            values[:, key_slice] = [
                column[positions] * is_present for column in columns[1:]
            ]
    return values.take(inverse_indices, axis=1)


class ShardFiles:
    """Reads and writes shards as uncompressed Arrow files in a directory.

    Files on a local or mounted disk are memory-mapped, so processes on the same machine share their pages.
    """

    def __init__(self, uri: str) -> None:
        filesystem, self._folder = FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", uri), safe="/:@")
        )
        self._files = (
            LocalFileSystem(use_mmap=True)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem
        )
        if filesystem.get_file_info(self._folder).type != FileType.Directory:
            raise FileNotFoundError(f"this machine can't see {uri}")

    def _path(self, shard: ShardId) -> str:
        return f"{self._folder}/{shard.kind}-{shard.length}-{shard.number}.arrow"

    def read(self, shard: ShardId) -> list[np.ndarray]:
        """Read a shard's key and value columns. Implements :data:`ShardReader`."""
        if not self._files.get_file_info(self._path(shard)).is_file:
            return []
        with self._files.open_input_file(self._path(shard)) as file:
            return [
                column.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]

    def write(self, shard: ShardId, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard atomically. The write is idempotent: a retried task produces the same bytes."""
        columns = zip(_stored_value_columns(shard.kind, shard.length), values)
        downcast_columns = {
            name: column.astype(np.min_scalar_type(column.max()))
            for name, column in columns
        }
        batch = pa.record_batch({"key": keys, **downcast_columns})
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        self._files.move(temp_path, self._path(shard))


@dataclass(frozen=True)
class TableWriter:
    """Counts n-grams up to ``order`` and writes ``shards`` files per table to the shared ``folder``."""

    folder: str
    order: int
    shards: int

    def count(self, texts: DataFrame) -> None:
        """Count n-grams in the binary ``text`` column. Each order takes one shuffle and derives from the one above."""
        blocks = texts.mapInArrow(self._count_slices, BLOCK_SCHEMA)
        for _ in range(self.order):
            blocks_by_shard = blocks.repartitionById(self.shards, "number").groupBy(
                *ShardId._fields
            )
            blocks = blocks_by_shard.applyInArrow(
                lambda table: self._merge(table), BLOCK_SCHEMA
            )
        blocks.write.format("noop").mode("append").save()

    def _count_slices(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            words, _ = token_windows(batch["text"].to_pylist(), self.order)
            ones = np.ones(len(words[0]), np.uint8)
            yield pa.RecordBatch.from_pylist(
                self._blocks("grams", self.order, words, [ones, ones]), BLOCK_FIELDS
            )

    def _blocks(
        self,
        kind: str,
        length: int,
        words: Sequence[np.ndarray],
        values: Sequence[np.ndarray],
    ) -> list[dict]:
        keys, matrix = _sum_by_ngram(words, values)
        shard_slices = shard_ranges(keys, self.shards)
        return [
            pack_block(ShardId(kind, length, shard_number), matrix[:, key_slice])
            for shard_number, key_slice in shard_slices
        ]

    def _merge(self, blocks: pa.Table) -> pa.Table:
        """Aggregate and write one shard. For n-grams, return partial counts for their contexts and the order below."""
        kind, length, _ = shard = ShardId(
            *(blocks[name][0].as_py() for name in ShardId._fields)
        )
        n_words = length if kind == "grams" else 1
        matrix = np.hstack([unpacked(block)[1] for block in blocks.to_pylist()])
        keys, matrix = _sum_by_ngram(*np.split(matrix, [n_words]))
        words, values = np.split(matrix, [n_words])
        ShardFiles(self.folder).write(shard, keys, values)
        if n_words == 1:
            return BLOCK_FIELDS.empty_table()
        count, frequency = values
        context_counts = [count, count == 1, count == 2, count > 2]
        context_blocks = self._blocks(
            "contexts", length, [hash_sequences(words[:-1])], context_counts
        )
        suffix_blocks = self._blocks(
            "grams", length - 1, words[1:], [count > 0, frequency]
        )
        return pa.Table.from_pylist(context_blocks + suffix_blocks, BLOCK_FIELDS)


def _stored_value_columns(kind: str, length: int) -> Sequence[str]:
    """Return the value columns to persist. Higher-order n-grams carry frequency only to propagate it to unigrams."""
    return (
        VALUE_COLUMNS[kind][:1]
        if kind == "grams" and length > 1
        else VALUE_COLUMNS[kind]
    )


def _sum_by_ngram(
    words: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``values`` by n-gram, returning the sorted distinct keys and a matrix of word rows followed by sum rows."""
    keys = hash_sequences(words)
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    first_indices = sort_indices[starts]
    matrix = np.empty((len(words) + len(values), len(starts)), np.uint64)
    for row, column in zip(matrix, words):
        row[:] = column[first_indices]
    for row, column in zip(matrix[len(words) :], values):
        row[:] = np.add.reduceat(column[sort_indices], starts, dtype=np.uint64)
    return keys[first_indices], matrix
