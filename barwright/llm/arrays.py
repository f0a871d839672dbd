"""Executor-side array helpers for batching, finding runs of equal keys and hashing words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, i.e. the exclusive prefix sum of ``lengths``."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal ``keys``."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def run_start_per_row(*keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of equal ``keys``."""
    starts = run_starts(*keys)
    return np.repeat(starts, np.diff(starts, append=len(keys[0])))


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice has less than ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = run_starts(start_offsets(sizes) // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            yield batch.slice(start, length)


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word in ``texts``, and the word count of each text."""
    data = b" ".join([b"", *texts, b" " * 8]).lower()
    byte_values = np.frombuffer(data, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks. The left shift discards any bytes past the end of a word.
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    offsets = concat_ranges(0, n_chunks) << 3
    remaining = np.repeat(lengths, n_chunks) - offsets
    chunks = u64_view[np.repeat(starts, n_chunks) + offsets] << (
        np.maximum(8 - remaining, 0) << 3
    ).view(np.uint64)
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining.view(np.uint64) * GOLDEN_GAMMA),
        start_offsets(n_chunks),
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def hash_sequences(word_hashes: Sequence[np.ndarray]) -> np.ndarray:
    """Combine word hashes, given as one array per position, into n-gram hashes. Unigram hashes are unchanged."""
    hashes = word_hashes[0]
    for next_hashes in word_hashes[1:]:
        hashes = mix64(hashes * GOLDEN_GAMMA + next_hashes)
    return hashes
