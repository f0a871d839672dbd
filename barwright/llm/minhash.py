"""Shingling, MinHash sketching, and sequential pruning and exact verification of candidate pairs.

The sequential test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa

from barwright.llm.arrays import (
    GOLDEN_GAMMA,
    columns_to_numpy,
    hash_words,
    mix64,
    concat_ranges,
    run_start_per_row,
    run_starts,
    hash_sequences,
    start_offsets,
    split_text_batches,
)

HASHES_PER_BATCH = 32
SLICE_BYTES = 2**19
SKETCH_SCHEMA = (
    "doc_key BIGINT, text_key BIGINT, n_shingles BIGINT, set_high BIGINT, set_low BIGINT, "
    "bands ARRAY<BIGINT>, signature BINARY"
)
SHINGLE_FREQUENCY_SCHEMA = "shingle BIGINT, holders BIGINT, node BIGINT, size BIGINT"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. ``miss_probability`` bounds the false negative probability per
    pair and is split evenly between LSH banding and pruning. Increasing ``band_rows`` reduces false
    positive candidates at the cost of longer signatures.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    @property
    def n_bands(self) -> int:
        """The number of LSH bands needed for a pair at the threshold to share a bucket with high probability."""
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def n_batches(self) -> int:
        """The length of a signature, in batches of hashes."""
        return math.ceil(self.n_bands * self.band_rows / HASHES_PER_BATCH)

    def fewest_matches(self) -> list[int]:
        """Return the minimum cumulative hash matches a pair needs after each batch to avoid being pruned.

        Signatures store one byte per hash, so collisions slightly raise the match rate of a pair at the
        threshold. Under a uniform prior, the posterior probability of at least that rate after m matches in
        n hashes is P(Binomial(n + 1, rate) <= m). The bound is strict enough to hold for each individual pair.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        bound = self.miss_probability / 2 / self.n_batches * (1 - rate)
        min_matches = []
        for batch in range(1, self.n_batches + 1):
            trials = batch * HASHES_PER_BATCH + 1
            matches = np.arange(1, trials)
            log_pmf_ratios = np.log(
                (trials - matches + 1) / matches * rate / (1 - rate)
            )
            posterior = np.cumsum(
                np.exp(np.cumsum([trials * math.log1p(-rate), *log_pmf_ratios]))
            )
            min_matches.append(int(np.searchsorted(posterior, bound)))
        return min_matches

    def shingles(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the count per text."""
        words, n_words = hash_words(texts)
        padding = self.shingle_words - 1
        padded = np.insert(words, np.repeat(np.cumsum(n_words), padding), 0)
        counts = np.maximum(n_words - padding, n_words > 0)
        windows = hash_sequences(
            [
                padded[shift : len(padded) - padding + shift]
                for shift in range(padding + 1)
            ]
        )
        hashes = windows[concat_ranges(start_offsets(n_words + padding), counts)]
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            text_hashes.sort()
        text_indices = np.repeat(np.arange(len(texts)), counts)
        distinct_indices = run_starts(text_indices, hashes)
        return hashes[distinct_indices], np.bincount(
            text_indices[distinct_indices], minlength=len(texts)
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each ``text`` with its shingle count, 128-bit set fingerprint, band keys and MinHash signature."""
        n_hashes = self.n_batches * HASHES_PER_BATCH
        seeds = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        for batch in split_text_batches(batches, SLICE_BYTES):
            shingles, sizes = self.shingles(batch["text"].to_pylist())
            non_empty = np.flatnonzero(sizes)
            starts = start_offsets(sizes)[non_empty]

            fingerprint = np.zeros((2, len(batch)), np.uint64)
            fingerprint[:, non_empty] = [
                np.add.reduceat(mix64(shingles + seed), starts) for seed in seeds[:2]
            ]

            # Multiplying by an odd number permutes the odd 32-bit numbers.
            values = shingles.astype(np.uint32) | 1
            permuted = np.empty_like(values)
            min_hashes = np.zeros((n_hashes, len(batch)), np.uint64)
            for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
                row[non_empty] = np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
            min_hashes = mix64(min_hashes + seeds[:, None])

            banded = min_hashes[: self.n_bands * self.band_rows].reshape(
                self.band_rows, self.n_bands, len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"],
                    "text_key": batch["text_key"],
                    "n_shingles": sizes,
                    "set_high": fingerprint[0].view(np.int64),
                    "set_low": fingerprint[1].view(np.int64),
                    "bands": list(hash_sequences(banded).T.copy().view(np.int64)),
                    "signature": [
                        signature.tobytes()
                        for signature in min_hashes.T.astype(np.uint8)
                    ],
                }
            )

    def plausible_pairs(
        self, table: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate that compares row pairs by ``signature``, batch by batch, pruning unlikely pairs early."""
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8)
        batches = (
            signatures.reshape(len(table), self.n_batches, HASHES_PER_BATCH)
            .swapaxes(0, 1)
            .copy()
        )
        min_matches_per_batch = self.fewest_matches()

        def passes_pruning(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            active = np.arange(len(left))
            matches = np.zeros(len(left), np.int32)
            for batch, min_matches in zip(batches, min_matches_per_batch):
                if not len(active):
                    break
                matches += (
                    batch.take(left[active], 0) == batch.take(right[active], 0)
                ).sum(axis=1, dtype=np.uint8)
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            return np.bincount(active, minlength=len(left)) > 0

        return passes_pruning

    def similar_pairs(
        self, table: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate that applies :meth:`plausible_pairs`, then checks exact Jaccard similarity on ``text``.

        Both rows of a pair must be in the same contiguous run of ``group`` and ``tile``, and pairs must be
        grouped by run.
        """
        passes_pruning, (numerator, denominator) = (
            self.plausible_pairs(table),
            self.ratio,
        )
        shingle_sets: list[np.ndarray] = []
        for batch in split_text_batches(table.to_batches(), SLICE_BYTES):
            shingles, sizes = self.shingles(batch["text"].to_pylist())
            shingle_sets += np.split(shingles, np.cumsum(sizes)[:-1])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        tile_start = run_start_per_row(*columns_to_numpy(table, "group", "tile"))

        @cache
        def get_tile_bitsets(start: int) -> np.ndarray:
            return _build_shared_shingle_bitsets(
                shingle_sets[start : np.searchsorted(tile_start, start, side="right")]
            )

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = passes_pruning(left, right)
            candidates = np.flatnonzero(is_match)
            for pairs in np.split(candidates, run_starts(tile_start[left[candidates]]))[
                1:
            ]:
                left_rows = left[pairs]
                right_rows = right[pairs]
                start = tile_start[left[pairs[0]]]
                intersection = (
                    get_tile_bitsets(start)[left_rows - start]
                    & get_tile_bitsets(start)[right_rows - start]
                )
                n_shared = np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
                is_match[pairs] = denominator * n_shared >= numerator * (
                    sizes[left_rows] + sizes[right_rows] - n_shared
                )
            return is_match

        return is_similar

    def shingle_holders(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the document frequency (``holders``) of each ``shingle`` within each slice of texts.

        ``node`` and ``size`` describe one document that contains the shingle.
        """
        for batch in split_text_batches(batches, SLICE_BYTES):
            shingles, sizes = self.shingles(batch["text"].to_pylist())
            distinct_shingles, first_indices, doc_frequencies = np.unique(
                shingles.view(np.int64), return_index=True, return_counts=True
            )
            row_indices = np.repeat(np.arange(len(batch)), sizes)[first_indices]
            doc_columns = {
                "node": batch["node"].take(row_indices),
                "size": sizes[row_indices],
            }
            yield pa.record_batch(
                {
                    "shingle": distinct_shingles,
                    "holders": doc_frequencies,
                    **doc_columns,
                }
            )


def _build_shared_shingle_bitsets(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitset per set over the shingles found in two or more sets; only those can be in an intersection."""
    _, shingle_ids, doc_frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    shared_mask = is_shared[shingle_ids]
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[shared_mask]
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]], 64)
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (set_indices, word), np.uint64(1) << bit.astype(np.uint64)
    )
    return bitsets
