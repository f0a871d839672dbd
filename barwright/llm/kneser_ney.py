"""Interpolated modified Kneser-Ney smoothing and scoring (Chen and Goodman, 1998).

Tokens are the ASCII-lowercased words of a text plus one end-of-text marker. The lowest order is interpolated
with a uniform distribution over the vocabulary and one unknown token, so that every text has a finite score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barwright.llm.arrays import hash_sequences, start_offsets
from barwright.llm.ngram_tables import ShardReader, look_up, token_windows

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little training data to estimate them.
FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
SCORE_SCHEMA = (
    "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)


def estimate_discounts(n: Sequence[int]) -> list[float]:
    """Estimate one order's discounts for counts of 0, 1, 2 and 3+, given that ``n[c]`` n-grams have count ``c``."""
    if not all(n[1:5]):
        return FALLBACK_DISCOUNTS
    base = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * base * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """Model parameters stored alongside the n-gram tables: table layout, per-order ``discounts`` and unigram totals."""

    order: int
    shards: int
    n_bytes: int
    n_tokens: int
    n_types: int
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]

    def wanted_keys(
        self, windows: Sequence[np.ndarray]
    ) -> Iterator[tuple[str, int, np.ndarray]]:
        """Yield the (table kind, n-gram length, keys) lookups needed to score the token windows, lowest order first."""
        yield "grams", 1, windows[-1]
        for length in range(2, self.order + 1):
            yield "grams", length, hash_sequences(windows[-length:])
            yield "contexts", length, hash_sequences(windows[-length:-1])

    def score(self, batch: pa.RecordBatch, read_shard: ShardReader) -> pa.RecordBatch:
        """Score a batch of ``doc_id`` and binary ``text`` rows, returning the :data:`SCORE_SCHEMA` columns."""
        windows, n_tokens = token_windows(batch["text"].to_pylist(), self.order)
        lookups = (
            look_up(read_shard, self.shards, *request)
            for request in self.wanted_keys(windows)
        )
        count, frequency = next(lookups)
        prob = self._interpolate(1, count, self.empty_context, 1 / (self.n_types + 1))
        for length in range(2, self.order + 1):
            (count,), context = next(lookups), next(lookups)
            prob = self._interpolate(length, count, context, prob)
        per_token = {
            "n_known": (frequency > 0).astype(np.int64),
            "base_score": np.log10(
                (frequency + 1) / (self.n_tokens + self.n_types + 1)
            ),
            "score": np.log10(prob),
        }
        sums = {
            name: np.add.reduceat(values, start_offsets(n_tokens))
            for name, values in per_token.items()
        }
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, **sums}
        )

    def _interpolate(
        self,
        length: int,
        count: np.ndarray,
        context: Sequence,
        backoff_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Redistribute a context's discounted mass to the next lower order. Unseen contexts back off entirely."""
        total, n1, n2, n3_plus = context
        discount = np.array(self.discounts[length - 1])
        backoff_mass = discount[1] * n1 + discount[2] * n2 + discount[3] * n3_plus
        discounted_count = count - discount[np.minimum(count, 3).astype(np.intp)]
        return np.where(
            total > 0,
            (discounted_count + backoff_mass * backoff_prob) / np.maximum(total, 1),
            backoff_prob,
        )
