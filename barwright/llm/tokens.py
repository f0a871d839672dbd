"""Exact token counts at every prefix of a text, for byte-level BPE tokenizers.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
text. So exactly one of the tokens that end a prefix is compatible with the last token before it, and

    count[prefix] = count[prefix without that token] + 1.

One pass of this recurrence gives the count of every prefix. Counts are delta-encoded as one signed byte per
code point, so truncation queries need neither the text nor the tokenizer. Counts can decrease as a prefix
grows ("tomorro" takes more tokens than "tomorrow"), so they cannot be derived from the full encoding.
"""

from __future__ import annotations

import json
import re
import weakref
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from operator import sub
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from tokenizers import Tokenizer

from barwright.llm.arrays import split_text_batches
from barwright.llm.corpus import encode_utf8

SLICE_BYTES = 2**22
# Per-task cache limits: number of words, word length, and number of token pairs.
MEMO_WORDS = 1_000_000
MEMO_WORD_CHARS = 64
MEMO_PAIRS = 2_000_000
INDEX_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, prefix_steps BINARY, chars_within ARRAY<BIGINT>"
# No token spans from a non-whitespace character to a following space, or from a letter to a non-letter.
WORD_BREAK = re.compile(r" (?<=\S )")
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
LEADING_LETTERS = re.compile(rf"[{LATIN_LETTERS}]++(?![^\x00-\x7F])")


def build_prefix_token_index(
    docs: DataFrame, tokenizer_file: str, budgets: Sequence[int] = ()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``prefix_steps`` and ``chars_within`` for each document.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. Counts match that library's,
    excluding BOS and EOS tokens; a special token's string counts as one token. Null text is treated as empty.

    Store ``prefix_steps`` to query it later with :func:`tokens_in_prefix` and :func:`longest_prefix`.
    ``chars_within`` holds the latter's precomputed results for ``budgets``. No shuffle is required.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level_bpe(json.loads(definition))
    texts = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(
        partial(_index_texts, definition, tuple(budgets)), INDEX_SCHEMA
    )


def tokens_in_prefix(prefix_steps: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or null if either argument is null."""
    return _query_prefix_counts(
        lambda counts, length: counts[min(max(length, 0), len(counts) - 1)],
        prefix_steps,
        n_chars,
    )


def longest_prefix(prefix_steps: Column | str, budget: Column | int) -> Column:
    """Return the code point length of the longest prefix within ``budget`` tokens, or null on null input."""
    return _query_prefix_counts(_longest_prefix_within_budget, prefix_steps, budget)


def _query_prefix_counts(
    query_fn: Callable[[np.ndarray, int], int],
    prefix_steps: Column | str,
    query_arg: Column | int,
) -> Column:
    def query_batch(steps: pa.Array, query_args: pa.Array) -> pa.Array:
        rows = zip(steps.to_pylist(), query_args.to_pylist())
        return pa.array(
            [
                None if None in row else query_fn(_delta_decode(row[0]), row[1])
                for row in rows
            ],
            pa.int64(),
        )

    return arrow_udf(query_batch, "long")(prefix_steps, lit(query_arg))


def _delta_encode(counts: list[int]) -> bytes:
    return array("b", map(sub, counts[1:], counts)).tobytes()


def _delta_decode(steps: bytes) -> np.ndarray:
    return np.frombuffer(b"\0" + steps, np.int8).cumsum(dtype=np.int64)


def _longest_prefix_within_budget(counts: np.ndarray, budget: int) -> int:
    return np.flatnonzero(counts <= max(budget, 0))[-1]


def _require_byte_level_bpe(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not model.get("dropout")
        and not model.get("ignore_merges")
    )
    has_boundary_rules = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in definition["added_tokens"]
    )
    if (
        definition["normalizer"]
        or has_boundary_rules
        or not (is_plain_byte_level and is_plain_bpe)
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer that leaves the text as it is"
        )


def _index_texts(
    definition: str, budgets: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = None
    for batch in split_text_batches(batches, SLICE_BYTES):
        counter = counter or PrefixCounter(definition)
        texts = batch["text"].to_pylist()
        steps = [counter.steps(text.decode(errors="replace")) for text in texts]
        token_totals, chars_within = [], []
        for counts in map(_delta_decode, steps):
            token_totals.append(counts[-1])
            chars_within.append(
                [_longest_prefix_within_budget(counts, budget) for budget in budgets]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_tokens": token_totals,
                "prefix_steps": steps,
                "chars_within": pa.array(chars_within, pa.list_(pa.int64())),
            }
        )


class _BoundedCache(dict):
    """Memoizes a per-word function and evicts all entries when full."""

    def __init__(self, function: Callable[[str], bytes]) -> None:
        self.function = function

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        result = self.function(word)
        if len(word) <= MEMO_WORD_CHARS:
            self[word] = result
        return result


class PrefixCounter:
    """Computes prefix token counts for one tokenizer, given the contents of its JSON file."""

    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        # Each token carries a lazily populated cache of which tokens it can follow.
        self._vocabulary = ahocorasick.Automaton()
        for token in tokenizer.get_vocab(with_added_tokens=False):
            self._vocabulary.add_word(token, (token, len(token), {}))
        self._vocabulary.make_automaton()
        self._pairs_tested = 0
        self._symbols = {
            ord(char): self._pieces(char)[0][0] for char in f" {LATIN_LETTERS}"
        }
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        # Avoid a reference cycle so the caches are freed as soon as the task ends; the worker process outlives it.
        self._spaced_word = _BoundedCache(
            partial(PrefixCounter._spaced_word_steps, weakref.proxy(self))
        )
        self._bare_word = _BoundedCache(
            partial(PrefixCounter._word_steps, weakref.proxy(self))
        )

    def steps(self, text: str) -> bytes:
        """Return the change in prefix token count at each code point, as one signed byte each."""
        parts, start = [], 0
        for special_match in self._special.finditer(text):
            # A special token is tokenized as ordinary text until the prefix includes its last character.
            partial_steps = self.steps(text[start : special_match.end() - 1])
            parts += [
                partial_steps,
                array(
                    "b",
                    [
                        1
                        - sum(
                            array("b", partial_steps[special_match.start() - start :])
                        )
                    ],
                ),
            ]
            start = special_match.end()
        first_word, *other_words = WORD_BREAK.split(text[start:])
        return b"".join(
            [
                *parts,
                self._word_steps(first_word),
                *map(self._spaced_word.__getitem__, other_words),
            ]
        )

    def _spaced_word_steps(self, word: str) -> bytes:
        """Return deltas for a space-prefixed word. Most are one pre-token of Latin letters plus optional punctuation."""
        letters = LEADING_LETTERS.match(word)
        if not letters:
            return self._word_steps(" " + word)
        if letters.end() < len(word):
            return (
                self._spaced_word[letters[0]] + self._bare_word[word[letters.end() :]]
            )
        piece = " " + word
        return _delta_encode(self._piece_counts(piece, piece.translate(self._symbols)))

    def _word_steps(self, word: str) -> bytes:
        """Return deltas for a word. Tokens never span pre-tokens (pieces), so each is counted separately.

        Two kinds of prefix split differently from the full text and are recounted from a piece's start: a partial
        contraction such as 're, and a whitespace run whose last character would attach to the following text.
        """
        counts, recounts, previous_start = [0], {}, 0
        for symbols, (start, end) in self._pieces(word):
            counts += self._piece_counts(word[start:end], symbols, counts[-1])[1:]
            if word[start] == "'" and end - start == 3:
                recounts[start + 2] = counts[start] + self._total(
                    word[start : start + 2]
                )
            if start and word[start - 1 : start + 1].isspace():
                recounts[start + 1] = counts[previous_start] + self._total(
                    word[previous_start : start + 1]
                )
            previous_start = start
        for length, count in recounts.items():
            counts[length] = count
        return _delta_encode(counts)

    def _total(self, text: str) -> int:
        return sum(
            self._piece_counts(text[start:end], symbols)[-1]
            for symbols, (start, end) in self._pieces(text)
        )

    def _piece_counts(
        self, piece: str, symbols: str, tokens_before: int = 0
    ) -> list[int]:
        """Return a piece's prefix token counts by applying the recurrence to its ``symbols`` (one per byte)."""
        last_tokens = [""]
        counts = [tokens_before]
        resolved_index = -1
        for end_index, candidate in self._vocabulary.iter(symbols):
            if end_index > resolved_index:
                token, length, can_follow = candidate
                previous_token = last_tokens[-length]
                if (is_compatible := can_follow.get(previous_token)) is None:
                    is_compatible = can_follow[previous_token] = self._are_own_encoding(
                        previous_token, token
                    )
                if is_compatible:
                    last_tokens.append(token)
                    counts.append(counts[-length] + 1)
                    resolved_index = end_index
        if len(symbols) == len(piece):
            return counts
        return [
            counts[size]
            for size in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _are_own_encoding(self, *neighbours: str) -> bool:
        self._pairs_tested += 1
        if self._pairs_tested % MEMO_PAIRS == 0:
            for _, _, can_follow in self._vocabulary.values():
                can_follow.clear()
        return [token.value for token in self._merge("".join(neighbours))] == [
            token for token in neighbours if token
        ]
