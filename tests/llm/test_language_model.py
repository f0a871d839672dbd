"""Test the sharded language model against an in-memory Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from barwright.llm import language_model
from barwright.llm.jobs import language_model_scores
from barwright.llm.language_model import load_model, train_model
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_records, collect_tuples

BEGIN, END = " begin", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.frequency = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            can_estimate = all(n[count] for count in (1, 2, 3, 4))
            estimates = [
                (
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    if can_estimate
                    else 0
                )
                for c in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else [0.5, 1, 1.5]),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                freqs.total(),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in freqs.values()
                ),
            )
            for context, freqs in self.followers.items()
        }

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(ascii_lower(text)) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.frequency) + 1)
        if ngram[:-1] not in self.masses:
            return self.chance(ngram[1:])
        (total, backoff_mass), count = (
            self.masses[ngram[:-1]],
            self.followers[ngram[:-1]][ngram[-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.chance(ngram[1:])
        ) / total

    def scores(self, texts):
        add_one_total = self.frequency.total() + len(self.frequency) + 1
        for ngrams in map(self.grams, texts):
            freqs = [self.frequency[ngram[-1]] for ngram in ngrams]
            baseline = sum(math.log10((count + 1) / add_one_total) for count in freqs)
            score = sum(math.log10(self.chance(ngram)) for ngram in ngrams)
            yield len(ngrams), sum(map(bool, freqs)), pytest.approx(
                baseline, rel=1e-9
            ), pytest.approx(score, rel=1e-9)


def generate_zipf_texts(seed, n_texts):
    rng = Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))
        for _ in range(n_texts)
    ]


def extract_scores(rows):
    return [
        (row["n_tokens"], row["n_known"], row["base_score"], row["score"])
        for row in rows
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(generate_zipf_texts(0, 200), 3)
    for context in [(BEGIN, BEGIN), ("w1", "w1"), ("w2", "unseen"), ("unseen", "w1")]:
        assert sum(
            model.chance((*context, word)) for word in [*model.frequency, "unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_mapped_and_routed_scoring_match_reference_across_shards(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 5000)
    train_texts = [
        *generate_zipf_texts(1, 300),
        *EDGE_CASE_TEXTS,
        *["the same text again"] * 300,
        "w1 w2 " * 20_000,
    ]
    eval_texts = [
        *generate_zipf_texts(2, 30),
        *train_texts[:30],
        *EDGE_CASE_TEXTS,
        "never seen </s>",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in train_texts])
    ).repartition(3)
    model = train_model(docs_df, order, shard_bytes=30_000)
    expected = list(ReferenceModel(train_texts, order).scores(eval_texts))
    for max_mapped_bytes in (model.smoothing.n_bytes, 0):
        scores_df = model.score(
            with_conflicting_columns(make_documents(spark, enumerate(eval_texts))),
            max_mapped_bytes,
        )
        assert extract_scores(collect_records(scores_df, "doc_id")) == expected


def test_sample_scores_match_reference_and_beat_baseline_on_holdout(spark, sample_dir):
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_stored_rows(sample_dir, "documents")
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 2
    )

    actual = collect_records(language_model_scores(spark, sample_dir), "doc_id")
    assert extract_scores(actual) == list(reference_model.scores(texts.values()))
    assert {row["train_tokens"] for row in actual} == {
        reference_model.frequency.total()
    }
    assert {row["doc_id"] for row in actual if row["held_out"]} == held_out_ids
    assert (
        sum(row["score"] - row["base_score"] for row in actual if row["held_out"]) > 0
    )


def test_saved_model_gives_same_scores_when_copied_to_executors(spark, out):
    docs_df = make_documents(spark, enumerate(generate_zipf_texts(3, 50)))
    model = train_model(docs_df, 2, str(out / "model"))
    assert_same_rows(
        load_model(spark, str(out / "model"), mounted=False).score(docs_df),
        model.score(docs_df),
    )
    with pytest.raises(FileExistsError):
        train_model(docs_df, 2, str(out / "model"))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(out))


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    model = train_model(make_documents(spark, []))
    for max_mapped_bytes in (model.smoothing.n_bytes, 0):
        scores_df = model.score(
            make_documents(spark, [(None, "two words")] * 2), max_mapped_bytes
        )
        assert collect_tuples(scores_df) == [(None, 3, 0, 0.0, 0.0, 1.0)] * 2
        assert (
            collect_tuples(model.score(make_documents(spark, []), max_mapped_bytes))
            == []
        )
