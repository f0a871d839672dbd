"""Tests for text quality metrics and for the guarantees of certified cutoffs on held-out documents."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from barwright.llm.corpus import SCHEMAS
from barwright.llm.jobs import quality_verdicts
from barwright.llm.quality import (
    binomial_cdf,
    certify_cutoffs,
    drop_low_quality,
    evaluate_quality,
    compute_text_metrics,
)
from barwright.sources.tables import create_small_table
from tests.compare import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_records, collect_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels(spark, rows):
    return create_small_table(
        spark, [(doc_id, quality, None) for doc_id, quality in rows], SCHEMAS["labels"]
    )


def generate_text_with_symbols(rng, n_symbols):
    return prose(rng, 100) + "#" * n_symbols


def test_text_metrics_match_reference_counts(spark):
    rng = Random(0)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "1",
        "é",
        "#",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \na b c ",
        "go " * 100_000,
        prose(rng, 100_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    metrics_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", compute_text_metrics("text").alias("measures")
    )
    assert [
        tuple(row["measures"][name] for name in COUNT_COLUMNS)
        for row in collect_records(metrics_df, "doc_id")
    ] == [reference_counts(text) for text in texts]


def test_sample_metrics_match_reference_and_verdicts_mostly_match_labels(
    spark, sample_dir
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    verdicts_by_id = {row["doc_id"]: row for row in collect_records(verdicts_df)}
    for doc in read_stored_rows(sample_dir, "documents"):
        assert tuple(
            verdicts_by_id[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ) == reference_counts(doc["text"])
    labeled_verdicts = [
        (label["quality"], verdicts_by_id[label["doc_id"]])
        for label in read_stored_rows(sample_dir, "labels")
    ]
    outcomes = Counter(
        (quality, row["kept"])
        for quality, row in labeled_verdicts
        if not row["base_failed"]
    )
    assert outcomes[1, False] <= 0.02 * outcomes[1, True]
    assert outcomes[0, False] > outcomes[0, True]
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(verdicts_df))


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (930, 20_000)]
    df = create_small_table(spark, cases, "k BIGINT, n BIGINT")
    actual = collect_tuples(df.select("k", "n", binomial_cdf(col("k"), col("n"), 0.05)))
    for k, n, probability in actual:
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert probability == pytest.approx(float(expected), rel=1e-9)


def test_per_stratum_cutoffs_generalize_to_held_out_documents(spark):
    rng = Random(1)

    def sample_document(lang):
        """Sample a labeled document. Most are bad, and good formulas have at least as many symbols as bad prose on average."""
        is_good = rng.random() < 0.4
        base_symbols = {"prose": 6, "formulas": 30, None: 12}[lang]
        return (
            generate_text_with_symbols(
                rng, int(base_symbols * rng.lognormvariate(0 if is_good else 1, 0.5))
            ),
            "web",
            lang,
            is_good,
        )

    samples = [
        (doc_id, *sample_document(lang))
        for doc_id, lang in enumerate(["prose", "formulas", None] * 2000)
    ]
    docs_df = make_documents(spark, [row[:-1] for row in samples])
    cutoffs_df = certify_cutoffs(
        docs_df, make_labels(spark, [(row[0], int(row[-1])) for row in samples[:3000]])
    )
    kept_by_id = dict(
        collect_tuples(
            evaluate_quality(docs_df, cutoffs_df).select("row.doc_id", "kept")
        )
    )

    steps = dict(collect_tuples(cutoffs_df.select("stratum", "step")))
    assert steps["prose"] < steps[None] < steps["formulas"]
    outcomes = Counter(
        (lang, is_good, kept_by_id[doc_id])
        for doc_id, _, _, lang, is_good in samples[3000:]
    )
    for lang in steps:
        assert outcomes[lang, True, False] <= 0.05 * (
            outcomes[lang, True, False] + outcomes[lang, True, True]
        )
        assert outcomes[lang, False, False] >= 0.25 * (
            outcomes[lang, False, False] + outcomes[lang, False, True]
        )


@pytest.mark.parametrize(
    ("n_good", "certified"),
    [({"en": 59}, ["en"]), ({"en": 59, "de": 72, "fr": 0}, ["de"])],
)
def test_required_sample_size_grows_with_strata_and_excludes_duplicates(
    spark, n_good, certified
):
    """Use boundary sample sizes: 0.95 ** 59 is just below 0.05, and 0.95 ** 72 is just below 0.05 / 2."""
    rng = Random(2)
    langs = [lang for lang, count in n_good.items() for _ in range(count)]
    rows = [(doc_id, prose(rng, 60), "web", lang) for doc_id, lang in enumerate(langs)]
    labels_df = make_labels(spark, [(doc_id, 1) for doc_id in range(len(rows))] * 2)
    assert [
        row["stratum"]
        for row in collect_records(
            certify_cutoffs(make_documents(spark, rows * 2), labels_df)
        )
    ] == certified


def test_applies_only_base_rules_without_usable_labels(spark):
    def make_repetitive_text(n_repeated, n_words):
        return " ".join(
            ["la"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    passing = [
        *[(1, make_repetitive_text(0, 50))] * 2,
        (2, make_repetitive_text(25, 50)),
        (None, generate_text_with_symbols(Random(3), 900)),
    ]
    failing = [
        (3, make_repetitive_text(0, 49)),
        (4, make_repetitive_text(26, 50)),
        *enumerate(EDGE_CASE_TEXTS, start=5),
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [(*row, None, None) for row in passing + failing])
    )
    filtered_df = drop_low_quality(
        docs_df,
        with_conflicting_columns(
            make_labels(spark, [(None, 1), (1, None), (2, 0), (2, 1), (99, 1)])
        ),
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df.select("doc_id", "text"), "doc_id") == passing


def test_handles_empty_input(spark):
    assert (
        collect_tuples(
            drop_low_quality(make_documents(spark, []), make_labels(spark, []))
        )
        == []
    )
