"""Tests that prefix token counts match the result of tokenizing each prefix independently."""

import os
from array import array
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit
from tokenizers import Tokenizer

from barwright.llm.jobs import TOKENIZER_NAME, token_counts
from barwright.llm.tokens import (
    PrefixCounter,
    longest_prefix,
    build_prefix_token_index,
    tokens_in_prefix,
)
from barwright.session import materialize_as_parquet
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.tables import collect_tuples

FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85 '.<|>-=1aeé中😀́՘",
    "  ",
    "\n\n",
    "'re",
    "'ll",
    "'s",
    " the",
    "ing",
    "tomorrow",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    return PrefixCounter(Path(tokenizer_file).read_text(encoding="utf-8"))


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    text=st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
        "".join
    )
    | st.text(max_size=30)
)
@example(text="=" * 300 + " " * 40 + "a" * 100 + "\n" * 7 + "0" * 50)
@example(text="we're here .<|endoftext|><|endoftext|>  <|endoftext")
def test_prefix_counts_match_tokenizer(counter, count, text):
    expected = [count(text[:length]) for length in range(1, len(text) + 1)]
    assert list(accumulate(array("b", counter.steps(text)))) == expected


def test_computes_token_counts_and_truncation_points_for_sample_documents(
    spark, sample_dir, count
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(sample_dir, "documents")
    }
    actual = collect_tuples(token_counts(spark, sample_dir), "doc_id")
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, n_bytes, n_tokens, over_limit, truncate_at in actual:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            n_tokens > 512,
        )
        assert (
            count(text[:truncate_at]) <= 512 < count(text[: truncate_at + 1])
            if over_limit
            else truncate_at == len(text)
        )


def test_materialized_index_supports_prefix_queries_without_text(
    spark, tokenizer_file, count
):
    texts = ["See you tomorrow, 中文😀!", "", "a\n\nb"]
    index_df = materialize_as_parquet(
        build_prefix_token_index(
            make_documents(spark, enumerate(texts)), tokenizer_file
        )
    )
    queries_df = index_df.withColumn("n", explode(lit([None, -1, 0, 1, 3, 14, 99])))
    result_columns = [
        query_fn("prefix_steps", col("n"))
        for query_fn in (tokens_in_prefix, longest_prefix)
    ]
    for doc_id, n, n_tokens, length in queries_df.select(
        "doc_id", "n", *result_columns
    ).collect():
        text, limit = texts[doc_id], max(n or 0, 0)
        expected_length = max(
            size for size in range(len(text) + 1) if count(text[:size]) <= limit
        )
        assert (n_tokens, length) == (
            (None, None) if n is None else (count(text[:limit]), expected_length)
        )


def test_handles_edge_cases_duplicates_and_empty_input(spark, tokenizer_file, count):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 200_000]),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
    ]
    index_df = build_prefix_token_index(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer_file
    )
    expected = [
        (doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows
    ]
    assert (
        collect_tuples(index_df.select("doc_id", "n_bytes", "n_tokens"), "doc_id")
        == expected
    )
    assert (
        collect_tuples(
            build_prefix_token_index(make_documents(spark, []), tokenizer_file)
        )
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        build_prefix_token_index(
            make_documents(spark, []),
            str(Path(tokenizer_file).with_name("word_bpe_49k.json")),
        )
