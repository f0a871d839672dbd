"""Test cross-document line deduplication: a shared line is kept only in the first document containing it."""

from random import Random

import pytest

from barwright.llm.jobs import shared_line_removal
from barwright.llm.lines import drop_shared_lines, build_keep_bitmaps
from barwright.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lower,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.tables import collect_records, collect_tuples


def test_sample_documents_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        shared_line_removal(spark, sample_dir), run_corpus_sql("lines_left", sample_dir)
    )


def test_handles_key_normalization_short_lines_duplicates_and_null_ids(spark):
    cases = [
        (1, "Ten chars!\nnine char\néééééééé😀\nTen chars!\nÉlan is long enough", None),
        (
            2,
            " \tTEN CHARS!\r\nnine char\néééééééé😀\nélan is long enough",
            "nine char\néééééééé😀\nélan is long enough",
        ),
        (3, "ten chars!\nten chars!", ""),
        (4, "\nten chars!\n", "\n"),
        (5, "a row that is repeated\nten chars!", "a row that is repeated"),
        (5, "a row that is repeated\nten chars!", "a row that is repeated"),
        (5, "same id, other text\na row that is repeated", None),
        (None, "same id, other text\nonly without an id", "only without an id"),
        *[(10 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [case[:2] for case in cases])
    )
    deduped_df = drop_shared_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text if deduped_text is None else deduped_text, "keep")
        for doc_id, text, deduped_text in cases
    ]
    assert sorted(
        collect_tuples(deduped_df.select("doc_id", "text", "keep")), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("batch_rows", "broadcast_bytes"), [("7", "0"), ("10000", "1000000")]
)
def test_deduplicates_lines_across_partitions_and_batches(
    spark, configure, batch_rows, broadcast_bytes
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure(BROADCAST_LIMIT_CONF_KEY, broadcast_bytes)
    rng = Random(0)
    line_pool = (
        ["the line that is everywhere"] * 200
        + [f"Line number {n}" for n in range(300)]
        + ["short", ""]
    )
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(300)
    ]
    texts[0] = "\n".join([line_pool[0]] * 600)

    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        expected.append(
            (
                doc_id,
                "\n".join(
                    line for line in text.split("\n") if ascii_lower(line) not in seen
                ),
            )
        )
        seen |= {ascii_lower(line) for line in text.split("\n") if len(line) >= 10}
    deduped_df = drop_shared_lines(make_documents(spark, enumerate(texts)))
    assert collect_tuples(deduped_df.select("doc_id", "text"), "doc_id") == expected


def test_keep_bitmap_is_compact_for_long_document(spark):
    long_text = "\n".join(f"line number {n}" for n in range(100_000))
    (bitmap,) = collect_records(
        build_keep_bitmaps(
            make_documents(spark, [(1, "line number 77777"), (2, long_text)])
        )
    )
    assert (bitmap["doc_id"], bitmap["n_lines"], bitmap["n_dropped"]) == (2, 100_000, 1)
    assert len(bitmap["keep"]) < 100


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_shared_lines(make_documents(spark, []))) == []
