"""Tests that each pipeline stage consumes the previous stage's output and the last packs all remaining documents."""

from collections import Counter
from random import Random

import pytest

from barwright.llm.corpus import SCHEMAS
from barwright.session import materialize_as_parquet
from barwright.sources.tables import create_small_table
from corpus_pipeline import STAGES, run
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_records, collect_tuples

FOOTER = "\nAll rights reserved by the publisher."


def write_input(spark, input_dir, docs_df, labels):
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    create_small_table(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    clean_rows = [
        (n, prose(rng, rng.randint(80, 300)) + FOOTER, ["a", "b", None][n % 3])
        for n in range(90)
    ]
    clean_rows += [(90, prose(rng, 30_000), "a"), (None, prose(rng, 99), "b")]
    low_quality_rows = [
        (100, prose(rng, 99).replace(" ", "### "), "a"),
        *enumerate(EDGE_CASE_TEXTS, start=101),
    ]
    near_dup = (200, "Reprint: " + clean_rows[5][1], "b")
    text_dup = (201, clean_rows[6][1], "b")
    row_dup = clean_rows[7]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*clean_rows, *low_quality_rows, near_dup, text_dup, row_dup]
        )
    )
    input_dir = write_input(
        spark, tmp_path, docs_df, [(n, 1, 0) for n in range(80)] + [(100, 0, None)]
    )

    results, df = {}, docs_df
    for name, stage in STAGES:
        assert df.dtypes == docs_df.dtypes
        df = materialize_as_parquet(stage(spark, df, input_dir))
        results[name] = collect_records(df, "doc_id")
    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }

    assert id_counts["quality_rules"] == Counter(
        row[0] for row in [*clean_rows, near_dup, text_dup, row_dup]
    )
    assert id_counts["line_dedup"] == Counter(
        row[0] for row in [*clean_rows, near_dup, row_dup]
    )
    assert [
        row["doc_id"] for row in results["line_dedup"] if FOOTER in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean_rows)
    assert max(id_counts["source_mixing"].values()) == 2
    assert all(row in results["near_dedup"] for row in results["source_mixing"])

    mixed_token_counts = Counter()
    packed_token_counts = Counter()
    for row in results["source_mixing"]:
        mixed_token_counts[row["doc_id"]] += len(split_words(row["text"]))
    for piece in results["best_fit_packing"]:
        packed_token_counts[piece["doc_id"]] += piece["n_tokens"]
    assert packed_token_counts == mixed_token_counts
    assert (
        max(
            Counter(
                (piece["bin_id"], piece["doc_id"])
                for piece in results["best_fit_packing"]
            ).values()
        )
        == 1
    )


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, out, monkeypatch):
    calls = []

    def make_filter_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            return docs.filter(
                f"doc_id != {doc_id}"
                if calls != [0, 1]
                else "raise_error('stopped') IS NULL"
            )

        return stage

    monkeypatch.setattr(
        "corpus_pipeline.STAGES",
        [(f"stage_{n}", make_filter_stage(n)) for n in range(3)],
    )
    input_dir = write_input(
        spark, tmp_path, make_documents(spark, enumerate("abcd")), []
    )
    with pytest.raises(Exception, match="stopped"):
        run(spark, input_dir, str(out))
    assert collect_tuples(run(spark, input_dir, str(out)).select("text")) == [("d",)]
    assert calls == [0, 1, 1, 2]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_tuples(
            run(spark, write_input(spark, tmp_path, make_documents(spark, []), []))
        )
        == []
    )
