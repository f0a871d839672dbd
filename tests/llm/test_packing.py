"""Tests that packing places every token exactly once, in the best-fit bin that satisfies its constraints."""

from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from random import Random

import pytest

from barwright.llm.jobs import packed_sequences
from barwright.llm.packing import (
    PackingConfig,
    pack_best_fit,
    pack_items,
    pack_documents,
    build_sequence_texts,
)
from barwright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.tables import collect_records, collect_tuples

ITEM_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, source STRING, cluster BIGINT"


def validate_bins(pieces, config):
    bins = defaultdict(list)
    for piece in pieces:
        assert (piece["bin_id"] is None) == (piece["n_tokens"] == 0)
        if piece["n_tokens"]:
            bins[piece["bin_id"]].append(piece)
    for bin_pieces in bins.values():
        bin_pieces.sort(key=lambda piece: piece["offset"])
        *offsets, total_tokens = accumulate(
            (piece["n_tokens"] for piece in bin_pieces), initial=0
        )
        assert [piece["offset"] for piece in bin_pieces] == offsets
        assert total_tokens <= config.capacity
        assert len({piece["source"] for piece in bin_pieces}) <= config.max_sources
        assert len(
            {piece["cluster"] or ("own", piece["doc_id"]) for piece in bin_pieces}
        ) == len(bin_pieces)
    return bins


def reassembled_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == lengths[piece["doc_id"], piece["copy"]]
        lengths[piece["doc_id"], piece["copy"]] += piece["n_tokens"]
    return Counter((doc_id, length) for (doc_id, _), length in lengths.items())


@pytest.mark.parametrize("seed", range(5))
def test_assigns_each_piece_to_best_fit_compatible_bin(seed):
    rng = Random(seed)
    config = PackingConfig(capacity=30, max_sources=2)
    clusters = [rng.choice([0, rng.randrange(90)]) for _ in range(400)]
    pieces = sorted(
        ((rng.randint(1, 20), cluster, rng.randrange(4)) for cluster in clusters),
        reverse=True,
    )
    bins = defaultdict(list)
    for (length, cluster, source), (bin_id, offset) in zip(
        pieces, pack_best_fit(pieces, config), strict=True
    ):
        candidate_loads = {
            candidate_id: load
            for candidate_id, bin_pieces in bins.items()
            if (load := sum(piece[0] for piece in bin_pieces)) + length <= 30
            and cluster not in {piece[1] for piece in bin_pieces}
            and len({source} | {piece[2] for piece in bin_pieces}) <= 2
        }
        assert (
            candidate_loads[bin_id] == offset == max(candidate_loads.values())
            if candidate_loads
            else (bin_id not in bins and offset == 0)
        )
        bins[bin_id].append((length, cluster, source))


def test_packs_sample_documents_with_high_utilization(spark, sample_dir):
    pieces = collect_records(packed_sequences(spark, sample_dir))
    sizes = [
        (doc["doc_id"], len(split_words(doc["text"])))
        for doc in read_stored_rows(sample_dir, "documents")
    ]
    assert reassembled_lengths(pieces) == Counter(sizes)
    assert sum(size for _, size in sizes) > 0.97 * 2048 * len(
        validate_bins(pieces, PackingConfig())
    )


def test_packs_duplicates_long_documents_and_nulls_across_shards(spark):
    rng = Random(0)
    config = PackingConfig(capacity=64, max_sources=2, pieces_per_shard=500)
    sources = [None, "a", "b"]
    rows = [
        (n, rng.randint(1, 70), rng.choice(sources), rng.choice([None, 7, n]))
        for n in range(1, 900)
    ]
    rows += [(1000, 3, "a", None)] * 2500 + [
        (1001, 6400, "b", 1),
        (None, 5, None, None),
    ]
    empty_docs = [(1002, 0, "a", 1), (1003, None, "a", 1), (1004, -5, "a", 1)]
    items_df = with_conflicting_columns(
        create_small_table(spark, rows + empty_docs, ITEM_SCHEMA)
    )

    packed = pack_items(items_df, config).toArrow()
    pieces = packed.to_pylist()
    assert reassembled_lengths(pieces) == Counter(
        [row[:2] for row in rows] + [(row[0], 0) for row in empty_docs]
    )
    assert len({bin_id >> 32 for bin_id in validate_bins(pieces, config)}) > 5
    assert_same_rows(pack_items(items_df.repartition(3, "n_tokens"), config), packed)


def test_sequence_texts_contain_every_piece_at_its_offset(spark):
    rng = Random(0)
    config = PackingConfig(capacity=32)
    rows = [(n, prose(rng, rng.randint(1, 100))) for n in range(40)]
    rows += [
        rows[0],
        (1, "another text\nunder  one id"),
        *[(None, text) for text in EDGE_CASE_TEXTS],
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    actual = Counter()
    for sequence in collect_records(
        build_sequence_texts(pack_documents(docs_df, config), docs_df, config)
    ):
        words, offsets = split_words(sequence["text"]), sequence["offsets"]
        assert len(words) == sequence["n_tokens"] <= 32
        actual.update(
            zip(
                sequence["doc_ids"],
                (tuple(words[start:end]) for start, end in pairwise([*offsets, None])),
            )
        )
    tokenized = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, words[i : i + 32])
        for doc_id, words in tokenized
        for i in range(0, len(words), 32)
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    pieces = collect_records(
        pack_documents(
            with_conflicting_columns(make_documents(spark, enumerate(EDGE_CASE_TEXTS)))
        )
    )
    assert reassembled_lengths(pieces) == Counter(
        enumerate(len(split_words(text)) for text in EDGE_CASE_TEXTS)
    )
    assert collect_tuples(pack_documents(make_documents(spark, []))) == []
