"""Synthetic texts and tables for the corpus tests, and reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.llm.corpus import SCHEMAS
from barwright.sources.tables import create_small_table
from barwright.statements import load_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "ÄÖ äö İ ß\xa0ſ \x00 😀😀 \x1c x y",
    "x" * 30_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    row doc_key text_key node group keep kept kept_text n_dropped size hash bucket copies copy count token rule
    measures stratum step good target threshold source_key shard vector host path score start length col a.b
""".split()


def prose(rng: Random, n_words: int) -> str:
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a ``documents`` DataFrame from (doc_id, text) tuples, optionally followed by source and language."""

    def make_row(doc_id, text, source="web", lang="en"):
        return doc_id, text, lang, source, None if text is None else len(text)

    return create_small_table(
        spark, [make_row(*row) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_corpus_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(load_statement(name)).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_components(
    texts: dict[int, str | None], width: int, threshold: str
) -> dict[int, int]:
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlap_counts = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if n >= min_jaccard * (len(sets[a]) + len(sets[b]) - n)
    ]
    return label_connected_components(sets, edges)
