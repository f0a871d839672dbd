"""Jobs that run each corpus operator on its full input table, given a Spark session and an input directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2, size, split, when

from barwright.llm.corpus import null_to_empty, read_corpus_table
from barwright.llm.html_text import extract_main_text
from barwright.llm.language_model import train_model
from barwright.llm.lines import apply_bitmaps, build_keep_bitmaps
from barwright.llm.minhash import SimilarityConfig
from barwright.llm.mixing import MixConfig, compute_mix_counts
from barwright.llm.near_duplicates import find_near_duplicates
from barwright.llm.packing import pack_documents
from barwright.llm.quality import certify_cutoffs, evaluate_quality
from barwright.llm.search import build_index, quantize_embeddings, search_top_k
from barwright.llm.tokens import build_prefix_token_index
from barwright.llm.urls import RULE_SCHEMA, index_rules, classify_urls
from barwright.sources.tables import create_small_table

TRAINING_MIX = MixConfig(weights=(3, 1, 2), budgets=(1.5,), max_epochs=2)
TOKENIZER_NAME = "byte_bpe_50k.json"

# Crawl policy: site rules take priority over the host keyword blocklist.
SITE_PRIORITY, KEYWORD_PRIORITY = 1, 0
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% similarity on 3-word shingles, and mark the first in each cluster as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site ``rule`` matching its URL, falling back to a ``keyword_rule``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = [
        (pattern, verdict, SITE_PRIORITY) for pattern, verdict in SITE_RULES.items()
    ]
    rules += [(f"*^{word}^*", "block", KEYWORD_PRIORITY) for word in BLOCKED_HOST_WORDS]
    classified_df = classify_urls(
        pages, index_rules(create_small_table(spark, rules, RULE_SCHEMA), pages)
    )
    site_rule, keyword_rule = (
        when(col("priority") == priority, col("rule"))
        for priority in (SITE_PRIORITY, KEYWORD_PRIORITY)
    )
    return classified_df.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        keyword_rule.alias("keyword_rule"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and keep or reject each document using per-language cutoffs certified on the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cutoffs = certify_cutoffs(docs, read_corpus_table(spark, data_dir, "labels"))
    metric_cols = [
        f"measures.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    failed_rules = concat_ws(",", "broken_rules").alias("broken_rules")
    return evaluate_quality(docs, cutoffs).select(
        "row.doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-word sequences, separating duplicates and allowing at most four sources in each."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's tokens and compute the truncation offset, in code points, that fits ``limit`` tokens.

    Defaults to the byte-level BPE tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    index = build_prefix_token_index(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_file, [limit]
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return index.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit,
        col("chars_within")[0].alias("chars_in_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled per document for a training mix of 150% of the corpus, capped at two epochs."""
    return compute_mix_counts(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    ).drop("budget")


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Train a Kneser-Ney model with one seventh of the documents ``held_out``, then score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_model(docs.filter(~held_out), order)
    train_tokens = lit(model.smoothing.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, returning per-document line counts and a hash of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id",
        size(split(null_to_empty("row.text"), "\n")).cast("long").alias("n_lines"),
        "n_dropped",
        sha2(null_to_empty("kept_text"), 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


JOBS = (
    url_verdicts,
    page_main_text,
    quality_verdicts,
    shared_line_removal,
    near_duplicate_components,
    language_model_scores,
    token_counts,
    source_mix,
    packed_sequences,
    nearest_vectors,
)
