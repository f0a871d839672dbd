"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning, and exact verification.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. Treat nodes that share an LSH bucket as candidates. Compare their signatures batch by batch, and prune
   a pair once its posterior probability of reaching the threshold is negligible.
3. Form candidate groups from the connected components of the remaining pairs. Fetch text only for these
   nodes, and shuffle each text to its group once rather than once per pair.
4. Verify the remaining pairs within each group on their full shingle sets. The verified edges define the
   final components.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle uses its whole
word sequence as a single shingle. A text that is null or has no words has no shingles and never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from barwright.llm.components import connected_components, find_spanning_edges
from barwright.llm.corpus import (
    ROW_KEY,
    to_doc_id,
    join_on_row_key,
    row_key,
    encode_utf8,
)
from barwright.llm.minhash import (
    SHINGLE_FREQUENCY_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
)
from barwright.operators.joins import broadcast_if_small
from barwright.session import materialize_as_parquet

SET_KEY = ["set_high", "set_low"]
BLOCK_DOCUMENTS = 512
# When sizing text blocks, this many shingles count as one document. Every document counts as at least one.
SHINGLES_PER_DOCUMENT = 2048


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``. ``component_id`` is the smallest id in
    the component, and ``kept`` flags the rows with that id. Null ids sort last. Rows that share an id are
    each evaluated on their own text, so duplicate rows get the same result. A task compares at most two
    blocks of about ``block_documents`` documents at a time; this does not affect the result. Other input
    columns are ignored.
    """
    return _with_canonical_keys(docs, config, block_documents).select(
        to_doc_id("doc_key").alias("doc_id"),
        "n_shingles",
        to_doc_id("keeper.doc_key").alias("component_id"),
        (col("doc_key") == col("keeper.doc_key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the lowest-id row in each component, with all its columns."""
    is_canonical = (struct(*ROW_KEY) == col("keeper")).alias("stays")
    key_counts = (
        _with_canonical_keys(docs, config, block_documents)
        .groupBy(*ROW_KEY, is_canonical)
        .count()
    )
    duplicate_keys = materialize_as_parquet(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")
    )
    canonical_copies = join_on_row_key(
        docs, duplicate_keys.filter("stays"), "left_semi"
    ).groupBy(*ROW_KEY)
    deduplicated = canonical_copies.agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return (
        join_on_row_key(docs, duplicate_keys, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def _with_canonical_keys(
    docs: DataFrame, config: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and canonical key (``keeper``), the smallest row key in its component."""
    sketches = materialize_as_parquet(
        docs.select(*row_key(), encode_utf8("text").alias("text")).mapInArrow(
            config.sketch, SKETCH_SCHEMA
        )
    )
    nodes = _deduplicate_shingle_sets(sketches)

    candidates = _find_candidate_buckets(nodes)
    signatures = nodes.select("node", "signature")
    candidate_edges = find_spanning_edges(
        candidates, signatures, config.plausible_pairs, block_documents
    )
    candidate_groups = _build_candidate_groups(
        docs, nodes, candidates, connected_components(candidate_edges)
    )
    block_weight = block_documents * SHINGLES_PER_DOCUMENT
    members = _prune_isolated_candidates(candidate_groups, config, block_weight)
    texts = candidate_groups.select("node", "signature", "text")
    verified_edges = find_spanning_edges(
        members, texts, config.similar_pairs, block_weight
    )

    labelled_nodes = nodes.join(
        connected_components(verified_edges).hint("merge"), "node", "left"
    )
    duplicate_nodes = labelled_nodes.filter(
        isnotnull("component") | (col("copies") > 1)
    )
    duplicate_nodes = materialize_as_parquet(
        duplicate_nodes.select(
            *SET_KEY, *ROW_KEY, coalesce("component", "node").alias("component")
        )
    )
    canonical_keys = materialize_as_parquet(
        duplicate_nodes.groupBy("component").agg(
            F.min(struct(*ROW_KEY)).alias("keeper")
        )
    )
    canonical_keys_by_set = duplicate_nodes.join(
        canonical_keys.hint("merge"), "component"
    ).select(*SET_KEY, "keeper")
    rows = sketches.join(canonical_keys_by_set.hint("merge"), SET_KEY, "left")
    return rows.select(
        *ROW_KEY, "n_shingles", coalesce("keeper", struct(*ROW_KEY)).alias("keeper")
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty set, with its sketch, smallest row key and row count (``copies``)."""
    shingle_sets = sketches.filter(col("n_shingles") > 0).groupBy(*SET_KEY)
    sketch_columns = [
        any_value(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    nodes = shingle_sets.agg(
        F.min(struct(*ROW_KEY)).alias("first"),
        count("*").alias("copies"),
        *sketch_columns,
    )
    return materialize_as_parquet(
        nodes.select("*", "first.*", monotonically_increasing_id().alias("node")).drop(
            "first"
        )
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes, deduplicating buckets with identical members.

    A node in many large buckets is similar to many other nodes, so it gets a high centrality score.
    """
    entries = nodes.select("node", explode("bands").alias("group"))
    buckets = entries.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("digest"),
    )
    shared_buckets = buckets.filter(col("size") > 1).groupBy("size", "first", "digest")
    shared_buckets = materialize_as_parquet(
        shared_buckets.agg(
            F.min("group").alias("group"), F.sum("size").alias("reach")
        ).select("group", "reach")
    )
    centrality = F.sum("reach").over(Window.partitionBy("node"))
    members = entries.join(broadcast_if_small(shared_buckets), "group")
    return materialize_as_parquet(
        members.select(
            "group",
            "node",
            lit(1).cast("long").alias("weight"),
            centrality.alias("centrality"),
        )
    )


def _build_candidate_groups(
    docs: DataFrame, nodes: DataFrame, candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each node in ``components`` with its component as ``group``, its signature and a representative text."""
    centralities = candidates.groupBy("node").agg(
        F.max("centrality").alias("centrality")
    )
    members = materialize_as_parquet(
        nodes.join(components.hint("merge"), "node")
        .join(centralities.hint("merge"), "node")
        .select(
            *ROW_KEY,
            "node",
            "centrality",
            "signature",
            col("component").alias("group"),
            greatest("n_shingles", lit(SHINGLES_PER_DOCUMENT)).alias("weight"),
        )
    )
    member_docs = join_on_row_key(
        docs.select("doc_id", "text"), members.select(*ROW_KEY), "left_semi"
    )
    texts = member_docs.select(
        *ROW_KEY, encode_utf8("row.text").alias("text")
    ).dropDuplicates(ROW_KEY)
    return materialize_as_parquet(
        members.join(texts.hint("merge"), ROW_KEY).drop(*ROW_KEY)
    )


def _prune_isolated_candidates(
    candidate_groups: DataFrame, config: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return the group members, excluding nodes in large groups that provably cannot reach the similarity threshold.

    Pages generated from the same template all pass signature pruning. However, a node can only share
    shingles that occur in another node, and counting those takes linear time, unlike an all-pairs comparison.
    """
    members = candidate_groups.select("group", "node", "weight", "centrality")
    large_groups = materialize_as_parquet(
        members.groupBy("group")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > block_weight)
    )
    if large_groups.isEmpty():
        return members
    large_group_texts = candidate_groups.join(
        broadcast_if_small(large_groups), "group"
    ).select("node", "text")
    shingles = large_group_texts.mapInArrow(
        config.shingle_holders, SHINGLE_FREQUENCY_SCHEMA
    ).groupBy("shingle")
    doc_frequencies = shingles.agg(
        F.sum("holders").alias("holders"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy("node", "size").count()
    )
    (numerator, denominator), size = config.ratio, col("size")
    isolated_nodes = unshared_counts.filter(
        denominator * (size - col("count")) < numerator * size
    )
    return materialize_as_parquet(
        members.join(isolated_nodes.hint("merge"), "node", "left_anti")
    )
