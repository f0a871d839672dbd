"""Weighted source mixing by hash-threshold sampling, using only Spark SQL functions.

If a source's target is 1.4 times its size, every document is included once, and documents with a hash below
a threshold are included a second time. A token histogram by source and hash prefix locates the bucket that
contains the threshold, and only that bucket is refined. The corpus is filtered, never sorted.

Multiple budgets are solved in the same passes. They use the same hash, so smaller mixes are subsets of larger ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barwright.llm.corpus import word_count
from barwright.operators.columns import with_columns_once
from barwright.operators.joins import broadcast_if_small
from barwright.session import materialize_as_parquet

HASH_BITS = 60
# Low bits ignored by each histogram pass. Two passes of 4,096 buckets leave a 16-millionth of a source for the last.
HISTOGRAM_SHIFTS = (48, 36, 0)
QUOTA_KEY = ["source_key", "budget"]
# Duplicate rows tied at a threshold are processed in chunks of at most 2**TIE_CHUNK_BITS rows.
TIE_CHUNK_BITS = 14


@dataclass(frozen=True)
class MixConfig:
    """Source weights and token budgets for a data mix.

    ``weights`` maps each source to its weight; omitted sources get 0. If it is a sequence, weights are
    assigned cyclically to the sources in code point order, nulls last. Each of the ``budgets`` is a multiple
    of the corpus size and is allocated by weight. Targets are capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budgets: Sequence[float] = (1.0,)
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not (weights and self.budgets)
            or min(*weights, *self.budgets) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "need weights and budgets that aren't negative, and at least one epoch"
            )


def compute_source_thresholds(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and the hash ``threshold`` per ``source`` and ``budget``.

    When duplicate rows are tied at the threshold, ``from_ties`` is the number of tokens to sample from them.
    """
    return _compute_thresholds(
        materialize_as_parquet(_with_size_and_hash(docs, config, size).drop("row")),
        config,
    ).drop("source_key")


def compute_mix_counts(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``text``, ``source``) is sampled per budget.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source`` and
    ``budget``. ``size`` defaults to the word count; null and negative sizes are treated as 0. Rows of
    size 0 are never sampled. A null source is treated like any other source.

    Sampling hashes the id and text, so it is deterministic regardless of partitioning. Duplicate rows get
    the same count unless they are tied at the threshold, where only enough to meet the target are sampled.
    Each source therefore deviates from its target by at most half the size of one row.
    """
    hashed_docs = materialize_as_parquet(
        _with_size_and_hash(docs, config, size).select(
            "row.doc_id", "source_key", "size", "hash"
        )
    )
    rows = _with_copies(hashed_docs, _compute_thresholds(hashed_docs, config))
    sampled_tokens = (col("size") * col("copies")).alias("taken")
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens,
        "copies",
        "source",
        "budget",
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Sample ``docs`` for a single budget, repeating each full row according to :func:`compute_mix_counts`."""
    if len(set(config.budgets)) != 1:
        raise ValueError("documents are drawn for one budget at a time")
    hashed_docs = _with_size_and_hash(docs, config, size)
    rows = _with_copies(
        hashed_docs,
        _compute_thresholds(materialize_as_parquet(hashed_docs.drop("row")), config),
    )
    return rows.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def _with_size_and_hash(
    docs: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    """Return each ``row`` with its ``size``, ``hash`` and ``source_key``, a null-safe join key for the source."""
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    rows = docs.select(
        struct("*").alias("row"),
        struct(col("source").alias("source")).alias("source_key"),
        shiftrightunsigned(
            xxhash64(lit(config.seed), "doc_id", "text"), 64 - HASH_BITS
        ).alias("hash"),
        size.alias("given_size"),
    )
    return with_columns_once(rows, size=col("given_size")).drop("given_size")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*weight_cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _allocate_budgets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each budget across ``source_sizes`` (one row per source) by weighted water-filling.

    Sources reach their caps in order of cap / weight. For each source, assuming that only the preceding
    sources are capped gives a tokens-per-weight level for the rest. The actual level is the maximum of these.
    """
    sources = source_sizes.withColumn("source", col("source_key.source")).withColumns(
        {
            "weight": _source_weight(config.weights),
            "cap": col("source_size") * config.max_epochs,
        }
    )
    quotas = sources.withColumn(
        "budget", explode(lit(sorted({float(budget) for budget in config.budgets})))
    )
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    capped_tokens = F.sum("cap").over(saturation_window) - col("cap")
    remaining_weight = (
        F.sum("weight").over(budget_window)
        - F.sum("weight").over(saturation_window)
        + col("weight")
    )
    remaining_tokens = (
        col("budget") * F.sum("source_size").over(budget_window) - capped_tokens
    )
    levels = quotas.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_tokens, remaining_weight))
    )
    allocation = coalesce(F.max("level").over(budget_window) * col("weight"), lit(0.0))
    return levels.select(
        *QUOTA_KEY,
        "source",
        "source_size",
        least(allocation, col("cap").cast("double")).alias("target"),
    )


def _compute_thresholds(hashed_docs: DataFrame, config: MixConfig) -> DataFrame:
    def build_histogram(rows: DataFrame, keys: Sequence[str], shift: int) -> DataFrame:
        buckets = rows.groupBy(*keys, shiftright("hash", shift).alias("bucket"))
        return buckets.agg(F.sum("size").alias("tokens"), count("*").alias("n_rows"))

    coarse_histogram = materialize_as_parquet(
        build_histogram(hashed_docs, ["source_key"], HISTOGRAM_SHIFTS[0])
    )
    targets = _allocate_budgets(
        coarse_histogram.groupBy("source_key").agg(
            F.sum("tokens").alias("source_size")
        ),
        config,
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    quotas = materialize_as_parquet(
        targets.withColumns(
            {"epochs": epochs, "wanted": col("target") - epochs * col("source_size")}
        )
    )

    boundaries = _find_boundary_buckets(
        coarse_histogram.join(broadcast_if_small(quotas), "source_key")
    )
    for previous_shift, shift in zip(HISTOGRAM_SHIFTS, HISTOGRAM_SHIFTS[1:]):
        rows = hashed_docs.withColumn("bucket", shiftright("hash", previous_shift))
        boundary_rows = rows.join(
            broadcast_if_small(boundaries), ["source_key", "bucket"]
        ).drop("bucket")
        boundaries = _find_boundary_buckets(
            build_histogram(boundary_rows, [*QUOTA_KEY, "wanted"], shift)
        )

    is_tie = col("n_rows") > 1
    threshold = col("bucket") + (~is_tie & (2 * col("wanted") >= col("tokens"))).cast(
        "long"
    )
    thresholds = boundaries.select(
        *QUOTA_KEY,
        threshold.alias("threshold"),
        when(is_tie, col("wanted")).alias("from_ties"),
    )
    return materialize_as_parquet(
        quotas.drop("wanted")
        .join(thresholds, QUOTA_KEY, "left")
        .fillna({"threshold": 0})
    )


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """Find the bucket where the cumulative token count reaches ``wanted``, and the tokens still needed from it."""
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*QUOTA_KEY).orderBy("bucket")
    ) - col("tokens")
    buckets = histogram.select(
        *QUOTA_KEY,
        "bucket",
        "tokens",
        "n_rows",
        (col("wanted") - preceding_tokens).alias("wanted"),
    )
    return materialize_as_parquet(
        buckets.filter((col("wanted") > 0) & (col("wanted") <= col("tokens")))
    )


def _with_copies(hashed_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    rows = hashed_docs.join(broadcast_if_small(thresholds), "source_key")
    rows = rows.withColumn("once_more", col("hash") < col("threshold"))
    if not thresholds.filter(isnotnull("from_ties")).isEmpty():
        is_tie = (col("hash") == col("threshold")) & isnotnull("from_ties")
        rows = rows.filter(~is_tie).unionByName(_break_ties(rows.filter(is_tie)))
    copies = col("epochs") + col("once_more").cast("long")
    return rows.withColumn("copies", when(col("size") > 0, copies).otherwise(0))


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Set ``once_more`` on tied rows until the ``from_ties`` token quota is met.

    The rows have the same id, text and source, so it does not matter which are selected.
    """
    numbered = materialize_as_parquet(
        tied_rows.withColumn("serial", monotonically_increasing_id())
    )
    numbered = numbered.withColumn("chunk", shiftright("serial", TIE_CHUNK_BITS))
    chunk_key = [*QUOTA_KEY, "chunk"]
    chunk_totals = numbered.groupBy(*chunk_key).agg(F.sum("size").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*QUOTA_KEY).orderBy("chunk")
    ) - col("tokens")
    rows = numbered.join(
        chunk_totals.select(*chunk_key, preceding_tokens.alias("before")).hint("merge"),
        chunk_key,
    )
    midpoint = (
        col("before")
        + F.sum("size").over(Window.partitionBy(*chunk_key).orderBy("serial"))
        - col("size") / 2
    )
    return materialize_as_parquet(
        rows.withColumn("once_more", midpoint <= col("from_ties")).select(
            *tied_rows.columns
        )
    )
