"""Quality filtering with cutoffs certified on labeled documents, using only Spark SQL functions.

Two base rules are fixed: a text needs at least 50 words, and at most half of them may be in repeated word
trigrams. The other rules each bound a ratio, and are tightened together over a fixed grid of steps.

Each step defines a null hypothesis per stratum: "these cutoffs reject more than the allowed fraction of the
good documents that pass the base rules". It is checked with an exact binomial test on the labeled holdout.
The significance level is split across strata (Bonferroni correction). Within a stratum the steps are nested,
so fixed-sequence testing from loose to strict needs no further correction. The guarantee holds simultaneously
for all certified steps in all strata, so the same holdout can be used to select among them. This is Learn then
Test (Angelopoulos et al., 2021); it assumes that the labeled documents are a random sample.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    get,
    isnotnull,
    length,
    lit,
    log,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from barwright.llm.corpus import WORD, null_to_empty
from barwright.operators.columns import with_columns_once
from barwright.operators.joins import broadcast_if_small
from barwright.session import materialize_as_parquet

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Cutoffs double every four steps, so the grid spans 1 to 16 times the strictest cutoffs.
STEPS_PER_DOUBLING = 4
LAST_STEP = 16


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text when the ratio of metric ``part`` to metric ``whole`` exceeds a cutoff."""

    name: str
    part: str
    whole: str
    strictest: float

    def cutoff(self, step: Column) -> Column:
        """Return the maximum ratio allowed at a grid step."""
        return self.strictest * F.pow(2.0, step / STEPS_PER_DOUBLING)

    def is_broken(self, step: Column) -> Column:
        """Return whether a row's ``measures`` violate this rule at ``step``."""
        metrics = col("measures")
        return metrics[self.part] > self.cutoff(step) * metrics[self.whole]


RULES = (
    QualityRule("symbols", "n_symbols", "n_words", strictest=0.1),
    QualityRule("capitals", "n_capitals", "word_chars", strictest=0.15),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", strictest=0.2),
    QualityRule("repeated_words", "n_repeat_words", "n_words", strictest=0.2),
    QualityRule("long_words", "word_chars", "n_words", strictest=8.0),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings for the false rejection rate guarantee.

    With probability ``confidence``, the combined ``rules`` reject at most the fraction
    ``max_false_rejection`` of good documents for every value of the ``stratum`` column.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: tuple[QualityRule, ...] = RULES

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "need a rule, max_false_rejection between 0 and 1, and confidence between 0.5 and 1"
            )

    def broken_rules(self, step: Column) -> Column:
        """Return the names of the rules that a row's ``measures`` violate at ``step``; empty if ``step`` is null."""
        return F.filter(
            array(*[when(rule.is_broken(step), rule.name) for rule in self.rules]),
            isnotnull,
        )


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the BIGINT counts used by the rules, all 0 if the text is null or has no words.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words in trigrams that occur more than once.
    """
    text = null_to_empty(text)

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        all_words,
        lambda words: _let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def _filter_duplicate_keys(
    entries: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the ``entries`` with duplicate keys. Each must start with its key, so sorting makes duplicates adjacent."""

    def keep_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1)),
        )

    return _let(
        sort_array(entries),
        lambda ordered: _let(
            transform(ordered, key_func), lambda keys: keep_duplicates(ordered, keys)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams by sorting (hash, position) pairs packed into longs, then verifying matches as text."""

    def hash_trigram(word: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(word, words[pos + 1], words[pos + 2]), 32).bitwiseOR(
            pos
        )

    def format_trigram(entry: Column) -> Column:
        pos = entry.bitwiseAND(2**31 - 1).cast("int")
        return concat_ws(
            " ", words[pos], words[pos + 1], words[pos + 2], pos.cast("string")
        )

    candidates = _filter_duplicate_keys(
        transform(F.slice(words, 1, size(words) - 2), hash_trigram),
        lambda key: shiftright(key, 32),
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, format_trigram),
        lambda entry: substring_index(entry, " ", 3),
    )
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _fails_base_rules() -> Column:
    n_words = col("measures.n_words")
    n_repeat_words = col("measures.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute P(Binomial(trials, probability) <= successes), summing terms that are each computed in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        log_ratio = log(
            (trials - count) / (count + 1) * (probability / (1 - probability))
        )
        return struct(
            (acc["sum"] + exp(acc["term"])).alias("sum"),
            (acc["term"] + log_ratio).alias("term"),
        )

    initial = struct(
        lit(0.0).alias("sum"), (trials * math.log1p(-probability)).alias("term")
    )
    return aggregate(sequence(lit(0), successes), initial, add_term)["sum"]


def certify_cutoffs(
    docs: DataFrame, labels: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Return a materialized table of the selected ``step``, ``cutoffs`` and test statistics for each ``stratum``.

    ``labels`` has ``doc_id`` and ``quality``, where 1 means good. Null ids and qualities are ignored, a document
    is good if any of its labels is 1, and duplicate rows count once. Null is treated as its own stratum.

    Selects the certified step that misclassifies the fewest labeled documents, taking the middle step in a
    tie. Strata with too few good labels to certify any step are omitted.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    ground_truth = materialize_as_parquet(
        labels_by_doc.agg(bool_or(col("quality") == 1).alias("good"))
    )
    texts = docs.select("doc_id", col(risk.stratum).alias("stratum"), "text")
    holdout = with_columns_once(
        texts.join(broadcast_if_small(ground_truth), "doc_id"),
        measures=compute_text_metrics("text"),
    )

    step_grid = sequence(lit(0), lit(LAST_STEP))
    n_failed_steps = size(
        F.filter(step_grid, lambda step: size(risk.broken_rules(step)) > 0)
    )
    failure_counts = (
        holdout.filter(~_fails_base_rules())
        .groupBy("doc_id", "stratum", "good")
        .agg(F.max(n_failed_steps).alias("fails"))
    )
    is_good = col("good")
    is_rejected = col("step") < col("fails")
    step_stats = materialize_as_parquet(
        failure_counts.withColumn("step", explode(step_grid))
        .groupBy("stratum", "step")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )

    alpha = (1 - risk.confidence) / max(step_stats.filter(col("step") == 0).count(), 1)
    # Skip steps whose false rejections exceed the binomial mean, since their p-value is at least 0.5.
    candidate_steps = step_stats.filter(
        col("good_rejected") <= risk.max_false_rejection * col("n_good")
    )
    p_value = binomial_cdf(
        col("good_rejected"), col("n_good"), risk.max_false_rejection
    )
    certified_steps = with_columns_once(candidate_steps, p_value=p_value).filter(
        col("p_value") <= alpha
    )

    errors = (col("good_rejected") + col("bad_kept")).alias("errors")
    test_stats = struct("step", "n_good", "good_rejected", "bad_kept", "p_value")
    tied_steps = certified_steps.groupBy("stratum", errors).agg(
        sort_array(collect_list(test_stats)).alias("steps")
    )
    middle_step = col("steps")[shiftright(size("steps"), 1)]
    best_steps = (
        tied_steps.groupBy("stratum")
        .agg(min_by(middle_step, "errors").alias("best"))
        .select("stratum", "best.*")
    )
    cutoffs = struct(
        *[rule.cutoff(col("step")).alias(rule.name) for rule in risk.rules]
    )
    return materialize_as_parquet(best_steps.withColumn("cutoffs", cutoffs))


def evaluate_quality(
    docs: DataFrame, cutoffs: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``.

    Returns the input columns in a ``row`` struct, plus ``measures``, ``base_failed``, ``broken_rules`` and ``kept``.
    ``cutoffs`` comes from :func:`certify_cutoffs`. Only the base rules apply to strata without cutoffs.
    """
    rows = docs.select(struct("*").alias("row"), col(risk.stratum).alias("own_stratum"))
    steps = broadcast_if_small(cutoffs.select("stratum", "step"))
    rows = rows.join(steps, col("own_stratum").eqNullSafe(col("stratum")), "left")
    evaluated = with_columns_once(
        rows, measures=compute_text_metrics("row.text")
    ).select(
        "row",
        "measures",
        _fails_base_rules().alias("base_failed"),
        risk.broken_rules(col("step")).alias("broken_rules"),
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, risk: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that pass the base rules and the cutoffs certified on ``labels``."""
    return (
        evaluate_quality(docs, certify_cutoffs(docs, labels, risk), risk)
        .filter("kept")
        .select("row.*")
    )
