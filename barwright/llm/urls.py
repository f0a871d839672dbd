"""Pattern-based URL filtering that scales to millions of rules.

A pattern is ``host`` or ``host/path``. It matches that host and all its subdomains if the URL's path starts
with the pattern's path. ``*`` matches any characters within the host or within the path, and ``^`` matches any
position that isn't inside a token. Everything else is literal. Only the path is case-sensitive.

A token is a run of ASCII letters and digits. Each rule is indexed under one token that every matching URL
must contain, choosing the least frequent in the input URLs. A URL's tokens are used to look up a few
candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    when,
)

from barwright.llm.corpus import (
    ascii_lower,
    explode_copies,
    split_copies_into_runs,
    null_to_empty,
)
from barwright.operators.joins import broadcast_if_small
from barwright.session import materialize_as_parquet

RULE_SCHEMA = "pattern STRING, verdict STRING, priority INT"
ALPHANUMERIC = "A-Za-z0-9"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Fallback token added to every URL. Rules with no complete token are indexed under it.
CATCH_ALL = ""


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Extract the lowercase ``host`` and the ``path``, without query or fragment. Both are empty if ``url`` is null or lacks ``://``."""
    host, path = (
        regexp_extract(null_to_empty(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Materialize ``rules`` with each rule's ``regex`` and its least frequent ``token`` in the URLs of ``pages``.

    Rules are deduplicated, and those with a null or empty pattern or a null verdict are dropped. A null
    priority defaults to 0.
    """
    host = ascii_lower(substring_index("pattern", "/", 1))
    path = substr("pattern", length(host) + 1)
    # A leading wildcard already matches subdomains. Using both would cause quadratic backtracking on a long host.
    subdomain_regex = when(host.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    regex = concat(
        lit("(?s)^"),
        subdomain_regex,
        _pattern_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    # A token next to a wildcard, or at the end of the path prefix, may be only a substring of the URL's token.
    prefix_pattern = concat(host, lit("/"), path, lit("*"))
    whole_token_regex = f"(?<![{ALPHANUMERIC}*])[{ALPHANUMERIC}]+(?![{ALPHANUMERIC}*])"
    literal_tokens = explode_outer(
        regexp_extract_all(prefix_pattern, lit(whole_token_regex), 0)
    )

    valid_rules = rules.filter((col("pattern") != "") & isnotnull("verdict")).fillna(
        {"priority": 0}
    )
    rule_tokens = materialize_as_parquet(
        valid_rules.select(
            "pattern",
            "verdict",
            "priority",
            regex.alias("regex"),
            literal_tokens.alias("token"),
        )
    )
    page_tokens = pages.select(*parse_host_and_path("url")).select(
        explode(_url_tokens()).alias("token")
    )
    token_counts = (
        page_tokens.join(
            broadcast_if_small(
                materialize_as_parquet(rule_tokens.select("token").distinct())
            ),
            "token",
        )
        .groupBy("token")
        .count()
    )

    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_token_counts = rule_tokens.join(
        broadcast_if_small(materialize_as_parquet(token_counts)), "token", "left"
    )
    rarest_token = coalesce(min_by("token", sort_key), lit(CATCH_ALL))
    return materialize_as_parquet(
        rule_token_counts.groupBy("pattern", "verdict", "priority", "regex").agg(
            rarest_token.alias("token")
        )
    )


def classify_urls(
    pages: DataFrame, index: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the matching ``rule``, ``verdict`` and ``priority`` for each page row.

    ``index`` comes from :func:`index_rules` and may be built from different pages. Matching rules are ranked by
    highest priority, then longest pattern, then a ``block`` verdict. If no rule matches, ``rule`` and
    ``priority`` are null and the verdict is ``default``. Ids may be null or duplicated.
    """
    # The null token joins to no rule. It preserves unmatched rows and is used to count duplicates.
    lookup_tokens = concat(_url_tokens(), array(lit(CATCH_ALL), lit(None)))
    page_tokens = pages.select("page_id", *parse_host_and_path("url")).withColumn(
        "token", explode(lookup_tokens)
    )
    candidates = page_tokens.join(broadcast_if_small(index), "token", "left")
    matches = candidates.filter(
        isnull("token") | regexp_like(concat("host", "path"), "regex")
    )

    precedence = struct(
        "priority", length("pattern"), col("verdict") == "block", "pattern", "verdict"
    )
    best_matches = matches.groupBy("page_id", "host", "path").agg(
        F.max(precedence).alias("winner"), count_if(isnull("token")).alias("copies")
    )
    return explode_copies(split_copies_into_runs(best_matches)).select(
        "page_id",
        "host",
        "path",
        col("winner.pattern").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        "winner.priority",
    )


def _url_tokens() -> Column:
    return array_distinct(
        regexp_extract_all(concat("host", "path"), lit(f"[{ALPHANUMERIC}]+"), 0)
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.+?$|()\[\]{}]", r"\\$0")
    with_boundaries = replace(
        escaped, lit("^"), lit(f"(?:(?<![{ALPHANUMERIC}])|(?![{ALPHANUMERIC}]))")
    )
    return regexp_replace(with_boundaries, r"\*+", wildcard_regex)
