"""Parse CSV headers and validate them against the expected columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_size,
    coalesce,
    create_map,
    lit,
    sort_array,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

# Maps source-specific header names to canonical column names.
HEADER_ALIASES = {
    "UTC": "timestamp",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}


def parse_header(header: Column | str) -> Column:
    """Split a header line into trimmed column names."""
    return transform(split(header, ","), lambda name: trim(name))


def normalize_header(header: Column | str) -> Column:
    """Parse a header line and replace aliases with canonical column names."""
    aliases = create_map(
        *[lit(text) for entry in HEADER_ALIASES.items() for text in entry]
    )
    return transform(
        parse_header(header), lambda name: coalesce(try_element_at(aliases, name), name)
    )


def field_count(line: Column | str) -> Column:
    """Count the fields in an unquoted CSV line."""
    return array_size(split(line, ","))


def classify_header(header: Column, expected_header: str) -> Column:
    """Return the first matching status: ``absent``, ``exact``, ``renamed``, ``reordered`` or ``different``."""
    actual = normalize_header(header)
    expected = lit(expected_header.split(","))
    return (
        when(header.isNull(), "absent")
        .when(header == expected_header, "exact")
        .when(actual == expected, "renamed")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("different")
    )


def find_header_errors(header: Column, expected_header: str) -> dict[str, Column]:
    """Return ``missing_names``, ``misplaced_names`` and ``extra_names`` arrays. Duplicates count as extra."""
    actual = normalize_header(header)
    expected = lit(expected_header.split(","))

    def is_extra(name: Column, index: Column) -> Column:
        return ~array_contains(expected, name) | (array_position(actual, name) <= index)

    return {
        "missing_names": array_except(expected, actual),
        "misplaced_names": F.filter(
            expected,
            lambda name, index: ~array_position(actual, name).isin(0, index + 1),
        ),
        "extra_names": F.filter(actual, is_extra),
    }
