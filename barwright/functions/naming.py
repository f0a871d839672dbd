"""Naming conventions for currency pairs, raw segments and deliverables, shared by writers and validators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    inline,
    left,
    lit,
    regexp_replace,
    replace,
    right,
    struct,
    url_encode,
)

from barwright.functions.parsing import matches_fully

# File name suffix for each of the four file kinds in a delivery.
DELIVERABLE_SUFFIXES = {
    "bars": ".csv",
    "gap_summary": "_gap_summary.txt",
    "metadata": "_meta.json",
    "gap_list": "_missing_timestamps.txt",
}


def base_currency(pair: Column | str) -> Column:
    """Return the base currency of a pair, e.g. ``EUR`` for ``EURUSD``."""
    return left(pair, lit(3))


def quote_currency(pair: Column | str) -> Column:
    """Return the quote currency of a pair, e.g. ``USD`` for ``EURUSD``."""
    return right(pair, lit(3))


def is_currency_pair(pair: Column) -> Column:
    """Check whether ``pair`` consists of two distinct three-letter uppercase codes."""
    return matches_fully(pair, "[A-Z]{6}") & (
        base_currency(pair) != quote_currency(pair)
    )


def date_span_label(first_date: Column, last_date: Column) -> Column:
    """Two dates written like ``2020-11-22_2020-12-31``."""
    return concat(first_date.cast("string"), lit("_"), last_date.cast("string"))


def raw_file_name(
    pair: Column | str, interval_minutes: Column | int, label: Column | str
) -> Column:
    """Build the file name of a raw segment, e.g. ``EURUSD_1m_raw_2021-01-01_2021-12-31.csv``."""
    return format_string("%s_%dm_raw_%s.csv", pair, lit(interval_minutes), label)


def delivery_stem(
    pair: Column | str, first_date: Column, last_date: Column, minutes: Column | int = 1
) -> Column:
    """What the names of a delivery's files start with, like ``EURUSD_1m_UTC_2024-01-01_2024-12-31``."""
    return concat(
        pair,
        format_string("_%dm_UTC_", lit(minutes)),
        date_span_label(first_date, last_date),
    )


def deliverable_name(stem: Column | str, kind: str) -> Column:
    """Build the file name for a deliverable of the given ``kind``."""
    return concat(stem, lit(DELIVERABLE_SUFFIXES[kind]))


def deliverable_names(stem: Column | str) -> Column:
    """Explode ``stem`` into one (``kind``, ``file_name``) row for each of a delivery's four files."""
    files = [
        struct(lit(kind).alias("kind"), deliverable_name(stem, kind).alias("file_name"))
        for kind in DELIVERABLE_SUFFIXES
    ]
    return inline(array(*files))


def storable_name(file_name: Column | str) -> Column:
    """Percent-encode ``file_name`` to prevent hidden files and path traversal."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return regexp_replace(regexp_replace(encoded, r"^\.", "%2E"), "^_", "%5F")
