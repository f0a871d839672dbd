"""Strict parsers for timestamps, numbers and JSON read from files.

Spark's casts are too permissive (they accept ``2021`` as a timestamp and ``1d`` as a number), so
the format is first validated with a regex. The cast then converts the value and rejects invalid
calendar dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    replace,
    schema_of_variant,
    size,
    substr,
    trim,
    when,
)

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN")

_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"{_HOUR_MINUTE}:[0-5][0-9]"
_ZONE = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"

# Supported timestamp layouts. Non-ISO dates are day-first.
TIME_LAYOUTS = {
    "iso_space": rf"{_ISO_DATE} {_TIME}(?:\.[0-9]{{1,6}})?{_ZONE}?",
    "iso_t": rf"{_ISO_DATE}T{_TIME}(?:\.[0-9]{{1,6}})?{_ZONE}?",
    "dotted": rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR} {_TIME}(?:\.[0-9]{{1,3}})?(?: {_ZONE})?",
    "slashed": rf"[0-9]{{2}}/[0-9]{{2}}/{_YEAR} {_HOUR_MINUTE}(?::[0-5][0-9])?",
}
DELIVERY_TIME_PATTERN = rf"{_ISO_DATE}T{_TIME}Z"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# By default Spark accepts single quotes, NaN and Infinity, none of which is valid JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "__end_of_text__"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def clean_field(field: Column) -> Column:
    """Trim a CSV field and convert null markers to null."""
    trimmed = trim(field)
    return when(~trimmed.isin(*NULL_MARKERS), trimmed)


def detect_time_layout(text: Column) -> Column:
    """Return the name of the timestamp layout matching ``text``, or null if none matches."""
    return coalesce(
        *[
            when(matches_fully(text, pattern), name)
            for name, pattern in TIME_LAYOUTS.items()
        ]
    )


def parse_time(text: Column, layout: Column) -> Column:
    """Parse a timestamp using its ``layout`` from :func:`detect_time_layout`, returning null if invalid.

    UTC offsets are applied. Values without an offset are read as UTC, regardless of the session time zone.
    """
    date_part = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    time_part = replace(substr(text, lit(12)), lit(" "))
    seconds_suffix = when(length(time_part) == len("HH:mm"), ":00").otherwise("")
    iso_text = when(layout.isin("iso_space", "iso_t"), text).when(
        layout.isNotNull(), concat(date_part, lit(" "), time_part, seconds_suffix)
    )
    has_zone = text.endswith("Z") | text.substr(-len("+HH:mm"), 1).isin("+", "-")
    return concat(iso_text, when(has_zone, "").otherwise("Z")).try_cast("timestamp")


def parse_delivered_time(text: Column) -> Column:
    """Parse a timestamp in the exact delivery format, e.g. ``2024-03-05T22:00:00Z``, returning null if invalid."""
    return when(matches_fully(text, DELIVERY_TIME_PATTERN), text.try_cast("timestamp"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign, decimal point and exponent, returning null if invalid."""
    return when(matches_fully(text, DECIMAL_NUMBER), text.try_cast("double"))


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse the fields ``keys`` for :func:`get_json_field`. Return null unless ``text`` is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is
    wrapped in an array followed by a sentinel object, and is accepted only if the parser reaches the sentinel.
    """
    fields_ddl = ", ".join(f"`{key}` VARIANT" for key in (*keys, _END_SENTINEL))
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":1}}]'))
    items = from_json(wrapped, f"ARRAY<STRUCT<{fields_ddl}>>", STRICT_JSON)
    return when(
        (size(items) == 2) & get(items, 1)[_END_SENTINEL].isNotNull(), get(items, 0)
    )


def get_json_field(document: Column, key: str, sql_type: str) -> Column:
    """Return a field if its JSON type is ``sql_type`` (``STRING`` or ``BIGINT``), otherwise null. No type coercion."""
    return when(
        schema_of_variant(document[key]) == sql_type, document[key].try_cast(sql_type)
    )
