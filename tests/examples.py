"""Helpers for building the synthetic rows used in example-based tests."""

from datetime import date

from tests.tables import MINUTE, bar, utc

DELIVERY = {
    "pair": "AAABBB",
    "from_date": date(2024, 1, 5),
    "to_date": date(2024, 1, 8),
}
STEM = "AAABBB_1m_UTC_2024-01-05_2024-01-08"


def at_minute(minute):
    """Return the timestamp ``minute`` minutes after midnight UTC on Monday, 2024-01-08."""
    return utc("2024-01-08 00:00") + minute * MINUTE


def make_bar_series(closes, pair="AAABBB", start=0):
    return [
        bar(at_minute(start + offset), close, pair)
        for offset, close in enumerate(closes)
    ]


def make_delivered_rows(*rows, delivery_id=1):
    """Build delivery rows from (timestamp string, column overrides) pairs applied to a valid default row."""
    defaults = {**bar(None), "delivery_id": delivery_id, "missing_bar": False}
    return [
        {**defaults, "line_no": n, "ts_text": ts, **overrides}
        for n, (ts, overrides) in enumerate(rows, start=1)
    ]


def make_stored_file(suffix, content, delivery_id=1):
    return {
        "delivery_id": delivery_id,
        "file_name": STEM + suffix,
        "size_bytes": 1,
        "content": content,
    }
