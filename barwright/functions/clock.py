"""UTC calendar arithmetic that is independent of the session time zone.

Spark's ``hour``, ``to_date`` and ``date_format`` use the session time zone, so a New York
session would treat Monday 00:00 UTC as a Sunday. These functions use Unix time instead: an
*epoch minute* or *epoch day* is the number of whole minutes or days since 1970-01-01 UTC.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    split,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MINUTES_PER_DAY = 1440
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

# The market closes on Friday and reopens on Sunday at this minute of the UTC day.
WEEKLY_BREAK_MINUTE = 22 * 60


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def epoch_minute(ts: Column | str) -> Column:
    """Return the epoch minute containing ``ts``."""
    return floor_div(unix_micros(ts), MINUTE)


def day_number(ts: Column | str) -> Column:
    """Return the UTC epoch day containing ``ts``."""
    return floor_div(unix_micros(ts), DAY)


def minute_offset_micros(ts: Column | str) -> Column:
    """Return the offset of ``ts`` from the start of its minute, in microseconds."""
    return pmod(unix_micros(ts), lit(MINUTE))


def minute_to_timestamp(minute: Column, offset_micros: Column | int = 0) -> Column:
    """Convert an epoch minute to a timestamp, adding ``offset_micros``."""
    return timestamp_micros(minute * MINUTE + offset_micros)


def bucket_start(ts: Column | str, interval_minutes: Column | int) -> Column:
    """Floor ``ts`` to the start of its epoch-aligned bucket of ``interval_minutes``."""
    micros = unix_micros(ts)
    return timestamp_micros(
        micros - pmod(micros, lit(interval_minutes).cast("long") * MINUTE)
    )


def day_of_week(epoch_day: Column) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday). Epoch day 0 was a Thursday."""
    return pmod(epoch_day + THURSDAY, lit(7)).cast("int")


def is_weekday(epoch_day: Column) -> Column:
    """Check whether an epoch day falls on Monday to Friday."""
    return day_of_week(epoch_day) < SATURDAY


def is_trading_minute(minute: Column) -> Column:
    """Check whether an epoch minute is between Sunday 22:00 (inclusive) and Friday 22:00 (exclusive) UTC."""
    since_friday_close = (
        minute + (THURSDAY - FRIDAY) * MINUTES_PER_DAY - WEEKLY_BREAK_MINUTE
    )
    return pmod(since_friday_close, lit(MINUTES_PER_WEEK)) >= 2 * MINUTES_PER_DAY


def hour_of_day(minute: Column) -> Column:
    """Return the UTC hour (0 to 23) of an epoch minute."""
    return pmod(floor_div(minute, 60), lit(24)).cast("int")


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return epoch_day_to_date(day_number(ts))


def format_month(date_col: Column) -> Column:
    """Format a date as year and month, e.g. ``2024-03``."""
    return substring(date_col.cast("string"), 1, 7)


def format_utc(
    ts: Column | str, separator: str = " ", suffix: Column | str = ""
) -> Column:
    """Format ``ts`` in UTC as date, ``separator``, ``HH:mm:ss`` and ``suffix``, truncating fractional seconds."""
    seconds = pmod(unix_seconds(ts), lit(DAY // SECOND))
    zero_padded = split(lit(" ".join(f"{number:02d}" for number in range(60))), " ")
    time_of_day = concat_ws(
        ":", *[zero_padded[(seconds / unit).cast("int") % 60] for unit in (3600, 60, 1)]
    )
    return concat(utc_date(ts).cast("string"), lit(separator), time_of_day, lit(suffix))


def format_iso(ts: Column | str) -> Column:
    """Format ``ts`` in the ISO 8601 format delivered to clients, e.g. ``2024-03-05T22:00:00Z``."""
    return format_utc(ts, "T", "Z")


def format_with_offset(ts: Column | str) -> Column:
    """Format ``ts`` losslessly, e.g. ``2024-03-05 22:00:00+00:00``, with fractional seconds only if nonzero."""
    micros = pmod(unix_micros(ts), lit(SECOND))
    suffix = when(micros > 0, format_string(".%06d+00:00", micros)).otherwise("+00:00")
    return format_utc(ts, " ", suffix)


def utc_literal(value: date) -> Column:
    """Build a timestamp literal, treating dates as midnight UTC and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def in_date_range(ts: Column, first_date: date, last_date: date) -> Column:
    """Check whether ``ts`` is within an inclusive UTC date range. Supports predicate pushdown."""
    return (ts >= utc_literal(first_date)) & (
        ts < utc_literal(last_date + timedelta(days=1))
    )


def subtract_years(base_date: date, years: int) -> date:
    """Subtract ``years`` from a date, clamping 29 February to the 28th in non-leap years."""
    month_start = date(base_date.year - years, base_date.month, 1)
    shifted = month_start + timedelta(days=base_date.day - 1)
    return shifted if shifted.month == base_date.month else shifted - timedelta(days=1)
