"""Partitioning for incrementally updated tables: a UTC period and a fixed number of hash buckets on ``pair``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    left,
    lit,
    pmod,
    xxhash64,
    year,
)

from barwright.functions import clock

PAIR_BUCKETS = 8
# Length of the date prefix in an hourly partition value.
DATE_CHARS = len("2024-03-05")


def partition_path(columns: Sequence[str]) -> Column:
    """Build a row's partition path from ``columns``, e.g. ``date=2024-03-05/bucket=2``."""
    return concat_ws(
        "/", *[concat(lit(f"{name}="), col(name).cast("string")) for name in columns]
    )


@dataclass(frozen=True)
class Partitioning:
    """Partition scheme using the ``period`` column, derived from a timestamp by ``period_of``, and ``bucket``."""

    period: str
    period_of: Callable[[str], Column]

    @property
    def columns(self) -> list[str]:
        """The names of the two partition columns."""
        return [self.period, "bucket"]

    def assign(self, df: DataFrame, timestamp_col: str = "ts") -> DataFrame:
        """Add the partition columns, derived from ``pair`` and ``timestamp_col``."""
        bucket = pmod(xxhash64("pair"), lit(PAIR_BUCKETS))
        return df.withColumns(
            {self.period: self.period_of(timestamp_col), "bucket": bucket}
        )

    def touched_by(self, df: DataFrame, timestamp_col: str = "ts") -> list[str]:
        """Return the distinct partition paths for rows with a non-null timestamp.

        The result is safe to collect because its size is bounded by the date range.
        """
        partitions = (
            self.assign(df.filter(isnotnull(timestamp_col)), timestamp_col)
            .select(*self.columns)
            .distinct()
        )
        return [
            name
            for (name,) in partitions.select(partition_path(self.columns)).collect()
        ]


BY_HOUR = Partitioning(
    "hour", lambda ts: left(clock.format_iso(ts), lit(len("2024-03-05T22")))
)
BY_DATE = Partitioning("date", clock.utc_date)
BY_MONTH = Partitioning("month", lambda ts: clock.format_month(clock.utc_date(ts)))
BY_YEAR = Partitioning("year", lambda ts: year(clock.utc_date(ts)))
