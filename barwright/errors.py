"""The data validation exception and the helper that raises it."""

from __future__ import annotations

from pyspark.sql import DataFrame


class DataError(Exception):
    """Raised when a job's input or output violates a validation rule."""


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise a :class:`DataError` with a sample row if ``violations_df`` is not empty."""
    sample_row = violations_df.first()
    if sample_row is not None:
        raise DataError(f"{message}: {sample_row.asDict()}")
