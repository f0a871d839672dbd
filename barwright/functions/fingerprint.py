"""An aggregate that fingerprints a set of rows, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, format_string, isnull, lit, xxhash64


def fingerprint(*columns: Column | str) -> Column:
    """Compute a hex digest of the group's values in ``columns``. Rows must be unique on those columns.

    Two independent 64-bit hashes per row are aggregated with XOR, which combines map-side and
    can't overflow. Spark's hash skips nulls, so null indicators are hashed too. This detects
    accidental changes but does not protect against tampering.
    """
    hash_inputs = [*columns, *[isnull(column) for column in columns]]
    checksums = [bit_xor(xxhash64(lit(seed), *hash_inputs)) for seed in (1, 2)]
    return format_string("%016x%016x", *checksums)
