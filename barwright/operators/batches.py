"""Split an archive into batches for loading."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def split_into_batches(df: DataFrame, id_col: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` equal-width, ascending ranges of the non-null integer ``id_col``.

    The split is deterministic, and every row belongs to exactly one batch.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return [df]
    boundaries = sorted(
        {
            min_id + (max_id - min_id + 1) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        df.filter(col(id_col).between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]
