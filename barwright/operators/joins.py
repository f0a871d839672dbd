"""Joins that handle skewed keys.

All functions support ``inner``, ``left``, ``left_semi`` and ``left_anti`` for ``how``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from barwright.operators.columns import with_columns_once
from barwright.session import get_shuffle_partitions

BROADCAST_LIMIT_CONF_KEY = "spark.barwright.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MIN_ROWS_PER_TASK = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Compute the JSON-serialized size of ``df`` and return whether it is within the session's broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a stored table for broadcast if it fits, else for a sort-merge join, where Spark can handle skew."""
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    width: int | None = None,
) -> DataFrame:
    """Join a typically small ``lookup`` to ``df``, broadcasting it if it fits and using :func:`salted_join` if not.

    The size check evaluates ``lookup``, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, salt_by=salt_by, width=width)


class HotKeys:
    """The join keys in ``df`` whose row count exceeds the per-task target. Falsy if there are none.

    Counts are exact, and the target is half the mean shuffle partition size. On average there are thus
    at most two hot keys per partition, together needing at most four tasks per partition.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        rows_per_task = max(
            df.count() // (2 * get_shuffle_partitions(df.sparkSession)),
            MIN_ROWS_PER_TASK,
        )
        self._key = xxhash64(*on)
        task_counts = df.groupBy(self._key).agg(
            ceil(count("*") / rows_per_task).alias("tasks")
        )
        self._keys_by_tasks: dict[int, list[str]] = defaultdict(list)
        for key_hash, tasks in task_counts.filter(col("tasks") > 1).collect():
            self._keys_by_tasks[tasks].append(f"{key_hash}L")

    def __bool__(self) -> bool:
        return bool(self._keys_by_tasks)

    def with_tasks(self, df: DataFrame) -> DataFrame:
        """Add ``_tasks``, the number of tasks to distribute the row's key across."""
        cases = [
            when(expr(f"_key IN ({', '.join(keys)})"), tasks)
            for tasks, keys in self._keys_by_tasks.items()
        ]
        return (
            with_columns_once(df, _key=self._key)
            .withColumn("_tasks", coalesce(*cases, lit(1)))
            .drop("_key")
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str,
    hot: HotKeys | None = None,
    width: int | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting each ``hot`` key (by default detected in ``df``) across the tasks it needs.

    Only the hot keys of ``lookup`` are replicated, so the join key types must match on both sides. The
    salt is a hash of the ``salt_by`` column, so it is deterministic across task retries. If set, ``width``
    overrides the session's shuffle partition count for this join.
    """

    def sort_merge_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if width is not None:
            left = left.repartition(width, *join_keys)
            right = right.repartition(width, *join_keys)
        return left.join(right.hint("merge"), join_keys, how)

    if df.select(*on).dtypes != lookup.select(*on).dtypes:
        raise TypeError(f"the two sides differ in the types of {list(on)}")
    hot = HotKeys(df, on) if hot is None else hot
    if not hot:
        return sort_merge_join(df, lookup, list(on))
    salted = (
        hot.with_tasks(df)
        .withColumn("_salt", pmod(F.hash(salt_by), "_tasks"))
        .drop("_tasks")
    )
    replicated = hot.with_tasks(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_tasks") - 1))
    )
    return sort_merge_join(salted, replicated, [*on, "_salt"]).drop("_salt", "_tasks")


def join_group_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a ``summary`` with one row per bounded group, such as a pair and day, to the rows of those groups.

    Both sides are partitioned by ``on``, which a later window over the groups can reuse. The sort-merge hint
    means neither side has to fit in memory. Without it Spark might broadcast ``df``, because its size
    estimates ignore rows added by generators.
    """
    return df.join(summary.hint("merge"), list(on), how)
