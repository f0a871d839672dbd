"""Connected components over explicit edges, or over edges defined by a pairwise predicate within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from barwright.llm.arrays import (
    columns_to_numpy,
    concat_ranges,
    run_start_per_row,
    run_starts,
)
from barwright.operators.joins import broadcast_if_small
from barwright.session import get_shuffle_partitions, materialize_as_parquet

# Takes a table of members and returns a predicate that maps two arrays of row indices to a mask of matching pairs.
PairPredicate = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

PLACEMENT_COLUMNS = ["group", "tile", "node", "alias", "centrality", "weight"]
RESOLVED_SCHEMA = (
    ", ".join(f"`{name}` BIGINT" for name in [*PLACEMENT_COLUMNS, "root"])
    + ", core BOOLEAN"
)
# Salt buckets for each node's edges, to limit skew. Only one edge per bucket is compared across buckets.
EDGE_SALT_BUCKETS = 4096


def connected_components(
    input_edges: DataFrame, salt_buckets: int = EDGE_SALT_BUCKETS
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the smallest node reachable from it.

    ``input_edges`` has the columns ``node`` and ``other``. In each iteration, every node takes its smallest
    neighbour as its parent. Edges to a parent are redirected to the grandparent (pointer jumping), and other
    edges to the parents of their endpoints. The edge count never grows, and each iteration halves path lengths.

    Each node's edges are salted across up to ``salt_buckets`` tasks, which does not affect the result.
    """
    edges = _attach_parents(
        input_edges.select("node", "other", lit(True).alias("moved")), salt_buckets
    )
    while not edges.filter("moved").isEmpty():
        is_parent_edge = col("other") == col("parent")
        parents = edges.filter(is_parent_edge).select(
            col("node").alias("other"), col("parent").alias("next")
        )
        redirected = edges.join(parents.hint("merge"), "other", "left").select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("next", "other").alias("other"),
            (~is_parent_edge | isnotnull("next")).alias("moved"),
        )
        edges = _attach_parents(redirected, salt_buckets)
    endpoints = edges.select(
        explode(array("node", "other")).alias("node"), col("other").alias("component")
    )
    return endpoints.distinct()


def _attach_parents(input_edges: DataFrame, salt_buckets: int) -> DataFrame:
    """Add ``parent``: the node's minimum neighbour on each salt bucket's smallest edge, else the bucket minimum."""
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    edges = (
        input_edges.filter(col("node") != col("other"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
    salt = pmod(xxhash64("other"), lit(salt_buckets))
    edges = edges.withColumn(
        "parent", F.min("other").over(Window.partitionBy("node", salt))
    )
    salt_unless_min = when(col("other") != col("parent"), salt)
    return materialize_as_parquet(
        edges.withColumn(
            "parent", F.min("parent").over(Window.partitionBy("node", salt_unless_min))
        )
    )


def find_spanning_edges(
    members: DataFrame, payloads: DataFrame, test: PairPredicate, block_weight: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that give the same components as all within-group pairs passing ``test``.

    ``members`` is a materialized table with long columns ``group``, ``node``, ``weight`` and ``centrality``.
    ``payloads`` holds the columns that ``test`` reads for each ``node``. Candidate pairs are generated only
    inside tasks, and pairs that are already connected are skipped.

    A group whose weight exceeds ``block_weight`` is hash-partitioned into blocks, and its most central member
    (the hub) is replicated to each. Members connected to the hub within their block form the core and need no
    further comparisons with each other, so a large cluster of similar members takes linear work. Non-core members
    are then compared with the whole group, one pair of blocks per tile, so that no connection is missed.
    """

    def count_blocks(weight: Column) -> Column:
        return ceil(F.sum(weight) / block_weight)

    hub = max_by("node", struct("centrality", "node"))
    group_sizes = members.groupBy("group").agg(
        count_blocks(col("weight")).alias("blocks"), hub.alias("hub")
    )
    large_groups = broadcast_if_small(
        materialize_as_parquet(group_sizes.filter(col("blocks") > 1))
    )

    is_hub = col("node") == col("hub")
    block_id = pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    tile_ids = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(block_id)
    )
    tiled = members.join(large_groups, "group", "left").withColumn(
        "tile", explode(tile_ids)
    )
    resolved = _compute_tile_components(
        tiled.withColumns({"alias": col("node"), "leads": lit(True)}), payloads, test
    )

    split_members = resolved.join(large_groups, "group").filter(
        ~is_hub | (col("tile") == 0)
    )
    if not split_members.filter(~col("core")).isEmpty():
        block_counts = split_members.groupBy("group").agg(
            count_blocks(when(~col("core"), col("weight"))).alias("outer_blocks"),
            count_blocks(when(col("core"), col("weight"))).alias("core_blocks"),
        )
        unresolved = split_members.join(
            broadcast_if_small(
                materialize_as_parquet(block_counts.filter(col("outer_blocks") > 0))
            ),
            "group",
        )
        resolved = resolved.unionByName(
            _compute_tile_components(_build_non_core_tiles(unresolved), payloads, test)
        )
    edges = resolved.filter(col("alias") != col("root"))
    return edges.select(col("alias").alias("node"), col("root").alias("other"))


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block in its group. Core members use the hub as their alias."""
    is_core = col("core")
    n_outer = col("outer_blocks")
    n_core = col("core_blocks")
    block_id = when(is_core, n_outer + pmod(xxhash64("node"), n_core)).otherwise(
        pmod(xxhash64("node"), n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(is_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    return members.withColumn("partner", explode(partner_blocks)).withColumns(
        {
            "tile": shiftleft(least(block_id, "partner"), 32)
            + greatest(block_id, "partner"),
            "leads": block_id <= col("partner"),
            "alias": when(is_core, col("hub")).otherwise(col("node")),
            "centrality": when(is_core, 0).otherwise(col("centrality")),
        }
    )


def _compute_tile_components(
    tiled: DataFrame, payloads: DataFrame, test: PairPredicate
) -> DataFrame:
    joined = tiled.select(*PLACEMENT_COLUMNS, "leads").join(
        payloads.hint("merge"), "node"
    )
    partitioned = joined.repartition(
        get_shuffle_partitions(joined.sparkSession), "group", "tile"
    )
    ordered = partitioned.sortWithinPartitions(
        "group", "tile", desc("leads"), desc("centrality"), desc("alias")
    )
    return materialize_as_parquet(
        ordered.mapInArrow(partial(_label_tile_batches, test), RESOLVED_SCHEMA)
    )


def _label_tile_batches(
    test: PairPredicate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``root`` (the smallest reachable alias in the tile) and ``core`` (connected to the tile's first row)."""
    for table in _iter_complete_tiles(batches):
        group, tile, alias = columns_to_numpy(table, "group", "tile", "alias")
        labels = _label_components(table, test(table))
        min_alias = alias.copy()
        np.minimum.at(min_alias, labels, alias)
        resolved = table.select(PLACEMENT_COLUMNS).append_column(
            "root", pa.array(min_alias[labels])
        )
        yield from resolved.append_column(
            "core", pa.array(labels == labels[run_start_per_row(group, tile)])
        ).to_batches()


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_tile_start = run_starts(*columns_to_numpy(table, "group", "tile"))[-1]
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        buffered = table.slice(last_tile_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _label_components(
    table: pa.Table, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label rows by component. Each iteration compares one pivot per tile with the rows outside its component.

    Pivots are the rows with ``leads`` set. Each is compared with the tile's non-pivot rows if there are
    any, otherwise with the pivots after it.
    """
    group, tile, alias, leads = columns_to_numpy(
        table, "group", "tile", "alias", "leads"
    )
    labels = run_start_per_row(group, tile, alias)
    pivot = run_starts(group, tile)
    tile_end = np.append(pivot[1:], len(labels))
    pivot_end = pivot + np.add.reduceat(leads.astype(np.int64), pivot)
    active = np.flatnonzero(pivot < pivot_end)
    while len(active):
        start = np.where(
            pivot_end[active] < tile_end[active], pivot_end[active], pivot[active] + 1
        )
        tile_idx = np.repeat(active, tile_end[active] - start)
        candidates = concat_ranges(start, tile_end[active] - start)
        disconnected = labels[pivot[tile_idx]] != labels[candidates]
        tile_idx = tile_idx[disconnected]
        candidates = candidates[disconnected]
        matched = predicate(pivot[tile_idx], candidates)
        if matched.any():
            label_map = np.arange(len(labels))
            label_map[labels[candidates[matched]]] = labels[pivot[tile_idx[matched]]]
            labels = label_map[labels]
        unresolved = pivot_end < tile_end
        unresolved[tile_idx[~matched]] = True
        pivot[active] += 1
        active = active[unresolved[active] & (pivot[active] < pivot_end[active])]
    return labels
