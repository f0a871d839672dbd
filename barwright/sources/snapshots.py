"""Parquet tables with atomic commits.

Overwriting a Parquet folder in place exposes readers to partial writes and loses the table if the
job fails. Instead, every write goes to a new subfolder, and a small versioned JSON commit file,
written last, lists the subfolders in the current snapshot. An update writes only the partitions
that it changes. Nothing is ever deleted, and concurrent writers are not supported.

Tables are partitioned by a calendar period and a fixed number of pair buckets, so the commit file
doesn't grow with the number of pairs.

To avoid small files, a table can be *packed*: a write groups all partitions that share a period prefix,
such as the hours of one date, into one subfolder. Partitions can still be overwritten individually,
because readers filter each write to the partitions that the commit file lists for it.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, left, lit
from pyspark.sql.types import StructType

from barwright.operators.columns import filter_in_values
from barwright.sources.filesystem import Folder
from barwright.sources.partitions import partition_path
from barwright.sources.tables import save_parquet, create_small_table, write_table


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _get_pack_path(folder: str, pack_chars: int) -> str:
    write_dir, period, *_ = folder.split("/")
    return f"{write_dir}/pack={period.partition('=')[2][:pack_chars]}"


def _save(
    df: DataFrame, path: str, partition_by: Sequence[str], pack_chars: int
) -> list[str]:
    """Write ``df`` and return the names of the partitions written."""
    spark = df.sparkSession
    sort_cols = [name for name in ("pair", "ts") if name in df.columns]
    if pack_chars:
        packed_df = df.withColumn("pack", left(partition_by[0], lit(pack_chars)))
        partitions = (
            write_table(packed_df, path, ["pack"], [*partition_by, *sort_cols])
            .select(*partition_by)
            .distinct()
        )
        return [
            name
            for (name,) in partitions.select(partition_path(partition_by)).collect()
        ]
    save_parquet(df, path, partition_by, sort_cols)
    pattern = "/".join(f"{column}=*" for column in partition_by)
    return Folder(spark, path).glob(pattern) if pattern else [""]


class Snapshot:
    """The latest committed state of the tables in ``folder``, plus this instance's uncommitted changes.

    ``notes`` holds the writer's commit metadata, such as the last batch it applied.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._commits = Folder(spark, f"{folder}/_commits")
        record = json.loads(
            self._commits.read_last(_commit_file_name(self._last_version())) or "{}"
        )
        self.version: int = record.get("version", 0)
        self.notes: dict[str, Any] = record.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = record.get("tables", {})

    def _last_version(self) -> int:
        """Return the latest committed version.

        Versions are consecutive from 1, so an exponential search avoids listing all commit files.
        """

        def is_uncommitted(version: int) -> bool:
            return not self._commits.contains(_commit_file_name(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Map each partition of a table, e.g. ``month=2024-03``, to the write subfolders containing its rows."""
        return self._tables[table]["partitions"] if table in self else {}

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        *,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, optionally restricted to ``partitions``.

        If the table doesn't exist yet and ``like`` is given, return an empty DataFrame with that schema.
        """
        if table not in self and like is not None:
            return like.limit(0)
        metadata = self._tables[table]
        partition_writes = self.partitions(table)
        schema = StructType.fromJson(metadata["schema"])
        root = f"{self._folder.path}/{table}"
        requested = partition_writes if partitions is None else partitions
        folders = [
            f"{write_dir}/{name}"
            for name in requested
            for write_dir in partition_writes.get(name, [])
        ]
        if not folders:
            return create_small_table(self._spark, [], schema)
        reader = self._spark.read.schema(
            StructType([*schema]).add("write", "string")
        ).option("basePath", root)
        if pack_chars := metadata.get("pack_chars"):
            packed_df = reader.parquet(
                *{f"{root}/{_get_pack_path(folder, pack_chars)}" for folder in folders}
            )
            folders_df = broadcast(
                create_small_table(
                    self._spark, [(folder,) for folder in folders], "_folder STRING"
                )
            )
            df = packed_df.join(
                folders_df,
                partition_path(["write", *metadata["partition_by"]]) == col("_folder"),
                "left_semi",
            )
        elif metadata["partition_by"] and partition_writes.keys() <= set(requested):
            # Spark checks input paths sequentially, so a full scan loads the write subfolders and filters by partition.
            unfiltered_df = reader.parquet(
                *{f"{root}/{folder.partition('/')[0]}" for folder in folders}
            )
            df = filter_in_values(
                unfiltered_df,
                partition_path(["write", *metadata["partition_by"]]),
                folders,
            )
        else:
            df = reader.parquet(*[f"{root}/{folder}" for folder in folders])
        return df.select(*schema.names)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        pack_chars: int = 0,
    ) -> None:
        """Append ``df`` to a table."""
        self.replace(table, df, partition_by, partitions=(), pack_chars=pack_chars)

    def compact(self, table: str, max_writes: int = 1) -> None:
        """Compact partitions that appends have fragmented across more than ``max_writes`` writes."""
        if fragmented := [
            name
            for name, write_dirs in self.partitions(table).items()
            if len(write_dirs) > max_writes
        ]:
            self.replace(
                table,
                self.read(table, fragmented),
                self._tables[table]["partition_by"],
                partitions=fragmented,
            )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        partitions: Iterable[str] | None = None,
        pack_chars: int = 0,
    ) -> None:
        """Overwrite a table, or only the given ``partitions``, with ``df``.

        A new table is packed by the first ``pack_chars`` characters of the period. Existing tables keep their layout.
        """
        if table in self:
            pack_chars = self._tables[table].get("pack_chars", 0)
        write_dir = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        written_partitions = _save(
            df, f"{self._folder.path}/{table}/{write_dir}", partition_by, pack_chars
        )

        current_partitions = self.partitions(table)
        replaced = set(current_partitions if partitions is None else partitions)
        updated_partitions = {
            name: write_dirs
            for name, write_dirs in current_partitions.items()
            if name not in replaced
        }
        for name in written_partitions:
            updated_partitions[name] = [*updated_partitions.get(name, []), write_dir]
        layout = {
            "schema": df.schema.jsonValue(),
            "partition_by": [*partition_by],
            "pack_chars": pack_chars,
        }
        self._tables[table] = {**layout, "partitions": updated_partitions}

    def commit(self, **notes: Any) -> None:
        """Atomically publish all changes to new readers. Fails if another writer has committed in the meantime."""
        record = {
            "version": self.version + 1,
            "notes": {**self.notes, **notes},
            "tables": self._tables,
        }
        self._commits.create(_commit_file_name(record["version"]), json.dumps(record))
        self.version, self.notes = record["version"], record["notes"]

    def unused_writes(self) -> list[str]:
        """Return the write subfolders not referenced by this snapshot, for a retention job to expire."""
        referenced = {
            f"{table}/{d}"
            for table in self._tables
            for dirs in self.partitions(table).values()
            for d in dirs
        }
        return [
            path for path in self._folder.glob("*/write=*") if path not in referenced
        ]
