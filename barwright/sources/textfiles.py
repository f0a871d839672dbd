"""Read and write partitioned text files, preserving line order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    replace,
    rtrim,
    sort_array,
    split_part,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from barwright.functions import clock
from barwright.functions.naming import storable_name
from barwright.operators.columns import filter_in_values
from barwright.operators.joins import lookup_join
from barwright.session import materialize, get_shuffle_partitions
from barwright.sources.filesystem import Folder, rename_files
from barwright.sources.tables import restore_empty_pair, create_small_table

LINES_PER_PAGE = clock.MINUTES_PER_DAY
EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
CHECKSUM_PRIME = 2**31 - 1
# By default, Hadoop writes a hidden checksum next to each local file and refuses to read the file if it is edited.
NO_CRC_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def csv_line(*fields: Column | str) -> Column:
    """Join ``fields`` with commas, writing nulls as empty strings. Fields must not require quoting."""
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return concat_ws(
        ",", *[coalesce(column.cast("string"), lit("")) for column in columns]
    )


def file_position() -> Column:
    """Return a sort key for the original row order within a file. Must be selected directly on the scan."""
    return struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    )


def percent_decode(text: Column | str) -> Column:
    """Decode percent escapes such as ``%2F`` in a path, leaving plus signs unchanged."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def with_line_numbers(scan: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Add a 1-based ``line_no`` per file to a text scan. The ``file_key`` columns identify each file.

    Large files stay distributed across tasks: lines are counted per split, and each split is offset by the
    line count of the preceding splits. The scan is materialized because a rescan might produce different splits.
    """
    split_key = [*file_key, "file_block_start"]
    lines = materialize(
        scan.withColumn("position", file_position()).select(*scan.columns, "position.*")
    )
    splits = lines.groupBy(*split_key).agg(
        F.max("serial").alias("last_serial"), count("*").alias("size")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy(*file_key).orderBy("file_block_start")
    )
    offsets = materialize(
        splits.select(*split_key, (last_line_no - col("last_serial")).alias("shift"))
    )
    with_offsets = lookup_join(lines, offsets, split_key, salt_by="serial")
    return with_offsets.select(
        *scan.columns, (col("serial") + col("shift")).alias("line_no")
    )


def digest_files(
    lines: DataFrame, file_key: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return each file's ``first_line``, ``digest`` and number of lines matching each condition.

    ``lines`` must include its :func:`file_position`. The digest depends on line content and order, but not on
    how the scan splits the file: line hashes are weighted by serial number within each split, and the weights
    are then adjusted by the split's line offset.
    """

    def mod_prime(value: Column) -> Column:
        return pmod(value, lit(CHECKSUM_PRIME))

    serial = col("position.serial")
    line_hash = xxhash64("line")
    splits = lines.groupBy(*file_key, "position.file_block_start").agg(
        count("*").alias("size"),
        F.max(serial).alias("last_serial"),
        min_by("line", serial).alias("first_line"),
        bit_xor(line_hash).alias("content"),
        mod_prime(F.sum(mod_prime(line_hash))).alias("plain"),
        mod_prime(F.sum(mod_prime(mod_prime(line_hash) * mod_prime(serial)))).alias(
            "weighted"
        ),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    offset = F.sum("size").over(
        Window.partitionBy(*file_key).orderBy("file_block_start")
    ) - col("last_serial")
    adjusted = splits.withColumn(
        "weighted", mod_prime(col("weighted") + mod_prime(offset) * col("plain"))
    )
    digest = format_string(
        "%d-%016x-%08x", F.sum("size"), bit_xor("content"), mod_prime(F.sum("weighted"))
    )
    return adjusted.groupBy(*file_key).agg(
        min_by("first_line", "file_block_start").alias("first_line"),
        digest.alias("digest"),
        *[F.sum(name).alias(name) for name in conditions],
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``name`` of every non-empty, non-hidden file under ``folder`` without reading it."""
    if not Folder(spark, folder).exists():
        return create_small_table(spark, [], "path STRING, name STRING")
    scan = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(folder)
    )
    return scan.select("path", substring_index("path", "/", -1).alias("name"))


def name_files(listing: DataFrame, file_name: Column | str, root: str) -> None:
    """Rename the Spark part files in ``listing``, located under ``root``, to ``file_name``."""
    renames = listing.withColumn("new_name", storable_name(file_name))
    rename_files(renames.filter(col("new_name") != col("name")), root)


@dataclass(frozen=True)
class TextFiles:
    """A text dataset partitioned by the string columns ``keys``, with one file per ``<folder>/<key>=<value>/...``.

    If ``only`` is set, reads are pruned to the partitions with those values of the first key.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ("pair",)
    only: Sequence[str] | None = None

    def write_lines(
        self,
        df: DataFrame,
        line: Column,
        position: Column,
        *,
        header: str | None = None,
        keep_others: bool = False,
    ) -> None:
        """Write one ``line`` per row, ordered by ``position``, an integer that is unique within the file.

        Each file is written by a single task. To minimize that task's work, lines are first
        formatted, sorted and concatenated into pages in parallel. With ``keep_others``,
        existing files are preserved for keys that don't occur in ``df``.
        """
        entry = struct(position.alias("position"), line.alias("line")).alias("entry")
        pages = (
            df.select(
                *self.keys,
                clock.floor_div(position, LINES_PER_PAGE).alias("page"),
                entry,
            )
            .groupBy(*self.keys, "page")
            .agg(
                array_join(sort_array(collect_list("entry"))["line"], "\n").alias(
                    "text"
                )
            )
        )
        if header is not None:
            # Emit a header page with every page and deduplicate later, which avoids a second pass.
            header_page = struct(
                lit(None).cast("long").alias("page"), lit(header).alias("text")
            )
            pages = pages.select(
                *self.keys, inline(array(header_page, struct("page", "text")))
            )
        self._save_pages(pages, keep_others)

    def _in_file_order(self, pages: DataFrame) -> DataFrame:
        # Use a fixed partition count because creating a file has overhead regardless of its size.
        by_file = pages.repartition(get_shuffle_partitions(self.spark), *self.keys)
        sort_keys = [*self.keys, "page"]
        return by_file.dropDuplicates(sort_keys).sortWithinPartitions(*sort_keys)

    def _save_pages(self, pages: DataFrame, keep_others: bool) -> None:
        self._save(self._in_file_order(pages), keep_others)

    def write_documents(
        self, df: DataFrame, text: Column, *, keep_others: bool = False
    ) -> None:
        """Write each row's ``text`` as a whole file."""
        self._save(
            df.withColumn("text", text).repartition(
                get_shuffle_partitions(self.spark), "text"
            ),
            keep_others,
        )

    def _save(self, df: DataFrame, keep_others: bool) -> None:
        writer = (
            df.select(*self.keys, "text")
            .write.mode("overwrite")
            .partitionBy(*self.keys)
        )
        overwrite_mode = "dynamic" if keep_others else "static"
        writer.options(
            partitionOverwriteMode=overwrite_mode, **NO_CRC_FILE_OPTIONS
        ).text(self.folder)

    def listing(self) -> DataFrame:
        """Return the partition keys, ``path`` and ``name`` of each existing file."""
        files = list_files(self.spark, self.folder)
        for depth, key in enumerate(reversed(self.keys), start=2):
            value = substring_index(split_part("path", lit("/"), lit(-depth)), "=", -1)
            files = files.withColumn(
                key,
                when(value == EMPTY_PARTITION_VALUE, "").otherwise(
                    percent_decode(value)
                ),
            )
        return files

    def _reader(self, schema: str) -> DataFrameReader:
        return self.spark.read.schema(
            ", ".join([schema, *[f"{key} STRING" for key in self.keys]])
        )

    def _keyed(self, scan: DataFrame) -> DataFrame:
        df = restore_empty_pair(scan, self.keys)
        return (
            df
            if self.only is None
            else filter_in_values(df, col(self.keys[0]), self.only)
        )

    def _text_scan(self, column: str, *, wholetext: bool = False) -> DataFrame:
        if Folder(self.spark, self.folder).contains("*=*"):
            return self._keyed(
                self._reader(f"{column} STRING").text(self.folder, wholetext=wholetext)
            )
        # With no partitions to discover, Spark would treat the keys as data columns.
        empty_df = self.spark.read.schema(f"{column} STRING").text([])
        return empty_df.withColumns(dict.fromkeys(self.keys, lit("")))

    def read_csv(self, schema: str) -> DataFrame:
        """Read the files as CSV, failing on any header or value that doesn't match ``schema``."""
        return self._keyed(
            self._reader(schema).csv(
                self.folder, header=True, enforceSchema=False, mode="FAILFAST"
            )
        )

    def inspect_csv(self, schema: str) -> DataFrame:
        """Read the files as CSV for validation, adding each row's ``position``. Malformed values become nulls."""
        paths = [self.folder] if Folder(self.spark, self.folder).exists() else []
        return self._keyed(self._reader(schema).csv(paths, header=True)).withColumn(
            "position", file_position()
        )

    def inspect_lines(self) -> DataFrame:
        """Return one row per ``line``, with its ``file_name`` and ``position``."""
        metadata_columns = {
            "file_name": percent_decode("_metadata.file_name"),
            "position": file_position(),
        }
        return self._text_scan("line").withColumns(metadata_columns)

    def read_lines(self, *, numbered: bool = False) -> DataFrame:
        """Return one row per ``line``, with its ``line_no`` if ``numbered`` is set."""
        lines = self._text_scan("line")
        return with_line_numbers(lines, self.keys) if numbered else lines

    def read_documents(self) -> DataFrame:
        """Return one row per file, with trailing line feeds stripped from its ``text``."""
        return self._text_scan("text", wholetext=True).withColumn(
            "text", rtrim("text", lit("\n"))
        )
