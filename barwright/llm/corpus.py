"""Corpus table schemas, word tokenization and the row keys used to join results back to documents."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    nullif,
    regexp_count,
    sequence,
    struct,
    translate,
    xxhash64,
)

from barwright.operators.joins import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["doc_key", "text_key"]
NULL_ID_KEY = 2**63 - 1
COPIES_PER_RUN = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which is expected to have at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def encode_utf8(column: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(column).cast("binary")


def word_count(column: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return regexp_count(null_to_empty(column), lit(WORD)).cast("long")


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def row_key() -> list[Column]:
    """Build the non-null :data:`ROW_KEY` columns, which distinguish different texts that share an id.

    ``doc_key`` sorts documents by id, with nulls last.
    """
    return [to_doc_key("doc_id").alias("doc_key"), xxhash64("text").alias("text_key")]


def to_doc_key(id_col: str) -> Column:
    """Convert an id column to a ``doc_key``, mapping null to :data:`NULL_ID_KEY`."""
    return coalesce(col(id_col).cast("long"), lit(NULL_ID_KEY))


def to_doc_id(doc_key: Column | str) -> Column:
    """Convert a ``doc_key`` back to its nullable ``doc_id``."""
    return nullif(doc_key, lit(NULL_ID_KEY))


def join_on_row_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join materialized ``results`` to ``docs`` on :data:`ROW_KEY`.

    The original document columns are nested in the ``row`` struct to avoid name collisions.
    """
    return docs.select(struct("*").alias("row"), *row_key()).join(
        broadcast_if_small(results), ROW_KEY, how
    )


def split_copies_into_runs(df: DataFrame) -> DataFrame:
    """Split each positive ``copies`` count into runs of at most :data:`COPIES_PER_RUN`, starting at ``first_copy``."""
    offsets = sequence(
        lit(0).cast("long"), col("copies") - 1, lit(COPIES_PER_RUN).cast("long")
    )
    runs = df.withColumn("first_copy", explode(offsets))
    return runs.withColumn(
        "copies", least(col("copies") - col("first_copy"), lit(COPIES_PER_RUN))
    )


def explode_copies(runs: DataFrame) -> DataFrame:
    """Explode the output of :func:`split_copies_into_runs` to one row per copy, with a zero-based ``copy`` index."""
    copy_indices = sequence("first_copy", col("first_copy") + col("copies") - 1)
    return runs.withColumn("copy", explode(copy_indices)).drop("first_copy", "copies")
