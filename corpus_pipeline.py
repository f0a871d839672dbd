"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input folder. All but the last
return the columns of ``documents``. See the operator docstrings for how nulls, duplicate rows and
empty texts are handled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barwright.llm.corpus import read_corpus_table
from barwright.llm.jobs import TRAINING_MIX
from barwright.llm.lines import drop_shared_lines
from barwright.llm.minhash import SimilarityConfig
from barwright.llm.mixing import mix_documents
from barwright.llm.near_duplicates import drop_near_duplicates
from barwright.llm.packing import pack_documents
from barwright.llm.quality import drop_low_quality
from barwright.session import create_scratch_folder
from barwright.sources.filesystem import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the thresholds certified against the ``labels`` table."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep shared lines only in their first document, drop documents that lose all words, and update ``n_chars``."""
    return drop_shared_lines(docs, keep_emptied=False).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on 5-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that the sources meet their target weights."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences, keeping copies of a document in separate sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, checkpointing each result as Parquet.

    Results are stored in ``<out_dir>/<stage name>``, and a rerun on the same input resumes after the last
    completed stage. Without ``out_dir``, they are kept in the shared scratch folder until the application ends.
    """
    folder = Folder(spark, out_dir or create_scratch_folder(spark))
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in STAGES:
        is_complete = is_complete and folder.contains(name)
        if not is_complete:
            if folder.contains(name):
                raise FileExistsError(
                    f"{folder.path}/{name} is older than the result of the stage before it"
                )
            # Write to a staging directory and rename on success, so partial output is never treated as complete.
            staging_dir = f"draft-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{staging_dir}")
            folder.rename(staging_dir, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs
