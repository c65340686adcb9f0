"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before it kept, and returns a
DataFrame. ``run`` writes every stage's result as Parquet in the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import queries
from sluice.llm.line_quality import score_documents
from sluice.llm.packing import pack_documents
from sluice.llm.quality_rules import regular_documents, unused_name
from sluice.llm.simhash import one_of_each_group
from sluice.session import new_run_dir


def keep_regular_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return regular_documents(docs)


def keep_good_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad, by a model fitted on the labelled raw documents."""
    score = unused_name(docs, "line_quality")
    scored = score_documents(docs, queries.line_model(spark, data_dir), score_col=score)
    return scored.where(F.col(score) >= queries.MIN_LINE_QUALITY).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences: a row per piece of a document, with its tokens."""
    return pack_documents(docs, queries.byte_bpe_ranks())


STAGES = [
    ("quality_rules", keep_regular_text),
    ("line_quality", keep_good_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents in ``data_dir`` and return the last result."""
    folder = new_run_dir(spark, "corpus")
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
