"""The operators applied to stored tables: each job takes (spark, data_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import line_quality as lines
from sluice.llm.decontaminate import find_benchmark_passages
from sluice.llm.merge_dropout import encode_with_dropout
from sluice.llm.packing import pack_documents
from sluice.llm.quality_rules import judge_documents
from sluice.llm.simhash import simhash_duplicates
from sluice.llm.url_filter import Rule, judge_urls
from sluice.llm.vector_dedup import vector_duplicates
from sluice.sources.tables import read_table, table_path

MIN_LINE_QUALITY = 0.3  # documents that score lower are predicted bad


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def byte_bpe_ranks() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, histogram distances and verdict of the quality rules for every document."""
    judged = judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "character_distance", "word_distance")


def is_held_out(id_col: str = "doc_id"):
    """A fifth of the documents, chosen by their id, whose labels no model may learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def line_model(spark: SparkSession, data_dir: str) -> lines.LineModel:
    """The line field, fitted on labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out())
    return lines.train_line_model(table(spark, data_dir, "documents"), labels)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the line field."""
    texts = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = lines.score_documents(texts.withColumn("held_out", is_held_out()), line_model(spark, data_dir))
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= MIN_LINE_QUALITY).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, in pieces placed in sequences of 1024."""
    return pack_documents(table(spark, data_dir, "documents"), byte_bpe_ranks())


def piece_bpe_model() -> str:
    """The SentencePiece BPE model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Hosts and paths that are allowed or blocked whatever the model says.
URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_duplicates(table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or model."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with a tenth of the merges dropped, and whether it decodes to itself."""
    return encode_with_dropout(table(spark, data_dir, "documents"), piece_bpe_model())


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
