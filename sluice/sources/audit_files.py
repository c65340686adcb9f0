"""Readers for audit JSON files as delivered to storage.

Files are found through a glob such as ``logs/*/audit/*/*/*/*`` and may be
gzipped. A glob may also stop at folders, such as ``logs/*``: all files below them
are read, and Spark's tasks look for them, which is much faster for many folders. They are read as text and parsed with the declared envelope schema, so
no inference pass runs and a stream is valid before its first file arrives. By
default each line is one document, as delivered files are written; ``multi_line``
reads each file as one document, which also accepts pretty-printed files. Text
that is not exactly one JSON object gives a document without records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.audit import parse_envelope


def _documents(texts: DataFrame) -> DataFrame:
    return (texts.select(F.explode(F.array(parse_envelope(F.col("value")))).alias("document"), "_metadata.file_path")
            .select("document.Records", "file_path"))


def read_audit_json(spark: SparkSession, glob: str, multi_line: bool = False) -> DataFrame:
    """Batch read (for a backfill) of audit envelopes: ``Records`` and the ``file_path`` of each document."""
    return _documents(spark.read.options(wholetext=multi_line, recursiveFileLookup=True).text(glob))


def stream_audit_json(spark: SparkSession, glob: str, multi_line: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental read of audit envelopes: files present now, then each file that arrives."""
    reader = spark.readStream.options(wholetext=multi_line, recursiveFileLookup=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _documents(reader.text(glob))
