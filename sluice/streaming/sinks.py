"""Checkpointed streaming sinks and helpers to run or stop streaming queries.

Every writer takes its own checkpoint folder: the file sink records each
committed micro-batch in the checkpoint and in the table's ``_spark_metadata``
log, so a restart resumes where it stopped, neither rereading nor skipping
input, and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH_COLUMN = "batch_id"


def replace_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write a micro-batch's rows to its own partition of the table at ``path``.

    Writing a batch again, as after a failure, replaces its rows instead of adding them a second time.
    """
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path))


def with_trigger(writer: DataStreamWriter, available_now: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    """``available_now``: process the backlog, then stop. Otherwise run every ``processing_time``."""
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def append_stream(df: DataFrame, path: str, checkpoint: str, *, name: str | None = None,
                  available_now: bool = True, processing_time: str | None = None,
                  partition_by: list[str] | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to the table at ``path`` through the exactly-once file sink."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, available_now, processing_time).start(path)


def append_to_table(df: DataFrame, table: str, checkpoint: str, *, name: str | None = None,
                    available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a catalog table, as a named query with its own checkpoint."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return with_trigger(writer, available_now, processing_time).toTable(table)


def await_all(queries: list[StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Wait until every query stops; re-raise the first failure."""
    for q in queries:
        if timeout_seconds is None:
            q.awaitTermination()
        else:
            q.awaitTermination(timeout_seconds)
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def stop_all(spark: SparkSession, queries: list[StreamingQuery] | None = None) -> None:
    """Stop the given queries, or every active query of the session."""
    for q in list(queries if queries is not None else spark.streams.active):
        if q.isActive:
            q.stop()
