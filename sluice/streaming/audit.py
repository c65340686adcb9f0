"""Streaming stages of the audit pipeline: delivered files → event table → per-minute rates.

Ingest runs incrementally: the checkpoint remembers which files were read, so
each run processes only files delivered since the last one. With an
available-now trigger a run works through the backlog and stops, which suits a
scheduled job; with a processing-time trigger it keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.functions.columns import conform, count_if
from sluice.operators import audit
from sluice.streaming.sinks import append_stream

RATE_SCHEMA = schemas._struct(("start", schemas.TS), ("end", schemas.TS), ("eventSource", schemas.S),
                              ("events", schemas.L), ("errors", schemas.L))


def events_from_json_files(envelopes: DataFrame) -> DataFrame:
    """One row per event of a frame of envelopes (batch or stream), with the ``file_path`` it came from."""
    docs = envelopes.select(F.struct(F.col("Records")).alias("envelope"), "file_path")
    return audit.unnest_records(docs, keep=["file_path"]).drop("record_no")


def start_ingest(events: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append ingested events (24 columns) to the event table, exactly once per file."""
    return append_stream(conform(audit.events_table(events), schemas.AUDIT_EVENTS), table_path, checkpoint,
                         name="audit_ingest", available_now=available_now, processing_time=processing_time)


def event_rate_frame(events: DataFrame, width: str = "60 seconds", delay: str = "1 minute") -> DataFrame:
    """Per window and service: events and failed events. Each window is emitted once,
    after the watermark (latest event time minus ``delay``) passes its end."""
    timed = events.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    rates = (timed.groupBy(F.window("timestamp", width).alias("w"), "eventSource")
             .agg(F.count(F.lit(1)).alias("events"), count_if(F.col("errorCode").isNotNull()).alias("errors")))
    return conform(rates.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "eventSource",
                                "events", "errors"), RATE_SCHEMA)


def start_event_rate(events: DataFrame, table_path: str, checkpoint: str, *, width: str = "60 seconds",
                     delay: str = "1 minute", available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Append closed per-minute rate windows to their own table with their own checkpoint."""
    return append_stream(event_rate_frame(events, width, delay), table_path, checkpoint, name="audit_event_rate",
                         available_now=available_now, processing_time=processing_time)
