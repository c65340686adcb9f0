"""Streaming stages of the telemetry pipeline: records → bronze/quarantine → silver → gold.

Stages communicate only through stored tables: each one tails the table the
previous stage writes and has its own checkpoint, so any stage can be stopped
and restarted on its own without changing the final tables.

Two ways to split records into bronze and quarantine are offered:

* :func:`start_bronze` runs two file-sink queries over the same source. Each is
  exactly-once through its checkpoint and the sink log, so a downstream stream
  can tail either table safely. The source is read twice.
* :func:`start_router` reads each micro-batch once, caches it and writes both
  tables from it. Each batch lands in its own ``batch_id`` partition with
  dynamic overwrite, so a replayed batch replaces its own rows instead of
  adding them again. Meant for tables read in batch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.functions.columns import conform
from sluice.operators import telemetry
from sluice.operators.joins import broadcast_if_small
from sluice.sources.tables import complete_folders, partition_folders, stream_table
from sluice.streaming.sinks import (BATCH_COLUMN, append_stream, append_to_table, await_all, replace_batch,
                                    with_trigger)


@dataclass(frozen=True)
class TelemetryPaths:
    """Where one deployment of the pipeline keeps its tables and checkpoints."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def recovered(self) -> str:
        return f"{self.root}/recovered"

    @property
    def device_stats(self) -> str:
        return f"{self.root}/device_stats"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"

    def query_name(self, stage: str) -> str:
        """Name of a stage's streaming query, unique per deployment folder, so that several
        pipelines can run side by side in one session."""
        tag = re.sub(r"[^A-Za-z0-9_]", "_", self.root.rstrip("/").rsplit("/", 1)[-1])
        return f"{stage}_{tag}"


# ---------------------------------------------------------------- bronze

def bronze_frames(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The bronze and quarantine rows of a (streaming or batch) record frame, in their schemas."""
    parsed = telemetry.parse_messages(records)
    return (conform(telemetry.valid_readings(parsed), schemas.BRONZE),
            conform(telemetry.rejected_readings(parsed), schemas.QUARANTINE))


def start_bronze(records: DataFrame, paths: TelemetryPaths, *, available_now: bool = True,
                 processing_time: str | None = None) -> list[StreamingQuery]:
    """Two checkpointed queries: valid readings to bronze, rejected records to quarantine."""
    good, bad = bronze_frames(records)
    return [
        append_stream(good, paths.bronze, paths.checkpoint("bronze"), name=paths.query_name("bronze"),
                      available_now=available_now, processing_time=processing_time),
        append_stream(bad, paths.quarantine, paths.checkpoint("quarantine"), name=paths.query_name("quarantine"),
                      available_now=available_now, processing_time=processing_time),
    ]


class BatchRouter:
    """``foreachBatch`` writer sending each micro-batch to bronze and quarantine.

    The batch is parsed once and cached for the two writes. Each write replaces
    only the partition of its own ``batch_id``, so running a batch again, as
    after a failure between the two writes, leaves exactly one copy of its rows.
    """

    def __init__(self, bronze_path: str, quarantine_path: str):
        self.bronze_path = bronze_path
        self.quarantine_path = quarantine_path

    def write_bronze(self, parsed: DataFrame, batch_id: int) -> None:
        replace_batch(conform(telemetry.valid_readings(parsed), schemas.BRONZE), batch_id, self.bronze_path)

    def write_quarantine(self, parsed: DataFrame, batch_id: int) -> None:
        replace_batch(conform(telemetry.rejected_readings(parsed), schemas.QUARANTINE), batch_id,
                      self.quarantine_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = telemetry.parse_messages(batch).persist()
        try:
            self.write_bronze(parsed, batch_id)
            self.write_quarantine(parsed, batch_id)
        finally:
            parsed.unpersist()


def start_router(records: DataFrame, paths: TelemetryPaths, router: BatchRouter | None = None, *,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Route every micro-batch to bronze and quarantine with :class:`BatchRouter`."""
    router = router or BatchRouter(paths.bronze, paths.quarantine)
    writer = (records.writeStream.foreachBatch(router).queryName(paths.query_name("router"))
              .option("checkpointLocation", paths.checkpoint("router")))
    return with_trigger(writer, available_now, processing_time).start()


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """A routed table without its batch partition column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


def routed_counts(spark: SparkSession, paths: TelemetryPaths) -> DataFrame:
    """How many records the router has sent to bronze and to quarantine: ``destination`` and ``rows``."""
    bronze, quarantine = (
        read_routed(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("destination"), "rows")
        for name, path in (("bronze", paths.bronze), ("quarantine", paths.quarantine)))
    return bronze.unionByName(quarantine)


# ---------------------------------------------------------------- working off the quarantine

def recover_quarantined(spark: SparkSession, paths: TelemetryPaths) -> DataFrame:
    """Move routed records whose temperature can be recovered from quarantine to bronze.

    Each run takes the quarantined batches that no run has covered yet and writes all their records once,
    each under the table it now belongs to. That single write takes effect as a whole when it completes:
    :func:`current_bronze` and :func:`current_quarantine` go by completed runs only. So no record is lost,
    doubled or in both tables, whenever a run stops, and running again without new batches changes nothing.

    Returns every record worked off so far, with its ``temperature`` if recovered and its ``destination``.
    """
    covered = _covered(spark, paths)
    waiting = [b for b in partition_folders(spark, paths.quarantine, BATCH_COLUMN) if b > covered]
    if waiting:
        records = spark.read.schema(_with_batch(schemas.QUARANTINE)).parquet(paths.quarantine)
        temperature = telemetry.recovered_temperature(F.col("payload"))
        (records.where(F.col(BATCH_COLUMN).between(min(waiting), max(waiting))).drop(BATCH_COLUMN)
         .withColumn("temperature", temperature)
         .withColumn("destination", F.when(F.col("temperature").isNull(), "quarantine").otherwise("bronze"))
         .write.mode("overwrite").partitionBy("destination").parquet(f"{paths.recovered}/through={max(waiting):020d}"))
    return _worked_off(spark, paths)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])


def _covered(spark: SparkSession, paths: TelemetryPaths) -> int:
    """The last quarantined batch that a completed recovery run has covered; -1 before the first."""
    done = complete_folders(spark, f"{paths.recovered}/through=*")
    return int(done[-1].rpartition("=")[2]) if done else -1


def _worked_off(spark: SparkSession, paths: TelemetryPaths) -> DataFrame:
    schema = T.StructType([*schemas.QUARANTINE.fields, T.StructField("temperature", T.DoubleType()),
                           T.StructField("destination", T.StringType())])
    done = complete_folders(spark, f"{paths.recovered}/through=*")
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", paths.recovered).parquet(*done).select(*schema.names)


def current_bronze(spark: SparkSession, paths: TelemetryPaths) -> DataFrame:
    """The routed bronze table with all readings recovered from quarantine."""
    recovered = _worked_off(spark, paths).where("destination = 'bronze'")
    return read_routed(spark, paths.bronze).select(*schemas.BRONZE.names).union(recovered.select("json.timestamp", "json.deviceId", "temperature"))


def current_quarantine(spark: SparkSession, paths: TelemetryPaths) -> DataFrame:
    """The routed quarantine table without the records whose readings were recovered."""
    left = _worked_off(spark, paths).where("destination = 'quarantine'")
    routed = spark.read.schema(_with_batch(schemas.QUARANTINE)).parquet(paths.quarantine)
    newer = routed.where(F.col(BATCH_COLUMN) > _covered(spark, paths))
    return newer.select(*schemas.QUARANTINE.names).union(left.select(*schemas.QUARANTINE.names))


# ---------------------------------------------------------------- messages of any broker

def broker_frames(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze and quarantine rows of messages whose source has columns of its own.

    ``messages`` comes from :func:`sluice.sources.tables.read_messages`, which names the body column ``data``.
    Bronze keeps the other columns as the struct ``source``, apart from the parsed reading, since a broker's
    own ``timestamp`` is not the reading's. Quarantine keeps all columns as they are.
    """
    parsed = telemetry.parse_messages(messages)
    source = F.struct(*(c for c in messages.columns if c != "data")).alias("source")
    return parsed.where(telemetry.is_valid()).select("json.*", source), telemetry.rejected_readings(parsed)


def start_broker_ingest(messages: DataFrame, bronze_table: str, quarantine_table: str, checkpoint: str, *,
                        available_now: bool = True, processing_time: str | None = None) -> list[StreamingQuery]:
    """Append messages to two catalog tables by name, each with its own checkpoint below ``checkpoint``."""
    return [append_to_table(frame, table, f"{checkpoint}/{part}", available_now=available_now,
                            processing_time=processing_time)
            for part, frame, table in zip(("bronze", "quarantine"), broker_frames(messages),
                                          (bronze_table, quarantine_table))]


def message_destinations(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Every ingested message once: its ``source`` columns, its ``destination`` and the reading parsed from it."""
    source = F.struct(*bronze.schema["source"].dataType.names).alias("source")
    reading = ["timestamp", "deviceId", "temperature"]
    return (bronze.select("source", F.lit("bronze").alias("destination"), *reading)
            .union(quarantine.select(source, F.lit("quarantine"), *(f"json.{c}" for c in reading))))


# ---------------------------------------------------------------- silver and gold

def start_silver(bronze_stream: DataFrame, sensors: DataFrame, locations: DataFrame, paths: TelemetryPaths, *,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Stream-static joins of bronze with the sensor and plant dimensions, flagged, to silver.

    The dimensions are read when the query starts. Use :func:`start_live_silver` for dimensions
    that change while it runs. Rows already written stay as they are.
    """
    rows = telemetry.silver(bronze_stream, sensors, locations)
    return append_stream(rows, paths.silver, paths.checkpoint("silver"), name=paths.query_name("silver"),
                         available_now=available_now, processing_time=processing_time)


class LiveSilverWriter:
    """``foreachBatch`` writer of silver that joins each batch with the dimensions as published by then.

    ``sensors`` and ``locations`` name catalog tables. They are looked up anew for every batch, so a device
    registered while the stream runs is known from the next batch on, without a restart; rows already
    written stay as they are. A replayed batch replaces its rows, joined with the dimensions of that time.
    Source columns that silver lacks are kept if named in ``keep``.
    """

    def __init__(self, path: str, sensors: str, locations: str, keep: tuple[str, ...] = ()):
        self.path, self.sensors, self.locations, self.keep = path, sensors, locations, keep

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        sensors, locations = (self._current(batch.sparkSession, name) for name in (self.sensors, self.locations))
        replace_batch(telemetry.silver(batch, sensors, locations, self.keep), batch_id, self.path)

    @staticmethod
    def _current(spark: SparkSession, name: str) -> DataFrame:
        spark.catalog.refreshTable(name)
        return broadcast_if_small(spark.table(name))[0]


def start_live_silver(bronze_stream: DataFrame, writer: LiveSilverWriter, checkpoint: str, *,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Silver of a bronze stream, with dimensions that may change while it runs."""
    query = bronze_stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return with_trigger(query, available_now, processing_time).start()


def gold_frame(silver_stream: DataFrame, width: str = "60 seconds", delay: str = "1 minute") -> DataFrame:
    """Gold over a silver stream: windows close once the watermark (latest time minus
    ``delay``) passes their end; rows for a closed window are dropped."""
    timed = silver_stream.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    return conform(telemetry.window_stats(timed, width), schemas.GOLD)


def start_gold(silver_stream: DataFrame, paths: TelemetryPaths, *, width: str = "60 seconds",
               delay: str = "1 minute", available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Append each closed window to gold exactly once, with the window state in the checkpoint."""
    return append_stream(gold_frame(silver_stream, width, delay), paths.gold, paths.checkpoint("gold"),
                         name=paths.query_name("gold"), available_now=available_now, processing_time=processing_time)


# ---------------------------------------------------------------- statistics over the raw stream

DEVICE_STATS_SQL = """
SELECT json.deviceId AS deviceId,
       min(json.temperature) AS min,
       max(json.temperature) AS max,
       avg(json.temperature) AS mean
FROM {view}
GROUP BY json.deviceId
ORDER BY deviceId ASC NULLS FIRST
"""


def start_device_stats(records: DataFrame, paths: TelemetryPaths, view: str = "sensor_readings", *,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Per-device statistics over the whole stream, kept current in complete mode.

    The parsed stream is registered as a temporary view and queried with SQL.
    Each update is written to a folder of its own and read only once complete, so
    readers keep the last result while the next is written or if writing it fails
    (see :func:`read_device_stats`). Complete updates stay until their owner removes them.
    """
    spark = records.sparkSession
    telemetry.parse_messages(records).createOrReplaceTempView(view)
    stats = spark.sql(DEVICE_STATS_SQL.format(view=view))
    target = paths.device_stats

    def publish(batch: DataFrame, batch_id: int) -> None:
        conform(batch, schemas.DEVICE_STATS).write.mode("overwrite").parquet(f"{target}/update-{batch_id:020d}")

    writer = (stats.writeStream.outputMode("complete").foreachBatch(publish).queryName(paths.query_name("device_stats"))
              .option("checkpointLocation", paths.checkpoint("device_stats")))
    return with_trigger(writer, available_now, processing_time).start()


def read_device_stats(spark: SparkSession, paths: TelemetryPaths) -> DataFrame:
    """The latest complete update of the per-device statistics; empty before the first."""
    done = complete_folders(spark, f"{paths.device_stats}/update-*")
    return (spark.read.schema(schemas.DEVICE_STATS).parquet(done[-1]) if done
            else spark.createDataFrame([], schemas.DEVICE_STATS))


# ---------------------------------------------------------------- the whole chain

@dataclass
class Medallion:
    """Handles of a running telemetry pipeline."""

    paths: TelemetryPaths
    queries: list[StreamingQuery]

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def start_medallion(spark: SparkSession, records: DataFrame, sensors: DataFrame, locations: DataFrame,
                    paths: TelemetryPaths, *, processing_time: str = "10 seconds",
                    width: str = "60 seconds", delay: str = "1 minute") -> Medallion:
    """Start bronze, silver and gold as concurrent streams linked only through their tables."""
    queries = start_bronze(records, paths, available_now=False, processing_time=processing_time)
    bronze_stream = stream_table(spark, paths.bronze, schemas.BRONZE)
    queries.append(start_silver(bronze_stream, sensors, locations, paths, available_now=False,
                                processing_time=processing_time))
    silver_stream = stream_table(spark, paths.silver, schemas.SILVER)
    queries.append(start_gold(silver_stream, paths, width=width, delay=delay, available_now=False,
                              processing_time=processing_time))
    return Medallion(paths, queries)


def run_medallion_backlog(spark: SparkSession, records: DataFrame, sensors: DataFrame, locations: DataFrame,
                          paths: TelemetryPaths, *, files_per_batch: int | None = None,
                          width: str = "60 seconds", delay: str = "1 minute") -> Medallion:
    """Process everything available through all three stages, one stage after the other.

    Each stage runs with an available-now trigger and waits for its input stage,
    so every stage sees its whole input. With ``files_per_batch`` each stage
    takes its input a few files per micro-batch, as a long-running pipeline would.
    Each batch is dealt over as many tasks as it has files, so it is written to as many
    and the next stage takes the same rows together.
    """
    tasks = files_per_batch if files_per_batch and files_per_batch > 1 else None
    done = start_bronze(records.repartition(tasks) if tasks else records, paths)
    await_all(done)
    bronze_stream = stream_table(spark, paths.bronze, schemas.BRONZE, max_files_per_trigger=files_per_batch,
                                 partitions=tasks)
    silver_q = start_silver(bronze_stream, sensors, locations, paths)
    await_all([silver_q])
    silver_stream = stream_table(spark, paths.silver, schemas.SILVER, max_files_per_trigger=files_per_batch)
    gold_q = start_gold(silver_stream, paths, width=width, delay=delay)
    await_all([gold_q])
    return Medallion(paths, done + [silver_q, gold_q])
