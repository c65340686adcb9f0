"""End-to-end runs of the streaming pipelines and table jobs over a folder of raw tables.

Each function runs its stages with available-now triggers in a fresh folder
under the shared checkpoint folder, waits for them, publishes the tables in
the catalog, and returns a batch read of the final table. Production
deployments call the stage functions of :mod:`sluice.streaming` directly with
fixed paths and long-running triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.catalog import database_for, ensure_table, publish_copy, register_table
from sluice.functions.columns import conform
from sluice.operators import audit, audit_sharing, layout, telemetry
from sluice.plans import inputs
from sluice.plans.audit_reports import EVENTS_CTE
from sluice.session import new_run_dir
from sluice.sources.audit_files import stream_audit_json
from sluice.sources.tables import complete_folders, partitions_to_spread, read_table, stream_table, table_path
from sluice.streaming import audit as audit_streams
from sluice.streaming import telemetry as tel
from sluice.streaming.clustering import HourlyCopy, start_hourly_copy
from sluice.streaming.sinks import append_stream, await_all


def _records_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    path = table_path(data_dir, "sensor_messages")
    return stream_table(spark, path, schemas.SENSOR_MESSAGES, max_files_per_trigger=files_per_batch,
                        partitions=partitions_to_spread(read_table(spark, path, schemas.SENSOR_MESSAGES)))


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# ---------------------------------------------------------------- telemetry

def run_bronze(spark: SparkSession, data_dir: str) -> tel.TelemetryPaths:
    """Stream every raw record into bronze and quarantine; publish bronze as ``iot_bronze``."""
    paths = tel.TelemetryPaths(new_run_dir(spark, "telemetry"))
    await_all(tel.start_bronze(_records_stream(spark, data_dir), paths))
    register_table(spark, f"{database_for(spark, data_dir)}.iot_bronze", paths.bronze, schema=schemas.BRONZE)
    return paths


def telemetry_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bronze table after the whole record stream is processed."""
    return _read(spark, run_bronze(spark, data_dir).bronze, schemas.BRONZE)


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final quarantine table, scanned by its storage path."""
    return _read(spark, run_bronze(spark, data_dir).quarantine, schemas.QUARANTINE)


def run_silver(spark: SparkSession, data_dir: str) -> tel.TelemetryPaths:
    """Bronze stage, then silver tailing bronze; silver is declared before it is written."""
    paths = run_bronze(spark, data_dir)
    register_table(spark, f"{database_for(spark, data_dir)}.iot_silver", paths.silver, schema=schemas.SILVER)
    sensors, locs = inputs.dimensions(spark, data_dir)
    bronze_stream = stream_table(spark, paths.bronze, schemas.BRONZE)
    await_all([tel.start_silver(bronze_stream, sensors, locs, paths)])
    return paths


def telemetry_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final silver table after all of bronze is streamed through the joins and flags."""
    return _read(spark, run_silver(spark, data_dir).silver, schemas.SILVER)


def run_gold(spark: SparkSession, data_dir: str) -> tel.TelemetryPaths:
    """Silver written in batch, then the gold stream tailing it in one micro-batch."""
    paths = tel.TelemetryPaths(new_run_dir(spark, "telemetry"))
    inputs.silver(spark, data_dir).write.parquet(paths.silver)
    register_table(spark, f"{database_for(spark, data_dir)}.iot_gold", paths.gold, schema=schemas.GOLD)
    silver_stream = stream_table(spark, paths.silver, schemas.SILVER)
    await_all([tel.start_gold(silver_stream, paths)])
    return paths


def telemetry_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold as the watermarked stream emits it: closed windows only."""
    return _read(spark, run_gold(spark, data_dir).gold, schemas.GOLD)


def run_medallion(spark: SparkSession, data_dir: str, files_per_batch: int | None = None,
                  records: DataFrame | None = None) -> tel.TelemetryPaths:
    """Bronze, silver and gold as three checkpointed streams linked only through their tables."""
    paths = tel.TelemetryPaths(new_run_dir(spark, "medallion"))
    db = database_for(spark, data_dir)
    register_table(spark, f"{db}.iot_silver", paths.silver, schema=schemas.SILVER)
    register_table(spark, f"{db}.iot_gold", paths.gold, schema=schemas.GOLD)
    sensors, locs = inputs.dimensions(spark, data_dir)
    records = records if records is not None else _records_stream(spark, data_dir, files_per_batch)
    tel.run_medallion_backlog(spark, records, sensors, locs, paths, files_per_batch=files_per_batch)
    return paths


def telemetry_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final gold table of the whole chain, raw records to gold."""
    return _read(spark, run_medallion(spark, data_dir).gold, schemas.GOLD)


def ingest_messages(spark: SparkSession, messages: DataFrame, root: str, database: str) -> DataFrame:
    """Ingest what a broker's stream holds that earlier runs under ``root`` have not taken, then stop.

    Readings go to table ``broker_bronze`` and rejected messages to ``broker_quarantine`` of ``database``.
    Returns every message ingested so far with the table it went to.
    """
    names = [f"{database}.broker_{part}" for part in ("bronze", "quarantine")]
    for name, frame in zip(names, tel.broker_frames(messages)):
        register_table(spark, name, f"{root}/{name.rpartition('.')[2]}", schema=frame.schema)
    await_all(tel.start_broker_ingest(messages, *names, f"{root}/_checkpoints"))
    for name in names:
        spark.catalog.refreshTable(name)
    return tel.message_destinations(*(spark.table(name) for name in names))


def running_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device statistics kept current over the record stream, as last published."""
    paths = tel.TelemetryPaths(new_run_dir(spark, "device-stats"))
    await_all([tel.start_device_stats(_records_stream(spark, data_dir), paths)])
    return tel.read_device_stats(spark, paths).orderBy(F.col("deviceId").asc_nulls_first())


def sensors_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor dimension, saved as table ``sensors`` only if the catalog lacks it."""
    name = f"{database_for(spark, data_dir)}.sensors"
    built = inputs.sensors(spark, data_dir)
    saved = ensure_table(built, name, new_run_dir(spark, "sensors"))
    return saved.orderBy("deviceId")


def plants_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant dimension with its declared schema, saved as ``Locations`` only if the catalog lacks it."""
    name = f"{database_for(spark, data_dir)}.Locations"
    built = telemetry.locations(inputs.plants(spark, data_dir))
    return ensure_table(built, name, new_run_dir(spark, "locations"))


def silver_clustered(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """A copy of silver clustered by time, published as its own table.

    It has at most ``files`` files, by default as many as ``layout.files_for`` finds for silver's size.

    The live silver folder and its checkpoint are only read.
    """
    paths = run_silver(spark, data_dir)
    copy_path = new_run_dir(spark, "silver-clustered")
    layout.write_copy(layout.clustered(_read(spark, paths.silver, schemas.SILVER), ["timestamp"],
                                       files or layout.files_for(spark, paths.silver)), copy_path)
    publish_copy(spark, f"{database_for(spark, data_dir)}.iot_silver_clustered", copy_path)
    return _read(spark, copy_path, schemas.SILVER)


def gold_zorder(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """A copy of gold Z-ordered on window start, end and device, published as its own table."""
    paths = run_gold(spark, data_dir)
    copy_path = new_run_dir(spark, "gold-zorder")
    ordered = layout.zordered(_read(spark, paths.gold, schemas.GOLD), ["start", "end", "deviceId"],
                              files or layout.files_for(spark, paths.gold))
    layout.write_copy(ordered, copy_path)
    publish_copy(spark, f"{database_for(spark, data_dir)}.iot_gold_zorder", copy_path)
    return _read(spark, copy_path, schemas.GOLD)


# ---------------------------------------------------------------- audit

def run_audit_ingest(spark: SparkSession, data_dir: str) -> str:
    """Stream every delivered audit file into the event table; publish it as ``logdata``."""
    root = new_run_dir(spark, "audit")
    path = table_path(data_dir, "audit_log_files")
    files = stream_table(spark, path, schemas.AUDIT_LOG_FILES,
                         partitions=partitions_to_spread(read_table(spark, path, schemas.AUDIT_LOG_FILES)))
    table = f"{root}/logdata"
    await_all([audit_streams.start_ingest(audit.events_from_files(files), table, f"{root}/_checkpoints/ingest")])
    register_table(spark, f"{database_for(spark, data_dir)}.logdata", table, schema=schemas.AUDIT_EVENTS)
    return table


def ingest_json_files(spark: SparkSession, pattern: str, root: str, name: str = "logdata") -> DataFrame:
    """Add the audit JSON files that match ``pattern`` and are new since the last run to the event table.

    Runs are numbered from 1, and each event keeps the number of the run that added it. A run that was
    interrupted has no mark under ``root/runs``; the next one carries on with its work and its number.
    The table and the record of files read live under ``root``; the table is registered as ``name``.
    """
    table, runs = f"{root}/logdata", f"{root}/runs"
    run = len(complete_folders(spark, f"{runs}/run=*")) + 1
    events = audit_streams.events_from_json_files(stream_audit_json(spark, pattern)).withColumn("run", F.lit(run))
    await_all([append_stream(conform(events, schemas.AUDIT_FILE_EVENTS), table, f"{root}/_checkpoints/ingest")])
    spark.range(1).select(F.current_timestamp().alias("finished_at")).write.parquet(f"{runs}/run={run:06d}")
    return register_table(spark, name, table, schema=schemas.AUDIT_FILE_EVENTS)


def cluster_new_events(spark: SparkSession, root: str, name: str = "logdata_by_hour") -> DataFrame:
    """Bring the copy of the event table under ``root`` that is clustered by time up to date.

    Only events added since the last call are read, and only the hours they fall in are rewritten.
    """
    copy = HourlyCopy(f"{root}/by_hour", name, schemas.AUDIT_FILE_EVENTS)
    live = stream_table(spark, f"{root}/logdata", schemas.AUDIT_FILE_EVENTS)
    await_all([start_hourly_copy(live, copy, f"{root}/_checkpoints/by_hour")])
    return spark.table(name)


def publish_shared_events(spark: SparkSession, events: DataFrame, secret: str, name: str) -> DataFrame:
    """Publish a copy of audit events as table ``name``, with pseudonyms for who acted and from where."""
    folder = new_run_dir(spark, "shared-events")
    audit_sharing.shared_copy(events, secret).write.parquet(folder)
    return publish_copy(spark, name, folder)


def audit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested audit event table after one incremental run over all delivered files."""
    return _read(spark, run_audit_ingest(spark, data_dir), schemas.AUDIT_EVENTS)


def audit_clustered(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """A copy of the ingested event table clustered by event time, in as many files as its size asks for
    unless ``files`` is given, published as ``logdata_clustered``; the live table is only read."""
    table = run_audit_ingest(spark, data_dir)
    copy_path = new_run_dir(spark, "logdata-clustered")
    live = _read(spark, table, schemas.AUDIT_EVENTS)
    layout.write_copy(layout.clustered(live, ["timestamp"], files or layout.files_for(spark, table)), copy_path)
    publish_copy(spark, f"{database_for(spark, data_dir)}.logdata_clustered", copy_path)
    return _read(spark, copy_path, schemas.AUDIT_EVENTS)


def table_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files of the ingested audit table, with size and row count."""
    return layout.file_inventory(_read(spark, run_audit_ingest(spark, data_dir), schemas.AUDIT_EVENTS))


def audit_event_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed per-minute event and error counts per service, streamed from the event table."""
    table = run_audit_ingest(spark, data_dir)
    root = table.rsplit("/", 1)[0]
    events = stream_table(spark, table, schemas.AUDIT_EVENTS)
    out = f"{root}/event_rate"
    await_all([audit_streams.start_event_rate(events, out, f"{root}/_checkpoints/event_rate")])
    return _read(spark, out, audit_streams.RATE_SCHEMA)


# Reference SQL (DuckDB): per-minute event and error counts per service over the ingested
# events, restricted to the windows the watermark has closed after one micro-batch.
EVENT_RATE_SQL = "WITH" + EVENTS_CTE + """, timed AS (
  SELECT * FROM events WHERE "timestamp" IS NOT NULL
), rates AS (
  SELECT timezone('UTC', make_timestamp(epoch_us("timestamp") - (((epoch_us("timestamp") % 60000000) + 60000000)
                                                                 % 60000000))) AS "start",
         eventSource, count(*)::BIGINT AS events, count(errorCode)::BIGINT AS errors
  FROM timed GROUP BY ALL
)
SELECT "start", "start" + INTERVAL 60 SECONDS AS "end", eventSource, events, errors FROM rates
WHERE "start" + INTERVAL 60 SECONDS <= (SELECT max("timestamp") FROM timed) - INTERVAL 60 SECONDS"""
