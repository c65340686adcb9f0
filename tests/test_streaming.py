"""Streaming stages: watermark behaviour, recovery, idempotent routing, stream against batch."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators import audit, telemetry
from sluice.plans import audit_reports, inputs, pipelines, telemetry_reports
from sluice.sources.audit_files import stream_audit_json
from sluice.sources.tables import stream_table, table_path
from sluice.streaming import audit as audit_streams
from sluice.streaming import telemetry as tel
from sluice.streaming.sinks import await_all
from tests.conftest import assert_same_rows, duck_for, same_rows

T0 = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def _silver_row(seconds):
    ts = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (0, 1, ts, 50.0, "A", "M", 10.0, 100.0, "P", "C", 1.0, 2.0, False, False)


def test_gold_watermark_sequence(spark):
    """One device, one available-now run per step on the same checkpoint."""
    root = tempfile.mkdtemp(prefix="run-")
    paths = tel.TelemetryPaths(root)
    steps = [
        ([0, 59, 60, 119], []),
        ([120], [(0, 2)]),
        ([30, 61, 150], []),
        ([70], []),
        ([400, None], [(60, 4), (120, 2)]),
        ([], []),
    ]
    emitted = set()
    for i, (times, expected_new) in enumerate(steps):
        if times:
            spark.createDataFrame([_silver_row(s) for s in times], schemas.SILVER).coalesce(1) \
                .write.mode("append").parquet(paths.silver)
        await_all([tel.start_gold(stream_table(spark, paths.silver, schemas.SILVER), paths)])
        rows = spark.read.schema(schemas.GOLD).parquet(paths.gold).collect() if os.path.exists(paths.gold) else []
        now = {(int((r["start"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds()), r["event_no"]) for r in rows}
        assert now - emitted == set(expected_new), f"step {i + 1}"
        emitted = now


def test_bronze_stream_matches_batch_and_restarts_cleanly(spark, data_root):
    src = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="run-")
    incoming = f"{root}/incoming"
    records = inputs.messages(spark, src)
    first, second = records.where(F.col("seq_no") % 2 == 0), records.where(F.col("seq_no") % 2 == 1)
    first.coalesce(1).write.parquet(incoming)
    paths = tel.TelemetryPaths(f"{root}/tables")

    def run():
        await_all(tel.start_bronze(stream_table(spark, incoming, schemas.SENSOR_MESSAGES), paths))
        return (spark.read.schema(schemas.BRONZE).parquet(paths.bronze),
                spark.read.schema(schemas.QUARANTINE).parquet(paths.quarantine))

    run()
    bronze, quarantine = run()  # a rerun with no new input adds nothing
    parsed_first = telemetry.parse_messages(first)
    assert same_rows(bronze, telemetry.valid_readings(parsed_first))
    second.coalesce(1).write.mode("append").parquet(incoming)
    bronze, quarantine = run()  # a new file adds exactly its rows
    parsed = telemetry.parse_messages(records)
    assert same_rows(bronze, telemetry.valid_readings(parsed))
    assert same_rows(quarantine, schemas_conform(telemetry.rejected_readings(parsed)))
    assert bronze.count() + quarantine.count() == records.count()


def schemas_conform(df):
    from sluice.functions.columns import conform
    return conform(df, schemas.QUARANTINE)


def test_router_replay_replaces_its_batch(spark, data_root):
    root = tempfile.mkdtemp(prefix="run-")
    router = tel.BatchRouter(f"{root}/bronze", f"{root}/quarantine")
    records = inputs.messages(spark, f"{data_root}/sf0.001")
    a, b = records.where(F.col("seq_no") < 1000), records.where(F.col("seq_no") >= 1000)
    router(a, 0)
    router.write_bronze(telemetry.parse_messages(b), 1)  # first attempt stops after one write
    router(b, 1)  # the replay
    bronze = tel.read_routed(spark, f"{root}/bronze")
    quarantine = tel.read_routed(spark, f"{root}/quarantine")
    expected = telemetry.valid_readings(telemetry.parse_messages(records))
    assert same_rows(bronze, expected)
    assert bronze.count() + quarantine.count() == records.count()


def test_streamed_gold_equals_closed_windows_of_batch(spark, data_root):
    path = f"{data_root}/sf0.001"
    con = duck_for(path)
    from sluice.plans.telemetry_reports import CLOSED_GOLD_SQL
    assert_same_rows(pipelines.telemetry_gold(spark, path), con, CLOSED_GOLD_SQL)
    assert_same_rows(pipelines.telemetry_medallion(spark, path), con, CLOSED_GOLD_SQL)


def test_streamed_silver_and_device_stats_equal_batch(spark, data_root):
    path = f"{data_root}/odd"
    con = duck_for(path)
    assert_same_rows(pipelines.telemetry_silver(spark, path), con, telemetry_reports.SILVER_SQL)
    assert_same_rows(pipelines.running_device_stats(spark, path), con, telemetry_reports.DEVICE_STATS_SQL,
                     ordered=True)


def test_audit_ingest_stream_equals_batch_and_rates_close(spark, data_root):
    path = f"{data_root}/sf0.001"
    streamed = pipelines.audit_ingest(spark, path)
    assert same_rows(streamed, audit_reports.ingest(spark, path))
    inventory = pipelines.table_file_inventory(spark, path).collect()
    assert sum(r["rows"] for r in inventory) == streamed.count()
    assert all(r["bytes"] > 0 and r["rows"] > 0 for r in inventory)
    assert len({r["file"] for r in inventory}) == len(inventory)
    rates = pipelines.audit_event_rate_stream(spark, path)
    events = audit_reports.ingest(spark, path).where(F.col("timestamp").isNotNull())
    latest = events.agg(F.max("timestamp")).first()[0]
    batch = (events.groupBy(F.window("timestamp", "60 seconds").alias("w"), "eventSource")
             .agg(F.count(F.lit(1)).alias("events"), F.count("errorCode").alias("errors"))
             .where(F.col("w.end") <= F.lit(latest) - F.expr("INTERVAL 60 SECONDS"))
             .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "eventSource", "events", "errors"))
    assert same_rows(rates, batch)


def test_audit_json_file_stream(spark):
    """Delivered .json.gz files read straight from storage give the same events as their text."""
    root = tempfile.mkdtemp(prefix="run-")
    # Audit documents made up for the test.
    docs = ['{"Records":[{"eventID":"a","eventTime":"2024-03-04T10:00:00Z","readOnly":true}]}',
            '{"Records":[{"eventID":"b","eventTime":"junk"},{"eventID":"c"}]}',
            '{"records":[{"eventID":"d"}]}']
    for i, doc in enumerate(docs):
        folder = f"{root}/logs/acct/audit/region/2024/03/0{i + 1}"
        os.makedirs(folder)
        with gzip.open(f"{folder}/f{i}.json.gz", "wt") as fh:
            fh.write(doc + "\n")
    stream = stream_audit_json(spark, f"{root}/logs/*/audit/*/*/*/*")
    table, ck = f"{root}/logdata", f"{root}/ck"
    await_all([audit_streams.start_ingest(audit_streams.events_from_json_files(stream), table, ck)])
    got = spark.read.schema(schemas.AUDIT_EVENTS).parquet(table)
    assert sorted(r["eventID"] for r in got.collect()) == ["a", "b", "c"]
    files = spark.createDataFrame([(f"f{i}", T0, d) for i, d in enumerate(docs)], schemas.AUDIT_LOG_FILES)
    assert same_rows(got, audit.events_table(audit.events_from_files(files)))


def test_dimensions_saved_once(spark, data_root):
    path = f"{data_root}/sf0.001"
    first = pipelines.plants_dimension(spark, path)
    assert first.columns == ["l_id", "Name", "City", "latitude", "longitude"]
    assert first.count() == inputs.plants(spark, path).count()
    again = pipelines.plants_dimension(spark, path)
    assert same_rows(again, first)
    sensors = pipelines.sensors_dimension(spark, path)
    ids = [r["deviceId"] for r in sensors.collect()]
    assert ids == sorted(ids)
    assert sensors.count() == inputs.sensors(spark, path).count()


def test_saved_dimension_is_left_alone(spark):
    from sluice.catalog import ensure_table
    root = tempfile.mkdtemp(prefix="run-")
    spark.sql("CREATE DATABASE IF NOT EXISTS saved_once_check")
    for city, folder in (("Old", "first"), ("New", "second")):
        plants = spark.createDataFrame([(1, city)], "l_id int, City string")
        saved = ensure_table(plants, "saved_once_check.locations", f"{root}/{folder}")
        assert [tuple(r) for r in saved.collect()] == [(1, "Old")]
    assert not os.path.exists(f"{root}/second")


def test_source_table_path_helper():
    assert table_path("/data/", "plants") == "/data/plants.parquet"


def test_audit_json_batch_reader_and_clustered_copy(spark, data_root):
    from sluice.sources.audit_files import read_audit_json
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/in")
    # An audit document made up for the test.
    with gzip.open(f"{root}/in/a.json.gz", "wt") as fh:
        fh.write('{"Records":[{"eventID":"x","eventTime":"2024-03-04T10:00:00Z"}]}\n')
    envelopes = read_audit_json(spark, f"{root}/in/*.json.gz")
    assert envelopes.first()["file_path"].endswith("a.json.gz")
    assert [r["eventID"] for r in audit_streams.events_from_json_files(envelopes).collect()] == ["x"]
    path = f"{data_root}/sf0.001"
    copy = pipelines.audit_clustered(spark, path, files=2)
    assert same_rows(copy, audit_reports.ingest(spark, path))
    assert copy.inputFiles() and len(copy.inputFiles()) <= 2


def test_audit_preview_shows_the_earliest_events(spark, data_root):
    path = f"{data_root}/sf0.001"
    shown = [tuple(r) for r in audit_reports.preview(spark, path).select("timestamp", "eventID").collect()]
    events = audit_reports.ingest(spark, path).where("timestamp IS NOT NULL").select("timestamp", "eventID").collect()
    assert shown == sorted((tuple(r) for r in events), key=lambda r: (r[0], r[1] or ""))[:20]


def test_append_to_catalog_table(spark, data_root):
    from sluice.catalog import register_table
    from sluice.streaming.sinks import append_to_table
    root = tempfile.mkdtemp(prefix="run-")
    name = "stream_append_check.bronze_rows"
    spark.sql("CREATE DATABASE IF NOT EXISTS stream_append_check")
    register_table(spark, name, f"{root}/bronze", schema=schemas.BRONZE)
    records = stream_table(spark, table_path(f"{data_root}/sf0.001", "sensor_messages"), schemas.SENSOR_MESSAGES)
    good, _ = tel.bronze_frames(records)
    await_all([append_to_table(good, name, f"{root}/ck", name="bronze_to_table")])
    expected = telemetry.valid_readings(telemetry.parse_messages(inputs.messages(spark, f"{data_root}/sf0.001")))
    assert same_rows(spark.table(name), expected)


def test_concurrent_medallion_runs_and_stops(spark, data_root):
    import time
    path = f"{data_root}/sf0.001"
    paths = tel.TelemetryPaths(tempfile.mkdtemp(prefix="run-"))
    sensors, plants = inputs.dimensions(spark, path)
    records = stream_table(spark, table_path(path, "sensor_messages"), schemas.SENSOR_MESSAGES)
    expected_silver = inputs.silver(spark, path)
    want = expected_silver.count()

    def rows_in(folder, schema):
        return spark.read.schema(schema).parquet(folder).count() if os.path.exists(folder) else 0

    pipeline = tel.start_medallion(spark, records, sensors, plants, paths, processing_time="1 second")
    try:
        deadline = time.time() + 180
        while time.time() < deadline:
            assert all(q.exception() is None for q in pipeline.queries)
            if rows_in(paths.silver, schemas.SILVER) >= want and rows_in(paths.gold, schemas.GOLD):
                break
            time.sleep(2)
    finally:
        pipeline.stop()
    assert not any(q.isActive for q in pipeline.queries)
    assert same_rows(spark.read.schema(schemas.SILVER).parquet(paths.silver), expected_silver)
    gold = spark.read.schema(schemas.GOLD).parquet(paths.gold)
    keys = ["start", "deviceId", "name", "latitude", "longitude"]
    assert gold.count() > 0
    assert gold.join(telemetry_reports.gold_batch(spark, path), keys, "left_anti").count() == 0


def test_audit_ingest_resumes_without_rereading(spark, data_root):
    from pyspark.sql import functions as F
    root = tempfile.mkdtemp(prefix="run-")
    incoming, table, ck = f"{root}/incoming", f"{root}/logdata", f"{root}/ck"
    files = inputs.audit_files(spark, f"{data_root}/sf0.001")
    ordered = files.orderBy("file_path").collect()
    half = {r["file_path"] for r in ordered[: len(ordered) // 2]}
    first, second = files.where(F.col("file_path").isin(half)), files.where(~F.col("file_path").isin(half))
    first.coalesce(1).write.parquet(incoming)

    def run():
        stream = stream_table(spark, incoming, schemas.AUDIT_LOG_FILES)
        await_all([audit_streams.start_ingest(audit.events_from_files(stream), table, ck)])
        return spark.read.schema(schemas.AUDIT_EVENTS).parquet(table)

    run()
    after_rerun = run()  # nothing new: nothing added
    assert same_rows(after_rerun, audit.events_table(audit.events_from_files(first)))
    second.coalesce(1).write.mode("append").parquet(incoming)
    assert same_rows(run(), audit.events_table(audit.events_from_files(files)))
