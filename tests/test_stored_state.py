"""Streams that keep state in stored tables: replays, interruptions and restarts lose and double nothing."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.catalog import publish_copy
from sluice.operators import telemetry
from sluice.plans import pipelines
from sluice.sources.tables import read_messages
from sluice.streaming import telemetry as tel
from sluice.streaming.minutes import MinuteWriter
from tests.conftest import same_rows, spark_rows

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def silver_row(device, seconds, temperature=50.0, high=False):
    ts = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (0, device, ts, temperature, "A", "M", 10.0, 100.0, "P", "C", 1.0, 2.0, high, False)


def messages(spark, payloads, start=0):
    rows = [(start + i, "s", "1", T0 + dt.timedelta(seconds=i), p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.SENSOR_MESSAGES)


def test_every_timed_row_is_in_one_window_or_late(spark):
    rng = random.Random(1)
    batches = [[silver_row(rng.choice([1, 2]), at * 200 + rng.randrange(-300, 200), float(rng.randrange(150)), rng.random() < 0.3)
                for _ in range(60)] + [silver_row(1, None)] for at in range(5)]
    batches.insert(2, [silver_row(1, None)])
    writer = MinuteWriter(tempfile.mkdtemp(prefix="run-"))
    latest, on_time, late = None, [], []
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schemas.SILVER)
        writer(batch, i)
        if i in (1, 3):
            writer(batch, i)  # a replayed batch
        timed = [r for r in rows if r[2] is not None]
        minute = {id(r): r[2].replace(second=0) for r in timed}
        for r in timed:
            gone = latest is not None and minute[id(r)] + dt.timedelta(seconds=120) <= latest
            (late if gone else on_time).append(r)
        latest = max([r[2] for r in timed] + [latest or T0 - dt.timedelta(days=9)])
    stored = spark.read.parquet(writer.late)
    assert late and same_rows(stored.select(*schemas.SILVER.names), spark.createDataFrame(late, schemas.SILVER))
    gold = spark.read.schema(schemas.GOLD).parquet(writer.gold).select(*schemas.GOLD.names)
    still_open = writer._gold_rows(writer.open_windows(spark, len(batches) - 1))
    assert gold.count() and still_open.count()
    assert same_rows(gold.union(still_open), telemetry.window_stats(spark.createDataFrame(on_time, schemas.SILVER)))
    for _ in range(2):
        corrected = writer.correct(spark)
    everything = telemetry.window_stats(spark.createDataFrame(on_time + late, schemas.SILVER))
    keys = ["start", "deviceId"]
    now = spark_rows(writer.current_gold(spark).select(*keys, "event_no"))
    counts = {r[:2]: r[2] for r in spark_rows(everything.select(*keys, "event_no"))}
    open_now = {r[:2] for r in spark_rows(still_open.select(*keys))}
    assert len(now) == len({r[:2] for r in now}) and {r[:2]: r[2] for r in now} == {
        k: n for k, n in counts.items() if k not in open_now}
    assert all(r["event_no"] > r["published_no"] for r in corrected.collect())
    closes = F.lit(latest) - F.expr("INTERVAL 60 SECONDS")
    assert not gold.where(F.col("end") > closes).count() and not still_open.where(F.col("end") <= closes).count()


def test_a_device_registered_while_the_stream_runs_appears_in_silver(spark):
    root, db = tempfile.mkdtemp(prefix="run-"), f"live_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    plants = spark.createDataFrame([(1, "P", "C", 1.0, 2.0)], schemas.LOCATIONS)
    plants.write.parquet(f"{root}/plants")
    publish_copy(spark, f"{db}.plants", f"{root}/plants")
    writer = tel.LiveSilverWriter(f"{root}/silver", f"{db}.sensors", f"{db}.plants")
    reading = spark.createDataFrame([(T0, 1, 5.0), (T0, 2, 50.0), (None, 2, 50.0)], schemas.BRONZE)
    for batch_id, devices in enumerate([[1], [1, 2]]):
        known = spark.createDataFrame([(d, 1, "A", "M", 10.0, 100.0) for d in devices], schemas.SENSORS)
        known.write.parquet(f"{root}/sensors/{batch_id}")
        publish_copy(spark, f"{db}.sensors", f"{root}/sensors/{batch_id}")
        writer(reading, batch_id)
    writer(reading, 1)  # a replayed batch
    got = [(r["batch_id"], r["deviceId"], r["temp_low_alert"]) for r in spark.read.parquet(writer.path).collect()]
    assert sorted(got) == [(0, 1, True), (1, 1, True), (1, 2, False), (1, 2, False)]


# Payloads made up for the test; the text after each says what becomes of it.
PAYLOADS = {
    '{"deviceId": 1, "temperature": 1.5}': "valid",
    '{"deviceId": 2, "temperature": "12.5"}': 12.5,
    '{"deviceId": 3, "Temperature": -3e1}': -30.0,
    '{"deviceId": 4, "temperature": "ERROR"}': None,
    '{"deviceId": 5, "TEMPERATURE": "7", "temperature": null}': None,
    '{"deviceId": 6, "temperature": " 7"}': None,
    '{"deviceId": 7, "temperature": "7"} {}': None,
    '{"deviceId": 8, "Temperature": [7]}': None,
    '{"deviceId": 9, "a": {"temperature": 7}}': None,
    "": None,
}


def test_recovery_moves_each_reading_once(spark, monkeypatch):
    paths = tel.TelemetryPaths(tempfile.mkdtemp(prefix="run-"))
    router = tel.BatchRouter(paths.bronze, paths.quarantine)
    router(messages(spark, PAYLOADS), 0)

    def tables():
        bronze = [r["temperature"] for r in tel.current_bronze(spark, paths).collect()]
        return sorted(bronze), sorted(r["seq_no"] for r in tel.current_quarantine(spark, paths).collect())

    before = ([1.5], list(range(1, 10)))
    assert tables() == before
    with monkeypatch.context() as broken:
        stopped = F.raise_error(F.lit("made up for the test")).cast("double")
        broken.setattr(telemetry, "recovered_temperature",
                       lambda payload: F.when(payload == "", stopped).otherwise(F.lit(1.0)))
        with pytest.raises(Exception, match="made up for the test"):
            tel.recover_quarantined(spark, paths)
    assert tables() == before
    for _ in range(2):
        moved = tel.recover_quarantined(spark, paths)
        assert tables() == ([-30.0, 1.5, 12.5], list(range(3, 10)))
    assert [r["temperature"] for r in moved.orderBy("seq_no").collect()] == list(PAYLOADS.values())[1:]
    router(messages(spark, PAYLOADS, 10), 1)
    assert tables() == ([-30.0, 1.5, 1.5, 12.5], [*range(3, 10), *range(11, 20)])
    tel.recover_quarantined(spark, paths)
    assert tables() == ([-30.0, -30.0, 1.5, 1.5, 12.5, 12.5], [*range(3, 10), *range(13, 20)])


def test_messages_of_any_source_survive_a_restart(spark):
    results = []
    for body in ("value", "Payload"):
        root, db = tempfile.mkdtemp(prefix="run-"), f"broker_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
        for start in (0, 50, None):
            if start is not None:
                sent = messages(spark, PAYLOADS, start).select(
                    F.col("data").alias(body), F.col("seq_no").alias("offset"), F.col("arrival_time").alias("timestamp"))
                sent.write.mode("append").parquet(f"{root}/topic")
            stream = read_messages(spark, "parquet", body=body, schema=sent.schema, path=f"{root}/topic")
            ingested = pipelines.ingest_messages(spark, stream, f"{root}/tables", db)
        results.append(spark_rows(ingested.select("source.offset", "destination", "deviceId", "temperature", "timestamp")))
    assert sorted(results[0], key=str) == sorted(results[1], key=str)
    assert sorted(r[0] for r in results[0]) == [*range(10), *range(50, 60)]
    assert {r[:4] for r in results[0] if r[1] == "bronze"} == {(0, "bronze", 1, 1.5), (50, "bronze", 1, 1.5)}
    assert all(r[4] is None for r in results[0])  # the broker's own time never stands in for the reading's


def test_open_windows_get_few_files_however_finely_they_were_shuffled(spark):
    """Every later batch reads the files of all batches before it."""
    writer = MinuteWriter(tempfile.mkdtemp(prefix="run-"))
    silver = spark.range(2000).select(
        F.timestamp_seconds(F.col("id") % 50).alias("timestamp"), F.col("id").alias("deviceId"), F.lit(20.0).alias("temperature"),
        F.lit("p").alias("name"), *(F.lit(1.0).alias(c) for c in ("latitude", "longitude")),
        *(F.lit(False).alias(c) for c in ("temp_high_alert", "temp_low_alert")))
    previous = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as it is inside a stream
    try:
        writer(silver, 0)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert writer.open_windows(spark, 0).count() == 2000
    assert len(spark.read.parquet(writer.open).inputFiles()) <= spark.sparkContext.defaultParallelism


def test_a_batch_sums_its_windows_in_as_many_tasks_as_the_cluster_runs_at_once(spark):
    """Short of that, a small batch spends its time on starting a task for each shuffle partition."""
    writer = MinuteWriter(tempfile.mkdtemp(prefix="run-"))
    batches = [spark.createDataFrame([silver_row(d, at + d) for d in range(50)], schemas.SILVER) for at in (0, 300)]
    context, previous = spark.sparkContext, {
        k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as it is inside a stream
    group = uuid.uuid4().hex
    context.setJobGroup(group, "two batches")
    try:
        for i, batch in enumerate(batches):
            writer(batch, i)
    finally:
        context._jsc.clearJobGroup()
        for key, value in previous.items():
            spark.conf.set(key, value)
    context._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    status = context.statusTracker()
    stages = {s for job in status.getJobIdsForGroup(group) for s in status.getJobInfo(job).stageIds}
    tasks = [info.numTasks for info in map(status.getStageInfo, stages) if info]
    assert tasks and max(tasks) < 40
    assert spark.read.parquet(writer.gold).count() == 50 and writer.open_windows(spark, 1).count() == 50
