"""Edge cases of payload parsing, audit file reading, joins and alert flags, on rows built here."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators import audit, telemetry

T0 = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)


def _messages(spark, payloads):
    rows = [(i, "shard-0000", "1", T0, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.SENSOR_MESSAGES)


def _parsed(spark, payloads):
    df = telemetry.parse_messages(_messages(spark, payloads))
    return {r["seq_no"]: r for r in df.select("seq_no", "json", "payload").collect()}


def test_payload_fields_parse_independently(spark):
    # Payloads made up for the test, one per parsing rule.
    payloads = [
        '{"timestamp": "2024-03-04 00:00:01.250000", "deviceId": 7, "temperature": 88.25}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7, "temperature": 7}',
        '{"timestamp": "2024-03-04 00:00:01.5", "deviceId": 7, "temperature": "ERROR"}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7, "temperature": "12.5"}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7, "Temperature": 1.0}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7, "temperature": "NaN"}',
        '{"timestamp": "n/a", "deviceId": 7, "temperature": 1.0}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": "D-7", "temperature": 1.0}',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7, "temper',
        '',
        '{"timestamp": "2024-03-04 00:00:01", "deviceId": 7, "temperature": "Infinity"}',
        '{"timestamp": "2024-03-04T00:00:01", "deviceId": 7.5, "temperature": 2.0, "extra": [1]}',
        '{"timestamp": "2024-02-30 00:00:01", "deviceId": 7, "temperature": 2.0}',
    ]
    p = _parsed(spark, payloads)
    ts = T0.replace(tzinfo=None)
    assert p[0]["json"]["temperature"] == 88.25
    assert p[0]["json"]["timestamp"].replace(tzinfo=None) == ts + dt.timedelta(seconds=1.25)
    assert p[1]["json"]["temperature"] == 7.0
    assert p[2]["json"]["temperature"] is None and p[2]["json"]["deviceId"] == 7
    assert p[2]["json"]["timestamp"].replace(tzinfo=None) == ts + dt.timedelta(seconds=1.5)
    assert p[3]["json"]["temperature"] is None
    assert p[4]["json"]["temperature"] is None
    assert p[5]["json"]["temperature"] is None
    assert math.isnan(p[6]["json"]["temperature"])
    assert p[7]["json"]["timestamp"] is None and p[7]["json"]["temperature"] == 1.0
    assert p[8]["json"]["deviceId"] is None and p[8]["json"]["temperature"] == 1.0
    assert p[9]["json"] is None or all(v is None for v in p[9]["json"])
    assert p[10]["json"] is None
    assert p[11]["json"]["temperature"] is None
    assert p[12]["json"]["timestamp"] is None and p[12]["json"]["deviceId"] is None
    assert p[13]["json"]["timestamp"] is None
    assert p[0]["payload"] == payloads[0]


def test_text_that_is_not_one_object_is_unparseable(spark):
    # Payloads made up for the test: a valid reading with something after it, or not quite JSON.
    reading = '{"deviceId": 7, "temperature": 1.5}'
    payloads = [reading + rest for rest in ("] junk", "]", "],[1", "} junk", ', "y": 1', ",", "{}", "," + reading, " x")]
    payloads += [f"[{reading}]", reading.replace('"', "'"), '{"temperature": NaN}', "1.5", "null"]
    rejected = telemetry.rejected_readings(telemetry.parse_messages(_messages(spark, payloads)))
    reasons = rejected.select(telemetry.quarantine_reason(F.col("payload"), F.col("json")).alias("r")).collect()
    assert [r["r"] for r in reasons] == ["unparseable"] * len(payloads)
    assert _parsed(spark, [f" {reading}\n"])[0]["json"]["temperature"] == 1.5


def test_audit_lines_that_are_not_one_object_hold_no_events(spark):
    # Audit documents made up for the test.
    doc = '{"Records":[{"eventID":"a","eventTime":7,"readOnly":"yes"}]}'
    lines = [doc, doc + doc, doc + "] x", doc + "} x", doc + " x", doc.replace('"', "'"), f"[{doc}]", doc[:-1]]
    files = spark.createDataFrame([("f", T0, "\n".join(lines))], schemas.AUDIT_LOG_FILES)
    found = audit.events_from_files(files).collect()
    assert [(r["line_no"], r["eventID"], r["eventTime"], r["readOnly"]) for r in found] == [(0, "a", "7", None)]


def test_bronze_and_quarantine_split_every_record_once(spark):
    # Payloads made up for the test.
    payloads = ['{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": 1.0}',
                '{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": "ERROR"}',
                '{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": "NaN"}',
                '{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": 1.0}', '', None]
    parsed = telemetry.parse_messages(_messages(spark, payloads))
    good = telemetry.valid_readings(parsed).count()
    bad = telemetry.rejected_readings(parsed).collect()
    assert good == 3 and len(bad) == 3
    assert good + len(bad) == len(payloads)
    reasons = (telemetry.rejected_readings(parsed)
               .select(telemetry.quarantine_reason(F.col("payload"), F.col("json")).alias("r")).collect())
    assert sorted(r["r"] for r in reasons) == ["bad_temperature", "unparseable", "unparseable"]


def _files(spark, bodies):
    rows = [(f"logs/a/{i:03d}.json.gz", T0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.AUDIT_LOG_FILES)


RECORD = ('{"eventVersion":"1.09","eventTime":"2024-03-04T10:00:00Z","eventID":"e-%d","eventName":"Get",'
          '"readOnly":%s,"requestParameters":{"a":"x","b":{"c":[1,2]},"n":12.5,"z":null},'
          '"userIdentity":{"type":"Root","arn":"arn:r","sessionContext":{"attributes":{"mfaAuthenticated":"false"}}},'
          '"resources":[{"ARN":"arn:res","accountId":"1","type":"T"}]}')


def test_audit_files_read_line_by_line(spark):
    # Audit documents made up for the test.
    bodies = [
        '{"Records":[' + RECORD % (1, "true") + "," + RECORD % (2, '"true"') + "]}",
        '{"Records":[]}',
        '{"Other":1}',
        '{"records":[' + RECORD % (3, "true") + "]}",
        '{"Records":[' + RECORD % (4, "true"),
        '{\n  "Records": [\n' + RECORD % (5, "true") + "\n  ]\n}",
        '{"Records":null}',
        '{"Records":[' + RECORD % (6, "false") + ']}\n{"Records":[' + RECORD % (7, "false") + "]}\n",
    ]
    files = _files(spark, bodies)
    events = audit.events_from_files(files)
    got = {r["eventID"]: r for r in events.collect()}
    assert sorted(got) == ["e-1", "e-2", "e-6", "e-7"]
    assert got["e-1"]["readOnly"] is True and got["e-2"]["readOnly"] is None
    assert got["e-1"]["timestamp"].replace(tzinfo=None) == dt.datetime(2024, 3, 4, 10, 0, 0)
    params = got["e-1"]["requestParameters"]
    assert params == {"a": "x", "b": '{"c":[1,2]}', "n": "12.5", "z": None}
    assert got["e-7"]["line_no"] == 1
    reasons = {r["file_path"]: r["reason"] for r in
               files.where(audit.file_yield(F.col("body")) == 0)
               .select("file_path", audit.empty_file_reason(F.col("body")).alias("reason")).collect()}
    assert reasons == {"logs/a/001.json.gz": "empty_records", "logs/a/002.json.gz": "no_records_key",
                       "logs/a/003.json.gz": "no_records_key", "logs/a/004.json.gz": "unreadable",
                       "logs/a/005.json.gz": "unreadable", "logs/a/006.json.gz": "empty_records"}
    whole = {r["eventID"] for r in audit.events_from_files(files, multi_line=True).collect()}
    assert "e-5" in whole


def test_event_time_rules_do_not_depend_on_session_zone(spark):
    # Event times made up for the test.
    texts = ["2024-03-04T10:00:00Z", "2024-03-04T10:00:00.123Z", "2024-03-04T10:00:00+02:00", "junk", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from sluice.functions.columns import event_time
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        berlin = [r[0] for r in df.select(F.unix_micros(event_time(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = [r[0] for r in df.select(F.unix_micros(event_time(F.col("t")))).collect()]
    expected = int(dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert berlin == utc == [expected, None, None, None, None, None]


def test_dedup_keeps_earliest_delivered_copy(spark):
    # Audit documents made up for the test; the same event delivered in two files.
    bodies = ['{"Records":[' + RECORD % (1, "true") + "]}", '{"Records":[' + RECORD % (1, "false") + "]}"]
    events = audit.events_from_files(_files(spark, bodies))
    kept = audit.dedup_events(events).collect()
    assert len(kept) == 1 and kept[0]["readOnly"] is True and kept[0]["file_path"].endswith("000.json.gz")


def test_joins_and_alert_flags(spark):
    readings = spark.createDataFrame(
        [(T0, 1, 50.0), (T0, 1, 10.0), (T0, 1, 100.0), (T0, 2, float("nan")), (T0, 3, 60.0), (T0, None, 1.0),
         (T0, 4, 5.0), (None, 5, 70.0)], schemas.BRONZE)
    sensors = spark.createDataFrame(
        [(1, 0, "A", "M", 10.0, 100.0), (2, 0, "A", "M", 10.0, 100.0), (2, 0, "A", "M", 10.0, 100.0),
         (3, 9, "A", "M", 10.0, 100.0), (4, 0, "A", "M", 1.0, None), (5, 0, "A", "M", 10.0, 100.0)],
        schemas.SENSORS)
    plants = spark.createDataFrame([(0, "P ", "C", 1.0, 2.0)], schemas.LOCATIONS)
    silver = telemetry.silver(readings, sensors, plants)
    rows = silver.orderBy("deviceId", "temperature").collect()
    flags = [(r["deviceId"], r["temperature"], r["temp_high_alert"], r["temp_low_alert"]) for r in rows]
    assert [f[0] for f in flags] == [1, 1, 1, 2, 2, 4, 5]  # unknown plant, null device: dropped; duplicate: twice
    assert flags[0][2:] == (False, False) and flags[2][2:] == (False, False)  # on the bounds: no alert
    assert flags[3][2] is True and flags[3][3] is False  # NaN is high
    assert flags[5][2] is None and flags[5][3] is False  # null upper bound
    gold = telemetry.window_stats(silver).where(F.col("deviceId") == 4).collect()
    assert gold[0]["event_no"] == 1 and gold[0]["alert_no"] is None and gold[0]["alert_share"] is None
    assert telemetry.window_stats(silver).where(F.col("deviceId") == 5).count() == 0  # no time, no window


def test_sensor_band_matches_normal_quantiles(spark):
    types = spark.createDataFrame([(0, "T", "M", 90.0, 20.0)], schemas.SENSOR_TYPES)
    band = telemetry.sensor_type_band(types).first()
    assert band["min_accept_temp"] == 43.47304251918318
    assert band["max_accept_temp"] == 136.5269574808168


def test_device_stats_nan_and_faulty_only_devices(spark):
    # Payloads made up for the test.
    payloads = ['{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": 5.0}',
                '{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": "NaN"}',
                '{"timestamp": "2024-03-04 00:00:01", "deviceId": 2, "temperature": "ERROR"}',
                '{"timestamp": "2024-03-04 00:00:01", "deviceId": null, "temperature": 3.0}']
    stats = {r["deviceId"]: r for r in telemetry.device_stats(telemetry.parse_messages(_messages(spark, payloads)))
             .collect()}
    assert stats[1]["min"] == 5.0 and math.isnan(stats[1]["max"]) and math.isnan(stats[1]["mean"])
    assert stats[2]["min"] is None and stats[2]["max"] is None and stats[2]["mean"] is None
    assert stats[None]["mean"] == 3.0


def test_time_buckets_floor_before_the_epoch(spark):
    from sluice.functions.columns import floor_time, utc_day
    rows = [(dt.datetime(1969, 12, 31, 23, 59, 30, tzinfo=dt.timezone.utc),),
            (dt.datetime(1970, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 3, 4, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = df.select(F.unix_micros(floor_time(F.col("ts"), 60)).alias("m"),
                    F.unix_micros(floor_time(F.col("ts"), 3600)).alias("h"),
                    utc_day(F.col("ts")).cast("string").alias("d")).collect()
    assert [(r["m"], r["h"], r["d"]) for r in got] == [
        (-60_000_000, -3_600_000_000, "1969-12-31"),
        (0, 0, "1970-01-01"),
        (1709596740_000_000, 1709593200_000_000, "2024-03-04"),
    ]


def test_only_one_complete_json_object_is_a_reading(spark):
    # Payloads made up for the test.
    good = '{"timestamp": "2024-03-04 00:00:01", "deviceId": 1, "temperature": 1.0}'
    payloads = [good, good + " x", good + good, f"{good},{good}", good.replace('"', "'"), good[:-1], f"[{good}]",
                good.replace("1.0", "NaN"), good.replace("1.0", '"NaN"'), good.replace(":01", ":01\\n")]
    parsed = telemetry.parse_messages(_messages(spark, payloads)).select(
        "json", telemetry.quarantine_reason(F.col("payload"), F.col("json")).alias("reason")).collect()
    assert [r["json"] is not None for r in parsed] == [True, *[False] * 7, True, True]
    assert {r["reason"] for r in parsed[1:8]} == {"unparseable"}
    assert parsed[9]["json"]["timestamp"] is None


def test_message_body_column_of_another_name(spark, tmp_path):
    from sluice.sources.tables import read_messages
    df = spark.createDataFrame([("k", "text")], "key string, value string")
    df.write.json(f"{tmp_path}/in")
    stream = read_messages(spark, "json", body="value", schema=df.schema, path=f"{tmp_path}/in")
    query = stream.writeStream.format("memory").queryName("bodies").trigger(availableNow=True).start()
    query.awaitTermination(60)
    assert [(r["key"], bytes(r["data"])) for r in spark.table("bodies").collect()] == [("k", b"text")]
