"""Time-series operators against brute-force computations on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from sluice.operators import timeseries
from tests.conftest import spark_rows

T0 = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
US = 1_000_000


def _ts(seconds):
    return None if seconds is None else T0 + dt.timedelta(seconds=seconds)


def _micros(seconds):
    return int(round((T0.timestamp() + seconds) * US))


def test_late_readings_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    seq = 0
    for i in range(400):
        seq += 1
        arrival = i // 3  # several records share an arrival time
        event = arrival - rng.choice([0, 0, 0, 1, 2, 5, 70, 130, 400])
        rows.append((seq, arrival, rng.choice([1, 2, 3, None]), event if rng.random() > 0.03 else None,
                     float(rng.randint(0, 100))))
        if rng.random() < 0.1:
            rows.append(rows[-1])  # a redelivered copy: same sequence number and arrival
    df = spark.createDataFrame([(s, _ts(a), d, _ts(e), t) for s, a, d, e, t in rows],
                               "seq_no long, arrival_time timestamp, deviceId int, timestamp timestamp, "
                               "temperature double")
    got = Counter(spark_rows(timeseries.late_readings(df, partitions=5)))

    timed = [r for r in rows if r[3] is not None]
    expected = Counter()
    for s, a, d, e, t in timed:
        earlier = [r[3] for r in timed if (r[1], r[0]) < (a, s)]
        if not earlier:
            continue
        watermark = max(earlier) - 60
        start = math.floor(e / 60) * 60
        if start + 60 <= watermark:
            expected[(s, _micros(a), d, _micros(e), t, _micros(start), _micros(watermark))] += 1
    assert got == expected and sum(expected.values()) > 10


def test_reporting_gaps_match_brute_force_across_buckets(spark):
    rng = random.Random(11)
    rows = []
    for device in (1, 2, 3, None):
        t = 0
        for _ in range(60):
            t += rng.choice([1, 5, 30, 200, 299, 300, 301, 900, 4000])
            rows.append((device, t))
            if rng.random() < 0.1:
                rows.append((device, t))  # the same reading time twice
    rows += [(4, None), (1, -1_700_000_000), (3, -299)]  # and clocks that were reset
    rows.append((5, 10))  # a device with one reading gives no gap
    df = spark.createDataFrame([(_ts(t), d, 1.0) for d, t in rows], "timestamp timestamp, deviceId int, temperature double")
    got = Counter(spark_rows(timeseries.reporting_gaps(df)))

    expected = Counter()
    for device in {d for d, t in rows if d is not None}:
        times = sorted({t for d, t in rows if d == device and t is not None})
        for a, b in zip(times, times[1:]):
            if b - a > 300:
                expected[(device, _micros(a), _micros(b), float(b - a))] += 1
    assert got == expected and len(expected) > 20


def test_latest_reading_tie_breaks(spark):
    rows = [(1, _ts(10), 5.0, 3, False, False), (1, _ts(10), float("nan"), 4, True, False),
            (1, _ts(5), 99.0, 1, False, False), (2, _ts(10), 7.0, 9, False, False), (2, _ts(10), 7.0, 2, False, False),
            (3, None, 1.0, 1, False, False), (3, _ts(1), 1.0, 8, False, False),
            (4, _ts(3), 2.0, 5, False, False), (4, _ts(3), 2.0, 5, False, True), (4, _ts(3), 2.0, 5, None, None)]
    df = spark.createDataFrame(rows, "deviceId int, timestamp timestamp, temperature double, l_id long, "
                                     "temp_high_alert boolean, temp_low_alert boolean") \
        .withColumn("name", F.concat(F.lit("p"), F.col("l_id").cast("string")))
    cols = ["deviceId", "timestamp", "temperature", "temp_high_alert", "temp_low_alert", "l_id", "name"]
    got = {r["deviceId"]: r for r in timeseries.latest_per_device(df, cols).collect()}
    assert math.isnan(got[1]["temperature"]) and got[1]["l_id"] == 4
    assert got[2]["l_id"] == 2
    assert got[3]["l_id"] == 8
    assert got[4]["temp_low_alert"] is True  # tied on time, temperature and plant: the alerting row
