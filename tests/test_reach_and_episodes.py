"""Chains of role assumptions and alert episodes, against plain Python and reference SQL."""

from __future__ import annotations

import datetime as dt
import hmac
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators.access_paths import reachable
from sluice.operators.audit_sharing import pseudonym
from sluice.operators.timeseries import alert_episodes
from sluice.plans import audit_reports, telemetry_reports
from tests.conftest import assert_same_rows, duck_for, spark_rows

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def walk(steps):
    """Breadth-first search from every start."""
    onward = defaultdict(set)
    for a, b in steps:
        if a is not None and b is not None:
            onward[a].add(b)
    found = set()
    for start in list(onward):
        hops, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for node in onward.get(at, ()):
                if node not in hops:
                    hops[node] = hops[at] + 1
                    queue.append(node)
        found |= {(start, node, n) for node, n in hops.items() if node != start}
    return found


def test_reach_equals_a_breadth_first_search(spark):
    rng = random.Random(5)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(50)]
    tangle = [(f"n{rng.randrange(14)}", f"n{rng.randrange(14)}") for _ in range(26)]
    names = [("A", "a"), ("a", "A "), ("A ", "Å"), ("Å", "Å")]  # differ in case, space and composition
    steps = chain + [("c9", "c2"), ("c50", "c50")] + tangle + tangle[:3] + names + [(None, "n1"), ("n1", None)]
    got = spark_rows(reachable(spark.createDataFrame(steps, "caller string, role string")))
    assert len(got) == len(set(got)) and set(got) == walk(steps)
    assert ("c0", "c50", 50) in got


def test_nothing_is_reached_without_steps(spark):
    assert reachable(spark.createDataFrame([], "caller string, role string")).count() == 0


def silver_row(device, seconds, temperature, high=False, low=False):
    ts = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (0, device, ts, temperature, "A", "M", 10.0, 100.0, "P", "C", 1.0, 2.0, high, low)


def loop(rows):
    """Episodes found by one pass over each device's instants."""
    instants = defaultdict(list)
    for r in rows:
        if r[2] is not None:
            instants[r[1], r[2]].append(r)
    found, current = [], {}
    for (device, ts), at in sorted(instants.items()):
        if any(r[12] or r[13] for r in at):
            current.setdefault(device, []).append((ts, at))
        elif device in current:
            found.append((device, current.pop(device), ts))
    found += [(device, run, None) for device, run in current.items()]
    micros = lambda t: None if t is None else round(t.timestamp() * 1_000_000)
    return {(device, micros(run[0][0]), micros(run[-1][0]), micros(cleared), sum(len(at) for _, at in run),
             min(r[3] for _, at in run for r in at), max(r[3] for _, at in run for r in at))
            for device, run, cleared in found}


@pytest.mark.parametrize("range_seconds", [7, 60, 3600, 10**8])
def test_episodes_equal_a_plain_loop(spark, range_seconds):
    rng = random.Random(range_seconds)
    rows = [silver_row(rng.choice([1, 1, 1, 2, 3]), rng.randrange(900), float(rng.randrange(200)), rng.random() < 0.4,
                       rng.random() < 0.2) for _ in range(700)]
    rows += [silver_row(4, s, 120.0 + s, high=True) for s in range(0, 600, 5)]  # one episode over many ranges
    rows += [silver_row(5, 10, 5.0, low=True), silver_row(5, 5000, 50.0), silver_row(5, 90_000, 150.0, high=True),
             silver_row(5, None, 150.0, high=True), silver_row(6, -10**9, 150.0, high=True), silver_row(6, 3, 1.0, low=True)]
    got = spark_rows(alert_episodes(spark.createDataFrame(rows, schemas.SILVER), range_seconds))
    assert len(got) == len(set(got)) and set(got) == loop(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(telemetry_reports.alert_episodes(spark, path), duck_for(path), telemetry_reports.ALERT_EPISODES_SQL)
    assert_same_rows(audit_reports.role_reach(spark, path), duck_for(path), audit_reports.ROLE_REACH_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_new_actions_and_lost_fields_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    con = duck_for(path)
    assert_same_rows(telemetry_reports.plant_alert_load(spark, path), con, telemetry_reports.PLANT_ALERT_LOAD_SQL)
    assert_same_rows(audit_reports.new_actions(spark, path), con, audit_reports.NEW_ACTIONS_SQL)
    assert_same_rows(audit_reports.lost_fields(spark, path), con, audit_reports.LOST_FIELDS_SQL)


def test_pseudonyms_are_keyed_hashes(spark):
    texts = ["arn:a", "ARN:a", "arn:a ", "é", "", None]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in table.select(pseudonym(F.col("t"), "made up")).collect()]
    assert got == [t if t is None else hmac.new(b"made up", t.encode(), "sha256").hexdigest() for t in texts]
