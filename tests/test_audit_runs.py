"""Ingest of delivered files over several runs, and the event copy that follows it hour by hour."""

from __future__ import annotations

import gzip
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from sluice.plans import pipelines
from sluice.sources.audit_files import read_audit_json
from sluice.streaming import clustering


def deliver(root, name, *lines):
    path = f"{root}/logs/acct/audit/region/2024/03/{name}.json.gz"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as file:
        file.write("\n".join(lines) + "\n")


def document(*events):
    """An audit document made up for the test, from ids and times."""
    return '{"Records":[' + ",".join(f'{{"eventID":"{i}","eventTime":"{t}"}}' for i, t in events) + "]}"


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


@pytest.fixture()
def job(spark):
    """One run of ingest and clustering in a fresh folder, as often as it is called."""
    root = tempfile.mkdtemp(prefix="run-")
    db = f"runs_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")

    def run():
        events = pipelines.ingest_json_files(spark, f"{root}/logs/*/audit/*/*/*/*", f"{root}/tables", f"{db}.events")
        return events, pipelines.cluster_new_events(spark, f"{root}/tables", f"{db}.events_by_hour")
    return root, run


def test_files_are_found_below_the_folders_of_a_pattern(spark, job):
    root, _ = job
    deliver(root, "a/1", document(("a", "junk")))
    deliver(root, "b/c/2", document(("b", "junk")))
    found = read_audit_json(spark, f"{root}/logs/*").collect()
    assert sorted(r["file_path"].rpartition("/03/")[2] for r in found) == ["a/1.json.gz", "b/c/2.json.gz"]


def test_each_run_adds_new_files_and_rewrites_their_hours_only(spark, job):
    root, run = job
    ten, eleven, one = "2024-03-04T10:00:00Z", "2024-03-04T11:59:59Z", "2024-03-05T01:00:00Z"
    deliver(root, "a/1", document(("a", ten), ("b", eleven)), document(("c", "junk")))
    deliver(root, "a/2", document(("d", ten)) + " trailing", document(("e", ten))[:-2], "", document())
    run()
    first = files_of(f"{root}/tables/by_hour")
    deliver(root, "b/3", document(("f", eleven), ("f", eleven), ("g", one)))
    deliver(root, "b/1", document(("a", ten), ("b", eleven)), document(("c", "junk")))  # an old file under a new path
    deliver(root, "b/4", document(("h", one)))
    events, copy = run()

    def state(rows):
        return sorted((r["eventID"], r["run"], r["file_path"].rpartition("/03/")[2]) for r in rows.collect())

    old = [(e, 1, "a/1.json.gz") for e in "abc"]
    new = [(e, 2, "b/1.json.gz") for e in "abc"] + [("f", 2, "b/3.json.gz")] * 2 + [("g", 2, "b/3.json.gz"), ("h", 2, "b/4.json.gz")]
    assert state(events) == sorted(old + new) == state(copy)
    hours = {(r["hour_start"] and r["hour_start"].isoformat(), r["events"], r["added"], r["last_run"])
             for r in clustering.hours_written(copy, 2).withColumn("hour_start", F.col("hour_start")).collect()}
    assert {h[1:] for h in hours} == {(2, 1, 2), (4, 3, 2), (2, 2, 2)} and len(hours) == 4

    before = files_of(f"{root}/tables")
    deliver(root, "c/5", document())
    events, copy = run()
    assert state(events) == sorted(old + new) == state(copy)
    after = files_of(f"{root}/tables/by_hour")
    assert after == {f: t for f, t in before.items() if "/by_hour/" in f} and first.items() <= after.items()


def test_untouched_hours_keep_their_files(job):
    root, run = job
    deliver(root, "a/1", document(*((str(h), f"2024-03-04T{h:02}:30:00Z") for h in range(24))))
    files = run()[1].inputFiles()
    deliver(root, "a/2", document(("late", "2024-03-04T07:00:00Z")))
    copy = run()[1]
    assert len(set(copy.inputFiles()) & set(files)) == 23 and copy.count() == 25


def test_an_interrupted_update_of_the_copy_changes_nothing(spark, job, monkeypatch):
    root, run = job
    deliver(root, "a/1", document(("a", "2024-03-04T10:00:00Z")))
    run()
    deliver(root, "a/2", document(("b", "2024-03-04T10:30:00Z")))
    with monkeypatch.context() as broken:
        def fail(*_):
            raise RuntimeError("made up for the test: stopped before publishing")
        broken.setattr(clustering, "publish_partitions", fail)
        with pytest.raises(Exception, match="stopped before publishing"):
            run()
    events, copy = run()
    assert sorted(r["eventID"] for r in copy.collect()) == ["a", "b"] == sorted(r["eventID"] for r in events.collect())
