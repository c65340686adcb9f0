"""The command-line runner lists every job and runs one by name."""

from __future__ import annotations

import tempfile

from sluice.__main__ import main, registry


def test_registry_lists_reports_and_pipelines():
    jobs = registry()
    assert "telemetry.gold_batch" in jobs and "audit.principal_activity" in jobs
    assert "tables.telemetry_medallion" in jobs
    assert not any(name.split(".")[1].startswith(("_", "run_")) for name in jobs)


def test_run_writes_parquet(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    assert main(["run", "telemetry.sensor_type_band", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 6
