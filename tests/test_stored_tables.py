"""Reports run over stored tables give the same answers as over frames built from raw records."""

from __future__ import annotations

import tempfile

from sluice.operators import audit_activity, telemetry_stats
from sluice.plans import audit_reports, inputs, telemetry_reports
from tests.conftest import rows_match, spark_rows


def _same(a, b):
    missing, extra = rows_match(spark_rows(a), spark_rows(b))
    return not missing and not extra


def test_reports_over_stored_silver_and_events(spark, data_root):
    path = f"{data_root}/sf0.01"
    root = tempfile.mkdtemp(prefix="run-")
    inputs.silver(spark, path).write.parquet(f"{root}/silver")
    inputs.audit_dedup_events(spark, path).write.parquet(f"{root}/events")
    silver = spark.read.parquet(f"{root}/silver")
    events = spark.read.parquet(f"{root}/events")
    assert _same(telemetry_stats.device_alert_summary(silver), telemetry_reports.device_alert_summary(spark, path))
    assert _same(telemetry_stats.plant_alert_rate_per_minute(silver),
                 telemetry_reports.plant_alert_rate_per_minute(spark, path))
    assert _same(audit_activity.principal_activity(events), audit_reports.principal_activity(spark, path))
    assert _same(audit_activity.resource_access(events), audit_reports.resource_access(spark, path))
