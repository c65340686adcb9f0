"""Reports that bucket time give the same answer whatever zone the session runs in."""

from __future__ import annotations

import pytest

from sluice.plans import audit_reports, telemetry_reports
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("report,sql", [
    (telemetry_reports.parse, telemetry_reports.PARSE_SQL),
    (telemetry_reports.gold_hourly_by_plant, telemetry_reports.GOLD_HOURLY_BY_PLANT_SQL),
    (audit_reports.account_region_daily, audit_reports.ACCOUNT_REGION_DAILY_SQL),
    (audit_reports.bad_event_time, audit_reports.BAD_EVENT_TIME_SQL),
], ids=["parse", "gold_hourly_by_plant", "account_region_daily", "bad_event_time"])
def test_report_independent_of_session_zone(spark, data_root, report, sql):
    path = f"{data_root}/sf0.001"
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(report(spark, path), duck_for(path), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
