"""Telemetry reports against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from sluice.plans import telemetry_reports as R
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (R.parse, R.PARSE_SQL),
    (R.gold_batch, R.GOLD_BATCH_SQL),
    (R.silver_batch, R.SILVER_SQL),
    (R.dedup_messages, R.DEDUP_MESSAGES_SQL),
    (R.gold_dedup, R.GOLD_DEDUP_SQL),
    (R.sensor_type_band, R.SENSOR_TYPE_BAND_SQL),
    (R.alerting_windows, R.ALERTING_WINDOWS_SQL),
    (R.top_alerting_devices, R.TOP_ALERTING_DEVICES_SQL),
    (R.device_latest_reading, R.DEVICE_LATEST_READING_SQL),
    (R.hot_devices, R.HOT_DEVICES_SQL),
    (R.reporting_gaps, R.REPORTING_GAPS_SQL),
    (R.arrival_lag_per_minute, R.ARRIVAL_LAG_SQL),
    (R.shard_throughput, R.SHARD_THROUGHPUT_SQL),
    (R.gold_hourly_by_plant, R.GOLD_HOURLY_BY_PLANT_SQL),
    (R.plant_alert_rate_per_minute, R.PLANT_ALERT_RATE_PER_MINUTE_SQL),
    (R.fitted_sensor_band, R.FITTED_SENSOR_BAND_SQL),
    (R.readings_outside_fitted_band, R.READINGS_OUTSIDE_FITTED_BAND_SQL),
    (R.silent_devices, R.SILENT_DEVICES_SQL),
    (R.plant_device_inventory, R.PLANT_DEVICE_INVENTORY_SQL),
    (R.quarantine_rate_per_minute, R.QUARANTINE_RATE_PER_MINUTE_SQL),
    (R.quarantine_by_sender, R.QUARANTINE_BY_SENDER_SQL),
    (R.quarantine_reasons, R.QUARANTINE_REASONS_SQL),
    (R.unknown_device_readings, R.UNKNOWN_DEVICE_READINGS_SQL),
    (R.device_alert_summary, R.DEVICE_ALERT_SUMMARY_SQL),
    (R.late_readings, R.LATE_READINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, report, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(report(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_stats_ordered_like_its_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(R.device_stats(spark, path), duck_for(path), R.DEVICE_STATS_SQL, ordered=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(R.quarantine_batch(spark, path), duck_for(path), R.QUARANTINE_SQL)
