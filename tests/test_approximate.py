"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math

from sluice.plans import audit_reports, telemetry_reports
from tests.conftest import duck_for


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_distinct_estimates_within_bounds(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duck_for(path)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "WITH" + telemetry_reports._SILVER_CTE + """
        SELECT l_id, epoch_us("timestamp") // 3600000000, count(DISTINCT deviceId)
        FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL""").fetchall()}
    got = telemetry_reports.reporting_devices_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r["l_id"], int(r["hour_start"].timestamp() * 1_000_000) // 3_600_000_000)
        assert _within(r["devices"], exact[key])
    exact = {(r[0], str(r[1])): r[2] for r in con.execute(
        "WITH" + audit_reports.EVENTS_CTE + """
        SELECT recipientAccountId, CAST(make_timestamp(epoch_us("timestamp")) AS DATE), count(DISTINCT arn)
        FROM dedup WHERE "timestamp" IS NOT NULL GROUP BY ALL""").fetchall()}
    got = audit_reports.distinct_principals_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        assert _within(r["principals"], exact[(r["recipientAccountId"], str(r["day"]))])


def test_quantiles_within_rank_bound(spark, data_root):
    path = f"{data_root}/sf0.01"
    con = duck_for(path)
    groups = {}
    for l_id, hour, temp in con.execute(
            "WITH" + telemetry_reports._SILVER_CTE + """
            SELECT l_id, epoch_us("timestamp") // 3600000000, temperature FROM silver
            WHERE "timestamp" IS NOT NULL AND NOT isnan(temperature)""").fetchall():
        groups.setdefault((l_id, hour), []).append(temp)
    got = telemetry_reports.temperature_quantiles_per_plant_hour(spark, path).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["l_id"], int(r["hour_start"].timestamp() * 1_000_000) // 3_600_000_000)])
        n = len(values)
        assert r["readings"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r["p50"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
