"""Audit reports against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from sluice.plans import audit_reports as R
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (R.event_count, R.EVENT_COUNT_SQL),
    (R.identity_flat, R.IDENTITY_FLAT_SQL),
    (R.resources, R.RESOURCES_SQL),
    (R.request_parameters, R.REQUEST_PARAMETERS_SQL),
    (R.bad_event_time, R.BAD_EVENT_TIME_SQL),
    (R.empty_files, R.EMPTY_FILES_SQL),
    (R.events_per_hour, R.EVENTS_PER_HOUR_SQL),
    (R.errors_by_principal, R.ERRORS_BY_PRINCIPAL_SQL),
    (R.top_denied_principals, R.TOP_DENIED_PRINCIPALS_SQL),
    (R.writes_without_mfa, R.WRITES_WITHOUT_MFA_SQL),
    (R.source_ip_activity, R.SOURCE_IP_ACTIVITY_SQL),
    (R.principal_activity, R.PRINCIPAL_ACTIVITY_SQL),
    (R.console_logins, R.CONSOLE_LOGINS_SQL),
    (R.access_key_usage, R.ACCESS_KEY_USAGE_SQL),
    (R.cross_account_calls, R.CROSS_ACCOUNT_CALLS_SQL),
    (R.resource_access, R.RESOURCE_ACCESS_SQL),
    (R.root_activity, R.ROOT_ACTIVITY_SQL),
    (R.account_region_daily, R.ACCOUNT_REGION_DAILY_SQL),
    (R.user_agents, R.USER_AGENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, data_root, folder, report, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(report(spark, path), duck_for(path), sql)
