"""Batch reports over the audit event table.

Reports that describe the ingested table as stored (counts, unnesting,
validation) read every ingested row. Activity profiles read the de-duplicated
events, so a redelivered file or an event repeated across files counts once;
only the columns a profile reads travel through the de-duplication shuffle.
The report logic lives in :mod:`sluice.operators.audit_activity`, so the same
reports run over a stored event table as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.columns import utf8_length
from sluice.operators import access_paths, audit, audit_sharing
from sluice.operators import audit_activity as activity
from sluice.plans import inputs


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.audit_events(spark, data_dir)


def _unique(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    counts = activity.COUNTS.get(report)
    return inputs.audit_dedup_events(spark, data_dir, *activity.NEEDS[report], where=counts() if counts else None)


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested event table: parsed event time, then the 23 record fields."""
    return audit.events_table(_events(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A first look at the ingested table: ``n`` events, earliest first (by time, then id)."""
    return activity.preview(ingest(spark, data_dir), n)


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ingested events, repeated ones included."""
    return activity.event_count(_events(spark, data_dir))


def identity_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested caller identity of each event as plain columns."""
    return activity.identity_flat(_events(spark, data_dir))


def resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per resource touched by each event."""
    return activity.resources(_events(spark, data_dir))


def request_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request parameter of each event; nested values stay JSON text."""
    return activity.request_parameters(_events(spark, data_dir))


def bad_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested events whose event time could not be parsed, with their source file."""
    return activity.bad_event_time(_events(spark, data_dir))


def empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that yield no events, with size and reason."""
    files = inputs.audit_files(spark, data_dir)
    return (files.where(audit.file_yield(F.col("body")) == 0)
            .select("file_path", "delivered_at", utf8_length(F.col("body")).alias("bytes"),
                    audit.empty_file_reason(F.col("body")).alias("reason")))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested events with each repeated event kept once."""
    return audit.events_table(inputs.audit_dedup_events(spark, data_dir))


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, service and action: events, failed events and read-only events."""
    return activity.events_per_hour(_unique(spark, data_dir, "events_per_hour"))


def errors_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed events per caller and error code."""
    return activity.errors_by_principal(_unique(spark, data_dir, "errors_by_principal"))


def top_denied_principals(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` callers with the most access-denied events, ranked."""
    return activity.top_denied_principals(_unique(spark, data_dir, "top_denied_principals"), n)


def writes_without_mfa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful writes by sessions that did not authenticate with a second factor."""
    return activity.writes_without_mfa(_unique(spark, data_dir, "writes_without_mfa"))


def source_ip_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source address: events, callers, accounts, errors, first and last seen."""
    return activity.source_ip_activity(_unique(spark, data_dir, "source_ip_activity"))


def distinct_principals_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers, and exact events, per account and UTC day."""
    return activity.distinct_principals_approx(_unique(spark, data_dir, "distinct_principals_approx"), rsd)


def principal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each caller: events, first and last seen, distinct addresses, regions, actions."""
    return activity.principal_activity(_unique(spark, data_dir, "principal_activity"))


def console_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Console sign-ins with their outcome and whether a second factor was used."""
    return activity.console_logins(_unique(spark, data_dir, "console_logins"))


def access_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per access key: events, callers, addresses, regions, first and last use."""
    return activity.access_key_usage(_unique(spark, data_dir, "access_key_usage"))


def cross_account_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events where a caller from one account acted in another."""
    return activity.cross_account_calls(_unique(spark, data_dir, "cross_account_calls"))


def resource_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per touched resource: distinct events and callers, first and last seen."""
    return activity.resource_access(_unique(spark, data_dir, "resource_access"))


def root_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action taken with the account root identity."""
    return activity.root_activity(_unique(spark, data_dir, "root_activity"))


def account_region_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, region and UTC day: events, read-only share and errors."""
    return activity.account_region_daily(_unique(spark, data_dir, "account_region_daily"))


def user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user agent string: events, distinct callers and errors."""
    return activity.user_agents(_unique(spark, data_dir, "user_agents"))


def new_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that a caller used for the first time a day or more after it was first seen."""
    return activity.new_actions(_events(spark, data_dir))


def lost_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of delivered events that never reach a column of the event table."""
    return audit_sharing.lost_fields(inputs.audit_files(spark, data_dir))


def role_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roles each caller can reach through chains of role assumptions, and in how many steps."""
    return access_paths.reachable(access_paths.role_assumptions(_events(spark, data_dir)))



# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same reports stated in DuckDB SQL over the raw tables, each registered as a
# view under its table name. Lines split as the line reader splits them; a line
# yields events only when it is one JSON object whose "Records" is an array;
# string fields keep non-string JSON values as JSON text; readOnly must be a
# JSON boolean.

def _bucket(col: str, seconds: int) -> str:
    m = seconds * 1_000_000
    return f"timezone('UTC', make_timestamp(epoch_us({col}) - (((epoch_us({col}) % {m}) + {m}) % {m})))"


def _s(path: str) -> str:
    return f"json_extract_string(r, '$.{path}')"


EVENTS_CTE = rf"""
split AS (
  SELECT file_path, delivered_at, body, regexp_split_to_array(body, '\r\n|\r|\n') AS parts FROM audit_log_files
), lines AS (
  SELECT file_path, delivered_at, unnest(parts) AS line, unnest(generate_series(0, len(parts) - 1)) AS line_no
  FROM split
), docs AS (
  SELECT * FROM lines
  WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.Records') = 'ARRAY' AND json_array_length(line, '$.Records') > 0
), recs AS (
  SELECT file_path, delivered_at, line_no, unnest(json_extract(line, '$.Records[*]')) AS r,
         unnest(generate_series(0, CAST(json_array_length(line, '$.Records') AS BIGINT) - 1)) AS record_no
  FROM docs
), events AS (
  SELECT file_path, delivered_at, line_no, record_no, r,
    CASE WHEN regexp_full_match({_s('eventTime')}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
         THEN timezone('UTC', try_strptime({_s('eventTime')}, '%Y-%m-%dT%H:%M:%SZ')) END AS "timestamp",
    {_s('eventID')} AS eventID, {_s('eventTime')} AS eventTime, {_s('eventName')} AS eventName,
    {_s('eventSource')} AS eventSource, {_s('awsRegion')} AS awsRegion, {_s('errorCode')} AS errorCode,
    CASE WHEN json_type(r, '$.readOnly') = 'BOOLEAN' THEN {_s('readOnly')} = 'true' END AS readOnly,
    {_s('recipientAccountId')} AS recipientAccountId, {_s('sourceIPAddress')} AS sourceIPAddress,
    {_s('userAgent')} AS userAgent, {_s('additionalEventData')} AS additionalEventData,
    {_s('userIdentity.type')} AS identity_type, {_s('userIdentity.principalId')} AS principal_id,
    {_s('userIdentity.arn')} AS arn, {_s('userIdentity.accountId')} AS account_id,
    {_s('userIdentity.userName')} AS user_name, {_s('userIdentity.accessKeyId')} AS access_key_id,
    {_s('userIdentity.invokedBy')} AS invoked_by,
    {_s('userIdentity.sessionContext.sessionIssuer.userName')} AS issuer_name,
    {_s('userIdentity.sessionContext.attributes.mfaAuthenticated')} AS mfa_authenticated,
    {_s('userIdentity.webIdFederationData.federatedProvider')} AS federated_provider
  FROM recs
), dedup AS (
  SELECT * FROM events
  QUALIFY eventID IS NULL
       OR row_number() OVER (PARTITION BY eventID ORDER BY delivered_at, file_path, line_no, record_no) = 1
)"""

EVENT_COUNT_SQL = "WITH" + EVENTS_CTE + "\nSELECT count(*)::BIGINT AS count FROM events"

IDENTITY_FLAT_SQL = "WITH" + EVENTS_CTE + """
SELECT eventID, "timestamp", identity_type, principal_id, arn, account_id, user_name, access_key_id,
       invoked_by, issuer_name, mfa_authenticated, federated_provider
FROM events"""

RESOURCES_SQL = "WITH" + EVENTS_CTE + """, touched AS (
  SELECT eventID, "timestamp", eventName, recipientAccountId, arn AS caller,
         unnest(json_extract(r, '$.resources[*]')) AS x
  FROM events WHERE json_type(r, '$.resources') = 'ARRAY'
)
SELECT eventID, "timestamp", eventName, recipientAccountId,
       json_extract_string(x, '$.ARN') AS resource_arn, json_extract_string(x, '$.accountId') AS resource_account,
       json_extract_string(x, '$.type') AS resource_type
FROM touched"""

REQUEST_PARAMETERS_SQL = "WITH" + EVENTS_CTE + """, params AS (
  SELECT eventID, eventSource, eventName, r, unnest(json_keys(r, '$.requestParameters')) AS param_key
  FROM events WHERE json_type(r, '$.requestParameters') = 'OBJECT'
)
SELECT eventID, eventSource, eventName, param_key,
       json_extract_string(json_extract(r, '$.requestParameters'), '$."' || replace(param_key, '"', '\\"') || '"')
         AS param_value
FROM params"""

BAD_EVENT_TIME_SQL = "WITH" + EVENTS_CTE + """
SELECT file_path, eventID, eventTime, eventName FROM events WHERE "timestamp" IS NULL"""

EMPTY_FILES_SQL = "WITH" + EVENTS_CTE + """, per_line AS (
  SELECT file_path, line,
         CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.Records') = 'ARRAY'
              THEN json_array_length(line, '$.Records') ELSE 0 END AS n
  FROM lines WHERE trim(line) <> ''
), per_file AS (
  SELECT file_path, count(*) AS nonblank, coalesce(sum(n), 0) AS yielded, min(line) AS only_line
  FROM per_line GROUP BY file_path
)
SELECT f.file_path, f.delivered_at, octet_length(encode(f.body))::BIGINT AS bytes,
  CASE WHEN p.nonblank = 1 AND json_valid(p.only_line) AND json_type(p.only_line) = 'OBJECT' THEN
         CASE WHEN NOT list_contains(json_keys(p.only_line), 'Records') THEN 'no_records_key'
              WHEN json_type(p.only_line, '$.Records') = 'NULL'
                OR (json_type(p.only_line, '$.Records') = 'ARRAY' AND json_array_length(p.only_line, '$.Records') = 0)
              THEN 'empty_records'
              ELSE 'unreadable' END
       ELSE 'unreadable' END AS reason
FROM audit_log_files f LEFT JOIN per_file p ON f.file_path = p.file_path
WHERE coalesce(p.yielded, 0) = 0"""

EVENTS_PER_HOUR_SQL = "WITH" + EVENTS_CTE + f"""
SELECT {_bucket('"timestamp"', 3600)} AS hour_start, eventSource, eventName, count(*)::BIGINT AS events,
       count(errorCode)::BIGINT AS errors, count(*) FILTER (WHERE readOnly)::BIGINT AS read_only
FROM dedup WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

ERRORS_BY_PRINCIPAL_SQL = "WITH" + EVENTS_CTE + """
SELECT arn, errorCode, count(*)::BIGINT AS events, count(DISTINCT eventName)::BIGINT AS actions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM dedup WHERE errorCode IS NOT NULL GROUP BY arn, errorCode"""

TOP_DENIED_PRINCIPALS_SQL = "WITH" + EVENTS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY denied DESC, arn) AS INTEGER) AS rank, arn, denied FROM (
  SELECT arn, count(*)::BIGINT AS denied FROM dedup
  WHERE errorCode = 'AccessDenied' AND arn IS NOT NULL GROUP BY arn
) ORDER BY denied DESC, arn LIMIT 10"""

WRITES_WITHOUT_MFA_SQL = "WITH" + EVENTS_CTE + """
SELECT eventID, "timestamp", arn, eventSource, eventName, sourceIPAddress FROM dedup
WHERE readOnly = false AND errorCode IS NULL AND mfa_authenticated = 'false'"""

SOURCE_IP_ACTIVITY_SQL = "WITH" + EVENTS_CTE + """
SELECT sourceIPAddress, count(*)::BIGINT AS events, count(DISTINCT arn)::BIGINT AS principals,
       count(DISTINCT recipientAccountId)::BIGINT AS accounts, count(errorCode)::BIGINT AS errors,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM dedup GROUP BY sourceIPAddress"""

PRINCIPAL_ACTIVITY_SQL = "WITH" + EVENTS_CTE + """
SELECT arn, count(*)::BIGINT AS events, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT sourceIPAddress)::BIGINT AS addresses, count(DISTINCT awsRegion)::BIGINT AS regions,
       count(DISTINCT eventName)::BIGINT AS actions
FROM dedup WHERE arn IS NOT NULL GROUP BY arn"""

CONSOLE_LOGINS_SQL = "WITH" + EVENTS_CTE + """
SELECT eventID, "timestamp", user_name, arn, sourceIPAddress,
       CASE WHEN json_type(r, '$.responseElements') = 'OBJECT'
            THEN json_extract_string(r, '$.responseElements.ConsoleLogin') END AS outcome,
       CASE WHEN json_valid(additionalEventData) THEN json_extract_string(additionalEventData, '$.MFAUsed') END
         AS mfa_used
FROM dedup WHERE eventName = 'ConsoleLogin'"""

ACCESS_KEY_USAGE_SQL = "WITH" + EVENTS_CTE + """
SELECT access_key_id, count(*)::BIGINT AS events, count(DISTINCT arn)::BIGINT AS principals,
       count(DISTINCT sourceIPAddress)::BIGINT AS addresses, count(DISTINCT awsRegion)::BIGINT AS regions,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM dedup WHERE access_key_id IS NOT NULL GROUP BY access_key_id"""

CROSS_ACCOUNT_CALLS_SQL = "WITH" + EVENTS_CTE + """
SELECT eventID, "timestamp", account_id AS caller_account, recipientAccountId, arn, eventSource, eventName
FROM dedup WHERE account_id IS NOT NULL AND recipientAccountId IS NOT NULL AND account_id <> recipientAccountId"""

RESOURCE_ACCESS_SQL = "WITH" + EVENTS_CTE + """, touched AS (
  SELECT eventID, "timestamp", arn, json_extract_string(unnest(json_extract(r, '$.resources[*]')), '$.ARN') AS resource_arn
  FROM dedup WHERE json_type(r, '$.resources') = 'ARRAY'
)
SELECT resource_arn, count(DISTINCT eventID)::BIGINT AS events, count(DISTINCT arn)::BIGINT AS principals,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM touched WHERE resource_arn IS NOT NULL GROUP BY resource_arn"""

ROOT_ACTIVITY_SQL = "WITH" + EVENTS_CTE + """
SELECT eventID, "timestamp", recipientAccountId, eventSource, eventName, sourceIPAddress, errorCode
FROM dedup WHERE identity_type = 'Root'"""

ACCOUNT_REGION_DAILY_SQL = "WITH" + EVENTS_CTE + """
SELECT recipientAccountId, awsRegion, CAST(make_timestamp(epoch_us("timestamp")) AS DATE) AS day,
       count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE readOnly))::DOUBLE / count(*) AS read_only_share,
       count(errorCode)::BIGINT AS errors
FROM dedup WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

USER_AGENTS_SQL = "WITH" + EVENTS_CTE + """
SELECT userAgent, count(*)::BIGINT AS events, count(DISTINCT arn)::BIGINT AS principals,
       count(errorCode)::BIGINT AS errors
FROM dedup GROUP BY userAgent"""

ROLE_REACH_SQL = "WITH RECURSIVE" + EVENTS_CTE + f""", steps AS (
  SELECT DISTINCT coalesce({_s('userIdentity.sessionContext.sessionIssuer.arn')}, arn) AS caller_arn,
         {_s('requestParameters.roleArn')} AS role_arn
  FROM events WHERE eventName = 'AssumeRole' AND errorCode IS NULL AND caller_arn <> role_arn
), chains AS (
  SELECT caller_arn, role_arn, 1 AS hops FROM steps
  UNION
  SELECT c.caller_arn, s.role_arn, c.hops + 1 FROM chains c JOIN steps s ON c.role_arn = s.caller_arn
  WHERE c.hops <= (SELECT count(DISTINCT role_arn) FROM steps)
)
SELECT caller_arn, role_arn, min(hops) AS hops FROM chains WHERE caller_arn <> role_arn GROUP BY ALL"""

NEW_ACTIONS_SQL = "WITH" + EVENTS_CTE + """, firsts AS (
  SELECT arn, eventSource, eventName, min("timestamp") AS first_ts FROM events
  WHERE arn IS NOT NULL AND eventSource IS NOT NULL AND eventName IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT *, min(first_ts) OVER (PARTITION BY arn) AS known_since FROM firsts
QUALIFY first_ts >= known_since + INTERVAL 24 HOURS"""

LOST_FIELDS_SQL = "WITH" + EVENTS_CTE + f""", fields AS (
  SELECT file_path, delivered_at, line_no, record_no, r, unnest(json_keys(r)) AS field FROM events
), typed AS (
  SELECT *, json_type(json_extract(r, '$."' || field || '"')) AS t FROM fields
), lost AS (
  SELECT *, CASE
    WHEN field NOT IN ({", ".join(f"'{name}'" for name in audit.RECORD_FIELDS)}) THEN 'no_column'
    WHEN field = 'readOnly' AND t <> 'BOOLEAN' OR field = 'resources' AND t <> 'ARRAY' OR t <> 'OBJECT' AND
         field IN ('userIdentity', 'requestParameters', 'responseElements', 'serviceEventDetails') THEN 'wrong_type'
    END AS problem
  FROM typed WHERE t <> 'NULL'
)
SELECT field, problem, count(*)::BIGINT AS events, count(DISTINCT file_path)::BIGINT AS files,
       min(delivered_at) AS first_delivered, max(delivered_at) AS last_delivered
FROM lost WHERE problem IS NOT NULL GROUP BY ALL"""
