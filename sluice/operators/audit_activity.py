"""Reports over audit event frames: validation views, unnesting and activity profiles.

Each function takes an event frame with the columns of the stored event table
(``timestamp`` and the 23 record fields), so the same report runs over events
parsed on the fly or over a stored, de-duplicated event table. ``NEEDS`` lists
the event columns each activity profile reads, so a caller can prune the frame
before a shuffle. Distinct counts and first/last times are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import (SECONDS_PER_DAY, SECONDS_PER_HOUR, count_if, floor_time, ratio, seconds_between,
                                      utc_day)

# Event columns read by each activity profile.
NEEDS = {
    "events_per_hour": ["timestamp", "eventSource", "eventName", "errorCode", "readOnly"],
    "errors_by_principal": ["timestamp", "userIdentity", "errorCode", "eventName"],
    "top_denied_principals": ["userIdentity", "errorCode"],
    "writes_without_mfa": ["eventID", "timestamp", "userIdentity", "eventSource", "eventName", "sourceIPAddress",
                           "readOnly", "errorCode"],
    "source_ip_activity": ["timestamp", "sourceIPAddress", "userIdentity", "recipientAccountId", "errorCode"],
    "distinct_principals_approx": ["timestamp", "recipientAccountId", "userIdentity"],
    "principal_activity": ["timestamp", "userIdentity", "sourceIPAddress", "awsRegion", "eventName"],
    "console_logins": ["eventID", "timestamp", "eventName", "userIdentity", "sourceIPAddress", "responseElements",
                       "additionalEventData"],
    "access_key_usage": ["timestamp", "userIdentity", "sourceIPAddress", "awsRegion"],
    "cross_account_calls": ["eventID", "timestamp", "userIdentity", "recipientAccountId", "eventSource", "eventName"],
    "resource_access": ["eventID", "timestamp", "eventName", "recipientAccountId", "userIdentity", "resources"],
    "root_activity": ["eventID", "timestamp", "recipientAccountId", "eventSource", "eventName", "sourceIPAddress",
                      "errorCode", "userIdentity"],
    "account_region_daily": ["timestamp", "recipientAccountId", "awsRegion", "readOnly", "errorCode"],
    "user_agents": ["userAgent", "userIdentity", "errorCode"],
}


def _error() -> Column:
    return F.col("errorCode").isNotNull()


def _arn() -> Column:
    return F.col("userIdentity.arn")


def _denied() -> Column:
    return (F.col("errorCode") == "AccessDenied") & _arn().isNotNull()


def _write_without_mfa() -> Column:
    return ((F.col("readOnly") == F.lit(False)) & F.col("errorCode").isNull()
            & (F.col("userIdentity.sessionContext.attributes.mfaAuthenticated") == "false"))


def _console_login() -> Column:
    return F.col("eventName") == "ConsoleLogin"


def _cross_account() -> Column:
    return F.col("userIdentity.accountId") != F.col("recipientAccountId")


def _by_root() -> Column:
    return F.col("userIdentity.type") == "Root"


# Which events a selective profile counts; the others need not travel through a shuffle.
COUNTS = {
    "errors_by_principal": _error,
    "top_denied_principals": _denied,
    "writes_without_mfa": _write_without_mfa,
    "console_logins": _console_login,
    "cross_account_calls": _cross_account,
    "root_activity": _by_root,
}


def _first_last() -> list[Column]:
    return [F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")]


# ---------------------------------------------------------------- views of the ingested table

def preview(events: DataFrame, n: int = 20) -> DataFrame:
    """``n`` events, earliest first (by time, then id); a per-partition top-k and a merge."""
    return events.orderBy(F.col("timestamp").asc_nulls_last(), "eventID").limit(n)


def event_count(events: DataFrame) -> DataFrame:
    """Number of events, repeated ones included."""
    return events.agg(F.count(F.lit(1)).alias("count"))


def identity_flat(events: DataFrame) -> DataFrame:
    """The nested caller identity of each event as plain columns."""
    u = "userIdentity"
    return events.select(
        "eventID", "timestamp",
        F.col(f"{u}.type").alias("identity_type"), F.col(f"{u}.principalId").alias("principal_id"),
        F.col(f"{u}.arn").alias("arn"), F.col(f"{u}.accountId").alias("account_id"),
        F.col(f"{u}.userName").alias("user_name"), F.col(f"{u}.accessKeyId").alias("access_key_id"),
        F.col(f"{u}.invokedBy").alias("invoked_by"),
        F.col(f"{u}.sessionContext.sessionIssuer.userName").alias("issuer_name"),
        F.col(f"{u}.sessionContext.attributes.mfaAuthenticated").alias("mfa_authenticated"),
        F.col(f"{u}.webIdFederationData.federatedProvider").alias("federated_provider"))


def touched_resources(events: DataFrame) -> DataFrame:
    """One row per element of each event's ``resources`` array (``r``), with event columns."""
    return events.select("eventID", "timestamp", "eventName", "recipientAccountId", "userIdentity",
                         F.explode("resources").alias("r"))


def resources(events: DataFrame) -> DataFrame:
    """One row per resource touched by each event."""
    return touched_resources(events).select(
        "eventID", "timestamp", "eventName", "recipientAccountId",
        F.col("r.ARN").alias("resource_arn"), F.col("r.accountId").alias("resource_account"),
        F.col("r.type").alias("resource_type"))


def request_parameters(events: DataFrame) -> DataFrame:
    """One row per request parameter of each event; nested values stay JSON text."""
    return events.select("eventID", "eventSource", "eventName",
                         F.explode("requestParameters").alias("param_key", "param_value"))


def bad_event_time(events_with_source: DataFrame) -> DataFrame:
    """Events whose event time could not be parsed, with the file they came from."""
    return (events_with_source.where(F.col("timestamp").isNull())
            .select("file_path", "eventID", "eventTime", "eventName"))


# ---------------------------------------------------------------- activity profiles

def events_per_hour(events: DataFrame) -> DataFrame:
    """Per hour, service and action: events, failed events and read-only events."""
    ev = events.where(F.col("timestamp").isNotNull())
    return (ev.groupBy(floor_time(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start"), "eventSource", "eventName")
            .agg(F.count(F.lit(1)).alias("events"), count_if(_error()).alias("errors"),
                 count_if(F.col("readOnly")).alias("read_only")))


def errors_by_principal(events: DataFrame) -> DataFrame:
    """Failed events per caller and error code."""
    return (events.where(_error()).groupBy(_arn().alias("arn"), "errorCode")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("eventName").alias("actions"), *_first_last()))


def top_denied_principals(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` callers with the most access-denied events, ranked (ties by ARN)."""
    per = events.where(_denied()).groupBy(_arn().alias("arn")).agg(F.count(F.lit(1)).alias("denied"))
    order = [F.col("denied").desc(), F.col("arn").asc()]
    best = per.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "arn", "denied")


def writes_without_mfa(events: DataFrame) -> DataFrame:
    """Successful writes by sessions that did not authenticate with a second factor."""
    return events.where(_write_without_mfa()).select("eventID", "timestamp", _arn().alias("arn"), "eventSource",
                                                     "eventName", "sourceIPAddress")


def source_ip_activity(events: DataFrame) -> DataFrame:
    """Per source address: events, callers, accounts, errors, first and last seen."""
    return (events.groupBy("sourceIPAddress")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(_arn()).alias("principals"),
                 F.countDistinct("recipientAccountId").alias("accounts"), count_if(_error()).alias("errors"),
                 *_first_last()))


def distinct_principals_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct callers (HyperLogLog++), and exact events, per account and UTC day."""
    ev = events.where(F.col("timestamp").isNotNull())
    return (ev.groupBy("recipientAccountId", utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct(_arn(), rsd).alias("principals")))


def principal_activity(events: DataFrame) -> DataFrame:
    """Profile of each caller: events, first and last seen, distinct addresses, regions, actions."""
    return (events.where(_arn().isNotNull()).groupBy(_arn().alias("arn"))
            .agg(F.count(F.lit(1)).alias("events"), *_first_last(),
                 F.countDistinct("sourceIPAddress").alias("addresses"), F.countDistinct("awsRegion").alias("regions"),
                 F.countDistinct("eventName").alias("actions")))


def console_logins(events: DataFrame) -> DataFrame:
    """Console sign-ins with their outcome and whether a second factor was used."""
    ev = events.where(_console_login())
    return ev.select("eventID", "timestamp", F.col("userIdentity.userName").alias("user_name"), _arn().alias("arn"),
                     "sourceIPAddress", F.col("responseElements").getItem("ConsoleLogin").alias("outcome"),
                     F.get_json_object("additionalEventData", "$.MFAUsed").alias("mfa_used"))


def access_key_usage(events: DataFrame) -> DataFrame:
    """Usage per access key: events, callers, addresses, regions, first and last use."""
    key = F.col("userIdentity.accessKeyId")
    return (events.where(key.isNotNull()).groupBy(key.alias("access_key_id"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(_arn()).alias("principals"),
                 F.countDistinct("sourceIPAddress").alias("addresses"), F.countDistinct("awsRegion").alias("regions"),
                 *_first_last()))


def cross_account_calls(events: DataFrame) -> DataFrame:
    """Events where a caller from one account acted in another."""
    return events.where(_cross_account()).select(
        "eventID", "timestamp", F.col("userIdentity.accountId").alias("caller_account"), "recipientAccountId",
        _arn().alias("arn"), "eventSource", "eventName")


def resource_access(events: DataFrame) -> DataFrame:
    """Per touched resource: distinct events and callers, first and last seen."""
    touched = touched_resources(events).where(F.col("r.ARN").isNotNull())
    return (touched.groupBy(F.col("r.ARN").alias("resource_arn"))
            .agg(F.countDistinct("eventID").alias("events"), F.countDistinct(_arn()).alias("principals"),
                 *_first_last()))


def root_activity(events: DataFrame) -> DataFrame:
    """Every action taken with the account root identity."""
    return (events.where(_by_root())
            .select("eventID", "timestamp", "recipientAccountId", "eventSource", "eventName", "sourceIPAddress",
                    "errorCode"))


def account_region_daily(events: DataFrame) -> DataFrame:
    """Per account, region and UTC day: events, read-only share and errors."""
    ev = events.where(F.col("timestamp").isNotNull())
    return (ev.groupBy("recipientAccountId", "awsRegion", utc_day(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), count_if(F.col("readOnly")).alias("_ro"),
                 count_if(_error()).alias("errors"))
            .select("recipientAccountId", "awsRegion", "day", "events",
                    ratio(F.col("_ro"), F.col("events")).alias("read_only_share"), "errors"))


def user_agents(events: DataFrame) -> DataFrame:
    """Per user agent string: events, distinct callers and errors."""
    return (events.groupBy("userAgent")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct(_arn()).alias("principals"),
                 count_if(_error()).alias("errors")))


def new_actions(events: DataFrame, after_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Actions that a caller first used ``after_seconds`` or more after it was first seen.

    Events are reduced to each caller's distinct actions before these are compared.
    """
    arn = F.col("userIdentity.arn")
    named = events.where(arn.isNotNull() & F.col("eventSource").isNotNull() & F.col("eventName").isNotNull())
    first = (named.where(F.col("timestamp").isNotNull()).groupBy(arn.alias("arn"), "eventSource", "eventName")
             .agg(F.min("timestamp").alias("first_ts")))
    known = first.withColumn("known_since", F.min("first_ts").over(Window.partitionBy("arn")))
    return known.where(seconds_between(F.col("first_ts"), F.col("known_since")) >= after_seconds)
