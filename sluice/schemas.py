"""Declared schemas of every table the pipelines read or write.

Reading with a declared schema avoids an inference pass over the input and
keeps a streaming source valid before its first file arrives. Writing through
``conform`` (see :mod:`sluice.functions.columns`) keeps the stored column
types stable, because Parquet does not enforce a table schema by itself.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, B, I, L, D, F, TS = (T.StringType(), T.BooleanType(), T.IntegerType(), T.LongType(),
                        T.DoubleType(), T.FloatType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_STRING_MAP = T.MapType(S, S, True)

# The 23 fields of one audit record, in the order the record schema declares them.
AUDIT_RECORD = _struct(
    ("additionalEventData", S),
    ("apiVersion", S),
    ("awsRegion", S),
    ("errorCode", S),
    ("errorMessage", S),
    ("eventID", S),
    ("eventName", S),
    ("eventSource", S),
    ("eventTime", S),
    ("eventType", S),
    ("eventVersion", S),
    ("readOnly", B),
    ("recipientAccountId", S),
    ("requestID", S),
    ("requestParameters", _STRING_MAP),
    ("resources", T.ArrayType(_struct(("ARN", S), ("accountId", S), ("type", S)), True)),
    ("responseElements", _STRING_MAP),
    ("sharedEventID", S),
    ("sourceIPAddress", S),
    ("serviceEventDetails", _STRING_MAP),
    ("userAgent", S),
    ("userIdentity", _struct(
        ("accessKeyId", S),
        ("accountId", S),
        ("arn", S),
        ("invokedBy", S),
        ("principalId", S),
        ("sessionContext", _struct(
            ("attributes", _struct(("creationDate", S), ("mfaAuthenticated", S))),
            ("sessionIssuer", _struct(("accountId", S), ("arn", S), ("principalId", S),
                                      ("type", S), ("userName", S))),
        )),
        ("type", S),
        ("userName", S),
        ("webIdFederationData", _struct(("federatedProvider", S), ("attributes", _STRING_MAP))),
    )),
    ("vpcEndpointId", S),
)

# One delivered audit document: an envelope around an array of records.
AUDIT_ENVELOPE = _struct(("Records", T.ArrayType(AUDIT_RECORD, True)))

# The ingested audit table: the parsed event time, then every record field.
AUDIT_EVENTS = T.StructType([T.StructField("timestamp", TS, True)] + list(AUDIT_RECORD.fields))

# The event table of delivered files also tells the file of each event and the ingest run that added it.
AUDIT_FILE_EVENTS = T.StructType([*AUDIT_EVENTS.fields, T.StructField("file_path", S), T.StructField("run", I)])

# Audit files as delivered to storage, with the decompressed text of each file.
AUDIT_LOG_FILES = _struct(("file_path", S), ("delivered_at", TS), ("body", S))

# Raw records of the telemetry message stream.
SENSOR_MESSAGES = _struct(("seq_no", L), ("shard_id", S), ("partition_key", S),
                          ("arrival_time", TS), ("data", T.BinaryType()))

# The JSON payload as it is read. The time stays text so that only the exact
# "yyyy-MM-dd HH:mm:ss[.ffffff]" shape is accepted, and read as UTC whatever the
# session zone is; the other two fields use the JSON reader's own typing.
PAYLOAD_AS_READ = _struct(("timestamp", S), ("deviceId", I), ("temperature", D))

# One sensor reading: the parsed payload.
READING = _struct(("timestamp", TS), ("deviceId", I), ("temperature", D))

BRONZE = READING

QUARANTINE = T.StructType(list(SENSOR_MESSAGES.fields) + [
    T.StructField("payload", S, True),
    T.StructField("json", READING, True),
])

DEVICES = _struct(("device_id", L), ("s_st_id", L), ("l_id", L), ("firmware", S), ("installed_at", TS))

SENSOR_TYPES = _struct(("st_id", L), ("sensor_type", S), ("manufacturer", S),
                       ("temp_mu", D), ("temp_sigma", D))

PLANTS = _struct(("l_id", I), ("name", S), ("city", S), ("latitude", F), ("longitude", F))

# The published plant dimension keeps the capitalised names it is declared with.
LOCATIONS = _struct(("l_id", I), ("Name", S), ("City", S), ("latitude", F), ("longitude", F))

SENSOR_TYPE_BAND = _struct(("st_id", L), ("sensor_type", S), ("manufacturer", S),
                           ("min_accept_temp", D), ("max_accept_temp", D))

SENSORS = _struct(("deviceId", L), ("l_id", L), ("Sensor_Type", S), ("Manufacturer", S),
                  ("min_accept_temp", D), ("max_accept_temp", D))

SILVER = _struct(
    ("l_id", L), ("deviceId", I), ("timestamp", TS), ("temperature", D),
    ("sensor_type", S), ("manufacturer", S), ("min_accept_temp", D), ("max_accept_temp", D),
    ("name", S), ("city", S), ("latitude", F), ("longitude", F),
    ("temp_high_alert", B), ("temp_low_alert", B),
)

GOLD = _struct(
    ("start", TS), ("end", TS), ("deviceId", I), ("name", S), ("latitude", F), ("longitude", F),
    ("mean_temp", D), ("event_no", L), ("alert_no", L), ("alert_share", D),
)

DEVICE_STATS = _struct(("deviceId", I), ("min", D), ("max", D), ("mean", D))


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` in SQL DDL form, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
