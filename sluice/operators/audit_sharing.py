"""What leaves or never enters the event table: shared copies with pseudonyms, and fields that ingest drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.columns import json_object
from sluice.operators.audit import RECORD_FIELDS, file_lines

HMAC_BLOCK = 64  # bytes


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under a secret, in hexadecimal digits; null stays null.

    The same secret always gives a text the same pseudonym, and nobody can work one out without it. The secret is
    part of the query's plan, so keep plans and event logs as private as the secret itself.
    """
    key = secret.encode()
    if len(key) > HMAC_BLOCK:
        raise ValueError(f"the secret is longer than {HMAC_BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(HMAC_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def shared_copy(events: DataFrame, secret: str) -> DataFrame:
    """Events without who acted and from where: ``caller`` and ``address`` are pseudonyms under ``secret``."""
    return events.select("eventID", "timestamp", "eventSource", "eventName", "awsRegion", "errorCode",
                         pseudonym(F.col("userIdentity.arn"), secret).alias("caller"),
                         pseudonym(F.col("sourceIPAddress"), secret).alias("address"))


# Fields whose column takes only one kind of JSON value. All others take any value as text.
_OBJECT = T.MapType(T.StringType(), T.StringType())
TYPED_FIELDS = T.StructType([
    T.StructField("readOnly", T.BooleanType()),
    *(T.StructField(name, _OBJECT) for name in ("userIdentity", "requestParameters", "responseElements",
                                                "serviceEventDetails")),
    T.StructField("resources", T.ArrayType(T.StringType())),
])


def lost_fields(files: DataFrame) -> DataFrame:
    """Top-level fields of delivered events that never reach a column of the event table, and why.

    ``no_column``: the table has no column of that exact name. ``wrong_type``: the column cannot hold the value.
    Nulls are not lost. One row per field and problem, with the events and files concerned and when the first and
    last of these files were delivered.
    """
    envelope = T.StructType([T.StructField("Records", T.ArrayType(T.StringType()))])
    records = file_lines(files).select("file_path", "delivered_at", F.explode(
        json_object(F.col("line"), envelope)["Records"]).alias("record"))
    read = records.select("file_path", "delivered_at", F.from_json("record", _OBJECT).alias("given"),
                          F.from_json("record", TYPED_FIELDS, {"allowSingleQuotes": "false"}).alias("typed"))
    given = F.map_keys(F.map_filter("given", lambda _, value: value.isNotNull()))
    unknown = F.array_except(given, F.array(*map(F.lit, RECORD_FIELDS)))
    untyped = F.filter(F.array(*(F.when(F.col(f"typed.{name}").isNull(), F.lit(name)) for name in TYPED_FIELDS.names)),
                       lambda name: F.array_contains(given, name))
    problems = F.concat(*(F.transform(names, lambda n: F.struct(n.alias("field"), F.lit(problem).alias("problem")))
                          for names, problem in ((unknown, "no_column"), (untyped, "wrong_type"))))
    lost = read.select("file_path", "delivered_at", F.explode(problems).alias("lost"))
    by_file = lost.groupBy("lost.field", "lost.problem", "file_path", "delivered_at").agg(F.count(F.lit(1)).alias("n"))
    return by_file.groupBy("field", "problem").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("files"), F.min("delivered_at").alias("first_delivered"),
        F.max("delivered_at").alias("last_delivered"))
