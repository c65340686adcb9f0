"""Column expressions shared by the audit and telemetry jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM. Times are computed on instants in
microseconds, never through the session time zone, so a job gives the same
answer whatever zone the session was started with.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shape of the reading time in a telemetry payload: date, time, up to six fraction digits.
READING_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Shape of the audit event time: whole seconds with the literal UTC designator Z.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def normal_quantile(p: float) -> float:
    """Quantile ``p`` of the standard normal distribution (0.99 gives 2.3263478740408408)."""
    return NormalDist().inv_cdf(p)


def reading_time(text: Column) -> Column:
    """Zone-less reading time text → UTC instant; any other shape or an impossible date → null.

    The pattern check fixes the exact shape, so the text (with the UTC designator
    appended) can go through Spark's native timestamp cast, which is about twice
    as fast as a pattern-driven parse and, with the zone explicit, ignores the
    session zone.
    """
    return F.when(text.rlike(READING_TIME_SHAPE), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def event_time(text: Column) -> Column:
    """Audit ``eventTime`` → instant. Fractions, other offsets, junk and empty text give null."""
    return F.when(text.rlike(EVENT_TIME_SHAPE), text.try_cast("timestamp"))


def json_object(text: Column, schema: T.StructType) -> Column:
    """Parse text that is exactly one complete JSON object; null for any other text.

    Spark's reader stops at the end of the first value and accepts single quotes and bare
    ``NaN``. Here the text is also tokenised as the only member of an object, which rejects
    all that, and is parsed as the only element of an array, which a closing brace cannot end.
    A value of the wrong type still nulls only its own field.
    """
    alone = F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))) == F.array(F.lit("x"))
    # A non-empty option map keeps Catalyst from splitting one parse into one for each field read.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return F.when(alone, F.get(parsed, F.lit(0)))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` that holds ``ts``."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), micros))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double (null when either side is null)."""
    return numerator.cast("double") / denominator.cast("double")


def count_if(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (null counts as not), as a BIGINT."""
    return F.count(F.when(condition, F.lit(1)))


def utf8_length(binary_or_text: Column) -> Column:
    """Length in bytes: of a BINARY value as it is, of text after UTF-8 encoding."""
    return F.octet_length(binary_or_text).cast("long")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns, in its order and cast to its types (names resolve case-insensitively)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
