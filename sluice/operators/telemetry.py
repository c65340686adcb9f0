"""Telemetry transforms: raw records → parsed readings → bronze/quarantine → silver → gold.

Each function is a plain DataFrame → DataFrame transform that works the same on
a batch DataFrame and on a streaming one, so the batch reports and the
streaming stages share one definition of every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import schemas
from sluice.functions.columns import conform, json_object, normal_quantile, ratio, reading_time

INFINITY = float("inf")
# A quoted temperature value, as in {"temperature": "..."}.
QUOTED_TEMPERATURE = r'"temperature"\s*:\s*"'
# The text of a JSON number, or NaN.
NUMBER_OR_NAN = r"^(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN)\z"


def decode_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload``: the binary ``data`` decoded as UTF-8 text."""
    return messages.withColumn("payload", F.col("data").cast("string"))


def clean_reading(raw: Column, payload: Column) -> Column:
    """``struct<timestamp, deviceId, temperature>`` from the as-read struct.

    One JSON object with case-sensitive keys. A bad field nulls only itself: the
    time must be ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (read as UTC), the device a JSON
    integer, the temperature a JSON number or the string ``"NaN"``. Text that is
    not one complete object gives null. Other keys are ignored.
    """
    temperature = raw["temperature"]
    # The JSON reader also turns the strings "Infinity"/"INF" into infinities; only "NaN" is accepted.
    temperature = F.when(temperature.isin(INFINITY, -INFINITY) & payload.rlike(QUOTED_TEMPERATURE),
                         F.lit(None).cast("double")).otherwise(temperature)
    return F.when(raw.isNull(), F.lit(None).cast(schemas.READING)).otherwise(
        F.struct(reading_time(raw["timestamp"]).alias("timestamp"),
                 raw["deviceId"].alias("deviceId"),
                 temperature.alias("temperature")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Source columns, plus ``payload`` (text) and ``json`` (the parsed reading).

    Parsing and cleaning each run inside a one-element ``explode``: a generator is a
    barrier that neither filters nor field accesses are pushed below, so both are done
    once for a payload however many fields and filters use the result.
    """
    decoded = decode_payload(messages)
    payload = F.col("payload")
    read = decoded.select("*", F.explode(F.array(json_object(payload, schemas.PAYLOAD_AS_READ))).alias("_raw"))
    return read.select(*decoded.columns, F.explode(F.array(clean_reading(F.col("_raw"), payload))).alias("json"))


def parsed_view(parsed: DataFrame) -> DataFrame:
    """Payload beside its parsed fields: ``seq_no, arrival_time, payload, timestamp, deviceId, temperature``."""
    return parsed.select("seq_no", "arrival_time", "payload", "json.timestamp", "json.deviceId", "json.temperature")


def is_valid(parsed_col: str = "json") -> Column:
    """A reading is valid when its temperature parsed (NaN counts as a value)."""
    return F.col(f"{parsed_col}.temperature").isNotNull()


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Bronze rows: ``timestamp, deviceId, temperature`` of every valid reading."""
    return parsed.where(is_valid()).select("json.timestamp", "json.deviceId", "json.temperature")


def rejected_readings(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the exact complement of :func:`valid_readings`, with every column."""
    return parsed.where(~is_valid())


def quarantine_reason(payload: Column, parsed: Column) -> Column:
    """Why a quarantined record's temperature could not be read."""
    keys = F.json_object_keys(payload)
    return (F.when(parsed.isNull() | keys.isNull(), F.lit("unparseable"))
            .when(~F.array_contains(keys, "temperature"), F.lit("missing_temperature"))
            .otherwise(F.lit("bad_temperature")))


def recovered_temperature(payload: Column) -> Column:
    """The temperature of a rejected payload, if it is there as a quoted number or under a miscased key.

    The payload must be one complete JSON object with exactly one key that is ``temperature`` but for its
    case. The value must be a JSON number, or a string that is nothing but such a number or ``NaN``.
    """
    single = json_object(payload, T.StructType([T.StructField("timestamp", T.StringType())])).isNotNull()
    keys = F.filter(F.json_object_keys(payload), lambda key: F.lower(key) == "temperature")
    value = F.call_function("get_json_object", payload, F.concat(F.lit("$."), F.get(keys, F.lit(0))))
    return F.when(single & (F.size(keys) == 1) & value.rlike(NUMBER_OR_NAN), value.try_cast("double"))


# ---------------------------------------------------------------- dimensions

def band_z(p: float) -> float:
    """Standard normal quantile, symmetric in p ↔ 1 - p so both band edges use the same factor."""
    return -normal_quantile(1.0 - p) if p < 0.5 else normal_quantile(p)


def sensor_type_band(types: DataFrame, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Accepted band of each sensor type: the ``low`` and ``high`` quantiles of
    Normal(temp_mu, temp_sigma), computed in doubles as ``mu + z * sigma``."""
    z_low, z_high = band_z(low), band_z(high)
    mu, sigma = F.col("temp_mu").cast("double"), F.col("temp_sigma").cast("double")
    lo = mu - F.lit(-z_low) * sigma if z_low < 0 else mu + F.lit(z_low) * sigma
    return types.select("st_id", "sensor_type", "manufacturer",
                        lo.alias("min_accept_temp"), (mu + F.lit(z_high) * sigma).alias("max_accept_temp"))


def build_sensors(devices: DataFrame, bands: DataFrame) -> DataFrame:
    """Sensor dimension: each registered device row with its type, maker and band.

    Inner join on the type key; both type keys are dropped. A device registered
    twice stays twice.
    """
    joined = devices.join(bands, devices["s_st_id"] == bands["st_id"], "inner")
    return joined.select(
        devices["device_id"].alias("deviceId"), devices["l_id"],
        bands["sensor_type"].alias("Sensor_Type"), bands["manufacturer"].alias("Manufacturer"),
        bands["min_accept_temp"], bands["max_accept_temp"])


def locations(plants: DataFrame) -> DataFrame:
    """Plant dimension with its declared column names and types."""
    return conform(plants.withColumnRenamed("name", "Name").withColumnRenamed("city", "City"),
                   schemas.LOCATIONS)


# ---------------------------------------------------------------- silver

def with_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add sensor type, maker, band and plant id; readings of unknown devices vanish."""
    right = sensors
    return readings.join(right, readings["deviceId"] == right["deviceId"], "inner").select(
        right["l_id"].cast("long").alias("l_id"), readings["*"],
        right["Sensor_Type"].alias("sensor_type"), right["Manufacturer"].alias("manufacturer"),
        right["min_accept_temp"], right["max_accept_temp"])


def with_locations(df: DataFrame, locs: DataFrame) -> DataFrame:
    """Add plant name, city and coordinates; rows whose plant is unknown vanish."""
    right = locs
    return df.join(right, df["l_id"] == right["l_id"].cast("long"), "inner").select(
        df["*"], right["Name"].alias("name"), right["City"].alias("city"),
        right["latitude"], right["longitude"])


def flag_alerts(df: DataFrame) -> DataFrame:
    """Strictly above / below the accepted band; a bound itself is no alert, NaN is high."""
    return df.withColumns({
        "temp_high_alert": F.col("temperature") > F.col("max_accept_temp"),
        "temp_low_alert": F.col("temperature") < F.col("min_accept_temp"),
    })


def silver(bronze: DataFrame, sensors: DataFrame, locs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze readings enriched with sensor and plant data and flagged, in the silver schema.

    Further columns of ``bronze`` are added at the end if named in ``keep``.
    Callers mark the dimensions for broadcast after checking their size
    (see :func:`sluice.plans.inputs.dimensions`).
    """
    enriched = with_locations(with_sensors(bronze, sensors), locs)
    schema = T.StructType([*schemas.SILVER.fields, *(bronze.schema[name] for name in keep)])
    return conform(flag_alerts(enriched), schema)


# ---------------------------------------------------------------- gold

def in_alert() -> Column:
    """1 when either flag is set, 0 when both are clear, null otherwise (three-valued OR)."""
    return (F.col("temp_high_alert") | F.col("temp_low_alert")).cast("int")


def window_stats(silver_rows: DataFrame, width: str = "60 seconds") -> DataFrame:
    """Per tumbling window, device and plant: mean temperature, readings, alerts, alert share.

    Rows without a time join no window. Partial aggregation runs map-side, so a
    device that sends a large share of all readings is combined before the shuffle.
    """
    grouped = (silver_rows.where(F.col("timestamp").isNotNull())
               .withColumn("in_alert", in_alert())
               .groupBy(F.window("timestamp", width).alias("window"), "deviceId", "name", "latitude", "longitude")
               .agg(F.avg("temperature").alias("mean_temp"),
                    F.count(F.lit(1)).alias("event_no"),
                    F.sum("in_alert").alias("alert_no")))
    return grouped.select(
        F.col("window.start").alias("start"), F.col("window.end").alias("end"),
        "deviceId", "name", "latitude", "longitude", "mean_temp", "event_no", "alert_no",
        ratio(F.col("alert_no"), F.col("event_no")).alias("alert_share"))


# ---------------------------------------------------------------- statistics

def device_stats(parsed: DataFrame) -> DataFrame:
    """Minimum, maximum and mean temperature per parsed device id, over every message.

    Rejected messages count too: their null temperatures are skipped, but their
    ids still form groups. Spark orders NaN above every number.
    """
    return (parsed.groupBy(F.col("json.deviceId").alias("deviceId"))
            .agg(F.min("json.temperature").alias("min"), F.max("json.temperature").alias("max"),
                 F.avg("json.temperature").alias("mean")))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One record per sender and byte-identical payload: the copy with the smallest ``seq_no``.

    Covers redeliveries (same shard and sequence number) and producer retries
    (same payload, new sequence number). The aggregate is combined map-side, so
    a payload repeated very often is reduced before the shuffle.
    """
    first = F.min_by(F.struct("seq_no", "shard_id", "arrival_time"), F.col("seq_no"))
    return (messages.groupBy("partition_key", "data").agg(first.alias("_m"))
            .select("_m.seq_no", "_m.shard_id", "partition_key", "_m.arrival_time", "data"))
