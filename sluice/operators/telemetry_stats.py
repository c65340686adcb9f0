"""Reports over telemetry frames: parsed records, bronze, silver and gold.

Each function takes the frames it reads, so the same report runs over frames
built on the fly from raw records or over stored tables (for instance a silver
table that many reports share). All aggregates combine map-side before their
shuffle; top-k reports use a per-partition top-k and a bounded merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import (SECONDS_PER_HOUR, SECONDS_PER_MINUTE, count_if, floor_time, ratio,
                                      seconds_between, utf8_length)
from sluice.operators import telemetry

# Factor of the 1% / 99% band: the 0.99 quantile of the standard normal distribution.
Z99 = telemetry.band_z(0.99)


def alerting() -> Column:
    """A silver row raises an alert when either flag is set."""
    return F.col("temp_high_alert") | F.col("temp_low_alert")


def top_ranked(df: DataFrame, order: list, n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, ranked 1..n. The limit runs as a top-k per
    partition followed by a merge of at most ``n`` rows per partition, never a global sort."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- raw records

def quarantine_rate_per_minute(parsed: DataFrame) -> DataFrame:
    """Per arrival minute: records, quarantined records and their share."""
    return (parsed.groupBy(floor_time(F.col("arrival_time"), SECONDS_PER_MINUTE).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"), count_if(~telemetry.is_valid()).alias("quarantined"))
            .withColumn("quarantine_share", ratio(F.col("quarantined"), F.col("records"))))


def quarantine_by_sender(parsed: DataFrame) -> DataFrame:
    """Per sender key: records, quarantined records and their share."""
    return (parsed.groupBy("partition_key")
            .agg(F.count(F.lit(1)).alias("records"), count_if(~telemetry.is_valid()).alias("quarantined"))
            .withColumn("quarantine_share", ratio(F.col("quarantined"), F.col("records"))))


def quarantine_reasons(rejected: DataFrame) -> DataFrame:
    """Quarantined records per reason: unparseable, missing temperature or bad temperature."""
    return (rejected.groupBy(telemetry.quarantine_reason(F.col("payload"), F.col("json")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("partition_key").alias("senders")))


def arrival_lag_per_minute(parsed: DataFrame) -> DataFrame:
    """Per shard and arrival minute: how far arrival trails the reading time."""
    timed = parsed.where(F.col("json.timestamp").isNotNull())
    lag = seconds_between(F.col("arrival_time"), F.col("json.timestamp"))
    return (timed.withColumn("lag", lag)
            .groupBy("shard_id", floor_time(F.col("arrival_time"), SECONDS_PER_MINUTE).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.avg("lag").alias("mean_lag"), F.max("lag").alias("max_lag"),
                 count_if(F.col("lag") > F.lit(60.0)).alias("late_records")))


def shard_throughput(records: DataFrame) -> DataFrame:
    """Per shard and arrival minute: records, payload bytes and distinct senders."""
    return (records.groupBy("shard_id", floor_time(F.col("arrival_time"), SECONDS_PER_MINUTE).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(utf8_length(F.col("data"))).alias("payload_bytes"),
                 F.countDistinct("partition_key").alias("senders")))


# ---------------------------------------------------------------- registry against readings

def silent_devices(devices: DataFrame, bronze: DataFrame) -> DataFrame:
    """Registered devices that sent no valid reading: smallest plant id and registrations."""
    registry = (devices.groupBy("device_id")
                .agg(F.min("l_id").alias("l_id"), F.count(F.lit(1)).alias("registrations")))
    heard = bronze.select(F.col("deviceId").cast("long").alias("device_id")).distinct()
    return registry.join(heard, "device_id", "left_anti")


def device_status(devices: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per registered device: whether any of its registry rows names a known plant."""
    plant_ids = plants.select(F.col("l_id").cast("long").alias("l_id"), F.lit(True).alias("_plant"))
    return (devices.join(plant_ids, "l_id", "left")
            .groupBy(F.col("device_id").alias("_device"))
            .agg(F.max(F.coalesce(F.col("_plant"), F.lit(False))).alias("_has_plant")))


def unknown_device_readings(bronze: DataFrame, status: DataFrame) -> DataFrame:
    """Bronze readings the silver joins drop, per device and reason (``no_device`` / ``no_plant``)."""
    joined = bronze.join(status, bronze["deviceId"].cast("long") == status["_device"], "left")
    reason = (F.when(F.col("_device").isNull(), F.lit("no_device"))
              .when(~F.col("_has_plant"), F.lit("no_plant")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("deviceId", "reason")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def plant_device_inventory(plants: DataFrame, devices: DataFrame, silver: DataFrame) -> DataFrame:
    """Per plant: registered devices, devices that reported, and readings."""
    registered = devices.groupBy("l_id").agg(F.countDistinct("device_id").alias("registered"))
    reported = (silver.groupBy("l_id")
                .agg(F.countDistinct("deviceId").alias("reporting"), F.count(F.lit(1)).alias("readings")))
    plant_rows = plants.select("l_id", "name", F.col("l_id").cast("long").alias("_l"))
    out = (plant_rows.join(registered, plant_rows["_l"] == registered["l_id"], "left")
           .join(reported, plant_rows["_l"] == reported["l_id"], "left"))
    return out.select(plant_rows["l_id"], "name",
                      F.coalesce("registered", F.lit(0)).cast("long").alias("registered"),
                      F.coalesce("reporting", F.lit(0)).cast("long").alias("reporting"),
                      F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))


# ---------------------------------------------------------------- silver and gold

def alerting_windows(gold: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Device minutes in which at least ``threshold`` of the readings were out of band, ordered by
    start and device (then plant name and coordinates, for a device registered at two plants)."""
    return (gold.where(F.col("alert_share") >= F.lit(threshold))
            .orderBy("start", "deviceId", "name", "latitude", "longitude"))


def top_alerting_devices(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with the most alerting readings, ranked."""
    per_device = (silver.groupBy("deviceId")
                  .agg(count_if(alerting()).alias("alerts"), F.count(F.lit(1)).alias("readings")))
    return top_ranked(per_device, [F.col("alerts").desc(), F.col("deviceId").asc()], n).select(
        "rank", "deviceId", "alerts", "readings")


def device_alert_summary(silver: DataFrame) -> DataFrame:
    """Per device: readings, high and low alerts, alert share, first and last time."""
    return (silver.groupBy("deviceId")
            .agg(F.count(F.lit(1)).alias("readings"),
                 count_if(F.col("temp_high_alert")).alias("high_alerts"),
                 count_if(F.col("temp_low_alert")).alias("low_alerts"),
                 count_if(alerting()).alias("_alerting"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .select("deviceId", "readings", "high_alerts", "low_alerts",
                    ratio(F.col("_alerting"), F.col("readings")).alias("alert_share"), "first_ts", "last_ts"))


def hot_devices(silver: DataFrame) -> DataFrame:
    """Devices whose mean (non-NaN) temperature lies above the top of their type's band."""
    rows = silver.where(~F.isnan("temperature"))
    return (rows.groupBy("deviceId", "sensor_type", "max_accept_temp")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("mean_temp"))
            .where(F.col("mean_temp") > F.col("max_accept_temp"))
            .select("deviceId", "sensor_type", "max_accept_temp", "readings", "mean_temp"))


def _plant_rollup(silver: DataFrame, seconds: int, start_name: str):
    return (silver.where(F.col("timestamp").isNotNull())
            .groupBy("l_id", "name", floor_time(F.col("timestamp"), seconds).alias(start_name)))


def gold_hourly_by_plant(silver: DataFrame) -> DataFrame:
    """Per plant and hour: readings, alerts, alert share and mean temperature."""
    return (_plant_rollup(silver, SECONDS_PER_HOUR, "hour_start")
            .agg(F.count(F.lit(1)).alias("readings"), count_if(alerting()).alias("alerts"),
                 F.avg("temperature").alias("mean_temp"))
            .select("l_id", "name", "hour_start", "readings", "alerts",
                    ratio(F.col("alerts"), F.col("readings")).alias("alert_share"), "mean_temp"))


def plant_alert_rate_per_minute(silver: DataFrame) -> DataFrame:
    """Per plant and minute: readings, alerts, alert share, reporting devices, mean temperature."""
    return (_plant_rollup(silver, SECONDS_PER_MINUTE, "start")
            .agg(F.count(F.lit(1)).alias("readings"), count_if(alerting()).alias("alerts"),
                 F.countDistinct("deviceId").alias("devices"), F.avg("temperature").alias("mean_temp"))
            .select("l_id", "name", "start", "readings", "alerts",
                    ratio(F.col("alerts"), F.col("readings")).alias("alert_share"), "devices", "mean_temp"))


def temperature_quantiles_per_plant_hour(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile temperature per plant and hour (rank error ≤ 1/accuracy)."""
    rows = silver.where(F.col("timestamp").isNotNull() & ~F.isnan("temperature"))
    q = F.percentile_approx("temperature", [0.5, 0.99], accuracy)
    return (rows.groupBy("l_id", floor_time(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("l_id", "hour_start", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def reporting_devices_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting devices (HyperLogLog++), and exact readings, per plant and hour."""
    rows = silver.where(F.col("timestamp").isNotNull())
    return (rows.groupBy("l_id", floor_time(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start"))
            .agg(F.approx_count_distinct("deviceId", rsd).alias("devices"), F.count(F.lit(1)).alias("readings")))


def fitted_sensor_band(silver: DataFrame) -> DataFrame:
    """Normal model per sensor type fitted from the readings (NaN excluded), with its 1%-99% band."""
    rows = silver.where(~F.isnan("temperature"))
    fitted = (rows.groupBy("sensor_type")
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("fitted_mu"),
                   F.stddev_samp("temperature").alias("fitted_sigma")))
    return fitted.select("sensor_type", "readings", "fitted_mu", "fitted_sigma",
                         (F.col("fitted_mu") - F.lit(Z99) * F.col("fitted_sigma")).alias("fitted_min"),
                         (F.col("fitted_mu") + F.lit(Z99) * F.col("fitted_sigma")).alias("fitted_max"))


def readings_outside_band(silver: DataFrame, bands: DataFrame) -> DataFrame:
    """Readings outside a per-type band (``sensor_type, fitted_min, fitted_max``): NaN or above
    is ``high``, below is ``low``; a null bound raises nothing."""
    t = F.col("temperature")
    high = F.isnan(t) | (t > F.col("fitted_max"))
    low = t < F.col("fitted_min")
    return (silver.join(bands, "sensor_type", "inner")
            .where(high | low)
            .select("deviceId", "timestamp", "temperature", "sensor_type", "fitted_min", "fitted_max",
                    F.when(high, F.lit("high")).otherwise(F.lit("low")).alias("direction")))
