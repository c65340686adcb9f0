"""Batch reports over the telemetry tables.

Each function takes the session and the folder holding the raw tables, builds
the frames it needs (parsed records, bronze, silver, gold) and applies the
report from :mod:`sluice.operators.telemetry_stats`; nothing is collected.
The same reports run over stored tables by calling those operators directly.
The streaming stages that keep bronze, silver and gold current live in
:mod:`sluice.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import telemetry, timeseries
from sluice.operators import telemetry_stats as stats
from sluice.operators.joins import DEFAULT_BROADCAST_ROWS
from sluice.plans import inputs
from sluice.session import cut_lineage


# ---------------------------------------------------------------- parsing and routing

def parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw record decoded and parsed: payload text beside time, device and temperature."""
    return telemetry.parsed_view(inputs.parsed_messages(spark, data_dir))


def quarantine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose temperature could not be read, with source columns, payload and parse."""
    return telemetry.rejected_readings(inputs.parsed_messages(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with redeliveries and producer retries removed."""
    return telemetry.dedup_messages(inputs.messages(spark, data_dir))


def quarantine_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: records, quarantined records and their share."""
    return stats.quarantine_rate_per_minute(inputs.parsed_messages(spark, data_dir))


def quarantine_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender key: records, quarantined records and their share."""
    return stats.quarantine_by_sender(inputs.parsed_messages(spark, data_dir))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per reason: unparseable, missing temperature or bad temperature."""
    return stats.quarantine_reasons(quarantine_batch(spark, data_dir))


def arrival_lag_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard and arrival minute: how far arrival trails the reading time."""
    return stats.arrival_lag_per_minute(inputs.parsed_messages(spark, data_dir))


def shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard and arrival minute: records, payload bytes and distinct senders."""
    return stats.shard_throughput(inputs.messages(spark, data_dir))


def device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed device id, over every record: min, max and mean temperature, by device."""
    return telemetry.device_stats(inputs.parsed_messages(spark, data_dir)).orderBy(F.col("deviceId").asc_nulls_first())


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings that arrive after a one-minute watermark has closed their minute."""
    parsed = inputs.parsed_messages(spark, data_dir).where(telemetry.is_valid())
    readings = parsed.select("seq_no", "arrival_time", "json.deviceId", "json.timestamp", "json.temperature")
    return timeseries.late_readings(readings)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than five minutes in which a device sent no valid reading."""
    return timeseries.reporting_gaps(inputs.bronze(spark, data_dir))


# ---------------------------------------------------------------- dimensions and registry

def sensor_type_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted band per sensor type: the 1% and 99% normal quantiles."""
    return telemetry.sensor_type_band(inputs.sensor_types(spark, data_dir))


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered devices that sent no valid reading at all."""
    return stats.silent_devices(inputs.devices(spark, data_dir), inputs.bronze(spark, data_dir))


def unknown_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings the silver joins drop: unknown device, or a device without a known plant."""
    registry = inputs.devices(spark, data_dir)
    status = stats.device_status(registry, inputs.plants(spark, data_dir))
    if registry.count() <= DEFAULT_BROADCAST_ROWS:  # one status row per registered device
        status = F.broadcast(status)
    return stats.unknown_device_readings(inputs.bronze(spark, data_dir), status)


def plant_device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant: registered devices, devices that reported, and readings."""
    return stats.plant_device_inventory(inputs.plants(spark, data_dir), inputs.devices(spark, data_dir),
                                        inputs.silver(spark, data_dir))


# ---------------------------------------------------------------- silver and gold reports

def silver_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows computed in one batch over every record."""
    return inputs.silver(spark, data_dir)


def gold_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and minute over all silver rows: mean temperature, readings, alerts, share."""
    return telemetry.window_stats(inputs.silver(spark, data_dir))


def gold_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed after redelivered and retried records are removed."""
    unique = telemetry.dedup_messages(inputs.messages(spark, data_dir))
    rows = inputs.silver_from(telemetry.valid_readings(telemetry.parse_messages(unique)), spark, data_dir)
    return telemetry.window_stats(rows)


def alerting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device minutes in which at least half of the readings were out of band."""
    return stats.alerting_windows(gold_batch(spark, data_dir))


def top_alerting_devices(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` devices with the most alerting silver readings, ranked."""
    return stats.top_alerting_devices(inputs.silver(spark, data_dir), n)


def device_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device over all silver rows: readings, high and low alerts, share, first and last time."""
    return stats.device_alert_summary(inputs.silver(spark, data_dir))


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per device: its latest silver reading."""
    cols = ["deviceId", "timestamp", "temperature", "temp_high_alert", "temp_low_alert", "l_id", "name"]
    return timeseries.latest_per_device(inputs.silver(spark, data_dir), cols)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's unbroken stretches of alerting readings, with the moment each one cleared."""
    return timeseries.alert_episodes(inputs.silver(spark, data_dir))


def plant_alert_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices of each plant were in alert at the same time, at every moment."""
    rows = cut_lineage(inputs.silver(spark, data_dir).where(F.col("timestamp").isNotNull())
                       .select("deviceId", "l_id", "timestamp", "temperature", "temp_high_alert", "temp_low_alert"))
    plants = rows.select("deviceId", "l_id").distinct()
    return timeseries.alert_load(timeseries.alert_episodes(rows).join(plants, "deviceId"))


def hot_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose mean temperature lies above the top of their type's band."""
    return stats.hot_devices(inputs.silver(spark, data_dir))


def gold_hourly_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and hour: readings, alerts, alert share and mean temperature."""
    return stats.gold_hourly_by_plant(inputs.silver(spark, data_dir))


def plant_alert_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and minute: readings, alerts, alert share, reporting devices, mean temperature."""
    return stats.plant_alert_rate_per_minute(inputs.silver(spark, data_dir))


def temperature_quantiles_per_plant_hour(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile temperature per plant and hour."""
    return stats.temperature_quantiles_per_plant_hour(inputs.silver(spark, data_dir), accuracy)


def reporting_devices_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting devices, and exact readings, per plant and hour."""
    return stats.reporting_devices_approx(inputs.silver(spark, data_dir), rsd)


def fitted_sensor_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal model per sensor type fitted from silver, with its 1%-99% band."""
    return stats.fitted_sensor_band(inputs.silver(spark, data_dir))


def readings_outside_fitted_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings outside the band fitted from the data, with the bounds used."""
    rows = cut_lineage(inputs.silver(spark, data_dir)
                       .select("deviceId", "timestamp", "temperature", "sensor_type"))  # read twice: to fit the bands and to score
    bands = stats.fitted_sensor_band(rows).select("sensor_type", "fitted_min", "fitted_max")
    if inputs.sensor_types(spark, data_dir).count() <= DEFAULT_BROADCAST_ROWS:  # one band per sensor type
        bands = F.broadcast(bands)
    return stats.readings_outside_band(rows, bands)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same reports stated in DuckDB SQL over the raw tables, each registered as a
# view under its table name. Tests run both and compare the results.

def _minute(col: str, seconds: int) -> str:
    m = seconds * 1_000_000
    return f"timezone('UTC', make_timestamp(epoch_us({col}) - (((epoch_us({col}) % {m}) + {m}) % {m})))"


_PARSED_CTE = r"""
raw AS (
  SELECT *, decode(data) AS payload FROM sensor_messages
), obj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS pj FROM raw
), parsed AS (
  SELECT seq_no, shard_id, partition_key, arrival_time, data, payload,
    CASE WHEN json_type(pj, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(pj, '$.timestamp'),
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN timezone('UTC', try_cast(json_extract_string(pj, '$.timestamp') AS TIMESTAMP)) END AS "timestamp",
    CASE WHEN json_type(pj, '$.deviceId') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(pj, '$.deviceId') AS INTEGER) END AS deviceId,
    CASE WHEN json_type(pj, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(pj, '$.temperature') AS DOUBLE)
         WHEN json_type(pj, '$.temperature') = 'VARCHAR' AND json_extract_string(pj, '$.temperature') = 'NaN'
         THEN 'NaN'::DOUBLE END AS temperature,
    pj IS NULL AS unparseable,
    pj IS NOT NULL AND json_type(pj, '$.temperature') IS NULL AS no_temperature_key
  FROM obj
), bronze AS (
  SELECT "timestamp", deviceId, temperature FROM parsed WHERE temperature IS NOT NULL
)"""

_SILVER_CTE = _PARSED_CTE + r""", band AS (
  SELECT st_id, sensor_type, manufacturer,
         temp_mu - 2.3263478740408408 * temp_sigma AS min_accept_temp,
         temp_mu + 2.3263478740408408 * temp_sigma AS max_accept_temp
  FROM sensor_types
), sensors AS (
  SELECT d.device_id AS deviceId, d.l_id, b.sensor_type, b.manufacturer, b.min_accept_temp, b.max_accept_temp
  FROM devices d JOIN band b ON d.s_st_id = b.st_id
), silver AS (
  SELECT s.l_id, r.deviceId, r."timestamp", r.temperature, s.sensor_type, s.manufacturer,
         s.min_accept_temp, s.max_accept_temp, p.name, p.city, p.latitude, p.longitude,
         r.temperature > s.max_accept_temp AS temp_high_alert,
         r.temperature < s.min_accept_temp AS temp_low_alert
  FROM bronze r JOIN sensors s ON r.deviceId = s.deviceId JOIN plants p ON s.l_id = p.l_id
)"""

_GOLD_SELECT = f"""
SELECT {_minute('"timestamp"', 60)} AS "start",
       {_minute('"timestamp"', 60)} + INTERVAL 60 SECONDS AS "end",
       deviceId, name, latitude, longitude,
       avg(temperature) AS mean_temp, count(*)::BIGINT AS event_no,
       sum(CAST(temp_high_alert OR temp_low_alert AS INTEGER))::BIGINT AS alert_no,
       sum(CAST(temp_high_alert OR temp_low_alert AS INTEGER))::DOUBLE / count(*) AS alert_share
FROM silver WHERE "timestamp" IS NOT NULL
GROUP BY ALL"""

PARSE_SQL = "WITH" + _PARSED_CTE + """
SELECT seq_no, arrival_time, payload, "timestamp", deviceId, temperature FROM parsed"""

BRONZE_SQL = "WITH" + _PARSED_CTE + "\nSELECT * FROM bronze"

QUARANTINE_SQL = "WITH" + _PARSED_CTE + """
SELECT seq_no, shard_id, partition_key, arrival_time, data, payload,
       CASE WHEN NOT json_valid(payload) THEN NULL
            ELSE struct_pack("timestamp" := "timestamp", deviceId := deviceId, temperature := temperature) END
         AS json
FROM parsed WHERE temperature IS NULL"""

SILVER_SQL = "WITH" + _SILVER_CTE + "\nSELECT * FROM silver"

GOLD_BATCH_SQL = "WITH" + _SILVER_CTE + _GOLD_SELECT

CLOSED_GOLD_SQL = "WITH" + _SILVER_CTE + ", gold AS (" + _GOLD_SELECT + """
)
SELECT * FROM gold
WHERE "end" <= (SELECT max("timestamp") FROM silver) - INTERVAL 60 SECONDS"""

DEDUP_MESSAGES_SQL = """
SELECT seq_no, shard_id, partition_key, arrival_time, data FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_key, data ORDER BY seq_no) AS rn FROM sensor_messages
) WHERE rn = 1"""

GOLD_DEDUP_SQL = GOLD_BATCH_SQL.replace(
    "SELECT *, decode(data) AS payload FROM sensor_messages",
    "SELECT *, decode(data) AS payload FROM (" + DEDUP_MESSAGES_SQL + ")")

DEVICE_STATS_SQL = "WITH" + _PARSED_CTE + """
SELECT deviceId, min(temperature) AS min, max(temperature) AS max, avg(temperature) AS mean
FROM parsed GROUP BY deviceId ORDER BY deviceId ASC NULLS FIRST"""

SENSOR_TYPE_BAND_SQL = """
SELECT st_id, sensor_type, manufacturer,
       temp_mu - 2.3263478740408408 * temp_sigma AS min_accept_temp,
       temp_mu + 2.3263478740408408 * temp_sigma AS max_accept_temp
FROM sensor_types"""

SENSORS_DIMENSION_SQL = """
SELECT d.device_id AS deviceId, d.l_id, t.sensor_type AS Sensor_Type, t.manufacturer AS Manufacturer,
       t.temp_mu - 2.3263478740408408 * t.temp_sigma AS min_accept_temp,
       t.temp_mu + 2.3263478740408408 * t.temp_sigma AS max_accept_temp
FROM devices d JOIN sensor_types t ON d.s_st_id = t.st_id
ORDER BY deviceId"""

PLANTS_DIMENSION_SQL = "SELECT l_id, name AS Name, city AS City, latitude, longitude FROM plants"

ALERTING_WINDOWS_SQL = "WITH" + _SILVER_CTE + ", gold AS (" + _GOLD_SELECT + """
)
SELECT * FROM gold WHERE alert_share >= 0.5 ORDER BY "start", deviceId, name, latitude, longitude"""

TOP_ALERTING_DEVICES_SQL = "WITH" + _SILVER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, deviceId) AS INTEGER) AS rank, deviceId, alerts, readings
FROM (SELECT deviceId, count(*) FILTER (WHERE temp_high_alert OR temp_low_alert)::BIGINT AS alerts,
             count(*)::BIGINT AS readings FROM silver GROUP BY deviceId)
ORDER BY alerts DESC, deviceId LIMIT 10"""

DEVICE_LATEST_READING_SQL = "WITH" + _SILVER_CTE + """
SELECT deviceId, "timestamp", temperature, temp_high_alert, temp_low_alert, l_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY "timestamp" DESC, temperature DESC, l_id,
                                temp_high_alert DESC NULLS LAST, temp_low_alert DESC NULLS LAST) AS rn
  FROM silver WHERE "timestamp" IS NOT NULL
) WHERE rn = 1"""

HOT_DEVICES_SQL = "WITH" + _SILVER_CTE + """
SELECT deviceId, sensor_type, max_accept_temp, count(*)::BIGINT AS readings, avg(temperature) AS mean_temp
FROM silver WHERE NOT isnan(temperature)
GROUP BY deviceId, sensor_type, max_accept_temp
HAVING avg(temperature) > max_accept_temp"""

REPORTING_GAPS_SQL = "WITH" + _PARSED_CTE + """, pts AS (
  SELECT DISTINCT deviceId, "timestamp" FROM bronze WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
), pairs AS (
  SELECT deviceId, lag("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp") AS gap_start,
         "timestamp" AS gap_end FROM pts
)
SELECT deviceId, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 300"""

ARRIVAL_LAG_SQL = "WITH" + _PARSED_CTE + f"""
SELECT shard_id, {_minute('arrival_time', 60)} AS minute_start, count(*)::BIGINT AS records,
       avg((epoch_us(arrival_time) - epoch_us("timestamp")) / 1e6) AS mean_lag,
       max((epoch_us(arrival_time) - epoch_us("timestamp")) / 1e6) AS max_lag,
       count(*) FILTER (WHERE (epoch_us(arrival_time) - epoch_us("timestamp")) / 1e6 > 60)::BIGINT AS late_records
FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

SHARD_THROUGHPUT_SQL = f"""
SELECT shard_id, {_minute('arrival_time', 60)} AS minute_start, count(*)::BIGINT AS records,
       sum(octet_length(data))::BIGINT AS payload_bytes, count(DISTINCT partition_key)::BIGINT AS senders
FROM sensor_messages GROUP BY ALL"""

GOLD_HOURLY_BY_PLANT_SQL = "WITH" + _SILVER_CTE + f"""
SELECT l_id, name, {_minute('"timestamp"', 3600)} AS hour_start, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE temp_high_alert OR temp_low_alert)::BIGINT AS alerts,
       (count(*) FILTER (WHERE temp_high_alert OR temp_low_alert))::DOUBLE / count(*) AS alert_share,
       avg(temperature) AS mean_temp
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

PLANT_ALERT_RATE_PER_MINUTE_SQL = "WITH" + _SILVER_CTE + f"""
SELECT l_id, name, {_minute('"timestamp"', 60)} AS "start", count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE temp_high_alert OR temp_low_alert)::BIGINT AS alerts,
       (count(*) FILTER (WHERE temp_high_alert OR temp_low_alert))::DOUBLE / count(*) AS alert_share,
       count(DISTINCT deviceId)::BIGINT AS devices, avg(temperature) AS mean_temp
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL"""

FITTED_SENSOR_BAND_SQL = "WITH" + _SILVER_CTE + """
SELECT sensor_type, count(*)::BIGINT AS readings, avg(temperature) AS fitted_mu,
       stddev_samp(temperature) AS fitted_sigma,
       avg(temperature) - 2.3263478740408408 * stddev_samp(temperature) AS fitted_min,
       avg(temperature) + 2.3263478740408408 * stddev_samp(temperature) AS fitted_max
FROM silver WHERE NOT isnan(temperature) GROUP BY sensor_type"""

READINGS_OUTSIDE_FITTED_BAND_SQL = "WITH" + _SILVER_CTE + """, fitted AS (
  SELECT sensor_type,
         avg(temperature) - 2.3263478740408408 * stddev_samp(temperature) AS fitted_min,
         avg(temperature) + 2.3263478740408408 * stddev_samp(temperature) AS fitted_max
  FROM silver WHERE NOT isnan(temperature) GROUP BY sensor_type
)
SELECT s.deviceId, s."timestamp", s.temperature, s.sensor_type, f.fitted_min, f.fitted_max,
       CASE WHEN isnan(s.temperature) OR s.temperature > f.fitted_max THEN 'high' ELSE 'low' END AS direction
FROM silver s JOIN fitted f ON s.sensor_type = f.sensor_type
WHERE isnan(s.temperature) OR s.temperature > f.fitted_max OR s.temperature < f.fitted_min"""

SILENT_DEVICES_SQL = "WITH" + _PARSED_CTE + """
SELECT device_id, min(l_id) AS l_id, count(*)::BIGINT AS registrations FROM devices
WHERE device_id NOT IN (SELECT deviceId FROM bronze WHERE deviceId IS NOT NULL)
GROUP BY device_id"""

PLANT_DEVICE_INVENTORY_SQL = "WITH" + _SILVER_CTE + """
SELECT p.l_id, p.name,
       coalesce((SELECT count(DISTINCT d.device_id) FROM devices d WHERE d.l_id = p.l_id), 0)::BIGINT AS registered,
       coalesce((SELECT count(DISTINCT s.deviceId) FROM silver s WHERE s.l_id = p.l_id), 0)::BIGINT AS reporting,
       coalesce((SELECT count(*) FROM silver s WHERE s.l_id = p.l_id), 0)::BIGINT AS readings
FROM plants p"""

QUARANTINE_RATE_PER_MINUTE_SQL = "WITH" + _PARSED_CTE + f"""
SELECT {_minute('arrival_time', 60)} AS minute_start, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE temperature IS NULL)::BIGINT AS quarantined,
       (count(*) FILTER (WHERE temperature IS NULL))::DOUBLE / count(*) AS quarantine_share
FROM parsed GROUP BY ALL"""

QUARANTINE_BY_SENDER_SQL = "WITH" + _PARSED_CTE + """
SELECT partition_key, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE temperature IS NULL)::BIGINT AS quarantined,
       (count(*) FILTER (WHERE temperature IS NULL))::DOUBLE / count(*) AS quarantine_share
FROM parsed GROUP BY partition_key"""

QUARANTINE_REASONS_SQL = "WITH" + _PARSED_CTE + """
SELECT CASE WHEN unparseable THEN 'unparseable' WHEN no_temperature_key THEN 'missing_temperature'
            ELSE 'bad_temperature' END AS reason,
       count(*)::BIGINT AS records, count(DISTINCT partition_key)::BIGINT AS senders
FROM parsed WHERE temperature IS NULL GROUP BY 1"""

UNKNOWN_DEVICE_READINGS_SQL = "WITH" + _PARSED_CTE + """, status AS (
  SELECT d.device_id, bool_or(p.l_id IS NOT NULL) AS has_plant
  FROM devices d LEFT JOIN plants p ON d.l_id = p.l_id GROUP BY d.device_id
), tagged AS (
  SELECT b.*, CASE WHEN s.device_id IS NULL THEN 'no_device' WHEN NOT s.has_plant THEN 'no_plant' END AS reason
  FROM bronze b LEFT JOIN status s ON b.deviceId = s.device_id
)
SELECT deviceId, reason, count(*)::BIGINT AS readings, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM tagged WHERE reason IS NOT NULL GROUP BY deviceId, reason"""

DEVICE_ALERT_SUMMARY_SQL = "WITH" + _SILVER_CTE + """
SELECT deviceId, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE temp_high_alert)::BIGINT AS high_alerts,
       count(*) FILTER (WHERE temp_low_alert)::BIGINT AS low_alerts,
       (count(*) FILTER (WHERE temp_high_alert OR temp_low_alert))::DOUBLE / count(*) AS alert_share,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM silver GROUP BY deviceId"""

LATE_READINGS_SQL = "WITH" + _PARSED_CTE + f""", readings AS (
  SELECT seq_no, arrival_time, deviceId, "timestamp", temperature FROM parsed
  WHERE temperature IS NOT NULL AND "timestamp" IS NOT NULL
), marked AS (
  SELECT *, max("timestamp") OVER (ORDER BY arrival_time, seq_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) - INTERVAL 60 SECONDS AS watermark,
         {_minute('"timestamp"', 60)} AS window_start
  FROM readings
)
SELECT seq_no, arrival_time, deviceId, "timestamp", temperature, window_start, watermark
FROM marked WHERE window_start + INTERVAL 60 SECONDS <= watermark"""

ALERT_EPISODES_SQL = "WITH" + _SILVER_CTE + """, instants AS (
  SELECT deviceId, "timestamp" AS ts, bool_or(coalesce(temp_high_alert, false) OR coalesce(temp_low_alert, false)) AS a,
         count(*) AS n, min(temperature) AS lo, max(temperature) AS hi
  FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, lead(ts) OVER d AS next_ts, count(*) FILTER (NOT a) OVER d AS calm_before
  FROM instants WINDOW d AS (PARTITION BY deviceId ORDER BY ts)
)
SELECT deviceId, min(ts) AS start_ts, max(ts) AS end_ts, max_by(struct_pack(t := next_ts), ts).t AS cleared_ts,
       sum(n)::BIGINT AS readings, min(lo) AS min_temp, max(hi) AS max_temp
FROM numbered WHERE a GROUP BY deviceId, calm_before"""

PLANT_ALERT_LOAD_SQL = ALERT_EPISODES_SQL.replace("\nSELECT deviceId, min(ts)", ", episodes AS (\nSELECT deviceId, min(ts)") + """
), alerts AS (
  SELECT l_id, e.* FROM episodes e
  JOIN (SELECT DISTINCT deviceId, l_id FROM silver WHERE "timestamp" IS NOT NULL) USING (deviceId)
), changes AS (
  SELECT l_id, moment, sum(change) AS change FROM (
    SELECT l_id, start_ts AS moment, 1 AS change FROM alerts
    UNION ALL SELECT l_id, cleared_ts, -1 FROM alerts WHERE cleared_ts IS NOT NULL)
  GROUP BY ALL HAVING sum(change) <> 0
)
SELECT l_id, moment AS from_ts, lead(moment) OVER p AS to_ts, (sum(change) OVER p)::BIGINT AS devices
FROM changes WINDOW p AS (PARTITION BY l_id ORDER BY moment)"""
