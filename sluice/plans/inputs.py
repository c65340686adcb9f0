"""Loading the pipelines' raw tables from a folder, and the derived frames most reports share.

Every report takes the folder that holds the raw tables (one Parquet table per
name) and builds its plan from the scans below, so filters and column pruning
reach the Parquet readers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import schemas
from sluice.operators import audit, telemetry
from sluice.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, row_counts
from sluice.sources.tables import read_table, spread_small_scan, table_path


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry records; parsing them is the costliest step, so the scan is spread."""
    return spread_small_scan(read_table(spark, table_path(data_dir, "sensor_messages"), schemas.SENSOR_MESSAGES))


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered audit files; parsing them is the costliest step, so the scan is spread."""
    return spread_small_scan(read_table(spark, table_path(data_dir, "audit_log_files"), schemas.AUDIT_LOG_FILES))


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "devices"), schemas.DEVICES)


def sensor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "sensor_types"), schemas.SENSOR_TYPES)


def plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "plants"), schemas.PLANTS)


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with ``payload`` and the parsed ``json`` reading."""
    return telemetry.parse_messages(messages(spark, data_dir))


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of every record (batch form of the bronze table)."""
    return telemetry.valid_readings(parsed_messages(spark, data_dir))


def sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor dimension built from the device registry and the sensor types."""
    bands, _ = broadcast_if_small(telemetry.sensor_type_band(sensor_types(spark, data_dir)))
    return telemetry.build_sensors(devices(spark, data_dir), bands)


def dimensions(spark: SparkSession, data_dir: str,
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Sensor and plant dimensions, each marked for broadcast once its size is checked.

    The raw registry, sensor types and plants are counted (from Parquet
    metadata). Sensor types are unique on their id, so the sensor dimension has
    at most as many rows as the registry; a dimension over ``max_rows`` stays a
    shuffled join side.
    """
    registry, types, plant_rows = devices(spark, data_dir), sensor_types(spark, data_dir), plants(spark, data_dir)
    n = row_counts({"devices": registry, "types": types, "plants": plant_rows})
    bands = telemetry.sensor_type_band(types)
    if n["types"] <= max_rows:
        bands = F.broadcast(bands)
    sensor_dim = telemetry.build_sensors(registry, bands)
    if n["devices"] <= max_rows:
        sensor_dim = F.broadcast(sensor_dim)
    locs = telemetry.locations(plant_rows)
    if n["plants"] <= max_rows:
        locs = F.broadcast(locs)
    return sensor_dim, locs


def silver_from(bronze_rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    sensor_dim, locs = dimensions(spark, data_dir)
    return telemetry.silver(bronze_rows, sensor_dim, locs)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every record (batch form of the silver table)."""
    return silver_from(bronze(spark, data_dir), spark, data_dir)


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ingested audit event with its provenance (file, delivery time, line, position)."""
    return audit.events_from_files(audit_files(spark, data_dir))


def audit_dedup_events(spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None) -> DataFrame:
    """Ingested audit events with repeated copies of one event removed (only ``columns`` and matches, if given)."""
    return audit.dedup_events(audit_events(spark, data_dir), list(columns) or None, where)
