"""Readers for stored tables, in batch and as streams.

A stored table is a path holding Parquet files. The same path serves as a batch
table, a streaming source that first reads the existing rows and then every
file appended later, and a catalog table once registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder that keeps one Parquet table per name."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch scan of a Parquet table by path; a declared schema skips footer inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def partitions_to_spread(df: DataFrame) -> int | None:
    """The cluster's default parallelism if a batch scan has fewer splits than that, else None."""
    wanted = df.sparkSession.sparkContext.defaultParallelism
    return wanted if df.rdd.getNumPartitions() < wanted else None


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin a batch scan over the cluster's default parallelism when the
    files arrive in fewer splits than that (a few large row groups), so that a
    costly per-row step such as JSON parsing is not left to a handful of tasks.
    A scan that already has enough splits is returned unchanged, with no shuffle.
    """
    partitions = None if df.isStreaming else partitions_to_spread(df)
    return df.repartition(partitions) if partitions else df


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _children(spark: SparkSession, pattern: str) -> list[str]:
    fs, hpath = _fs_path(spark, pattern)
    return sorted(f.getPath().toString() for f in fs.globStatus(hpath) or [])


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern``, in name order, whose write ran to its end."""
    return [marker.rpartition("/")[0] for marker in _children(spark, f"{pattern}/_SUCCESS")]


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[int | None, str]:
    """The folder of each value of a whole-number partition column in the table at ``path``."""
    found = {f.rpartition("=")[2]: f for f in _children(spark, f"{path}/{column}=*")}
    return {None if value == "__HIVE_DEFAULT_PARTITION__" else int(value): f for value, f in found.items()}


def stream_table(spark: SparkSession, path: str, schema: T.StructType, *,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Tail a stored table as a stream: the rows present now, then each file added later.

    A file stream watches a folder. A table that is a single file is streamed by
    watching its folder with a filter on the file's name. With ``partitions``, every
    micro-batch is dealt round-robin over so many tasks; without, no shuffle is added.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        stream = reader.option("pathGlobFilter", name).load(folder or "/")
    else:
        stream = reader.load(path)
    return stream.repartition(partitions) if partitions else stream


def read_messages(spark: SparkSession, fmt: str, options: dict[str, str] | None = None, *,
                  body: str = "data", schema: T.StructType | None = None, path: str | None = None) -> DataFrame:
    """Open a message stream from any streaming connector (for example ``kafka``).

    ``body`` names the connector's column that holds the message (``value`` for Kafka); it becomes
    ``data`` (BINARY), and every other source column is passed through. File streams also need a
    ``schema`` and a ``path``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    stream = reader.load(path) if path else reader.load()
    return stream.withColumn(body, F.col(body).cast("binary")).withColumnRenamed(body, "data")
