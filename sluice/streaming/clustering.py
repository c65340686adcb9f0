"""A copy of a growing table, clustered by time, that is kept current hour by hour.

The copy is written by a stream over the live table, so the checkpoint knows which
rows it already holds. Each batch rewrites only the UTC hours that its rows fall in,
into a folder of its own; the files of all other hours stay as they are. An hour's
rows are those of the newest complete folder that has the hour, so a batch that stops
halfway changes nothing and its replay starts afresh.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.catalog import publish_partitions
from sluice.functions.columns import SECONDS_PER_HOUR, count_if
from sluice.sources.tables import complete_folders, partition_folders
from sluice.streaming.sinks import with_trigger

HOUR = "hour_no"  # hours since 1970-01-01 00:00 UTC
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000


def hour_number(time: str):
    """Number of the UTC hour that a time falls in; null for a null time."""
    return F.floor(F.unix_micros(time) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start(number: str):
    """The first instant of an hour, given its number."""
    return F.timestamp_micros(F.col(number) * F.lit(MICROS_PER_HOUR))


class HourlyCopy:
    """``foreachBatch`` writer of the clustered copy at ``path``, published as table ``name``.

    Rows without a time form a range of their own, treated like an hour. The published table has the
    live table's columns and the partition column ``hour_no``. Besides file names, only the list of hours
    in a batch reaches Spark's driver.
    """

    def __init__(self, path: str, name: str, schema: T.StructType, time: str = "timestamp"):
        self.path, self.name, self.schema, self.time = path, name, schema, time

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int | None, str]:
        """The folder that holds each hour's rows now, or held them before batch ``before``."""
        current = {}
        for batch in complete_folders(spark, f"{self.path}/batch=*"):
            if before is None or int(re.search(r"batch=(\d+)$", batch)[1]) < before:
                current |= partition_folders(spark, batch, HOUR)
        return current

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*self.schema.names, hour_number(self.time).alias(HOUR)).persist()
        try:
            touched = [r[0] for r in rows.select(HOUR).distinct().collect()]
            if not touched:
                return
            earlier = self.folders(spark, before=batch_id)
            again = [earlier[h] for h in touched if h in earlier]
            if again:
                stored = T.StructType([*self.schema.fields, T.StructField(HOUR, T.LongType())])
                rows_before = spark.read.schema(stored).option("basePath", self.path).parquet(*again)
                merged = rows.unionByName(rows_before.select(*rows.columns))
            else:
                merged = rows
            target = f"{self.path}/batch={batch_id:012d}"
            # Ranges of the hour and the time within it, so that a busy hour is spread over several files.
            (merged.repartitionByRange(HOUR, self.time).sortWithinPartitions(HOUR, self.time)
             .write.mode("overwrite").partitionBy(HOUR).parquet(target))
        finally:
            rows.unpersist()
        new = not spark.catalog.tableExists(self.name)
        current = self.folders(spark)
        publish_partitions(spark, self.name, self.path, self.schema, HOUR,
                           current if new else {h: current[h] for h in touched})


def start_hourly_copy(live: DataFrame, copy: HourlyCopy, checkpoint: str, *, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Bring the clustered copy up to date with the rows that a stream over the live table brings."""
    writer = live.writeStream.foreachBatch(copy).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, processing_time).start()


def hours_written(copy: DataFrame, run: int) -> DataFrame:
    """Per hour of a copy of ingested events: its events, those that ``run`` added, and the run that last wrote it."""
    hours = copy.groupBy(HOUR).agg(F.count(F.lit(1)).alias("events"), count_if(F.col("run") == run).alias("added"),
                                   F.max("run").alias("last_run"))
    return hours.select(hour_start(HOUR).alias("hour_start"), "events", "added", "last_run")
