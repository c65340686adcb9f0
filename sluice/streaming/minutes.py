"""Gold and its late readings from the same batches of silver.

Spark's own windowed aggregate drops readings that come after their window has closed.
This writer keeps its window state in stored tables instead, so each batch can also
append the dropped readings to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice import schemas
from sluice.functions.columns import conform, floor_time, ratio
from sluice.operators.telemetry import in_alert
from sluice.sources.tables import complete_folders
from sluice.streaming.sinks import BATCH_COLUMN, replace_batch, with_trigger

WINDOWS_PER_FILE = 500_000
GROUP = ["start", "deviceId", "name", "latitude", "longitude"]
# Sums over the readings of an open window, which later batches add to.
PARTIALS = T.StructType([*(schemas.GOLD[name] for name in GROUP), *T.StructType()
                        .add("temp_sum", "double").add("temp_no", "long").add("event_no", "long")
                        .add("alert_no", "long").add("latest", "timestamp")])


class MinuteWriter:
    """``foreachBatch`` writer of gold, late readings and open windows under ``root``.

    The watermark of a batch is the latest reading time of all batches before it, less ``delay_seconds``.
    A window is published once its end is at or before the watermark; silver rows that reach a window
    later go to the late table with all their columns and the ``window_start`` they missed. So each row
    with a time counts in one published or open window or is in the late table.

    Every batch writes partitions of its own from the state that the batch before it left, and replaces
    them when it is replayed. What stays open is one row for each group of a window.
    """

    def __init__(self, root: str, width_seconds: int = 60, delay_seconds: int = 60):
        self.gold, self.late, self.open, self.corrected = (
            f"{root}/{name}" for name in ("gold", "late", "open_windows", "corrected"))
        self.width, self.delay = (F.expr(f"INTERVAL {int(s)} SECONDS") for s in (width_seconds, delay_seconds))
        self.width_seconds = width_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self.open_windows(spark, batch_id - 1) if batch_id else spark.createDataFrame([], PARTIALS)
        timed = (batch.where(F.col("timestamp").isNotNull())
                 .withColumn("window_start", floor_time(F.col("timestamp"), self.width_seconds))).persist()
        try:
            before, open_no = self._extent(earlier, "latest")
            closed = self._closed(F.col("window_start"), before)
            replace_batch(timed.where(closed), batch_id, self.late)
            on_time = timed.where(~closed)
            latest, reading_no = self._extent(on_time, "timestamp")
            ended = self._closed(F.col("start"), max((t for t in (before, latest) if t is not None), default=None))
            # Files for the windows there may be, not one for each shuffle partition: every later batch reads them.
            files = max(spark.sparkContext.defaultParallelism, (open_no + reading_no) // WINDOWS_PER_FILE)
            # Whether a window has ended depends on its start alone, so each of the two writes sums only its own windows.
            windows = self._sums(earlier.unionByName(self._readings(on_time)))
            replace_batch(self._gold_rows(windows.where(ended).coalesce(files)), batch_id, self.gold)
            replace_batch(windows.where(~ended).coalesce(files), batch_id, self.open)
        finally:
            timed.unpersist()

    @staticmethod
    def _extent(rows: DataFrame, time: str) -> tuple[int | None, int]:
        """The latest ``time`` in ``rows``, in microseconds, and how many rows there are."""
        return tuple(rows.agg(F.unix_micros(F.max(time)), F.count(F.lit(1))).first())

    def _closed(self, start: Column, latest: int | None) -> Column:
        """Whether the window beginning at ``start`` has closed, going by the time of the latest reading.

        The window of the latest reading is always open, so the open windows know its time.
        """
        return F.lit(False) if latest is None else start + self.width <= F.timestamp_micros(F.lit(latest)) - self.delay

    @staticmethod
    def _readings(rows: DataFrame) -> DataFrame:
        """Each silver row as the sums of a window that holds no other."""
        return conform(rows.select(
            F.col("window_start").alias("start"), *GROUP[1:], F.col("temperature").alias("temp_sum"),
            F.col("temperature").isNotNull().cast("long").alias("temp_no"), F.lit(1).alias("event_no"),
            in_alert().alias("alert_no"), F.col("timestamp").alias("latest")), PARTIALS)

    @staticmethod
    def _sums(partials: DataFrame) -> DataFrame:
        """One row for each group of a window, from any number of them."""
        sums = [F.sum(c).alias(c) for c in ("temp_sum", "temp_no", "event_no", "alert_no")]
        return partials.groupBy(*GROUP).agg(*sums, F.max("latest").alias("latest"))

    def _gold_rows(self, windows: DataFrame, *more: str) -> DataFrame:
        schema = T.StructType([*schemas.GOLD.fields, *(windows.schema[name] for name in more)])
        return conform(windows.withColumns({
            "end": F.col("start") + self.width,
            "mean_temp": F.try_divide("temp_sum", F.col("temp_no").cast("double")),
            "alert_share": ratio(F.col("alert_no"), F.col("event_no"))}), schema)

    def open_windows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The windows that batch ``batch_id`` left open."""
        stored = T.StructType([*PARTIALS.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        return spark.read.schema(stored).parquet(self.open).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)


    def correct(self, spark: SparkSession) -> DataFrame:
        """Add the late readings to the minutes that were published without them.

        Returns the corrected rows, with the readings that each had before as ``published_no``. They are always
        worked out from the rows as first published and all late readings, and written to a folder of their own
        that counts only once complete. So another run, or one after an interruption, counts no reading twice.
        """
        late = self._sums(self._readings(spark.read.parquet(self.late)))
        published = spark.read.schema(schemas.GOLD).parquet(self.gold).select(
            *(F.col(c).alias(f"p_{c}") for c in (*GROUP, "mean_temp", "event_no", "alert_no")))
        same = [F.col(c).eqNullSafe(F.col(f"p_{c}")) for c in GROUP[2:]]
        same += [F.col("start") == F.col("p_start"), F.col("deviceId") == F.col("p_deviceId")]
        both = late.join(published, same, "left")
        before = F.coalesce("p_event_no", F.lit(0))
        alerts = F.when(F.col("alert_no").isNotNull() | F.col("p_alert_no").isNotNull(),
                        F.coalesce("alert_no", F.lit(0)) + F.coalesce("p_alert_no", F.lit(0)))
        temperatures = F.col("temp_sum") + F.coalesce(F.col("p_mean_temp") * before, F.lit(0))
        counts = [(F.col(c) + before).alias(c) for c in ("temp_no", "event_no")]
        whole = both.select(*GROUP, temperatures.alias("temp_sum"), *counts, alerts.alias("alert_no"),
                            before.alias("published_no"))
        runs = len(complete_folders(spark, f"{self.corrected}/run=*"))
        target = f"{self.corrected}/run={runs + 1:08d}"
        self._gold_rows(whole, "published_no").write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)

    def current_gold(self, spark: SparkSession) -> DataFrame:
        """The gold table with corrected minutes in place of those first published."""
        published = spark.read.schema(schemas.GOLD).parquet(self.gold).select(*schemas.GOLD.names)
        runs = complete_folders(spark, f"{self.corrected}/run=*")
        if not runs:
            return published
        corrected = spark.read.parquet(runs[-1]).select(*schemas.GOLD.names)
        p, c = published.alias("p"), corrected.alias("c")
        same = [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in GROUP]
        return p.join(c, same, "left_anti").union(corrected)


def start_minutes(silver: DataFrame, writer: MinuteWriter, checkpoint: str, *, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Write gold and late readings from each batch of a silver stream."""
    query = silver.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return with_trigger(query, available_now, processing_time).start()
