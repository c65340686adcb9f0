"""Per-device time-series operators: reporting gaps, alert episodes, latest state and late arrivals.

Spark has no built-in for these, so each is composed from windows, grouping and
joins. None of them sorts a whole device or the whole stream in one task:
per-device work is cut into time chunks, and the running maximum over arrival
order is computed per range partition and stitched together with a small
per-partition table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import floor_time
from sluice.session import cut_lineage


def reporting_gaps(readings: DataFrame, min_gap_seconds: float = 300.0) -> DataFrame:
    """Periods longer than ``min_gap_seconds`` in which a device sent no reading.

    Time is cut into buckets as wide as the shortest gap, so no gap fits inside one:
    every gap lies between the last reading of a bucket and the first of the device's
    next bucket that has any. Each device and bucket is reduced to those two times
    before the shuffle, however many readings it has.
    """
    time = F.unix_micros("timestamp")
    width = max(1, int(min_gap_seconds * 1_000_000))
    buckets = (readings.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("deviceId", ((time - F.pmod(time, F.lit(width))) / width).cast("long").alias("_bucket"))
               .agg(F.min(time).alias("_first"), F.max(time).alias("_last")))
    before = F.lag("_last").over(Window.partitionBy("deviceId").orderBy("_bucket"))
    gaps = (buckets.withColumn("_before", before)
            .withColumn("gap_seconds", (F.col("_first") - F.col("_before")).cast("double") / F.lit(1e6)))
    return gaps.where(F.col("gap_seconds") > F.lit(float(min_gap_seconds))).select(
        "deviceId", F.timestamp_micros("_before").alias("gap_start"), F.timestamp_micros("_first").alias("gap_end"),
        "gap_seconds")


def latest_per_device(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per device, the row with the greatest time; ties go to the greater temperature
    (NaN greatest), then the smaller plant id, then a row that raises an alert (high,
    then low), so a device registered twice with different bands still gets one
    deterministic row. One map-side-combined aggregate."""
    order = F.struct(F.col("timestamp"), F.col("temperature"), (-F.col("l_id")).alias("neg_l_id"),
                     F.col("temp_high_alert"), F.col("temp_low_alert"))
    picked = (rows.where(F.col("timestamp").isNotNull())
              .groupBy("deviceId")
              .agg(F.max_by(F.struct(*[c for c in columns if c != "deviceId"]), order).alias("_r")))
    return picked.select("deviceId", *[F.col(f"_r.{c}").alias(c) for c in columns if c != "deviceId"])


def prior_maximum(keys: DataFrame, order_cols: list[str], value_col: str, partitions: int) -> DataFrame:
    """For each distinct key, the maximum of ``value_col`` over all keys strictly before it.

    ``keys`` must be unique on ``order_cols``. The keys are range-partitioned on
    ``order_cols``, so partition ``i`` holds only keys below those of partition
    ``i + 1``. A window inside each partition gives the running maximum there; a
    table of one maximum per partition (``partitions`` rows, so safe to
    broadcast) gives what came before the partition. The partitioned keys are
    checkpointed so both uses see the same assignment of keys to partitions.
    """
    ranged = cut_lineage(keys.repartitionByRange(partitions, *order_cols)
                         .withColumn("_part", F.spark_partition_id()))
    in_part = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_prior", F.max(value_col).over(in_part))
    per_part = ranged.groupBy("_part").agg(F.max(value_col).alias("_part_max"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select("_part", F.max("_part_max").over(before).alias("_carried"))
    return (local.join(F.broadcast(carried), "_part")
            .select(*order_cols, F.greatest("_local_prior", "_carried").alias("prior_max")))


def late_readings(readings: DataFrame, width_seconds: int = 60, delay_seconds: int = 60,
                  partitions: int | None = None) -> DataFrame:
    """Readings that a streaming window aggregate with a watermark would drop.

    Readings are taken in arrival order (``arrival_time``, then ``seq_no``). The
    watermark before a reading is the greatest event time among readings strictly
    earlier in that order, minus ``delay_seconds``. A reading is late when the end
    of its ``width_seconds`` window is at or before that watermark. Copies of one
    record share their position in the order, so they are reduced to one key
    (combined map-side) before the running maximum is taken.
    """
    spark = readings.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The readings feed both the key aggregation and the join back; checkpointing them
    # keeps the upstream parse from running twice.
    timed = cut_lineage(readings.where(F.col("timestamp").isNotNull()))
    keys = timed.groupBy("arrival_time", "seq_no").agg(F.max("timestamp").alias("key_max"))
    marks = prior_maximum(keys, ["arrival_time", "seq_no"], "key_max", partitions)
    delay = F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    width = F.expr(f"INTERVAL {int(width_seconds)} SECONDS")
    joined = timed.join(marks, ["arrival_time", "seq_no"], "inner")
    window_start = floor_time(F.col("timestamp"), width_seconds)
    return (joined.withColumn("window_start", window_start)
            .withColumn("watermark", F.col("prior_max") - delay)
            .where((F.col("window_start") + width) <= F.col("watermark"))
            .select("seq_no", "arrival_time", "deviceId", "timestamp", "temperature", "window_start", "watermark"))


def alert_episodes(silver: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """Each device's unbroken stretches of alerting readings, with the moment each one cleared.

    All rows of a device with one timestamp form an instant, which alerts when any of them does. An
    episode is a longest run of alerting instants, however far apart they are; ``cleared_ts`` is the
    device's next instant after it, null if there is none yet. ``readings``, ``min_temp`` and ``max_temp``
    cover all rows at the episode's instants. Rows without a time or device are left out.

    Runs are first found within time ranges of ``range_seconds``, so no task sorts all readings of a busy
    device. Only the first and last run of a range can go on in another one; these, at most two per device
    and range, are then joined up in time order.
    """
    alert = F.coalesce("temp_high_alert", F.lit(False)) | F.coalesce("temp_low_alert", F.lit(False))
    instants = (silver.where(F.col("timestamp").isNotNull() & F.col("deviceId").isNotNull())
                .groupBy("deviceId", "timestamp")
                .agg(F.max(alert).alias("alerting"), F.count(F.lit(1)).alias("readings"),
                     F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp"))
                .withColumn("_range", floor_time(F.col("timestamp"), range_seconds)))
    in_range = Window.partitionBy("deviceId", "_range").orderBy("timestamp")
    turned = F.coalesce(F.lag("alerting").over(in_range) != F.col("alerting"), F.lit(True))
    runs = (instants.withColumn("_turned", turned.cast("int"))
            .withColumn("_run", F.sum("_turned").over(in_range))
            .groupBy("deviceId", "_range", "_run")
            .agg(F.first("alerting").alias("alerting"), *_extent("timestamp", "timestamp")))
    by_run = Window.partitionBy("deviceId", "_range").orderBy("_run")
    runs = cut_lineage(runs.withColumn("cleared_ts", F.lead("start_ts").over(by_run)))

    edge = (F.col("_run") == 1) | F.col("cleared_ts").isNull()
    by_time = Window.partitionBy("deviceId").orderBy("start_ts")
    # A run goes on in the device's next range if it is the last of its own and both alert.
    goes_on = F.lag(F.col("alerting") & F.col("cleared_ts").isNull()).over(by_time) & F.col("alerting")
    stitched = (runs.where(edge)
                .withColumns({"_new": (~F.coalesce(goes_on, F.lit(False))).cast("int"),
                              "cleared_ts": F.coalesce("cleared_ts", F.lead("start_ts").over(by_time))})
                .withColumn("_episode", F.sum("_new").over(by_time))
                .where("alerting").groupBy("deviceId", "_episode")
                .agg(*_extent("start_ts", "end_ts"), F.max_by("cleared_ts", "start_ts").alias("cleared_ts")))
    columns = ["deviceId", "start_ts", "end_ts", "cleared_ts", "readings", "min_temp", "max_temp"]
    return runs.where(F.col("alerting") & ~edge).select(*columns).union(stitched.select(*columns))


def _extent(start: str, end: str) -> list[Column]:
    """What an episode sums up, from its instants or from parts of it."""
    return [F.min(start).alias("start_ts"), F.max(end).alias("end_ts"), F.sum("readings").alias("readings"),
            F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp")]


def alert_load(alerts: DataFrame, range_seconds: int = 3600) -> DataFrame:
    """How many devices of each plant were in alert at the same time, at every moment.

    ``alerts`` holds a row for each time a device of plant ``l_id`` was in alert, from ``start_ts`` up to but not
    including ``cleared_ts``, or for good if that is null. Returns the longest stretches with an unchanged number
    of ``devices`` since the plant's first alert: ``from_ts``, ``to_ts`` (null for the last) and that number.

    Changes are added up within time ranges of ``range_seconds`` and carried on by one row per plant and range, so
    no task sorts all changes of a plant.
    """
    starts = alerts.select("l_id", F.col("start_ts").alias("from_ts"), F.lit(1).alias("change"))
    ends = alerts.where(F.col("cleared_ts").isNotNull()).select("l_id", "cleared_ts", F.lit(-1))
    changes = cut_lineage(starts.union(ends).groupBy("l_id", "from_ts").agg(F.sum("change").alias("change"))
                          .where(F.col("change") != 0).withColumn("_range", floor_time(F.col("from_ts"), range_seconds)))
    ranges = Window.partitionBy("l_id").orderBy("_range")
    carried = (changes.groupBy("l_id", "_range").agg(F.sum("change").alias("total"), F.min("from_ts").alias("first"))
               .select("l_id", "_range", (F.sum("total").over(ranges) - F.col("total")).alias("before"),
                       F.lead("first").over(ranges).alias("next_first")))
    within = Window.partitionBy("l_id", "_range").orderBy("from_ts")
    running = F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (changes.withColumns({"devices": running, "to_ts": F.lead("from_ts").over(within)})
            .join(carried, ["l_id", "_range"])
            .select("l_id", "from_ts", F.coalesce("to_ts", "next_first").alias("to_ts"),
                    (F.col("devices") + F.col("before")).alias("devices")))
