"""Clustering, Z-ordering and file inventory: rows unchanged, fewer files, narrower ranges."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from sluice.operators import layout, telemetry
from sluice.plans import inputs, telemetry_reports
from tests.conftest import same_rows


def _file_ranges(spark, path, col):
    df = spark.read.parquet(path)
    key = F.unix_micros(F.col(col)) if dict(df.dtypes)[col] == "timestamp" else F.col(col)
    return (df.groupBy(F.col("_metadata.file_path").alias("f"))
            .agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect())


def _files_touching(ranges, value):
    return sum(1 for r in ranges if r["lo"] is not None and r["lo"] <= value <= r["hi"])


def test_clustered_copy_keeps_rows_and_narrows_time_ranges(spark, data_root):
    silver = inputs.silver(spark, f"{data_root}/sf0.01")
    scattered = tempfile.mkdtemp(prefix="run-") + "/scattered"
    silver.repartition(4).write.parquet(scattered)
    live = spark.read.parquet(scattered)
    out = tempfile.mkdtemp(prefix="run-") + "/copy"
    layout.write_copy(layout.clustered(live, ["timestamp"], 4), out)
    copy = spark.read.parquet(out)
    assert same_rows(copy, live)
    ranges = _file_ranges(spark, out, "timestamp")
    assert len(ranges) <= 4
    probe = spark.read.parquet(out).agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    assert _files_touching(ranges, probe) <= 2
    assert _files_touching(_file_ranges(spark, scattered, "timestamp"), probe) == 4


def test_zorder_copy_keeps_rows_and_narrows_every_column(spark, data_root):
    gold = telemetry_reports.gold_batch(spark, f"{data_root}/sf0.01")
    scattered = tempfile.mkdtemp(prefix="run-") + "/scattered"
    gold.repartition(8).write.parquet(scattered)
    live = spark.read.parquet(scattered)
    out = tempfile.mkdtemp(prefix="run-") + "/copy"
    layout.write_copy(layout.zordered(live, ["start", "end", "deviceId"], 8), out)
    assert same_rows(spark.read.parquet(out), live)
    assert len(_file_ranges(spark, out, "start")) <= 8
    for col in ("start", "deviceId"):
        clustered = _file_ranges(spark, out, col)
        median = live.agg(F.percentile_approx(
            F.unix_micros(col) if col == "start" else F.col(col), 0.5)).first()[0]
        assert _files_touching(clustered, median) < _files_touching(_file_ranges(spark, scattered, col), median)


def test_zorder_key_interleaves_bits(spark):
    from sluice.functions.zorder import interleave
    df = spark.createDataFrame([(0b11, 0b00), (0b00, 0b11), (0b10, 0b01)], "a long, b long")
    keys = [r[0] for r in df.select(interleave([F.col("a"), F.col("b")], 2)).collect()]
    assert keys == [0b0101, 0b1010, 0b0110]


def test_file_inventory_counts_rows(spark, data_root):
    records = inputs.messages(spark, f"{data_root}/sf0.001")
    out = tempfile.mkdtemp(prefix="run-") + "/t"
    telemetry.parse_messages(records).select("seq_no", "payload").repartition(3).write.parquet(out)
    inv = layout.file_inventory(spark.read.parquet(out)).collect()
    assert sum(r["rows"] for r in inv) == records.count()
    assert all(r["bytes"] > 0 for r in inv) and len(inv) <= 3


def test_publish_copy_repoints_the_name(spark):
    from sluice.catalog import publish_copy
    root = tempfile.mkdtemp(prefix="run-")
    spark.range(3).write.parquet(f"{root}/v1")
    spark.range(5).write.parquet(f"{root}/v2")
    spark.sql("CREATE DATABASE IF NOT EXISTS layout_check")
    assert publish_copy(spark, "layout_check.copy", f"{root}/v1").count() == 3
    assert publish_copy(spark, "layout_check.copy", f"{root}/v2").count() == 5
    assert spark.read.parquet(f"{root}/v1").count() == 3  # the earlier copy stays where it was


def test_file_count_follows_the_stored_bytes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.range(20_000).write.parquet(f"{root}/small")
    spark.range(200_000).write.parquet(f"{root}/large")
    small, large = (layout.files_for(spark, f"{root}/{t}", target_bytes=20_000) for t in ("small", "large"))
    assert 1 <= small < large and layout.files_for(spark, f"{root}/large") == 1


def test_files_fit_the_task_that_sorts_them(spark):
    root = tempfile.mkdtemp(prefix="run-")
    noise = F.concat_ws("", *(F.sha2(F.concat("id", F.lit(f"/{i}")), 512) for i in range(16)))
    spark.range(80_000).select(noise.alias("noise")).write.parquet(f"{root}/large")  # about 90 MB when stored
    assert layout.files_for(spark, f"{root}/large") > 1


def test_rows_that_compress_well_still_fill_several_files(spark):
    root = tempfile.mkdtemp(prefix="run-")
    spark.range(0, 2_500_000, 1, 2).select(F.lit("the same in every row").alias("text")).write.parquet(f"{root}/alike")
    spark.range(0).write.parquet(f"{root}/empty")
    assert layout.files_for(spark, f"{root}/alike") == 3 and layout.files_for(spark, f"{root}/empty") == 1


def test_a_frequent_key_fills_several_files(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, F.col("id")).alias("at"), F.create_map("id", "id").alias("more"))
    sizes = layout.clustered(df, ["at"], 8).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count("at").alias("timed")).collect()
    assert len(sizes) == 8 and max(r.n for r in sizes) < 5_000
    assert sum(0 < r.timed < r.n for r in sizes) <= 1  # rows without a time sit together


def test_zorder_of_empty_constant_and_null_columns(spark):
    df = spark.range(100).select("id", F.lit(7).alias("same"), F.when(F.col("id") % 10 > 0, F.col("id")).alias("some"),
                                 F.lit(None).cast("timestamp").alias("none"))
    by = ["same", "some", "none"]
    assert same_rows(layout.zordered(df, by, 3), df)
    assert layout.zordered(df.limit(0), by, 3).count() == 0


def test_registering_again_moves_the_name(spark):
    from sluice.catalog import register_table
    root = tempfile.mkdtemp(prefix="run-")
    spark.sql("CREATE DATABASE IF NOT EXISTS layout_check")
    for n in (3, 5):
        spark.range(n).write.parquet(f"{root}/{n}")
        assert register_table(spark, "layout_check.moved", f"{root}/{n}").count() == n
