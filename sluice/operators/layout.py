"""Table layout jobs: compaction, clustering, Z-ordering and file inventory.

Plain Parquet tables have no in-place OPTIMIZE, so clustering is a batch job
that writes a clustered copy to a new folder. Range-partitioning on the cluster
key and sorting within each partition gives files that each cover a narrow,
mostly disjoint key range, so Parquet row-group statistics let readers skip
most files for a filter on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.ml.feature import Bucketizer

from sluice.functions.zorder import as_long, interleave, quantile_splits

ZORDER_KEY = "_zorder_key"
TIE_KEY = "_tie_key"
# One task sorts the rows of a file in memory, where they take 10 to 20 times the room they do in Parquet.
TARGET_FILE_BYTES = 1 << 25
TARGET_FILE_ROWS = 1_000_000  # repetitive rows take next to no room in Parquet, but as much as others in memory


def files_for(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes``, or ``TARGET_FILE_ROWS`` if that is less, the table at ``path`` needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = spark.read.schema(T.StructType()).parquet(path).count()  # from the files' footers
    return max(1, -(-fs.getContentSummary(folder).getLength() // target_bytes), -(-rows // TARGET_FILE_ROWS))


def clustered(df: DataFrame, by: list[str], files: int) -> DataFrame:
    """``df`` in at most ``files`` partitions, range-clustered and sorted on ``by``; rows unchanged.

    Nulls sort first, so rows with a null key sit together in the first partitions. Rows with equal keys are
    told apart by a hash of their plain columns, so that a frequent key can fill several partitions.
    """
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields
             if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    tied = df.withColumn(TIE_KEY, F.xxhash64(*plain))
    return tied.repartitionByRange(files, *by, TIE_KEY).sortWithinPartitions(*by).drop(TIE_KEY)


def zorder_key(df: DataFrame, by: list[str], bits: int | None = None) -> DataFrame:
    """``df`` with a Morton key column over ``by``, built from equal-frequency buckets.

    Approximate quantiles give ``2**bits - 1`` cut points per column (a bounded,
    small result); a JVM-side bucketizer then assigns each value its bucket by
    binary search. A column with fewer distinct values than buckets has its bucket
    numbers stretched over the whole ``bits`` range, so its high bits still carry its
    order. Nulls, and all values of a column without a finite value, go to bucket 0.
    """
    bits = bits or min(10, 63 // len(by))
    n = 1 << bits
    kinds = {f.name: ("timestamp" if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else "number")
             for f in df.schema.fields}
    values = {c: f"_zv_{i}" for i, c in enumerate(by)}
    staged = df.withColumns({values[c]: as_long(F.col(c), kinds[c]).cast("double") for c in by})
    cuts = staged.approxQuantile(list(values.values()), [i / n for i in range(1, n)], 1 / (4 * n))
    buckets = []
    for c, points in zip(by, cuts):
        out, splits = f"{values[c]}_b", quantile_splits(points)
        if len(splits) < 3:
            buckets.append(F.lit(0).cast("long"))
            continue
        staged = Bucketizer(splits=splits, inputCol=values[c], outputCol=out,
                            handleInvalid="keep").transform(staged)
        stretched = F.floor(F.col(out) * F.lit(float(n) / (len(splits) - 1))).cast("long")
        buckets.append(F.when(F.col(values[c]).isNull(), 0).otherwise(F.least(stretched, F.lit(n - 1))))
    keyed = staged.withColumn(ZORDER_KEY, interleave(buckets, bits))
    return keyed.drop(*values.values(), *[f"{v}_b" for v in values.values()])


def zordered(df: DataFrame, by: list[str], files: int, bits: int | None = None) -> DataFrame:
    """``df`` clustered on several columns at once by a Z-order key; the key is dropped."""
    return clustered(zorder_key(df, by, bits), [ZORDER_KEY], files).drop(ZORDER_KEY)


def write_copy(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a clustered copy as Parquet, one file per non-empty partition.

    Timestamps are stored as 64-bit microseconds so that readers get usable
    min/max statistics for them.
    """
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.parquet.outputTimestampType")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        df.write.mode(mode).parquet(path)
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", previous)


def file_inventory(table: DataFrame) -> DataFrame:
    """The table's non-empty data files: full path, size in bytes and row count.

    Uses the file metadata column, so only files that hold rows appear, and
    metadata or checkpoint files are never listed.
    """
    return (table.select(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_size").alias("bytes"))
            .groupBy("file", "bytes").agg(F.count(F.lit(1)).alias("rows"))
            .select("file", F.col("bytes").cast("long"), "rows"))
