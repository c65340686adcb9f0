"""Publishing stored tables in the session catalog.

Tables are external: the data stays at a path the caller chooses and the
catalog only records the name, schema and location. All statements are
idempotent, so a job can be rerun without failing on existing names.
Table names resolve case-insensitively.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.schemas import ddl
from sluice.session import shared_dir


def database_for(spark: SparkSession, source: str, prefix: str = "sluice") -> str:
    """A database named after a data source, created if missing, so that tables built
    from different sources never shadow one another. Its folder sits under the shared
    folder rather than the session's default warehouse, which may be machine-local."""
    name = f"{prefix}_{hashlib.sha1(source.encode()).hexdigest()[:10]}"
    location = f"{shared_dir(spark)}/sluice/catalog/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{_quote_path(location)}'")
    return name


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None) -> DataFrame:
    """Publish files at ``path`` as table ``name``, moving the name there if it exists; return the table.

    With ``schema`` the table is declared with those columns, so it can be
    created before a stream has written anything to ``path``.
    """
    columns = f"({ddl(schema)})" if schema is not None else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns} USING {fmt} LOCATION '{_quote_path(path)}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote_path(path)}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def ensure_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as external table ``name`` at ``path`` only if the catalog lacks the name.

    An existing table is returned unchanged.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    return spark.table(name)


def publish_copy(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Point table ``name`` at a freshly written copy, creating the name if needed.

    Readers of the name switch to the new files at once; the previous copy stays
    where it was until its owner removes it.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote_path(path)}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{_quote_path(path)}'")
    return spark.table(name)


def publish_partitions(spark: SparkSession, name: str, path: str, schema: T.StructType, column: str,
                       folders: dict[int | None, str]) -> None:
    """Point partitions of table ``name`` at the folders that hold them now, creating the table if needed.

    ``folders`` names the folder of each value of the whole-number partition ``column``. Other partitions keep
    their files. Readers see each partition as it was before or after, never in between.
    """
    if not folders:
        return
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}, `{column}` BIGINT) USING parquet "
              f"PARTITIONED BY (`{column}`) LOCATION '{_quote_path(path)}'")
    places = {f"PARTITION (`{column}`={'NULL' if value is None else value})": f"LOCATION '{_quote_path(folder)}'"
              for value, folder in folders.items()}
    known = spark.sql(f"SHOW PARTITIONS {name}").count()
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"{part} {at}" for part, at in places.items()))
    if known:
        for part, at in places.items():
            spark.sql(f"ALTER TABLE {name} {part} SET {at}")
    spark.catalog.refreshTable(name)
