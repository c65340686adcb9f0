"""Shared fixtures: a local Spark session, the test-data folder and result comparison."""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["sensor_messages", "audit_log_files", "devices", "sensor_types", "plants"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[4]").appName("sluice-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon_value(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted(((k, _canon_value(x)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_canon_value(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.FloatType):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return [tuple(_canon_value(v) for v in r) for r in df.select(*cols).collect()]


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two DataFrames hold the same multiset of rows."""
    return Counter(spark_rows(left)) == Counter(spark_rows(right))


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d')")
        elif t == "FLOAT":
            exprs.append(f"CAST({q} AS DOUBLE)")
        else:
            exprs.append(q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql}) AS q").fetchall()
    return names, [tuple(_canon_value(v) for v in r) for r in rows]


def _shape(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _floats(row: tuple) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple, rel: float = 1e-9) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(a, b))


def rows_match(got: list[tuple], expected: list[tuple]) -> tuple[list, list]:
    """Rows of ``expected`` with no partner in ``got`` and vice versa; exact on every field
    except doubles, which match within a relative tolerance (summation order differs)."""
    pending: dict[tuple, list[tuple]] = {}
    for row in got:
        pending.setdefault(_shape(row), []).append(_floats(row))
    missing = []
    for row in expected:
        candidates = pending.get(_shape(row), [])
        target = _floats(row)
        hit = next((i for i, c in enumerate(candidates) if _close(c, target)), None)
        if hit is None:
            missing.append(row)
        else:
            candidates.pop(hit)
    extra = [k for k, rest in pending.items() for _ in rest]
    return missing, extra


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> None:
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    if ordered:
        assert len(got) == len(expected)
        assert all(_shape(a) == _shape(b) and _close(_floats(a), _floats(b)) for a, b in zip(got, expected))
        return
    missing, extra = rows_match(got, expected)
    assert not missing and not extra, f"missing {missing[:5]} extra {extra[:5]}"
