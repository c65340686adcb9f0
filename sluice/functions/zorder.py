"""Z-order (Morton) key over several columns.

Each column is mapped to a ``bits``-wide bucket number, then the bucket bits
are interleaved so that rows close in every column get close keys. Sorting and
range-partitioning on the key clusters a table on all the columns at once,
which lets Parquet min/max statistics skip files for a filter on any of them.
Buckets are equal-frequency (cut at approximate quantiles), so a few outlying
values, such as readings from a clock that was reset, do not squash the bulk of
a column into one bucket.
"""

from __future__ import annotations

from math import isfinite

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_long(c: Column, kind: str) -> Column:
    """Orderable 64-bit view of a timestamp or numeric column."""
    return F.unix_micros(c) if kind == "timestamp" else c.cast("long")


def quantile_splits(cuts: list[float] | None) -> list[float]:
    """Bucket edges for a bucketizer: the distinct cut points between -inf and +inf."""
    inner = sorted({float(c) for c in (cuts or []) if c is not None and isfinite(c)})
    return [float("-inf")] + inner + [float("inf")]


def interleave(buckets: list[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket column into one BIGINT key."""
    k = len(buckets)
    if k * bits > 63:
        raise ValueError(f"{k} columns of {bits} bits do not fit in 63 bits")
    terms = []
    for bit in range(bits):
        for i, b in enumerate(buckets):
            terms.append(F.shiftleft(F.shiftright(b, bit).bitwiseAND(F.lit(1)), bit * k + i))
    key = terms[0]
    for t in terms[1:]:
        key = key.bitwiseOR(t)
    return key
