"""Comparing the rows of a group with each other: large groups are split, complete ones read inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_tiles(rows: DataFrame, key: str, member: str, tile_rows: int) -> DataFrame:
    """Split groups of over ``tile_rows`` rows, so that no task gets a whole one and all pairs still meet.

    The rows of a large group are dealt to tiles by a hash of ``member``, and each pair of tiles makes a
    smaller group: adds ``tile``, and the pair as ``low`` and ``high``. Other groups have the one tile 0.
    The broadcast table has a row for each large group, so at most one for ``tile_rows`` input rows.
    """
    large = (rows.groupBy(key).count().where(F.col("count") > tile_rows)
             .select(key, F.ceil(F.col("count") / tile_rows).alias("tiles")))
    tiles = F.coalesce("tiles", F.lit(1).cast("long"))
    tiled = (rows.join(F.broadcast(large), key, "left").withColumn("tile", F.pmod(F.xxhash64(member), tiles))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other")))
    return (tiled.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
            .drop("tiles", "other"))


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches sorted by ``key`` so that every table yielded holds complete groups only.

    A task keeps one table and the group that is still open, never its whole partition.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
