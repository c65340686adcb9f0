"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only after counting it; above ``max_rows`` it stays a
    shuffled join side, which the adaptive planner may still turn into a broadcast.

    Returns the DataFrame and whether it was marked.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of stored tables. A Parquet count reads only row-group metadata."""
    return {name: df.count() for name, df in frames.items()}
