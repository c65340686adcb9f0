"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

LAST_EDGES = 10_000  # so few edges left are merged by one task at once


def connected_components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """Component of every linked node: (``node``, ``component``), the component being its smallest node.

    ``edges`` holds pairs of LONG ids in its first two columns, in any order; loops, repeated pairs and
    pairs with a null are ignored, and a node without an edge has no row.

    Each round, every node joins the neighbour that ranks lowest in a random order drawn for that round,
    and the edges move to the nodes joined. Long chains and stars alike shrink by a constant factor a
    round, so the number of rounds grows with the logarithm of the longest chain. The last ``last_edges`` edges
    at most take one task and no more rounds, since each round's plans cost Spark's driver memory and time however
    few edges it has. Nothing but the count of remaining edges reaches Spark's driver.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    live = cut_lineage(_tidy(edges.select(a.cast("long").alias("a"), b.cast("long").alias("b"))))
    rounds: list[DataFrame] = []
    while left_over := live.count():
        if left_over <= last_edges:
            rounds.append(cut_lineage(live.coalesce(1).mapInArrow(_merge_edges, "node long, component long")))
            break
        salt = F.lit(len(rounds))
        both = live.union(live.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", salt).alias("rank"), "b")).alias("low"))
        joined = F.when(F.col("low.rank") < F.xxhash64("a", salt), F.col("low.b")).otherwise(F.col("a"))
        step = cut_lineage(lowest.select(F.col("a").alias("node"), joined.alias("component")))
        rounds.append(step)
        left = step.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        right = step.select(F.col("node").alias("b"), F.col("component").alias("to_b"))
        moved = live.join(left, "a").join(right, "b")
        live = cut_lineage(_tidy(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))))
    if not rounds:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("last"))
        found = (rounds.pop().join(later, "component", "left")
                 .select("node", F.coalesce("last", "component").alias("component")))
    found = cut_lineage(found)
    # Stored first, so that Spark can split a large component in the join.
    smallest = cut_lineage(found.groupBy("component").agg(F.min(F.least("node", "component")).alias("smallest")))
    return found.join(smallest, "component").select("node", F.col("smallest").alias("component"))


def _tidy(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _merge_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all edges that one task gets."""
    ends = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches if batch.num_rows]
    if ends:
        nodes, at = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        left, right = at.reshape(2, -1)
        labels = merge_labels(np.arange(len(nodes)), left, right)
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels])], ["node", "component"])


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows inside one task; ``labels`` holds each row's smallest known fellow."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (shorter := labels[labels]).tobytes() != labels.tobytes():
            labels = shorter
