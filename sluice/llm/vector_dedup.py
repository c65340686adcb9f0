"""Near-duplicate vectors by balanced binary codes, multi-index Hamming tables and an exact cosine check."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components, merge_labels
from sluice.llm.groups import in_tiles, whole_groups
from sluice.session import cut_lineage

SAMPLE_VECTORS = 8_000  # vectors the codes are learned from, at most
ROTATION_STEPS = 50
CODE_BITS = 64
BUCKET_ROWS = 256  # vectors that should share a key on average, so more vectors get longer keys
MAX_TABLES = 32  # shorter keys are taken when so many tables would not do
MIN_RECALL = 0.97  # of pairs at the least cosine, as measured on the sample
TILE_ROWS = 4096  # a larger bucket is compared tile by tile, in separate tasks
BLOCK_ROWS = 256
VALUE_BITS, TILE_BITS = 20, 17  # how a task's number is made up: table, key, and two tiles of its bucket


@dataclass(frozen=True)
class BinaryCode:
    """Learned code: a bit for the side of the mean on which a vector lies along each rotated axis."""

    mean: np.ndarray
    axes: np.ndarray

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(vectors), CODE_BITS), dtype=bool)
        bits[:, :self.axes.shape[1]] = (vectors - self.mean) @ self.axes > 0
        return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


def learn_code(sample: np.ndarray, steps: int = ROTATION_STEPS) -> BinaryCode:
    """Iterative quantisation: principal axes, then the rotation that brings the sample closest to its codes.

    Every step takes the nearest binary codes for the current rotation, then the best rotation for these
    codes, so the bits split the sample evenly and close vectors seldom fall on two sides.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:CODE_BITS].T
    projected = centred @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((axes.shape[1],) * 2))
    for _ in range(steps):
        codes = np.where(projected @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ projected)
        rotation = (left @ right).T
    return BinaryCode(mean, axes @ rotation)


@dataclass(frozen=True)
class HammingTables:
    """Tables that look a code up by some of its bits each; ``first`` is the number of the first table."""

    code: BinaryCode
    bits: np.ndarray
    first: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table, numbered through all tables."""
        values = _bits(self.code.encode(vectors))[:, self.bits] @ (1 << np.arange(self.bits.shape[1]))
        return (np.arange(len(self.bits)) + self.first << VALUE_BITS) + values


def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.view(np.uint8).reshape(len(codes), -1), axis=1, bitorder="little").astype(np.int64)


def choose_tables(code: BinaryCode, sample: np.ndarray, rows: int, min_cosine: float, first: int) -> HammingTables:
    """As many tables as it takes to find close pairs among ``rows`` vectors.

    Each vector of the sample gets a made-up neighbour at exactly ``min_cosine``, and tables on bits drawn at
    random are added until ``MIN_RECALL`` of these pairs share a key in one. Vectors that share a direction lie
    closer together once it is taken off, so they need more tables.
    """
    rng = np.random.default_rng(1)
    aside = rng.standard_normal(sample.shape)
    aside = _unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample) if sample.shape[1] > 1 else sample
    beside = min_cosine * sample + np.sqrt(max(0.0, 1 - min_cosine ** 2)) * aside
    differ = _bits(code.encode(sample)) != _bits(code.encode(beside))
    used = code.axes.shape[1]
    for width in range(min(used, VALUE_BITS, max(1, round(np.log2(rows / BUCKET_ROWS)))), 0, -1):
        chosen, missed = [], np.ones(len(sample), dtype=bool)
        while missed.mean() > 1 - MIN_RECALL and len(chosen) < MAX_TABLES:
            chosen.append(rng.choice(used, width, replace=False))
            missed &= differ[:, chosen[-1]].any(axis=1)
        if missed.mean() <= 1 - MIN_RECALL:
            break
    return HammingTables(code, np.array(chosen), first)


def vector_duplicates(vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id",
                      vector_col: str = "embedding", sample: int = SAMPLE_VECTORS) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``min_cosine``.

    Returns a row per input row: ``id_col``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable over links, itself included) and ``kept`` (whether that is its own id). Vectors
    that are null or zero or hold a null or non-finite component link with nothing, and neither do vectors of
    different lengths. Rows with a null id never link. No pair below ``min_cosine`` is linked; a pair above it is
    missed only if its codes differ in every table.

    Equal vectors are merged first and counted as links of each other. Each length has a code of its own, learned
    from at most ``sample`` distinct vectors; a length whose vectors make one bucket needs none. Tasks count the links of a bucket's vectors and return a spanning set of
    links, never all pairs; a pair that meets in several tables counts in the first.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("id").isNotNull() & F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False))
    marks = F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))  # 128 bits stand for a vector
    marked = rows.withColumn("mark", F.when(usable, marks))
    merged = cut_lineage(marked.where(F.col("mark").isNotNull()).groupBy("mark").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")))
    tables: dict[int, HammingTables] = {}
    many = merged.groupBy(F.size("vector").alias("size")).count().where(F.col("count") > BUCKET_ROWS).orderBy("size")
    for size, count in many.collect():  # one row for every BUCKET_ROWS vectors at most
        alike = merged.where(F.size("vector") == size).orderBy(F.xxhash64("node"), "node").limit(sample)
        chosen = _unit(np.stack(alike.select("vector").toPandas()["vector"].to_numpy()))
        first = 1 + sum(len(t.bits) for t in tables.values())
        tables[size] = choose_tables(learn_code(chosen), chosen, count, min_cosine, first)
    links = cut_lineage(_links(merged, tables, min_cosine))
    components = connected_components(links.select("node", "fellow"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (merged.select("mark", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
             .select("mark", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = marked.select("id", "mark").join(found, "mark", "left")
    return _named(linked.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                                F.coalesce("component_id", "id").alias("component_id")), id_col)


def _named(found: DataFrame, id_col: str) -> DataFrame:
    return found.select(F.col("id").alias(id_col), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def _links(merged: DataFrame, tables: dict[int, HammingTables], min_cosine: float) -> DataFrame:
    """Per bucket and vector: ``links`` counted there, and the smallest ``fellow`` of its group there."""
    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                # Without tables, all vectors of a length share a key, which is the length.
                keys = (tables[size].keys(_unit(_matrix(part.column("vector")))) if size in tables
                        else np.full((part.num_rows, 1), size))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(keys.tolist(), pa.list_(pa.int64()))],
                                                 ["node", "copies", "vector", "keys"])

    coded = cut_lineage(merged.select("node", "copies", "vector").mapInArrow(
        keyed, "node long, copies long, vector array<double>, keys array<long>"))
    placed = in_tiles(coded.select("*", F.explode("keys").alias("key")), "key", "node", TILE_ROWS)
    task = F.shiftleft("key", 2 * TILE_BITS) + F.shiftleft("low", TILE_BITS) + F.col("high")
    dealt = (placed.select(task.alias("task"), "tile", "node", "copies", "vector", "keys")
             .repartition("task").sortWithinPartitions("task"))
    return dealt.mapInArrow(lambda batches: _count(batches, min_cosine), "node long, links long, fellow long")


def _count(batches: Iterable[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "task"):
        task = table.column("task").to_numpy()
        starts = np.flatnonzero(np.append(True, task[1:] != task[:-1]))
        node, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
        links, fellow = np.zeros(len(node), np.int64), node.copy()
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(task)]):
            if end - start == 1:
                continue
            at, part = slice(start, end), table.slice(start, end - start)
            vectors, keys = _unit(_matrix(part.column("vector"))), _matrix(part.column("keys"))
            low, high = (int(task[start]) >> shift & (1 << TILE_BITS) - 1 for shift in (TILE_BITS, 0))
            earlier = int(np.flatnonzero(keys[0] == task[start] >> 2 * TILE_BITS)[0])
            links[at], labels = _count_bucket(vectors, keys[:, :earlier], copies[at], tile[at] if low != high else None,
                                              min_cosine)
            fellow[at] = node[at][labels]
        some = np.flatnonzero((links > 0) | (fellow != node))
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, links, fellow)],
                                         ["node", "links", "fellow"])


def _count_bucket(vectors: np.ndarray, earlier_keys: np.ndarray, copies: np.ndarray, tile: np.ndarray | None,
                  min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier table has, and groups; with ``tile``, only between two tiles."""
    links, labels = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for begin in range(0, len(vectors), BLOCK_ROWS):
        i, j = np.nonzero(vectors[begin:begin + BLOCK_ROWS] @ vectors.T >= min_cosine)
        i += begin
        new = (i != j) & (earlier_keys[i] != earlier_keys[j]).all(axis=1)
        if tile is not None:
            new &= tile[i] != tile[j]
        i, j = i[new], j[new]
        links += np.bincount(i, weights=copies[j], minlength=len(vectors)).astype(np.int64)
        labels = merge_labels(labels, i, j)
    return links, labels
