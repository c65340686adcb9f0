"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components, merge_labels
from sluice.llm.groups import in_tiles, whole_groups
from sluice.session import cut_lineage

HASH_SEED = 42
BITS = 64
TILE_PRINTS = 1 << 16  # a larger bucket is searched tile by tile, in separate groups
LEAF = 16  # fingerprints in a leaf of the index, and nodes under an upper node
BLOCK = 1 << 20  # comparisons held in memory at once


def simhash_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and group those linked by fingerprints at most ``max_distance`` bits apart.

    Returns ``id_col``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the smallest id that
    can be reached over links, which is null if no document of the group has an id. A text with fewer than
    ``shingle_words`` words is one shingle; a null, empty or blank text has fingerprint zero, which links
    like any other. Rows with a repeated id are documents of their own.
    """
    return _grouped(docs, shingle_words, max_distance, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of ``simhash_duplicates``, with all its columns.

    The smallest id stays. Of several rows with that id, the text with the smallest hash stays, and of rows
    that repeat id and text any one. Documents without an id stay only if none of their group has one.
    """
    grouped = cut_lineage(_grouped(docs, shingle_words, max_distance, id_col, text_col)
                          .select("id", "mark", "group", "component_id"))
    is_first = F.col("id").eqNullSafe(F.col("component_id"))
    firsts = grouped.where(is_first)
    repeated = cut_lineage(firsts.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"),
                                                       F.min("mark").alias("mark")).where("n > 1"))
    others = (grouped.where(~is_first).select("id", "mark")
              .union(firsts.join(repeated.select("group"), "group", "left_semi").select("id", "mark")))

    marked = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").cast("long").alias("id"),
                         F.xxhash64(f"`{text_col}`").alias("mark"))

    def matching(rows: DataFrame, how: str) -> DataFrame:
        rows = rows.select(F.col("id").alias("other_id"), F.col("mark").alias("other_mark"))
        return marked.join(rows, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("mark") == F.col("other_mark")), how)

    kept = matching(others, "left_anti").select("row.*")
    if repeated.isEmpty():
        return kept
    return kept.union(matching(repeated, "left_semi").dropDuplicates(["id", "mark"]).select("row.*"))


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``print``, ``mark`` (hash of the text), ``group`` and ``component_id`` of every document.

    Equal fingerprints are first merged into one; a group is named by its smallest fingerprint.
    """
    text = F.col(f"`{text_col}`")
    marked = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    prints = cut_lineage(marked.mapInArrow(lambda batches: _fingerprints(batches, shingle_words),
                                           "id long, mark long, print long"))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("id").alias("lowest")))
    # Joins below are between stored tables, so that Spark can split the rows of a large group or a frequent text.
    components = cut_lineage(connected_components(_links(nodes, max_distance))
                             .withColumnsRenamed({"node": "print", "component": "group"}))
    smallest = cut_lineage(nodes.join(components, "print").groupBy("group").agg(F.min("lowest").alias("component_id")))
    known = nodes.join(components.join(smallest, "group"), "print", "left").select(
        "print", F.coalesce("group", "print").alias("group"),
        F.when(F.col("group").isNull(), F.col("lowest")).otherwise(F.col("component_id")).alias("component_id"))
    return prints.join(cut_lineage(known), "print")


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the XXH64 hashes of all word shingles: a bit is set if over half the hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                             dtype=np.uint64, count=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("mark"), pa.array(prints.view(np.int64))],
                                         ["id", "mark", "print"])


def band_masks(max_distance: int) -> list[int]:
    """Pairs of bands, as bit masks, of which two fingerprints within the distance agree on at least one.

    The bits are cut into ``max_distance + 2`` bands. Differing bits touch all but two bands at most.
    """
    bands = max_distance + 2
    edges = [BITS * i // bands for i in range(bands + 1)]
    return [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in pair) for pair in combinations(range(bands), 2)]


def _links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Spanning links, not all pairs, between the distinct values of ``print`` within the distance.

    Fingerprints are dealt by the bits of each pair of bands, and each bucket is searched with an index of
    its own (``linked_in_buckets``).
    """
    masks = np.array(band_masks(max_distance), dtype=np.uint64).view(np.int64).tolist()
    values = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    placed = in_tiles(nodes.select("print", F.explode(F.array(*values)).alias("key")), "key", "print", TILE_PRINTS)
    bucket = F.when(F.col("high") == 0, F.col("key")).otherwise(F.xxhash64("key", "low", "high"))
    dealt = placed.select("print", bucket.alias("bucket")).repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(lambda batches: _bucket_links(batches, max_distance), "a long, b long")


def _bucket_links(batches: Iterable[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "bucket"):
        bucket, prints = (table.column(c).to_numpy() for c in ("bucket", "print"))
        order, labels = linked_in_buckets(bucket, prints.view(np.uint64), max_distance)
        prints = prints[order]
        apart = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[apart]), pa.array(prints[labels[apart]])], ["a", "b"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence, in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def linked_in_buckets(bucket: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the fingerprints of each bucket: the order used, and each one's smallest linked position in it.

    The fingerprints of a bucket are sorted by Gray rank and cut into leaves; ``LEAF`` nodes make a node of
    the next level. A node keeps the bits that all fingerprints below it share. Two nodes that differ in more
    than ``max_distance`` shared bits have no link between them, so the search drops them with all below.
    It also drops two nodes whose fingerprints are all in one group already, which keeps large groups of
    near copies from being compared pair by pair.
    """
    order = np.lexsort((gray_rank(prints), bucket))
    prints, bucket = prints[order], bucket[order]
    labels = np.arange(len(prints))
    for lag in range(1, LEAF):  # most links join close neighbours in Gray order
        near = np.flatnonzero((bucket[lag:] == bucket[:-lag])
                              & (np.bitwise_count(prints[lag:] ^ prints[:-lag]) <= max_distance))
        labels = merge_labels(labels, near, near + lag)

    starts, owners, levels = np.arange(len(prints)), bucket, []
    while True:  # starts: where each node's children begin on the level below
        starts = _cut(owners)
        owners = owners[starts]
        levels.append(starts)
        if len(np.unique(owners)) == len(owners):
            break
    firsts = [levels[0]]
    for starts in levels[1:]:
        firsts.append(firsts[-1][starts])  # the first fingerprint below each node

    pairs = np.arange(len(levels[-1]))
    pairs = np.stack([pairs, pairs])
    for depth in range(len(levels) - 1, -1, -1):
        ones = np.bitwise_and.reduceat(prints, firsts[depth])
        zeros = np.bitwise_and.reduceat(~prints, firsts[depth])
        low, high = (f.reduceat(labels, firsts[depth]) for f in (np.minimum, np.maximum))
        i, j = pairs
        differing = np.bitwise_count((ones[i] & zeros[j]) | (zeros[i] & ones[j]))
        settled = (low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j])
        pairs = pairs[:, (differing <= max_distance) & ~settled]
        below = len(levels[depth - 1]) if depth else len(prints)
        ends = np.append(levels[depth][1:], below)
        if depth:
            pairs = np.concatenate([_children(part, levels[depth], ends) for part in _parts(pairs)], axis=1)
    for part in _parts(pairs):
        low, high = (f.reduceat(labels, levels[0]) for f in (np.minimum, np.maximum))
        i, j = part
        i, j = _children(part[:, ~((low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j]))], levels[0], ends)
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_distance
        labels = merge_labels(labels, i[near], j[near])
    return order, labels


def _cut(owners: np.ndarray) -> np.ndarray:
    """Starts of runs of at most ``LEAF`` neighbours with one owner."""
    new = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
    place = np.arange(len(owners)) - np.repeat(new, np.diff(np.append(new, len(owners))))
    return np.flatnonzero(place % LEAF == 0)


def _parts(pairs: np.ndarray) -> list[np.ndarray]:
    step = BLOCK // LEAF ** 2
    return [pairs[:, k:k + step] for k in range(0, max(1, pairs.shape[1]), step)]


def _children(pairs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All pairs of children of each pair of nodes, each unordered pair once."""
    i, j = pairs[:, :, None]
    one, two = np.divmod(np.arange(LEAF ** 2), LEAF)
    left, right = starts[i] + one, starts[j] + two
    real = (left < ends[i]) & (right < ends[j]) & ((i != j) | (left <= right))
    return np.stack([left[real], right[real]])
