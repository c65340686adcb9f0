"""Prefix trie of conversations, built from z-fast tries.

Each task inserts its conversations, batch by batch, into a compacted trie of its own and then expands the
edges to one row per node. So a first turn that many conversations share is combined before any shuffle.
The rows are merged by a digest of the turns that lead to the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

ROOT = b""
TRIE_TURNS = 200_000
IDS_PER_PIECE = 1024

PARTS = pa.schema([("id", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("above", pa.list_(pa.binary())),
                   ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.list_(pa.int64()))])

PARTS_DDL = "id binary, depth long, size long, above array<binary>, n_convs long, conv_id long, ends array<long>"


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the greatest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(slots=True, eq=False)
class Node:
    """A compacted node: what lies below depth ``top`` and down to ``depth`` on a path that runs through it."""

    path: list[bytes]
    sizes: list[int]
    top: int
    depth: int
    ends: list[int | None] = field(default_factory=list)

    def on(self, path: list[bytes]) -> bool:
        """Whether the path runs through the whole node."""
        return self.depth < len(path) and path[self.depth] == self.path[self.depth]


class ZFastTrie:
    """A compacted trie that finds nodes by hashing, in steps that grow with the logarithm of a path's length.

    A path lists the digests of a conversation's first 0, 1, 2, ... turns. ``handles`` knows each node by the
    digest at the two-fattest depth of its edge, ``names`` by the digest of the first turn on its edge.
    """

    def __init__(self):
        self.root = Node([ROOT], [0], 0, 0)
        self.handles: dict[bytes, Node] = {}
        self.names: dict[bytes, Node] = {}

    def exit_node(self, path: list[bytes]) -> Node:
        """The deepest node that the path runs through, by fat binary search over the depths."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.on(path):
                node, low = found, found.depth
            else:
                high = found.top
        return node

    def insert(self, path: list[bytes], sizes: list[int], member: int | None) -> None:
        """Add a conversation by its path, the size of the text at each depth, and its id."""
        node = self.exit_node(path)
        if node.depth + 1 < len(path) and (below := self.names.get(path[node.depth + 1])):
            node = self._split(below, path)
        if node.depth + 1 < len(path):
            node = self._hang(Node(path, sizes, node.depth, len(path) - 1))
        node.ends.append(member)

    def _split(self, node: Node, path: list[bytes]) -> Node:
        """Cut a node's edge where the path leaves it; returns the new upper part."""
        low, high = node.top + 1, min(node.depth, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        del self.handles[node.path[two_fattest(node.top, node.depth)]]
        upper = Node(node.path, node.sizes, node.top, low)
        node.top = low
        self._hang(node)
        return self._hang(upper)

    def _hang(self, node: Node) -> Node:
        self.names[node.path[node.top + 1]] = node
        self.handles[node.path[two_fattest(node.top, node.depth)]] = node
        return node

    def expand(self) -> Iterator[tuple]:
        """One row for every turn on every edge, as in ``PARTS``, and one for the root."""
        nodes = [*sorted(self.names.values(), key=attrgetter("depth"), reverse=True), self.root]
        by_end = {node.path[node.depth]: node for node in nodes}
        count = {id(node): len(node.ends) for node in nodes}
        least = {id(node): min((m for m in node.ends if m is not None), default=None) for node in nodes}
        for node in nodes:
            n, first = count[id(node)], least[id(node)]
            if node is not self.root:
                parent = id(by_end[node.path[node.top]])
                count[parent] += n
                least[parent] = min((m for m in (least[parent], first) if m is not None), default=None)
            for depth in range(node.top + (node is not self.root), node.depth + 1):
                above = [node.path[depth - (1 << k)] for k in range(depth.bit_length())]
                ends = node.ends if depth == node.depth else []
                yield node.path[depth], depth, node.sizes[depth], above, n, first, ends


def trie_parts(batches: Iterable[pa.RecordBatch], trie_turns: int) -> Iterator[pa.RecordBatch]:
    """Expanded tries of one task's conversations, given as ``conv_id`` and the ``digests`` and ``sizes`` of turns.

    A trie is expanded once over ``trie_turns`` turns have gone into it, and another is started.
    """
    trie, turns = ZFastTrie(), 0

    def rows(done: ZFastTrie) -> Iterator[pa.RecordBatch]:
        columns = [list(column) for column in zip(*done.expand())]
        table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS)], schema=PARTS)
        yield from table.to_batches(max_chunksize=10_000)

    for batch in batches:
        for member, digests, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digests", "sizes"))):
            path = [ROOT]
            for digest in digests:
                path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
            trie.insert(path, [0, *sizes], member)
            turns += len(path)
        if turns > trie_turns:
            yield from rows(trie)
            trie, turns = ZFastTrie(), 0
    if turns:  # no conversations, no root
        yield from rows(trie)


def turn_lists(rows: DataFrame) -> DataFrame:
    """Every conversation of a table with a row per turn: ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    Turns are sorted by number, those without one first, then by role and text. A null role or text is empty.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))
    turns = F.transform("said", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return grouped.select("conv_id", turns.alias("turns"))


def conversation_trie(conversations: DataFrame, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """All nodes of the trie of ``conversations``, which hold ``conv_id`` and the array ``turns`` (``role``, ``text``).

    A node stands for the first ``depth`` turns of its members; the root, for none. Returns for each: ``conv_id``, its
    smallest member; ``depth``; ``parent_conv_id``, null for the root; ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the childless nodes at or below it; ``saved_tokens``, the characters that sharing saves at or below
    it; and ``ends_sha256``, the SHA-256 of the ids of members that end there, ascending and joined by commas.

    A null list is one without turns, and a null role or text is empty. Repeated rows and ids count each time; a null
    id counts as a member but is named nowhere. An empty table has no nodes; other columns are ignored. A conversation
    must fit in one row.
    """
    def text(turn: Column, part: str) -> Column:
        return F.coalesce(turn[part], F.lit(""))

    def digest(turn: Column) -> Column:  # the length keeps role and text apart
        role = text(turn, "role")
        return F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text(turn, "text"))))

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    sizes = F.transform(turns, lambda t: F.length(text(t, "text")).cast("long"))
    hashed = conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                  F.transform(turns, digest).alias("digests"), sizes.alias("sizes"))
    parts = cut_lineage(hashed.mapInArrow(partial(trie_parts, trie_turns=trie_turns), PARTS_DDL))
    node = F.struct("depth", "size", "above").alias("node")
    nodes = (parts.groupBy("id").agg(F.max(node).alias("node"), F.sum("n_convs").alias("n_convs"),
                                     F.min("conv_id").alias("conv_id")))
    nodes = nodes.select("id", F.struct("node.*", "n_convs", "conv_id").alias("node"))
    counted = _send_up(nodes, 0, n_children=(F.lit(0), F.lit(1)))
    leaves, saved = (F.col("n_children") == 0).cast("long"), (F.col("node.n_convs") - 1) * F.col("node.size")
    summed = counted.select("id", F.struct("node.*", "n_children").alias("node"), leaves.alias("n_leaves"),
                            saved.alias("saved_tokens"))
    # After step k a node has the sums of all nodes less than 2 ** (k + 1) below it.
    for k in range((parts.agg(F.max("depth")).first()[0] or 0).bit_length()):
        summed = _send_up(summed, k, n_leaves=(F.col("n_leaves"),) * 2, saved_tokens=(F.col("saved_tokens"),) * 2)
    # Stored, so that Spark can split the children of a busy node in the join.
    summed = cut_lineage(summed.select("id", "node.*", "n_leaves", "saved_tokens"))
    parents = summed.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return (summed.join(parents, F.get("above", F.lit(0)) == F.col("parent"), "left")
            .join(_digests_of_ends(parts), "id", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))


def _send_up(nodes: DataFrame, k: int, **sums: tuple[Column, Column]) -> DataFrame:
    """Add to each node what the nodes 2 ** k below it send: per sum, the value a node keeps and the one it sends."""
    def row(id: Column, node: Column, side: int) -> Column:
        return F.struct(node.alias("node"), id.alias("id"), *(pair[side].cast("long").alias(c) for c, pair in sums.items()))

    kept = row(F.col("id"), F.col("node"), 0)
    sent = row(F.get("node.above", F.lit(k)), F.lit(None).cast(nodes.schema["node"].dataType), 1)
    both = nodes.select(F.explode(F.array(kept, sent)).alias("x")).select("x.*").where(F.col("id").isNotNull())
    return both.groupBy("id").agg(F.max("node").alias("node"), *(F.sum(c).alias(c) for c in sums))


def _digests_of_ends(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node. No more than a piece of a node's ids is ever held at once."""
    ends = parts.select("id", F.explode("ends").alias("end")).where(F.col("end").isNotNull())
    piece = F.floor(F.col("end") / IDS_PER_PIECE).alias("piece")
    joined = F.array_join(F.sort_array(F.collect_list("end")).cast("array<string>"), ",")
    return (ends.groupBy("id", piece).agg(joined.alias("ids")).repartition("id").sortWithinPartitions("id", "piece")
            .mapInArrow(_hash_sorted, "id binary, ends_sha256 string"))


def _hash_sorted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield _named(done)
    if digest:
        yield _named([(current, digest.hexdigest())])


def _named(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.binary(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, names=["id", "ends_sha256"])
