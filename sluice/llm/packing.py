"""Packing tokenised documents into fixed training windows with little padding."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Generator, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 1024
SEPARATOR = 0  # token id that ends every document
BATCH_PIECES = 2_000
HELD_TOKENS = 1 << 24  # a task packs so many tokens at a time

# How byte-level BPE splits a text into parts before merging inside each.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE = r"(?s).+"  # the whole text as one part
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class CapacityTree:
    """Open windows by free room: a segment tree over capacities 0 to ``size`` finds the tightest that fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.filled = [0] * (2 * self.leaves)  # open windows below each node
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``length``, or None."""
        node = length + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node *= 2
                if not self.filled[node]:
                    node += 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; pieces are placed in the order given, longest first."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int(np.searchsorted(-lengths, -size, side="right"))
    window[:full] = np.arange(full)
    tree, opened = CapacityTree(size), full
    for i, length in enumerate(lengths[full:].tolist(), full):
        found = tree.take(length)
        if found is None:
            found, opened = (opened, size), opened + 1
        window[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            tree.add(found[1] - length, found[0])
    return window, offset


@cache
def load_encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and their ranks, which are the token ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={})


def encode(text: str, ranks_path: str) -> list[int]:
    """Token ids of a text. Control strings are ordinary text.

    The split pattern goes back over white space, which exhausts its stack on very long runs. Such a run is one
    part but for its last character, which belongs to what follows it, so it is encoded on its own.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += load_encoding(ranks_path).encode_ordinary(text[start:run.start()])
        ids += load_encoding(ranks_path, WHOLE).encode_ordinary(text[run.start():end])
        start = end
    return ids + load_encoding(ranks_path).encode_ordinary(text[start:])


def tokenise(text: str | None, ranks_path: str) -> np.ndarray:
    """Token ids of a text and the separator; a null text is empty."""
    return np.array([*encode(text or "", ranks_path), SEPARATOR], dtype="<u4")


def pack_documents(docs: DataFrame, ranks_path: str, size: int = WINDOW, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Place the tokens of every document in sequences of at most ``size`` tokens, by best-fit decreasing.

    Returns a row per piece: ``id_col``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``tokens``, ``ids_crc32`` (of the tokens as little-endian 32-bit integers), ``sequence_id``
    and ``offset`` (where in its sequence it begins). Each sequence is filled from 0 without gaps. A null or empty text is a document of one token, the separator. Repeated and null ids are
    packed like any others.

    A document longer than a window is first cut into full windows; its rest and shorter documents are then
    placed from the longest down, each in the open window with the least room that still holds it. Pieces
    are dealt over the cluster, and each task packs those it gets, ``HELD_TOKENS`` tokens at a time: only the
    last windows of each lot stay part-filled.
    ``ranks_path`` must be readable under the same name on every executor.
    """
    name = f"`{id_col}`"
    texts = docs.select(F.col(name).alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, start long, length long, doc_tokens long, tokens array<int>"
    pieces = texts.mapInArrow(lambda batches: _cut(batches, ranks_path, size), columns)
    placed = pieces.repartition("id", "start").mapInArrow(
        lambda batches: _place(batches, size), f"{columns}, ids_crc32 long, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)


def _cut(batches: Iterable[pa.RecordBatch], ranks_path: str, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple[int, int, int, int]] = []
        tokens = []
        for i, text in enumerate(batch.column("text")):
            ids = tokenise(text.as_py(), ranks_path)
            tokens.append(ids.astype(np.int32))
            rows += [(i, start, min(size, len(ids) - start), len(ids)) for start in range(0, len(ids), size)]
        if rows:
            place, start, length, doc_tokens = np.array(rows, dtype=np.int64).T
            ends = np.append(0, np.cumsum(length)).astype(np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(place)), *map(pa.array, (start, length, doc_tokens)), pieces],
                ["id", "start", "length", "doc_tokens", "tokens"])


def _place(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    held, tokens = [], 0
    number = TaskContext.get().partitionId() << 40  # numbers of different tasks never meet
    for batch in batches:
        held.append(batch)
        tokens += len(batch.column("tokens").flatten())
        if tokens >= HELD_TOKENS:
            number = yield from _pack(pa.Table.from_batches(held), size, number)
            held, tokens = [], 0
    if tokens:
        yield from _pack(pa.Table.from_batches(held), size, number)


def _pack(table: pa.Table, size: int, number: int) -> Generator[pa.RecordBatch, None, int]:
    """Pack pieces into windows of their own, numbered from ``number`` on; returns the next free number."""
    table = table.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
    window, offset = best_fit_decreasing(table.column("length").to_numpy(), size)
    window += number
    sums = [zlib.crc32(piece.values.to_numpy().astype("<u4", copy=False)) for piece in table.column("tokens")]
    for name, values in (("ids_crc32", pa.array(sums, pa.int64())), ("sequence_id", window), ("offset", offset)):
        table = table.append_column(name, pa.array(values))
    yield from table.to_batches(max_chunksize=BATCH_PIECES)
    return int(window.max()) + 1
