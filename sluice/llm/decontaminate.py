"""Finding benchmark passages in documents by winnowing.

Of every window of ten words, the least hash of its five-word grams is its fingerprint. Equal windows have
equal fingerprints, so no shared passage of ten words or more can be missed, and the fingerprint changes only
every few words. Documents look theirs up among the benchmark's; each hit is then extended to all windows that
it stands for, which are compared whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import cut_lineage

WINDOW = 10
GRAM = 5
PIECE_WORDS = 4096  # a longer item is cut into pieces that overlap by all but one word of a window
BLOCK_WORDS = 2_000_000  # words of the benchmark that a task holds at a time
KNOWN_WORDS = 1_000_000
SLICE = 1 << 20  # characters of a text that are split into words at a time

# Runs of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

FOUND = pa.schema([("text", pa.string()), ("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                   ("items", pa.list_(pa.string()))])
FOUND_DDL = "text string, n_words long, spans array<array<long>>, items array<string>"


def lower(word: str) -> str:
    """The word with A to Z in lower case, and other letters as they are."""
    return word.lower() if word.isascii() else word.translate(CAPITALS)


def word_lists(text: str) -> Iterator[list[str]]:
    """The words of a text, as written, in lists of bounded size."""
    start = 0
    while start < len(text):
        cut = WORD.match(text, start + SLICE - 1)  # go on to the end of a word that would be cut
        end = cut.end() if cut else start + SLICE
        yield WORD.findall(text, start, end)
        start = end


class WordNumbers(dict):
    """The benchmark's words in lower case, numbered from 1. Any other word is 0, so it never matches."""

    def __init__(self, words: Iterable[str]):
        super().__init__((word, i) for i, word in enumerate(dict.fromkeys(words), 1))
        self.own = len(self)

    def __missing__(self, word: str) -> int:
        if len(self) > self.own + KNOWN_WORDS:  # forget the spellings met in documents
            for seen in list(self)[self.own:]:
                del self[seen]
        self[word] = self.get(lower(word), 0)
        return self[word]

    def read(self, text: str) -> np.ndarray:
        parts = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in word_lists(text)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def fingerprints(numbers: np.ndarray, window: int) -> np.ndarray:
    """For each window of a text, the least hash of the grams in it."""
    gram, words = min(GRAM, window), numbers.astype(np.uint64)
    hashes = np.zeros(len(words) - gram + 1, np.uint64)
    for i in range(gram):
        hashes = (hashes ^ words[i:i + len(hashes)]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    least = hashes[:len(words) - window + 1].copy()
    for i in range(1, window - gram + 1):
        np.minimum(least, hashes[i:i + len(least)], out=least)
    return least


def windows_at(numbers: np.ndarray, starts: np.ndarray, window: int) -> list[bytes]:
    """The windows beginning at ``starts``, as keys for exact comparison."""
    chosen = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(numbers, window)[starts])
    return chosen.view(np.dtype((np.void, window * numbers.itemsize))).ravel().tolist()


class WindowIndex:
    """The windows of one length in a block of the benchmark, with the items that hold each."""

    def __init__(self, window: int, items: list[tuple[str, np.ndarray]]):
        self.window = window
        self.prints = np.unique(np.concatenate([fingerprints(numbers, window) for _, numbers in items]))
        self.items: dict[bytes, set[str]] = defaultdict(set)
        for item, numbers in items:
            for key in windows_at(numbers, np.arange(len(numbers) - window + 1), window):
                self.items[key].add(item)

    def find(self, numbers: np.ndarray) -> list[tuple[int, set[str]]]:
        """Where windows of the benchmark begin in a text, and the items that hold them."""
        if len(numbers) < self.window:
            return []
        prints = fingerprints(numbers, self.window)
        starts = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
        changed = prints[starts]
        known = self.prints[np.searchsorted(self.prints[:-1], changed)] == changed
        if not known.any():
            return []
        extended = np.flatnonzero(np.repeat(known, np.diff(np.append(starts, len(prints)))))
        found = zip(extended.tolist(), windows_at(numbers, extended, self.window))
        return [(at, self.items[key]) for at, key in found if key in self.items]


class Block:
    """What a task needs to know of one block of the benchmark: pieces of items, as words in lower case."""

    def __init__(self, pieces: list[tuple[str, list[str]]]):
        self.numbers = WordNumbers(word for _, words in pieces for word in words)
        by_window = defaultdict(list)
        for item, words in pieces:
            numbered = np.array([self.numbers[w] for w in words], np.int32)
            by_window[min(len(words), WINDOW)].append((item, numbered))
        self.indexes = [WindowIndex(window, items) for window, items in by_window.items()]

    def search(self, text: str | None, spans: list[list[int]], items: list[str]) -> tuple[int, list, list[str]]:
        """Number of words in a text, and the ``spans`` and ``items`` found before with those of this block."""
        numbers = self.numbers.read(text or "")
        found = [(at, index.window, owners) for index in self.indexes for at, owners in index.find(numbers)]
        if found:
            merged: list[list[int]] = []
            for start, end in sorted([*spans, *([at, at + window] for at, window, _ in found)]):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            spans, items = merged, sorted(set(items).union(*(owners for *_, owners in found)))
        return len(numbers), spans, items


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Benchmark items cut into pieces that together hold all their windows."""
    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
            words = [lower(word) for part in word_lists(text) for word in part]
            cuts = range(0, max(len(words) - WINDOW + 1, 1), PIECE_WORDS) if words else ()
            pieces = [words[i:i + PIECE_WORDS + WINDOW - 1] for i in cuts]
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()),
                                              pa.array(pieces, pa.list_(pa.string()))], names=["item", "words"])


def _search(batches: Iterable[pa.RecordBatch], block: Broadcast, last: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans, items = (batch.column(c).to_pylist() for c in ("text", "spans", "items"))
        found = [block.value.search(*row) for row in zip(texts, spans, items)]
        columns = [[None] * len(texts) if last else texts, *zip(*found)] if found else [[]] * 4
        kept = [c for c in batch.schema.names if c not in FOUND.names]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, columns, FOUND.types)],
                                         names=[*kept, *FOUND.names])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The passages that each document (``doc_id``, ``text``) shares with a benchmark (``item_id``, ``text``).

    Returns for every document row its ``doc_id``; ``n_words``; ``spans``, the stretches of its words (first, and last
    plus one) that lie in windows of ten words which some item also has; and ``items``, the ids of those items as
    text. An item of fewer than ten words counts where all of it occurs. Case is ignored for A to Z.

    A null or empty text has no words. Repeated documents each get a row; items with one id are one item, and those
    without an id are one named by an empty text. An empty benchmark finds nothing. Other columns are ignored.

    Documents are never shuffled. Tasks hold the benchmark in blocks of about ``block_words`` words, and a larger
    one takes a pass over the documents for each block.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    pieces = items.mapInArrow(_pieces, "item string, words array<string>")
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    found = documents.select("doc_id", "text", F.array().cast("array<array<long>>").alias("spans"),
                             F.array().cast("array<string>").alias("items"))
    key = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
    for i in range(blocks):
        known = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == i).collect()
        block = documents.sparkSession.sparkContext.broadcast(Block([(r.item, r.words) for r in known]))
        found = found.mapInArrow(partial(_search, block=block, last=i == blocks - 1), key + FOUND_DDL)
        if i < blocks - 1:
            found = cut_lineage(found)
    return found.drop("text")
