"""SentencePiece encoding with merge dropout: repeatable, varied segmentations that decode to the same text."""

from __future__ import annotations

import heapq
import itertools
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the model's pieces
SHORT_UNIT = 9  # what becomes of units up to this length is kept for their next occurrences
LONG_UNIT = 48  # longer units are merged one by one
BATCH_UNITS = 20_000
NO_PIECE = -3  # no piece begins at this character
CHUNK_CHARS = 4_000_000
MAX_BRANCHES = 500_000  # kept from one call to the next
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))  # mixing constants


# Whether merges are skipped, from the numbers of their units and their places.
Dropped = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_place(begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One number, never 0, for the merge of [begin, middle) and [middle, end) in a unit."""
    return (begin << 42 | middle << 21 | end).astype(np.uint64)


def split_units(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct units of all texts, the number of each unit in turn, and how many units each text has.

    A unit is a word with the spaces before it, or the spaces at a text's end; no piece goes on after a word, so
    merges stay inside units. A space is put before every text that is not empty, as the model does.
    """
    whole = [(" " + t).encode() if t else b"" for t in texts]
    text_ends = np.cumsum([len(t) for t in whole], dtype=np.int64)
    data = b"".join(whole)
    is_space = np.frombuffer(data, dtype=np.uint8) == ord(" ")
    begins = is_space.copy()
    begins[1:] &= ~is_space[:-1]
    begins[(text_ends - [len(t) for t in whole])[[len(t) > 0 for t in whole]]] = True
    starts = np.flatnonzero(begins)
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    found = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
    until = np.searchsorted(starts, text_ends)
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy().astype(np.int64), np.diff(until, prepend=0)


class DropoutEncoder:
    """Merge-type encoder over a SentencePiece BPE model with byte fallback.

    The agenda holds neighbouring pieces whose union is a piece; the best score merges first, the leftmost
    of equals. A candidate is skipped for good if a hash of the text's key, of the unit's place in the text and
    of the places where its two parts begin and end falls under ``dropout``; merges beside it can bring new
    candidates over the same text.
    """

    def __init__(self, model_path: str, dropout: float):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.scores = np.array([*(model.get_score(i) for i in ids), -np.inf])  # the last is for no piece
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.known = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                      for i, p in enumerate(self.pieces)]
        self.limit = np.uint64(min(int(dropout * 2.0 ** 64), 2 ** 64 - 1))
        self.chars = np.full(0x110000, -2, dtype=np.int32)
        for piece, i in self.known.items():
            if len(piece) == 1:
                self.chars[ord(" " if piece == SPACE else piece)] = i
        self.chars[ord(SPACE)] = -2  # the mark itself in a text is written as bytes, so that it comes back
        self.branches = Branches(self)

    @cached_property
    def unions(self) -> dict[int, int]:
        """Id of the piece that two pieces make, by the ids of both in one number."""
        unions = {}
        for piece, union in self.known.items():
            for cut in range(1, len(piece)):
                left, right = self.known.get(piece[:cut]), self.known.get(piece[cut:])
                if left is not None and right is not None:
                    unions[left << 32 | right] = union
        return unions

    @cached_property
    def pairs(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Open-addressed hash table with the unions of pairs, and the bits to shift hashes by.

        It is two to four times as large as its content, so that it stays in the processor's cache.
        """
        bits = (4 * len(self.unions) + 1).bit_length()
        keys, values = np.full(1 << bits, -1, dtype=np.int64), np.full(1 << bits, -1, dtype=np.int32)
        for key, union in self.unions.items():
            slot = key * int(ODD[0]) % 2 ** 64 >> 64 - bits
            while keys[slot] >= 0:
                slot = (slot + 1) % len(keys)
            keys[slot], values[slot] = key, union
        return keys, values, 64 - bits

    def union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of the piece that two pieces make, or -1."""
        keys, values, shift = self.pairs
        shape, real = left.shape, ((left >= 0) & (right >= 0)).ravel()
        key = (left.astype(np.int64) << 32 | right).ravel()[real]
        slot = (key.view(np.uint64) * ODD[0] >> np.uint64(shift)).astype(np.int64)
        found, there = values[slot], keys[slot]
        found[there != key] = -1
        searching = np.flatnonzero((there != key) & (there >= 0))
        while len(searching):
            slot[searching] = (slot[searching] + 1) % len(keys)
            there = keys[slot[searching]]
            hit = there == key[searching]
            found[searching[hit]] = values[slot[searching[hit]]]
            searching = searching[~hit & (there >= 0)]
        result = np.full(len(real), -1, dtype=np.int32)
        result[real] = found
        return result.reshape(shape)

    def dropped(self, salt: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether the candidate merges at ``places``, as ``merge_place`` gives them, are skipped."""
        mixed = salt ^ places
        for odd in ODD:
            mixed = (mixed ^ mixed >> np.uint64(31)) * odd
        return (mixed ^ mixed >> np.uint64(32)) < self.limit

    def merge_short(self, units: list[str], dropped: Dropped) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of many units at once, merging one pair of each unit per step.

        All results have a row per unit and a column per character: the id of the piece that begins there,
        ``NO_PIECE`` if none does; where it ends; and the places of the merges in their order, then zeros.
        A character outside the vocabulary has a negative id.
        """
        width = max(map(len, units))
        shape = len(units), width
        codes = np.array(units, dtype=f"U{width}").view(np.uint32)
        first = np.arange(len(units)) * width  # all arrays are flat, and pieces known by their first character there
        last = first + np.array([len(u) for u in units])
        places = np.arange(len(codes))
        is_char = places < np.repeat(last, width)
        ids = np.where(is_char, self.chars[codes], NO_PIECE)
        ends, before = places + 1, places - 1
        union = np.full(len(codes), -1, dtype=np.int32)
        score = np.full(len(codes), -np.inf, dtype=np.float32)
        table = score.reshape(shape)
        merges, step = np.zeros(shape, dtype=np.uint64), 0

        def offer(rows: np.ndarray, left: np.ndarray) -> None:
            """Put the pair of the piece at ``left`` and the next one on the agenda, or take it off."""
            right = ends[left]
            inside = right < last[rows]
            score[left[~inside]] = -np.inf
            rows, left, right = rows[inside], left[inside], right[inside]
            whole = self.union(ids[left], ids[right])
            union[left], score[left] = whole, self.scores[whole]
            able = np.flatnonzero(whole >= 0)
            rows, left, right = rows[able], left[able], right[able]
            start = first[rows]
            skipped = dropped(rows, merge_place(left - start, right - start, ends[right] - start))
            score[left[skipped]] = -np.inf

        every = np.flatnonzero(is_char)
        offer(every // width, every)
        live = np.arange(len(units))
        while len(live):
            left = table[live].argmax(axis=1) + first[live]
            more = score[left] > -np.inf
            live, left = live[more], left[more]
            right = ends[left]
            end = ends[right]
            start = first[live]
            merges[live, step] = merge_place(left - start, right - start, end - start)
            step += 1
            ids[left], ends[left] = union[left], end
            ids[right], score[right] = NO_PIECE, -np.inf
            follows = end < last[live]
            before[end[follows]] = left[follows]
            offer(live, left)
            led = before[left] >= start
            offer(live[led], before[left[led]])
        return ids.reshape(shape), ends.reshape(shape) - first[:, None], merges

    def merge_long(self, unit: str, dropped: Dropped) -> tuple[list[int], list[int]]:
        """Pieces of one unit of any length, by a priority queue: ids and lengths in characters."""
        ids = self.chars[[ord(c) for c in unit]].tolist()
        size = len(ids)
        after, before, ends = [*range(1, size + 1)], [*range(-1, size - 1)], [*range(1, size + 1)]
        scores = self.scores

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else size
            union = self.unions.get(ids[left] << 32 | ids[right]) if right < size else None
            if union is not None and not dropped(np.array([0]), merge_place(*np.array([[left], [right], [ends[right]]])))[0]:
                heapq.heappush(agenda, (-scores[union], left, right, ends[right], union))

        chars, at = np.array(ids), np.arange(size - 1)
        whole = self.union(chars[:-1], chars[1:])
        at = at[(whole >= 0) & ~dropped(np.zeros(size - 1, dtype=np.int64), merge_place(at, at + 1, at + 2))]
        agenda = [(-scores[u], i, i + 1, i + 2, u) for i, u in zip(at.tolist(), whole[at].tolist())]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, end, union = heapq.heappop(agenda)
            if ends[left] != right or ends[right] != end or NO_PIECE in (ids[left], ids[right]):
                continue  # one of the parts has merged with another piece since
            ids[left], ids[right], ends[left], after[left] = union, NO_PIECE, end, after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(left)
            offer(before[left])
        starts = [i for i in range(size) if ids[i] != NO_PIECE]
        return [ids[i] for i in starts], [ends[i] - i for i in starts]

    def segment(self, units: list[str], dropped: Dropped,
                merges: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all units in one array, and where those of each unit start and how many they are.

        ``merges``, if given, takes the places of each unit's merges; no unit may be longer than its rows.
        """
        sizes = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
        pool, filled = [np.array([], dtype=np.int32)], 0
        starts, lengths = np.zeros(len(units), dtype=np.int64), np.zeros(len(units), dtype=np.int64)
        for low, high in itertools.pairwise((0, 5, 7, 9, 12, 16, 24, LONG_UNIT)):
            chosen = np.flatnonzero((sizes > low) & (sizes <= high))
            for part in np.split(chosen, range(BATCH_UNITS, len(chosen), BATCH_UNITS)) if len(chosen) else []:
                ids, ends, made = self.merge_short([units[i] for i in part.tolist()],
                                                   lambda rows, places: dropped(part[rows], places))
                if merges is not None:
                    merges[part, :made.shape[1]] = made
                real = ids != NO_PIECE
                lengths[part] = counts = real.sum(axis=1)
                starts[part] = filled + np.cumsum(counts) - counts
                pool.append(ids[real])
                filled += len(pool[-1])
                odd = np.flatnonzero((real & (ids < 0)).any(axis=1))
                written: list[int] = []
                for i, row_ids, row_ends in zip(part[odd].tolist(), ids[odd].tolist(), ends[odd].tolist()):
                    starts[i] = filled + len(written)
                    at = 0
                    while at < len(units[i]):
                        written += ([row_ids[at]] if row_ids[at] >= 0 else
                                    [self.bytes[b] for b in units[i][at].encode("utf-8", "surrogatepass")])
                        at = row_ends[at]
                    lengths[i] = filled + len(written) - starts[i]
                pool.append(np.array(written, dtype=np.int32))
                filled += len(written)
        for i in np.flatnonzero(sizes > LONG_UNIT):
            pool.append(self._with_bytes(units[i], *self.merge_long(
                units[i], lambda rows, places: dropped(rows + i, places))))
            starts[i], lengths[i] = filled, len(pool[-1])
            filled += len(pool[-1])
        return np.concatenate(pool), starts, lengths

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of every text; each occurrence of a word is segmented on its own, by the text's key and its place."""
        if len(self.branches.units) > MAX_BRANCHES:
            self.branches = Branches(self)
        units, which, sizes = split_units(texts)
        ends = np.cumsum(sizes)
        salts = ((np.arange(len(which), dtype=np.uint64) - np.repeat(ends - sizes, sizes).astype(np.uint64)) * ODD[0]
                 + np.repeat(np.array(keys, dtype=np.uint64), sizes))
        # A word met once is merged on its own, as nothing it leaves behind is likely to be used again.
        kept = np.fromiter(map(self.branches.roots.__contains__, units), dtype=bool, count=len(units))
        kept |= np.bincount(which, minlength=len(units)) > 1
        is_short = (kept & (np.fromiter(map(len, units), dtype=np.int64, count=len(units)) <= SHORT_UNIT))[which]
        short, others = np.flatnonzero(is_short), np.flatnonzero(~is_short)
        branch = self.branches.follow(units, which[short], salts[short])
        pool, first, count = self.segment([units[i] for i in which[others].tolist()],
                                          lambda at, places: self.dropped(salts[others[at]], places))
        starts, lengths = np.empty(len(which), dtype=np.int64), np.empty(len(which), dtype=np.int64)
        starts[short], lengths[short] = self.branches.starts[branch], self.branches.lengths[branch]
        starts[others], lengths[others] = first + self.branches.filled, count
        flat = np.concatenate([self.branches.pool[:self.branches.filled], pool])
        result = []
        for begin, end in zip((ends - sizes).tolist(), ends.tolist()):
            counts = lengths[begin:end]
            source = np.repeat(starts[begin:end] - (np.cumsum(counts) - counts), counts)
            result.append(flat[source + np.arange(len(source))])
        return result

    def _with_bytes(self, unit: str, ids: Iterable[int], spans: Iterable[int]) -> np.ndarray:
        """Replace characters outside the vocabulary, whose id is negative, by their bytes."""
        result, at = [], 0
        for i, span in zip(ids, spans):
            result += [i] if i >= 0 else [self.bytes[b] for b in unit[at].encode("utf-8", "surrogatepass")]
            at += int(span)
        return np.array(result, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, whatever the dropout."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


class Branches:
    """What becomes of short units, by the merges dropped in them.

    A branch is a unit with some merges ruled out: the merges made without these, in order, and the ids left in
    the end. ``after`` leads from each merge to the branch where that one is ruled out as well. None of this
    depends on a key, so occurrences share branches and still drop their merges independently.
    """

    def __init__(self, encoder: DropoutEncoder):
        self.encoder = encoder
        self.roots: dict[str, int] = {}
        self.units: list[str] = []
        self.ruled_out: list[tuple[int, ...]] = []
        # These have room for more; what is in use ends with ``units``, and with ``filled`` in the pool.
        self.merges = np.zeros((BATCH_UNITS, SHORT_UNIT), dtype=np.uint64)
        self.after = np.zeros((BATCH_UNITS, SHORT_UNIT), dtype=np.int64)
        self.starts = np.zeros(BATCH_UNITS, dtype=np.int64)
        self.lengths = np.zeros(BATCH_UNITS, dtype=np.int64)
        self.pool, self.filled = np.zeros(BATCH_UNITS, dtype=np.int32), 0

    def follow(self, units: list[str], which: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """The branch where each occurrence ends up; ``which`` has the number of its unit."""
        used = np.unique(which)
        names = [units[i] for i in used.tolist()]
        new = [u for u in names if u not in self.roots]
        self.roots.update(zip(new, self._add(new, [()] * len(new)).tolist()))
        root = np.zeros(len(units), dtype=np.int64)
        root[used] = [self.roots[u] for u in names]
        branch, step, live = root[which], np.zeros(len(which), dtype=np.int64), np.arange(len(which))
        while len(live):
            places = self.merges[branch[live], step[live]]
            live, places = live[places > 0], places[places > 0]
            dropped = self.encoder.dropped(salts[live], places)
            step[live[~dropped]] += 1
            turning = live[dropped]
            branch[turning] = self._without(branch[turning], step[turning])
        return branch

    def _without(self, branch: np.ndarray, step: np.ndarray) -> np.ndarray:
        """The branches that also rule out the merge at ``step``."""
        missing = np.unique((branch * SHORT_UNIT + step)[self.after[branch, step] < 0])
        old, at = np.divmod(missing, SHORT_UNIT)
        new = self._add([self.units[i] for i in old.tolist()],
                        [(*self.ruled_out[i], m) for i, m in zip(old.tolist(), self.merges[old, at].tolist())])
        self.after[old, at] = new
        return self.after[branch, step]

    def _add(self, units: list[str], ruled_out: list[tuple[int, ...]]) -> np.ndarray:
        if not units:
            return np.zeros(0, dtype=np.int64)
        sets = np.array([*itertools.zip_longest(*ruled_out, fillvalue=0)], dtype=np.uint64).reshape(-1, len(units)).T
        merges = np.zeros((len(units), SHORT_UNIT), dtype=np.uint64)
        pool, starts, lengths = self.encoder.segment(
            units, lambda at, places: (sets[at] == places[:, None]).any(axis=1), merges)
        first = len(self.units)
        self.units += units
        self.ruled_out += ruled_out
        self.merges = put(self.merges, first, merges)
        self.after = put(self.after, first, np.full(merges.shape, -1))
        self.starts = put(self.starts, first, starts + self.filled)
        self.lengths = put(self.lengths, first, lengths)
        self.pool = put(self.pool, self.filled, pool)
        self.filled += len(pool)
        return np.arange(first, len(self.units))


def put(array: np.ndarray, at: int, rows: np.ndarray) -> np.ndarray:
    """The array with these rows from ``at`` on, at twice its length or more if they do not fit."""
    end = at + len(rows)
    if end > len(array):
        array = np.concatenate([array[:at], np.zeros((max(end, 2 * len(array)) - at, *array.shape[1:]), array.dtype)])
    array[at:end] = rows
    return array


@lru_cache(maxsize=4)
def load_encoder(model_path: str, dropout: float) -> DropoutEncoder:
    return DropoutEncoder(model_path, dropout)


def encode_with_dropout(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 0,
                        id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every document with merge dropout and decode it again.

    Returns ``id_col``, ``n_ids``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``round_trip`` (whether the decoded text equals the original) and, unless switched off, ``ids``.
    A null text counts as empty and has no ids. The result depends on the seed, the id and the text alone.
    Every occurrence of a word drops merges of its own, by a hash of the seed, the id and the word's place in
    the text. Another seed gives other segmentations, and a dropout of 0 the model's own.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_ids long, ids_crc32 long, round_trip boolean" + (", ids array<int>" if with_ids else "")

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model_path, dropout)
        for batch in batches:
            for part in _chunks(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                keys = [xxhash.xxh64_intdigest(str(i), seed) for i in part.column("id").to_pylist()]
                ids = encoder.encode(texts, keys)
                result = [part.column("id"), pa.array([len(i) for i in ids], pa.int64()),
                          pa.array([zlib.crc32(i.astype("<u4")) for i in ids], pa.int64()),
                          pa.array([encoder.decode(i) == t for i, t in zip(ids, texts)])]
                result += [pa.array(ids, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(result, ["id", "n_ids", "ids_crc32", "round_trip", "ids"][:len(result)])

    return texts.mapInArrow(encoded, columns).withColumnRenamed("id", id_col)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start, size = 0, 0
    for i, text in enumerate(batch.column("text")):
        size += len(text.as_py() or "")
        if size >= CHUNK_CHARS or i == batch.num_rows - 1:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
