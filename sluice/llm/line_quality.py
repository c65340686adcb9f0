"""Document quality from a linear-chain conditional random field over lines.

The field labels every line good or bad from its own features and those of the lines beside it. A document's
score is the mean probability that its lines are good, weighted by their length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 4000  # labelled documents the model is fitted on, at most
TRAINING_LINES = 4096  # a longer text gives as many lines, in runs from all parts of it
RUN_LINES = 64
TRAINING_STEPS = 200
PENALTY = 1e-3  # on the squared weights
CHUNK_CHARS = 2_000_000  # text scored at a time in one task

# Character classes, in the order of their codes.
SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, OTHER = range(7)
SYMBOLS = "#*$%&|<>!"  # marks that are frequent in junk; other punctuation belongs to ordinary text
LAGS = (1, 2, 3)  # a word equal to one of so many words before it is a repetition
N_FEATURES = 9


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: ``weights`` for a good line's features, ``moves[i, j]`` for label j after i."""

    weights: np.ndarray
    moves: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


@cache
def _class_table() -> np.ndarray:
    by_category = {"Ll": LOWER, "Lu": UPPER, "Nd": DIGIT, "Zs": SPACE}
    classes = [by_category.get(c := unicodedata.category(chr(i)), PUNCTUATION if c[0] == "P" else OTHER)
               for i in range(1 << 16)]
    table = np.array([*classes, OTHER], dtype=np.uint8)
    table[[ord(c) for c in SYMBOLS]] = SYMBOL
    table[[ord(c) for c in " \t\n\x0b\f\r"]] = SPACE
    return table


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of every text, the lines' lengths, and the number of lines per text.

    A null or empty text has one line of length zero.
    """
    joined = "\n".join(texts) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    classes = _class_table()[np.minimum(chars, 1 << 16)]
    ends = np.flatnonzero(chars == 10)
    starts = np.append(0, ends[:-1] + 1)
    counts = np.array([t.count("\n") + 1 for t in texts])

    line_of = np.repeat(np.arange(len(ends)), ends - starts + 1)
    by_class = np.bincount(line_of * 7 + classes, minlength=7 * len(ends)).reshape(-1, 7).astype(np.float64)
    solid = by_class[:, 1:].sum(axis=1)
    letters = by_class[:, LOWER] + by_class[:, UPPER] + by_class[:, OTHER]

    inside = classes != SPACE
    first = np.flatnonzero(inside & np.append(True, ~inside[:-1]))
    words = np.zeros(len(ends))
    repeated = np.zeros(len(ends))
    if len(first):
        word_of = np.cumsum(np.isin(np.arange(len(chars)), first, assume_unique=True)) - 1
        place = (np.arange(len(chars)) - first[np.maximum(word_of, 0)]) & 63
        odd = (np.random.default_rng(7).integers(0, 1 << 62, 64, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
        marks = np.add.reduceat(np.where(inside, chars * odd[place], np.uint64(0)), first)
        text_of = np.repeat(np.arange(len(texts)), counts)[line_of[first]]
        again = np.zeros(len(first), dtype=bool)
        for lag in LAGS:
            again[lag:] |= (marks[lag:] == marks[:-lag]) & (text_of[lag:] == text_of[:-lag])
        words = np.bincount(line_of[first], minlength=len(ends)).astype(np.float64)
        repeated = np.bincount(line_of[first], weights=again, minlength=len(ends))

    some, some_words = np.maximum(solid, 1), np.maximum(words, 1)
    features = np.column_stack([
        by_class[:, UPPER] / np.maximum(letters, 1), by_class[:, DIGIT] / some, by_class[:, PUNCTUATION] / some,
        by_class[:, SYMBOL] / some, by_class[:, OTHER] / some, repeated / some_words,
        np.minimum(solid / some_words, 20) / 10, np.log1p(words) / 5, solid == 0])
    return features, (ends - starts).astype(np.float64), counts


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in its text (zeros at the ends), and one."""
    ends = np.cumsum(counts)
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[(ends - counts)[counts > 0]] = 0
    after[(ends - 1)[counts > 0]] = 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def marginals(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, by the forward-backward algorithm, and the expected label pairs.

    ``scores`` are the lines' log odds before their neighbours' labels count. The second result sums, over
    all lines but each text's first, the probabilities of (label before, label).
    """
    order = np.argsort(-counts, kind="stable")
    sizes, starts = counts[order], (np.cumsum(counts) - counts)[order]
    emit = np.column_stack([np.zeros(len(scores)), scores])
    emit = np.exp(emit - emit.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    longest = int(sizes[0]) if len(sizes) else 0
    live = np.searchsorted(-sizes, -np.arange(longest), side="left")  # texts that have a line at each place
    for t in range(longest):
        at = starts[:live[t]] + t
        now = emit[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[:live[t]] + t
        ahead = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(features: np.ndarray, counts: np.ndarray, good: np.ndarray, steps: int = TRAINING_STEPS) -> LineModel:
    """Fit the field to texts whose lines all carry their text's label ``good``, both labels weighing alike."""
    rows = with_neighbours(features, counts)
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    mean[-1], spread[-1] = 0, 1
    rows = (rows - mean) / spread
    line_good = np.repeat(good, counts).astype(np.float64)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good.astype(int), good.astype(int)), counts - 1)
    n, moves, weights = max(1, len(rows)), np.zeros((2, 2)), np.zeros(rows.shape[1])
    values = np.zeros(len(weights) + 4)
    pace, size = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, steps + 1):  # Adam on the penalised log-likelihood
        chance, pairs = marginals(rows @ weights, counts, moves)
        slope = np.concatenate([rows.T @ (chance - line_good), (pairs - seen).ravel()]) / n + PENALTY * values
        pace, size = 0.9 * pace + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        values = values - 0.1 * (pace / (1 - 0.9 ** k)) / (np.sqrt(size / (1 - 0.99 ** k)) + 1e-8)
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
    return LineModel(weights, moves, mean, spread)


def score_texts(texts: list[str], model: LineModel) -> np.ndarray:
    """Quality of each text from 0 to 1: the length-weighted mean probability of its lines being good."""
    features, lengths, counts = line_features(texts)
    rows = (with_neighbours(features, counts) - model.mean) / model.spread
    chance, _ = marginals(rows @ model.weights, counts, model.moves)
    weight = lengths + 1e-6
    starts = np.cumsum(counts) - counts
    return np.clip(np.add.reduceat(chance * weight, starts) / np.add.reduceat(weight, starts), 0, 1)


def train_line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the model on at most ``documents`` labelled documents, chosen by a hash of their id.

    Rows with a null id or label are passed over. Only line features travel to Spark's driver: of all lines, or
    of evenly spread runs of them in a text of over ``TRAINING_LINES`` lines. Without any labelled text every
    line counts as good as not.
    """
    chosen = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("good"))
              .dropna().orderBy(F.xxhash64("id"), "id", "good").limit(documents))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sample = (texts.join(F.broadcast(chosen), "id").select("id", "text", "good")
              .mapInArrow(_training_rows, "id long, good int, lines binary").orderBy("id", "good", "lines").collect())
    if not sample:
        width = 3 * N_FEATURES + 1
        return LineModel(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    lines = [np.frombuffer(r.lines, dtype=np.float32).reshape(-1, N_FEATURES) for r in sample]
    return fit(np.concatenate(lines).astype(np.float64), np.array([len(x) for x in lines]),
               np.array([r.good > 0 for r in sample]))


def training_lines(features: np.ndarray) -> np.ndarray:
    """All lines of a text, or evenly spread runs of neighbouring ones if there are over ``TRAINING_LINES``."""
    if len(features) <= TRAINING_LINES:
        return features
    starts = np.linspace(0, len(features) - RUN_LINES, TRAINING_LINES // RUN_LINES).astype(np.int64)
    return features[(starts[:, None] + np.arange(RUN_LINES)).ravel()]


def _training_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [training_lines(line_features([t.as_py() or ""])[0]).astype(np.float32).tobytes()
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id").cast(pa.int64()), batch.column("good"),
                                          pa.array(lines, pa.binary())], ["id", "good", "lines"])


def score_documents(docs: DataFrame, model: LineModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1) to every document; all other columns pass through unchanged.

    A null text is scored as an empty one. An input column named like the score, in whatever case, is replaced.
    Repeated rows each get their score.
    """
    kept = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != score_col.lower()))
    schema = kept.select("*", F.lit(0.0).alias(score_col)).schema
    place = kept.columns.index(text_col)

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [s for texts in _chunks(batch.column(place)) for s in score_texts(texts, model)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, score_col])

    return kept.mapInArrow(scored, schema)


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
