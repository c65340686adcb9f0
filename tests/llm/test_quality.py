"""Quality rules against counts by plain Python, and the line classifier against held-out labels."""

from __future__ import annotations

import itertools
import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from sluice.llm import quality_rules, queries
from sluice.llm.line_quality import marginals
from sluice.llm.quality_rules import judge_documents

CLEAN = "the cat sat on the mat and looked at the birds in the tall tree near our house "
SCHEMA = "doc_id long, text string, lang string, n_words string"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    unique = " ".join(f"w{i}" for i in range(40))
    return [None, "", " \n\t ", "one", unique, f"{unique}\n{unique}", "a b " * 30, "x\n x\nx\n\n\n", "é ß # $<|>",
            f"{unique} {' '.join(unique.split()[3:20])}", "word " * 5000, *[CLEAN + f"number {i}" for i in range(30)]]


def test_counts_match_plain_python(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = judge_documents(docs)
    assert got.columns[:3] == ["doc_id", "text", "lang"] and got.columns.count("n_words") == 1
    for r in got.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert r.kept in (True, False) and not (r.kept and r.base_failed)


def distance(counts: list[float], others: list[float]) -> float:
    """Jensen-Shannon distance by its definition: entropy of the mean less the mean entropy."""
    def entropy(shares):
        return -sum(s * math.log2(s) for s in shares if s)

    p, q = ([x / sum(h) for x in h] for h in (counts, others))
    return math.sqrt(max(0.0, entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2))


def classes(text: str) -> list[int]:
    """Characters of words: lower case, symbols, upper case, digits, other punctuation, all others."""
    kinds = Counter("symbol" if c in "#*$%&|<>" else unicodedata.category(c) for c in text if c not in " \t\n\x0b\f\r")
    punctuation = sum(n for kind, n in kinds.items() if kind.startswith("P"))
    known = [kinds["Ll"], kinds["symbol"], kinds["Lu"], kinds["Nd"], punctuation]
    return [*known, sum(kinds.values()) - sum(known)]


def test_distances_match_plain_python(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MIN_REFERENCE_WORDS", 100)
    rng = random.Random(4)
    # Sixteen words of clearly different frequency, then many rare ones.
    frequent = [f"{'Word' if i % 3 else 'word'}{'é' * (i % 2)}{i}{'.#+'[i % 3]}" for i in range(16)]
    bag = [w for i, w in enumerate(frequent) for _ in range(60 - 3 * i)]
    rows = []
    for lang in ("en", None):
        words = bag + [f"rare{lang}{i}" for i in range(300)]
        rng.shuffle(words)
        rows += [(len(rows) + k, " ".join(words[k::7]), lang, "") for k in range(7)]
    got = judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    for lang in ("en", None):
        texts = [r.text for r in got if r.lang == lang]
        total = Counter(" ".join(texts).split())
        for r in (r for r in got if r.lang == lang):
            assert not r.base_failed
            assert r.character_distance == pytest.approx(distance(classes(r.text), classes("".join(texts))), abs=1e-6)
            own = Counter(r.text.split())
            both = [[c[w] for w in frequent] + [sum(c.values()) - sum(c[w] for w in frequent)] for c in (own, total)]
            assert r.word_distance == pytest.approx(distance(*both), abs=1e-6)


def test_text_unlike_its_language_is_rejected(spark):
    ordinary = [(i, f"{CLEAN}{i} {CLEAN[::-1]}", "en", "") for i in range(60)]
    marks = [(100, " ".join(f"{w}###" for w in CLEAN.split() * 2 if w) + " end", None, ""),
             (101, " ".join(f"{w}{i}$$$%%%" for i, w in enumerate(CLEAN.split() * 3)), "en", "")]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(ordinary + marks, SCHEMA)).collect()}
    assert all(kept[i] for i in range(60)) and not kept[101]


def test_rare_languages_are_not_held_against_others(spark, monkeypatch):
    korean = " ".join(f"{a}{b}" for a in "가나다라마바사아" for b in "하늘바람나무강물")
    docs = spark.createDataFrame([(i, CLEAN * 60, "en", "") for i in range(100)] + [(100, korean, "ko", "")], SCHEMA)
    few = judge_documents(docs).where("lang = 'ko'").first()
    assert few.kept and few.character_distance is None and few.word_distance is None
    monkeypatch.setattr(quality_rules, "MIN_REFERENCE_WORDS", 60)
    for most in (10, 1):  # references broadcast, then dealt by language
        monkeypatch.setattr(quality_rules, "BROADCAST_LANGUAGES", most)
        own = judge_documents(docs).where("lang = 'ko'").first()
        assert own.kept and own.character_distance == pytest.approx(0)


def test_no_documents_give_no_verdicts(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_line_scores_agree_with_held_out_labels(spark, data_root):
    data = f"{data_root}/sf0.01"
    scored = queries.line_quality(spark, data).join(queries.table(spark, data, "labels"), "doc_id").where("held_out")
    rows = scored.select("predicted", "quality", "score").collect()
    assert len(rows) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_line_probabilities_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(5)
    counts = np.array([4, 1, 7, 2])
    scores, moves = rng.normal(0, 2, counts.sum()), rng.normal(0, 1, (2, 2))
    good, pairs = marginals(scores, counts, moves)
    expected, expected_pairs = [], np.zeros((2, 2))
    for part in np.split(scores, np.cumsum(counts)[:-1]):
        labellings = np.array([*itertools.product((0, 1), repeat=len(part))])
        weight = np.exp(labellings @ part + moves[labellings[:, :-1], labellings[:, 1:]].sum(axis=1))
        weight /= weight.sum()
        expected += (weight @ labellings).tolist()
        for labels, share in zip(labellings, weight):
            np.add.at(expected_pairs, (labels[:-1], labels[1:]), share)
    assert good == pytest.approx(np.array(expected)) and pairs == pytest.approx(expected_pairs)


def test_line_scores_of_odd_texts(spark):
    from sluice.llm.line_quality import score_documents, train_line_model

    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (3, "\n\n", 0.5), (3, "a\n" * 3000, 0.5)],
                                 "doc_id long, text string, Score double")
    labels = spark.createDataFrame([(9, 1), (None, 0)], "doc_id long, quality int")
    got = score_documents(docs, train_line_model(docs, labels)).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "score"}
    assert len(got) == 4 and all(r.score == pytest.approx(0.5) for r in got)  # nothing was learned
    assert score_documents(docs.limit(0), train_line_model(docs, labels)).count() == 0
