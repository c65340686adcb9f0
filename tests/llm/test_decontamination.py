"""Benchmark passages in documents, against a search through all windows."""

from __future__ import annotations

import random
import re

from sluice.llm import decontaminate
from sluice.llm.decontaminate import find_benchmark_passages


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, benchmark):
    text, hit, found = words(text), set(), set()
    for item, passage in benchmark:
        passage = words(passage)
        size = min(len(passage), 10)
        windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if passage else set()
        for at in range(len(text) - size + 1):
            if tuple(text[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(text), sorted(hit), sorted(found)


def test_search_equals_comparing_all_windows(spark):
    rng = random.Random(2)
    letters = ["a", "B", "c", "É", "é", "ß1", "日本"]

    def passage(size, alphabet=letters):
        return rng.choice([" ", "\n", "-", "_ "]).join(rng.choice(alphabet) for _ in range(size))

    benchmark = [(i, passage(rng.choice([1, 3, 9, 10, 11, 40]) + 5 * (i > 3), letters + list("defgh"))) for i in range(30)]
    benchmark += [(3, "x y z"), (None, "n o"), (31, None), (32, ""), (33, " ... "), (34, "k " * 9000)]
    documents = [(i, passage(rng.randrange(60))) for i in range(40)]
    documents += [(100 + i, f"{passage(7)} {text.upper()} {passage(12)}") for i, (_, text) in enumerate(benchmark[:30])]
    documents += [(200, None), (201, ""), (None, "x Y z n O"), (202, "k " * 30_000 + "a"), (202, "k " * 9), (203, "w" * 3_000_000)]
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, Items string, spans int")
    items = spark.createDataFrame(benchmark, "item_id int, text string")
    named = [("" if item is None else item, text) for item, text in benchmark]
    expected = sorted(((i, *plain_search(text, named)) for i, text in documents), key=str)
    for block_words in (decontaminate.BLOCK_WORDS, 6000):
        got = find_benchmark_passages(docs, items, block_words).collect()
        hits = [(r.doc_id, r.n_words, [w for a, b in r.spans for w in range(a, b)], r["items"]) for r in got]
        assert sorted(hits, key=str) == expected
    assert sum(bool(e[2]) for e in expected) > 30
    assert find_benchmark_passages(docs.limit(0), items).count() == 0
    assert not find_benchmark_passages(docs, items.limit(0)).where("size(spans) > 0").count()


def test_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(decontaminate, "SLICE", 7)
    text = "one two,three  fourteen-letters..... a bc def ghij klmno"
    parts = list(decontaminate.word_lists(text))
    assert len(parts) > 4 and [w for part in parts for w in part] == decontaminate.WORD.findall(text)
