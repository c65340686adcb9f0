"""Corpus preparation on a small table with odd rows and columns named like those the stages work with."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline
from sluice.llm import queries
from sluice.llm.packing import load_encoding

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, reference int, measures int,"
          " line_quality string, id string, mark int, row string, `group` int, component_id int")
STORY = ("In the morning {0} walked along the river and talked about the harvest with a neighbour. Later they sat under "
         "the old tree, ate bread and cheese, and watched how the boats went by until the evening came and {0} went home.")
NAMES = ["Anna", "Bruno", "Clara", "David", "Emil", "Frieda"]


@pytest.fixture(scope="module")
def data_dir(spark) -> str:
    """A folder with labelled documents: ordinary stories, and junk made up for the test."""
    folder = tempfile.mkdtemp(prefix="run-")
    story = [(i, f"{STORY.format(NAMES[i % 6])}\n{i} {' '.join(f'place{i}{k}' for k in range(60))}", 1) for i in range(60)]
    junk = [(i, "\n".join(f"$$$ BUY {i} NOW {k} !!! ###" for k in range(9)), 0) for i in range(60, 120)]
    labelled = spark.createDataFrame(story + junk, "doc_id long, text string, quality int")
    labelled.select("doc_id", "text").write.parquet(os.path.join(folder, "documents.parquet"))
    labelled.select("doc_id", "quality").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


def documents(spark, rows):
    own = ("k", 1, 2, "q", "i", 3, "r", 4, 5)
    return spark.createDataFrame([(i, text, lang, source, n, *own) for i, text, lang, source, n in rows], SCHEMA)


def stories(count: int) -> list[tuple]:
    return [(i, f"{STORY.format(NAMES[i % 6])} {' '.join(f'word{i}x{k}' for k in range(80))}", "en", "s", 1) for i in range(count)]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, data_dir, name, stage):
    good = stories(8)
    odd = [(None, None, None, None, None), (90, None, "en", "s", 1), (91, "", None, "s", 0), (3, good[3][1], "en", "s", 1),
           (92, " ".join(text for _, text, *_ in stories(600)), "en", None, 1), (None, good[5][1], None, None, None)]
    docs = documents(spark, good + odd)
    result = stage(spark, docs, data_dir)
    ids = [r.doc_id for r in result.collect()]
    assert set(range(8)) <= set(ids)
    if name == "packing":
        assert ids.count(None) >= 2 and {90, 91, 92} <= set(ids)
        pieces = sorted((r.start, r.tokens) for r in result.where("doc_id = 5").collect())
        encoding = load_encoding(queries.byte_bpe_ranks())
        assert encoding.decode([t for _, tokens in pieces for t in tokens][:-1]) == good[5][1]
    else:
        assert result.columns == docs.columns
        assert all(r[5:] == ("k", 1, 2, "q", "i", 3, "r", 4, 5) for r in result.collect())
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_rejected_and_repeated_documents_go(spark, data_dir):
    good = stories(8)
    junk = [(50 + i, "\n".join(f"$$$ BUY {i} NOW {k} !!! ###" for k in range(9)), "en", "s", 1) for i in range(3)]
    docs = documents(spark, good + [(70 + i, text, "en", "copy", 1) for i, text, *_ in good] + junk)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
    assert sorted(r.doc_id for r in docs.collect()) == list(range(8))
