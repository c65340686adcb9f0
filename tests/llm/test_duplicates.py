"""Near-duplicate groups of texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from sluice.llm import components, queries
from sluice.llm.components import connected_components, merge_labels
from sluice.llm.simhash import band_masks, fingerprint, linked_in_buckets, one_of_each_group, simhash_duplicates
from sluice.llm.vector_dedup import vector_duplicates


def smallest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    order = np.argsort(ids)
    labels = merge_labels(np.arange(len(ids)), *np.nonzero(linked[order][:, order]))
    result = np.empty_like(ids)
    result[order] = ids[order][labels]
    return result


@pytest.mark.parametrize("edges", [
    [], [(1, 1), (None, 2)], [(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 40)] + [(7, 7)],
    [(5, 3), (3, 5), (9, 8), (8, 3), (20, 21)]])
def test_components(spark, edges):
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups: dict[int, set[int]] = {}
    for a, b in edges:
        if a is not None and a != b:
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups |= dict.fromkeys(merged, merged)
    assert got == {n: min(g) for n, g in groups.items()}


def test_few_edges_take_few_steps_and_give_the_same_components(spark, monkeypatch):
    random = np.random.default_rng(0)
    pairs = random.integers(0, 1500, (900, 2)) * 7919 - 5_000_000
    edges = spark.createDataFrame([*pairs.tolist(), *([n, n + 1] for n in range(700))], "a long, b long")
    steps = []
    monkeypatch.setattr(components, "cut_lineage", lambda df, store=components.cut_lineage: steps.append(1) or store(df))
    found, counts = [], []
    for last_edges in (components.LAST_EDGES, 100, 0):
        steps.clear()
        found.append(sorted(map(tuple, connected_components(edges, last_edges).collect())))
        counts.append(len(steps))
    assert found[0] == found[1] == found[2]
    assert counts[0] == 4 < counts[1] < counts[2]


@pytest.mark.parametrize("near,buckets", [(1, 3), (3, 1), (6, 2)])
def test_index_finds_every_group(near, buckets):
    random = np.random.default_rng(near)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.repeat(centres, 25)
    for _ in range(near):
        prints ^= np.uint64(1) << random.integers(0, 64, len(prints), dtype=np.uint64)
    prints = np.unique(prints)
    bucket = random.integers(0, buckets, len(prints))
    order, labels = linked_in_buckets(bucket, prints, 4)
    prints, bucket = prints[order], bucket[order]
    linked = (np.bitwise_count(prints[:, None] ^ prints) <= 4) & (bucket[:, None] == bucket)
    assert (merge_labels(np.arange(len(prints)), *np.nonzero(linked)) == labels).all()


def test_simhash_groups_match_all_pairs(spark, data_root):
    got = simhash_duplicates(queries.table(spark, f"{data_root}/odd", "documents")).toPandas()
    prints = np.array([int(p, 16) for p in got.fingerprint], dtype=np.uint64)
    expected = smallest_linked(got.doc_id.to_numpy(), np.bitwise_count(prints[:, None] ^ prints) <= 4)
    assert (expected == got.component_id).all()


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_close_fingerprints_share_two_bands(distance):
    random, masks = np.random.default_rng(distance), band_masks(distance)
    for _ in range(500):
        differing = sum(1 << int(bit) for bit in random.choice(64, distance, replace=False))
        assert any(differing & mask == 0 for mask in masks)


def test_large_simhash_buckets_are_searched_in_tiles(spark, monkeypatch):
    from sluice.llm import simhash

    docs = spark.createDataFrame([(i, f"w{i % 70} " + "the same words again " * 30) for i in range(140)], "doc_id long, text string")
    whole = sorted(simhash_duplicates(docs, 1, 4).collect())
    monkeypatch.setattr(simhash, "TILE_PRINTS", 2)
    assert sorted(simhash_duplicates(docs, 1, 4).collect()) == whole


def test_one_document_of_each_group_stays(spark):
    rows = [(7, "a b", 1), (3, "A b", 2), (3, "A b", 2), (3, "c d", 3), (9, "c d", 4), (None, "c d", 5), (None, "x", 6),
            (None, "x", 6), (5, None, 7), (6, "", 8), (8, "own", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    got = one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(r.id for r in got.collect()) == [2, 3, 6, 7, 9]
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_simhash_of_odd_texts(spark):
    rows = [(5, None, 1), (4, "", 1), (3, " \n", 1), (2, "A b", 1), (2, "a B", 1), (None, "a b", 1), (9, "word " * 9000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash_duplicates(docs).collect())
    short, long = f"{fingerprint('a b', 4):016x}", f"{fingerprint('word ' * 4, 4):016x}"
    assert got == [(0, short, 2), (2, short, 2), (2, short, 2), (3, "0" * 16, 3), (4, "0" * 16, 3), (5, "0" * 16, 3),
                   (9, long, 9)]
    assert simhash_duplicates(docs.limit(0)).count() == 0


def test_vector_links_match_all_pairs(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((60, 64))
    vectors = np.repeat(centres, 12, axis=0) + 0.08 * random.standard_normal((720, 64))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, [None] + [1.0] * 63, 0),
           (904, [1.0, 2.0], 0), (905, [float("inf")] * 64, 0), (906, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, kept int")
    got = vector_duplicates(frame).toPandas().sort_values("vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(720, dtype=bool)
    found = got[got.vec_id < 900]
    assert (found.n_links <= linked.sum(axis=1)).all() and found.n_links.sum() >= 0.98 * linked.sum()
    assert (found.component_id == smallest_linked(np.arange(720), linked)).mean() > 0.98
    alone = got[got.vec_id >= 900]
    assert len(alone) == 7 and (alone.n_links == 0).all() and alone.kept.all()
    assert vector_duplicates(frame.limit(0)).count() == 0


def beside(vectors: np.ndarray, cosine: float, random: np.random.Generator) -> np.ndarray:
    """A neighbour of each unit vector at the given cosine."""
    aside = random.standard_normal(vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)


def test_close_pairs_are_found_beside_a_shared_direction_and_at_every_length(spark):
    random, pairs = np.random.default_rng(5), []
    for size, count in ((96, 6000), (64, 1000), (3, 50)):
        vectors = random.standard_normal((count, size)) * np.sqrt(0.3 / size)
        vectors[:, 0] += np.sqrt(0.7)  # the squared length of the mean
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        pairs.append((vectors, beside(vectors, 0.955, random)))
    rows = [(side * 10**6 + first * 10**4 + i, v.tolist()) for first, both in enumerate(pairs)
            for side, vectors in enumerate(both) for i, v in enumerate(vectors)]
    got = vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    for first, (vectors, others) in enumerate(pairs):
        every = np.concatenate([vectors, others])
        linked = (every @ every.T >= 0.95).sum() - len(every)
        found = got[got.vec_id % 10**6 // 10**4 == first]
        assert len(found) == len(every) and 0.93 * linked <= found.n_links.sum() <= linked, (first, linked)


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    from sluice.llm import vector_dedup

    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 16)
    vectors = np.ones((90, 8)) + 1e-3 * np.random.default_rng(2).standard_normal((90, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_duplicates(frame, min_cosine=0.9).collect()
    assert sum(r.n_links for r in got) >= 0.9 * 90 * 89 and max(r.n_links for r in got) <= 89
