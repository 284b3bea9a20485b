"""Similarity join by shingle sets against brute force, on made-up texts."""

import random

import pytest

from grantlens.llm import set_join


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[k : k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()


def _components(texts, width, percent):
    sets = [_shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def _texts(rng):
    passage = [rng.choice("abcdefgh") * 3 for _ in range(60)]
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.choice((5, 12, 60, 200)))] for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "one two three four", "one two three four five"]
    for _ in range(250):
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 0, 1, 1, 2, 3, 5))):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
        texts.append(" ".join(words + (passage if rng.random() < 0.2 else [])))
    return texts + [" ".join(passage + [f"u{k}"] * 30) for k in range(20)]


@pytest.mark.parametrize(("width", "percent", "small"), [(4, 85, False), (4, 85, True), (2, 50, True), (5, 80, False)])
def test_links_equal_brute_force(spark, monkeypatch, width, percent, small):
    if small:  # several chunks, and blocks of several slices
        monkeypatch.setattr(set_join, "SLICE_SHINGLES", 400)
    texts = _texts(random.Random(width))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, set_id string")
    rows = set_join.label_similar(docs.repartition(5), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _components(texts, width, percent)
    assert len(rows) == len(texts)


def test_chunks_answer_for_each_other():
    """Shingles are counted alike whether their sets share a chunk or not."""
    texts = [t for t in _texts(random.Random(9))]
    hashes = [set_join.shingle_hashes(t, 4) for t in texts]
    rows = set_join._chunk_rows(list(range(len(texts))), hashes, 3)
    assert len(rows[0][5]) == len(texts)
    assert {r[0] for r in rows[1:]} <= set(range(8))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, None), (3, "x " * 500_000)], "doc_id long, text string")
    rows = sorted(map(tuple, set_join.label_similar(docs, 4, 85).collect()), key=repr)
    assert rows == [(3, 1, 3), (7, 1, 7), (7, 1, 7), (None, 0, None), (None, 1, 7)]
    assert set_join.label_similar(docs.limit(0), 4, 85).collect() == []
