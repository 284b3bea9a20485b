"""Exact and near duplicates and repeated passages against brute force, on made-up texts."""

import hashlib
import random

import pytest

from grantlens.llm import components, exact_dedup, near_dedup, repeated_text

SCHEMA = "doc_id long, text string, kept string"


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)


def _random_text(rng, words):
    return " ".join(rng.choice(["ab", "cde", "f", "ghij", "the", "é", "k\n"]) for _ in range(words))


def test_exact_copies(spark):
    texts = ["a", "b", "a", None, "", "c", "a ", "b"] + ["hot"] * 3000
    rows = exact_dedup.label_copies(_docs(spark, texts)).collect()
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(t or "", []).append(k)
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[r.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_near_copies(spark):
    rng = random.Random(1)
    base = [_random_text(rng, 300) for _ in range(5)]
    texts = [None, "", "one two"]
    for _ in range(150):
        parts = rng.choice(base).split()
        parts[rng.randrange(300)] = "new"
        texts.append(" ".join(parts))
    prints = [near_dedup.simhash(t, 3) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.label_near_copies(_docs(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == dict(enumerate(prints))


def test_dense_fingerprints_are_linked(spark, monkeypatch):
    """More members under a mask than are paired up: the other way finds the same links."""
    values = [0] + [1 << b for b in range(40)] + [(1 << 50) | (1 << 51) | (1 << 52) | (1 << 53)]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    masks = near_dedup.choose_masks(distinct, len(values), 2)
    monkeypatch.setattr(near_dedup, "MAX_PAIRED", 3)
    parts = components.connected_components(near_dedup.links(distinct, masks, 2)).collect()
    assert {r.node for r in parts} == set(values[:-1])
    assert len({r.component for r in parts}) == 1


def test_dense_fingerprints_one_bit_apart_are_linked(spark, monkeypatch):
    """6 and 14 are linked, though each value they share has a smaller member further away."""
    values = [3, 5, 6, 14, 1 << 20, 1 << 30]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    monkeypatch.setattr(near_dedup, "MAX_PAIRED", 1)
    found = near_dedup.links(distinct, [0], 1).collect()
    assert {(r.a, r.b) for r in found} == {(6, 14)}
    values = list(range(1, 128, 2)) + list(range(0, 128, 6))
    distinct = spark.createDataFrame([(v,) for v in set(values)], "fingerprint long")
    parts = {r.node: r.component for r in components.connected_components(near_dedup.links(distinct, [0], 1)).collect()}
    for a in values:
        for b in values:
            assert (a ^ b).bit_count() != 1 or parts[a] == parts[b]


def test_thresholds_take_the_cheapest_parts():
    assert near_dedup.allocate([[0, 5, 50], [0, 1, 2], [0, 9, 9]], 3) == (7, [0, 1, -1])


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(1000, 1001)], "a long, b long")
    parts = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert len(parts) == 303 and len({parts[k] for k in range(301)}) == 1 and parts[1000] != parts[0]


def test_repeated_passages(spark):
    rng = random.Random(2)
    passages = [_random_text(rng, 60) for _ in range(4)]
    texts = [None, "", "a" * 99, "a" * 5000, "ab" * 200]
    for _ in range(80):
        cut = rng.randrange(60)
        texts.append(_random_text(rng, rng.randrange(50)) + rng.choice(passages)[cut : cut + rng.randrange(250)])
    texts.append(texts[10] * 3)
    seen, left = set(), {}
    for k, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        left[k] = bytes(c for c, g in zip(raw, gone) if not g)
    rows = repeated_text.remove_repeats(_docs(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept_text) for r in rows} == left
    assert all(r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept_text) for r in rows)


def test_repeats_in_rows_without_id_are_removed(spark):
    """Rows with a null id come last; of two such copies one keeps its text."""
    first, second = "".join(map(str, range(100))), "".join(map(str, range(500, 600)))
    rows = [(None, first), (7, first), (None, second), (None, second), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, bytes(r.kept_text).decode()) for r in repeated_text.remove_repeats(docs).collect()]
    assert sorted(left, key=str) == sorted([(7, first), (None, second), (None, ""), (None, ""), (None, "")], key=str)


@pytest.mark.parametrize("operator", [exact_dedup.label_copies, near_dedup.label_near_copies, repeated_text.remove_repeats])
def test_empty_tables(spark, operator):
    assert operator(_docs(spark, []).where("doc_id < 0")).count() == 0


def test_rows_may_share_an_id(spark):
    """Each row is a document: a long repeat goes from the later one, also within one id."""
    first, second = "".join(map(str, range(100, 200))), "".join(map(str, range(500, 600)))
    docs = spark.createDataFrame([(1, first), (5, second), (5, first), (9, second), (None, first)], "doc_id long, text string")
    left = [(r.doc_id, bytes(r.kept_text).decode()) for r in repeated_text.remove_repeats(docs).collect()]
    assert sorted(left, key=str) == sorted([(1, first), (5, second), (5, ""), (9, ""), (None, "")], key=str)
