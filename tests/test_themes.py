"""Themes, label sets and turning points against made-up texts, enumeration and exhaustive search."""

import itertools
import os
import random
from collections import Counter

import numpy as np

from grantlens import jobs
from grantlens.plans import themes, turning_points


def _projects(spark, rng, titles, prefix):
    """Made-up abstracts, each mostly from one of three vocabularies."""
    rows = []
    for k in range(titles):
        own = [f"{'abc'[k % 3]}{n}" for n in range(12)]
        rows.append((f"{prefix} {k}", " ".join(rng.choice(own if rng.random() < 0.9 else ["common", "words"]) for _ in range(60))))
    return spark.createDataFrame(rows, "title string, abstract string")


def test_shares_settle_in_few_steps(monkeypatch):
    """Themes that differ little: plain steps towards the shares of a made-up text shrink slowly."""
    rng = np.random.default_rng(5)
    weights = (1 + 0.3 * rng.random((20, 60, 3))).astype(np.float32)
    counts = rng.integers(1, 4, (20, 60)).astype(np.float32)
    prior = np.full(3, 1.5, np.float32)
    steps, expected = 0, np.ones((20, 3))
    for _ in range(5000):
        share = themes._exp_digamma(expected)
        words = counts / np.einsum("twk,tk->tw", weights, share)
        new = prior + share * np.einsum("tw,twk->tk", words, weights)
        steps += np.abs(new - expected).mean(1).max() > themes.SETTLED
        expected = new
    taken, plain = [], themes._exp_digamma
    monkeypatch.setattr(themes, "_exp_digamma", lambda x: taken.append(1) or plain(x))
    found = themes._settle(counts, weights, prior)
    assert len(taken) < steps / 3
    assert np.abs(found - expected).max() < 0.01 * counts.sum(1).min()


def test_label_sets_equal_enumeration(spark, data_dir):
    p = jobs.projects(spark, os.path.join(data_dir, "sf0.001"))
    rows = [set((r.fields or []) + (r.goals or []) + (r.departments or [])) for r in p.select("fields", "goals", "departments").collect()]
    rows = [r for r in rows if r]
    counts = Counter(s for r in rows for k in (2, 3) for s in itertools.combinations(sorted(r, key=str.encode), k))
    expected = {s: n for s, n in counts.items() if n >= 0.05 * len(rows)}
    found = {tuple(r.labels): r.n for r in themes.frequent_label_sets(p, support=0.05).collect()}
    assert {s: n for s, n in found.items() if len(s) < 4} == expected
    assert themes.frequent_label_sets(p.limit(0)).count() == 0


def test_periods_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 9):
        values = rng.integers(0, 20, size).astype(float)
        cost = lambda starts: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 12.5 for a, b in zip(starts, [*starts[1:], size]))
        every = [[0, *cuts] for k in range(size) for cuts in itertools.combinations(range(1, size), k)]
        assert abs(cost(turning_points.split_series(values, 12.5)) - min(map(cost, every))) < 1e-9


def test_lasting_change_is_a_turning_point(spark):
    rows = [(["4001 A", "40 X"], year, 10 + year % 2 + (500 if year >= 2010 else 0)) for year in range(2000, 2020)]
    rows += [(["4001 A"], None, 5), (None, 2001, 5), (["3101 B"], 2004, None)]
    p = spark.createDataFrame(rows, "fields array<string>, start_year int, funding long")
    found = sorted(map(tuple, turning_points.funding_turning_points(p).collect()))
    assert found == [("3101 B", 2004, 2004, 0.0), ("4001 A", 2000, 2009, 10.5), ("4001 A", 2010, 2019, 510.5)]
