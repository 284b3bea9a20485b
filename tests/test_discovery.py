"""Similar abstracts, communities, chains of co-workers, organisation names, cube, checks and trends."""

import math
import os
import random
import re
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from grantlens import jobs
from grantlens.plans import checks, collaboration, communities, cube, organizations


def _vectors(rows, stop):
    texts = defaultdict(Counter)
    for title, abstract in {(r.title, r.abstract) for r in rows if r.title and r.title.strip() and r.abstract is not None}:
        texts[title].update(w for w in re.findall(r"[^\W_]+", abstract.lower()) if w not in stop)
    texts = {t: c for t, c in texts.items() if c}
    held = Counter(w for c in texts.values() for w in c)
    place = {w: k for k, w in enumerate(held)}
    matrix = np.zeros((len(texts), len(held)))
    for row, counts in zip(matrix, texts.values()):
        for word, n in counts.items():
            row[place[word]] = n * math.log(len(texts) / held[word])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return list(texts), matrix / np.where(norms > 0, norms, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_projects_have_true_scores(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    titles, vectors = _vectors(
        spark.read.parquet(f"{path}/projects.parquet").select("title", "abstract").collect(),
        {r.word for r in spark.read.parquet(f"{path}/stop_words.parquet").collect()},
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, 0)
    place = {t: k for k, t in enumerate(titles)}
    rows = jobs.related_projects(spark, path).collect()
    assert len({(r.title, r.related) for r in rows}) == len(rows)
    assert max(Counter(r.title for r in rows).values()) == 5
    assert all(abs(r.score - scores[place[r.title], place[r.related]]) < 1e-9 and r.score > 0 for r in rows)
    assert sum(r.score for r in rows) >= 0.95 * np.sort(scores, axis=1)[:, -5:].sum()


def _modularity(links, group):
    total = links.sum() / 2
    return sum(
        links[np.ix_(group == g, group == g)].sum() / 2 / total - (links[group == g].sum() / (2 * total)) ** 2
        for g in set(group.tolist())
    )


def test_communities_cannot_be_improved():
    rng = np.random.default_rng(0)
    for size in (2, 5, 12, 20):
        links = np.triu(rng.integers(0, 9, (size, size)) * (rng.random((size, size)) < 0.4), 1)
        links[: size // 2, : size // 2] *= 5
        links = np.triu(links, 1) + np.triu(links, 1).T
        group = communities.find_communities(links)
        if not links.any():
            assert len(set(group.tolist())) == size
            continue
        reached = _modularity(links, group)
        names = set(group.tolist())
        for node in range(size):
            for other in names | {size}:
                changed = group.copy()
                changed[node] = other
                assert _modularity(links, changed) <= reached + 1e-9
        for a in names:
            for b in names:
                assert _modularity(links, np.where(group == a, b, group)) <= reached + 1e-9


def test_field_links_count_rows(spark):
    rows = [(["4001 B", "3101 A", "4001 B", "40 X"],), (["3101 A", "4001 B"],), (["3202 C"],), (None,), (["40 X"],)]
    found = communities.field_communities(spark.createDataFrame(rows, "fields array<string>")).collect()
    assert sorted(map(tuple, found)) == [("3101 A", 2, "3101 A"), ("3202 C", 0, "3202 C"), ("4001 B", 2, "3101 A")]
    assert communities.field_communities(spark.createDataFrame([], "fields array<string>")).count() == 0


def test_distances_equal_local_search(spark):
    rng = random.Random(6)
    teams = [[f"r{rng.randrange(60)}" for _ in range(rng.randrange(1, 4))] for _ in range(45)]
    teams += [["far", "away"], ["alone"], *([f"chain {k}", f"chain {k + 1}"] for k in range(12)), ["chain 0", "r1"], ["r1"]] + [["r1"]] * 9
    near = defaultdict(set)
    for team in teams:
        for a in team:
            near[a] |= set(team) - {a}
    distance, queue = {"r1": 0}, deque(["r1"])
    while queue:
        at = queue.popleft()
        for other in near[at] - distance.keys():
            distance[other] = distance[at] + 1
            queue.append(other)
    via = {r: min(o for o in near[r] if distance[o] == d - 1) for r, d in distance.items() if d}
    p = spark.createDataFrame([("; ".join(t),) for t in teams] + [(None,), (" ; ",)], "researchers string")
    found = {r.researcher: (r.distance, r.via) for r in collaboration.collaboration_distance(p).collect()}
    assert found == {r: (distance.get(r), via.get(r)) for r in near}
    assert collaboration.collaboration_distance(p.limit(0)).count() == 0


def test_spellings_get_one_name(spark):
    """Made-up organisations: case, spaces and punctuation don't matter, and one letter where that pays."""
    rows = [(["Ann Lab", "U. of X", "u of x"], "ANN LABORATORY"), (["Ann Lab"], "ANN LABORATORY"), (["Ann Lab"], "OTHER")]
    rows += [(["U. of X"], None), (["ann-lab"], None), (None, "NOBODY"), (["Zed", "ZED!"], None), (["Zed"], None)]
    rows += [([f"Institute {k}"], f"INSTITUTE {k}") for k in range(1000, 1100, 10)]
    p = spark.createDataFrame(rows, "organizations array<string>, organizations_std string")
    matched, hit_rates = organizations.match_organizations(p)
    found = {r.organization: (r.n, r.known, r.standard) for r in matched.collect()}
    assert found["Ann Lab"] == (3, True, "ANN LABORATORY")
    assert found["ann-lab"] == (1, False, "ANN LABORATORY")
    assert found["U. of X"] == (2, False, "U. OF X") and found["u of x"] == (1, False, "U. OF X")
    assert found["Zed"] == (2, False, "ZED") and found["ZED!"] == (1, False, "ZED")
    assert {r.rule for r in hit_rates.collect()} == {"same", "near", "upper"}


def test_known_names_are_found_again(spark, data_dir):
    matched, hit_rates = organizations.match_organizations(jobs.projects(spark, os.path.join(data_dir, "sf0.01")))
    share = {r.rule: r.share for r in hit_rates.collect()}
    assert max(share.values()) >= share["upper"] and share["same"] >= share["upper"] - 0.05
    assert matched.where("standard IS NULL").count() == 0
