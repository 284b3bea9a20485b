"""Profiles and influence against small hand-computed or brute-force results."""

import random

import numpy as np

from grantlens.plans.collaboration import organization_influence, researcher_profiles

COLUMNS = "row_id long, funding long, start_year int, end_year int, researchers string, fields array<string>"


def test_profiles_count_rows_groups_and_coworkers(spark):
    rows = [
        (1, 5, 2001, None, " Ann; Bob ;Ann", ["4001 B", "4001 B", "40 X"]),
        (2, None, 1999, 2003, "Ann", ["3101 A"]),
        (3, 7, None, 2002, "Bob;Cy", None),
        (4, 9, 2000, 2001, " ; ", ["3101 A"]),
        (5, 9, 2000, 2001, None, None),
    ]
    found = {r.researcher: tuple(r)[1:] for r in researcher_profiles(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {
        "Ann": (2, 5, 1999, 2003, "3101 A", 1),
        "Bob": (2, 12, 2001, 2002, "4001 B", 2),
        "Cy": (1, 7, None, 2002, None, 1),
    }


def _solved(teams):
    names = sorted({o for t in teams for o in t})
    place = {o: k for k, o in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for team in teams:
        for a in set(team):
            for b in set(team) - {a}:
                weight[place[a], place[b]] += 1
    total = weight.sum(axis=0)
    moves = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * moves, np.full(len(names), 0.15 / len(names)))
    return {o: ((weight[k] > 0).sum(), scores[k]) for k, o in enumerate(names)}


def test_influence_solves_the_equations(spark):
    rng = random.Random(1)
    some = [[rng.choice("abcdefghij") for _ in range(rng.randrange(1, 4))] for _ in range(25)]
    for teams in ([["x"], ["y", "y"]], [["a", "b"]], [*some, ["alone"], ["far", "off"]]):
        rows = spark.createDataFrame([(t,) for t in [*teams, None]], "organizations array<string>")
        found = {r.organization: (r.partners, r.score) for r in organization_influence(rows).collect()}
        expected = _solved(teams)
        assert found.keys() == expected.keys()
        for name, (partners, score) in expected.items():
            assert found[name][0] == partners and abs(found[name][1] - score) < 1e-10
    assert organization_influence(rows.where("false")).count() == 0
