"""Graph construction and queries against independent DuckDB statements (pairs enumerated there)."""

import os
from collections import Counter

import pytest

from grantlens import jobs
from grantlens.plans import graph
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

ORDERED = {
    "division_degree": (jobs.division_degree, graph.DIVISION_DEGREE_SQL),
    "goals_of_biology": (jobs.goals_of_biology, graph.GOALS_OF_BIOLOGY_SQL),
    "goals_of_engineering": (jobs.goals_of_engineering, graph.GOALS_OF_ENGINEERING_SQL),
    "graph_divisions_by_funding": (
        jobs.graph_divisions_by_funding,
        graph.GRAPH_DIVISIONS_BY_FUNDING_SQL,
    ),
    "graph_groups_by_funding": (jobs.graph_groups_by_funding, graph.GRAPH_GROUPS_BY_FUNDING_SQL),
    "cooccurring_divisions": (jobs.cooccurring_divisions, graph.COOCCURRING_DIVISIONS_SQL),
    "cooccurring_groups": (jobs.cooccurring_groups, graph.COOCCURRING_GROUPS_SQL),
    "most_interdisciplinary": (jobs.most_interdisciplinary, graph.MOST_INTERDISCIPLINARY_SQL),
    "division_department_early": (
        jobs.division_department_early,
        graph.DIVISION_DEPARTMENT_EARLY_SQL,
    ),
    "division_department_recent": (
        jobs.division_department_recent,
        graph.DIVISION_DEPARTMENT_RECENT_SQL,
    ),
}

UNORDERED = {
    "top_divisions_subgraph": (jobs.top_divisions_subgraph, graph.TOP_DIVISIONS_SUBGRAPH_SQL),
    "top_groups_subgraph": (jobs.top_groups_subgraph, graph.TOP_GROUPS_SUBGRAPH_SQL),
    "top_goals_subgraph": (jobs.top_goals_subgraph, graph.TOP_GOALS_SUBGRAPH_SQL),
    "label_vertices": (jobs.label_vertices, graph.LABEL_VERTICES_SQL),
    "project_vertices": (jobs.project_vertices, graph.PROJECT_VERTICES_SQL),
    "load_project_graph": (jobs.load_project_graph, graph.LOAD_PROJECT_GRAPH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED) + sorted(UNORDERED))
def test_graph_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    job, sql = ORDERED.get(name) or UNORDERED[name]
    actual = spark_rows(job(spark, folder))
    expected = duckdb_rows(folder, sql)
    assert actual
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("titles", "lists"),
    [
        (jobs.goal_titles_of_biology, jobs.goals_of_biology),
        (jobs.goal_titles_of_engineering, jobs.goals_of_engineering),
        (jobs.cooccurring_division_titles, jobs.cooccurring_divisions),
        (jobs.cooccurring_group_titles, jobs.cooccurring_groups),
        (jobs.division_department_titles_early, jobs.division_department_early),
        (jobs.division_department_titles_recent, jobs.division_department_recent),
    ],
)
def test_title_rows_add_up_to_the_lists(spark, data_dir, scale, titles, lists):
    folder = os.path.join(data_dir, scale)
    rows = titles(spark, folder)
    keys = [c for c in ("goal", "field", "department") if c in rows.columns]
    found: dict[tuple, Counter] = {}
    for r in rows.collect():
        group = found.setdefault(tuple(r[k] for k in keys), Counter())
        assert r.title not in group
        group[r.title] = r.matches if "matches" in rows.columns else 1
    assert found == {tuple(r[k] for k in keys): Counter(r.titles) for r in lists(spark, folder).collect()}
