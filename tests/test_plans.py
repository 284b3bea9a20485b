"""Properties of the physical plans, checked on the formatted plan text."""

import contextlib
import io
import os

import pytest

from grantlens import jobs
from grantlens.plans import reports
from grantlens.sources.tables import read_table
from grantlens.streaming import feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Every job that reads the tables; the two that call outside services are checked separately.
LAZY_JOBS = [
    "top_departments_funding", "top_funded_departments_funding", "top_recent_fields",
    "top_partner_organizations", "top_active_departments", "funding_by_year", "fields_in_year",
    "cancer_funding_by_year", "title_keywords", "top_partner_countries", "longest_projects",
    "longest_projects_per_row", "funding_efficiency", "goal_summary", "top_cancer_types",
    "top_medical_categories", "lemmatize_topics", "enriched_projects", "top_groups_by_count",
    "top_divisions_by_count", "top_groups_by_funding", "top_divisions_by_funding", "top_goals",
    "field_trend", "yearly_field_rank_by_count", "yearly_field_rank_by_funding", "topic_words",
    "topic_words_folded", "topic_words_by_field", "project_vertices", "label_vertices",
    "top_divisions_subgraph", "top_groups_subgraph", "top_goals_subgraph", "division_degree",
    "goals_of_biology", "goals_of_engineering", "graph_divisions_by_funding",
    "graph_groups_by_funding", "cooccurring_divisions", "cooccurring_groups",
    "most_interdisciplinary", "division_department_early", "division_department_recent",
    "route_unkeyed_messages", "latest_snapshots", "current_conditions", "temperature_series",
    "humidity_series", "wind_series", "pressure_series", "past_precipitation",
    "precipitation_outlook", "daily_mean_temperature", "consume_forecast_feed",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_and_no_pair_joins(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text, f"{name} plans {node}"


def report_plan(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    typed = jobs.projects(spark, folder)
    stop = spark.read.parquet(os.path.join(folder, "stop_words.parquet"))
    return plan_text(reports.default_reports(typed, stop)[name])


@pytest.mark.parametrize("name,columns", [
    ("top_departments_funding", "struct<funding:bigint,departments:string>"),
    ("funding_by_year", "struct<funding:bigint,start_year:int>"),
    ("title_keywords", "struct<title:string>"),
    ("top_partner_countries", "struct<title:string,countries:string>"),
])
def test_report_scans_read_only_needed_columns(spark, data_dir, name, columns):
    assert f"ReadSchema: {columns}" in report_plan(spark, data_dir, name)


def test_year_filter_reaches_the_scan(spark, data_dir):
    assert "GreaterThan(start_year,2001)" in report_plan(spark, data_dir, "funding_by_year")


def test_label_aggregates_combine_before_the_shuffle(spark, data_dir):
    text = report_plan(spark, data_dir, "goal_summary")
    assert "partial_count" in text and "partial_sum" in text


def test_bucketed_graph_tables_join_without_a_title_shuffle(spark, data_dir):
    from grantlens.plans import graph

    p = jobs.projects(spark, os.path.join(data_dir, "sf0.01"))
    edges, vertices = graph.graph_edges(p), graph.vertex_values(p)
    graph.save_bucketed(edges, vertices, "bucketed_edges", "bucketed_vertices", 8)
    stored_edges, stored_vertices = spark.table("bucketed_edges"), spark.table("bucketed_vertices")
    by_tables = graph.graph_fields_by_funding(stored_edges, stored_vertices, graph.DIVISION)
    text = plan_text(by_tables)
    assert "hashpartitioning(title" not in text
    direct = graph.graph_fields_by_funding(edges, vertices, graph.DIVISION)
    assert "hashpartitioning(title" in plan_text(direct)
    assert by_tables.collect() == direct.collect()


def test_routing_never_windows_a_whole_feed_partition(spark, data_dir):
    import re

    text = plan_text(jobs.route_unkeyed_messages(spark, os.path.join(data_dir, "sf0.001")))
    assert "windowspecdefinition(partition#" in text
    assert not re.search(r"windowspecdefinition\(partition#\d+L?, offset", text)
    assert not re.search(r"windowspecdefinition\(partition#\d+L?, run", text)


def test_enrichment_join_is_salted(spark, data_dir):
    text = plan_text(jobs.enriched_projects(spark, os.path.join(data_dir, "sf0.001")))
    assert "_salt" in text


def test_keyed_payloads_are_not_shuffled(spark, data_dir):
    """Keyed snapshots go from the scan to the hourly rows; routing alone reads no JSON."""
    messages = read_table(spark, os.path.join(data_dir, "sf0.01"), "feed_messages")
    repeated = spark.createDataFrame([(0, 1)], "partition int, offset long")
    plan = feed.keyed_payloads(messages, repeated)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
