"""Taxonomy, topic and enrichment analytics against independent DuckDB statements."""

import os

import pytest

from grantlens import jobs
from grantlens.plans import topics
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrich_projects_matches_sql(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    df = jobs.enrich_projects(spark, folder).orderBy("row_id")
    assert df.columns[-1] == "topic" and "abstract" not in df.columns
    assert_same_rows(spark_rows(df), duckdb_rows(folder, topics.ENRICH_PROJECTS_SQL))


def test_enrichment_with_a_model_asks_once_per_title(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    seen = spark.sparkContext.accumulator(0)

    def model(request):
        # made-up model for the test: echoes the request with plural nouns
        seen.add(1)
        return request + " cells"

    enriched = jobs.enrich_projects_with_model(spark, folder, model)
    rows = enriched.select("title", "topic").collect()
    titles = {r.title for r in rows if r.title is not None and r.title.strip()}
    assert seen.value == len(titles)
    for r in rows:
        if r.title is not None and r.title.strip():
            assert r.topic is not None and r.topic.endswith(" cell")
        else:
            assert r.topic is None
