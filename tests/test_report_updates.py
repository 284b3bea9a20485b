"""Reports made from fact counts, and counts brought up to date from changed rows."""

import os

import pytest
from pyspark.sql import functions as F

from grantlens import jobs
from grantlens.plans import reports
from grantlens.plans.report_updates import FactStore, fact_counts, reports_from_facts
from grantlens.sources.tables import read_table
from tests.oracle import assert_same_rows, spark_rows

AS_OF = "2026-03-15"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_from_facts_equal_reports(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    stop = read_table(spark, path, "stop_words")
    export = jobs.projects(spark, path).cache()
    made = reports_from_facts(fact_counts(export).cache(), stop, AS_OF)
    expected = reports.default_reports(export, stop, as_of=AS_OF)
    assert made.keys() == expected.keys()
    for name, report in made.items():
        assert report.dtypes == expected[name].dtypes
        assert_same_rows(spark_rows(report), spark_rows(expected[name]))


def test_changes_count_once(spark, data_dir, tmp_path):
    export = jobs.projects(spark, os.path.join(data_dir, "sf0.001"))
    later = F.col("row_id") % 3 == 0
    store = FactStore(export.where(~later), str(tmp_path))
    change = export.where(later).withColumns({"change": F.col("row_id"), "sign": F.lit(1)})
    store.apply(change.unionByName(change))
    store.apply(change)
    facts = lambda df: sorted(map(repr, df.collect()))
    assert facts(store.facts) == facts(fact_counts(export))
    store.apply(change.withColumns({"change": -F.col("row_id"), "sign": F.lit(-1)}))
    assert facts(store.facts) == facts(fact_counts(export.where(~later)))


def test_sql_reports_equal_saved_ones(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    rows = lambda df: sorted((r.report, r.record) for r in df.collect())
    assert rows(jobs.portfolio_reports_in_sql(spark, path)) == rows(jobs.load_saved_reports(spark, path))
