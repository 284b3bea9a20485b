"""Portfolio reports against independent DuckDB statements, at two scales and on the odd tables."""

import os

import pytest

from grantlens import jobs
from grantlens.plans import reports
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "top_departments_funding": (jobs.top_departments_funding, reports.TOP_DEPARTMENTS_FUNDING_SQL),
    "top_funded_departments_funding": (
        jobs.top_funded_departments_funding,
        reports.TOP_FUNDED_DEPARTMENTS_FUNDING_SQL,
    ),
    "top_recent_fields": (jobs.top_recent_fields, reports.TOP_RECENT_FIELDS_SQL),
    "top_partner_organizations": (
        jobs.top_partner_organizations,
        reports.TOP_PARTNER_ORGANIZATIONS_SQL,
    ),
    "top_active_departments": (jobs.top_active_departments, reports.TOP_ACTIVE_DEPARTMENTS_SQL),
    "funding_by_year": (jobs.funding_by_year, reports.FUNDING_BY_YEAR_SQL),
    "fields_in_year": (jobs.fields_in_year, reports.FIELDS_IN_YEAR_SQL),
    "cancer_funding_by_year": (jobs.cancer_funding_by_year, reports.CANCER_FUNDING_BY_YEAR_SQL),
    "title_keywords": (jobs.title_keywords, reports.TITLE_KEYWORDS_SQL),
    "top_partner_countries": (jobs.top_partner_countries, reports.TOP_PARTNER_COUNTRIES_SQL),
    "longest_projects": (jobs.longest_projects, reports.LONGEST_PROJECTS_SQL),
    "longest_projects_per_row": (jobs.longest_projects_per_row, reports.LONGEST_PROJECTS_PER_ROW_SQL),
    "funding_efficiency": (jobs.funding_efficiency, reports.FUNDING_EFFICIENCY_SQL),
    "goal_summary": (jobs.goal_summary, reports.GOAL_SUMMARY_SQL),
    "top_cancer_types": (jobs.top_cancer_types, reports.TOP_CANCER_TYPES_SQL),
    "top_medical_categories": (jobs.top_medical_categories, reports.TOP_MEDICAL_CATEGORIES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    actual = spark_rows(job(spark, folder))
    expected = duckdb_rows(folder, sql)
    assert actual, "the report should not be empty on these tables"
    assert_same_rows(actual, expected)


def test_sql_reports_equal_dataframe_reports(spark, data_dir):
    import datetime

    from grantlens.plans import report_sql
    from grantlens.sources.catalog import register_views

    folder = os.path.join(data_dir, "odd")
    register_views(spark, folder)
    typed = jobs.projects(spark, folder)
    stop = spark.read.parquet(os.path.join(folder, "stop_words.parquet"))
    as_of = datetime.date(2026, 3, 15)
    frames = reports.default_reports(typed, stop, as_of=as_of)
    assert set(frames) == set(report_sql.STATEMENTS)
    for name, df in frames.items():
        params = {"as_of": as_of} if name == "top_active_departments" else {}
        by_sql = report_sql.run_report(spark, name, **params)
        assert by_sql.columns == df.columns, name
        assert_same_rows(spark_rows(by_sql), spark_rows(df))
