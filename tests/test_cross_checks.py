"""Figures computed along two different paths must agree.

The graph merges rows by title, so graph and document figures agree only where titles are unique;
those checks run on the rows whose title occurs once.
"""

import os

from pyspark.sql import functions as F

from grantlens import jobs
from grantlens.plans import graph, reports


def unique_title_rows(spark, folder):
    p = jobs.projects(spark, folder).where(F.col("title").isNotNull())
    once = p.groupBy("title").count().where("count = 1").select("title")
    return p.join(once, "title", "left_semi")


def test_refresh_counts_equal_the_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    saved = {r.report: r.rows for r in jobs.refresh_portfolio_reports(spark, folder).collect()}
    typed = jobs.projects(spark, folder)
    stop = spark.read.parquet(os.path.join(folder, "stop_words.parquet"))
    direct = {name: df.count() for name, df in reports.default_reports(typed, stop).items()}
    assert saved == direct
