"""grantlens: analytics over a funded-research portfolio and a weather forecast feed, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   - typed readers and writers (Parquet tables, CSV exports, JSON documents, text lists).
* ``functions`` - column expressions (label-list parsing, title tokenising, weather labels).
* ``operators`` - reusable relational building blocks (label summaries, ordered top-k,
  size-checked broadcast joins).
* ``plans``     - the named analytics: portfolio reports, taxonomy and topic analytics, the project-label
  graph, topic enrichment and the weather series.
* ``streaming`` - the forecast feed: routing, latest snapshot per location, publishing, and a
  Structured Streaming consumer.
* ``jobs``      - one entry point per analytic, taking ``(spark, folder)`` where ``folder`` holds the
  input tables as Parquet files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
