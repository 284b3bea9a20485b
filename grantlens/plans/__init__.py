"""The named analytics, each a function from DataFrames to a lazy DataFrame.

* ``ingest``     - the typed project table (list cells parsed into arrays), from Parquet or CSV.
* ``reports``    - the fourteen portfolio reports; ``report_sql`` has them as Spark SQL.
* ``taxonomy``   - research-field levels, goals, yearly ranks and topic words.
* ``topics``     - latest replies per title, lemmatisation, enrichment, topic generation.
* ``graph``      - the project-label graph: edges, vertices and the two-hop queries.
* ``weather``    - current conditions, hourly series, daily means and the flattened hourly table.
"""
