"""SQL access: the input tables and the typed project table as temporary views.

After ``register_views(spark, folder)`` the tables can be queried with ``spark.sql``; the views
are plain lazy plans, so SQL queries get the same pruning and pushdown as DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from grantlens.plans.ingest import typed_projects
from grantlens.sources.tables import SCHEMAS, read_table


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Register every input table as ``<prefix><name>`` and the parsed export as
    ``<prefix>typed_projects``; return the view names."""
    names = []
    for name in SCHEMAS:
        read_table(spark, folder, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    typed_projects(read_table(spark, folder, "projects")).createOrReplaceTempView(
        prefix + "typed_projects"
    )
    names.append(prefix + "typed_projects")
    return names
