"""Counts and funding for every combination of year, division, department and goal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.lists import is_level


def _with_any(labels: Column) -> Column:
    """The distinct labels of a row and null, which stands for any label or none."""
    absent = F.array(F.lit(None).cast("string"))
    return F.when(labels.isNull(), absent).otherwise(F.concat(absent, F.array_distinct(labels)))


def portfolio_cube(p: DataFrame) -> DataFrame:
    """start_year, division, department, goal, n and funding, with all subtotals.

    Null stands for any value. A row counts once for every combination of its values, however often it
    lists a label, so subtotals can be less than the sum of their parts. ``funding`` is null if no
    row of a combination knows it.
    """
    year = F.when(F.col("start_year").isNull(), F.array("start_year")).otherwise(
        F.array(F.lit(None).cast("int"), "start_year")
    )
    dimensions = {
        "start_year": year,
        "division": _with_any(F.filter("fields", lambda label: is_level(label, 2))),
        "department": _with_any(F.col("departments")),
        "goal": _with_any(F.col("goals")),
    }
    rows = p.select("funding", *(values.alias(name) for name, values in dimensions.items()))
    for name in dimensions:
        rows = rows.withColumn(name, F.explode(name))
    return rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("n"), F.sum("funding").alias("funding"))


# ---------------------------------------------------------------------------------------------
# DuckDB statement over the raw export.


def _values_sql(column: str, where: str = "true") -> str:
    labels = f"list_transform(string_split({column}, ';'), lambda x: trim(x, ' '))"
    return f"list_concat([NULL], list_distinct(list_filter({labels}, lambda x: x <> '' AND {where})))"


PORTFOLIO_CUBE_SQL = f"""
WITH y AS (SELECT row_id, funding, unnest(CASE WHEN start_year IS NULL THEN [NULL] ELSE [NULL, start_year] END)
                  AS start_year, fields, departments, goals FROM projects),
a AS (SELECT * REPLACE (unnest({_values_sql("fields", "regexp_matches(x, '^[0-9][0-9] ')")}) AS fields) FROM y),
b AS (SELECT * REPLACE (unnest({_values_sql("departments")}) AS departments) FROM a),
c AS (SELECT * REPLACE (unnest({_values_sql("goals")}) AS goals) FROM b)
SELECT start_year, fields AS division, departments AS department, goals AS goal, count(*) AS n,
       CAST(sum(funding) AS BIGINT) AS funding
FROM c GROUP BY ALL
"""
