"""Errors in export rows that distort the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.lists import parse_labels
from grantlens.functions.text import is_blank
from grantlens.sources.tables import RAW_PROJECTS

ALIGNED = ("organizations", "cities", "countries")
LABELLED = ("fields", "medical_categories", "cancer_types", "departments", "goals")


def _differ(a: Column, b: Column) -> Column:
    return F.coalesce(a != b, F.lit(False))


def _copies(raw: DataFrame) -> DataFrame:
    """row_id of rows that repeat all other columns of a row with a smaller one."""
    values = F.to_json(F.struct(*(c for c in raw.columns if c != "row_id")), {"ignoreNullFields": "false"})
    rows = raw.select("row_id", F.sha2(values, 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("row_id").alias("first"), F.max("row_id").alias("last"))
    return rows.join(first.where("first < last"), "digest").where("row_id > first").select("row_id")


def _misspelt(raw: DataFrame) -> DataFrame:
    """row_id of rows with a label that is more often written in another way.

    Two labels of a column are the same but for their spelling if they are equal in lower case and
    without white space. The usual spelling is in most rows, ties to the first by code point.
    """
    names = (*LABELLED, "organizations", "countries")
    labels = F.array(*(F.struct(F.lit(c).alias("column"), F.array_distinct(parse_labels(c)).alias("labels")) for c in names))
    listed = (
        raw.select("row_id", F.explode(labels).alias("c"))
        .select("row_id", "c.column", F.explode("c.labels").alias("label"))
    )
    counts = listed.groupBy("column", "label").agg(F.count(F.lit(1)).alias("n"))
    key = F.regexp_replace(F.lower("label"), r"[\s\p{Z}]", "")
    usual = counts.groupBy("column", key.alias("key")).agg(
        F.min(F.struct(-F.col("n"), "label"))["label"].alias("usual"), F.count(F.lit(1)).alias("ways")
    )
    others = (
        counts.withColumn("key", key)
        .join(usual.where("ways > 1"), ["column", "key"])
        .where("label <> usual")
        .select("column", "label")
    )
    return listed.join(others, ["column", "label"], "left_semi").select("row_id")


def check_projects(raw: DataFrame) -> DataFrame:
    """(``row_id``, ``problem``): every problem of every row of the raw export.

    ``no_title``: no title; ``copy``: a repeated row; ``year``: a year that isn't its date's; ``order``: an
    end before the start; ``places``: organisations, cities and countries that can't be aligned;
    ``repeat``: a label listed twice; ``spelling``: a label that is mostly written in another way. A
    comparison with a null finds nothing.
    """
    count = lambda c: F.when(F.col(c).isNotNull(), F.coalesce(F.size(parse_labels(c)), F.lit(0)))
    twice = lambda c: F.size(F.array_distinct(parse_labels(c))) < F.size(parse_labels(c))
    a, b, c = map(count, ALIGNED)
    found = {
        "no_title": is_blank(F.col("title")),
        "year": _differ(F.col("start_year"), F.year("start_date")) | _differ(F.col("end_year"), F.year("end_date")),
        "order": F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False))
        | F.coalesce(F.col("end_year") < F.col("start_year"), F.lit(False)),
        "places": _differ(a, b) | _differ(b, c) | _differ(a, c),
        "repeat": reduce(Column.__or__, (F.coalesce(parse_labels(c).isNotNull() & twice(c), F.lit(False)) for c in LABELLED)),
    }
    names = F.array_compact(F.array(*(F.when(wrong, F.lit(name)) for name, wrong in found.items())))
    in_row = raw.select("row_id", F.explode(names).alias("problem"))
    across = [rows.distinct().withColumn("problem", F.lit(name)) for name, rows in (("copy", _copies(raw)), ("spelling", _misspelt(raw)))]
    return reduce(DataFrame.unionByName, across, in_row)


# ---------------------------------------------------------------------------------------------
# DuckDB statement over the raw export.


def _labels_sql(column: str) -> str:
    return f"list_filter(list_transform(string_split({column}, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')"


def _unequal_sql(a: str, b: str) -> str:
    return f"len({_labels_sql(a)}) <> len({_labels_sql(b)})"


_OTHERS = ", ".join(c for c in RAW_PROJECTS.fieldNames() if c != "row_id")
_LISTED_SQL = " UNION ALL ".join(
    f"SELECT row_id, '{c}' AS col, unnest(list_distinct({_labels_sql(c)})) AS label FROM projects"
    for c in (*LABELLED, "organizations", "countries")
)
CHECK_PROJECTS_SQL = f"""
WITH listed AS ({_LISTED_SQL}),
counts AS (SELECT col, label, count(*) AS n, regexp_replace(lower(label), '\\s', '', 'g') AS key FROM listed GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY col, key ORDER BY n DESC, label) AS place FROM counts)
SELECT row_id, 'no_title' AS problem FROM projects WHERE title IS NULL OR regexp_matches(title, '^\\s*$')
UNION ALL SELECT row_id, 'copy' FROM
  (SELECT row_id, row_number() OVER (PARTITION BY {_OTHERS} ORDER BY row_id) AS place FROM projects) WHERE place > 1
UNION ALL SELECT row_id, 'year' FROM projects WHERE start_year <> year(start_date) OR end_year <> year(end_date)
UNION ALL SELECT row_id, 'order' FROM projects WHERE end_date < start_date OR end_year < start_year
UNION ALL SELECT row_id, 'places' FROM projects WHERE {_unequal_sql("organizations", "cities")}
  OR {_unequal_sql("cities", "countries")} OR {_unequal_sql("organizations", "countries")}
UNION ALL SELECT row_id, 'repeat' FROM projects
  WHERE {" OR ".join(f"len(list_distinct({_labels_sql(c)})) < len({_labels_sql(c)})" for c in LABELLED)}
UNION ALL SELECT DISTINCT row_id, 'spelling' FROM listed JOIN ranked USING (col, label) WHERE place > 1
"""
