"""The project-label graph and its queries, as joins and aggregates over three tables.

* ``edges(title, kind, label, row_id)``: one edge per project row with a title and per label of
  its ``fields`` (kind ``field``), ``goals`` (``goal``) and ``departments`` (``department``).
  Edges are never merged, so repeated titles and repeated labels give repeated edges.
* ``vertices(title, funding, start_year, row_id)``: one vertex per title, holding the values of its
  row with the largest ``row_id`` (a later null replaces an earlier value).
* ``label_vertices(kind, label, n)``: one vertex per distinct label of each kind, with its degree.

All patterns have at most two hops, so no graph library or iteration is needed. Two-hop matches
are never enumerated pair by pair: each side is first reduced to per-title multiplicities (so a
title held by a large share of rows collapses to one row per label inside the map tasks), and the
number of matches is their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.functions.lists import is_level_word
from grantlens.operators.ranking import asc, desc, top_k
from grantlens.plans.reports import labels_sql
from grantlens.plans.topics import TITLE_TOPICS_CTE
from grantlens.sources.workspace import shared_root

FIELD, GOAL, DEPARTMENT = "field", "goal", "department"
GROUP, DIVISION = 4, 2

_KINDS = ((FIELD, "fields"), (GOAL, "goals"), (DEPARTMENT, "departments"))


def graph_edges(p: DataFrame, kinds=(FIELD, GOAL, DEPARTMENT)) -> DataFrame:
    """One edge per row with a non-null title and per label of its label lists.

    ``kinds`` limits the edges to the kinds a query reads, so the other lists are never parsed.
    """
    empty = F.array().cast("array<string>")

    def tag(kind):
        return lambda label: F.struct(F.lit(kind).alias("kind"), label.alias("label"))

    tagged = F.concat(
        *[
            F.transform(F.coalesce(F.col(column), empty), tag(kind))
            for kind, column in _KINDS
            if kind in kinds
        ]
    )
    return p.where(F.col("title").isNotNull()).select("title", F.inline(tagged), "row_id")


def vertex_values(p: DataFrame) -> DataFrame:
    """One vertex per non-null title with the funding (as double) and start year of its last row."""
    last = F.max_by(
        F.struct(F.col("funding").cast("double").alias("funding"), "start_year", "row_id"),
        "row_id",
    )
    return (
        p.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(last.alias("v"))
        .select("title", "v.funding", "v.start_year", "v.row_id")
    )


def project_vertices(p: DataFrame, topics: DataFrame) -> DataFrame:
    """Vertices with the lemmatised topic of their title (``topics``: title -> topic)."""
    return (
        vertex_values(p)
        .join(topics, "title", "left")
        .select("title", "funding", "start_year", "topic", "row_id")
    )


def label_vertices(edges: DataFrame) -> DataFrame:
    """One vertex per distinct (kind, label), with ``n`` its number of edges."""
    return edges.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("n"))


def _level_edges(edges: DataFrame, kind: str, level: int | None) -> DataFrame:
    sel = edges.where(F.col("kind") == kind)
    if level is not None:
        sel = sel.where(is_level_word(F.col("label"), level))
    return sel


def _sorted_titles(title: Column, times: Column | None = None) -> Column:
    """Sorted list of titles gathered in a group, each repeated ``times`` times."""
    if times is None:
        return F.sort_array(F.collect_list(title))
    pairs = F.array_sort(F.collect_list(F.struct(title.alias("t"), times.alias("m"))))
    return F.flatten(F.transform(pairs, lambda x: F.array_repeat(x["t"], x["m"].cast("int"))))


def save_bucketed(
    edges: DataFrame,
    vertices: DataFrame,
    edges_table: str,
    vertices_table: str,
    buckets: int,
) -> None:
    """Save edges and vertices as catalog tables bucketed and sorted by title.

    Queries over ``spark.table(edges_table)`` and ``spark.table(vertices_table)`` then join on
    title, and count per (title, label), inside the buckets: both sides already sit in the same
    ``buckets`` partitions by title, so those steps need no shuffle.
    """
    for df, table in ((edges, edges_table), (vertices, vertices_table)):
        df.write.bucketBy(buckets, "title").sortBy("title").saveAsTable(table)


# ---------------------------------------------------------------------------------------------
# Degrees and subgraphs


def label_degree(edges: DataFrame, kind: str, level: int | None, alias: str, k: int) -> DataFrame:
    """The k labels of one kind (and level) with most edges; ties by label."""
    degree = (
        _level_edges(edges, kind, level)
        .groupBy(F.col("label").alias(alias))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(degree, k, desc("n"), asc(alias))


def top_subgraph(edges: DataFrame, kind: str, level: int | None, alias: str, k: int = 10):
    """Every edge of the k highest-degree labels: (label, title), duplicate edges kept.

    The k labels are broadcast: their number is bounded by k.
    """
    top = label_degree(edges, kind, level, alias, k).select(F.col(alias).alias("label"))
    return (
        _level_edges(edges, kind, level)
        .join(F.broadcast(top), "label")
        .select(F.col("label").alias(alias), "title")
    )


# ---------------------------------------------------------------------------------------------
# Two-hop patterns


def goal_titles(edges: DataFrame, field: str) -> DataFrame:
    """(goal, title, matches): titles that link ``field`` to a goal, one row for each of the two.

    A match is a (field edge, goal edge) pair of one title, so a title with two edges to the field
    and two to a goal gives four. One pass over the edges counts them per (title, kind, label);
    a window over each title's few aggregated rows gives its number of field edges, and
    ``matches`` is the product of the two counts.
    """
    relevant = edges.where(
        ((F.col("kind") == FIELD) & (F.col("label") == field)) | (F.col("kind") == GOAL)
    )
    per_label = relevant.groupBy("title", "kind", "label").agg(F.count(F.lit(1)).alias("c"))
    field_edges = F.sum(F.when(F.col("kind") == FIELD, F.col("c"))).over(
        Window.partitionBy("title")
    )
    return (
        per_label.withColumn("mf", field_edges)
        .where((F.col("kind") == GOAL) & F.col("mf").isNotNull())
        .select(F.col("label").alias("goal"), "title", (F.col("mf") * F.col("c")).alias("matches"))
    )


def goals_of_field(edges: DataFrame, field: str, with_members: bool = True) -> DataFrame:
    """Goals reached by projects with an edge to ``field``, with the matched titles.

    ``n`` counts the matches of ``goal_titles``, and ``titles`` repeats each title once per match.
    On large inputs ``goal_titles`` itself holds the same in far fewer values.
    """
    aggs = [F.sum("matches").alias("n")]
    if with_members:
        aggs.insert(0, _sorted_titles(F.col("title"), F.col("matches")).alias("titles"))
    out = goal_titles(edges, field).groupBy("goal").agg(*aggs)
    cols = ["field", "goal"] + (["titles"] if with_members else []) + ["n"]
    return out.withColumn("field", F.lit(field)).select(*cols).orderBy(desc("n"), asc("goal"))


def graph_fields_by_funding(
    edges: DataFrame, vertices: DataFrame, level: int, k: int = 10
) -> DataFrame:
    """The k field labels of one level with most vertex funding summed over their edges.

    Edges are first counted per (title, label), then joined to the title's vertex, so a title with
    two edges to a label contributes its funding twice. Unknown funding counts as 0.
    """
    per_title = (
        _level_edges(edges, FIELD, level)
        .groupBy("title", "label")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    weighted = per_title.join(vertices.select("title", "funding"), "title")
    totals = weighted.groupBy(F.col("label").alias("field")).agg(
        F.sum(F.coalesce(F.col("funding"), F.lit(0.0)) * F.col("m")).alias("funding")
    )
    return top_k(totals, k, desc("funding"), asc("field"))


def cooccurring_titles(
    edges: DataFrame, vertices: DataFrame, anchor: str, level: int, after: int | None = None
) -> DataFrame:
    """(field, title, matches): edges to the labels of one level, of titles with an edge to ``anchor``.

    With ``after``, only titles whose vertex starts later take part. One pass over the field
    edges counts them per (title, label); a window over each title's few aggregated rows tells
    whether the title reaches the anchor.
    """
    label = F.col("label")
    relevant = edges.where(
        (F.col("kind") == FIELD) & ((label == anchor) | is_level_word(label, level))
    )
    per_label = relevant.groupBy("title", "label").agg(F.count(F.lit(1)).alias("c"))
    reaches_anchor = F.max(label == anchor).over(Window.partitionBy("title"))
    chosen = per_label.withColumn("anchored", reaches_anchor).where(
        F.col("anchored") & is_level_word(label, level)
    )
    if after is not None:
        recent = vertices.where(F.col("start_year") > after).select("title")
        chosen = chosen.join(recent, "title", "left_semi")
    return chosen.select(label.alias("field"), "title", F.col("c").alias("matches"))


def cooccurring_fields(
    edges: DataFrame,
    vertices: DataFrame,
    anchor: str,
    level: int,
    after: int | None = None,
    with_members: bool = True,
) -> DataFrame:
    """Field labels of one level on projects that also have a field edge to ``anchor``.

    ``n`` counts the edges of ``cooccurring_titles`` (the anchor itself included); ``titles`` lists
    the title of each counted edge.
    """
    aggs = [F.sum("matches").alias("n")]
    if with_members:
        aggs.insert(0, _sorted_titles(F.col("title"), F.col("matches")).alias("titles"))
    titles = cooccurring_titles(edges, vertices, anchor, level, after)
    return titles.groupBy("field").agg(*aggs).orderBy(desc("n"), asc("field"))


def most_interdisciplinary(edges: DataFrame, k: int = 5) -> DataFrame:
    """The k titles linked to most distinct field groups, with those groups sorted."""
    distinct_groups = _level_edges(edges, FIELD, GROUP).select("title", "label").distinct()
    per_title = distinct_groups.groupBy("title").agg(
        F.sort_array(F.collect_list("label")).alias("fields"), F.count(F.lit(1)).alias("n")
    )
    return top_k(per_title, k, desc("n"), asc("title"))


def division_department_titles(
    edges: DataFrame, vertices: DataFrame, lo: int, hi: int, k: int = 10
) -> DataFrame:
    """(field, department, title, n): the titles shared by the k top (division, department) pairs.

    Pairs are ranked by ``n``, their number of distinct titles that started in [lo, hi].

    Each side is reduced to distinct (title, label) first, so a title contributes one triple per
    pair of its distinct labels however many rows repeat it; the pair count per title is bounded
    by the label vocabularies. The triples are materialised once in the shared checkpoint folder;
    the top k pairs, with their counts, then select the triples whose titles are listed.
    """
    in_range = vertices.where(F.col("start_year").between(lo, hi)).select("title")
    divisions = (
        _level_edges(edges, FIELD, DIVISION).select("title", F.col("label").alias("field")).distinct()
    )
    departments = (
        edges.where(F.col("kind") == DEPARTMENT)
        .select("title", F.col("label").alias("department"))
        .distinct()
    )
    shared_root(edges.sparkSession)
    triples = (
        divisions.join(departments, "title").join(in_range, "title", "left_semi").checkpoint()
    )
    counts = triples.groupBy("field", "department").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, k, desc("n"), asc("field"), asc("department"))
    return triples.join(F.broadcast(top), ["field", "department"]).select("field", "department", "title", "n")


def division_department(
    edges: DataFrame, vertices: DataFrame, lo: int, hi: int, k: int = 10
) -> DataFrame:
    """The k pairs of ``division_department_titles``, each with the sorted list of its titles."""
    members = division_department_titles(edges, vertices, lo, hi, k)
    listed = members.groupBy("field", "department", "n").agg(
        _sorted_titles(F.col("title")).alias("titles")
    )
    return listed.select("field", "department", "titles", "n").orderBy(
        desc("n"), asc("field"), asc("department")
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the raw export.

GRAPH_CTE = f"""
edges AS (
  SELECT title, 'field' AS kind, unnest({labels_sql('fields')}) AS label, row_id
    FROM projects WHERE title IS NOT NULL
  UNION ALL
  SELECT title, 'goal' AS kind, unnest({labels_sql('goals')}) AS label, row_id
    FROM projects WHERE title IS NOT NULL
  UNION ALL
  SELECT title, 'department' AS kind, unnest({labels_sql('departments')}) AS label, row_id
    FROM projects WHERE title IS NOT NULL),
vrank AS (SELECT title, CAST(funding AS DOUBLE) AS funding, start_year, row_id,
                 row_number() OVER (PARTITION BY title ORDER BY row_id DESC) AS rn
          FROM projects WHERE title IS NOT NULL),
vertices AS (SELECT title, funding, start_year, row_id FROM vrank WHERE rn = 1)
"""

_DIV = r"regexp_matches(label, '^[0-9]{2}([^\pL\pN_]|$)')"
_GRP = r"regexp_matches(label, '^[0-9]{4}([^\pL\pN_]|$)')"

LOAD_PROJECT_GRAPH_SQL = f"""
WITH {GRAPH_CTE}
SELECT title, kind, label, row_id FROM edges
"""

LABEL_VERTICES_SQL = f"""
WITH {GRAPH_CTE}
SELECT kind, label, count(*) AS n FROM edges GROUP BY kind, label
"""


def _subgraph_sql(kind: str, cond: str, alias: str) -> str:
    return f"""
WITH {GRAPH_CTE},
sel AS (SELECT * FROM edges WHERE kind = '{kind}' AND {cond}),
top AS (SELECT label, count(*) AS n FROM sel GROUP BY label ORDER BY n DESC, label ASC LIMIT 10)
SELECT sel.label AS {alias}, sel.title FROM sel JOIN top ON sel.label = top.label
"""


TOP_DIVISIONS_SUBGRAPH_SQL = _subgraph_sql("field", _DIV, "field")
TOP_GROUPS_SUBGRAPH_SQL = _subgraph_sql("field", _GRP, "field")
TOP_GOALS_SUBGRAPH_SQL = _subgraph_sql("goal", "TRUE", "goal")

DIVISION_DEGREE_SQL = f"""
WITH {GRAPH_CTE}
SELECT label AS field, count(*) AS n FROM edges WHERE kind = 'field' AND {_DIV}
GROUP BY label ORDER BY n DESC, field ASC LIMIT 5
"""


def _goals_of_sql(field: str) -> str:
    return f"""
WITH {GRAPH_CTE},
pairs AS (SELECT g.label AS goal, f.title FROM edges f JOIN edges g ON f.title = g.title
          WHERE f.kind = 'field' AND f.label = '{field}' AND g.kind = 'goal')
SELECT '{field}' AS field, goal, list_sort(list(title)) AS titles, count(*) AS n FROM pairs
GROUP BY goal ORDER BY n DESC, goal ASC
"""


GOALS_OF_BIOLOGY_SQL = _goals_of_sql("31 Living Systems")
GOALS_OF_ENGINEERING_SQL = _goals_of_sql("40 Engineering Studies")


def _graph_funding_sql(cond: str) -> str:
    return f"""
WITH {GRAPH_CTE}
SELECT e.label AS field, sum(coalesce(v.funding, 0.0)) AS funding
FROM edges e JOIN vertices v ON e.title = v.title
WHERE e.kind = 'field' AND {cond.replace('label', 'e.label')}
GROUP BY e.label ORDER BY funding DESC, field ASC LIMIT 10
"""


GRAPH_DIVISIONS_BY_FUNDING_SQL = _graph_funding_sql(_DIV)
GRAPH_GROUPS_BY_FUNDING_SQL = _graph_funding_sql(_GRP)


def _cooccurring_sql(anchor: str, cond: str, year_cond: str) -> str:
    return f"""
WITH {GRAPH_CTE},
anchored AS (SELECT DISTINCT e.title FROM edges e JOIN vertices v ON e.title = v.title
             WHERE e.kind = 'field' AND e.label = '{anchor}' AND {year_cond})
SELECT label AS field, list_sort(list(title)) AS titles, count(*) AS n FROM edges
WHERE kind = 'field' AND {cond} AND title IN (SELECT title FROM anchored)
GROUP BY label ORDER BY n DESC, field ASC
"""


COOCCURRING_DIVISIONS_SQL = _cooccurring_sql(
    "40 Engineering Studies", _DIV, "v.start_year > 2020"
)
COOCCURRING_GROUPS_SQL = _cooccurring_sql("4001 Genetic Studies", _GRP, "TRUE")

MOST_INTERDISCIPLINARY_SQL = f"""
WITH {GRAPH_CTE},
d AS (SELECT DISTINCT title, label FROM edges WHERE kind = 'field' AND {_GRP})
SELECT title, list_sort(list(label)) AS fields, count(*) AS n FROM d
GROUP BY title ORDER BY n DESC, title ASC LIMIT 5
"""


def _division_department_sql(lo: int, hi: int) -> str:
    return f"""
WITH {GRAPH_CTE},
t AS (SELECT title FROM vertices WHERE start_year BETWEEN {lo} AND {hi}),
d AS (SELECT DISTINCT title, label AS field FROM edges
      WHERE kind = 'field' AND {_DIV} AND title IN (SELECT title FROM t)),
p AS (SELECT DISTINCT title, label AS department FROM edges
      WHERE kind = 'department' AND title IN (SELECT title FROM t))
SELECT d.field, p.department, list_sort(list(d.title)) AS titles, count(*) AS n
FROM d JOIN p ON d.title = p.title
GROUP BY d.field, p.department ORDER BY n DESC, field ASC, department ASC LIMIT 10
"""


DIVISION_DEPARTMENT_EARLY_SQL = _division_department_sql(1980, 2001)
DIVISION_DEPARTMENT_RECENT_SQL = _division_department_sql(2002, 2023)

PROJECT_VERTICES_SQL = f"""
WITH {TITLE_TOPICS_CTE}, {GRAPH_CTE}
SELECT v.title, v.funding, v.start_year, tt.topic, v.row_id
FROM vertices v LEFT JOIN title_topics tt ON v.title = tt.title
"""
