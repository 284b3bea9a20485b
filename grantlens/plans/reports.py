"""The fourteen portfolio reports.

Each takes the typed project table (label arrays parsed, see ``plans.ingest``) and returns a small,
ordered, lazy DataFrame. A project's whole funding is credited to each of its labels, so sums by
label do not add up to the portfolio total. Sums stay 64-bit and skip nulls; a sum over only
nulls is null. Ties in every top-k are broken by the group keys ascending, nulls last.

Each report has a DuckDB statement beside it, over the raw export registered as ``projects`` (and
``stop_words``), that states the same result independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import as_of_date, title_words
from grantlens.operators.joins import anti_join_words
from grantlens.operators.labels import explode_labels, label_summary
from grantlens.operators.ranking import asc, desc, top_k, top_k_resort
from grantlens.plans.ingest import TYPED_PROJECTS
from grantlens.sources.tables import STOP_WORDS


def labels_sql(column: str) -> str:
    """DuckDB expression for the labels of a packed list cell (split, trim spaces, drop empties)."""
    return (
        f"list_filter(list_transform(string_split({column}, ';'), lambda x: trim(x, ' ')), "
        "lambda x: x <> '')"
    )


# ---------------------------------------------------------------------------------------------
# Departments


def top_departments_funding(p: DataFrame, k: int = 5, funded_only: bool = False) -> DataFrame:
    """Funding of the k departments with most project rows, largest funding first.

    The k departments are picked by occurrence count (ties by name); ``funded_only`` restricts
    both the count and the sum to rows with known funding.
    """
    where = F.col("funding").isNotNull() if funded_only else None
    summary = label_summary(p, "departments", "department", where=where, total="funding")
    picked = top_k_resort(
        summary, k, [desc("n"), asc("department")], [desc("funding"), asc("department")]
    )
    return picked.select("department", "funding")


TOP_DEPARTMENTS_FUNDING_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('departments')}) AS department, funding FROM projects),
agg AS (SELECT department, count(*) AS n, CAST(sum(funding) AS BIGINT) AS funding
        FROM occ GROUP BY department),
top AS (SELECT * FROM agg ORDER BY n DESC, department ASC NULLS LAST LIMIT 5)
SELECT department, funding FROM top ORDER BY funding DESC NULLS LAST, department ASC NULLS LAST
"""

TOP_FUNDED_DEPARTMENTS_FUNDING_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('departments')}) AS department, funding FROM projects
             WHERE funding IS NOT NULL),
agg AS (SELECT department, count(*) AS n, CAST(sum(funding) AS BIGINT) AS funding
        FROM occ GROUP BY department),
top AS (SELECT * FROM agg ORDER BY n DESC, department ASC NULLS LAST LIMIT 5)
SELECT department, funding FROM top ORDER BY funding DESC NULLS LAST, department ASC NULLS LAST
"""


def top_active_departments(p: DataFrame, as_of=None, k: int = 10) -> DataFrame:
    """The k departments with most project rows whose end date is after ``as_of`` (default today)."""
    summary = label_summary(
        p, "departments", "department", where=F.col("end_date") > as_of_date(as_of)
    )
    return top_k(summary, k, desc("n"), asc("department"))


TOP_ACTIVE_DEPARTMENTS_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('departments')}) AS department FROM projects
             WHERE end_date > current_date)
SELECT department, count(*) AS n FROM occ GROUP BY department
ORDER BY n DESC, department ASC NULLS LAST LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Fields, organisations, countries, cancer types, medical categories, goals


def top_recent_fields(p: DataFrame, min_end_year: int = 2012, k: int = 10) -> DataFrame:
    """The k research fields (both levels) with most rows ending in or after ``min_end_year``."""
    summary = label_summary(p, "fields", "field", where=F.col("end_year") >= min_end_year)
    return top_k(summary, k, desc("n"), asc("field"))


TOP_RECENT_FIELDS_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('fields')}) AS field FROM projects WHERE end_year >= 2012)
SELECT field, count(*) AS n FROM occ GROUP BY field ORDER BY n DESC, field ASC NULLS LAST LIMIT 10
"""


def top_partner_organizations(
    p: DataFrame, home: str = "University of Valmora", k: int = 100
) -> DataFrame:
    """The k organisations other than ``home`` mentioned most often; repeats in a row count."""
    summary = label_summary(
        p, "organizations", "organization", label_filter=lambda label: label != home
    )
    return top_k(summary, k, desc("n"), asc("organization"))


TOP_PARTNER_ORGANIZATIONS_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('organizations')}) AS organization FROM projects)
SELECT organization, count(*) AS n FROM occ WHERE organization <> 'University of Valmora'
GROUP BY organization ORDER BY n DESC, organization ASC NULLS LAST LIMIT 100
"""


def fields_in_year(p: DataFrame, year: int = 2020) -> DataFrame:
    """Rows and funding per research field for projects starting in ``year``; all fields."""
    summary = label_summary(p, "fields", "field", where=F.col("start_year") == year, total="funding")
    return summary.orderBy(desc("n"), asc("field"))


FIELDS_IN_YEAR_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('fields')}) AS field, funding FROM projects
             WHERE start_year = 2020)
SELECT field, count(*) AS n, CAST(sum(funding) AS BIGINT) AS funding FROM occ
GROUP BY field ORDER BY n DESC, field ASC NULLS LAST
"""


def top_partner_countries(p: DataFrame, home: str = "Italy", k: int = 10) -> DataFrame:
    """The k countries other than ``home`` taking part in most distinct titles.

    Pairs (country, title) are made distinct first; a null title is one value of its own.
    """
    pairs = (
        explode_labels(p, "countries", "country", "title")
        .where(F.col("country") != home)
        .distinct()
    )
    summary = pairs.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return top_k(summary, k, desc("n"), asc("country"))


TOP_PARTNER_COUNTRIES_SQL = f"""
WITH occ AS (SELECT DISTINCT unnest({labels_sql('countries')}) AS country, title FROM projects)
SELECT country, count(*) AS n FROM occ WHERE country <> 'Italy'
GROUP BY country ORDER BY n DESC, country ASC NULLS LAST LIMIT 10
"""


def top_cancer_types(
    p: DataFrame, exclude: str = "Not Site-Specific Cancer", k: int = 25
) -> DataFrame:
    """The k cancer types named in most rows, without the catch-all label."""
    summary = label_summary(
        p, "cancer_types", "cancer_type", label_filter=lambda label: label != exclude
    )
    return top_k(summary, k, desc("n"), asc("cancer_type"))


TOP_CANCER_TYPES_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('cancer_types')}) AS cancer_type FROM projects)
SELECT cancer_type, count(*) AS n FROM occ WHERE cancer_type <> 'Not Site-Specific Cancer'
GROUP BY cancer_type ORDER BY n DESC, cancer_type ASC NULLS LAST LIMIT 25
"""


def top_medical_categories(p: DataFrame, k: int = 10) -> DataFrame:
    """The k medical categories with most funding, with their row counts."""
    summary = label_summary(p, "medical_categories", "category", total="funding")
    return top_k(summary, k, desc("funding"), desc("n"), asc("category")).select(
        "category", "n", "funding"
    )


TOP_MEDICAL_CATEGORIES_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('medical_categories')}) AS category, funding FROM projects)
SELECT category, count(*) AS n, CAST(sum(funding) AS BIGINT) AS funding FROM occ
GROUP BY category ORDER BY funding DESC NULLS LAST, n DESC, category ASC NULLS LAST LIMIT 10
"""


def goal_summary(p: DataFrame) -> DataFrame:
    """Rows and funding per sustainability goal; all goals."""
    summary = label_summary(p, "goals", "goal", total="funding")
    return summary.orderBy(desc("n"), asc("goal"))


GOAL_SUMMARY_SQL = f"""
WITH occ AS (SELECT unnest({labels_sql('goals')}) AS goal, funding FROM projects)
SELECT goal, count(*) AS n, CAST(sum(funding) AS BIGINT) AS funding FROM occ
GROUP BY goal ORDER BY n DESC, goal ASC NULLS LAST
"""


# ---------------------------------------------------------------------------------------------
# Years


def funding_by_year(p: DataFrame, after: int = 2001) -> DataFrame:
    """Total funding per start year after ``after``, latest year first."""
    return (
        p.where(F.col("start_year") > after)
        .groupBy("start_year")
        .agg(F.sum("funding").alias("funding"))
        .orderBy(F.col("start_year").desc())
    )


FUNDING_BY_YEAR_SQL = """
SELECT start_year, CAST(sum(funding) AS BIGINT) AS funding FROM projects
WHERE start_year > 2001 GROUP BY start_year ORDER BY start_year DESC
"""


def cancer_funding_by_year(p: DataFrame, after: int = 2001) -> DataFrame:
    """``funding_by_year`` over rows naming at least one cancer type, each row once."""
    return funding_by_year(p.where(F.col("cancer_types").isNotNull()), after)


CANCER_FUNDING_BY_YEAR_SQL = f"""
SELECT start_year, CAST(sum(funding) AS BIGINT) AS funding FROM projects
WHERE start_year > 2001 AND len({labels_sql('cancer_types')}) > 0
GROUP BY start_year ORDER BY start_year DESC
"""


def funding_efficiency(p: DataFrame, years: int = 22) -> DataFrame:
    """Projects per euro and euros per project for each of the latest ``years`` start years.

    Both divide by all rows of the year, unfunded ones included, so euros per project is not the
    mean of the known amounts. A year with no known funding, or none but zeros, has no ratio.
    """
    per_year = (
        p.where(F.col("start_year").isNotNull())
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("c"), F.sum("funding").alias("s"))
    )
    latest = top_k(per_year, years, F.col("start_year").desc())
    return latest.select(
        "start_year",
        F.when(F.col("s") != 0, F.col("c").cast("double") / F.col("s")).alias("projects_per_eur"),
        (F.col("s").cast("double") / F.col("c")).alias("eur_per_project"),
    ).orderBy(F.col("start_year").desc())


FUNDING_EFFICIENCY_SQL = """
WITH y AS (SELECT start_year, count(*) AS c, sum(funding) AS s FROM projects
           WHERE start_year IS NOT NULL GROUP BY start_year ORDER BY start_year DESC LIMIT 22)
SELECT start_year, CAST(c AS DOUBLE) / CAST(nullif(s, 0) AS DOUBLE) AS projects_per_eur,
       CAST(s AS DOUBLE) / CAST(c AS DOUBLE) AS eur_per_project
FROM y ORDER BY start_year DESC
"""


# ---------------------------------------------------------------------------------------------
# Titles


def title_keywords(p: DataFrame, stop: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent title words, stop words removed.

    Titles are lower-cased, ASCII punctuation and control characters deleted (so ``gene-editing``
    becomes ``geneediting``), and split on the space character. Words are counted before the stop
    list is applied, so the broadcast anti join probes one row per distinct word.
    """
    words = p.select(F.explode(title_words(F.col("title"))).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(anti_join_words(counts, "word", stop), k, desc("n"), asc("word"))


TITLE_KEYWORDS_SQL = """
WITH w AS (SELECT unnest(string_split(regexp_replace(lower(title), '[[:punct:][:cntrl:]]', '', 'g'), ' '))
                  AS word FROM projects WHERE title IS NOT NULL)
SELECT word, count(*) AS n FROM w
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word ORDER BY n DESC, word ASC LIMIT 100
"""


# ---------------------------------------------------------------------------------------------
# Durations


def longest_projects(p: DataFrame, k: int = 10, per_row: bool = False) -> DataFrame:
    """The k (title, department) pairs with the longest span in years.

    By default the span runs from the first start year to the last end year over all rows of the
    pair; with ``per_row`` each row's own duration counts and distinct triples are ranked.
    """
    occ = explode_labels(p, "departments", "department", "title", "start_year", "end_year")
    if per_row:
        spans = occ.select(
            "title", "department", (F.col("end_year") - F.col("start_year")).alias("years")
        ).distinct()
    else:
        spans = occ.groupBy("title", "department").agg(
            (F.max("end_year") - F.min("start_year")).alias("years")
        )
    return top_k(spans, k, desc("years"), asc("title"), asc("department"))


LONGEST_PROJECTS_SQL = f"""
WITH occ AS (SELECT title, unnest({labels_sql('departments')}) AS department, start_year, end_year
             FROM projects)
SELECT title, department, CAST(max(end_year) - min(start_year) AS INTEGER) AS years FROM occ
GROUP BY title, department
ORDER BY years DESC NULLS LAST, title ASC NULLS LAST, department ASC NULLS LAST LIMIT 10
"""

LONGEST_PROJECTS_PER_ROW_SQL = f"""
WITH occ AS (SELECT DISTINCT title, unnest({labels_sql('departments')}) AS department,
                    CAST(end_year - start_year AS INTEGER) AS years FROM projects)
SELECT title, department, years FROM occ
ORDER BY years DESC NULLS LAST, title ASC NULLS LAST, department ASC NULLS LAST LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# The fourteen reports with their default parameters, for jobs that run them all.


def report_schemas(spark) -> dict:
    """The column types of every default report, from its plan (nothing is run)."""
    empty = spark.createDataFrame([], TYPED_PROJECTS)
    stop = spark.createDataFrame([], STOP_WORDS)
    return {name: df.schema for name, df in default_reports(empty, stop).items()}


def default_reports(p: DataFrame, stop: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Every report by name, each already sorted in its report order."""
    return {
        "top_departments_funding": top_departments_funding(p),
        "top_recent_fields": top_recent_fields(p),
        "top_partner_organizations": top_partner_organizations(p),
        "top_active_departments": top_active_departments(p, as_of=as_of),
        "funding_by_year": funding_by_year(p),
        "fields_in_year": fields_in_year(p),
        "cancer_funding_by_year": cancer_funding_by_year(p),
        "title_keywords": title_keywords(p, stop),
        "top_partner_countries": top_partner_countries(p),
        "longest_projects": longest_projects(p),
        "funding_efficiency": funding_efficiency(p),
        "goal_summary": goal_summary(p),
        "top_cancer_types": top_cancer_types(p),
        "top_medical_categories": top_medical_categories(p),
    }


SAVE_REPORT_CSV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_year DESC) - 1 AS INTEGER) AS idx, start_year, funding
FROM ({FUNDING_BY_YEAR_SQL}) ORDER BY idx
"""

EXPORT_REPORT_DELIMITED_SQL = f"""
SELECT concat_ws(',', coalesce(goal, ''), coalesce(CAST(n AS VARCHAR), ''),
                 coalesce(CAST(funding AS VARCHAR), '')) AS line
FROM ({GOAL_SUMMARY_SQL})
"""

REPORT_SQL = {
    "top_departments_funding": TOP_DEPARTMENTS_FUNDING_SQL,
    "top_recent_fields": TOP_RECENT_FIELDS_SQL,
    "top_partner_organizations": TOP_PARTNER_ORGANIZATIONS_SQL,
    "top_active_departments": TOP_ACTIVE_DEPARTMENTS_SQL,
    "funding_by_year": FUNDING_BY_YEAR_SQL,
    "fields_in_year": FIELDS_IN_YEAR_SQL,
    "cancer_funding_by_year": CANCER_FUNDING_BY_YEAR_SQL,
    "title_keywords": TITLE_KEYWORDS_SQL,
    "top_partner_countries": TOP_PARTNER_COUNTRIES_SQL,
    "longest_projects": LONGEST_PROJECTS_SQL,
    "funding_efficiency": FUNDING_EFFICIENCY_SQL,
    "goal_summary": GOAL_SUMMARY_SQL,
    "top_cancer_types": TOP_CANCER_TYPES_SQL,
    "top_medical_categories": TOP_MEDICAL_CATEGORIES_SQL,
}

REFRESH_PORTFOLIO_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql})" for name, sql in REPORT_SQL.items()
)
