"""The fourteen portfolio reports as Spark SQL, for teams that keep their reports in SQL.

Each statement reads the views ``sources.catalog.register_views`` creates (``typed_projects``,
``stop_words``); values are passed as named parameters and k as an integer. They produce the same
rows as the DataFrame functions in ``plans.reports`` (the tests compare the two) and plan the same
way: ``explode`` in the select list becomes a Generate below a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_TOP_BY_COUNT = """
WITH occ AS (SELECT explode({column}) AS {label} FROM typed_projects {where})
SELECT {label}, count(*) AS n FROM occ {label_filter}
GROUP BY {label} ORDER BY n DESC, {label} ASC NULLS LAST LIMIT {k}
"""

STATEMENTS = {
    "top_departments_funding": """
WITH occ AS (SELECT explode(departments) AS department, funding FROM typed_projects),
agg AS (SELECT department, count(*) AS n, sum(funding) AS funding FROM occ GROUP BY department),
top AS (SELECT * FROM agg ORDER BY n DESC, department ASC NULLS LAST LIMIT {k})
SELECT department, funding FROM top ORDER BY funding DESC NULLS LAST, department ASC NULLS LAST
""",
    "top_recent_fields": _TOP_BY_COUNT.format(
        column="fields", label="field", where="WHERE end_year >= :min_end_year",
        label_filter="", k="{k}",
    ),
    "top_partner_organizations": _TOP_BY_COUNT.format(
        column="organizations", label="organization", where="",
        label_filter="WHERE organization <> :home", k="{k}",
    ),
    "top_active_departments": _TOP_BY_COUNT.format(
        column="departments", label="department", where="WHERE end_date > :as_of",
        label_filter="", k="{k}",
    ),
    "funding_by_year": """
SELECT start_year, sum(funding) AS funding FROM typed_projects WHERE start_year > :after
GROUP BY start_year ORDER BY start_year DESC
""",
    "fields_in_year": """
WITH occ AS (SELECT explode(fields) AS field, funding FROM typed_projects WHERE start_year = :year)
SELECT field, count(*) AS n, sum(funding) AS funding FROM occ
GROUP BY field ORDER BY n DESC, field ASC NULLS LAST
""",
    "cancer_funding_by_year": """
SELECT start_year, sum(funding) AS funding FROM typed_projects
WHERE start_year > :after AND cancer_types IS NOT NULL
GROUP BY start_year ORDER BY start_year DESC
""",
    "title_keywords": """
WITH w AS (SELECT explode(split(regexp_replace(lower(title), :punctuation, ''), ' ')) AS word
           FROM typed_projects WHERE title IS NOT NULL)
SELECT word, count(*) AS n FROM w
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY word ORDER BY n DESC, word ASC LIMIT {k}
""",
    "top_partner_countries": """
WITH occ AS (SELECT DISTINCT country, title
             FROM (SELECT explode(countries) AS country, title FROM typed_projects)
             WHERE country <> :home)
SELECT country, count(*) AS n FROM occ GROUP BY country
ORDER BY n DESC, country ASC NULLS LAST LIMIT {k}
""",
    "longest_projects": """
WITH occ AS (SELECT title, explode(departments) AS department, start_year, end_year
             FROM typed_projects)
SELECT title, department, max(end_year) - min(start_year) AS years FROM occ
GROUP BY title, department
ORDER BY years DESC NULLS LAST, title ASC NULLS LAST, department ASC NULLS LAST LIMIT {k}
""",
    "funding_efficiency": """
WITH y AS (SELECT start_year, count(*) AS c, sum(funding) AS s FROM typed_projects
           WHERE start_year IS NOT NULL GROUP BY start_year ORDER BY start_year DESC LIMIT {years})
SELECT start_year,
       CASE WHEN s <> 0 THEN CAST(c AS DOUBLE) / s END AS projects_per_eur,
       CAST(s AS DOUBLE) / c AS eur_per_project
FROM y ORDER BY start_year DESC
""",
    "goal_summary": """
WITH occ AS (SELECT explode(goals) AS goal, funding FROM typed_projects)
SELECT goal, count(*) AS n, sum(funding) AS funding FROM occ
GROUP BY goal ORDER BY n DESC, goal ASC NULLS LAST
""",
    "top_cancer_types": _TOP_BY_COUNT.format(
        column="cancer_types", label="cancer_type", where="",
        label_filter="WHERE cancer_type <> :exclude", k="{k}",
    ),
    "top_medical_categories": """
WITH occ AS (SELECT explode(medical_categories) AS category, funding FROM typed_projects)
SELECT category, count(*) AS n, sum(funding) AS funding FROM occ GROUP BY category
ORDER BY funding DESC NULLS LAST, n DESC, category ASC NULLS LAST LIMIT {k}
""",
}

# Default parameters of each statement: row counts (formatted in) and values (bound as named
# parameters).
DEFAULTS = {
    "top_departments_funding": {"k": 5},
    "top_recent_fields": {"k": 10, "min_end_year": 2012},
    "top_partner_organizations": {"k": 100, "home": "University of Valmora"},
    "top_active_departments": {"k": 10, "as_of": None},
    "funding_by_year": {"after": 2001},
    "fields_in_year": {"year": 2020},
    "cancer_funding_by_year": {"after": 2001},
    "title_keywords": {"k": 100, "punctuation": r"[\p{Punct}\p{Cntrl}]"},
    "top_partner_countries": {"k": 10, "home": "Italy"},
    "longest_projects": {"k": 10},
    "funding_efficiency": {"years": 22},
    "goal_summary": {},
    "top_cancer_types": {"k": 25, "exclude": "Not Site-Specific Cancer"},
    "top_medical_categories": {"k": 10},
}

_COUNTS = ("k", "years")


def run_report(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run report ``name`` over the registered views; ``params`` override its defaults."""
    import datetime

    values = {**DEFAULTS[name], **params}
    if "as_of" in values and values["as_of"] is None:
        values["as_of"] = datetime.date.today()
    counts = {key: int(values.pop(key)) for key in _COUNTS if key in values}
    return spark.sql(STATEMENTS[name].format(**counts), args=values)
