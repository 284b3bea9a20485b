"""The fourteen portfolio reports, kept up to date from changed export rows alone.

``fact_counts`` reduces export rows to the facts that the reports count: a department with an end date,
a country with a title, and so on, each with its number of rows and their funding. Such counts can
be added and subtracted, so a change needs only the old and the new values of the rows it touches.
``reports_from_facts`` makes the reports from the counts; a label that leaves a top list lets the next
one in, and a span shrinks with the last row that stretched it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.functions.text import as_of_date, title_words
from grantlens.operators.joins import anti_join_words
from grantlens.operators.ranking import asc, desc, top_k, top_k_resort

# What a fact may consist of. Each kind fills the columns it needs.
KEYS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("first", T.IntegerType()),
        T.StructField("last", T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
AMOUNTS = ("n", "funded", "funding")


def _fact(kind: str, **values: Column) -> Column:
    given = values | {"kind": F.lit(kind)}
    return F.struct(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in KEYS.fields))


def _each(labels: Column, fact) -> Column:
    return F.coalesce(F.transform(labels, fact), F.array().cast(T.ArrayType(KEYS)))


def fact_counts(p: DataFrame, sign: str | None = None) -> DataFrame:
    """(``KEYS``, ``n``, ``funded``, ``funding``) of typed export rows.

    ``sign`` names a column with 1 for rows to add and -1 for rows to subtract.
    """
    title, start, end = F.col("title"), F.col("start_year"), F.col("end_year")
    cancer = F.col("cancer_types").isNotNull().cast("string")
    facts = F.concat(
        F.array(_fact("year", first=start, label=cancer)),
        _each(F.col("departments"), lambda x: _fact("department", label=x, day=F.col("end_date"))),
        _each(F.col("departments"), lambda x: _fact("span", label=x, title=title, first=start, last=end)),
        _each(F.col("fields"), lambda x: _fact("field", label=x, first=start, last=end)),
        _each(F.col("countries"), lambda x: _fact("country", label=x, title=title)),
        _each(F.col("organizations"), lambda x: _fact("organization", label=x)),
        _each(F.col("goals"), lambda x: _fact("goal", label=x)),
        _each(F.col("cancer_types"), lambda x: _fact("cancer", label=x)),
        _each(F.col("medical_categories"), lambda x: _fact("medical", label=x)),
        _each(title_words(title), lambda x: _fact("word", label=x)),
    )
    weight = F.lit(1).cast("long") if sign is None else F.col(sign).cast("long")
    rows = p.select(
        F.explode(facts).alias("fact"),
        weight.alias("n"),
        F.when(F.col("funding").isNotNull(), weight).otherwise(0).alias("funded"),
        (weight * F.coalesce("funding", F.lit(0))).alias("funding"),
    )
    return add_facts(rows.select("fact.*", *AMOUNTS))


def add_facts(facts: DataFrame) -> DataFrame:
    """Facts summed up; those that no row has any more are gone.

    An altered row can leave the number of rows as it is and still change their funding.
    """
    summed = facts.groupBy(*KEYS.fieldNames()).agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    return summed.where("n <> 0 OR funded <> 0 OR funding <> 0")


def reports_from_facts(facts: DataFrame, stop: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The fourteen reports with their default parameters, by name, each in its order."""

    def count(kind: str, name: str, column: str = "label", where: Column | None = None) -> DataFrame:
        rows = facts.where(F.col("kind") == kind)
        funding = F.when(F.sum("funded") > 0, F.sum("funding"))
        return (rows if where is None else rows.where(where)).groupBy(F.col(column).alias(name)).agg(
            F.sum("n").alias("n"), funding.alias("funding")
        )

    departments = count("department", "department")
    years = count("year", "start_year", "first", F.col("first").isNotNull())
    cancer_years = count("year", "start_year", "first", (F.col("first") > 2001) & (F.col("label") == "true"))
    latest = top_k(years, 22, desc("start_year"))
    countries = facts.where((F.col("kind") == "country") & (F.col("label") != "Italy"))
    spans = facts.where(F.col("kind") == "span").groupBy("title", F.col("label").alias("department"))
    words = anti_join_words(count("word", "word", where=F.col("label") != ""), "word", stop)
    listed = lambda df, k, name: top_k(df.select(name, "n"), k, desc("n"), asc(name))
    return {
        "top_departments_funding": top_k_resort(
            departments, 5, [desc("n"), asc("department")], [desc("funding"), asc("department")]
        ).select("department", "funding"),
        "top_recent_fields": listed(count("field", "field", where=F.col("last") >= 2012), 10, "field"),
        "top_partner_organizations": listed(
            count("organization", "organization", where=F.col("label") != "University of Valmora"), 100, "organization"
        ),
        "top_active_departments": listed(
            count("department", "department", where=F.col("day") > as_of_date(as_of)), 10, "department"
        ),
        "funding_by_year": years.where("start_year > 2001").select("start_year", "funding").orderBy(desc("start_year")),
        "fields_in_year": count("field", "field", where=F.col("first") == 2020).orderBy(desc("n"), asc("field")),
        "cancer_funding_by_year": cancer_years.select("start_year", "funding").orderBy(desc("start_year")),
        "title_keywords": listed(words, 100, "word"),
        "top_partner_countries": listed(
            countries.groupBy(F.col("label").alias("country")).agg(F.count(F.lit(1)).alias("n")), 10, "country"
        ),
        "longest_projects": top_k(
            spans.agg((F.max("last") - F.min("first")).alias("years")), 10, desc("years"), asc("title"), asc("department")
        ),
        "funding_efficiency": latest.select(
            "start_year",
            F.when(F.col("funding") != 0, F.col("n").cast("double") / F.col("funding")).alias("projects_per_eur"),
            (F.col("funding").cast("double") / F.col("n")).alias("eur_per_project"),
        ).orderBy(desc("start_year")),
        "goal_summary": count("goal", "goal").orderBy(desc("n"), asc("goal")),
        "top_cancer_types": listed(
            count("cancer", "cancer_type", where=F.col("label") != "Not Site-Specific Cancer"), 25, "cancer_type"
        ),
        "top_medical_categories": top_k(count("medical", "category"), 10, desc("funding"), desc("n"), asc("category")),
    }


class FactStore:
    """Fact counts in a folder, one version for every update, with the changes applied so far.

    A version is complete before the next step reads it, and earlier ones stay as they are, so an
    interrupted update can simply run again.
    """

    def __init__(self, export: DataFrame, folder: str):
        """Count the facts of a typed export and save them as the first version."""
        self.spark, self.folder, self.version = export.sparkSession, folder, 0
        no_changes = self.spark.createDataFrame([], "change long")
        self._save(fact_counts(export), no_changes)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{self.version}/{table}"

    def _save(self, facts: DataFrame, applied: DataFrame) -> None:
        facts.write.parquet(self._path("facts"))
        applied.write.parquet(self._path("applied"))
        self.facts = self.spark.read.schema(facts.schema).parquet(self._path("facts"))
        self.applied = self.spark.read.schema("change long").parquet(self._path("applied"))

    def apply(self, changes: DataFrame) -> None:
        """Add and subtract the rows of ``changes``: typed export rows with ``change`` and ``sign``.

        ``change`` numbers the changes; an altered row has two rows of one number, its old values with
        ``sign`` -1 and its new ones with 1. A number that was applied before, or comes twice, counts once.
        """
        new = changes.dropDuplicates(["change", "sign"]).join(self.applied, "change", "left_anti")
        facts = add_facts(self.facts.unionByName(fact_counts(new, "sign")))
        applied = self.applied.unionByName(new.select("change").distinct())
        self.version += 1
        self._save(facts, applied)
