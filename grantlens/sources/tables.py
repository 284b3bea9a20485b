"""Declared schemas of the input tables and a reader that never infers types.

Every table is read against its declared schema, so a query plans the same way whatever the files
hold, and Parquet column pruning and filter pushdown apply to the declared columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The portfolio export as it arrives: one row per line, list cells still packed as text.
RAW_PROJECTS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("abstract", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("funding", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("researchers", T.StringType()),
        T.StructField("organizations", T.StringType()),
        T.StructField("organizations_std", T.StringType()),
        T.StructField("cities", T.StringType()),
        T.StructField("countries", T.StringType()),
        T.StructField("funder", T.StringType()),
        T.StructField("funder_group", T.StringType()),
        T.StructField("funder_country", T.StringType()),
        T.StructField("program", T.StringType()),
        T.StructField("fields", T.StringType()),
        T.StructField("medical_categories", T.StringType()),
        T.StructField("hrcs_hc", T.StringType()),
        T.StructField("hrcs_rac", T.StringType()),
        T.StructField("cancer_types", T.StringType()),
        T.StructField("cso", T.StringType()),
        T.StructField("departments", T.StringType()),
        T.StructField("goals", T.StringType()),
    ]
)

# Header of the portfolio export as a CSV file, in file order, and the column each one becomes.
EXPORT_CSV_COLUMNS = (
    ("Title_translated", "title"),
    ("Abstract_translated", "abstract"),
    ("Keywords", "keywords"),
    ("Funding_Amount_in_EUR", "funding"),
    ("Start_Date", "start_date"),
    ("Start_Year", "start_year"),
    ("End_Date", "end_date"),
    ("End_Year", "end_year"),
    ("Researchers", "researchers"),
    ("Research_Organization_original", "organizations"),
    ("Research_Organization_standardized", "organizations_std"),
    ("City_of_Research_organization", "cities"),
    ("Country_of_Research_organization", "countries"),
    ("Funder", "funder"),
    ("Funder_Group", "funder_group"),
    ("Funder_Country", "funder_country"),
    ("Program", "program"),
    ("Fields_of_Research_ANZSRC_2020", "fields"),
    ("RCDC_Categories", "medical_categories"),
    ("HRCS_HC_Categories", "hrcs_hc"),
    ("HRCS_RAC_Categories", "hrcs_rac"),
    ("Cancer_Types", "cancer_types"),
    ("CSO_Categories", "cso"),
    ("Units_of_Assessment", "departments"),
    ("Sustainable_Development_Goals", "goals"),
)

# Packed list columns of the export; ingest turns each into array<string>.
LIST_COLUMNS = (
    "organizations",
    "countries",
    "fields",
    "medical_categories",
    "cancer_types",
    "departments",
    "goals",
)

TOPIC_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

LEMMA_LEXICON = T.StructType(
    [T.StructField("form", T.StringType()), T.StructField("lemma", T.StringType())]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "projects": RAW_PROJECTS,
    "topic_replies": TOPIC_REPLIES,
    "stop_words": STOP_WORDS,
    "lemma_lexicon": LEMMA_LEXICON,
    "locations": LOCATIONS,
    "feed_messages": FEED_MESSAGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` against its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def require_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail when the Parquet files at ``path`` lack a column that ``schema`` declares.

    A declared schema alone would turn a missing column into nulls; this check reads only the
    file footers.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks declared columns: {', '.join(missing)}")
