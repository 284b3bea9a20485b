"""The typed project table: the export with its packed list cells parsed into label arrays.

Parsing happens once, at ingest, and the typed table is written as Parquet; every analytic reads
arrays from then on. ``typed_projects`` is the same projection, applied lazily, for callers that
read the export directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.functions.lists import parse_labels
from grantlens.functions.numbers import parse_int, parse_long
from grantlens.sources.files import csv_record, read_csv, read_csv_records
from grantlens.sources.tables import EXPORT_CSV_COLUMNS, LIST_COLUMNS, RAW_PROJECTS, require_columns

TYPED_PROJECTS = T.StructType(
    [
        T.StructField(f.name, T.ArrayType(T.StringType()) if f.name in LIST_COLUMNS else f.dataType)
        for f in RAW_PROJECTS.fields
    ]
)


def typed_projects(raw: DataFrame) -> DataFrame:
    """Parse the seven packed list columns; copy every other column unchanged."""
    return raw.select(
        *[
            parse_labels(F.col(name)).alias(name) if name in LIST_COLUMNS else F.col(name)
            for name in RAW_PROJECTS.fieldNames()
        ]
    )


def ingest_projects(spark: SparkSession, export_path: str, out_path: str) -> DataFrame:
    """Read the Parquet export against the declared schema, parse lists, write, read back.

    The load fails when the export lacks a declared column. The returned frame reads the written
    table, so later work starts from the typed Parquet files rather than from the export.
    """
    require_columns(spark, export_path, RAW_PROJECTS)
    raw = spark.read.schema(RAW_PROJECTS).parquet(export_path)
    typed_projects(raw).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(TYPED_PROJECTS).parquet(out_path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The portfolio export as a CSV file, in the layout of the Parquet export.

    The header must be exactly the export's (the load fails otherwise). Values are read as text
    and converted without failing: integers also when written with a zero decimal part, dates in
    ISO form; anything else becomes null. ``row_id`` follows the file order: it is taken from
    each row's position as read (multi-line CSV files are never split), so it is unique and
    increasing, though not consecutive across files.
    """
    header = T.StructType([T.StructField(name, T.StringType()) for name, _ in EXPORT_CSV_COLUMNS])
    text = read_csv(spark, path, header)
    types = {f.name: f.dataType for f in RAW_PROJECTS.fields}
    converters = {
        T.LongType(): parse_long,
        T.IntegerType(): parse_int,
        T.DateType(): lambda c: c.try_cast("date"),
    }
    return text.select(
        F.monotonically_increasing_id().alias("row_id"),
        *[
            converters.get(types[ours], lambda c: c)(F.col(name)).alias(ours)
            for name, ours in EXPORT_CSV_COLUMNS
        ],
    ).select(*RAW_PROJECTS.fieldNames())


def ingest_export_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Load the CSV export, parse its lists, write the typed table as Parquet and read it back."""
    typed_projects(read_export_csv(spark, csv_path)).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(TYPED_PROJECTS).parquet(out_path)


def load_csv_export(spark: SparkSession, csv_path: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Load a CSV export whose header names the project columns; list cells stay packed.

    Returns the typed rows and the text of the records that can't be read: those with too few or
    too many cells, or with a number or date that is none. Both are saved below ``out_path`` in one
    pass over the export. Empty cells are null; other text is kept as it is.
    """
    text = read_csv_records(spark, csv_path, RAW_PROJECTS.fieldNames())
    day = lambda c: F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))
    converters = {T.LongType(): parse_long, T.IntegerType(): parse_int, T.DateType(): day}
    typed, unreadable = [], F.col("row_id").isNull()
    for field in RAW_PROJECTS.fields:
        cell = F.col(field.name)
        if field.dataType in converters:
            value = converters[field.dataType](cell)
            unreadable |= cell.isNotNull() & value.isNull()
            cell = value
        typed.append(cell.alias(field.name))
    record = F.coalesce("record", F.when(unreadable, csv_record(*RAW_PROJECTS.fieldNames())))
    rows = text.select(*typed, record.alias("record"), record.isNotNull().alias("unreadable"))
    rows.write.partitionBy("unreadable").parquet(out_path)
    saved = spark.read.schema(rows.schema).parquet(out_path)
    return (
        saved.where(~F.col("unreadable")).select(*RAW_PROJECTS.fieldNames()),
        saved.where("unreadable").select("record"),
    )


def describe_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """position, column and SQL type name of each column of ``df``, in column order.

    Type names are those a DESCRIBE statement shows (``bigint``, ``date``, ``array<string>``).
    """
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, data_type string")


# ---------------------------------------------------------------------------------------------
# DuckDB statement over the raw export: the typed table.


def _typed_column_sql(name: str) -> str:
    if name not in LIST_COLUMNS:
        return name
    labels = (
        f"list_filter(list_transform(string_split({name}, ';'), lambda x: trim(x, ' ')), "
        "lambda x: x <> '')"
    )
    return f"CASE WHEN len({labels}) > 0 THEN {labels} END AS {name}"


INGEST_PROJECTS_SQL = (
    "SELECT "
    + ", ".join(_typed_column_sql(f.name) for f in RAW_PROJECTS.fields)
    + " FROM projects ORDER BY row_id"
)


# The typed table's columns from DuckDB's own description of the export: list columns become
# array<string>, the others keep their type under Spark's name for it.
DESCRIBE_PROJECTS_SQL = f"""
SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name AS "column",
       CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in LIST_COLUMNS)}) THEN 'array<string>'
            WHEN column_type = 'BIGINT' THEN 'bigint'
            WHEN column_type = 'INTEGER' THEN 'int'
            WHEN column_type = 'DATE' THEN 'date'
            WHEN column_type = 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE projects)
"""

LOAD_CSV_EXPORT_SQL = (
    "SELECT "
    + ", ".join(
        f"nullif({f.name}, '') AS {f.name}" if f.dataType == T.StringType() else f.name
        for f in RAW_PROJECTS.fields
    )
    + " FROM projects"
)
