"""File sources and sinks: CSV exports and reports, delimited text, word lists, JSON documents.

CSV is always read and written with ``"`` as both quote and escape character, so a quote inside a
cell is doubled, and with multi-line cells allowed: a cell holding a comma, doubled quotes and a
newline survives a round trip unchanged. Nulls are written as empty fields and read back as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.sources.workspace import shared_root

_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # The writer trims cells unless told not to; leading and trailing spaces are data here.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The writer quotes an empty string ("") and leaves null as an empty field. The reader would turn
# both into null, so quoted empties are read through this stand-in and restored to ''.
_QUOTED_EMPTY = "\u0000"


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read CSV with a header.

    With ``schema`` the header must name exactly the declared columns, in order (the load fails
    otherwise) and nothing is inferred; a value that does not fit its column's type becomes null
    (``mode="FAILFAST"`` fails instead). Without a schema, types are inferred in an extra pass.
    """
    reader = spark.read.options(**_CSV)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    df = (
        reader.schema(schema)
        .option("enforceSchema", "false")
        .option("mode", mode)
        .option("emptyValue", _QUOTED_EMPTY)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) != _QUOTED_EMPTY, F.col(f.name))
            .when(F.col(f.name) == _QUOTED_EMPTY, F.lit(""))
            .alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_csv_records(spark: SparkSession, path: str, columns: list[str], record: str = "record") -> DataFrame:
    """Every record of a CSV with a header as text columns; empty cells are null.

    ``record`` holds the text of a record with too few or too many cells, and is null otherwise.
    Records end in a line feed; other line breaks inside a cell are kept.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*columns, record]])
    return (
        spark.read.options(**_CSV, lineSep="\n", enforceSchema="false", columnNameOfCorruptRecord=record)
        .schema(schema)
        .csv(path)
    )


def csv_record(*columns: str) -> Column:
    """The columns as the text of one CSV record."""
    return F.to_csv(F.struct(*columns), {k: v for k, v in _CSV.items() if k not in ("header", "multiLine")})


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**_CSV).csv(path)


def with_index(df: DataFrame, *order: Column, name: str = "idx") -> DataFrame:
    """Prefix a 0-based, gap-free row index in ``order`` (default: the order ``df`` is sorted in).

    The sorted rows are checkpointed into the shared checkpoint folder so that their partitioning
    is fixed, each partition's row count is taken, and a running total over the (few) partitions
    gives every partition its first index. No step gathers the rows in one task.
    """
    shared_root(df.sparkSession)
    ordered = (df.orderBy(*order) if order else df).checkpoint(eager=True)
    tagged = ordered.select(
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        *[F.col(c) for c in df.columns],
    )
    first_ids = tagged.groupBy("_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    starts = first_ids.select(
        "_part",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    return tagged.join(F.broadcast(starts), "_part").select(
        (F.col("_start") + F.col("_id") - F.col("_first")).cast("int").alias(name),
        *df.columns,
    )


def save_report(df: DataFrame, path: str, *order: Column) -> None:
    """Write a report as CSV with a header and a leading 0-based ``idx`` column in ``order``."""
    write_csv(with_index(df, *order), path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved report with its declared column types (``idx`` first), in index order."""
    full = T.StructType([T.StructField("idx", T.IntegerType())] + list(schema.fields))
    return read_csv(spark, path, full).orderBy("idx")


def delimited_lines(df: DataFrame, sep: str = ",") -> DataFrame:
    """One ``line`` per row: the fields as text joined by ``sep``, unquoted; null is empty."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as unquoted, header-less delimited text. Not meant to be read back."""
    delimited_lines(df, sep).write.text(path)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A text file with one word per line (LF or CRLF) as a one-column ``word`` table."""
    return spark.read.text(path).select(F.col("value").alias("word"))


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines documents against a declared schema; a missing field is null."""
    return spark.read.schema(schema).json(path)


def read_location_document(
    spark: SparkSession,
    path: str,
    array_field: str,
    name: str = "name",
    latitude: str = "latitude",
    longitude: str = "longitude",
    partition: int = 0,
) -> DataFrame:
    """A JSON document holding one array of places as ``locations`` rows, in array order."""
    place = T.StructType(
        [
            T.StructField(name, T.StringType()),
            T.StructField(latitude, T.DoubleType()),
            T.StructField(longitude, T.DoubleType()),
        ]
    )
    doc = spark.read.schema(
        T.StructType([T.StructField(array_field, T.ArrayType(place))])
    ).json(path, multiLine=True)
    return doc.select(F.posexplode(array_field).alias("position", "p")).select(
        F.col(f"p.{name}").alias("location"),
        F.col(f"p.{latitude}").alias("latitude"),
        F.col(f"p.{longitude}").alias("longitude"),
        F.col("position").cast("int").alias("position"),
        F.lit(partition).alias("partition"),
    )


def read_snapshot_files(
    spark: SparkSession, root: str, schema: T.StructType, location: str | None = None
) -> DataFrame:
    """Snapshot JSON files stored as ``root/location=<name>/...``; one location's or all.

    Filtering on ``location`` prunes the other locations' folders before any file is opened.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("location", T.StringType())])
    df = spark.read.schema(full).json(root)
    return df if location is None else df.where(F.col("location") == location)


def read_saved_reports(spark: SparkSession, root: str, schemas: dict) -> dict[str, DataFrame]:
    """Load each report saved as ``root/<name>`` by name, without its index column."""
    return {
        name: read_report(spark, f"{root.rstrip('/')}/{name}", schema).drop("idx")
        for name, schema in schemas.items()
    }


def read_named_snapshot_files(
    spark: SparkSession, folder: str, schema: T.StructType, suffix: str = ".json"
) -> DataFrame:
    """Snapshot files saved one per location, the location being the file name without suffix.

    The name comes from each row's file metadata, so no listing happens on the driver beyond
    Spark's own.
    """
    df = spark.read.schema(schema).json(f"{folder.rstrip('/')}/*{suffix}")
    # File names arrive URL-encoded; a literal '+' must not turn into a space when decoded.
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))
    location = F.when(name.endswith(suffix), F.expr(f"left(name, length(name) - {len(suffix)})"))
    return df.select(*schema.fieldNames(), name.alias("name")).select(
        *schema.fieldNames(), location.alias("location")
    )
