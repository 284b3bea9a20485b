"""Ingest, saved reports and file round trips."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens import jobs
from grantlens.plans import ingest, reports
from grantlens.sources import files
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="grantlens-io-")


def test_ingest_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    typed = jobs.ingest_projects(spark, folder)
    assert typed.schema == ingest.TYPED_PROJECTS
    assert_same_rows(spark_rows(typed.orderBy("row_id")), duckdb_rows(folder, ingest.INGEST_PROJECTS_SQL))


def test_ingest_fails_on_missing_column(spark, scratch):
    df = spark.createDataFrame([(1, "t")], "row_id long, title string")
    df.write.parquet(f"{scratch}/export")
    with pytest.raises(ValueError, match="abstract"):
        ingest.ingest_projects(spark, f"{scratch}/export", f"{scratch}/typed")


def test_describe_lists_typed_columns(spark, data_dir):
    rows = jobs.describe_projects(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert [r.position for r in rows] == list(range(26))
    by_name = {r.column: r.data_type for r in rows}
    assert by_name["row_id"] == "bigint"
    assert by_name["start_year"] == "int"
    assert by_name["start_date"] == "date"
    assert by_name["fields"] == "array<string>"
    assert by_name["title"] == "string"
    # the table itself confirms the names DESCRIBE shows
    view = jobs.projects(spark, os.path.join(data_dir, "sf0.001"))
    view.createOrReplaceTempView("typed_projects_for_describe")
    described = spark.sql("DESCRIBE typed_projects_for_describe").collect()
    assert [(r.col_name, r.data_type) for r in described] == [(r.column, r.data_type) for r in rows]


@pytest.mark.parametrize("name,sql", [
    ("save_report_csv", reports.SAVE_REPORT_CSV_SQL),
    ("export_report_delimited", reports.EXPORT_REPORT_DELIMITED_SQL),
    ("refresh_portfolio_reports", reports.REFRESH_PORTFOLIO_REPORTS_SQL),
])
def test_saved_outputs_match_sql(spark, data_dir, name, sql):
    folder = os.path.join(data_dir, "sf0.01")
    actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert_same_rows(actual, duckdb_rows(folder, sql), ordered=name == "save_report_csv")


def test_csv_round_trip_keeps_awkward_cells(spark, scratch):
    # made-up cells for the test: commas, doubled quotes, newlines, nulls, empty text, non-ASCII
    rows = [
        ("plain", 1),
        ('a, "quoted" cell\nwith a newline', 2),
        (None, None),
        ("", 4),
        ("naïve café – ünïcode", 5),
        ("  padded with spaces\t ", 6),
    ]
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame(rows, schema).repartition(3)
    files.save_report(df, f"{scratch}/report", F.col("n").asc_nulls_last())
    back = files.read_report(spark, f"{scratch}/report", schema).collect()
    assert [r.idx for r in back] == [0, 1, 2, 3, 4, 5]
    assert [(r.text, r.n) for r in back] == [rows[0], rows[1], ("", 4), rows[4], rows[5], (None, None)]


def test_index_is_gap_free_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    indexed = files.with_index(df, F.col("v").desc()).collect()
    assert sorted(r.idx for r in indexed) == list(range(1000))
    assert all(r.v == 999 - r.idx for r in indexed)


def test_delimited_lines_are_unquoted(spark, scratch):
    # made-up row for the test: a label containing a comma
    df = spark.createDataFrame([("1 Goal, with comma", 3, None)], "goal string, n long, funding long")
    files.write_delimited(df, f"{scratch}/lines")
    assert [r.value for r in spark.read.text(f"{scratch}/lines").collect()] == ["1 Goal, with comma,3,"]


def test_word_list_reads_crlf(spark, scratch):
    path = f"{scratch}/words.txt"
    with open(path, "wb") as fh:
        fh.write(b"the\r\nof\r\nand\n")
    assert [r.word for r in files.read_word_list(spark, path).collect()] == ["the", "of", "and"]


def test_location_document_keeps_array_order(spark, scratch):
    path = f"{scratch}/places.json"
    with open(path, "w") as fh:
        fh.write('{"places": [\n {"name": "B", "lat": 1.5, "lon": 2.0},\n {"name": "A", "lat": 3.0, "lon": 4.0}\n]}')
    rows = files.read_location_document(spark, path, "places", "name", "lat", "lon").collect()
    assert [(r.location, r.position, r.partition) for r in rows] == [("B", 0, 0), ("A", 1, 0)]


def test_documents_missing_field_is_null(spark, scratch):
    path = f"{scratch}/docs.json"
    with open(path, "w") as fh:
        fh.write('{"title": "x", "topic": "t"}\n{"title": "y"}\n')
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("topic", T.StringType())])
    rows = files.read_documents(spark, path, schema).orderBy("title").collect()
    assert [(r.title, r.topic) for r in rows] == [("x", "t"), ("y", None)]


def test_export_csv_is_read_against_declared_header(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "row_id long, title string")
    files.write_csv(df, f"{scratch}/export")
    wrong = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("name", T.StringType())])
    with pytest.raises(Exception):
        files.read_csv(spark, f"{scratch}/export", wrong).collect()
    right = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("title", T.StringType())])
    assert files.read_csv(spark, f"{scratch}/export", right).collect()[0].title == "a"


def test_views_answer_sql_like_the_dataframe_report(spark, data_dir):
    from grantlens.sources.catalog import register_views

    folder = os.path.join(data_dir, "sf0.01")
    names = register_views(spark, folder, prefix="t_")
    assert "t_projects" in names and "t_typed_projects" in names
    by_sql = spark.sql(
        "SELECT start_year, sum(funding) AS funding FROM t_typed_projects "
        "WHERE start_year > 2001 GROUP BY start_year ORDER BY start_year DESC"
    )
    assert spark_rows(by_sql) == spark_rows(jobs.funding_by_year(spark, folder))


def test_saved_reports_read_back_by_name(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    typed = jobs.projects(spark, folder)
    stop = spark.read.parquet(os.path.join(folder, "stop_words.parquet"))
    wanted = {"goal_summary", "funding_efficiency"}
    made = {k: v for k, v in reports.default_reports(typed, stop).items() if k in wanted}
    for name, df in made.items():
        files.save_report(df, f"{scratch}/{name}")
    schemas = {k: v for k, v in reports.report_schemas(spark).items() if k in wanted}
    back = files.read_saved_reports(spark, scratch, schemas)
    for name in wanted:
        assert back[name].columns == made[name].columns
        assert spark_rows(back[name]) == spark_rows(made[name])


def test_describe_matches_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    actual = spark_rows(jobs.describe_projects(spark, folder))
    assert_same_rows(actual, duckdb_rows(folder, ingest.DESCRIBE_PROJECTS_SQL))


def test_typed_csv_nulls_values_that_do_not_fit(spark, scratch):
    path = f"{scratch}/typed.csv"
    with open(path, "w") as fh:
        fh.write("row_id,title\n1,a\nnot a number,b\n")
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("title", T.StringType())])
    rows = files.read_csv(spark, path, schema).collect()
    assert [(r.row_id, r.title) for r in rows] == [(1, "a"), (None, "b")]
    with pytest.raises(Exception):
        files.read_csv(spark, path, schema, mode="FAILFAST").collect()


def test_csv_export_ingest(spark, scratch):
    import datetime

    import pandas as pd

    from grantlens.sources.tables import EXPORT_CSV_COLUMNS

    # made-up export rows for the test, written the way a dataframe tool writes them
    header = [name for name, _ in EXPORT_CSV_COLUMNS]
    blank = {name: None for name in header}
    rows = [
        {**blank, "Title_translated": 'Cells, "quoted"\nover two lines', "Funding_Amount_in_EUR": 100.0,
         "Start_Date": "2020-03-01", "Start_Year": 2020.0, "End_Year": 2022.0,
         "Units_of_Assessment": "Department of X; Department of Y;",
         "Fields_of_Research_ANZSRC_2020": "40 Engineering; 4001 Aero"},
        {**blank, "Title_translated": "Second", "Funding_Amount_in_EUR": float("nan"),
         "Start_Year": "n/a", "Sustainable_Development_Goals": ";"},
    ]
    pd.DataFrame(rows, columns=header).to_csv(f"{scratch}/export.csv", index=False)
    typed = ingest.ingest_export_csv(spark, f"{scratch}/export.csv", f"{scratch}/typed").orderBy("row_id")
    got = typed.collect()
    assert typed.schema == ingest.TYPED_PROJECTS
    assert got[0].title == 'Cells, "quoted"\nover two lines'
    assert (got[0].funding, got[0].start_year, got[0].end_year) == (100, 2020, 2022)
    assert got[0].start_date == datetime.date(2020, 3, 1)
    assert got[0].departments == ["Department of X", "Department of Y"]
    assert got[0].fields == ["40 Engineering", "4001 Aero"]
    assert (got[1].title, got[1].funding, got[1].start_year, got[1].goals) == ("Second", None, None, None)
    assert got[0].row_id < got[1].row_id


def test_csv_export_with_another_header_fails(spark, scratch):
    import pandas as pd

    pd.DataFrame({"title": ["x"]}).to_csv(f"{scratch}/other.csv", index=False)
    with pytest.raises(Exception):
        ingest.read_export_csv(spark, f"{scratch}/other.csv").collect()
