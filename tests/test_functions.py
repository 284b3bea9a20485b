"""Column expressions on small made-up values."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from grantlens.functions.lists import split_on, tokenize
from grantlens.functions.numbers import parse_double, parse_int, parse_long
from grantlens.functions.text import is_blank, topic_tokens
from grantlens.sources import files
from grantlens.streaming.feed import SNAPSHOT, local_time


def test_split_on_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a; b;; c; ",)], "s string")
    assert df.select(split_on(F.col("s"), "; ").alias("x")).first().x == ["a", "b;", "c", ""]
    assert df.select(split_on(F.col("s"), ";").alias("x")).first().x == ["a", " b", "", " c", " "]


def test_tokenize_drops_empty_pieces(spark):
    df = spark.createDataFrame([('Cells, "gene" (editing)*  now',)], "s string")
    assert df.select(tokenize(F.col("s")).alias("x")).first().x == ["Cells", "gene", "editing", "now"]


def test_number_parsing(spark):
    df = spark.createDataFrame([("2020",), ("2020.0",), ("2020.5",), ("x",), (None,), (" 7 ",)], "s string")
    got = df.select(parse_int(F.col("s")).alias("i"), parse_long(F.col("s")).alias("l"),
                    parse_double(F.col("s")).alias("d")).collect()
    assert [r.i for r in got] == [2020, 2020, None, None, None, 7]
    assert [r.l for r in got] == [2020, 2020, None, None, None, 7]
    assert [r.d for r in got][:3] == [2020.0, 2020.0, 2020.5]


def test_topic_tokens_and_blank(spark):
    df = spark.createDataFrame([("Café & co,naïve. x2 y",), ("\t \n",), ("",)], "s string")
    rows = df.select(topic_tokens(F.col("s")).alias("t"), is_blank(F.col("s")).alias("b")).collect()
    assert rows[0].t == ["Café", "&", "co", ",", "naïve", ".", "x2", "y"]
    assert [r.b for r in rows] == [False, True, True]


def test_snapshot_files_by_location(spark):
    root = tempfile.mkdtemp(prefix="grantlens-snap-")
    for place, temp in (("Alpha", 1.5), ("Beta", 2.5)):
        os.makedirs(f"{root}/location={place}")
        with open(f"{root}/location={place}/s.json", "w") as fh:
            fh.write(json.dumps({"current_weather": {"time": "2026-03-01T00:00", "temperature": temp}}))
    one = files.read_snapshot_files(spark, root, SNAPSHOT, "Beta").collect()
    assert [(r.location, r.current_weather.temperature) for r in one] == [("Beta", 2.5)]
    assert files.read_snapshot_files(spark, root, SNAPSHOT).count() == 2
    t = files.read_snapshot_files(spark, root, SNAPSHOT, "Alpha").select(
        local_time(F.col("current_weather.time")).alias("t")).first().t
    assert (t.year, t.month, t.day, t.hour) == (2026, 3, 1, 0)


def test_snapshot_files_named_by_location(spark):
    root = tempfile.mkdtemp(prefix="grantlens-named-")
    for place, temp in (("Alpha Town", 1.5), ("Beta+Gamma", 2.5)):
        with open(f"{root}/{place}.json", "w") as fh:
            fh.write(json.dumps({"current_weather": {"time": "2026-03-01T00:00", "temperature": temp}}))
    rows = files.read_named_snapshot_files(spark, root, SNAPSHOT).orderBy("location").collect()
    got = [(r.location, r.current_weather.temperature) for r in rows]
    assert got == [("Alpha Town", 1.5), ("Beta+Gamma", 2.5)]
