"""Small hand-built inputs whose answers are worked out by hand."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from grantlens.functions.weather import weather_label, wind_direction_label, wind_speed_label
from grantlens.plans import graph, ingest, reports, topics
from grantlens.sources.tables import FEED_MESSAGES, LOCATIONS, RAW_PROJECTS, TOPIC_REPLIES
from grantlens.streaming import feed

# Made-up portfolio rows for the tests; two rows share title A.
ROWS = [
    dict(row_id=1, title="A", funding=100, start_year=2020, end_year=2022, fields="40 Eng; 4001 Aero",
         departments="X; Y", countries="Home; P; P", goals="7 Energy"),
    dict(row_id=2, title="A", funding=300, start_year=2021, end_year=2025, fields="40 Eng",
         departments="X", countries="P", goals="7 Energy"),
    dict(row_id=3, title="B", funding=None, start_year=2020, end_year=2021, fields="31 Bio;3101 Cell;",
         departments="Z", countries="Q", goals=None),
    dict(row_id=4, title="C", funding=None, start_year=2019, end_year=None, fields=None,
         departments="Z", countries=None, goals=None),
    dict(row_id=5, title="D", funding=0, start_year=2018, end_year=2018, fields=None,
         departments="Z", countries=None, goals=None),
]


def raw_projects(spark, rows):
    names = RAW_PROJECTS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_PROJECTS)


@pytest.fixture
def typed(spark):
    return ingest.typed_projects(raw_projects(spark, ROWS))


def test_list_parsing_trims_and_drops_empties(spark):
    rows = [
        dict(row_id=1, fields="31 Bio;3101 Cell;"),
        dict(row_id=2, fields=" a ;  b  ;; a ;a  b; "),
        dict(row_id=3, fields=";  ;"),
        dict(row_id=4, fields=None),
        dict(row_id=5, fields="\tx\t; y"),
    ]
    got = {r.row_id: r.fields for r in ingest.typed_projects(raw_projects(spark, rows)).collect()}
    assert got[1] == ["31 Bio", "3101 Cell"]
    assert got[2] == ["a", "b", "a", "a  b"]
    assert got[3] is None
    assert got[4] is None
    assert got[5] == ["\tx\t", "y"]


def test_partner_countries_count_distinct_titles(typed):
    rows = reports.top_partner_countries(typed, home="Home").collect()
    assert [(r.country, r.n) for r in rows] == [("P", 1), ("Q", 1)]


def test_top_departments_population(typed):
    assert [tuple(r) for r in reports.top_departments_funding(typed, k=1).collect()] == [("Z", 0)]
    funded = reports.top_departments_funding(typed, k=1, funded_only=True).collect()
    assert [tuple(r) for r in funded] == [("X", 400)]


def test_longest_projects_span_and_per_row(typed):
    span = {(r.title, r.department): r.years for r in reports.longest_projects(typed).collect()}
    assert span[("A", "X")] == 5
    per_row = reports.longest_projects(typed, per_row=True).collect()
    assert sorted(r.years for r in per_row if (r.title, r.department) == ("A", "X")) == [2, 4]
    assert [r.years for r in per_row][-1] is None


def test_funding_efficiency_divides_by_all_rows(typed):
    got = {r.start_year: (r.projects_per_eur, r.eur_per_project)
           for r in reports.funding_efficiency(typed).collect()}
    assert got[2020] == (pytest.approx(0.02), pytest.approx(50.0))
    assert got[2019] == (None, None)
    assert got[2018] == (None, 0.0)


def test_title_keywords_delete_punctuation(spark):
    p = ingest.typed_projects(raw_projects(spark, [
        dict(row_id=1, title="The gene-editing of cells, cells"),
        dict(row_id=2, title="Tab\tjoined\nwords (x)"),
    ]))
    stop = spark.createDataFrame([("the",), ("of",)], "word string")
    got = {r.word: r.n for r in reports.title_keywords(p, stop).collect()}
    assert got == {"cells": 2, "geneediting": 1, "tabjoinedwords": 1, "x": 1}


def test_graph_keeps_duplicate_edges(typed):
    edges = graph.graph_edges(typed)
    vertices = graph.vertex_values(typed)
    funding = {r.field: r.funding for r in graph.graph_fields_by_funding(edges, vertices, 2).collect()}
    assert funding["40 Eng"] == 600.0
    goals = graph.goals_of_field(edges, "40 Eng").collect()
    assert [(r.goal, r.n, r.titles) for r in goals] == [("7 Energy", 4, ["A", "A", "A", "A"])]
    counts_only = graph.goals_of_field(edges, "40 Eng", with_members=False).collect()
    assert counts_only[0].n == 4 and "titles" not in counts_only[0].asDict()


def test_vertex_takes_last_row_whole(spark):
    p = ingest.typed_projects(raw_projects(spark, [
        dict(row_id=1, title="A", funding=100, start_year=2020),
        dict(row_id=2, title="A", funding=None, start_year=None),
        dict(row_id=3, title=None, funding=5, start_year=2001),
    ]))
    rows = graph.vertex_values(p).collect()
    assert [(r.title, r.funding, r.start_year, r.row_id) for r in rows] == [("A", None, None, 2)]


def test_division_matching_forms(spark):
    labels = spark.createDataFrame(
        [("40 Eng",), ("40",), ("40x",), ("4001 Aero",), ("40_a",), ("400 x",), ("40-b",)], "l string"
    )
    from grantlens.functions.lists import is_level, is_level_word

    got = labels.select("l", is_level(F.col("l"), 2).alias("a"), is_level_word(F.col("l"), 2).alias("b"))
    result = {r.l: (r.a, r.b) for r in got.collect()}
    assert result["40 Eng"] == (True, True)
    assert result["40"] == (False, True)
    assert result["40-b"] == (False, True)
    assert result["40x"] == (False, False)
    assert result["40_a"] == (False, False)
    assert result["4001 Aero"] == (False, False)
    assert result["400 x"] == (False, False)


def test_weather_labels(spark):
    codes = spark.createDataFrame([(c,) for c in [0, 2, 3, 45, 46, 101, None]], "c int")
    got = [r.w for r in codes.select(weather_label(F.col("c")).alias("w")).collect()]
    assert got == ["clear", "undefined", "partly cloudy", "partly cloudy", "fog", "undefined", None]
    speeds = spark.createDataFrame([(s,) for s in [0.0, 0.1, 45.0, 45.1, 135.0, 135.1, -1.0]], "s double")
    got = [r.w for r in speeds.select(wind_speed_label(F.col("s")).alias("w")).collect()]
    assert got == ["calm", "moderate", "moderate", "strong", "very strong", "extreme", "extreme"]
    dirs = spark.createDataFrame([(d,) for d in [0.0, 22.5, 22.6, 337.5, 350.0, 360.0]], "d double")
    plain = [r.w for r in dirs.select(wind_direction_label(F.col("d")).alias("w")).collect()]
    assert plain == ["unknown", "unknown", "NE", "NW", "unknown", "unknown"]
    fixed = [r.w for r in dirs.select(wind_direction_label(F.col("d"), True).alias("w")).collect()]
    assert fixed == ["N", "N", "NE", "NW", "N", "N"]


def _snapshot(time, hours, temps, precip=None, pressure=None, code=3):
    hourly = {"time": hours, "temperature_2m": temps, "apparent_temperature": temps}
    if precip is not None:
        hourly["precipitation"] = precip
        hourly["precipitation_probability"] = precip
    if pressure is not None:
        hourly["pressure_msl"] = pressure
    return json.dumps({"current_weather": {"time": time, "temperature": 1.0, "weathercode": code,
                                           "windspeed": 0.0, "winddirection": 90.0},
                       "hourly": hourly}).encode()


def _messages(spark, rows):
    stamp = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame([(o, p, k, v, stamp) for o, p, k, v in rows], FEED_MESSAGES)


def test_latest_snapshot_is_largest_offset(spark):
    loc = spark.createDataFrame([("L", 0.0, 0.0, 0, 0)], LOCATIONS)
    msgs = _messages(spark, [
        (2, 0, "L", _snapshot("2026-03-02T00:00", ["2026-03-01T00:00"], [1.0])),
        (1, 0, "L", _snapshot("2026-03-03T00:00", ["2026-03-01T00:00"], [2.0])),
        (3, 0, "L", b'{"error":true,"reason":"quota"}'),
        (3, 0, "L", b'{"error":true,"reason":"quota"}'),
    ])
    latest = feed.latest_snapshots(msgs, loc).collect()
    assert [(r.location, r.offset) for r in latest] == [("L", 2)]


def test_unkeyed_runs_shift_after_a_loss(spark):
    loc = spark.createDataFrame([("P0", 0.0, 0.0, 0, 0), ("P1", 0.0, 0.0, 1, 0), ("P2", 0.0, 0.0, 2, 0)],
                                LOCATIONS)
    s = _snapshot("2026-03-01T00:00", [], [])
    msgs = _messages(spark, [
        (0, 0, None, s), (1, 0, None, s), (2, 0, None, s), (3, 0, None, b'"EOF"'),
        (4, 0, None, s), (5, 0, None, s), (6, 0, None, b'"EOF"'),   # one message of this run lost
        (7, 0, None, b'{"error":true}'), (8, 0, "P1", s), (9, 0, None, s), (10, 0, None, s),
    ])
    got = {r.offset: (r.location, r.keyed) for r in feed.routing_table(msgs, loc).collect()}
    assert got == {0: ("P0", False), 1: ("P1", False), 2: ("P2", False),
                   4: ("P0", False), 5: ("P1", False),
                   7: ("P0", False), 8: ("P1", True), 9: ("P2", False), 10: (None, False)}


def test_run_index_across_offset_chunks(spark):
    loc = spark.createDataFrame([(f"P{i}", 0.0, 0.0, i, 0) for i in range(3)], LOCATIONS)
    s = _snapshot("2026-03-01T00:00", [], [])
    rows = [(o, 0, None, b'"EOF"' if o % 4 == 3 else s) for o in range(40)]
    got = {r.offset: r.location for r in feed.route_messages(_messages(spark, rows), loc, chunk=5).collect()}
    assert all(got[o] == f"P{o % 4}" for o in got)
    assert len(got) == 30


def test_lemmatize_example(spark):
    replies = spark.createDataFrame(
        [(1, "t", "Cells, and Proteins was cells.", "ok", datetime.datetime(2026, 2, 1)),
         (2, "u", "   ", "ok", datetime.datetime(2026, 2, 1))],
        TOPIC_REPLIES,
    )
    lexicon = spark.createDataFrame([("was", "be"), ("cells", "cell"), ("cells", "cella")],
                                    "form string, lemma string")
    got = {r.reply_id: r.lemma_topic for r in topics.lemmatize_topics(replies, lexicon).collect()}
    assert got == {1: "Cells , and Proteins be cell .", 2: ""}


def test_latest_ok_reply_wins_and_blank_titles_have_none(spark):
    t0 = datetime.datetime(2026, 2, 1)
    replies = spark.createDataFrame([
        (1, "A", "old topic", "ok", t0),
        (2, "A", "new topic", "ok", t0 + datetime.timedelta(days=1)),
        (3, "A", None, "error", t0 + datetime.timedelta(days=2)),
        (4, "B", "tie low", "ok", t0),
        (5, "B", "tie high", "ok", t0),
        (6, " ", "blank", "ok", t0),
    ], TOPIC_REPLIES)
    lexicon = spark.createDataFrame([], "form string, lemma string")
    p = raw_projects(spark, [dict(row_id=1, title="A"), dict(row_id=2, title="A"),
                             dict(row_id=3, title="B"), dict(row_id=4, title=" "),
                             dict(row_id=5, title=None)])
    got = {r.row_id: r.topic for r in topics.enrich_projects(p, replies, lexicon).collect()}
    assert got == {1: "new topic", 2: "new topic", 3: "tie high", 4: None, 5: None}


def test_generate_topics_asks_once_per_title(spark):
    p = raw_projects(spark, [dict(row_id=1, title="alpha beta"), dict(row_id=2, title="alpha beta"),
                             dict(row_id=3, title="  "), dict(row_id=4, title=None),
                             dict(row_id=5, title="gamma")])

    def complete(title):
        if title == "gamma":
            raise RuntimeError("made-up failure for the test")
        return title.upper()

    rows = {r.title: (r.topic, r.status) for r in topics.generate_topics(p, complete, prompt="%s").collect()}
    assert rows == {"alpha beta": ("ALPHA BETA", "ok"), "gamma": (None, "error")}


def test_until_end_marker_keeps_the_first_run(spark):
    s = _snapshot("2026-03-01T00:00", [], [])
    msgs = _messages(spark, [(0, 0, None, s), (1, 0, None, b'"EOF"'), (2, 0, None, s),
                             (0, 1, None, s), (1, 1, None, s)])
    kept = sorted((r.partition, r.offset) for r in feed.until_end_marker(msgs).collect())
    assert kept == [(0, 0), (1, 0), (1, 1)]


def test_generate_topics_keeps_to_the_rate(spark):
    import time

    p = raw_projects(spark, [dict(row_id=i, title=f"title {i}") for i in range(6)])
    started = time.monotonic()
    rows = topics.generate_topics(p, lambda t: t, partitions=2, rate=20.0).collect()
    assert len(rows) == 6
    assert time.monotonic() - started >= 6 / 20.0


def test_default_request_states_the_limit():
    assert "at most 20 words" in topics.TOPIC_PROMPT


def test_generate_topics_sends_the_templated_request(spark):
    p = raw_projects(spark, [dict(row_id=1, title="alpha")])
    rows = topics.generate_topics(p, lambda request: request, prompt="Topic for: %s").collect()
    assert [(r.title, r.topic) for r in rows] == [("alpha", "Topic for: alpha")]


def test_active_departments_exclude_projects_ending_on_the_date(spark):
    day = datetime.date(2026, 3, 15)
    p = ingest.typed_projects(raw_projects(spark, [
        dict(row_id=1, departments="X", end_date=day),
        dict(row_id=2, departments="Y", end_date=day + datetime.timedelta(days=1)),
        dict(row_id=3, departments="Z", end_date=None),
    ]))
    rows = reports.top_active_departments(p, as_of=day).collect()
    assert [(r.department, r.n) for r in rows] == [("Y", 1)]


def test_salted_lookup_join_spreads_a_hot_key(spark):
    from grantlens.operators.joins import salted_lookup_join

    # made-up rows for the test: key "hot" holds most of them, one key has no lookup row
    rows = spark.createDataFrame(
        [(i, "hot" if i % 4 else f"k{i}") for i in range(400)] + [(1000, "missing"), (1001, None)],
        "row_id long, key string",
    )
    lookup = spark.createDataFrame(
        [("hot", "H")] + [(f"k{i}", f"V{i}") for i in range(0, 400, 4)], "key string, value string"
    )
    joined = salted_lookup_join(rows, lookup, "key", salt_by="row_id", hot_share=0.1, salts=8,
                                min_hot_rows=1)
    plain = rows.join(lookup, "key", "left")
    assert sorted(joined.collect(), key=repr) == sorted(plain.select(*joined.columns).collect(), key=repr)
    assert joined.count() == rows.count()
