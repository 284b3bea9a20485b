"""Spark expressions against plain-Python statements of their definitions, on generated input.

Each example is a batch of strings evaluated in one Spark job, so a few examples cover many cases.
"""

import string

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grantlens.functions.lists import parse_labels
from grantlens.functions.text import title_words, topic_tokens
from grantlens.functions.weather import weather_label, wind_direction_label, wind_speed_label

# Characters that make the definitions interesting: separators, spaces, tabs, punctuation,
# accented and non-Latin letters, digits and non-ASCII punctuation.
ALPHABET = "ab Zé;; \t\n,.-&'\"()!?0123…«»ßΩж漢ı_"

texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def model_labels(cell):
    if cell is None:
        return None
    labels = [piece.strip(" ") for piece in cell.split(";")]
    labels = [x for x in labels if x != ""]
    return labels or None


def model_title_words(title):
    if title is None:
        return None
    deleted = set(string.punctuation) | {chr(c) for c in range(32)} | {"\x7f"}
    return "".join(ch for ch in title.lower() if ch not in deleted).split(" ")


TOKEN = regex.compile(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s\p{Z}]")


def model_tokens(topic):
    return None if topic is None else TOKEN.findall(topic)


def evaluate(spark, values, expression):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expression(F.col("v")).alias("out")).orderBy("i").collect()]


@SETTINGS
@given(values=texts)
def test_label_parsing(spark, values):
    assert evaluate(spark, values, parse_labels) == [model_labels(v) for v in values]


@SETTINGS
@given(values=texts)
def test_title_words(spark, values):
    assert evaluate(spark, values, title_words) == [model_title_words(v) for v in values]


@SETTINGS
@given(values=texts)
def test_topic_tokens(spark, values):
    assert evaluate(spark, values, topic_tokens) == [model_tokens(v) for v in values]


def model_weather(code):
    if code is None:
        return None
    for test, word in ((lambda c: c == 0, "clear"), (lambda c: 3 <= c <= 45, "partly cloudy"),
                       (lambda c: 45 < c <= 50, "fog"), (lambda c: 50 < c <= 70, "rain"),
                       (lambda c: 70 < c <= 85, "heavy rain"), (lambda c: 85 < c <= 90, "snow"),
                       (lambda c: 90 < c <= 100, "thunderstorm")):
        if test(code):
            return word
    return "undefined"


def model_speed(v):
    if v is None:
        return None
    if v == 0:
        return "calm"
    for lo, hi, word in ((0, 45, "moderate"), (45, 90, "strong"), (90, 135, "very strong")):
        if lo < v <= hi:
            return word
    return "extreme"


def model_direction(d):
    if d is None:
        return None
    for k, name in enumerate(("NE", "E", "SE", "S", "SW", "W", "NW")):
        if 22.5 + 45 * k < d <= 67.5 + 45 * k:
            return name
    return "unknown"


@SETTINGS
@given(codes=st.lists(st.one_of(st.none(), st.integers(-5, 110)), min_size=1, max_size=60),
       values=st.lists(st.one_of(st.none(), st.sampled_from([0.0, 22.5, 45.0, 67.5, 90.0, 135.0,
                                                            337.5, 360.0, -1.0]),
                                 st.floats(-10, 400, allow_nan=False)), min_size=1, max_size=60))
def test_weather_labels(spark, codes, values):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "i int, c int")
    got = [r.w for r in df.select("i", weather_label(F.col("c")).alias("w")).orderBy("i").collect()]
    assert got == [model_weather(c) for c in codes]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    rows = df.select("i", wind_speed_label(F.col("v")).alias("s"),
                     wind_direction_label(F.col("v")).alias("d")).orderBy("i").collect()
    assert [r.s for r in rows] == [model_speed(v) for v in values]
    assert [r.d for r in rows] == [model_direction(v) for v in values]


def model_routes(log, places):
    """Walk each partition in offset order, as a sequential consumer would."""
    routes = {}
    for partition in sorted({p for p, _, _, _ in log}):
        seen, index = set(), 0
        for _, offset, key, marker in sorted(m for m in log if m[0] == partition):
            if offset in seen:
                continue
            seen.add(offset)
            if marker:
                index = 0
                continue
            location = key if key is not None else places.get((partition, index))
            routes[(partition, offset)] = (location, key is not None)
            index += 1
    return routes


log_entries = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 60), st.sampled_from([None, None, "K"]),
              st.booleans()),
    min_size=1, max_size=80,
)


@SETTINGS
@given(entries=log_entries)
def test_routing_matches_a_sequential_walk(spark, entries):
    import datetime

    from grantlens.sources.tables import FEED_MESSAGES, LOCATIONS
    from grantlens.streaming import feed

    # made-up feed log for the test: equal (partition, offset) entries are copies of one message
    first = {}
    for partition, offset, key, marker in entries:
        first.setdefault((partition, offset), (key, marker))
    log = [(p, o, None if m else k, m) for (p, o), (k, m) in first.items()]
    log += [entry for entry in log[: len(log) // 4]]
    places = {(p, i): f"P{p}-{i}" for p in (0, 1) for i in range(4)}
    stamp = datetime.datetime(2026, 3, 1)
    rows = [(o, p, k, b'"EOF"' if m else b'{"error":true}', stamp) for p, o, k, m in log]
    messages = spark.createDataFrame(rows, FEED_MESSAGES)
    locations = spark.createDataFrame(
        [(name, 0.0, 0.0, i, p) for (p, i), name in places.items()], LOCATIONS
    )
    got = {(r.partition, r.offset): (r.location, r.keyed)
           for r in feed.route_messages(messages, locations, chunk=4).collect()}
    assert got == model_routes(log, places)


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.sampled_from(["hot", "hot", "hot", "a", "b", "c"])),
                     min_size=1, max_size=120),
       present=st.sets(st.sampled_from(["hot", "a", "b", "c"])),
       salts=st.integers(1, 9))
def test_salted_join_equals_the_plain_join(spark, keys, present, salts):
    from grantlens.operators.joins import salted_lookup_join

    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, key string")
    lookup = spark.createDataFrame([(k, k.upper()) for k in sorted(present)] or [("zz", "ZZ")],
                                   "key string, value string")
    salted = salted_lookup_join(rows, lookup, "key", salt_by="row_id", hot_share=0.2, salts=salts,
                                min_hot_rows=1)
    plain = rows.join(lookup, "key", "left").select(*salted.columns)
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)


@SETTINGS
@given(values=st.lists(st.integers(-5, 5), min_size=0, max_size=200), parts=st.integers(1, 9))
def test_row_index_is_gap_free_and_follows_the_order(spark, values, parts):
    from grantlens.sources.files import with_index

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int").repartition(parts)
    rows = with_index(df, F.col("v").asc(), F.col("i").asc()).collect()
    assert sorted(r.idx for r in rows) == list(range(len(values)))
    by_index = [(r.v, r.i) for r in sorted(rows, key=lambda r: r.idx)]
    assert by_index == sorted((v, i) for i, v in enumerate(values))


graph_rows = st.lists(
    st.tuples(
        st.sampled_from(["t1", "t2", "t3", None]),
        st.lists(st.sampled_from(["40 Eng", "4001 Aero", "31 Bio", "3101 Cell"]), max_size=4),
        st.lists(st.sampled_from(["7 Energy", "3 Health"]), max_size=3),
        st.lists(st.sampled_from(["Dept A", "Dept B"]), max_size=2),
        st.sampled_from([1999, 2010, 2021, None]),
    ),
    min_size=1, max_size=25,
)


@SETTINGS
@given(rows=graph_rows)
def test_two_hop_queries_equal_pair_enumeration(spark, rows):
    from collections import Counter

    from grantlens.plans import graph

    # made-up project rows for the test; row order gives row_id
    data = [(i, t, fs or None, gs or None, ds or None, y) for i, (t, fs, gs, ds, y) in enumerate(rows)]
    p = spark.createDataFrame(
        data, "row_id long, title string, fields array<string>, goals array<string>, "
              "departments array<string>, start_year int"
    ).withColumn("funding", F.lit(None).cast("bigint"))
    edges = [(t, k, label) for _, t, fs, gs, ds, _ in data if t is not None
             for k, labels in (("field", fs), ("goal", gs), ("department", ds)) for label in labels or []]
    last = {}
    for i, t, _, _, _, y in data:
        if t is not None:
            last[t] = y
    e, v = graph.graph_edges(p), graph.vertex_values(p)

    # goals of a field: one match per (field edge, goal edge) pair of a title
    matches = Counter()
    titles = {}
    for t1, k1, l1 in edges:
        for t2, k2, l2 in edges:
            if t1 == t2 and k1 == "field" and l1 == "40 Eng" and k2 == "goal":
                matches[l2] += 1
                titles.setdefault(l2, []).append(t1)
    got = {r.goal: (r.n, r.titles) for r in graph.goals_of_field(e, "40 Eng").collect()}
    assert got == {g: (n, sorted(titles[g])) for g, n in matches.items()}

    # divisions of titles that reach the anchor and started after 2020
    anchored = {t for t, k, label in edges if k == "field" and label == "40 Eng" and (last[t] or 0) > 2020}
    counted = Counter(label for t, k, label in edges
                      if k == "field" and t in anchored and label[:2].isdigit() and label[2] == " ")
    got = {r.field: r.n for r in graph.cooccurring_fields(e, v, "40 Eng", 2, after=2020).collect()}
    assert got == dict(counted)

    # (division, department) pairs sharing distinct titles that started 2000-2023
    in_range = {t for t, y in last.items() if y is not None and 2000 <= y <= 2023}
    pairs = {}
    for t, k1, l1 in edges:
        for t2, k2, l2 in edges:
            if t == t2 and t in in_range and k1 == "field" and l1[2] == " " and k2 == "department":
                pairs.setdefault((l1, l2), set()).add(t)
    expected = sorted(((-len(ts), f, d, sorted(ts)) for (f, d), ts in pairs.items()))[:10]
    got = [(-r.n, r.field, r.department, r.titles)
           for r in graph.division_department(e, v, 2000, 2023).collect()]
    assert got == expected


@SETTINGS
@given(topics_=st.lists(st.one_of(st.none(), st.text(alphabet="Cells cel,.&é\t", max_size=30)),
                        min_size=1, max_size=30),
       lexicon=st.lists(st.tuples(st.sampled_from(["Cells", "cells", "cel", "é"]),
                                  st.sampled_from(["cell", "Cell", "x"])), max_size=6))
def test_lemmatize_equals_a_token_lookup(spark, topics_, lexicon):
    import datetime

    from grantlens.plans import topics
    from grantlens.sources.tables import TOPIC_REPLIES

    stamp = datetime.datetime(2026, 2, 1)
    replies = spark.createDataFrame([(i, "t", t, "ok", stamp) for i, t in enumerate(topics_)],
                                    TOPIC_REPLIES)
    lex = spark.createDataFrame(lexicon or [("zz", "zz")], "form string, lemma string")
    smallest = {}
    for form, lemma in lexicon:
        smallest[form] = min(lemma, smallest.get(form, lemma))
    expected = {i: " ".join(smallest.get(tok, tok) for tok in TOKEN.findall(t))
                for i, t in enumerate(topics_) if t is not None}
    got = {r.reply_id: r.lemma_topic for r in topics.lemmatize_topics(replies, lex).collect()}
    assert got == expected
