"""Entry points: one function per analytic, taking ``(spark, folder)``.

``folder`` holds the input tables as Parquet files named after the table (``projects.parquet``,
``stop_words.parquet``, ...). Each function reads what it needs against declared schemas and
returns a lazy DataFrame; jobs that save results write below the shared folder of
``sources.workspace`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.functions.lists import tokenize
from grantlens.operators.joins import anti_join_words
from grantlens.plans import (
    checks,
    collaboration,
    communities,
    cube,
    divisions,
    graph,
    ingest,
    organizations,
    places,
    report_sql,
    report_updates,
    reports,
    similar,
    taxonomy,
    themes,
    topics,
    turning_points,
    weather,
)
from grantlens.plans.ingest import typed_projects
from grantlens.sources import files
from grantlens.sources.catalog import register_views
from grantlens.sources.tables import FEED_MESSAGES, RAW_PROJECTS, read_table, require_columns, table_path
from grantlens.sources.workspace import run_folder, shared_root
from grantlens.streaming import consumer, feed, publish

# Reports saved at the same time by refresh_portfolio_reports.
REPORT_WRITERS = 4


def projects(spark: SparkSession, folder: str) -> DataFrame:
    """The typed project table, parsed lazily from the export in ``folder``."""
    return typed_projects(read_table(spark, folder, "projects"))


# ---------------------------------------------------------------------------------------------
# Portfolio reports


def _saved_report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Save a report as CSV with a leading 0-based index; return it as saved, in index order."""
    out = run_folder(spark, f"reports/{name}")
    files.save_report(report, out)
    return files.read_report(spark, out, report.schema).drop("idx")


def top_departments_funding(spark: SparkSession, folder: str) -> DataFrame:
    """department, funding: the five departments with most label occurrences, by funding."""
    report = reports.top_departments_funding(projects(spark, folder))
    return _saved_report(spark, "top_departments_funding", report)


def top_funded_departments_funding(spark: SparkSession, folder: str) -> DataFrame:
    """department, funding: as top_departments_funding, over rows with known funding only."""
    return reports.top_departments_funding(projects(spark, folder), funded_only=True)


def top_recent_fields(spark: SparkSession, folder: str) -> DataFrame:
    """field, n: the ten fields (both levels) with most occurrences in rows ending 2012 or later."""
    report = reports.top_recent_fields(projects(spark, folder))
    return _saved_report(spark, "top_recent_fields", report)


def top_partner_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """organization, n: the hundred most mentioned organisations other than the home one."""
    report = reports.top_partner_organizations(projects(spark, folder))
    return _saved_report(spark, "top_partner_organizations", report)


def top_active_departments(spark: SparkSession, folder: str) -> DataFrame:
    """department, n: the ten departments with most rows still running today."""
    report = reports.top_active_departments(projects(spark, folder))
    return _saved_report(spark, "top_active_departments", report)


def funding_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """start_year, funding: total funding per start year after 2001, latest first."""
    report = reports.funding_by_year(projects(spark, folder))
    return _saved_report(spark, "funding_by_year", report)


def fields_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """field, n, funding: every field's rows and funding for projects starting in 2020."""
    report = reports.fields_in_year(projects(spark, folder))
    return _saved_report(spark, "fields_in_year", report)


def cancer_funding_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """start_year, funding: funding per start year after 2001 of rows naming a cancer type."""
    report = reports.cancer_funding_by_year(projects(spark, folder))
    return _saved_report(spark, "cancer_funding_by_year", report)


def title_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """word, n: the hundred most frequent title words, stop words removed."""
    report = reports.title_keywords(
        projects(spark, folder), read_table(spark, folder, "stop_words")
    )
    return _saved_report(spark, "title_keywords", report)


def top_partner_countries(spark: SparkSession, folder: str) -> DataFrame:
    """country, n: the ten foreign countries in most distinct titles."""
    report = reports.top_partner_countries(projects(spark, folder))
    return _saved_report(spark, "top_partner_countries", report)


def longest_projects(spark: SparkSession, folder: str) -> DataFrame:
    """title, department, years: the ten longest spans from first start to last end year."""
    report = reports.longest_projects(projects(spark, folder))
    return _saved_report(spark, "longest_projects", report)


def longest_projects_per_row(spark: SparkSession, folder: str) -> DataFrame:
    """title, department, years: the ten longest distinct per-row durations."""
    return reports.longest_projects(projects(spark, folder), per_row=True)


def funding_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """start_year, projects_per_eur, eur_per_project for the latest 22 start years."""
    report = reports.funding_efficiency(projects(spark, folder))
    return _saved_report(spark, "funding_efficiency", report)


def goal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """goal, n, funding for every sustainability goal."""
    report = reports.goal_summary(projects(spark, folder))
    return _saved_report(spark, "goal_summary", report)


def top_cancer_types(spark: SparkSession, folder: str) -> DataFrame:
    """cancer_type, n: the 25 most named cancer types, without the catch-all label."""
    report = reports.top_cancer_types(projects(spark, folder))
    return _saved_report(spark, "top_cancer_types", report)


def top_medical_categories(spark: SparkSession, folder: str) -> DataFrame:
    """category, n, funding: the ten medical categories with most funding."""
    report = reports.top_medical_categories(projects(spark, folder))
    return _saved_report(spark, "top_medical_categories", report)


# ---------------------------------------------------------------------------------------------
# Topics and taxonomy


def _title_topics(spark: SparkSession, folder: str) -> DataFrame:
    return topics.title_topics(
        read_table(spark, folder, "topic_replies"), read_table(spark, folder, "lemma_lexicon")
    )


def lemmatize_topics(spark: SparkSession, folder: str) -> DataFrame:
    """reply_id, lemma_topic: every reply's topic reduced to base forms."""
    return topics.lemmatize_topics(
        read_table(spark, folder, "topic_replies"), read_table(spark, folder, "lemma_lexicon")
    )


def enriched_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched project table, computed lazily (``enrich_projects`` also saves it)."""
    return topics.enrich_projects(
        read_table(spark, folder, "projects"),
        read_table(spark, folder, "topic_replies"),
        read_table(spark, folder, "lemma_lexicon"),
    )


def enrich_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every project row with its topic, save the table as Parquet and return it."""
    out = run_folder(spark, "enriched_projects")
    enriched_projects(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def enrich_projects_with_model(
    spark: SparkSession, folder: str, complete, rate: float | None = None
) -> DataFrame:
    """Generate topics with ``complete`` (once per distinct non-blank title), then enrich.

    The replies are written before use, so a task run again never calls the model again for
    titles already answered in a finished stage; the enriched table is saved and returned.
    """
    replies_path = run_folder(spark, "generated_replies")
    raw = read_table(spark, folder, "projects")
    topics.generate_topics(raw, complete, rate=rate).write.parquet(replies_path)
    replies = spark.read.parquet(replies_path)
    out = run_folder(spark, "enriched_projects")
    topics.enrich_projects(raw, replies, read_table(spark, folder, "lemma_lexicon")).write.parquet(out)
    return spark.read.parquet(out)


def top_groups_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """field, n: the ten 4-digit field groups with most occurrences."""
    return taxonomy.top_fields_by_count(projects(spark, folder), taxonomy.GROUP)


def top_divisions_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """field, n: the ten 2-digit divisions with most occurrences."""
    return taxonomy.top_fields_by_count(projects(spark, folder), taxonomy.DIVISION)


def top_groups_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """field, funding: the ten 4-digit field groups with most funding (unknown as 0)."""
    return taxonomy.top_fields_by_funding(projects(spark, folder), taxonomy.GROUP)


def top_divisions_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """field, funding: the ten 2-digit divisions with most funding (unknown as 0)."""
    return taxonomy.top_fields_by_funding(projects(spark, folder), taxonomy.DIVISION)


def top_goals(spark: SparkSession, folder: str) -> DataFrame:
    """goal, n: the ten goals with most occurrences, ties by goal descending."""
    return taxonomy.top_goals(projects(spark, folder))


def field_trend(spark: SparkSession, folder: str) -> DataFrame:
    """start_year, field, n: occurrences of five chosen field groups per start year."""
    return taxonomy.field_trend(projects(spark, folder))


def yearly_field_rank_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """start_year, field, n, rank: every field group ranked within its year by rows."""
    return taxonomy.yearly_field_rank(projects(spark, folder), by="n")


def yearly_field_rank_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """start_year, field, funding, rank: every field group ranked within its year by funding."""
    return taxonomy.yearly_field_rank(projects(spark, folder), by="funding")


def topic_words(spark: SparkSession, folder: str) -> DataFrame:
    """word, n: the twenty most frequent topic words of one field's projects."""
    return taxonomy.topic_words(
        projects(spark, folder),
        _title_topics(spark, folder),
        read_table(spark, folder, "stop_words"),
    )


def topic_words_folded(spark: SparkSession, folder: str) -> DataFrame:
    """word, n: as topic_words, lower-casing before stop words are removed."""
    return taxonomy.topic_words(
        projects(spark, folder),
        _title_topics(spark, folder),
        read_table(spark, folder, "stop_words"),
        fold_first=True,
    )


def topic_words_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """field, word, n: the twenty top topic words of each of five field groups."""
    return taxonomy.topic_words_by_field(
        projects(spark, folder),
        _title_topics(spark, folder),
        read_table(spark, folder, "stop_words"),
    )


# ---------------------------------------------------------------------------------------------
# Project-label graph


def _edges(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    every_kind = (graph.FIELD, graph.GOAL, graph.DEPARTMENT)
    return graph.graph_edges(projects(spark, folder), kinds or every_kind)


def _vertices(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vertex_values(projects(spark, folder))


def project_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """title, funding, start_year, topic, row_id: one vertex per title, from its last row."""
    return graph.project_vertices(projects(spark, folder), _title_topics(spark, folder))


def label_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """kind, label, n: one vertex per distinct label of each kind, with its edge count."""
    return graph.label_vertices(_edges(spark, folder))


def load_project_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the project vertex, label vertex and edge tables; return the edges as written."""
    out = run_folder(spark, "project_graph")
    project_vertices(spark, folder).write.parquet(f"{out}/project_vertices")
    edges = _edges(spark, folder)
    edges.write.partitionBy("kind").parquet(f"{out}/edges")
    written = spark.read.parquet(f"{out}/edges").select("title", "kind", "label", "row_id")
    graph.label_vertices(written).write.parquet(f"{out}/label_vertices")
    return written


def save_graph_tables(
    spark: SparkSession, folder: str, edges_table: str, vertices_table: str, buckets: int
) -> None:
    """Save edges and vertices as catalog tables bucketed by title, for repeated graph queries.

    The graph functions accept ``spark.table(edges_table)`` and ``spark.table(vertices_table)``
    in place of the edges and vertices built from the export, and then join without shuffling.
    """
    graph.save_bucketed(
        _edges(spark, folder), _vertices(spark, folder), edges_table, vertices_table, buckets
    )


def top_divisions_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """field, title: every edge of the ten divisions with most edges."""
    edges = _edges(spark, folder, graph.FIELD)
    return graph.top_subgraph(edges, graph.FIELD, graph.DIVISION, "field")


def top_groups_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """field, title: every edge of the ten field groups with most edges."""
    edges = _edges(spark, folder, graph.FIELD)
    return graph.top_subgraph(edges, graph.FIELD, graph.GROUP, "field")


def top_goals_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """goal, title: every edge of the ten goals with most edges."""
    return graph.top_subgraph(_edges(spark, folder, graph.GOAL), graph.GOAL, None, "goal")


def division_degree(spark: SparkSession, folder: str) -> DataFrame:
    """field, n: the five divisions with most edges."""
    edges = _edges(spark, folder, graph.FIELD)
    return graph.label_degree(edges, graph.FIELD, graph.DIVISION, "field", k=5)


def goals_of_biology(spark: SparkSession, folder: str) -> DataFrame:
    """field, goal, titles, n: goals reached by projects of the life-science division."""
    edges = _edges(spark, folder, graph.FIELD, graph.GOAL)
    return graph.goals_of_field(edges, "31 Living Systems")


def goals_of_engineering(spark: SparkSession, folder: str) -> DataFrame:
    """field, goal, titles, n: goals reached by projects of the engineering division."""
    edges = _edges(spark, folder, graph.FIELD, graph.GOAL)
    return graph.goals_of_field(edges, "40 Engineering Studies")


def graph_divisions_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """field, funding: the ten divisions with most vertex funding over their edges."""
    return graph.graph_fields_by_funding(
        _edges(spark, folder, graph.FIELD), _vertices(spark, folder), graph.DIVISION
    )


def graph_groups_by_funding(spark: SparkSession, folder: str) -> DataFrame:
    """field, funding: the ten field groups with most vertex funding over their edges."""
    return graph.graph_fields_by_funding(
        _edges(spark, folder, graph.FIELD), _vertices(spark, folder), graph.GROUP
    )


def cooccurring_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """field, titles, n: divisions of recent projects that are also in engineering."""
    return graph.cooccurring_fields(
        _edges(spark, folder, graph.FIELD),
        _vertices(spark, folder),
        "40 Engineering Studies",
        graph.DIVISION,
        after=2020,
    )


def cooccurring_groups(spark: SparkSession, folder: str) -> DataFrame:
    """field, titles, n: field groups of projects that are also in one chosen group."""
    return graph.cooccurring_fields(
        _edges(spark, folder, graph.FIELD),
        _vertices(spark, folder),
        "4001 Genetic Studies",
        graph.GROUP,
    )


def most_interdisciplinary(spark: SparkSession, folder: str) -> DataFrame:
    """title, fields, n: the five projects linked to most distinct field groups."""
    return graph.most_interdisciplinary(_edges(spark, folder, graph.FIELD))


def division_department_early(spark: SparkSession, folder: str) -> DataFrame:
    """field, department, titles, n: top pairs sharing projects started 1980-2001."""
    edges = _edges(spark, folder, graph.FIELD, graph.DEPARTMENT)
    return graph.division_department(edges, _vertices(spark, folder), 1980, 2001)


def division_department_recent(spark: SparkSession, folder: str) -> DataFrame:
    """field, department, titles, n: top pairs sharing projects started 2002-2023."""
    edges = _edges(spark, folder, graph.FIELD, graph.DEPARTMENT)
    return graph.division_department(edges, _vertices(spark, folder), 2002, 2023)


# The titles behind the lists above, one row each: a list grows with the data, a table may.


def goal_titles_of_biology(spark: SparkSession, folder: str) -> DataFrame:
    """goal, title, matches: the titles behind each goal of goals_of_biology."""
    return graph.goal_titles(_edges(spark, folder, graph.FIELD, graph.GOAL), "31 Living Systems")


def goal_titles_of_engineering(spark: SparkSession, folder: str) -> DataFrame:
    """goal, title, matches: the titles behind each goal of goals_of_engineering."""
    return graph.goal_titles(_edges(spark, folder, graph.FIELD, graph.GOAL), "40 Engineering Studies")


def cooccurring_division_titles(spark: SparkSession, folder: str) -> DataFrame:
    """field, title, matches: the titles behind each division of cooccurring_divisions."""
    edges, vertices = _edges(spark, folder, graph.FIELD), _vertices(spark, folder)
    return graph.cooccurring_titles(edges, vertices, "40 Engineering Studies", graph.DIVISION, after=2020)


def cooccurring_group_titles(spark: SparkSession, folder: str) -> DataFrame:
    """field, title, matches: the titles behind each group of cooccurring_groups."""
    edges, vertices = _edges(spark, folder, graph.FIELD), _vertices(spark, folder)
    return graph.cooccurring_titles(edges, vertices, "4001 Genetic Studies", graph.GROUP)


def division_department_titles_early(spark: SparkSession, folder: str) -> DataFrame:
    """field, department, title, n: the titles behind each pair of division_department_early."""
    edges = _edges(spark, folder, graph.FIELD, graph.DEPARTMENT)
    return graph.division_department_titles(edges, _vertices(spark, folder), 1980, 2001)


def division_department_titles_recent(spark: SparkSession, folder: str) -> DataFrame:
    """field, department, title, n: the titles behind each pair of division_department_recent."""
    edges = _edges(spark, folder, graph.FIELD, graph.DEPARTMENT)
    return graph.division_department_titles(edges, _vertices(spark, folder), 2002, 2023)


# ---------------------------------------------------------------------------------------------
# Forecast feed and weather


def _feed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "feed_messages"), read_table(spark, folder, "locations")


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """location, partition, offset and the parsed snapshot, latest per location."""
    return feed.latest_snapshots(*_feed(spark, folder))


def route_unkeyed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """partition, offset, location, keyed for every message that is not an end marker."""
    return feed.routing_table(*_feed(spark, folder))


def flatten_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every snapshot, write the hourly table partitioned by date, return it."""
    out = run_folder(spark, "hourly_forecasts")
    snapshots = feed.routed_snapshots(*_feed(spark, folder))
    weather.write_hourly_table(weather.flatten_forecasts(snapshots), out)
    written = spark.read.parquet(out)
    return written.select(*[c for c in written.columns if c != "date"])


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Every location's current reading with weather, wind and direction labels."""
    return weather.current_conditions(latest_snapshots(spark, folder))


def temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """location, time, temperature, apparent_temperature of each latest snapshot."""
    return weather.temperature_series(latest_snapshots(spark, folder))


def humidity_series(spark: SparkSession, folder: str) -> DataFrame:
    """location, time, humidity of each latest snapshot."""
    return weather.humidity_series(latest_snapshots(spark, folder))


def wind_series(spark: SparkSession, folder: str) -> DataFrame:
    """location, time, windspeed of each latest snapshot."""
    return weather.wind_series(latest_snapshots(spark, folder))


def pressure_series(spark: SparkSession, folder: str) -> DataFrame:
    """location, time, pressure of each latest snapshot."""
    return weather.pressure_series(latest_snapshots(spark, folder))


def past_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """location, time, precipitation for hours up to now."""
    return weather.past_precipitation(latest_snapshots(spark, folder))


def precipitation_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """location, time, probability for hours after now."""
    return weather.precipitation_outlook(latest_snapshots(spark, folder))


def daily_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """location, date, avg_temp: mean hourly temperature per local day."""
    return weather.daily_mean_temperature(latest_snapshots(spark, folder))


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """location, lead_days, n, mae, rmse: how far temperature forecasts were off."""
    snapshots = feed.routed_snapshots(*_feed(spark, folder))
    return weather.forecast_accuracy(weather.flatten_forecasts(snapshots))


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature forecast beside the newest one that was known a day before it."""
    snapshots = feed.routed_snapshots(*_feed(spark, folder))
    return weather.forecast_revisions(weather.flatten_forecasts(snapshots))


def live_weather_record(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feed as a stream and save one continuous hourly record per location.

    The stream only keeps the messages. An unkeyed message belongs to a location by its place
    among all messages of its run, so a late one can move others; the record is therefore made
    from the kept log, and arrival order, batches and repeated delivery don't change it. The last
    snapshot of each location is saved under the location's name.
    """
    root = run_folder(spark, "weather_record")
    stream = consumer.read_feed_stream(spark, table_path(folder, "feed_messages"))
    consumer.keep_messages(stream, f"{root}/feed", f"{root}/checkpoint").awaitTermination()
    messages = spark.read.schema(FEED_MESSAGES).parquet(f"{root}/feed")
    locations = read_table(spark, folder, "locations")
    latest = feed.latest_snapshots(messages, locations)
    latest.select("location", "partition", "offset", "value").write.partitionBy("location").parquet(
        f"{root}/latest"
    )
    record = weather.hourly_record(feed.routed_snapshots(messages, locations))
    record.write.parquet(f"{root}/hours")
    return spark.read.schema(record.schema).parquet(f"{root}/hours")


def stream_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the feed as a stream and keep the latest snapshot of every location in a table.

    Each micro-batch is merged into the table, where larger offsets win, so a batch that runs again,
    a message that comes twice and files in any order change nothing. Returns location, partition, offset
    and fetch time, as ``consume_forecast_feed`` does for the whole log.
    """
    root = run_folder(spark, "latest_snapshots")
    stream = consumer.read_feed_stream(spark, table_path(folder, "feed_messages"))
    routed = consumer.route_stream(stream, read_table(spark, folder, "locations"))
    consumer.write_latest_snapshots(routed, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return _fetched(consumer.read_latest_snapshots(spark, f"{root}/table"))


def load_saved_snapshots(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """location, time, temperature: hourly series of snapshots saved in one folder per location.

    With ``location`` only that location's files are opened.
    """
    out = run_folder(spark, "location_snapshots")
    latest_snapshots(spark, folder).select("location", "value").write.partitionBy("location").text(out)
    saved = files.read_snapshot_files(spark, out, feed.SNAPSHOT, location)
    return weather.hourly_series(saved, temperature="temperature_2m")


def read_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """partition, location, time, temperature: current readings of a published run, up to its end markers."""
    topic = spark.read.schema(FEED_MESSAGES).parquet(_publish_latest(spark, folder))
    reading = feed.parse_snapshot(F.col("value"))["current_weather"]
    return feed.until_end_marker(topic).select(
        "partition",
        F.col("key").alias("location"),
        feed.local_time(reading["time"]).alias("time"),
        reading["temperature"].alias("temperature"),
    )


def locate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The place every snapshot belongs to by its coordinates, beside the one it is filed under."""
    return places.locate_snapshots(*_feed(spark, folder))


# ---------------------------------------------------------------------------------------------
# People, organisations and suggested divisions


def researcher_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """researcher, n, funding, first_year, last_year, main_field, coworkers."""
    return collaboration.researcher_profiles(projects(spark, folder))


def organization_influence(spark: SparkSession, folder: str) -> DataFrame:
    """organization, partners, score: how central every organisation is among those sharing rows."""
    return collaboration.organization_influence(projects(spark, folder))


def collaboration_distance(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """researcher, distance, via: how many collaborations away everyone is from one researcher."""
    return collaboration.collaboration_distance(projects(spark, folder), start)


def match_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """organization, n, known, standard: one standard name for all spellings of an organisation.

    The share of withheld standard names that each rule finds again is saved beside the names.
    """
    out = run_folder(spark, "organization_names")
    matched, hit_rates = organizations.match_organizations(projects(spark, folder))
    hit_rates.write.parquet(f"{out}/hit_rates")
    matched.write.parquet(f"{out}/names")
    return spark.read.schema(matched.schema).parquet(f"{out}/names")


def field_communities(spark: SparkSession, folder: str) -> DataFrame:
    """field, strength, community: research field groups that projects combine most."""
    return communities.field_communities(projects(spark, folder))


def related_projects(spark: SparkSession, folder: str) -> DataFrame:
    """title, related, score: for every project the five with the most similar abstracts."""
    return similar.related_projects(
        read_table(spark, folder, "projects"), read_table(spark, folder, "stop_words")
    )


def abstract_topics(spark: SparkSession, folder: str) -> DataFrame:
    """title, theme, share, words: the themes of all abstracts and every project's shares in them."""
    counts = similar.word_counts(read_table(spark, folder, "projects"), read_table(spark, folder, "stop_words"))
    shared_root(spark)
    return themes.abstract_topics(counts)


def frequent_label_sets(spark: SparkSession, folder: str) -> DataFrame:
    """labels, n: fields, goals and departments that at least one row in fifty combines."""
    return themes.frequent_label_sets(projects(spark, folder))


def funding_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """field, first_year, last_year, mean_funding: periods of even funding of every field group."""
    return turning_points.funding_turning_points(projects(spark, folder))


def portfolio_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and funding for every combination of year, division, department and goal."""
    return cube.portfolio_cube(projects(spark, folder))


def check_projects(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, problem: export rows whose errors distort the reports."""
    return checks.check_projects(read_table(spark, folder, "projects"))


def topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """word, n, first_year, last_year, trend of every word in the projects' topics."""
    return topics.topic_trends(
        *(read_table(spark, folder, t) for t in ("projects", "topic_replies", "lemma_lexicon", "stop_words"))
    )


def suggest_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """row_id, division, confidence for rows without a research field.

    The held-out hit rates, among them that of the most frequent division, are saved beside it.
    """
    out = run_folder(spark, "suggested_divisions")
    suggested, hit_rates = divisions.suggest_divisions(projects(spark, folder))
    hit_rates.write.parquet(f"{out}/hit_rates")
    suggested.write.parquet(f"{out}/suggestions")
    return spark.read.schema(suggested.schema).parquet(f"{out}/suggestions")


# ---------------------------------------------------------------------------------------------
# Ingest, description and saved reports


def ingest_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export against its declared schema, parse the lists, write the typed table."""
    out = run_folder(spark, "typed_projects")
    return ingest.ingest_projects(spark, table_path(folder, "projects"), out)


def describe_projects(spark: SparkSession, folder: str) -> DataFrame:
    """position, column, data_type of the typed project table, as ``ingest_projects`` writes it.

    Only the schema of the export is read.
    """
    require_columns(spark, table_path(folder, "projects"), RAW_PROJECTS)
    return ingest.describe_table(spark, projects(spark, folder))


def save_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Save the yearly funding report as CSV with a leading index and read it back."""
    out = run_folder(spark, "funding_by_year_csv")
    report = reports.funding_by_year(projects(spark, folder))
    files.save_report(report, out)
    return files.read_report(spark, out, report.schema)


def export_report_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Write the goal summary as unquoted comma-separated lines and return them, one per row."""
    out = run_folder(spark, "goal_summary_lines")
    report = reports.goal_summary(projects(spark, folder)).checkpoint(eager=True)
    files.write_delimited(report, out)
    return files.delimited_lines(report)


def refresh_portfolio_reports(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Run all fourteen reports from one read of the export and save each twice.

    The export is read once and written as the typed table; every report then reads that table.
    Each report is saved as CSV with a leading index and as unquoted comma-separated text. The
    result counts the rows of each saved CSV, read back from the files.
    """
    return _refresh_reports(spark, folder, run_folder(spark, "portfolio_reports"), as_of)


def _refresh_reports(spark: SparkSession, folder: str, root: str, as_of) -> DataFrame:
    typed = ingest.ingest_projects(spark, table_path(folder, "projects"), f"{root}/typed_projects")
    stop = read_table(spark, folder, "stop_words")
    made = reports.default_reports(typed, stop, as_of=as_of)

    def save(name: str) -> DataFrame:
        report = made[name].checkpoint(eager=True)
        files.save_report(report, f"{root}/csv/{name}")
        files.write_delimited(report, f"{root}/text/{name}")
        saved = files.read_report(spark, f"{root}/csv/{name}", report.schema)
        return saved.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows"
        )

    # The reports are small, independent jobs; submitting a few at once lets them share the
    # cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        counts = list(pool.map(save, made))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def load_saved_reports(
    spark: SparkSession, folder: str, as_of: datetime.date = datetime.date(2026, 3, 15)
) -> DataFrame:
    """report, record: every row of the fourteen saved reports as a JSON object, loaded by name."""
    root = run_folder(spark, "portfolio_reports")
    _refresh_reports(spark, folder, root, as_of)
    return _report_records(files.read_saved_reports(spark, f"{root}/csv", reports.report_schemas(spark)))


def _report_records(made: dict[str, DataFrame]) -> DataFrame:
    """report and record: every row of the reports as a JSON object."""
    records = [
        report.select(
            F.lit(name).alias("report"),
            F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("record"),
        )
        for name, report in made.items()
    ]
    return reduce(DataFrame.unionByName, records)


def update_reports(
    export: DataFrame, changes: list[DataFrame], stop: DataFrame, as_of: datetime.date = datetime.date(2026, 3, 15)
) -> DataFrame:
    """Save the reports of a typed export, bring them up to date from ``changes`` and load them.

    ``changes`` are rounds of changed rows as ``report_updates.FactStore.apply`` takes them. The export
    itself is read only once, for the first reports. Returns report and record, as
    ``load_saved_reports`` does.
    """
    spark = export.sparkSession
    root = run_folder(spark, "updated_reports")
    store = report_updates.FactStore(export, f"{root}/facts")
    for at in range(len(changes) + 1):
        if at:
            store.apply(changes[at - 1])
        made = report_updates.reports_from_facts(store.facts, stop, as_of)
        with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
            list(pool.map(lambda name: files.save_report(made[name], f"{root}/csv/{at}/{name}"), made))
    latest = f"{root}/csv/{len(changes)}"
    return _report_records(files.read_saved_reports(spark, latest, reports.report_schemas(spark)))


def portfolio_reports_in_sql(
    spark: SparkSession, folder: str, as_of: datetime.date = datetime.date(2026, 3, 15)
) -> DataFrame:
    """report, record: the fourteen reports as SQL statements over the tables, registered as views."""
    register_views(spark, folder)
    params = {"top_active_departments": {"as_of": as_of}}
    return _report_records(
        {name: report_sql.run_report(spark, name, **params.get(name, {})) for name in report_sql.STATEMENTS}
    )


def load_location_list(spark: SparkSession, document: str) -> DataFrame:
    """The places of a JSON document ``{"places": [{"name", "latitude", "longitude"}, ...]}``, in its order."""
    return files.read_location_document(spark, document, "places")


def topic_document_words(spark: SparkSession, documents: str, words: str) -> DataFrame:
    """word, n: words in the ``topic`` of JSON-lines documents, without those of a text file of stop words."""
    topics_read = files.read_documents(spark, documents, T.StructType([T.StructField("topic", T.StringType())]))
    found = topics_read.select(F.explode(tokenize(F.col("topic"))).alias("word"))
    kept = anti_join_words(found, "word", files.read_word_list(spark, words))
    return kept.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def load_csv_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a CSV export into a typed table; records that can't be read are saved beside it."""
    loaded, _ = ingest.load_csv_export(spark, csv_path, run_folder(spark, "csv_export"))
    return loaded


def consume_forecast_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot per location: location, partition, offset and its fetch time."""
    return _fetched(latest_snapshots(spark, folder))


def _fetched(latest: DataFrame) -> DataFrame:
    return latest.select(
        "location", "partition", "offset",
        feed.local_time(F.col("current_weather.time")).alias("fetched"),
    )


def publish_forecast_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each location's latest snapshot, then an end marker per partition.

    Messages go to a topic kept as Parquet files below the shared folder, with offsets, so the
    streaming consumer can read it back (a Kafka topic takes ``publish.kafka_sender`` instead);
    the topic is returned as written, in partition and offset order.
    """
    return publish.read_sent_files(spark, _publish_latest(spark, folder))


def _publish_latest(spark: SparkSession, folder: str) -> str:
    """Publish the latest snapshots and end markers; the folder that keeps the topic."""
    messages, locations = _feed(spark, folder)
    latest = feed.latest_snapshots(messages, locations)
    out = run_folder(spark, "forecast_topic")
    publish.publish(publish.snapshot_messages(latest, locations), publish.file_sender(out))
    return out


def fetch_forecasts(spark: SparkSession, folder: str, client_factory) -> DataFrame:
    """Request a forecast for every location and publish each reply, keyed by location.

    ``client_factory`` builds the weather-service client once per task. Replies are written once
    (Spark may run a task again), then published with an end marker per partition.
    """
    locations = read_table(spark, folder, "locations")
    replies_path = run_folder(spark, "forecast_replies")
    publish.fetch_snapshots(locations, client_factory).write.parquet(replies_path)
    replies = spark.read.parquet(replies_path)
    messages = replies.select(
        "partition", F.col("location").alias("key"), F.col("value")
    )
    topic = run_folder(spark, "forecast_topic")
    publish.publish(messages, publish.file_sender(topic))
    return publish.read_sent_files(spark, topic)


def generate_project_topics(spark: SparkSession, folder: str, complete) -> DataFrame:
    """Ask ``complete(title)`` for a topic of each distinct non-blank title; save the replies."""
    out = run_folder(spark, "topic_replies")
    topics.generate_topics(read_table(spark, folder, "projects"), complete).write.parquet(out)
    return spark.read.parquet(out)
