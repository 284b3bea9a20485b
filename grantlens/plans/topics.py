"""Generated project topics: picking replies, lemmatising them and enriching the project table.

A topic-writing service answers one call per title; ``topic_replies`` records the calls. The topic
of a title is its latest successful reply (ties to the larger reply id), lemmatised: tokens are
runs of letters and digits or single other non-space characters, a token equal to a lexicon form
(case-sensitive) becomes its lemma (the smallest if several), and tokens are joined by single
spaces. Blank titles have no topic.

Lemmatising explodes tokens with their positions, looks each up in the size-checked, broadcast
lexicon and gathers them back per topic in position order. When the input is already partitioned
by the topic's key (as the latest-reply aggregate leaves it), gathering needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.functions.text import is_blank, topic_tokens
from grantlens.operators.joins import anti_join_words, bounded_broadcast, salted_lookup_join

# Columns of the export the enriched table leaves out.
ENRICH_DROPS = ("abstract", "keywords", "researchers", "cities", "program")


def lexicon_lookup(lexicon: DataFrame) -> DataFrame:
    """form -> lemma, one row per form, the smallest lemma when a form has several."""
    return lexicon.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemmatize(df: DataFrame, key: str, text: str, lexicon: DataFrame, out: str) -> DataFrame:
    """``(key, out)``: the lemmatised ``text`` of each row; ``key`` must be unique in ``df``.

    Text without tokens gives ''; null text gives null.
    """
    lookup = bounded_broadcast(lexicon_lookup(lexicon), source=lexicon)
    tokens = df.select(
        key,
        F.col(text).isNull().alias("absent"),
        F.posexplode_outer(topic_tokens(F.col(text))).alias("pos", "form"),
    )
    mapped = tokens.join(lookup, "form", "left").select(
        key,
        "absent",
        F.when(
            F.col("pos").isNotNull(),
            F.struct("pos", F.coalesce(F.col("lemma"), F.col("form")).alias("word")),
        ).alias("token"),
    )
    words = F.transform(F.array_sort(F.collect_list("token")), lambda t: t["word"])
    return mapped.groupBy(key).agg(
        F.when(~F.max("absent"), F.array_join(words, " ")).alias(out)
    )


def lemmatize_topics(replies: DataFrame, lexicon: DataFrame) -> DataFrame:
    """reply_id and the lemmatised topic of every reply that has a topic."""
    answered = replies.where(F.col("topic").isNotNull()).select("reply_id", "topic")
    return lemmatize(answered, "reply_id", "topic", lexicon, "lemma_topic")


def latest_topics(replies: DataFrame) -> DataFrame:
    """title -> raw topic of its latest successful reply, for non-blank titles."""
    ok = replies.where(
        (F.col("status") == "ok") & F.col("topic").isNotNull() & ~is_blank(F.col("title"))
    )
    return ok.groupBy("title").agg(
        F.max_by("topic", F.struct("requested_at", "reply_id")).alias("raw_topic")
    )


def title_topics(replies: DataFrame, lexicon: DataFrame) -> DataFrame:
    """title -> lemmatised topic, one row per non-blank title with a successful reply."""
    return lemmatize(latest_topics(replies), "title", "raw_topic", lexicon, "topic")


def enrich_projects(
    raw_projects: DataFrame, replies: DataFrame, lexicon: DataFrame, hot_share: float = 0.001
) -> DataFrame:
    """The export without five free-text columns, plus the lemmatised topic of each row's title.

    Rows sharing a title share a topic. The join is many rows to one topic per title; a title on
    at least ``hot_share`` of the rows is salted over many tasks (``salted_lookup_join``), so a
    title repeated on a third of the export does not land in one task.
    """
    kept = raw_projects.drop(*ENRICH_DROPS)
    joined = salted_lookup_join(
        kept, title_topics(replies, lexicon), "title", salt_by="row_id", hot_share=hot_share
    )
    return joined.select(*kept.columns, "topic")


def topic_trends(p: DataFrame, replies: DataFrame, lexicon: DataFrame, stop_words: DataFrame) -> DataFrame:
    """word, n, first_year, last_year, trend: whether projects take a topic word up more or less often.

    ``trend`` is the yearly change of the word's share of all rows with a topic and a start year: the
    slope of the least-squares line through one point for each row. It is computed from whole-number
    sums, so a word that every row has gets exactly 0; it is null if all rows start in one year.
    """
    years = p.where(F.col("start_year").isNotNull()).groupBy("title", "start_year").agg(F.count(F.lit(1)).alias("rows"))
    topics = title_topics(replies, lexicon).where(F.col("topic").isNotNull())
    titled = years.join(topics, "title")
    pieces = F.array_distinct(F.transform(F.split("topic", " "), F.lower))
    words = titled.select("start_year", "rows", F.explode(pieces).alias("word")).where(F.col("word").rlike(r"[\p{L}\p{N}]"))
    exact = lambda column: column.cast("decimal(19,0)")
    year, rows = F.col("start_year").cast("long"), F.col("rows")
    whole = titled.agg(
        exact(F.sum("rows")).alias("all"),
        exact(F.sum(year * rows)).alias("years"),
        exact(F.sum(year * year * rows)).alias("squares"),
    )
    counted = anti_join_words(words, "word", stop_words).groupBy("word").agg(
        F.sum("rows").alias("n"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        F.sum(year * rows).alias("word_years"),
    )
    up = F.col("all") * exact(F.col("word_years")) - exact(F.col("n")) * F.col("years")
    spread = F.col("all") * F.col("squares") - F.col("years") * F.col("years")
    trend = F.when(spread != 0, up.cast("double") / spread.cast("double"))
    return counted.join(F.broadcast(whole)).select("word", "n", "first_year", "last_year", trend.alias("trend"))


# Default request sent for each title; %s is replaced by the title.
TOPIC_PROMPT = "Name the topic of this research project in at most 20 words: %s"


def generate_topics(
    titles: DataFrame,
    complete,
    partitions: int | None = None,
    rate: float | None = None,
    prompt: str = TOPIC_PROMPT,
) -> DataFrame:
    """Ask ``complete(request) -> str`` for a topic of each distinct non-blank title.

    The request is ``prompt`` with the title in place of ``%s`` (built with ``format_string``).
    Each title is requested once: titles are made distinct before the calls, which run in
    ``mapInPandas`` tasks, one title at a time. ``rate`` caps the calls per second of the whole
    job: the titles are spread over ``partitions`` tasks (by default one for every core) and each task
    keeps to its share. The result has the shape of ``topic_replies``; a failed call is a row
    with status ``error`` and no topic. Write it out before use, since Spark may run a task again.
    """
    import time

    import pandas as pd

    distinct_titles = (
        titles.select("title")
        .where(~is_blank(F.col("title")))
        .distinct()
        .withColumn("request", F.format_string(prompt, F.col("title")))
    )
    partitions = partitions or titles.sparkSession.sparkContext.defaultParallelism
    distinct_titles = distinct_titles.repartition(partitions)
    pause = partitions / rate if rate else 0.0

    def call(batches):
        for batch in batches:
            topics, statuses, stamps = [], [], []
            for request in batch["request"]:
                started = time.monotonic()
                stamps.append(pd.Timestamp.now(tz="UTC"))
                try:
                    topics.append(complete(request))
                    statuses.append("ok")
                except Exception:
                    topics.append(None)
                    statuses.append("error")
                wait = pause - (time.monotonic() - started)
                if wait > 0:
                    time.sleep(wait)
            yield pd.DataFrame(
                {"title": batch["title"], "topic": topics, "status": statuses, "requested_at": stamps}
            )

    replies = distinct_titles.mapInPandas(
        call, "title string, topic string, status string, requested_at timestamp"
    )
    return replies.withColumn("reply_id", F.monotonically_increasing_id()).select(
        "reply_id", "title", "topic", "status", "requested_at"
    )


# ---------------------------------------------------------------------------------------------
# DuckDB statements over the raw tables.

_TOKEN_SQL = r"'[\p{L}\p{N}]+|[^\p{L}\p{N}\s\x0B\p{Z}]'"

LEMMATIZE_TOPICS_SQL = f"""
WITH lex AS (SELECT form, min(lemma) AS lemma FROM lemma_lexicon GROUP BY form),
r AS (SELECT reply_id, regexp_extract_all(topic, {_TOKEN_SQL}) AS toks FROM topic_replies
      WHERE topic IS NOT NULL),
t AS (SELECT reply_id, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM r),
g AS (SELECT t.reply_id, string_agg(coalesce(lex.lemma, t.tok), ' ' ORDER BY t.pos) AS lemma_topic
      FROM t LEFT JOIN lex ON t.tok = lex.form GROUP BY t.reply_id)
SELECT r.reply_id, coalesce(g.lemma_topic, '') AS lemma_topic
FROM r LEFT JOIN g ON r.reply_id = g.reply_id ORDER BY r.reply_id
"""

# title -> lemmatised topic, as a reusable CTE body.
TITLE_TOPICS_CTE = f"""
lex AS (SELECT form, min(lemma) AS lemma FROM lemma_lexicon GROUP BY form),
ranked AS (SELECT title, topic, row_number() OVER (PARTITION BY title
                  ORDER BY requested_at DESC, reply_id DESC) AS rn
           FROM topic_replies
           WHERE status = 'ok' AND topic IS NOT NULL AND title IS NOT NULL
             AND NOT regexp_matches(title, '^[\\s\\x0B\\p{{Z}}]*$')),
latest AS (SELECT title, regexp_extract_all(topic, {_TOKEN_SQL}) AS toks FROM ranked WHERE rn = 1),
lt AS (SELECT title, unnest(toks) AS tok, unnest(range(1, len(toks) + 1)) AS pos FROM latest),
lg AS (SELECT lt.title, string_agg(coalesce(lex.lemma, lt.tok), ' ' ORDER BY lt.pos) AS topic
       FROM lt LEFT JOIN lex ON lt.tok = lex.form GROUP BY lt.title),
title_topics AS (SELECT latest.title, coalesce(lg.topic, '') AS topic
                 FROM latest LEFT JOIN lg ON latest.title = lg.title)
"""

ENRICH_PROJECTS_SQL = f"""
WITH {TITLE_TOPICS_CTE}
SELECT p.row_id, p.title, p.funding, p.start_date, p.start_year, p.end_date, p.end_year,
       p.organizations, p.organizations_std, p.countries, p.funder, p.funder_group,
       p.funder_country, p.fields, p.medical_categories, p.hrcs_hc, p.hrcs_rac, p.cancer_types,
       p.cso, p.departments, p.goals, tt.topic
FROM projects p LEFT JOIN title_topics tt ON p.title = tt.title ORDER BY p.row_id
"""

TOPIC_TRENDS_SQL = f"""
WITH {TITLE_TOPICS_CTE},
r AS (SELECT p.row_id, p.start_year AS x, tt.topic FROM projects p JOIN title_topics tt ON p.title = tt.title
      WHERE p.start_year IS NOT NULL),
s AS (SELECT count(*) AS n, sum(x::HUGEINT) AS sx, sum(x::HUGEINT * x) AS sxx FROM r),
w AS (SELECT DISTINCT row_id, x, unnest(list_transform(string_split(topic, ' '), lambda p: lower(p))) AS word FROM r),
g AS (SELECT word, count(*) AS n, min(x) AS first_year, max(x) AS last_year, sum(x::HUGEINT) AS wx FROM w
      WHERE regexp_matches(word, '[\\p{{L}}\\p{{N}}]') AND word NOT IN (SELECT word FROM stop_words) GROUP BY word)
SELECT word, g.n, first_year, last_year,
       (s.n * wx - g.n * s.sx)::DOUBLE / nullif(s.n * s.sxx - s.sx * s.sx, 0)::DOUBLE AS trend
FROM g, s
"""
