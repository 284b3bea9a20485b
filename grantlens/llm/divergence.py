"""How far the sources of a corpus differ in the words they use.

Each language keeps the terms that enough of its documents hold. A source's price of a term is its
smoothed share of the source's words, as a whole number of billionths, so all results are exact.

``compare_sources`` adds up the price differences of every two sources of a language:

1. A source's counts become arrays sorted by term id, cut into blocks of ``BLOCK`` ids.
2. Each unordered pair of sources is a task for every block: their two arrays meet in one row, and the
   ids of the shorter one are sought in the longer one.
3. Shared terms cost the difference of their prices, terms on one side the difference to the other
   source's price of an absent term, and terms that neither has differ by the prices of absent terms.

``typical_terms`` lists the terms that a source uses more than its language as a whole.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlens.llm.shared import found_in, written

# Letters A-Z and everything outside ASCII.
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
NO_TERM = re.compile("[\x00-\x40\x5b-\x60\x7b-\x7f]")
# What one full share of a source's words costs, and the occurrences that every term has in advance.
WHOLE = 1_000_000_000
SMOOTHING = 5
# Term ids in a block, about. Arrow hands a task the arrays of many blocks at once.
BLOCK = 1 << 10
# Distinct terms that a task counts before it hands them on.
MOST_COUNTED = 1_000_000


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)
    holding: dict[tuple[str, str], Counter[str]] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            docs = holding[lang, source]
            columns = [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array(terms.keys(), pa.string()),
                pa.array(terms.values(), pa.int64()),
                pa.array([docs[t] for t in terms], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        holding.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = counts[lang, source]
            distinct: set[str] = set()
            for found in found_in(text.encode().lower().decode(), TERM, NO_TERM):  # only A-Z
                terms.update(found)
                distinct.update(found)
            holding[lang, source].update(distinct)
        if sum(map(len, counts.values())) > MOST_COUNTED:
            yield from counted()
    yield from counted()


def count_terms(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``) for the terms that ``least_docs`` documents of a language hold.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty strings.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(
        _count_batches, "lang string, source string, term string, n long, docs long"
    )
    summed = written(
        counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
        "source-terms",
    )
    kept = summed.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    return written(summed.drop("docs").join(kept.drop("docs"), ["lang", "term"]).select("lang", "source", "term", "n"), "kept-terms")


def price(count: Column, words: Column, terms: Column) -> Column:
    """1 + the billionths of its source's words that a term with ``count`` occurrences has, rounded down.

    ``words`` is the source's number of words, ``terms`` the language's number of terms.
    """
    part = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    total = (words + SMOOTHING * terms).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, total)


def _prices(counts: np.ndarray, words: int, terms: int) -> np.ndarray:
    """``price`` for an array. Long division in steps of a thousand keeps the numbers within 64 bits."""
    total = words + SMOOTHING * terms
    rest, found = counts + SMOOTHING, np.zeros(len(counts), dtype=np.int64)
    whole, rest = np.divmod(rest, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return 1 + whole * WHOLE + found


def _compare(
    a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]
) -> tuple[int, int]:
    """Summed price differences of the terms that either source has in a block, and their number.

    Each side has its sorted term ids, their prices and the price of an absent term.
    """
    short, long = (a, b) if len(a[0]) <= len(b[0]) else (b, a)
    at = np.searchsorted(long[0], short[0])
    shared = at < len(long[0])
    shared[shared] = long[0][at[shared]] == short[0][shared]
    alone = np.ones(len(long[0]), dtype=bool)
    alone[at[shared]] = False
    value = (
        np.abs(short[1][shared] - long[1][at[shared]]).sum()
        + np.abs(short[1][~shared] - long[2]).sum()
        + np.abs(long[1][alone] - short[2]).sum()
    )
    return int(value), int(len(short[0]) + alone.sum())


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every row: a pair of sources with the arrays that each has in one block, or null."""
    empty = np.zeros(0, dtype=np.int64)
    for batch in batches:
        columns = {name: batch.column(name) for name in batch.schema.names}
        found = []
        for k in range(len(batch)):
            sides = []
            for side in ("a", "b"):
                ids, counts = (columns[f"{c}_{side}"][k].values for c in ("ids", "counts"))
                counts = empty if counts is None else counts.to_numpy()
                prices = _prices(np.append(counts, 0), columns[f"words_{side}"][k].as_py(), columns["terms"][k].as_py())
                sides.append((empty if ids is None else ids.to_numpy(), prices[:-1], prices[-1]))
            found.append(_compare(*sides))
        values = [pa.array([f[c] for f in found], pa.int64()) for c in (0, 1)]
        names = ["lang", "a", "b"]
        yield pa.RecordBatch.from_arrays([*(columns[c] for c in names), *values], names=[*names, "value", "found"])


def _source_facts(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``words``, ``terms``, ``lang_words``) for all groups, also those without terms."""
    words = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_words")
    )
    return groups.join(words, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)


def compare_sources(facts: DataFrame, counts: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``other``, ``value``) for every two sources of a language, both ways."""
    terms = counts.select("lang", "term").distinct()
    share = F.pmod(F.xxhash64("term"), F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK)))
    sizes = facts.select("lang", "terms").distinct()
    placed = terms.join(sizes, "lang").withColumn("block", share.cast("long"))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))
    ids = written(placed.select("lang", "term", "block", place.cast("long").alias("id")), "term-ids")
    arrays = written(
        counts.join(ids, ["lang", "term"])
        .groupBy("lang", "source", "block")
        .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("t"))
        .select("lang", "source", "block", F.col("t.id").alias("ids"), F.col("t.n").alias("counts")),
        "term-arrays",
    )
    left = facts.select("lang", "terms", F.col("source").alias("a"), F.col("words").alias("words_a"))
    right = facts.select("lang", F.col("source").alias("b"), F.col("words").alias("words_b"))
    pairs = written(left.join(right, "lang").where("a < b"), "source-pairs")
    side = lambda name: pairs.join(arrays.withColumnRenamed("source", name), ["lang", name]).select(
        "lang", "a", "b", "block", F.col("ids").alias(f"ids_{name}"), F.col("counts").alias(f"counts_{name}")
    )
    tasks = side("a").join(side("b"), ["lang", "a", "b", "block"], "full").join(pairs, ["lang", "a", "b"])
    blocks = tasks.drop("block").mapInArrow(
        _compare_batches, "lang string, a string, b string, value long, found long"
    )
    summed = blocks.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("found").alias("found"))
    absent = lambda words: price(F.lit(0), F.col(words), F.col("terms"))
    # Without terms there are no prices, and nothing differs.
    rest = (F.col("terms") - F.coalesce("found", F.lit(0))) * F.abs(absent("words_a") - absent("words_b"))
    value = F.when(F.col("terms") > 0, F.coalesce("value", F.lit(0)) + rest).otherwise(0)
    valued = pairs.join(summed, ["lang", "a", "b"], "left").select("lang", "a", "b", value.alias("value"))
    way = lambda source, other: F.struct(F.col(source).alias("source"), F.col(other).alias("other"))
    both = F.array(way("a", "b"), way("b", "a"))
    return valued.select("lang", F.explode(both).alias("p"), "value").select("lang", "p.source", "p.other", "value")


def typical_terms(facts: DataFrame, counts: DataFrame, most: int = 50) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``value``, ``rank``): the terms most over-used against the language."""
    langs = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    priced = counts.join(langs, ["lang", "term"]).join(facts, ["lang", "source"])
    value = price(F.col("n"), F.col("words"), F.col("terms")) - price(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    return (
        priced.select("lang", "source", "term", value.alias("value"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
    )


def audit(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Both comparisons of all sources of ``docs`` (``text``, ``lang``, ``source``).

    Returns (``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``). ``part`` is ``pair`` for the
    difference to another source and ``term`` for an over-used term; ranks run from the largest value,
    ties in the order of the items. Null texts, languages and sources count as empty strings, which
    form groups like any other. Two sources without terms do not differ. An empty table gives no rows.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    groups = docs.select(name("lang"), name("source")).distinct()
    counts = count_terms(docs, least_docs)
    facts = written(_source_facts(groups, counts), "source-facts")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = compare_sources(facts, counts).withColumnRenamed("other", "item").withColumn("rank", F.row_number().over(order))
    terms = typical_terms(facts, counts, most_terms).withColumnRenamed("term", "item")
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).unionByName(terms.select(*columns("term")))
