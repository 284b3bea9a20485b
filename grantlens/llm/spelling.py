"""Spelling variants: words one letter apart, grouped under their most frequent spelling.

Two words that differ by one inserted, deleted or replaced letter have letter multisets that differ
in at most two letters. ``near_words`` finds them with partition-and-enumerate signatures:

1. A word's letters become a vector with one place for each (letter, how often it occurred before in
   the word); from ``REPEATS`` on, a letter's further occurrences are counted in one place. Near words
   differ in at most two places.
2. The places are dealt to ``PARTS`` parts of about equal information. Two differing places spoil at
   most two parts, so the words agree on all others. A word's signatures are the hashes of its
   vector without each choice of two parts; near words share at least one.
3. Equal signatures are joined, and every candidate is verified by its edit distance.

The signatures are exact: no near pair is missed, whatever the alphabet or the length of the words.

Every join asks for a merge join. The planner knows only the size of the stored words, not that of
the signatures made from them, and would send all of these through the driver to every executor.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import found_in, written

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 8
# Occurrences of a letter in a word that have a place of their own, so that long words need no more places.
REPEATS = 16
# Distinct words that a task counts before it hands them on.
MOST_COUNTED = 1_000_000


def _count_batches(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    run, gap = re.compile(f"[{LETTERS}]{{{shortest},}}"), re.compile(f"[^{LETTERS}]")
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            lowered = (text.as_py() or "").encode().lower().decode()  # only A-Z
            for words in found_in(lowered, run, gap):
                counts.update(words)
            if len(counts) > MOST_COUNTED:
                yield counted()
                counts.clear()
    yield counted()


def count_words(docs: DataFrame, text: str = "text", shortest: int = 5, least: int = 3) -> DataFrame:
    """(``word``, ``n``): runs of letters with their occurrences in all texts, A-Z lower-cased.

    Words have at least ``shortest`` letters and ``least`` occurrences. A null text has no words.
    """
    counted = docs.select(F.col(text).cast("string")).mapInArrow(
        partial(_count_batches, shortest=shortest), "word string, n long"
    )
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _places(word: str) -> list[tuple[str, int]]:
    """The place of each letter of a word in the vector."""
    seen: Counter[str] = Counter()
    places = []
    for letter in word:
        places.append((letter, min(seen[letter], REPEATS)))
        seen[letter] += 1
    return places


def _place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[str, int]] = Counter()
    for batch in batches:
        for word in batch.column(0):
            counts.update(_places(word.as_py()))
    letters, before = [p[0] for p in counts], [p[1] for p in counts]
    columns = [pa.array(letters, pa.string()), pa.array(before, pa.int32()), pa.array(counts.values(), pa.int64())]
    yield pa.RecordBatch.from_arrays(columns, names=["letter", "before", "n"])


def deal_places(counts: list[tuple[str, int, int]], total: int, parts: int) -> dict[tuple[str, int], int]:
    """The part of each place, so that all parts tell words apart about equally well."""
    load = [0.0] * parts
    dealt = {}
    for letter, before, n in sorted(counts, key=lambda c: (-c[2], c[0], c[1])):
        share = min(n / total, 1 - 1e-9)
        part = load.index(min(load))
        dealt[letter, before] = part
        load[part] -= share * np.log2(share) + (1 - share) * np.log2(1 - share)
    return dealt


def _sign_batches(
    batches: Iterator[pa.RecordBatch], dealt: dict[tuple[str, int], int], parts: int
) -> Iterator[pa.RecordBatch]:
    places = {place: k for k, place in enumerate(dealt)}
    values = np.random.default_rng(0).integers(0, 1 << 64, len(places), dtype=np.uint64)
    part_of = np.fromiter(dealt.values(), dtype=np.int64, count=len(places))
    salts = np.random.default_rng(1).integers(0, 1 << 64, parts * parts, dtype=np.uint64)
    left_out = list(combinations(range(parts), 2))
    for batch in batches:
        filled = [[places[p] for p in _places(word.as_py())] for word in batch.column(0)]
        sizes = np.fromiter(map(len, filled), dtype=np.int64, count=len(filled))
        flat = np.fromiter((p for places_ in filled for p in places_), dtype=np.int64, count=sizes.sum())
        sums = np.zeros(len(filled) * parts, dtype=np.uint64)
        np.add.at(sums, np.repeat(np.arange(len(filled)), sizes) * parts + part_of[flat], values[flat])
        sums = sums.reshape(-1, parts)
        whole = sums.sum(axis=1, dtype=np.uint64)
        signed = np.stack([whole - sums[:, a] - sums[:, b] + salts[a * parts + b] for a, b in left_out], axis=1)
        offsets = np.arange(len(filled) + 1, dtype=np.int32) * len(left_out)
        signatures = pa.ListArray.from_arrays(pa.array(offsets), pa.array(signed.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([*batch.columns, signatures], names=["word", "n", "signatures"])


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """(``word``, ``n``, ``other``, ``other_n``): all pairs of ``words`` one edit apart, both ways.

    ``words`` has distinct ``word`` and their count ``n``.
    """
    words = words.select("word", "n")
    # At most REPEATS + 1 rows for each letter of the alphabet.
    counts = words.select("word").mapInArrow(_place_batches, "letter string, before int, n long")
    places = [tuple(r) for r in counts.groupBy("letter", "before").agg(F.sum("n")).collect()]
    total = max((n for _, _, n in places), default=0)
    signed = words.mapInArrow(
        partial(_sign_batches, dealt=deal_places(places, total, parts), parts=parts),
        "word string, n long, signatures array<long>",
    ).select("word", "n", F.explode("signatures").alias("signature"))
    half = F.shiftright(F.least(F.length("a.word"), F.length("b.word")), 1)
    # One edit leaves the first or the last half as it is; this spares most distances.
    same_half = (F.left("a.word", half) == F.left("b.word", half)) | (
        F.right("a.word", half) == F.right("b.word", half)
    )
    pairs = (
        signed.alias("a")
        .join(
            signed.alias("b").hint("merge"),
            (F.col("a.signature") == F.col("b.signature"))
            & (F.col("a.word") < F.col("b.word"))
            & same_half
            & (F.levenshtein("a.word", "b.word", 1) == 1),
        )
        .select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n"))
        .distinct()
    )
    return pairs.select(
        F.explode(
            F.array(
                F.struct("word", "n", "other", "other_n"),
                F.struct(
                    F.col("other").alias("word"),
                    F.col("other_n").alias("n"),
                    F.col("word").alias("other"),
                    F.col("n").alias("other_n"),
                ),
            )
        ).alias("p")
    ).select("p.*")


def group_variants(words: DataFrame, dominance: int = 2) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``) with its usual spelling.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (ties: the first
    in code-point order) if it is at least ``dominance`` times as frequent as the word, else null;
    ``form_n`` is its count. ``root`` is the end of the chain of forms, the word itself if it has none.
    An empty table gives an empty result.
    """
    words = written(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    forms = written(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(-F.col("best.order") >= dominance * F.col("n"), F.col("best.form")).alias("form"),
            F.when(-F.col("best.order") >= dominance * F.col("n"), -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Counts at least double from form to form, so chains are short; each round doubles the reach.
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = written(
            steps.join(further.hint("merge"), "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return forms.join(steps.drop("moved").hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
