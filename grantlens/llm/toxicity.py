"""Toxicity of texts whose words may be disguised.

Writers hide words with look-alike digits and signs, spaces between letters and repeated letters. A
noisy channel explains each written character as a letter, a sign put in, or a repetition. For words
that look disguised, Viterbi decoding finds the letters that are most likely under the channel and a
character trigram model of the corpus. Restored words are then looked up in a lexicon learnt from
labelled documents: the words and word beginnings whose presence makes a document toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import written

# Most labelled documents that the lexicon is learnt from.
SAMPLE = 20_000
# Letters of a word's beginning that count as a feature of their own.
STEM = 5
# Weight of the overall rate of toxic documents, in documents, against a feature's own count.
PRIOR = 1.5
# Toxic documents that must hold a feature, and the share of its documents that must be toxic.
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.5
# Features that may enter the lexicon by chance alone, were toxic documents spread at random.
BY_CHANCE = 10

# Letters that a digit or sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SIGNS = "-_.*~'^`/\\,:;#"
LOOKALIKE_COST, SIGN_COST, REPEAT_COST, MASK_COST = 1.0, 1.5, 0.7, 3.5
# Characters decoded at once.
BLOCK = 64

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CODES = 28  # word edge, a to z, any other letter
_OTHER = 27
_EDGES = "\"'()[]{}<>.,;:!?*#$%&|-_~`"
_TRIPLE = re.compile(r"([^\W\d_])\1\1")


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _OTHER


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = np.zeros(256, dtype=np.int32)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = _OTHER
    counts = np.zeros(_CODES**3, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            raw = np.frombuffer(b"  " + (text.as_py() or "").encode() + b" ", dtype=np.uint8)
            c = codes[raw]
            counts += np.bincount((c[:-2] * _CODES + c[1:-1]) * _CODES + c[2:], minlength=_CODES**3)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CODES**3)), pa.array(counts)], names=["gram", "n"])


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Cost of a character after the two before it, from the trigrams of all texts."""
    grams = docs.select(F.col(text).cast("string")).mapInArrow(_count_trigrams, "gram long, n long")
    counts = np.full(_CODES**3, 0.1)
    for gram, n in grams.groupBy("gram").agg(F.sum("n")).collect():  # one row per trigram of 28 codes
        counts[gram] += n
    counts = counts.reshape(_CODES, _CODES, _CODES)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def _letters_of(path: tuple | None) -> str:
    letters = []
    while path:
        letters.append(path[1])
        path = path[2]
    return "".join(reversed(letters))


def restore(word: str, costs: np.ndarray) -> str:
    """The most likely letters behind a lower-cased word that may be disguised.

    A word of any length is decoded, in blocks of ``BLOCK`` characters: each block goes on from the
    best end of the one before, so memory stays that of one block.
    """
    done = []
    # By the last two letters: cost, letter just written, path before it, last letter written.
    paths: dict[tuple[int, int], tuple[float, str, tuple | None, str]] = {(0, 0): (0.0, "", None, "")}
    for at, char in enumerate(word):
        if at and at % BLOCK == 0:
            state, best = min(paths.items(), key=lambda p: p[1][0])
            done.append(_letters_of(best))
            paths = {state: (0.0, "", None, best[3])}
        options = [(char, 0.0)] if char.isalpha() else [(x, LOOKALIKE_COST) for x in LOOKALIKES.get(char, "")]
        if char == "*":
            options += [(x, MASK_COST) for x in _LETTERS]
        dropped = SIGN_COST if char in SIGNS or char in "!$+|(" else None if options else 0.0
        grown: dict[tuple[int, int], tuple[float, str, tuple | None, str]] = {}
        for (a, b), path in paths.items():
            steps = [((b, _code(x)), path[0] + cost + costs[a, b, _code(x)], x) for x, cost in options]
            if dropped is not None:
                steps.append(((a, b), path[0] + dropped, ""))
            if any(x == path[3] for x, _ in options):
                steps.append(((a, b), path[0] + REPEAT_COST, ""))
            for state, cost, letter in steps:
                if state not in grown or cost < grown[state][0]:
                    grown[state] = (cost, letter, path, letter or path[3])
        paths = grown
    best = min(paths.items(), key=lambda p: p[1][0] + costs[p[0][0], p[0][1], 0])[1]
    return "".join([*done, _letters_of(best)])


def _restorer(costs: np.ndarray) -> Callable[[str], str]:
    """``restore`` that remembers the words of ordinary length it has seen."""
    remembered = lru_cache(maxsize=100_000)(lambda word: restore(word, costs))
    return lambda word: remembered(word) if len(word) <= BLOCK else restore(word, costs)


def restored_words(text: str | None, restored: Callable[[str], str]) -> set[str]:
    """Distinct lower-cased words of a text, disguised ones as ``restored`` gives them."""
    low = (text or "").lower()
    parts = low.split()
    tripled = _TRIPLE.search(low) is not None
    found = set()
    for part in set(parts):
        core = part.strip(_EDGES)
        if core.isalpha() and not (tripled and _TRIPLE.search(core)):
            found.add(core)
        elif core:
            # Signs repeated at the end are decoration; what is left may still hide letters.
            found.add(restored(core))
            if not part[0].isalnum() and len(part) < 3 * len(core):
                found.add(restored(part))
    return found | {restored(spelled) for spelled in _spelled_out(parts)}


def _spelled_out(parts: list[str]) -> list[str]:
    """Runs of single characters, each joined. A run may hold several words."""
    runs = ("".join(run) for single, run in groupby(parts, key=lambda part: len(part) == 1) if single)
    return [run for run in runs if len(run) > 3]


def words_inside(text: str | None, known: list[str], restored: Callable[[str], str]) -> set[str]:
    """Words of ``known`` anywhere inside the runs of single letters of a text.

    Such a run doesn't show where its words end, so every place counts.
    """
    runs = {form for run in _spelled_out((text or "").lower().split()) for form in (run, restored(run))}
    return {word for word in known if any(word in run for run in runs)} if runs else set()


def _features(words: set[str]) -> set[str]:
    return {w for w in words if len(w) > 2} | {w[:STEM] + "-" for w in words if len(w) >= STEM}


def _sketch(text: str | None) -> int:
    """The smallest hash of two neighbouring words: near copies mostly share it, other texts rarely."""
    parts = (text or "").lower().split()
    return min((xxhash.xxh3_64_intdigest(f"{a} {b}") >> 1 for a, b in pairwise(["", *parts])), default=0)


def _chance(toxic: int, total: int, rate: float) -> float:
    """Chance of ``toxic`` or more toxic documents among ``total``, each toxic at ``rate``."""
    ways = lambda k: math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)
    return sum(
        math.exp(ways(k) + k * math.log(rate) + (total - k) * math.log(1 - rate)) for k in range(toxic, total + 1)
    )


def learn_lexicon(labelled: DataFrame, costs: np.ndarray, text: str = "text", label: str = "toxic") -> tuple[dict[str, float], float]:
    """Chance of a toxic document for each telling feature, and for a document without any.

    ``labelled`` holds at most ``SAMPLE`` rows; equal texts count once, and so do toxic texts with the
    same ``_sketch``, as words that only near copies share say little. A feature must be in more toxic
    texts than chance explains, given how many features are tried. That bar doesn't rise with the
    number of toxic texts, so a rare but clear word counts at every size.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = _restorer(costs)
        sketches, toxic, clean = defaultdict(set), Counter(), Counter()
        for batch in batches:
            for body, mark in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found = _features(restored_words(body.as_py(), restored))
                (toxic if mark else clean).update(found)
                if mark:
                    sketch = _sketch(body.as_py())
                    for feature in found:
                        sketches[feature].add(sketch)
        names = [*toxic, *(w for w in clean if w not in toxic)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names, pa.string()),
                pa.array([toxic[w] for w in names], pa.int64()),
                pa.array([clean[w] for w in names], pa.int64()),
                pa.array([list(sketches.get(w, ())) for w in names], pa.list_(pa.int64())),
            ],
            names=["feature", "toxic", "clean", "sketches"],
        )

    rows = labelled.groupBy(F.col(text).alias("text")).agg(F.max(label).cast("int").alias("toxic"))
    total, bad = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (bad + 1) / (total + 2)
    features = written(
        rows.mapInArrow(counted, "feature string, toxic long, clean long, sketches array<long>")
        .groupBy("feature")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.size(F.array_distinct(F.flatten(F.collect_list("sketches")))).alias("different"),
        ),
        "toxic-features",
    )
    tried = features.count()
    telling = (
        features.where(F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("clean")))
        .where(F.col("different") >= LEAST_DOCUMENTS)
        .select("feature", "different", "clean")
        .collect()
    )
    return {
        f: (t + PRIOR * rate) / (t + c + PRIOR) for f, t, c in telling if _chance(t, t + c, rate) * tried < BY_CHANCE
    }, rate


def score(
    docs: DataFrame, lexicon: dict[str, float], rate: float, costs: np.ndarray, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its id, ``score`` from 0 to 1, and ``words``, the telling features found.

    The score is that of the most telling feature; others break ties. Without any, or for an empty
    or null text, it is below the overall ``rate``. An empty table gives an empty result.
    """

    known = [f for f in lexicon if len(f) > 3 and not f.endswith("-")]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = _restorer(costs)
        for batch in batches:
            scores, hits = [], []
            for body in batch.column(1):
                words = restored_words(body.as_py(), restored) | words_inside(body.as_py(), known, restored)
                hit = {f for w in words for f in (w, w[:STEM] + "-") if f in lexicon}
                best = max((lexicon[f] for f in hit), default=rate / 2)
                scores.append(best + (1 - best) * 0.05 * (1 - 0.5 ** max(len(hit) - 1, 0)))
                hits.append(sorted(hit))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(hits, pa.list_(pa.string()))],
                names=["id", "score", "words"],
            )

    return (
        docs.select(F.col(id_column).cast("long"), F.col(text).cast("string"))
        .mapInArrow(scored, "id long, score double, words array<string>")
        .withColumnRenamed("id", id_column)
    )
