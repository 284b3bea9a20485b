"""Themes of abstracts and sets of labels that projects combine.

Themes are learnt by latent Dirichlet allocation with online variational inference (Hoffman et al., 2010).
Every round passes over the texts in Spark tasks, which infer the shares of many texts at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that name a theme.
NAMED_BY = 10
# A round's step is (DELAY + round) ** -DECAY: how far it moves the themes towards what it found.
DELAY, DECAY = 1024, 0.51
# A text's shares are found when its theme counts change by less than this on average.
SETTLED = 1e-3
# Texts from which the first one of each theme is chosen.
STARTS = 500
# Words of texts, padded to equal length, that are inferred together.
CELLS = 1 << 17


def word_vectors(counts: DataFrame, least_titles: int = 2, most_words: int = 1 << 17) -> tuple[DataFrame, CountVectorizerModel]:
    """``title`` and ``features`` (word counts) from (``title``, ``word``, ``n``), and the vocabulary.

    Words of fewer than ``least_titles`` titles say nothing about themes; of more than ``most_words`` others
    the most frequent are taken.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("titles"), F.sum("n").alias("n"))
    known = spread.where(F.col("titles") >= least_titles).orderBy(F.desc("n"), "word").limit(most_words)
    texts = counts.groupBy("title").agg(
        F.flatten(F.collect_list(F.array_repeat("word", F.col("n").cast("int")))).alias("words")
    )
    # A vocabulary can't be empty; no text has the empty word.
    vocabulary = [r.word for r in known.select("word").collect()] or [""]
    model = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    return model.transform(texts).drop("words"), model


def _shifted(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``x + 4``, from where the series below are exact enough, and its inverse square."""
    y = x + 4
    return y, 1 / (y * y)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    y, z = _shifted(x)
    below = 1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3)
    return y * np.exp(-below - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)))


def _digamma(x: np.ndarray) -> np.ndarray:
    y, z = _shifted(x)
    below = 1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3)
    return np.log(y) - below - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y, z = _shifted(x)
    below = sum(1 / (x + k) ** 2 for k in range(4))
    return below + 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y, z = _shifted(x)
    below = np.log(x * (x + 1) * (x + 2) * (x + 3))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + (1 / 12 - z * (1 / 360 - z / 1260)) / y - below


class Inferred(NamedTuple):
    """Texts of similar length: their rows, words, word counts, the words' weights in each theme, theme counts."""

    rows: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    themes: np.ndarray


def _settle(counts: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Theme counts of each text, from all themes alike to where they no longer change."""
    found = np.ones((len(counts), len(prior)), np.float32)
    enough = np.maximum(SETTLED, 1e-6 * counts.sum(1))  # single precision can't tell less
    left, now = np.arange(len(counts)), found

    def step(themes: np.ndarray) -> np.ndarray:
        share = _exp_digamma(themes)
        words = counts / (np.matmul(weights, share[:, :, None])[:, :, 0] + np.float32(1e-30))
        return prior + share * np.matmul(words[:, None, :], weights)[:, 0, :]

    while len(left):
        one = step(now)
        two = step(one)
        moving = np.abs(two - one).mean(1) > enough
        # Steps shrink slowly; go as far along them as two of them foretell (squared extrapolation).
        first, turn = one - now, two - 2 * one + now
        far = np.linalg.norm(first, axis=1, keepdims=True) / np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
        far = np.clip(far, 1, 1e3)
        now = np.where(moving[:, None], step(np.maximum(now + 2 * far * first + far * far * turn, prior)), two)
        if moving.mean() < 0.8:  # go on with the others only
            found[left] = now
            left, now, enough = left[moving], now[moving], enough[moving]
            counts, weights = counts[moving], weights[moving]
    return found


def _infer(batch: pa.RecordBatch, weights: np.ndarray, prior: np.ndarray) -> Iterator[Inferred]:
    """Every text of a batch that has a known word, in groups that fit into ``CELLS``."""
    features = batch.column("features")
    indices, values = features.field("indices"), features.field("values")
    starts = indices.offsets.to_numpy()
    lengths, starts = np.diff(starts), starts[:-1] - starts[0]
    words, counts = indices.flatten().to_numpy(), values.flatten().to_numpy().astype(np.float32)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    while len(order):
        longest = lengths[order[0]]
        rows, order = np.split(order, [max(1, CELLS // longest)])
        real = np.arange(longest) < lengths[rows, None]
        places = np.where(real, starts[rows, None] + np.arange(longest), 0)
        w, n = words[places], np.where(real, counts[places], np.float32(0))
        of_words = weights.take(w, axis=0)
        yield Inferred(rows, w, n, of_words, _settle(n, of_words, prior))


class ThemeModel(NamedTuple):
    """``counts``: how often each word (row) stands for each theme (column); ``prior``: theme counts before any word."""

    counts: np.ndarray
    prior: np.ndarray

    def _weights(self) -> tuple[np.ndarray, np.ndarray]:
        return (_exp_digamma(self.counts) / _exp_digamma(self.counts.sum(0))).astype(np.float32), self.prior.astype(np.float32)

    def gather(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """A task's sums for the next round: each word's counts by theme; as word -1 the texts' log shares."""
        weights, prior = self._weights()

        def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, shares, texts = np.zeros(weights.shape), np.zeros(len(prior)), 0
            for batch in batches:
                for _, words, counts, of_words, themes in _infer(batch, weights, prior):
                    share = _exp_digamma(themes)
                    words_of = counts / (np.matmul(of_words, share[:, :, None])[:, :, 0] + np.float32(1e-30))
                    for k in range(len(prior)):
                        sums[:, k] += np.bincount(words.ravel(), (words_of * share[:, k, None]).ravel(), len(weights))
                    themes = themes.astype(float)
                    shares += (_digamma(themes) - _digamma(themes.sum(1, keepdims=True))).sum(0)
                    texts += len(themes)
            seen = np.flatnonzero(sums.any(1))
            rows = np.vstack([sums[seen] * weights[seen], shares])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(seen, -1).astype(np.int32)),
                    pa.array(np.append(np.zeros(len(seen), int), texts)),
                    *(pa.array(column) for column in rows.T),
                ],
                names=["word", "texts", *(f"theme{k}" for k in range(len(prior)))],
            )

        return gathered

    def shares(self, vectors: DataFrame) -> DataFrame:
        """``title`` and ``shares``, one for each theme; all 0 for a text without a known word."""
        weights, prior = self._weights()

        def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = np.zeros((len(batch), len(prior)))
                for group in _infer(batch, weights, prior):
                    found[group.rows] = group.themes
                found /= np.maximum(found.sum(1, keepdims=True), 1e-30)
                ends = np.arange(len(batch) + 1, dtype=np.int32) * len(prior)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("title"), lists], names=["title", "shares"])

        return vectors.select("title", "features").mapInArrow(shared, "title string, shares array<double>")

    def logPerplexity(self, vectors: DataFrame) -> float:
        """Upper bound of the mean surprise of a word in the texts; the lower, the better the themes explain them."""
        weights, prior = self._weights()

        def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bound = words = 0.0
                for _, _, counts, of_words, themes in _infer(batch, weights, prior):
                    themes = themes.astype(float)
                    total = themes.sum(1, keepdims=True)
                    log_share = _digamma(themes) - _digamma(total)
                    chance = np.matmul(of_words, np.exp(log_share)[:, :, None])[:, :, 0]
                    bound += (counts * np.log(chance + 1e-100)).sum() + ((prior - themes) * log_share).sum()
                    bound += (_log_gamma(themes) - _log_gamma(prior)).sum() + (_log_gamma(prior.sum()) - _log_gamma(total)).sum()
                    words += counts.sum()
                yield pa.RecordBatch.from_arrays([pa.array([float(bound)]), pa.array([float(words)])], names=["bound", "words"])

        texts = vectors.select("features").mapInArrow(bounded, "bound double, words double").groupBy().sum().first()
        size, themes = self.counts.shape
        rare, total = 1 / themes, self.counts.sum(0)
        bound = texts[0] + ((rare - self.counts) * (_digamma(self.counts) - _digamma(total))).sum()
        bound += (_log_gamma(self.counts) - _log_gamma(rare)).sum() + (_log_gamma(size * rare) - _log_gamma(total)).sum()
        return -bound / texts[1]


def _next_prior(prior: np.ndarray, log_shares: np.ndarray, step: float) -> np.ndarray:
    """A Newton step towards the prior under which the texts' mean log shares are likeliest."""
    slope = log_shares - _digamma(prior) + _digamma(prior.sum())
    curve = -_trigamma(prior)
    common = (slope / curve).sum() / (1 / _trigamma(prior.sum()) + (1 / curve).sum())
    new = prior - step * (slope - common) / curve
    return new if (new > 0).all() else prior


def _unlike_texts(counts: np.ndarray, themes: int, rng: np.random.Generator) -> np.ndarray:
    """Rows of ``themes`` texts far from each other: each is the best of a few drawn by distance (k-means++)."""
    texts = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-30)
    far, chosen = np.ones(len(texts)), []
    for _ in range(themes):
        if not far.any():
            break
        drawn = rng.choice(len(texts), 5, p=far / far.sum())
        left = np.minimum(far, np.maximum(1 - texts[drawn] @ texts.T, 0).round(9) ** 2)
        best = left.sum(1).argmin()
        far = left[best]
        chosen.append(drawn[best])
    return np.array(chosen)


def _first_counts(vectors: DataFrame, themes: int, seed: int) -> np.ndarray:
    """Where learning starts: about one of each word in each theme, and a text of its own.

    Themes that start alike may stay one. The texts are chosen among ``STARTS``; every round then learns from all.
    """
    texts = [r.features for r in vectors.orderBy(F.xxhash64("title")).limit(STARTS).select("features").collect()]
    rng = np.random.default_rng(seed)
    first = rng.gamma(100, 0.01, (texts[0].size, themes))
    known, places = np.unique(np.concatenate([t.indices for t in texts]), return_inverse=True)
    counts = np.zeros((len(texts), len(known)), np.float32)
    counts[np.repeat(np.arange(len(texts)), [len(t.indices) for t in texts]), places] = np.concatenate([t.values for t in texts])
    chosen = _unlike_texts(counts, themes, rng)
    first[known, : len(chosen)] += counts[chosen].T
    return first


def learn_themes(vectors: DataFrame, themes: int = 10, rounds: int = 20, share: float = 1.0, seed: int = 7) -> ThemeModel:
    """A topic model of the texts. Each round looks at a random ``share`` of them, by default at all."""
    model = ThemeModel(_first_counts(vectors, themes, seed), np.full(themes, 1 / themes))
    columns = [f"theme{k}" for k in range(themes)]
    schema = ", ".join(["word int", "texts long", *(f"{c} double" for c in columns)])
    for k in range(1, rounds + 1):
        texts = vectors.select("features") if share >= 1 else vectors.select("features").sample(share, seed + k)
        sums = texts.mapInArrow(model.gather(), schema).groupBy("word").agg(F.sum("texts"), *(F.sum(c) for c in columns)).toPandas()
        sums = sums.to_numpy(float)
        words, (overall,) = sums[sums[:, 0] >= 0], sums[sums[:, 0] < 0]
        if not overall[1]:
            continue
        step = (DELAY + k) ** -DECAY
        found = np.full(model.counts.shape, 1 / themes)
        found[words[:, 0].astype(int)] += words[:, 2:] / min(share, 1)
        prior = _next_prior(model.prior, overall[2:] / overall[1], step)
        model = ThemeModel((1 - step) * model.counts + step * found, prior)
    return model


def abstract_topics(counts: DataFrame, themes: int = 10) -> DataFrame:
    """``title``, ``theme``, ``share`` and ``words`` of every title and theme.

    ``counts`` holds the words of each title's abstracts, as ``similar.word_counts`` finds them. The shares
    of a title sum to 1; ``words`` are the ones that count most in the theme.
    """
    vectors, vocabulary = word_vectors(counts)
    vectors = vectors.checkpoint()
    if vectors.isEmpty():
        return vectors.select("title", F.lit(0).alias("theme"), F.lit(0.0).alias("share"), F.array(F.lit("")).alias("words"))
    model = learn_themes(vectors, themes)
    first = np.argsort(-model.counts / model.counts.sum(0), axis=0, kind="stable")[:NAMED_BY]
    words = [(k, [vocabulary.vocabulary[w] for w in first[:, k]]) for k in range(themes)]
    named = counts.sparkSession.createDataFrame(words, "theme int, words array<string>")
    shares = model.shares(vectors).select("title", F.posexplode("shares").alias("theme", "share"))
    return shares.join(F.broadcast(named), "theme").select("title", "theme", "share", "words")


def frequent_label_sets(p: DataFrame, support: float = 0.02, least_labels: int = 2) -> DataFrame:
    """``labels`` and ``n``: sets of fields, goals and departments that ``support`` of the rows with labels combine.

    A row's labels count once each; sets are sorted by label.
    """
    lists = [F.coalesce(c, F.array().cast("array<string>")) for c in ("fields", "goals", "departments")]
    rows = p.select(F.array_distinct(F.concat(*lists)).alias("items")).where(F.size("items") > 0)
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(rows).freqItemsets
    return sets.where(F.size("items") >= least_labels).select(F.array_sort("items").alias("labels"), F.col("freq").alias("n"))
