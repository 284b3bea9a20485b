"""Graded quality by ordinal regression.

Ratings are ordered grades 0, 1, 2, ... One linear score, shared by all grades, is compared with
ordered thresholds: ``P(grade > k) = sigmoid(score - threshold_k)`` (the cumulative-link model). The
score adds hashed weights of a text's byte trigrams, each taken as the root of its share of the
text, so texts of any length compare, and a weight for how far few trigrams dominate. From the model follow the expected grade and the tail
probability of reaching a grade, by which documents are selected.

The model is fitted on a bounded sample of the rated documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
# Further inputs: one for each halving of the chance that two trigrams of a text are the same.
SAMENESS = 16
INPUTS = BUCKETS + SAMENESS
# Most rated documents that the model is fitted on.
SAMPLE = 8_000
# Steps of the fit, texts in each, step size and weight decay.
STEPS, BATCH, STEP_SIZE, DECAY = 600, 500, 0.5, 1e-4


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (row) and threshold (column)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def features(text: str | None) -> np.ndarray:
    """Root of the share that each hashed byte trigram has of the text, then the sameness class."""
    raw = np.frombuffer(b" " + (text or "").encode() + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(raw) - 2, 1 << 20):
        part = raw[at : at + (1 << 20) + 2].astype(np.uint32)
        gram = part[:-2] | part[1:-1] << 8 | part[2:] << 16
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(18), minlength=BUCKETS)
    share = counts / max(len(raw) - 2, 1)
    same = np.zeros(SAMENESS)
    same[min(int(-np.log2(max((share**2).sum(), 2.0**-SAMENESS))), SAMENESS - 1)] = 1
    return np.concatenate([np.sqrt(share), same]).astype(np.float32)


def fit(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood by Adam. The gaps between thresholds are exponentials, so they stay ordered.

    A text is its inputs without the zeros: their places and values, at least one. Every step takes
    the next ``BATCH`` texts in a fixed random order. Without any ratings, or with one grade only,
    every tail probability is near that of the grades.
    """
    top = max(int(grades.max(initial=0)), 1)
    weights, free = np.zeros(INPUTS), np.zeros(top)  # first threshold, then log gaps
    if not len(grades):
        return OrdinalModel(weights, free)
    share = np.clip((grades[:, None] > np.arange(top)[None, :]).mean(axis=0), 0.01, 0.99)
    free[0] = np.log((1 - share[0]) / share[0])
    state = [np.zeros_like(weights), np.zeros_like(weights), np.zeros(top), np.zeros(top)]
    order = np.random.default_rng(0).permutation(len(grades))
    batches = np.array_split(order, -(-len(order) // BATCH))
    for step in range(1, STEPS + 1):
        batch = batches[step % len(batches)]
        grade, row = grades[batch], np.arange(len(batch))
        places = np.concatenate([texts[k][0] for k in batch]).astype(np.intp)
        values = np.concatenate([texts[k][1] for k in batch])
        owner = np.repeat(row, [len(texts[k][0]) for k in batch])
        gaps = np.concatenate(([free[0]], np.exp(free[1:])))
        thresholds = np.cumsum(gaps)
        scores = np.bincount(owner, weights[places] * values, minlength=len(batch))
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50)))
        # P(grade) is the difference of neighbouring tails.
        bounded = np.hstack([np.ones((len(batch), 1)), tail, np.zeros((len(batch), 1))])
        slope = bounded * (1 - bounded)
        chance = np.maximum(bounded[row, grade] - bounded[row, grade + 1], 1e-9)
        low, high = slope[row, grade] / chance, slope[row, grade + 1] / chance
        by_score = (low - high) / len(batch)
        by_weight = np.bincount(places, by_score[owner] * values, minlength=INPUTS)
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grade, -low / len(batch))
        np.add.at(by_threshold, grade + 1, high / len(batch))
        by_gap = np.cumsum(by_threshold[1:-1][::-1])[::-1]
        by_gap[1:] *= gaps[1:]
        for k, (value, slope_now) in enumerate(((weights, by_weight - DECAY * weights), (free, by_gap))):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (slope_now - mean)
            square += 0.01 * (slope_now**2 - square)
            rate = (STEP_SIZE if k == 0 else 0.05) * (1 - step / (STEPS + 1))
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(weights, np.cumsum(np.concatenate(([free[0]], np.exp(free[1:])))))


def train(rated: DataFrame, text: str = "text", grade: str = "grade", sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` rows of ``rated``, those whose texts' hashes come first.

    Rows without a text or a grade are left out.
    """
    rows = (
        rated.where(F.col(text).isNotNull() & F.col(grade).isNotNull())
        .select(F.xxhash64(text).alias("h"), F.col(text).alias("text"), F.col(grade).cast("int").alias("grade"))
    )
    total = rows.count()
    if total > sample:
        share = sample / total
        rows = rows.where(F.col("h") < F.lit(int(-(2**63) + share * (2**64 - 1))))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse = [features(t.as_py()) for t in batch.column(0)]
            at = [np.flatnonzero(x) for x in sparse]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a.astype("<u2").tobytes() for a in at], pa.binary()),
                    pa.array([x[a].astype("<f2").tobytes() for x, a in zip(sparse, at, strict=True)], pa.binary()),
                    batch.column(1),
                ],
                names=["at", "value", "grade"],
            )

    found = rows.select("text", "grade").mapInArrow(hashed, "at binary, value binary, grade int").limit(sample).collect()
    inputs = [(np.frombuffer(x.at, "<u2"), np.frombuffer(x.value, "<f2").astype(np.float32)) for x in found]
    return fit(inputs, np.array([x.grade for x in found], dtype=np.int64))


def score(docs: DataFrame, model: OrdinalModel, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``expected_grade`` and ``tails``, with P(grade > k) at place k.

    A null text counts as empty. An empty table gives an empty result.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([features(t.as_py()) @ model.weights for t in batch.column(1)], dtype=float)
            tails = model.tails(scores)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                names=["id", "expected_grade", "tails"],
            )

    return (
        docs.select(F.col(id_column).cast("long"), F.col(text).cast("string"))
        .mapInArrow(scored, "id long, expected_grade double, tails array<double>")
        .withColumnRenamed("id", id_column)
    )
