"""A quality classifier: logistic regression over hashed word n-grams.

Weights are learned by follow-the-regularised-leader updates, one document after
the other, and are zero for n-grams that don't help.  A score is a sparse dot product.
Words are runs of letters, digits or signs.  Beside each word its shape counts (lower
case, capital, upper case, digits, signs, the same word again), so that unseen words tell something too.

A null or empty text has no n-grams; its score follows from the bias alone.
Documents without a label, or whose label is null, are not learned from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import SpanHasher, blocks

WEIGHTS = 1 << 18
#: Scores from here on mean good quality.
GOOD = 0.7
#: Documents that the model learns from, at most: one task reads them in order.
LEARNED_FROM = 12_000

_KIND = np.array([0 if b <= 32 else 1 if 97 <= b <= 122 or b > 127 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 for b in range(256)])
_GROUP = np.array([0, 1, 1, 2, 3])  # letters of either case belong together


def features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct numbers of each text's n-grams: one or two words, one to three shapes."""
    kind = _KIND[data]
    group = _GROUP[kind]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = group[1:] != group[:-1]
    change[offsets] = True
    bounds = np.flatnonzero(change)
    start, end = bounds[:-1], bounds[1:]
    word = group[start] > 0 if len(data) else np.empty(0, bool)
    start, end = start[word], end[word]
    first = np.searchsorted(start, offsets)
    hashes = SpanHasher(data)(start, end)
    words = SpanHasher(hashes)
    long = end - start > 1
    again = np.append(False, hashes[1:] == hashes[:-1])[: len(start)]
    shapes = SpanHasher(again * 128 + kind[start] * 16 + kind[np.minimum(start + 1, end - 1)] * 2 + long)
    streams = [(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
    hashed = [(s.every(n) + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46) for i, (s, n) in enumerate(streams)]
    out = []
    for a, b in zip(first, first[1:]):
        out.append(np.unique(np.concatenate([h[a : max(a, b - n + 1)] for h, (_, n) in zip(hashed, streams)])).astype(np.int64))
    return out


class Learner:
    """Follow the regularised leader: ``z`` sums corrected gradients, ``n`` their squares."""

    def __init__(self, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1):
        self.z, self.n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= self.l1, 0, -(z - np.sign(z) * self.l1) / ((1 + np.sqrt(self.n[at])) / self.rate + self.l2))

    def learn(self, numbers: np.ndarray, label: int) -> None:
        at = np.append(numbers, WEIGHTS)
        value = np.append(np.full(len(numbers), 1 / np.sqrt(max(1, len(numbers)))), 1)
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ value, -30, 30))) - label) * value
        step = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.rate
        self.z[at] += gradient - step * weights
        self.n[at] += gradient**2


def fit(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", learned_from: int = LEARNED_FROM, passes: int = 3) -> np.ndarray:
    """Learn from ``learned_from`` labelled documents at most, chosen by a hash of their key.

    Returns the weights, the bias last.  Without labelled documents all are zero.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(learned_from)
    )

    def learn(batches):
        learner, seen = Learner(), []
        for batch, data, offsets in blocks(batches):
            for numbers, good in zip(features(data, offsets), batch.column("label").to_pylist()):
                learner.learn(numbers, good)
                seen.append((numbers.astype(np.int32), good))
        for _ in range(passes - 1):
            for numbers, good in seen:
                learner.learn(numbers, good)
        weights = learner.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["number", "weight"])

    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = (
        texts.repartition(1)
        .sortWithinPartitions(F.xxhash64("key"), "text")
        .select("text", "label")
        .mapInArrow(learn, "number long, weight double")
        .toPandas()
    )
    out = np.zeros(WEIGHTS + 1)
    out[rows["number"].to_numpy(int)] = rows["weight"]
    return out


def score(documents: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """``documents`` with ``score`` (0 to 1), which replaces a column of that name."""
    kept = documents.drop("score")
    names = kept.columns
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # WEIGHTS numbers

    def run(batches):
        known = shared.value
        for batch, data, offsets in blocks(batches, text):
            sums = [known[x].sum() / np.sqrt(max(1, len(x))) + known[-1] for x in features(data, offsets)]
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(scores)], names=[*names, "score"])

    return kept.mapInArrow(run, kept.limit(0).withColumn("score", F.lit(0.0)).schema)
