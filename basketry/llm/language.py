"""Language identification by error-correcting output codes.

Each language has a codeword of bits.  For each bit, a binary classifier over byte
n-grams tells the languages with a 1 from those with a 0.  A text gets the language
whose codeword costs least, where each bit weighs as much as its classifier is sure;
so a few classifiers may err.  A text whose second choice costs nearly as little is
flagged as ambiguous.

A text that is null or has no letter is ``und`` with score 0.  With no labelled
text at all, so is every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.hashing import blocks

GRAMS = 1 << 14
UNKNOWN = "und"
#: Evidence of so many n-grams makes a classifier fully sure.
FULL_EVIDENCE = 60
#: Below this share of belief in the first choice a text is ambiguous.
SURE = 0.6
TEXTS_AT_ONCE = 64

#: ASCII letters in lower case and all bytes beyond ASCII; the rest counts as a space.
_LETTER = np.array([b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 0 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # n-grams x bits


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each text has each hashed byte trigram that has a letter in its middle."""
    texts = len(offsets) - 1
    padded = np.zeros(len(data) + 2 * texts + 2, np.uint32)
    size = np.diff(offsets)
    text_of = np.repeat(np.arange(texts), size)
    place = np.arange(len(data)) + 2 * text_of + 1
    padded[place] = _LETTER[data]
    kept = padded[place] > 0
    place, text_of = place[kept], text_of[kept]
    grams = (padded[place - 1] << np.uint32(16) | padded[place] << np.uint32(8) | padded[place + 1]) * np.uint32(0x9E3779B1)
    cells = text_of * GRAMS + (grams >> np.uint32(18))
    return np.bincount(cells, minlength=texts * GRAMS).reshape(texts, GRAMS)


def _counted(batches, text: str = "text"):
    for batch, data, offsets in blocks(batches, text):
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = offsets[at : at + TEXTS_AT_ONCE + 1]
            yield batch.slice(at, TEXTS_AT_ONCE), gram_counts(data[part[0] : part[-1]], part - part[0])


def codewords(languages: int) -> np.ndarray:
    """All ways to part up to seven languages in two; for more, the best of many random codes."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 7:
        return np.array([(1, *bits) for bits in product((1, -1), repeat=languages - 1) if -1 in bits]).T
    draw = np.random.default_rng(languages)
    bits = int(np.ceil(10 * np.log2(languages)))
    codes = (draw.choice((-1, 1), (languages, bits)) for _ in range(200))
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * bits * np.eye(languages)))


def fit(documents: DataFrame, label: str = "lang", text: str = "text") -> LanguageModel:
    """Learn from all documents with a label.

    The driver receives one count for each language and hashed n-gram, at most
    ``GRAMS`` for a language.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch, counts in _counted(batches):
            labels = np.array(batch.column("label").to_pylist(), object)
            for name in set(labels):
                totals[name] = totals.get(name, 0) + counts[labels == name].sum(axis=0)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                names=["label", "gram", "n"],
            )

    labelled = documents.where(F.col(label).isNotNull()).select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
    rows = labelled.mapInArrow(count, "label string, gram int, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["label"].unique())
    shares = np.full((len(languages), GRAMS), 0.5)
    shares[rows["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), rows["gram"].to_numpy(int)] += rows["n"].to_numpy(float)
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.log((codes == sign).T @ shares / (codes == sign).sum(axis=0)[:, None])
    return LanguageModel(languages, codes, (side(1) - side(-1)).T.astype(np.float32))


def decide(counts: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Number of the best language of each text, and the belief in it."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    margins = counts.astype(np.float32) @ model.weights / total * np.minimum(total, FULL_EVIDENCE)
    cost = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in model.codes], axis=1)
    belief = np.exp(cost.min(axis=1, keepdims=True) - cost)
    return cost.argmin(axis=1), 1 / belief.sum(axis=1)


def has_letter(text: str = "text"):
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def has_full_evidence(text: str = "text"):
    """Whether a text has the n-grams that make a classifier fully sure; each ASCII letter and each byte beyond ASCII gives one."""
    return F.octet_length(F.regexp_replace(text, r"[\x00-\x7F&&[^A-Za-z]]+", "")) >= FULL_EVIDENCE


def predict(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with ``language``, ``score`` (0 to 1) and ``ambiguous``, which replace columns of these names."""
    kept = documents.drop("language", "score", "ambiguous")
    names = kept.columns

    def run(batches):
        for batch, counts in _counted(batches, text):
            best, belief = decide(counts, model) if model.languages else (np.zeros(len(counts), int), np.zeros(len(counts)))
            found = pa.array([(model.languages or [UNKNOWN])[i] for i in best], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), found, pa.array(belief.astype(float))], names=[*names, "language", "score"]
            )

    schema = kept.limit(0).withColumns({"language": F.lit(""), "score": F.lit(0.0)}).schema
    known = has_letter(text)
    return (
        kept.mapInArrow(run, schema)
        .withColumn("language", F.when(known, F.col("language")).otherwise(UNKNOWN))
        .withColumn("score", F.when(known, F.col("score")).otherwise(0.0))
        .withColumn("ambiguous", F.col("score") < SURE)
    )
