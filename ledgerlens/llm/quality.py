"""Text quality by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import TOKEN_CLASSES, in_small_batches, mixed, split_words, text_slices

DIMENSION_BITS = 18
_REPEAT = np.uint64(0x5BD1E995)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words and word pairs of each text, and where each text's begin.

    Runs of punctuation count as words. A word that repeats the one before becomes a repeat
    mark, so that repetition is one feature whatever word it repeats.
    """
    words = split_words(data, offsets, TOKEN_CLASSES)
    h = words.hashes()
    previous = np.zeros_like(h)
    previous[1:] = h[:-1]
    first = words.first[:-1][words.first[:-1] < len(h)]
    previous[first] = 0
    h = np.where(h == previous, _REPEAT, h)
    previous[1:] = h[:-1]
    previous[first] = 0
    pairs = mixed(previous * np.uint64(3) + h)
    both = np.stack([mixed(h), pairs], axis=1).ravel() >> np.uint64(64 - DIMENSION_BITS)
    return both.astype(np.int64), words.first * 2


@dataclass
class QualityModel:
    """Weights by feature number, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text: the mean weight of its features, a sparse dot product."""
        features, first = ngrams(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        total = sums[first[1:]] - sums[first[:-1]]
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(np.diff(first), 1))))


def _trained(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float, beta: float, l1: float, l2: float) -> QualityModel:
    size = (1 << DIMENSION_BITS) + 1  # the last is the bias
    z, n, w = np.zeros(size), np.zeros(size), np.zeros(size)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            features, values, label = rows[row]
            zi, ni = z[features], n[features]
            wi = np.where(np.abs(zi) <= l1, 0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))
            gradient = (1 / (1 + np.exp(-np.clip(wi @ values, -35, 35))) - label) * values
            z[features] = zi + gradient - (np.sqrt(ni + gradient**2) - np.sqrt(ni)) / alpha * wi
            n[features] = ni + gradient**2
    seen = n > 0
    w[seen] = np.where(np.abs(z[seen]) <= l1, 0, -(z[seen] - np.sign(z[seen]) * l1) / ((beta + np.sqrt(n[seen])) / alpha + l2))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    epochs: int = 8,
    alpha: float = 50.0,
    beta: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> QualityModel:
    """Fit on labelled documents.

    :param documents: ``doc_id`` and ``text``.
    :param labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored.
    :param max_rows: bound on the labelled rows used, those with the smallest hash of their id.
        Their hashed features, not their texts, come to Spark's driver. Without any row every
        text scores one half.
    """
    chosen = labels.filter("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                features, first = ngrams(data, offsets)
                found = [np.unique(features[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(found)),
                        batch.column(2).slice(at, len(found)),
                        pa.array([f.astype(np.int32).tobytes() for f, _ in found], pa.binary()),
                        pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary()),
                    ],
                    ["doc_id", "quality", "features", "counts"],
                )

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int"))
    found = rows.mapInArrow(featured, "doc_id bigint, quality int, features binary, counts binary").toPandas().sort_values("doc_id")
    examples = []
    for label, features, counts in zip(found["quality"], found["features"], found["counts"], strict=True):
        c = np.frombuffer(counts, np.int32)
        examples.append((np.append(np.frombuffer(features, np.int32), 1 << DIMENSION_BITS), np.append(c / max(1, c.sum()), 1.0), label))
    return _trained(examples, epochs, alpha, beta, l1, l2)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of each document, 0 to 1, higher for better text.

    Reads the whole ``text``; a null or empty one scores as the model's bias says. Nothing but
    the text enters the score.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                scores = model.scores(data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(scores)), pa.array(scores)], ["doc_id", "score"])

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(data, offsets) for _, data, offsets in text_slices(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return in_small_batches(documents).filter(score("text") >= threshold)
