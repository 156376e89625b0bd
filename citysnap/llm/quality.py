"""Document quality by supervised subword embeddings.

Every word, every run of three or four characters within a word, and the fact
that a word repeats the one before it has a vector, found by its hash.  A
document is the mean of its vectors, and a softmax layer tells how likely it
is a good one.  Vectors and layer are learned together by stochastic
gradient descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from citysnap.llm.text import Joined, chunks, utf8

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
GRAMS = (3, 4)


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets, which of them count, and where each text's part starts, for each kind of feature."""
    joined = Joined(texts)
    first, end = joined.words()
    words = joined.hashes(first, end)
    starts = np.searchsorted(first, joined.bounds)
    yield _bucket(words), np.ones(len(words), bool), starts
    again = np.append(False, words[1:] == words[:-1])
    again[starts[:-1][starts[:-1] < len(words)]] = False
    yield np.zeros(len(words), np.int64), again, starts
    for size in GRAMS:
        hashes, counts, places = joined.grams(size)
        yield _bucket(hashes), counts, np.searchsorted(places, joined.bounds)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[starts])


class QualityModel:
    """The weight of every bucket, already multiplied by the softmax layer, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        self.weights, self.bias = weights, bias

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The likelihood of label 1; a text without words gets that of the bias alone."""
        total, number = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, counts, starts in _features(texts):
            total += _sums(self.weights[buckets] * counts, starts)
            number += _sums(counts, starts)
        return 1 / (1 + np.exp(-self.bias - total / np.maximum(number, 1)))


def fit_quality(sample: list[tuple[str, int]], dims: int = 8, steps: int = 900, rate: float = 12.0, batch: int = 32, seed: int = 1) -> QualityModel:
    """Learn from pairs of text and label (1 good, 0 bad).  Without both labels, every score is their share."""
    rng = np.random.default_rng(seed)
    y = np.array([label for _, label in sample], np.int64)
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), 20.0 * (y.mean() - 0.5) if len(y) else 0.0)
    docs = [_counted(utf8(text)) for text, _ in sample]
    vectors = rng.uniform(-1 / dims, 1 / dims, (BUCKETS, dims)).astype(np.float32)
    layer, bias = np.zeros((dims, 2), np.float32), np.log(np.bincount(y) / len(y)).astype(np.float32)
    turns = np.concatenate([rng.permutation(len(y)) for _ in range(-(-steps * batch // len(y)))])
    for step in range(steps):
        rows = turns[step * batch : (step + 1) * batch]
        buckets = np.concatenate([docs[i][0] for i in rows])
        share = np.concatenate([docs[i][1] for i in rows])
        sizes = np.array([len(docs[i][0]) for i in rows])
        mean = np.add.reduceat(vectors[buckets] * share[:, None], np.cumsum(sizes) - sizes)
        logits = mean @ layer + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (np.eye(2, dtype=np.float32)[y[rows]] - chance / chance.sum(axis=1, keepdims=True)) * np.float32(rate * (1 - step / steps) / len(rows))
        back = error @ layer.T
        layer += mean.T @ error
        bias += error.sum(axis=0) / 10
        np.add.at(vectors, buckets, np.repeat(back, sizes, axis=0) * share[:, None])
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _counted(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of one text with the share of its features that fall into each."""
    buckets, times = np.unique(np.concatenate([[0], *(b[c] for b, c, _ in _features([text]))]).astype(np.int64), return_counts=True)
    return buckets, (times / times.sum()).astype(np.float32)


def quality_column(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The score of each text, 0 to 1; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.concatenate([np.empty(0), *map(shared.value.score, chunks(batch))]))

    return score(text)
