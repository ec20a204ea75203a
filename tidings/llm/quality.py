"""Document quality: random-indexing word vectors, pooled, under a small calibrated network.

Every word and every run of symbols has a fixed random vector, drawn from its hash. A word's
own vector is the sum of the vectors of its neighbours in the training texts. A document is
the mean of its words' vectors and that of its symbols', with how many there are. A network of
two layers turns that into the probability of label 1; its temperature is set on training rows
that it has not learned from.

Learning takes a bounded sample of labelled rows (``per_label``, ``longest``); scoring reads
every whole text. Where the bound cuts one label more than the other, scores are shifted back to
the odds of all labelled rows, so a threshold means the same for inputs of any size. Defined cases: null and wordless texts get the score of an empty pool; rows
without an id are scored like others and never learned from; repeated rows score alike; further
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.samples import in_training_part, labelled_texts
from tidings.llm.tables import small_batches
from tidings.llm.words import ALPHANUMERIC, LOWER, NOT_SPACE, word_blocks

_SYMBOLS = NOT_SPACE & ~ALPHANUMERIC
_SYMBOLS[65:91] = False
_BUCKETS, _SIZE, _REACH = 1 << 14, 32, 2


class WordVectors:
    """A vector for each hashed word, learned by random indexing."""

    def __init__(self, texts: pa.Array):
        draw = np.random.default_rng(5)
        own = draw.choice([-1.0, 0, 0, 1.0], size=(_BUCKETS, _SIZE))
        total = np.zeros((_BUCKETS, _SIZE))
        for words in word_blocks(texts):
            at, rows = (words.hashes % np.uint64(_BUCKETS)).astype(np.int64), words.rows
            for step in range(1, _REACH + 1):
                near = rows[step:] == rows[:-step]
                left, right = at[:-step][near], at[step:][near]
                for i in range(_SIZE):
                    total[:, i] += np.bincount(left, own[right, i], _BUCKETS) + np.bincount(right, own[left, i], _BUCKETS)
        seen = (total != 0).any(axis=1)
        total[seen] -= total[seen].mean(axis=0)
        total[~seen] = own[~seen]
        self.words = (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)
        self.symbols = (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """One row of features for each text."""
        parts = [np.concatenate([self._means(texts, members, vectors) for members, vectors in
                                 ((ALPHANUMERIC, self.words), (_SYMBOLS, self.symbols))], axis=1)]
        parts.append(parts[0][:, _SIZE + 1: _SIZE + 2] - parts[0][:, -1:])
        return np.concatenate(parts, axis=1)

    @staticmethod
    def _means(texts: pa.Array, members: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Mean vector, its length, and the logarithm of the number of words."""
        out = np.zeros((len(texts), _SIZE + 2), np.float32)
        for words in word_blocks(texts, members, LOWER):
            counts = np.diff(words.bounds)
            full = np.flatnonzero(counts)
            if len(full):
                at = (words.hashes % np.uint64(_BUCKETS)).astype(np.int64)
                means = np.add.reduceat(vectors[at], words.bounds[full], axis=0) / counts[full, None]
                out[words.first_row + full, :_SIZE] = means
                out[words.first_row + full, _SIZE] = np.linalg.norm(means, axis=1)
                out[words.first_row + full, _SIZE + 1] = np.log1p(counts[full])
        return out


class Network:
    """Two layers of weights, trained with Adam on standardised features; scores are probabilities of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, turns: int = 400, rate: float = 0.02, shift: float = 0.0):
        self.shift = shift
        rng = np.random.default_rng(9)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        order = rng.permutation(len(x))
        held, learned = order[: len(x) // 5], order[len(x) // 5:]
        self.temperature = 1.0
        self.layers = [rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
                       rng.normal(size=hidden) / np.sqrt(hidden), np.zeros(1)]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        z, t = (x[learned] - self.mean) / self.scale, y[learned]
        for turn in range(1, turns + 1):
            inner = np.tanh(z @ self.layers[0] + self.layers[1])
            error = (_sigmoid(inner @ self.layers[2] + self.layers[3]) - t) / len(t)
            back = error[:, None] * self.layers[2] * (1 - inner * inner)
            slopes = [z.T @ back + 1e-4 * self.layers[0], back.sum(0), inner.T @ error + 1e-4 * self.layers[2], error.sum(keepdims=True)]
            for weights, slope, (first, second) in zip(self.layers, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                weights -= rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        if len(held):
            logits, own = self._logits(x[held]), y[held]
            loss = lambda k: np.logaddexp(0, np.where(own > 0, -logits, logits) / k).mean()
            self.temperature = min(np.geomspace(0.5, 8, 40), key=loss)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(x) / self.temperature + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _odds_shift(known: DataFrame, per_label: int) -> float:
    """What a sample of at most ``per_label`` rows a label takes from the log odds of label 1."""
    counts = {int(r["label"]): r["count"] for r in known.dropna().groupBy("label").count().collect()}
    good, bad = (np.log(max(counts.get(label, 0) / per_label, 1)) for label in (1, 0))
    return float(good - bad)


def fit_quality(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", per_label: int = 3000, longest: int = 50_000) -> tuple[WordVectors, Network]:
    """Learn from labelled rows of the training part. Without any, every text scores one half."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).where(in_training_part("id"))
    texts, marks = labelled_texts(documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), known, per_label, longest)
    column = pa.array(texts, pa.string())
    vectors = WordVectors(column)
    if not texts:
        return vectors, Network(np.zeros((2, 2 * _SIZE + 5)), np.array([0.0, 1.0]), turns=0)
    return vectors, Network(vectors.pool(column).astype(np.float64), np.array(marks, np.float64), shift=_odds_shift(known, per_label))


def score_quality(documents: DataFrame, model: tuple[WordVectors, Network], *, text: str = "text", score: str = "score") -> DataFrame:
    """Return the rows with a column ``score`` from 0 to 1 in place of any of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        vectors, network = shared.value
        return pd.Series(network.scores(vectors.pool(pa.array(texts, pa.string(), from_pandas=True))))

    return small_batches(documents).withColumn(score, scored(F.col(text)))

