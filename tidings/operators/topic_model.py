"""Latent Dirichlet allocation of short texts, learned in passes over small random parts of them.

The method is online variational Bayes (Hoffman, Blei and Bach, 2010). Spark reads each part, and
its tasks fit many texts of one length at a time as arrays. What they find is summed up by word,
so the driver holds only the vocabulary's weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 200_000  # numbers in an array of texts fitted together, which stay near the processor
_STEPS = 5  # between looks at which texts are fitted
_CLOSE = 1e-3  # mean change of a text's topic weights in a step that ends its fit


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6.0
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z * (1 / 252 - z / 240))) - sum(1 / (x + i) for i in range(6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6.0
    z = 1 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z * (1 / 42 - z / 30))) + sum(1 / (x + i) ** 2 for i in range(6))


def _shares(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)), without the logarithm and with two divisions, as every step of a fit takes it."""
    u = x * (x + 5)
    inverse = 1 / (x + 6)
    z = inverse * inverse
    less = (2 * x + 5) * ((3 * u + 20) * u + 24) / (u * (u + 4) * (u + 6))  # 1/x + 1/(x+1) + ... + 1/(x+5)
    return (x + 6) * np.exp(z * (z * (1 / 120 - z * (1 / 252)) - 1 / 12) - inverse / 2 - less)


def _expected_logs(weights: np.ndarray) -> np.ndarray:
    """Of Dirichlet distributions, one a column."""
    return _digamma(weights) - _digamma(weights.sum(axis=0))


def word_numbers(words: pa.Array, vocabulary: pa.Array) -> pa.ListArray:
    """Places in the vocabulary of each text's words; words that aren't in it are left out."""
    places = pc.index_in(words.flatten(), value_set=vocabulary)
    texts = pc.list_parent_indices(words).filter(places.is_valid())
    ends = np.cumsum(np.bincount(texts.to_numpy(), minlength=len(words)))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), places.drop_null())


def _fit(words: np.ndarray, likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights, a column for each text, of texts given as rows of word numbers."""
    chances = np.ascontiguousarray(likely[words].transpose(1, 2, 0))  # word, topic, text
    found = np.empty((len(prior), len(words)))
    left, weights = np.arange(len(words)), np.ones_like(found)
    while len(left):
        for _ in range(_STEPS):
            before, share = weights, _shares(weights)
            total = np.einsum("wkt,kt->wt", chances, share) + 1e-100
            weights = prior[:, None] + share * np.einsum("wkt,wt->kt", chances, 1 / total)
        moving = np.abs(weights - before).mean(axis=0) > _CLOSE
        found[:, left[~moving]] = weights[:, ~moving]
        left, weights, chances = left[moving], weights[:, moving], chances[:, :, moving]
    return found


def _fitted(texts: pa.ListArray, likely: np.ndarray, prior: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts that have words: their places, their word numbers and their topic weights."""
    starts, numbers = texts.offsets.to_numpy(), texts.values.to_numpy()
    lengths = np.diff(starts)
    for length in np.unique(lengths[lengths > 0]):
        places = np.flatnonzero(lengths == length)
        size = max(1, _BLOCK // (length * len(prior)))
        for at in range(0, len(places), size):
            block = places[at:at + size]
            words = numbers[starts[block][:, None] + np.arange(length)]
            yield block, words, _fit(words, likely, prior)


def _summing(likely: np.ndarray, prior: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over texts: each word's share of each topic, then the expected logs of topic weights, then the number of texts."""
    size, topics = likely.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 2, topics))
        for batch in batches:
            for _, words, weights in _fitted(batch.column(0), likely, prior):
                share = _shares(weights)
                chances = likely[words]
                parts = share.T[:, None, :] / (np.einsum("twk,kt->tw", chances, share) + 1e-100)[:, :, None]
                seen, at = np.unique(words, return_inverse=True)
                for k in range(topics):
                    total[seen, k] += np.bincount(at.ravel(), parts[:, :, k].ravel())
                total[size] += _expected_logs(weights).sum(axis=1)
                total[size + 1] += len(words)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), *(pa.array(total[rows, k]) for k in range(topics))],
                                         ["word", *(f"t{k}" for k in range(topics))])

    return sums


@dataclass
class TopicModel:
    """Each word's weight in each topic, and how much of each topic a text has before it is read."""

    vocabulary: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def heaviest(self, shown: int) -> list[list[str]]:
        """Each topic's heaviest words, the heaviest first."""
        shares = self.weights / self.weights.sum(axis=0)
        return [[self.vocabulary[i] for i in np.argsort(-column, kind="stable")[:shown]] for column in shares.T]

    def with_mixture(self, df: DataFrame, words: str = "words") -> DataFrame:
        """Add ``mixture``, the share of each topic in a text; all are 0 where it has no known word."""
        vocabulary, likely, prior = self.vocabulary, np.exp(_expected_logs(self.weights)), self.prior

        @F.arrow_udf("array<double>")
        def mixture(texts: pa.Array) -> pa.Array:
            shares = np.zeros((len(texts), len(prior)))
            for places, _, weights in _fitted(word_numbers(texts, pa.array(vocabulary)), likely, prior):
                shares[places] = (weights / weights.sum(axis=0)).T
            return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(prior), pa.int32()), pa.array(shares.ravel()))

        return df.withColumn("mixture", mixture(words))


def fit_topics(texts: DataFrame, vocabulary: list[str], topics: int, passes: int, part: float, prior: float, word_prior: float,
               seed: int, offset: float = 10, decay: float = 0.51) -> TopicModel:
    """Learn topics from the one column of ``texts``, arrays of word numbers, which every pass reads.

    A pass takes a random ``part`` of the texts and moves the weights towards what it finds there, by
    less with every pass. How much of each topic a text is expected to have is learned as well.
    """
    random = np.random.default_rng(seed)
    weights, priors = random.gamma(100, 0.01, (len(vocabulary), topics)), np.full(topics, float(prior))
    names = [f"t{k}" for k in range(topics)]
    count = texts.count()
    for number in range(1, passes + 1):
        likely = np.exp(_expected_logs(weights))
        sums = (texts.sample(True, part, int(random.integers(2 ** 31)))
                .mapInArrow(_summing(likely, priors), ", ".join(["word int", *(f"{n} double" for n in names)]))
                .groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow())  # a row a word
        found = np.zeros((len(vocabulary) + 2, topics))
        found[sums["word"].to_numpy()] = np.column_stack([sums[n].to_numpy() for n in names])
        shares, logs, fitted = found[:-2] * likely, found[-2], found[-1, 0]
        if not fitted:
            continue
        step = (offset + number) ** -decay
        weights = (1 - step) * weights + step * (shares * (count / np.ceil(part * count)) + word_prior)
        # A Newton step for the expected mixture, taken only if it stays positive.
        slope = fitted * (logs / fitted - _expected_logs(priors))
        bend = -fitted * _trigamma(priors)
        shift = (slope / bend).sum() / (1 / (fitted * _trigamma(priors.sum())) + (1 / bend).sum())
        moved = priors - step * (slope - shift) / bend
        priors = moved if (moved > 0).all() else priors
    return TopicModel(vocabulary, weights, priors)
