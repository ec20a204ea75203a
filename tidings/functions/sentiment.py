"""Pluggable sentiment scorers.

A scorer maps the ``clean_headline`` column to a float score in [-1, 1] (or null). The
default is the constant 0.0, a JVM literal that Catalyst folds away. Callers may pass
any column expression of the headline, or a vectorised ``pandas_udf``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Scorer = Callable[[Column], Column]


def constant_scorer(headline: Column) -> Column:
    """The default scorer: 0.0 for every headline, whatever its script."""
    return F.lit(0.0)


def score_sentiment(df: DataFrame, scorer: Scorer | None = None,
                    headline: str = "clean_headline") -> DataFrame:
    """Add a float ``sentiment_score`` computed from the headline column only."""
    use = scorer or constant_scorer
    return df.withColumn("sentiment_score", use(F.col(headline)).cast("float"))
