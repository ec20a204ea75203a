"""Aggregations over article rows.

Every statistic is a single hash aggregate: Spark computes partial results next to the
scan and shuffles only one row per group and task, which also absorbs key skew (one
outlet holding a large share of the rows costs nothing extra).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import code_point_length
from tidings.operators.prepare import with_quarter

# Sizes of the sketches that count different values, however large a group: 2 to the 16th
# buckets (64 KiB) keep a 2% error bound at over four standard deviations, 2 to the 14th
# (16 KiB) a 5% bound at six.
DISTINCT_LOG2_BUCKETS = 16
SOURCES_LOG2_BUCKETS = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def monthly_counts(df: DataFrame) -> DataFrame:
    """Rows per (year, month), ordered numerically."""
    return (df.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("year", "month"))


def month_histogram(df: DataFrame, ts: str = "published_ts") -> DataFrame:
    """Rows per month number with years pooled, in numeric order; null times left out."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("month"))


def period_stats(df: DataFrame, period: Sequence[str], dims: Sequence[str],
                 score: str = "sentiment_score") -> DataFrame:
    """Article count and mean non-null score per period and dimension values.

    Null dimension values form their own groups; the mean is null when a group has no
    score.
    """
    keys = [*period, *dims]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("article_count"),
        F.avg(score).cast("double").alias("avg_sentiment"),
    )


def quarter_stats(df: DataFrame, dims: Sequence[str] = ("language", "source_name"),
                  score: str = "sentiment_score") -> DataFrame:
    """Quarterly counts and mean sentiment over caller-chosen grouping columns.

    Year and quarter are the UTC calendar period of ``published_ts``.
    """
    return period_stats(with_quarter(df), ("year", "quarter"), dims, score)


def approx_distinct_sources(df: DataFrame, log2_buckets: int = SOURCES_LOG2_BUCKETS) -> DataFrame:
    """Per (year, quarter, language): exact rows and an estimate of distinct non-null outlets."""
    return (with_quarter(df).groupBy("year", "quarter", "language").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("source_name", log2_buckets)).cast("double").alias("approx_sources"),
    ))


def approx_distinct_urls(df: DataFrame, log2_buckets: int = DISTINCT_LOG2_BUCKETS) -> DataFrame:
    """Per (year, month): exact rows and an estimate of distinct urls."""
    return df.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("url", log2_buckets)).cast("double").alias("approx_urls"),
    )


def headline_length_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per language: exact rows and approximate median and 95th-percentile headline length."""
    length = code_point_length(F.col("clean_headline"))
    quantiles = F.percentile_approx(length, [0.5, 0.95], accuracy)
    return (df.groupBy("language")
            .agg(F.count(F.lit(1)).alias("row_count"), quantiles.alias("q"))
            .select("language", "row_count",
                    F.col("q")[0].cast("int").alias("p50_length"),
                    F.col("q")[1].cast("int").alias("p95_length")))
