"""Every article's history across crawls, kept as a table that landing batches are merged into.

The table holds one row for each url and crawl time. Versions are worked out when it is read, so a
file that lands late can split a version in two or extend it, and a repeated one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.plans.current import BUCKETS, KEY, latest_versions, merge_articles, read_current

CRAWL = "collected_at"
# What says where and when a row landed, not what the article says.
LANDING_COLUMNS = ("landed_at", "file_name", "published_ts")


def merge_crawls(spark: SparkSession, batch: DataFrame, root: str, time_column: str = "published_at",
                 buckets: int = BUCKETS) -> int:
    """Apply a landing batch to the history under ``root``; returns how many crawls of articles it holds.

    Of rows with the same url and crawl time, the one that landed last counts, as in the table of current articles.
    """
    return merge_articles(spark, batch, root, time_column, buckets, keys=(KEY, CRAWL))


def read_crawls(spark: SparkSession, root: str) -> DataFrame | None:
    """All crawls of all articles; None before the first batch."""
    return read_current(spark, root, (KEY, CRAWL))


def article_versions(crawls: DataFrame) -> DataFrame:
    """One row per version: a longest run of an article's consecutive crawls that agree in all its fields.

    ``valid_to`` is when the next version was first seen, null for the latest. Fields that return to
    earlier values start a new version. All steps share one shuffle by url.
    """
    fields = [c for c in crawls.columns if c not in (KEY, CRAWL, *LANDING_COLUMNS)]
    by_url = Window.partitionBy(KEY)
    in_order = by_url.orderBy(CRAWL)
    content = F.struct(*fields)
    first_crawls = crawls.select(
        KEY, CRAWL, *fields, F.row_number().over(in_order).alias("_nth"), F.count(F.lit(1)).over(by_url).alias("_crawls"),
        F.lag(content).over(in_order).eqNullSafe(content).alias("_unchanged")).where("not _unchanged")
    next_nth = F.coalesce(F.lead("_nth").over(in_order), F.col("_crawls") + 1)
    return first_crawls.select(
        KEY, F.row_number().over(in_order).alias("version"), *fields, F.col(CRAWL).alias("valid_from"),
        F.lead(CRAWL).over(in_order).alias("valid_to"), (next_nth - F.col("_nth")).alias("crawl_count"))


def articles_as_of(crawls: DataFrame, time: str) -> DataFrame:
    """The collection as it stood at a crawl time: each article's latest crawl up to then, that time included."""
    return latest_versions(crawls.where(F.col(CRAWL) <= time))
