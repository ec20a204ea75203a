"""Several feeds, each with its own field names, time form and columns, in one set of zones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidings.functions.sentiment import Scorer
from tidings.operators.prepare import rename_feed_columns, with_year_month
from tidings.plans.batch import aggregate_quarters, clean_months, stored_periods
from tidings.session import use_utc
from tidings.sources import sinks


@dataclass(frozen=True)
class Feed:
    """Landing records of one feed: how to read their publication time, and names that differ from the zones'."""

    name: str
    records: DataFrame
    published: Column
    renames: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class FeedReport:
    """Records that a feed brought, and how many of them had no readable time."""

    name: str
    records: int
    rejected: int


def zone_rows(feed: Feed) -> DataFrame:
    """A feed's records under the zones' column names, with their feed and publication time."""
    rows = feed.records.withColumn("published_ts", feed.published)
    return rename_feed_columns(rows.withColumnsRenamed(dict(feed.renames))).withColumn("feed", F.lit(feed.name))


def curate_feeds(spark: SparkSession, feeds: Sequence[Feed], raw_root: str, cleaned_root: str, curated_root: str,
                 scorer: Scorer | None = None) -> list[FeedReport]:
    """Write all feeds to one raw zone by publication month, clean all months and roll up all quarters.

    The feeds' columns are brought together by name; those that a feed lacks are null in its
    rows. Months present in the feeds are replaced, so a second run changes nothing.
    """
    use_utc(spark)
    seen, parts = [Observation() for _ in feeds], []
    for feed, counts in zip(feeds, seen):
        rows = zone_rows(feed).observe(counts, F.count(F.lit(1)).alias("records"), F.count_if(F.col("published_ts").isNull()).alias("rejected"))
        parts.append(rows.where("published_ts is not null"))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sinks.overwrite_months(with_year_month(together), raw_root)
    if stored_periods(spark, raw_root, "month"):
        clean_months(spark, raw_root, cleaned_root, scorer=scorer)
        aggregate_quarters(spark, cleaned_root, curated_root)
    return [FeedReport(feed.name, counts.get["records"], counts.get["rejected"]) for feed, counts in zip(feeds, seen)]
