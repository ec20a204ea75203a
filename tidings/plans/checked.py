"""The monthly batch behind a data-quality gate.

Every landed record ends in one of four places: rejected, because its publication time can't be
read; dropped by cleaning, because its headline is empty; in quarantine, because a column fails
its check; or published and counted in the curated quarter. The report shows how many went where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter, month_key
from tidings.functions.sentiment import Scorer
from tidings.operators.prepare import clean_articles, rename_feed_columns
from tidings.operators.quality import failed_columns, schema_faults
from tidings.plans.batch import aggregate_quarters, replace_periods, stored_periods
from tidings.plans.ingest import ingest_json
from tidings.sources import zones

REPORT_SCHEMA = ("year int, month int, landed_rows bigint, rejected_rows bigint, empty_rows bigint, "
                 "quarantined_rows bigint, published_rows bigint")


class UnfitMonths(ValueError):
    """Months whose columns are missing or of the wrong kind; none of the run's months is published."""

    def __init__(self, faults: dict[Month, list[str]]):
        self.faults = faults
        super().__init__("; ".join(f"{m}: {', '.join(f)}" for m, f in faults.items()))


def checked_backfill(spark: SparkSession, landing, raw_root: str, cleaned_root: str, curated_root: str,
                     quarantine_root: str, scorer: Scorer | None = None) -> DataFrame:
    """Ingest, clean, check and roll up every publication month of the landing records; returns the report.

    Failing rows go whole to the quarantine, by month, with ``failed_columns`` naming all that
    failed. Months and quarters are replaced, so a second run changes nothing. The report has a
    row for each month, and one without year and month for the rejected records.
    """
    ingested = ingest_json(spark, landing, raw_root, overwrite=True)
    months = [Month(y, m) for y, m, _ in ingested.month_counts]
    cleaned = lambda raw: rename_feed_columns(clean_articles(raw, scorer))
    faults = {m: schema_faults(cleaned(zones.read_month(spark, raw_root, m))) for m in months}
    if any(faults.values()):
        raise UnfitMonths({m: f for m, f in faults.items() if f})
    counts = [(y, m, n, 0, 0, 0, 0) for y, m, n in ingested.month_counts]
    if ingested.rejected:
        counts.append((None, None, ingested.rejected, ingested.rejected, 0, 0, 0))
    report = spark.createDataFrame(counts, REPORT_SCHEMA)
    if not months:
        return report
    rows = cleaned(_months_of(zones.read_zone(spark, raw_root), months)).withColumn("failed_columns", failed_columns())
    passing = F.size("failed_columns") == 0
    held = [m for m in stored_periods(spark, quarantine_root, "month") if m in set(months)]
    replace_periods(rows.where(~passing), quarantine_root, "month", held or months[:1], by_month=True)
    replace_periods(rows.where(passing).drop("failed_columns"), cleaned_root, "month", months, by_month=True)
    aggregate_quarters(spark, cleaned_root, curated_root, sorted({Quarter(m.year, m.quarter) for m in months}))
    for root, column in ((quarantine_root, "quarantined_rows"), (cleaned_root, "published_rows")):
        found = _months_of(zones.read_zone(spark, root), months).groupBy("year", "month").agg(F.count("*").alias(column))
        report = report.unionByName(found, allowMissingColumns=True)
    sums = report.groupBy("year", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in report.columns[2:]])
    empty = F.expr("landed_rows - rejected_rows - quarantined_rows - published_rows")
    return sums.withColumn("empty_rows", empty)


def _months_of(zone: DataFrame, months: list[Month]) -> DataFrame:
    return zone.where(month_key(F.col("year"), F.col("month")).isin([m.key for m in months]))
