"""CSV-layout articles through ingest, cleaning and the quarterly roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Quarter
from tidings.functions.sentiment import Scorer
from tidings.operators.prepare import clean_articles
from tidings.plans.batch import aggregate_quarter
from tidings.plans.ingest import ingest_csv_month
from tidings.session import use_utc
from tidings.sources import sinks, zones


def csv_quarter_to_curated(spark: SparkSession, source, raw_root: str, cleaned_root: str,
                           curated_root: str, quarter: Quarter, scorer: Scorer | None = None) -> DataFrame:
    """Ingest, clean and roll up one quarter of CSV-layout articles.

    Each month is ingested from the CSV rows, then cleaned with ``title`` as the headline
    (the layout has no English title); ``source`` is the outlet. Returns the curated
    quarter with ``source`` reported as ``source_name``.
    """
    use_utc(spark)
    for m in quarter.months():
        ingest_csv_month(spark, source, raw_root, m)
        raw = zones.read_month(spark, raw_root, m)
        cleaned = clean_articles(raw, scorer, headline="title").withColumnRenamed("source", "source_name")
        sinks.replace_month(cleaned, cleaned_root, m)
    aggregate_quarter(spark, cleaned_root, curated_root, quarter.months()[-1])
    return zones.lookup_quarter(spark, curated_root, quarter.year, quarter.quarter)
