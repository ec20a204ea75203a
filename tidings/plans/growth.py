"""How many different articles the collection holds, from stored monthly summaries.

Each landing month is summed up once, in a sketch of fixed size. Sketches can be merged, so a
quarter, or everything up to it, is answered without reading the articles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidings.functions.periods import month_key, quarter_of
from tidings.operators.stats import DISTINCT_LOG2_BUCKETS
from tidings.session import use_utc
from tidings.sources import sinks, zones


def summarise_landings(spark: SparkSession, articles: DataFrame, root: str, landed: str = "landed_at", key: str = "url") -> None:
    """Store one summary for each landing month of the articles, replacing that month's.

    Give whole months: a month's summary stands for all that landed in it. A summary holds the
    number of rows and a sketch of the different keys, 64 KiB at most.
    """
    use_utc(spark)
    months = articles.select(F.year(landed).alias("year"), F.month(landed).alias("month"), F.col(key).alias("key")).groupBy("year", "month")
    sinks.overwrite_months(months.agg(F.count("*").alias("row_count"), F.hll_sketch_agg("key", DISTINCT_LOG2_BUCKETS).alias("keys")), root)


def collection_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter: rows landed, and estimates of the different articles landed in it and from the start to its end."""
    quarters = (zones.read_zone(spark, root).groupBy("year", quarter_of(F.col("month")).alias("quarter"))
                .agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("keys").alias("keys")))
    # One row a quarter, whatever the size of the collection.
    to_date = F.hll_union_agg("keys").over(W.orderBy("year", "quarter").rowsBetween(W.unboundedPreceding, 0))
    count = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    return quarters.withColumn("to_date", to_date).select(
        "year", "quarter", "row_count", count("keys").alias("approx_urls"), count("to_date").alias("approx_urls_to_date"))


def months_landed(articles: DataFrame, start: int, end: int, landed: str = "landed_at") -> DataFrame:
    """Articles that landed in the months from ``start`` to ``end``, given as yyyymm."""
    return articles.where(month_key(F.year(landed), F.month(landed)).between(start, end))
