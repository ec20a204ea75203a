"""Writing zones, the serving table and exports.

Partitioned writes use a ``rebalance`` hint on the partition columns: adaptive execution
then sizes the write tasks, splitting a month that holds a large share of the rows over
several tasks instead of writing thousands of tiny files or one huge one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter
from tidings.sources import fs
from tidings.sources.zones import COMPRESSION, month_path, quarter_path


class StreamOwnedZone(ValueError):
    """A zone that Spark's own file sink writes can't take other writes: readers trust the sink's log of files."""


def refuse_stream_zone(spark: SparkSession, root: str) -> None:
    """Raise :class:`StreamOwnedZone` when a streaming file sink writes this zone."""
    if fs.exists(spark, f"{root.rstrip('/')}/_spark_metadata"):
        raise StreamOwnedZone(f"{root} is written by a streaming file sink; rows that another job adds there would stay invisible")


def padded_months(df: DataFrame) -> DataFrame:
    # Two-digit month folders (month=07); partition discovery reads them back as integers.
    return df.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))


def append_months(df: DataFrame, root: str) -> None:
    """Append each row to its ``year=YYYY/month=MM`` folder."""
    refuse_stream_zone(df.sparkSession, root)
    (padded_months(df).hint("rebalance", "year", "month")
     .write.mode("append").option("compression", COMPRESSION).partitionBy("year", "month").parquet(root))


def overwrite_months(df: DataFrame, root: str, by_month: bool = False) -> None:
    """Replace exactly the months present in ``df``; every other month is untouched.

    ``by_month`` says that the rows come from files that each hold one month, as those of a zone.
    They are then written where they are read, without a shuffle, to about as many files.
    """
    refuse_stream_zone(df.sparkSession, root)
    rows = padded_months(df)
    ((rows if by_month else rows.hint("rebalance", "year", "month"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy("year", "month").parquet(root))


def replace_month(df: DataFrame, root: str, month: Month) -> None:
    """Replace one named month with ``df``'s rows, also when there are none."""
    refuse_stream_zone(df.sparkSession, root)
    body = df.drop("year", "month")
    body.write.mode("overwrite").option("compression", COMPRESSION).parquet(month_path(root, month))


def replace_quarter(df: DataFrame, root: str, quarter: Quarter) -> None:
    """Replace one curated quarter with ``df``'s rows."""
    df.drop("year", "quarter").write.mode("overwrite").parquet(quarter_path(root, quarter))


def overwrite_quarters(df: DataFrame, root: str) -> None:
    """Replace exactly the quarters present in ``df``."""
    (df.repartition("year", "quarter").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "quarter").parquet(root))


SERVING_COLUMNS = ("year", "quarter", "category", "article_count", "avg_sentiment", "created_at")


def serving_rows(stats: DataFrame) -> DataFrame:
    """Type quarterly category statistics for the serving table and stamp the load time.

    ``current_timestamp`` is evaluated once per query, so one load has one ``created_at``.
    """
    return stats.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("category").cast("string").alias("category"),
        F.col("article_count").cast("long").alias("article_count"),
        F.col("avg_sentiment").cast("float").alias("avg_sentiment"),
        F.current_timestamp().alias("created_at"),
    )


def publish_serving_table(stats: DataFrame, root: str) -> None:
    """Write the serving table partitioned by year and quarter, rows ordered by category."""
    (serving_rows(stats).repartition("year", "quarter")
     .sortWithinPartitions("year", "quarter", "category")
     .write.mode("overwrite").partitionBy("year", "quarter").parquet(root))


def replace_serving_quarter(stats: DataFrame, root: str, quarter: Quarter) -> None:
    """Republish one quarter of the serving table; other quarters keep their rows."""
    rows = serving_rows(stats.where((F.col("year") == quarter.year)
                                    & (F.col("quarter") == quarter.quarter)))
    (rows.coalesce(1).sortWithinPartitions("category").drop("year", "quarter")
     .write.mode("overwrite").parquet(quarter_path(root, quarter)))


def quarter_envelope(curated: DataFrame) -> DataFrame:
    """Build the consumer envelope per quarter: year, quarter, count, data and its JSON.

    ``count`` is the number of curated rows, ``data`` those rows sorted by language and
    outlet (code-point order, nulls first). One envelope holds one curated quarter, whose
    size is bounded by languages times outlets, not by the number of articles.
    """
    row = F.struct("language", "source_name", "article_count", "avg_sentiment")
    grouped = curated.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("count"), F.sort_array(F.collect_list(row)).alias("data"))
    doc = F.struct("year", "quarter", "count", "data")
    return grouped.withColumn("json", F.to_json(doc, {"ignoreNullFields": "false"}))


def export_quarter_tables(curated: DataFrame, url: str, properties: dict | None = None,
                          name_format: str = "quarterly_nlp_q{quarter}_{year}") -> list[str]:
    """Overwrite one database table per curated quarter through JDBC; returns the names.

    Each quarter's rows (language, source_name, article_count, avg_sentiment) go to the
    table named by ``name_format``. The list of quarters is a small distinct query.
    """
    tables = []
    quarters = [(r["year"], r["quarter"]) for r in
                curated.select("year", "quarter").distinct().orderBy("year", "quarter").collect()]
    for year, quarter in quarters:
        name = name_format.format(year=year, quarter=quarter)
        rows = curated.where((F.col("year") == year) & (F.col("quarter") == quarter)).select(
            "language", "source_name", "article_count", "avg_sentiment")
        rows.write.jdbc(url, name, mode="overwrite", properties=properties or {})
        tables.append(name)
    return tables


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV text files with a header that :func:`read_csv_text` reads back unchanged.

    Quotes are doubled, fields with commas, quotes or line breaks are quoted, leading and
    trailing spaces are kept, and null is an empty field.
    """
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_back(spark: SparkSession, path: str) -> DataFrame:
    from tidings.sources.landing import read_csv_text
    return read_csv_text(spark, path)
