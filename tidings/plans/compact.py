"""Merging the many small files that streams and appends leave in a zone into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Month
from tidings.session import use_utc
from tidings.sources import fs
from tidings.sources.replacing import finish_replacing, replace_parts
from tidings.sources.sinks import refuse_stream_zone
from tidings.sources.zones import read_zone

TARGET_BYTES = 128 << 20


def month_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files and stored bytes of each month of a zone: year, month, files, bytes."""
    schema = "year int, month int, files long, bytes long"
    if not any(name.startswith("year=") for name in fs.child_dirs(spark, root)):
        return spark.createDataFrame([], schema)
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
    return (listed.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def compact_months(spark: SparkSession, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite each month that has more files than its bytes fill at the target size; no row changes.

    Returns per month its rows, read back, and its files before and after. Other months keep
    their files. A run that was stopped is finished by the next one; until then, rows of the months
    being replaced may be missing. Nothing else may write to the zone while this runs.
    """
    use_utc(spark)
    refuse_stream_zone(spark, root)
    finish_replacing(spark, root)
    before = month_files(spark, root).collect()  # one row a month
    schema = "year int, month int, files_before long"
    if not before:
        return spark.createDataFrame([], "year int, month int, row_count long, files_before long, files_after long")
    allowed = {Month(r.year, r.month): max(1, -(-r.bytes // target_bytes)) for r in before}
    crowded = [m for r in before if r.files > allowed[m := Month(r.year, r.month)]]
    if crowded:
        rows = read_zone(spark, root).where((F.col("year") * 100 + F.col("month")).isin([m.year * 100 + m.month for m in crowded]))
        padded = rows.withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
        replace_parts(padded, root, ["year", "month"], [m.directory for m in crowded], {m.directory: allowed[m] for m in crowded})
    counts = read_zone(spark, root).groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
    return (spark.createDataFrame([(r.year, r.month, r.files) for r in before], schema)
            .join(month_files(spark, root).withColumnRenamed("files", "files_after"), ["year", "month"])
            .join(counts, ["year", "month"], "left")
            .select("year", "month", F.coalesce("row_count", F.lit(0)).alias("row_count"), "files_before", "files_after"))
