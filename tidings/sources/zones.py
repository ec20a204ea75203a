"""Reading the partitioned zones.

Zones are Parquet folders partitioned ``year=YYYY/month=MM`` (raw, cleaned) or
``year=Y/quarter=Q`` (curated, serving). Reads go through the zone root with a partition
filter where possible, so Spark prunes folders and lists files in parallel; named
periods are checked for existence first so that "missing" is an explicit error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from tidings.functions.periods import Month, Quarter
from tidings.sources import fs


# Stored articles are mostly text, which takes half the space of Spark's default codec with this one.
COMPRESSION = "zstd"


class PeriodNotFound(LookupError):
    """A named month or quarter has no stored folder."""


class PeriodUnreadable(IOError):
    """A stored period exists but its files cannot be read."""


def month_path(root: str, month: Month) -> str:
    return f"{root.rstrip('/')}/{month.directory}"


def quarter_path(root: str, quarter: Quarter) -> str:
    return f"{root.rstrip('/')}/{quarter.directory}"


def _typed_periods(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.withColumns({n: F.col(n).cast(T.IntegerType()) for n in names if n in df.columns})


def read_zone(spark: SparkSession, root: str) -> DataFrame:
    """Read a whole zone with its partition columns as integers."""
    df = spark.read.option("mergeSchema", True).parquet(root)
    return _typed_periods(df, ("year", "month", "quarter"))


def read_month(spark: SparkSession, root: str, month: Month) -> DataFrame:
    """Read one stored month with ``year`` and ``month``; a missing month is an error.

    Files of one month may have different columns; a column that some lack is null there.
    """
    path = month_path(root, month)
    if not fs.exists(spark, path):
        raise PeriodNotFound(f"month {month} is not stored under {root}")
    df = spark.read.option("basePath", root).option("mergeSchema", True).parquet(path)
    return _typed_periods(df, ("year", "month"))


def read_months(spark: SparkSession, root: str, months: Iterable[Month]) -> DataFrame | None:
    """Read whichever of the months are stored, together and combined by column name.

    Missing months are skipped; any other read error surfaces. Returns None when no month
    is stored.
    """
    paths = [month_path(root, m) for m in months if fs.exists(spark, month_path(root, m))]
    if not paths:
        return None
    df = spark.read.option("basePath", root).option("mergeSchema", True).parquet(*paths)
    return _typed_periods(df, ("year", "month"))


def lookup_quarter(spark: SparkSession, root: str, year: int, quarter: int) -> DataFrame:
    """Return one curated quarter with ``year`` and ``quarter`` columns.

    A quarter outside 1-4 or without a stored folder raises :class:`PeriodNotFound`; a
    folder that exists but cannot be read raises :class:`PeriodUnreadable`. A stored
    quarter with zero rows returns zero rows.
    """
    try:
        q = Quarter(int(year), int(quarter))
    except ValueError as err:
        raise PeriodNotFound(str(err)) from err
    path = quarter_path(root, q)
    if not fs.exists(spark, path):
        raise PeriodNotFound(f"quarter {q.directory} is not stored under {root}")
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
        df.schema  # merging reads every file's footer now, not at first use
    except (AnalysisException, Py4JJavaError) as err:
        raise PeriodUnreadable(f"quarter {q.directory} under {root} cannot be read: {err}") from err
    data = [c for c in df.columns if c not in ("year", "quarter")]
    return df.select(F.lit(q.year).alias("year"), F.lit(q.quarter).alias("quarter"), *data)


def list_quarters(spark: SparkSession, root: str) -> DataFrame:
    """List stored curated quarters as ``year=Y/quarter=Q`` labels with integer parts.

    Listing runs through Spark's file index (parallel for large zones) and includes
    quarters whose stored result has zero rows. A missing root gives an empty result.
    """
    schema = "dataset string, year int, quarter int"
    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(root))
    if "quarter" not in files.columns:
        return spark.createDataFrame([], schema)
    files = files.select("year", "quarter").distinct()
    return files.select(
        F.format_string("year=%d/quarter=%d", "year", "quarter").alias("dataset"),
        F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"))
