"""Ingest jobs: landing records into the raw zone, one partition per publication month."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.periods import Month, optional_month
from tidings.functions.timestamps import parse_iso_z, pick_time_column
from tidings.operators.prepare import (filter_month, filter_month_range, limit_sample,
                                       with_published_ts, with_year_month)
from tidings.operators.stats import monthly_counts
from tidings.session import use_utc
from tidings.sources import sinks
from tidings.sources.landing import read_csv_text, read_json_files


@dataclass
class IngestReport:
    """What an ingest run did: the time column, rows in, rejects, and rows per month."""

    time_column: str
    rows_in: int = 0
    rejected: int = 0
    month_counts: list[tuple[int, int, int]] = field(default_factory=list)

    @property
    def written(self) -> int:
        return sum(c for _, _, c in self.month_counts)


def _as_records(spark: SparkSession, source, schema=None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_json_files(spark, source, schema)


def ingest_json(spark: SparkSession, source, raw_root: str, start: str | Month | None = None,
                end: str | Month | None = None, sample: int | None = None,
                overwrite: bool = False, schema: T.StructType | str | None = None,
                time_column: str | None = None) -> IngestReport:
    """Ingest landing records into the raw zone partitioned ``year=YYYY/month=MM``.

    ``source`` is a path or glob of whole-file JSON landing files, or a DataFrame of
    landing records. The time column is picked by rank unless named; rows whose time
    cannot be read are rejected and counted. ``start``/``end`` keep an inclusive range of
    whole months. By default rows are appended (a rerun duplicates them); with
    ``overwrite`` exactly the months present in the new result are replaced. ``sample``
    takes any ``n`` records once, before parsing, and the same rows feed the report and
    the write.
    """
    use_utc(spark)
    lo, hi = optional_month(start), optional_month(end)
    records = _as_records(spark, source, schema)
    ts_col = time_column or pick_time_column(records.columns)
    if sample:
        # Evaluate the unordered limit once: later passes must see the same rows.
        records = limit_sample(records, sample).checkpoint(eager=True)
    parsed = with_published_ts(records, ts_col)

    kept = filter_month_range(with_year_month(parsed.where(F.col("published_ts").isNotNull())), lo, hi)
    if overwrite:
        sinks.overwrite_months(kept, raw_root)
    else:
        sinks.append_months(kept, raw_root)
    found = [(r["year"], r["month"], r["row_count"]) for r in monthly_counts(with_year_month(parsed)).collect()]
    counts = [(y, m, n) for y, m, n in found if y is not None
              and (lo is None or lo <= Month(y, m)) and (hi is None or Month(y, m) <= hi)]
    return IngestReport(ts_col, sum(n for _, _, n in found), sum(n for y, _, n in found if y is None), counts)


def ingest_month(spark: SparkSession, source, raw_root: str, month: str | Month,
                 schema=None, time_column: str | None = None) -> IngestReport:
    """Ingest one month of landing records, replacing that raw month (also with zero rows)."""
    use_utc(spark)
    m = optional_month(month)
    records = _as_records(spark, source, schema)
    ts_col = time_column or pick_time_column(records.columns)
    kept = filter_month_range(with_year_month(with_published_ts(records, ts_col)
                                              .where(F.col("published_ts").isNotNull())), m, m)
    seen = Observation("month")
    sinks.replace_month(kept.observe(seen, F.count(F.lit(1)).alias("n")), raw_root, m)
    return IngestReport(ts_col, month_counts=[(m.year, m.month, int(seen.get.get("n", 0)))])


def ingest_csv_month(spark: SparkSession, source, raw_root: str, month: str | Month,
                     time_column: str = "published_at") -> int:
    """Ingest one month of CSV article rows into its raw partition; returns rows written.

    ``source`` is a path of CSV files with a header (every column read as text) or a
    DataFrame of such rows. Times must be exactly ``yyyy-MM-ddTHH:mm:ssZ``; any other
    text gives null and the row stays out. The month is replaced even with zero rows.
    """
    use_utc(spark)
    m = Month.parse(month) if isinstance(month, str) else month
    rows = source if isinstance(source, DataFrame) else read_csv_text(spark, source)
    parsed = rows.withColumn("published_ts", parse_iso_z(F.col(time_column)))
    kept = filter_month(parsed, m)
    seen = Observation("csv")
    sinks.replace_month(kept.observe(seen, F.count(F.lit(1)).alias("written")), raw_root, m)
    return int(seen.get.get("written", 0))
