"""Numbered batches and merged files: every row once, whatever stops in between."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidings.plans.compact import compact_months, month_files
from tidings.sources import fs
from tidings.sources.sinks import append_months
from tidings.sources.zones import read_zone


def _rows(spark, start, end):
    """Made-up rows of four months, some of them repeated, null or without a time."""
    return spark.range(start, end).selectExpr(
        "if(id % 7 = 0, null, 'u' || id % 11) as url", "if(id % 5 = 0, null, timestamp'2020-01-01') as published_ts",
        "2020 as year", "int(id % 4 + 9) as month")


def _count(df):
    return Counter(map(tuple, df.select("url", "published_ts", "year", "month").collect()))


def _months(df):
    return {(r.year, r.month): tuple(r)[2:] for r in df.collect()}


def test_merges_files_without_changing_rows(spark, work):
    for start in range(0, 120, 40):
        append_months(_rows(spark, start, start + 40), work)
    append_months(_rows(spark, 0, 40).withColumn("month", F.lit(1)).withColumn("extra", F.lit("x")), work)
    want = _count(read_zone(spark, work))
    kept = fs.file_names(spark, f"{work}/year=2020/month=01")
    assert _months(compact_months(spark, work)) == {(2020, 1): (40, 1, 1)} | {(2020, m): (30, 3, 1) for m in (9, 10, 11, 12)}
    assert fs.file_names(spark, f"{work}/year=2020/month=01") == kept
    append_months(_rows(spark, 0, 40), work)
    want += _count(_rows(spark, 0, 40))
    assert _count(read_zone(spark, work)) == want
    size = max(r.bytes for r in month_files(spark, work).collect())
    assert {files for _, _, files in _months(compact_months(spark, work, size // 2 + 1)).values()} <= {1, 2}
    assert _count(read_zone(spark, work)) == want


def test_files_are_merged_without_a_shuffle(spark, work, monkeypatch):
    for start in (0, 40, 80):
        append_months(_rows(spark, start, start + 40), work)
    want = _count(read_zone(spark, work))
    with monkeypatch.context() as patch:
        for name in ("hint", "repartition"):
            patch.setattr(type(spark.range(1)), name, lambda *a: pytest.fail("rows were shuffled"))
        merged = _months(compact_months(spark, work))
    assert {files for _, _, files in merged.values()} == {1} and _count(read_zone(spark, work)) == want
