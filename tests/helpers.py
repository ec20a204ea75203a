"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("news_items", "news_csv", "wire_items", "landing_lines", "headline_labels")


def duckdb_rows(folder: str, sql: str, time_columns=()) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    if time_columns:
        wrapped = ", ".join(f"epoch_us({c}) AS {c}" for c in time_columns)
        sql = f"SELECT * REPLACE ({wrapped}) FROM ({sql})"
    return [tuple(r) for r in con.execute(sql).fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[tuple], list[str]]:
    times = [f.name for f in df.schema.fields
             if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    out = df.select(*[F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in times else F.col(c)
                      for c in df.columns])
    return [tuple(r) for r in out.collect()], times


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> int:
    got, times = spark_rows(df)
    want = duckdb_rows(folder, sql, times)
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in want)
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    assert a == b, f"rows differ: spark-only {only_spark}; sql-only {only_sql}"
    return len(got)
