"""Data-quality checks on cleaned articles.

Each check returns rows ``(check, column, failed_count, passed)``. The counting checks
are aggregate expressions, so :func:`quality_suite` evaluates range, null and type
checks together in one pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.timestamps import parse_published

RESULT_SCHEMA = "check string, column string, failed_count bigint, passed boolean"

CLEANED_REQUIRED = ("published_ts", "clean_headline", "language", "source_name",
                    "sentiment_score", "title", "en_title")
CLEANED_TYPES = {"published_ts": "timestamp", "clean_headline": "text", "language": "text",
                 "sentiment_score": "numeric"}
CRITICAL_COLUMNS = ("published_ts", "clean_headline", "language")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_TIMESTAMP = (T.TimestampType, T.TimestampNTZType)


def _rows(df: DataFrame, entries: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One result row per (check, column, failed-count expression), from one aggregate."""
    if not entries:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    counts = df.agg(*[expr.cast("long").alias(f"c{i}") for i, (_, _, expr) in enumerate(entries)])
    structs = [F.struct(F.lit(check).alias("check"), F.lit(col).alias("column"),
                        F.col(f"c{i}").alias("failed_count"))
               for i, (check, col, _) in enumerate(entries)]
    return (counts.select(F.inline(F.array(*structs)))
            .withColumn("passed", F.col("failed_count") == 0))


def required_column_entries(df: DataFrame, names: Sequence[str]):
    present = set(df.columns)
    return [("required_column", n, F.lit(0 if n in present else 1)) for n in names]


def column_type_entries(df: DataFrame, expected: Mapping[str, str]):
    fields = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name, kind in expected.items():
        dtype = fields.get(name)
        col = F.col(f"`{name}`")
        if dtype is None:
            failed = F.count(F.lit(1))
        elif kind == "timestamp" and isinstance(dtype, _TIMESTAMP):
            failed = F.lit(0)
        elif kind == "numeric" and isinstance(dtype, _NUMERIC):
            failed = F.lit(0)
        elif kind == "text" and isinstance(dtype, T.StringType):
            failed = F.lit(0)
        elif kind == "timestamp" and isinstance(dtype, T.StringType):
            failed = F.count_if(col.isNotNull() & parse_published(col).isNull())
        elif kind == "numeric" and isinstance(dtype, T.StringType):
            failed = F.count_if(col.isNotNull() & col.try_cast(T.DoubleType()).isNull())
        else:
            failed = F.count(F.lit(1))
        out.append(("column_type", name, failed))
    return out


def value_range_entries(df: DataFrame, column: str, lo: float, hi: float):
    if column not in df.columns:
        return [("value_range", column, F.count(F.lit(1)))]
    col = F.col(column)
    bad = col.isNotNull() & (F.isnan(col) | (col < F.lit(lo)) | (col > F.lit(hi)))
    return [("value_range", column, F.count_if(bad))]


def not_null_entries(df: DataFrame, columns: Sequence[str]):
    return [("not_null", c, F.count_if(F.col(f"`{c}`").isNull()) if c in df.columns
             else F.count(F.lit(1))) for c in columns]


def check_required_columns(df: DataFrame, names: Sequence[str] = CLEANED_REQUIRED) -> DataFrame:
    """Each name must be a column, case included; a missing one fails without raising."""
    return _rows(df.limit(1), required_column_entries(df, names))


def check_column_types(df: DataFrame, expected: Mapping[str, str] = CLEANED_TYPES) -> DataFrame:
    """Columns must have the expected kind: ``timestamp``, ``text`` or ``numeric``.

    A text column where a timestamp or number is expected counts its non-null values
    that do not convert; any other mismatch, or a missing column, counts every row.
    """
    return _rows(df, column_type_entries(df, expected))


def check_value_range(df: DataFrame, column: str = "sentiment_score", lo: float = -1.0,
                      hi: float = 1.0) -> DataFrame:
    """Non-null values must lie in [lo, hi]; NaN fails, nulls are left to the null check."""
    return _rows(df, value_range_entries(df, column, lo, hi))


def check_not_null(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Count nulls per column; an empty string is not null."""
    return _rows(df, not_null_entries(df, columns))


def schema_faults(df: DataFrame, required: Sequence[str] = CLEANED_REQUIRED,
                  types: Mapping[str, str] = CLEANED_TYPES) -> list[str]:
    """What is wrong with the columns themselves: missing ones and ones of another kind. Reads no rows."""
    kinds = {"timestamp": _TIMESTAMP, "numeric": _NUMERIC, "text": (T.StringType,)}
    found = {f.name: f.dataType for f in df.schema.fields}
    return ([f"{name} is missing" for name in required if name not in found]
            + [f"{name} is {found[name].simpleString()}, not {kind}" for name, kind in types.items()
               if name in found and not isinstance(found[name], kinds[kind])])


def failed_columns(not_null: Sequence[str] = ("language", "source_name"),
                   score: str = "sentiment_score", lo: float = -1.0, hi: float = 1.0) -> Column:
    """Names of a row's columns that fail: nulls where there may be none, and a score outside [lo, hi]."""
    value = F.col(score)
    bad_score = value.isNotNull() & (F.isnan(value) | (value < lo) | (value > hi))
    faults = [F.when(F.col(c).isNull(), F.lit(c)) for c in not_null] + [F.when(bad_score, F.lit(score))]
    return F.array_compact(F.array(*faults))


@dataclass
class SuiteResult:
    """All check rows and the overall verdict."""

    rows: DataFrame
    passed: bool


def quality_suite(df: DataFrame, required: Sequence[str] = CLEANED_REQUIRED,
                  types: Mapping[str, str] = CLEANED_TYPES, range_column: str = "sentiment_score",
                  lo: float = -1.0, hi: float = 1.0,
                  not_null: Sequence[str] = (*CRITICAL_COLUMNS, "source_name")) -> SuiteResult:
    """Run the four checks in one aggregation pass; every row is returned, pass or fail."""
    entries = (required_column_entries(df, required) + column_type_entries(df, types)
               + value_range_entries(df, range_column, lo, hi) + not_null_entries(df, not_null))
    # The result is one row per check, so collecting it to decide the verdict is cheap.
    collected = _rows(df, entries).collect()
    verdict = all(r["passed"] for r in collected)
    result = df.sparkSession.createDataFrame(collected, RESULT_SCHEMA)
    return SuiteResult(result, verdict)
