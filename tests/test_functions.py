"""Expression-level cases: time parsing, headline normalisation, periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter, month_range
from tidings.functions.text import normalize_headline
from tidings.functions.timestamps import (NoTimeColumnError, parse_epoch_seconds, parse_iso_z,
                                          parse_published, pick_time_column, time_text_form)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("text,want", [
    ("2020-07-01T00:00:00Z", dt.datetime(2020, 7, 1)),
    ("2020-07-15T08:30:00.250Z", dt.datetime(2020, 7, 15, 8, 30, 0, 250000)),
    ("2020-08-09 10:11:12", dt.datetime(2020, 8, 9, 10, 11, 12)),
    ("2020-08-10", dt.datetime(2020, 8, 10)),
    ("2020/08/31 23:59:59", dt.datetime(2020, 8, 31, 23, 59, 59)),
    ("2020-09-30T23:30:00-02:00", dt.datetime(2020, 10, 1, 1, 30)),
    ("2020-08-09T10:11:12.123456Z", dt.datetime(2020, 8, 9, 10, 11, 12, 123456)),
    ("2020-08", dt.datetime(2020, 8, 1)),
    ("2020", dt.datetime(2020, 1, 1)),
    ("  2020-08-09T10:11:12Z \t", dt.datetime(2020, 8, 9, 10, 11, 12)),
    ("2021-02-30", None),
    ("2020/08/09", None),
    ("Sun, 09 Aug 2020 10:11:12 GMT", None),
    ("1596967872", None),
    ("", None),
    ("unknown", None),
    ("10:11:12", None),
    (None, None),
])
def test_parse_published(spark, text, want):
    got = _one(spark, parse_published, text)
    assert got == want


def test_parse_iso_z_only_exact_form(spark):
    assert _one(spark, parse_iso_z, "2021-03-01T00:00:00Z") == dt.datetime(2021, 3, 1)
    for text in ("2021-03-01 00:00:00", "2021-03-01", "2021-03-01T00:00:00+00:00", None):
        assert _one(spark, parse_iso_z, text) is None


def test_parse_epoch_seconds(spark):
    assert _one(spark, parse_epoch_seconds, 1596967872, "bigint") == dt.datetime(2020, 8, 9, 10, 11, 12)
    assert _one(spark, parse_epoch_seconds, 0, "bigint") == dt.datetime(1970, 1, 1)
    assert _one(spark, parse_epoch_seconds, None, "bigint") is None
    far = spark.createDataFrame([(1596967872000,)], "v bigint").select(
        F.year(parse_epoch_seconds(F.col("v"))).alias("y")).collect()[0]["y"]
    assert far > 50000


@pytest.mark.parametrize("text,want", [
    ("  Rates UP, again!!  ", "rates up again"),
    ("Größe: Übernahme!", "größe übernahme"),
    ("U.S.-China talks", "u s china talks"),
    ("it's snake_case", "it s snake_case"),
    ("Late\tedition", "late edition"),
    ("!!!", ""),
    (None, ""),
    ("Привет, МИР", "привет мир"),
    ("東京、五輪。", "東京 五輪"),
    ("x² ½", "x² ½"),
    ("हिन्दी", "ह न द"),
    ("İzmir", "i̇zmir"),
    ("ΟΔΟΣ", "οδος"),
    ("a  b  😀 c", "a b c"),
])
def test_normalize_headline(spark, text, want):
    assert _one(spark, normalize_headline, text) == want


def test_normalize_is_idempotent_without_combining_marks(spark):
    once = _one(spark, normalize_headline, "  Hello,   World -- Ünïcode  ")
    assert _one(spark, normalize_headline, once) == once


def test_pick_time_column_by_rank_ignoring_case():
    assert pick_time_column(["collectedAt", "PUBDATE", "x"]) == "PUBDATE"
    assert pick_time_column(["published_at", "publishedAt"]) == "publishedAt"
    with pytest.raises(NoTimeColumnError, match="title"):
        pick_time_column(["title", "url"])


@pytest.mark.parametrize("text,form", [
    (None, "null"), ("2020-01-01T00:00:00Z", "iso_z"), ("2020-01-01T00:00:00.123Z", "iso_millis_z"),
    ("2020-01-01T00:00:00.123456Z", "iso_fraction_z"), ("2020-01-01 00:00:00", "space"),
    ("2021-02-30", "date"), ("2020/01/01 00:00:00", "slash"), ("2020-01-01T00:00:00+01:00", "offset"),
    (" 2020-01-01", "other"), ("2020-01-01\n", "other"),
])
def test_time_text_form(spark, text, form):
    assert _one(spark, time_text_form, text) == form


def test_month_arguments():
    assert Month.parse("2019-11").quarter == 4
    assert [m.month for m in Month.parse("2019-11").quarter_months()] == [10, 11, 12]
    assert Month.parse("2020-07").directory == "year=2020/month=07"
    for bad in ("2019-13", "2019-00", "2019-1", "201911", "x"):
        with pytest.raises(ValueError):
            Month.parse(bad)
    assert len(month_range(Month(2017, 1), Month(2020, 12))) == 48
    assert Quarter(2020, 3).directory == "year=2020/quarter=3"
    with pytest.raises(ValueError):
        Quarter(2020, 5)


def test_odd_times_are_null_and_never_fail(spark):
    from tidings.functions import timestamps as ts
    texts = ["2020-8-9", "2020-08-09 10:11:12 Europe/Paris", "2021-03-01t00:00:00z", "+12021-03-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {tuple(r) for r in df.select(ts.parse_published(F.col("t")), ts.parse_iso_z(F.col("t"))).collect()} == {(None, None)}
    numbers = spark.createDataFrame([(1e30, -2**63), (float("inf"), 2**63 - 1)], "d double, n long")
    assert {tuple(r) for r in numbers.select(ts.parse_epoch_seconds(F.col("d")), ts.parse_epoch_seconds(F.col("n"))).collect()} == {(None, None)}


def test_both_feed_spellings_are_read(spark):
    from tidings.operators.prepare import rename_feed_columns
    df = spark.createDataFrame([("a", None), (None, "b")], "`source-name` string, source_name string")
    assert sorted(r.source_name for r in rename_feed_columns(df).collect()) == ["a", "b"]
