"""Ingest, clean, roll-up and lookup jobs on small hand-made articles."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter
from tidings.functions.timestamps import NoTimeColumnError
from tidings.plans import batch
from tidings.plans.ingest import ingest_csv_month, ingest_json
from tidings.sources import sinks, zones
from tidings.sources.landing import parse_json_lines, read_csv_text

# Hand-made articles covering every time form, null keys and empty headlines.
GOLDEN = [
    {"id": 1, "publishedAt": "2020-07-01T00:00:00Z", "language": "en", "source-name": "Wire", "title": "  Rates UP, again!!  ", "en-title": None},
    {"id": 2, "publishedAt": "2020-07-15T08:30:00.250Z", "language": "de", "source-name": "Blatt", "title": "Großer Kauf", "en-title": "Big purchase"},
    {"id": 3, "publishedAt": "2020-08-09 10:11:12", "language": "de", "source-name": "Blatt", "title": "Größe: Übernahme!", "en-title": None},
    {"id": 4, "publishedAt": "2020-08-10", "language": "en", "source-name": "Wire", "title": "U.S.-China talks", "en-title": None},
    {"id": 5, "publishedAt": "2020/08/31 23:59:59", "language": "en", "source-name": None, "title": "it's snake_case", "en-title": None},
    {"id": 6, "publishedAt": "2020-09-30T23:30:00-02:00", "language": "en", "source-name": "Wire", "title": "Late\tedition", "en-title": None},
    {"id": 7, "publishedAt": "2020-07-02T00:00:00Z", "language": "fr", "source-name": "Presse", "title": "Bonjour", "en-title": ""},
    {"id": 8, "publishedAt": "2020-07-03T00:00:00Z", "language": "en", "source-name": "Wire", "title": "!!!", "en-title": None},
    {"id": 9, "publishedAt": "2020-07-04T00:00:00Z", "language": "en", "source-name": "Wire", "title": None, "en-title": None},
    {"id": 10, "publishedAt": "2021-02-30", "language": "en", "source-name": "Wire", "title": "Bad date", "en-title": None},
    {"id": 11, "publishedAt": None, "language": "en", "source-name": "Wire", "title": "No date", "en-title": None},
    {"id": 12, "publishedAt": "2021-01-01T00:00:00Z", "language": "ru", "source-name": "Gazeta", "title": "Привет, МИР", "en-title": None},
]
WANT_CLEAN = {1: "rates up again", 2: "big purchase", 3: "größe übernahme", 4: "u s china talks",
              5: "it s snake_case", 6: "late edition", 12: "привет мир"}


@pytest.fixture()
def landing(work):
    folder = os.path.join(work, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        json.dump(GOLDEN[:11], f)
    with open(os.path.join(folder, "b.json"), "w") as f:
        json.dump(GOLDEN[11], f)
    return folder


def _feed_renamed(df):
    return df.withColumnsRenamed({"en-title": "en_title", "source-name": "source_name"})


def test_ingest_whole_file_json_by_month(spark, work, landing):
    raw = f"{work}/raw"
    report = ingest_json(spark, f"{landing}/*.json", raw)
    assert report.time_column == "publishedAt"
    assert report.month_counts == [(2020, 7, 5), (2020, 8, 3), (2020, 10, 1), (2021, 1, 1)]
    assert report.rejected == 2 and report.rows_in == 12
    assert sorted(os.listdir(f"{raw}/year=2020")) == ["month=07", "month=08", "month=10"]
    back = zones.read_zone(spark, raw)
    assert dict(back.dtypes)["month"] == "int" and back.count() == 10
    ingest_json(spark, f"{landing}/*.json", raw)
    assert zones.read_zone(spark, raw).count() == 20


def test_overwrite_reruns_change_nothing(spark, work, landing):
    raw = f"{work}/raw"
    ingest_json(spark, f"{landing}/*.json", raw)
    ingest_json(spark, f"{landing}/*.json", raw)
    for _ in range(2):
        ingest_json(spark, f"{landing}/*.json", raw, start="2020-08", end="2020-08", overwrite=True)
    counts = {(r.year, r.month): r["count"] for r in zones.read_zone(spark, raw).groupBy("year", "month").count().collect()}
    assert counts == {(2020, 7): 10, (2020, 8): 3, (2020, 10): 2, (2021, 1): 2}


def test_ingest_arguments_and_time_column_errors(spark, work, landing):
    with pytest.raises(ValueError):
        ingest_json(spark, f"{landing}/*.json", f"{work}/raw", start="2020-13")
    df = spark.createDataFrame([("a", "b")], "title string, url string")
    with pytest.raises(NoTimeColumnError, match="url"):
        ingest_json(spark, df, f"{work}/raw")


def test_supplied_schema_replaces_inference(spark, work, landing):
    schema = "publishedAt string, title string, language string"
    report = ingest_json(spark, f"{landing}/*.json", f"{work}/raw", schema=schema)
    assert zones.read_zone(spark, f"{work}/raw").columns == ["publishedAt", "title", "language",
                                                              "published_ts", "year", "month"]
    assert report.written == 10


def test_ingest_without_a_readable_time_reports_all_rejected(spark, work):
    rows = spark.createDataFrame([("unknown", "a"), (None, "b")], "published_at string, title string")
    report = ingest_json(spark, rows, f"{work}/raw")
    assert (report.rows_in, report.rejected, report.month_counts) == (2, 2, [])


def test_sample_takes_rows_once(spark, work, landing):
    report = ingest_json(spark, f"{landing}/*.json", f"{work}/raw", sample=4)
    assert zones.read_zone(spark, f"{work}/raw").count() == report.written <= 4


def test_clean_and_aggregate_golden(spark, work, landing):
    raw, cleaned, curated = f"{work}/raw", f"{work}/cleaned", f"{work}/curated"
    ingest_json(spark, f"{landing}/*.json", raw)
    for m in (Month(2020, 7), Month(2020, 8), Month(2020, 10), Month(2021, 1)):
        batch.clean_month(spark, raw, cleaned, m)
    got = {r["id"]: r["clean_headline"] for r in zones.read_zone(spark, cleaned).collect()}
    assert got == WANT_CLEAN
    with pytest.raises(zones.PeriodNotFound):
        batch.clean_month(spark, raw, cleaned, Month(2020, 9))
    for m in (Month(2020, 7), Month(2020, 10), Month(2021, 1)):
        assert batch.aggregate_quarter(spark, cleaned, curated, m)
    assert not batch.aggregate_quarter(spark, cleaned, curated, Month(2019, 1))
    rows = sorted((r.year, r.quarter, r.language, r.source_name or "", r.article_count, r.avg_sentiment)
                  for r in zones.read_zone(spark, curated).collect())
    assert rows == [(2020, 3, "de", "Blatt", 2, 0.0), (2020, 3, "en", "", 1, 0.0),
                    (2020, 3, "en", "Wire", 2, 0.0), (2020, 4, "en", "Wire", 1, 0.0),
                    (2021, 1, "ru", "Gazeta", 1, 0.0)]


def test_replace_month_with_zero_rows(spark, work, landing):
    raw, cleaned = f"{work}/raw", f"{work}/cleaned"
    ingest_json(spark, f"{landing}/*.json", raw)
    batch.clean_month(spark, raw, cleaned, Month(2020, 7))
    empty = zones.read_month(spark, raw, Month(2020, 7)).limit(0)
    sinks.replace_month(empty, raw, Month(2020, 7))
    assert batch.clean_month(spark, raw, cleaned, Month(2020, 7)) == 0
    assert zones.read_month(spark, cleaned, Month(2020, 7)).count() == 0
    assert zones.read_month(spark, raw, Month(2020, 8)).count() == 3


def test_replaced_periods_without_rows_end_up_empty(spark, work):
    root, months = f"{work}/zone", [Month(2020, 7), Month(2020, 8), Month(2020, 9)]
    rows = spark.createDataFrame([("a", 2020, 7), ("b", 2020, 8)], "url string, year int, month int")
    batch.replace_periods(rows, root, "month", months)
    batch.replace_periods(rows.where("month = 8"), root, "month", months)
    assert [zones.read_month(spark, root, m).count() for m in months] == [0, 1, 0]
    batch.replace_periods(rows.where("url = 'none'"), root, "month", months)
    assert [zones.read_month(spark, root, m).count() for m in months] == [0, 0, 0]


def test_failed_replacement_keeps_stored_periods(spark, work):
    root = f"{work}/zone"
    rows = spark.createDataFrame([("a", 2020, 7)], "url string, year int, month int")
    batch.replace_periods(rows, root, "month", [Month(2020, 7)])
    broken = rows.withColumn("url", F.raise_error(F.lit("stopped on purpose")).cast("string"))
    with pytest.raises(Exception, match="stopped on purpose"):
        batch.replace_periods(broken, root, "month", [Month(2020, 7)])
    assert zones.read_month(spark, root, Month(2020, 7)).count() == 1


def test_run_month_stops_at_first_failure(spark, work):
    no_time = spark.createDataFrame([("t", "en")], "title string, language string")
    run = batch.run_month(spark, no_time, f"{work}/raw", f"{work}/cleaned", f"{work}/curated", "2020-08")
    assert run.failed_step == "ingest" and run.steps_done == []
    assert not os.path.exists(f"{work}/cleaned")
    with pytest.raises(ValueError):
        batch.run_month(spark, no_time, f"{work}/raw", f"{work}/cleaned", f"{work}/curated", "2020-8")


def test_lookup_distinguishes_missing_unreadable_and_empty(spark, work):
    curated = f"{work}/curated"
    rows = spark.createDataFrame([(2020, 3, "en", None, 2, 0.5)], "year int, quarter int, language string, source_name string, article_count bigint, avg_sentiment double")
    sinks.replace_quarter(rows, curated, Quarter(2020, 3))
    sinks.replace_quarter(rows.limit(0), curated, Quarter(2020, 4))
    got = zones.lookup_quarter(spark, curated, 2020, 3).collect()
    assert [(r.year, r.quarter, r.language, r.source_name, r.article_count) for r in got] == [(2020, 3, "en", None, 2)]
    assert zones.lookup_quarter(spark, curated, 2020, 4).count() == 0
    with pytest.raises(zones.PeriodNotFound):
        zones.lookup_quarter(spark, curated, 2020, 2)
    with pytest.raises(zones.PeriodNotFound):
        zones.lookup_quarter(spark, curated, 2020, 5)
    bad = f"{curated}/year=2021/quarter=1"
    os.makedirs(bad)
    with open(f"{bad}/part-0.parquet", "w") as f:
        f.write("not parquet")  # deliberately corrupt file, made up for this test
    with pytest.raises(zones.PeriodUnreadable):
        zones.lookup_quarter(spark, curated, 2021, 1)
    listed = {r.dataset for r in zones.list_quarters(spark, curated).collect()}
    assert {"year=2020/quarter=3", "year=2020/quarter=4"} <= listed
    assert zones.list_quarters(spark, f"{work}/missing").count() == 0


def test_csv_round_trip_keeps_awkward_text(spark, work):
    rows = [("article_1", "a, b", 'say "hi"', "x\ny", "en", "2021-03-01T00:00:00Z", None, "  padded ", ""),
            ("article_2", "t", "h", "s", "de", "2021-03-02 00:00:00", "c", "u", "cat")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "id", "title", "headline", "source", "language", "published_at", "collected_at", "url", "category")))
    sinks.write_csv(df, f"{work}/csv")
    back = read_csv_text(spark, f"{work}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    assert ingest_csv_month(spark, f"{work}/csv", f"{work}/raw", "2021-03") == 1
    assert ingest_csv_month(spark, f"{work}/csv", f"{work}/raw", "2021-04") == 0
    assert zones.read_month(spark, f"{work}/raw", Month(2021, 4)).count() == 0


def test_json_lines_quarantine(spark):
    # Landing lines made up for this test, several of them deliberately broken.
    good = [
        '{"publishedAt": "2020-01-01T00:00:00Z", "title": "A", "source-name": "S"}',
        '\t{"published_at": "2020-01-02T00:00:00Z", "title": "B", "source-name": null, "source": {"id": "n", "name": "Nest"}} \r',
        '{"publishedAt": "2020-01-05T00:00:00Z", "title": "caf\\u00e9", "tags": ["x"], "paywalled": "yes"}']
    bad = [('{"publishedAt": "2020-01-03T00:00:00Z", "title": "C"', "malformed"), ("", "empty"), (" \t", "empty"), (None, "empty"),
           ('[{"title": "D"}, {"title": "E"}]', "array"), ('{"title": "F"} junk', "trailing_text"), ('{"title": "G"} {"title": "H"}', "trailing_text"),
           ('{"title": "G"}, {"title": "H"}', "trailing_text"), ("17", "not_object"), ("nonsense", "malformed"), ('{"title": {"a": }', "malformed")]
    df = spark.createDataFrame(list(enumerate(good + [line for line, _ in bad])), "line_id long, line string")
    records, quarantine = parse_json_lines(df)
    found = {r.line_id: r for r in records.collect()}
    assert sorted(found) == [0, 1, 2]
    assert found[1]["source-name"] == "Nest" and found[1]["source-id"] == "n" and found[2]["title"] == "café"
    assert [r.reason for r in quarantine.orderBy("line_id").collect()] == [reason for _, reason in bad]
    timed, refused = parse_json_lines(df, time_column="publishedAt")
    assert [r.line_id for r in timed.orderBy("line_id").collect()] == [0, 2]
    assert {r.line_id for r in refused.collect() if r.reason == "unreadable_time"} == {1}


def test_stopped_backfill_stages_only_months_it_reaches(spark, work):
    rows = spark.createDataFrame([(f"u{m}", f"2020-{m:02d}-03", "Rain", "en", "Post") for m in range(1, 9)],
                                 "url string, published_at string, title string, language string, source_name string")
    backfill = lambda: batch.Backfill(spark, rows, f"{work}/raw", f"{work}/cleaned", f"{work}/curated", f"{work}/ledger", "2020-01", "2020-08")
    assert backfill().run(max_steps=4).stopped_at == Month(2020, 2)
    run, = os.listdir(f"{work}/ledger/landing")
    assert batch.stored_periods(spark, f"{work}/ledger/landing/{run}", "month") == [Month(2020, 1), Month(2020, 2)]
    assert backfill().run().stopped_at is None
    assert zones.read_zone(spark, f"{work}/curated").agg(F.sum("article_count")).first()[0] == 8
