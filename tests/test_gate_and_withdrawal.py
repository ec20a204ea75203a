"""The quality gate of the monthly batch, and withdrawing an outlet from all zones."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidings.functions.periods import Month
from tidings.operators.prepare import clean_articles, parse_articles
from tidings.plans import batch, runs
from tidings.plans.checked import UnfitMonths, checked_backfill
from tidings.plans.withdraw import withdraw_outlet
from tidings.sources import fs, zones

# Made-up articles.
ARTICLES = [
    ("a", "2020-01-05", "Rain", None, "en", "Post"), ("a", "2020-01-05", "Rain", None, "en", "Post"),
    ("b", "2020-01-09", "Sun", None, None, None), ("c", "2020-02-01", "!!", None, "en", "Post"), ("d", "soon", "Wind", None, "en", "Post"),
    ("e", "2020-04-01", "Fog", None, "en", " POST "), ("f", "2020-04-02", "Ice", None, "", ""), ("g", None, "Hail", None, None, None),
    ("h", "2020-07-02", "Dew", None, "en", "Posting"), ("i", "2020-01-07", "Heat", "Cold", "fr", None)]
COLUMNS = "url string, published_at string, title string, en_title string, language string, source_name string"


def bag(df):
    return Counter(map(str, df.select(sorted(df.columns)).collect()))


def _roots(work):
    return [f"{work}/{z}" for z in ("raw", "cleaned", "curated", "quarantine")]


def test_gate_accounts_for_every_row(spark, work):
    landing, roots = spark.createDataFrame(ARTICLES, COLUMNS), _roots(work)
    score = lambda text: F.when(text == "fog", F.lit(float("nan"))).otherwise(F.lit(0.5))
    report = lambda: sorted((tuple(r) for r in checked_backfill(spark, landing, *roots, scorer=score).collect()), key=repr)
    first = report()
    assert first == sorted([(2020, 1, 4, 0, 0, 2, 2), (2020, 2, 1, 0, 1, 0, 0), (2020, 4, 2, 0, 0, 1, 1), (2020, 7, 1, 0, 0, 0, 1),
                            (None, None, 2, 2, 0, 0, 0)], key=repr)
    held = {r.url: r.failed_columns for r in zones.read_zone(spark, roots[3]).collect()}
    assert held == {"b": ["language", "source_name"], "i": ["source_name"], "e": ["sentiment_score"]}
    stored = [bag(zones.read_zone(spark, root)) for root in roots]
    curated = {(r.year, r.quarter): r.n for r in zones.read_zone(spark, roots[2]).groupBy("year", "quarter").agg(F.sum("article_count").alias("n")).collect()}
    assert curated == {(2020, 1): 2, (2020, 2): 1, (2020, 3): 1}
    assert report() == first and [bag(zones.read_zone(spark, root)) for root in roots] == stored


def test_gate_stops_before_publishing_unfit_months(spark, work):
    roots = _roots(work)
    landing = spark.createDataFrame(ARTICLES, COLUMNS).drop("source_name").withColumn("language", F.lit(5))
    with pytest.raises(UnfitMonths) as stop:
        checked_backfill(spark, landing, *roots)
    assert stop.value.faults[Month(2020, 1)] == ["source_name is missing", "language is int, not text"]
    assert not fs.exists(spark, roots[1]) and not fs.exists(spark, roots[2])


def _files(spark, root):
    return {m: fs.file_names(spark, zones.month_path(root, m)) for m in batch.stored_periods(spark, root, "month")}


@pytest.mark.parametrize("outlet", ["post", "Nobody"])
def test_withdrawn_outlet_leaves_the_rest_as_it_was(spark, work, outlet):
    def build(rows, name):
        raw, cleaned, curated, _ = _roots(f"{work}/{name}")
        runs.ingest_json(spark, rows, raw)
        batch.clean_months(spark, raw, cleaned)
        batch.aggregate_quarters(spark, cleaned, curated)
        return raw, cleaned, curated

    landing = spark.createDataFrame(ARTICLES, COLUMNS)
    roots = build(landing, "all")
    files = [_files(spark, root) for root in roots[:2]]
    done = withdraw_outlet(spark, outlet, *roots)
    theirs = F.coalesce(F.lower(F.trim("source_name")) == outlet.lower(), F.lit(False))
    want = build(landing.where(~theirs), "rest")
    for a, b in zip(roots, want):
        assert bag(zones.read_zone(spark, a)) == bag(zones.read_zone(spark, b))
    assert done.removed == ({"raw": 4, "cleaned": 3, "curated": 3} if outlet == "post" else {"raw": 0, "cleaned": 0, "curated": 0})
    for root, before, zone in zip(roots, files, ("raw", "cleaned")):
        after = _files(spark, root)
        assert {m for m in before if before[m] != after[m]} == set(done.months[zone])
    again = withdraw_outlet(spark, outlet, *roots)
    assert set(again.removed.values()) == {0} and not again.quarters


def test_withdrawal_goes_on_after_a_stop(spark, work, monkeypatch):
    raw, cleaned, curated, _ = _roots(work)
    landing = spark.createDataFrame(ARTICLES, COLUMNS)
    runs.ingest_json(spark, landing, raw)
    batch.clean_months(spark, raw, cleaned)
    batch.aggregate_quarters(spark, cleaned, curated)
    with monkeypatch.context() as patch:
        patch.setattr("tidings.plans.withdraw.aggregate_quarters", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_outlet(spark, "Post", raw, cleaned, curated)
    withdraw_outlet(spark, "Post", raw, cleaned, curated)
    want = batch.curated_rows(clean_articles(parse_articles(landing)).where("source_name is null or lower(trim(source_name)) != 'post'"))
    assert bag(zones.read_zone(spark, curated)) == bag(want)


def test_stored_months_are_rewritten_where_they_are_read(spark, work, monkeypatch):
    raw, cleaned, curated, _ = _roots(work)
    landing = spark.createDataFrame(ARTICLES, COLUMNS)
    runs.ingest_json(spark, landing, raw)
    # Writers deal rows to months by a hint, at the price of a shuffle.
    monkeypatch.setattr(type(landing), "hint", lambda *a: pytest.fail("rows were shuffled"))
    batch.clean_months(spark, raw, cleaned)
    batch.aggregate_quarters(spark, cleaned, curated)
    assert withdraw_outlet(spark, "post", raw, cleaned, curated).removed["raw"] == 4
