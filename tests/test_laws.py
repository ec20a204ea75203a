"""Laws of the multi-step jobs and the estimates, over the smallest landing tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter, month_range
from tidings.operators import quality, stats
from tidings.operators.prepare import clean_articles, parse_articles
from tidings.operators.tone_model import tone_of, train_and_score
from tidings.plans import batch, runs
from tidings.plans.ingest import ingest_json
from tidings.sources import sinks, zones

CURATED = ["year", "quarter", "language", "source_name", "article_count", "avg_sentiment"]


def bag(df, cols=CURATED):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_resumed_backfill_equals_uninterrupted(spark, small, work):
    articles = runs.table(spark, small, "news_items")
    full = runs.Zones(spark, "full")
    batch.Backfill(spark, articles, full.raw, full.cleaned, full.curated, f"{full.base}/ledger",
                   "2019-10", "2020-03").run()
    z = runs.Zones(spark, "stopped")
    first = batch.Backfill(spark, articles, z.raw, z.cleaned, z.curated, f"{z.base}/ledger", "2019-10", "2020-03")
    progress = first.run(max_steps=5)
    assert progress.stopped_at == Month(2019, 11) and progress.completed == [Month(2019, 10)]
    # A stopped write leaves stray rows in the next month; the restart must replace them.
    sinks.replace_month(zones.read_month(spark, z.raw, Month(2019, 10)), z.raw, Month(2019, 11))
    done = batch.Backfill(spark, articles, z.raw, z.cleaned, z.curated, f"{z.base}/ledger", "2019-10", "2020-03").run()
    assert done.stopped_at is None and len(done.completed) == 6
    assert bag(zones.read_zone(spark, z.curated)) == bag(zones.read_zone(spark, full.curated))
    want = stats.quarter_stats(clean_articles(parse_articles(articles, start="2019-10", end="2020-03")))
    assert bag(zones.read_zone(spark, z.curated)) == bag(want)


def test_reprocess_equals_month_by_month(spark, small):
    a = runs._built_zones(spark, small, "reprocess-a")
    quarters = batch.reprocess_range(spark, a.raw, a.cleaned, a.curated, "2018-02", "2018-08")
    assert quarters == [Quarter(2018, 1), Quarter(2018, 2), Quarter(2018, 3)]
    b = runs._built_zones(spark, small, "reprocess-b")
    for m in month_range(Month(2018, 2), Month(2018, 8)):
        if (zones.fs.exists(spark, zones.month_path(b.raw, m))):
            batch.clean_month(spark, b.raw, b.cleaned, m)
        batch.aggregate_quarter(spark, b.cleaned, b.curated, m)
    assert bag(zones.read_zone(spark, a.curated)) == bag(zones.read_zone(spark, b.curated))


def test_late_refresh_equals_all_at_once(spark, small):
    refreshed = runs.late_arrivals_refreshed(spark, small)
    assert bag(refreshed) == bag(runs.language_source_quarters(spark, small))


def test_last_snapshot_equals_quarter(spark, small):
    snaps = runs.quarter_to_date_snapshots(spark, small, "2019-01", "2019-06")
    ends = snaps.where(F.col("through_month").isin(3, 6)).select(*CURATED)
    want = runs.language_source_quarters(spark, small).where(
        (F.col("year") == 2019) & (F.col("quarter") <= 2))
    assert bag(ends) == bag(want)
    counts = {r.through_month: r.n for r in snaps.groupBy("through_month").agg(F.sum("article_count").alias("n")).collect()}
    assert counts[1] <= counts[2] <= counts[3]


def test_quality_checks_count_seeded_faults(spark):
    rows = [("2020-01-01 00:00:00", "a", "en", 0.5), ("bad", "", None, 1.5),
            (None, None, "de", float("nan")), ("2020-02-01", "b", None, -1.0), ("2020-02-02", "c", "fr", None)]
    df = spark.createDataFrame(rows, "published_ts string, clean_headline string, language string, sentiment_score double")
    got = {(r.check, r.column): (r.failed_count, r.passed) for r in quality.check_column_types(df).collect()}
    assert got[("column_type", "published_ts")] == (1, False)
    assert got[("column_type", "sentiment_score")] == (0, True)
    rng = quality.check_value_range(df).collect()[0]
    assert (rng.failed_count, rng.passed) == (2, False)
    nulls = {r.column: r.failed_count for r in quality.check_not_null(df).collect()}
    assert nulls == {"published_ts": 1, "clean_headline": 1, "language": 2}
    req = {r.column: r.failed_count for r in quality.check_required_columns(df, ["language", "Language"]).collect()}
    assert req == {"language": 0, "Language": 1}
    suite = quality.quality_suite(df)
    assert not suite.passed and suite.rows.count() == 7 + 4 + 1 + 4


def test_estimates_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = parse_articles(runs.table(spark, folder, "news_items"))
    exact = {(r.year, r.month): r.n for r in raw.groupBy("year", "month").agg(F.count_distinct("url").alias("n")).collect()}
    for r in stats.approx_distinct_urls(raw).collect():
        assert abs(r.approx_urls - exact[(r.year, r.month)]) <= 0.02 * exact[(r.year, r.month)]
    cleaned = clean_articles(raw)
    quarter = [F.year("published_ts").alias("year"), F.quarter("published_ts").alias("quarter"), "language"]
    outlets = {(r.year, r.quarter, r.language): r.n for r in cleaned.groupBy(*quarter).agg(F.count_distinct("source_name").alias("n")).collect()}
    for r in stats.approx_distinct_sources(cleaned).collect():
        exact_outlets = outlets[r.year, r.quarter, r.language]
        assert abs(r.approx_sources - exact_outlets) <= 0.05 * exact_outlets
    lengths = {}
    for r in cleaned.select("language", F.char_length("clean_headline").alias("n")).collect():
        lengths.setdefault(r.language, []).append(r.n)
    for r in stats.headline_length_quantiles(cleaned).collect():
        values = sorted(lengths[r.language])
        n = len(values)
        for q, v in ((0.5, r.p50_length), (0.95, r.p95_length)):
            target = -(-int(q * n * 1000) // 1000)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - max(1, target)) for k in ranks) <= max(1, -(-n // 100))


def test_tone_scores_are_bounded_and_consistent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cleaned = clean_articles(parse_articles(runs.table(spark, folder, "news_items")))
    trained = train_and_score(cleaned, runs.table(spark, folder, "headline_labels"))
    rows = trained.rows
    assert rows.count() == cleaned.count()
    bounds = rows.agg(F.min("sentiment_score"), F.max("sentiment_score"),
                      F.count_if(F.col("sentiment_score").isNull())).collect()[0]
    assert -1.0 <= bounds[0] and bounds[1] <= 1.0 and bounds[2] == 0
    per_headline = rows.groupBy("clean_headline").agg(F.count_distinct("sentiment_score").alias("k"))
    assert per_headline.where(F.col("k") > 1).count() == 0
    assert trained.held_out_urls > 0 and 0.0 <= trained.held_out_accuracy <= 1.0


def test_learned_tone_matches_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    cleaned = clean_articles(parse_articles(runs.table(spark, folder, "news_items"))).select("url", "clean_headline")
    labels = runs.table(spark, folder, "headline_labels")
    scores = [train_and_score(cleaned, labels, seed=seed).held_out_accuracy for seed in (1, 2, 3)]
    assert sum(scores) / len(scores) >= 0.6


def test_serving_quarter_replace_leaves_others(spark, small):
    table = runs.serving_quarter_replaced(spark, small)
    stamps = {(r.year, r.quarter): r.created_at for r in table.select("year", "quarter", "created_at").distinct().collect()}
    others = {v for k, v in stamps.items() if k != (2019, 4)}
    assert len(others) == 1 and stamps[(2019, 4)] > next(iter(others))
    plain = runs.serving_table(spark, small)
    cols = ["year", "quarter", "category", "article_count", "avg_sentiment"]
    assert bag(table, cols) == bag(plain, cols)
