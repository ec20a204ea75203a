"""Rising words against a direct count, and feeds of different shapes in one zone."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tidings.functions.timestamps import parse_epoch_seconds, parse_published
from tidings.operators.trends import quarter_changes, rising_words
from tidings.plans import runs
from tidings.plans.feeds import Feed, curate_feeds
from tidings.sources import zones


def _expected(rows, top):
    urls, words = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for url, language, at, headline in rows:
        urls[at, language].add(url)
        for word in headline.split(" "):
            words[at, language][word].add(url)
    out = []
    for (at, language), own in urls.items():
        before = urls.get((at - 1, language))
        if not before:
            continue
        share = lambda when, word, every: Fraction(len(words[when, language][word]), len(every)) if word in words[when, language] else Fraction(0)
        rises = [(share(at - 1, w, before) - share(at, w, own), w) for w in list(words[at, language])]
        for rank, (_, word) in enumerate(sorted(r for r in rises if r[0] < 0)[:top], 1):
            out.append((2019 + at // 12, at % 12 + 1, language, rank, word, len(words[at, language][word]), float(share(at, word, own)),
                        float(share(at - 1, word, before))))
    return sorted(out, key=repr)


def test_rising_words(spark):
    # Made-up headlines; the months of "fr" have gaps, and 9 and 10 lie in different years.
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(150)}", rng.choice(["en", "EN", None, "fr"]), rng.choice([9, 10, 11, 12, 13, 20]),
             " ".join(rng.choice(["é", "z", "Z", "𝒳", "￮", "ab", f"w{rng.randrange(9)}"]) for _ in range(rng.randrange(1, 5)))) for _ in range(700)]
    rows = [r for r in rows if r[1] != "fr" or r[2] % 2]
    df = spark.createDataFrame(rows + rows[:100], "url string, language string, at int, clean_headline string").withColumn(
        "published_ts", F.expr("make_timestamp(2019 + at div 12, at % 12 + 1, 28, 23, 59, 59)"))
    got = sorted((tuple(r) for r in rising_words(df, top=4).collect()), key=repr)
    assert got == _expected(rows, 4)


def test_silent_outlets_have_one_row(spark):
    rows = [(2019, 4, "en", None, 4, 0.5), (2020, 1, "en", None, 6, None), (2019, 2, None, "B", 3, 0.0), (2020, 1, "en", "N", 1, 1.0)]
    df = spark.createDataFrame(rows, "year int, quarter int, language string, source_name string, article_count long, avg_sentiment double")
    assert sorted((tuple(r) for r in quarter_changes(df).collect()), key=repr) == sorted([
        (2019, 2, None, "B", 3, 0, None, 0.0, None), (2019, 3, None, "B", 0, 3, -1.0, None, 0.0), (2019, 4, "en", None, 4, 0, None, 0.5, None),
        (2020, 1, "en", None, 6, 4, 0.5, None, 0.5), (2020, 1, "en", "N", 1, 0, None, 1.0, None)], key=repr)
    assert quarter_changes(df.limit(0)).count() == 0


def test_feeds_of_different_shapes_meet_in_one_zone(spark, work):
    # Made-up records of three feeds.
    a = spark.createDataFrame([("2020-01-01", "Rain", None, "P"), ("2020-01-02", "Sun", "", "P"), ("?", "Ice", None, "P")],
                              "published_at string, title string, en_title string, source_name string").withColumn("language", F.lit("en"))
    b = spark.createDataFrame([(1580000000, "en", "Fog", "P"), (None, "en", "Dew", "P"), (1590000000, None, "!", "P")],
                              "at long, language string, title string, source string")
    c = spark.createDataFrame([("2020-03-01", "en", "x", "Hail", "P", 3)],
                              "publishedAt string, language string, title string, `en-title` string, `source-name` string, extra int")
    feeds = [Feed("a", a, parse_published(F.col("published_at"))), Feed("b", b, parse_epoch_seconds(F.col("at")), {"source": "source_name"}),
             Feed("c", c, parse_published(F.col("publishedAt")))]
    for _ in range(2):
        reports = curate_feeds(spark, feeds, f"{work}/raw", f"{work}/cleaned", f"{work}/curated")
        assert [(r.name, r.records, r.rejected) for r in reports] == [("a", 3, 1), ("b", 3, 1), ("c", 1, 0)]
        curated = zones.read_zone(spark, f"{work}/curated").select("year", "quarter", "language", "source_name", "article_count").collect()
        assert [tuple(r) for r in curated] == [(2020, 1, "en", "P", 3)]
    assert {r.clean_headline for r in zones.read_zone(spark, f"{work}/cleaned").collect()} == {"rain", "fog", "hail"}


def test_counts_over_all_feeds_are_sums_of_their_own(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = runs.feeds_curated(spark, folder)
    counts = lambda df: Counter({tuple(r)[:4]: r.article_count for r in df.select("year", "quarter", "language", "source_name", "article_count").collect()})
    every = counts(total)
    own = counts(runs.language_source_quarters(spark, folder)) + counts(runs.wire_quarters(spark, folder))
    assert all(every[k] >= n for k, n in own.items())
    assert sum(every.values()) > sum(own.values())
