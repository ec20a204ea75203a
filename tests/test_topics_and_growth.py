"""Topics recovered from headlines whose topics are known, and growth figures from stored summaries."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidings.operators.topic_model import TopicModel
from tidings.operators.topics import learn_topics, topic_coverage
from tidings.plans import runs
from tidings.plans.growth import collection_growth, months_landed, summarise_landings
from tidings.sources import fs

# Made-up vocabularies, one for each topic.
SUBJECTS = [["goal", "match", "coach", "league", "striker", "stadium", "season"], ["bank", "shares", "profit", "market", "trade", "prices", "budget"],
            ["storm", "flood", "rain", "wind", "snow", "heat", "clouds"]]


def _headlines(spark):
    rng = random.Random(4)
    rows = []
    for i in range(1500):
        quarter, language = 1 + i % 2, ["en", None][i // 2 % 2]
        # Readers of "en" get only sport in the first quarter and only markets in the second.
        subject = quarter - 1 if language else rng.randrange(3)
        rows.append((f"2020-0{3 * quarter}-01", language, " ".join(rng.choices(SUBJECTS[subject], k=6) + ["says"])))
    return spark.createDataFrame(rows + [("2020-03-02", "en", "xx yy")], "at string, language string, clean_headline string").withColumn(
        "published_ts", F.to_timestamp("at"))


def test_known_topics_are_recovered(spark):
    rows = _headlines(spark)
    topics = learn_topics(rows, topics=3, most_common=0.5, shown=7)
    assert sorted(map(sorted, topics.words)) == sorted(map(sorted, SUBJECTS))
    named = {" ".join(w): next(i for i, s in enumerate(SUBJECTS) if w[0] in s) for w in topics.words}
    got = {(r.quarter, r.language, named[r.top_words]): (r.share, r.previous_share) for r in topic_coverage(rows, topics).collect()}
    assert got[1, "en", 0][0] > 0.9 and got[2, "en", 1][0] > 0.9 and got[2, "en", 0][1] > 0.9 and got[1, "en", 0][1] is None
    assert all(0.2 < got[q, None, s][0] < 0.5 for q in (1, 2) for s in range(3))
    for quarter, language in {k[:2] for k in got}:
        assert abs(sum(v[0] for k, v in got.items() if k[:2] == (quarter, language)) - 1) < 1e-9


def test_texts_fitted_together_get_their_own_mixture(spark):
    rng, numbers = random.Random(5), np.random.default_rng(5)
    words = [f"w{i}" for i in range(50)]
    model = TopicModel(words, numbers.gamma(0.3, 20, (50, 4)) + 0.05, np.array([0.1, 0.2, 0.1, 0.3]))
    texts = [rng.choices([*words, "unknown"], k=rng.choice([1, 2, 3, 7, 300])) for _ in range(200)] + [[], ["unknown"], None]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, words array<string>").coalesce(1)
    got = {r.id: r.mixture for r in model.with_mixture(rows).collect()}
    # A topic expects exp(E[log]) of each word; sums of 1/(x+i) and a series give digamma.
    digamma = lambda x: np.log(x + 99.5) - sum(1 / (x + i) for i in range(100)) + 1 / (24 * (x + 99.5) ** 2)
    likely = np.exp(digamma(model.weights) - digamma(model.weights.sum(axis=0)))
    for i, text in enumerate(texts):
        known = [words.index(w) for w in text or [] if w != "unknown"]
        weights, before = np.ones(4), np.zeros(4)
        while known and np.abs(weights - before).mean() > 1e-6:
            before, share = weights, np.exp(digamma(weights))
            weights = model.prior + share * (likely[known] / (likely[known] @ share)[:, None]).sum(axis=0)
        assert np.allclose(got[i], weights / weights.sum() if known else 0, atol=0.02), (i, got[i], weights)


def test_growth_from_summaries(spark, data_dir, work):
    articles = runs.table(spark, f"{data_dir}/sf0.01", "news_items")
    summarise_landings(spark, months_landed(articles, 0, 201906), work)
    early = collection_growth(spark, work).collect()
    kept = fs.file_names(spark, f"{work}/year=2019/month=05")
    summarise_landings(spark, months_landed(articles, 201907, 999912), work)
    assert fs.file_names(spark, f"{work}/year=2019/month=05") == kept
    got = {(r.year, r.quarter): r for r in collection_growth(spark, work).collect()}
    assert all(got[r.year, r.quarter] == r for r in early) and len(got) > len(early) > 4
    rows = articles.select(F.year("landed_at").alias("y"), F.quarter("landed_at").alias("q"), "url").collect()
    for (year, quarter), r in got.items():
        own = [x.url for x in rows if (x.y, x.q) == (year, quarter)]
        until = {x.url for x in rows if (x.y, x.q) <= (year, quarter)}
        assert r.row_count == len(own)
        assert abs(r.approx_urls / len(set(own)) - 1) < 0.02 and abs(r.approx_urls_to_date / len(until) - 1) < 0.02
