"""The command line, store settings, envelopes, and scorers of the caller's own."""

import json

from pyspark.sql import functions as F

from tidings.__main__ import main
from tidings.plans import batch
from tidings.plans.ingest import ingest_json
from tidings.sources import sinks, zones
from tidings.sources.object_store import apply_object_store, object_store_settings

# Made-up landing records, one a line.
LINES = [{"url": "a", "published_at": "2020-01-05", "title": "Rain", "en_title": None, "language": "en", "source_name": "Post", "collected_at": "1", "landed_at": "1"},
         {"url": "a", "published_at": "2020-01-06", "title": "Sun", "en_title": None, "language": "en", "source_name": None, "collected_at": "2", "landed_at": "1"}]
SCHEMA = ", ".join(f"{name} string" for name in LINES[0])


def test_store_settings_reach_the_file_system(spark):
    # The names and keys are made up.
    settings = object_store_settings("http://store.example:9000", "me", "hidden")
    apply_object_store(spark, settings)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert {k: conf.get(k) for k in settings} == {"fs.s3a.path.style.access": "true", "fs.s3a.endpoint": "http://store.example:9000",
                                                 "fs.s3a.access.key": "me", "fs.s3a.secret.key": "hidden"}


def test_envelope_of_a_quarter(spark):
    rows = [(2020, 1, "fr", "B", 2, None), (2020, 1, None, "A", 1, 0.5), (2020, 2, "en", None, 3, 0.0)]
    curated = spark.createDataFrame(rows, "year int, quarter int, language string, source_name string, article_count long, avg_sentiment double")
    got = {r.quarter: json.loads(r.json) for r in sinks.quarter_envelope(curated).collect()}
    entry = lambda *values: dict(zip(("language", "source_name", "article_count", "avg_sentiment"), values))
    assert got == {1: {"year": 2020, "quarter": 1, "count": 2, "data": [entry(None, "A", 1, 0.5), entry("fr", "B", 2, None)]},
                   2: {"year": 2020, "quarter": 2, "count": 1, "data": [entry("en", None, 3, 0.0)]}}


def test_own_scorer_reaches_the_curated_quarter(spark, work):
    ingest_json(spark, spark.createDataFrame(LINES, SCHEMA), f"{work}/raw")
    score = lambda text: F.when(text == "rain", -0.5).otherwise(1.0)
    batch.clean_month(spark, f"{work}/raw", f"{work}/cleaned", "2020-01", scorer=score)
    batch.aggregate_quarter(spark, f"{work}/cleaned", f"{work}/curated", "2020-01")
    got = {r.source_name: r.avg_sentiment for r in zones.lookup_quarter(spark, f"{work}/curated", 2020, 1).collect()}
    assert got == {"Post": -0.5, None: 1.0}
