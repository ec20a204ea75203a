"""A headline tone scorer learned from human labels with Spark ML.

Headlines are split on the spaces left by normalisation and hashed into a fixed-size
bag of words; a multinomial logistic regression learns negative, neutral and positive
tone. Training and scoring are distributed Spark ML stages; the model is a fixed-size
coefficient matrix, whatever the number of articles.

The score lies in [-1, 1] and its tone (below -1/3 negative, above 1/3 positive, else
neutral) is always the class the model finds most likely: a positive or negative
prediction maps to ``sign * (1/3 + 2/3 * confidence)``, a neutral one to
``(p_positive - p_negative) / 3``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.operators.audits import resolved_labels

NUM_FEATURES = 1 << 16


def tone_of(score: Column) -> Column:
    """-1, 0 or 1 for a score: below -1/3 negative, above 1/3 positive, else neutral."""
    third = F.lit(1.0 / 3.0)
    return F.when(score < -third, F.lit(-1)).when(score > third, F.lit(1)).otherwise(F.lit(0))


def held_out(url: Column, fraction: float = 0.2, seed: int = 17) -> Column:
    """Pseudo-random, reproducible hold-out of about ``fraction`` of urls (by url hash)."""
    buckets = 10_000
    return F.pmod(F.xxhash64(F.lit(seed), url), F.lit(buckets)) < F.lit(int(fraction * buckets))


@dataclass
class ToneModel:
    """A fitted tone scorer."""

    pipeline: PipelineModel
    headline: str = "clean_headline"

    def score(self, df: DataFrame) -> DataFrame:
        """Add a float ``sentiment_score`` in [-1, 1] computed from the headline only."""
        scored = self.pipeline.transform(df.withColumn("_text", F.col(self.headline)))
        p = vector_to_array(F.col("_probability"))
        neg, neu, pos = p[0], p[1], p[2]
        conf = F.greatest(neg, neu, pos)
        value = (F.when(pos == conf, F.lit(1.0 / 3.0) + F.lit(2.0 / 3.0) * pos)
                 .when(neg == conf, -(F.lit(1.0 / 3.0) + F.lit(2.0 / 3.0) * neg))
                 .otherwise((pos - neg) / F.lit(3.0)))
        bounded = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), value))
        return (scored.withColumn("sentiment_score", bounded.cast("float"))
                .drop("_text", "_tokens", "_features", "_raw", "_probability", "_prediction"))


def labelled_headlines(cleaned: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct (url, headline, label) pairs of cleaned rows whose url has a label."""
    resolved = resolved_labels(labels).select("url", F.col("majority_label").alias("label"))
    return cleaned.select("url", "clean_headline").join(resolved, "url").distinct()


def train_tone_model(training: DataFrame, reg: float = 0.01, max_iter: int = 50) -> ToneModel:
    """Fit the scorer on rows with ``clean_headline`` and ``label`` (-1, 0 or 1)."""
    data = training.select(F.col("clean_headline").alias("_text"),
                           (F.col("label") + 1).cast("double").alias("_label"))
    stages = [
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=" ", toLowercase=False),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                           regParam=reg, standardization=False, elasticNetParam=0.0, maxIter=max_iter,
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_prediction"),
    ]
    return ToneModel(Pipeline(stages=stages).fit(data))


@dataclass
class TrainedScores:
    """Scored cleaned rows, with the hold-out flag, and the held-out tone accuracy."""

    rows: DataFrame
    held_out_accuracy: float | None
    held_out_urls: int


def train_and_score(cleaned: DataFrame, labels: DataFrame, fraction: float = 0.2,
                    seed: int = 17) -> TrainedScores:
    """Train on labelled urls outside the hold-out, score every cleaned row.

    Returns the rows (url, clean_headline, sentiment_score, held_out) and the share of
    held-out urls whose tone (of their mean score) matches their resolved label.
    """
    pairs = labelled_headlines(cleaned, labels).withColumn("held_out", held_out(F.col("url"), fraction, seed))
    model = train_tone_model(pairs.where(~F.col("held_out")))
    labelled_urls = pairs.select("url", "label", "held_out").distinct()
    scored = model.score(cleaned)
    rows = (scored.join(labelled_urls.select("url", "held_out"), "url", "left")
            .withColumn("held_out", F.coalesce(F.col("held_out"), F.lit(False))))
    check = (model.score(pairs.where(F.col("held_out")))
             .groupBy("url", "label").agg(F.avg("sentiment_score").alias("s"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg((tone_of(F.col("s")) == F.col("label")).cast("double")).alias("acc"))
             .collect()[0])
    return TrainedScores(rows, check["acc"], int(check["n"]))
