"""Topics of headlines, learned without labels, and how much each language writes about them.

A topic is a distribution over words; a headline is a mixture of topics. Both are learned by
latent Dirichlet allocation in passes over small random parts of the headlines, so training is
spread over the cluster and holds only the vocabulary's weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.prepare import with_quarter
from tidings.operators.topic_model import TopicModel, fit_topics, word_numbers
from tidings.session import new_work_dir


@dataclass
class Topics:
    """A fitted topic model and each topic's heaviest words, the heaviest first."""

    model: TopicModel
    words: list[list[str]]


def _with_words(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("words", F.filter(F.split("clean_headline", " "), lambda w: F.char_length(w) > 2))


def learn_topics(cleaned: DataFrame, topics: int = 10, vocabulary: int = 20_000, most_common: float = 0.2, passes: int = 40,
                 seed: int = 1, shown: int = 8) -> Topics:
    """Learn topics from different headlines, each counted once.

    Words of up to two letters don't count, nor do words of fewer than three headlines or of more
    than ``most_common`` of them, which tell topics apart as little.
    """
    headlines = _with_words(cleaned.select("clean_headline").distinct()).select("words")
    counter = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary, minDF=3, maxDF=most_common).fit(headlines)
    known = counter.vocabulary
    numbered = F.arrow_udf(lambda words: word_numbers(words, pa.array(known)), "array<int>")
    path = new_work_dir(cleaned.sparkSession, "headline-words")  # every pass reads them
    headlines.select(numbered("words").alias("words")).write.parquet(path)
    # Headlines are short, so each is taken to be about few topics. Early passes count most.
    model = fit_topics(cleaned.sparkSession.read.parquet(path), known, topics, passes, part=0.2, prior=0.1, word_prior=0.05, seed=seed)
    return Topics(model, model.heaviest(shown))


def topic_coverage(cleaned: DataFrame, topics: Topics) -> DataFrame:
    """Per quarter, language and topic: its heaviest words, the articles' share given to it, and that share the quarter before.

    Shares of all topics add up to 1. Headlines without a known word belong to no topic and
    are left out of the shares.
    """
    mixed = topics.model.with_mixture(_with_words(with_quarter(cleaned)))
    weights = F.array(*[F.sum(F.col("mixture")[i]) for i in range(len(topics.words))]).alias("weights")
    summed = mixed.groupBy("year", "quarter", "language").agg(weights)
    sums = summed.select("year", "quarter", "language", F.posexplode("weights").alias("topic", "articles")).where("articles > 0")
    # Each sum also stands in the next quarter, as the one before: null languages meet without a join.
    at = F.col("year") * 4 + F.col("quarter") - 1
    shifted = sums.select(F.explode(F.array(F.lit(0), F.lit(1))).alias("late"), at.alias("own"), "language", "topic", "articles")
    pick = lambda late: F.coalesce(F.sum(F.when(F.col("late") == late, F.col("articles"))), F.lit(0.0))
    keys = ["at", "language"]
    pairs = shifted.withColumn("at", F.col("own") + F.col("late")).groupBy(*keys, "topic").agg(pick(0).alias("articles"), pick(1).alias("before"))
    listed = F.collect_list(F.struct("topic", "articles", "before")).alias("topics")  # at most one for each topic
    totals = pairs.groupBy(*keys).agg(listed, F.sum("articles").alias("all"), F.sum("before").alias("all_before")).where(F.col("all") > 0)
    words = F.array(*[F.lit(" ".join(w)) for w in topics.words])
    previous = F.when(F.col("all_before") > 0, F.col("t.before") / F.col("all_before"))
    return totals.withColumn("t", F.explode("topics")).select(
        F.expr("at div 4").cast("int").alias("year"), F.expr("at % 4 + 1").cast("int").alias("quarter"), "language",
        F.col("t.topic").alias("topic"), words[F.col("t.topic")].alias("top_words"), (F.col("t.articles") / F.col("all")).alias("share"),
        previous.alias("previous_share"))
