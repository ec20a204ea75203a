"""What changed from one period to the next: headline words, and outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def rising_words(cleaned: DataFrame, top: int = 20) -> DataFrame:
    """Per month and language: the words whose share of articles rose most since the month before.

    An article is a url and counts once for a word, however often it was collected. Shares are
    of all the language's articles of the month. Months that follow one without any are left
    out, since nothing can be compared. Two shares of the same pair of months differ by a
    fraction with the same denominator, so whole numbers decide their order; ties go to the
    word that comes first by code point.
    """
    month = (F.year("published_ts") * 12 + F.month("published_ts") - 1).alias("at")
    rows = cleaned.select("url", "language", month, F.array_distinct(F.split("clean_headline", " ")).alias("words"))
    totals = _distinct_articles(rows, [])
    counts = _distinct_articles(rows.withColumn("word", F.explode("words")).where("word != ''"), ["word"])
    pairs = _with_month_before(totals, []).where("articles > 0 and before > 0").withColumnsRenamed({"articles": "all", "before": "all_before"})
    words = _with_month_before(counts, ["word"]).where("articles > 0")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    rise = whole("articles") * whole("all_before") - whole("before") * whole("all")
    same = (words["at"] == pairs["at"]) & words["language"].eqNullSafe(pairs["language"])
    risen = words.join(pairs, same).drop(pairs["at"], pairs["language"]).withColumn("rise", rise).where("rise > 0")
    rank = F.row_number().over(W.partitionBy("at", "language").orderBy(F.desc("rise"), "word"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.expr("at div 12").cast("int").alias("year"), F.expr("at % 12 + 1").cast("int").alias("month"), "language", "rank", "word",
        "articles", (F.col("articles") / F.col("all")).alias("share"), (F.col("before") / F.col("all_before")).alias("previous_share"))


def _distinct_articles(rows: DataFrame, by: list[str]) -> DataFrame:
    """Different urls per month, language and further columns; repeats go before the count."""
    keys = ["at", "language", *by]
    return rows.select(*keys, "url").distinct().groupBy(*keys).agg(F.count("*").alias("articles"))


def _with_month_before(counts: DataFrame, by: list[str]) -> DataFrame:
    """Each count beside that of the month before; 0 where there is none.

    Every count is put in its own month and in the next, and the two are added up: no join,
    and null languages meet like any other.
    """
    own = counts.withColumn("before", F.lit(0).cast("long"))
    later = counts.withColumn("at", F.col("at") + 1).withColumn("before", F.col("articles")).withColumn("articles", F.lit(0).cast("long"))
    return own.unionByName(later).groupBy("at", "language", *by).agg(F.sum("articles").alias("articles"), F.sum("before").alias("before"))


def quarter_changes(curated: DataFrame) -> DataFrame:
    """Each outlet's quarter beside the one before, up to the latest quarter that has any articles.

    An outlet that fell silent has one row with no articles, in the first silent quarter.
    Growth is null for an outlet that had no articles the quarter before.
    """
    at = F.col("year") * 4 + F.col("quarter") - 1
    latest = curated.agg(F.max(at)).first()[0]
    rows = curated.select("language", "source_name", F.explode(F.array(F.lit(0), F.lit(1))).alias("late"), at.alias("own"), "article_count", "avg_sentiment")
    pick = lambda late, column: F.max(F.when(F.col("late") == late, F.col(column)))
    count = lambda late: F.coalesce(pick(late, "article_count"), F.lit(0)).cast("long")
    pairs = (rows.withColumn("at", F.col("own") + F.col("late")).where(F.col("at") <= F.lit(latest))
             .groupBy("at", "language", "source_name")
             .agg(count(0).alias("article_count"), count(1).alias("previous_count"), pick(0, "avg_sentiment").alias("avg_sentiment"),
                  pick(1, "avg_sentiment").alias("previous_sentiment")))
    growth = F.when(F.col("previous_count") > 0, F.col("article_count") / F.col("previous_count") - 1)
    return pairs.select(F.expr("at div 4").cast("int").alias("year"), F.expr("at % 4 + 1").cast("int").alias("quarter"), "language",
                        "source_name", "article_count", "previous_count", growth.alias("growth"), "avg_sentiment", "previous_sentiment")
