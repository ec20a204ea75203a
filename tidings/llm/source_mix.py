"""Mixing of sources to target weights, by Pareto order sampling.

Each source gets a target number of words from its weight. A target that is twice the words of
its source means two copies of everything; one and a half times means a whole copy of every
document, and half of the documents once more. Those are drawn by order sampling: each document
draws random odds and divides them by its own odds of being taken, and the smallest quotients
win. A source's draw ends where its words come nearest to the target, so the mix has a fixed
size, and documents may still differ in their chances.

Order within a source is found in two steps. Words are first summed in 4096 equal ranges of the
quotient; only documents in the range where the target falls are then sorted. So no source is
sorted whole, however many of the documents it holds.

The draw depends on a document's id, text and the seed alone, so reruns agree.

Defined cases: a null text has no words, and documents without words take none; documents
without a source form a source of their own, last in order; repeated rows are documents like
others and may share a draw; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidings.llm.tables import stored

RANGES = 4096
_EARLIER = (W.unboundedPreceding, -1)


def count_words(text: Column) -> Column:
    """Number of stretches without blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to rows of (source, source_size).

    Sources take the weights in turn, in code-point order, null last. Together the targets are
    ``share`` times all words, each in proportion to its weight; what a source can't give
    within ``most`` copies goes to the others. Works on one row for each source.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limits in this order as the level, words for each unit of weight, rises.
    order = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = lambda c: F.coalesce(F.sum(c).over(order.rowsBetween(*_EARLIER)), F.lit(0.0))
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before("limit")) / (
        F.sum("weight").over(everything) - before("weight"))
    rows = rows.withColumn("level", level)
    target = F.least("limit", F.max("level").over(everything) * F.col("weight"))
    return rows.withColumn("target", target).drop("weight", "limit", "level")


def _draw_order(draws: DataFrame) -> DataFrame:
    """Add whole copies, the words still missing from the source's target, and the place in its draw, from 0 to 1."""
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = draws.withColumn("whole", F.floor(copies)).withColumn("part", copies - F.col("whole"))
    lean = F.when(F.col("spread") > 0, (F.col("preference") - F.col("middle")) / F.col("spread")).otherwise(F.lit(0.0))
    chance = F.col("part") + F.least(F.col("part"), 1 - F.col("part")) * lean / 2
    against, luck = F.col("draw") * (1 - chance), (1 - F.col("draw")) * chance  # their quotient orders the draw
    return (rows.withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("place", against / (against + luck))
            .withColumn("range", F.least(F.floor(F.col("place") * RANGES), F.lit(RANGES - 1))))


def mix_sources(documents: DataFrame, *, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                prefer_long: bool = True, seed: int = 0) -> DataFrame:
    """Return per document: its id, source, size in words, source_size, target of its source, and words taken.

    See :func:`source_targets` for ``weights``, ``share`` and ``most``. With ``prefer_long``
    longer documents are likelier drawn for the part of the target that isn't whole copies: up
    to half as likely again as the average one, and the shortest half as likely.
    """
    size = count_words(F.col(text))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) + 0.5) / float(1 << 53)
    preference = F.round(F.log2(F.col("size") + 1) * 1000).cast("long") if prefer_long else F.lit(0).cast("long")
    sizes = stored(documents.select(F.col(doc_id).alias("doc"), F.col(source).alias("source"), size.alias("size"),
                                    draw.alias("draw")).withColumn("preference", preference), "sizes")
    middle = F.sum(F.col("size") * F.col("preference")) / F.sum("size")
    sources = sizes.where("size > 0").groupBy("source").agg(
        F.sum("size").alias("source_size"), middle.alias("middle"),
        F.greatest(F.max("preference") - middle, middle - F.min("preference")).alias("spread"))
    empty = sizes.groupBy("source").agg(F.count("*").alias("rows")).drop("rows")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sources = (empty.join(sources, same(empty, sources), "left").select(empty["source"], "source_size", "middle", "spread")
               .fillna(0, ["source_size", "middle", "spread"]))
    targets = stored(source_targets(sources, weights, share, most), "targets")
    drawn = _draw_order(sizes.join(targets, same(sizes, targets)).drop(targets["source"]))

    sums = drawn.groupBy("source", "range", "missing").agg(F.sum("size").alias("words"))
    until = F.sum("words").over(W.partitionBy("source").orderBy("range"))
    borders = stored(sums.withColumn("until", until).withColumn("before", F.col("until") - F.col("words"))
                     .where("before < missing and missing <= until")
                     .select("source", F.col("range").alias("border"), "before"), "borders")
    drawn = drawn.join(borders, same(drawn, borders), "left").drop(borders["source"]).withColumn(
        "border", F.coalesce("border", F.lit(-1)))

    running = F.col("before") + F.sum("size").over(W.partitionBy("source").orderBy("place", "doc", "size")
                                                   .rowsBetween(W.unboundedPreceding, 0))
    # Taking a document brings the words nearer to the target if its middle lies before the target.
    nearer = running - F.col("size") / 2 <= F.col("missing")
    clear = drawn.where("range != border").withColumn("again", F.col("range") < F.col("border"))
    close = drawn.where("range = border").withColumn("again", nearer)
    taken = F.col("size") * (F.col("whole") + F.col("again").cast("long"))
    return clear.unionByName(close).select(F.col("doc").alias(doc_id), F.col("source").alias(source), "size", "source_size",
                                           "target", taken.cast("long").alias("taken"))
