"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def in_training_part(doc_id: str | Column) -> Column:
    """Whether a row may be learned from; one in five, by a checksum of the id, is held out."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 != 0


def labelled_texts(texts: DataFrame, labels: DataFrame, per_label: int, longest: int) -> tuple[list[str], list]:
    """Texts and labels of at most ``per_label`` rows a label, in hash order of their ids.

    ``texts`` has (id, text), ``labels`` has (id, label). Only whole texts of at most
    ``longest`` characters are learned from. The result is bounded, so it fits the driver.

    The first rows of a label lie below a hash that its count of rows tells, with room to spare.
    So only a few times ``per_label`` rows are sorted, however many a label has.
    """
    known = labels.dropna().withColumn("hash", F.xxhash64("id"))
    counts = known.groupBy("label").agg(F.count("*").alias("rows"))
    below = (F.lit(2.0**64) * F.least(F.lit(1.0), F.lit(2.0 * per_label + 100) / F.col("rows")) - 2.0**63)
    near = known.join(counts, "label").where(F.col("hash").cast("double") <= below)
    order = W.partitionBy("label").orderBy("hash", "id")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("id", "label")
    rows = texts.where(F.char_length("text") <= longest).join(F.broadcast(chosen), "id").select("id", "text", "label")
    rows = sorted(rows.collect(), key=lambda r: (r["id"], r["text"], str(r["label"])))
    return [r["text"] for r in rows], [r["label"] for r in rows]
