"""Monthly counts with a lateness limit measured from earlier landing batches.

A landing batch is the set of records sharing one landing time. The watermark of a batch
is the greatest publication time of all earlier batches minus the allowed lateness; a
record published before its batch's watermark is dropped as too late and counted
apart. The first batch has no watermark, nor have records without a landing time.

Spark's built-in watermark drops late rows silently and moves only between
micro-batches, whatever landing times a micro-batch holds. Here the rule follows landing
times exactly, and the dropped rows are reported, so the job keeps its own watermark:
each micro-batch writes its counts and the greatest publication time of each of its
landing times under the checkpoint, keyed by batch id. Re-running a batch after a failure
rewrites the same files, so each batch counts exactly once. A landing time may be spread
over any number of files and micro-batches: only strictly earlier ones set its watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.prepare import with_published_ts, with_year_month
from tidings.sources import fs

COUNT_SCHEMA = "year int, month int, row_count bigint, dropped_count bigint"


def landing_marks(rows: DataFrame, landed: str = "landed_at") -> DataFrame:
    """The greatest publication time of each landing time: (landed, batch_max)."""
    return (rows.where(F.col(landed).isNotNull()).groupBy(landed)
            .agg(F.max("published_ts").alias("batch_max")))


def judge_lateness(rows: DataFrame, marks: DataFrame, lateness_days: int = 30,
                   landed: str = "landed_at") -> DataFrame:
    """Mark each parsed row ``on_time`` against the watermark of its landing batch.

    ``marks`` holds :func:`landing_marks` of these rows and of all that landed before,
    possibly several for one landing time. The running maximum works on one row per
    landing time, never on the articles.
    """
    earlier = Window.orderBy(landed).rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.max("batch_max").over(earlier) - F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    watermarks = (marks.groupBy(landed).agg(F.max("batch_max").alias("batch_max"))
                  .select(landed, watermark.alias("watermark")))
    on_time = F.col("watermark").isNull() | (F.col("published_ts") >= F.col("watermark"))
    return rows.join(watermarks, landed, "left").withColumn("on_time", on_time)


def count_by_month(judged: DataFrame) -> DataFrame:
    """Counted and dropped rows per publication month."""
    return judged.groupBy("year", "month").agg(
        F.count_if(F.col("on_time")).alias("row_count"),
        F.count_if(~F.col("on_time")).alias("dropped_count"))


def month_counts_with_lateness(parsed: DataFrame, lateness_days: int = 30) -> DataFrame:
    """The whole-table form of the rule: the same counts a stream of landing batches gives."""
    kept = with_year_month(parsed.where(F.col("published_ts").isNotNull()))
    return count_by_month(judge_lateness(kept, landing_marks(kept), lateness_days))


class LatenessCounter:
    """``foreachBatch`` handler that applies the lateness rule and stores its state.

    State lives under ``state_root``: ``marks/batch=N`` holds the greatest publication
    time of each landing time in the batch, and ``counts/batch=N`` the batch's counts per
    month. Both are overwritten when a batch is replayed. The marks are stored before they
    are joined to the articles, so Spark knows their size and broadcasts them only while
    they are small.
    """

    def __init__(self, state_root: str, lateness_days: int = 30, time_column: str = "published_at"):
        self.state_root = state_root.rstrip("/")
        self.lateness_days = lateness_days
        self.time_column = time_column

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = with_published_ts(batch, self.time_column)
        kept = with_year_month(parsed.where(F.col("published_ts").isNotNull()))
        marks = f"{self.state_root}/marks"
        landing_marks(kept).coalesce(1).write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")
        known = spark.read.parquet(marks).where(F.col("batch") <= batch_id).drop("batch")
        count_by_month(judge_lateness(kept, known, self.lateness_days)).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.state_root}/counts/batch={batch_id}")

    def result(self, spark: SparkSession) -> DataFrame:
        """Counted and dropped rows per month over every batch so far."""
        counts = f"{self.state_root}/counts"
        if not fs.exists(spark, counts):
            return spark.createDataFrame([], COUNT_SCHEMA)
        return (spark.read.parquet(counts).groupBy("year", "month")
                .agg(F.sum("row_count").cast("long").alias("row_count"),
                     F.sum("dropped_count").cast("long").alias("dropped_count")))


def start_month_counts(records: DataFrame, counter: LatenessCounter, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Run the lateness counter over a landing stream."""
    writer = records.writeStream.foreachBatch(counter).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
