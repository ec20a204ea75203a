"""Landing readers: whole-file JSON, JSON Lines with a quarantine, and CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings.functions.timestamps import parse_published

# Column layout of CSV landing files; every column is text.
CSV_COLUMNS = ("id", "title", "headline", "source", "language", "published_at",
               "collected_at", "url", "category")


def read_json_files(spark: SparkSession, paths, schema: T.StructType | str | None = None) -> DataFrame:
    """Read whole-file JSON landing files: each file is one array of records or one object.

    A supplied schema replaces inference (which costs a full extra pass over the input).
    Whole-file JSON cannot be split, so each file is read by one task; prefer JSON Lines
    for large landing files.
    """
    reader = spark.read.option("multiLine", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_json_lines(spark: SparkSession, paths, schema: T.StructType | str | None = None) -> DataFrame:
    """Read JSON Lines landing files, one record per line, splittable across tasks."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_csv_text(spark: SparkSession, paths) -> DataFrame:
    """Read CSV landing files with a header; every column stays text.

    Quoted fields may hold commas, quotes and line breaks. An unquoted empty field is
    null and a quoted empty field (``""``) is the empty string: the reader's null marker
    is a control character that text fields do not hold, so only unquoted empties map
    to it.
    """
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').option("inferSchema", False)
            .option("nullValue", "\u0001").option("emptyValue", "").csv(paths))


# Schema of landing records inside JSON Lines text, under the feed's keys.
FEED_RECORD_SCHEMA = T.StructType([
    T.StructField("publishedAt", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("en-title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("en_description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("source-name", T.StringType()),
    T.StructField("source-id", T.StringType()),
    T.StructField("source", T.StructType([T.StructField("id", T.StringType()),
                                          T.StructField("name", T.StringType())])),
    T.StructField("author", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("collected_at", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("paywalled", T.BooleanType()),
])


def parse_json_lines(lines: DataFrame, text: str = "line", schema: T.StructType = FEED_RECORD_SCHEMA,
                     time_column: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw JSON Lines text into parsed records and a quarantine of bad lines.

    A line is accepted when it is exactly one JSON object, white space around it aside. Other
    lines are quarantined with a reason, never dropped silently: ``empty``, ``array``,
    ``not_object`` (another JSON value), ``trailing_text`` (something follows the first value)
    or ``malformed`` (truncated, for instance). With ``time_column`` records whose publication
    time can't be read are quarantined too, as ``unreadable_time``. Nested ``source {id, name}``
    fills ``source-name`` and ``source-id`` when those keys are absent or null. Returns
    ``(records, quarantine)``; both keep the other columns of ``lines``.
    """
    value = F.try_parse_json(F.col(text))
    # As the only element of an array, a line can't hide a second value behind its first.
    alone = F.size(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]"))), "$", "array<variant>")) == 1
    kind = F.schema_of_variant(value)
    reason = (F.when(F.coalesce(F.regexp_replace(text, r"\s+", ""), F.lit("")) == "", F.lit("empty"))
              .when(kind.isNull(), F.lit("malformed"))
              .when(~F.coalesce(alone, F.lit(False)), F.lit("trailing_text"))
              .when(kind.startswith("ARRAY"), F.lit("array"))
              .when(~kind.startswith("OBJECT"), F.lit("not_object")))
    if time_column is not None:
        reason = F.coalesce(reason, F.when(parse_published(F.col(f"_rec.`{time_column}`")).isNull(), F.lit("unreadable_time")))
    staged = lines.withColumn("_rec", F.from_json(F.col(text), schema)).withColumn("reason", reason)
    others = [F.col(f"`{c}`") for c in lines.columns if c != text]
    nested = {"source-name": "name", "source-id": "id"}
    fields = [F.col(f"_rec.`{f.name}`").alias(f.name) for f in schema.fields if f.name not in (*nested, "source")]
    outlet = [F.coalesce(F.col(f"_rec.`{c}`"), F.col(f"_rec.source.{part}")).alias(c) for c, part in nested.items()]
    records = staged.where(F.col("reason").isNull()).select(*others, *fields, *outlet)
    return records, staged.where(F.col("reason").isNotNull()).select(*[F.col(f"`{c}`") for c in lines.columns], "reason")
