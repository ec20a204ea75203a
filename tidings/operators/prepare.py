"""Row-level preparation of article records, each a ``DataFrame -> DataFrame`` transform.

All steps are narrow (no shuffle) and built from native expressions, so a chain of them
compiles into one whole-stage-codegen span after the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.periods import Month, month_key, optional_month
from tidings.functions.sentiment import Scorer, score_sentiment
from tidings.functions.text import choose_headline, normalize_headline
from tidings.functions.timestamps import parse_time_field, pick_time_column

# Feed spellings of article fields and the names the zones use.
FEED_RENAMES = {"en-title": "en_title", "source-name": "source_name", "source-id": "source_id"}


def with_published_ts(df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Add ``published_ts`` parsed from the time column (picked by rank when not given)."""
    name = time_column or pick_time_column(df.columns)
    return df.withColumn("published_ts", parse_time_field(df, name))


def drop_unparsed(df: DataFrame) -> DataFrame:
    """Keep rows whose ``published_ts`` could be read."""
    return df.where(F.col("published_ts").isNotNull())


def with_year_month(df: DataFrame, ts: str = "published_ts") -> DataFrame:
    """Add the UTC calendar ``year`` and ``month`` of the timestamp as integers."""
    return df.withColumns({"year": F.year(ts), "month": F.month(ts)})


def filter_month_range(df: DataFrame, start: str | Month | None = None,
                       end: str | Month | None = None) -> DataFrame:
    """Keep rows whose ``year * 100 + month`` lies in [start, end]; a missing bound is open.

    Bounds are whole months, so every moment of a bound month is kept. On a zone read
    through its root the predicate becomes a partition filter.
    """
    lo, hi = optional_month(start), optional_month(end)
    key = month_key(F.col("year"), F.col("month"))
    if lo is not None:
        df = df.where(key >= F.lit(lo.key))
    if hi is not None:
        df = df.where(key <= F.lit(hi.key))
    return df


def filter_month(df: DataFrame, month: str | Month) -> DataFrame:
    """Keep one UTC calendar month of ``published_ts``; null timestamps drop out."""
    m = optional_month(month)
    lo = F.make_timestamp(F.lit(m.year), F.lit(m.month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    nxt = m.next()
    hi = F.make_timestamp(F.lit(nxt.year), F.lit(nxt.month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    ts = F.col("published_ts")
    return df.where((ts >= lo) & (ts < hi))


def rename_feed_columns(df: DataFrame) -> DataFrame:
    """Rename hyphenated feed fields (``en-title``, ``source-name``, ``source-id``).

    Where a table has both spellings, the hyphenated one fills the gaps of the other.
    """
    for old, new in FEED_RENAMES.items():
        if old in df.columns and new in df.columns:
            df = df.withColumn(new, F.coalesce(F.col(new), F.col(f"`{old}`"))).drop(old)
        elif old in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def limit_sample(df: DataFrame, n: int | None) -> DataFrame:
    """Take any ``n`` rows; ``0`` or ``None`` means no limit. The sample is not random."""
    if not n:
        return df
    if n < 0:
        raise ValueError("sample size must not be negative")
    return df.limit(n)


def with_clean_headline(df: DataFrame, headline: str | None = None,
                        fallback: str = "title") -> DataFrame:
    """Add ``clean_headline``: the chosen headline normalised.

    By default the English title is preferred and the original title used only when the
    English one is null (an absent English title column counts as null). The English
    title is ``en_title``, or ``en-title`` as feeds spell it. A CSV-layout table passes
    its own headline column as ``headline``.
    """
    english = [F.col(f"`{c}`") for c in ("en_title", "en-title") if c in df.columns]
    if headline is not None:
        chosen = F.col(headline)
    elif english:
        chosen = choose_headline(F.coalesce(*english), F.col(fallback))
    else:
        chosen = F.col(fallback)
    return df.withColumn("clean_headline", normalize_headline(chosen))


def drop_empty_headlines(df: DataFrame) -> DataFrame:
    """Drop rows whose normalised headline is empty."""
    return df.where(F.col("clean_headline") != F.lit(""))


def clean_articles(df: DataFrame, scorer: Scorer | None = None, headline: str | None = None,
                   fallback: str = "title") -> DataFrame:
    """Normalise headlines, attach the sentiment score and drop empty headlines."""
    out = with_clean_headline(df, headline=headline, fallback=fallback)
    out = drop_empty_headlines(out)
    return score_sentiment(out, scorer)


def parse_articles(df: DataFrame, time_column: str | None = None, start=None, end=None) -> DataFrame:
    """Landing records to raw rows: parse the time, drop unreadable rows, add year and month."""
    out = with_year_month(drop_unparsed(with_published_ts(df, time_column)))
    if start is not None or end is not None:
        out = filter_month_range(out, start, end)
    return out


def with_quarter(df: DataFrame, ts: str = "published_ts") -> DataFrame:
    """Add the UTC calendar ``year`` and ``quarter`` of the timestamp as integers."""
    return df.withColumns({"year": F.year(ts), "quarter": F.quarter(ts)})
