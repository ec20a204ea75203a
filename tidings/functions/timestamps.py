"""Publication-time expressions.

Landing records carry their publication time as text in many forms, as epoch numbers,
or already typed. Every parser here returns a ``TimestampType`` column in UTC (the
session is pinned to UTC by :func:`tidings.session.use_utc`) and yields null rather
than failing on unreadable input, so one bad record never aborts a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names that may hold the publication time, best first. The first name that any
# column matches (ignoring case) serves the whole record set.
TIME_COLUMN_CANDIDATES = (
    "publishedAt",
    "published_at",
    "published",
    "pubDate",
    "publishedDate",
    "date",
    "timestamp",
    "collectedAt",
    "collected_at",
    "collected",
)

# Text forms tried in order on the whole text; the first that parses wins.
PUBLISHED_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
    "yyyy/MM/dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
)

# The one form CSV landing files must use.
ISO_Z_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Text that may fall back to the ISO 8601 reader: a date with two-digit parts, or its start,
# and after a whole date a time with an optional fraction and zone.
_ISO_8601 = (r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
             r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?)?)?\z")
# What the fixed patterns may see: they alone would take signed years and small letters.
_PLAIN_TIME = r"^[0-9]{4}[-/][0-9T:. +Z/-]+\z"
_ISO_Z_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Largest magnitude of epoch seconds that fits Spark's microsecond timestamps.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


class NoTimeColumnError(ValueError):
    """Raised when no column of a record set matches a time-field candidate."""


def pick_time_column(columns: Sequence[str], candidates: Sequence[str] = TIME_COLUMN_CANDIDATES) -> str:
    """Return the record set's own column name for the best-ranked candidate present.

    Names are compared ignoring ASCII case; the column keeps its original spelling.
    Raises :class:`NoTimeColumnError` listing the columns when nothing matches.
    """
    by_lower: dict[str, str] = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    for candidate in candidates:
        found = by_lower.get(candidate.lower())
        if found is not None:
            return found
    raise NoTimeColumnError(
        f"no publication time column among {list(columns)}; expected one of {list(candidates)}"
    )


def parse_published(text: Column) -> Column:
    """Read publication time text in any accepted form as a UTC timestamp.

    The fixed patterns are tried first on the untrimmed text. Failing those, text that
    after trimming starts with a four-digit year is read as an ISO 8601 date or
    date-time: missing parts take their start (``2020-08`` is 1 August), fractions keep
    microseconds, ``Z`` and offsets are honoured and no zone means UTC.
    """
    plain = F.when(text.rlike(_PLAIN_TIME), text)
    attempts = [F.try_to_timestamp(plain, F.lit(p)) for p in PUBLISHED_PATTERNS]
    trimmed = F.regexp_replace(text, r"^\s+|\s+\z", "")
    iso = F.when(trimmed.rlike(_ISO_8601), trimmed.try_cast(T.TimestampType()))
    return F.coalesce(*attempts, iso)


def parse_iso_z(text: Column) -> Column:
    """Read text that must be exactly ``yyyy-MM-ddTHH:mm:ssZ`` as UTC; anything else is null."""
    return F.when(text.rlike(_ISO_Z_SHAPE), F.try_to_timestamp(text, F.lit(ISO_Z_PATTERN)))


def parse_epoch_seconds(seconds: Column) -> Column:
    """Turn epoch seconds into a timestamp; values beyond Spark's range give null."""
    as_long = seconds.try_cast(T.LongType())
    return F.when(as_long.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(as_long))


def parse_time_field(df: DataFrame, name: str) -> Column:
    """Parse the named time field according to its type.

    Text goes through :func:`parse_published`; integral and decimal numbers are epoch
    seconds; timestamps with or without time zone pass through as ``TimestampType``;
    a date becomes its midnight.
    """
    dtype = df.schema[name].dataType
    column = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return parse_published(column)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return parse_epoch_seconds(column)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(column), parse_epoch_seconds(column))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return column.cast(T.TimestampType())
    raise TypeError(f"time field {name!r} has unsupported type {dtype.simpleString()}")


# Text forms of publication times, for profiling exporters. Each value is matched on the
# whole text, untrimmed, in this order; the first match names the form.
TIME_TEXT_FORMS = (
    ("iso_z", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"),
    ("iso_millis_z", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"),
    ("iso_fraction_z", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.([0-9]{1,2}|[0-9]{4,9})Z"),
    ("space", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
    ("date", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("slash", r"[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
    ("offset", r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"),
)


def time_text_form(text: Column) -> Column:
    """Name the text form of a publication time: null, one of ``TIME_TEXT_FORMS``, or other."""
    expr = F.when(text.isNull(), F.lit("null"))
    for form, pattern in TIME_TEXT_FORMS:
        expr = expr.when(text.rlike(f"^{pattern}\\z"), F.lit(form))
    return expr.otherwise(F.lit("other"))
