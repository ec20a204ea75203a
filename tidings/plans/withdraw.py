"""Withdrawing one outlet's articles from every zone, for instance when its licence ends."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter, month_key
from tidings.plans.batch import aggregate_quarters, stored_periods
from tidings.session import use_utc
from tidings.sources import sinks, zones
from tidings.sources.replacing import finish_replacing, replace_parts


@dataclass
class Withdrawal:
    """Rows removed from each zone, the months rewritten, and the quarters rolled up again."""

    removed: dict[str, int] = field(default_factory=dict)
    months: dict[str, list[Month]] = field(default_factory=dict)
    quarters: list[Quarter] = field(default_factory=list)


def belongs_to(rows: DataFrame, outlet: str) -> Column:
    """Whether a row's outlet has this name, spaces around it and case aside; never for a null outlet."""
    names = [F.col(f"`{c}`") for c in ("source_name", "source-name") if c in rows.columns]
    if not names:
        return F.lit(False)
    return F.coalesce(F.lower(F.trim(F.coalesce(*names))) == F.lower(F.trim(F.lit(outlet))), F.lit(False))


def withdraw_outlet(spark: SparkSession, outlet: str, raw_root: str, cleaned_root: str, curated_root: str) -> Withdrawal:
    """Remove the outlet's rows from the raw and cleaned zones and rebuild the quarters that held them.

    Only months that hold such rows are rewritten, and they keep their other rows even if the
    job stops on the way. A job that stopped is finished by running it again: each zone is
    searched for what it still holds.
    """
    use_utc(spark)
    done = Withdrawal()
    for name, root in (("raw", raw_root), ("cleaned", cleaned_root)):
        done.months[name], done.removed[name] = _remove(spark, root, outlet)
    held = []
    if stored_periods(spark, curated_root, "quarter"):
        curated = zones.read_zone(spark, curated_root)
        counted = curated.where(belongs_to(curated, outlet)).groupBy("year", "quarter").agg(F.sum("article_count").alias("n")).collect()
        held = [Quarter(r["year"], r["quarter"]) for r in counted]
        done.removed["curated"] = sum(r["n"] for r in counted)
    touched = {Quarter(m.year, m.quarter) for m in done.months["cleaned"]}
    done.quarters = aggregate_quarters(spark, cleaned_root, curated_root, sorted(touched | set(held)))
    return done


def _remove(spark: SparkSession, root: str, outlet: str) -> tuple[list[Month], int]:
    """Rewrite the months that hold rows of the outlet without them; returns those months and how many rows went."""
    sinks.refuse_stream_zone(spark, root)
    finish_replacing(spark, root)
    if not stored_periods(spark, root, "month"):
        return [], 0
    zone = zones.read_zone(spark, root)
    gone = belongs_to(zone, outlet)
    found = zone.where(gone).groupBy("year", "month").agg(F.count("*").alias("n")).collect()  # a row a month
    months = sorted(Month(r["year"], r["month"]) for r in found)
    if months:
        kept = zone.where(month_key(F.col("year"), F.col("month")).isin([m.key for m in months]) & ~gone)
        replace_parts(sinks.padded_months(kept), root, ["year", "month"], [m.directory for m in months])
    return months, sum(r["n"] for r in found)
