"""Calendar periods: months, quarters and their partition labels."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_ARG = re.compile(r"^([0-9]{4})-([0-9]{2})$")


@dataclass(frozen=True, order=True)
class Month:
    """One calendar month, written ``yyyy-MM``."""

    year: int
    month: int

    @classmethod
    def parse(cls, text: str) -> "Month":
        """Parse ``yyyy-MM``; anything else, or a month outside 01-12, is an error."""
        found = _MONTH_ARG.match(text.strip()) if isinstance(text, str) else None
        if not found:
            raise ValueError(f"month must be written yyyy-MM, got {text!r}")
        year, month = int(found.group(1)), int(found.group(2))
        if not 1 <= month <= 12:
            raise ValueError(f"month number must lie in 01-12, got {text!r}")
        return cls(year, month)

    @property
    def key(self) -> int:
        """The ``yyyymm`` integer key."""
        return self.year * 100 + self.month

    @property
    def quarter(self) -> int:
        return (self.month - 1) // 3 + 1

    @property
    def directory(self) -> str:
        """Partition directory label, ``year=2020/month=07``."""
        return f"year={self.year}/month={self.month:02d}"

    def quarter_months(self) -> list["Month"]:
        first = (self.quarter - 1) * 3 + 1
        return [Month(self.year, m) for m in range(first, first + 3)]

    def next(self) -> "Month":
        return Month(self.year + self.month // 12, self.month % 12 + 1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


@dataclass(frozen=True, order=True)
class Quarter:
    """One calendar quarter."""

    year: int
    quarter: int

    def __post_init__(self):
        if not 1 <= self.quarter <= 4:
            raise ValueError(f"quarter must lie in 1-4, got {self.quarter}")

    @property
    def directory(self) -> str:
        """Partition directory label, ``year=2020/quarter=3`` (no padding)."""
        return f"year={self.year}/quarter={self.quarter}"

    def months(self) -> list[Month]:
        first = (self.quarter - 1) * 3 + 1
        return [Month(self.year, m) for m in range(first, first + 3)]


def month_range(start: Month, end: Month) -> list[Month]:
    """Every month from start to end inclusive."""
    out, current = [], start
    while current <= end:
        out.append(current)
        current = current.next()
    return out


def optional_month(text: str | Month | None) -> Month | None:
    if text is None or isinstance(text, Month):
        return text
    return Month.parse(text)


def month_key(year: Column, month: Column) -> Column:
    """``year * 100 + month`` as an integer."""
    return (year * F.lit(100) + month).cast("int")


def month_dir(year: Column, month: Column) -> Column:
    """``year=YYYY/month=MM`` with a two-digit month."""
    return F.format_string("year=%d/month=%02d", year, month)


def quarter_of(month: Column) -> Column:
    """Calendar quarter of a month number: ``(month - 1) div 3 + 1``."""
    return (F.floor((month - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("int")


def quarter_months(quarter: Column) -> Column:
    """The three month numbers of a quarter, ascending."""
    first = (quarter - F.lit(1)) * F.lit(3) + F.lit(1)
    return F.sequence(first.cast("int"), (first + F.lit(2)).cast("int"))
