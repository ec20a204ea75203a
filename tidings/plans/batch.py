"""Monthly batch jobs over the zones: clean, roll up, run a month, reprocess, backfill.

Every job takes its zone roots as arguments and replaces whole periods, so reruns are
safe: running a step twice leaves the zones as after one run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter, month_key, month_range, optional_month, quarter_of
from tidings.functions.sentiment import Scorer
from tidings.operators.prepare import clean_articles, rename_feed_columns
from tidings.operators.stats import period_stats
from tidings.plans.ingest import IngestReport, ingest_month
from tidings.session import use_utc
from tidings.sources import fs, sinks, zones

CURATED_DIMS = ("language", "source_name")
STEPS_A_MONTH = 3  # ingest, clean, aggregate


def clean_month(spark: SparkSession, raw_root: str, cleaned_root: str, month: str | Month,
                scorer: Scorer | None = None) -> int:
    """Clean one raw month and replace the cleaned month; returns rows kept.

    The headline is the English title when not null, else the title, normalised; rows
    whose headline is empty drop; the score comes from ``scorer`` (default 0.0). A
    missing raw month raises :class:`tidings.sources.zones.PeriodNotFound`.
    """
    use_utc(spark)
    m = optional_month(month)
    raw = zones.read_month(spark, raw_root, m)
    seen = Observation("clean")
    cleaned = clean_articles(raw, scorer).observe(seen, F.count(F.lit(1)).alias("kept"))
    sinks.replace_month(cleaned, cleaned_root, m)
    return int(seen.get.get("kept", 0))


def curated_rows(cleaned: DataFrame, dims: Sequence[str] = CURATED_DIMS) -> DataFrame:
    """Quarterly statistics from cleaned rows, the quarter taken from the month partition.

    Feed spellings (``source-name``) are renamed first, so JSON and Parquet landings roll
    up alike.
    """
    with_q = rename_feed_columns(cleaned).withColumn("quarter", quarter_of(F.col("month")))
    return period_stats(with_q, ("year", "quarter"), dims)


def aggregate_quarter(spark: SparkSession, cleaned_root: str, curated_root: str,
                      month: str | Month, dims: Sequence[str] = CURATED_DIMS, to_date: bool = False) -> bool:
    """Roll up the calendar quarter of ``month``, or its part up to that month, and replace the curated quarter.

    Whichever of the quarter's three cleaned months are stored are read together by
    column name; missing months are skipped, other read errors fail. Returns False, and
    writes nothing, when no month of the quarter is stored.
    """
    use_utc(spark)
    m = optional_month(month)
    q = Quarter(m.year, m.quarter)
    months = [x for x in q.months() if not to_date or x.month <= m.month]
    cleaned = zones.read_months(spark, cleaned_root, months)
    if cleaned is None:
        return False
    sinks.replace_quarter(curated_rows(cleaned, dims), curated_root, q)
    return True


def read_curated_quarter(spark: SparkSession, curated_root: str, quarter: Quarter) -> DataFrame:
    return zones.lookup_quarter(spark, curated_root, quarter.year, quarter.quarter)


def replace_periods(df: DataFrame, root: str, kind: str, targets: Sequence[Month | Quarter], by_month: bool = False) -> None:
    """Replace each target period with its rows in ``df``; periods without rows end up empty.

    ``kind`` is ``"month"`` or ``"quarter"``. One partitioned write with dynamic overwrite
    replaces every period that has rows; only then do targets without rows get an empty
    result. A failure on the way leaves each period as it was or as it should be.
    ``by_month`` is explained at :func:`tidings.sources.sinks.overwrite_months`.
    """
    if not targets:
        return
    spark = df.sparkSession
    path = zones.month_path if kind == "month" else zones.quarter_path
    before = [fs.file_names(spark, path(root, t)) for t in targets]
    if kind == "month":
        sinks.overwrite_months(df, root, by_month)
    else:
        sinks.overwrite_quarters(df, root)
    empty = df.limit(0).drop("year", kind)
    for t, names in zip(targets, before):
        if fs.file_names(spark, path(root, t)) == names:  # each write names its files anew
            empty.write.mode("overwrite").parquet(path(root, t))


def clean_months(spark: SparkSession, raw_root: str, cleaned_root: str,
                 months: Sequence[Month] | None = None, scorer: Scorer | None = None) -> list[Month]:
    """Clean many raw months in one job; each named month is replaced, emptied if no rows.

    Without ``months`` every stored raw month is cleaned. Returns the months cleaned.
    """
    use_utc(spark)
    raw = zones.read_zone(spark, raw_root)
    if months is None:
        months = stored_periods(spark, raw_root, "month")
    keys = [m.key for m in months]
    raw = raw.where(month_key(F.col("year"), F.col("month")).isin(keys))
    replace_periods(clean_articles(raw, scorer), cleaned_root, "month", list(months), by_month=True)
    return list(months)


def aggregate_quarters(spark: SparkSession, cleaned_root: str, curated_root: str,
                       quarters: Sequence[Quarter] | None = None,
                       dims: Sequence[str] = CURATED_DIMS) -> list[Quarter]:
    """Roll up many quarters in one job from all of their stored cleaned months.

    Without ``quarters`` every quarter with a stored cleaned month is rolled up. A quarter
    with stored months but no rows gets an empty curated result.
    """
    use_utc(spark)
    stored = stored_periods(spark, cleaned_root, "month")
    have = sorted({Quarter(m.year, m.quarter) for m in stored})
    targets = have if quarters is None else [q for q in quarters if q in set(have)]
    if not targets:
        return []
    keys = [m.key for q in targets for m in q.months()]
    cleaned = zones.read_zone(spark, cleaned_root).where(
        month_key(F.col("year"), F.col("month")).isin(keys))
    replace_periods(curated_rows(cleaned, dims), curated_root, "quarter", targets)
    return targets


def stored_periods(spark: SparkSession, root: str, kind: str) -> list:
    """Periods stored under a zone root, from the folder names (no data read)."""
    out = []
    for ydir in fs.child_dirs(spark, root):
        if not ydir.startswith("year="):
            continue
        year = int(ydir[5:])
        for pdir in fs.child_dirs(spark, f"{root.rstrip('/')}/{ydir}"):
            prefix = f"{kind}="
            if pdir.startswith(prefix):
                value = int(pdir[len(prefix):])
                out.append(Month(year, value) if kind == "month" else Quarter(year, value))
    return sorted(out)


@dataclass
class MonthRun:
    """Outcome of one monthly batch run."""

    month: Month
    steps_done: list[str] = field(default_factory=list)
    failed_step: str | None = None
    error: str | None = None
    curated_written: bool = False

    @property
    def ok(self) -> bool:
        return self.failed_step is None


def run_month(spark: SparkSession, source, raw_root: str, cleaned_root: str, curated_root: str,
              month: str | Month, scorer: Scorer | None = None, schema=None) -> MonthRun:
    """Monthly batch: ingest the month (replacing it), clean it, refresh its quarter.

    Steps run in order and the first failure stops the rest; the outcome names it.
    """
    m = Month.parse(month) if isinstance(month, str) else month
    run = MonthRun(m)
    steps = (
        ("ingest", lambda: ingest_month(spark, source, raw_root, m, schema=schema)),
        ("clean", lambda: clean_month(spark, raw_root, cleaned_root, m, scorer)),
        ("aggregate", lambda: aggregate_quarter(spark, cleaned_root, curated_root, m)),
    )
    for name, step in steps:
        try:
            result = step()
        except Exception as err:  # the run reports the failed step instead of raising
            run.failed_step, run.error = name, f"{type(err).__name__}: {err}"
            return run
        run.steps_done.append(name)
        if name == "aggregate":
            run.curated_written = bool(result)
    return run


def reprocess_range(spark: SparkSession, raw_root: str, cleaned_root: str, curated_root: str,
                    start: str | Month, end: str | Month, scorer: Scorer | None = None) -> list[Quarter]:
    """Rebuild cleaned months in [start, end] and every quarter they touch, from raw.

    Range months without raw rows end up empty. Each touched quarter is rebuilt from all
    of its cleaned months, including months outside the range. Returns the quarters.
    """
    months = month_range(optional_month(start), optional_month(end))
    clean_months(spark, raw_root, cleaned_root, months, scorer)
    quarters = sorted({Quarter(m.year, m.quarter) for m in months})
    return aggregate_quarters(spark, cleaned_root, curated_root, quarters)


def months_touched(rows: DataFrame) -> list[Month]:
    """Distinct publication months of parsed rows (one small aggregate)."""
    found = rows.select("year", "month").distinct().collect()
    return sorted(Month(r["year"], r["month"]) for r in found)


def refresh_after_append(spark: SparkSession, late_rows: DataFrame, raw_root: str,
                         cleaned_root: str, curated_root: str,
                         scorer: Scorer | None = None) -> list[Month]:
    """Append a parsed landing batch, then rebuild every month and quarter it touched.

    ``late_rows`` are raw rows (with ``published_ts``, ``year``, ``month``). Returns the
    touched months.
    """
    sinks.append_months(late_rows, raw_root)
    touched = months_touched(late_rows)
    clean_months(spark, raw_root, cleaned_root, touched, scorer)
    aggregate_quarters(spark, cleaned_root, curated_root,
                       sorted({Quarter(m.year, m.quarter) for m in touched}))
    return touched


def backfill_snapshots(spark: SparkSession, raw_root: str, cleaned_root: str, curated_root: str,
                       snapshot_root: str, start: str | Month, end: str | Month,
                       scorer: Scorer | None = None) -> list[Month]:
    """Clean and roll up month by month, keeping each quarter-to-date snapshot.

    After month m the curated quarter of m holds the quarter's cleaned months up to m;
    that result is stored under ``snapshot_root`` as ``through_year=Y/through_month=M``.
    A month with no raw folder is skipped by cleaning (it has no articles). Returns the
    months processed.
    """
    done = []
    for m in month_range(optional_month(start), optional_month(end)):
        if fs.exists(spark, zones.month_path(raw_root, m)):
            clean_month(spark, raw_root, cleaned_root, m, scorer)
        written = aggregate_quarter(spark, cleaned_root, curated_root, m, to_date=True)
        if written:
            snap = read_curated_quarter(spark, curated_root, Quarter(m.year, m.quarter))
            snap.drop("year", "quarter").write.mode("overwrite").parquet(
                f"{snapshot_root.rstrip('/')}/through_year={m.year}/through_month={m.month:02d}")
        done.append(m)
    return done


@dataclass
class BackfillProgress:
    """Where a resumable backfill stands."""

    completed: list[Month]
    stopped_at: Month | None
    steps_run: int


class Backfill:
    """A resumable monthly backfill: ``run_month`` for each month, recorded in a ledger.

    Each month whose three steps completed gets a marker under ``ledger_root``. A restart
    resumes at the first month without a marker and redoes that month from its ingest
    step, which replaces whatever a stopped run left behind. Landing records are first
    sorted into publication months once a run (under ``ledger_root/landing``), so each
    monthly ingest reads only its own month instead of the whole landing set.
    """

    def __init__(self, spark: SparkSession, landing: DataFrame, raw_root: str, cleaned_root: str,
                 curated_root: str, ledger_root: str, start: str | Month, end: str | Month,
                 scorer: Scorer | None = None):
        self.spark, self.landing = spark, landing
        self.raw_root, self.cleaned_root, self.curated_root = raw_root, cleaned_root, curated_root
        self.ledger_root = ledger_root.rstrip("/")
        self.months = month_range(optional_month(start), optional_month(end))
        self.scorer = scorer

    def _marker(self, m: Month) -> str:
        return f"{self.ledger_root}/done/{m}"

    def completed(self) -> list[Month]:
        return [m for m in self.months if fs.exists(self.spark, self._marker(m))]

    def _staged(self, max_steps: int | None) -> str:
        """Sort the landing records of the months that this run can reach into a new folder.

        Each run stages afresh, so a longer span and new landing files are seen.
        """
        from tidings.operators.prepare import parse_articles
        staged = f"{self.ledger_root}/landing/{uuid.uuid4().hex[:12]}"
        done = set(self.completed())
        pending = [m for m in self.months if m not in done]
        if max_steps is not None:
            pending = pending[:-(-max_steps // STEPS_A_MONTH)]
        if pending:
            rows = parse_articles(self.landing, start=pending[0], end=pending[-1]).drop("published_ts")
            sinks.overwrite_months(rows, staged)
        return staged

    def run(self, max_steps: int | None = None) -> BackfillProgress:
        """Run (or resume) the backfill; stop after ``max_steps`` steps when given."""
        use_utc(self.spark)
        staged = self._staged(max_steps)
        steps = 0
        for m in self.months:
            if fs.exists(self.spark, self._marker(m)):
                continue
            month_rows = zones.read_month(self.spark, staged, m).drop("year", "month") \
                if fs.exists(self.spark, zones.month_path(staged, m)) else None
            plan = (
                ("ingest", lambda: self._ingest(month_rows, m)),
                ("clean", lambda: clean_month(self.spark, self.raw_root, self.cleaned_root, m, self.scorer)),
                ("aggregate", lambda: aggregate_quarter(self.spark, self.cleaned_root, self.curated_root, m)),
            )
            for _, step in plan:
                if max_steps is not None and steps >= max_steps:
                    return BackfillProgress(self.completed(), m, steps)
                step()
                steps += 1
            fs.write_text(self.spark, self._marker(m), json.dumps({"month": str(m)}))
        return BackfillProgress(self.completed(), None, steps)

    def _ingest(self, month_rows: DataFrame | None, m: Month) -> IngestReport:
        if month_rows is None:
            month_rows = self.landing.limit(0)
        return ingest_month(self.spark, month_rows, self.raw_root, m)
