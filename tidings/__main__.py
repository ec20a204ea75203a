"""Command line for the jobs: ``python -m tidings <job> [options]`` (or spark-submit).

Each job prints a one-line JSON summary and exits non-zero when it fails.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidings", description=__doc__)
    store = p.add_argument_group("object store", "for zones and landing files given as s3a:// URIs; given before the job")
    store.add_argument("--endpoint")
    store.add_argument("--access-key")
    store.add_argument("--secret-key")
    sub = p.add_subparsers(dest="job", required=True)

    j = sub.add_parser("ingest-json", help="landing JSON files into the raw zone by month")
    j.add_argument("--source", required=True)
    j.add_argument("--raw", required=True)
    j.add_argument("--start")
    j.add_argument("--end")
    j.add_argument("--sample", type=int, default=0)
    j.add_argument("--overwrite", action="store_true")
    _landing_options(j)

    c = sub.add_parser("ingest-csv", help="one month of CSV landing rows into its raw month")
    c.add_argument("--source", required=True)
    c.add_argument("--raw", required=True)
    c.add_argument("--month", required=True)

    for name, text in (("clean", "clean one raw month"), ("aggregate", "roll up a month's quarter"),
                       ("run-month", "ingest, clean and roll up one month")):
        s = sub.add_parser(name, help=text)
        s.add_argument("--month", required=True)
        s.add_argument("--raw")
        s.add_argument("--cleaned")
        s.add_argument("--curated")
        s.add_argument("--source")
        if name == "run-month":
            _landing_options(s)

    r = sub.add_parser("reprocess", help="rebuild cleaned months and their quarters from raw")
    for arg in ("--raw", "--cleaned", "--curated", "--start", "--end"):
        r.add_argument(arg, required=True)

    b = sub.add_parser("backfill", help="monthly batch over a span, resumable")
    for arg in ("--source", "--raw", "--cleaned", "--curated", "--ledger", "--start", "--end"):
        b.add_argument(arg, required=True)
    _landing_options(b)

    g = sub.add_parser("checked-backfill", help="all months behind a quality gate; prints what became of each month's rows")
    for arg in ("--source", "--raw", "--cleaned", "--curated", "--quarantine"):
        g.add_argument(arg, required=True)
    _landing_options(g)

    w = sub.add_parser("withdraw", help="remove one outlet's articles from all zones")
    for arg in ("--outlet", "--raw", "--cleaned", "--curated"):
        w.add_argument(arg, required=True)

    m = sub.add_parser("merge-articles", help="apply a landing batch to the table of current articles")
    for arg in ("--source", "--articles"):
        m.add_argument(arg, required=True)
    _landing_options(m)

    q = sub.add_parser("lookup", help="show one curated quarter")
    q.add_argument("--curated", required=True)
    q.add_argument("--year", type=int, required=True)
    q.add_argument("--quarter", type=int, required=True)

    ls = sub.add_parser("list", help="list curated quarters")
    ls.add_argument("--curated", required=True)
    return p


def _landing_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--json-lines", action="store_true", help="one record per line")
    parser.add_argument("--schema", help="column names and types of the records, instead of looking at all of them first")


def print_rows(df: DataFrame) -> None:
    """Print every row as one line of JSON, fetching a partition at a time."""
    for line in df.select(F.to_json(F.struct("*"))).toLocalIterator():
        print(line[0])


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidings-{args.job}").getOrCreate()
    from tidings.plans import batch
    from tidings.plans.ingest import ingest_csv_month, ingest_json
    from tidings.plans.checked import checked_backfill
    from tidings.plans.current import merge_articles
    from tidings.plans.withdraw import withdraw_outlet
    from tidings.sources import landing, zones
    from tidings.sources.object_store import apply_object_store, object_store_settings

    if args.endpoint or args.access_key:
        apply_object_store(spark, object_store_settings(args.endpoint, args.access_key, args.secret_key))
    records = lambda: (landing.read_json_lines if args.json_lines else landing.read_json_files)(spark, args.source, args.schema)
    summary: dict = {"job": args.job}
    if args.job == "ingest-json":
        report = ingest_json(spark, records(), args.raw, args.start, args.end, args.sample, args.overwrite)
        summary.update(time_column=report.time_column, rows_in=report.rows_in,
                       rejected=report.rejected, months=report.month_counts)
    elif args.job == "ingest-csv":
        summary["written"] = ingest_csv_month(spark, args.source, args.raw, args.month)
    elif args.job == "clean":
        summary["kept"] = batch.clean_month(spark, args.raw, args.cleaned, args.month)
    elif args.job == "aggregate":
        summary["written"] = batch.aggregate_quarter(spark, args.cleaned, args.curated, args.month)
    elif args.job == "run-month":
        source = records() if args.json_lines else args.source
        run = batch.run_month(spark, source, args.raw, args.cleaned, args.curated, args.month, schema=args.schema)
        summary.update(steps=run.steps_done, failed_step=run.failed_step, error=run.error)
        if not run.ok:
            print(json.dumps(summary))
            return 1
    elif args.job == "reprocess":
        quarters = batch.reprocess_range(spark, args.raw, args.cleaned, args.curated, args.start, args.end)
        summary["quarters"] = [q.directory for q in quarters]
    elif args.job == "backfill":
        progress = batch.Backfill(spark, records(), args.raw, args.cleaned, args.curated, args.ledger,
                                  args.start, args.end).run()
        summary.update(completed=[str(m) for m in progress.completed], steps=progress.steps_run)
    elif args.job == "checked-backfill":
        print_rows(checked_backfill(spark, records(), args.raw, args.cleaned, args.curated, args.quarantine).orderBy("year", "month"))
    elif args.job == "withdraw":
        done = withdraw_outlet(spark, args.outlet, args.raw, args.cleaned, args.curated)
        summary.update(removed=done.removed, quarters=[q.directory for q in done.quarters])
    elif args.job == "merge-articles":
        summary["articles"] = merge_articles(spark, records(), args.articles)
    elif args.job == "lookup":
        print_rows(zones.lookup_quarter(spark, args.curated, args.year, args.quarter))
    elif args.job == "list":
        print_rows(zones.list_quarters(spark, args.curated).orderBy("year", "quarter"))
    print(json.dumps(summary, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
