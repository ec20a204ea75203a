"""Ready-made runs of the jobs over a folder of landing tables.

Each function takes a session and a folder holding the landing tables as Parquet
(``news_items``, ``news_csv``, ``wire_items``, ``landing_lines``, ``headline_labels``)
and returns its result as a DataFrame. Runs that write zones do so in a fresh folder
under the session's checkpoint root (``spark.checkpoint.dir``), never in the input
folder, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.periods import Month, Quarter, month_dir, month_key, quarter_months
from tidings.functions.text import choose_headline, normalize_headline
from tidings.functions.timestamps import parse_iso_z, parse_published, parse_time_field, pick_time_column
from tidings.operators import audits, quality, stats, trends
from tidings.operators.prepare import clean_articles, parse_articles
from tidings.operators.topics import learn_topics, topic_coverage
from tidings.plans import batch
from tidings.plans.checked import checked_backfill
from tidings.plans.csv_flow import csv_quarter_to_curated
from tidings.plans.current import merge_articles, read_current
from tidings.plans.feeds import Feed, curate_feeds
from tidings.plans.growth import collection_growth, summarise_landings
from tidings.plans.history import article_versions, merge_crawls, read_crawls
from tidings.plans.ingest import ingest_csv_month, ingest_json
from tidings.plans.withdraw import withdraw_outlet
from tidings.session import new_work_dir, use_utc
from tidings.sources import sinks, zones
from tidings.sources.landing import parse_json_lines
from tidings.sources.object_store import apply_object_store, object_store_settings

NEWS_COLUMNS = ("url", "published_at", "title", "en_title", "description", "en_description",
                "content", "language", "source_id", "source_name", "author", "country",
                "category", "collected_at", "file_name", "landed_at")
RAW_COLUMNS = (*NEWS_COLUMNS, "published_ts", "year", "month")
CLEANED_COLUMNS = (*RAW_COLUMNS, "clean_headline", "sentiment_score")
CURATED_COLUMNS = ("year", "quarter", "language", "source_name", "article_count", "avg_sentiment")
CSV_COLUMNS = ("id", "title", "headline", "source", "language", "published_at", "collected_at",
               "url", "category")
WIRE_COLUMNS = ("item_id", "pubdate", "collected_at", "title", "en_title", "language",
                "source_name", "category")

CHECK_MONTH = Month(2019, 11)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landing table of the folder."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _articles(spark, folder):
    return table(spark, folder, "news_items")


def _cleaned(spark, folder):
    """Cleaned rows of every month, computed in one pass (no zone round trip)."""
    return clean_articles(parse_articles(_articles(spark, folder)))


class Zones:
    """Fresh raw, cleaned, curated and serving roots for one run."""

    def __init__(self, spark: SparkSession, name: str):
        base = new_work_dir(spark, name)
        self.base = base
        self.raw, self.cleaned, self.curated = f"{base}/raw", f"{base}/cleaned", f"{base}/curated"
        self.serving, self.extra = f"{base}/serving", f"{base}/extra"


def _built_zones(spark, folder, name, clean=True, curate=True) -> Zones:
    """Ingest all articles, then clean every month and roll up every quarter."""
    z = Zones(spark, name)
    ingest_json(spark, _articles(spark, folder), z.raw)
    if clean:
        batch.clean_months(spark, z.raw, z.cleaned)
    if curate:
        batch.aggregate_quarters(spark, z.cleaned, z.curated)
    return z


def _curated_zone(spark, root) -> DataFrame:
    return zones.read_zone(spark, root).select(*CURATED_COLUMNS)


# Timestamps, text and periods


def published_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Publication time text read in every accepted form (null when unreadable)."""
    df = _articles(spark, folder)
    return df.select("published_at", parse_published(F.col("published_at")).alias("published_ts"))


def csv_published_ts(spark: SparkSession, folder: str) -> DataFrame:
    """CSV publication times read only in the exact ``yyyy-MM-ddTHH:mm:ssZ`` form."""
    df = table(spark, folder, "news_csv")
    return df.select("id", "published_at", parse_iso_z(F.col("published_at")).alias("published_ts"))


def wire_published_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric publication times of the wire feed read as epoch seconds."""
    df = table(spark, folder, "wire_items")
    return df.select("item_id", "pubdate", parse_time_field(df, "pubdate").alias("published_ts"))


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every title and its normalised form."""
    df = _articles(spark, folder)
    return df.select("title", normalize_headline(F.col("title")).alias("clean_title"))


def headline_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Which headline each row uses: the English title when not null, else the title."""
    df = _articles(spark, folder)
    return df.select("language", "title", "en_title",
                     choose_headline(F.col("en_title"), F.col("title")).alias("headline"))


def csv_month_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """CSV rows per month number, years pooled, from exact-form publication times."""
    df = table(spark, folder, "news_csv")
    return stats.month_histogram(df.withColumn("published_ts", parse_iso_z(F.col("published_at"))))


def articles_in_month_range(spark: SparkSession, folder: str, start="2018-11", end="2019-02") -> DataFrame:
    """Readable articles published within an inclusive range of whole months."""
    rows = parse_articles(_articles(spark, folder), start=start, end=end)
    return rows.select("url", "published_at", "published_ts", "year", "month")


def partition_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Partition labels of each readable article: year, month, yyyymm key and folder."""
    rows = parse_articles(_articles(spark, folder))
    y, m = F.col("year"), F.col("month")
    return rows.select("url", "published_ts", "year", "month",
                       month_key(y, m).alias("month_key"), month_dir(y, m).alias("month_dir"))


def month_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored month's calendar quarter and the three months that quarter reads."""
    months = parse_articles(_articles(spark, folder)).select("year", "month").distinct()
    q = (F.floor((F.col("month") - 1) / 3) + 1).cast("int")
    return months.select("year", "month", q.alias("quarter"), quarter_months(q).alias("quarter_months"))


def default_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned headlines with the default sentiment score."""
    return _cleaned(spark, folder).select("url", "clean_headline", "sentiment_score")


def time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The time field each landing record set uses, picked by rank ignoring case."""
    lines = table(spark, folder, "landing_lines")
    records, _ = parse_json_lines(lines)
    sets = [("news_items", _articles(spark, folder)), ("wire_items", table(spark, folder, "wire_items")),
            ("news_csv", table(spark, folder, "news_csv")), ("landing_records", records)]
    rows = [(name, pick_time_column(df.columns)) for name, df in sets]
    return spark.createDataFrame(rows, "dataset string, column_name string")


# Ingest


def _print_report(name, report) -> None:
    print(f"{name}: time column {report.time_column}, {report.rows_in} records, "
          f"{report.rejected} rejected, rows per month {report.month_counts}")


def json_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all articles to a fresh raw zone and read the zone back."""
    z = Zones(spark, "ingest-append")
    _print_report("append", ingest_json(spark, _articles(spark, folder), z.raw))
    return zones.read_zone(spark, z.raw).select(*RAW_COLUMNS)


def json_overwrite(spark: SparkSession, folder: str, start="2018-01", end="2019-06") -> DataFrame:
    """Append everything, then re-ingest a month range twice with overwrite."""
    z = Zones(spark, "ingest-overwrite")
    articles = _articles(spark, folder)
    ingest_json(spark, articles, z.raw)
    for _ in range(2):
        _print_report("overwrite", ingest_json(spark, articles, z.raw, start=start, end=end, overwrite=True))
    return zones.read_zone(spark, z.raw).select(*RAW_COLUMNS)


def json_sample(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """Trial ingest of any ``n`` landing records."""
    z = Zones(spark, "ingest-sample")
    report = ingest_json(spark, _articles(spark, folder), z.raw, sample=n)
    _print_report("sample", report)
    out = zones.read_zone(spark, z.raw).select(*RAW_COLUMNS)
    if report.written == 0:
        return out.limit(0)
    return out


def csv_month(spark: SparkSession, folder: str, month="2021-03") -> DataFrame:
    """Ingest one month of CSV-layout rows and read that raw month back."""
    z = Zones(spark, "ingest-csv")
    m = Month.parse(month)
    written = ingest_csv_month(spark, table(spark, folder, "news_csv"), z.raw, m)
    print(f"csv month {m}: {written} rows written")
    return zones.read_month(spark, z.raw, m).select(*CSV_COLUMNS, "published_ts")


def wire_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the numeric-time feed to a raw zone by publication month and read it back."""
    z = Zones(spark, "ingest-wire")
    _print_report("wire", ingest_json(spark, table(spark, folder, "wire_items"), z.raw))
    return zones.read_zone(spark, z.raw).select(*WIRE_COLUMNS, "published_ts", "year", "month")


def json_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest JSON Lines landing text; return the quarantined lines with their reasons.

    Lines holding one JSON object are parsed (nested ``source`` filling the outlet),
    appended to a raw zone by publication month, and reported per month; every other
    line, and every record whose time can't be read, is kept in the quarantine with why
    it was refused. So stored rows and refused lines add up to the lines.
    """
    z = Zones(spark, "json-lines")
    records, quarantine = parse_json_lines(table(spark, folder, "landing_lines"), time_column="publishedAt")
    report = ingest_json(spark, records, z.raw)
    print(f"json lines: time column {report.time_column}, {report.written} written")
    return quarantine.select("line_id", "file_name", "line_no", "reason")


def ingest_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readable articles per publication month, in calendar order."""
    return stats.monthly_counts(parse_articles(_articles(spark, folder)))


def rejected_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, records rejected for an unreadable publication time."""
    return audits.rejected_timestamps(_articles(spark, folder))


def time_form_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Text forms of publication times per language."""
    return audits.time_form_profile(_articles(spark, folder))


# Quality


def _check_month(spark, folder) -> DataFrame:
    z = _built_zones(spark, folder, "quality", clean=False, curate=False)
    batch.clean_month(spark, z.raw, z.cleaned, CHECK_MONTH)
    return zones.read_month(spark, z.cleaned, CHECK_MONTH)


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_columns(_check_month(spark, folder))


def column_types_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_column_types(_check_month(spark, folder))


def sentiment_range_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_value_range(_cleaned(spark, folder), "sentiment_score", -1.0, 1.0)


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_cleaned(spark, folder), (*quality.CRITICAL_COLUMNS, "source_name"))


def cleaned_month_suite(spark: SparkSession, folder: str) -> DataFrame:
    result = quality.quality_suite(_check_month(spark, folder))
    print(f"quality suite verdict: {'passed' if result.passed else 'failed'}")
    return result.rows


def cleaned_month_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema of one cleaned month as (column_name, data_type); prints five full rows."""
    month = _check_month(spark, folder)
    month.show(5, truncate=False)
    rows = [(f.name, f.dataType.simpleString()) for f in month.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


# Audits


def repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_rows(parse_articles(_articles(spark, folder)), NEWS_COLUMNS)


def recrawls(spark: SparkSession, folder: str) -> DataFrame:
    return audits.recrawl_versions(_articles(spark, folder))


def headline_sources(spark: SparkSession, folder: str) -> DataFrame:
    return audits.headline_fallback(parse_articles(_articles(spark, folder)))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(parse_articles(_articles(spark, folder)))


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.label_conflicts(table(spark, folder, "headline_labels"), _articles(spark, folder))


# Statistics


def language_source_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Articles and mean sentiment per quarter, language and outlet: the flagship question."""
    return stats.quarter_stats(_cleaned(spark, folder)).select(*CURATED_COLUMNS)


def category_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return stats.quarter_stats(_cleaned(spark, folder), ("category",))


def country_category_quarters(spark: SparkSession, folder: str) -> DataFrame:
    return stats.quarter_stats(_cleaned(spark, folder), ("country", "category"))


def distinct_sources_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_sources(_cleaned(spark, folder))


def headline_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.headline_length_quantiles(_cleaned(spark, folder))


def distinct_urls_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_urls(parse_articles(_articles(spark, folder)))


def wire_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly statistics for the numeric-time feed, through its raw zone."""
    z = Zones(spark, "wire")
    ingest_json(spark, table(spark, folder, "wire_items"), z.raw)
    raw = zones.read_zone(spark, z.raw)
    return stats.quarter_stats(clean_articles(raw)).select(*CURATED_COLUMNS)


# Learned sentiment


def learned_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the tone scorer on the labels and score every cleaned article."""
    from tidings.operators.tone_model import train_and_score
    trained = train_and_score(_cleaned(spark, folder), table(spark, folder, "headline_labels"))
    print(f"held-out tone accuracy: {trained.held_out_accuracy} over {trained.held_out_urls} urls")
    return trained.rows.select("url", "clean_headline", "sentiment_score", "held_out")


def learned_quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly statistics per language and outlet with the learned tone scores."""
    from tidings.operators.tone_model import train_and_score
    trained = train_and_score(_cleaned(spark, folder), table(spark, folder, "headline_labels"))
    return stats.quarter_stats(trained.rows).select(*CURATED_COLUMNS)


# Serving and exports


def serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the serving table of category statistics and read it back."""
    z = Zones(spark, "serving")
    sinks.publish_serving_table(stats.quarter_stats(_cleaned(spark, folder), ("category",)), z.serving)
    return zones.read_zone(spark, z.serving).select(*sinks.SERVING_COLUMNS)


def serving_quarter_replaced(spark: SparkSession, folder: str, year=2019, quarter=4) -> DataFrame:
    """Publish the serving table, then republish one quarter; read the whole table back."""
    z = Zones(spark, "serving-replace")
    category = stats.quarter_stats(_cleaned(spark, folder), ("category",))
    sinks.publish_serving_table(category, z.serving)
    sinks.replace_serving_quarter(category, z.serving, Quarter(year, quarter))
    return zones.read_zone(spark, z.serving).select(*sinks.SERVING_COLUMNS)


def curated_quarter(spark: SparkSession, folder: str, year=2020, quarter=3) -> DataFrame:
    """One curated quarter from a zone built over every month."""
    z = _built_zones(spark, folder, "lookup")
    return zones.lookup_quarter(spark, z.curated, year, quarter).select(*CURATED_COLUMNS)


def curated_datasets(spark: SparkSession, folder: str) -> DataFrame:
    z = _built_zones(spark, folder, "listing")
    return zones.list_quarters(spark, z.curated)


def quarter_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    z = _built_zones(spark, folder, "envelope")
    return sinks.quarter_envelope(_curated_zone(spark, z.curated))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSV-layout rows as CSV text with a header and read them back."""
    z = Zones(spark, "csv-export")
    sinks.write_csv(table(spark, folder, "news_csv").select(*CSV_COLUMNS), z.extra)
    return sinks.read_csv_back(spark, z.extra).select(*CSV_COLUMNS)


def object_store_month(spark: SparkSession, folder: str, month="2020-08") -> DataFrame:
    """Run the monthly batch with every zone given as a URI and store settings applied.

    Any file system Spark can reach works; here the URIs use the ``file`` scheme.
    """
    z = Zones(spark, "object-store")
    apply_object_store(spark, object_store_settings())
    uri = lambda p: p if ":" in p.split("/", 1)[0] else f"file://{p}"
    run = batch.run_month(spark, _articles(spark, folder), uri(z.raw), uri(z.cleaned),
                          uri(z.curated), month)
    if not run.ok:
        raise RuntimeError(f"monthly batch failed at {run.failed_step}: {run.error}")
    return _curated_zone(spark, uri(z.curated))


# Monthly batch jobs


def cleaned_month(spark: SparkSession, folder: str) -> DataFrame:
    return _check_month(spark, folder).select(*CLEANED_COLUMNS)


def quarter_rollup(spark: SparkSession, folder: str, month="2019-11") -> DataFrame:
    z = _built_zones(spark, folder, "aggregate", curate=False)
    m = Month.parse(month)
    batch.aggregate_quarter(spark, z.cleaned, z.curated, m)
    return zones.lookup_quarter(spark, z.curated, m.year, m.quarter).select(*CURATED_COLUMNS)


def monthly_batch(spark: SparkSession, folder: str, month="2020-08") -> DataFrame:
    z = Zones(spark, "run-month")
    m = Month.parse(month)
    run = batch.run_month(spark, _articles(spark, folder), z.raw, z.cleaned, z.curated, m)
    if not run.ok:
        raise RuntimeError(f"monthly batch failed at {run.failed_step}: {run.error}")
    return zones.lookup_quarter(spark, z.curated, m.year, m.quarter).select(*CURATED_COLUMNS)


def reprocessed_range(spark: SparkSession, folder: str, start="2018-02", end="2018-08") -> DataFrame:
    z = _built_zones(spark, folder, "reprocess")
    quarters = batch.reprocess_range(spark, z.raw, z.cleaned, z.curated, start, end)
    keys = [q.year * 10 + q.quarter for q in quarters]
    curated = _curated_zone(spark, z.curated)
    return curated.where((F.col("year") * 10 + F.col("quarter")).isin(keys))


def resumed_backfill(spark: SparkSession, folder: str, start="2017-01", end="2020-12",
                     stop_after_steps: int = 7) -> DataFrame:
    """Backfill every month, stopped after some steps and resumed; the curated zone after."""
    z = Zones(spark, "backfill-resume")
    articles = _articles(spark, folder)
    first = batch.Backfill(spark, articles, z.raw, z.cleaned, z.curated, f"{z.base}/ledger", start, end)
    first.run(max_steps=stop_after_steps)
    again = batch.Backfill(spark, articles, z.raw, z.cleaned, z.curated, f"{z.base}/ledger", start, end)
    progress = again.run()
    if progress.stopped_at is not None:
        raise RuntimeError(f"backfill stopped at {progress.stopped_at}")
    return _curated_zone(spark, z.curated)


def late_arrivals_refreshed(spark: SparkSession, folder: str, cutoff="2020-01-01") -> DataFrame:
    """Build zones from the base landing batch, then fold in the late batch."""
    z = Zones(spark, "late-refresh")
    articles = _articles(spark, folder)
    boundary = F.to_timestamp(F.lit(cutoff))
    ingest_json(spark, articles.where(F.col("landed_at") < boundary), z.raw)
    batch.clean_months(spark, z.raw, z.cleaned)
    batch.aggregate_quarters(spark, z.cleaned, z.curated)
    late = parse_articles(articles.where(F.col("landed_at") >= boundary))
    batch.refresh_after_append(spark, late, z.raw, z.cleaned, z.curated)
    return _curated_zone(spark, z.curated)


def quarter_to_date_snapshots(spark: SparkSession, folder: str, start="2017-01", end="2020-12") -> DataFrame:
    z = Zones(spark, "backfill-snapshots")
    ingest_json(spark, _articles(spark, folder), z.raw)
    snapshots = f"{z.base}/snapshots"
    batch.backfill_snapshots(spark, z.raw, z.cleaned, z.curated, snapshots, start, end)
    snap = spark.read.parquet(snapshots)
    q = (F.floor((F.col("through_month") - 1) / 3) + 1).cast("int")
    return snap.select(F.col("through_year").cast("int").alias("through_year"),
                       F.col("through_month").cast("int").alias("through_month"),
                       F.col("through_year").cast("int").alias("year"), q.alias("quarter"),
                       "language", "source_name", "article_count", "avg_sentiment")


def csv_quarter(spark: SparkSession, folder: str, year=2021, quarter=2) -> DataFrame:
    z = Zones(spark, "csv-quarter")
    out = csv_quarter_to_curated(spark, table(spark, folder, "news_csv"), z.raw, z.cleaned,
                                 z.curated, Quarter(year, quarter))
    return out.select(*CURATED_COLUMNS)


# Upkeep of stored tables


def current_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the articles into a table of current versions, one landing year after the other."""
    root = f"{new_work_dir(spark, 'current')}/articles"
    for batch in _landing_years(_articles(spark, folder)):
        merge_articles(spark, batch, root)
    return read_current(spark, root).select(*NEWS_COLUMNS, "published_ts")


def _landing_years(articles: DataFrame) -> list[DataFrame]:
    year = F.year("landed_at")
    years = articles.select(year.alias("year")).distinct().orderBy("year").collect()
    return [articles.where(year == r["year"]) for r in years]


def version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the articles into a history of crawls, one landing year after the other; all versions of all articles."""
    root = f"{new_work_dir(spark, 'history')}/crawls"
    for batch in _landing_years(_articles(spark, folder)):
        merge_crawls(spark, batch, root)
    return article_versions(read_crawls(spark, root))


def gated_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Run every month through the quality gate; what became of each month's rows."""
    z = Zones(spark, "gated")
    return checked_backfill(spark, _articles(spark, folder), z.raw, z.cleaned, z.curated, f"{z.base}/quarantine")


def outlet_withdrawn(spark: SparkSession, folder: str, outlet: str = "Meridian Wire") -> DataFrame:
    """Build all zones, withdraw one outlet from them, and return the curated zone."""
    z = _built_zones(spark, folder, "withdraw")
    done = withdraw_outlet(spark, outlet, z.raw, z.cleaned, z.curated)
    print(f"withdrawn rows: {done.removed}; quarters rolled up again: {len(done.quarters)}")
    return _curated_zone(spark, z.curated)


def feeds_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Bring all four landing feeds into one set of zones; quarterly statistics over all of them."""
    z = Zones(spark, "feeds")
    lines, refused = parse_json_lines(table(spark, folder, "landing_lines"))
    csv = table(spark, folder, "news_csv")
    wire = table(spark, folder, "wire_items")
    reports = curate_feeds(spark, [
        Feed("json", _articles(spark, folder), parse_published(F.col("published_at"))),
        Feed("json lines", lines, parse_published(F.col("publishedAt"))),
        Feed("csv", csv, parse_iso_z(F.col("published_at")), {"source": "source_name"}),
        Feed("wire", wire, parse_time_field(wire, "pubdate")),
    ], z.raw, z.cleaned, z.curated)
    print(f"rejected records per feed: {reports}; refused lines: {refused.count()}")
    return _curated_zone(spark, z.curated)


# Trends


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The headline words whose share of a language's articles rose most from one month to the next."""
    return trends.rising_words(_cleaned(spark, folder))


def quarter_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each outlet's curated quarter beside the quarter before."""
    z = _built_zones(spark, folder, "changes")
    return trends.quarter_changes(_curated_zone(spark, z.curated))


def headline_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Topics learned from the cleaned headlines, and each language's coverage of them by quarter."""
    cleaned = _cleaned(spark, folder)
    return topic_coverage(cleaned, learn_topics(cleaned))


def collection_growth_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Sum up every landing month, then estimate from the summaries how the collection grew."""
    root = f"{new_work_dir(spark, 'growth')}/summaries"
    summarise_landings(spark, _articles(spark, folder), root)
    return collection_growth(spark, root)
