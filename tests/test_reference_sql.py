"""Runs over the landing tables compared with their reference SQL in DuckDB."""

import pytest

from tidings.plans import reference_sql as ref
from tidings.plans import runs
from tests.helpers import assert_same_rows

CASES = [
    (runs.published_ts, ref.PUBLISHED_TIMES),
    (runs.csv_published_ts, ref.CSV_PUBLISHED_TIMES),
    (runs.wire_published_ts, ref.WIRE_PUBLISHED_TIMES),
    (runs.headline_choice, ref.CHOSEN_HEADLINES),
    (runs.csv_month_histogram, ref.CSV_MONTH_HISTOGRAM),
    (runs.articles_in_month_range, ref.MONTH_RANGE),
    (runs.partition_labels, ref.PARTITION_LABELS),
    (runs.ingest_month_counts, ref.MONTHLY_INGEST_COUNTS),
    (runs.language_source_quarters, ref.LANGUAGE_SOURCE_QUARTERS),
    (runs.category_quarters, ref.CATEGORY_QUARTERS),
    (runs.country_category_quarters, ref.COUNTRY_CATEGORY_QUARTERS),
    (runs.rejected_by_file, ref.REJECTED_BY_FILE),
    (runs.headline_sources, ref.HEADLINE_SOURCES),
    (runs.late_landings, ref.LATE_LANDINGS),
    (runs.recrawls, ref.RECRAWLS),
    (runs.label_audit, ref.LABEL_AUDIT),
    (runs.repeated_rows, ref.REPEATED_ROWS),
    (runs.current_articles, ref.CURRENT_ARTICLES),
    (runs.version_history, ref.ARTICLE_VERSIONS),
    (runs.gated_backfill, ref.GATED_MONTHS),
    (runs.outlet_withdrawn, ref.QUARTERS_WITHOUT_OUTLET),
    (runs.quarter_changes, ref.QUARTER_CHANGES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_run_matches_reference_sql(spark, data_dir, folder, run, sql):
    path = f"{data_dir}/{folder}"
    n = assert_same_rows(run(spark, path), path, sql)
    assert n > 0
