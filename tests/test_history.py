"""Histories of articles across crawls: versions, late and repeated files, and past states."""

import random
from itertools import groupby

import pytest
from tidings.plans.history import article_versions, merge_crawls, read_crawls
from tidings.sources import fs

COLUMNS = "url string, published_at string, title string, collected_at string, landed_at string"


def _landings():
    """Made-up crawls whose titles change, return and repeat; some with unreadable times."""
    rng = random.Random(5)
    return [(f"u{rng.randrange(25)}", rng.choice(["2020-01-02"] * 5 + ["unknown"]), rng.choice([None, "", "A"]),
             f"2020-01-{rng.randrange(10, 30)}", f"2020-05-0{rng.randrange(1, 9)}") for _ in range(500)]


def _kept(rows):
    best = {}
    for r in rows:
        key, rank = (r[0], r[3]), (r[4], r[1], r[2] is not None, r[2] or "")
        if r[1] != "unknown" and (key not in best or rank > best[key][0]):
            best[key] = (rank, r)
    return [best[key][1] for key in sorted(best)]


def _expected(rows):
    out = []
    for url, crawls in groupby(_kept(rows), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(crawls, key=lambda r: r[1:3])]
        ends = [run[0][3] for run in runs[1:]] + [None]
        out += [(url, i + 1, *run[0][1:3], run[0][3], end, len(run)) for i, (run, end) in enumerate(zip(runs, ends))]
    return out


@pytest.mark.parametrize("seed, cuts", [(1, 1), (2, 4)])
def test_versions_do_not_depend_on_the_order_of_files(spark, work, seed, cuts):
    rows = _landings()
    want = _expected(rows)
    assert max(r[1] for r in want) > 3 and max(r[-1] for r in want) > 2
    random.Random(seed).shuffle(rows)
    for batch in [rows[i::cuts] for i in range(cuts)] + [rows[:40]]:
        merge_crawls(spark, spark.createDataFrame(batch, COLUMNS), work, buckets=3)
    got = article_versions(read_crawls(spark, work))
    assert got.columns == ["url", "version", "published_at", "title", "valid_from", "valid_to", "crawl_count"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


def test_later_crawls_do_not_rewrite_earlier_ones(spark, work):
    crawls = [[(f"u{i}", "2020-01-02", "A", f"2020-01-{day}", "2020-05-01") for i in range(40)] for day in (10, 11, 12)]
    merge_crawls(spark, spark.createDataFrame(crawls[0], COLUMNS), work, buckets=2)
    first = fs.files_below(spark, work)
    for batch in crawls[1:]:
        merge_crawls(spark, spark.createDataFrame(batch, COLUMNS), work, buckets=2)
    assert first and set(first) < set(fs.files_below(spark, work))
    assert {r.crawl_count for r in article_versions(read_crawls(spark, work)).collect()} == {3}
