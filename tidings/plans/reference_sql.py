"""Reference SQL (DuckDB dialect) stating what several runs return, for testing them.

Each constant is a complete query over the landing tables registered as views under
their own names. ``PUBLISHED_TS`` restates the publication-time reader: the fixed
patterns on the whole text, then ISO 8601 text that starts with a four-digit year.
"""

# Publication time of ``news_items.published_at`` as a UTC timestamp, null when unreadable.
PUBLISHED_TS = r"""
CASE
  WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
    THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ')
  WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
    THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%S.%gZ')
  WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(published_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN try_strptime(published_at, '%Y-%m-%d')
  WHEN regexp_full_match(published_at, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(published_at, '%Y/%m/%d %H:%M:%S')
  WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
    THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
         - to_minutes(CAST((CASE WHEN substr(published_at, 20, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(published_at, 21, 2) AS INTEGER) * 60 + CAST(substr(published_at, 24, 2) AS INTEGER)) AS BIGINT))
  ELSE (
    WITH t AS (SELECT trim(published_at, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS s)
    SELECT CASE
      WHEN regexp_full_match(s, '[0-9]{4}')
        THEN make_timestamp(CAST(s AS BIGINT), 1, 1, 0, 0, 0)
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') AND CAST(substr(s, 6, 2) AS INTEGER) BETWEEN 1 AND 12
        THEN make_timestamp(CAST(substr(s, 1, 4) AS BIGINT), CAST(substr(s, 6, 2) AS BIGINT), 1, 0, 0, 0)
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(s, '%Y-%m-%d')
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
        THEN try_strptime(replace(substr(s, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
          + to_microseconds(CAST(coalesce(rpad(substr(regexp_extract(s, '\.([0-9]+)', 1), 1, 6), 6, '0'), '0') AS BIGINT))
          - to_minutes(CAST(coalesce(
              (CASE WHEN regexp_extract(s, '([+-])[0-9]{2}:[0-9]{2}$', 1) = '-' THEN -1 ELSE 1 END)
              * (CAST(nullif(regexp_extract(s, '[+-]([0-9]{2}):[0-9]{2}$', 1), '') AS INTEGER) * 60
                 + CAST(nullif(regexp_extract(s, '[+-][0-9]{2}:([0-9]{2})$', 1), '') AS INTEGER)), 0) AS BIGINT))
    END FROM t)
END
"""

# Headline normalisation: non-word runs to one space, trimmed, lower-cased. DuckDB lower-
# cases a few characters (dotted capital I, final sigma) differently, so only emptiness
# and counts built on it are compared.
CLEAN_HEADLINE = r"""lower(trim(regexp_replace(coalesce(en_title, title, ''), '[^\p{L}\p{N}_]+', ' ', 'g')))"""

PARSED = f"parsed AS (SELECT *, ({PUBLISHED_TS}) AS published_ts FROM news_items)"
RAW = f"{PARSED}, raw AS (SELECT *, CAST(year(published_ts) AS INTEGER) AS year, CAST(month(published_ts) AS INTEGER) AS month FROM parsed WHERE published_ts IS NOT NULL)"
CLEANED = f"{RAW}, cleaned AS (SELECT *, {CLEAN_HEADLINE} AS clean_headline, CAST(0.0 AS FLOAT) AS sentiment_score FROM raw WHERE {CLEAN_HEADLINE} <> '')"

PUBLISHED_TIMES = f"WITH {PARSED} SELECT published_at, published_ts FROM parsed"

MONTHLY_INGEST_COUNTS = f"""WITH {RAW}
SELECT year, month, count(*) AS row_count FROM raw GROUP BY year, month ORDER BY year, month"""

LANGUAGE_SOURCE_QUARTERS = f"""WITH {CLEANED}
SELECT year, CAST(quarter(published_ts) AS INTEGER) AS quarter, language, source_name,
       count(*) AS article_count, avg(sentiment_score) AS avg_sentiment
FROM cleaned GROUP BY ALL"""

CATEGORY_QUARTERS = f"""WITH {CLEANED}
SELECT year, CAST(quarter(published_ts) AS INTEGER) AS quarter, category,
       count(*) AS article_count, avg(sentiment_score) AS avg_sentiment
FROM cleaned GROUP BY ALL"""

COUNTRY_CATEGORY_QUARTERS = f"""WITH {CLEANED}
SELECT year, CAST(quarter(published_ts) AS INTEGER) AS quarter, country, category,
       count(*) AS article_count, avg(sentiment_score) AS avg_sentiment
FROM cleaned GROUP BY ALL"""

REJECTED_BY_FILE = f"""WITH {PARSED}
SELECT file_name, count(*) AS total_rows, count(*) FILTER (WHERE published_ts IS NULL) AS rejected_rows,
       count(*) FILTER (WHERE published_at IS NULL) AS null_rows,
       min(published_at COLLATE "C") FILTER (WHERE published_ts IS NULL) AS sample_value
FROM parsed GROUP BY file_name"""

HEADLINE_SOURCES = f"""WITH {RAW}
SELECT language, count(*) AS rows,
       count(*) FILTER (WHERE en_title IS NOT NULL) AS from_en_title,
       count(*) FILTER (WHERE en_title IS NULL AND title IS NOT NULL) AS from_title,
       count(*) FILTER (WHERE en_title IS NULL AND title IS NULL) AS no_headline,
       count(*) FILTER (WHERE {CLEAN_HEADLINE} = '') AS dropped_empty
FROM raw GROUP BY language"""

LATE_LANDINGS = f"""WITH {RAW}, aged AS (
  SELECT *, CAST((year(landed_at AT TIME ZONE 'UTC') * 12 + month(landed_at AT TIME ZONE 'UTC'))
                 - (year * 12 + month) AS INTEGER) AS months_late FROM raw)
SELECT year, month, months_late, count(*) AS row_count, count(DISTINCT file_name) AS distinct_files
FROM aged WHERE months_late > 0 GROUP BY ALL"""

RECRAWLS = """SELECT url, count(*) AS row_count, count(DISTINCT collected_at) AS crawl_count,
       count(DISTINCT title) AS title_versions, min(collected_at) AS first_collected,
       max(collected_at) AS last_collected, count(DISTINCT title) > 1 AS changed
FROM news_items GROUP BY url HAVING count(*) > 1"""

LABEL_AUDIT = """WITH per_label AS (
  SELECT url, label, count(*) AS n, max(labeled_at) AS latest FROM headline_labels GROUP BY url, label
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY n DESC, latest DESC, label DESC) AS r FROM per_label
)
SELECT url, sum(n) AS label_count, count(*) AS distinct_labels, count(*) = 1 AS agreed,
       max(label) FILTER (WHERE r = 1) AS majority_label,
       url IN (SELECT url FROM news_items) AS in_articles
FROM ranked GROUP BY url"""

REPEATED_ROWS = f"""WITH {RAW}, d AS (SELECT DISTINCT * FROM raw)
SELECT r.year, r.month, r.row_count, d.distinct_rows, r.row_count - d.distinct_rows AS repeated_rows, r.distinct_urls
FROM (SELECT year, month, count(*) AS row_count, count(DISTINCT url) AS distinct_urls FROM raw GROUP BY ALL) r
JOIN (SELECT year, month, count(*) AS distinct_rows FROM d GROUP BY ALL) d USING (year, month)"""

CSV_PUBLISHED_TIMES = """SELECT id, published_at,
  CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
       THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END AS published_ts
FROM news_csv"""

CSV_MONTH_HISTOGRAM = f"""WITH p AS ({CSV_PUBLISHED_TIMES})
SELECT CAST(month(published_ts) AS INTEGER) AS month, count(*) AS row_count
FROM p WHERE published_ts IS NOT NULL GROUP BY ALL ORDER BY month"""

WIRE_PUBLISHED_TIMES = """SELECT item_id, pubdate, make_timestamp(pubdate * 1000000) AS published_ts FROM wire_items"""

CHOSEN_HEADLINES = """SELECT language, title, en_title, coalesce(en_title, title) AS headline FROM news_items"""

MONTH_RANGE = f"""WITH {RAW}
SELECT url, published_at, published_ts, year, month FROM raw WHERE year * 100 + month BETWEEN 201811 AND 201902"""

PARTITION_LABELS = f"""WITH {RAW}
SELECT url, published_ts, year, month, year * 100 + month AS month_key,
       printf('year=%d/month=%02d', year, month) AS month_dir FROM raw"""


CURRENT_ARTICLES = f"""WITH {PARSED}
SELECT url, published_at, title, en_title, description, en_description, content, language, source_id, source_name, author,
       country, category, collected_at, file_name, landed_at, published_ts
FROM parsed WHERE published_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY collected_at DESC, landed_at DESC, published_at DESC NULLS LAST,
  title DESC NULLS LAST, en_title DESC NULLS LAST, description DESC NULLS LAST, en_description DESC NULLS LAST,
  content DESC NULLS LAST, language DESC NULLS LAST, source_id DESC NULLS LAST, source_name DESC NULLS LAST,
  author DESC NULLS LAST, country DESC NULLS LAST, category DESC NULLS LAST, file_name DESC NULLS LAST) = 1"""

# Versions of an article: runs of crawls that agree in every field.
_FIELDS = """published_at, title, en_title, description, en_description, content, language, source_id, source_name, author,
  country, category"""
ARTICLE_VERSIONS = f"""WITH {PARSED}, crawls AS (
  SELECT url, collected_at, {_FIELDS}, CAST(to_json([{_FIELDS}]) AS VARCHAR) AS fields FROM parsed WHERE published_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url, collected_at ORDER BY landed_at DESC, {
    ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _FIELDS.split(","))}) = 1),
changes AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND fields IS NOT DISTINCT FROM lag(fields) OVER w THEN 0 ELSE 1 END AS new
            FROM crawls WINDOW w AS (PARTITION BY url ORDER BY collected_at)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY url ORDER BY collected_at) AS version FROM changes),
runs AS (SELECT url, CAST(version AS INTEGER) AS version, {_FIELDS}, min(collected_at) AS valid_from, count(*) AS crawl_count
         FROM numbered GROUP BY ALL)
SELECT url, version, {_FIELDS}, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY version) AS valid_to, crawl_count
FROM runs"""

GATED_MONTHS = f"""WITH {PARSED}, judged AS (
  SELECT CAST(year(published_ts) AS INTEGER) AS year, CAST(month(published_ts) AS INTEGER) AS month,
         CASE WHEN published_ts IS NULL THEN 'rejected' WHEN {CLEAN_HEADLINE} = '' THEN 'empty'
              WHEN language IS NULL OR source_name IS NULL THEN 'quarantined' ELSE 'published' END AS fate FROM parsed)
SELECT year, month, count(*) AS landed_rows, count(*) FILTER (fate = 'rejected') AS rejected_rows,
       count(*) FILTER (fate = 'empty') AS empty_rows, count(*) FILTER (fate = 'quarantined') AS quarantined_rows,
       count(*) FILTER (fate = 'published') AS published_rows FROM judged GROUP BY ALL"""

QUARTERS_WITHOUT_OUTLET = f"""SELECT * FROM ({LANGUAGE_SOURCE_QUARTERS})
WHERE source_name IS NULL OR lower(trim(source_name)) <> 'meridian wire'"""

QUARTER_CHANGES = f"""WITH curated AS (SELECT *, year * 4 + quarter AS q FROM ({LANGUAGE_SOURCE_QUARTERS})),
wanted AS (SELECT q, language, source_name FROM curated
           UNION SELECT q + 1, language, source_name FROM curated WHERE q < (SELECT max(q) FROM curated))
SELECT CAST((w.q - 1) // 4 AS INTEGER) AS year, CAST((w.q - 1) % 4 + 1 AS INTEGER) AS quarter, w.language, w.source_name,
       coalesce(a.article_count, 0) AS article_count, coalesce(b.article_count, 0) AS previous_count,
       coalesce(a.article_count, 0) / b.article_count - 1 AS growth, a.avg_sentiment, b.avg_sentiment AS previous_sentiment
FROM wanted w
LEFT JOIN curated a ON a.q = w.q AND a.language IS NOT DISTINCT FROM w.language AND a.source_name IS NOT DISTINCT FROM w.source_name
LEFT JOIN curated b ON b.q = w.q - 1 AND b.language IS NOT DISTINCT FROM w.language AND b.source_name IS NOT DISTINCT FROM w.source_name"""
