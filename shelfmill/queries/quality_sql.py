"""DuckDB SQL for the data quality and profiling queries."""

from shelfmill.queries.cleaning_sql import CLEAN_RECORDS
from shelfmill.queries.shared_sql import (
    RAW_AND_CLEAN,
    SUMMARY_AGGREGATES,
    NULLS_PER_COLUMN,
    PRODUCTS,
    RAW,
    RECORDS,
    unpivot_fields,
)

_QUALITY_METRICS = """
    count(*) AS total_rows, count(*) - count(title) AS missing_titles,
    count(*) - count(price) AS missing_prices, count(*) - count(url) AS missing_urls,
    count(*) - count(rating) AS missing_ratings, count(*) - count(DISTINCT url) AS duplicate_urls,
    count(*) FILTER (price < 0) AS negative_prices,
    count(*) FILTER (price > p99) AS outlier_prices"""

QUALITY_REPORT_RAW = f"""
SELECT {_QUALITY_METRICS} FROM (SELECT *, quantile_cont(price, 0.99) OVER () AS p99 FROM {RAW})"""

QUALITY_REPORT_CLEANED = f"""
SELECT {_QUALITY_METRICS}
FROM (SELECT *, quantile_cont(price, 0.99) OVER () AS p99 FROM ({CLEAN_RECORDS}))"""

QUALITY_REPORT_STORED = f"""
SELECT table_name, {_QUALITY_METRICS}
FROM (SELECT *, quantile_cont(price, 0.99) OVER (PARTITION BY table_name) AS p99
      FROM (SELECT DISTINCT ON (table_name, url) * FROM {RAW_AND_CLEAN}
            WHERE title || price || url IS NOT NULL ORDER BY id))
GROUP BY table_name"""

QUALITY_BY_RUN_AND_SOURCE = f"""
SELECT run_date, lower(source) AS source, {_QUALITY_METRICS}
FROM (SELECT *, quantile_cont(price, 0.99) OVER (PARTITION BY run_date, lower(source)) AS p99
      FROM (SELECT DISTINCT * FROM {RECORDS}))
GROUP BY 1, 2"""

NULL_AND_DISTINCT_COUNTS = f"""
SELECT * EXCLUDE (sources, categories),
       CASE column_name WHEN 'source' THEN sources WHEN 'category' THEN categories
       END AS distinct_values
FROM (SELECT table_name, {NULLS_PER_COLUMN},
             count(DISTINCT source) AS sources, count(DISTINCT category) AS categories
      FROM {RAW_AND_CLEAN} GROUP BY table_name)"""

DESCRIBE_NUMERIC_FIELDS = f"""
SELECT table_name, field, {SUMMARY_AGGREGATES} FROM {unpivot_fields(RAW_AND_CLEAN)} GROUP BY table_name, field"""

BUSINESS_TOTALS = f"""
SELECT table_name, count(*) AS total_products,
       sum(greatest(review_count, 0))::BIGINT AS total_reviews,
       count(*) FILTER (review_count > 0) AS products_with_reviews
FROM {RAW_AND_CLEAN} GROUP BY table_name"""

PROFILE_TEXT_COLUMNS = """
SELECT column_name, sum(times)::BIGINT AS n, count(text) AS distinct_values,
       first(text ORDER BY times DESC, text) AS top, max(times) AS freq
FROM (SELECT column_name, text, count(text) AS times
      FROM (SELECT unnest(['source', 'category', 'title', 'url', 'img_url']) AS column_name,
                   unnest([source, category, title, url, img_url]) AS text
            FROM products_raw)
      GROUP BY column_name, text)
GROUP BY column_name"""

PRICE_DRIFT_BY_CATEGORY = f"""
WITH prices AS (SELECT true AS is_stored, category, price FROM {PRODUCTS}
                UNION ALL SELECT false, category, price FROM ({CLEAN_RECORDS})),
     limits AS (SELECT category, quantile_cont(price, {[n / 8 for n in range(1, 8)]}) AS edges
                FROM {PRODUCTS} WHERE price IS NOT NULL GROUP BY category),
     bands AS (SELECT category, count(*) FILTER (is_stored) AS a,
                      count(*) FILTER (NOT is_stored) AS b
               FROM prices JOIN limits USING (category) WHERE price IS NOT NULL
               GROUP BY category, len(list_filter(edges, lambda e: e < price)))
SELECT category, sum(a)::BIGINT AS stored, sum(b)::BIGINT AS arriving,
       sum((q - p) * ln(q / p)) AS drift
FROM (SELECT *, (a + 0.5) / sum(a + 0.5) OVER (PARTITION BY category) AS p,
             (b + 0.5) / sum(b + 0.5) OVER (PARTITION BY category) AS q FROM bands)
GROUP BY category HAVING arriving > 0"""

COLLECTION_COVERAGE = f"""
WITH delivered AS (
        SELECT run_date, lower(source) AS s, lower(category) AS c,
               count(DISTINCT record_id) AS n,
               count(DISTINCT url) FILTER (title IS NOT NULL AND price IS NOT NULL) AS usable
        FROM {RECORDS} GROUP BY ALL),
     expected AS (
        SELECT DISTINCT run_date, lower(source) AS s, lower(category) AS c, true AS configured
        FROM shop_categories, (SELECT DISTINCT run_date FROM scraped_records))
SELECT run_date, s AS source, c AS category, coalesce(n, 0) AS records,
       coalesce(usable, 0) AS listings,
       CASE WHEN configured IS NULL THEN 'unconfigured' WHEN n IS NULL THEN 'missing'
            WHEN usable = 0 THEN 'unusable' ELSE 'ok' END AS status,
       max(run_date) FILTER (usable > 0) OVER (PARTITION BY s, c ORDER BY run_date) AS last_good_run
FROM delivered FULL JOIN expected USING (run_date, s, c)"""
