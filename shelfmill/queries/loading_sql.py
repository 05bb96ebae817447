"""DuckDB SQL for the results of the loading queries."""

from shelfmill.queries.history_sql import PRICE_OBSERVATIONS
from shelfmill.queries.shared_sql import (
    FILE_RECORDS,
    NORMALIZED_COLUMNS,
    PRODUCTS,
    RAW,
    RECORDS,
)

LOAD_JSON_FILES = f"SELECT * FROM {FILE_RECORDS}"

# Records to append to the raw table, without the IDs assigned on insert.
NEW_RAW_RECORDS = f"""
SELECT * EXCLUDE (run_date, price_text)
       REPLACE (coalesce(scraped_at, to_timestamp(epoch(run_date))) AS scraped_at)
FROM (SELECT DISTINCT ON (url) * FROM {RECORDS} ORDER BY record_id) r
WHERE NOT EXISTS (SELECT 1 FROM products_raw s WHERE s.url IS NOT DISTINCT FROM r.url)"""

PROCESS_RAW_TO_CLEAN = f"""
SELECT DISTINCT ON (url) * REPLACE ({NORMALIZED_COLUMNS}) FROM {RAW}
WHERE title || price || url IS NOT NULL AND url NOT IN (SELECT url FROM products)
ORDER BY id"""

STORE_CLEAN_WITH_REJECTS = f"""
SELECT DISTINCT ON (url) record_id, url, price_text, price,
       CASE WHEN url IN (SELECT url FROM products) THEN 'already_stored'
            WHEN price IS NULL THEN 'rejected' ELSE 'inserted' END AS outcome
FROM {RECORDS} WHERE title || price_text || url IS NOT NULL ORDER BY record_id"""

REFRESH_STORED_PRICES = f"""
WITH latest AS (SELECT DISTINCT ON (url) * FROM {PRICE_OBSERVATIONS} WHERE title IS NOT NULL
                ORDER BY scraped_at DESC, record_id DESC)
SELECT url,
       CASE WHEN p.id IS NULL THEN 'inserted'
            WHEN r.scraped_at > coalesce(p.scraped_at, '-infinity') THEN 'updated'
            ELSE 'kept' END AS action,
       coalesce(p.title, r.title) AS title, if(action = 'kept', p.price, r.price) AS price,
       if(action = 'kept', p.scraped_at, r.scraped_at) AS scraped_at
FROM products p FULL JOIN latest r USING (url)"""

BACKFILL_DAILY_LOADS = f"""
SELECT run_date, received, raw_added, received - raw_added AS skipped, clean_added,
       (sum(clean_added) OVER (ORDER BY run_date))::BIGINT AS clean_total
FROM (SELECT run_date, count(*) AS received, count(*) FILTER (is_first) AS raw_added,
             count(*) FILTER (is_first AND title || price || url IS NOT NULL) AS clean_added
      FROM (SELECT *,
                   row_number() OVER (PARTITION BY url ORDER BY run_date, record_id) = 1 AS is_first
            FROM (SELECT DISTINCT * FROM {RECORDS}))
      GROUP BY run_date)"""

RESUME_STOPPED_RUN = f"""
WITH all_raw AS (SELECT 0 AS load, id, source, title, price, url FROM {RAW}
                 UNION ALL SELECT 1, record_id, source, title, price, url FROM ({NEW_RAW_RECORDS})),
     added AS (SELECT DISTINCT ON (url) lower(source) AS source, price, url FROM all_raw
               WHERE title || price || url IS NOT NULL AND url NOT IN (SELECT url FROM products)
               ORDER BY load, id)
SELECT table_name, source, count(*) AS row_count, count(DISTINCT url) AS urls,
       coalesce(sum(price), 0) AS price_sum
FROM (SELECT 'products_raw' AS table_name, source, price, url FROM all_raw
      UNION ALL SELECT 'products', source, price, url FROM {PRODUCTS}
      UNION ALL SELECT 'products', * FROM added)
GROUP BY table_name, source"""
