"""DuckDB SQL for the final results of the streaming queries."""

from shelfmill.queries.history_sql import PRICE_OBSERVATIONS
from shelfmill.queries.shared_sql import (
    BLOCK_REASON,
    CLEAN_FROM_RECORDS,
    PARSED_FILES,
    RECORDS,
    utc,
)

STREAM_INGEST_AND_CLEAN = f"SELECT * FROM {CLEAN_FROM_RECORDS}"

STREAM_JSON_FILES = f"""
SELECT file_id, file_name, objects IS NOT NULL AS accepted, coalesce(len(objects), 0) AS records,
       coalesce(len(list_filter(objects, lambda o: json_type(o, 'title') <> 'NULL'
           AND json_type(o, 'price') <> 'NULL' AND json_type(o, 'url') <> 'NULL')), 0) AS complete
FROM {PARSED_FILES}"""

STREAM_DAILY_TRENDS = f"""
SELECT {utc('scraped_at')}::DATE AS day, lower(category) AS category, lower(source) AS source,
       count(*) AS sightings, avg(price) AS avg_price,
       avg(coalesce(review_count, 0)) AS avg_review_count
FROM (SELECT DISTINCT * FROM {RECORDS})
WHERE source || category || price IS NOT NULL AND scraped_at IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_QUALITY_COUNTERS = f"""
SELECT lower(source) AS source, count(*) AS total_rows, count(*) - count(title) AS missing_titles,
       count(*) - count(price) AS missing_prices, count(*) - count(url) AS missing_urls,
       count(*) - count(rating) AS missing_ratings, count(*) FILTER (price < 0) AS negative_prices,
       count(*) FILTER ({utc('scraped_at')} < run_date) AS late_rows, max(scraped_at) AS last_seen
FROM {RECORDS} GROUP BY 1"""

STREAM_BLOCKED_PAGES = f"""
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS pages, count({BLOCK_REASON}) AS blocked, blocked / pages AS blocked_share
FROM listing_pages WHERE source IS NOT NULL GROUP BY 1, 2"""

STREAM_LATEST_PRICES = f"""
SELECT url, last(record_id ORDER BY scraped_at, record_id) AS record_id,
       last(price ORDER BY scraped_at, record_id) AS price, max(scraped_at) AS last_seen,
       min(scraped_at) AS first_seen, min(price) AS min_price, max(price) AS max_price
FROM {PRICE_OBSERVATIONS} GROUP BY url"""
