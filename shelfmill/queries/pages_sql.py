"""DuckDB SQL for the page queries that need no HTML parsing."""

from shelfmill.queries.shared_sql import BLOCK_REASON

DETECT_BLOCKED_PAGES = f"""
SELECT page_id, source, url, {BLOCK_REASON} AS reason
FROM listing_pages WHERE reason IS NOT NULL"""

PAGES_TO_REFETCH = """
SELECT crawl_id, source, url, count(*) OVER address AS attempts,
       status AS last_status, fetched_at AS last_fetched_at,
       count(*) OVER address < max_retries
           AND (status IS NULL OR status IN (408, 429, 500, 502, 503, 504, 522, 524)) AS retry
FROM listing_pages JOIN shops USING (source)
WINDOW address AS (PARTITION BY crawl_id, source, url)
QUALIFY row_number() OVER (address ORDER BY fetched_at DESC, page_id DESC) = 1
    AND count(*) FILTER (status = 200) OVER address = 0"""
