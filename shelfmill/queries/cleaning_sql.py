"""DuckDB SQL for the cleaning and audit queries."""

from shelfmill.queries.shared_sql import (
    NORMALIZED_COLUMNS,
    PRODUCTS,
    RAW,
    RECORDS,
    parse_double,
    trimmed,
)

CLEAN_RECORDS = f"""
SELECT DISTINCT ON (url) * EXCLUDE (run_date, price_text) REPLACE ({NORMALIZED_COLUMNS})
FROM {RECORDS} WHERE title IS NOT NULL AND price_text IS NOT NULL AND url IS NOT NULL
ORDER BY record_id"""

FILL_CATEGORY_FROM_URL = """
SELECT record_id, lower(r.source) AS source, arg_min(c.category, c.entry_no) AS category
FROM scraped_records r
LEFT JOIN shop_categories c ON c.source = lower(r.source) AND contains(r.url, c.url_path)
WHERE coalesce(r.category, '') = ''
GROUP BY 1, 2"""

UNPARSABLE_VALUES_REPORT = f"""
SELECT field, raw_text, count(*) AS records, count(DISTINCT lower(source)) AS sources,
       min(record_id) AS first_record_id
FROM (SELECT record_id, source, unnest(['price', 'rating', 'review_count']) AS field,
             unnest([price, rating, review_count]) AS raw_text
      FROM (SELECT DISTINCT * FROM scraped_records))
WHERE raw_text IS NOT NULL AND {parse_double('raw_text')} IS NULL
GROUP BY field, raw_text"""

_CLEANING_OUTCOMES = (
    "redelivered",
    "no_title",
    "no_price",
    "no_url",
    "repeated_url",
    "bad_price",
    "kept",
)

CLEANING_LOSSES_BY_SOURCE = f"""
SELECT lower(source) AS source, count(*) AS received,
       {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in _CLEANING_OUTCOMES)}
FROM (SELECT source,
             CASE WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'redelivered'
                  WHEN title IS NULL THEN 'no_title'
                  WHEN price_text IS NULL THEN 'no_price'
                  WHEN url IS NULL THEN 'no_url'
                  WHEN record_id > min(record_id) FILTER (title || price_text IS NOT NULL)
                                   OVER (PARTITION BY url) THEN 'repeated_url'
                  WHEN price IS NULL THEN 'bad_price' ELSE 'kept' END AS fate
      FROM {RECORDS})
GROUP BY 1"""

REPEATED_URL_REPORT = f"""
SELECT url, count(*) AS records, min(record_id) AS first_record_id,
       count(DISTINCT run_date) AS runs, count(DISTINCT title) AS titles,
       count(DISTINCT lower(category)) AS categories, count(DISTINCT price) AS prices,
       min(price) AS min_price, max(price) AS max_price
FROM (SELECT DISTINCT * FROM {RECORDS}) WHERE url IS NOT NULL
GROUP BY url HAVING count(*) > 1"""

URL_VARIANT_REPORT = f"""
SELECT rtrim(parts.path || '?' || array_to_string(kept, '&'), '?&') AS address,
       count(DISTINCT url) AS spellings, count(DISTINCT record_id) AS records,
       arg_min(url, record_id) AS first_url
FROM (SELECT record_id, url,
             regexp_extract(lower({trimmed('url')}), '^([^?#]*)[?]?([^#]*)', ['path', 'query'])
                 AS parts,
             list_filter(split(parts['query'], '&'),
                         lambda p: NOT regexp_matches(p, '^(from|ref|utm_[a-z]+)=')) || [''] AS kept
      FROM scraped_records WHERE url IS NOT NULL)
GROUP BY address HAVING spellings > 1"""

RECONCILE_RAW_AND_CLEAN = f"""
WITH counted AS (SELECT url, count(*) AS n FROM products_raw WHERE url IS NOT NULL GROUP BY url),
     usable AS (SELECT DISTINCT ON (url) url, id, price FROM {RAW}
                WHERE title IS NOT NULL AND price IS NOT NULL ORDER BY id)
SELECT url, coalesce(n, 0) AS raw_rows, r.id AS raw_id, r.price AS raw_price,
       c.id AS clean_id, c.price AS clean_price,
       CASE WHEN c.id IS NULL THEN if(r.id IS NULL, 'unusable', 'pending')
            WHEN r.id IS NULL THEN 'no_raw'
            WHEN abs(r.price - c.price) < 0.0001 THEN 'same' ELSE 'price_differs' END AS status
FROM counted LEFT JOIN usable r USING (url) FULL JOIN {PRODUCTS} c USING (url)"""
