"""DuckDB SQL for the filter, preview and export queries."""

from shelfmill.queries.shared_sql import RAW_AND_CLEAN, PRODUCTS, RAW, parse_double

# Assumes that all regex patterns in the filter requests are valid.
RUN_FILTER_REQUESTS = f"""
WITH judged AS (
    SELECT *, {parse_double('operand')} AS bound,
           field_name IN ('id', 'price', 'rating', 'review_count') AS on_number,
           field_name IN ('source', 'category', 'title', 'url', 'img_url') AS on_text,
           CASE WHEN NOT (on_number OR on_text OR field_name = 'scraped_at') THEN 'unknown_column'
                WHEN op NOT IN ('==', '!=', '>', '<', '>=', '<=', 'contains', 'not contains')
                    THEN 'unknown_operator'
                WHEN field_name = 'scraped_at' OR on_text AND op IN ('>', '<', '>=', '<=')
                    OR on_number AND op LIKE '%contains' THEN 'wrong_type'
                WHEN on_number AND bound IS NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM filter_requests),
cells AS (
    SELECT table_name = 'products' AS use_clean, id,
           unnest(['id', 'price', 'rating', 'review_count',
                   'source', 'category', 'title', 'url', 'img_url']) AS field_name,
           unnest([id::DOUBLE, price, rating, review_count]) AS v,
           unnest([NULL, NULL, NULL, NULL, source, category, title, url, img_url]) AS text
    FROM {RAW_AND_CLEAN}),
hits AS (
    SELECT request_no, count(*) AS matches, list(id ORDER BY id)[1:20] AS first_ids
    FROM judged JOIN cells USING (use_clean, field_name)
    WHERE CASE WHEN status <> 'ok' THEN false
               WHEN op = '==' THEN if(on_number, abs(v - bound) < 0.0001, text = operand)
               WHEN op = '!='
                   THEN if(on_number, abs(v - bound) > 0.0001, text IS DISTINCT FROM operand)
               WHEN op = '>' THEN v > bound WHEN op = '>=' THEN v >= bound
               WHEN op = '<' THEN v < bound WHEN op = '<=' THEN v <= bound
               ELSE coalesce(regexp_matches(text, operand, 'i'), false) = (op = 'contains') END
    GROUP BY request_no)
SELECT request_no, status, CASE WHEN status = 'ok' THEN coalesce(matches, 0) END AS matches,
       CASE WHEN status = 'ok' THEN coalesce(first_ids, []) END AS first_ids
FROM judged LEFT JOIN hits USING (request_no)"""

FILTER_PRICE_EQUAL = """
SELECT id, source, category, title, price, url FROM products WHERE abs(price - 49.99) < 0.0001"""

FILTER_TITLE_PATTERN = """
SELECT id, source, category, title, price, url FROM products
WHERE regexp_matches(title, 'gaming|rosé|(16|32)gb', 'i')
  AND NOT regexp_matches(title, 'refurbished|open box', 'i')
  AND category IS DISTINCT FROM 'displays'"""

FILTER_PRICE_RANGE = """
SELECT id, source, category, title, price, url FROM products_raw WHERE price BETWEEN 50 AND 500"""

PREVIEW_HEAD_TAIL = f"""
SELECT table_name, side,
       (row_number() OVER (PARTITION BY table_name, side ORDER BY id))::INT AS row_no,
       * EXCLUDE (table_name, side)
FROM (SELECT 'head' AS side, * FROM {RAW_AND_CLEAN}
      QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY id) <= 10
      UNION ALL SELECT 'tail', * FROM {RAW_AND_CLEAN}
      QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY id DESC) <= 10)"""


def _format_amount(value: str) -> str:
    fixed_point = f"printf('%.2f', {value})"
    reversed_with_commas = (
        rf"regexp_replace(reverse({fixed_point}), '([0-9]{{3}})\B', '\1,', 'g')"
    )
    return f"coalesce(reverse({reversed_with_commas}), '')"


FORMAT_REPORT_ROWS = f"""
SELECT id, {_format_amount('price')} AS price_text, {_format_amount('rating')} AS rating_text,
       coalesce(printf('%,d', review_count), '') AS reviews_text,
       if(length(url) > 60, left(url, 60) || '...', url) AS url_label, url
FROM {PRODUCTS}"""

FILTER_AND_EXPORT = f"SELECT * FROM {PRODUCTS} WHERE price > 1200"

EXPORT_PRODUCTS = f"""
SELECT unnest(['csv', 'json']) AS file_type, * FROM {PRODUCTS}
WHERE source = 'zorvemart' AND category = 'notebooks'"""

EXPORT_RAW_JSON = f"SELECT * FROM {RAW}"
