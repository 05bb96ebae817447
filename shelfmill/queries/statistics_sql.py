"""DuckDB SQL for the summary statistics and shop comparison queries."""

from shelfmill.queries.shared_sql import (
    SUMMARY_AGGREGATES,
    PRODUCTS,
    TITLE_KEY,
    comparison,
    unpivot_fields,
)

SUMMARY_STATISTICS = f"""
SELECT field, n, if(field = 'review_count', total::BIGINT, n) AS reported_count,
       * EXCLUDE (field, n)
FROM (SELECT field, {SUMMARY_AGGREGATES}, coalesce(sum(v), 0) AS total
      FROM {unpivot_fields(PRODUCTS, missing="v < 0")} GROUP BY field)"""

_GROUPED = f"""(
    SELECT *, unnest(['category', 'source']) AS group_type,
           unnest([category, source]) AS group_value
    FROM {PRODUCTS})"""

STATISTICS_BY_GROUP = f"""
SELECT group_type, group_value, field, {SUMMARY_AGGREGATES} FROM {unpivot_fields(_GROUPED, missing="v < 0")}
WHERE group_value IS NOT NULL GROUP BY group_type, group_value, field"""

_FLAT_MEASURES = ", ".join(
    f"{statistic}({expr}::DOUBLE) AS {field}_{statistic}"
    for field, expr in [
        ("price", "price"),
        ("rating", "nullif(rating, -1)"),
        ("review_count", "nullif(review_count, -1)"),
    ]
    for statistic in ("count", "mean", "min", "max", "median")
)

FLAT_GROUPED_SUMMARY = f"""
SELECT group_type, group_value, {_FLAT_MEASURES}
FROM {_GROUPED} WHERE group_value IS NOT NULL GROUP BY group_type, group_value"""

CATEGORY_SOURCE_TRENDS = f"""
SELECT unnest(['price_trend', 'review_trend']) AS trend_type, category, source,
       unnest([avg(price), avg(review_count)]) AS value
FROM {PRODUCTS} WHERE category IS NOT NULL AND source IS NOT NULL GROUP BY category, source"""

SHARED_CATEGORIES = """
SELECT category, count(DISTINCT source) AS source_count,
       list(DISTINCT source ORDER BY source) AS sources, count(*) AS products
FROM products WHERE category IS NOT NULL AND source IS NOT NULL
GROUP BY category HAVING source_count >= 2"""

COMPARE_SOURCES = comparison(PRODUCTS)

COMPARE_TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY category, source))::INT AS row_no, * FROM ({COMPARE_SOURCES})
WHERE category IN (SELECT category FROM ({SHARED_CATEGORIES})
                   ORDER BY products DESC, category LIMIT 7)
ORDER BY row_no LIMIT 21"""

CHEAPEST_SOURCE_PER_TITLE = f"""
WITH offers AS (SELECT id, source, price, {TITLE_KEY} AS title_key FROM {PRODUCTS}
                WHERE source IS NOT NULL AND price > 0 AND title_key <> ''),
     best AS (SELECT DISTINCT ON (title_key) * FROM offers ORDER BY price, id)
SELECT title_key, count(DISTINCT o.source) AS sources, count(*) AS listings, b.id AS best_id,
       b.source AS best_source, b.price AS best_price,
       min(o.price) FILTER (o.source <> b.source) AS next_price, max(o.price) AS max_price
FROM offers o JOIN best b USING (title_key)
GROUP BY title_key, b.id, b.source, b.price HAVING sources >= 2"""

SHOP_PRICE_POSITIONS = f"""
WITH offers AS (SELECT {TITLE_KEY} AS title_key, source, min(price) AS price FROM {PRODUCTS}
                WHERE source IS NOT NULL AND price > 0 GROUP BY 1, 2)
SELECT source, count(*) AS shared_titles, count(*) FILTER (is_cheapest) AS cheapest,
       geomean(ratio) AS price_level
FROM (SELECT own.source, own.price / geomean(rival.price) AS ratio,
             own.price <= min(rival.price) AS is_cheapest
      FROM offers own JOIN offers rival USING (title_key)
      WHERE own.source <> rival.source AND title_key <> ''
      GROUP BY title_key, own.source, own.price)
GROUP BY source"""

TOP_RATED_BY_CATEGORY = """
SELECT *, (row_number() OVER (PARTITION BY category ORDER BY score DESC, id))::INT AS rank
FROM (SELECT * EXCLUDE (url, img_url, scraped_at),
             (review_count * rating + 25 * avg(rating) OVER (PARTITION BY category))
                 / (review_count + 25) AS score
      FROM products WHERE category IS NOT NULL AND rating > 0 AND rating <= 5 AND review_count > 0)
QUALIFY rank <= 10"""
