"""DuckDB SQL for the results of the jobs that need no HTML parsing."""

from shelfmill.queries.charts_sql import PRICE_HISTOGRAM
from shelfmill.queries.shared_sql import (
    CLEAN_FROM_RECORDS,
    SUMMARY_AGGREGATES,
    FILE_RECORDS,
    NORMALIZED_COLUMNS,
    NULLS_PER_COLUMN,
    PRODUCTS,
    comparison,
    unpivot_fields,
)
from shelfmill.queries.statistics_sql import CATEGORY_SOURCE_TRENDS, COMPARE_SOURCES

PROCESS_JSON_FILES = f"""
SELECT * REPLACE ({NORMALIZED_COLUMNS})
FROM (SELECT DISTINCT ON (url) * FROM {FILE_RECORDS} ORDER BY file_id, record_no)
WHERE title || price || url IS NOT NULL"""

FULL_RUN_FROM_RECORDS = comparison(CLEAN_FROM_RECORDS)

_SCOPED_STATISTICS = f"""(
    SELECT scope, group_type, group_value, field, {SUMMARY_AGGREGATES}, coalesce(sum(v), 0) AS total
    FROM (SELECT *, unnest(['overall', 'category', 'source']) AS group_type,
                 unnest(['all', category, source]) AS group_value
          FROM (SELECT *, unnest(['all', nullif(source, 'all')]) AS scope
                FROM {unpivot_fields(PRODUCTS, missing="v < 0")}))
    WHERE scope IS NOT NULL AND group_value IS NOT NULL
    GROUP BY scope, group_type, group_value, field)"""

_NULL_COUNTS = f"(SELECT {NULLS_PER_COLUMN} FROM {PRODUCTS})"
_DISTINCT_COUNTS = """(
    SELECT unnest(['category', 'source']) AS field,
           unnest([count(DISTINCT category), count(DISTINCT source)]) AS n
    FROM products)"""
_TRENDS = f"""(
    SELECT *, if(trend_type = 'price_trend', 'price', 'review_count') AS field
    FROM ({CATEGORY_SOURCE_TRENDS}))"""

ANALYZE_AND_STORE_RUN = f"SELECT * EXCLUDE (total) FROM {_SCOPED_STATISTICS}"

ANALYZE_CLEAN_FILE = f"""
SELECT * FROM (
    SELECT if(group_type = 'overall', 'summary', 'by_' || group_type) AS section,
           if(group_type = 'category', group_value, '') AS category,
           if(group_type = 'source', group_value, '') AS source, field,
           unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max', 'median', 'sum'])
               AS stat,
           unnest([if(group_type = 'overall' AND field = 'review_count', total, n),
                   mean, std, min_value, p25, median, p75, max_value, median, total]) AS value
    FROM {_SCOPED_STATISTICS} WHERE scope = 'all')
WHERE stat <> 'sum' OR section = 'summary'
UNION ALL SELECT 'nulls', '', '', column_name, 'count', nulls FROM {_NULL_COUNTS}
UNION ALL SELECT 'uniques', '', '', field, 'count', n FROM {_DISTINCT_COUNTS}
UNION ALL SELECT trend_type, category, source, field, 'mean', value FROM {_TRENDS}"""

DASHBOARD_REPORT = f"""
SELECT 'trend' AS section, category, source, field AS item, value FROM {_TRENDS}
UNION ALL SELECT 'totals', '', '', unnest(['products', 'reviews', 'reviewed']),
                 unnest([count(*), coalesce(sum(greatest(review_count, 0)), 0),
                         count(*) FILTER (review_count > 0)])
          FROM products
UNION ALL SELECT 'missing', '', '', column_name, nulls FROM {_NULL_COUNTS}
UNION ALL SELECT 'uniques', '', '', field, n FROM {_DISTINCT_COUNTS}
UNION ALL SELECT 'comparison', category, source, unnest(['price', 'rating', 'review_count']),
                 unnest([avg_price, avg_rating, avg_review_count])
          FROM ({COMPARE_SOURCES})
UNION ALL SELECT 'histogram', '', '', bin::VARCHAR, n FROM ({PRICE_HISTOGRAM})"""
