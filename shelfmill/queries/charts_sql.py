"""DuckDB reference SQL for the chart queries that have an exact expected result."""

from shelfmill.queries.charts import CHARTED_SHOPS
from shelfmill.queries.shared_sql import PRODUCTS, unpivot_fields
from shelfmill.queries.statistics_sql import SHARED_CATEGORIES


def _histogram_sql(relation: str, field: str) -> str:
    return f"""
    WITH numbers AS (SELECT {field}::DOUBLE AS v FROM {relation} WHERE {field} IS NOT NULL),
         span AS (SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                         max(v) + if(min(v) = max(v), 0.5, 0) AS hi
                  FROM numbers HAVING count(*) > 0),
         bins AS (SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 40) AS lower_edge,
                         if(bin = 39, hi, lo + (bin + 1) * ((hi - lo) / 40)) AS upper_edge
                  FROM (SELECT *, unnest(range(40)) AS bin FROM span))
    SELECT bin, lower_edge, upper_edge, count(v) AS n
    FROM bins LEFT JOIN numbers ON v >= lower_edge AND (v < upper_edge OR bin = 39)
    GROUP BY bin, lower_edge, upper_edge"""


def _wide_trend_sql(field: str) -> str:
    means = ", ".join(
        f"avg({field}) FILTER (source = '{shop}') AS {shop}" for shop in CHARTED_SHOPS
    )
    return f"""
    SELECT category, {means} FROM {PRODUCTS}
    WHERE category IS NOT NULL AND source IN {CHARTED_SHOPS} GROUP BY category"""


PRICE_HISTOGRAM = _histogram_sql(PRODUCTS, "price")

PRICE_TREND_WIDE = _wide_trend_sql("price")

REVIEW_TREND_WIDE = _wide_trend_sql("review_count")

BOX_PLOT_STATISTICS = f"""
SELECT category, source, field, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(v) FILTER (inside) AS whisker_low, max(v) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, greatest(q[1] - v, v - q[3]) <= 1.5 * (q[3] - q[1]) + 1e-9 AS inside
      FROM (SELECT *, quantile_cont(v, [0.25, 0.5, 0.75])
                          OVER (PARTITION BY category, source, field) AS q
            FROM {unpivot_fields(PRODUCTS)}
            WHERE v IS NOT NULL AND source IS NOT NULL
              AND category IN (SELECT category FROM ({SHARED_CATEGORIES}))))
GROUP BY category, source, field, q"""
