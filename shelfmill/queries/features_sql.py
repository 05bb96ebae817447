"""DuckDB SQL for the price feature queries."""

from shelfmill.queries.shared_sql import PRODUCTS, RAW


def _price_features_sql(relation: str, columns: str, partition_clause: str) -> str:
    percentile_flags = ", ".join(
        f"coalesce(price > quantile_cont(price, {percentile / 100}) OVER peers, false)"
        f" AS price_q_{percentile}"
        for percentile in (5, 25, 50, 75, 95)
    )
    return f"""
    SELECT {columns}, coalesce(price > q[2], false) AS expensive, {percentile_flags},
           CASE WHEN k = 1 THEN 'Low' WHEN price IS NOT NULL
                THEN ['Low', 'Mid-Low', 'Mid-High', 'High'][1 + len(list_filter(
                    CASE k WHEN 2 THEN [q[2]] WHEN 3 THEN thirds ELSE q END, lambda e: price > e))]
           END AS price_group,
           CASE WHEN price < 50 THEN 'very_low' WHEN price > 5000 THEN 'very_high' ELSE 'normal'
           END AS price_flag,
           coalesce(greatest(q[1] - price, price - q[3]) > 1.5 * (q[3] - q[1]) + 1e-9, false)
               AS outlier
    FROM (SELECT *, quantile_cont(price, [0.25, 0.5, 0.75]) OVER peers AS q,
                 quantile_cont(price, [1 / 3, 2 / 3]) OVER peers AS thirds,
                 count(DISTINCT [price]) OVER peers AS k
          FROM {relation} WINDOW peers AS ({partition_clause}))
    WINDOW peers AS ({partition_clause})"""


PRICE_FEATURES = _price_features_sql(PRODUCTS, "id, price", "")

PRICE_FEATURES_PER_SOURCE = _price_features_sql(
    f"(SELECT id, lower(source) AS source, price FROM {RAW} WHERE source IS NOT NULL)",
    "id, source, price",
    "PARTITION BY source",
)

CATEGORY_PRICE_OUTLIERS = f"""
SELECT id, category, source, price, q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
       q[2] + 1.5 * (q[2] - q[1]) AS upper_fence, if(price < q[1], 'low', 'high') AS side
FROM (SELECT *, quantile_cont(price, [0.25, 0.75]) OVER (PARTITION BY category) AS q
      FROM {PRODUCTS} WHERE category IS NOT NULL)
WHERE price < lower_fence - 1e-9 OR price > upper_fence + 1e-9"""

PRICE_GROUP_MIX = f"""
SELECT category, source, price_group, count(*) AS products,
       count(*) / sum(count(*)) OVER (PARTITION BY category, source) AS share,
       count(*) FILTER (price < 50) AS very_low, count(*) FILTER (price > 5000) AS very_high
FROM (SELECT *, CASE WHEN price <= quantile_cont(price, 0.25) OVER () THEN 'Low'
                     WHEN price <= quantile_cont(price, 0.5) OVER () THEN 'Mid-Low'
                     WHEN price <= quantile_cont(price, 0.75) OVER () THEN 'Mid-High'
                     ELSE 'High' END AS price_group
      FROM {PRODUCTS} WHERE price IS NOT NULL)
WHERE category IS NOT NULL AND source IS NOT NULL
GROUP BY category, source, price_group"""
