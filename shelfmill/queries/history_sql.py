"""DuckDB SQL for the price history and trend queries."""

from shelfmill.queries.shared_sql import NORMALIZED_COLUMNS, RECORDS, utc

PRICE_OBSERVATIONS = f"""(
    SELECT DISTINCT * FROM {RECORDS}
    WHERE url IS NOT NULL AND scraped_at IS NOT NULL AND price IS NOT NULL)"""

DAILY_TRENDS = f"""
WITH kept AS (SELECT DISTINCT ON (day, url) * REPLACE ({NORMALIZED_COLUMNS}),
                     {utc('scraped_at')}::DATE AS day
              FROM {PRICE_OBSERVATIONS} WHERE title || source || category IS NOT NULL ORDER BY record_id)
SELECT day, category, source, count(*) AS listings, avg(price) AS avg_price,
       avg(review_count) AS avg_review_count, any_value(weekly) AS avg_price_7d
FROM (SELECT *, avg(price) OVER (PARTITION BY category, source ORDER BY day
                                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS weekly
      FROM kept)
GROUP BY day, category, source"""

WEEKLY_PRICE_INDEX = f"""
WITH weekly AS (SELECT lower(source) AS source, url,
                       date_trunc('week', {utc('scraped_at')})::DATE AS week_start,
                       last(price ORDER BY scraped_at, record_id) AS price
                FROM {PRICE_OBSERVATIONS} WHERE source IS NOT NULL AND price > 0 GROUP BY 1, 2, 3)
SELECT b.source, b.week_start, count(*) AS listings, geomean(b.price / a.price) AS price_index,
       count(*) FILTER (b.price > a.price) AS risen, count(*) FILTER (b.price < a.price) AS fallen
FROM weekly a
JOIN weekly b ON a.source = b.source AND a.url = b.url AND a.week_start + 7 = b.week_start
GROUP BY b.source, b.week_start"""

PRICE_CHANGE_EVENTS = f"""
SELECT *, CASE WHEN old_price > 0 THEN new_price / old_price END AS change_ratio
FROM (SELECT record_id, url, lag(scraped_at) OVER in_time AS previous_at, scraped_at,
             lag(price) OVER in_time AS old_price, price AS new_price
      FROM {PRICE_OBSERVATIONS} WINDOW in_time AS (PARTITION BY url ORDER BY scraped_at, record_id))
WHERE abs(new_price - old_price) > 0.0001"""

PRICE_GLITCH_EVENTS = f"""
SELECT record_id, url, scraped_at, price, median(price) OVER (PARTITION BY url) AS usual_price,
       count(*) OVER (PARTITION BY url) AS sightings
FROM {PRICE_OBSERVATIONS} WHERE price > 0
QUALIFY sightings >= 3 AND price NOT BETWEEN usual_price / 4 AND usual_price * 4"""

PRICE_CUT_EVENTS = f"""
WITH daily AS (SELECT url, {utc('scraped_at')}::DATE AS day,
                      last(price ORDER BY scraped_at, record_id) AS price
               FROM {PRICE_OBSERVATIONS} WHERE price > 0 GROUP BY 1, 2)
SELECT b.url, b.day, arg_max(a.price, a.day) AS old_price, b.price AS new_price,
       min(a.price) FILTER (a.day >= b.day - 30) AS recent_low,
       coalesce(new_price + 0.0001 < recent_low, true) AS new_low
FROM daily a JOIN daily b ON a.url = b.url AND a.day < b.day
GROUP BY b.url, b.day, b.price HAVING new_price + 0.0001 < old_price"""

WEEKLY_RANGE_CHANGES = f"""
WITH listings AS (SELECT lower(source) AS source, url,
                         list(DISTINCT date_trunc('week', {utc('scraped_at')})::DATE) AS weeks
                  FROM scraped_records WHERE source || url IS NOT NULL AND scraped_at IS NOT NULL
                  GROUP BY 1, 2),
     states AS (SELECT *, week_start IN weeks AS seen, week_start - 7 IN weeks AS seen_before
                FROM (SELECT *, unnest(list_distinct(weeks || [w + 7 FOR w IN weeks])) AS week_start
                      FROM listings))
SELECT source, week_start, count(*) FILTER (seen) AS listings,
       count(*) FILTER (week_start = list_min(weeks)) AS first_seen,
       count(*) FILTER (seen AND seen_before) AS continued,
       count(*) FILTER (NOT seen_before AND week_start > list_min(weeks)) AS returned,
       count(*) FILTER (NOT seen) AS gone
FROM states WHERE week_start <= (SELECT max(week_start) FROM states WHERE seen)
GROUP BY source, week_start"""
