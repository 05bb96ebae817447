"""DuckDB SQL fragments shared by multiple queries."""

# Unicode whitespace, for use inside a regex character class.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Return SQL that parses a finite ASCII decimal as a double, or null if invalid."""
    decimal_pattern = (
        r"^[\t-\r ]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r ]*$"
    )
    return finite_or_null(
        f"TRY_CAST(regexp_extract({expr}, '{decimal_pattern}', 1) AS DOUBLE)"
    )


def parse_integer(expr: str) -> str:
    """Return SQL that truncates a finite ASCII decimal toward zero, or null if invalid."""
    return f"TRY_CAST(trunc({parse_double(expr)}) AS BIGINT)"


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def utc(expr: str) -> str:
    """Return SQL that converts an instant to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def sanitized_table(table: str) -> str:
    """Return a subquery over ``table`` with non-finite prices and ratings set to null."""
    replacements = (
        f"{finite_or_null('price')} AS price, {finite_or_null('rating')} AS rating"
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def unpivot_fields(relation: str, missing: str = "false") -> str:
    """Return a subquery that unpivots the numeric fields into ``field`` and ``v`` columns.

    Ratings and review counts that match the ``missing`` predicate are treated as sentinel
    values and set to null.
    """
    return f"""(
        SELECT * REPLACE (CASE WHEN field = 'price' OR NOT ({missing}) THEN v END AS v)
        FROM (SELECT *, unnest(['price', 'rating', 'review_count']) AS field,
                     unnest([price, rating, review_count::DOUBLE]) AS v
              FROM {relation}))"""


def comparison(relation: str) -> str:
    """Return SQL for per-shop statistics in categories sold by at least two shops."""
    aggregates = ", ".join(
        f"{statistic}({field}::DOUBLE) AS {statistic}_{field}"
        for field in ("price", "rating", "review_count")
        for statistic in ("avg", "median", "min", "max")
    )
    return f"""
        SELECT category, source, {aggregates}, count(*) AS count
        FROM {relation} WHERE category IS NOT NULL AND source IS NOT NULL
        GROUP BY category, source
        QUALIFY count(*) OVER (PARTITION BY category) >= 2"""


PRODUCTS = sanitized_table("products")
RAW = sanitized_table("products_raw")
RAW_AND_CLEAN = f"""(
    SELECT 'products_raw' AS table_name, * FROM {RAW}
    UNION ALL SELECT 'products', * FROM {PRODUCTS})"""

# Scraped records with numeric fields parsed; price_text holds the original price string.
RECORDS = f"""(
    SELECT * REPLACE ({parse_double('price')} AS price, {parse_double('rating')} AS rating,
                      {parse_integer('review_count')} AS review_count), price AS price_text
    FROM scraped_records)"""

# Normalization applied after numeric parsing, for use in SELECT * REPLACE.
NORMALIZED_COLUMNS = (
    "lower(source) AS source, lower(category) AS category,"
    " coalesce(review_count, 0) AS review_count"
)

# The clean table that results from ingesting all scraped records into an empty raw table.
CLEAN_FROM_RECORDS = f"""(
    SELECT * EXCLUDE (run_date, price_text) REPLACE ({NORMALIZED_COLUMNS})
    FROM (SELECT DISTINCT ON (url) * FROM {RECORDS} ORDER BY record_id)
    WHERE title IS NOT NULL AND price IS NOT NULL AND url IS NOT NULL)"""

SUMMARY_AGGREGATES = """
    count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, median(v) AS median, quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value"""

TITLE_KEY = r"trim(regexp_replace(lower(title), '[\t-\r ]+', ' ', 'g'), ' ')"

BLOCK_REASON = """
    CASE WHEN contains(html, 'Type the characters you see in this image')
           OR contains(html, 'enter the characters as they are shown in the image')
           OR contains(html, '/captcha/') THEN 'captcha'
         WHEN contains(lower(html), 'detected unusual traffic')
           OR contains(lower(html), 'please verify you are a human') THEN 'traffic_check'
         WHEN contains(url, '/challenge?') THEN 'challenge' END"""

# Null counts with one row per column of a stored table, for use in a SELECT list.
NULLS_PER_COLUMN = """
    unnest(['id', 'source', 'category', 'title', 'price', 'rating', 'review_count', 'url',
            'img_url', 'scraped_at']) AS column_name,
    unnest(range(1, 11))::INT AS position,
    count(*) - unnest([count(id), count(source), count(category), count(title), count(price),
                       count(*) FILTER (rating >= 0), count(*) FILTER (review_count >= 0),
                       count(url), count(img_url), count(scraped_at)]) AS nulls"""

# Record files with their parsed JSON objects; objects is null for a rejected file.
PARSED_FILES = """(
    SELECT file_id, file_name,
           CASE WHEN len(list_filter(items, lambda o: coalesce(json_type(o), '') <> 'OBJECT')) = 0
                THEN items END AS objects
    FROM (SELECT *, CASE WHEN json_valid(body) THEN
                        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
                    END AS items
          FROM record_files))"""


def _json_text(key: str) -> str:
    return (
        f"CASE WHEN json_type(o, '{key}') = 'VARCHAR' THEN o ->> '{key}' END AS {key}"
    )


FILE_RECORDS = f"""(
    SELECT file_id, record_no::INT AS record_no,
           {_json_text('source')}, {_json_text('category')}, {_json_text('title')},
           {parse_double("(o ->> 'price')")} AS price, {parse_double("(o ->> 'rating')")} AS rating,
           {parse_integer("(o ->> 'review_count')")} AS review_count,
           {_json_text('url')}, {_json_text('img_url')}
    FROM (SELECT file_id, generate_subscripts(objects, 1) AS record_no, unnest(objects) AS o
          FROM {PARSED_FILES}))"""
