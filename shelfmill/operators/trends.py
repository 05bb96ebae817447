"""Mean prices and review counts per category and shop, overall and over time."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    exp,
    lag,
    lower,
    unix_date,
    when,
)

from shelfmill.functions.numbers import finite_or_null
from shelfmill.functions.times import utc_day, utc_week
from shelfmill.operators.cleaning import normalize
from shelfmill.operators.comparison import drop_null_group_keys
from shelfmill.operators.grouping import (
    first_per_key,
    key_hash,
    last_per_key,
    deduplicate_by_key,
)
from shelfmill.operators.history import get_price_observations
from shelfmill.operators.quantiles import weighted_mean
from shelfmill.schemas import DOUBLE, GROUP_FIELDS, TEXT, build_schema
from shelfmill.sources.inputs import create_literal_df

log = logging.getLogger(__name__)

# Maps each trend to the field it averages.
TRENDS = {"price_trend": "price", "review_trend": "review_count"}

_TREND_SCHEMA = build_schema(trend_type=TEXT, category=TEXT, source=TEXT, value=DOUBLE)


def group_trends(products: DataFrame) -> DataFrame:
    """Compute the mean ``value`` per trend, category and source; -1 is not treated as missing.

    If a required column is missing, the trend is left empty and a warning is logged.
    """
    means = []
    for trend, field in TRENDS.items():
        missing_columns = [
            name for name in (*GROUP_FIELDS, field) if name not in products.columns
        ]
        if missing_columns:
            log.warning(
                "%s is empty because the input lacks %s",
                trend,
                ", ".join(missing_columns),
            )
        else:
            means.append(avg(finite_or_null(col(field).cast("double"))).alias(trend))
    if not means:
        return create_literal_df(products.sparkSession, _TREND_SCHEMA)
    wide_df = drop_null_group_keys(products).groupBy(*GROUP_FIELDS).agg(*means)
    return wide_df.unpivot(GROUP_FIELDS, None, "trend_type", "value").select(
        *_TREND_SCHEMA.names
    )


def trends_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`group_trends` from precomputed value counts, including each trend's ``field``."""
    trend_labels = [
        when(col("field") == field, trend) for trend, field in TRENDS.items()
    ]
    labelled = drop_null_group_keys(counts).withColumn(
        "trend_type", coalesce(*trend_labels)
    )
    groups = labelled.dropna(subset="trend_type").groupBy(
        *by, "trend_type", *GROUP_FIELDS, "field"
    )
    return groups.agg(weighted_mean().alias("value"))


def pivot_trend_by_shop(
    products: DataFrame, sources: Sequence[str], field: str = "price"
) -> DataFrame:
    """Pivot a field's mean into one row per category and one column per shop in ``sources``."""
    filtered = drop_null_group_keys(products).where(col("source").isin(*sources))
    mean = avg(finite_or_null(col(field).cast("double")))
    return filtered.groupBy("category").pivot("source", list(sources)).agg(mean)


def daily_trends(records: DataFrame) -> DataFrame:
    """Compute means per UTC day, category and shop, plus a trailing seven-day mean price.

    Listings are deduplicated per scrape day, keeping the first record.
    """
    observations = drop_null_group_keys(get_price_observations(records)).where(
        col("title").isNotNull()
    )
    dated = observations.select(
        utc_day(col("scraped_at")).alias("day"),
        *("url", "record_id", *GROUP_FIELDS, "price", "review_count"),
    )
    listings = normalize(first_per_key(dated, ["day", "url"], ["record_id"]))
    daily_stats = listings.groupBy("day", *GROUP_FIELDS).agg(
        count("*").alias("listings"),
        avg("price").alias("avg_price"),
        avg("review_count").alias("avg_review_count"),
        F.sum("price").alias("_price_sum"),
    )
    window_7d = (
        Window.partitionBy(*GROUP_FIELDS).orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    trailing_mean = F.sum("_price_sum").over(window_7d) / F.sum("listings").over(
        window_7d
    )
    return daily_stats.withColumn("avg_price_7d", trailing_mean).drop("_price_sum")


def aggregate_daily_observations(records: DataFrame) -> DataFrame:
    """Compute means per UTC day, category and shop over all priced records. Supports streaming.

    Redelivered records are deduplicated; distinct records for the same listing are all counted.
    """
    dated = drop_null_group_keys(records).where(col("scraped_at").isNotNull())
    priced = normalize(dated).where(col("price").isNotNull())
    day = utc_day(col("scraped_at")).alias("day")
    observations = priced.select(
        "record_id", day, *GROUP_FIELDS, "price", "review_count"
    )
    groups = deduplicate_by_key(observations, "record_id").groupBy("day", *GROUP_FIELDS)
    return groups.agg(
        count("*").alias("sightings"),
        avg("price").alias("avg_price"),
        avg("review_count").alias("avg_review_count"),
    )


def weekly_price_index(records: DataFrame) -> DataFrame:
    """Compute each shop's week-over-week price index from listings observed in both weeks.

    The index is the geometric mean of the price ratios, so assortment changes don't affect it. A
    listing's weekly price is its latest observation that week.
    """
    price, week = col("price"), col("week_start")
    observations = get_price_observations(records).where(
        col("source").isNotNull() & (price > 0)
    )
    dated = observations.select(
        lower("source").alias("source"),
        utc_week(col("scraped_at")).alias("week_start"),
        *("url", "scraped_at", "record_id", "price"),
    )
    weekly_prices = last_per_key(
        dated, ["source", "url", "week_start"], ["scraped_at", "record_id"]
    )
    listing_window = Window.partitionBy(key_hash("url"), "url", "source").orderBy(week)
    is_consecutive_week = lag(week).over(listing_window) == date_sub(week, 7)
    price_pairs = weekly_prices.withColumn(
        "old_price", when(is_consecutive_week, lag(price).over(listing_window))
    )
    old_price = col("old_price")
    return (
        price_pairs.where(old_price.isNotNull())
        .groupBy("source", "week_start")
        .agg(
            count("*").alias("listings"),
            exp(avg(F.log(price) - F.log(old_price))).alias("price_index"),
            count_if(price > old_price).alias("risen"),
            count_if(price < old_price).alias("fallen"),
        )
    )
