"""Price history and assortment changes, derived from repeated observations of each listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from shelfmill.functions.numbers import PRICE_TOLERANCE
from shelfmill.functions.times import utc_day, utc_week
from shelfmill.operators.cleaning import with_lowercase_keys, with_numbers
from shelfmill.operators.grouping import key_hash, last_per_key, union_all
from shelfmill.operators.joins import join_lookup
from shelfmill.operators.ordering import with_previous
from shelfmill.operators.quantiles import count_values, describe_counts
from shelfmill.sources.workspace import checkpoint

# Orders observations by event time, regardless of arrival order.
TIME_ORDER = ("scraped_at", "record_id")


def get_price_observations(records: DataFrame) -> DataFrame:
    """Return the records with a non-null url, scraped_at and price, with numeric fields parsed."""
    valid_records = records.where(
        col("url").isNotNull() & col("scraped_at").isNotNull()
    )
    return with_numbers(valid_records).where(col("price").isNotNull())


def detect_price_changes(records: DataFrame) -> DataFrame:
    """Return one row per observation whose price differs from the listing's previous price."""
    observations = checkpoint(
        get_price_observations(records).select("url", *TIME_ORDER, "price")
    )
    pairs = with_previous(observations, ["url"], TIME_ORDER, ["price"])
    old_price = col("previous.price")
    new_price = col("price")
    return pairs.where(F.abs(new_price - old_price) > PRICE_TOLERANCE).select(
        "record_id",
        "url",
        col("previous.scraped_at").alias("previous_at"),
        "scraped_at",
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        when(old_price > 0, new_price / old_price).alias("change_ratio"),
    )


def get_latest_prices(records: DataFrame) -> DataFrame:
    """Return each listing's latest, minimum and maximum price. Supports batch and streaming."""
    per_url = (
        get_price_observations(records)
        .groupBy("url")
        .agg(
            F.max(struct(*TIME_ORDER, "price")).alias("latest"),
            F.min("scraped_at").alias("first_seen"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return per_url.select(
        "url",
        "latest.record_id",
        "latest.price",
        col("latest.scraped_at").alias("last_seen"),
        *("first_seen", "min_price", "max_price"),
    )


def detect_price_anomalies(
    records: DataFrame, factor: float = 4, min_observations: int = 3
) -> DataFrame:
    """Return observations priced more than ``factor`` times above or below their listing's median.

    These are usually parsing errors rather than real offers. Only positive prices are considered.
    """
    price = col("price")
    median_price = col("usual_price")

    def is_anomalous(value: Column) -> Column:
        return (value > median_price * factor) | (value < median_price / factor)

    priced = get_price_observations(records).where(price > 0)
    observations = checkpoint(
        priced.select("record_id", "url", "scraped_at", "price").distinct()
    )
    counts = count_values(observations, ["url"], price)
    anomalous_listings = (
        describe_counts(counts, ["url"], {"usual_price": 0.5})
        .where(col("n") >= min_observations)
        .where(is_anomalous(col("min_value")) | is_anomalous(col("max_value")))
        .select("url", median_price, col("n").alias("sightings"))
    )
    return join_lookup(observations, anomalous_listings, ["url"]).where(
        is_anomalous(price)
    )


def detect_price_cuts(records: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return each decrease in a listing's daily price, with a ``new_low`` flag.

    The daily price is the last one observed on that UTC day. A cut is a new low if it is below
    every daily price in the previous ``lookback_days``, so merely reverting a recent increase
    doesn't qualify.
    """
    price = col("price")
    day = utc_day(col("scraped_at")).alias("day")
    observations = (
        get_price_observations(records)
        .where(price > 0)
        .select("url", day, *TIME_ORDER, "price")
    )
    window = Window.partitionBy(key_hash("url"), "url").orderBy(unix_date("day"))
    daily = last_per_key(observations, ["url", "day"], TIME_ORDER).select(
        "url",
        "day",
        lag(price).over(window).alias("old_price"),
        price.alias("new_price"),
        F.min(price).over(window.rangeBetween(-lookback_days, -1)).alias("recent_low"),
    )
    price_with_tolerance = col("new_price") + PRICE_TOLERANCE
    is_new_low = coalesce(price_with_tolerance < col("recent_low"), lit(True))
    return daily.where(price_with_tolerance < col("old_price")).withColumn(
        "new_low", is_new_low
    )


def compute_assortment_changes(records: DataFrame) -> DataFrame:
    """Count new, continuing and returning listings per shop and UTC week.

    ``gone`` counts the previous week's listings that are missing this week. A week in which all of
    a shop's listings disappear gets a row with zero listings, unless it is past the last week in
    the data.
    """
    week, gap = col("week_start"), col("gap")
    window = Window.partitionBy(key_hash("url"), "url", "source").orderBy(week)
    weekly = (
        with_lowercase_keys(records.dropna(subset=["source", "url", "scraped_at"]))
        .select("source", "url", utc_week(col("scraped_at")).alias("week_start"))
        .distinct()
        .withColumn("gap", datediff(week, lag(week).over(window)))
        .groupBy("source", week)
        .agg(
            count("*").alias("listings"),
            count_if(gap.isNull()).alias("first_seen"),
            count_if(gap == 7).alias("continued"),
            count_if(gap > 7).alias("returned"),
        )
    )
    weekly = checkpoint(weekly)
    # An unpartitioned window is safe here, as there is only one row per shop and week.
    flagged = weekly.withColumn(
        "is_last", week == F.max(week).over(Window.partitionBy())
    )
    prior_week = flagged.where(~col("is_last")).select(
        "source", date_add(week, 7).alias("week_start"), col("listings").alias("before")
    )
    totals = [
        F.sum(name).alias(name) for name in weekly.drop("source", "week_start").columns
    ]
    gone_count = (F.sum("before") - F.sum("continued")).alias("gone")
    return (
        union_all(weekly, prior_week)
        .fillna(0)
        .groupBy("source", week)
        .agg(*totals, gone_count)
    )
