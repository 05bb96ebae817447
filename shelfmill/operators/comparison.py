"""Compare shops across the categories and titles they have in common."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    lead,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from shelfmill.functions.numbers import finite_or_null
from shelfmill.functions.text import title_key
from shelfmill.operators.quantiles import describe_counts
from shelfmill.operators.statistics import (
    count_field_values,
    resolve_numeric_fields,
    pivot_statistic,
)
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS
from shelfmill.sources.workspace import checkpoint

# Indicator field (1 if the row has a title, otherwise null), counted with the numeric fields.
TITLED = "titled"

_COMPARISON_STATS = {
    "avg": "mean",
    "median": "median",
    "min": "min_value",
    "max": "max_value",
}


def drop_null_group_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null category or source."""
    return df.where(col("category").isNotNull() & col("source").isNotNull())


def group_sizes(products: DataFrame) -> DataFrame:
    """Return the ``count`` of products per category and source."""
    return drop_null_group_keys(products).groupBy(*GROUP_FIELDS).count()


def filter_shared_categories(
    groups: DataFrame, min_sources: int = 2, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the categories sold by at least ``min_sources`` shops.

    ``groups`` must already be aggregated to one row per category, source and the ``per`` columns.
    """
    source_count = count("*").over(Window.partitionBy("category", *per))
    with_counts = groups.withColumn("_sources", source_count)
    return with_counts.where(col("_sources") >= min_sources).drop("_sources")


def filter_largest_categories(groups: DataFrame, n: int) -> DataFrame:
    """Keep the top ``n`` categories by total ``count``, breaking ties by name."""
    groups = checkpoint(groups)
    totals = groups.groupBy("category").agg(F.sum("count").alias("products"))
    top_categories = totals.orderBy(desc("products"), "category").limit(n)
    return groups.join(broadcast(top_categories), "category", "left_semi")


def shared_categories(products: DataFrame, min_sources: int = 2) -> DataFrame:
    """Return the shops and product count of each category with at least ``min_sources`` shops."""
    per_category = (
        group_sizes(products)
        .groupBy("category")
        .agg(
            count("*").alias("source_count"),
            array_sort(collect_list("source")).alias("sources"),
            F.sum("count").alias("products"),
        )
    )
    return per_category.where(col("source_count") >= min_sources)


def compare_sources(
    products: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS, min_sources: int = 2
) -> DataFrame:
    """Compute each field's mean, median, minimum and maximum per shop and shared category.

    The sentinel -1 is treated as a value, so a shop with no ratings averages -1. ``count`` is the
    number of rows that have a title.
    """
    counts = comparison_counts(drop_null_group_keys(products), GROUP_FIELDS, fields)
    return compare_counts(counts, fields, min_sources)


def comparison_counts(
    products: DataFrame, keys: Sequence[str], fields: Sequence[str] | None = None
) -> DataFrame:
    """Count field values, including :data:`TITLED`. Without a title column, every row counts."""
    has_title = col("title").isNotNull() if "title" in products.columns else lit(True)
    fields = [*resolve_numeric_fields(products, fields), TITLED]
    return count_field_values(
        products.withColumn(TITLED, when(has_title, 1)), keys, fields
    )


def compare_counts(
    counts: DataFrame,
    fields: Sequence[str] = NUMERIC_FIELDS,
    min_sources: int = 2,
    largest_group: float = math.inf,
) -> DataFrame:
    """Compute :func:`compare_sources` from precomputed :func:`comparison_counts`."""
    keys = [*GROUP_FIELDS, "field"]
    valid_counts = drop_null_group_keys(counts)
    field_stats = describe_counts(
        valid_counts, keys, {"median": 0.5}, largest_group=largest_group
    )
    columns = [
        pivot_statistic(field, statistic).alias(f"{label}_{field}")
        for field in fields
        for label, statistic in _COMPARISON_STATS.items()
    ]
    # Partitioning by category alone lets the pivot and the shop count share one shuffle.
    grouped = field_stats.repartition("category").groupBy(*GROUP_FIELDS)
    pivoted = grouped.agg(*columns, pivot_statistic(TITLED, "n").alias("count"))
    return filter_shared_categories(pivoted, min_sources)


def preview_comparison(
    comparison: DataFrame, categories: int = 7, rows_per_category: int = 3
) -> DataFrame:
    """Return the first comparison rows for the largest categories, numbered in sort order."""
    preview = filter_largest_categories(comparison, categories).orderBy(*GROUP_FIELDS)
    # An unpartitioned window is safe here because it only numbers the rows within the limit.
    row_no = row_number().over(Window.orderBy(*GROUP_FIELDS))
    return preview.limit(categories * rows_per_category).select(
        row_no.alias("row_no"), *comparison.columns
    )


def cheapest_offers(products: DataFrame) -> DataFrame:
    """Find the cheapest offer and best competitor price for each title sold by several shops."""
    per_shop = (
        _valid_offers(products)
        .groupBy("title_key", "source")
        .agg(
            count("*").alias("listings"),
            F.min(struct("price", "id")).alias("best"),
            F.max("price").alias("max_price"),
        )
    )
    price_window = Window.partitionBy("title_key").orderBy("best")
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = per_shop.select(
        "title_key",
        count("*").over(full_window).alias("sources"),
        F.sum("listings").over(full_window).alias("listings"),
        col("best.id").alias("best_id"),
        col("source").alias("best_source"),
        col("best.price").alias("best_price"),
        lead("best.price").over(price_window).alias("next_price"),
        F.max("max_price").over(full_window).alias("max_price"),
        row_number().over(price_window).alias("_rank"),
    )
    return ranked.where((col("_rank") == 1) & (col("sources") > 1)).drop("_rank")


def relative_price_levels(products: DataFrame) -> DataFrame:
    """Compute each shop's price index over the titles that other shops also list.

    Unlike a category mean, this is independent of the rest of a shop's assortment. ``price_level``
    is the geometric mean, over shared titles, of the shop's lowest price divided by the geometric
    mean of its competitors' lowest prices; ``cheapest`` counts the titles no competitor undercuts.
    """
    offers = (
        _valid_offers(products)
        .groupBy("title_key", "source")
        .agg(F.min("price").alias("price"))
    )
    title_window = Window.partitionBy("title_key")
    log_price = log("price")
    num_competitors = count("*").over(title_window) - 1
    competitor_mean = try_divide(
        F.sum(log_price).over(title_window) - log_price, num_competitors
    )
    price_gaps = offers.select(
        "source",
        (log_price - competitor_mean).alias("gap"),
        (col("price") == F.min("price").over(title_window)).alias("is_cheapest"),
    )
    return (
        price_gaps.dropna(subset="gap")
        .groupBy("source")
        .agg(
            count("*").alias("shared_titles"),
            count_if("is_cheapest").alias("cheapest"),
            exp(avg("gap")).alias("price_level"),
        )
    )


def _valid_offers(products: DataFrame) -> DataFrame:
    """Keep products with a source, a positive price and a non-blank title; add ``title_key``."""
    priced = products.where(
        col("source").isNotNull() & (finite_or_null(col("price")) > 0)
    )
    title = col("title")
    return priced.where(title.rlike(r"\S")).withColumn("title_key", title_key(title))
