"""Data quality metrics for the completeness and validity of listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from shelfmill.functions.times import utc_day
from shelfmill.operators.cleaning import (
    clean,
    with_finite_numbers,
    with_lowercase_keys,
    with_numbers,
)
from shelfmill.operators.grouping import union_all, build_zero_count_rows
from shelfmill.operators.joins import join_group_aggregates
from shelfmill.operators.quantiles import count_values, describe_counts, weight_where
from shelfmill.operators.statistics import MissingValuePolicy
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS, TEXT_FIELDS
from shelfmill.sources.workspace import checkpoint

# Prices above this quantile are counted as outliers.
OUTLIER_QUANTILE = 0.99

_CHECKED_FIELDS = ("title", "price", "url", "rating")


def _null_count_aggregates(rows: DataFrame) -> list[Column]:
    """Build aggregates for total_rows and each checked field's null count (0 if it is absent)."""
    aggregates = [count("*").alias("total_rows")]
    for name in _CHECKED_FIELDS:
        is_missing = col(name).isNull() if name in rows.columns else lit(False)
        aggregates.append(count_if(is_missing).alias(f"missing_{name}s"))
    return aggregates


def _select_checked_columns(rows: DataFrame, *keys: str) -> DataFrame:
    """Select the keys and checked columns, blanking titles since they are only null-checked."""
    checked_columns = [name for name in _CHECKED_FIELDS if name in rows.columns]
    return rows.select(*keys, *checked_columns).withColumn(
        "title", when(col("title").isNotNull(), "")
    )


def quality_report(rows: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute eight quality metrics, overall or per ``group_by`` group, including null groups.

    duplicate_urls is the row count minus the distinct URL count, so it includes null URLs.
    """
    rows, price = with_numbers(rows), col("price")
    base_metrics = rows.groupBy(*group_by).agg(
        *_null_count_aggregates(rows),
        (count("*") - count_distinct("url")).alias("duplicate_urls"),
        count_if(price < 0).alias("negative_prices"),
    )
    price_counts = count_values(rows, group_by, price)
    thresholds = describe_counts(
        price_counts, group_by, {"limit": OUTLIER_QUANTILE}
    ).select(*group_by, "limit")
    outlier_count = weight_where(col("value") > col("limit")).alias("outlier_prices")
    combined = union_all(
        base_metrics,
        join_group_aggregates(price_counts, thresholds, group_by)
        .groupBy(*group_by)
        .agg(outlier_count),
    )
    aggregates = [
        F.sum(name).alias(name) for name in combined.columns if name not in group_by
    ]
    return combined.groupBy(*group_by).agg(*aggregates)


def quality_after_cleaning(
    rows: DataFrame, order_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Report the quality issues that would remain after cleaning."""
    return quality_report(
        checkpoint(clean(_select_checked_columns(rows, *order_by), order_by))
    )


def quality_per_delivery(records: DataFrame) -> DataFrame:
    """Report quality per run date and source, deduplicating redelivered records."""
    projected = _select_checked_columns(
        with_lowercase_keys(records), "record_id", "run_date", "source"
    )
    return quality_report(
        checkpoint(with_numbers(projected).distinct()), ["run_date", "source"]
    )


def quality_counters(records: DataFrame) -> DataFrame:
    """Compute the additive quality metrics per source. Supports batch and streaming input."""
    rows = with_numbers(with_lowercase_keys(records))
    return rows.groupBy("source").agg(
        *_null_count_aggregates(rows),
        count_if(col("price") < 0).alias("negative_prices"),
        count_if(utc_day(col("scraped_at")) < col("run_date")).alias("late_rows"),
        F.max("scraped_at").alias("last_seen"),
    )


def null_counts(rows: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and column with ``position``, ``nulls`` and the group's ``rows``.

    Non-finite numbers count as null, as do negative ratings and review counts.
    """

    def build_null_stats(position: int, name: str) -> Column:
        value = col(name)
        if name in NUMERIC_FIELDS:
            value = MissingValuePolicy.NEGATIVE.hide(lit(name), value)
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            count_if(value.isNull()).alias("nulls"),
        )

    null_stats = array(
        *[
            build_null_stats(position, name)
            for position, name in enumerate(rows.columns, 1)
        ]
    )
    grouped = with_finite_numbers(rows).groupBy(*group_by)
    aggregated = grouped.agg(null_stats.alias("_entries"), count("*").alias("rows"))
    return aggregated.select(*group_by, inline("_entries"), "rows")


def count_distinct_groups(rows: DataFrame) -> DataFrame:
    """Count the distinct categories and distinct sources."""
    keys = [name for name in GROUP_FIELDS if name in rows.columns]
    return profile_text(rows, keys).select("column_name", "distinct_values")


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's null count, plus distinct counts for category and source."""
    return (
        null_counts(rows)
        .drop("rows")
        .join(count_distinct_groups(rows), "column_name", "left")
    )


def profile_text(rows: DataFrame, columns: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Return each text column's non-null count, distinct count and mode (lowest value on a tie)."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "text").dropna(
        subset="text"
    )
    zero_counts = build_zero_count_rows(
        rows.sparkSession, "column_name", columns, "count"
    )
    frequencies = union_all(
        unpivoted.groupBy("column_name", "text").count(), zero_counts
    )
    return frequencies.groupBy("column_name").agg(
        F.sum("count").alias("n"),
        count("text").alias("distinct_values"),
        F.min(struct(-col("count"), "text"))["text"].alias("top"),
        F.max("count").alias("freq"),
    )


def business_totals(rows: DataFrame) -> DataFrame:
    """Return one row with the total products, total reviews and products with reviews."""
    has_reviews = col("review_count") > 0
    total_reviews = F.sum(when(has_reviews, col("review_count")).cast("decimal(19,0)"))
    return rows.agg(
        count("*").alias("total_products"),
        coalesce(total_reviews, lit(0)).try_cast("long").alias("total_reviews"),
        count_if(has_reviews).alias("products_with_reviews"),
    )


def business_totals_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`business_totals` from precomputed field value counts."""
    value = col("value")
    weighted_reviews = when(value > 0, value).cast("decimal(19,0)") * col("weight")
    return counts.where(col("field") == "review_count").agg(
        weight_where(lit(True)).alias("total_products"),
        zeroifnull(F.sum(weighted_reviews)).try_cast("long").alias("total_reviews"),
        weight_where(value > 0).alias("products_with_reviews"),
    )
