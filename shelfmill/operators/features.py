"""Price features and outliers, computed relative to the catalogue, shop or category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelfmill.functions.numbers import finite_or_null
from shelfmill.operators.comparison import drop_null_group_keys
from shelfmill.operators.joins import join_group_aggregates
from shelfmill.operators.quantiles import QUARTILES, count_values, describe_counts
from shelfmill.schemas import GROUP_FIELDS
from shelfmill.sources.workspace import checkpoint

# Labels of the quantile-based price groups, in ascending price order.
PRICE_GROUPS = ("Low", "Mid-Low", "Mid-High", "High")
# Prices below the first threshold are flagged very_low, and those above the second very_high.
VERY_LOW_PRICE, VERY_HIGH_PRICE = 50, 5000
# Percentiles that each get a price_q_N flag column.
FLAGGED_PERCENTILES = (5, 25, 50, 75, 95)
# Tukey fences lie this many interquartile ranges beyond the quartiles.
FENCE_FACTOR = 1.5

# Floating-point tolerance, so that a value exactly on a fence isn't flagged as an outlier.
_FENCE_SLACK = 1e-9


def fences(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences for outlier detection."""
    margin = FENCE_FACTOR * (q3 - q1)
    return q1 - margin, q3 + margin


def is_outlier(value: Column, q1: Column, q3: Column) -> Column:
    """Return whether the value lies outside the fences for the given quartiles."""
    lower, upper = fences(q1, q3)
    return (value < lower - _FENCE_SLACK) | (value > upper + _FENCE_SLACK)


def price_group(price: Column, edge_cols: Sequence[str]) -> Column:
    """Assign a price group using ``edge_cols`` as inclusive upper bounds. Nulls are preserved."""
    cases = [
        when(price <= col(edge), label) for edge, label in zip(edge_cols, PRICE_GROUPS)
    ]
    return coalesce(*cases, when(price.isNotNull(), PRICE_GROUPS[len(edge_cols)]))


def filter_finite_prices(products: DataFrame) -> DataFrame:
    """Return the products with a finite price."""
    return products.where(finite_or_null(col("price")).isNotNull())


def with_price_quartiles(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Keep the products with a finite price and add their group's q1, median and q3 prices."""
    priced = filter_finite_prices(products)
    quartiles = describe_counts(count_values(priced, by, col("price")), by, QUARTILES)
    return join_group_aggregates(priced, quartiles.select(*by, *QUARTILES), by)


def with_price_features(
    products: DataFrame, by: Sequence[str] = (), counts: DataFrame | None = None
) -> DataFrame:
    """Add nine price features, computed over all products or within each ``by`` group.

    The features are expensive (above the median), five price_q_N flags (above the Nth percentile),
    price_group, price_flag and outlier. With fewer than four distinct prices (counting null as
    one), there are only that many price groups. Equal prices always get equal features.

    Pass precomputed field value ``counts``, grouped by keys that include ``by``, to avoid a scan.
    """
    price = col("price")
    products = products.withColumn("price", finite_or_null(price.cast("double")))
    if counts is None:
        price_counts = count_values(products, by, price)
    else:
        by_price = counts.where(col("field") == "price").groupBy(*by, "value")
        price_counts = checkpoint(by_price.agg(F.sum("weight").alias("weight")))
    quantiles = {f"_p{percent}": percent / 100 for percent in FLAGGED_PERCENTILES}
    quantiles.update(_one_third=1 / 3, _two_thirds=2 / 3)
    distinct_count = count_if(col("weight") > 0).alias("_prices")
    stats = describe_counts(price_counts, by, quantiles, distinct_count)
    with_stats = join_group_aggregates(
        products, stats.select(*by, "_prices", *quantiles), by
    )

    def null_to_false(condition: Column) -> Column:
        return coalesce(condition, lit(False))

    num_prices = col("_prices")
    features = {
        "expensive": null_to_false(price > col("_p50")),
        **{
            f"price_q_{n}": null_to_false(price > col(f"_p{n}"))
            for n in FLAGGED_PERCENTILES
        },
        "price_group": when(num_prices == 1, PRICE_GROUPS[0])
        .when(num_prices == 2, price_group(price, ["_p50"]))
        .when(num_prices == 3, price_group(price, ["_one_third", "_two_thirds"]))
        .otherwise(price_group(price, ["_p25", "_p50", "_p75"])),
        "price_flag": when(price < VERY_LOW_PRICE, "very_low")
        .when(price > VERY_HIGH_PRICE, "very_high")
        .otherwise("normal"),
        "outlier": null_to_false(is_outlier(price, col("_p25"), col("_p75"))),
    }
    return with_stats.withColumns(features).drop("_prices", *quantiles)


def price_outliers(products: DataFrame, by: str = "category") -> DataFrame:
    """Return the price outliers within each group, with the fences and a low/high ``side``."""
    price = col("price")
    q1 = col("q1")
    q3 = col("q3")
    lower, upper = fences(q1, q3)
    with_quartiles = with_price_quartiles(products.where(col(by).isNotNull()), [by])
    return with_quartiles.where(is_outlier(price, q1, q3)).select(
        *products.columns,
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
        when(price < lower, "low").otherwise("high").alias("side"),
    )


def price_group_mix(products: DataFrame) -> DataFrame:
    """Compute product counts and shares by catalogue-wide price group, per shop and category."""
    price = col("price")
    group_counts = (
        drop_null_group_keys(with_price_quartiles(products))
        .groupBy(
            *GROUP_FIELDS, price_group(price, list(QUARTILES)).alias("price_group")
        )
        .agg(
            count("*").alias("products"),
            count_if(price < VERY_LOW_PRICE).alias("very_low"),
            count_if(price > VERY_HIGH_PRICE).alias("very_high"),
        )
    )
    share = col("products") / F.sum("products").over(Window.partitionBy(*GROUP_FIELDS))
    return group_counts.select(
        *GROUP_FIELDS,
        "price_group",
        "products",
        share.alias("share"),
        "very_low",
        "very_high",
    )
