"""Price tiers per category, using k-means clustering on log prices.

Clustering runs on value counts rather than product rows. A category whose distinct prices fit in
one task is clustered within that task; larger categories are clustered together, with one
distributed aggregation per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, coalesce, col, exp, log, when
from pyspark.sql.pandas.types import to_arrow_schema

from shelfmill.functions.numbers import finite_or_null
from shelfmill.limits import max_group_values
from shelfmill.operators.joins import apply_by_group_size, join_lookup
from shelfmill.operators.quantiles import count_values, describe_counts
from shelfmill.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from shelfmill.sources.workspace import checkpoint

# Centroids are tied if their distances to a price differ by no more than this.
_TIE_TOLERANCE = 1e-9

_TIER_SCHEMA = build_schema(
    category=TEXT,
    tier=INT,
    products=LONG,
    min_price=DOUBLE,
    max_price=DOUBLE,
    centre=DOUBLE,
)


def cluster_price_tiers(
    products: DataFrame, num_tiers: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Return one row per category and non-empty tier, with its geometric mean price.

    Centroids are initialized at evenly spaced quantiles, so the result is deterministic. Ties go
    to the lowest tier, and an empty tier keeps its previous centroid.
    """
    price = col("price")
    priced = products.where(col("category").isNotNull() & (finite_or_null(price) > 0))
    counts = count_values(priced, ["category"], price)
    initial_quantiles = [(tier + 0.5) / num_tiers for tier in range(num_tiers)]
    clusters = apply_by_group_size(
        counts,
        ["category"],
        max_group_values(products.sparkSession),
        lambda small_groups: _run_local_kmeans(
            small_groups, initial_quantiles, max_iterations
        ),
        lambda large_groups: _run_distributed_kmeans(
            checkpoint(large_groups), initial_quantiles, max_iterations
        ),
    )
    return clusters.withColumn("typical_price", exp("centre")).drop("centre")


def _run_local_kmeans(
    counts: DataFrame, initial_quantiles: list[float], max_iterations: int
) -> DataFrame:
    schema = to_arrow_schema(_TIER_SCHEMA)

    def cluster_category(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        prices = table["value"].to_numpy()
        weights = table["weight"].to_numpy()
        log_prices = np.log(prices)
        cum_weights = weights.cumsum()
        ranks = np.array(initial_quantiles) * (cum_weights[-1] - 1)
        lower, upper = log_prices[
            cum_weights.searchsorted([np.floor(ranks), np.ceil(ranks)], side="right")
        ]
        centroids, assignments = lower + (upper - lower) * (ranks % 1), None
        for _ in range(max_iterations):
            distances = np.abs(log_prices[:, None] - centroids)
            nearest = (
                distances <= distances.min(axis=1, keepdims=True) + _TIE_TOLERANCE
            ).argmax(axis=1)
            if np.array_equal(nearest, assignments):
                break
            assignments = nearest
            sizes = np.bincount(assignments, weights, len(centroids))
            sums = np.bincount(assignments, weights * log_prices, len(centroids))
            centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
        clusters = [
            {
                "category": key[0].as_py(),
                "tier": tier + 1,
                "products": weights[assignments == tier].sum(),
                "min_price": prices[assignments == tier].min(),
                "max_price": prices[assignments == tier].max(),
                "centre": centroids[tier],
            }
            for tier in np.unique(assignments)
        ]
        return pa.Table.from_pylist(clusters, schema)

    return counts.groupBy("category").applyInArrow(cluster_category, _TIER_SCHEMA)


def _run_distributed_kmeans(
    counts: DataFrame, initial_quantiles: list[float], max_iterations: int
) -> DataFrame:
    log_price = log("value")
    weight = col("weight")
    quantiles = {
        f"centre_{tier}": quantile for tier, quantile in enumerate(initial_quantiles, 1)
    }
    centroids = describe_counts(
        counts.withColumn("value", log_price), ["category"], quantiles
    )

    distances = [F.abs(log_price - col(name)) for name in quantiles]
    tie_threshold = array_min(array(*distances)) + _TIE_TOLERANCE
    nearest = coalesce(
        *[
            when(distance <= tie_threshold, tier)
            for tier, distance in enumerate(distances, 1)
        ]
    )
    centroid_updates = [
        coalesce(F.max(when(col("tier") == tier, col("centre"))), F.max(name)).alias(
            name
        )
        for tier, name in enumerate(quantiles, 1)
    ]
    # A tier is a contiguous price range, so its bounds determine its membership.
    membership_columns = ["category", "tier", "min_price", "max_price"]
    previous_bounds = None
    for _ in range(max_iterations):
        with_centroids = join_lookup(
            counts, centroids.select("category", *quantiles), ["category"]
        )
        clusters = checkpoint(
            with_centroids.groupBy("category", *quantiles, nearest.alias("tier")).agg(
                F.sum(weight).alias("products"),
                F.min("value").alias("min_price"),
                F.max("value").alias("max_price"),
                (F.sum(weight * log_price) / F.sum(weight)).alias("centre"),
            )
        )
        if (
            previous_bounds is not None
            and clusters.select(*membership_columns)
            .exceptAll(previous_bounds)
            .isEmpty()
        ):
            break
        previous_bounds = clusters.select(*membership_columns)
        centroids = clusters.groupBy("category").agg(*centroid_updates)
    return clusters.select(*_TIER_SCHEMA.names)
