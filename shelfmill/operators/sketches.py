"""Single-pass approximations using fixed-size sketches, for when exact results are too expensive.

Each input task emits one sketch per group, and a large table has hundreds of thousands of tasks.
Sketches are therefore merged in two stages: within buckets of partitions, then across buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfmill.operators.features import is_outlier, price_group, filter_finite_prices
from shelfmill.operators.grouping import union_all
from shelfmill.operators.joins import join_group_aggregates
from shelfmill.operators.quantiles import QUARTILES
from shelfmill.operators.statistics import (
    REPORT_QUANTILES,
    MissingValuePolicy,
    unpivot_fields,
    resolve_numeric_fields,
    explode_groups,
)
from shelfmill.schemas import GROUP_FIELDS

# KLL sketches of this size have a standard error of about 0.01% in rank.
QUANTILE_SKETCH_SIZE = 10_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

_SKETCH_BUCKETS = 512


def _group_by_partition_bucket(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_slice", spark_partition_id() % _SKETCH_BUCKETS).groupBy(
        *keys, "_slice"
    )


def _estimate_group_quantiles(
    values: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact non-null count ``n`` and approximate quantiles for each group."""
    partial_sketches = _group_by_partition_bucket(
        values.dropna(subset="value"), *keys
    ).agg(
        count("*").alias("n"),
        kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial_sketches.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    probabilities = lit(list(quantiles.values()))
    estimates = when(
        col("n") > 0, kll_sketch_get_quantile_double("sketch", probabilities)
    )
    return merged.select(
        *keys, "n", *[estimates[i].alias(name) for i, name in enumerate(quantiles)]
    )


def estimate_quantiles(
    products: DataFrame, by: Sequence[str] = GROUP_FIELDS
) -> DataFrame:
    """Estimate each field's quartiles and p99, overall and per group, excluding sentinels."""
    values = MissingValuePolicy.NEGATIVE.apply(
        unpivot_fields(products, by, resolve_numeric_fields(products))
    )
    keys = ["group_type", "group_value", "field"]
    return _estimate_group_quantiles(
        explode_groups(values, by), keys, {**REPORT_QUANTILES, "p99": 0.99}
    )


def with_estimated_price_groups(products: DataFrame) -> DataFrame:
    """Return priced products with approximate quartiles and the derived price group and outlier flag."""
    priced = filter_finite_prices(products)
    price = col("price")
    quartiles = _estimate_group_quantiles(
        priced.select(price.alias("value")), [], QUARTILES
    ).drop("n")
    return join_group_aggregates(priced, quartiles, []).withColumns(
        {
            "price_group": price_group(price, list(QUARTILES)),
            "outlier": is_outlier(price, col("q1"), col("q3")),
        }
    )


def estimate_distinct(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute the exact ``row_count`` and approximate distinct counts, overall and per group.

    ``columns`` maps each output column to the input column it counts. Each row updates one sketch
    per column at the finest grouping level; coarser groups are unions of those sketches.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, DISTINCT_PRECISION)

    def estimate_cardinality(name: str) -> Column:
        return coalesce(hll_sketch_estimate(hll_union_agg(name, True)), lit(0))

    partial_sketches = _group_by_partition_bucket(df, *by).agg(
        count("*").alias("row_count"),
        *[build_sketch(column).alias(name) for name, column in columns.items()],
    )
    zero_count_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("row_count")
    )
    groups = explode_groups(union_all(partial_sketches, zero_count_row), by).groupBy(
        "group_type", "group_value"
    )
    estimates = [estimate_cardinality(name).alias(name) for name in columns]
    return groups.agg(F.sum("row_count").alias("row_count"), *estimates)


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Return values with a relative frequency of at least ``support``, with approximate counts.

    Values below half that frequency are never reported. The frequent-items sketch has an error of
    at most 3.5/capacity of the total, and the capacity is chosen to keep it below ``support / 4``.
    """
    max_items = lit(math.ceil(2 / support))
    capacity = lit(math.ceil(16 / support))
    values = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    partial_sketches = _group_by_partition_bucket(values, "column_name").agg(
        call_function("approx_top_k_accumulate", "value", capacity).alias("sketch"),
        count("*").alias("total"),
    )
    merged = partial_sketches.groupBy("column_name").agg(
        call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", "sketch", max_items)
    candidates = merged.select(
        "column_name", inline(top_k).alias("value", "estimate"), "total"
    )
    return candidates.where(col("estimate") >= 0.75 * support * col("total"))
