"""Exact per-group quantiles and moments for groups of any size.

Rows are first aggregated into value counts: one row per group and distinct value. This takes one
scan, combines repeated values before the shuffle, and distributes a large group across many tasks.
Prices, ratings and review counts have low cardinality, so the counts are much smaller than the
input, and every statistic can be derived from them, including for coarser groupings.

A group that still has too many distinct values is never collected into a single task. Instead,
progressively finer bucketing finds the few values at the target ranks, which represent the group.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log2,
    percentile,
    shiftright,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfmill.limits import max_group_values
from shelfmill.operators.joins import apply_by_group_size
from shelfmill.sources.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count rows per key and distinct ``value`` (including null) into a ``weight`` column.

    Values must be finite or null. The result is checkpointed, so it is cheap to reuse.
    """
    by_value = df.groupBy(*keys, value.cast("double").alias("value"))
    return checkpoint(by_value.agg(count("*").alias("weight")))


def weight_where(condition: Column) -> Column:
    """Aggregate value counts into the number of original rows that match the condition."""
    return coalesce(F.sum(when(condition, col("weight"))), lit(0))


def weighted_mean() -> Column:
    """Aggregate value counts into the mean of the non-null values, or null if there are none."""
    value = col("value")
    return try_divide(F.sum(value * col("weight")), weight_where(value.isNotNull()))


def describe_counts(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    largest_group: float = math.inf,
) -> DataFrame:
    """Compute n, total, mean, std, min_value, max_value and the named quantiles per group.

    Quantile p is interpolated linearly at rank p(n-1), and std is the sample standard deviation.
    Nulls are ignored; for a group with no values, n and total are 0 and the rest are null.
    ``extra_aggs`` are additional aggregates over ``value`` and ``weight``; they must be unaffected
    by zero-weight rows. ``largest_group`` is an upper bound on the rows per group; if it is within
    the limit, the check for oversized groups is skipped.
    """
    value, weight = col("value"), col("weight")

    def rank_small_groups(df: DataFrame) -> DataFrame:
        return df.withColumn("ranks", weight)

    def rank_large_groups(df: DataFrame) -> DataFrame:
        bounds = _reduce_to_quantile_bounds(df, keys, quantiles.values()).withColumn(
            "weight", lit(0)
        )
        return df.withColumn("ranks", lit(0)).unionByName(bounds)

    counts, limit = counts.select(*keys, value, weight), max_group_values(
        counts.sparkSession
    )
    if largest_group <= limit:
        ranked = rank_small_groups(counts)
    else:
        ranked = apply_by_group_size(
            counts, keys, limit, rank_small_groups, rank_large_groups
        )

    n = weight_where(value.isNotNull())
    mean = weighted_mean()
    # Express the sum of w(v - mean)^2 using covariances. These are mean-centred, which avoids
    # the catastrophic cancellation of a naive sum of squares.
    sum_squared_deviations = count(value) * (
        covar_pop(weight * value, value) - mean * covar_pop(weight, value)
    )
    quantile_values = percentile(value, list(quantiles.values()), col("ranks"))
    return ranked.groupBy(*keys).agg(
        n.alias("n"),
        coalesce(F.sum(value * weight), lit(0.0)).alias("total"),
        mean.alias("mean"),
        when(n > 1, sqrt(greatest(sum_squared_deviations, lit(0.0)) / (n - 1))).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *[quantile_values[index].alias(name) for index, name in enumerate(quantiles)],
        F.max(value).alias("max_value"),
        *extra_aggs,
    )


def _reduce_to_quantile_bounds(
    counts: DataFrame, keys: Sequence[str], probabilities: Iterable[float]
) -> DataFrame:
    """Reduce each group to at most two values per quantile, preserving the exact quantiles.

    Each pass ranks the buckets at one level and keeps those containing a target rank; the next
    pass searches only those buckets. No pass sees more than about 2^23 buckets per group,
    regardless of the data. A retained value's frequency, ``ranks``, includes the dropped values
    that precede it.
    """
    value = col("value")
    weight = col("weight")
    n = col("n")
    rank_offset = col("before")
    # Bucket IDs preserve value order, with 2^30 fine and 2^10 coarse buckets between consecutive
    # powers of two. Adding 1075 makes the logarithm of the smallest double positive.
    fine_bucket = coalesce(
        floor(signum(value) * (log2(F.abs(value)) + 1075) * 2**30), lit(0)
    )
    bucketed = counts.where(value.isNotNull()).select(
        struct(*keys).alias("group"),
        shiftright(fine_bucket, 20).alias("coarse"),
        fine_bucket.alias("fine"),
        value,
        weight,
    )
    target_ranks = [(n - 1) * probability for probability in probabilities]
    has_target_rank = reduce(
        or_,
        [
            (rank > rank_offset - 1) & (rank < rank_offset + weight)
            for rank in target_ranks
        ],
    )

    parent_keys, candidates = ["group"], None
    for level in ("coarse", "fine", "value"):
        parent_window = Window.partitionBy(*parent_keys)
        buckets = bucketed.groupBy(*parent_keys, level).agg(
            F.sum(weight).alias("weight")
        )
        if candidates is None:
            buckets = buckets.withColumns(
                {"n": F.sum(weight).over(parent_window), "before": lit(0)}
            )
        else:
            buckets = buckets.join(candidates.drop("weight"), parent_keys)
        preceding_weight = F.sum(weight).over(parent_window.orderBy(level)) - weight
        candidates = buckets.withColumn("before", rank_offset + preceding_weight).where(
            has_target_rank
        )
        parent_keys = [*parent_keys, level]

    value_window = Window.partitionBy("group").orderBy(value)
    start = lag(rank_offset + weight, default=0).over(value_window)
    end = when(lead(value).over(value_window).isNull(), n).otherwise(
        rank_offset + weight
    )
    return candidates.select("group.*", value, (end - start).alias("ranks"))
