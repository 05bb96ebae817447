"""Value distributions: histograms, density curves, box and strip plots, and price drift."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    when,
    xxhash64,
)

from shelfmill.functions.numbers import finite_or_null
from shelfmill.operators.comparison import (
    group_sizes,
    filter_largest_categories,
    filter_shared_categories,
    drop_null_group_keys,
)
from shelfmill.operators.features import is_outlier, filter_finite_prices
from shelfmill.operators.grouping import top_n_per_group, union_labelled
from shelfmill.operators.joins import join_lookup
from shelfmill.operators.quantiles import (
    QUARTILES,
    count_values,
    describe_counts,
    weight_where,
)
from shelfmill.operators.statistics import count_field_values, resolve_numeric_fields
from shelfmill.schemas import DOUBLE, GROUP_FIELDS, INT, LONG, build_schema
from shelfmill.sources.inputs import create_literal_df

_HISTOGRAM = build_schema(bin=INT, lower_edge=DOUBLE, upper_edge=DOUBLE, n=LONG)
_CURVE = build_schema(point=INT, x=DOUBLE, density=DOUBLE)

# Values are binned into cells 1/64 of a bandwidth wide, and the kernel is truncated at 10
# bandwidths on each side. This keeps the error within 0.5% of the peak for up to 10^18 values.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_CUTOFF = 10


def _finite_values(df: DataFrame, field: str, *extra_cols: Column) -> DataFrame:
    (name,) = resolve_numeric_fields(df, [field])
    values = df.select(
        finite_or_null(col(name).cast("double")).alias("value"), *extra_cols
    )
    return values.where(col("value").isNotNull())


def histogram(
    df: DataFrame, field: str = "price", bins: int = 40, weight: str | None = None
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. If all values are
    equal, the range is widened by 0.5 on each side. The result is empty if there are no finite
    values. ``weight`` optionally names a column of frequency weights.
    """
    row_weight = col(weight) if weight else lit(1)
    spark = df.sparkSession
    values = _finite_values(df, field, row_weight.alias("n"))
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_literal_df(spark, _HISTOGRAM)
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins

    # Binary search the edges: dividing by the width could round a value into the wrong bin.
    def find_bin(start: int, end: int) -> Column:
        if end - start == 1:
            return lit(start)
        middle = (start + end) // 2
        is_below = col("value") < low + middle * width
        return when(is_below, find_bin(start, middle)).otherwise(find_bin(middle, end))

    bin_id = col("bin")
    binned = values.select(find_bin(0, bins).alias("bin"), "n")
    all_bins = spark.range(bins, numPartitions=1).select(col("id").cast("int"), lit(0))
    bin_counts = binned.union(all_bins).groupBy(bin_id).agg(F.sum("n").alias("n"))
    return bin_counts.select(
        bin_id,
        (low + bin_id * width).alias("lower_edge"),
        when(bin_id < bins - 1, low + (bin_id + 1) * width)
        .otherwise(high)
        .alias("upper_edge"),
        "n",
    )


def density_curve(
    df: DataFrame, field: str = "price", num_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on an even grid from the minimum to the maximum.

    The bandwidth follows Scott's rule. Values are first binned into narrow cells, so the kernel is
    evaluated per cell and nearby grid point rather than per row. The result is empty if there are
    fewer than two distinct values.
    """
    spark = df.sparkSession
    values = _finite_values(df, field)
    value = col("value")
    n, low, high, std = values.agg(
        count("*"), F.min(value), F.max(value), F.std(value)
    ).first()
    if low == high or not std:
        return create_literal_df(spark, _CURVE)
    bandwidth = std * n**-0.2
    step = (high - low) / (num_points - 1)

    cells = values.groupBy(floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH)).agg(
        count("*").alias("weight"), avg(value - low).alias("offset")
    )
    point = col("point")
    offset = col("offset")
    radius = _KERNEL_CUTOFF * bandwidth
    first_point = greatest(floor((offset - radius) / step), lit(0))
    last_point = least(ceil((offset + radius) / step), lit(num_points - 1))
    cell_points = cells.withColumn("point", explode(sequence(first_point, last_point)))
    kernel = exp(-0.5 * F.pow((point * step - offset) / bandwidth, 2))
    masses = cell_points.select(point, (col("weight") * kernel).alias("mass"))
    grid = spark.range(num_points, numPartitions=1).select("id", lit(0.0))
    point_masses = masses.union(grid).groupBy(point).agg(F.sum("mass").alias("mass"))
    return point_masses.select(
        point.cast("int"),
        when(point < num_points - 1, low + point * step).otherwise(high).alias("x"),
        (col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))).alias("density"),
    )


def box_plots(products: DataFrame, min_sources: int = 2) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per shared category, shop and field.

    Groups without values are omitted.
    """
    return box_plots_of_counts(
        count_field_values(drop_null_group_keys(products), GROUP_FIELDS), min_sources
    )


def box_plots_of_counts(counts: DataFrame, min_sources: int = 2) -> DataFrame:
    """Compute :func:`box_plots` from precomputed field value counts by category and source."""
    keys = [*GROUP_FIELDS, "field"]
    value = col("value")
    counts = drop_null_group_keys(counts)
    quartiles = describe_counts(counts, keys, QUARTILES).select(*keys, "n", *QUARTILES)
    shared_quartiles = filter_shared_categories(quartiles, min_sources, per=["field"])
    outlier = is_outlier(value, col("q1"), col("q3"))
    return (
        join_lookup(counts.where(value.isNotNull()), shared_quartiles, keys)
        .groupBy(*shared_quartiles.columns)
        .agg(
            F.min(when(~outlier, value)).alias("whisker_low"),
            F.max(when(~outlier, value)).alias("whisker_high"),
            weight_where(outlier).alias("outliers"),
        )
    )


def strip_sample(
    products: DataFrame, size: int = 50, num_categories: int = 7, min_sources: int = 2
) -> DataFrame:
    """Sample up to ``size`` products per shop in each of the largest shared categories.

    Selects the products with the lowest id hashes, so the sample is uniform and independent of
    partitioning and row order. Adds a ``group_size`` column.
    """
    shared_sizes = filter_shared_categories(group_sizes(products), min_sources)
    groups = filter_largest_categories(shared_sizes, num_categories).withColumnRenamed(
        "count", "group_size"
    )
    candidates = join_lookup(products, groups, GROUP_FIELDS)
    return top_n_per_group(candidates, GROUP_FIELDS, [xxhash64("id"), "id"], size)


def price_drift(stored: DataFrame, incoming: DataFrame, bins: int = 8) -> DataFrame:
    """Measure the drift from stored to incoming prices for each category present in both.

    ``drift`` is the population stability index (PSI) over quantile bins of the stored prices. By
    convention it is negligible below 0.1 and large above 0.25, given a few hundred prices per side.
    """
    value = col("value")
    counts = {
        side: count_values(
            filter_finite_prices(df), ["category"], col("price")
        ).dropna()
        for side, df in (("stored", stored), ("arriving", incoming))
    }
    quantiles = {f"edge_{bin_id}": bin_id / bins for bin_id in range(1, bins)}
    edges = describe_counts(counts["stored"], ["category"], quantiles).select(
        "category", *quantiles
    )
    bin_id = sum((value > col(edge)).cast("int") for edge in quantiles)
    bin_counts = (
        join_lookup(union_labelled("side", counts), edges, ["category"])
        .groupBy("category", bin_id)
        .agg(*[weight_where(col("side") == side).alias(side) for side in counts])
    )
    # Add a pseudocount of 0.5 to each bin so that an empty bin doesn't make the PSI infinite.
    window = Window.partitionBy("category")
    old, new = [
        (col(side) + 0.5) / F.sum(col(side) + 0.5).over(window) for side in counts
    ]
    psi_terms = bin_counts.withColumn("drift", (new - old) * log(new / old))
    totals = [F.sum(name).alias(name) for name in (*counts, "drift")]
    return psi_terms.groupBy("category").agg(*totals).where(col("arriving") > 0)
