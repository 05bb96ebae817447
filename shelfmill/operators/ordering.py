"""Order-dependent operations that avoid moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shelfmill.limits import max_key_rows
from shelfmill.operators.grouping import key_hash
from shelfmill.operators.joins import apply_by_group_size
from shelfmill.sources.workspace import checkpoint


def with_ids(
    df: DataFrame, order_by: Sequence[str] = (), above: int = 0, name: str = "id"
) -> DataFrame:
    """Add unique ids greater than ``above``, increasing in ``order_by`` order if given.

    Ids are assigned per partition, so they have gaps; 64 bits are enough for a billion partitions.
    Materialize the result before reusing it, as recomputation may partition the rows differently.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.withColumn(name, monotonically_increasing_id() + (above + 1))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``columns`` from the key's preceding row.

    It is null for the first row of each key. Rows with the same ``keys`` and ``order_by`` values
    must be exact duplicates, and are deduplicated.
    """
    row_struct = struct(*order_by, *columns)
    key_window = Window.partitionBy(key_hash(*keys), *keys).orderBy(*order_by)

    def lag_within_partition(subset: DataFrame) -> DataFrame:
        lagged = subset.withColumn("previous", lag(row_struct).over(key_window))
        return lagged.where(~col("previous").eqNullSafe(row_struct))

    def lag_across_partitions(subset: DataFrame) -> DataFrame:
        """Range-partition hot keys, then reshuffle only the first and last row of each range."""
        num_partitions = int(
            subset.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        range_partitioned = subset.distinct().repartitionByRange(
            num_partitions, *keys, *order_by
        )
        with_range_ids = checkpoint(
            range_partitioned.withColumn("_range", spark_partition_id())
        )
        range_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
        lagged = with_range_ids.repartitionById(num_partitions, "_range").withColumns(
            {
                "previous": lag(row_struct).over(range_window),
                "_is_last": lead("_range").over(range_window).isNull(),
            }
        )
        is_boundary = col("previous").isNull() | col("_is_last")
        previous_across_ranges = coalesce("previous", lag(row_struct).over(key_window))
        boundary_rows = lagged.where(is_boundary).withColumn(
            "previous", previous_across_ranges
        )
        return (
            lagged.where(~is_boundary)
            .unionByName(boundary_rows)
            .drop("_range", "_is_last")
        )

    return apply_by_group_size(
        df,
        keys,
        max_key_rows(df.sparkSession),
        lag_within_partition,
        lag_across_partitions,
    )
