"""Skew-resistant deduplication and top-N selection that never shuffle a whole group to one task."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

KEY_HASH = "_key_hash"

_SALT_BUCKETS = 256


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column with the label of each row's source DataFrame."""
    labelled = [
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return union_all(*labelled)


def build_zero_count_rows(
    spark: SparkSession, key: str, groups: Sequence[str], count_col: str
) -> DataFrame:
    """Build one row per group with ``count_col`` set to 0, so aggregates include empty groups."""
    names = explode(lit(list(groups)).cast("array<string>"))
    return spark.range(1, numPartitions=1).select(
        names.alias(key), lit(0).alias(count_col)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, treating null as a regular key.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the
    shuffle. Rows that tie on ``order_by`` should be exact duplicates.
    """
    return pick_per_key(df, keys, order_by, min_by).drop(KEY_HASH)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in ``order_by`` order; see :func:`first_per_key`."""
    return pick_per_key(df, keys, order_by, max_by).drop(KEY_HASH)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same key are identical.

    In a streaming query, Spark shuffles every duplicate to the task that holds the key's state,
    so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(codes, return_index=True)[1])

    locally_deduped = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return locally_deduped.dropDuplicates([key])


def key_hash(*keys: str) -> Column:
    """Return a hash of the keys to use as the leading column wherever Spark sorts by them.

    Spark's sort compares an eight-byte key prefix before comparing whole rows, and that prefix is
    the same for all URLs. Equality is still determined by the keys themselves.
    """
    return xxhash64(struct(*keys)).alias(KEY_HASH)


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Select one row per key with min_by or max_by, partitioned by the key hash and keys."""
    payload = struct(*[name for name in df.columns if name not in keys])
    deduped = df.groupBy(key_hash(*keys), *keys).agg(
        agg_fn(payload, struct(*order_by)).alias("_row")
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return deduped.select(*columns, KEY_HASH)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order_by`` order.

    For ``n`` up to the window group limit threshold, Spark applies the limit in every task before
    the shuffle. Above it, groups are salted and each salt bucket is limited to ``n`` rows first.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: str | Column
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return (
            candidates.withColumn("_rank", rank).where(col("_rank") <= n).drop("_rank")
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, pmod(xxhash64(*order_by), lit(_SALT_BUCKETS)))
    return limit_per_group(df, *keys)


def row_count_exceeds(df: DataFrame, n: int) -> bool:
    """Return whether ``df`` has more than ``n`` rows, stopping early instead of counting all."""
    return not df.offset(n).isEmpty()
