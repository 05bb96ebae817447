"""Skew-resistant joins for data in which a hot key accounts for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from shelfmill.limits import max_broadcast_bytes, max_key_rows
from shelfmill.operators.grouping import (
    KEY_HASH,
    row_count_exceeds,
    key_hash,
    pick_per_key,
)
from shelfmill.sources.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of hot keys. Any key outside the top HOT_KEYS has under 1/HOT_KEYS of the rows.
HOT_KEYS = 10_000
HOT_KEY_BROADCAST_BYTES = 64 * 2**20

Operator = Callable[[DataFrame], DataFrame]


class Lookup:
    """A checkpointed lookup table with at most one row per key, joined according to its size.

    A small table is broadcast in full. Otherwise only the entries for hot keys are broadcast, so
    rows with those keys avoid the shuffle and the rest shuffle evenly. Detecting hot keys takes an
    extra scan, unless ``counted`` names a column of ``entries`` with the row count for each key.
    """

    def __init__(
        self, entries: DataFrame, keys: Sequence[str], counted: str | None = None
    ):
        self.entries, metrics = checkpoint_with_metrics(
            entries, size=F.sum(_estimate_row_bytes(entries))
        )
        self.keys = keys
        self._counted = counted
        size_bytes = metrics["size"] or 0
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= max_broadcast_bytes(entries.sparkSession)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup with a null-safe inner, left, left_semi or left_anti join."""
        keys = self.keys
        if self.is_small:
            return _join(rows, broadcast(self.entries), keys, how)

        all_entries = self.entries.hint("merge")
        hot_keys = self._hot_keys(rows)
        if hot_keys is None:
            return _join(rows, all_entries, keys, how)
        hot_entries = broadcast(_join(self.entries, hot_keys, keys, "left_semi"))
        hot, rest = [
            _join(rows, hot_keys, keys, join_type)
            for join_type in ("left_semi", "left_anti")
        ]
        return _join(hot, hot_entries, keys, how).unionByName(
            _join(rest, all_entries, keys, how)
        )

    def _hot_keys(self, rows: DataFrame) -> DataFrame | None:
        """Return the top hot keys whose entries fit the broadcast limit; None if no key is hot."""
        keys, count_desc = self.keys, desc("_rows")
        if self._counted:
            key_counts = self.entries.select(*keys, col(self._counted).alias("_rows"))
        else:
            key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
        hot_keys = key_counts.where(col("_rows") > max_key_rows(rows.sparkSession))
        top_keys, metrics = checkpoint_with_metrics(
            hot_keys.orderBy(count_desc).limit(HOT_KEYS), n=count("*")
        )
        if not metrics["n"]:
            return None
        hot_entries = _join(self.entries, broadcast(top_keys), keys, "left_semi")
        entry_sizes = _join(
            top_keys,
            hot_entries.select(*keys, _estimate_row_bytes(hot_entries).alias("_bytes")),
            keys,
            "left",
        )
        running_bytes = zeroifnull(
            F.sum("_bytes").over(Window.orderBy(count_desc, *keys))
        )
        within_limit = entry_sizes.withColumn("_bytes", running_bytes).where(
            col("_bytes") <= HOT_KEY_BROADCAST_BYTES
        )
        return broadcast(checkpoint(within_limit.select(*keys)))


def join_lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a single-use :class:`Lookup` built from ``entries``."""
    return Lookup(entries, keys).join(rows, how)


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-group aggregates to ``rows`` on ``keys``.

    Without keys, ``aggregates`` has a single row, whose values are added as literal columns.
    """
    if keys:
        return join_lookup(rows, aggregates, keys, "left")
    values = aggregates.first()
    return rows.withColumns(
        {
            field.name: lit(values[field.name]).cast(field.dataType)
            for field in aggregates.schema
        }
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int,
    small_op: Operator,
    large_op: Operator,
) -> DataFrame:
    """Apply ``small_op`` to groups of up to ``limit`` rows and ``large_op`` to the rest.

    Both must produce the same result. This lets small groups use a cheap implementation that
    processes each in one task, while skewed groups use a more expensive, distributed one.
    """
    if not row_count_exceeds(rows, limit):
        return small_op(rows)
    key_counts = rows.groupBy(key_hash(*keys)).count()
    hot_keys = Lookup(key_counts.where(col("count") > limit), [KEY_HASH])
    if hot_keys.is_empty:
        return small_op(rows)
    hashed = rows.select("*", key_hash(*keys))
    small_df, large_df = [
        hot_keys.join(hashed, how).drop(KEY_HASH) for how in ("left_anti", "left_semi")
    ]
    return small_op(small_df).unionByName(large_op(large_df))


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (regular, hot), where hot keys are the most frequent above ``limit`` rows.

    Unlike :func:`apply_by_group_size`, this is lazy and never shuffles the rows: keys are counted
    by hash, and at most :data:`HOT_KEYS` hashes are broadcast. No key appears in both outputs.
    """
    hashed = rows.select("*", key_hash(*keys))
    hot_keys = hashed.groupBy(KEY_HASH).count().where(col("count") > limit)
    top_keys = broadcast(hot_keys.orderBy(desc("count"), KEY_HASH).limit(HOT_KEYS))

    def join_hot_keys(how: str) -> DataFrame:
        return hashed.join(top_keys, KEY_HASH, how).drop(KEY_HASH)

    return join_hot_keys("left_anti"), join_hot_keys("left_semi")


def deduplicate_and_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_expr: Column,
) -> DataFrame:
    """Keep the first row per key and left join an aggregate of the stored rows for that key.

    Both sides are reduced to one row per key before the join. Wrapping the key in a struct makes
    a plain equi-join null-safe, which lets it reuse the partitioning of the two aggregates.
    """
    struct_key = struct(key)
    deduped = pick_per_key(rows.withColumn(key, struct_key), [key], order_by, min_by)
    stored_agg = (
        stored.withColumn(key, struct_key).groupBy(key_hash(key), key).agg(agg_expr)
    )
    joined = deduped.join(stored_agg, [KEY_HASH, key], "left")
    return joined.withColumn(key, col(key)[key]).select(
        *rows.columns, stored_agg.columns[-1]
    )


def deduplicate_and_exclude_stored(
    rows: DataFrame, stored: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key not in ``stored``, treating null as a regular key."""
    flagged = deduplicate_and_join_stored(
        rows, stored, key, order_by, lit(True).alias("_is_stored")
    )
    return flagged.where(col("_is_stored").isNull()).drop("_is_stored")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: a header, 8 bytes per column and variable-length data."""
    size_bytes = lit(8 * (len(rows.columns) + 2)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += coalesce(octet_length(to_json(field.name)), lit(0))
    return size_bytes
