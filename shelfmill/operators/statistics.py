"""Descriptive statistics for price, rating and review count, overall and per category or shop."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.types import NumericType

from shelfmill.functions.numbers import NOT_SHOWN, finite_or_null
from shelfmill.operators.grouping import union_all, build_zero_count_rows
from shelfmill.operators.quantiles import count_values, describe_counts
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS

# Group value and group type of the grand-total group.
ALL = "all"
OVERALL = "overall"

REPORT_QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
STATISTICS = ("n", "mean", "std", "min_value", "p25", "median", "p75", "max_value")

# Fields in which a negative number is a sentinel rather than a measurement.
_SENTINEL_FIELDS = ("rating", "review_count")


class MissingValuePolicy(Enum):
    """Defines which ratings and review counts are treated as missing, in addition to null."""

    NEGATIVE = "negative"
    NOT_SHOWN = "not_shown"
    NONE = "none"

    def hide(self, field: Column, value: Column) -> Column:
        """Return the field's value, or null if this policy treats it as missing."""
        if self is MissingValuePolicy.NONE:
            return value
        is_sentinel = (
            value < 0 if self is MissingValuePolicy.NEGATIVE else value == NOT_SHOWN
        )
        return when(~(field.isin(*_SENTINEL_FIELDS) & is_sentinel), value)

    def apply(self, values: DataFrame) -> DataFrame:
        """Apply the policy to a DataFrame with ``field`` and ``value`` columns."""
        return values.withColumn("value", self.hide(col("field"), col("value")))


def resolve_numeric_fields(
    rows: DataFrame, fields: Sequence[str] | None = None
) -> list[str]:
    """Validate and return the given numeric fields, defaulting to the ``NUMERIC_FIELDS`` present."""
    if fields is None:
        return [name for name in NUMERIC_FIELDS if name in rows.columns]
    unknown = [name for name in fields if name not in rows.columns]
    if unknown:
        raise ValueError(f"Unknown field: {', '.join(unknown)}")
    non_numeric = [
        name
        for name in fields
        if not isinstance(rows.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise ValueError(f"Not a numeric field: {', '.join(non_numeric)}")
    return list(fields)


def unpivot_fields(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot to long format: the keys, ``field`` and ``value``. Non-finite values become null."""
    if not fields:
        null_columns = {
            "field": lit(None).cast("string"),
            "value": lit(None).cast("double"),
        }
        return rows.select(*keys).withColumns(null_columns).limit(0)
    numeric_columns = [
        finite_or_null(col(name).cast("double")).alias(name) for name in fields
    ]
    return rows.select(*keys, *numeric_columns).unpivot(
        list(keys), list(fields), "field", "value"
    )


def count_field_values(
    rows: DataFrame, keys: Sequence[str] = (), fields: Sequence[str] | None = None
) -> DataFrame:
    """Compute value counts per key and field in a single scan.

    Each field also gets a zero-weight row with null keys, so that the overall group exists even
    for empty input.
    """
    fields = resolve_numeric_fields(rows, fields)
    counts = count_values(
        unpivot_fields(rows, keys, fields), [*keys, "field"], col("value")
    )
    return union_all(
        counts, build_zero_count_rows(rows.sparkSession, "field", fields, "weight")
    )


def explode_groups(
    rows: DataFrame, by: Sequence[str] = GROUP_FIELDS, overall: bool = True
) -> DataFrame:
    """Emit each row once per group it belongs to, adding ``group_type`` and ``group_value``.

    Each column in ``by`` is a group type, and ``overall`` adds the grand-total group. Null values
    do not form a group.
    """
    groups = {name: col(name).cast("string") for name in by}
    if overall:
        groups[OVERALL] = lit(ALL)
    group_structs = [
        struct(lit(group_type).alias("group_type"), value.alias("group_value"))
        for group_type, value in groups.items()
    ]
    return rows.select("*", inline(array(*group_structs))).where(
        col("group_value").isNotNull()
    )


def describe(
    rows: DataFrame, missing: MissingValuePolicy = MissingValuePolicy.NONE
) -> DataFrame:
    """Return one row of statistics per numeric field, including sentinel values by default."""
    statistics = describe_counts(
        missing.apply(count_field_values(rows)), ["field"], REPORT_QUANTILES
    )
    return statistics.select("field", *STATISTICS)


def summarize(products: DataFrame) -> DataFrame:
    """Compute summary statistics and the ``total`` per field, excluding sentinels.

    ``reported_count`` is the count shown in the report: the total number of reviews for
    review_count, otherwise the number of values.
    """
    return summarize_counts(count_field_values(products))


def summarize_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`summarize` from precomputed field value counts, grouped by any keys."""
    statistics = describe_counts(
        MissingValuePolicy.NEGATIVE.apply(counts), ["field"], REPORT_QUANTILES
    )
    total_reviews = col("total").try_cast("long")
    reported_count = when(col("field") == "review_count", total_reviews).otherwise(
        col("n")
    )
    columns = [
        "field",
        "n",
        reported_count.alias("reported_count"),
        *STATISTICS[1:],
        "total",
    ]
    return statistics.select(*columns)


def group_statistics(
    products: DataFrame,
    by: Sequence[str] = GROUP_FIELDS,
    fields: Sequence[str] | None = None,
    missing: MissingValuePolicy = MissingValuePolicy.NEGATIVE,
) -> DataFrame:
    """Compute per-field statistics for each non-null value of each column in ``by``."""
    counts = explode_groups(
        missing.apply(count_field_values(products, by, fields)), by, overall=False
    )
    keys = ["group_type", "group_value", "field"]
    return describe_counts(counts, keys, REPORT_QUANTILES).select(*keys, *STATISTICS)


def pivot_statistic(field: str, statistic: str) -> Column:
    """Return an aggregate that pivots one field's statistic from long format into a column."""
    return F.max(when(col("field") == field, col(statistic)))


def summarize_wide(
    products: DataFrame,
    by: Sequence[str] = GROUP_FIELDS,
    fields: Sequence[str] | None = None,
    measures: Sequence[str] = ("count", "mean", "min", "max", "median"),
) -> DataFrame:
    """Return one wide-format row per group, with columns such as ``price_mean``.

    The only sentinel treated as missing is -1. ``measures`` also accepts std, p25 and p75.
    """
    column_by_measure = {"count": "n", "min": "min_value", "max": "max_value"}
    columns = [
        pivot_statistic(field, column_by_measure.get(measure, measure)).alias(
            f"{field}_{measure}"
        )
        for field in resolve_numeric_fields(products, fields)
        for measure in measures
    ]
    statistics = group_statistics(products, by, fields, MissingValuePolicy.NOT_SHOWN)
    return statistics.groupBy("group_type", "group_value").agg(*columns)
