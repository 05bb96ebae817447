"""Clean raw records into products that are ready for storage and analysis.

Only title, price and url are required. Steps for other columns are skipped if the DataFrame
lacks the column, and numeric fields may arrive as strings or as numbers.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    lower,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from shelfmill.functions.numbers import finite_or_null, to_count, to_number, truncate
from shelfmill.operators.grouping import first_per_key, union_all
from shelfmill.operators.joins import join_lookup
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS, REQUIRED_FIELDS


def is_complete() -> Column:
    """Check that title, price and url are not null. Empty strings count as present."""
    return reduce(and_, [col(name).isNotNull() for name in REQUIRED_FIELDS])


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: finite_or_null(col(name)) for name in float_columns})


def with_numbers(df: DataFrame) -> DataFrame:
    """Cast price and rating to double and review_count to long; invalid values become null."""
    numeric_fields = [field for field in df.schema if field.name in NUMERIC_FIELDS]
    return df.withColumns({field.name: _as_number(field) for field in numeric_fields})


def _as_number(field: StructField) -> Column:
    column = col(field.name)
    is_count = field.name == "review_count"
    if isinstance(field.dataType, StringType):
        return to_count(column) if is_count else to_number(column)
    if is_count and isinstance(field.dataType, IntegralType):
        return column.cast("long")
    return (
        truncate(column.cast("double"))
        if is_count
        else finite_or_null(column.cast("double"))
    )


def with_lowercase_keys(df: DataFrame) -> DataFrame:
    """Lowercase source and category so that grouping is case-insensitive."""
    return df.withColumns(
        {name: lower(name) for name in GROUP_FIELDS if name in df.columns}
    )


def normalize(df: DataFrame) -> DataFrame:
    """Cast numeric fields, fill null review counts with 0 and lowercase keys. Drops no rows."""
    df = with_lowercase_keys(with_numbers(df))
    if "review_count" in df.columns:
        df = df.withColumn("review_count", coalesce("review_count", lit(0)))
    return df


def complete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a title, price and url. A string price only needs to be non-null."""
    return with_finite_numbers(df).where(is_complete())


def clean(df: DataFrame, order: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate by url, keeping the first complete row by ``order``, then normalise.

    Completeness is checked before casting, so a row with an unparsable price string is kept with
    a null price. Urls are compared exactly and no values are trimmed.
    """
    return normalize(first_per_key(complete_rows(df), ["url"], order))


def combine_feeds(
    *feeds: DataFrame, order: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Clean each feed separately, then union them by column name.

    Cleaning runs first so that a column missing from a feed stays null instead of becoming 0.
    """
    return union_all(*[clean(feed, order) for feed in feeds])


def lacks_category() -> Column:
    """Check whether the category is null or empty."""
    return col("category").isNull() | (col("category") == "")


def fill_categories(records: DataFrame, shop_categories: DataFrame) -> DataFrame:
    """Fill missing categories with the first configured category whose path appears in the url.

    The category is null if none of the paths for the record's source match.
    """
    entries = array_sort(collect_list(struct("entry_no", "url_path", "category")))
    per_shop = shop_categories.groupBy("source").agg(entries.alias("_entries"))
    matches = F.filter("_entries", lambda entry: col("url").contains(entry["url_path"]))
    category = when(lacks_category(), get(matches, 0)["category"]).otherwise(
        col("category")
    )
    joined = join_lookup(records, per_shop, ["source"], "left")
    return joined.withColumn("category", category).drop("_entries")
