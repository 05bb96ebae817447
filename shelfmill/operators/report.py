"""The full catalogue report, per shop and overall, computed in two scans.

A report has the sections summary, nulls, uniques, by_source, by_category, price_trend and
review_trend. It is stored as one row per metric, which :mod:`.report_json` renders as JSON.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shelfmill.functions.numbers import finite_or_null
from shelfmill.operators.comparison import TITLED, compare_counts, comparison_counts
from shelfmill.operators.grouping import union_all, build_zero_count_rows
from shelfmill.operators.quality import null_counts
from shelfmill.operators.quantiles import describe_counts
from shelfmill.operators.statistics import (
    ALL,
    OVERALL,
    REPORT_QUANTILES,
    MissingValuePolicy,
    resolve_numeric_fields,
    explode_groups,
)
from shelfmill.operators.trends import trends_from_counts
from shelfmill.schemas import GROUP_FIELDS, PRODUCT_SCHEMA
from shelfmill.sources.workspace import checkpoint

STATISTICS_SECTIONS = ("summary", "nulls", "uniques", "by_source", "by_category")
METRIC_KEYS = ("section", "category", "source", "field", "stat")

# Maps each report label to the column that holds the statistic.
_STATISTIC_COLUMNS_BY_LABEL = {
    "count": "n",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "p25",
    "50%": "median",
    "75%": "p75",
    "max": "max_value",
    "median": "median",
    "sum": "total",
}


class Report:
    """A product report whose DataFrames are computed on first access and cached.

    Each DataFrame has a ``scope`` column: "all", plus each shop if ``per_source`` is set. A shop
    literally named "all" gets no scope of its own. With ``by``, a separate report is produced for
    each non-null value of those columns, such as a month.
    """

    def __init__(
        self, products: DataFrame, per_source: bool = True, by: Sequence[str] = ()
    ):
        self._products = products.select(
            *by, *[c for c in PRODUCT_SCHEMA.names if c in products.columns]
        )
        self._per_source = per_source
        self._by = list(by)
        self.keys = [*by, "scope"]
        self.fields = resolve_numeric_fields(products)
        if not self.fields:
            raise ValueError(
                "A report needs at least one of price, rating and review_count"
            )
        self._all_counts = comparison_counts(
            products, [*by, *GROUP_FIELDS], self.fields
        )
        self._count_rows = self._all_counts.count()
        self.counts = self._all_counts.where(col("field") != TITLED)

    def comparison(self) -> DataFrame:
        """Compare shops across all products."""
        return compare_counts(
            self._all_counts, self.fields, largest_group=self._count_rows
        )

    @property
    def statistics(self) -> DataFrame:
        """Statistics per scope, group and field, excluding sentinels; ``products`` is the group size."""
        return self.all_statistics.where(~col("is_namesake")).drop("is_namesake")

    @cached_property
    def all_statistics(self) -> DataFrame:
        """:attr:`statistics` plus rows for a shop named "all", flagged ``is_namesake`` in scope "all"."""
        scoped = self._with_scopes(MissingValuePolicy.NEGATIVE.apply(self.counts))
        name_collision_flags = array_distinct(
            array(lit(False), col("source").eqNullSafe(ALL))
        )
        counts = explode_groups(
            scoped.withColumn("is_namesake", explode(name_collision_flags))
        )
        keys = [*self.keys, "is_namesake", "group_type", "group_value", "field"]
        group_size = F.sum("weight").alias("products")
        return checkpoint(
            describe_counts(
                counts,
                keys,
                REPORT_QUANTILES,
                group_size,
                largest_group=self._count_rows,
            )
        )

    @cached_property
    def figures(self) -> DataFrame:
        """One row per scope and metric. Category and source are empty strings where not applicable."""
        metric_dfs = [
            self._statistic_figures(),
            self._nulls(),
            self._uniques(),
            self._trends(),
        ]
        value = finite_or_null(col("value").cast("double")).alias("value")
        metrics = union_all(*metric_dfs).select(*self.keys, *METRIC_KEYS, value)
        return checkpoint(metrics.fillna("", list(GROUP_FIELDS)))

    def _with_scopes(self, df: DataFrame) -> DataFrame:
        df = df.dropna(subset=self._by)
        if not self._per_source:
            return df.withColumn("scope", lit(ALL))
        scopes = array_distinct(array(lit(ALL), coalesce("source", lit(ALL))))
        return df.withColumn("scope", explode(scopes))

    def _statistic_figures(self) -> DataFrame:
        group_type = col("group_type")
        stat = col("stat")
        is_overall = group_type == OVERALL
        # The summary reports total reviews, not the number of rows with a review count.
        total_reviews = when(
            is_overall & (col("field") == "review_count"), col("total")
        )
        statistics = self.statistics.withColumn("n", coalesce(total_reviews, "n"))
        stat_structs = [
            struct(lit(label).alias("stat"), col(name).alias("value"))
            for label, name in _STATISTIC_COLUMNS_BY_LABEL.items()
        ]
        section = when(is_overall, "summary").otherwise(concat(lit("by_"), group_type))
        group_columns = {
            name: when(group_type == name, col("group_value")) for name in GROUP_FIELDS
        }
        metrics = statistics.withColumns({"section": section, **group_columns}).select(
            *self.keys, "section", *GROUP_FIELDS, "field", inline(array(*stat_structs))
        )
        return metrics.where((stat != "sum") | (col("section") == "summary"))

    def _nulls(self) -> DataFrame:
        nulls_per_shop = null_counts(self._products, [*self._by, "source"])
        columns = [name for name in self._products.columns if name not in self._by]
        zero_counts = build_zero_count_rows(
            nulls_per_shop.sparkSession, "column_name", columns, "nulls"
        )
        return (
            self._with_scopes(union_all(nulls_per_shop, zero_counts))
            .where(col("column_name").isin(columns))
            .groupBy(*self.keys, col("column_name").alias("field"))
            .agg(F.sum("nulls").alias("value"))
            .withColumns({"section": lit("nulls"), "stat": lit("count")})
        )

    def _uniques(self) -> DataFrame:
        groups = self.statistics.where(col("field") == self.fields[0])
        distinct_counts = groups.groupBy(*self.keys).agg(
            *[count_if(col("group_type") == name).alias(name) for name in GROUP_FIELDS]
        )
        labels = {"section": lit("uniques"), "stat": lit("count")}
        return distinct_counts.unpivot(
            self.keys, list(GROUP_FIELDS), "field", "value"
        ).withColumns(labels)

    def _trends(self) -> DataFrame:
        means = trends_from_counts(self.counts, self._by).withColumnRenamed(
            "trend_type", "section"
        )
        return self._with_scopes(means.withColumn("stat", lit("mean")))
