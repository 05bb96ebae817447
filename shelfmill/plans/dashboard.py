"""Build the product dashboard tables and write them to a single report directory."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmill.functions.display import shortened
from shelfmill.operators.browsing import preview
from shelfmill.operators.comparison import TITLED, compare_counts, comparison_counts
from shelfmill.operators.distributions import box_plots_of_counts, histogram
from shelfmill.operators.grouping import union_labelled
from shelfmill.operators.quality import (
    count_distinct_groups,
    null_counts,
    business_totals_from_counts,
)
from shelfmill.operators.statistics import summarize_counts
from shelfmill.operators.trends import TRENDS, trends_from_counts
from shelfmill.plans.running import Run, run_concurrently
from shelfmill.schemas import GROUP_FIELDS, NUMERIC_FIELDS
from shelfmill.sources.exports import read_files, write_files

log = logging.getLogger(__name__)

SAMPLE_ROWS = 20


@dataclass(frozen=True)
class Dashboard:
    """A report directory and its saved sections, keyed by name."""

    folder: str
    sections: Mapping[str, DataFrame]

    def figures(self) -> DataFrame:
        """Return the dashboard metrics in long format, with one value per row.

        ``category`` and ``source`` are empty strings where they don't apply.
        """
        sections = self.sections
        group_columns = list(GROUP_FIELDS)
        totals = sections["totals"].toDF("products", "reviews", "reviewed")
        means = [col(f"avg_{field}").alias(field) for field in NUMERIC_FIELDS]
        comparison = sections["comparison"].select(*group_columns, *means)
        trends = sections["trend"].replace(TRENDS, subset="trend_type")
        section_metrics = {
            "totals": totals.unpivot([], None, "item", "value"),
            "missing": sections["missing"].toDF("item", "value"),
            "uniques": sections["uniques"].toDF("item", "value"),
            "trend": trends.withColumnRenamed("trend_type", "item"),
            "comparison": comparison.unpivot(group_columns, None, "item", "value"),
            "histogram": sections["histogram"].selectExpr(
                "CAST(bin AS STRING) AS item", "n AS value"
            ),
        }
        metrics = union_labelled("section", section_metrics).fillna("", group_columns)
        return metrics.select("section", *group_columns, "item", "value")


def write_dashboard(
    products: DataFrame, out_dir: str, file_type: str = "parquet"
) -> Dashboard:
    """Write each section for a clean or raw table to a new timestamped directory in ``out_dir``."""
    spark = products.sparkSession
    report_dir = f"{out_dir}/{Run().stamped('dashboard')}"
    all_counts = comparison_counts(products, GROUP_FIELDS)
    counts = all_counts.where(col("field") != TITLED)
    price_counts = counts.where(col("field") == "price")
    sections = {
        "totals": lambda: business_totals_from_counts(counts),
        "summary": lambda: summarize_counts(counts),
        "missing": lambda: null_counts(products).select("column_name", "nulls"),
        "uniques": lambda: count_distinct_groups(counts),
        "trend": lambda: trends_from_counts(counts).drop("field"),
        "comparison": lambda: compare_counts(all_counts),
        "histogram": lambda: histogram(price_counts, "value", weight="weight"),
        "box_plots": lambda: box_plots_of_counts(counts),
        "sample": lambda: _sample(products),
    }

    def write_section(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        df, path = compute(), f"{report_dir}/{name}"
        write_files(df, path, file_type)
        return read_files(spark, df.schema, file_type, path)

    saved = run_concurrently(
        spark, *[partial(write_section, *section) for section in sections.items()]
    )
    log.info("The dashboard tables are in %s", report_dir)
    return Dashboard(report_dir, dict(zip(sections, saved)))


def _sample(products: DataFrame) -> DataFrame:
    """Return the first products, with ``url`` truncated for display and the full URL in ``link``."""
    url = col("url")
    return preview(products, SAMPLE_ROWS).withColumns(
        {"link": url, "url": shortened(url)}
    )
