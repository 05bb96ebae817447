"""Persist and export analysis reports, compare runs, and purge old runs."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    every,
    inline,
    lag,
    lead,
    lit,
    some,
    struct,
    when,
    zeroifnull,
)

from shelfmill.operators.features import with_price_features
from shelfmill.operators.grouping import union_all
from shelfmill.operators.joins import Lookup, join_lookup
from shelfmill.operators.report import Report
from shelfmill.operators.report_json import (
    TREND_OUTLINE,
    Outline,
    render_json_documents,
    render_json_fragments,
    statistics_outline,
)
from shelfmill.operators.statistics import ALL, OVERALL, STATISTICS
from shelfmill.operators.trends import TRENDS
from shelfmill.plans.running import Run, run_concurrently
from shelfmill.plans.tables import ANALYSIS_TABLES, GROUP_STATS, SUMMARIES, TREND_ROWS
from shelfmill.sources.exports import EXPORT_TYPES, read_files, write_files
from shelfmill.sources.warehouse import Transaction
from shelfmill.sources.workspace import checkpoint

log = logging.getLogger(__name__)

_SUMMARY_KEY = ("run_id", "scope")


@dataclass(frozen=True)
class Analysis:
    """A stored analysis: run metadata, the report, and the exported shop comparison."""

    run: Run
    report: Report
    comparison: DataFrame


def _full_outline(report: Report) -> Outline:
    return {**statistics_outline(report.fields), "trends": TREND_OUTLINE}


def store_report(
    txn: Transaction, report: Report, run_id: Column, analysis_time: Column
) -> None:
    """Append a report's summaries, group statistics and trends to the analysis tables.

    For a single run, ``run_id`` and ``analysis_time`` are literals. To store a report built with
    ``by`` columns as multiple runs, derive both from those columns.
    """
    is_overall = col("group_type") == OVERALL
    is_namesake = col("is_namesake")

    def collect_field_stats(condition: Column) -> Column:
        return array_sort(collect_list(when(condition, struct("field", *STATISTICS))))

    groups = report.all_statistics.groupBy(
        *report.keys, "group_type", "group_value"
    ).agg(
        collect_field_stats(~is_namesake).alias("statistics"),
        collect_field_stats(is_namesake).alias("namesake_statistics"),
        F.max("products").alias("products"),
    )
    summaries = render_json_documents(
        report.figures, report.keys, summary_json=_full_outline(report)
    )
    trends = render_json_documents(report.figures, report.keys, **TREND_OUTLINE)
    outputs = [
        (SUMMARIES, summaries.join(groups.where(is_overall), report.keys)),
        (GROUP_STATS, groups.where(~is_overall)),
        (
            TREND_ROWS,
            trends.unpivot(report.keys, list(TRENDS), "trend_type", "trend_json"),
        ),
    ]
    run_columns = {"run_id": run_id, "analysis_time": analysis_time}
    writes = [
        partial(txn.append, table, df.withColumns(run_columns)) for table, df in outputs
    ]
    run_concurrently(txn.warehouse.spark, *writes)


def read_stored_statistics(txn: Transaction) -> DataFrame:
    """Read the statistics of all stored runs, with one row per run, scope, group and field."""
    overall_columns = {"group_type": lit(OVERALL), "group_value": lit(ALL)}
    groups = union_all(
        txn.read(SUMMARIES).withColumns(overall_columns), txn.read(GROUP_STATS)
    )
    return groups.select(
        *_SUMMARY_KEY, "group_type", "group_value", inline("statistics")
    )


def compare_runs(txn: Transaction) -> DataFrame:
    """Compare statistics between consecutive runs for each shop, category and field.

    ``status`` marks each (shop, category) pair as ``new``, ``kept`` or ``gone``. ``n`` is 0 when
    the pair has no values. Only the analysis tables are read, so the products need not still exist.
    """
    # An unpartitioned window is safe here because there is only one row per run.
    run_window = Window.orderBy("time", "run_id")
    prev_id = lag("run_id").over(run_window)
    next_id = lead("run_id").over(run_window)
    runs = _read_run_times(txn).select(
        "run_id", prev_id.alias("earlier"), next_id.alias("later")
    )
    shop_stats = when(col("scope") == ALL, col("namesake_statistics")).otherwise(
        col("statistics")
    )
    categories = txn.read(GROUP_STATS).where(col("group_type") == "category")
    field_stats = join_lookup(
        categories.select("*", inline(shop_stats)), runs, ["run_id"]
    )

    def build_run_pair(run_id_col: str, old_run_id_col: str, is_old: bool) -> Column:
        ids = col(run_id_col).alias("run_id"), col(old_run_id_col).alias("old_run_id")
        return struct(*ids, lit(is_old).alias("is_old"))

    def aggregate_stats(condition: Column, prefix: str) -> list[Column]:
        n, mean, median = [
            F.max(when(condition, col(name))) for name in ("n", "mean", "median")
        ]
        aggregates = {"n": zeroifnull(n), "mean": mean, "median": median}
        return [value.alias(prefix + name) for name, value in aggregates.items()]

    run_pairs = inline(
        array(
            build_run_pair("run_id", "earlier", False),
            build_run_pair("later", "run_id", True),
        )
    )
    group_columns = col("scope").alias("source"), col("group_value").alias("category")
    is_old = col("is_old")
    old_median = col("old_median")
    status = when(every(is_old), "gone").when(some(is_old), "kept").otherwise("new")
    return (
        field_stats.select(run_pairs, *group_columns, "field", "n", "mean", "median")
        .dropna(subset=["run_id", "old_run_id"])
        .groupBy("run_id", "old_run_id", "source", "category", "field")
        .agg(
            status.alias("status"),
            *aggregate_stats(~is_old, ""),
            *aggregate_stats(is_old, "old_"),
        )
        .withColumn("median_ratio", when(old_median > 0, col("median") / old_median))
    )


def _read_run_times(txn: Transaction) -> DataFrame:
    return (
        txn.read(SUMMARIES).groupBy("run_id").agg(F.max("analysis_time").alias("time"))
    )


def _export_csv_and_json(rows: DataFrame, path: str) -> DataFrame:
    """Write ``path``.csv and ``path``.json, and return the rows read back from the CSV."""
    writes = [
        partial(write_files, rows, f"{path}.{file_type}", file_type)
        for file_type in EXPORT_TYPES
    ]
    run_concurrently(rows.sparkSession, *writes)
    return read_files(rows.sparkSession, rows.schema, "csv", f"{path}.csv")


def _write_document(metrics: DataFrame, path: str, outline: Outline) -> None:
    """Write the report for all products to one file as a single-line JSON document."""
    render_json_fragments(metrics.where(col("scope") == ALL), outline).write.text(
        path, lineSep=" "
    )


def analyze_and_store(txn: Transaction, products: DataFrame, out_dir: str) -> Analysis:
    """Analyze products per shop and overall, and store the results under a new run id.

    The report is appended to the analysis tables. Products are exported to ``out_dir``/processed,
    and the shop comparison and full report to ``out_dir``/reports, all with timestamped names.
    """
    spark, run = products.sparkSession, Run()

    def publish_report(report: Report) -> None:
        path = f"{out_dir}/reports/{run.stamped('full_report')}.json"
        run_concurrently(
            spark,
            partial(_write_document, report.figures, path, _full_outline(report)),
            partial(store_report, txn, report, lit(run.run_id), lit(run.started_at)),
        )

    def analyze_products() -> Analysis:
        report = Report(products)
        comparison_path = f"{out_dir}/reports/{run.stamped('comparative_analysis')}"
        comparison, _ = run_concurrently(
            spark,
            lambda: _export_csv_and_json(
                checkpoint(report.comparison()), comparison_path
            ),
            lambda: publish_report(report),
        )
        return Analysis(run, report, comparison)

    products_path = f"{out_dir}/processed/{run.stamped('products_clean')}"
    export_products = partial(_export_csv_and_json, products, products_path)
    analysis, _ = run_concurrently(spark, analyze_products, export_products)
    log.info("Analysis %s is stored, and exported to %s", run.run_id, out_dir)
    return analysis


def analyze(products: DataFrame, out_dir: str, report: Report | None = None) -> Report:
    """Write the full report as JSON and the products with their price features as CSV.

    Both are written to a new timestamped directory in ``out_dir``. Pass ``report`` to reuse an
    existing report for these products. In either case, the source data is scanned only once.
    """
    report_dir = f"{out_dir}/{Run().stamped('analysis')}"
    if report is None:
        # Checkpoint to avoid reparsing a JSON source for value counts, null counts and the export.
        products = checkpoint(products)
        report = Report(products, per_source=False)

    def write_report() -> None:
        sections = statistics_outline(report.fields)
        outline = {"statistics": sections, "trends": TREND_OUTLINE}
        _write_document(report.figures, f"{report_dir}/full_report.json", outline)
        log_outline = {name: sections[name] for name in ("summary", "nulls", "uniques")}
        overall = report.figures.where(
            (col("scope") == ALL) & col("section").isin(*log_outline)
        )
        log.info(
            "Statistics: %s",
            render_json_documents(overall, [], text=log_outline).first().text,
        )

    def write_features() -> None:
        features = with_price_features(products, counts=report.counts)
        write_files(features, f"{report_dir}/products_clean_report.csv", "csv")

    run_concurrently(products.sparkSession, write_report, write_features)
    return report


def purge_runs(txn: Transaction, keep: int) -> None:
    """Delete all but the latest ``keep`` runs from the three analysis tables."""
    runs = _read_run_times(txn)
    retained_runs = Lookup(
        runs.orderBy(desc("time"), desc("run_id")).limit(keep), ["run_id"]
    )
    rewrites = [
        partial(txn.replace, table, retained_runs.join(txn.read(table), "left_semi"))
        for table in ANALYSIS_TABLES
    ]
    run_concurrently(txn.warehouse.spark, *rewrites)
    if not summarize_runs(txn).where(col("products").isNull()).isEmpty():
        raise RuntimeError(
            "The analysis tables hold group or trend rows without a summary"
        )


def summarize_runs(txn: Transaction) -> DataFrame:
    """Return the product, group row and trend row counts for each stored run and scope.

    A null ``products`` indicates orphaned rows with no summary, which no job should produce.
    """
    rows = union_all(
        txn.read(SUMMARIES).select(*_SUMMARY_KEY, "products"),
        txn.read(GROUP_STATS).select(*_SUMMARY_KEY, "group_type"),
        txn.read(TREND_ROWS).select(*_SUMMARY_KEY, "trend_type"),
    )
    return rows.groupBy(*_SUMMARY_KEY).agg(
        F.max("products").alias("products"),
        count("group_type").alias("group_rows"),
        count("trend_type").alias("trend_rows"),
    )
