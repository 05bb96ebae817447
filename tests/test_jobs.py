"""End-to-end tests for job results, stored tables and exports."""

import json
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfmill.operators.features import with_price_features
from shelfmill.operators.report import STATISTICS_SECTIONS, Report
from shelfmill.operators.report_json import (
    TREND_OUTLINE,
    render_json_documents,
    statistics_outline,
)
from shelfmill.plans import analysis, runs
from shelfmill.plans.dashboard import write_dashboard
from shelfmill.plans.tables import CLEAN, GROUP_STATS, SCRAPED, SUMMARIES, TREND_ROWS
from shelfmill.queries import jobs
from shelfmill.schemas import PRODUCT_SCHEMA
from shelfmill.sources.exports import read_files
from shelfmill.sources.inputs import read_input, read_inputs
from tests import naive_pages as naive
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_timestamp,
    collect_dicts,
    make_pages,
    products,
    make_records,
    collect_rows,
    make_shops,
    read_table_rows,
)


def read_json_lines(folder: Path, pattern: str) -> list[dict]:
    lines = b"".join(
        part.read_bytes() for part in folder.glob(f"{pattern}/part-*")
    ).splitlines()
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


@pytest.fixture
def catalogue(spark):
    return products(
        spark,
        {
            "source": "north",
            "category": "café",
            "price": 10.0,
            "review_count": 4,
            "rating": NAN,
        },
        {"source": "south", "category": "café", "price": 30.0, "review_count": -1},
        {"source": "all", "price": 50.0, "review_count": 8},
    )


def test_scrape_matches_reference_implementation(spark, data_dir):
    scraped_df = jobs.scrape_pages_to_json(spark, data_dir)
    expected = naive.select_columns(naive.scraped_records(data_dir), scraped_df.columns)
    assert_same_rows(collect_rows(scraped_df), expected)


def test_ingest_appends_first_record_per_new_url(spark, data_dir):
    existing_urls = {row["url"] for row in read_table_rows(data_dir, "products_raw")}
    deduplicated = naive.deduplicate_by_url(naive.scraped_records(data_dir))
    new_records = [
        record for record in deduplicated if record["url"] not in existing_urls
    ]
    appended_df = jobs.ingest_pages_to_raw(spark, data_dir)
    assert_same_rows(
        collect_rows(appended_df),
        naive.select_columns(new_records, appended_df.columns),
    )


def test_full_run_from_pages_matches_reference_implementation(spark, data_dir):
    prices_by_group = defaultdict(list)
    for record in naive.deduplicate_by_url(naive.scraped_records(data_dir)):
        if None not in [
            record[name] for name in ("title", "price", "url", "source", "category")
        ]:
            prices_by_group[
                record["category"].lower(), record["source"].lower()
            ].append(record["price"])
    source_counts = Counter(category for category, _ in prices_by_group)
    expected = [
        (
            *group,
            statistics.mean(prices),
            statistics.median(prices),
            min(prices),
            max(prices),
            len(prices),
        )
        for group, prices in prices_by_group.items()
        if source_counts[group[0]] > 1
    ]
    assert_same_rows(collect_rows(jobs.full_run_from_pages(spark, data_dir)), expected)


def test_scrape_overwrites_and_ingest_is_idempotent(spark, tiny_dir, tmp_path):
    inputs = read_inputs(spark, tiny_dir, *runs.PAGE_INPUTS)
    warehouse = runs.open_warehouse(spark, str(tmp_path))
    scraped_counts = [runs.scrape(*inputs, str(tmp_path)).count() for _ in range(2)]
    assert warehouse.read(SCRAPED).count() == scraped_counts[0] > 0
    first, second = [runs.ingest(*inputs, warehouse) for _ in range(2)]
    assert (len(set(collect_rows(first.rows, "id"))), second.count) == (first.count, 0)
    assert not first.rows.dropna(subset=["rating", "review_count", "img_url"]).isEmpty()


@pytest.mark.parametrize(
    ("html", "message"),
    [
        ("", "no records"),
        ("<div data-component-type='s-search-result'>", "None of the 1 records"),
    ],
)
def test_run_without_products_preserves_existing_tables(
    spark, tiny_dir, tmp_path, html, message
):
    warehouse = runs.open_warehouse(spark, str(tmp_path))
    with warehouse.change() as txn:
        txn.append(CLEAN, products(spark, {}))
    rules_df = read_input(spark, tiny_dir, "selector_rules")
    with pytest.raises(runs.NothingToAnalyze, match=message):
        runs.run_all(
            make_pages(spark, {"html": html}),
            make_shops(spark),
            rules_df,
            str(tmp_path),
        )
    assert warehouse.read(CLEAN).count() == 1


def test_processing_starts_from_empty_tables(spark, tmp_path):
    for url in ("earlier", "later"):
        result = runs.process(
            make_records(spark, {"url": url}), ["record_id"], str(tmp_path)
        )
    warehouse = runs.open_warehouse(spark, str(tmp_path))
    assert collect_rows(warehouse.read(CLEAN), "url") == [("later",)]
    assert collect_rows(warehouse.read(SUMMARIES), "run_id") == [
        (result.analysis.run.run_id,)
    ]


def test_analyze_and_store_writes_tables_and_exports(warehouse, catalogue, tmp_path):
    with warehouse.change() as txn:
        run = analysis.analyze_and_store(txn, catalogue, str(tmp_path)).run
    assert collect_rows(analysis.summarize_runs(txn)) == [
        (run.run_id, "all", 3, 4, 2),
        (run.run_id, "north", 1, 2, 2),
        (run.run_id, "south", 1, 2, 2),
    ]
    assert set(collect_rows(txn.read(SUMMARIES), "analysis_time")) == {
        (run.started_at,)
    }

    (report,) = read_json_lines(tmp_path, f"reports/{run.stamped('full_report')}.json")
    assert list(report) == [*STATISTICS_SECTIONS, "trends"]
    assert report["summary"]["review_count"]["count"] == 12
    assert report["summary"]["rating"]["mean"] is None
    assert (report["nulls"]["rating"], report["uniques"]) == (
        3,
        {"category": 1, "source": 3},
    )
    assert report["by_category"]["price"]["median_café"] == 20
    assert report["by_source"]["price"]["std_north"] is None
    south_trend = {"category": "café", "source": "south", "review_count": -1}
    assert report["trends"]["review_trend"][1] == south_trend

    summaries = dict(collect_rows(txn.read(SUMMARIES), "scope", "summary_json"))
    assert json.loads(summaries["all"]) == report
    assert json.loads(summaries["south"])["nulls"]["review_count"] == 1
    trends_df = txn.read(TREND_ROWS).where(
        "scope = 'south' AND trend_type = 'review_trend'"
    )
    assert json.loads(trends_df.first().trend_json) == [south_trend]
    assert len(read_json_lines(tmp_path, "processed/products_clean_*.json")) == 3
    assert len(read_json_lines(tmp_path, "reports/comparative_analysis_*.json")) == 2
    assert len(list(tmp_path.glob("*/*.csv"))) == 2


def test_analyze_writes_report_and_features(spark, catalogue, tmp_path, caplog):
    with caplog.at_level("INFO", "shelfmill"):
        analysis.analyze(catalogue, str(tmp_path))
    (report,) = read_json_lines(tmp_path, "*/full_report.json")
    assert list(report) == ["statistics", "trends"]
    assert list(report["statistics"]) == list(STATISTICS_SECTIONS)
    features_df = spark.read.csv(f"{tmp_path}/*/products_clean_report.csv", header=True)
    assert (
        features_df.columns[:11] == [*PRODUCT_SCHEMA.names, "expensive"]
        and len(features_df.columns) == 19
    )
    assert features_df.count() == 3 and '"median":30.0' in caplog.text


@pytest.mark.parametrize("has_report", [False, True])
def test_analyze_reads_its_source_once(spark, catalogue, tmp_path, has_report):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report = Report(catalogue) if has_report else None
    analysis.analyze(
        catalogue.mapInArrow(count_rows, PRODUCT_SCHEMA), str(tmp_path), report
    )
    assert rows_read.value == 3


@pytest.mark.parametrize(
    "prices", [[], [None, NAN, INF], [0.0, -0.0, 7.0, 7.0, 7.0, None, -INF]]
)
def test_features_handle_duplicate_prices_across_groups(spark, tmp_path, prices):
    groups = [{}, {"source": "all"}, {"source": "a", "category": ""}]
    input_df = products(
        spark, *[{"id": 1, "price": p, **group} for p in prices for group in groups]
    )
    report = analysis.analyze(input_df, str(tmp_path))
    expected_df = with_price_features(input_df)
    actual_df = read_files(
        spark, expected_df.schema, "csv", f"{tmp_path}/*/products_clean_report.csv"
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)
    assert_same_rows(
        collect_rows(report.figures),
        collect_rows(Report(input_df, per_source=False).figures),
    )


def test_report_handles_empty_input_and_missing_columns(spark, catalogue):
    def render_document(report):
        outline = statistics_outline(report.fields) | {"trends": TREND_OUTLINE}
        [(scope, text)] = render_json_documents(
            report.figures, report.keys, text=outline
        ).collect()
        return {"scope": scope, **json.loads(text)}

    empty_doc = render_document(Report(products(spark)))
    assert empty_doc["scope"] == "all" and empty_doc["nulls"] == dict.fromkeys(
        PRODUCT_SCHEMA.names, 0
    )
    assert empty_doc["trends"] == {"price_trend": [], "review_trend": []}
    price_only_report = Report(
        catalogue.select("source", "category", "price"), per_source=False
    )
    assert render_document(price_only_report)["summary"].keys() == {"price"}


def test_report_is_complete_with_high_cardinality_categories(
    spark, warehouse, tmp_path
):
    categories = ["", 'a "b"\n{c}\\', *[f"category {n}" for n in range(4998)]]
    input_df = products(
        spark, *[{"category": c, "source": s} for c in categories for s in ("a", "b")]
    )
    with warehouse.change() as txn:
        analysis.analyze_and_store(txn, input_df, str(tmp_path))
    [file] = tmp_path.glob("reports/full_report_*.json/part-*")
    report = json.loads(file.read_text())
    summaries = dict(collect_rows(txn.read(SUMMARIES), "scope", "summary_json"))
    assert json.loads(summaries["all"]) == report
    for scope, summary in zip(summaries, map(json.loads, summaries.values())):
        assert all(
            summary["by_category"]["price"][f"mean_{name}"] == 10 for name in categories
        )
        assert len(summary["trends"]["price_trend"]) == (
            10_000 if scope == "all" else 5000
        )
    assert collect_rows(analysis.summarize_runs(txn), "trend_rows") == [(2,)] * 3


def test_runs_are_compared_in_chronological_order(spark, warehouse):
    offers = [(1, "a", "cups", 4.0), (1, "a", "desks", 0.0), (2, "a", "cups", 5.0)]
    offers += [(2, "a", "cups", 7.0), (2, "all", "cups", NAN), (3, None, "cups", 1.0)]
    rows = [
        {"scraped_at": make_timestamp(d), "source": s, "category": c, "price": p}
        for d, s, c, p in offers
    ]
    input_df = products(spark, *rows).withColumn("time", col("scraped_at"))
    run_id = (9 - F.day("time")).cast("string")
    with warehouse.change() as txn:
        analysis.store_report(txn, Report(input_df, by=["time"]), run_id, col("time"))
    assert collect_rows(
        analysis.compare_runs(txn).where("field = 'price'").drop("field")
    ) == [
        ("6", "7", "a", "cups", "gone", 0, None, None, 2, 6, 6, None),
        ("6", "7", "all", "cups", "gone", 0, None, None, 0, None, None, None),
        ("7", "8", "a", "cups", "kept", 2, 6, 6, 1, 4, 4, 1.5),
        ("7", "8", "a", "desks", "gone", 0, None, None, 1, 0, 0, None),
        ("7", "8", "all", "cups", "new", 0, None, None, 0, None, None, None),
    ]


def test_purge_retains_latest_runs_and_is_idempotent(warehouse, catalogue):
    report = Report(catalogue, per_source=False)
    with warehouse.change() as txn:
        for run_id, day in (("a", 3), ("b", 1), ("c", 2)):
            analysis.store_report(txn, report, lit(run_id), lit(make_timestamp(day)))
    for _ in range(2):
        with warehouse.change() as txn:
            analysis.purge_runs(txn, keep=2)
        assert collect_rows(analysis.summarize_runs(txn)) == [
            (run, "all", 3, 4, 2) for run in "ac"
        ]

    with pytest.raises(
        RuntimeError, match="without a summary"
    ), warehouse.change() as txn:
        txn.append(
            GROUP_STATS, txn.read(GROUP_STATS).withColumn("scope", lit("orphan"))
        )
        analysis.purge_runs(txn, keep=2)


def test_writes_dashboard_for_raw_table(spark, tiny_dir, tmp_path):
    raw_df = read_input(spark, tiny_dir, "products_raw")
    sections = write_dashboard(raw_df, str(tmp_path), "csv").sections
    assert {path.name for path in tmp_path.glob("dashboard_*/*")} == set(sections)
    assert not any(section.isEmpty() for section in sections.values())
    sample = collect_dicts(sections["sample"])
    assert [(row["id"],) for row in sample] == collect_rows(raw_df, "id")[:20]
    assert all(len(row["url"] or "") <= 63 for row in sample)
    assert any(row["url"] != row["link"] for row in sample)
