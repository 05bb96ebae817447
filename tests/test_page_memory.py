"""Tests that the memory usage of page-parsing tasks does not grow with the page count."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, lit

from shelfmill.operators.crawl import rule_usage
from shelfmill.operators.extraction import extract_layout
from shelfmill.plans import runs
from shelfmill.schemas import SELECTOR_RULE_SCHEMA
from shelfmill.session import ARROW_BATCH_CONF_KEY, temporary_conf
from tests.support import make_df, make_pages, collect_rows, make_shops

PAGE_COUNT = 1000
IMAGE_BYTES = 50_000
TOTAL_IMAGE_BYTES = PAGE_COUNT * IMAGE_BYTES


@pytest.fixture
def crawl(spark):
    """Return synthetic (pages, shops, rules) DataFrames.

    The pages are in a single partition, and each has one card with an inline image.
    """
    card_template = """<div data-component-type='s-search-result'><div class='sg-col-inner'>
        <h2><a href='/dp/%1$d'><span>Lamp %1$d</span></a></h2><b class='a-offscreen'>$5</b>
        <img src='data:%1$d%2$s'></div></div>"""
    defaults = make_pages(spark, {}).first().asDict()
    overrides = {
        "page_id": col("id"),
        "html": format_string(card_template, "id", lit("x" * IMAGE_BYTES)),
    }
    columns = [lit(value).alias(name) for name, value in (defaults | overrides).items()]
    pages_df = spark.range(PAGE_COUNT, numPartitions=1).select(*columns)
    rules = [
        {"field_name": "card", "selector": ".sg-col-inner"},
        {"field_name": "title", "selector": "h2"},
        {"field_name": "url", "selector": "a", "attr_name": "href"},
        {"field_name": "price", "selector": "b"},
    ]
    rule_rows = [{"rule_no": n, "layout": "A", **rule} for n, rule in enumerate(rules)]
    categorized_df = pages_df.withColumn("category", lit("lamps"))
    return (
        categorized_df,
        make_shops(spark),
        make_df(spark, SELECTOR_RULE_SCHEMA, rule_rows),
    )


@pytest.fixture
def peak(spark, monkeypatch):
    """Yield an accumulator that sums the peak memory of each Python task, in bytes.

    The session's Arrow batch size limit is unset for the test.
    """
    peak_bytes = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def traced_map_in_arrow(df, func, schema):
        def trace_memory(batches):
            pa.array(
                [{}]
            )  # Warm up before tracing: a worker's first conversion imports pandas.
            tracemalloc.start()
            try:
                yield from func(batches)
                peak_bytes.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(df_class, "mapInArrow", traced_map_in_arrow)
    with temporary_conf(spark, {ARROW_BATCH_CONF_KEY: "1g"}):
        spark.conf.unset(ARROW_BATCH_CONF_KEY)
        yield peak_bytes


def test_ingest_memory_is_bounded(crawl, peak, warehouse):
    result = runs.ingest(*crawl, warehouse)
    assert collect_rows(result.rows, "page_id", "title") == [
        (n, f"Lamp {n}") for n in range(PAGE_COUNT)
    ]
    assert 0 < peak.value < TOTAL_IMAGE_BYTES / 3


def test_explicit_large_batch_size_is_respected_without_copying(
    spark, crawl, peak, warehouse
):
    spark.conf.set(ARROW_BATCH_CONF_KEY, "1g")
    assert runs.ingest(*crawl, warehouse).count == PAGE_COUNT
    assert spark.conf.get(ARROW_BATCH_CONF_KEY) == "1g"
    assert 0 < peak.value < 1.3 * TOTAL_IMAGE_BYTES


def test_run_all_memory_is_bounded(crawl, peak, tmp_path):
    assert runs.run_all(*crawl, str(tmp_path)).products.count() == PAGE_COUNT
    assert 0 < peak.value < TOTAL_IMAGE_BYTES / 3


def test_rule_usage_memory_is_bounded(crawl, peak):
    assert (
        collect_rows(rule_usage(*crawl), "chances", "wins")
        == [(PAGE_COUNT, PAGE_COUNT)] * 4
    )
    assert 0 < peak.value < TOTAL_IMAGE_BYTES / 3


def test_builtin_layout_extraction_memory_is_bounded(crawl, peak):
    records_df = extract_layout(*crawl[:2], "A")
    assert collect_rows(records_df, "page_id", "price") == [
        (n, 5.0) for n in range(PAGE_COUNT)
    ]
    assert 0 < peak.value < TOTAL_IMAGE_BYTES / 3
