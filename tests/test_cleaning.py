"""Edge-case tests for cleaning and data quality metrics."""

from shelfmill.operators import audit, quality
from shelfmill.operators.cleaning import (
    clean,
    combine_feeds,
    fill_categories,
    with_numbers,
)
from shelfmill.schemas import SHOP_CATEGORY_SCHEMA
from tests.support import INF, NAN, collect_dicts, products, make_records, collect_rows


def test_clean_keeps_first_complete_record_per_exact_url(spark):
    raw_df = make_records(
        spark,
        {"url": "u", "title": None},
        {
            "url": "u",
            "price": "1e3",
            "rating": "4.5",
            "review_count": "7.9",
            "source": "CAFÉ ",
        },
        {"url": "u", "price": "2"},
        {"url": "U", "price": "-3", "rating": "NaN", "title": ""},
        {"url": "u ", "price": "ask", "review_count": "1e30", "category": "Mugs"},
        {"url": None},
        {"price": None},
    )
    cleaned_df = clean(raw_df.union(raw_df), ["record_id"])
    columns = ("record_id", "source", "category", "price", "rating", "review_count")
    assert collect_rows(cleaned_df, *columns) == [
        (2, "café ", None, 1000.0, 4.5, 7),
        (4, None, None, -3.0, None, 0),
        (5, None, "mugs", None, None, 0),
    ]


def test_clean_treats_non_finite_stored_prices_as_missing(spark):
    prices = (NAN, INF, None, 5.0, 6.0)
    products_df = products(spark, *[{"url": "u", "price": price} for price in prices])
    assert collect_rows(clean(products_df), "id", "price") == [(4, 5.0)]


def test_with_numbers_casts_any_numeric_type(spark):
    rows = [(3, 4.5, 7.9), (4, INF, INF)]
    schema = "price int, rating float, review_count double"
    converted_df = with_numbers(spark.createDataFrame(rows, schema))
    assert [dtype for _, dtype in converted_df.dtypes] == ["double", "double", "bigint"]
    assert collect_rows(converted_df) == [(3.0, 4.5, 7), (4.0, None, None)]


def test_combine_feeds_leaves_missing_columns_null(spark):
    required = ["record_id", "title", "price", "url"]
    full_df = make_records(spark, {}).select(*required, "review_count")
    minimal_df = make_records(spark, {"record_id": 2, "url": "u1"}).select(
        *reversed(required)
    )
    assert collect_rows(
        combine_feeds(minimal_df, full_df), "record_id", "review_count"
    ) == [(1, 0), (2, None)]


def test_fill_categories_uses_first_matching_path(spark):
    entries = [(2, "a", "cases", "/q?k=phone-case"), (1, "a", "phones", "/q?k=phone")]
    url = "https://a.example/q?k=phone-case"
    input_categories = [None, "", " ", "kept"]
    rows = [
        {"source": "a", "url": url, "category": category}
        for category in input_categories
    ]
    rows += [{"source": "b", "url": url}, {"source": "a", "url": None}, {"url": url}]
    filled_df = fill_categories(
        make_records(spark, *rows), spark.createDataFrame(entries, SHOP_CATEGORY_SCHEMA)
    )
    categories = [
        category for _, category in collect_rows(filled_df, "record_id", "category")
    ]
    assert categories == ["phones", "phones", " ", "kept", None, None, None]


def test_quality_report_computes_all_metrics(spark, either_way):
    rows = [{"price": float(n), "rating": -1.0} for n in range(-1, 100)]
    rows += [
        {"title": None, "price": NAN, "url": None},
        {"title": "", "price": None, "url": "u1"},
    ]
    assert collect_dicts(quality.quality_report(products(spark, *rows))) == [
        {
            "total_rows": 103,
            "missing_titles": 1,
            "missing_prices": 2,
            "missing_urls": 1,
            "missing_ratings": 2,
            "duplicate_urls": 2,
            "negative_prices": 1,
            "outlier_prices": 1,
        }
    ]


def test_quality_report_includes_null_group_key(spark, either_way):
    rows = [
        {"source": source, "price": price}
        for source in ("a", None)
        for price in (1.0, 2.0)
    ]
    report_df = quality.quality_report(
        products(spark, *rows).drop("rating"), ["source"]
    )
    metrics = collect_rows(report_df, "source", "missing_ratings", "outlier_prices")
    assert metrics == [(None, 0, 1), ("a", 0, 1)]


def test_metrics_are_zero_for_empty_table(spark):
    empty_df = products(spark)
    assert collect_rows(quality.quality_report(empty_df)) == [(0,) * 8]
    assert collect_rows(quality.business_totals(empty_df)) == [(0, 0, 0)]
    assert collect_rows(quality.profile_text(empty_df, ["url"])) == [
        ("url", 0, 0, None, 0)
    ]
    profile = collect_rows(
        quality.profile_columns(empty_df), "position", "nulls", "distinct_values"
    )
    assert profile == [(n, 0, 0 if n in (2, 3) else None) for n in range(1, 11)]


def test_profile_text_breaks_mode_ties_by_code_point_order(spark):
    titles = ["🔥", "🔥", "\N{FULLWIDTH TILDE}", "\N{FULLWIDTH TILDE}", "", None]
    profile_df = quality.profile_text(
        products(spark, *[{"title": t} for t in titles]), ["title"]
    )
    assert collect_rows(profile_df) == [("title", 5, 3, "\N{FULLWIDTH TILDE}", 2)]


def test_dropped_duplicates_are_attributed_to_source_of_later_record(spark):
    raw_df = make_records(
        spark,
        {"source": "A", "url": "u", "price": "ask"},
        {"source": "b", "url": "u"},
        {"title": None, "price": None},
        {"record_id": 3, "url": "u3", "title": None, "price": None},
    )
    assert collect_rows(audit.cleaning_outcome_counts(raw_df)) == [
        (None, 2, 1, 1, 0, 0, 0, 0, 0),
        ("a", 1, 0, 0, 0, 0, 0, 1, 0),
        ("b", 1, 0, 0, 0, 0, 1, 0, 0),
    ]
