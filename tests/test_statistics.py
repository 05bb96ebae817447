"""Tests for summary statistics, trends and shop comparisons on small DataFrames."""

import pytest

from shelfmill.operators import comparison, history, statistics, trends
from shelfmill.operators.rankings import top_rated
from shelfmill.operators.statistics import MissingValuePolicy
from tests.support import (
    make_timestamp,
    collect_dicts,
    products,
    make_records,
    collect_rows,
)


@pytest.fixture
def catalogue(spark):
    rows = [
        ("lamps", "north", 100.0, 4.5, 10),
        ("lamps", "north", 300.0, None, 30),
        ("lamps", "south", 110.0, -1.0, -1),
        ("lamps", "west", 90.0, -2.0, 0),
        ("desks", "north", 500.0, 0.0, None),
        ("desks", "south", 550.0, -1.0, -1),
        ("rugs", "north", -5.0, 5.0, 2),
        ("rugs", None, 20.0, None, None),
        (None, "south", 30.0, None, None),
    ]
    columns = ("category", "source", "price", "rating", "review_count")
    return products(spark, *[dict(zip(columns, row)) for row in rows])


@pytest.mark.parametrize(
    ("missing", "ratings"),
    [
        (MissingValuePolicy.NONE, 6),
        (MissingValuePolicy.NOT_SHOWN, 4),
        (MissingValuePolicy.NEGATIVE, 3),
    ],
)
def test_missing_value_policy_excludes_sentinels_but_keeps_prices(
    catalogue, missing, ratings
):
    counts = dict(collect_rows(statistics.describe(catalogue, missing), "field", "n"))
    assert (counts["price"], counts["rating"]) == (9, ratings)


def test_summary_reports_total_reviews_instead_of_row_count(catalogue):
    summary = collect_rows(
        statistics.summarize(catalogue), "field", "n", "reported_count", "median"
    )
    assert summary == [
        ("price", 9, 9, 100.0),
        ("rating", 3, 3, 4.5),
        ("review_count", 4, 42, 6.0),
    ]


def test_summary_includes_empty_columns_and_omits_missing_columns(spark, catalogue):
    summary_df = statistics.summarize(products(spark).drop("rating"))
    assert collect_rows(summary_df, "field", "n", "total", "mean") == [
        ("price", 0, 0.0, None),
        ("review_count", 0, 0.0, None),
    ]
    assert statistics.summarize(catalogue.select("title")).isEmpty()


def test_wide_summary_uses_selected_fields_and_aggregations(catalogue):
    summary_df = statistics.summarize_wide(
        catalogue, ["source"], ["rating"], ["count", "max"]
    )
    assert summary_df.columns == [
        "group_type",
        "group_value",
        "rating_count",
        "rating_max",
    ]
    shop_stats = collect_rows(summary_df.drop("group_type"))
    assert shop_stats == [("north", 3, 5), ("south", 0, None), ("west", 1, -2)]


def test_only_shared_categories_are_compared(catalogue):
    comparison_df = comparison.compare_sources(catalogue)
    assert collect_rows(
        comparison_df, "category", "source", "median_price", "avg_rating", "count"
    ) == [
        ("desks", "north", 500.0, 0.0, 1),
        ("desks", "south", 550.0, -1.0, 1),
        ("lamps", "north", 200.0, 4.5, 2),
        ("lamps", "south", 110.0, -1.0, 1),
        ("lamps", "west", 90.0, -2.0, 1),
    ]


def test_compare_sources_respects_fields_and_min_sources(catalogue):
    comparison_df = comparison.compare_sources(catalogue, ["id"], min_sources=3)
    assert comparison_df.columns[2:] == [
        "avg_id",
        "median_id",
        "min_id",
        "max_id",
        "count",
    ]
    assert collect_rows(comparison_df, "category") == [("lamps",)] * 3
    assert comparison.compare_sources(catalogue, min_sources=4).isEmpty()
    with pytest.raises(ValueError, match="Unknown field: weight"):
        comparison.compare_sources(catalogue, ["price", "weight"])


def test_preview_breaks_category_size_ties_alphabetically(spark):
    rows = [
        {"category": category, "source": source}
        for category in "cbaa"
        for source in "wxyz"
    ]
    comparison_df = comparison.compare_sources(products(spark, *rows))
    preview_df = comparison.preview_comparison(comparison_df, categories=2)
    actual = [category + source for _, category, source, *_ in collect_rows(preview_df)]
    assert actual == ["aw", "ax", "ay", "az", "bw", "bx"]


def test_next_cheapest_offer_comes_from_another_shop(spark):
    offers = [
        ("b", "Mug", 5.0),
        ("a", " mug", 5.0),
        ("b", "MUG", 4.0),
        ("a", "mug", 0.0),
    ]
    offers += [("a", " ", 1.0), ("b", "", 1.0), ("a", "jug", 1.0), ("a", "jug", 2.0)]
    products_df = products(
        spark, *[dict(zip(("source", "title", "price"), offer)) for offer in offers]
    )
    assert collect_rows(comparison.cheapest_offers(products_df)) == [
        ("mug", 2, 3, 3, "b", 4.0, 5.0, 5.0)
    ]
    assert collect_rows(comparison.relative_price_levels(products_df)) == [
        ("a", 1, 0, pytest.approx(1.25)),
        ("b", 1, 1, pytest.approx(0.8)),
    ]


@pytest.mark.parametrize(
    ("absent", "left"),
    [("price", {"review_trend"}), ("review_count", {"price_trend"}), ("source", set())],
)
def test_trend_with_missing_columns_is_skipped_with_warning(
    catalogue, caplog, absent, left
):
    trends_df = trends.group_trends(catalogue.drop(absent))
    assert trends_df.columns == ["trend_type", "category", "source", "value"]
    assert {row["trend_type"] for row in collect_dicts(trends_df)} == left
    assert f"lacks {absent}" in caplog.text


def test_top_rated_weights_rating_by_review_count(spark):
    ratings_and_counts = [
        (5.0, 1),
        (4.8, 1000),
        (3.0, 10),
        (10.0, 9),
        (-1.0, -1),
        (5.0, 0),
    ]
    rows = [
        {"category": "c", "rating": rating, "review_count": n}
        for rating, n in ratings_and_counts
    ]
    assert collect_rows(top_rated(products(spark, *rows), n=2), "rank", "id") == [
        (1, 2),
        (2, 1),
    ]


def make_price_observations(spark, *days_and_prices):
    rows = [
        {"scraped_at": make_timestamp(day), "price": price}
        for day, price in days_and_prices
    ]
    return make_records(
        spark, *[{"url": "u", "source": "a", "category": "c", **row} for row in rows]
    )


def test_rolling_mean_spans_seven_calendar_days(spark):
    daily_df = trends.daily_trends(
        make_price_observations(spark, (1, "10"), (1, "99"), (7, "20"), (8, "60"))
    )
    assert [mean for _, mean in collect_rows(daily_df, "day", "avg_price_7d")] == [
        10.0,
        15.0,
        40.0,
    ]


def test_price_index_requires_consecutive_weeks(spark):
    index_df = trends.weekly_price_index(
        make_price_observations(spark, (9, "10"), (3, "1"), (10, "20"), (24, "5"))
    )
    assert collect_rows(index_df, "week_start", "price_index") == [
        (make_timestamp(10).date(), pytest.approx(2.0))
    ]


def test_price_changes_order_late_records_by_event_time(spark):
    changes_df = history.detect_price_changes(
        make_price_observations(spark, (1, "0"), (3, "8"), (4, "8.00005"), (2, "4"))
    )
    actual = collect_rows(changes_df, "record_id", "old_price", "change_ratio")
    assert actual == [(2, 4.0, 2.0), (4, 0.0, None)]


def test_reverted_price_increase_is_not_a_new_low(spark):
    cuts_df = history.detect_price_cuts(
        make_price_observations(spark, (1, "10"), (2, "20"), (3, "10"), (4, "9"))
    )
    assert collect_rows(cuts_df, "new_price", "new_low") == [(9.0, True), (10.0, False)]


def test_detects_price_anomaly_against_listing_median(spark):
    anomalies_df = history.detect_price_anomalies(
        make_price_observations(spark, (1, "10"), (2, "1099"), (3, "11"), (4, "3"))
    )
    assert collect_rows(anomalies_df, "price", "usual_price") == [(1099.0, 10.5)]
