"""Tests for typed filters: matching, validation and batched evaluation."""

import pytest

from shelfmill.operators import filters
from shelfmill.schemas import FILTER_REQUEST_SCHEMA
from tests.support import INF, NAN, products, collect_rows


@pytest.fixture
def rows(spark):
    titles = ["ROSÉ mug", "two\nlines.gif", "", None, "none", "x", "x"]
    prices = [49.99, 49.99009, 49.99011, NAN, INF, -INF, None]
    return products(spark, *[{"title": t, "price": p} for t, p in zip(titles, prices)])


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_rows(df, "id")]


@pytest.mark.parametrize(
    ("typed", "expected"),
    [
        (("price", "==", "49.99"), [1, 2]),
        (("price", "!=", "49.99"), [3]),
        (("price", ">", "49.99"), [2, 3]),
        (("price", ">=", " 4999e-2 "), [1, 2, 3]),
        (("price", "<", "49.99"), []),
        (("price", "<=", "49.99"), [1]),
        (("id", ">", "5.5"), [6, 7]),
        (("title", "==", ""), [3]),
        (("title", "!=", "x"), [1, 2, 3, 4, 5]),
        (("title", "contains", r"rosé|\.GIF$"), [1, 2]),
        (("title", "contains", "none"), [5]),
        (("title", "not contains", "[a-z]"), [3, 4]),
    ],
)
def test_operators(rows, typed, expected):
    assert ids(filters.where(rows, typed)) == expected


@pytest.mark.parametrize(
    ("typed", "status"),
    [
        (("Price", "=>", "x"), "unknown_column"),
        (("scraped_at", "=", "x"), "unknown_operator"),
        (("scraped_at", "==", "2025"), "wrong_type"),
        (("title", ">", "5"), "wrong_type"),
        (("price", "contains", "("), "wrong_type"),
        (("price", ">", "4,5"), "bad_value"),
        (("price", ">", "1e999"), "bad_value"),
        (("title", "contains", "mug ("), "bad_value"),
    ],
)
def test_invalid_filter_raises_with_status(rows, typed, status):
    with pytest.raises(filters.InvalidFilter) as exc_info:
        filters.where(rows, typed)
    assert exc_info.value.status == status


def test_price_bounds_are_optional(rows):
    assert ids(filters.filter_by_price_range(rows, lowest=49.99009)) == [2, 3]
    assert ids(filters.filter_by_price_range(rows, highest=49.99009)) == [1, 2]


def test_empty_and_unknown_equality_filters_are_ignored(rows):
    assert ids(
        filters.filter_by_values(rows, {"title": "x", "url": "", "colour": "red"})
    ) == [6, 7]
    assert ids(filters.filter_by_values(rows, {"price": 0})) == []


@pytest.mark.parametrize(
    ("op", "operand", "offsets"),
    [
        ("==", f"{2**55 + 1}", [1]),
        ("==", f"{2**55 + 1}.00001", [1]),
        ("==", f"{2**55}.5", []),
        ("!=", f"{2**55 + 1}", [0, 2]),
        ("!=", "1e300", [0, 1, 2]),
        (">", f"{2**55 + 1}", [2]),
        (">=", f"{2**55}.5", [1, 2]),
        ("<", f" {2**55 + 1} ", [0]),
        ("<=", "-1e300", []),
        (">", "1e-999999999", [0, 1, 2]),
    ],
)
def test_large_integers_are_compared_exactly(spark, op, operand, offsets):
    large_ids_df = products(
        spark, *[{"id": 2**55 + offset} for offset in range(3)], {"id": None}
    )
    assert ids(filters.where(large_ids_df, ("id", op, operand))) == [
        2**55 + n for n in offsets
    ]


@pytest.mark.parametrize("per_plan", [40, 1024])
def test_evaluates_requests_across_multiple_scans(spark, rows, monkeypatch, per_plan):
    monkeypatch.setattr(filters, "_REQUESTS_PER_PLAN", per_plan)
    requests = [(n, n % 9 > 0, "id", ">", str(n % 9)) for n in range(90)]
    requests.append((90, True, "title", "contains", "["))
    requests_df = spark.createDataFrame(requests, FILTER_REQUEST_SCHEMA)
    actual = collect_rows(
        filters.evaluate_filter_requests(requests_df, rows, rows.limit(0), shown=3)
    )
    matches = [list(range(n % 9 + 1, 8)) if n % 9 else [] for n in range(90)]
    expected = [
        (n, "ok", len(matched_ids), matched_ids[:3])
        for n, matched_ids in enumerate(matches)
    ]
    assert actual == [*expected, (90, "bad_value", None, None)]


def test_empty_requests_return_empty_result(spark, rows):
    assert filters.evaluate_filter_requests(
        spark.createDataFrame([], FILTER_REQUEST_SCHEMA), rows, rows
    ).isEmpty()
