"""Tests for scalar column expressions, with a focus on edge cases."""

import random
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfmill.functions import blocking, numbers, prices, ratings, text, times
from shelfmill.functions.markup import UNICODE_SPACE
from tests.support import INF, NAN, make_timestamp, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a function's output for each input value or argument tuple."""

    def check_cases(function, cases, types="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        rows = [
            (n, *(args if isinstance(args, tuple) else [args]))
            for n, (args, _) in enumerate(cases)
        ]
        column_types = {f"a{n}": dtype for n, dtype in enumerate(types.split())}
        schema = ", ".join(
            ["n int", *[f"{name} {dtype}" for name, dtype in column_types.items()]]
        )
        result_df = spark.createDataFrame(rows, schema).select(
            "n", function(*map(col, column_types))
        )
        assert [(cases[n][0], result) for n, result in collect_rows(result_df)] == cases

    return check_cases


def test_to_number_accepts_only_plain_finite_decimals(check):
    valid = {
        "2e3": 2000,
        ".5": 0.5,
        "12.": 12,
        "+12.5": 12.5,
        "\t-7 \r\n": -7,
        "1.5E+2": 150,
    }
    invalid = [
        "",
        " ",
        ".",
        "2,500",
        "25d",
        "3f",
        "0x2A",
        "4_0",
        "NaN",
        "inf",
        "1e999",
        "$9",
        "\xa07",
    ]
    check(
        numbers.to_number,
        valid | dict.fromkeys([*invalid, "٣", "1e", "1 2", "7\x00", None]),
    )


def test_to_count_truncates_toward_zero_and_preserves_int64_range(check):
    limits = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1e30": None,
    }
    check(
        numbers.to_count,
        {"7.9": 7, "-7.9": -7, " 2e2 ": 200, "3.4K": None, "": None} | limits,
    )


def test_finite_or_null_replaces_nan_and_infinities(check):
    finite_cases = {
        number: number for number in (-2.0, 0.0, 5e-324, -sys.float_info.max)
    }
    check(
        numbers.finite_or_null,
        finite_cases | dict.fromkeys([NAN, INF, -INF, None]),
        "double",
    )


@pytest.mark.parametrize(
    ("reading", "expected"),
    [
        (prices.parse_money_price, [None, 1.23456, 1079.99, 5.0, 12.5, None, None]),
        (
            prices.parse_first_number_price,
            [10.0, 1.23456, 1079.99, 5.0, 12.5, None, None],
        ),
        (
            prices.parse_first_token_price,
            [10.0, 1.23456, 1079.99, -5.0, None, None, None],
        ),
    ],
)
def test_price_parsers(check, reading, expected):
    texts = [
        "$10.00 to $20.00",
        "1.234,56 €",
        "\xa0$1,079.99",
        "-5",
        "AU $12.50",
        "Ask.",
        None,
    ]
    check(reading, zip(texts, expected))


def test_split_price_parsers(check):
    valid = {
        ("1,234", "56"): 1234.56,
        (" 12 ", "\xa0.99"): 12.99,
        ("9", None): 9,
        ("9", ""): 9,
    }
    invalid = [
        ("", ""),
        (None, None),
        (None, "99"),
        ("abc", "99"),
        ("9.", "99"),
        ("9", "9x"),
    ]
    check(prices.parse_split_price, valid | dict.fromkeys(invalid), "string string")
    lenient_only = {("-5", "50"): -5.5, ("5", "."): 5}
    check(prices.parse_split_price, dict.fromkeys(lenient_only), "string string")
    check(
        prices.parse_split_price_lenient,
        valid | dict.fromkeys(invalid) | lenient_only,
        "string string",
    )


def test_selects_first_candidate_with_currency_prefix(check):
    cases = [
        (["Was $9", None, " £\xa05 ", "$4"], "£\xa05"),
        (["$  5", "5€"], None),
        ([], None),
    ]
    check(prices.first_currency_candidate, [*cases, (None, None)], "array<string>")


def test_rating_parsers(check):
    check(
        ratings.parse_text_rating,
        {"\xa04.5 of 5": 4.5, "4,5 von 5": 4, "Rated 4": None, "...": None},
    )
    css_cases = {
        "rating-5": 5,
        "a rating-10 b": 10,
        "rating-4-5": 4,
        "Rating-4": None,
        None: None,
    }
    check(ratings.parse_class_rating, css_cases)


def test_review_count_parsers(check):
    texts = [
        "(1,234)",
        " 56 ",
        "votes (7) so far",
        "(1.2K)",
        "",
        "-3",
        f"({'9' * 20})",
        None,
    ]
    check(
        ratings.parse_parenthesized_review_count,
        zip(texts, [1234, None, 7, None, None, None, None, None]),
    )
    check(
        ratings.parse_review_count_lenient, zip(texts, [1234, 56, 0, 0, 0, -3, 0, None])
    )


def test_trims_unicode_whitespace(check):
    spaces = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    assert set(UNICODE_SPACE) == set(spaces) - set("\x1c\x1d\x1e\x1f")
    padded = f"{UNICODE_SPACE}à b{UNICODE_SPACE}"
    check(text.trim_to_null, {padded: "à b", "\xa0": None, "\x1fa": "\x1fa"})


def test_normalizes_title_case_and_whitespace(check):
    check(
        text.title_key,
        {" ROSÉ \r\n Lamp\t2 ": "rosé lamp 2", "a\xa0b": "a\xa0b", "\t": ""},
    )
    check(
        text.title_words, {"Rosé LAMP (x20), lamp": ["rosé", "lamp", "x20"], " - ": []}
    )


def test_normalize_url_preserves_identifying_query_parameters(check):
    urls = {
        "HTTP://x/P?from=/s?k=a#top ": "http://x/p",
        "x?ref=1&id=7&utm_source=y": "x?id=7",
    }
    check(text.normalize_url, urls | {"x?href=1": "x?href=1", None: None})


def test_time_functions_use_utc_regardless_of_session_time_zone(check):
    check(times.utc_day, {make_timestamp(9, 23): date(2025, 3, 9)}, "timestamp")
    check(
        times.utc_day,
        {make_timestamp(1, 1).replace(year=1969): date(1969, 3, 1)},
        "timestamp",
    )
    check(
        times.utc_week,
        {
            make_timestamp(9, 23): date(2025, 3, 3),
            make_timestamp(10): date(2025, 3, 10),
        },
        "timestamp",
    )
    check(
        times.utc_hour,
        {make_timestamp(9, 23).replace(minute=59): make_timestamp(9, 23)},
        "timestamp",
    )
    check(times.utc_midnight, {date(2025, 3, 9): make_timestamp(9)}, "date")


def test_block_reason_precedence(check):
    cases = {
        ("/captcha/ detected unusual traffic", "/challenge?"): "captcha",
        ("<!-- PLEASE verify you are a Human -->", "/challenge?"): "traffic_check",
        (None, "x/challenge?y"): "challenge",
        ("/CAPTCHA/", "/challenge"): None,
    }
    check(blocking.block_reason, cases, "string string")
