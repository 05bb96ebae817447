"""Test price features against pandas and price tiers against a reference k-means."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from shelfmill.operators.features import PRICE_GROUPS, with_price_features
from shelfmill.operators.tiers import cluster_price_tiers
from shelfmill.queries.features import price_tiers_by_category
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_dicts,
    products,
    collect_rows,
    read_table_rows,
)


def test_features_match_pandas(spark, either_way):
    prices = pd.Series(np.random.default_rng(2).lognormal(5, 2, 401).round(1))
    features_df = with_price_features(
        products(spark, *[{"price": price} for price in prices])
    )
    actual = pd.DataFrame(collect_dicts(features_df))
    q1, q3 = prices.quantile([0.25, 0.75])
    assert list(actual.expensive) == list(prices > prices.median())
    assert list(actual.price_q_95) == list(prices > prices.quantile(0.95))
    assert list(actual.price_group) == list(pd.qcut(prices, 4, labels=PRICE_GROUPS))
    assert list(actual.outlier) == list(
        ~prices.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    )


def test_low_cardinality_prices_produce_fewer_groups(spark, either_way):
    cases = {
        "one": {100.0: "Low"},
        "only null": {None: "Low"},
        "one and null": {5.0: "Low", NAN: None},
        "two": {1.0: "Low", 2.0: "Mid-Low"},
        "three": {1.0: "Low", 2.0: "Mid-Low", 3.0: "Mid-High"},
    }
    rows = [
        {"source": name, "price": price}
        for name, prices in cases.items()
        for price in prices
    ]
    rows += [
        {"source": "ties", "price": price} for price in [1.0, 2.0, *[5.0] * 9, 9.0]
    ]
    expected = [group for groups in cases.values() for group in groups.values()]
    actual = collect_dicts(with_price_features(products(spark, *rows), by=["source"]))
    assert [row["price_group"] for row in actual] == [*expected, *["Low"] * 11, "High"]


def test_flags_handle_boundary_and_non_finite_prices(spark):
    prices = [49.99, 50.0, 5000.0, 5000.01, INF]
    actual = collect_dicts(
        with_price_features(products(spark, *[{"price": price} for price in prices]))
    )
    flags = [row["price_flag"] for row in actual]
    assert flags == ["very_low", "normal", "normal", "very_high", "normal"]
    assert [actual[-1][name] for name in ("price", "expensive", "outlier")] == [
        None,
        False,
        False,
    ]


def test_adds_feature_columns_to_empty_dataframe(spark):
    features_df = with_price_features(products(spark))
    assert features_df.isEmpty() and len(features_df.columns) == 19


def compute_expected_tiers(rows: list[dict], iterations: int = 20) -> list[tuple]:
    prices_by_category = defaultdict(list)
    expected = []
    for row in rows:
        if row["category"] is not None and 0 < row["price"] < INF:
            prices_by_category[row["category"]].append(row["price"])
    for category, prices in prices_by_category.items():
        centroids = list(np.quantile(np.log(prices), [0.125, 0.375, 0.625, 0.875]))
        for _ in range(iterations):
            clusters = defaultdict(list)
            for price in prices:
                distances = [abs(math.log(price) - centroid) for centroid in centroids]
                clusters[
                    next(t for t in range(4) if distances[t] <= min(distances) + 1e-9)
                ].append(price)
            for tier, members in clusters.items():
                centroids[tier] = np.log(members).mean()
        for tier, members in clusters.items():
            centroid_price = math.exp(centroids[tier])
            expected.append(
                (
                    category,
                    tier + 1,
                    len(members),
                    min(members),
                    max(members),
                    centroid_price,
                )
            )
    return expected


def test_tiers_match_reference_k_means_on_sample_data(spark, data_dir):
    expected = compute_expected_tiers(read_table_rows(data_dir, "products"))
    assert_same_rows(collect_rows(price_tiers_by_category(spark, data_dir)), expected)


@pytest.mark.parametrize("iterations", [2, 20])
def test_single_task_and_distributed_tiers_match_reference(
    spark, either_way, iterations
):
    prices = {
        "spread": [
            *np.random.default_rng(4).lognormal(3, 1, 40).round(1).tolist(),
            0.0,
            NAN,
        ],
        "mostly tied": [1.0, 2.0, 3.0, *[9.0] * 60, 70.0, 80.0, 90.0],
        "single": [4.0, 4.0],
        None: [1.0],
    }
    rows = [
        {"category": name, "price": price} for name in prices for price in prices[name]
    ]
    tiers_df = cluster_price_tiers(products(spark, *rows), max_iterations=iterations)
    assert_same_rows(collect_rows(tiers_df), compute_expected_tiers(rows, iterations))
