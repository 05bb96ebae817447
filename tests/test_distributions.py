"""Test the chart tables against NumPy and check their invariants."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shelfmill.operators.distributions import (
    box_plots,
    density_curve,
    histogram,
    price_drift,
    strip_sample,
)
from shelfmill.queries import charts
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    collect_dicts,
    products,
    collect_rows,
    read_table_rows,
)


def make_priced_products(spark, prices):
    return products(spark, *[{"price": price} for price in prices])


@pytest.mark.parametrize(
    "prices",
    [[n / 10 for n in range(-7, 74)], [3.0, 3.0]],
    ids=["on the edges", "all equal"],
)
def test_histogram_matches_numpy(spark, prices):
    counts, edges = np.histogram(prices, bins=40)
    histogram_df = histogram(make_priced_products(spark, [*prices, NAN, INF, None]))
    assert_same_rows(
        collect_rows(histogram_df), zip(range(40), edges, edges[1:], counts)
    )


def test_histogram_supports_non_price_columns(spark):
    df = products(spark, *[{"review_count": count} for count in (0, 1, 4, None)])
    assert collect_rows(histogram(df, "review_count", bins=2)) == [
        (0, 0, 2, 2),
        (1, 2, 4, 1),
    ]
    assert histogram(df, "rating").isEmpty()
    with pytest.raises(ValueError, match="Unknown field"):
        histogram(df, "weight")


def assert_close_to_true_density(curve_df, prices):
    prices = np.array([price for price in prices if np.isfinite(price)])
    grid = np.linspace(prices.min(), prices.max(), 200)
    bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - prices) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    points, x, density = np.array(collect_rows(curve_df)).T
    assert list(points) == list(range(200))
    assert np.allclose(x, grid) and density.min() >= 0
    assert np.abs(density - expected).max() <= 0.005 * expected.max()


def test_density_approximates_exact_kde_on_sample_data(spark, data_dir):
    prices = [row["price"] for row in read_table_rows(data_dir, "products")]
    assert_close_to_true_density(charts.price_density_curve(spark, data_dir), prices)


@pytest.mark.parametrize(
    "prices",
    [[1.0, 2.0], [-1e6, 1e6, *np.random.default_rng(1).uniform(0, 900, 5000).tolist()]],
    ids=["two", "peak between points"],
)
def test_density_approximates_exact_kde_on_edge_cases(spark, prices):
    assert_close_to_true_density(
        density_curve(make_priced_products(spark, prices)), prices
    )


@pytest.mark.parametrize("prices", [[], [5.0], [5.0, 5.0, NAN]])
def test_density_requires_two_distinct_prices(spark, prices):
    assert density_curve(make_priced_products(spark, prices)).isEmpty()


def test_whiskers_extend_to_most_extreme_values_within_iqr_fences(spark, either_way):
    prices = [-9.0, -2.0, 4.0, 5.0, 6.0, 7.0, 8.0, 50.0, 50.0]
    rows = [{"category": "c", "source": "a", "price": price} for price in prices]
    rows += [
        {"category": "c", "source": "b", "price": NAN},
        {"category": "alone", "source": "a"},
    ]
    box_stats = collect_rows(box_plots(products(spark, *rows)))
    assert box_stats == [("c", "a", "price", 9, 4.0, 6.0, 8.0, -2.0, 8.0, 3)]


def test_strip_sample_has_expected_group_sizes_and_is_unbiased(spark, data_dir):
    valid = pd.DataFrame(read_table_rows(data_dir, "products")).dropna(
        subset=["category", "source"]
    )
    multi_source = valid[valid.groupby("category").source.transform("nunique") > 1]
    top_categories = sorted(
        Counter(multi_source.category).items(), key=lambda entry: (-entry[1], entry[0])
    )[:7]
    groups = multi_source[multi_source.category.isin(dict(top_categories))].set_index(
        "id", drop=False
    )
    groups = groups.rename_axis(None).groupby(["category", "source"])

    sample = pd.DataFrame(collect_dicts(charts.strip_plot_sample(spark, data_dir)))
    sample_groups = sample.groupby(["category", "source"])
    assert sample.id.is_unique
    assert sample_groups.size().equals(groups.size().clip(upper=50))
    assert sample_groups.group_size.max().equals(groups.size())
    ranks = (
        groups[["id", "price"]].rank(pct=True).loc[sample.id[sample.group_size > 50]]
    )
    assert len(ranks) >= 200 and ranks.mean().between(0.4, 0.6).all()


def test_strip_sample_is_independent_of_row_order_and_partitioning(spark):
    df = products(
        spark, *[{"category": "c", "source": "ab"[n % 2]} for n in range(200)]
    )
    shuffled_df = df.orderBy("title").repartition(5)
    assert collect_rows(strip_sample(df, size=9)) == collect_rows(
        strip_sample(shuffled_df, size=9)
    )


def test_drift_is_zero_for_unchanged_prices_and_large_for_doubled_prices(spark):
    def make_catalogue(**factors):
        rows = [
            {"category": c, "price": n * factors[c]}
            for c in factors
            for n in range(100, 300)
        ]
        return products(spark, *rows)

    drift_df = price_drift(
        make_catalogue(a=1.0, b=1.0, gone=1.0), make_catalogue(a=1.0, b=2.0, new=1.0)
    )
    (a, drift_a), (b, drift_b) = collect_rows(drift_df, "category", "drift")
    assert (a, b, drift_a) == ("a", "b", 0.0) and drift_b > 1
