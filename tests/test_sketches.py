"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, when

from shelfmill.operators import sketches
from shelfmill.operators.features import PRICE_GROUPS
from shelfmill.queries import estimates
from tests.support import collect_dicts, make_records, collect_rows, read_table_rows


def assert_rank_is_close(values, quantile, estimate):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_group_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "products"):
        for group_type in ("overall", "category", "source"):
            for field in ("price", "rating", "review_count"):
                group_name = row.get(group_type, "all")
                value = row[field]
                is_valid = (
                    group_name is not None and value is not None and np.isfinite(value)
                )
                if is_valid and (field == "price" or value >= 0):
                    groups[group_type, group_name, field].append(value)
    actual = collect_rows(estimates.approx_group_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[4:]):
            assert_rank_is_close(groups[row[:3]], quantile, estimate)


def test_quantiles_stay_accurate_when_many_sketches_are_merged(spark):
    prices_df = spark.range(400_000, numPartitions=16).selectExpr(
        "CAST(id AS DOUBLE) AS price"
    )
    (row,) = collect_rows(sketches.estimate_quantiles(prices_df, by=[]))
    for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[4:]):
        assert_rank_is_close(np.arange(400_000), quantile, estimate)


def test_price_groups_are_consistent_with_estimated_quartiles(spark, data_dir):
    rows = read_table_rows(data_dir, "products")
    prices = {row["id"]: row["price"] for row in rows if np.isfinite(row["price"])}
    actual = collect_dicts(estimates.approx_price_groups(spark, data_dir))
    assert {row["id"]: row["price"] for row in actual} == prices
    ((q1, median, q3),) = {(row["q1"], row["median"], row["q3"]) for row in actual}
    for quantile, estimate in ((0.25, q1), (0.5, median), (0.75, q3)):
        assert_rank_is_close(list(prices.values()), quantile, estimate)
    for row in actual:
        price = row["price"]
        assert (
            row["price_group"]
            == PRICE_GROUPS[sum(price > edge for edge in (q1, median, q3))]
        )
        assert row["outlier"] == (max(q1 - price, price - q3) > 1.5 * (q3 - q1) + 1e-9)


def test_distinct_counts(spark, data_dir):
    groups = defaultdict(list)
    for row in read_table_rows(data_dir, "scraped_records"):
        groups["overall", "all"].append(row)
        groups["run", row["run_date"].isoformat()].append(row)
        if row["source"] is not None:
            groups["source", row["source"].lower()].append(row)
    actual = collect_rows(estimates.approx_distinct_counts(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(records) for key, records in groups.items()
    }
    for row in actual:
        for column, estimate in zip(("url", "title", "img_url"), row[3:]):
            exact_count = len({record[column] for record in groups[row[:2]]} - {None})
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_distinct_count_includes_empty_string_and_is_zero_for_empty_input(spark):
    columns = {"titles": "title", "images": "img_url"}
    for rows, expected in (([{"title": ""}], (1, 1, 0)), ([], (0, 0, 0))):
        result_df = sketches.estimate_distinct(
            make_records(spark, *rows), ["source"], columns
        )
        assert collect_rows(result_df) == [("overall", "all", *expected)]


def assert_frequent_values(actual: list[tuple], exact_counts: Counter):
    total = exact_counts.total()
    estimated_counts = {value: estimate for _, value, estimate, _ in actual}
    assert {row[3] for row in actual} == {total}
    assert {value for value, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimated_counts
    )
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= 0.001 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_frequent_urls_and_images(spark, data_dir):
    rows = read_table_rows(data_dir, "scraped_records")
    actual = collect_rows(estimates.approx_frequent_urls(spark, data_dir))
    for column in ("url", "img_url"):
        exact_counts = Counter(row[column] for row in rows if row[column] is not None)
        assert_frequent_values(
            [row for row in actual if row[0] == column], exact_counts
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    value = (
        when(id_col % 3 == 0, -1)
        .when(id_col % 490 == 1, -2)
        .when(id_col % 300 == 2, -3)
        .otherwise(id_col)
    )
    urls_df = spark.range(300_000, numPartitions=6).select(
        value.cast("string").alias("url")
    )
    exact_counts = Counter(url for (url,) in collect_rows(urls_df))
    assert_frequent_values(
        collect_rows(sketches.estimate_frequent_values(urls_df, ["url"])), exact_counts
    )
