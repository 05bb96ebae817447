"""Tests for the category and price models, evaluated on held-out listings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    format_string,
    lit,
    log,
    median,
    pmod,
    xxhash64,
)

from shelfmill.operators import learning
from shelfmill.operators.learning import UNKNOWN_CATEGORIES, CategoryModel, PriceModel
from shelfmill.queries import matching
from shelfmill.session import temporary_conf
from tests.support import NAN, collect_dicts, products, collect_rows, read_table_rows


def load_train_and_holdout(data_dir, predictions_df):
    train, raw = [
        pd.DataFrame(read_table_rows(data_dir, name))
        for name in ("products", "products_raw")
    ]
    predictions = pd.DataFrame(collect_dicts(predictions_df.drop("price")))
    assert sorted(predictions.id) == sorted(raw.id[raw.title.notna()])
    return train, raw[raw.url.notna() & ~raw.url.isin(train.url)].merge(
        predictions, on="id"
    )


@pytest.mark.parametrize(
    ("folder", "floor"), [("tiny_dir", 0.6), ("sample_dir", 0.8), ("messy_dir", 0.8)]
)
def test_category_accuracy(spark, request, folder, floor):
    data_dir = request.getfixturevalue(folder)
    predictions_df = matching.learn_category_from_title(spark, data_dir)
    train, holdout = load_train_and_holdout(data_dir, predictions_df)
    known_categories = set(train.category.dropna()) - set(UNKNOWN_CATEGORIES)
    assert (
        set(holdout.predicted_category) <= known_categories
        and holdout.confidence.between(0, 1).all()
    )
    labelled = holdout[holdout.category.str.lower().isin(known_categories)]
    assert (
        labelled.category.str.lower() == labelled.predicted_category
    ).mean() >= floor


@pytest.mark.parametrize(
    ("folder", "ceiling"), [("tiny_dir", 1.0), ("sample_dir", 0.6), ("messy_dir", 0.75)]
)
def test_price_error_against_category_median_baseline(spark, request, folder, ceiling):
    data_dir = request.getfixturevalue(folder)
    splits = load_train_and_holdout(
        data_dir, matching.learn_expected_price(spark, data_dir)
    )
    train, holdout = [
        split[np.isfinite(split.price) & (split.price > 0)] for split in splits
    ]
    medians = train.price.groupby(train.category.str.lower()).median()
    baseline = holdout.category.str.lower().map(medians).fillna(train.price.median())
    ratio = holdout.price / holdout.expected_price
    assert (
        np.log(ratio).abs().mean()
        <= ceiling * np.log(holdout.price / baseline).abs().mean()
    )
    assert holdout.suspicious.equals(~ratio.between(0.25, 4))


@pytest.mark.parametrize("categories", [2000, 20_000])
def test_models_handle_high_cardinality_categories(spark, categories):
    def hash_uniform(salt, *cols):
        return pmod(xxhash64(lit(salt), *cols), lit(1000)) / 1000

    category_id = col("id") % categories
    brand_id = F.floor(hash_uniform("brand", "id") * 300)
    log_price = (
        6 * hash_uniform("kind", category_id)
        + 0.4 * hash_uniform("level", brand_id)
        + 0.05 * hash_uniform("noise", "id")
    )
    listings_df = spark.range(5 * categories).select(
        "id",
        format_string("New brand%d thing%d", brand_id, category_id).alias("title"),
        format_string("kind %d", category_id).alias("category"),
        lit("a").alias("source"),
        exp(log_price).alias("price"),
    )
    is_holdout = col("id") < categories
    train_df = listings_df.where(~is_holdout)
    holdout_df = listings_df.where(is_holdout)
    correct_df = (
        CategoryModel.fit(train_df)
        .predict(holdout_df)
        .where("predicted_category = category")
    )
    assert correct_df.count() >= 0.99 * categories

    medians_df = train_df.groupBy("category").agg(median("price").alias("median"))
    predictions_df = (
        PriceModel.fit(train_df).predict(holdout_df).join(medians_df, "category")
    )
    error_exprs = [
        avg(F.abs(log("price") - log(name))) for name in ("expected_price", "median")
    ]
    model_error, baseline_error, suspicious_count = predictions_df.agg(
        *error_exprs, count_if("suspicious")
    ).first()
    assert model_error <= 0.5 * baseline_error and suspicious_count == 0


def test_sample_has_low_rate_of_misclassified_listings(spark, sample_dir):
    misclassified_count = matching.misfiled_listings(spark, sample_dir).count()
    assert (
        0 < misclassified_count < 0.1 * len(read_table_rows(sample_dir, "products_raw"))
    )


def test_flags_only_high_confidence_category_mismatches(spark):
    titles = {"cups": "blue mug", "desks": "blue desk"}
    examples = [
        {"title": title, "category": category} for category, title in titles.items()
    ]
    model = CategoryModel.fit(products(spark, *examples * 20))
    listings = [("MUG", "desks"), ("blue", "desks")]
    listings += [("mug", category) for category in (" Cups", None, "unknown")]
    listings_df = products(
        spark, *[{"title": title, "category": category} for title, category in listings]
    )
    assert collect_rows(model.misfiled(listings_df), "id", "predicted_category") == [
        (1, "cups")
    ]


@pytest.mark.parametrize(
    ("training", "category", "price"),
    [
        ([], None, None),
        ([{"category": "unknown", "price": -1.0}], None, None),
        ([{"category": "cups", "title": "", "price": 8.0}], "cups", 8.0),
    ],
)
def test_models_handle_empty_or_minimal_training_data(spark, training, category, price):
    train_df = products(spark, *training)
    listings_df = products(
        spark, {"title": "", "price": NAN}, {"price": 33.0}, {"title": None}
    )
    categories_df, prices_df = [
        model.fit(train_df).predict(listings_df)
        for model in (CategoryModel, PriceModel)
    ]
    assert collect_rows(categories_df, "predicted_category") == [(category,)] * 2
    price_predictions = collect_rows(prices_df, "price", "expected_price", "suspicious")
    assert price_predictions == [(None, price, False), (33.0, price, price is not None)]


@pytest.fixture
def titles_per_task(spark, monkeypatch):
    """Record the maximum titles per partition for each prediction, with votesPerTask set to 200."""
    max_partition_sizes = []
    original_join_lookup = learning.join_lookup

    def join_lookup_spy(df, lookup_df, join_keys, *args):
        if join_keys == ["_wording"]:
            max_partition_sizes.append(max(lookup_df.rdd.glom().map(len).collect()))
        return original_join_lookup(df, lookup_df, join_keys, *args)

    monkeypatch.setattr(learning, "join_lookup", join_lookup_spy)
    with temporary_conf(spark, {"spark.shelfmill.votesPerTask": "200"}):
        yield max_partition_sizes


def make_misclassified_titles(spark, *counts):
    """Return a fitted model and, per count, that many distinct misclassified one-vote titles."""
    examples = [
        {"title": "mug", "category": "cups"},
        {"title": "desk", "category": "desks"},
    ]
    misclassified_rows = [
        {"title": f"mug {n}", "category": "desks"} for n in range(max(counts))
    ]
    model = CategoryModel.fit(products(spark, *examples * 50))
    return model, {
        count: products(spark, *misclassified_rows[:count]) for count in counts
    }


def test_partition_size_stays_bounded_as_title_count_grows(spark, titles_per_task):
    model, listings_by_count = make_misclassified_titles(spark, 500, 2000)
    for count, listings_df in listings_by_count.items():
        assert (
            collect_rows(model.predict(listings_df), "predicted_category")
            == [("cups",)] * count
        )
    assert len(titles_per_task) == 2 and max(titles_per_task) < 300


def test_misclassification_detection_bounds_partition_size(
    spark, titles_per_task, as_if_large
):
    model, listings_by_count = make_misclassified_titles(spark, 2000)
    assert (
        collect_rows(model.misfiled(listings_by_count[2000]), "predicted_category")
        == [("cups",)] * 2000
    )
    assert max(titles_per_task) < 300


def test_titles_longer_than_training_titles_use_more_partitions(
    spark, titles_per_task, either_way
):
    examples = [{"title": f"thing{n}", "category": f"kind {n}"} for n in range(18)]
    keywords = " ".join(example["title"] for example in examples)
    examples.append({"title": "tea mug", "category": "cups"})
    model = CategoryModel.fit(products(spark, *examples * 50))
    # Each synthetic keyword-stuffed title produces 20 votes, so ten titles fit in one task.
    long_title_rows = [
        {"title": f"Tea Mug {n} {keywords}", "category": "kind 0"} for n in range(200)
    ]
    misclassified_df = model.misfiled(products(spark, *long_title_rows))
    assert collect_rows(misclassified_df, "predicted_category") == [("cups",)] * 200
    assert max(titles_per_task) < 25


def test_titles_without_known_tokens_fall_back_to_majority_class(spark, either_way):
    examples = [{"title": "mug", "category": "cups"}] * 3 + [
        {"title": "desk", "category": "desks"}
    ]
    model = CategoryModel.fit(products(spark, *examples))
    for titles in ([], [""], ["lamp", "Lamp"]):
        predictions_df = model.predict(
            products(spark, *[{"title": title} for title in titles])
        )
        expected = [("cups", 0.75)] * len(titles)
        assert (
            collect_rows(predictions_df, "predicted_category", "confidence") == expected
        )
