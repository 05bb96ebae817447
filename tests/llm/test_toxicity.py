"""Test the toxicity classifier chain on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfmill.llm import toxicity
from shelfmill.llm.logistic import SparseRows
from shelfmill.llm.queries import read_documents, toxicity_scores
from shelfmill.llm.toxicity import drop_toxic, fit_chain, with_toxicity
from shelfmill.sources.inputs import get_input_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_labeled_example(n):
    """Return a synthetic text and its labels, using made-up words as the offensive terms."""
    rng = random.Random(n)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.1
    words = [generate_text(n, rng.randint(20, 60))]
    words += is_insult * rng.choices(["Grubnik!", "snarfle,"], k=2) + is_threat * [
        "ZONK",
        "zonk",
    ]
    return " ".join(words), (
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(make_labeled_example, range(600)))
    return make_corpus(spark, texts), make_partitioned_df(
        spark, LABEL_SCHEMA, [(n, *doc_labels) for n, doc_labels in enumerate(labels)]
    )


@pytest.fixture(scope="module")
def chain(training):
    return fit_chain(*training, CATEGORIES)


def test_chain_learns_each_category(chain):
    texts, labels = zip(*map(make_labeled_example, range(1000, 1500)))
    assert (
        (chain.probabilities(pa.array(texts)) >= 0.5) == np.array(labels)
    ).mean() > 0.995
    assert [len(model.dense) for model in chain.models] == [0, 1, 2]
    assert (chain.models[2].dense > 0).all()


def test_generalizes_to_unseen_inflections_of_a_stem(spark):
    # Synthetic data: each insult is a new word, and non-toxic words share its first five letters.
    def make_text(n, stem):
        suffixes = generate_text(n + 5000, 4).split()
        return " ".join([generate_text(n, 80), *[stem + suffix for suffix in suffixes]])

    def make_examples(doc_ids):
        return [make_text(n, "grubna" if n % 8 else "grubnik") for n in doc_ids]

    labels = make_partitioned_df(
        spark, "doc_id long, toxic int", [(n, int(n % 8 == 0)) for n in range(48)]
    )
    fitted_chain = fit_chain(
        make_corpus(spark, make_examples(range(48))), labels, ["toxic"]
    )
    held_out_ids = range(100, 200)
    predictions = (
        fitted_chain.probabilities(pa.array(make_examples(held_out_ids)))[:, 0] >= 0.5
    )
    assert predictions.tolist() == [n % 8 == 0 for n in held_out_ids]


@pytest.mark.parametrize(
    "texts", [[None, "", "a b", "a"], ["a b", "a", None, ""], [None] * 4]
)
def test_probabilities_are_finite_when_a_class_has_no_words(spark, texts):
    labels = make_partitioned_df(
        spark, "doc_id long, toxic int", [(0, 1), (1, 1), (2, 0), (3, 0)]
    )
    fitted_chain = fit_chain(make_corpus(spark, texts), labels, ["toxic"])
    assert np.isfinite(fitted_chain.probabilities(pa.array(["a", "c", None]))).all()


def test_downstream_models_train_on_out_of_fold_predictions(training, monkeypatch):
    calls, original_fit = [], toxicity.fit_logistic

    def fit_and_record(sparse, width, dense, labels, penalty):
        calls.append(
            (
                sparse,
                dense,
                np.isnan(labels),
                original_fit(sparse, width, dense, labels, penalty),
            )
        )
        return calls[-1][-1]

    monkeypatch.setattr(toxicity, "fit_logistic", fit_and_record)
    fit_chain(*training, ["insult", "toxic"], max_rows=300, folds=3)
    _, *folds, (_, chain_features, _, _) = calls
    assert (
        chain_features.shape == (300, 1)
        and (sum(held_out for _, _, held_out, _ in folds) == 1).all()
    )
    for sparse, dense, held_out, model in folds:
        assert (
            chain_features[held_out, 0] == model.probabilities(sparse, dense)[held_out]
        ).all()


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = spark.read.parquet(get_input_path(sample_dir, "labels"))
    is_held_out = col("doc_id") % 4 == 0
    scored_df = with_toxicity(
        docs, fit_chain(docs, labels.where(~is_held_out), ["toxic"])
    )
    held_out_df = scored_df.join(labels.where(is_held_out), "doc_id")
    y_score, y_true = np.array(collect_rows(held_out_df, "toxicity.toxic", "toxic")).T
    assert ((y_score >= 0.5) == y_true).mean() >= 0.93 and (
        y_score[y_true == 0] < 0.5
    ).mean() >= 0.98


def test_query_scores_every_document(spark, sample_dir):
    predictions = dict(
        collect_rows(toxicity_scores(spark, sample_dir), "doc_id", "is_toxic")
    )
    assert len(predictions) == len(read_table_rows(sample_dir, "documents"))
    labels = read_table_rows(sample_dir, "labels")
    assert (
        np.mean([predictions[row["doc_id"]] == row["toxic"] for row in labels]) > 0.96
    )


def test_preserves_edge_case_rows_and_scores_full_text(spark, chain):
    clean_text = generate_text(1, 20_000)
    toxic_suffix = " zonk grubnik snarfle" * 2000
    texts = [
        *EDGE_CASE_TEXTS,
        clean_text,
        "fine",
        "fine",
        clean_text + toxic_suffix,
        "Zonk!",
    ]
    docs = with_conflicting_columns(make_corpus(spark, texts, [None] * len(texts)))
    non_toxic_df = drop_toxic(docs, chain, ["toxic"])
    assert non_toxic_df.dtypes == docs.dtypes
    assert collect_rows(non_toxic_df, "text") == collect_rows(
        make_corpus(spark, texts[:-2]), "text"
    )
    assert tuple(with_toxicity(make_corpus(spark, [None]), chain).first().toxicity) == (
        0,
        0,
        0,
    )


def test_handles_edge_case_labels_and_empty_inputs(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, ["a", "a", None, "b", "c"], [1, 1, 2, 3, None])
    )
    rows = [
        (1, None, 0, 1),
        (1, None, 0, 0),
        (2, None, None, 1),
        (None, 1, 1, 0),
        (77, 1, 1, 0),
    ]
    labels = with_conflicting_columns(make_partitioned_df(spark, LABEL_SCHEMA, rows))
    [probabilities] = fit_chain(docs, labels, CATEGORIES).probabilities(pa.array(["b"]))
    assert (probabilities >= 0.5).tolist() == [False, False, True]
    for inputs in ((docs.limit(0), labels), (docs, labels.limit(0))):
        untrained_chain = fit_chain(*inputs, ["toxic"])
        assert drop_toxic(docs, untrained_chain, ["toxic"]).count() == 5
        assert with_toxicity(docs.limit(0), untrained_chain).collect() == []


def test_training_sample_respects_max_entries(training):
    features, targets = toxicity._collect_training_sample(
        *training, CATEGORIES, max_rows=500, max_entries=4000
    )
    assert 3800 < len(features.values) <= 4000 and len(targets) == features.height


def test_chunked_sparse_products_match_dense_products(monkeypatch):
    monkeypatch.setattr("shelfmill.llm.logistic._PART_ENTRIES", 7)
    dense = np.random.default_rng(0).integers(0, 3, (9, 5)).astype(np.float32)
    sparse = SparseRows(*dense.nonzero(), dense[dense != 0], 9)
    assert (sparse.times(np.arange(5)) == dense @ np.arange(5)).all()
    assert (
        sparse.transposed(5).pattern().times(np.arange(9))
        == np.arange(9) @ (dense != 0)
    ).all()
