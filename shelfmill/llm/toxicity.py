"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a linear model whose inputs are hashed word features and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
models learn how reliable they are on unseen text. The chain is fitted on a bounded sample of
labelled rows, and scoring runs on the executors over each document's full text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, arrow_udf, broadcast, col, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfmill.llm.batches import (
    hash_strings,
    list_array,
    run_starts,
    split_words,
    slice_text_batches,
)
from shelfmill.llm.documents import wrap_rows
from shelfmill.llm.logistic import LinearModel, SparseRows, fit_logistic
from shelfmill.llm.shipping import broadcast_model, prepare_tasks
from shelfmill.operators.grouping import last_per_key
from shelfmill.sources.workspace import checkpoint

THRESHOLD = 0.5

# Each category's weights take 16 MB, regardless of the training data.
_BUCKET_BITS = 22
_BUCKETS = 2**_BUCKET_BITS
# Word prefixes act as stems for inflections and compounds; training learns which lengths matter.
_STEM_LETTERS = (4, 5, 6, 7)
# Smoothing term added to the word count, so that a single word can't dominate a short text.
_PRIOR_WORDS = 100
# Feature values grow about linearly up to this term frequency, and logarithmically above it.
_DAMPING_RATE = 0.02
# Keep slices small, since features take many times the memory of the input text.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, categories) probability matrix. Texts without words score 0."""
        features = word_features(texts)
        probs = np.empty((len(texts), 0))
        for model in self.models:
            probs = np.column_stack([probs, model.probabilities(features, probs)])
        return probs * (np.bincount(features.rows, minlength=len(texts)) > 0)[:, None]


def word_features(texts: pa.Array) -> SparseRows:
    """Compute log-scaled frequencies of hashed words and stems, ignoring case and punctuation."""
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.spellings), r"[^\pL\pM\pN]+", " "
    )
    words = split_words(normalized)
    token_words = list_array(words.counts, words.indices).take(tokens.indices)
    word_rows = np.repeat(np.arange(len(texts)), tokens.counts).repeat(
        token_words.value_lengths()
    )
    buckets = _buckets(words.spellings).take(token_words.flatten())

    cells = (
        word_rows.repeat(buckets.value_lengths()) << _BUCKET_BITS
        | buckets.flatten().to_numpy()
    )
    cells.sort()
    starts = run_starts(cells)
    rows, columns = np.divmod(cells[starts], _BUCKETS)
    lengths = np.bincount(word_rows, minlength=len(texts)) + _PRIOR_WORDS
    values = np.log1p(
        np.diff(starts, append=len(cells)) / (lengths * _DAMPING_RATE)[rows]
    )
    return SparseRows(
        rows, columns.astype(np.int32), values.astype(np.float32), len(texts)
    )


def _buckets(words: pa.Array) -> pa.ListArray:
    """Return the hash buckets of each word and its stems, skipping stems longer than the word."""
    stem_hashes = [
        ~hash_strings(pc.utf8_slice_codeunits(words, 0, n)) for n in _STEM_LETTERS
    ]
    hashes = np.column_stack([hash_strings(words), *stem_hashes])
    length_mask = pc.utf8_length(words).to_numpy()[:, None] >= np.array(
        [0, *_STEM_LETTERS]
    )
    return list_array(
        length_mask.sum(axis=1), (hashes[length_mask] % _BUCKETS).astype(np.int32)
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 12_000,
    max_entries: int = 8_000_000,
    folds: int = 3,
    penalty: float = 0.25,
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has ``doc_id`` and a 0/1 column per category.

    Trains on the first ``max_rows`` labelled documents ordered by id hash, or fewer if their full
    texts yield more than ``max_entries`` non-zero features. A null label excludes the row from
    that category only, and conflicting labels for an id resolve to 1. A category with a single
    class always predicts that class, and one without labels predicts 0.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    prepare_tasks(docs.sparkSession)
    features, targets = _collect_training_sample(
        docs, labels, categories, max_rows, max_entries
    )
    # Train only on the active buckets, reindexed from 0.
    active = np.zeros(_BUCKETS, bool)
    active[features.columns] = True
    features = features._replace(
        columns=(np.cumsum(active, dtype=np.int32) - 1)[features.columns]
    )
    fold_ids = np.arange(features.height) % folds

    def fit(chain_probs: np.ndarray, target: np.ndarray) -> LinearModel:
        return fit_logistic(features, active.sum(), chain_probs, target, penalty)

    models, chain_probs = [], np.empty((features.height, 0))
    for target in targets.T:
        model = fit(chain_probs, target)
        weights = np.zeros(_BUCKETS, np.float32)
        weights[active] = model.sparse
        models.append(model._replace(sparse=weights))
        if len(models) < len(categories):
            oof_probs = np.empty(features.height)
            for held_out in (fold_ids == fold for fold in range(folds)):
                fold_model = fit(chain_probs, np.where(held_out, np.nan, target))
                oof_probs[held_out] = fold_model.probabilities(features, chain_probs)[
                    held_out
                ]
            chain_probs = np.column_stack([chain_probs, oof_probs])
    return ClassifierChain(tuple(categories), tuple(models))


def with_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add or replace ``toxicity``, a struct column with each category's probability.

    Null texts and texts without words score 0 in every category.
    """
    return docs.withColumn("toxicity", _predict_probabilities(docs, chain))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold`` in all ``categories``, unchanged."""
    scored = wrap_rows(docs, _predict_probabilities(docs, chain).alias("toxicity"))
    max_score = array_max(array(*[col("toxicity")[name] for name in categories]))
    return scored.where(max_score < threshold).select("row.*")


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    chain_bc = broadcast_model(docs.sparkSession, chain)
    names = chain.categories

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.StructArray.from_arrays(
                list(chain_bc.value.probabilities(texts).T), names
            )

    return score("text")


def _featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in slice_text_batches(batches, _SLICE_BYTES):
        features = word_features(texts)
        lengths = np.bincount(features.rows, minlength=features.height)
        arrays = [
            list_array(lengths, features.columns),
            list_array(lengths, features.values),
        ]
        yield pa.StructArray.from_arrays(arrays, ["columns", "values"])


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_entries: int,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sampled documents' features and their (rows, categories) label matrix."""
    label_aggs = [
        F.max((labels[name].cast("double") > 0).cast("double")) for name in categories
    ]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(array(*label_aggs).alias("targets"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = last_per_key(texts, ["turn"], ["text"])
    features = arrow_udf(_featurize, "columns array<int>, values array<float>")("text")
    examples = checkpoint(
        deduplicated.select("turn", "targets", features.alias("features"))
    )

    sizes = sorted(examples.select("turn", F.size("features.columns")).collect())
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_entries, "right"
    )
    if cutoff < len(sizes):
        examples = examples.where(col("turn") < sizes[cutoff]["turn"])
    table = examples.select("turn", "targets", "features.*").toArrow()

    order = np.argsort(table["turn"].to_numpy())
    lengths = pc.list_value_length(table["columns"]).to_numpy()
    columns = _flatten_to_numpy(table["columns"], np.int32)
    values = _flatten_to_numpy(table["values"], np.float32)
    targets = _flatten_to_numpy(table["targets"], np.float64).reshape(
        -1, len(categories)
    )
    del table
    rows = np.repeat(np.argsort(order).astype(np.int32), lengths)
    return SparseRows(rows, columns, values, len(order)), targets[order]


def _flatten_to_numpy(list_column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Copy all elements into one array outside Arrow's pool, which is slow to release memory."""
    parts = [
        chunk.flatten().to_numpy(zero_copy_only=False) for chunk in list_column.chunks
    ]
    return np.concatenate([np.empty(0, kind), *parts])
