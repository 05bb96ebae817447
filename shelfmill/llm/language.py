"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, a character-level naive Bayes model scores
them, and the Viterbi algorithm selects the best language sequence with a penalty for each switch.
Training shuffles only counts, and prediction requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit, pmod, xxhash64

from shelfmill.llm.batches import (
    as_list,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from shelfmill.llm.documents import unwrap_rows, wrap_rows
from shelfmill.llm.scripts import SCRIPTS, get_code_point_tables
from shelfmill.llm.shipping import broadcast_model, prepare_tasks

UNDETERMINED = "und"
MAX_LANGUAGES = 8192

# With many languages, each gets fewer hash buckets so that the model never exceeds 64 MB.
_MODEL_CELLS = 2**24
_BUCKETS = 2**18
_SMOOTHING = 0.5
# A language is a candidate for a script if at least this fraction of its words use the script.
_SCRIPT_SHARE = 0.02
# Maximum evidence, in nats, from one word against a language, so that names don't force a switch.
_WORD_EVIDENCE = 8.0
_FIELDS = ("lang_pred", "score", "spans")
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start:long, end:long, lang:string>>"


class _Words:
    """A batch of texts tokenized into words: single-script runs with at least one letter."""

    def __init__(self, texts: pa.Array):
        tables = get_code_point_tables()
        texts = texts.fill_null("")
        joined = "\n".join(["", *as_list(texts), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        script = tables.script[code_points]
        runs = run_starts(script)
        is_word = np.logical_or.reduceat(tables.is_letter[code_points], runs)
        run_lengths = np.diff(runs, append=len(code_points))
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1

        self.counts = np.diff(np.searchsorted(runs[is_word], text_starts))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = runs[is_word] - text_starts[self.rows]
        self.lengths = run_lengths[is_word]
        self.scripts = script[runs[is_word]]

        unigram = tables.folded[code_points] * np.uint32(0x9E3779B1)
        unigram ^= unigram >> 15
        trigram = (
            np.roll(unigram, 1) * np.uint32(0x85EBCA6B)
            + np.roll(unigram, -1)
            + np.uint32(1)
        )
        trigram = trigram * np.uint32(0xC2B2AE35) + unigram
        in_word = np.repeat(is_word, run_lengths)
        self._letter = unigram[in_word]
        self._trigram = trigram[in_word]
        self._firsts = lengths_to_offsets(self.lengths)[:-1]

    def features(self, num_buckets: int) -> list[np.ndarray]:
        """Return the hash buckets of character unigrams, character trigrams and whole words."""
        word = self.sum_per_word(self._trigram ^ (self._trigram >> 13))
        return [
            (hashes % num_buckets).astype(np.intp)
            for hashes in (self._letter, self._trigram, word)
        ]

    def sum_per_word(self, letter_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(letter_values, self._firsts)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model trained by :func:`fit_languages`."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray  # Indexed by language and bucket
    candidates: np.ndarray  # Indexed by script and language

    def predict(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Return the fields added by :func:`identify_languages` for each text."""
        words = _Words(texts)
        scores = self._word_scores(words)
        labels = viterbi_decode(scores, words.counts, switch_penalty)

        first_words = run_starts(words.rows, labels)
        last_words = first_words + np.diff(first_words, append=len(labels)) - 1
        rows = words.rows[first_words]
        labels = labels[first_words]
        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = likelihoods[np.arange(len(first_words)), labels] / likelihoods.sum(
            axis=1
        )
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts,
            (rows, labels),
            confidence * np.add.reduceat(words.lengths, first_words),
        )

        letter_counts = np.bincount(words.rows, words.lengths, len(texts))
        names = pa.array([*self.languages, UNDETERMINED])
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first_words],
                words.starts[last_words] + words.lengths[last_words],
                names.take(labels),
            ],
            ["start", "end", "lang"],
        )
        columns = [
            names.take(
                np.where(
                    letter_counts > 0,
                    weighted_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            np.minimum(weighted_counts.max(axis=1) / np.maximum(letter_counts, 1), 1.0),
            list_array(np.bincount(rows, minlength=len(texts)), spans),
        ]
        return pa.StructArray.from_arrays(columns, _FIELDS)

    def _word_scores(self, words: _Words) -> np.ndarray:
        unigram, trigram, word = words.features(self.log_likelihoods.shape[1])
        scores = np.stack(
            [
                words.sum_per_word(log_probs[unigram] + log_probs[trigram])
                + log_probs[word]
                for log_probs in self.log_likelihoods
            ]
        )
        script_mask = np.where(self.candidates.T, 0, -np.inf).astype(np.float32)[
            :, words.scripts
        ]
        # Each letter is in several features, so naive Bayes counts its evidence about three times.
        scores = (scores - (scores + script_mask).max(axis=0)) / 3
        return np.ascontiguousarray(
            (np.maximum(scores, -_WORD_EVIDENCE) + script_mask).T
        )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi labels for a batch of sequences concatenated row-wise in ``scores``.

    Rows are packed by time step, longest sequence first, so each step is vectorized across all
    sequences. Ties keep the current label if possible, and otherwise take the lowest label.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    step = concat_ranges(np.zeros_like(lengths), lengths)
    offsets = lengths_to_offsets(np.bincount(step))
    packed_idx = offsets[step] + np.repeat(rank, lengths)
    path_scores = np.empty(scores.shape)
    path_scores[packed_idx] = scores

    steps = list(zip(*[offsets[shift:].tolist() for shift in range(3)]))
    for prev_start, start, stop in steps:
        prev_scores = path_scores[prev_start : prev_start + stop - start]
        path_scores[start:stop] += np.maximum(
            prev_scores, prev_scores.max(axis=1, keepdims=True) - penalty
        )

    labels = path_scores.argmax(axis=1)
    rows = np.arange(len(path_scores))
    keeps_label = path_scores >= (path_scores[rows, labels] - penalty)[:, None]
    for prev_start, start, stop in reversed(steps):
        prev_slice = slice(prev_start, prev_start + stop - start)
        next_labels = labels[start:stop]
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=keeps_label[rows[prev_slice], next_labels],
        )
    return labels[packed_idx]


def fit_languages(
    train_df: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many by
    text hash. Duplicates count once. With no training rows, the model always predicts ``und``.
    """
    prepare_tasks(train_df.sparkSession)
    valid_df = train_df.select("text", "lang").dropna()
    doc_counts = dict(
        sorted(valid_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so they aren't languages"
        )
    languages = tuple(doc_counts) or (UNDETERMINED,)
    num_buckets = min(_BUCKETS, _MODEL_CELLS // len(languages))

    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    doc_count = lit([doc_counts.get(language, 1) for language in languages])[label]
    sample_df = valid_df.where(
        pmod(xxhash64("text"), doc_count) < documents_per_language
    )
    partial_counts = (
        sample_df.distinct()
        .select("text", label.alias("label"))
        .mapInArrow(
            lambda batches: _count_features(batches, len(languages), num_buckets),
            "cell long, n long",
        )
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), num_buckets + SCRIPTS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    feature_counts = counts[:, :num_buckets]
    script_counts = counts[:, num_buckets:]
    # Normalize counts so that smoothing doesn't bias unseen words toward low-resource languages.
    feature_totals = np.maximum(feature_counts.sum(axis=1, keepdims=True), 1)
    log_likelihoods = np.log(
        feature_counts / feature_totals + _SMOOTHING / np.median(feature_totals)
    )
    candidates = (
        script_counts
        >= np.maximum(_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True), 1)
    ).T
    candidates[~candidates.any(axis=1)] = True
    return LanguageModel(languages, log_likelihoods, candidates)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``spans`` columns. Only ``text`` is read.

    ``spans`` lists the single-language segments as ``[start, end)`` code point offsets.
    ``lang_pred`` is the language with the most letters, each weighted by the probability of its
    span's label, and ``score`` is its fraction of all letters. Ties are broken by language name.
    Null texts and texts without letters get ``und``, 0 and no spans. If no trained language uses
    a script, all languages are candidates for it.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    slice_bytes = 2**24 // max(len(model.languages), 8)

    @arrow_udf(_RESULT_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, slice_bytes):
            yield model_broadcast.value.predict(texts, switch_penalty)

    predictions = wrap_rows(docs, predict("text").alias("found"))
    return unwrap_rows(predictions, {name: col("found")[name] for name in _FIELDS})


def _count_features(
    batches: Iterable[pa.RecordBatch], num_languages: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count features in a partition. Each language has one cell per bucket, then one per script."""
    totals = np.zeros(num_languages * (num_buckets + SCRIPTS), np.int64)
    for batch in slice_text_batches(batches, 2**20):
        words = _Words(batch["text"])
        unigram, trigram, word = words.features(num_buckets)
        word_offsets = batch["label"].to_numpy().astype(np.intp)[words.rows] * (
            num_buckets + SCRIPTS
        )
        letter_offsets = np.repeat(word_offsets, words.lengths)
        script_cells = word_offsets + num_buckets + words.scripts
        for cells in (
            letter_offsets + unigram,
            letter_offsets + trigram,
            word_offsets + word,
            script_cells,
        ):
            np.add.at(totals, cells, 1)
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "n": totals[cells]})
