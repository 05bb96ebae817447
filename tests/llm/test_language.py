"""Test language identification: held-out accuracy, spans, scripts and Viterbi decoding."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm.language import viterbi_decode, fit_languages, identify_languages
from shelfmill.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows

SENTENCES = {
    "en": "the weather is warm and the children walk with their mother through the whole town",
    "de": "das Wetter ist schön und die Kinder laufen mit ihrer Mutter durch die ganze Stadt",
    "ru": "погода тёплая и дети идут с матерью через весь город",
    "hi": "मौसम गर्म है और बच्चे अपनी माँ के साथ चलते हैं",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, lang) for lang, text in SENTENCES.items()] * 20 + [
        (None, "fr"),
        ("hola", None),
    ]
    return fit_languages(make_partitioned_df(spark, "text string, lang string", rows))


def predict_languages(spark, model, texts):
    return (
        identify_languages(make_corpus(spark, texts), model).orderBy("doc_id").collect()
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = collect_rows(document_languages(spark, sample_dir).drop("spans"))
    assert [row[:2] for row in predictions] == sorted(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in labels
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    text = "😀 {en}. {de}! {ru} ({en})".format(**SENTENCES)
    [row] = predict_languages(spark, model, [text])
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == [
        (lang, SENTENCES[lang]) for lang in ("en", "de", "ru", "en")
    ]
    assert row.lang_pred == "en" and 0.5 < row.score < 0.6


def test_single_foreign_word_switches_language_only_if_script_differs(spark, model):
    texts = [
        f"{SENTENCES['en']} {word} {SENTENCES['en']}" for word in ("schön", "щука")
    ]
    predictions = predict_languages(spark, model, texts)
    assert [[span.lang for span in row.spans] for row in predictions] == [
        ["en"],
        ["en", "ru", "en"],
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\N{COMBINING ACUTE ACCENT}",
        "ᚠᚢᚦ",
        "बच्चे",
        f"{SENTENCES['de']} " * 5000,
    ]
    predictions = predict_languages(spark, model, texts)
    for text, row in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in SENTENCES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.spans) == ("und", 0, [])
    assert [row.lang_pred for row in predictions[-2:]] == ["hi", "de"]


def test_preserves_duplicate_rows_and_extra_columns(spark, model):
    docs = with_conflicting_columns(make_corpus(spark, ["the town"] * 3, [1, 1, None]))
    actual = collect_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "found"
    )
    assert actual == [(None, "en", "extra"), (1, "en", "extra"), (1, "en", "extra")]


def test_handles_empty_inputs(spark, model):
    assert predict_languages(spark, model, []) == []
    assert predict_languages(spark, model, [None])[0].lang_pred == "und"
    assert (
        predict_languages(spark, fit_languages(make_corpus(spark, [])), ["word"])[
            0
        ].lang_pred
        == "und"
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=5),
    st.integers(0, 4),
    st.integers(0, 2**32 - 1),
)
def test_viterbi_finds_optimal_path(lengths, penalty, seed):
    scores = (
        np.random.default_rng(seed).integers(-4, 1, (sum(lengths), 3)).astype(float)
    )
    labels = viterbi_decode(scores, np.array(lengths, int), penalty)

    def score_path(start, path):
        switches = sum(a != b for a, b in itertools.pairwise(path))
        return (
            sum(scores[start + n, label] for n, label in enumerate(path))
            - penalty * switches
        )

    for start, length in zip(itertools.accumulate(lengths, initial=0), lengths):
        best_score = max(
            score_path(start, path)
            for path in itertools.product(range(3), repeat=length)
        )
        assert score_path(start, labels[start : start + length]) == best_score
