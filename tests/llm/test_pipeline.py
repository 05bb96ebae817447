"""Test that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from shelfmill.llm.queries import byte_pair_codec, read_documents
from shelfmill.llm.staging import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_rows, read_table_rows


def collect_results(spark, docs, data_dir):
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs, data_dir))
        )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_transforms_its_input(spark, sample_dir):
    # Synthetic data: a text, its near-duplicate, a duplicated two-line text and a toxic text.
    text = generate_text(1, 200)
    texts = [
        text,
        replace_random_words(text, 1, 2),
        "one\ntwo",
        "one\ntwo",
        "stupid idiot moron",
    ]
    synthetic_df = make_corpus(spark, texts, range(-5, 0))
    docs = read_documents(spark, sample_dir).unionByName(synthetic_df)
    *stage_dfs, encoded_df = collect_results(spark, docs, sample_dir)
    columns = "doc_id", "text", "n_chars"
    non_toxic, line_deduped, near_deduped, mixed = [
        collect_rows(df, *columns) for df in stage_dfs
    ]

    def get_synthetic_ids(rows):
        return [row[0] for row in rows if row[0] < 0]

    assert get_synthetic_ids(non_toxic) == [-5, -4, -3, -2]
    assert (get_synthetic_ids(line_deduped), get_synthetic_ids(near_deduped)) == (
        [-5, -4, -3],
        [-5, -3],
    )
    clean_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir, "labels")
        if row["toxic"] == 0
    }
    assert len(clean_ids & {row[0] for row in non_toxic}) >= 0.99 * len(clean_ids)
    assert all(len(text) == n_chars for _, text, n_chars in line_deduped + mixed)

    words_before, words_after = [
        sum(len(tokenize(row[1])) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert words_after == pytest.approx(1.5 * words_before, abs=25)
    assert max(Counter(row[0] for row in mixed).values()) == 2
    decoded_df = encoded_df.select(
        "doc_id", byte_pair_codec(spark).decode(col("ids")).cast("string")
    )
    assert collect_rows(decoded_df) == [row[:2] for row in mixed]


def test_handles_edge_case_rows(spark, tiny_dir):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    long_row = (None, generate_text(1, 50_000), "en", "a", 1)
    docs = with_conflicting_columns(
        make_partitioned_df(spark, DOCUMENT_SCHEMA, [*rows, *rows, long_row])
    )
    _, line_deduped_df, near_deduped_df, _, encoded_df = collect_results(
        spark, docs, tiny_dir
    )
    assert (line_deduped_df.count(), near_deduped_df.count()) == (17, 12)
    assert {row.doc_id for row in encoded_df.collect()} == {None, 3, 4, 5, 6, 7}


def test_handles_empty_input(spark, tiny_dir):
    assert collect_results(spark, make_corpus(spark, []), tiny_dir)[-1].collect() == []


def test_run_applies_all_stages(spark, tiny_dir):
    encoded_df = corpus_pipeline.run(spark, tiny_dir)
    assert (
        encoded_df.columns == ["doc_id", "source", "ids", "n_tokens"]
        and encoded_df.count() > 100
    )
