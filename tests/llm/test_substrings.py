"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm.queries import repeated_substrings
from shelfmill.llm.substrings import remove_repeated_substrings
from shelfmill.llm.suffixes import bucket_pointers
from shelfmill.session import temporary_conf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows


def brute_force_deduplicate(texts, length):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_dedup_results(docs, **options):
    rows = remove_repeated_substrings(docs, **options).orderBy("doc_id").collect()
    return [(list(map(tuple, row.removed)), row.kept) for row in rows]


def test_substring_dedup_matches_brute_force(spark, sample_dir):
    documents = read_table_rows(sample_dir, "documents")
    ids, texts = zip(*sorted((row["doc_id"], row["text"]) for row in documents))
    sizes = [len(text.encode()) for text in texts]
    assert collect_rows(repeated_substrings(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, (spans, remaining) in zip(
            ids, sizes, brute_force_deduplicate(texts, 100)
        )
    ]


def test_handles_edge_cases_overlaps_and_long_texts(spark, either_way):
    passage = generate_text(1, 60).replace("é", "e")
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"<{passage[:99]}>",
        f"<{passage[7:107]}>",
        passage[:100] + passage[200:300],
        "a" * 101,
        "ab" * 200_000,
        "é" * 60 + "è",
        "é" * 60 + "ê",
        generate_text(3, 10),
        generate_text(4, 10),
        generate_text(3, 10) + generate_text(4, 10),
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    actual = collect_dedup_results(make_corpus(spark, texts))
    assert actual == list(brute_force_deduplicate(texts, 100))
    assert [spans for spans, _ in actual[8:13]] == [
        [],
        [],
        [(1, 101)],
        [(0, 200)],
        [(1, 101)],
    ]


@pytest.mark.parametrize(
    "length, max_segments", [(8, 10_000), (13, 2), (50, 10_000), (100, 3)]
)
def test_handles_repetitive_texts_and_skewed_anchors(spark, length, max_segments):
    rng = random.Random(length)
    phrases = [generate_text(seed, length // 12 + 1) for seed in range(3)]
    parts = [*phrases, "a", "b"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(150)]
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_dedup_results(
            make_corpus(spark, texts), length=length, max_segments=max_segments
        )
    assert actual == list(brute_force_deduplicate(texts, length))


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_text(1, 40)
    docs = with_conflicting_columns(make_corpus(spark, [text] * 4, [5, 5, None, 9]))
    unchanged = ([], text.encode())
    fully_removed = ([(0, len(text.encode()))], b"")
    assert collect_dedup_results(docs) == [
        fully_removed,
        unchanged,
        unchanged,
        fully_removed,
    ]
    assert remove_repeated_substrings(docs.limit(0)).columns == docs.columns
    assert collect_dedup_results(make_corpus(spark, [])) == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff" * 30]), max_size=20),
    st.integers(8, 100),
)
def test_bucket_pointers_match_suffix_array_positions(parts, depth):
    data = b"".join(parts)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0")
        for start in range(len(data) + 1)
    ]
    expected = list(map(sorted(prefixes).index, prefixes[:-1]))
    assert bucket_pointers(np.frombuffer(data, np.uint8), depth).tolist() == expected
