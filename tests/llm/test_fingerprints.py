"""Tests for rolling hashes and winnowing against their definitions, and for the match guarantee."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql.functions import col

from shelfmill.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    winnow,
    with_fingerprints,
)
from shelfmill.llm.rolling import rolling_hashes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_corpus,
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_rows


def collect_fingerprints(spark, texts):
    rows = with_fingerprints(make_corpus(spark, texts)).orderBy("doc_id").collect()
    return [list(map(tuple, row.fingerprint)) for row in rows]


@pytest.mark.parametrize("k", [1, 2, 5, 20])
def test_rolling_hashes_match_direct_computation(spark, k):
    rng = random.Random(k)
    rows = [
        ([rng.getrandbits(64) - 2**63 for _ in range(n)],)
        for n in (0, 1, 4, 16, 17, 70)
    ]

    def rotate_left(value, bits):
        return (value % 2**64 << bits | value % 2**64 >> 64 - bits) % 2**64

    df = make_partitioned_df(spark, "items array<long>", rows)
    hashed_df = df.select("items", rolling_hashes(col("items"), k))
    for items, hashes in hashed_df.collect():
        assert [value % 2**64 for value in hashes] == [
            reduce(
                xor,
                [rotate_left(items[end - lag], lag) for lag in range(min(k, end + 1))],
            )
            for end in range(len(items))
        ]


@pytest.mark.parametrize("window", [1, 4, 8])
def test_winnow_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    rows = [
        ([rng.randint(-2, 2) << 40 for _ in range(n)],) for n in (0, 1, 3, 4, 9, 200)
    ]
    df = make_partitioned_df(spark, "hashes array<long>", rows)
    winnowed_df = df.select("hashes", winnow(col("hashes"), window))
    for hashes, entries in winnowed_df.collect():
        positions = range(len(hashes))
        windows = [
            positions[n : n + window] for n in range(max(len(hashes) - window + 1, 1))
        ]
        expected_positions = {
            min(span, key=lambda n: (hashes[n], -n)) for span in windows if span
        }
        assert list(map(tuple, entries)) == [
            (n, hashes[n]) for n in sorted(expected_positions)
        ]


def test_detects_and_locates_every_shared_twelve_word_passage(spark):
    source = generate_text(0, 300)
    passages = [" ".join(source.split()[start : start + 12]) for start in range(289)]
    docs = [
        f"{generate_text(n, 30)} {passage} {generate_text(n + 999, 20)}"
        for n, passage in enumerate(passages, 1)
    ]
    source_fingerprint, *doc_fingerprints = collect_fingerprints(spark, [source, *docs])
    position_by_hash = {value: position for position, value in source_fingerprint}
    for start, entries in enumerate(doc_fingerprints):
        offsets = {
            position_by_hash[value] - position
            for position, value in entries
            if value in position_by_hash
        }
        assert offsets == {start - 30}


def test_fingerprints_handle_edge_cases_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 90_000), "A  B\nC", "a b c"]
    *edge_cases, long_fingerprint, unnormalized, normalized = collect_fingerprints(
        spark, texts
    )
    assert list(map(len, edge_cases)) == [0, 0, 0, 1, 1, 1, 1, 1]
    assert (
        len(long_fingerprint) == pytest.approx(90_000 * 2 / 9, rel=0.03)
        and long_fingerprint[-1][0] >= 90_000 - 12
    )
    assert unnormalized == normalized


def test_fingerprint_similarity(spark):
    first, second, third = [generate_text(seed, 400) for seed in range(3)]
    pairs = [(first, first), (None, ""), (first, None), (first, second)]
    pairs.append((first + second, first + third))
    df = make_partitioned_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    actual = collect_rows(
        df.select(
            "n", fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b")))
        )
    )
    assert [value for _, value in actual] == [
        1,
        1,
        0,
        0,
        pytest.approx(1 / 3, abs=0.05),
    ]


def test_with_fingerprints_preserves_rows_and_uses_native_plan(spark):
    result_df = with_fingerprints(
        with_conflicting_columns(make_corpus(spark, ["a b"] * 3, [1, 1, None]))
    )
    assert_native_plan(result_df)
    assert (
        result_df.count() == 3
        and result_df.select("fingerprint").distinct().count() == 1
    )
    assert collect_fingerprints(spark, []) == []
