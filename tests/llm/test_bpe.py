"""Tests for byte-level BPE against tiktoken and a naive reference implementation."""

import base64
import hashlib
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfmill.llm.bpe import SPLIT_PATTERN, BytePairCodec, Vocabulary
from shelfmill.llm.queries import RANK_FILE, byte_pair_round_trip
from shelfmill.llm.rank_queue import RankQueue, merge_pairs
from shelfmill.llm.vocabularies import PieceCache, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_file(RANK_FILE))


@pytest.fixture(scope="module")
def library():
    with open(tokenizer_file(RANK_FILE), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_corpus_encoding_matches_tiktoken(spark, sample_dir, library):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        ids = library.encode_ordinary(row["text"])
        digests = sha256(" ".join(map(str, ids))), sha256(row["text"])
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = byte_pair_round_trip(spark, sample_dir)
    assert get_physical_plan(result_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert collect_rows(result_df) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF)) | st.text(" \n\t'sl1é漢😀\x1c\x85")
    )
)
def test_arbitrary_text_encoding_matches_tiktoken(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == list(map(str.encode, texts))


def test_repeated_words_are_split_only_once(vocabulary, library, monkeypatch):
    pattern = Mock(wraps=vocabulary._pattern, pattern=SPLIT_PATTERN)
    monkeypatch.setattr(vocabulary, "_pattern", pattern)
    texts = [f"{n}" + " it's a lamp,  это лампа" * 200 for n in range(5)]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert sum(len(call.args[0]) for call in pattern.findall.call_args_list) < 50


def test_unicode_whitespace_adjacent_to_space_matches_tiktoken(vocabulary, library):
    fragments = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "a",
        "'s",
        "€",
        "",
    ]
    texts = [
        f"{a} {b}{c}"
        for a in fragments
        for b in fragments
        for c in ("", " ", "\n", "x", b)
    ]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))


def test_custom_split_pattern_allows_merges_across_spaces():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256}
    ids = Vocabulary(ranks, r"[^,]+").encode(pa.array(["a b,a", None]))
    assert ids.to_pylist() == [[256, 98, 97], []]


def test_very_long_pre_tokens(vocabulary, library):
    letters = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    texts = [letters, "a" * 50_001, "=" * 30_000, " " * 20_000 + "x", "<|endoftext|>"]
    expected = list(map(library.encode_ordinary, texts))
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("ab")),
)
def test_merges_may_create_pairs_of_lower_rank(tokens, pieces):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): 256 + 300 * n for n, token in enumerate(tokens)}

    def naive_encode(piece):
        parts = [bytes([byte]) for byte in piece]
        while candidates := [
            n for n in range(len(parts) - 1) if parts[n] + parts[n + 1] in ranks
        ]:
            n = min(candidates, key=lambda n: ranks[parts[n] + parts[n + 1]])
            parts[n : n + 2] = [parts[n] + parts[n + 1]]
        return [ranks[part] for part in parts]

    pieces = list(map(str.encode, pieces))
    assert merge_pairs(pieces, ranks, max(ranks.values()) + 1) == list(
        map(naive_encode, pieces)
    )


@given(st.lists(st.tuples(st.integers(0, 299_999), st.integers(0, 9))))
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(300_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


def test_rank_queue_supports_push_while_draining():
    queue = RankQueue(100)
    queue.extend(70, [5, 1, 9])
    entries = queue.drain()
    assert next(entries) == (70, 1)
    queue.push(70, 3)
    assert next(entries) == (70, 3)
    queue.push(2, 8)
    queue.push(70, 7)
    assert list(entries) == [(2, 8), (70, 5), (70, 7), (70, 9)]


def test_cache_returns_correct_ids_at_capacity():
    cache = PieceCache(capacity=8)
    rng = random.Random(1)
    for _ in range(20):
        pieces = ["x" * rng.randint(1, 50) for _ in range(30)]
        actual = cache.ids_of(pieces, lambda misses: list(map(str.encode, misses)))
        assert actual == list(map(str.encode, pieces))


def test_columns_round_trip(spark, vocabulary):
    codec = BytePairCodec(spark, vocabulary)
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    encoded_df = codec.with_ids(
        with_conflicting_columns(make_corpus(spark, texts, [None] * len(texts)))
    )
    decoded = (
        encoded_df.repartition(2).select("text", codec.decode(col("ids"))).collect()
    )
    assert len(decoded) == len(texts)
    assert all((text or "").encode() == data for text, data in decoded)
    assert codec.with_ids(make_corpus(spark, [])).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [None, [None], [-1], [64, 10**6], [64], []]
    df = make_partitioned_df(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = collect_rows(
        df.select("n", BytePairCodec(spark, vocabulary).decode(col("ids")))
    )
    assert [data for _, data in decoded] == [None, None, None, None, b"a", b""]
