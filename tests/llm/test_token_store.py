"""Test that token IDs read from the token store exactly match the tokenizers library output."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmill.llm.queries import TOKENIZER_FILE, read_documents, stored_tokens
from shelfmill.llm.text_encoder import TextEncoder
from shelfmill.llm.token_store import read_token_store, write_token_store
from shelfmill.llm.vocabularies import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file(TOKENIZER_FILE), end_id=1)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_token_store_round_trip(spark, sample_dir, library, either_way):
    rows = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected_ids = [ids_of(library, row["text"]) for row in rows]
    assert collect_rows(stored_tokens(spark, sample_dir)) == [
        (row["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids, start in zip(
            rows, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \t\n\v\x1c\xa0'sΣİe\N{COMBINING ACUTE ACCENT}1"),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    actual = [
        np.frombuffer(data, "<u2").tolist()
        for data in encoder.serialize(pa.array(texts))
    ]
    assert actual == [ids_of(library, text) for text in texts]


def test_encodes_latin_characters_adjacent_to_punctuation(encoder, library):
    template = "{0} {0}. A{0}, .{0}! {0}'S? x{0}{0}.. <|endoftext|>{0}; <|ENDOFTEXT|>"
    texts = [template.format(chr(code_point)) for code_point in range(0x400)]
    actual = [
        np.frombuffer(data, "<u2").tolist()
        for data in encoder.serialize(pa.array(texts))
    ]
    assert encoder._works_by_piece and actual == [
        ids_of(library, text) for text in texts
    ]


def test_supports_whitespace_preserving_tokenizer_with_uint32_ids():
    path = tokenizer_file("byte_bpe_50k.json")
    text = " Two  words\n"
    [data] = TextEncoder(path, end_id=70_000).serialize(pa.array([text]))
    expected = Tokenizer.from_file(path).encode(text).ids
    assert np.frombuffer(data, "<u4").tolist() == [*expected, 70_000]


def test_round_trips_edge_case_rows_and_rejects_overwrite(
    spark, tmp_path, encoder, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 80_000),
        "a <|endoftext|> b",
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(-1, len(texts) - 4), 99, 99, None]
    path = str(tmp_path / "a store 100%")
    write_token_store(
        with_conflicting_columns(make_corpus(spark, texts, doc_ids)), path, encoder
    )
    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in stored_rows] == [
        (doc_id, ids_of(library, text)) for doc_id, text in zip(doc_ids, texts)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, ["again"]), path, encoder)


@pytest.mark.parametrize("texts", [[], [""] * 100, ["same " * 2000] * 100])
def test_handles_insufficient_dictionary_training_data(spark, tmp_path, encoder, texts):
    write_token_store(make_corpus(spark, texts), str(tmp_path), encoder)
    assert len(read_token_store(spark, str(tmp_path)).collect()) == len(texts)


def test_stores_each_document_as_one_zstd_frame_with_shared_dictionary(
    spark, sample_dir, tmp_path, encoder
):
    docs = read_documents(spark, sample_dir)
    write_token_store(docs, str(tmp_path), encoder, sample_documents=400)
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zstd").read_bytes()
    )
    short_entries = pq.read_table(
        tmp_path / "index", filters=[("n_tokens", "<", 300)]
    ).to_pylist()
    decompressed = []
    for entry in short_entries:
        with open(tmp_path / "shards" / entry["shard"], "rb") as shard:
            shard.seek(entry["offset"])
            frame = shard.read(entry["length"])
        decompressed.append(zstandard.ZstdDecompressor(dictionary).decompress(frame))
    size_without_dict = sum(len(zstandard.compress(data)) for data in decompressed)
    assert (
        dictionary.dict_id()
        and sum(entry["length"] for entry in short_entries) < 0.9 * size_without_dict
    )

    filtered_df = read_token_store(spark, str(tmp_path)).where(
        f"doc_id = {short_entries[0]['doc_id']}"
    )
    assert "EqualTo(doc_id" in get_physical_plan(filtered_df)
    assert filtered_df.first().ids == np.frombuffer(decompressed[0], "<u2").tolist()


def test_ignores_orphaned_shards_and_rejects_corrupt_dictionary(
    spark, tmp_path, encoder
):
    write_token_store(make_corpus(spark, ["one", "two"]), str(tmp_path), encoder)
    # Simulate a partial shard left by a failed task, then a corrupt dictionary.
    (tmp_path / "shards" / "00000000-lost.bin").write_bytes(b"half a shard")
    assert len(read_token_store(spark, str(tmp_path)).collect()) == 2
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert manifest["tokenizer_sha256"] == encoder.sha256
    (tmp_path / "dictionary.zstd").write_bytes(b"something else")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))
