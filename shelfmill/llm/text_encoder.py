"""Encode text with Hugging Face tokenizers, caching per word when that gives identical ids."""

import hashlib
import os
import re
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfmill.llm.batches import as_list, list_array, split_words
from shelfmill.llm.vocabularies import PieceCache

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = "!$%&*,.:;?"
_PIECES_PER_CALL = 128
_PROBE = (
    f" Two  Words,\tit's 12.5\r\n\N{COMBINING ACUTE ACCENT} ΟΔΟΣ\v漢字 \f(end). Dr. "
    f"{_LATIN_LETTERS}{_TRAILING_PUNCTUATION} {' '.join(f'A{sign}' for sign in _TRAILING_PUNCTUATION)} "
)


class TextEncoder:
    """Encode documents with a Hugging Face tokenizer file, appending ``end_id`` to each.

    No other special tokens are added, and padding and truncation are disabled. If a probe string
    shows that the tokenizer drops whitespace, ignores case and splits off trailing punctuation,
    texts are encoded from cached pieces. This gives the same ids several times faster.
    """

    def __init__(self, path: str, end_id: int):
        if not 0 <= end_id < 2**31:
            raise ValueError("The end id must be a non-negative 32-bit integer")
        with open(path, "rb") as file:
            content = file.read()
        self.sha256 = hashlib.sha256(content).hexdigest()
        self.end_id = end_id
        self._cache = PieceCache()

        base_tokenizer = self._tokenizer = _load(content)
        self.id_type = (
            "<u2"
            if max(end_id, *base_tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )
        expected = self._whole(_PROBE)
        added_tokens = "".join(
            token.content
            for token in base_tokenizer.get_added_tokens_decoder().values()
        )
        # Register newline as a separator token so that one call can encode many pieces.
        self._tokenizer = _load(content)
        self._tokenizer.add_special_tokens(["\n"])
        self._works_by_piece = re.fullmatch(
            r"([<\[][\w|/]+[>\]])*", added_tokens
        ) is not None and self._by_piece(pa.array([_PROBE])) == [expected]
        if not self._works_by_piece:
            self._tokenizer = base_tokenizer

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids plus the end id as bytes. Null text is treated as empty."""
        end_bytes = np.array([self.end_id], self.id_type).tobytes()
        if self._works_by_piece:
            return [ids + end_bytes for ids in self._by_piece(texts)]
        return [self._whole(text) + end_bytes for text in as_list(texts.fill_null(""))]

    def _whole(self, text: str) -> bytes:
        return self._ids(text).astype(self.id_type).tobytes()

    def _by_piece(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        pieces = pa.concat_arrays(
            _split_trailing_punctuation(words.spellings)
        ).dictionary_encode()
        cached_ids = self._cache.ids_of(as_list(pieces.dictionary), self._encode_pieces)
        encoded_pieces = pa.array(cached_ids, pa.binary()).take(pieces.indices)
        n_words = len(words.spellings)
        encoded_words = pc.binary_join_element_wise(
            encoded_pieces[:n_words], encoded_pieces[n_words:], b""
        )
        return as_list(
            pc.binary_join(
                list_array(words.counts, encoded_words.take(words.indices)), b""
            )
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        encoded_pieces = []
        separator_id = self._tokenizer.token_to_id("\n")
        for batch in batched(pieces, _PIECES_PER_CALL):
            ids = self._ids("\n".join(["", *batch, ""]))
            cast_ids = ids.astype(self.id_type)
            data, itemsize = cast_ids.tobytes(), cast_ids.itemsize
            separator_offsets = (
                np.flatnonzero(ids == separator_id) * itemsize
            ).tolist()
            encoded_pieces += [
                data[start + itemsize : stop]
                for start, stop in pairwise(separator_offsets)
            ]
        return encoded_pieces

    def _ids(self, text: str) -> np.ndarray:
        # Spark allocates one core per task, but tokenizers starts a thread per core by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)


def _load(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split Latin-1 words like "Word," into "word" and ","; keep others intact with no suffix."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
    stem_bytes, suffix_bytes, word_bytes = map(
        pc.binary_length, (stems, suffixes, words)
    )
    is_splittable = pc.equal(pc.add(stem_bytes, suffix_bytes), word_bytes)
    return [
        pc.if_else(is_splittable, pc.utf8_lower(stems), words),
        pc.if_else(is_splittable, suffixes, ""),
    ]
