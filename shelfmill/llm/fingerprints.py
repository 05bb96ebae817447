"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

For every ``window`` consecutive word k-gram hashes, the minimum is kept with its position. Two
texts that share a passage of ``k + window - 1`` words therefore always share a hash whose positions
locate the passage in both, while only about ``2 / (window + 1)`` of all hashes are stored.

Implemented entirely with column expressions, so it needs no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    bitwise_not,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from shelfmill.llm.rolling import bind_once, indices, rolling_hashes

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_WORD = r"[^\s\x{3040}-\x{9FFF}]+|[\x{3040}-\x{9FFF}]"
_POSITION_BITS = 2**30 - 1


def with_fingerprints(docs: DataFrame, k: int = 5, window: int = 8) -> DataFrame:
    """Add or replace the ``fingerprint`` column with the :func:`fingerprint` of ``text``."""
    return docs.withColumn("fingerprint", fingerprint(col("text"), k, window))


def fingerprint(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return an array of ``(position, hash)``, where position is the k-gram's 0-based word offset.

    Case and whitespace are normalized. A text shorter than one window still produces one entry,
    which covers all words if there are fewer than ``k``. Null or blank text gives an empty array.
    """
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD), 0)
    hashes = rolling_hashes(transform(words, lambda word: xxhash64(word)), k)

    def select_kgram_hashes(all_hashes: Column) -> Column:
        start = greatest(least(size(all_hashes), lit(k)), lit(1))
        return F.slice(all_hashes, start, size(all_hashes))

    return bind_once(
        bind_once(hashes, select_kgram_hashes), lambda kgrams: winnow(kgrams, window)
    )


def winnow(hashes: Column, window: int) -> Column:
    """Return the ``(position, hash)`` of each window's minimum hash, taking the rightmost on ties.

    Hashes are compared by their upper 34 bits. The lower bits encode the inverted position, so a
    single integer minimum both selects the hash and breaks ties.
    """
    if window < 1:
        raise ValueError("A window holds at least one hash")

    def encode_sort_key(value: Column, position: Column) -> Column:
        return value.bitwiseOR(_POSITION_BITS) - position

    def get_window_minima(keys: Column) -> Column:
        num_windows = greatest(size(keys) - (window - 1), least(size(keys), lit(1)))
        return transform(
            indices(lit(0), num_windows),
            lambda start: array_min(F.slice(keys, start + 1, window)),
        )

    def decode_sort_key(key: Column) -> Column:
        position = bitwise_not(key).bitwiseAND(_POSITION_BITS).cast("int")
        return struct(position.alias("position"), hashes[position].alias("hash"))

    return transform(
        array_distinct(
            bind_once(transform(hashes, encode_sort_key), get_window_minima)
        ),
        decode_sort_key,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    union_size = size(array_union(left["hash"], right["hash"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))
