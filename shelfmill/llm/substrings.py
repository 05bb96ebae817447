"""Exact substring deduplication (Lee et al., 2022).

A *window* is a substring of ``length`` bytes in a document. It is a *first occurrence* if no
identical window starts earlier. A corpus-wide suffix array would shuffle one row per byte, so the
array is partitioned by *anchor*, a hash shared by identical windows and usually by adjacent ones:

1. Count the anchors. Windows with a unique anchor are first occurrences, which resolves most text.
2. Group the remaining windows into segments, and deduplicate the segments before the shuffle.
3. In each task, sort the suffixes of its anchors' segments and keep each bucket's earliest window.

A set of windows is encoded as ``edges``: the sorted start and stop positions of its runs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from shelfmill.llm.batches import (
    as_list,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from shelfmill.llm.documents import (
    DOC_KEY,
    key_columns,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from shelfmill.llm.rolling import bind_once, indices
from shelfmill.llm.shipping import prepare_tasks
from shelfmill.llm.staging import materialize
from shelfmill.llm.suffixes import GRAM_BYTES, anchored_segments, bucket_pointers
from shelfmill.operators.joins import apply_by_group_size
from shelfmill.sources.workspace import scratch_folder

_OCCURRENCE = (*DOC_KEY, "start")
_SEGMENT_SCHEMA = "place long, variant int, start int, windows short, anchor long"
_EDGES_SCHEMA = "place long, variant int, edges array<int>"
_SORT_BATCH_BYTES = 2**17


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, max_segments: int = 10_000
) -> DataFrame:
    """Deduplicate substrings, adding or replacing the ``removed`` and ``kept`` columns.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also
    starts earlier: in a smaller ``doc_id`` (nulls last), or earlier in the same document.
    Substrings may overlap, never cross documents, and are matched against the original input.
    ``removed`` lists the maximal ``[start, end)`` spans of removed bytes. ``kept`` holds the
    remaining bytes; it is binary because a span may begin or end inside a character.

    Null text is treated as empty. Rows with the same id and text count as one document and get
    the same result. A skewed anchor, with more than ``max_segments`` distinct segments, is
    processed with a shuffle rather than in a single task; the result is the same.
    """
    if not GRAM_BYTES <= length < 2**15:
        raise ValueError(f"The length must be from {GRAM_BYTES} to {2**15 - 1} bytes")
    prepare_tasks(docs.sparkSession)
    text_bytes = text_or_empty().cast("binary").alias("text")
    texts = docs.select(*key_columns(), lit(0).alias("start"), text_bytes)
    with scratch_folder(docs.sparkSession) as scratch:
        unique_windows = materialize(
            _union_window_sets(_find_unique_anchor_windows(texts, length)), scratch
        )
        segments = materialize(
            _extract_unresolved_passages(texts, unique_windows, length), scratch
        ).mapInArrow(
            partial(_generate_segments, length=length, with_text=True),
            f"{_SEGMENT_SCHEMA}, text binary",
        )
        first_windows = apply_by_group_size(
            materialize(_deduplicate_segments(segments), scratch),
            ["anchor"],
            max_segments,
            partial(_find_first_windows_in_partitions, length=length),
            partial(_find_first_windows_by_shuffle, length=length),
        )
        edges = materialize(
            _union_window_sets(unique_windows.unionByName(first_windows))
        )

    with_edges = wrap_rows(docs, *key_columns()).join(edges, list(DOC_KEY), "left")
    with_bytes = with_edges.withColumn("text", col("row.text")).withColumn(
        "text", text_bytes
    )
    with_spans = with_bytes.withColumn(
        "removed", bind_once(_complement_window_spans(length), _merge_spans)
    )
    return unwrap_rows(
        with_spans,
        {
            "removed": col("removed"),
            "kept": bind_once(col("removed"), _remaining_bytes),
        },
    )


def _extract_unresolved_passages(
    texts: DataFrame, unique_windows: DataFrame, length: int
) -> DataFrame:
    spans = texts.join(unique_windows, list(DOC_KEY), "left").select(
        *DOC_KEY, "text", inline(_complement_window_spans(length))
    )
    text = substring("text", col("start") + 1, col("end") - col("start"))
    return spans.select(*_OCCURRENCE, text.alias("text"))


def _find_unique_anchor_windows(texts: DataFrame, length: int) -> DataFrame:
    segments = texts.mapInArrow(
        partial(_generate_segments, length=length, with_text=False), _SEGMENT_SCHEMA
    )
    agg_exprs = [F.max(name).alias(name) for name in (*_OCCURRENCE, "windows")]
    unique_anchors = (
        segments.groupBy("anchor").agg(count("*").alias("n"), *agg_exprs).where("n = 1")
    )
    return unique_anchors.select(
        *DOC_KEY, array("start", col("start") + col("windows")).alias("edges")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*_OCCURRENCE)).alias("first")
    return (
        segments.groupBy("anchor", "text")
        .agg(first_occurrence)
        .select("first.*", "anchor", "text")
    )


def _find_first_windows_in_partitions(segments: DataFrame, length: int) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(slice_text_batches(batches, _SORT_BATCH_BYTES)):
            yield _find_first_windows_in_batch(batch, length)

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(process_partition, _EDGES_SCHEMA)
    )


def _find_first_windows_by_shuffle(segments: DataFrame, length: int) -> DataFrame:
    """Find first occurrences by grouping on whole windows, so buckets need no refinement."""
    offsets = explode(indices(lit(0), F.length("text") - (length - 1)))
    window = substring("text", col("step") + 1, lit(length))
    windows = segments.withColumn("step", offsets).withColumns(
        {
            "start": col("start") + col("step"),
            "anchor": xxhash64(window),
            "text": window,
        }
    )
    return _deduplicate_segments(windows).select(
        *DOC_KEY, array("start", col("start") + 1).alias("edges")
    )


def _union_window_sets(window_sets: DataFrame) -> DataFrame:
    """Union disjoint window sets per document, merging adjacent runs by dropping shared edges."""

    def drop_shared_edges(edges: Column) -> Column:
        def is_unique(edge: Column, i: Column) -> Column:
            return ~(
                edge.eqNullSafe(get(edges, i - 1)) | edge.eqNullSafe(get(edges, i + 1))
            )

        return F.filter(edges, is_unique)

    doc_edges = window_sets.groupBy(*DOC_KEY).agg(
        flatten(collect_list("edges")).alias("edges")
    )
    return doc_edges.withColumn(
        "edges", bind_once(sort_array("edges"), drop_shared_edges)
    )


def _complement_window_spans(length: int) -> Column:
    """Return the byte spans of ``text`` covered by runs of windows outside ``edges``."""
    n_windows = F.length("text") - (length - 1)

    def edges_to_spans(edges: Column) -> Column:
        run_indices = F.filter(
            indices(lit(0), F.size(edges), 2), lambda i: edges[i] < edges[i + 1]
        )
        return transform(
            run_indices, lambda i: _span(edges[i], edges[i + 1] + (length - 1))
        )

    complement_edges = concat(
        array(lit(0)), coalesce("edges", array()), array(n_windows)
    )
    return bind_once(complement_edges, edges_to_spans)


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted."""

    def has_gap_after(i: Column) -> Column:
        return coalesce(get(spans, i)["end"] < get(spans, i + 1)["start"], lit(True))

    first_spans = F.filter(spans, lambda _, i: has_gap_after(i - 1))
    last_spans = F.filter(spans, lambda _, i: has_gap_after(i))
    return zip_with(
        first_spans, last_spans, lambda first, last: _span(first["start"], last["end"])
    )


def _remaining_bytes(removed: Column) -> Column:
    """Concatenate the bytes of ``text`` outside the removed spans."""

    def slice_text(start: Column, end: Column) -> Column:
        return substring("text", start + 1, end - start).cast("string")

    starts = array_prepend(removed["end"], 0)
    ends = array_append(removed["start"], F.length("text"))
    return array_join(zip_with(starts, ends, slice_text), "").cast("binary")


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(as_list(texts)), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(texts).to_numpy())


def _generate_segments(
    batches: Iterable[pa.RecordBatch], length: int, with_text: bool
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, offsets = _to_bytes_and_offsets(batch["text"])
        for row_indices, starts, window_counts, anchors in anchored_segments(
            data, offsets, length
        ):
            columns = {name: batch[name].take(row_indices) for name in DOC_KEY} | {
                "start": (batch["start"].to_numpy()[row_indices] + starts).astype(
                    np.int32
                ),
                "windows": window_counts.astype(np.int16),
                "anchor": anchors,
            }
            segments = pa.record_batch(columns)
            if with_text:
                byte_ranges = zip(
                    (offsets[row_indices] + starts).tolist(),
                    (window_counts + length - 1).tolist(),
                )
                texts = [
                    data[start : start + size].tobytes() for start, size in byte_ranges
                ]
                segments = _deduplicate_segments_per_row(
                    segments, row_indices, pa.array(texts, pa.binary())
                )
            yield segments


def _deduplicate_segments_per_row(
    segments: pa.RecordBatch, row_indices: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    """Deduplicate each row's segments; periodic text can repeat one as often as every byte."""
    text_codes = texts.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(
        row_indices * len(texts) + text_codes, return_index=True
    )
    return segments.append_column("text", texts).take(first_indices)


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_run_start = run_starts(batch["anchor"].to_numpy())[-1]
        if last_run_start or (
            pending and pending[0]["anchor"][0] != batch["anchor"][0]
        ):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_first_windows_in_batch(
    segments: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    """Find first occurrences: sort into corpus order and take each bucket's lowest position."""
    segments = segments.sort_by([(name, "ascending") for name in _OCCURRENCE])
    data, offsets = _to_bytes_and_offsets(segments["text"])
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    buckets = bucket_pointers(data, length)[window_starts]
    first_positions = np.full(len(data) + 1, len(data))
    np.minimum.at(first_positions, buckets, window_starts)

    is_first_occurrence = np.zeros(len(data), bool)
    is_first_occurrence[first_positions[buckets]] = True
    edges = np.flatnonzero(np.diff(is_first_occurrence, prepend=False))
    row_indices = np.searchsorted(offsets, edges, "right") - 1
    edges += segments["start"].to_numpy()[row_indices] - offsets[row_indices]
    edge_lists = list_array(
        np.bincount(row_indices, minlength=len(segments)), edges.astype(np.int32)
    )
    return segments.select(list(DOC_KEY)).append_column("edges", edge_lists)
