"""Deduplicate runs of lines across a corpus, such as menus, footers and licences.

Texts are split by content-defined chunking, using rolling hashes over line hashes, so a repeated
run is chunked the same way wherever it occurs. There are three kinds of boundary:

1. No duplicate chunk spans a line pair whose rolling hash is unique. Splitting there isolates each
   repeated *passage* from the surrounding text, however short it is.
2. A passage is split at the local minima of the hash, so partly overlapping passages share chunks.
3. Where a run seen in earlier documents starts or ends, every text containing that line pair is
   split. The run therefore yields the same chunks when it is embedded in a longer passage.

Hashes only select chunk boundaries; duplicates are confirmed by comparing bytes. Only DataFrame
operations are used. To limit skew, a frequent hash or chunk is pre-aggregated to one row per task
before any shuffle on that key.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    col,
    collect_list,
    concat,
    count,
    flatten,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    rtrim,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shelfmill.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows
from shelfmill.llm.rolling import bind_once, indices, rolling_hashes
from shelfmill.llm.staging import materialize
from shelfmill.operators.joins import Lookup
from shelfmill.sources.workspace import scratch_folder

_NEWLINE_BEFORE_NONBLANK_LINE = r"\n(?=[^\S\n]*\S)"
_BLANK_FIRST_LINE = r"\A[^\S\n]*\n"
_WHITE_SPACE = " \t\n\v\f\r"


def split_lines(text: Column) -> Column:
    """Split text into lines, attaching blank lines to the preceding line. Null stays null."""
    return split(text, _NEWLINE_BEFORE_NONBLANK_LINE)


def line_chunks(lines: Column, window: int = 2, radius: int = 1) -> Column:
    """Split an array of lines into ``(position, lines, chunk)``: start index, line count and text.

    A rolling hash covers each line and the ``window - 1`` before it. A chunk ends where that hash
    is lower than those of the ``radius`` lines on either side. Chunks therefore average about
    ``2 * radius + 1`` lines, and have more than ``radius`` lines unless they span the whole array.
    In a run of identical lines all hashes are equal, and a chunk ends every ``radius + 1`` lines.
    """
    if radius < 1:
        raise ValueError("The radius is at least one line")
    min_lines = radius + 1

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(start: Column) -> Column:
            current = hashes[start - 1]
            before = [hashes[start - 1 - step] for step in range(1, min_lines)]
            after = [hashes[start - 1 + step] for step in range(1, min_lines)]
            is_minimum = reduce(and_, [current < other for other in before + after])
            ties_before = (start == min_lines) | reduce(
                and_, [current == other for other in before]
            )
            ties_after = reduce(and_, [current == other for other in after])
            return is_minimum | (ties_after & ties_before & (start % min_lines == 0))

        interior = F.filter(
            indices(lit(min_lines), F.size(hashes) - radius), is_boundary
        )
        return concat(array(lit(0)), interior, array(F.size(hashes)))

    def split_into_chunks(line_array: Column) -> Column:
        def split_at(starts: Column) -> Column:
            def build_chunk(i: Column) -> Column:
                size = starts[i + 1] - starts[i]
                text = array_join(F.slice(line_array, starts[i] + 1, size), "\n").alias(
                    "chunk"
                )
                return struct(starts[i].alias("position"), size.alias("lines"), text)

            return transform(indices(lit(0), F.size(starts) - 1), build_chunk)

        return bind_once(
            bind_once(_rolling_line_hashes(line_array, window), find_boundaries),
            split_at,
        )

    return bind_once(lines, split_into_chunks)


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Return every row, removing from ``text`` any :func:`line_chunks` that also occur earlier.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. A chunk has
    at least two non-blank lines, so short phrases that match by coincidence are preserved. Trailing
    whitespace is ignored in comparisons and removed with the chunk. Adds ``removed_lines``, the
    number of non-blank lines removed, overwriting any existing column of that name.

    Null and empty texts are unchanged; a duplicate of a multi-line text becomes blank. Rows with
    the same id and text count as one document and get the same result. Empty input returns no rows.
    """
    texts = docs.select(*key_columns(), "text")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        # Passages and duplicates grow with the corpus, and are far larger in memory than on disk.
        passages = materialize(
            _find_repeated_passages(texts, scratch_dir), scratch_dir
        ).hint("merge")
        chunks = materialize(
            _explode_chunks(texts.join(passages, list(DOC_KEY)), window, radius),
            scratch_dir,
        )
        duplicates = materialize(_find_duplicate_lines(chunks, col("removable"))).hint(
            "merge"
        )
    joined = wrap_rows(docs, *key_columns()).join(duplicates, list(DOC_KEY), "left")

    def drop_duplicate_lines(lines: Column) -> Column:
        retained_positions = array_except(
            indices(lit(0), F.size(lines)), col("repeats")
        )
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    text = col("row.text")
    deduplicated = bind_once(split_lines(text), drop_duplicate_lines)
    return unwrap_rows(
        joined,
        {
            "text": when(col("repeats").isNull(), text).otherwise(deduplicated),
            "removed_lines": zeroifnull(array_size("repeats")).cast("long"),
        },
    )


def _rolling_line_hashes(lines: Column, window: int) -> Column:
    hashes = transform(lines, lambda line: xxhash64(substring_index(line, "\n", 1)))
    return rolling_hashes(hashes, window)


def _find_repeated_passages(texts: DataFrame, scratch_dir: str) -> DataFrame:
    """Find runs in which every adjacent line pair repeats. Returns one row per affected document.

    A text that is duplicated later forms a single run, including any footer. ``passages`` therefore
    also includes runs whose pairs occur in earlier documents, and the segments between the
    boundaries of all such runs. Segments found in no earlier document are ``originals``, which are
    used only to detect later duplicates.
    """
    first_nonblank = (
        col("text").rlike(_BLANK_FIRST_LINE).cast("int").alias("first_filled")
    )
    hashes = _rolling_line_hashes(split_lines(col("text")), 2).alias("hashes")
    pairs = (
        materialize(
            texts.select(*DOC_KEY, first_nonblank, hashes).distinct(), scratch_dir
        )
        .select(*DOC_KEY, "first_filled", posexplode("hashes").alias("line", "hash"))
        .where(col("line") > col("first_filled"))
    )
    hash_counts = pairs.groupBy("hash").agg(
        count("*").alias("n"), F.min("place").alias("earliest")
    )
    seen_earlier = (col("place") > col("earliest")).alias("is_known")
    pairs_with_counts = Lookup(hash_counts.where("n > 1"), ["hash"], counted="n").join(
        pairs
    )
    repeated = materialize(
        pairs_with_counts.select(*DOC_KEY, "line", "hash", "n", seen_earlier),
        scratch_dir,
    )

    line = col("line")
    seen_earlier = col("is_known")
    line_window = _line_order_window()
    is_seen_start, is_seen_end = _run_boundary_flags(seen_earlier)
    boundaries = (
        repeated.withColumns({"opens": is_seen_start, "closes": is_seen_end})
        .where("opens OR closes")
        .groupBy("hash")
        .agg(*[F.max(name).alias(name) for name in ("opens", "closes", "n")])
    )
    is_run_start, is_run_end = _run_boundary_flags(lit(True))
    is_segment_start = is_run_start | col("opens") | lag("closes").over(line_window)
    is_segment_end = is_run_end | col("closes") | lead("opens").over(line_window)
    boundary_flags = {
        "whole": array(is_run_start, is_run_end),
        "known": array(is_seen_start, is_seen_end),
        "known_part": array(
            is_segment_start & seen_earlier, is_segment_end & seen_earlier
        ),
        "part": array(is_segment_start, is_segment_end),
    }

    def collect_runs(run_type: str) -> Column:
        endpoints = [
            sort_array(collect_list(when(col(run_type)[i], line))) for i in (0, 1)
        ]
        return zip_with(*endpoints, _run_span)

    passages = reduce(array_union, map(collect_runs, ("whole", "known", "known_part")))
    return (
        Lookup(boundaries, ["hash"], counted="n")
        .join(repeated.drop("n"), "left")
        .withColumns(boundary_flags)
        .groupBy(*DOC_KEY)
        .agg(
            passages.alias("passages"),
            array_except(collect_runs("part"), passages).alias("originals"),
        )
    )


def _line_order_window() -> Window:
    return Window.partitionBy(*DOC_KEY).orderBy("line")


def _run_boundary_flags(condition: Column) -> list[Column]:
    """Flag the first and last pair in each run of overlapping pairs that satisfy ``condition``."""
    line = when(condition, col("line"))
    return [
        condition & ~lag(line, n).over(_line_order_window()).eqNullSafe(line - n)
        for n in (1, -1)
    ]


def _run_span(first: Column, last: Column) -> Column:
    """Return a run's ``(start, size)`` from the second-line indices of its first and last pair."""
    return struct((first - 1).alias("start"), (last - first + 2).alias("size"))


def _explode_chunks(docs: DataFrame, window: int, radius: int) -> DataFrame:
    """Explode ``passages`` and ``originals`` into chunks, flagging passage chunks ``removable``."""

    def extract_passages(lines: Column) -> Column:
        def with_lines(run: Column, i: Column) -> Column:
            flagged = run.withField("removable", i < F.size("passages"))
            return flagged.withField(
                "passage", F.slice(lines, run["start"] + 1, run["size"])
            )

        return transform(concat("passages", "originals"), with_lines)

    chunk = rtrim("chunk", lit(_WHITE_SPACE))
    position = (col("start") + col("position")).alias("position")
    return (
        docs.select(
            *DOC_KEY, inline(bind_once(split_lines(col("text")), extract_passages))
        )
        .select(
            *DOC_KEY,
            "start",
            "removable",
            inline(line_chunks(col("passage"), window, radius))
        )
        .select(*DOC_KEY, position, "lines", "removable", chunk.alias("chunk"))
        .withColumn("hash", xxhash64("chunk"))
    )


def _find_duplicate_lines(
    chunks: DataFrame, removable: Column | bool = True
) -> DataFrame:
    """Return, per affected document, line indices of removable chunks whose bytes occur earlier."""
    # Pack each span into one long, because array_except uses hashing for numeric arrays.
    span = (shiftleft(col("position").cast("long"), 32) + col("lines")).alias("span")
    first_seen = chunks.groupBy("hash", "chunk").agg(
        F.min(struct(*DOC_KEY, span)).alias("first")
    )
    retained_spans = first_seen.select("first.*").withColumnRenamed("span", "kept")
    removable_spans = chunks.where(lit(removable)).select(*DOC_KEY, span)
    all_spans = removable_spans.unionByName(retained_spans, allowMissingColumns=True)

    def expand_span(packed_span: Column) -> Column:
        position = shiftright(packed_span, 32).cast("int")
        return indices(position, position + (packed_span % 2**32).cast("int"))

    duplicate_spans = array_except(collect_list("span"), collect_list("kept"))
    duplicate_lines = array_distinct(flatten(transform(duplicate_spans, expand_span)))
    return (
        all_spans.groupBy(*DOC_KEY)
        .agg(duplicate_lines.alias("repeats"))
        .where(F.size("repeats") > 0)
    )
