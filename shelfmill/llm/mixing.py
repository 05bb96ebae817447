"""Mix sources to target weights, in blocks of words, using only DataFrame operations.

Each source's documents are concatenated in pseudorandom order and split into fixed-length blocks.
Every output shard samples how many blocks it takes from each source. A source's blocks are read in
a new pseudorandom permutation each epoch, so sampling within an epoch is without replacement. Only
sizes and offsets are shuffled until the text is requested.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmill.llm.documents import (
    DOC_KEY,
    SPACE,
    WORD,
    key_columns,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from shelfmill.llm.racks import SpanPartitioner, document_bucket
from shelfmill.llm.rolling import bind_once, indices
from shelfmill.llm.staging import materialize
from shelfmill.operators.joins import Lookup
from shelfmill.sources.workspace import scratch_folder

_DOCUMENT_COLUMNS = (*DOC_KEY, "source_no")
_PLACEMENT_COLUMNS = ("source_no", "offset", "size")
_SHUFFLE_ROUNDS = 48
_SLOTS_PER_TASK = 50_000


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name, defaulting to 0."""
    source = col("source")
    cases = [when(source.eqNullSafe(name), weight) for name, weight in weights.items()]
    return coalesce(*cases, lit(0))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with null last."""
    return lit(list(weights))[(col("source_no") % len(weights)).cast("int")]


@dataclass(frozen=True)
class MixPlan:
    """A mapping from word spans in ``docs`` to output shards and slots."""

    docs: DataFrame
    sources: Lookup
    placed: DataFrame
    spans: DataFrame
    shelves: int
    seed: int

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken and source for each input row.

        ``taken`` counts the row's words in the packed :meth:`blocks`, including repeats.
        """
        pieces = self._filled_slots().select("source_no", inline("pieces"))
        word_counts = pieces.groupBy(*_PLACEMENT_COLUMNS).agg(
            F.sum(F.size("words")).alias("taken")
        )
        doc_usage = self.placed.join(
            word_counts, list(_PLACEMENT_COLUMNS), "left"
        ).fillna({"taken": 0})
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: the ``source`` and ``words`` per ``shard`` and ``slot``."""
        words = flatten("pieces.words").alias("words")
        return self._filled_slots().select("shard", "slot", "source", words)

    def documents(self) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples any of its words.

        If an epoch samples only some of a document's blocks, ``text`` contains only their words.
        """
        spans = array_sort(collect_list(struct("first_word", "words"))).alias("spans")
        is_whole = (F.sum("words") == col("size")).alias("is_whole")
        doc_spans = self.spans.groupBy(*DOC_KEY, *_PLACEMENT_COLUMNS, "epoch").agg(
            spans, is_whole
        )

        def build_excerpt(words: Column) -> Column:
            slices = transform("spans", lambda span: _slice_words(words, span))
            return array_join(flatten(slices), "")

        excerpt = bind_once(
            regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0), build_excerpt
        )
        text = when(col("is_whole"), col("row.text")).otherwise(excerpt)
        return unwrap_rows(self._with_rows(doc_spans), {"text": text})

    def _filled_slots(self) -> DataFrame:
        """Collect the sorted ``pieces`` (document offset, size and words) per shard and slot."""

        def split_words(piece: Column) -> Column:
            return piece.withField("words", split(piece["words"], " "))

        words = call_function("substring_index", col("words"), lit(" "), col("length"))
        sorted_pieces = sort_array(
            collect_list(struct("offset", "size", words.alias("words")))
        )
        # All pieces of a block are built in one partition, so this aggregation needs no shuffle.
        return (
            self._pieces()
            .select(
                "task", "source", *_PLACEMENT_COLUMNS, "block", "words", inline("slots")
            )
            .groupBy("block", "source_no", "shard", "slot", "source", "task")
            .agg(transform(sorted_pieces, split_words).alias("pieces"))
        )

    def _pieces(self) -> DataFrame:
        """Return the space-separated ``words`` per document and block, with the block's slots."""
        slot = struct("shard", "slot", col("words").cast("int").alias("length"))
        spans = collect_list(struct("block", "slots", "first_word", "words")).alias(
            "spans"
        )
        partitioner = SpanPartitioner(self.sources, self.spans, self.shelves, self.seed)
        doc_spans = (
            partitioner.spans()
            .groupBy(*DOC_KEY, *_PLACEMENT_COLUMNS, "task", "block", "first_word")
            .agg(F.max("words").alias("words"), collect_list(slot).alias("slots"))
            .groupBy(*DOC_KEY, *_PLACEMENT_COLUMNS, "task")
            .agg(spans)
        )

        def extract_pieces(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                return span.withField(
                    "words", array_join(_slice_words(words, span), " ")
                )

            return transform("spans", with_text)

        pieces = bind_once(regexp_extract_all("row.text", lit(WORD), 0), extract_pieces)
        texts = self._with_rows(doc_spans, partitioner)
        return texts.select("task", "row.source", *_PLACEMENT_COLUMNS, inline(pieces))

    def _with_rows(
        self, doc_spans: DataFrame, partitioner: SpanPartitioner | None = None
    ) -> DataFrame:
        rows = wrap_rows(self.docs, *key_columns(), col("source"))
        join_keys = list(_DOCUMENT_COLUMNS)
        if partitioner:
            rows = partitioner.documents(rows.where(col("row.text").rlike(WORD)))
            join_keys.append("task")
        else:
            rows = self.sources.join(rows)
        return doc_spans.join(
            rows.select(*join_keys, "row").dropDuplicates(join_keys), join_keys
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 512,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count of ``docs``. Requires a ``source`` column.

    ``weight`` is evaluated on one row per source, with the columns ``source``, ``source_no`` and
    ``source_size``. Targets are proportional to the weights but capped at ``max_epochs`` times the
    source's size; the excess is redistributed to the other sources by weight. Each source
    contributes its target, rounded down to a whole word, so only the last block of an epoch can be
    partial. The result is deterministic and independent of input partitioning.

    Null is treated as a regular source. Sources with a null or non-positive weight and null or
    blank texts are never sampled. Duplicate rows count separately; rows with the same id, text and
    source are represented by one of them in :meth:`MixPlan.documents`.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "The share can't be negative; epochs, blocks and shards can't be empty"
        )
    size = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        doc_sizes = materialize(
            docs.select("doc_id", *key_columns(), "source", size.alias("size")),
            scratch_dir,
        )
        targets = _compute_source_targets(doc_sizes, weight, share, max_epochs)
        sources = Lookup(
            _with_draw_counts(targets, block_words), ["source"], counted="documents"
        )
        totals = [zeroifnull(F.sum(name)) for name in ("documents", "draws")]
        num_docs, num_draws = sources.entries.agg(*totals).first()
        num_buckets = math.isqrt(num_docs) + 1
        doc_offsets = materialize(
            _with_source_offsets(sources.join(doc_sizes), num_buckets, seed)
        )

    counts = _shard_counts(sources.entries, num_draws, shard_blocks, seed)
    # Repartition explicitly: Spark sizes tasks by the few count rows, not the many exploded slots.
    repartitioned = counts.repartition(num_draws // _SLOTS_PER_TASK + 1, "shard")
    slots = materialize(_assign_slots(repartitioned, block_words, seed))
    return MixPlan(
        docs,
        sources,
        doc_offsets,
        _spans(doc_offsets, slots, block_words),
        num_buckets,
        seed,
    )


def permute_index(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(n)`` selected by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any ``n``:
    each round pairs up all indices, and a hash bit decides whether each pair is swapped.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), n) - position, n)
        should_swap = xxhash64(key, round_no, greatest(position, partner)) < 0
        return when(should_swap, partner).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count. The windows run over sources, never documents.

    Uses water-filling: with sources sorted by when they reach their cap, each row assumes that all
    earlier ones are capped and divides the remaining words by the remaining weight. The largest of
    these candidate levels is the solution.
    """
    by_name = Window.orderBy(asc_nulls_last("source"))
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .withColumn("source_no", row_number().over(by_name) - 1)
        .withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        )
    )
    max_words = col("source_size") * max_epochs
    weight = col("weight")
    all_sources = Window.partitionBy()
    by_saturation = Window.orderBy(
        try_divide(max_words, weight).asc_nulls_last(), "source_no"
    )
    remaining_words = F.sum("source_size").over(all_sources) * share - _before(
        max_words, by_saturation
    )
    remaining_weight = F.sum(weight).over(all_sources) - _before(weight, by_saturation)
    levels = sources.withColumn(
        "level", when(weight > 0, try_divide(remaining_words, remaining_weight))
    )
    target = least(
        max_words.cast("double"), zeroifnull(F.max("level").over(all_sources)) * weight
    )
    return levels.withColumn("target", target).drop("level", "weight")


def _with_draw_counts(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``draws``, the number of blocks that make up each source's target."""
    target_words = floor("target")
    size = greatest("source_size", lit(1))
    full_epoch_blocks = _div(target_words, size) * _ceil_div(size, block_words)
    return sources.withColumn(
        "draws", full_epoch_blocks + _ceil_div(target_words % size, block_words)
    )


def _with_source_offsets(
    doc_sizes: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Add ``offset``, each document's starting word offset within its source.

    The prefix sum is computed per hash bucket to avoid skew from a hot source.
    """
    bucketed = doc_sizes.withColumn("shelf", document_bucket(num_buckets, seed))
    bucket_keys = ["source_no", "shelf"]
    size = col("size")
    start = _before(size, Window.partitionBy("source_no").orderBy("shelf")).alias(
        "start"
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(size).alias("size"))
        .select(*bucket_keys, start)
    )
    offset = col("start") + _before(
        size, Window.partitionBy(*bucket_keys).orderBy(*DOC_KEY)
    )
    return bucketed.join(bucket_offsets, bucket_keys).select(
        "doc_id",
        *_DOCUMENT_COLUMNS,
        "source",
        "size",
        "source_size",
        "target",
        offset.alias("offset"),
    )


def _shard_counts(
    sources: DataFrame, num_draws: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Compute the range ``[start, stop)`` of each source's draws assigned to each shard.

    Each slot samples a uniform integer, and sources cover ranges proportional to their quotas, so
    a shard's counts are multinomial. Sampling must not change the totals: each source is capped at
    its quota, and any shortfall is assigned to the last shard.
    """
    # Bin samples and source ranges, with many bins per source, to make the range join an equi-join.
    bin_size = num_draws // (256 * sources.count() + 1) + 1
    range_start = _before(col("draws"), Window.orderBy("source_no"))
    source_ranges = sources.select(
        "*", range_start.alias("first"), (range_start + col("draws")).alias("end")
    )
    bins = explode(
        indices(_div(col("first"), bin_size), _ceil_div(col("end"), bin_size))
    )
    sample = pmod(xxhash64(lit(seed), "id"), lit(max(num_draws, 1)))
    source_cols = ["source_no", "source_size", "target", "draws"]
    sampled = (
        sources.sparkSession.range(num_draws)
        .withColumn("cell", _div(sample, bin_size))
        .join(source_ranges.withColumn("cell", bins), "cell")
        .where((sample >= col("first")) & (sample < col("end")))
        .select(
            *source_cols,
            _div(col("id"), shard_blocks).alias("shard"),
            lit(1).alias("count"),
        )
    )
    top_up = sources.select(*source_cols, lit((num_draws - 1) // shard_blocks), "draws")
    counts = (
        sampled.union(top_up)
        .groupBy(*source_cols, "shard")
        .agg(F.sum("count").alias("count"))
    )
    start = _before(col("count"), Window.partitionBy("source_no").orderBy("shard"))
    return counts.withColumns(
        {"start": start, "stop": least(start + col("count"), "draws")}
    )


def _assign_slots(counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each shard slot a source ``block``, an ``epoch`` and a ``length`` in words."""
    size = col("source_size")
    draw = col("draw")
    epoch_position = col("turn")
    blocks_per_epoch = _ceil_div(size, block_words)
    full_blocks = _div(size, block_words)
    key = xxhash64(lit(seed), "source_no", "epoch")
    block = when(
        epoch_position < full_blocks, permute_index(epoch_position, full_blocks, key)
    ).otherwise(epoch_position)
    remaining_words = (
        floor("target") - col("epoch") * size - epoch_position * block_words
    )
    sort_keys = [xxhash64(lit(seed), "source_no", draw), "source_no", draw]
    return (
        counts.withColumn("draw", explode(indices(col("start"), col("stop"))))
        .withColumns(
            {"epoch": _div(draw, blocks_per_epoch), "turn": draw % blocks_per_epoch}
        )
        .select(
            "shard",
            (
                row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
            ).alias("slot"),
            "source_no",
            "epoch",
            block.alias("block"),
            least(remaining_words, lit(block_words)).alias("length"),
        )
    )


def _spans(doc_offsets: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    """Return the ``first_word`` index and word count of each document's span in each slot."""
    offset = col("offset")
    end = col("offset") + col("size")
    overlapping_blocks = explode(
        indices(_div(offset, block_words), _ceil_div(end, block_words))
    )
    block_start = col("block") * block_words
    start = greatest(offset, block_start)
    return (
        doc_offsets.withColumn("block", overlapping_blocks)
        .join(slots.hint("merge"), ["source_no", "block"])
        .select(
            *[
                "shard",
                "slot",
                "epoch",
                "block",
                "doc_id",
                *DOC_KEY,
                *_PLACEMENT_COLUMNS,
            ],
            (start - offset).alias("first_word"),
            (least(end, block_start + col("length")) - start).alias("words"),
        )
        .where(col("words") > 0)
    )


def _slice_words(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
    )


def _before(value: Column, window: Window) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return _div(dividend + (divisor - 1), divisor)
