"""Group near-duplicate documents with an exact Jaccard self-join on word shingles.

Pairs are found with :class:`~shelfmill.llm.count_tree.CountTree`. A corpus doesn't fit in one tree,
so texts are first assigned to *cells* such that every similar pair shares at least one:

1. Identical texts are deduplicated into one node.
2. Texts with too many singleton shingles (found in no other text) to meet the threshold are pruned.
3. Prefix filtering: with shingles ordered by ascending frequency, the prefixes of two similar sets
   overlap (Xiao, Wang, Lin and Yu, 2008). Shingles with the same minimum node form a cell, so each
   text is in few cells, and high-frequency boilerplate forms none.

Trees are built per cell. A large cell is first linked within blocks that each include its minimum
node. The blocks are then compared pairwise, skipping members that are already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmill.llm.batches import (
    hash_strings,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_words,
    slice_text_batches,
)
from shelfmill.llm.count_tree import CountTree
from shelfmill.llm.documents import text_or_empty, wrap_rows
from shelfmill.llm.linking import TILE_KEY, assign_tiles, merge_linked_components
from shelfmill.llm.rolling import indices
from shelfmill.llm.shipping import prepare_tasks
from shelfmill.llm.staging import materialize
from shelfmill.operators.joins import Lookup, join_lookup
from shelfmill.sources.workspace import scratch_folder

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The cost of a tile can be quadratic in its number of texts, regardless of their length.
_BLOCK_TEXTS = 100


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected ID).

    Each text becomes a set of ``shingle_size``-word shingles, tokenized on ASCII whitespace with
    A-Z lowercased; a shorter text is one shingle. Shingles are compared by 64-bit hash. Two rows
    are linked if their Jaccard similarity is at least ``threshold``. Each task compares two blocks
    of about ``block_shingles`` shingles at a time; this setting never affects the result.

    Null or blank texts have no shingles and are never linked. Duplicate rows are linked to each
    other. Null IDs are skipped when computing the minimum, and other columns are ignored.
    """
    groups = _build_duplicate_groups(docs, threshold, shingle_size, block_shingles)
    canonical_ids = groups.select("digest", "size", "leader.first")
    return join_lookup(
        docs.select("doc_id", _digest()), canonical_ids, ["digest"], "left"
    ).select(
        "doc_id",
        zeroifnull("size").alias("n_shingles"),
        coalesce("first", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Keep one row with the minimum ID, unchanged, per :func:`near_duplicate_groups` group."""
    groups = _build_duplicate_groups(
        docs, threshold, shingle_size, block_shingles
    ).where("rows > 1")
    wrapped_df = wrap_rows(docs, _digest())
    joined_df = join_lookup(
        wrapped_df, groups.select("digest", "leader"), ["digest"], "left"
    )
    leader = col("leader")
    is_canonical = (leader["digest"] == col("digest")) & leader["first"].eqNullSafe(
        col("row.doc_id")
    )
    canonical_df = joined_df.where(is_canonical).dropDuplicates(["digest"])
    return joined_df.where(leader.isNull()).unionByName(canonical_df).select("row.*")


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle size still produces a shingle.
    starts = lengths_to_offsets(tokens.counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(starts[:-1], tokens.counts)] = hash_strings(tokens.spellings)[
        tokens.indices
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * _HASH_MULTIPLIER + padded[offset : offset + len(hashes)]
    counts = np.maximum(tokens.counts - shingle_size + 1, tokens.counts > 0)
    sets = [
        np.sort(hashes[start : start + n].view(np.int64))
        for start, n in zip(starts, counts)
    ]
    return [shingles[run_starts(shingles)] for shingles in sets]


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _build_duplicate_groups(
    docs: DataFrame, threshold: float, shingle_size: int, block_shingles: int
) -> DataFrame:
    """Return the digest, size, group leader and group row count per distinct text with shingles."""
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    prepare_tasks(docs.sparkSession)
    distinct_df = docs.groupBy(_digest()).agg(
        first("text").alias("text"),
        F.min("doc_id").alias("first"),
        F.count("*").alias("copies"),
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        join = _SimilarityJoin(
            Fraction(threshold).limit_denominator(10**6),
            shingle_size,
            block_shingles,
            scratch_dir,
        )
        extra_cols = {"node": monotonically_increasing_id(), "size": join.size()}
        texts = materialize(distinct_df.withColumns(extra_cols), scratch_dir).where(
            "size > 0"
        )
        nodes = texts.drop("text").withColumn("kin", col("node"))
        nodes = materialize(join.connect(nodes, join.without_loners(texts)))
    leader = F.min(struct(isnull("first").alias("lacks_id"), "first", "digest")).alias(
        "leader"
    )
    groups = (
        nodes.groupBy("kin")
        .agg(leader, F.sum("copies").alias("rows"))
        .where("rows > 1")
    )
    return join_lookup(nodes, groups, ["kin"], "left")


@dataclass(frozen=True)
class _SimilarityJoin:
    """Similarity join steps over distinct texts, each with a ``node`` ID and a ``size``."""

    threshold: Fraction
    words: int
    capacity: int
    scratch: str

    def size(self) -> Column:
        @arrow_udf("long")
        def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_text_batches(batches):
                yield pa.array(map(len, shingle_sets(texts, self.words)), pa.int64())

        return count_shingles("text")

    def without_loners(self, texts: DataFrame) -> DataFrame:
        """Prune texts that have too many singleton shingles to meet the threshold.

        Only part of the hash range is checked. Counts within it are exact, so no match is lost.
        """
        postings = self._postings(texts, min(1.4 * float(1 - self.threshold) + 0.01, 1))
        node_id = F.max("node").alias("node")
        shingle_counts = postings.groupBy("shingle").agg(
            F.count("*").alias("n"), node_id
        )
        singleton_counts = (
            shingle_counts.where("n = 1")
            .groupBy("node")
            .agg(F.count("*").alias("alone"))
        )
        sizes = texts.select("node", "size").join(singleton_counts, "node", "left")
        candidates = sizes.where(
            _meets_size_fraction(col("size") - zeroifnull("alone"), self.threshold)
        )
        candidate_texts = texts.join(
            materialize(candidates, self.scratch), "node", "left_semi"
        )
        return materialize(candidate_texts.select("node", "size", "text"), self.scratch)

    def connect(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Assign one component label (``kin``) to all nodes connected by similar ``texts``."""
        members = materialize(self._members(texts), self.scratch)
        # Clamp weights so that a block holds a bounded number of short texts, or several long ones.
        min_weight, max_weight = [
            lit(self.capacity // n + 1) for n in (_BLOCK_TEXTS, 4)
        ]
        weight = least(greatest("size", min_weight), max_weight)
        block_counts = members.groupBy("cell").agg(
            ceil(F.sum(weight) / self.capacity).alias("blocks")
        )
        split_cells = Lookup(block_counts.where("blocks > 1"), ["cell"])

        num_blocks = coalesce("blocks", lit(1))
        hash_block = array(pmod(xxhash64("node"), num_blocks))
        block_ids = when(
            col("node") == col("cell"), indices(lit(0), num_blocks)
        ).otherwise(hash_block)
        intra_block_df = (
            split_cells.join(members, "left")
            .withColumn("block", explode(block_ids))
            .selectExpr("*", "block AS low_block", "block AS high_block", "node AS kin")
        )
        nodes = merge_linked_components(nodes, self._links(intra_block_df, texts))
        if split_cells.is_empty:
            return nodes
        split_members = split_cells.join(members, "left_semi").join(
            nodes.select("node", "kin"), "node"
        )
        cross_block_df = assign_tiles(
            materialize(split_members, self.scratch), weight, self.capacity
        )
        return merge_linked_components(nodes, self._links(cross_block_df, texts))

    def _postings(self, texts: DataFrame, fraction: float = 1) -> DataFrame:
        """Return one row per node and shingle in the lowest ``fraction`` of the hash range."""
        max_hash = int(fraction * 2**64) - 2**63 - 1

        def list_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                sets = [
                    shingles[shingles <= max_hash]
                    for shingles in shingle_sets(batch["text"], self.words)
                ]
                shingle_lists = list_array(list(map(len, sets)), np.concatenate(sets))
                yield batch.select(["node", "size"]).append_column(
                    "shingles", shingle_lists
                )

        shingles_df = texts.select("node", "size", "text").mapInArrow(
            list_shingles, "node long, size long, shingles array<long>"
        )
        return shingles_df.select("node", "size", explode("shingles").alias("shingle"))

    def _members(self, texts: DataFrame) -> DataFrame:
        """Return one row per ``cell`` and node, flagged as indexed or probe-only.

        The first shingle a similar pair shares must be followed by enough others to reach the
        required overlap. The smaller set needs a larger overlap fraction and is the one indexed.
        """
        postings = self._postings(texts)
        shared_shingles = (
            postings.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
        )
        frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
        remaining = col("remaining")
        index_fraction = 2 * self.threshold / (1 + self.threshold)
        prefixes = materialize(
            Lookup(shared_shingles, ["shingle"], counted="n")
            .join(postings)
            .withColumn("remaining", row_number().over(frequency_window).cast("long"))
            .where(_meets_size_fraction(remaining, self.threshold))
            .select(
                "shingle",
                "node",
                "size",
                _meets_size_fraction(remaining, index_fraction).alias("is_indexed"),
            ),
            self.scratch,
        )
        min_indexed_node = F.min(when(col("is_indexed"), col("node"))).alias("cell")
        cells = prefixes.groupBy("shingle").agg(
            min_indexed_node, F.count("*").alias("n")
        )
        return (
            Lookup(cells.where("n > 1"), ["shingle"], counted="n")
            .join(prefixes)
            .dropna(subset="cell")
            .groupBy("cell", "node", "size")
            .agg(F.max("is_indexed").alias("is_indexed"))
        )

    def _links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return only the edges needed to connect the matching components in each tile."""

        def link_tile(tile: pa.Table) -> pa.Table:
            sets = shingle_sets(tile["text"].combine_chunks(), self.words)
            tree = CountTree(
                sets, np.flatnonzero(tile["is_indexed"].to_numpy()), self.threshold
            )
            components = tile["kin"].to_numpy()
            block = tile["block"].to_numpy()
            is_single_block = tile["low_block"][0] == tile["high_block"][0]
            merged = components.copy()

            def should_compare(probe: int, candidates: np.ndarray) -> np.ndarray:
                belongs_to_tile = is_single_block | (block[candidates] != block[probe])
                return belongs_to_tile & (merged[candidates] != merged[probe])

            for probe in range(len(tile)):
                for match in tree.similar(probe, partial(should_compare, probe)):
                    low, high = sorted(merged[[probe, match]])
                    merged[merged == high] = low
            return pa.table({"id": components, "other": merged}).filter(
                components != merged
            )

        tiles = members.select(*TILE_KEY, "block", "node", "kin", "is_indexed").join(
            texts, "node"
        )
        return tiles.groupBy(*TILE_KEY).applyInArrow(link_tile, "id long, other long")


def _meets_size_fraction(count: Column, fraction: Fraction) -> Column:
    return count * fraction.denominator >= col("size") * fraction.numerator
