"""Near-duplicate vector detection using a random-projection forest.

Identical vectors are deduplicated into one weighted node. Nodes within each leaf are compared by
exact cosine similarity. Instead of emitting all pairs, a task emits each node's link count and one
edge to its component. A pair that shares several leaves is counted only in the first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmill.llm.batches import list_array, slice_batch
from shelfmill.llm.forest import NO_CLIQUE, Forest, fit_forest, unit_rows
from shelfmill.llm.linking import TILE_KEY, assign_tiles, merge_linked_components
from shelfmill.llm.shipping import broadcast_model
from shelfmill.llm.staging import materialize
from shelfmill.operators.grouping import union_all
from shelfmill.operators.joins import Lookup, join_lookup
from shelfmill.sources.workspace import scratch_folder

_ROUTING_BATCH_ROWS = 2048
# Process leaves in multiple passes so that disk usage doesn't grow with the forest size.
_COPIES_PER_PASS = 4


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.998,
    leaf_size: int = 512,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each ``(vec_id, embedding)`` row.

    Two rows are linked only if their double-precision cosine similarity is at least ``threshold``.
    The forest is fitted on up to ``sample_size`` vectors, with enough trees to reach ``recall``
    for pairs exactly at the threshold, and is then applied to all vectors.
    ``n_links`` counts the other directly linked rows. ``component_id`` is the minimum ID in the
    row's connected component, and ``kept`` is true if that is the row's own ID.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked. Shorter vectors are zero-padded. Duplicate rows are linked to each other.
    Rows with a null ID take part in matching but are never kept.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("The threshold and the recall must be above 0 and at most 1")
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    digest = struct(
        *[xxhash64(lit(salt), embedding).alias(salt) for salt in ("low", "high")]
    )
    hashed_df = vectors.select(
        "vec_id", embedding, when(is_valid, digest).alias("digest")
    )
    distinct_df = (
        hashed_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            first(embedding).alias("embedding"),
            count("*").alias("weight"),
            F.min("vec_id").alias("first"),
        )
    )
    with scratch_folder(vectors.sparkSession) as scratch_dir:
        nodes = materialize(
            distinct_df.withColumn("node", monotonically_increasing_id()), scratch_dir
        )
        forest = _sample_and_fit_forest(
            nodes, threshold, recall, leaf_size, sample_size, seed
        )
        routed_df = materialize(_route_to_leaves(nodes, forest), scratch_dir)
        tile_links = _compare_within_tiles(
            routed_df, threshold, 2 * leaf_size, scratch_dir
        )
        summary = Lookup(_aggregate_links(routed_df, tile_links), ["digest"])

    component_id = coalesce("component_id", "vec_id")
    return summary.join(hashed_df.drop("embedding"), "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _sample_and_fit_forest(
    nodes: DataFrame,
    threshold: float,
    recall: float,
    leaf_size: int,
    sample_size: int,
    seed: int,
) -> Forest:
    num_nodes, dim = nodes.agg(count("*"), F.max(size("embedding"))).first()
    bucket = pmod(xxhash64(lit(seed), "digest"), lit(max(num_nodes, 1)))
    # Pre-filter to keep each task's top-N output small, regardless of the number of tasks.
    sample_df = (
        nodes.where(bucket < 2 * sample_size + 32)
        .orderBy(bucket, "digest")
        .limit(sample_size)
    )
    embeddings = sample_df.select("embedding").toArrow()[0].combine_chunks()
    sample = _to_unit_vectors(embeddings, dim) if num_nodes else np.ones((1, 1))
    depth = math.ceil(math.log2(max(num_nodes / leaf_size, 1)))
    return fit_forest(sample, depth, threshold, recall, seed)


def _route_to_leaves(nodes: DataFrame, forest: Forest) -> DataFrame:
    """Add each node's ``leaves`` and ``clique`` (a negative ID, or null if it has none)."""
    broadcast_forest = broadcast_model(nodes.sparkSession, forest)

    @arrow_udf("leaves array<long>, clique long")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_forest.value
        for batch in batches:
            for chunk in slice_batch(
                batch, np.ones(len(batch), int), _ROUTING_BATCH_ROWS
            ):
                unit_vectors = _to_unit_vectors(chunk, model.directions.shape[1])
                (rows, leaves), cliques = model.leaves(unit_vectors), model.cliques(
                    unit_vectors
                )
                clique_ids = pa.array(-1 - cliques, mask=cliques == NO_CLIQUE)
                leaf_lists = list_array(np.bincount(rows), leaves)
                yield pa.StructArray.from_arrays(
                    [leaf_lists, clique_ids], ["leaves", "clique"]
                )

    return nodes.withColumn("route", route("embedding")).select(
        *nodes.columns, "route.*"
    )


def _compare_within_tiles(
    routed_df: DataFrame, threshold: float, capacity: int, scratch_dir: str
) -> DataFrame:
    """Return the weighted link count and local component root of each linked node per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        src, dst = _links(tile, threshold)
        node_ids = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, src, weights[dst])
        np.add.at(link_counts, dst, weights[src])
        roots = node_ids[_local_roots(len(tile), src, dst)]
        return pa.table({"node": node_ids, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    cell = explode("leaves").alias("cell")
    component = col("clique").alias("kin")
    members = routed_df.select(cell, component, "node", "weight", "leaves", "embedding")
    tiles = assign_tiles(members, lit(1), capacity)
    results = []
    avg_leaves = routed_df.agg(avg(size("leaves"))).first()[0] or 1
    num_passes = math.ceil(avg_leaves / _COPIES_PER_PASS)
    for pass_idx in range(num_passes):
        grouped = tiles.where(
            pmod(xxhash64("cell"), lit(num_passes)) == pass_idx
        ).groupBy(*TILE_KEY)
        results.append(
            materialize(
                grouped.applyInArrow(compare_tile, "node long, links long, root long"),
                scratch_dir,
            )
        )
    return union_all(*results)


def _aggregate_links(routed_df: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` per digest, adding cliques as virtual nodes."""
    clique_members = routed_df.where(col("clique").isNotNull())
    edges = tile_links.selectExpr("node AS id", "root AS other")
    edges = edges.union(clique_members.select("node", "clique"))
    cliques = clique_members.groupBy("clique").agg(
        F.sum("weight").alias("clique_weight")
    )
    nodes = routed_df.select(
        "digest", "node", "weight", "first", "clique", col("node").alias("kin")
    )
    nodes = join_lookup(
        merge_linked_components(nodes, edges), cliques, ["clique"], "left"
    )
    components = nodes.groupBy("kin").agg(F.min("first").alias("component_id"))
    nodes = join_lookup(nodes, components, ["kin"])
    counts_df = nodes.join(
        tile_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = zeroifnull("links") + coalesce("clique_weight", "weight") - 1
    return counts_df.select("digest", n_links.alias("n_links"), "component_id").where(
        "n_links > 0"
    )


def _to_unit_vectors(embeddings: pa.ListArray, dim: int | None = None) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), dim or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return unit_rows(matrix)


def _links(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return linked row pairs not already counted by a clique, an earlier leaf or another tile."""
    unit_vectors = _to_unit_vectors(tile["embedding"].combine_chunks())
    src, dst = np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1))
    block = tile["block"].to_numpy()
    clique = tile["kin"].fill_null(0).to_numpy()
    belongs_to_tile = (clique[src] != clique[dst]) | (clique[src] == 0)
    if tile["low_block"][0] != tile["high_block"][0]:
        belongs_to_tile &= block[src] != block[dst]
    src = src[belongs_to_tile]
    dst = dst[belongs_to_tile]

    leaves = tile["leaves"].combine_chunks()
    rows = np.repeat(np.arange(len(tile)), leaves.value_lengths())
    leaf_ids = leaves.flatten().to_numpy()
    is_linked = np.bincount(np.concatenate([src, dst]), minlength=len(tile)) > 0
    earlier_mask = (leaf_ids < tile["cell"][0].as_py()) & is_linked[rows]
    earlier_leaves, col_idx = np.unique(leaf_ids[earlier_mask], return_inverse=True)
    row_idx = np.cumsum(is_linked) - 1
    membership = np.zeros((is_linked.sum(), len(earlier_leaves)), np.float32)
    membership[row_idx[rows[earlier_mask]], col_idx] = 1
    is_new = (membership @ membership.T)[row_idx[src], row_idx[dst]] == 0
    return src[is_new], dst[is_new]


def _local_roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    roots = np.arange(num_rows)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
