"""Connected components by randomised graph contraction.

In each iteration, every node picks a leader: the lowest-ranked of itself and its neighbours under
a newly seeded hash. Nodes with the same leader are merged. The graph shrinks by a constant factor
in expectation, so even a long path takes only O(log n) iterations (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from shelfmill.operators.joins import Lookup
from shelfmill.sources.workspace import checkpoint, checkpoint_iteration, scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edges ``(id, other)``.

    Returns one row per ``id`` that is linked to another node. Two ids have the same ``component``
    if and only if a path connects them.
    """
    symmetric_edges = array(
        struct(col("id").alias("node"), col("other").alias("neighbour")),
        struct(col("other").alias("node"), col("id").alias("neighbour")),
    )
    with scratch_folder(links.sparkSession) as scratch:
        edges = _clean_and_checkpoint_edges(
            links.select(inline(symmetric_edges)), scratch
        )
        assignments = edges.select(col("node").alias("id"), "node").limit(0)
        for seed in count():
            if edges.isEmpty():
                break
            min_rank = F.min(least(_rank("node", seed), _rank("neighbour", seed)))
            leaders = Lookup(
                edges.groupBy("node").agg(min_rank["id"].alias("leader")), ["node"]
            )
            if seed == 0:
                assignments = leaders.entries.selectExpr("node AS id", "leader AS node")
            else:
                assignments = _replace_with_leaders(assignments, leaders)
            # Edges are symmetric, so relabel one endpoint, swap the columns and relabel the other.
            swapped = _replace_with_leaders(edges, leaders).selectExpr(
                "neighbour AS node", "node AS neighbour"
            )
            edges = _clean_and_checkpoint_edges(
                _replace_with_leaders(swapped, leaders), scratch
            )
    return assignments.withColumnRenamed("node", "component")


def _rank(column: str, seed: int) -> Column:
    """Rank by seeded hash. Seed 0 ranks by id, merging each star into its lowest id at once."""
    node_hash = xxhash64(lit(seed), column) if seed else lit(0)
    return struct(node_hash.alias("hash"), col(column).alias("id"))


def _replace_with_leaders(df: DataFrame, leaders: Lookup) -> DataFrame:
    """Replace ``node`` with its leader. Checkpoint shuffle joins; broadcast joins can chain."""
    joined = leaders.join(df, "left")
    relabelled = joined.withColumn("node", coalesce("leader", "node")).drop("leader")
    return relabelled if leaders.is_small else checkpoint(relabelled)


def _clean_and_checkpoint_edges(edges: DataFrame, folder: str) -> DataFrame:
    return checkpoint_iteration(
        edges.where(col("node") != col("neighbour")).distinct(), folder
    )
