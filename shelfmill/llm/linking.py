"""Shared similarity join helpers: size-bounded comparison tiles and connected component merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmill.llm.rolling import indices
from shelfmill.operators.components import connected_components
from shelfmill.operators.joins import join_lookup

TILE_KEY = ("cell", "low_block", "high_block")


def assign_tiles(members: DataFrame, load: Column, capacity: int) -> DataFrame:
    """Assign the members of each ``cell`` to tiles, adding :data:`TILE_KEY` and ``block`` columns.

    Any two members of a cell are compared in exactly one tile, identified by their two blocks. A
    block's load is capped at roughly ``capacity``, so cells of any size are supported. Members with
    the same non-null ``kin`` are already in one component, and comparisons within a cell's largest
    component are skipped. A huge group of near duplicates thus has linear, not quadratic, cost.
    """
    component_loads = members.groupBy("cell", "kin").agg(F.sum(load).alias("load"))
    largest_component = F.max(when(col("kin").isNotNull(), struct("load", "kin")))
    inner_load = zeroifnull(largest_component["load"])
    outer_load = F.sum("load") - inner_load
    # Size the largest component's blocks to match those they are paired with, to balance tasks.
    inner_capacity = least(greatest(outer_load, lit(capacity / 16)), lit(capacity))
    block_counts = component_loads.groupBy("cell").agg(
        largest_component["kin"].alias("largest_kin"),
        ceil(inner_load / inner_capacity).alias("inner"),
        ceil(outer_load / capacity).alias("outer"),
    )
    joined = join_lookup(
        members, block_counts.where("inner > 1 OR outer != 1"), ["cell"], "left"
    )

    num_inner = zeroifnull("inner")
    num_outer = coalesce("outer", lit(1))
    is_inner = col("kin") == col("largest_kin")
    node_hash = xxhash64("node")
    block = when(is_inner, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    partner_blocks = indices(
        lit(0), when(is_inner, num_outer).otherwise(num_outer + num_inner)
    )
    return joined.withColumn("partner", explode(partner_blocks)).select(
        *members.columns,
        block.alias("block"),
        least(block, "partner").alias("low_block"),
        greatest(block, "partner").alias("high_block"),
    )


def merge_linked_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges`` (id, other), giving their rows the same ``kin``."""
    components = connected_components(edges).withColumnRenamed("id", "kin")
    joined = join_lookup(nodes, components, ["kin"], "left")
    return joined.withColumn("kin", coalesce("component", "kin")).drop("component")
