"""Partition the pairwise comparisons within a large group into tiles that each fit in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import salted_join
from lectern.session import materialize

TILE_KEYS = ["group", "low_block", "high_block"]


def deal_to_tiles(members: DataFrame, load: Column) -> DataFrame:
    """Replicate ``members`` (``group``, ``node``, ``clique``) into tiles keyed by ``TILE_KEYS``, skipping singleton groups.

    Each group is hash-partitioned into blocks with a total ``load`` of about 1, and a ``block`` column is added. Each
    pair of members is compared in exactly one tile: the one pairing their two blocks, or the diagonal tile if they
    share a block. Pairs within the group's largest clique are already known to be linked and are never compared. The
    cost of a group is therefore its size times the number of blocks outside that clique.
    """
    non_clique_blocks = F.col("_open_blocks")
    clique_blocks = F.col("_clique_blocks")
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("count", "load", "clique"))
    )
    non_clique_load = F.sum("load") - F.zeroifnull(largest_clique["load"])
    group_sizes = (
        members.groupBy("group", "clique")
        .agg(
            F.count("*").alias("count"),
            F.sum(load.cast("decimal(20, 18)")).alias("load"),
        )
        .groupBy("group")
        .agg(
            F.ceil(non_clique_load).cast("long").alias("_open_blocks"),
            F.ceil(F.zeroifnull(largest_clique["load"]))
            .cast("long")
            .alias("_clique_blocks"),
            largest_clique["clique"].alias("_largest"),
            F.sum("count").alias("_members"),
        )
        .filter((F.col("_members") > 1) & (non_clique_blocks > 0))
    )
    node_hash = F.xxhash64("node")
    in_largest_clique = F.col("clique") == F.col("_largest")
    block = F.when(
        in_largest_clique, non_clique_blocks + F.pmod(node_hash, clique_blocks)
    ).otherwise(F.pmod(node_hash, non_clique_blocks))
    tile_count = F.when(in_largest_clique, non_clique_blocks).otherwise(
        non_clique_blocks + clique_blocks
    )
    return (
        salted_join(members, materialize(group_sizes), ["group"], "inner")
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("_other"),
        )
        .withColumns(
            {
                "low_block": F.least("block", "_other"),
                "high_block": F.greatest("block", "_other"),
            }
        )
        .drop("_other")
    )


def clique_links(nodes: DataFrame) -> DataFrame:
    """Return each clique member with the minimum ``node`` as ``root`` and the others' total ``copies`` as ``links``."""
    members = nodes.dropna(subset="clique").select("clique", "node", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    joined = salted_join(members, materialize(cliques), ["clique"], "inner")
    return joined.select(
        "node", "root", (F.col("rows") - F.col("copies")).alias("links")
    )
