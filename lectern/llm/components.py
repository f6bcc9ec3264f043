"""Connected components over a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.columns import FINGERPRINT_COLUMNS
from lectern.session import IterationCheckpoint


def duplicate_group_node(id_column: str) -> Column:
    """Aggregate the rows that share a fingerprint into one graph node. Nodes sort by ``first_id``, nulls last."""
    first_id = F.min(id_column)
    return F.struct(
        first_id.isNull().alias("nameless"),
        first_id.alias("first_id"),
        *FINGERPRINT_COLUMNS,
    ).alias("node")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    Nodes may be of any orderable type and must not be null. In each iteration, every node takes its smallest neighbour
    as its parent. The edge to the parent is redirected to the grandparent (pointer jumping), and other edges to the
    parents of their endpoints. This halves long chains without increasing the edge count, and converges when every
    component is a star. Parents are computed with partial aggregation, and the joins are structured so that adaptive
    query execution can split the skewed partitions of high-degree nodes.
    """
    high, low = F.col("high"), F.col("low")
    edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).filter(high != low)
    edge_checkpoint = IterationCheckpoint()
    node_checkpoint = IterationCheckpoint()
    while True:
        edges = edge_checkpoint.replace(edges.distinct())
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), low)
        is_high_endpoint = F.col("node") != low
        nodes = node_checkpoint.replace(
            endpoints.groupBy("node").agg(
                F.min(low).alias("parent"),
                (F.bool_or(is_high_endpoint) & (F.count("*") > 1)).alias("unsettled"),
            )
        )
        if nodes.filter("unsettled").isEmpty():
            return nodes.select("node", F.col("parent").alias("component"))
        high_parents, low_parents = (
            nodes.select(
                F.col("node").alias(side), F.col("parent").alias(f"above_{side}")
            )
            for side in ("high", "low")
        )
        source = F.when(F.col("above_high") == low, high).otherwise(F.col("above_high"))
        edges = (
            edges.join(high_parents, "high")
            .join(low_parents, "low")
            .select(
                F.greatest(source, "above_low").alias("high"),
                F.least(source, "above_low").alias("low"),
            )
            .filter(high != low)
        )


def local_roots(num_rows: int, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the smallest row index reachable from each row over the edges found within one task.

    This lets a task emit one edge per row, pointing to its root, instead of every pair it found.
    """
    roots = np.arange(num_rows)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots
