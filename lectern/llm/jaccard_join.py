"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into one node.
2. Candidate nodes are routed to a common anchor, as described in :mod:`lectern.llm.jaccard_routing`.
3. Each anchor's nodes are joined using a prefix tree, in tiles of bounded size. Instead of emitting every pair, a tile
   outputs each node's link count and one edge per node for computing connected components.

In a very large group of near-duplicates, texts that provably form a clique are counted without pairwise comparison.
When only components are needed, pairwise comparison is also skipped for texts linked to the group's most central text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm import prefix_tree, tokens
from lectern.llm.columns import (
    FINGERPRINT_COLUMNS,
    document_key,
    fingerprint,
    alias_columns,
    text_or_empty,
)
from lectern.llm.components import (
    connected_components,
    duplicate_group_node,
    local_roots,
)
from lectern.llm.jaccard_routing import Similarity, assign_anchors
from lectern.llm.joining import join_lookup, prefilter_by_key
from lectern.llm.tiles import TILE_KEYS, clique_links, deal_to_tiles
from lectern.operators.joins import salted_join, unique_column_name
from lectern.operators.ranking import first_per_group, top_n_per_group
from lectern.session import materialize, scratch_scope, ship_package

# Number of texts sampled per hot anchor. Its centroid is the set of shingles found in a majority of them.
_CENTRE_TEXTS = 15


def _with_cliques(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Assign a ``clique`` to texts close enough to their hot anchor's centroid that every pair must be similar.

    An anchor is hot if it has more nodes than fit in a block. If two texts together lack ``d`` of the centroid's ``n``
    shingles and add ``a``, their intersection is at least ``n - d`` and their union at most ``n + a``. Each text may
    use half of the resulting distance budget.

    If ``count_links`` is false, members only need to be connected, so all texts similar to the most central one qualify.
    """

    def compute_centroid(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(similarity.sets(sample["text"].combine_chunks())),
            return_counts=True,
        )
        centroid = shingles[2 * counts > len(sample)].view(np.int64)
        return pa.table(
            {
                "clique": sample["clique"][:1],
                "centre": pa.array([centroid], pa.list_(pa.int64())),
            }
        )

    @F.arrow_udf("long")
    def distance_udf(batch: pa.Array, centroids: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for bounds in tokens.chunk_bounds(batch)
            for shingles in similarity.sets(batch.slice(*bounds))
        )
        overlaps = [
            (len(shingles), np.isin(shingles.view(np.int64), centroid.values).sum())
            for shingles, centroid in zip(shingle_sets, centroids)
        ]
        (size, overlap), centroid_size = np.array(
            overlaps
        ).T, centroids.value_lengths().to_numpy().astype(np.int64)
        return pa.array(
            100 * (centroid_size - overlap) + similarity.percent * (size - overlap)
        )

    def compute_distances(sample_texts: DataFrame) -> DataFrame:
        centroids = materialize(
            sample_texts.groupBy("clique").applyInArrow(
                compute_centroid, "clique long, centre array<long>"
            )
        )
        budget = (100 - similarity.percent) * F.size("centre").cast("long")
        joined = salted_join(candidates, centroids, ["clique"])
        return joined.select(
            *candidates.columns,
            distance_udf("text", "centre").alias("cost"),
            budget.alias("allowed"),
        )

    members = nodes.select(*FINGERPRINT_COLUMNS, F.explode("anchors").alias("clique"))
    hot_anchors = materialize(
        members.groupBy("clique")
        .count()
        .filter(F.col("count") > similarity.block_documents)
    )
    if hot_anchors.isEmpty():
        return nodes.withColumn("clique", F.lit(None).cast("long"))
    hottest_anchor = F.max(F.struct("count", "clique"))["clique"].alias("clique")
    candidates = (
        salted_join(members, hot_anchors, ["clique"], "inner")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(hottest_anchor)
    )
    candidates = materialize(candidates.join(texts, FINGERPRINT_COLUMNS))
    distances = compute_distances(
        top_n_per_group(
            candidates, ["clique"], FINGERPRINT_COLUMNS, _CENTRE_TEXTS, "place"
        )
    )
    if count_links:
        clique_members = distances.filter(2 * F.col("cost") <= F.col("allowed"))
    else:
        most_central = first_per_group(
            distances, ["clique"], ["cost", *FINGERPRINT_COLUMNS]
        )
        clique_members = compute_distances(most_central).filter(
            F.col("cost") <= F.col("allowed")
        )
    return materialize(
        nodes.join(
            clique_members.select(*FINGERPRINT_COLUMNS, "clique"),
            FINGERPRINT_COLUMNS,
            "left",
        )
    )


def _counted_elsewhere(tile: pa.Table) -> np.ndarray:
    """Return a mask of the tile's pairs that share a clique or a smaller anchor and are counted there instead."""
    current_anchor = tile["group"][0].as_py()
    indices_by_key = defaultdict(list)
    for index, (anchors, clique) in enumerate(
        zip(tile["anchors"].to_pylist(), tile["clique"].to_pylist())
    ):
        for anchor in anchors:
            if anchor < current_anchor:
                indices_by_key["anchor", anchor].append(index)
        if clique is not None:
            indices_by_key["clique", clique].append(index)
    mask = np.zeros((len(tile), len(tile)), bool)
    for indices in indices_by_key.values():
        mask[np.ix_(indices, indices)] = True
    return mask


def _find_links(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each linked ``node`` with its local ``root`` and linked row count (``links``), per tile and clique."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        shingle_sets = similarity.sets(tile["text"].combine_chunks())
        if tile["low_block"][0] == tile["high_block"][0]:
            left, right = np.nonzero(
                prefix_tree.find_similar_sets(shingle_sets, None, similarity.percent)
            )
        else:
            split = np.count_nonzero(
                tile["block"].to_numpy() == tile["low_block"].to_numpy()
            )
            left, right = np.nonzero(
                prefix_tree.find_similar_sets(
                    shingle_sets[:split], shingle_sets[split:], similarity.percent
                )
            )
            right += split
        is_new = ~_counted_elsewhere(tile)[left, right]
        left = left[is_new]
        right = right[is_new]
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = tile["node"].take(local_roots(len(tile), left, right))
        return pa.table(
            {"node": tile["node"], "root": roots, "links": link_counts.astype(np.int64)}
        ).filter(link_counts > 0)

    members = nodes.withColumn("group", F.explode("anchors"))
    block_fraction = F.greatest(
        F.col("size") / similarity.block_shingles, F.lit(1 / similarity.block_documents)
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    return (
        deal_to_tiles(members, F.least(block_fraction, F.lit(1.0)))
        .join(texts, FINGERPRINT_COLUMNS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(join_tile, f"node {node_type}, root {node_type}, links long")
        .unionByName(clique_links(nodes))
    )


def _cluster_texts(
    documents: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return the fingerprint, ``node``, ``n_shingles``, ``component`` and ``n_links`` of each distinct non-blank text.

    ``n_links`` is null if ``count_links`` is false.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        *alias_columns(fingerprint(text_or_empty())), text_or_empty().alias("text")
    )
    by_text = documents.select(*alias_columns(document_key())).groupBy(
        *FINGERPRINT_COLUMNS
    )
    duplicate_groups = by_text.agg(
        duplicate_group_node("doc_id"), F.count("*").alias("copies")
    )
    with scratch_scope() as keep_result:
        nodes = materialize(
            assign_anchors(texts, similarity).join(
                duplicate_groups, FINGERPRINT_COLUMNS
            )
        )
        candidates = nodes.filter(F.size("anchors") > 0).select(*FINGERPRINT_COLUMNS)
        prefiltered = prefilter_by_key(
            texts, F.col("hash"), candidates.select("hash")
        ).dropDuplicates(FINGERPRINT_COLUMNS)
        texts = materialize(
            prefiltered.join(candidates, FINGERPRINT_COLUMNS, "left_semi")
        )
        links = materialize(
            _find_links(
                _with_cliques(nodes, texts, similarity, count_links), texts, similarity
            )
        )
        components = connected_components(
            links.select(F.col("node").alias("a"), F.col("root").alias("b"))
        )
        return keep_result(
            nodes.join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(components, "node", "left")
            .select(
                *FINGERPRINT_COLUMNS,
                "node",
                F.col("size").cast("long").alias("n_shingles"),
                F.coalesce("component", "node").alias("component"),
                F.when(
                    F.lit(count_links),
                    F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
                ).alias("n_links"),
            )
        )


def link_similar(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster similar documents, adding ``n_shingles``, ``component_id`` and ``n_links`` columns.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes. A text with
    fewer words than the shingle width has one shingle. A blank text has none and never matches, even its duplicates.

    ``n_links`` counts the other rows that meet the similarity threshold, including duplicate rows. ``component_id`` is
    the smallest id in the connected component, and is null only if all its ids are. Links depend on text, never on ids.
    """
    clusters = _cluster_texts(documents, similarity, count_links=True)
    lookup_df = clusters.select(
        *FINGERPRINT_COLUMNS,
        "n_shingles",
        F.col("component.first_id").alias("component_id"),
        "n_links",
    )
    defaults = {
        "n_shingles": F.lit(0),
        "component_id": F.col("doc_id"),
        "n_links": F.lit(0),
    }
    joined = join_lookup(
        documents, fingerprint(text_or_empty()), lookup_df, hot_keys=True
    )
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with the smallest id, per :func:`link_similar` component. All rows with blank text are kept."""
    is_canonical_col = unique_column_name("leads", documents)
    copy_index_col = unique_column_name("copy", documents)
    canonical_keys = (
        _cluster_texts(documents, similarity, count_links=False)
        .filter(F.col("node") == F.col("component"))
        .select(
            F.col("node.first_id").alias("doc_id"),
            *FINGERPRINT_COLUMNS,
            F.lit(True).alias(is_canonical_col),
        )
    )
    flagged = join_lookup(
        documents, document_key(), canonical_keys, number_copies=copy_index_col
    )
    return flagged.filter(
        (F.col(is_canonical_col) & (F.col(copy_index_col) == 0))
        | ~text_or_empty().rlike(r"\S")
    ).drop(is_canonical_col, copy_index_col)
