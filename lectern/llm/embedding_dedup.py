"""Detect near-duplicate embeddings with random-projection locality-sensitive hashing (LSH).

Each pass sorts the vectors by a signature of projection sign bits, which places similar vectors close together, and
checks cosine similarity within a sliding window. This connects most near-duplicates, but in dense regions they can be
arbitrarily far apart in sort order. Each LSH bucket (vectors that share a band of sign bits) is therefore searched in
full, regardless of size, for links between components that are still separate. Finally, the links within each
component are counted exactly.

Only sign bits are sorted and searched. A full vector is shuffled only if its sketch is close to that of another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.columns import FINGERPRINT_COLUMNS, alias_columns
from lectern.llm.components import (
    connected_components,
    duplicate_group_node,
    local_roots,
)
from lectern.llm.joining import join_lookup
from lectern.llm.tiles import TILE_KEYS, clique_links, deal_to_tiles
from lectern.operators.joins import salted_join
from lectern.operators.ranking import with_global_rank
from lectern.session import materialize, scratch_scope, ship_package

_SIGNATURE_BITS = 64
# Number of per-pass signatures that make up a vector's sketch.
_SKETCH_PASSES = 4
# Probability that a pair at the threshold is missed because the Hamming distance between its sketches is too large.
_SKETCH_MISS_PROBABILITY = 1e-9
# Probability that a pair at the threshold shares no LSH bucket.
_BAND_MISS_PROBABILITY = 1e-9


@dataclass(frozen=True)
class ProjectionSearch:
    """Search settings for linking vectors with a cosine similarity of at least ``threshold``.

    Each of the ``passes`` compares a vector with the next ``window`` vectors; these two settings only affect cost.
    Regardless of dataset size or density, a pair at the threshold is missed with probability at most 2e-9, and more
    similar pairs less often. Each task holds about two blocks.
    """

    threshold: float = 0.98
    passes: int = 12
    window: int = 64
    block_vectors: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.passes > 0
            and 0 < self.window <= self.block_vectors
        ):
            raise ValueError(
                "Give a threshold above 0 and up to 1, a pass or more, and a window that fits a block."
            )

    @property
    def sketch_distance(self) -> int:
        """The Hamming distance cutoff for sketches of linked vectors. Each bit differs with probability angle / pi."""
        num_bits = min(self.passes, _SKETCH_PASSES) * _SIGNATURE_BITS
        p_flip = math.acos(self.threshold) / math.pi
        pmf = (
            math.comb(num_bits, k) * p_flip**k * (1 - p_flip) ** (num_bits - k)
            for k in range(num_bits + 1)
        )
        return next(
            k
            for k, cdf in enumerate(accumulate(pmf))
            if cdf >= 1 - _SKETCH_MISS_PROBABILITY
        )

    @property
    def bandings(self) -> dict[int, int]:
        """The number of bands needed for linked vectors to share a bucket, keyed by band width in bits.

        Widths that need more bands than the signatures hold are omitted. A zero-width band matches all vectors, so a
        banding exists for any threshold and number of passes.
        """
        p_match = 1 - math.acos(self.threshold) / math.pi
        bands_by_width = {0: 1}
        for width in range(1, _SIGNATURE_BITS // 2 + 1):
            band_counts = range(1, self.passes * (_SIGNATURE_BITS // width) + 1)
            if valid_counts := [
                n
                for n in band_counts
                if (1 - p_match**width) ** n <= _BAND_MISS_PROBABILITY
            ]:
                bands_by_width[width] = valid_counts[0]
        return bands_by_width


def _normalize_rows(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision."""
    rows = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _vector_key() -> dict[str, Column]:
    """Return the fingerprint of the label and embedding; null if the label is null or the embedding is invalid."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return {
        name: F.when(is_valid, F.xxhash64(F.lit(name), "label", "embedding"))
        for name in FINGERPRINT_COLUMNS
    }


def _distinct_vectors(embeddings: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Deduplicate to one ``node`` per valid label and vector, with its ``copies`` count and per-pass ``signatures``."""

    @F.arrow_udf("array<long>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        packed = np.zeros((len(vectors), search.passes), np.int64)
        for dimension in np.unique(dimensions):
            planes = np.random.default_rng(search.seed).standard_normal(
                (dimension, search.passes * _SIGNATURE_BITS)
            )
            signs = (
                _normalize_rows(vectors.filter(dimensions == dimension)) @ planes > 0
            )
            packed[dimensions == dimension] = np.packbits(signs, axis=1).view(">i8")
        return pa.array(list(packed), pa.list_(pa.int64()))

    return (
        embeddings.select("vec_id", "label", "embedding", *alias_columns(_vector_key()))
        .dropna(subset="hash")
        .groupBy(*FINGERPRINT_COLUMNS, "label")
        .agg(
            duplicate_group_node("vec_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .select(
            "node",
            "copies",
            "label",
            "embedding",
            compute_signatures("embedding").alias("signatures"),
        )
    )


def _promising(ranked: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Filter out rows with no similar ``sketch`` within one window of their ``rank``, without a shuffle.

    A row is kept if any of those neighbours is outside its batch, so no candidates are lost at batch boundaries.
    """
    window = search.window
    max_distance = search.sketch_distance

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by("rank")
            ranks = batch["rank"].to_numpy()
            sketches = np.ascontiguousarray(
                batch["sketch"].flatten().to_numpy().reshape(len(batch), -1).T,
                np.uint64,
            )
            is_candidate = np.ones(len(batch), bool)
            is_candidate[window:-window] = (
                ranks[2 * window :] - ranks[: -2 * window] > 2 * window
            )
            for offset in range(1, window + 1):
                is_similar = (
                    np.bitwise_count(sketches[:, offset:] ^ sketches[:, :-offset]).sum(
                        axis=0
                    )
                    <= max_distance
                )
                is_candidate[offset:] |= is_similar
                is_candidate[:-offset] |= is_similar
            yield batch.drop_columns("sketch").filter(is_candidate)

    return ranked.mapInArrow(filter_candidates, ranked.drop("sketch").schema)


def _find_window_links(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as the verified pairs from all sliding-window passes.

    The sorted vectors are split into blocks that overlap by one window, so no pair is lost at a block boundary.
    """

    def compare_neighbours(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        normed = _normalize_rows(block["embedding"].combine_chunks())
        window = search.window
        pairs = []
        for start in range(0, len(normed), window):
            is_similar = (
                normed[start : start + window] @ normed[start : start + 2 * window].T
                >= search.threshold
            )
            pairs.append(np.argwhere(np.tril(np.triu(is_similar, 1), window)) + start)
        (sources, targets), ranks = np.concatenate(pairs).T, block["rank"].to_numpy()
        in_window = ranks[targets] - ranks[sources] <= window
        roots = local_roots(len(normed), sources[in_window], targets[in_window])
        return pa.table({"a": block["node"], "b": block["node"].take(roots)}).filter(
            roots != np.arange(len(normed))
        )

    group_keys = ["pass", "label", "dimension"]
    entries = vectors.select(
        "node",
        "label",
        F.size("embedding").alias("dimension"),
        F.slice("signatures", 1, _SKETCH_PASSES).alias("sketch"),
        F.posexplode("signatures").alias("pass", "signature"),
    )
    block_bounds = (
        F.floor((F.col("rank") - offset) / search.block_vectors)
        for offset in (search.window, 0)
    )
    node_type = vectors.schema["node"].dataType.simpleString()
    return (
        _promising(
            with_global_rank(entries, [*group_keys, "signature", "node"], "rank").drop(
                "signature"
            ),
            search,
        )
        .join(vectors.select("node", "embedding"), "node")
        .select(
            *group_keys,
            "rank",
            "node",
            "embedding",
            F.explode(F.sequence(*block_bounds)).alias("block"),
        )
        .groupBy(*group_keys, "block")
        .applyInArrow(compare_neighbours, f"a {node_type}, b {node_type}")
    )


def _assign_lsh_buckets(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return one row per ``node`` and band, with its ``clique``, ``sketch`` and LSH bucket (``group``).

    Wider bands give smaller buckets but require more bands. Each label and dimension uses the banding that minimises
    row replication.
    """
    num_blocks = F.col("count") / search.block_vectors
    bandings = (
        F.struct(
            *alias_columns(
                {
                    "cost": n * F.ceil(num_blocks / 2**width),
                    "width": F.lit(width),
                    "bands": F.lit(n),
                }
            )
        )
        for width, n in search.bandings.items()
    )
    keys = ["label", "dimension"]
    nodes = vectors.withColumn("dimension", F.size("embedding")).drop("embedding")
    best_bandings = (
        nodes.groupBy(*keys)
        .count()
        .select(*keys, F.array_min(F.array(*bandings)).alias("banding"))
    )
    band = F.col("band")
    width = F.col("banding.width")
    signature = F.col("signatures")[band % search.passes]
    bit_offset = (band / search.passes).cast("int") * width
    signs = F.pmod(
        F.call_function("shiftright", signature, bit_offset),
        F.pow(F.lit(2), width).cast("long"),
    )
    return (
        materialize(salted_join(nodes, materialize(best_bandings), keys, "inner"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.col("banding.bands") - 1)))
        .withColumn("group", F.struct(*keys, "band", signs.alias("signs")))
        .select(
            "group",
            "node",
            "clique",
            F.slice("signatures", 1, _SKETCH_PASSES).alias("sketch"),
        )
    )


def _tile_block_indices(tile: pa.Table) -> Iterator[np.ndarray]:
    """Return the row indices of a tile's low block and of its high block."""
    blocks = tile["block"].to_numpy()
    return (
        np.flatnonzero(blocks == tile[side].to_numpy())
        for side in ("low_block", "high_block")
    )


def _find_bucket_links(
    vectors: DataFrame, components: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting near-duplicates that share an LSH bucket but not yet a component.

    Buckets are split into tiles of sketches. An embedding is joined in only where its sketch is close to one from
    another component.
    """
    max_distance = search.sketch_distance

    def filter_candidates(tile: pa.Table) -> pa.Table:
        low, high = _tile_block_indices(tile)
        sketches = (
            tile["sketch"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(tile), -1)
            .T
        )
        distances = np.zeros((len(low), len(high)), np.uint16)
        for signatures in sketches:
            distances += np.bitwise_count(signatures[low, None] ^ signatures[high])
        component_keys = (
            tile["component"].combine_chunks().field(name).to_numpy()
            for name in FINGERPRINT_COLUMNS
        )
        matches = (distances <= max_distance) & np.any(
            [key[low, None] != key[high] for key in component_keys], axis=0
        )
        is_candidate = np.zeros(len(tile), bool)
        is_candidate[low], is_candidate[high] = matches.any(axis=1), matches.any(axis=0)
        return tile.drop_columns(["sketch", "component"]).filter(is_candidate)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        normed, (low, high) = _normalize_rows(
            tile["embedding"].combine_chunks()
        ), _tile_block_indices(tile)
        sources, targets = np.nonzero(normed[low] @ normed[high].T >= search.threshold)
        roots = local_roots(len(normed), low[sources], high[targets])
        return pa.table({"a": tile["node"], "b": tile["node"].take(roots)}).filter(
            roots != np.arange(len(normed))
        )

    clustered = vectors.join(
        components.withColumnRenamed("component", "clique"), "node", "left"
    )
    tiles = (
        deal_to_tiles(
            _assign_lsh_buckets(clustered, search), F.lit(1 / search.block_vectors)
        )
        .withColumn("component", F.coalesce("clique", "node"))
        .drop("clique")
    )
    node_type = vectors.schema["node"].dataType.simpleString()
    return (
        tiles.groupBy(*TILE_KEYS)
        .applyInArrow(filter_candidates, tiles.drop("sketch", "component").schema)
        .join(vectors.select("node", "embedding"), "node")
        .groupBy(*TILE_KEYS)
        .applyInArrow(find_tile_links, f"a {node_type}, b {node_type}")
    )


def _find_components(vectors: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one link."""
    window_components = connected_components(_find_window_links(vectors, search))
    window_links = window_components.select(
        F.col("node").alias("a"), F.col("component").alias("b")
    )
    return connected_components(
        window_links.unionByName(_find_bucket_links(vectors, window_components, search))
    )


def _dot(first: str, second: str) -> Column:
    products = F.zip_with(first, second, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _with_cliques(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Assign a ``clique`` to vectors within half the threshold angle of their component's centroid.

    Any two such vectors are guaranteed to be linked.
    """
    centroids = (
        members.select("group", F.posexplode("embedding").alias("axis", "part"))
        .groupBy("group", "axis")
        .agg(F.avg("part").alias("part"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "part")))["part"].alias(
                "centre"
            )
        )
    )
    norm_product = F.sqrt(_dot("embedding", "embedding") * _dot("centre", "centre"))
    cosine = F.try_divide(_dot("embedding", "centre"), norm_product)
    epsilon = 1e-9
    in_clique = cosine.between(
        math.sqrt((1 + search.threshold) / 2) + epsilon, 1 + epsilon
    )
    with_centroids = salted_join(members, materialize(centroids), ["group"], "inner")
    return with_centroids.withColumn("clique", F.when(in_clique, F.col("group"))).drop(
        "centre"
    )


def _count_links(members: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Count the ``links`` from each ``node`` to rows with a different vector, without materializing the pairs."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        normed, (low, high) = _normalize_rows(
            tile["embedding"].combine_chunks()
        ), _tile_block_indices(tile)
        adjacency = (normed[low] @ normed[high].T >= search.threshold) & (
            low[:, None] != high
        )
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[low], link_counts[high] = (
            adjacency @ copies[high],
            copies[low] @ adjacency,
        )
        return pa.table({"node": tile["node"], "links": link_counts})

    counts = (
        deal_to_tiles(members, F.lit(1 / search.block_vectors))
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            count_tile_links,
            f"node {members.schema['node'].dataType.simpleString()}, links long",
        )
    )
    return (
        counts.unionByName(clique_links(members).drop("root"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def link_near_vectors(
    embeddings: DataFrame, search: ProjectionSearch = ProjectionSearch()
) -> DataFrame:
    """Add ``n_links`` (number of directly linked rows), ``component_id`` (smallest reachable ID) and ``kept``.

    Only vectors with the same non-null label and the same dimension are compared. Vectors that are null, empty or all
    zeros, or that contain a null or non-finite element, are never linked. Otherwise, identical vectors are always
    linked, including duplicate rows. ``kept`` is true when a row's ID equals its ``component_id``, which is null only
    if the component has no non-null ID.
    """
    ship_package(embeddings.sparkSession)
    with scratch_scope() as keep:
        vectors = materialize(_distinct_vectors(embeddings, search))
        groups = _find_components(vectors, search).withColumnRenamed(
            "component", "group"
        )
        members = materialize(
            vectors.select("node", "copies", "embedding").join(groups, "node")
        )
        link_counts = _count_links(materialize(_with_cliques(members, search)), search)
        vector_stats = keep(
            vectors.join(groups, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                *(f"node.{name}" for name in FINGERPRINT_COLUMNS),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("group", "node")["first_id"].alias("component_id"),
            )
        )
    return (
        join_lookup(embeddings, _vector_key(), vector_stats, hot_keys=True)
        .withColumns(
            {
                "n_links": F.coalesce("n_links", F.lit(0)),
                "component_id": F.coalesce("component_id", "vec_id"),
            }
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
