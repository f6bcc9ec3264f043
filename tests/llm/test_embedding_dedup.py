"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from lectern.llm import embedding_dedup, queries, sql
from lectern.llm.embedding_dedup import ProjectionSearch, link_near_vectors
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    column,
    run_duckdb_sql,
    table,
    disable_partition_coalescing,
)
from tests.support import assert_same_rows, configured

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_embeddings_df(spark, vectors, labels):
    return table(spark, EMBEDDING_SCHEMA, zip(range(len(vectors)), vectors, labels))


def brute_force_dedup(vectors):
    """Return the expected ``RESULT_COLUMNS`` rows for one label, using all-pairs cosine similarity."""
    normalized = vectors.astype(np.float32).astype(float)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    neighbours = [
        np.flatnonzero(row)
        for batch in np.array_split(normalized, 20)
        for row in batch @ normalized.T >= 0.98
    ]
    roots = np.arange(len(normalized))
    while not np.array_equal(
        min_roots := np.array([roots[indices].min() for indices in neighbours]), roots
    ):
        roots = min_roots
    return [
        (vec_id, len(neighbours[vec_id]) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots.tolist())
    ]


def loose_group():
    """Generate 5,000 vectors with cosine similarities near 0.96; a few pairs exceed the threshold by chance."""
    return 1 + 0.2 * np.random.default_rng(3).normal(size=(5000, 64))


def clustered_label():
    """Generate clusters of varying spread, giving every fourth vector a neighbour just above the threshold."""
    rng = np.random.default_rng(4)
    cluster_specs = [(1500, 0.2), (3000, 0.35), (3000, 0.7), (500, 5)]
    vectors = np.vstack(
        [
            rng.normal(size=64) + spread * rng.normal(size=(n, 64))
            for n, spread in cluster_specs
        ]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors[::4].shape)
    orthogonal -= (orthogonal * vectors[::4]).sum(axis=1, keepdims=True) * vectors[::4]
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return np.vstack(
        [vectors, 0.9801 * vectors[::4] + math.sqrt(1 - 0.9801**2) * orthogonal]
    )


def test_query_matches_reference_sql(spark, data):
    expected = run_duckdb_sql(
        sql.NEAR_DUPLICATE_EMBEDDINGS,
        embeddings=read_with_inferred_schema(spark, data, "embeddings"),
    )
    assert_same_rows(queries.near_duplicate_embeddings(spark, data), expected)


@pytest.mark.parametrize(
    "search", [ProjectionSearch(), ProjectionSearch(window=12, block_vectors=25)]
)
def test_links_are_exact_for_clusters_larger_than_window_and_block(spark, search):
    rng = np.random.default_rng(0)
    cluster_specs = [(150, 0.13), (90, 0.03), (60, 0.0), *[(3, 0.14)] * 40]
    clusters = [
        rng.normal(size=32) + spread * rng.normal(size=(size, 32))
        for size, spread in cluster_specs
    ]
    arc = [
        [math.cos(angle), math.sin(angle), *[0] * 30] for angle in np.arange(0, 3, 0.15)
    ]
    vectors = rng.permutation(np.vstack([*clusters, arc, clusters[0][:20]]))
    embeddings_df = make_embeddings_df(spark, vectors.tolist(), [0] * len(vectors))
    with disable_partition_coalescing(spark):
        linked_df = link_near_vectors(embeddings_df, search)
    assert_same_rows(
        linked_df.select(RESULT_COLUMNS),
        run_duckdb_sql(sql.NEAR_DUPLICATE_EMBEDDINGS, embeddings=embeddings_df),
    )


@pytest.mark.parametrize(
    ("made", "search"),
    [
        (loose_group, ProjectionSearch()),
        (clustered_label, ProjectionSearch()),
        # This many blocks forces the label to be split into runs, as a much larger label would be.
        (clustered_label, ProjectionSearch(window=1, block_vectors=300)),
    ],
)
def test_finds_all_links_beyond_window_in_dense_regions(spark, made, search):
    vectors = made()
    linked_df = link_near_vectors(
        make_embeddings_df(spark, vectors.tolist(), [0] * len(vectors)), search
    )
    np.testing.assert_array_equal(
        column(linked_df, *RESULT_COLUMNS), brute_force_dedup(vectors)
    )


def test_links_isolated_pairs_only_above_threshold(spark):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(10_000, 64, 2)))[0]
    cosines = np.tile([0.9801, 0.9799], 5000)[:, None]
    vectors = np.vstack(
        [
            axes[:, :, 0],
            cosines * axes[:, :, 0] + np.sqrt(1 - cosines**2) * axes[:, :, 1],
        ]
    )
    link_counts = np.array(
        column(
            link_near_vectors(
                make_embeddings_df(spark, vectors.tolist(), [0] * len(vectors))
            ),
            "n_links",
        )
    )
    assert link_counts[::2].mean() >= 0.99 and not link_counts[1::2].any()


def test_prefilter_prunes_isolated_vectors_and_keeps_pairs_across_batches(
    spark, monkeypatch
):
    retained_fractions = []
    original_promising = embedding_dedup._promising

    def record_retained_fraction(ranked_df, search):
        candidates_df = original_promising(ranked_df, search)
        retained_fractions.append(candidates_df.count() / ranked_df.count())
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_promising", record_retained_fraction)
    rng = np.random.default_rng(2)
    isolated_vectors = rng.normal(size=(3000, 64))
    vectors = np.vstack(
        [isolated_vectors, isolated_vectors[:30] + 0.1 * rng.normal(size=(30, 64))]
    )
    embeddings_df = make_embeddings_df(spark, vectors.tolist(), [0] * len(vectors))
    for batch_size in ("10000", "150"):
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert column(link_near_vectors(embeddings_df), "component_id") == [
                *range(3000),
                *range(30),
            ]
    assert retained_fractions[0] < 0.05


def test_links_only_valid_vectors_with_same_label_and_dimension(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    vectors = [
        [1.0, 2.0],
        [2e30, 4e30],
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [1.0],
        *invalid_vectors,
    ]
    linked_df = link_near_vectors(
        make_embeddings_df(spark, vectors, [1, 1, 2, None, None] + [1] * 14)
    )
    assert column(linked_df, *RESULT_COLUMNS) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((n, 0, n, True) for n in range(2, 19)),
    ]


def test_duplicate_rows_are_linked_and_null_ids_rank_last(spark):
    embeddings_df = table(
        spark,
        EMBEDDING_SCHEMA,
        [(None, [1.0], 0), (None, [-1.0], 0), (7, [1.0], 0), (7, [1.0], 0)],
    )
    expected = [(0, None, True), (2, 7, False), (2, 7, True), (2, 7, True)]
    assert column(link_near_vectors(embeddings_df), *RESULT_COLUMNS[1:]) == expected
