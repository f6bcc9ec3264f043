"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm import jaccard_join, prefix_tree, queries, sql
from lectern.llm.jaccard_join import drop_near_duplicates, link_similar
from lectern.llm.jaccard_routing import Similarity, assign_anchors
from lectern.session import materialize, ship_package
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    column,
    make_documents_df,
    random_words,
    replace_words,
    run_duckdb_sql,
    table,
    disable_partition_coalescing,
)
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]
SETS = st.lists(st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=12)


@settings(deadline=None, max_examples=300)
@given(SETS, st.none() | SETS, st.integers(1, 100), st.sampled_from([1, 32, 45]))
def test_prefix_tree_matches_brute_force(indexed, probes, threshold_pct, scale):
    def to_arrays(sets):
        return sets and [
            np.add.outer(scale * np.array(sorted(items)), range(scale))
            .ravel()
            .astype("u8")
            for items in sets
        ]

    expected = np.array(
        [
            [100 * len(a & b) >= threshold_pct * len(a | b) for b in probes or indexed]
            for a in indexed
        ]
    )
    actual = prefix_tree.find_similar_sets(
        to_arrays(indexed), to_arrays(probes), threshold_pct
    )
    assert np.array_equal(actual, expected if probes else np.triu(expected, 1))


@pytest.fixture(scope="module")
def tangled(spark):
    """Return an edge-case corpus and its expected result.

    Includes near-threshold clusters, a chain of overlapping texts, a heavily duplicated text,
    and texts dominated by one shared passage.
    """
    rng, texts = random.Random(4), []
    for seed, length in enumerate([3, 5, 8, 12, 40, 90, 300, 300, 1500]):
        words = random_words(seed, length)
        for copy_index in range(12):
            positions = rng.sample(range(length), rng.randint(0, length // 45))
            texts.append(
                replace_words(
                    words[: length - rng.randint(0, length // 4)],
                    positions,
                    f"c{copy_index}x",
                )
            )
    chain = random_words(50, 600)
    passage = random_words(51, 100)
    hot_text = random_words(52, 120)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 500, 10)]
    texts += [" ".join(passage + random_words(100 + n, n)) for n in range(60)]
    texts += [" ".join(hot_text)] * 80 + [
        replace_words(hot_text, rng.sample(range(120), n % 4), f"h{n}x")
        for n in range(90)
    ]
    texts += [
        None,
        "",
        " \n",
        " \n",
        "Two Words",
        "two\twords ",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    documents_df = make_documents_df(spark, texts)
    return documents_df, run_duckdb_sql(
        sql.NEAR_DUPLICATE_DOCUMENTS, documents=documents_df
    )


@pytest.mark.parametrize(
    "similarity",
    [
        Similarity(),
        Similarity(block_documents=9, spare_shingles=0, probe_share=0.5),
        Similarity(block_shingles=1000),
    ],
    ids=["standard", "small blocks and hot shingles", "texts longer than a block"],
)
def test_links_and_components_are_exact_regardless_of_partitioning(
    spark, tangled, similarity
):
    documents_df, expected = tangled
    with disable_partition_coalescing(spark):
        linked_df = link_similar(documents_df, similarity)
        deduplicated_df = drop_near_duplicates(documents_df, similarity)
    assert_same_rows(linked_df.select(RESULT_COLUMNS), expected)
    assert column(deduplicated_df, "doc_id") == sorted(
        set(expected["component_id"].to_pylist())
    )


def test_query_matches_reference_sql(spark, data):
    expected = run_duckdb_sql(
        sql.NEAR_DUPLICATE_DOCUMENTS,
        documents=read_with_inferred_schema(spark, data, "documents"),
    )
    assert_same_rows(queries.near_duplicate_documents(spark, data), expected)


def test_threshold_is_exact_for_very_long_documents(spark):
    first, second = (random_words(seed, 100_004) for seed in (1, 2))
    documents_df = make_documents_df(
        spark, map(" ".join, [first, first[25_000:], second, second[25_001:]])
    )
    expected = [(100_000, 0, 1), (75_000, 0, 1), (100_000, 2, 0), (74_999, 3, 0)]
    assert column(link_similar(documents_df), *RESULT_COLUMNS[1:]) == expected


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows that each join assigns to tiles."""
    row_counts = []
    original_deal_to_tiles = jaccard_join.deal_to_tiles

    def record_row_count(members, load):
        tiles_df = original_deal_to_tiles(members, load)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "deal_to_tiles", record_row_count)
    return row_counts


def test_shared_passage_generates_no_candidate_pairs(spark, tile_rows):
    link_similar(
        make_documents_df(
            spark,
            (
                " ".join(random_words(0, 80) + random_words(seed, 60))
                for seed in range(1, 400)
            ),
        )
    )
    assert tile_rows == [0]


def test_counts_links_in_tight_cluster_without_pairwise_comparison(spark, tile_rows):
    page = random_words(0, 200)
    documents_df = make_documents_df(
        spark, (replace_words(page, [n % 200], f"visitor{n}x") for n in range(3000))
    )
    linked_df = link_similar(documents_df, Similarity(block_documents=50))
    assert set(column(linked_df, "component_id", "n_links")) == {
        (0, 2999)
    } and tile_rows == [0]


def test_deduplicates_loose_cluster_without_pairwise_comparison(spark, tile_rows):
    page, rng = random_words(0, 200), random.Random(1)
    variants = [
        replace_words(page, rng.sample(range(200), 4), f"visitor{n}x")
        for n in range(2000)
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*variants, " ".join(page)]),
        Similarity(block_documents=50),
    )
    assert column(deduplicated_df, "doc_id") == [0] and tile_rows == [0]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, "c"),
        (1, "d"),
        (1, "d"),
        (2, "D"),
        (2, "a  b"),
        (3, None),
        (3, None),
    ]
    documents_df = table(spark, DOCUMENT_SCHEMA, rows)
    expected = [(None, 0), (2, 1), (1, 2), (1, 2), (1, 2), (2, 1), (3, 0), (3, 0)]
    assert column(link_similar(documents_df), "component_id", "n_links") == expected
    assert column(drop_near_duplicates(documents_df), "text") == [
        "c",
        "d",
        "a  b",
        None,
        None,
    ]


def test_anchor_assignment_is_deterministic(spark):
    page = random_words(8, 60)
    rows = ((n, 0, replace_words(page, [n % 60], f"copy{n}x")) for n in range(300))
    ship_package(spark)
    texts_df = materialize(table(spark, "hash bigint, check bigint, text string", rows))
    first, second = (
        column(assign_anchors(texts_df, Similarity(probe_share=0.02)), "anchors")
        for _ in range(2)
    )
    assert first == second
