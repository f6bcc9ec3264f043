"""Tests for word hashing, prefix sums, key prefiltering, tiling and connected components."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.llm import tokens
from lectern.llm.components import connected_components
from lectern.llm.joining import prefilter_by_key
from lectern.llm.running_totals import with_exclusive_running_total
from lectern.llm.tiles import TILE_KEYS, deal_to_tiles
from tests.llm.support import column, table, disable_partition_coalescing


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aAbÉé\0\x1c\xa0 \t\n\x0b", "abcdefgh", "hgfedcba"])
        ).map("".join)
    )
)
def test_word_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    words = [text.encode().lower().split() for text in texts]
    hashed = tokens.hash_words(pa.array(["skipped", *texts]).slice(1))
    assert hashed.lengths.tolist() == list(map(len, words))
    pairs = set(
        zip((word for doc_words in words for word in doc_words), hashed.values.tolist())
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len(set(hashed.values.tolist()))
    )


def test_prefix_sums_handle_groups_spanning_partitions(spark):
    groups = [None] * 500 + ["a"] * 3 + ["b"] * 400
    df = table(
        spark,
        "place int, kind string, amount int",
        ((n, kind, n % 5) for n, kind in enumerate(groups)),
    )
    with disable_partition_coalescing(spark):
        result_df = with_exclusive_running_total(
            df, "kind", ["place"], "amount", "before"
        )
    spans = (range(0, 499), range(500, 502), range(503, 902))
    expected = [
        total
        for span in spans
        for total in accumulate((n % 5 for n in span), initial=0)
    ]
    assert column(result_df, "before") == expected


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_key(
        spark.range(200_000),
        F.xxhash64("id"),
        spark.range(50_000).select(F.xxhash64("id")),
    )
    assert (
        filtered_df.filter("id < 50000").count() == 50_000
        and filtered_df.count() < 50_100
    )


def test_each_pair_outside_largest_clique_is_assigned_to_exactly_one_small_tile(spark):
    clique_expr = "CASE WHEN id >= 30 THEN 1 WHEN id >= 20 THEN 2 END AS clique"
    members = spark.range(121).selectExpr(
        "id div 120 AS group", "id AS node", clique_expr
    )
    tile_assignments = deal_to_tiles(members, load=F.lit(0.1))
    pair_counts = Counter()
    tiles = tile_assignments.groupBy(*TILE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("node", "block")))
    )
    for _, low_block, high_block, tile in tiles.collect():
        assert len(tile) < 40
        pair_counts.update(
            (a.node, b.node)
            for a, b in combinations(tile, 2)
            if low_block == high_block or a.block != b.block
        )
    assert pair_counts == Counter(
        pair for pair in combinations(range(120), 2) if pair[0] < 30
    )


def test_connected_components_on_long_chains_star_and_random_graph(spark):
    rng = random.Random(6)
    shuffled_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((n, n + 1) for n in range(300, 600)),
        *((n, 999) for n in range(700, 900)),
    ]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(260)]
    expected_labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (a, b) for a, b in edges if expected_labels[a] != expected_labels[b]
    ]:
        for a, b in unconverged_edges:
            expected_labels[a] = expected_labels[b] = min(
                expected_labels[a], expected_labels[b]
            )
    assert (
        dict(connected_components(table(spark, "a int, b int", edges * 2)).collect())
        == expected_labels
    )
