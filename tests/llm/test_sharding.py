"""Tests for best-fit decreasing bin packing against a per-item reference, and for the resulting shards."""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.llm import best_fit, queries
from lectern.llm.sharding import RECORD_OVERHEAD, assign_shards, write_shards
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    column,
    make_documents_df,
    table,
    disable_partition_coalescing,
)
from tests.support import assert_same_rows, configured, get_physical_plan


def reference_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_id for bin_id, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def compute_shard_loads(runs, sizes):
    sorted_sizes = sorted(sizes, reverse=True)
    loads = Counter()
    for start, stop, shard_id in runs:
        loads[shard_id] += sum(sorted_sizes[start:stop])
    return [loads[shard_id] for shard_id in range(len(loads))]


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def shard_bytes(sharded_df):
    return column(
        sharded_df.groupBy("shard").agg(F.sum("size").alias("bytes")), "bytes"
    )


def assert_contiguous_slots(sharded_df):
    for slots in column(
        sharded_df.groupBy("shard").agg(
            F.sort_array(F.collect_list("slot")).alias("slots")
        ),
        "slots",
    ):
        assert slots == list(range(len(slots)))


@given(st.lists(st.integers(1, 30), max_size=80), st.integers(1, 60))
def test_histogram_packing_matches_per_item_reference(sizes, capacity):
    assert compute_shard_loads(
        best_fit.pack_best_fit(histogram(sizes), capacity), sizes
    ) == reference_loads(sizes, capacity)


@given(st.lists(st.integers(1, 1000), max_size=80), st.integers(1, 9))
def test_packing_never_exceeds_bin_count(sizes, num_bins):
    loads = compute_shard_loads(
        best_fit.pack_into_bins(histogram(sizes), num_bins), sizes
    )
    assert len(loads) <= num_bins and sum(loads) == sum(sizes)


def test_packing_scales_to_many_items_and_distinct_sizes():
    assert len(best_fit.pack_into_bins([(900, 10**10), (17, 10**10)], 40)) < 100
    assert (
        len(
            best_fit.pack_best_fit(
                [(size, 1) for size in range(90_000, 60_000, -1)], 100_000
            )
        )
        == 30_000
    )


def test_sharding_by_capacity_matches_best_fit_decreasing(spark):
    rng = random.Random(3)
    texts = [rng.choice("abcdefgh") * rng.randrange(1, 60) for _ in range(700)]
    group_sizes = [
        count * (len(text) + RECORD_OVERHEAD) for text, count in Counter(texts).items()
    ]
    with disable_partition_coalescing(spark):
        sharded_df = assign_shards(make_documents_df(spark, texts), capacity=1000)
    assert shard_bytes(sharded_df) == reference_loads(group_sizes, 1000)
    assert sharded_df.select("text", "shard").distinct().count() == len(group_sizes)
    assert_contiguous_slots(sharded_df)


def test_hot_key_gets_own_shard_and_other_shards_are_balanced(spark):
    sharded_df = assign_shards(
        make_documents_df(
            spark, ["é" * 200] * 300 + [f"{n}" + "x" * (n % 90) for n in range(600)]
        ),
        shards=5,
    )
    hot_size, *other_sizes = shard_bytes(sharded_df)
    assert (hot_size, len(other_sizes)) == (300 * 416, 4) and max(
        other_sizes
    ) < 1.01 * min(other_sizes)


def test_assigns_slots_and_writes_every_row(spark, tmp_path):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, None, None),
        (2, "", None),
        (3, "b" * 20, "y"),
        (4, "c", "x"),
    ]
    sharded_df = assign_shards(
        table(spark, DOCUMENT_SCHEMA, rows), capacity=60, group=F.col("source")
    )
    assert column(sharded_df, "shard", "slot") == [
        (2, 0),
        (0, 0),
        (0, 1),
        (2, 1),
        (1, 0),
        (0, 2),
    ]
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*sharded_df.columns), sharded_df
    )


@pytest.mark.parametrize("settings", [{}, {"capacity": 5, "shards": 5}, {"shards": 0}])
def test_requires_either_capacity_or_shard_count(spark, settings):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, []), **settings)


def test_shard_assignment_query_produces_forty_balanced_shards(spark, data):
    sharded_df = queries.shard_assignment(spark, data)
    encoded = [
        text.encode()
        for text in column(read_with_inferred_schema(spark, data, "documents"), "text")
    ]
    assert column(sharded_df, "size", "text_crc32") == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded
    ]
    sizes = shard_bytes(sharded_df)
    assert len(sizes) == 40 and max(sizes) < 1.02 * min(sizes)
    assert_contiguous_slots(sharded_df)


def test_texts_are_shuffled_once(spark, tiny_data):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_physical_plan(queries.shard_assignment(spark, tiny_data)).count(
                "Exchange"
            )
            == 2
        )
