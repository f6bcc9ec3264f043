"""Test per-source mixture targets against exact arithmetic, and check the sampling distribution."""

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lectern.llm import queries
from lectern.llm.mixing import (
    Mixture,
    fixed_weights,
    mix_corpus,
    plan_mix,
    cyclic_weights,
)
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    column,
    table,
    disable_partition_coalescing,
)
from tests.support import assert_same_rows


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        size_per_weight = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[s] for s in sizes if s not in capped),
        )
        newly_capped = {
            s: 3 * size
            for s, size in sizes.items()
            if s not in capped and size_per_weight * weights[s] > 3 * size
        }
        if not newly_capped:
            return {
                source: float(capped.get(source, size_per_weight * weight))
                for source, weight in weights.items()
            }
        capped |= newly_capped


def assert_meets_targets(plan_df):
    rows, sizes = plan_df.collect(), Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sizes[source]
        } and source_rows[0].target == pytest.approx(target)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


@pytest.fixture(scope="module")
def uneven(spark):
    counts = {"Z": 2, "a": 600, "b": 90, "é": 120, "\U0001f525": 70, "～": 5, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "word " * (n % 23), source) for n, source in enumerate(sources)]
    return table(spark, DOCUMENT_SCHEMA, [*rows, (-1, None, "silent")])


def test_query_meets_source_targets(spark, data):
    plan_df = queries.source_mix(spark, data)
    texts = column(read_with_inferred_schema(spark, data, "documents"), "text")
    assert column(plan_df, "size") == [len(text.encode().split()) for text in texts]
    assert_meets_targets(plan_df)


def test_redistributes_all_excess_budget_from_capped_sources(spark, uneven):
    mixture = Mixture(cyclic_weights([5, 2, 1]))
    with disable_partition_coalescing(spark):
        plan_df = plan_mix(uneven, mixture)
    assert_meets_targets(plan_df)
    assert_same_rows(plan_mix(uneven.coalesce(1), mixture), plan_df)
    assert Counter(column(mix_corpus(uneven, mixture), "doc_id")) == +Counter(
        dict(column(plan_df, "doc_id", "copies"))
    )


def test_first_draw_probability_is_proportional_to_quality(spark):
    documents_df = spark.range(6000).selectExpr(
        "id AS doc_id", "'word' AS text", "string(id div 2) AS source"
    )
    mixture = Mixture(
        fixed_weights({}, others=1),
        budget=0.5,
        quality=lambda _: 1 + 2 * (F.col("doc_id") % 2),
    )
    sampled_ids = column(mix_corpus(documents_df, mixture), "doc_id")
    assert len(sampled_ids) == 3000 and sum(
        doc_id % 2 for doc_id in sampled_ids
    ) / 3000 == pytest.approx(0.75, abs=0.03)


def test_unweighted_sources_are_excluded_and_invalid_quality_scores_rank_last(spark):
    rows = [
        (0, "a", "x", 1e-3),
        (1, "b", "x", None),
        (2, "c", "x", math.nan),
        (3, "d", "x", -1.0),
        (4, "e", None, 1.0),
    ]
    documents_df = table(spark, f"{DOCUMENT_SCHEMA}, rating double", rows)
    one_word_mixture = Mixture(
        fixed_weights({"x": 1}), budget=0.2, quality=lambda _: F.col("rating")
    )
    assert column(mix_corpus(documents_df, one_word_mixture), "doc_id") == [0]
    assert column(
        mix_corpus(documents_df, Mixture(fixed_weights({None: 1}), budget=9)), "doc_id"
    ) == [4, 4, 4]
