"""Test vocabularies, least squares and topic models against dense NumPy reference implementations."""

import pickle
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD
from pyspark.sql import functions as F

from lectern.learning.corpus import with_terms
from lectern.learning.least_squares import nonnegative_least_squares
from lectern.learning.passes import fit_on_executors
from lectern.learning.topics import TopicModel, TopicSettings, fit_topic_models
from lectern.learning.vocabulary import (
    Vocabulary,
    VocabularyLimits,
    document_matrix,
    fit_vocabularies,
    fit_vocabulary,
    term_matrix,
    term_rating_lift,
)
from lectern.sources.tables import read_table
from tests.support import configured, make_df, get_physical_plan


def brute_force_nnls(
    topics: np.ndarray, documents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's optimal non-negative weights and squared error by trying every subset of topics."""
    weights = np.zeros((len(documents), len(topics)))
    errors = (documents**2).sum(axis=1)
    squared_norms = errors.copy()
    gram = topics @ topics.T
    products = documents @ topics.T
    for support in map(np.flatnonzero, list(product([0, 1], repeat=len(topics)))[1:]):
        candidate = np.zeros_like(weights)
        candidate[:, support] = documents @ np.linalg.pinv(topics[support], 1e-10)
        error = squared_norms - (candidate * (2 * products - candidate @ gram)).sum(
            axis=1
        )
        is_optimal = (candidate >= -1e-13).all(axis=1) & (
            products - candidate @ gram < 1e-12
        ).all(axis=1)
        weights[is_optimal], errors[is_optimal] = (
            candidate[is_optimal],
            error[is_optimal],
        )
    return weights, errors


def to_dense_matrix(vectors, terms: list[str]) -> np.ndarray:
    matrix = np.zeros((len(vectors), len(terms)))
    term_index = {term: n for n, term in enumerate(terms)}
    for row, (doc_terms, weights) in zip(matrix, vectors):
        row[[term_index[term] for term in doc_terms]] = weights
    return matrix


def make_documents_df(spark, texts):
    return make_df(
        spark,
        "n int, terms array<string>",
        ({"n": n, "terms": list(terms)} for n, terms in enumerate(texts)),
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    k=st.integers(1, 6),
    terms=st.integers(1, 9),
    seed=st.integers(0, 10_000),
    degenerate=st.booleans(),
)
def test_nnls_matches_brute_force_optimum(k, terms, seed, degenerate):
    rng = np.random.default_rng(seed)
    topics = rng.integers(0, 4, (k, terms)) / 3
    if degenerate:
        topics[0], topics[k // 2] = topics[-1], 0
    documents = rng.random((30, terms)) * (rng.random((30, terms)) < 0.6)
    weights = nonnegative_least_squares(topics @ topics.T, topics @ documents.T).T
    assert weights.min() >= 0
    assert ((documents - weights @ topics) ** 2).sum(axis=1) == pytest.approx(
        brute_force_nnls(topics, documents)[1], abs=1e-9
    )


def test_vocabulary_limits_are_inclusive_and_ties_break_alphabetically(spark):
    documents = make_documents_df(spark, ["abce", "abcd", "abd", "a", ""])
    vocab_df = fit_vocabulary(
        documents, VocabularyLimits(min_docs=2, max_share=0.6, max_terms=2)
    )
    assert sorted(map(tuple, vocab_df.collect())) == [
        ("b", 0, 3, pytest.approx(np.log(6 / 4) + 1)),
        ("c", 1, 2, pytest.approx(np.log(6 / 3) + 1)),
    ]


def test_vocabulary_keeps_most_frequent_terms_per_subset(spark):
    documents = make_documents_df(spark, ["ab", "b", "cd", "d"])
    vocab_df = fit_vocabularies(
        documents, [F.col("n") < 2, F.col("n") > 0], VocabularyLimits(1, 1.0, 1)
    )
    assert sorted(
        map(tuple, vocab_df.select("subset", "term", "doc_count").collect())
    ) == [(0, "b", 2), (1, "d", 2)]


def test_terms_are_counted_and_encoded_directly_from_tokens(spark):
    texts = ["ababab", "", "b", "abé", "éba", None, "ab", "aaaa", "bé"]
    rows = (
        {"n": n, "tokens": None if text is None else list(text)}
        for n, text in enumerate(texts)
    )
    documents = make_df(spark, "n int, tokens array<string>", rows)
    terms_by_doc = {row.n: row.terms or [] for row in with_terms(documents).collect()}
    counts = Counter(term for terms in terms_by_doc.values() for term in terms)
    vocab = sorted(term for term, count in counts.items() if count >= 2)

    vocab_df = fit_vocabulary(documents, VocabularyLimits(min_docs=2, max_share=1.0))
    assert dict(vocab_df.select("term", "doc_count").collect()) == {
        term: counts[term] for term in vocab
    }
    encoded = dict(
        Vocabulary.from_table(vocab_df)
        .encode(documents)
        .select("n", "term_ids")
        .collect()
    )
    assert encoded == {
        n: [idx for idx, term in enumerate(vocab) if term in terms]
        for n, terms in terms_by_doc.items()
    }


def test_lift_counts_distinct_professors_without_exploding_terms(spark):
    rng = np.random.default_rng(0)
    texts = [[term for term in "abcd" if rng.random() < 0.3] for _ in range(300)]
    rows = [
        {"prof_id": [7, None, n % 50][n % 3], "rating": n % 5 + 1, "terms": terms}
        for n, terms in enumerate(texts)
    ]
    documents = make_df(
        spark, "prof_id bigint, rating int, terms array<string>", rows
    ).repartition(3)
    vocab_df = fit_vocabulary(documents, VocabularyLimits(min_docs=1)).filter(
        "term != 'b'"
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    with configured(
        spark,
        small_batch_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        lift_df = term_rating_lift(documents, vocab_df)
        stats_by_term = {row.term: row[1:4] for row in lift_df.collect()}
    assert "Generate" not in get_physical_plan(lift_df) and sorted(stats_by_term) == [
        "a",
        "c",
        "d",
    ]
    for term, stats in stats_by_term.items():
        docs = [row for row in rows if term in row["terms"]]
        assert stats == (
            len(docs),
            len({row["prof_id"] for row in docs}),
            sum(row["rating"] for row in docs) / len(docs),
        )


def test_sparse_matrices_use_two_bytes_per_nonzero_and_match_dense_products():
    rng = np.random.default_rng(0)
    indicators = rng.random((2000, 600)) < rng.choice([0, 0.5], (2000, 1))
    term_ids = pa.array(list(map(np.flatnonzero, indicators)), pa.list_(pa.int32()))
    for sparse, dense in (
        (term_matrix(term_ids), indicators),
        (document_matrix(term_ids, 600), indicators.T),
    ):
        operand = rng.random((dense.shape[1], 3))
        assert sparse @ operand == pytest.approx(dense @ operand)
        assert len(pickle.dumps(sparse)) < 2.2 * indicators.sum()


def test_disjoint_topics_are_recovered_exactly(spark):
    documents = make_documents_df(spark, ["abc", "de", "fghi", ""] * 10)
    models, _ = fit_topic_models(
        documents, [(F.lit(True), [3])], TopicSettings(VocabularyLimits(min_docs=2))
    )
    assert models[0, 3].relative_error < 1e-4
    assert sorted(models[0, 3].top_words(2)) == ["a, b", "d, e", "f, g"]


def test_only_final_topics_are_collected_to_driver(spark, monkeypatch):
    word_ids = np.random.default_rng(0).integers(2000, size=(400, 30))
    documents = make_documents_df(
        spark, ({f"w{word_id}" for word_id in doc} for doc in word_ids)
    ).repartition(4)
    payload_sizes, original_collect = [], RDD.collect

    def spy_collect(rdd):
        payload_sizes.append(len(pickle.dumps(collected := original_collect(rdd))))
        return collected

    monkeypatch.setattr(RDD, "collect", spy_collect)
    subsets = [(F.col("n") % 2 == parity, [2, 3]) for parity in (0, 1)]
    models, _ = fit_topic_models(
        documents,
        subsets,
        TopicSettings(VocabularyLimits(min_docs=1), max_iterations=4),
    )
    assert [len(model.errors) for model in models.values()] == [4] * 4
    assert sum(payload_sizes) < 1.1 * sum(
        model.topics.nbytes for model in models.values()
    )


def test_fits_on_executors_scan_all_partitions_and_finish_independently(spark):
    class CountdownSolver:
        def __init__(self, scans):
            self.scans, self.seen = scans, []

        def question(self):
            return self.scans - len(self.seen) or None

        def advance(self, sums):
            self.seen.append(sums["ids"])

        def result(self):
            return self.seen

    results = fit_on_executors(
        spark.range(1000, numPartitions=35),
        lambda batch: batch["id"].to_numpy(),
        lambda ids, factor: [("ids", factor * ids.sum())],
        [lambda scans=scans: CountdownSolver(scans) for scans in (2, 0, 1)],
    )
    assert results == [[999_000, 499_500], [], [499_500]]


def test_empty_vocabulary_yields_zero_topic_weights(spark):
    documents = make_documents_df(spark, ["a", "b"])
    model = fit_topic_models(documents, [(F.lit(True), [3])])[0][0, 3]
    assert model.errors == ()
    reloaded = TopicModel.from_table(model.to_table(spark), k=3)
    assert [row[2:] for row in reloaded.transform(documents).collect()] == [
        ([0, 0, 0], 0, 0)
    ] * 2
