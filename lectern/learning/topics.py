"""Topic modeling by non-negative matrix factorization (NMF): X ~ WH for documents X, topic mixtures W and topics H.

Training uses alternating least squares. Given H, each task solves for the W of its own documents and returns only the
sufficient statistics ``W'X`` and ``W'W``. These determine both the error and the next H, and their size is independent
of the number of documents. W is never stored or shuffled. H grows with the vocabulary, so it stays on the executors
until training finishes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.ratings import argmax_position
from lectern.learning.arrays import SparseBinaryMatrix, to_lists, to_matrix
from lectern.learning.least_squares import nonnegative_least_squares, approximate_nnls
from lectern.learning.passes import Statistics, Sums, fit_on_executors
from lectern.learning.term_lists import build_prefix_chains
from lectern.learning.vocabulary import (
    Vocabulary,
    VocabularyLimits,
    document_matrix,
    fit_vocabularies,
    load_terms,
    term_matrix,
    l2_scale_factors,
)
from lectern.session import materialize, ship_package
from lectern.sources.tables import create_small_df

_MOMENTUM = 0.75
# Small enough that a slice's row indices fit in two bytes and its topic mixtures stay cache-friendly.
_SLICE_ROWS = 1 << 15


@dataclass(frozen=True)
class TopicSettings:
    """Training stops when the relative error improves by less than ``tolerance``, or after ``max_iterations``."""

    limits: VocabularyLimits = VocabularyLimits()
    seed: int = 42
    max_iterations: int = 800
    tolerance: float = 1e-5


DEFAULT_SETTINGS = TopicSettings()


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and one row of term weights per topic. ``errors`` holds the relative error after each iteration."""

    vocabulary: Vocabulary
    topics: np.ndarray
    errors: tuple[float, ...] = ()

    @classmethod
    def from_table(cls, table: DataFrame, k: int | None = None) -> TopicModel:
        """Load a model from ``term``, ``idf`` and ``weights`` columns. ``k`` is only needed if the table is empty."""
        rows = load_terms(table.select("term", "idf", "weights"))
        topics = (
            to_matrix(rows["weights"].combine_chunks()).T
            if rows.num_rows
            else np.zeros((k or 1, 0))
        )
        return cls(
            Vocabulary(rows["term"].combine_chunks(), rows["idf"].to_numpy()), topics
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame that :meth:`from_table` can load."""
        columns = {
            "term": self.vocabulary.terms,
            "idf": self.vocabulary.idf,
            "weights": to_lists(self.topics.T),
        }
        return spark.createDataFrame(pa.table(columns)).filter(F.col("idf") > 0)

    @property
    def relative_error(self) -> float:
        """The final reconstruction error: the sum of squares of ``X - WH`` divided by that of ``X``."""
        return self.errors[-1] if self.errors else 0.0

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the ``relative_error`` after each ``iteration``."""
        return create_small_df(
            spark,
            enumerate(self.errors, start=1),
            "iteration int, relative_error double",
        )

    def top_words(self, count: int = 8) -> list[str]:
        """Return each topic's highest-weighted terms as a comma-separated string."""
        active_ids = np.flatnonzero(self.vocabulary.idf)
        top_ids = active_ids[
            np.argsort(-self.topics[:, active_ids], axis=1, kind="stable")[:, :count]
        ]
        return [
            ", ".join(self.vocabulary.terms.take(ids).to_pylist()) for ids in top_ids
        ]

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add each document's best-fit ``topic_mix``, its ``dominant_topic`` and the ``residual`` sum of squares."""
        k = len(self.topics)
        projected = F.col("projected")
        return (
            self.vocabulary.encode(documents)
            .withColumn("projected", projections(documents.sparkSession, [self]))
            .withColumn("topic_mix", F.slice(projected, 1, k))
            .withColumns(
                {
                    "dominant_topic": dominant_topic(F.col("topic_mix")),
                    "residual": projected[k],
                }
            )
            .drop("term_ids", "projected")
        )


class _ChainedTerms:
    """A binary document-term matrix, factored into a document-chain matrix and a chain-term matrix.

    Documents share prefix chains, so the two factors have far fewer nonzero entries than the full matrix.
    """

    def __init__(self, term_ids: pa.ListArray, prefixes: np.ndarray) -> None:
        doc_chains, chain_terms = build_prefix_chains(term_ids, prefixes)
        self._chains = term_matrix(doc_chains)
        self._terms = term_matrix(chain_terms)
        self._chain_holders = document_matrix(doc_chains, len(chain_terms))
        self._term_holders = document_matrix(chain_terms, len(prefixes))

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        return self._chains @ (self._terms @ matrix)

    def add_to_terms(self, weights: np.ndarray, totals: np.ndarray) -> None:
        """Add each document's row of ``weights`` to the ``totals`` of all its terms."""
        self._term_holders.add_product(self._chain_holders @ weights, totals)


class _TopicSets:
    """Several topic matrices over one vocabulary, stacked for a single multiplication with the documents."""

    def __init__(self, idf: np.ndarray, topic_sets: Sequence[np.ndarray]) -> None:
        self._grams = [topics @ topics.T for topics in topic_sets]
        self._weights = np.ascontiguousarray((np.vstack(topic_sets) * idf).T)
        self.counts, self.shape = [
            len(topics) for topics in topic_sets
        ], self._weights.shape

    def equations(
        self, doc_terms: SparseBinaryMatrix | _ChainedTerms, scales: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``HH'`` and ``HX'`` for each topic set, where X excludes documents whose scale is 0."""
        products = np.multiply((doc_terms @ self._weights).T, scales, order="C")
        if not scales.all():
            products = products.compress(scales > 0, axis=1)
        return list(zip(self._grams, np.split(products, np.cumsum(self.counts))))


def _project(
    doc_terms: SparseBinaryMatrix, idf: np.ndarray, topic_sets: _TopicSets
) -> np.ndarray:
    scales = l2_scale_factors(doc_terms, idf)
    columns = []
    for gram, products in topic_sets.equations(doc_terms, scales):
        mixtures = nonnegative_least_squares(gram, products)
        columns += [
            *mixtures,
            np.maximum(
                1 - (mixtures * (2 * products - gram @ mixtures)).sum(axis=0), 0
            ),
        ]
    projected = np.zeros((len(scales), len(columns)))
    projected[scales > 0] = np.transpose(columns)
    return projected


def projections(spark: SparkSession, models: Sequence[TopicModel]) -> Column:
    """Return an array column with each model's best-fit topic mixture for ``term_ids``, followed by its residual."""
    ship_package(spark)
    groups = (
        list(group) for _, group in groupby(models, lambda model: id(model.vocabulary))
    )
    by_vocabulary = (
        (group[0].vocabulary.idf, [model.topics for model in group]) for group in groups
    )
    topics_bc = spark.sparkContext.broadcast(
        [(idf, _TopicSets(idf, topic_sets)) for idf, topic_sets in by_vocabulary]
    )

    def project(term_ids: pa.Array) -> pa.Array:
        doc_terms = term_matrix(term_ids)
        return to_lists(
            np.hstack(
                [
                    _project(doc_terms, idf, topic_sets)
                    for idf, topic_sets in topics_bc.value
                ]
            )
        )

    return F.arrow_udf(project, "array<double>")("term_ids")


def dominant_topic(mixture: Column) -> Column:
    """Return the 0-based argmax of a mixture. Ties go to the first topic, so a document without known terms gets 0."""
    return argmax_position(mixture) - 1


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


class _Factorization:
    """Optimizer state for one fit. Each iteration evaluates ``trial``; ``best`` has the lowest error so far."""

    def __init__(self, idf: np.ndarray, k: int, settings: TopicSettings) -> None:
        self._known, self._settings = idf > 0, settings
        self._random = np.random.default_rng(settings.seed)
        self._plain: np.ndarray | None = None
        self.trial = self.best = self._random_topics(k)
        self.errors: list[float] = []
        self.done = not self._known.any()

    def _random_topics(self, count: int) -> np.ndarray:
        topics = np.zeros((count, len(self._known)))
        topics[:, self._known] = np.abs(
            self._random.standard_normal((count, self._known.sum()))
        )
        return _normalize_rows(topics)

    def update(
        self, gram: np.ndarray, products: np.ndarray, sum_of_squares: float
    ) -> None:
        """Choose the next trial topics from ``W'W`` and ``W'X`` for the current ones and the sum of squares of X."""

        def compute_error(topics: np.ndarray) -> float:
            return max(
                0.0,
                1
                - float(
                    np.sum(topics * (2 * products - gram @ topics)) / sum_of_squares
                ),
            )

        error = compute_error(self.trial)
        prev_error = self.errors[-1] if self.errors else np.inf
        if error > prev_error:
            # Momentum overshot: fall back to the plain least-squares step, or stop if that was already the trial.
            self.done = self._plain is None
            self.trial, self._plain = self._plain, None
        else:
            self.best = self.trial
            solution = approximate_nnls(gram, products)
            self.done = (
                max(prev_error - error, error - compute_error(solution))
                < self._settings.tolerance
            )
            self._step_to(_normalize_rows(solution))
        self.errors.append(min(error, prev_error))
        self.done |= len(self.errors) >= self._settings.max_iterations

    def _step_to(self, solution: np.ndarray) -> None:
        # A redundant topic solves to all zeros and would never recover, so reinitialize it.
        is_empty = ~solution.any(axis=1)
        solution[is_empty] = self._random_topics(is_empty.sum())
        momentum_step = (
            0
            if self._plain is None or is_empty.any()
            else _MOMENTUM * (solution - self._plain)
        )
        self.trial, self._plain = (
            _normalize_rows(np.maximum(solution + momentum_step, 0)),
            solution,
        )


class _SubsetFit:
    """The factorizations of one subset of the documents, one for each topic count."""

    def __init__(
        self,
        subset: int,
        idf: np.ndarray,
        topic_counts: Sequence[int],
        settings: TopicSettings,
    ) -> None:
        self._subset, self._idf = subset, idf
        self._fits = {k: _Factorization(idf, k, settings) for k in topic_counts}

    def question(self) -> tuple[int, _TopicSets] | None:
        trials = [fit.trial for fit in self._fits.values() if not fit.done]
        return (self._subset, _TopicSets(self._idf, trials)) if trials else None

    def advance(self, sums: Sums) -> None:
        for k, fit in self._fits.items():
            if not fit.done:
                fit.update(
                    sums["overlap", k],
                    np.ascontiguousarray(sums["products", k].T) * self._idf,
                    sums["total"],
                )

    def result(self) -> dict[int, tuple[np.ndarray, tuple[float, ...]]]:
        return {k: (fit.best, tuple(fit.errors)) for k, fit in self._fits.items()}


class _Slice(NamedTuple):
    """Documents in the same subsets, with their document-term matrix (``holds``) and per-subset L2 ``scales``."""

    holds: _ChainedTerms
    scales: dict[int, np.ndarray]


def _build_slices(
    idfs: Sequence[np.ndarray], prefixes: np.ndarray, block: pa.RecordBatch
) -> list[_Slice]:
    masks = np.array(
        [
            np.asarray(block[f"in_{subset}"].fill_null(False))
            for subset in range(len(idfs))
        ]
    )
    masks &= block["term_ids"].value_lengths().to_numpy() > 0

    def build_slice(rows: np.ndarray) -> _Slice:
        doc_terms = _ChainedTerms(block["term_ids"].take(rows), prefixes)
        subsets = np.flatnonzero(masks[:, rows[0]])
        return _Slice(
            doc_terms,
            {
                subset: l2_scale_factors(doc_terms, idfs[subset])
                for subset in subsets.tolist()
            },
        )

    order = np.lexsort(masks)
    groups = np.split(order, np.flatnonzero(np.diff(masks[:, order]).any(axis=0)) + 1)
    selected = (group for group in groups if masks[:, group[0]].any())
    return [
        build_slice(rows)
        for group in selected
        for rows in np.array_split(group, -(-len(group) // _SLICE_ROWS))
    ]


def _compute_statistics(
    slices: Sequence[_Slice], question: tuple[int, _TopicSets]
) -> Statistics:
    subset, trials = question
    totals = np.zeros(trials.shape)
    end_offsets = np.cumsum(trials.counts)
    for doc_terms, scales in (
        (doc_terms, scales[subset]) for doc_terms, scales in slices if subset in scales
    ):
        mixture_sets = [
            approximate_nnls(gram, products)
            for gram, products in trials.equations(doc_terms, scales)
        ]
        weights = np.zeros((len(scales), end_offsets[-1]))
        weights[scales > 0] = (np.vstack(mixture_sets) * scales[scales > 0]).T
        doc_terms.add_to_terms(weights, totals)
        yield "total", np.count_nonzero(scales)
        yield from (
            (("overlap", len(mixtures)), mixtures @ mixtures.T)
            for mixtures in mixture_sets
        )
    yield from (
        (("products", k), products)
        for k, products in zip(trials.counts, np.hsplit(totals, end_offsets))
    )


def fit_topic_models(
    documents: DataFrame,
    subsets: Sequence[tuple[Column, Sequence[int]]],
    settings: TopicSettings = DEFAULT_SETTINGS,
) -> tuple[dict[tuple[int, int], TopicModel], DataFrame]:
    """Fit a vocabulary for each subset of the documents, and a topic model for each of the subset's topic counts.

    All fits share each scan. Returns the models keyed by subset index and ``k``, and the documents with ``term_ids``
    in place of their text.
    """
    if any(k < 1 for _, topic_counts in subsets for k in topic_counts):
        raise ValueError("A topic model needs at least one topic.")
    predicates = [predicate for predicate, _ in subsets]
    vocabularies = Vocabulary.from_subsets(
        fit_vocabularies(documents, predicates, settings.limits), len(subsets)
    )
    encoded = materialize(vocabularies[0].encode(documents).drop("tokens", "terms"))
    idfs = [vocabulary.idf for vocabulary in vocabularies]
    fit_factories = [
        partial(_SubsetFit, i, idfs[i], counts, settings)
        for i, (_, counts) in enumerate(subsets)
    ]
    subset_flags = (
        predicate.alias(f"in_{subset}") for subset, predicate in enumerate(predicates)
    )
    prepare = partial(_build_slices, idfs, vocabularies[0].prefixes())
    results = fit_on_executors(
        encoded.select("term_ids", *subset_flags),
        prepare,
        _compute_statistics,
        fit_factories,
    )
    models = {
        (subset, k): TopicModel(vocabularies[subset], topics, errors)
        for subset, results_by_k in enumerate(results)
        for k, (topics, errors) in results_by_k.items()
    }
    return models, encoded


def topic_summary(df: DataFrame, model: TopicModel) -> DataFrame:
    """Return the row count, mean ``rating`` and top terms of each observed ``dominant_topic``, ranked by the mean."""
    topic_stats = df.groupBy(F.col("dominant_topic").alias("topic")).agg(
        F.count("*").alias("support"), F.avg("rating").alias("mean_rating")
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("mean_rating"), F.desc("support"), "topic")
    )
    return topic_stats.withColumns(
        {"top_words": F.lit(model.top_words())[F.col("topic")], "topic_rank": rank}
    )


def professor_topic_profile(df: DataFrame) -> DataFrame:
    """Return each professor's distribution of dominant topics alongside the overall distribution."""
    prof_topics = materialize(
        df.groupBy("prof_id", F.col("dominant_topic").alias("topic")).agg(
            F.count("*").alias("support"), F.avg("rating").alias("mean_rating")
        )
    )
    support = F.col("support")
    prof_window = Window.partitionBy("prof_id")
    topics = prof_topics.groupBy("topic").agg(F.sum(support).alias("support"))
    overall = topics.select(
        "topic",
        (support / F.sum(support).over(Window.partitionBy())).alias("overall_share"),
    )
    return prof_topics.join(F.broadcast(overall), "topic").select(
        *prof_topics.columns,
        (support / F.sum(support).over(prof_window)).alias("topic_share"),
        "overall_share",
        (F.row_number().over(prof_window.orderBy(support.desc(), "topic")) == 1).alias(
            "is_main"
        ),
    )
