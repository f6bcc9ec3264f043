"""Score text quality with a Bradley-Terry model trained on pairwise document preferences.

A text's *strength* is a sum of piecewise linear functions of its features. The probability that one text is preferred
to another is the logistic function of their difference in strength. This only defines a ranking, so the rejection
cutoff is set at a quantile of the strengths of all documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.columns import text_or_empty
from lectern.llm.fitting import fit_logistic, hash_sample
from lectern.llm.quality_signals import FEATURE_NAMES, extract_features
from lectern.session import ship_package
from lectern.sources.tables import create_small_df

MAX_PAIRS = 20_000
PASS_THRESHOLD = 0.3

_NUM_SEGMENTS = 8
_REGULARIZATION = 1e-4
# Bin width of the strength histogram. Strengths are bounded by the weights, so the number of bins is bounded too.
_STEP = 1 / 64
# Distance of the cutoff beyond the minimum or maximum strength when it rejects nothing or everything.
_MARGIN = 2.0


def _piecewise_linear_features(
    raw_features: np.ndarray, knots: np.ndarray
) -> np.ndarray:
    """Encode each feature as its relative position within each of its segments, clipped to [0, 1]."""
    fractions = (raw_features[:, :, None] - knots[:, :-1]) / np.maximum(
        np.diff(knots), 1e-9
    )
    return np.clip(fractions, 0, 1).reshape(len(raw_features), knots[:, 1:].size)


@dataclass(frozen=True)
class Ranker:
    """A piecewise linear ranking model with one row of knots per feature and one weight per segment."""

    knots: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Compute the Bradley-Terry strength from the text alone."""

        @F.arrow_udf("double")
        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _piecewise_linear_features(extract_features(texts), self.knots)
                    * self.weights
                ).sum(axis=1)
            )

        return compute_strengths(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class QualityClassifier:
    """A ranker with a strength cutoff at the ``reject_share`` quantile of the corpus it was calibrated on."""

    ranker: Ranker
    reject_share: float
    cut: float

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1 that increases with strength and equals ``PASS_THRESHOLD`` at the cutoff."""
        return 1 / (
            1 + F.exp(self.cut - self.ranker.strength(text)) * (1 / PASS_THRESHOLD - 1)
        )


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return a ``good`` flag per labelled id, ignoring labels other than 0 and 1 and ids with conflicting labels."""
    return (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("share"))
        .filter(F.col("share").isin(0, 1))
        .select("doc_id", (F.col("share") == 1).alias("good"))
    )


def preferences_from_labels(
    documents: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Sample ``max_pairs`` pairs of a ``winner`` labelled 1 and a ``loser`` labelled 0, or none if a class is missing.

    Sampling is deterministic and uses at most ``max_pairs`` documents from each class.
    """
    resolved_labels = _resolve_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )

    def sample_ids(is_good: bool) -> list[int]:
        sampled = hash_sample(
            resolved_labels.filter(F.col("good") == is_good), F.col("doc_id"), max_pairs
        )
        ids = (
            sampled.orderBy(F.xxhash64("doc_id"))
            .limit(max_pairs)
            .toArrow()["doc_id"]
            .to_numpy()
        )
        return (
            np.random.default_rng(int(is_good))
            .permutation(np.resize(ids, max_pairs))
            .tolist()
            if len(ids)
            else []
        )

    return create_small_df(
        documents.sparkSession,
        zip(sample_ids(True), sample_ids(False)),
        "winner long, loser long",
    )


def fit_ranker(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker by minimizing logistic loss on the feature differences between each ``winner`` and ``loser``.

    At most ``max_pairs`` preferences are used, selected by hash. Pairs with an unknown id are ignored, and features are
    averaged for ids with multiple texts. If there are no usable pairs, all strengths are 0.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    pairs = (
        preferences.select("winner", "loser")
        .dropna()
        .orderBy(F.xxhash64("winner", "loser"))
        .take(max_pairs)
    )
    training_ids = create_small_df(
        documents.sparkSession,
        {(doc_id,) for pair in pairs for doc_id in pair},
        "doc_id long",
    )
    feature_table = (
        documents.join(F.broadcast(training_ids), "doc_id", "left_semi")
        .select("doc_id", compute_features(text_or_empty()).alias("signals"))
        .groupBy("doc_id")
        .agg(
            *(
                F.avg(F.col("signals")[index]).alias(name)
                for index, name in enumerate(FEATURE_NAMES)
            )
        )
        .toArrow()
    )
    index_by_id = {
        doc_id: index
        for index, doc_id in enumerate(feature_table["doc_id"].to_pylist())
    }
    index_pairs = [
        (index_by_id[winner], index_by_id[loser])
        for winner, loser in pairs
        if winner in index_by_id and loser in index_by_id
    ]
    if not index_pairs:
        return Ranker(np.zeros((len(FEATURE_NAMES), 2)), np.zeros(len(FEATURE_NAMES)))
    raw_features = np.column_stack(
        [feature_table[name].to_numpy() for name in FEATURE_NAMES]
    )
    knots = np.linspace(
        raw_features.min(axis=0), raw_features.max(axis=0), _NUM_SEGMENTS + 1, axis=1
    )
    features, (winners, losers) = (
        _piecewise_linear_features(raw_features, knots),
        np.array(index_pairs).T,
    )
    differences = features[winners] - features[losers]
    return Ranker(
        knots, fit_logistic(differences, np.zeros(features.shape[1]), _REGULARIZATION)
    )


def cut_at_quantile(
    documents: DataFrame, ranker: Ranker, share_or_labels: float | DataFrame
) -> QualityClassifier:
    """Set the cutoff at a quantile of all document strengths. Texts of equal strength fall on the same side.

    ``share_or_labels`` is either the fraction of documents to reject, or labels (``doc_id``, ``quality``) to learn it
    from. With labels, the cutoff minimizes misclassifications over all of them, breaking ties by the widest gap.
    """
    ship_package(documents.sparkSession)
    binned = documents.select(
        "doc_id", F.floor(ranker.strength(F.col("text")) / _STEP).alias("step")
    )
    if isinstance(share_or_labels, DataFrame):
        labelled = (
            binned.groupBy("doc_id", "step")
            .count()
            .join(_resolve_labels(share_or_labels), "doc_id", "left")
        )
    else:
        labelled = binned.withColumns(
            {"count": F.lit(1), "good": F.lit(None).cast("boolean")}
        )
    histogram = (
        labelled.groupBy("step")
        .agg(F.sum("count"), F.count_if("good"), F.count_if(~F.col("good")))
        .collect()
    )
    if not histogram:
        return QualityClassifier(ranker, 0.0, -_MARGIN)

    # Candidate cutoff n separates the n lowest bins from the rest.
    bins, *counts = np.array(sorted(histogram)).T
    rows_below, good_below, bad_below = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    reject_shares = rows_below / rows_below[-1]
    lower = np.concatenate([[bins[0] * _STEP - 2 * _MARGIN], (bins + 1) * _STEP])
    upper = np.concatenate([bins * _STEP, [(bins[-1] + 1) * _STEP + 2 * _MARGIN]])
    if isinstance(share_or_labels, DataFrame):
        gaps = np.concatenate([[math.inf], (upper - lower)[1:]])
        best_index = np.lexsort((-gaps, good_below - bad_below))[0]
    else:
        best_index = np.argmin(np.abs(reject_shares - share_or_labels))
    return QualityClassifier(
        ranker,
        float(reject_shares[best_index]),
        float(lower[best_index] + upper[best_index]) / 2,
    )


def fit_classifier(
    documents: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityClassifier:
    """Fit a ranker on at most ``max_pairs`` pairs of labelled documents, then calibrate its cutoff on all labels.

    Nothing is rejected if no label is 0, and everything is rejected if all labels are 0.
    """
    ranker = fit_ranker(
        documents, preferences_from_labels(documents, labels, max_pairs), max_pairs
    )
    return cut_at_quantile(documents, ranker, labels)


def score_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``PASS_THRESHOLD``). Empty texts are scored too."""
    ship_package(documents.sparkSession)
    scored = documents.withColumn("score", classifier.score(F.col("text")))
    return scored.withColumn(
        "predicted", (F.col("score") >= PASS_THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return the documents that score at least ``PASS_THRESHOLD``, unchanged."""
    ship_package(documents.sparkSession)
    return documents.filter(classifier.score(F.col("text")) >= PASS_THRESHOLD)
