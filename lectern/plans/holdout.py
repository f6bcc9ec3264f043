"""Feature and single-model fitting for one target, on a holdout split or cross-validation folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.ratings import TARGETS
from lectern.learning.corpus import Corpus
from lectern.learning.features import Features, Split, fit_features
from lectern.learning.linear import LinearLearner
from lectern.learning.losses import SquaredError
from lectern.learning.topics import (
    DEFAULT_SETTINGS,
    TopicSettings,
    dominant_topic,
    topic_summary,
)
from lectern.learning.training import Learner, TrainingSet
from lectern.operators import cleaning, splits
from lectern.operators.joins import lookup_join
from lectern.operators.ranking import with_global_rank
from lectern.operators.tag_encoding import TagEncoder
from lectern.session import materialize
from lectern.sources.tables import create_small_df

HOLDOUT = "holdout"


def holdout_features(
    corpus: Corpus,
    target: str,
    topic_counts: Sequence[int],
    test_share: float = 0.2,
    settings: TopicSettings = DEFAULT_SETTINGS,
) -> Features:
    """Build train and test features for each topic count, fitting on the training split only."""
    split = Split(~corpus.is_test(target, test_share, settings.seed), topic_counts)
    return fit_features(
        corpus.documents(target), corpus.tag_encoder, {HOLDOUT: split}, settings
    )


def fold_features(
    corpus: Corpus,
    target: str,
    topic_counts: Mapping[tuple[int, int], Sequence[int]],
    professor_filter: Column | None = None,
    settings: TopicSettings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> Features:
    """Build features for each ``(num_folds, fold)`` and its topic counts, fitting on the other folds only.

    ``professor_filter`` selects the professors whose documents are split. For ``n`` folds, each row's fold assignment
    is stored in ``fold_of_n``.
    """
    predicate = F.lit(True) if professor_filter is None else professor_filter
    fold_cols = {f"fold_of_{num_folds}": num_folds for num_folds, _ in topic_counts}
    assignments = splits.assign_folds(
        corpus.professor_sizes(target).filter(predicate), fold_cols
    ).drop("row_count")
    documents = lookup_join(
        corpus.documents(target).filter(predicate),
        materialize(assignments),
        ["prof_id"],
        "inner",
    )
    cv_splits = {
        (num_folds, fold): Split(F.col(f"fold_of_{num_folds}") != fold, counts)
        for (num_folds, fold), counts in topic_counts.items()
    }
    return fit_features(documents, corpus.tag_encoder, cv_splits, settings, folder)


def predict_train_and_test(features: Features, learner: Learner) -> DataFrame:
    """Fit on the training rows and score all rows, adding ``side`` and the expanded ``features`` vector."""
    scored = learner.fit(features.training_set()).transform(features.rows)
    return scored.select(
        "*", splits.side(~F.col("is_train")), features.vector().alias("features")
    )


def predict_held_out(
    features: Features, training_set: TrainingSet, learner: Learner
) -> DataFrame:
    """Score the held-out rows of each fit in ``training_set``, returning ``true_rating`` and ``predicted_rating``."""
    scored = learner.fit(training_set).transform(features.held_out(training_set.fits))
    return scored.withColumnsRenamed(
        {"rating": "true_rating", "predicted": "predicted_rating"}
    )


def train_topic_summary(features: Features, fit_id: int) -> DataFrame:
    """Summarize the topics of one fit, grouping its training rows by dominant topic."""
    train_df = features.rows.filter(F.col("is_train") & (F.col("fit") == fit_id))
    topic_assignments = train_df.withColumn(
        "dominant_topic", dominant_topic(F.col("dense"))
    )
    return topic_summary(topic_assignments, features.models[fit_id].topic_model)


def tag_effects(reviews: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Fit a ridge regression per target on tag flags only and return each tag's ``coefficient`` and ``row_count``.

    Reviews with the same tags and rating are aggregated into one weighted row, which keeps the training set small.
    """
    spark = reviews.sparkSession
    combinations = materialize(
        cleaning.with_labels(reviews, targets)
        .groupBy("tags", *targets)
        .agg(F.count("*").alias("copies"))
    )
    encoder = TagEncoder.fit(combinations)
    train_df = cleaning.unpivot_targets(
        encoder.encode(combinations), targets
    ).withColumns(
        {
            "fit": (
                F.array_position(F.lit(list(targets)), F.col("target_col")) - 1
            ).cast("int"),
            "key": F.xxhash64("tags"),
            "dense": F.array().cast("array<double>"),
        }
    )
    ridge = LinearLearner(SquaredError(), tolerance=1e-12)
    coefs_by_fit = (
        {}
        if train_df.isEmpty()
        else ridge.fit(TrainingSet.merge_copies(train_df, encoder.count)).coefficients
    )
    # Treat the intercept as a flag at index 0 that is set on every row.
    effects = (
        (targets[fit_id], *effect)
        for fit_id, coefs in coefs_by_fit.items()
        for effect in enumerate(coefs[0, 0])
    )
    flags = train_df.select(
        "target_col", "copies", F.explode(F.array_prepend("flags", -1)).alias("flag")
    )
    row_counts = flags.groupBy("target_col", (F.col("flag") + 1).alias("place")).agg(
        F.sum("copies").alias("row_count")
    )
    return (
        create_small_df(
            spark, effects, "target_col string, place int, coefficient double"
        )
        .join(
            with_global_rank(encoder.columns, ["column_name"], "place"), "place", "left"
        )
        .join(row_counts, ["target_col", "place"], "left")
        .select(
            "target_col",
            F.col("column_name").alias("feature_name"),
            "coefficient",
            "row_count",
        )
        .fillna({"feature_name": "intercept", "row_count": 0})
    )
