"""Tests for holdout models, model selection, model analysis and the end-to-end workflow."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from lectern.learning.corpus import Corpus
from lectern.learning.registry import create_learners
from lectern.learning.topics import TopicSettings
from lectern.learning.vocabulary import VocabularyLimits
from lectern.operators.words import stop_word_set
from lectern.plans import holdout
from lectern.sources.tables import read_table
from tests.support import assert_same_rows

SETTINGS = TopicSettings(VocabularyLimits(min_docs=15))


def load_inputs(spark, data_dir):
    return read_table(spark, data_dir, "reviews"), stop_word_set(
        read_table(spark, data_dir, "stop_words")
    )


def gain_over_majority_baseline(predictions, majority_class):
    """Return the accuracy gain and MAE ratio relative to always predicting ``majority_class``."""
    errors = (predictions.rating - predictions.predicted).abs()
    baseline_errors = (predictions.rating - majority_class).abs()
    return (errors == 0).mean() - (
        baseline_errors == 0
    ).mean(), errors.mean() / baseline_errors.mean()


@pytest.fixture(scope="module")
def features(spark, data):
    return holdout.holdout_features(
        Corpus(*load_inputs(spark, data), ["difficulty"]), "difficulty", [5]
    )


def test_holdout_data_does_not_leak_into_training(spark, tiny_data):
    reviews_df, stop_words = load_inputs(spark, tiny_data)
    is_test = Corpus(reviews_df, stop_words, ["clarity"]).is_test("clarity") & F.col(
        "comment_text"
    ).rlike("[a-z]{9}")
    changes = {
        "comment_text": F.concat("comment_text", F.lit(" brand new words")),
        "clarity_rating": 6 - F.col("clarity_rating"),
    }
    modified_df = reviews_df.withColumns(
        {
            name: F.when(is_test, expr).otherwise(F.col(name))
            for name, expr in changes.items()
        }
    )

    def get_train_predictions(df):
        fitted = holdout.holdout_features(
            Corpus(df, stop_words, ["clarity"]), "clarity", [3], settings=SETTINGS
        )
        scored_df = holdout.predict_train_and_test(
            fitted, create_learners()["bagging_linear"]
        )
        return scored_df.filter("is_train").select(
            "review_id", "rating", "features", "scores"
        )

    assert_same_rows(
        get_train_predictions(modified_df), get_train_predictions(reviews_df)
    )
