"""Test the pairwise ranker and its quantile threshold. Low-quality texts are generated by corrupting random words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lectern.llm import quality, queries
from lectern.llm.fitting import fit_logistic
from lectern.llm.quality_signals import FEATURE_NAMES, extract_features
from lectern.sources.tables import read_with_inferred_schema
from tests.llm.support import column, make_documents_df, random_words, table
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_noisy_text(seed, noise_pct):
    return " ".join(
        word + "###" * (position < noise_pct)
        for position, word in enumerate(random_words(seed, 100))
    )


def test_pairwise_loss_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ weights))
    margins = np.where(first_wins[:, None], differences, -differences)
    assert fit_logistic(margins, np.zeros(3), 1e-6) == pytest.approx(weights, abs=0.06)


def test_features_are_independent_of_other_texts_in_batch():
    empty_features, features, duplicate_features = extract_features(
        pa.array(["", "Ab ab ab ab, 12$$\n", "Ab ab ab ab, 12$$\n"])
    )
    char_ratios = [1 / 19, 2 / 19, 1 / 19, 2 / 19, 1 / 19]
    expected = [
        *char_ratios,
        np.log(6),
        np.log(1 + 13 / 5),
        4 / 5,
        np.log(4) / np.log(6),
        3 / 5,
        0,
    ]
    assert dict(zip(FEATURE_NAMES, features)) == pytest.approx(
        dict(zip(FEATURE_NAMES, expected))
    )
    assert not empty_features.any() and np.array_equal(features, duplicate_features)


def test_ranker_learns_order_from_preferences_and_thresholds_at_quantile(spark):
    documents_df = make_documents_df(
        spark, (make_noisy_text(noise_pct, noise_pct) for noise_pct in range(100))
    )
    pairs = [
        (winner, loser) for winner in range(100) for loser in range(winner + 1, 100, 7)
    ]
    ranker = quality.fit_ranker(
        documents_df,
        table(spark, "winner bigint, loser bigint", [*pairs, (None, 1), (500, 1)]),
    )
    classifier = quality.cut_at_quantile(documents_df, ranker, 0.25)
    scores, predicted = np.array(
        column(quality.score_quality(documents_df, classifier), "score", "predicted")
    ).T
    assert np.corrcoef(scores.argsort().argsort(), range(100))[0, 1] < -0.98
    assert (classifier.reject_share, predicted.sum()) == (0.25, 75)


def test_threshold_is_robust_to_label_noise_and_unlabelled_documents(spark):
    documents_df = make_documents_df(
        spark, (make_noisy_text(n, 90 * (n < 100)) for n in range(2000))
    )
    labels_df = table(
        spark, LABEL_SCHEMA, ((n, int((n >= 100) != (n % 25 == 0))) for n in range(500))
    )
    filtered_df = quality.drop_low_quality(
        documents_df, quality.fit_classifier(documents_df, labels_df, max_pairs=2000)
    )
    assert column(filtered_df, "doc_id") == list(range(100, 2000))


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], 1),
        ([(0, 1)], 1),
        ([(0, 0)], 0),
        ([(0, 0), (0, 1), (1, None), (None, 0), (9, 0), (2, 7)], 1),
    ],
    ids=["none", "only good", "only bad", "none usable"],
)
def test_predicts_constant_class_when_labels_yield_no_training_pairs(
    spark, labels, predicted
):
    documents_df = make_documents_df(spark, ["some text", "", None])
    scored_df = quality.score_quality(
        documents_df,
        quality.fit_classifier(documents_df, table(spark, LABEL_SCHEMA, labels)),
    )
    assert (
        column(scored_df.where("score BETWEEN 0 AND 1"), "predicted") == [predicted] * 3
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(spark, data, tmp_path):
    labels_df = read_with_inferred_schema(spark, data, "labels")
    scored_df = queries.quality_scores(spark, data)
    held_out_ids = [
        doc_id
        for doc_id in column(scored_df, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert column(scored_df.where("held_out"), "doc_id") == held_out_ids
    eval_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert (eval_pdf.predicted == eval_pdf.quality).groupby(
        eval_pdf.quality
    ).mean().min() >= 0.9

    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_with_inferred_schema(spark, data, "documents").select(
        "doc_id", "text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scored_df)
