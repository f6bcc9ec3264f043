"""Decode stored model outputs into ratings. Malformed score arrays produce nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.ratings import (
    RATINGS,
    argmax_position,
    nearest_rating,
    ordinal_probabilities,
    ordinal_shares,
)


def _valid_scores(model_family: str, expected_length: int) -> Column:
    scores = F.col("scores")
    is_complete = (F.array_size(scores) == expected_length) & F.forall(
        scores, lambda score: score.isNotNull()
    )
    return F.when((F.col("model_family") == model_family) & is_complete, scores)


def decode_scores(raw_scores: DataFrame) -> DataFrame:
    """Decode regression estimates and class scores into ratings, flagging predictions that were clipped."""
    estimate = F.get(_valid_scores("regressor", 1), 0)
    predicted = F.coalesce(
        nearest_rating(estimate),
        argmax_position(_valid_scores("classifier", len(RATINGS))),
    )
    return (
        raw_scores.filter(F.col("model_family").isin("regressor", "classifier"))
        .withColumn("predicted", predicted)
        .withColumn(
            "clipped",
            F.col("predicted") != F.coalesce(F.rint(estimate), F.col("predicted")),
        )
        .drop("scores")
    )


def decode_ordinal(raw_scores: DataFrame) -> DataFrame:
    """Decode four cumulative probabilities into five class probabilities and a rating, flagging non-monotonic inputs."""
    cumulative_probs = F.col("above")
    return (
        raw_scores.filter(F.col("model_family") == "ordinal")
        .withColumn("above", _valid_scores("ordinal", len(RATINGS) - 1))
        .withColumn("probabilities", ordinal_probabilities(cumulative_probs))
        .withColumn("predicted", argmax_position(F.col("probabilities")))
        .withColumn("crossed", F.array_min(ordinal_shares(cumulative_probs)) < 0)
        .drop("model_family", "scores", "above")
    )
