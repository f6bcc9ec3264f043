"""Paired statistical comparison of model configurations on the reviews that both have scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.metrics import CONFIGURATION_KEYS, has_valid_ratings
from lectern.operators.ranking import first_per_group
from lectern.session import materialize

_PAIR_KEYS = ["run_id", "target_col", "model_a", "k_a", "model_b", "k_b"]
_METRICS = ("accuracy", "mae")


def _paired_differences(predictions: DataFrame) -> DataFrame:
    """Count shared ``reviews`` and sum each metric's differences per configuration pair and professor.

    Pairs are generated from each review's predictions, whose count is bounded by the run's number of configurations.
    """
    latest_first = [
        F.desc(name)
        for name in ("scored_at", "predicted_rating", "true_rating", "prof_id")
    ]
    abs_error = F.abs(F.col("true_rating") - F.col("predicted_rating"))
    prediction_metrics = F.struct(
        "model",
        "k",
        (abs_error == 0).cast("int").alias("accuracy"),
        abs_error.alias("mae"),
    )
    pair_columns = {
        f"{name}_{side}": F.col(side)[name] for side in "ab" for name in ("model", "k")
    }
    return (
        first_per_group(
            predictions.filter(has_valid_ratings()),
            [*CONFIGURATION_KEYS, "review_id"],
            latest_first,
        )
        .groupBy("run_id", "target_col", "review_id", "true_rating", "prof_id")
        .agg(F.sort_array(F.collect_list(prediction_metrics)).alias("answers"))
        .select("*", F.posexplode("answers").alias("place", "b"))
        .withColumn("a", F.explode(F.slice("answers", 1, F.col("place"))))
        .withColumns(pair_columns)
        .groupBy(*_PAIR_KEYS, "prof_id")
        .agg(
            F.count("*").alias("reviews"),
            *(
                F.sum(F.col("a")[metric] - F.col("b")[metric]).alias(metric)
                for metric in _METRICS
            ),
        )
    )


def paired_comparison(predictions: DataFrame) -> DataFrame:
    """Compute the mean differences (a minus b) in accuracy and absolute error for each configuration pair in a run.

    Uses each configuration's latest valid prediction per review. Reviews of the same professor are not independent, so
    standard errors are clustered by professor; they are null if there is only one professor.
    """
    professor_diffs = materialize(_paired_differences(predictions))
    mean_diffs = professor_diffs.groupBy(*_PAIR_KEYS).agg(
        *(
            (F.sum(metric) / F.sum("reviews")).alias(f"{metric}_diff")
            for metric in _METRICS
        )
    )
    review_count = F.sum("reviews")
    professor_count = F.count("*")

    def estimate_diff(metric: str) -> list[Column]:
        sum_of_squares = F.sum(
            (F.col(metric) - F.col("reviews") * F.col(f"{metric}_diff")) ** 2
        )
        standard_error = (
            F.sqrt(sum_of_squares * F.try_divide(professor_count, professor_count - 1))
            / review_count
        )
        return [
            F.max(f"{metric}_diff").alias(f"{metric}_diff"),
            standard_error.alias(f"{metric}_se"),
        ]

    return (
        lookup_join(professor_diffs, mean_diffs, _PAIR_KEYS, "inner")
        .groupBy(*_PAIR_KEYS)
        .agg(
            review_count.alias("shared_reviews"),
            professor_count.alias("professors"),
            *estimate_diff("accuracy"),
            *estimate_diff("mae"),
        )
    )
