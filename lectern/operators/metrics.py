"""Evaluation metrics for predicted ratings.

Metrics are derived from a table with one row per evaluated configuration, holding its 25 confusion matrix counts.
Building that table takes a single aggregation, regardless of data skew across configurations.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.numbers import ratio_or_zero
from lectern.functions.ratings import HIGHEST, LOWEST, RATINGS
from lectern.operators.professors import get_primary_listings

CONFIGURATION_KEYS = ("run_id", "target_col", "model", "k")
SCORES = ("accuracy", "macro_f1", "mae")


def has_valid_ratings() -> Column:
    """Check that ``true_rating`` and ``predicted_rating`` are both within the valid range."""
    return F.col("true_rating").between(LOWEST, HIGHEST) & F.col(
        "predicted_rating"
    ).between(LOWEST, HIGHEST)


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def _confusion_count(true_rating: int, predicted_rating: int) -> Column:
    return F.col(f"n_{true_rating}_{predicted_rating}")


def _support(rating: int) -> Column:
    return F.col(f"true_{rating}")


def _predicted_count(rating: int) -> Column:
    return F.col(f"predicted_{rating}")


def _f1(rating: int) -> Column:
    """Return the F1 score for a rating, or null if it appears in neither the labels nor the predictions."""
    return F.try_divide(
        2 * _confusion_count(rating, rating),
        _support(rating) + _predicted_count(rating),
    )


class ConfusionMatrix:
    """Confusion matrix counts for ``predictions`` grouped by ``keys``, and the reports derived from them.

    Each row contributes ``weight`` to the counts (1 by default).
    """

    def __init__(
        self,
        predictions: DataFrame,
        keys: Sequence[str] = CONFIGURATION_KEYS,
        weight: Column | int = 1,
    ) -> None:
        self.keys = list(keys)

        def weighted_count_if(condition: Column) -> Column:
            return F.sum(F.when(condition, weight).otherwise(0))

        pair = F.col("pair")
        counts_df = (
            predictions.withColumn(
                "pair",
                F.when(
                    has_valid_ratings(),
                    F.col("true_rating") * 10 + F.col("predicted_rating"),
                ),
            )
            .groupBy(*keys)
            .agg(
                weighted_count_if(pair.isNotNull()).alias("scored_rows"),
                weighted_count_if(pair.isNull()).alias("skipped_rows"),
                *(
                    weighted_count_if(pair == t * 10 + p).alias(f"n_{t}_{p}")
                    for t, p in product(RATINGS, RATINGS)
                ),
            )
        )
        self.counts = counts_df.select(
            "*",
            _sum_columns(_confusion_count(rating, rating) for rating in RATINGS).alias(
                "correct"
            ),
            *(
                _sum_columns(
                    _confusion_count(rating, other) for other in RATINGS
                ).alias(f"true_{rating}")
                for rating in RATINGS
            ),
            *(
                _sum_columns(
                    _confusion_count(other, rating) for other in RATINGS
                ).alias(f"predicted_{rating}")
                for rating in RATINGS
            ),
        )

    def _rows(self, rows: Iterable[dict[str, Column]]) -> DataFrame:
        structs = (
            F.struct(*(value.alias(name) for name, value in row.items()))
            for row in rows
        )
        return self.counts.select(*self.keys, F.inline(F.array(*structs)))

    def scores(self) -> DataFrame:
        """Compute accuracy, mean absolute error, and macro F1 over the ratings present in the labels or predictions."""
        total_abs_error = _sum_columns(
            abs(t - p) * _confusion_count(t, p)
            for t, p in product(RATINGS, RATINGS)
            if t != p
        )
        f1_values = F.array_compact(F.array(*map(_f1, RATINGS)))
        return self.counts.select(
            *self.keys,
            "scored_rows",
            "skipped_rows",
            F.try_divide("correct", "scored_rows").alias("accuracy"),
            F.try_divide(
                F.aggregate(f1_values, F.lit(0.0), lambda acc, x: acc + x),
                F.size(f1_values),
            ).alias("macro_f1"),
            F.try_divide(total_abs_error, "scored_rows").alias("mae"),
        )

    def confusion(self) -> DataFrame:
        """Return all 25 matrix cells, both as raw counts and normalized by the true rating's support."""
        cells_df = self._rows(
            {
                "true_rating": F.lit(t),
                "predicted_rating": F.lit(p),
                "row_count": _confusion_count(t, p),
                "support": _support(t),
            }
            for t, p in product(RATINGS, RATINGS)
        )
        return cells_df.withColumn(
            "row_share", ratio_or_zero(F.col("row_count"), F.col("support"))
        ).drop("support")

    def per_rating(self) -> DataFrame:
        """Return the prediction distribution and accuracy for each true rating."""
        ratings_df = self._rows(
            {
                "true_rating": F.lit(rating),
                "support": _support(rating),
                "predicted_counts": F.array(
                    *(_confusion_count(rating, other) for other in RATINGS)
                ),
                "correct_predictions": _confusion_count(rating, rating),
            }
            for rating in RATINGS
        )
        return ratings_df.withColumn(
            "accuracy_when_true",
            ratio_or_zero(F.col("correct_predictions"), F.col("support")),
        )

    def precision_recall(self) -> DataFrame:
        """Return precision, recall, F1 and support per rating, plus accuracy and the macro and weighted averages."""
        scored_rows = F.col("scored_rows")
        metrics = {
            "precision_value": [
                ratio_or_zero(
                    _confusion_count(rating, rating), _predicted_count(rating)
                )
                for rating in RATINGS
            ],
            "recall_value": [
                ratio_or_zero(_confusion_count(rating, rating), _support(rating))
                for rating in RATINGS
            ],
            "f1_value": [F.coalesce(_f1(rating), F.lit(0.0)) for rating in RATINGS],
        }

        def build_row(
            label: str, values: Iterable[Column], support: Column
        ) -> dict[str, Column]:
            return {
                "label": F.lit(label),
                **dict(zip(metrics, values)),
                "support": support,
            }

        def weighted_average(values: list[Column]) -> Column:
            return ratio_or_zero(
                _sum_columns(
                    value * _support(rating) for rating, value in zip(RATINGS, values)
                ),
                scored_rows,
            )

        null_value = F.lit(None).cast("double")
        return self._rows(
            [
                *(
                    build_row(str(rating), values, _support(rating))
                    for rating, *values in zip(RATINGS, *metrics.values())
                ),
                build_row(
                    "accuracy",
                    [
                        null_value,
                        null_value,
                        ratio_or_zero(F.col("correct"), scored_rows),
                    ],
                    scored_rows,
                ),
                build_row(
                    "macro avg",
                    (
                        _sum_columns(values) / len(RATINGS)
                        for values in metrics.values()
                    ),
                    scored_rows,
                ),
                build_row(
                    "weighted avg", map(weighted_average, metrics.values()), scored_rows
                ),
            ]
        )


def errors_by_department(predictions: DataFrame, professors: DataFrame) -> DataFrame:
    """Compute accuracy, MAE and bias per configuration and department. Unlisted professors have a null department."""
    error = F.col("predicted_rating") - F.col("true_rating")
    sums = {
        "accuracy": F.count_if(error == 0),
        "mae": F.sum(F.abs(error)),
        "bias": F.sum(error),
    }
    per_professor_df = (
        predictions.filter(has_valid_ratings())
        .groupBy(*CONFIGURATION_KEYS, "prof_id")
        .agg(
            F.count("*").alias("rows"),
            *(total.alias(name) for name, total in sums.items()),
        )
    )
    return (
        per_professor_df.join(get_primary_listings(professors), "prof_id", "left")
        .groupBy(*CONFIGURATION_KEYS, "department")
        .agg(
            F.sum("rows").alias("scored_rows"),
            *((F.sum(name) / F.sum("rows")).alias(name) for name in sums),
        )
    )
