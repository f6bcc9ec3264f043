"""Stacking ensemble: a final model predicts the rating from the scores of base models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.learning.training import MODEL_FILE, Learner, Model, TrainingSet
from lectern.session import run_concurrently
from lectern.sources import files

_BUCKET_ROWS = 1_000_000


def split_stratified_halves(training: TrainingSet) -> TrainingSet:
    """Split each fit into two folds stratified by rating; fit ``f`` becomes fits ``2f`` and ``2f + 1``.

    Rows are hashed into buckets of bounded size. Within each bucket, rows are sorted by rating and their individual
    copies are assigned to the folds round-robin.
    """
    num_buckets = -(
        -max(summary.distinct_rows for summary in training.fits.values())
        // _BUCKET_ROWS
    )
    window = Window.partitionBy("fit", F.pmod("key", F.lit(num_buckets))).orderBy(
        "rating", "key"
    )
    copies = F.col("copies")
    starting_fold = (
        F.sum(copies).over(window.rowsBetween(Window.unboundedPreceding, 0)) - copies
    ) % 2
    first_fold_copies = F.floor((copies + 1 - starting_fold) / 2)
    fold_copies = F.posexplode(
        F.array("first_half", copies - F.col("first_half"))
    ).alias("half", "share")
    exploded_df = (
        training.rows.withColumn("first_half", first_fold_copies)
        .repartition("key")
        .select("*", fold_copies)
    )
    folds_df = exploded_df.withColumns(
        {"fit": 2 * F.col("fit") + F.col("half"), "copies": F.col("share")}
    )
    return TrainingSet.of_rows(folds_df.filter(copies > 0), training.flag_count)


def _scores_as_features(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Replace each row's features with the concatenated scores of all models."""
    df = df.withColumn("stacked", F.array().cast("array<double>"))
    for model in models:
        df = (
            model.transform(df)
            .withColumn("stacked", F.concat("stacked", "scores"))
            .drop("scores", "predicted")
        )
    return df.withColumns(
        {"dense": F.col("stacked"), "flags": F.array().cast("array<int>")}
    ).drop("stacked")


@dataclass(frozen=True)
class StackedModel:
    """Base models fitted on all training rows, and the final model that combines their scores."""

    bases: Sequence[Model]
    final: Model

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the final model's ``scores`` and ``predicted`` columns."""
        input_df = rows.withColumn("inputs", F.struct("dense", "flags"))
        scored_df = self.final.transform(_scores_as_features(self.bases, input_df))
        return scored_df.withColumns(
            {name: F.col("inputs")[name] for name in ("dense", "flags")}
        ).drop("inputs")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save each model to its own subfolder, and write a manifest that lists the final model last."""
        models = {f"base_{index}": model for index, model in enumerate(self.bases)} | {
            "final": self.final
        }
        for name, model in models.items():
            model.save(spark, f"{folder}/{name}")
        files.write_json(
            spark, f"{folder}/{MODEL_FILE}", {"kind": "stacked", "models": list(models)}
        )


@dataclass(frozen=True)
class Stacking:
    """Stacking learner that trains ``final`` only on out-of-fold scores from ``bases``."""

    bases: Sequence[Learner]
    final: Learner

    def fit(self, training: TrainingSet) -> StackedModel:
        """Fit the base models on each fold and on the full data, then the final model on the out-of-fold scores."""
        folds = split_stratified_halves(training)
        jobs = [
            (learner, dataset)
            for dataset in (folds, training)
            for learner in self.bases
        ]
        models = run_concurrently(
            training.reviews.sparkSession, lambda job: job[0].fit(job[1]), jobs
        )
        fold_models = models[: len(self.bases)]
        full_data_models = models[len(self.bases) :]

        out_of_fold_df = _scores_as_features(
            fold_models, folds.rows.withColumn("fit", F.col("fit").bitwiseXOR(1))
        )
        final_training = TrainingSet.of_rows(
            out_of_fold_df.withColumn("fit", F.shiftright("fit", 1)), flag_count=0
        )
        return StackedModel(full_data_models, self.final.fit(final_training))
