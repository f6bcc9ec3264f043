"""Training data and common interfaces for rating models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.ratings import RATINGS
from lectern.learning.arrays import parent_indices
from lectern.learning.passes import group_indices_by_fit
from lectern.session import materialize

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class FitSummary:
    """Counts for one fit: ``distinct_rows``, rows per rating (including duplicates), and dense features."""

    distinct_rows: int
    rating_counts: np.ndarray
    dense_count: int

    @property
    def rows(self) -> int:
        """The total row count, including duplicates."""
        return int(self.rating_counts.sum())


@dataclass(frozen=True)
class TrainingSet:
    """Training reviews for one or more fits, with columns ``key``, ``rating``, ``flags`` and ``views``.

    One row can be shared by all fits that use a review; each view holds a ``fit`` and the review's ``copies`` and
    ``dense`` features for that fit. ``key`` is a hash of the review that seeds its random sampling.
    """

    reviews: DataFrame
    fits: Mapping[int, FitSummary]
    flag_count: int

    @classmethod
    def merge_copies(cls, df: DataFrame, flag_count: int) -> TrainingSet:
        """Deduplicate and materialize input with the :attr:`rows` schema, summing ``copies`` and grouping by review."""
        merged = (
            df.groupBy("fit", "key", "rating", "dense", "flags")
            .agg(F.sum("copies").alias("copies"))
            .groupBy("key", "rating", "flags")
            .agg(F.collect_list(F.struct("fit", "copies", "dense")).alias("views"))
        )
        return cls.of_reviews(materialize(merged), flag_count)

    @classmethod
    def of_rows(cls, df: DataFrame, flag_count: int) -> TrainingSet:
        """Materialize :attr:`rows`-shaped input that needs no deduplication, one review per row, without a shuffle."""
        views = F.array(F.struct("fit", "copies", "dense")).alias("views")
        return cls.of_reviews(
            materialize(df.select("key", "rating", "flags", views)), flag_count
        )

    @classmethod
    def of_reviews(cls, reviews: DataFrame, flag_count: int) -> TrainingSet:
        """Build a training set from already deduplicated reviews, computing a summary for each fit."""
        training = cls(
            reviews.select("key", "rating", "flags", "views"), {}, flag_count
        )
        per_rating = (
            F.sum(F.when(F.col("rating") == rating, F.col("copies")).otherwise(0))
            for rating in RATINGS
        )
        summaries = training.rows.groupBy("fit").agg(
            F.count("*"), F.array(*per_rating), F.max(F.size("dense"))
        )
        fits = {
            fit: FitSummary(size, np.array(counts), width)
            for fit, size, counts, width in summaries.collect()
        }
        if not fits:
            raise ValueError("There are no rows to learn from.")
        return replace(training, fits=dict(sorted(fits.items())))

    @property
    def rows(self) -> DataFrame:
        """One row per review and fit: ``key``, ``rating``, ``flags``, ``fit``, ``copies`` and ``dense``."""
        return self.reviews.select("key", "rating", "flags", F.inline("views"))

    def place_of_fit(self) -> Column:
        """Return the 0-based index of the row's ``fit`` among this set's fits."""
        return (F.array_position(F.lit(list(self.fits)), F.col("fit")) - 1).cast("int")


def rows_by_fit(reviews: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each fit and its :attr:`TrainingSet.rows` from a batch of reviews. Runs inside a task."""
    views = pa.RecordBatch.from_struct_array(reviews["views"].flatten())
    review_indices = parent_indices(reviews["views"].value_lengths().to_numpy())
    common = reviews.drop_columns("views")
    for fit, view_indices in group_indices_by_fit(views):
        columns = [
            *common.take(review_indices[view_indices]).columns,
            *views.take(view_indices).columns,
        ]
        yield fit, pa.record_batch(columns, [*common.column_names, *views.column_names])


class Model(Protocol):
    """One fitted model per fit."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the model's raw ``scores`` and the ``predicted`` rating to rows with ``fit``, ``dense`` and ``flags``."""

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the model to a directory, recording its ``kind`` in ``MODEL_FILE``."""


class Learner(Protocol):
    """An estimator: a model type and its hyperparameters."""

    def fit(self, training: TrainingSet) -> Model:
        """Train one model for each fit in the training set."""
