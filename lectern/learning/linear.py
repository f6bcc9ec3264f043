"""Linear rating models: multinomial and ordinal logistic regression, a support vector classifier, and ridge.

Each minimizes a summed loss plus an L2 penalty (half the sum of squared coefficients). A single scan aggregates the
loss, gradient and Hessian of every fit and every bagged ensemble member, so hundreds of models converge together in
about ten scans. Spark ML would need dozens of scans per model, and has no squared hinge loss.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.ratings import LOWEST, RATINGS
from lectern.learning.arrays import (
    poisson_counts,
    parent_indices,
    to_lists,
    to_matrix,
    uniform_draws,
)
from lectern.learning.descent import EvaluationRequest, Solution, minimize
from lectern.learning.losses import LOSSES, Loss
from lectern.learning.passes import Statistics, Sums, apply_per_fit, scanning
from lectern.learning.training import MODEL_FILE, TrainingSet, rows_by_fit
from lectern.sources import files

# Maximum number of frequent flags in the leading Hessian block, alongside the intercept and the dense features.
# This only affects the number of scans, not the solution.
_MAX_FREQUENT_FLAGS = 96
# At or above this row count, scans are expensive, the penalty no longer limits the step size, and bagged members have
# similar solutions.
_LARGE_FIT_ROWS = 50_000


class ConvergenceWarning(UserWarning):
    """A fit reached the iteration limit before converging."""


class _DesignMatrix:
    """Design matrix for one batch: an intercept column, the dense features, and sparsely stored binary flags."""

    def __init__(
        self,
        dense: pa.Array,
        flags: pa.Array,
        width: int,
        leading_columns: np.ndarray | None = None,
    ) -> None:
        self._leading = leading_columns
        self._dense = np.column_stack([np.ones(len(dense)), to_matrix(dense)])
        self._width = width
        self._flag_rows = parent_indices(flags.value_lengths().to_numpy())
        self._flag_columns = self._dense.shape[1] + flags.flatten().to_numpy().astype(
            np.intp
        )

    def values(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the raw scores, with one row per linear function and one column per review."""
        num_rows, num_dense = self._dense.shape
        flag_scores = [
            np.bincount(self._flag_rows, coef[self._flag_columns], num_rows)
            for coef in coefficients
        ]
        return coefficients[:, :num_dense] @ self._dense.T + flag_scores

    def column_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return ``weights @ X**power`` for the design matrix ``X``. ``weights`` has one column per review."""
        sums = np.array(
            [
                np.bincount(self._flag_columns, row[self._flag_rows], self._width)
                for row in weights
            ],
            float,
        )
        sums[:, : self._dense.shape[1]] = weights @ self._dense**power
        return sums

    def grams(self, weights: np.ndarray) -> np.ndarray:
        """Return the lower triangle of the leading columns' weighted Gram matrix for each row of ``weights``."""
        return np.hstack(
            [
                weights[:, row_indices] @ products
                for row_indices, products in self._products
            ]
        )

    @cached_property
    def _products(self) -> list[tuple[np.ndarray | slice, np.ndarray]]:
        """For each leading column ``j``, its possibly non-zero rows and its products with columns ``0..j`` in them."""
        num_dense = self._dense.shape[1]
        matrix = np.pad(self._dense, [(0, 0), (0, len(self._leading) - num_dense)])
        rows_per_flag = [
            self._flag_rows[self._flag_columns == column]
            for column in self._leading[num_dense:]
        ]
        for column, row_indices in enumerate(rows_per_flag, num_dense):
            matrix[row_indices, column] = 1
        return [
            (
                row_indices,
                matrix[row_indices, : column + 1] * matrix[row_indices, column, None],
            )
            for column, row_indices in enumerate(
                [*[slice(None)] * num_dense, *rows_per_flag]
            )
        ]


@dataclass(frozen=True)
class LinearModel:
    """Fitted linear models, keyed by fit ID.

    Each ``coefficients[fit_id][member, function]`` is a vector with the intercept first. ``seen[fit_id]`` marks the
    ratings that occurred in training.
    """

    loss: Loss
    coefficients: Mapping[int, np.ndarray]
    seen: Mapping[int, list[bool]]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the ``scores`` column, averaged over the ensemble members, and the ``predicted`` column."""
        loss = self.loss

        def score_batch(
            member_coefs: np.ndarray, dense: pa.Array, flags: pa.Array
        ) -> pa.Array:
            design = _DesignMatrix(dense, flags, member_coefs.shape[2])
            return to_lists(
                np.mean(
                    [loss.link(design.values(coef)) for coef in member_coefs], axis=0
                ).T
            )

        seen = F.create_map(
            *(F.lit(part) for entry in self.seen.items() for part in entry)
        )[F.col("fit")]
        scored_df = rows.withColumn(
            "scores",
            apply_per_fit(
                rows.sparkSession, score_batch, self.coefficients, ["dense", "flags"]
            ),
        )
        return scored_df.withColumn("predicted", loss.decide(F.col("scores"), seen))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model as a JSON file."""
        fits = [
            {
                "fit": fit_id,
                "seen": self.seen[fit_id],
                "coefficients": member_coefs.tolist(),
            }
            for fit_id, member_coefs in self.coefficients.items()
        ]
        files.write_json(
            spark,
            f"{folder}/{MODEL_FILE}",
            {"kind": "linear", "loss": self.loss.name, "fits": fits},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        model_json = files.read_json(spark, f"{folder}/{MODEL_FILE}")
        coefficients = {
            entry["fit"]: np.array(entry["coefficients"])
            for entry in model_json["fits"]
        }
        return cls(
            LOSSES[model_json["loss"]],
            coefficients,
            {entry["fit"]: entry["seen"] for entry in model_json["fits"]},
        )


@dataclass(frozen=True)
class Bagging:
    """Bagging settings: train ``members`` models on bootstrap samples with expected sampling fraction ``share``."""

    members: int = 10
    share: float = 0.8
    seed: int = 42

    def weights(self, keys: np.ndarray, copies: np.ndarray, member: int) -> np.ndarray:
        """Return each row's Poisson bootstrap count for ``member``, accounting for its number of copies."""
        return poisson_counts(
            self.share * copies, uniform_draws(keys, self.seed, member)
        )


def _most_frequent_flags(training: TrainingSet) -> np.ndarray:
    if training.flag_count <= _MAX_FREQUENT_FLAGS:
        return np.arange(training.flag_count)
    flags_df = training.reviews.select(
        F.explode("flags").alias("flag"), F.array_max("views.copies").alias("copies")
    )
    counts_df = (
        flags_df.groupBy("flag")
        .agg(F.sum("copies").alias("uses"))
        .orderBy(F.desc("uses"), "flag")
    )
    return np.array([row.flag for row in counts_df.take(_MAX_FREQUENT_FLAGS)], int)


@dataclass(frozen=True)
class LinearLearner:
    """Learner for linear rating models.

    A fit converges when the predicted improvement of the next step is below ``tolerance``. Reaching
    ``max_iterations`` first emits a :class:`ConvergenceWarning`.
    """

    loss: Loss
    max_iterations: int = 2000
    bagging: Bagging | None = None
    tolerance: float = 1e-5

    def fit(self, training: TrainingSet) -> LinearModel:
        """Train one model, or one bagged ensemble, per fit ID."""
        solutions = dict(sorted(self._solve(training)))
        if num_unconverged := sum(
            not solution.converged for solution in solutions.values()
        ):
            message = f"{num_unconverged} of {len(solutions)} fits did not converge in {self.max_iterations} iterations."
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
        coefficients = {
            fit_id: np.array(
                [
                    solution.coefficients
                    for (solution_fit_id, _), solution in solutions.items()
                    if solution_fit_id == fit_id
                ]
            )
            for fit_id in training.fits
        }
        seen = {
            fit_id: (summary.rating_counts > 0).tolist()
            for fit_id, summary in training.fits.items()
        }
        return LinearModel(self.loss, coefficients, seen)

    def _solve(
        self, training: TrainingSet
    ) -> Iterator[tuple[tuple[int, int], Solution]]:
        """Yield a solution per fit and member, warm-starting members of large fits from the full-data optimum."""
        frequent_flags = _most_frequent_flags(training)

        def init_coefficients(fit_id: int, weights: np.ndarray) -> np.ndarray:
            coefficients = np.zeros(
                (
                    self.loss.functions,
                    1 + training.fits[fit_id].dense_count + training.flag_count,
                )
            )
            coefficients[:, 0] = self.loss.intercepts(weights / weights.sum())
            return coefficients

        with scanning(training.reviews) as aggregate:
            rating_counts = {
                (fit_id, 0): summary.rating_counts
                for fit_id, summary in training.fits.items()
            }
            sampled_counts = (
                aggregate(self._rating_weights, None) if self.bagging else rating_counts
            )
            initial_coefs = {
                key: init_coefficients(key[0], weights)
                for key, weights in sampled_counts.items()
                if weights.any()
            }
            if self.bagging:
                large_fit_ids = (
                    fit_id
                    for fit_id, summary in training.fits.items()
                    if summary.distinct_rows >= _LARGE_FIT_ROWS
                )
                full_data_initial_coefs = {
                    (fit_id, 0): init_coefficients(fit_id, rating_counts[fit_id, 0])
                    for fit_id in large_fit_ids
                }
                for (fit_id, _), solution in replace(self, bagging=None)._search(
                    aggregate, training, frequent_flags, full_data_initial_coefs
                ):
                    warm_start_keys = (
                        key
                        for key in sampled_counts
                        if key[0] == fit_id
                        and sampled_counts[key][rating_counts[fit_id, 0] > 0].all()
                    )
                    initial_coefs |= dict.fromkeys(
                        warm_start_keys, solution.coefficients
                    )
            yield from self._search(aggregate, training, frequent_flags, initial_coefs)

    def _search(
        self,
        aggregate: Callable[..., Sums],
        training: TrainingSet,
        flags: np.ndarray,
        initial_coefs: Mapping[tuple[int, int], np.ndarray],
    ) -> Iterator[tuple[tuple[int, int], Solution]]:
        """Yield a solution for each entry of ``initial_coefs``. All active optimizers share each scan."""
        dense_counts = {
            fit_id: 1 + summary.dense_count for fit_id, summary in training.fits.items()
        }
        leading_columns = {
            fit_id: np.append(np.arange(count), count + flags)
            for fit_id, count in dense_counts.items()
        }
        optimizers = {}
        for (fit_id, member), coef in initial_coefs.items():
            # Flags are binary, so a step in a flag's coefficient shifts its rows' raw scores by the same amount.
            max_step = np.full(coef.shape[1], np.inf)
            if training.fits[fit_id].distinct_rows >= _LARGE_FIT_ROWS:
                max_step[dense_counts[fit_id] :] = self.loss.reach
            optimizers[fit_id, member] = minimize(
                self.loss,
                coef,
                leading_columns[fit_id],
                self.tolerance,
                self.max_iterations,
                max_step,
            )
        requests = {key: next(optimizer) for key, optimizer in optimizers.items()}
        while requests:
            for key, sums in aggregate(
                self._answer, (requests, leading_columns)
            ).items():
                try:
                    requests[key] = optimizers[key].send(sums)
                except StopIteration as stop:
                    del requests[key]
                    yield key, stop.value

    def _samples(self, rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        keys = rows["key"].to_numpy()
        copies = rows["copies"].to_numpy().astype(float)
        if self.bagging is None:
            yield 0, copies
        else:
            yield from (
                (member, self.bagging.weights(keys, copies, member))
                for member in range(self.bagging.members)
            )

    def _rating_weights(self, reviews: pa.RecordBatch, _: None) -> Statistics:
        for fit_id, rows in rows_by_fit(reviews):
            for member, weights in self._samples(rows):
                yield (fit_id, member), np.bincount(
                    rows["rating"].to_numpy() - LOWEST, weights, len(RATINGS)
                )

    def _answer(
        self,
        reviews: pa.RecordBatch,
        asked: tuple[
            Mapping[tuple[int, int], EvaluationRequest], Mapping[int, np.ndarray]
        ],
    ) -> Statistics:
        requests, leading_columns = asked
        widths = {
            fit_id: request.point.shape[1] for (fit_id, _), request in requests.items()
        }
        for fit_id, rows in rows_by_fit(reviews):
            if fit_id in widths:
                design = _DesignMatrix(
                    rows["dense"],
                    rows["flags"],
                    widths[fit_id],
                    leading_columns[fit_id],
                )
                for member, weights in self._samples(rows):
                    if request := requests.get((fit_id, member)):
                        yield (fit_id, member), self._sums(
                            design, rows["rating"].to_numpy(), weights, request
                        )

    def _sums(
        self,
        design: _DesignMatrix,
        ratings: np.ndarray,
        weights: np.ndarray,
        request: EvaluationRequest,
    ) -> np.ndarray:
        losses, gradients, hessians = self.loss.derivatives(
            design.values(request.point), ratings
        )
        hessians = hessians * weights
        if request.direction is None:
            diagonal = design.column_sums(hessians[np.equal(*self.loss.pairs)], power=2)
            statistics = (
                losses @ weights,
                design.column_sums(gradients * weights),
                diagonal,
                design.grams(hessians),
            )
            return np.concatenate(statistics, axis=None)
        score_deltas = design.values(request.direction)
        hessian_products = np.zeros_like(gradients)
        for i, j, hessian_ij in zip(*self.loss.pairs, hessians):
            hessian_products[i] += hessian_ij * score_deltas[j]
            hessian_products[j] += hessian_ij * score_deltas[i] * (i != j)
        return design.column_sums(hessian_products)
