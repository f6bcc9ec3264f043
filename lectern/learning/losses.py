"""Loss functions for the linear rating models, each with a rule for converting raw scores to a rating."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.ratings import (
    RATINGS,
    argmax_position,
    nearest_rating,
    ordinal_probabilities,
)
from lectern.learning.arrays import SATURATED_LOGIT, log_odds, log_softmax, sigmoid

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]

_RATING_SCALE = np.array(RATINGS)[:, None]


@dataclass(frozen=True)
class Loss(ABC):
    """Base class for losses on the raw scores of one or more linear functions.

    Arrays have one row per function and one column per review.
    """

    name: ClassVar[str]
    functions: ClassVar[int]
    penalizes_intercept = False
    # Maximum change in a raw score before the local quadratic approximation becomes unreliable.
    reach = np.inf

    @property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Function indices ``(i, j)`` of the Hessian entries that can be non-zero."""
        return np.arange(self.functions), np.arange(self.functions)

    @abstractmethod
    def intercepts(self, class_priors: np.ndarray) -> np.ndarray:
        """Return the initial intercepts, given the relative frequency of each rating."""

    @abstractmethod
    def derivatives(self, raw_scores: np.ndarray, ratings: np.ndarray) -> Derivatives:
        """Return each review's loss, gradient and Hessian entries (ordered as in ``pairs``)."""

    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        """Convert raw scores to the model's output scores."""
        return raw_scores

    def decide(self, scores: Column, seen: Column) -> Column:
        """Predict a rating from the scores. ``seen`` marks the ratings that occurred in training."""
        return argmax_position(
            F.zip_with(scores, seen, lambda score, is_seen: F.when(is_seen, score))
        )


class Softmax(Loss):
    """Multinomial log loss over the five ratings."""

    name, functions, reach = "softmax", len(RATINGS), 3.0

    @property
    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(self.functions)

    def intercepts(self, class_priors: np.ndarray) -> np.ndarray:
        return np.log(
            class_priors,
            out=np.full(len(class_priors), -SATURATED_LOGIT),
            where=class_priors > 0,
        )

    def derivatives(self, raw_scores: np.ndarray, ratings: np.ndarray) -> Derivatives:
        log_probabilities = log_softmax(raw_scores)
        targets = ratings == _RATING_SCALE
        probabilities, (i, j) = np.exp(log_probabilities), self.pairs
        hessians = probabilities[i] * ((i == j)[:, None] - probabilities[j])
        return (
            -(log_probabilities * targets).sum(axis=0),
            probabilities - targets,
            hessians,
        )

    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.exp(log_softmax(raw_scores))


class Cumulative(Loss):
    """Ordinal loss: the sum of binary log losses for whether the rating exceeds 1, 2, 3 and 4."""

    name, functions = "cumulative", len(RATINGS) - 1

    def intercepts(self, class_priors: np.ndarray) -> np.ndarray:
        cumulative_priors = np.cumsum(class_priors)
        return -log_odds(cumulative_priors[:-1] / cumulative_priors[-1])

    def derivatives(self, raw_scores: np.ndarray, ratings: np.ndarray) -> Derivatives:
        probabilities = sigmoid(raw_scores)
        targets = ratings > _RATING_SCALE[:-1]
        losses = np.logaddexp(0, np.where(targets, -raw_scores, raw_scores))
        return (
            losses.sum(axis=0),
            probabilities - targets,
            probabilities * (1 - probabilities),
        )

    def link(self, raw_scores: np.ndarray) -> np.ndarray:
        return sigmoid(raw_scores)

    def decide(self, scores: Column, seen: Column) -> Column:
        return argmax_position(ordinal_probabilities(scores))


class SquaredHinge(Loss):
    """One-vs-rest squared hinge loss."""

    name, functions, penalizes_intercept = "squared_hinge", len(RATINGS), True

    def intercepts(self, class_priors: np.ndarray) -> np.ndarray:
        return np.zeros(self.functions)

    def derivatives(self, raw_scores: np.ndarray, ratings: np.ndarray) -> Derivatives:
        signs = np.where(ratings == _RATING_SCALE, 1.0, -1.0)
        slack = np.maximum(1 - signs * raw_scores, 0)
        return (slack**2).sum(axis=0), -2 * signs * slack, 2.0 * (slack > 0)


class SquaredError(Loss):
    """Half the squared error of the numeric rating. Combined with the L2 penalty, this is ridge regression."""

    name, functions = "squared_error", 1

    def intercepts(self, class_priors: np.ndarray) -> np.ndarray:
        return class_priors @ _RATING_SCALE

    def derivatives(self, raw_scores: np.ndarray, ratings: np.ndarray) -> Derivatives:
        errors = raw_scores - ratings
        return errors[0] ** 2 / 2, errors, np.ones_like(errors)

    def decide(self, scores: Column, seen: Column) -> Column:
        return nearest_rating(scores[0])


LOSSES = {
    loss.name: loss
    for loss in (Softmax(), Cumulative(), SquaredHinge(), SquaredError())
}
