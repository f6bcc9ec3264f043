"""Gradient-boosted trees with log loss, using a one-vs-rest booster per rating."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lectern.functions.ratings import RATINGS
from lectern.learning.arrays import log_odds, sigmoid, uniform_draws
from lectern.learning.ensembles import MARGINS, MAX_ROWS, Sample, TreeModel, fit_parts
from lectern.learning.gradient_trees import TreeLimits, grow_tree
from lectern.learning.training import TrainingSet
from lectern.learning.trees import Ensemble, Trees


@dataclass(frozen=True)
class GradientBoosting:
    """Hyperparameters for a gradient-boosted model.

    Each booster trains on up to roughly ``max_rows`` reviews, and each tree subsamples ``row_share`` of the rows and
    ``feature_share`` of the features. Above ``early_stopping_rows`` rows, a booster holds out ``validation_share`` of
    them and stops early once validation loss has not improved for ``patience`` consecutive iterations.
    """

    limits: TreeLimits
    iterations: int = 300
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0
    early_stopping_rows: float = math.inf
    validation_share: float = 0.1
    patience: int = 10
    seed: int = 42
    bins: int = 64
    max_rows: int = MAX_ROWS

    def fit(self, training_set: TrainingSet) -> TreeModel:
        """Train the five one-vs-rest boosters for each fit."""
        return fit_parts(
            training_set,
            self._boost,
            MARGINS,
            len(RATINGS),
            self.bins,
            self.max_rows,
            self.seed,
        )

    def _drawn(
        self, sample: Sample, counts: np.ndarray, fraction: float, *seeds: int
    ) -> np.ndarray:
        """Randomly subsample a ``fraction`` of the data and return the sampled count for each row."""
        return np.floor(
            counts * fraction
            + (fraction < 1 and uniform_draws(sample.keys, self.seed, *seeds))
        )

    def _boost(self, sample: Sample, label: int) -> Ensemble:
        y_true = sample.labels == label
        num_features = sample.binned.feature_count
        base_margin = log_odds(np.average(y_true, weights=sample.copies))
        use_early_stopping = sample.copies.sum() > self.early_stopping_rows
        val_weights = self._drawn(
            sample, sample.copies, self.validation_share * use_early_stopping
        )
        val_idx = np.flatnonzero(val_weights)
        rng = np.random.default_rng([self.seed, label])

        margins = np.full(len(y_true), base_margin)
        trees = [Trees.stumps(1)]
        values = [[base_margin]]
        val_losses = []
        for iteration in range(
            self.iterations if num_features and 0 < y_true.sum() < len(y_true) else 0
        ):
            weights = self._drawn(
                sample, sample.copies - val_weights, self.row_share, label, iteration
            )
            probs = sigmoid(margins)
            grad_stats = np.array(
                [(probs - y_true) * weights, probs * (1 - probs) * weights, weights]
            )
            feature_mask = rng.permutation(num_features) < max(
                1, int(num_features * self.feature_share)
            )
            tree, node_values, leaf_idx = grow_tree(
                sample.binned, grad_stats, self.limits, self.bins, feature_mask
            )
            trees.append(tree)
            values.append(self.learning_rate * node_values)
            margins += values[-1].take(leaf_idx)
            val_losses.append(
                val_weights[val_idx]
                @ np.logaddexp(0, margins[val_idx] * (1 - 2.0 * y_true[val_idx]))
            )
            if (
                use_early_stopping
                and iteration - np.argmin(val_losses) >= self.patience
            ):
                break
        return Ensemble(
            sample.edges, *Trees.side_by_side(trees), np.concatenate(values)[:, None]
        )
