"""Registry of rating models by name. Any :class:`lectern.learning.training.Learner` implementation can be added."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from lectern.learning.boosting import GradientBoosting
from lectern.learning.ensembles import TreeModel
from lectern.learning.forest import RandomForest
from lectern.learning.gradient_trees import TreeLimits
from lectern.learning.linear import Bagging, LinearLearner, LinearModel
from lectern.learning.losses import Cumulative, Softmax, SquaredError, SquaredHinge
from lectern.learning.stacking import StackedModel, Stacking
from lectern.learning.training import MODEL_FILE, Learner, Model
from lectern.sources import files

# Maps each model name to a factory that takes a seed and returns a learner with default hyperparameters.
MODELS: dict[str, Callable[[int], Learner]] = {
    "multinomial_logreg": lambda seed: LinearLearner(Softmax()),
    "linear_svc": lambda seed: LinearLearner(SquaredHinge(), max_iterations=1000),
    "random_forest_cls": lambda seed: RandomForest(trees=300, seed=seed),
    "hist_gradient_boosting": lambda seed: GradientBoosting(
        TreeLimits(max_depth=8, max_leaves=31, min_leaf_rows=20),
        early_stopping_rows=10_000,
        seed=seed,
    ),
    "bagging_linear": lambda seed: LinearLearner(
        Softmax(), max_iterations=1000, bagging=Bagging(seed=seed)
    ),
    "stacking_lsvc_logreg_rf": lambda seed: Stacking(
        bases=(
            LinearLearner(SquaredHinge(), max_iterations=1000),
            LinearLearner(Softmax(), max_iterations=1000),
            RandomForest(trees=100, seed=seed),
        ),
        final=LinearLearner(Softmax(), max_iterations=1000),
    ),
    "ridge_regression_round": lambda seed: LinearLearner(SquaredError()),
    "ordinal_logistic": lambda seed: LinearLearner(Cumulative()),
    "xgboost_cls": lambda seed: GradientBoosting(
        TreeLimits(max_depth=6, min_leaf_curvature=1.0, leaf_penalty=1.0),
        row_share=0.9,
        feature_share=0.9,
        seed=seed,
    ),
}


def create_learners(names: Iterable[str] = (), seed: int = 42) -> dict[str, Learner]:
    """Create the named learners in order, or all of them if ``names`` is empty. Unknown names raise ``KeyError``."""
    names = list(names) or list(MODELS)
    unknown_names = [name for name in names if name not in MODELS]
    if unknown_names:
        raise KeyError(
            f"Unknown model {', '.join(unknown_names)}. Choose from {', '.join(MODELS)}."
        )
    return {name: MODELS[name](seed) for name in names}


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load a saved linear, tree or stacked model from ``folder``."""
    model_json = files.read_json(spark, f"{folder}/{MODEL_FILE}")
    if model_json["kind"] == "stacked":
        *base_models, final_model = (
            load_model(spark, f"{folder}/{name}") for name in model_json["models"]
        )
        return StackedModel(base_models, final_model)
    return {"linear": LinearModel, "trees": TreeModel}[model_json["kind"]].load(
        spark, folder
    )
