"""Test the rating models on small synthetic datasets against Spark ML, NumPy references and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lectern.learning.arrays import to_lists, uniform_draws
from lectern.learning.boosting import GradientBoosting
from lectern.learning.ensembles import sample_training_rows
from lectern.learning.forest import RandomForest
from lectern.learning.gradient_trees import TreeLimits
from lectern.learning.linear import Bagging, ConvergenceWarning
from lectern.learning.passes import scanning
from lectern.learning.registry import MODELS, create_learners, load_model
from lectern.learning.stacking import split_stratified_halves
from lectern.learning.training import TrainingSet
from lectern.learning.trees import Ensemble, Trees, quantile_edges
from lectern.session import scratch_scope
from tests.support import make_df

FLAGS = 4
SCHEMA = (
    "fit int, n int, rating int, copies bigint, dense array<double>, flags array<int>"
)
LEARNERS = create_learners()


class Sample:
    """Synthetic dataset whose rating depends on two topic weights and one flag. The fourth flag is never set."""

    def __init__(self, size, seed, topics=3, fit=0, ratings=(1, 5), rare_flags=0):
        rng = np.random.default_rng(seed)
        self.fit, self.topics = fit, topics
        weights = rng.random((size, topics)) * (rng.random((size, topics)) < 0.8)
        self.features = np.hstack(
            [weights, rng.random((size, FLAGS)) < [0.4, 0.2, 0.02, 0]]
        )
        signal = (
            2.7
            + 2.5 * (weights[:, 0] - weights[:, 1])
            + self.features[:, topics]
            + rng.normal(0, 0.4, size)
        )
        self.ratings = np.clip(np.rint(signal), *ratings).astype(int)
        self.copies = rng.choice([1, 1, 1, 3], size)
        self.features = np.hstack(
            [self.features, rng.random((size, rare_flags)) < 0.005]
        )

    def rows(self, spark):
        rows = (
            {
                "fit": self.fit,
                "n": n,
                "rating": self.ratings[n],
                "copies": self.copies[n],
                "dense": features[: self.topics].tolist(),
                "flags": np.flatnonzero(features[self.topics :]).tolist(),
            }
            for n, features in enumerate(self.features)
        )
        return make_df(spark, SCHEMA, rows).withColumn("key", F.xxhash64("n"))

    def training(self, spark):
        return TrainingSet.merge_copies(
            self.rows(spark), self.features.shape[1] - self.topics
        )

    def design(self):
        return np.column_stack([np.ones(len(self.features)), self.features])


def get_predictions(model, df):
    scored = (
        model.transform(df)
        .select("n", "scores", "predicted")
        .toPandas()
        .sort_values("n")
    )
    return np.vstack(scored.scores), scored.predicted.to_numpy()


@pytest.fixture(scope="module")
def sample():
    return Sample(600, seed=1)


@pytest.fixture(scope="module")
def training(spark, sample):
    return sample.training(spark)


def spark_ml_probabilities(spark, sample, labels, family):
    rows = (
        {"x": x.tolist(), "label": y, "copies": c}
        for x, y, c in zip(sample.features, labels.astype(float), sample.copies)
    )
    df = make_df(spark, "x array<double>, label double, copies bigint", rows).coalesce(
        1
    )
    df = df.withColumn("features", array_to_vector("x"))
    estimator = LogisticRegression(
        family=family,
        regParam=1 / sample.copies.sum(),
        standardization=False,
        weightCol="copies",
        tol=1e-10,
        maxIter=300,
    )
    return np.array(
        [row.probability.toArray() for row in estimator.fit(df).transform(df).collect()]
    )


def test_multinomial_regression_matches_spark_ml(spark, sample, training):
    scores, predicted = get_predictions(
        LEARNERS["multinomial_logreg"].fit(training), sample.rows(spark)
    )
    assert scores == pytest.approx(
        spark_ml_probabilities(spark, sample, sample.ratings - 1, "multinomial"),
        abs=1e-4,
    )
    assert np.array_equal(predicted, scores.argmax(axis=1) + 1)


def test_ordinal_regression_matches_spark_ml(spark, sample, training):
    scores, _ = get_predictions(
        LEARNERS["ordinal_logistic"].fit(training), sample.rows(spark)
    )
    for threshold, prob_above in enumerate(scores.T, start=1):
        assert prob_above == pytest.approx(
            spark_ml_probabilities(
                spark, sample, sample.ratings > threshold, "binomial"
            )[:, 1],
            abs=1e-4,
        )


def test_ridge_matches_closed_form_solution(spark, sample, training):
    design = sample.design()
    penalty = np.diag([0] + [1] * sample.features.shape[1])
    solution = np.linalg.solve(
        (design.T * sample.copies) @ design + penalty,
        (design.T * sample.copies) @ sample.ratings,
    )
    scores, predicted = get_predictions(
        LEARNERS["ridge_regression_round"].fit(training), sample.rows(spark)
    )
    assert scores[:, 0] == pytest.approx(design @ solution, abs=1e-9)
    assert np.array_equal(predicted, np.clip(np.rint(scores[:, 0]), 1, 5))


def test_linear_svc_converges_to_zero_gradient(sample, training):
    [coefficients] = LEARNERS["linear_svc"].fit(training).coefficients[0]
    for rating, weights in enumerate(coefficients, start=1):
        signed_design = (
            sample.design() * np.where(sample.ratings == rating, 1, -1)[:, None]
        )
        gradient = (
            weights
            - 2
            * (sample.copies * np.maximum(1 - signed_design @ weights, 0))
            @ signed_design
        )
        assert np.linalg.norm(gradient) < 1e-3


@pytest.mark.parametrize(
    "name",
    ["multinomial_logreg", "ordinal_logistic", "linear_svc", "ridge_regression_round"],
)
def test_linear_models_converge_with_500_features(spark, name):
    wide_sample = Sample(1500, seed=8, rare_flags=493)
    learner = LEARNERS[name]
    [coefficients] = learner.fit(wide_sample.training(spark)).coefficients[0]
    _, gradients, _ = learner.loss.derivatives(
        coefficients @ wide_sample.design().T, wide_sample.ratings
    )
    penalty = coefficients * ([learner.loss.penalizes_intercept] + [1] * 500)
    assert (
        np.linalg.norm(
            (gradients * wide_sample.copies) @ wide_sample.design() + penalty
        )
        < 1e-3
    )


def test_fit_warns_when_max_iterations_is_reached(training):
    with pytest.warns(
        ConvergenceWarning, match="1 of 1 fits did not converge in 2 iterations"
    ):
        replace(LEARNERS["multinomial_logreg"], max_iterations=2).fit(training)


@pytest.mark.parametrize("name", MODELS)
def test_saved_model_reproduces_scores_without_training_data(
    spark, sample, tmp_path, name
):
    with scratch_scope():
        model = LEARNERS[name].fit(sample.training(spark))
        expected, _ = get_predictions(model, sample.rows(spark))
        model.save(spark, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    for _ in range(2):
        assert np.array_equal(get_predictions(loaded, sample.rows(spark))[0], expected)


@pytest.mark.parametrize("copies", [1, 2, 50, 10**9])
def test_bootstrap_weights_match_sampling_with_replacement(copies):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    first, second = (
        Bagging().weights(keys, np.full(len(keys), copies), member)
        for member in range(2)
    )
    assert (first.mean(), first.var()) == pytest.approx(
        (0.8 * copies, 0.8 * copies), rel=0.03
    )
    assert np.array_equal(first, first.round())
    assert np.mean(first == 0) == pytest.approx(np.exp(-0.8 * copies), abs=0.005)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
    assert np.array_equal(
        uniform_draws(keys, 1)[::-1], uniform_draws(keys[::-1].copy(), 1)
    )


def reference_leaves(codes, gradients, hessians, copies, limits):
    """Grow a tree best-first with an exhaustive split search and return a row mask for each leaf."""

    def leaf_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + limits.leaf_penalty)

    def iter_splits(mask):
        for column in codes.T:
            for threshold in np.unique(column[mask]):
                left = mask & (column <= threshold)
                right = mask & (column > threshold)
                if min(copies[left].sum(), copies[right].sum()) >= limits.min_leaf_rows:
                    yield leaf_score(left) + leaf_score(right) - leaf_score(
                        mask
                    ), left, right

    leaves, depths = [np.ones(len(codes), bool)], [0]
    while len(leaves) != limits.max_leaves:
        splittable = [
            idx for idx, depth in enumerate(depths) if depth < limits.max_depth
        ]
        candidates = [
            (*split, idx)
            for idx in splittable
            for split in iter_splits(leaves[idx])
            if split[0] > 1e-7
        ]
        if not candidates:
            break
        _, left, right, idx = max(candidates, key=lambda candidate: candidate[0])
        leaves[idx : idx + 1], depths[idx : idx + 1] = [left, right], [
            depths[idx] + 1
        ] * 2
    return leaves


def reference_boosting(codes, labels, copies, settings):
    """Return the margins of a binary boosted ensemble built with ``reference_leaves``."""
    margins = np.full(len(labels), np.log(copies[labels].sum() / copies[~labels].sum()))
    for _ in range(settings.iterations):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients = (probabilities - labels) * copies
        hessians = probabilities * (1 - probabilities) * copies
        for mask in reference_leaves(
            codes, gradients, hessians, copies, settings.limits
        ):
            step = gradients[mask].sum() / (
                hessians[mask].sum() + settings.limits.leaf_penalty
            )
            margins[mask] -= settings.learning_rate * step
    return margins


@pytest.mark.parametrize(
    "learner",
    [
        GradientBoosting(
            TreeLimits(max_depth=3, min_leaf_rows=40, leaf_penalty=1.0),
            iterations=3,
            learning_rate=0.3,
        ),
        GradientBoosting(
            TreeLimits(max_depth=5, min_leaf_rows=40, max_leaves=6),
            iterations=3,
            learning_rate=0.3,
        ),
    ],
    ids=["by depth", "best leaf first"],
)
def test_boosting_matches_exhaustive_split_search(spark, sample, training, learner):
    edges = quantile_edges(sample.features, learner.bins)
    codes = np.column_stack(list(map(np.searchsorted, edges, sample.features.T)))
    margins = np.array(
        [
            reference_boosting(codes, sample.ratings == rating, sample.copies, learner)
            for rating in range(1, 6)
        ]
    )
    expected = 1 / (1 + np.exp(-margins.T))
    scores, _ = get_predictions(learner.fit(training), sample.rows(spark))
    assert scores == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True), abs=1e-9
    )


def ensembles(model):
    return [Ensemble.from_bytes(part.ensemble) for part in model.parts.collect()]


def reference_totals(ensemble, sample):
    """Return the ``totals`` arguments for the sample and the expected result from traversing every tree."""
    bins = map(np.searchsorted, ensemble.edges, sample.features.T)
    dense, flags = np.hsplit(sample.features, [sample.topics])
    codes = np.column_stack([*bins, flags])
    trees = ensemble.trees
    totals = np.zeros(1)
    for root in ensemble.roots:
        nodes = np.full(len(codes), root)
        while not trees.is_leaf()[nodes].all():
            nodes = trees.left[nodes] + (
                codes[np.arange(len(codes)), trees.feature[nodes]]
                > trees.threshold[nodes]
            )
        totals = totals + ensemble.values[nodes]
    return (
        to_lists(dense),
        pa.array(list(map(np.flatnonzero, flags))),
        flags.shape[1],
    ), totals


@pytest.mark.parametrize("name", ["hist_gradient_boosting", "xgboost_cls"])
def test_boosted_trees_are_scored_without_traversal(spark, monkeypatch, name):
    dataset = Sample(3000, seed=5)
    dataset.features = np.hstack(
        [
            dataset.features,
            np.random.default_rng(0).random((3000, 15)) < dataset.ratings[:, None] / 9,
        ]
    )
    boosters = ensembles(
        replace(LEARNERS[name], iterations=10).fit(dataset.training(spark))
    )
    monkeypatch.delattr(Trees, "step")
    for booster in boosters:
        features, expected = reference_totals(booster, dataset)
        assert booster.totals(*features) == pytest.approx(expected, abs=1e-12)


def test_large_batches_traverse_one_deep_tree_at_a_time(training, monkeypatch):
    [ensemble] = ensembles(RandomForest(trees=4).fit(training))
    features, expected = reference_totals(ensemble, Sample(50_000, seed=5))
    original_step, root_counts = Trees.step, []

    def spy_step(trees, binned, rows, nodes):
        root_counts.append(np.isin(ensemble.roots, nodes).sum())
        return original_step(trees, binned, rows, nodes)

    monkeypatch.setattr(Trees, "step", spy_step)
    assert (
        np.array_equal(ensemble.totals(*features), expected) and max(root_counts) == 1
    )


def test_boosting_stops_early_only_above_row_threshold(training):
    learner = GradientBoosting(
        TreeLimits(max_depth=4, min_leaf_rows=5),
        iterations=30,
        learning_rate=0.9,
        patience=1,
    )
    early_stopped, full = (
        replace(learner, early_stopping_rows=threshold).fit(training)
        for threshold in (100, 10_000)
    )
    assert (
        max(len(e.roots) for e in ensembles(early_stopped))
        < min(len(e.roots) for e in ensembles(full))
        == 31
    )


def test_quantile_bins_follow_data_distribution():
    values = np.column_stack(
        [np.random.default_rng(0).lognormal(5, 2, 1000), np.arange(1000) % 3]
    )
    continuous_edges, discrete_edges = quantile_edges(values, 10)
    assert np.bincount(
        np.searchsorted(continuous_edges, values[:, 0])
    ) == pytest.approx(100, abs=1)
    assert discrete_edges[:3].tolist() == [0.5, 1.5, np.inf]


def test_tree_models_train_each_part_on_a_bounded_sample_and_score_all_rows(spark):
    large_sample = Sample(3000, seed=3)
    holdout = Sample(1500, seed=4)
    training = large_sample.training(spark)
    sampled_rows = sample_training_rows(
        training, parts=15, max_rows=600, seed=1
    ).toPandas()
    assert (
        sampled_rows.groupby("part").size().between(500, 700).all()
        and sampled_rows.key.nunique() > 2800
    )

    for learner in (
        RandomForest(trees=45, trees_per_grove=3),
        LEARNERS["hist_gradient_boosting"],
    ):
        full, sampled = (
            replace(learner, max_rows=max_rows).fit(training)
            for max_rows in (3000, 1500)
        )
        (_, baseline), (scores, predicted) = (
            get_predictions(model, holdout.rows(spark)) for model in (full, sampled)
        )
        assert scores.sum(axis=1) == pytest.approx(np.ones(1500))
        assert (
            np.mean(predicted == holdout.ratings)
            > np.mean(baseline == holdout.ratings) - 0.03
        )


def test_tree_scoring_uses_bounded_batches(spark, training, monkeypatch):
    class FakeEnsemble:
        """Ensemble stub that reports the size of each scoring batch, in megabytes, as its score."""

        @classmethod
        def from_bytes(cls, content):
            return cls()

        def totals(self, dense, flags, flag_count):
            return np.tile([dense.nbytes / 2**20, 1], (len(dense), 1))

    model = RandomForest(trees=1).fit(training)
    monkeypatch.setattr("lectern.learning.ensembles.Ensemble", FakeEnsemble)
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "0 fit", "array_repeat(0d, 50) dense", "array(0) flags"
    )
    count, max_batch_mb = (
        model.transform(df).selectExpr("count(*)", "max(scores[0] / scores[1])").first()
    )
    assert count == 100_000 and max_batch_mb < 20


def test_each_forest_tree_splits_its_root_on_its_own_bootstrap_sample(training):
    subforests = ensembles(RandomForest(trees=50).fit(training))
    assert [len(f.roots) for f in subforests].count(20) == 2 and sum(
        len(f.roots) for f in subforests
    ) == 50
    for subforest in subforests:
        # If the trees shared a sample, a given feature would always split at the same threshold.
        features = subforest.trees.feature[subforest.roots]
        thresholds = subforest.trees.threshold[subforest.roots]
        assert len(set(zip(features, thresholds))) > len(set(features))


@pytest.mark.parametrize("name", ["random_forest_cls", "hist_gradient_boosting"])
def test_trees_find_informative_flags_among_12000(spark, name):
    rows = (
        {
            "fit": 0,
            "n": n,
            "rating": n,
            "copies": 50,
            "dense": [0.5],
            "flags": [2399 * n],
        }
        for n in range(1, 6)
    )
    rows = make_df(spark, SCHEMA, rows).withColumn("key", F.xxhash64("n"))
    scores, _ = get_predictions(
        LEARNERS[name].fit(TrainingSet.merge_copies(rows, 12_000)), rows
    )
    assert scores == pytest.approx(np.eye(5), abs=1e-3)


def test_forest_uses_balanced_class_weights(spark):
    counts = {1: 9000, 2: 1000}
    df = make_df(
        spark,
        SCHEMA,
        (
            {"fit": 0, "n": r, "rating": r, "copies": c, "dense": [0.0], "flags": []}
            for r, c in counts.items()
        ),
    )
    model = RandomForest(trees=20).fit(
        TrainingSet.merge_copies(df.withColumn("key", F.xxhash64("n")), 0)
    )
    assert get_predictions(model, df)[0][0] == pytest.approx(
        [0.5, 0.5, 0, 0, 0], abs=0.01
    )


def test_stratified_halves_split_each_rating_evenly(training):
    first, second = (
        summary.rating_counts
        for summary in split_stratified_halves(training).fits.values()
    )
    assert np.array_equal(first + second, training.fits[0].rating_counts)
    assert np.abs(first - second).max() <= 1


@pytest.mark.parametrize("name", MODELS)
def test_models_beat_baseline_and_are_independent_of_other_fits_and_row_order(
    spark, sample, training, name
):
    holdout = Sample(500, seed=2)
    scores, predicted = get_predictions(
        LEARNERS[name].fit(training), holdout.rows(spark)
    )
    assert (
        np.mean(predicted == holdout.ratings)
        > np.bincount(holdout.ratings).max() / 500 + 0.2
    )

    mixed_df = (
        Sample(200, seed=9, topics=5, fit=1)
        .rows(spark)
        .unionByName(sample.rows(spark).orderBy(F.desc("n")))
    )
    multi_fit_model = LEARNERS[name].fit(
        TrainingSet.merge_copies(mixed_df.repartition(3), FLAGS)
    )
    assert get_predictions(multi_fit_model, holdout.rows(spark))[0] == pytest.approx(
        scores, abs=1e-5
    )


@pytest.mark.parametrize("name", MODELS)
def test_unseen_ratings_are_never_predicted(spark, name):
    two_ratings = Sample(60, seed=6, ratings=(2, 3))
    one_rating = Sample(3, seed=7, fit=1, ratings=(4, 4))
    df = two_ratings.rows(spark).unionByName(one_rating.rows(spark))
    scored = (
        LEARNERS[name].fit(TrainingSet.merge_copies(df, FLAGS)).transform(df).collect()
    )
    assert np.isfinite([row.scores for row in scored]).all()
    assert {row.predicted for row in scored if row.fit == 1} == {4}
    if name != "ridge_regression_round":
        assert {row.predicted for row in scored if row.fit == 0} == {2, 3}


def test_create_learners_preserves_order_and_rejects_unknown_models():
    assert list(create_learners(["xgboost_cls", "linear_svc"])) == [
        "xgboost_cls",
        "linear_svc",
    ]
    with pytest.raises(KeyError, match="perceptron"):
        create_learners(["linear_svc", "perceptron"])


def test_scan_runs_one_task_per_input_partition_regardless_of_core_count(spark):
    def sum_by_parity(batch, factor):
        ids = batch["id"].to_numpy()
        yield "tasks", np.eye(40, dtype=int)[TaskContext.get().partitionId()]
        yield from (
            (parity, factor * np.array([ids[ids % 2 == parity].sum(), 1]))
            for parity in (0, 1)
        )

    with scanning(spark.range(1000, numPartitions=40)) as aggregate:
        sums = {
            key: value.tolist() for key, value in aggregate(sum_by_parity, 2).items()
        }
    assert sums == {"tasks": [1] * 40, 0: [499_000, 80], 1: [500_000, 80]}
