"""Tests for the number of full scans needed to fit linear models on a large training set."""

from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lectern.learning import linear
from lectern.learning.arrays import to_lists
from lectern.learning.losses import Softmax
from lectern.learning.passes import scanning
from lectern.learning.training import TrainingSet


def test_each_bagged_model_converges_in_few_scans(spark, monkeypatch):
    rng = np.random.default_rng(0)
    num_rows = 60_000
    evaluations = []
    dense = rng.random((num_rows, 2))
    flags = rng.choice(3, (num_rows, 1), p=[0.9, 0.07, 0.03])
    signal = (
        2.3
        + 2 * (dense[:, 0] - dense[:, 1])
        + flags[:, 0]
        + rng.normal(0, 0.8, num_rows)
    )
    ratings = np.clip(np.rint(signal), 1, 5).astype(int)
    keys = rng.integers(-(2**63), 2**63, num_rows)
    table = pa.table(
        {
            "key": keys,
            "rating": ratings,
            "dense": to_lists(dense),
            "flags": to_lists(flags),
        }
    )
    views = F.array(F.struct(F.lit(0).alias("fit"), F.lit(1).alias("copies"), "dense"))
    training_set = TrainingSet.of_reviews(
        spark.createDataFrame(table).withColumn("views", views), flag_count=3
    )

    @contextmanager
    def spy_scanning(df):
        def spy_aggregate(map_fn, parameters):
            evaluations.extend(parameters[0] if parameters else ())
            return aggregate(map_fn, parameters)

        with scanning(df) as aggregate:
            yield spy_aggregate

    monkeypatch.setattr(linear, "scanning", spy_scanning)
    bagging = linear.Bagging()
    design_matrix = np.column_stack([np.ones(num_rows), dense, flags == np.arange(3)])
    members = (
        linear.LinearLearner(Softmax(), bagging=bagging)
        .fit(training_set)
        .coefficients[0]
    )
    for member, coefficients in enumerate(members):
        _, logit_gradients, _ = Softmax().derivatives(
            coefficients @ design_matrix.T, ratings
        )
        gradient = (
            logit_gradients * bagging.weights(keys, np.ones(num_rows), member)
        ) @ design_matrix + coefficients * [0, 1, 1, 1, 1, 1]
        assert np.linalg.norm(gradient) < 1e-3
    assert len(members) == 10 and len(evaluations) < 60
