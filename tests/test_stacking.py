"""Test the optimizations that reduce shuffles and per-row lookups in stacked models."""

import numpy as np
import pyarrow as pa

from lectern.learning.arrays import to_lists
from lectern.learning.linear import LinearLearner
from lectern.learning.losses import SquaredError
from lectern.learning.stacking import Stacking
from lectern.learning.training import TrainingSet
from lectern.learning.trees import BinnedRows, Trees, quantile_edges


def test_meta_learner_receives_full_rating_counts_without_regrouping(
    spark, monkeypatch
):
    class SpyLearner:
        def fit(self, training):
            return training.fits

    columns = (
        "int(id % 2) fit",
        "xxhash64(id) key",
        "int(id % 5 + 1) rating",
        "id % 3 + 1 copies",
    )
    df = spark.range(200).selectExpr(
        *columns, "array(id / 200) dense", "array(0) flags"
    )
    training = TrainingSet.merge_copies(df, flag_count=1)
    monkeypatch.delattr(TrainingSet, "merge_copies")
    received_fits = (
        Stacking([LinearLearner(SquaredError())], SpyLearner()).fit(training).final
    )
    for fit_id, summary in training.fits.items():
        assert np.array_equal(
            received_fits[fit_id].rating_counts, summary.rating_counts
        )


def test_packed_and_unpacked_nodes_route_every_bin_identically():
    dense = np.arange(255.0)[:, None]
    binned = BinnedRows(
        to_lists(dense),
        pa.array([[n % 2 * 300] for n in range(255)]),
        301,
        quantile_edges(dense, 255),
    )
    trees = Trees.stumps(257)
    trees.split(
        np.arange(256), np.array([0] * 254 + [1, 301]), np.array([*range(254), 0, 0])
    )
    rows, nodes = np.divmod(np.arange(255 * len(trees)), len(trees))
    packed_trees = trees.finished()
    assert packed_trees.packed.nbytes == 8 * len(trees)
    assert np.array_equal(
        packed_trees.step(binned, rows, nodes), trees.step(binned, rows, nodes)
    )
