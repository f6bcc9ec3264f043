"""Test the model and experiment queries through the query catalog with their default settings."""

import numpy as np
import pytest

from lectern.functions.ratings import TARGETS
from lectern.learning.registry import MODELS
from lectern.queries.catalog import QUERIES
from lectern.sources import files
from lectern.sources.published import require_current_version
from lectern.sources.tables import read_table
from tests.support import run_reference_sql


@pytest.fixture(scope="module")
def ready(spark, data):
    """Return the model-ready rows for each target, with their train/test split and fold assignments."""
    query_names = "model_ready_reviews", "group_holdout_split", "group_folds"
    df, split_df, folds_df = (QUERIES[name](spark, data) for name in query_names)
    keys = ["target_col", "prof_id"]
    joined_df = df.join(split_df.select(*keys, "side"), keys).join(
        folds_df.select(*keys, "fold"), keys
    )
    return dict(iter(joined_df.toPandas().groupby("target_col")))


def scores(ratings, predictions):
    """Return the accuracy and mean absolute error."""
    return np.mean(ratings == predictions), np.mean(abs(ratings - predictions))


def majority_baseline_scores(rows, split):
    """Return the accuracy and MAE on the given split when always predicting the most frequent training rating."""
    return scores(
        rows.rating[rows.side == split], rows.rating[rows.side == "train"].mode()[0]
    )


@pytest.mark.parametrize(
    ("target", "tables"), [("clarity", "data"), ("difficulty", "awkward_data")]
)
def test_model_selection_evaluates_full_grid_for_target(
    spark, request, ready, tmp_path, target, tables
):
    data_dir = request.getfixturevalue(tables)
    if tables != "data":
        request.getfixturevalue("few_trees")
    results = QUERIES[f"{target}_model_selection"](
        spark, data_dir, str(tmp_path)
    ).toPandas()
    folds, summary = (
        results[results.result_type == result_type]
        for result_type in ("cv_fold", "cv_summary")
    )
    assert (len(results), folds.mae.count(), summary.std_mae.count()) == (198, 164, 34)
    assert set(summary.model) == set(MODELS)
    means = folds.groupby(["k", "model"]).accuracy.mean().to_dict()
    assert summary.set_index(["k", "model"]).mean_accuracy.to_dict() == pytest.approx(
        means
    )

    report = files.read_json(
        spark, f"{require_current_version(spark, str(tmp_path))}/report.json"
    )
    row_count = (
        run_reference_sql("model_ready_reviews", data_dir)["target_col"]
        .to_pylist()
        .count(target)
    )
    assert (report["target"], report["train"]["rows"] + report["test"]["rows"]) == (
        target,
        row_count,
    )
    if tables == "data":
        baseline_accuracy, baseline_mae = majority_baseline_scores(
            ready[target], "train"
        )
        assert (
            summary.mean_mae.max() < baseline_mae
            and summary.mean_accuracy.max() >= baseline_accuracy + 0.05
        )


def latest_leaders(data, target):
    leaders = (
        run_reference_sql("metric_leaders", data)
        .to_pandas()
        .query("target_col == @target")
    )
    assert leaders.run_id.nunique() > 1
    return leaders[leaders.run_id == leaders.run_id.max()].set_index("selection_label")[
        ["run_id", "model", "k"]
    ]


@pytest.mark.parametrize("target", TARGETS)
def test_results_analysis_uses_best_models_from_latest_run(spark, data, ready, target):
    diagnostics = QUERIES[f"{target}_results_analysis"](spark, data).toPandas()
    leaders = latest_leaders(data, target)
    support = ready[target].query("side == 'test'").rating.value_counts()
    assert len(diagnostics) == 15
    for row in diagnostics.itertuples():
        assert [row.run_id, row.model, row.k] == leaders.loc[
            row.selection_label
        ].tolist()
        assert row.support == sum(row.predicted_counts) == support[row.true_rating]
    assert (
        diagnostics.test_mae.max() < majority_baseline_scores(ready[target], "test")[1]
    )
