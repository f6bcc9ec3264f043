"""Queries that evaluate the outputs of previous model runs: raw scores, predictions, fold scores and summary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import comparison, decoding, fold_scores, metrics, saved_results
from lectern.plans.result_files import publish_logged_runs
from lectern.session import new_folder_path
from lectern.sources.tables import read_with_inferred_schema, read_table


def _load_confusion_matrix(spark: SparkSession, data: str) -> metrics.ConfusionMatrix:
    return metrics.ConfusionMatrix(read_table(spark, data, "predictions"))


def score_decoding(spark: SparkSession, data: str) -> DataFrame:
    """Decode regression estimates and class scores into integer ratings."""
    return decoding.decode_scores(read_table(spark, data, "raw_scores"))


def ordinal_decoding(spark: SparkSession, data: str) -> DataFrame:
    """Decode four cumulative probabilities into five class probabilities and a predicted rating."""
    return decoding.decode_ordinal(read_table(spark, data, "raw_scores"))


def prediction_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute accuracy, macro-F1 and mean absolute error for each evaluated configuration."""
    return _load_confusion_matrix(spark, data).scores()


def rating_confusion(spark: SparkSession, data: str) -> DataFrame:
    """Compute each configuration's 5x5 confusion matrix, both as counts and normalized by true rating."""
    return _load_confusion_matrix(spark, data).confusion()


def per_rating_accuracy(spark: SparkSession, data: str) -> DataFrame:
    """Compute each configuration's accuracy per true rating."""
    return _load_confusion_matrix(spark, data).per_rating().drop("predicted_counts")


def precision_recall_report(spark: SparkSession, data: str) -> DataFrame:
    """Compute precision, recall, F1 and support per configuration and rating, plus accuracy and two averages."""
    return _load_confusion_matrix(spark, data).precision_recall()


def paired_model_comparison(spark: SparkSession, data: str) -> DataFrame:
    """Compare configurations pairwise on the same reviews, with standard errors clustered by professor."""
    return comparison.paired_comparison(read_table(spark, data, "predictions"))


def errors_by_department(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate each configuration's prediction errors by the reviewed professor's department."""
    return metrics.errors_by_department(
        read_table(spark, data, "predictions"), read_table(spark, data, "professors")
    )


def cv_summary_ranking(spark: SparkSession, data: str) -> DataFrame:
    """Rank each run's configurations and report the mean and standard deviation of their fold scores."""
    return fold_scores.rank_configurations(
        fold_scores.summarize_fold_scores(read_table(spark, data, "fold_scores"))
    )


def pending_grid_cells(spark: SparkSession, data: str) -> DataFrame:
    """Return the cells still pending in each logged grid search after an interruption or failure."""
    return fold_scores.pending_cells(read_table(spark, data, "fold_scores"))


def consolidated_results(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the logged runs' fold rows, summary rows and their union as CSV, then read back and return the union."""
    return publish_logged_runs(
        read_table(spark, data, "fold_scores"),
        output or new_folder_path(spark, "results"),
    )


def saved_results_load(spark: SparkSession, data: str) -> DataFrame:
    """Load the saved summary files, parsing numeric values from strings."""
    return saved_results.load(read_with_inferred_schema(spark, data, "saved_results"))


def saved_run_inventory(spark: SparkSession, data: str) -> DataFrame:
    """List the saved runs, their row types and whether they can be analysed."""
    return saved_results.run_inventory(saved_results_load(spark, data))


def metric_leaders(spark: SparkSession, data: str) -> DataFrame:
    """Return each saved run's best configuration per metric: accuracy, macro-F1 and mean absolute error."""
    return saved_results.metric_leaders(saved_results_load(spark, data))


def top_configurations(spark: SparkSession, data: str) -> DataFrame:
    """Return the top ten configurations of each saved run."""
    return saved_results.top_configurations(saved_results_load(spark, data))


def holdout_gap(spark: SparkSession, data: str) -> DataFrame:
    """Return each saved test result with its difference from the cross-validation estimate."""
    return saved_results.holdout_gap(saved_results_load(spark, data))
