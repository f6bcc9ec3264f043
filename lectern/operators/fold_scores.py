"""Summarize cross-validation scores, recorded per grid *cell*: a combination of fold, topic count ``k`` and model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.numbers import round_for_ranking
from lectern.operators.metrics import SCORES

RUN_KEYS = ("run_id", "target_col")
SUMMARY_SCORES = tuple(
    f"{statistic}_{score}" for score in SCORES for statistic in ("mean", "std")
)
MEAN_SCORES = tuple(f"mean_{score}" for score in SCORES)


@dataclass(frozen=True)
class Grid:
    """The number of folds and the topic counts used in a model's grid search."""

    folds: int
    topic_counts: tuple[int, ...]

    def cells(self) -> list[tuple[int, int]]:
        """Return all distinct (fold, topic count) pairs, with folds numbered from 1."""
        return list(product(range(1, self.folds + 1), dict.fromkeys(self.topic_counts)))


# Default search grids: the support vector classifier uses the reduced grid, and all other models use the full grid.
FULL_GRID = Grid(folds=5, topic_counts=(3, 5, 8, 10))
REDUCED_GRID = Grid(folds=2, topic_counts=(3, 5))
REDUCED_GRID_MODEL = "linear_svc"


def is_scored() -> Column:
    """Return whether all three scores are non-null."""
    return F.isnotnull("accuracy") & F.isnotnull("macro_f1") & F.isnotnull("mae")


def ranking_order() -> list[Column]:
    """Return the sort order for configurations: accuracy, macro-F1 and MAE, then fewest topics and model name."""
    return [
        round_for_ranking("mean_accuracy").desc_nulls_last(),
        round_for_ranking("mean_macro_f1").desc_nulls_last(),
        round_for_ranking("mean_mae").asc_nulls_last(),
        F.asc("k"),
        F.asc("model"),
    ]


def summarize_fold_scores(
    fold_scores: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Compute the mean and sample standard deviation of each score per run, topic count and model."""
    statistics = (
        agg_func(score) for score in SCORES for agg_func in (F.avg, F.stddev_samp)
    )
    return fold_scores.groupBy(*run_keys, "k", "model").agg(
        F.count("*").alias("fold_rows"),
        *(value.alias(name) for value, name in zip(statistics, SUMMARY_SCORES)),
    )


def rank_configurations(
    summary: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Rank the configurations within each run and flag the best one."""
    rank = F.row_number().over(Window.partitionBy(*run_keys).orderBy(*ranking_order()))
    return summary.withColumn("config_rank", rank).withColumn(
        "is_best", F.col("config_rank") == 1
    )


def fold_table(fold_scores: DataFrame, run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Format fold scores as ``cv_fold`` rows for a result file."""
    return fold_scores.select(
        *run_keys, F.lit("cv_fold").alias("result_type"), "fold", "k", "model", *SCORES
    )


def summary_table(
    fold_scores: DataFrame, run_keys: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Aggregate fold scores into ``cv_summary`` rows for a result file."""
    result_type = F.lit("cv_summary").alias("result_type")
    return summarize_fold_scores(fold_scores, run_keys).select(
        *run_keys, result_type, "k", "model", *SUMMARY_SCORES
    )


def _select_by_grid(reduced_value: Column, full_value: Column) -> Column:
    return F.when(F.col("model") == REDUCED_GRID_MODEL, reduced_value).otherwise(
        full_value
    )


def pending_cells(fold_scores: DataFrame) -> DataFrame:
    """Return incomplete grid cells for each run's started models: ``missing``, or ``failed`` if logged but unscored."""

    def build_cell_array(grid: Grid) -> Column:
        return F.array(
            *(
                F.struct(F.lit(fold).alias("fold"), F.lit(k).alias("k"))
                for fold, k in grid.cells()
            )
        )

    cell_keys = [*RUN_KEYS, "fold", "k", "model"]
    logged_cells = fold_scores.groupBy(*cell_keys).agg(
        F.count("*").alias("logged_rows"), F.bool_or(is_scored()).alias("done")
    )
    started_models = fold_scores.select(*RUN_KEYS, "model").distinct()
    expected_cells = started_models.select(
        "*",
        F.inline(
            _select_by_grid(build_cell_array(REDUCED_GRID), build_cell_array(FULL_GRID))
        ),
    )
    return (
        expected_cells.join(logged_cells, cell_keys, "left")
        .filter(~F.col("done").eqNullSafe(True))
        .select(
            *cell_keys,
            F.when(F.isnull("done"), "missing").otherwise("failed").alias("state"),
            "logged_rows",
        )
        .fillna({"logged_rows": 0})
    )


def leaderboard(cell_scores: DataFrame) -> DataFrame:
    """Return each run's best configuration among those with all folds complete. Expects one scored row per grid cell."""
    num_folds = _select_by_grid(F.lit(REDUCED_GRID.folds), F.lit(FULL_GRID.folds))
    finished = summarize_fold_scores(
        cell_scores.filter(F.col("fold").between(1, num_folds))
    ).filter(F.col("fold_rows") == num_folds)
    with_counts = finished.withColumn(
        "finished_configs", F.count("*").over(Window.partitionBy(*RUN_KEYS)).cast("int")
    )
    return (
        rank_configurations(with_counts)
        .filter("is_best")
        .select(*RUN_KEYS, "finished_configs", "k", "model", *MEAN_SCORES)
    )
