"""Streaming model metrics, where newer records supersede earlier ones with the same key.

Streaming aggregations do not support retractions, so these jobs store the latest record for each key and derive
their aggregates from that table in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators import fold_scores
from lectern.operators.fold_scores import RUN_KEYS
from lectern.operators.metrics import (
    CONFIGURATION_KEYS,
    ConfusionMatrix,
    has_valid_ratings,
)
from lectern.operators.ranking import first_per_group
from lectern.sources.incremental import SnapshotTable, UpsertTable
from lectern.streaming.runtime import StreamJob

_REVIEW_KEYS = (*CONFIGURATION_KEYS, "review_id")
_CONFUSION_CELL_KEYS = (*CONFIGURATION_KEYS, "true_rating", "predicted_rating")
_GRID_CELL_KEYS = (*RUN_KEYS, "fold", "k", "model")


def _latest_predictions(rows: DataFrame) -> DataFrame:
    return first_per_group(
        rows,
        _REVIEW_KEYS,
        [F.desc("scored_at"), F.desc("predicted_rating"), F.desc("true_rating")],
    )


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_CONFUSION_CELL_KEYS).agg(F.sum("reviews").alias("reviews"))


def _compute_count_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    return _sum_counts(
        after.withColumn("reviews", F.lit(1)).unionByName(
            before.withColumn("reviews", F.lit(-1))
        )
    )


def _metrics(counts: DataFrame) -> DataFrame:
    scores = ConfusionMatrix(counts, weight=F.col("reviews")).scores()
    return scores.drop("skipped_rows").withColumnRenamed(
        "scored_rows", "scored_reviews"
    )


def prediction_metrics(predictions: DataFrame, output: str) -> StreamJob:
    """Compute accuracy, macro-F1 and error per configuration from the latest valid prediction for each review.

    Each micro-batch looks up only its own reviews and applies their deltas to the stored confusion matrix counts.
    """
    spark = predictions.sparkSession
    valid_predictions = predictions.filter(has_valid_ratings()).drop("prof_id")
    latest_table = UpsertTable(
        spark,
        f"{output}/latest",
        valid_predictions.schema,
        _REVIEW_KEYS,
        _latest_predictions,
    )
    counts_table = UpsertTable(
        spark,
        f"{output}/counts",
        _compute_count_deltas(valid_predictions, valid_predictions).schema,
        _CONFUSION_CELL_KEYS,
        _sum_counts,
    )
    metrics_table = SnapshotTable(
        spark, f"{output}/table", _metrics(counts_table.read()).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = latest_table.upsert(_latest_predictions(batch_df), batch_id)
        previous = latest_table.read(
            only=incoming.select(*_REVIEW_KEYS), before=batch_id
        )
        counts_table.upsert(
            _compute_count_deltas(
                previous, _latest_predictions(previous.unionByName(incoming))
            ),
            batch_id,
        )
        metrics_table.publish(_metrics(counts_table.read()))

    return StreamJob(
        valid_predictions, output, "append", process_batch, metrics_table.read
    )


def _latest_scores(rows: DataFrame) -> DataFrame:
    return first_per_group(
        rows,
        _GRID_CELL_KEYS,
        [F.desc("logged_at"), F.desc("accuracy"), F.desc("macro_f1"), "mae"],
    )


def leaderboard(logged: DataFrame, output: str) -> StreamJob:
    """Track the best completed configuration of each search run, using the latest complete scores per grid cell.

    A run has few grid cells, so every run affected by a micro-batch is re-ranked in full.
    """
    spark = logged.sparkSession
    complete_scores = logged.filter(fold_scores.is_scored())
    latest_table = UpsertTable(
        spark,
        f"{output}/latest",
        complete_scores.schema,
        _GRID_CELL_KEYS,
        _latest_scores,
    )
    leaderboard_table = UpsertTable(
        spark,
        f"{output}/table",
        fold_scores.leaderboard(latest_table.read()).schema,
        RUN_KEYS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_runs = (
            latest_table.upsert(_latest_scores(batch_df), batch_id)
            .select(*RUN_KEYS)
            .distinct()
        )
        leaderboard_table.upsert(
            fold_scores.leaderboard(latest_table.read(only=affected_runs)), batch_id
        )

    return StreamJob(
        complete_scores, output, "append", process_batch, leaderboard_table.read
    )
