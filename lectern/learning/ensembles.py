"""Training, persistence and scoring of tree models, using the same code path for any data size.

A model consists of independent *parts*: the sub-forests of a random forest, or one booster per rating. Each part is
fitted by a single task on its own random sample of at most about ``max_rows`` labelled reviews from the full training
set. The fitted parts are stored as a table in the shared folder and are never collected to the driver. Every row is
scored against that table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from lectern.functions.ratings import LOWEST, argmax_position
from lectern.learning.arrays import blocks, log_softmax, to_lists, to_matrix
from lectern.learning.passes import group_indices_by_fit
from lectern.learning.training import MODEL_FILE, TrainingSet
from lectern.learning.trees import BinnedRows, Ensemble, quantile_edges
from lectern.session import materialize, ship_package
from lectern.sources import files

MAX_ROWS = 250_000
VOTES, MARGINS = "votes", "margins"
_SCORED_ROWS_PER_TASK = 1_000_000
# Bytes of input rows that a scoring task buffers at a time.
_SCORED_BYTES = 12 << 20


class Sample(NamedTuple):
    """The training reviews for one part, sorted by key. ``labels`` are zero-based ratings."""

    binned: BinnedRows
    edges: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    copies: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """A serialized ``ensemble`` per ``fit`` and ``part``. Each part outputs ``VOTES`` or one rating's ``MARGINS``."""

    parts: DataFrame
    outputs: str
    fits: Sequence[int]
    flag_count: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``scores`` (probability of each rating) and ``predicted`` columns.

        Each task first reads the model parts of one fit, then scores that fit's rows block by block.
        """
        outputs = self.outputs
        flag_count = self.flag_count

        def predict_probabilities(
            block: pa.StructArray, parts: Sequence[bytes]
        ) -> pa.Array:
            features = block.field("dense"), block.field("flags"), flag_count
            raw_scores = (Ensemble.from_bytes(part).totals(*features) for part in parts)
            if outputs == VOTES:
                weights = sum(raw_scores)
            else:
                weights = np.exp(
                    log_softmax(-np.logaddexp(0, -np.hstack(list(raw_scores)).T))
                ).T
            return to_lists(weights / weights.sum(axis=1)[:, None])

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts_by_fit: dict[int, list[bytes]] = defaultdict(list)

            def extract_parts(batch: pa.RecordBatch) -> pa.RecordBatch:
                for i in range(len(batch) - batch["part"].null_count):
                    parts_by_fit[batch["fit"][i].as_py()].append(
                        batch["ensemble"][i].as_py()
                    )
                return batch.select(["fit", "row"]).filter(batch["part"].is_null())

            for block in blocks(map(extract_parts, batches), _SCORED_BYTES):
                for fit, indices in group_indices_by_fit(block):
                    rows = block["row"].take(indices)
                    yield pa.record_batch(
                        {
                            "row": rows,
                            "scores": predict_probabilities(rows, parts_by_fit[fit]),
                        }
                    )

        spark = df.sparkSession
        ship_package(spark)
        task_count = max(
            spark.sparkContext.defaultParallelism, df.count() // _SCORED_ROWS_PER_TASK
        )
        tasks_per_fit = -(-task_count // len(self.fits))
        first_task = (
            (F.array_position(F.lit(list(self.fits)), F.col("fit")) - 1) * tasks_per_fit
        ).cast("int")
        task = first_task + F.pmod(
            F.hash(F.spark_partition_id(), "dense", "flags"), tasks_per_fit
        )
        rows_df = df.select(task.alias("task"), "fit", F.struct("*").alias("row"))
        parts_df = self.parts.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + tasks_per_fit - 1))
        )
        scored_df = (
            rows_df.unionByName(parts_df, allowMissingColumns=True)
            .repartitionById(tasks_per_fit * len(self.fits), "task")
            .sortWithinPartitions(F.asc_nulls_last("part"))
            .mapInArrow(
                score_partition,
                StructType()
                .add("row", df.schema)
                .add("scores", ArrayType(DoubleType())),
            )
        )
        return scored_df.select("row.*", "scores").withColumn(
            "predicted", argmax_position(F.col("scores"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model parts and metadata to ``folder``."""
        self.parts.write.parquet(f"{folder}/parts")
        metadata = {
            "kind": "trees",
            "outputs": self.outputs,
            "fits": list(self.fits),
            "flag_count": self.flag_count,
        }
        files.write_json(spark, f"{folder}/{MODEL_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Load a model written by :meth:`save`."""
        meta = files.read_json(spark, f"{folder}/{MODEL_FILE}")
        return cls(
            spark.read.parquet(f"{folder}/parts"),
            meta["outputs"],
            meta["fits"],
            meta["flag_count"],
        )


def sample_training_rows(
    training: TrainingSet, parts: int, max_rows: int, seed: int
) -> DataFrame:
    """Sample training rows by hash for each fit and ``part``: ``max_rows`` on average, or all if there are fewer."""
    fractions = F.lit(
        [max_rows / summary.distinct_rows for summary in training.fits.values()]
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("key", "part", F.lit(seed)), 11) / 2.0**53
    )
    replicated_df = training.rows.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    return replicated_df.filter(uniform_hash < fractions[training.place_of_fit()])


def fit_parts(
    training: TrainingSet,
    fit_part: Callable[[Sample, int], Ensemble],
    outputs: str,
    parts: int,
    bins: int,
    max_rows: int,
    seed: int,
) -> TreeModel:
    """Run ``fit_part(sample, part)`` for every part of every fit, with topic weights binned by sample quantiles."""
    flag_count = training.flag_count

    def fit_group(rows: pa.Table) -> pa.Table:
        [rows] = (
            rows.sort_by([("key", "ascending"), ("rating", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        edges = quantile_edges(to_matrix(rows["dense"]), bins)
        keys, ratings, copies = (
            rows[name].to_numpy() for name in ("key", "rating", "copies")
        )
        binned = BinnedRows(rows["dense"], rows["flags"], flag_count, edges)
        sample = Sample(binned, edges, keys, ratings - LOWEST, copies)
        ensemble = fit_part(sample, rows["part"][0].as_py())
        return pa.table(
            {
                "fit": rows["fit"][:1],
                "part": rows["part"][:1],
                "ensemble": [ensemble.to_bytes()],
            }
        )

    ship_package(training.reviews.sparkSession)
    parts_df = (
        sample_training_rows(training, parts, max_rows, seed)
        .withColumn("task", training.place_of_fit() * parts + F.col("part"))
        .repartitionById(len(training.fits) * parts, "task")
        .groupBy("task")
        .applyInArrow(fit_group, "fit int, part int, ensemble binary")
    )
    return TreeModel(materialize(parts_df), outputs, list(training.fits), flag_count)
