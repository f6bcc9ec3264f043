"""Model features: a document's topic weights (``dense``), followed by its tag flags.

Flags are stored sparsely as a list of active indices (``flags``) and only expanded inside tasks.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.vectors import to_multi_hot_array
from lectern.learning.topics import (
    DEFAULT_SETTINGS,
    TopicModel,
    TopicSettings,
    fit_topic_models,
    projections,
)
from lectern.learning.training import TrainingSet
from lectern.operators.joins import lookup_join
from lectern.operators.tag_encoding import TagEncoder
from lectern.session import materialize
from lectern.sources import files
from lectern.sources.published import write_tables


@dataclass(frozen=True)
class FeatureModel:
    """The topic model and tag encoder that compute one fit's features for new documents."""

    topic_model: TopicModel
    tag_encoder: TagEncoder

    def transform(self, documents: DataFrame, fit: int = 0) -> DataFrame:
        """Add ``fit``, ``dense`` and ``flags`` to documents with ``terms`` and ``tags``."""
        return self.topic_model.transform(self.tag_encoder.encode(documents)).select(
            *documents.columns,
            F.lit(fit).alias("fit"),
            F.col("topic_mix").alias("dense"),
            "flags",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the vocabulary, topics and tag columns to ``folder``."""
        tables = {
            "topics": self.topic_model.to_table(spark),
            "tag_columns": self.tag_encoder.columns,
        }
        write_tables(spark, folder, tables)
        files.write_json(
            spark, f"{folder}/features.json", {"k": len(self.topic_model.topics)}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureModel:
        """Load a model written by :meth:`save`."""
        k = files.read_json(spark, f"{folder}/features.json")["k"]
        topic_model = TopicModel.from_table(spark.read.parquet(f"{folder}/topics"), k)
        return cls(topic_model, TagEncoder(spark.read.parquet(f"{folder}/tag_columns")))


@dataclass(frozen=True)
class Split:
    """A predicate selecting the training documents, and the topic counts to try. All other documents are held out."""

    is_train: Column
    topic_counts: Sequence[int]


def _build_fit_view(fit: int, extra_col: Column) -> Column:
    return F.struct(
        F.lit(fit).alias("fit"), extra_col, F.col(f"dense_{fit}").alias("dense")
    )


@dataclass(frozen=True)
class Features:
    """The features of every document for every fit, where a fit is a (split, topic count) pair.

    ``documents`` has one row per document, with its ``flags`` and, for each fit ``n``, ``is_train_n`` and ``dense_n``.
    This allows column pruning when only some fits are used. ``copies`` holds the group size on the first row of each
    group of duplicate documents, and 0 on the rest.
    """

    documents: DataFrame
    fits: Mapping[tuple[Hashable, int], int]
    models: Mapping[int, FeatureModel]
    flag_count: int

    def _rows(self, fits: Iterable[int]) -> DataFrame:
        views = (
            _build_fit_view(fit, F.col(f"is_train_{fit}").alias("is_train"))
            for fit in fits
        )
        fit_cols = (
            f"{name}_{fit}"
            for fit in self.fits.values()
            for name in ("is_train", "dense")
        )
        return self.documents.select("*", F.inline(F.array(*views))).drop(*fit_cols)

    @property
    def rows(self) -> DataFrame:
        """One row per document and ``fit``, with that fit's ``is_train`` and ``dense`` values."""
        return self._rows(self.fits.values())

    def held_out(self, fits: Iterable[int]) -> DataFrame:
        """Return the held-out :attr:`rows` of the given fits."""
        return self._rows(fits).filter(~F.col("is_train"))

    def training_set(self, fits: Iterable[int] | None = None) -> TrainingSet:
        """Return the deduplicated training documents of the given fits (all fits by default)."""
        views = (
            F.when(F.col(f"is_train_{fit}"), _build_fit_view(fit, F.col("copies")))
            for fit in fits or self.fits.values()
        )
        distinct_df = self.documents.filter(F.col("copies") > 0).withColumn(
            "views", F.array_compact(F.array(*views))
        )
        return TrainingSet.of_reviews(distinct_df, self.flag_count)

    def restricted(self, use_topics: bool, use_tags: bool) -> Features:
        """Return the same documents with only their topic weights, only their tag flags, or both."""
        excluded_cols = [
            f"dense_{fit}" for fit in self.fits.values() if not use_topics
        ] + ["flags"] * (not use_tags)
        documents = self.documents.withColumns(
            {name: F.slice(name, 1, 0) for name in excluded_cols}
        )
        return Features(documents, self.fits, {}, self.flag_count * use_tags)

    def vector(self) -> Column:
        """Return the full feature vector: topic weights followed by multi-hot tag flags."""
        return F.concat(
            "dense",
            to_multi_hot_array(F.col("flags"), self.flag_count).cast("array<double>"),
        )


def _with_copies(df: DataFrame) -> DataFrame:
    """Replace the ``row`` IDs with ``copies`` counts. Only keys are shuffled to find duplicate documents."""
    counts_df = df.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("row").alias("first_row")
    )
    copies = F.when(F.col("row") != F.col("first_row"), 0).otherwise(
        F.coalesce("copies", F.lit(1))
    )
    duplicates_df = materialize(counts_df.filter(F.col("copies") > 1))
    return (
        lookup_join(df, duplicates_df, ["key"])
        .withColumn("copies", copies)
        .drop("row", "first_row")
    )


def fit_features(
    documents: DataFrame,
    tag_encoder: TagEncoder,
    splits: Mapping[Hashable, Split],
    settings: TopicSettings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> Features:
    """Fit the vocabulary and topics of each split on its training documents only, then transform all documents.

    The result is materialized as an intermediate table, or as ``rows`` in ``folder``.
    """
    key = F.xxhash64("review_id", "prof_id", "rating", "tags", "tokens")
    id_cols = {"key": key, "row": F.monotonically_increasing_id()}
    keyed_df = (
        tag_encoder.encode(documents).withColumns(id_cols).drop("tags", "tag_columns")
    )
    subsets = [(split.is_train, split.topic_counts) for split in splits.values()]
    topic_models, encoded_df = fit_topic_models(keyed_df, subsets, settings)

    fit_cols, start = {}, 1
    for fit, (subset, k) in enumerate(topic_models):
        fit_cols |= {
            f"is_train_{fit}": subsets[subset][0],
            f"dense_{fit}": F.slice("projected", start, k),
        }
        start += k + 1
    topic_weights = projections(documents.sparkSession, list(topic_models.values()))
    projected_df = _with_copies(encoded_df).withColumn("projected", topic_weights)
    split_names = list(splits)
    return Features(
        documents=materialize(
            projected_df.withColumns(fit_cols).drop("term_ids", "projected"), folder
        ),
        fits={
            (split_names[subset], k): fit
            for fit, (subset, k) in enumerate(topic_models)
        },
        models={
            fit: FeatureModel(model, tag_encoder)
            for fit, model in enumerate(topic_models.values())
        },
        flag_count=tag_encoder.count,
    )
