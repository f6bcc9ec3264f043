"""Queries that clean reviews, encode their tags and split them by professor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.tags import typed_tags
from lectern.functions.vectors import to_multi_hot_array
from lectern.operators.cleaning import (
    DEFAULT_NAMES,
    ColumnNames,
    select_valid_review_tags,
)
from lectern.operators.tag_encoding import TagEncoder
from lectern.plans import preparation
from lectern.session import new_folder_path, ensure_min_partitions
from lectern.sources.exports import ok_records
from lectern.sources.tables import read_with_inferred_schema, read_table


def review_preprocess(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    names: ColumnNames = DEFAULT_NAMES,
) -> DataFrame:
    """Drop reviews with placeholder or HTML-escaped comments, clean the text and expand the tags."""
    reviews = read_with_inferred_schema(spark, data, "reviews")
    cleaned = preparation.publish_cleaned(
        reviews, output or new_folder_path(spark, "cleaned"), names
    )
    derived_cols = [
        names.no_numbers,
        names.clean,
        names.tags,
        names.labeled,
        "tag_columns",
    ]
    return cleaned.select("review_id", "prof_id", *derived_cols)


def model_ready_reviews(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return cleaned reviews with a professor, non-empty text and a valid rating, one row per review and target."""
    reviews = read_with_inferred_schema(spark, data, "reviews")
    return preparation.publish_model_ready(
        reviews, output or new_folder_path(spark, "model-ready")
    )


def cleaning_funnel(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Count the reviews dropped by each cleaning and validation rule, per target."""
    return preparation.publish_funnel(
        read_table(spark, data, "reviews"), output or new_folder_path(spark, "funnel")
    )


def tag_vocabulary(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """List the tag feature columns and the tag spellings that map to each."""
    return preparation.publish_tag_vocabulary(
        read_table(spark, data, "reviews"), output or new_folder_path(spark, "tags")
    )


def tag_one_hot(spark: SparkSession, data: str) -> DataFrame:
    """Multi-hot encode the exported reviews' tags using a vocabulary fitted on the existing reviews."""
    encoder = TagEncoder.fit(
        select_valid_review_tags(read_table(spark, data, "reviews"))
    )
    tags = F.col("tags")
    records = ok_records(ensure_min_partitions(read_table(spark, data, "review_csv")))
    return encoder.encode(
        records.withColumn("tags", typed_tags(F.col("rating_tags")))
    ).select(
        "line_id",
        "review_id",
        to_multi_hot_array(F.col("flags"), encoder.count).alias("flags"),
        (F.size(F.array_distinct(tags)) - F.size("flags")).alias("ignored_tags"),
        (F.size(tags) > 0).alias("labeled"),
    )


def group_holdout_split(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Assign each professor to the train or test split of each target's modelling data."""
    reviews = read_table(spark, data, "reviews")
    return preparation.publish_holdout_split(
        reviews, output or new_folder_path(spark, "split"), test_share, seed
    )


def holdout_split_sizes(
    spark: SparkSession, data: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Count the rows and professors in each split to show skew from professors with many reviews."""
    return preparation.holdout_sizes(
        read_table(spark, data, "reviews"), test_share, seed
    )


def group_folds(spark: SparkSession, data: str) -> DataFrame:
    """Assign professors to folds of nearly equal size for 5-fold and 2-fold cross-validation."""
    return preparation.professor_folds(
        read_table(spark, data, "reviews"), {"fold": 5, "fold_of_two": 2}
    )


def fold_rating_balance(spark: SparkSession, data: str, folds: int = 5) -> DataFrame:
    """Compare in-fold and out-of-fold rating distributions to detect folds skewed by one professor."""
    return preparation.fold_rating_balance(read_table(spark, data, "reviews"), folds)
