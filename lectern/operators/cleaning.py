"""Clean and validate raw reviews for modelling. All cleaning steps are row-wise, so they also support streaming."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lectern.functions import text
from lectern.functions.numbers import parse_decimal
from lectern.functions.ratings import (
    TARGETS,
    explode_targets,
    rating_column,
    valid_rating,
    whole_rating,
)
from lectern.functions.tags import typed_tags
from lectern.operators.tag_encoding import TagEncoder
from lectern.session import ensure_min_partitions
from lectern.sources.tables import require_columns

KEPT = "kept"
# Possible cleaning outcomes for a review, in rule evaluation order.
OUTCOMES = (
    "no_comments",
    "html_entity",
    "missing_rating",
    "missing_professor",
    "blank_comment",
    "rating_out_of_range",
    KEPT,
)


@dataclass(frozen=True)
class ColumnNames:
    """Input and output column names for cleaning."""

    comment: str = "comment_text"
    rating_tags: str = "rating_tags"
    no_numbers: str = "comment_no_numbers"
    clean: str = "comment_clean"
    tags: str = "tags"
    labeled: str = "labeled"
    tag_prefix: str = "tag"


DEFAULT_NAMES = ColumnNames()


def drop_noisy_comments(
    reviews: DataFrame, names: ColumnNames = DEFAULT_NAMES
) -> DataFrame:
    """Drop reviews whose comment is a placeholder or contains HTML entities. Null comments are kept."""
    require_columns(reviews, [names.comment, names.rating_tags])
    comment = F.col(names.comment)
    return reviews.filter(
        ~text.is_placeholder(comment) & ~text.has_html_entity(comment)
    )


def select_valid_review_tags(
    reviews: DataFrame, names: ColumnNames = DEFAULT_NAMES
) -> DataFrame:
    """Select the ``tags`` of reviews that pass the comment filter, for fitting the tag encoder."""
    return drop_noisy_comments(ensure_min_partitions(reviews), names).select(
        typed_tags(F.col(names.rating_tags)).alias("tags")
    )


def preprocess(reviews: DataFrame, names: ColumnNames = DEFAULT_NAMES) -> DataFrame:
    """Drop noisy comments, then add the two cleaned text columns, the tag array and a flag for tagged reviews."""
    return (
        drop_noisy_comments(ensure_min_partitions(reviews), names)
        .withColumn(names.no_numbers, text.without_digits(F.col(names.comment)))
        .withColumn(
            names.clean, text.without_repeated_character_words(F.col(names.no_numbers))
        )
        .withColumn(names.tags, typed_tags(F.col(names.rating_tags)))
        .withColumn(names.labeled, F.size(names.tags) > 0)
    )


def with_numeric_ratings(reviews: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Check that the target rating columns exist and convert them to numbers; unparseable text and NaN become null."""
    columns = [rating_column(target) for target in targets]
    require_columns(reviews, columns)

    def to_numeric(name: str) -> Column:
        if isinstance(reviews.schema[name].dataType, StringType):
            return parse_decimal(F.col(name))
        return F.nanvl(F.col(name).cast("double"), F.lit(None))

    return reviews.withColumns({name: to_numeric(name) for name in columns})


def with_labels(reviews: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Preprocess reviews and add a label column named after each target, holding the integer rating.

    The label is null if the row is invalid for that target: the professor is missing, the cleaned comment is empty,
    or the rating is missing or out of range.
    """
    is_valid = F.col("prof_id").isNotNull() & (F.col("comment_clean") != "")
    labels = {
        target: F.when(is_valid, whole_rating(F.col(rating_column(target))))
        for target in targets
    }
    return preprocess(with_numeric_ratings(reviews, targets)).withColumns(labels)


def unpivot_targets(
    labeled_reviews: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Unpivot the label columns into ``target_col`` and ``rating`` rows, dropping null labels."""
    pairs = F.array(
        *(
            F.struct(F.lit(name).alias("target_col"), F.col(name).alias("rating"))
            for name in targets
        )
    )
    # Filter inside the generator so Spark does not clean each comment again just to evaluate the predicate.
    return labeled_reviews.select(
        "*", F.inline(F.filter(pairs, lambda pair: pair["rating"].isNotNull()))
    ).drop(*targets)


def build_model_input(
    reviews: DataFrame, tag_encoder: TagEncoder, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Return one row per valid (review, target) pair, with the review's encoded tags."""
    encoded = tag_encoder.encode(with_labels(reviews, targets))
    columns = [
        "target_col",
        "review_id",
        "prof_id",
        "rating",
        "comment_clean",
        "labeled",
        "tag_columns",
    ]
    return unpivot_targets(encoded, targets).select(*columns)


def cleaning_outcome(target: str) -> Column:
    """Return a raw review's first rejection reason for ``target``, or ``kept``. Requires ``comment_clean``."""
    comment = F.col("comment_text")
    rating = F.col(rating_column(target))
    rejection_rules = (
        text.is_placeholder(comment),
        text.has_html_entity(comment),
        rating.isNull(),
        F.col("prof_id").isNull(),
        F.col("comment_clean") == "",
        valid_rating(rating).isNull(),
    )
    return F.coalesce(
        *(
            F.when(condition, reason)
            for condition, reason in zip(rejection_rules, OUTCOMES)
        ),
        F.lit(KEPT),
    )


def with_outcomes(reviews: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Return one row per raw review and target, adding ``comment_clean``, ``target_col`` and ``outcome``."""
    cleaned = ensure_min_partitions(with_numeric_ratings(reviews, targets)).withColumn(
        "comment_clean", text.clean_comment(F.col("comment_text"))
    )
    return cleaned.select(
        "*",
        explode_targets(
            lambda target: [cleaning_outcome(target).alias("outcome")], targets
        ),
    )


def summarize_funnel(
    outcomes: DataFrame, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Count rows and distinct professors per target and cleaning outcome, including zero counts."""
    counts = outcomes.groupBy("target_col", "outcome").agg(
        F.count("*").alias("row_count"), F.count_distinct("prof_id").alias("professors")
    )
    stages = (
        outcomes.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(F.lit(list(OUTCOMES))).alias("place", "outcome"))
        .select(
            F.explode(F.lit(list(targets))).alias("target_col"),
            "outcome",
            (F.col("place") + 1).alias("stage"),
        )
    )
    return stages.join(counts, ["target_col", "outcome"], "left").fillna(0)
