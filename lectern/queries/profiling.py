"""Queries that profile the raw reviews: sizes, ratings, tags, words, professors and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import professors, profile, tag_statistics, words
from lectern.plans.report import publish_review_report
from lectern.session import new_folder_path, ensure_min_partitions
from lectern.sources.tables import read_with_inferred_schema, read_table


def _read_reviews(spark: SparkSession, data: str) -> DataFrame:
    return read_table(spark, data, "reviews")


def _load_english_stop_words(spark: SparkSession, data: str) -> frozenset[str]:
    return words.stop_word_set(read_table(spark, data, "stop_words"), "english")


def raw_review_report(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the full exploratory report and return its six headline figures."""
    reviews = read_with_inferred_schema(spark, data, "reviews")
    return publish_review_report(
        reviews,
        _load_english_stop_words(spark, data),
        output or new_folder_path(spark, "report"),
    )


def review_derived_columns(spark: SparkSession, data: str) -> DataFrame:
    """Return each review's posting time, word count and display tags."""
    derived = profile.with_derived_columns(_read_reviews(spark, data))
    return derived.select("review_id", "prof_id", "posted_at", *profile.DERIVED_COLUMNS)


def dataset_profile(spark: SparkSession, data: str) -> DataFrame:
    """Summarize the review table in one row: size, professors, classes, date range and average lengths."""
    return profile.dataset_profile(_read_reviews(spark, data))


def missing_value_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten review columns with the most missing values."""
    return profile.missing_value_profile(_read_reviews(spark, data))


def rating_distribution(spark: SparkSession, data: str) -> DataFrame:
    """Compute the count and proportion of each clarity and difficulty rating."""
    return profile.rating_distribution(_read_reviews(spark, data))


def monthly_rating_trends(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate review volume, ratings and tag usage by month, with 12-month rolling averages."""
    return profile.monthly_rating_trends(_read_reviews(spark, data))


def length_by_rating(spark: SparkSession, data: str) -> DataFrame:
    """Summarize comment length and tag usage by rating."""
    return profile.length_by_rating(_read_reviews(spark, data))


def approx_distinct_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate distinct counts of reviews, professors and classes, per year and overall."""
    return profile.approx_distinct_profile(_read_reviews(spark, data))


def approx_length_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate quantiles of comment length, per year and overall."""
    return profile.approx_length_quantiles(_read_reviews(spark, data))


def tag_frequency(spark: SparkSession, data: str) -> DataFrame:
    """Rank all tags by frequency."""
    return tag_statistics.tag_frequency(_read_reviews(spark, data))


def tag_rating_summary(spark: SparkSession, data: str) -> DataFrame:
    """Compute mean clarity and difficulty for the twenty most frequent tags."""
    return tag_statistics.tag_rating_summary(_read_reviews(spark, data))


def top_tags_by_rating(spark: SparkSession, data: str) -> DataFrame:
    """Count occurrences of the ten most frequent tags by target and rating."""
    return tag_statistics.top_tags_by_rating(_read_reviews(spark, data))


def tag_rating_lift(spark: SparkSession, data: str) -> DataFrame:
    """Compare the mean rating of reviews with and without each frequent tag."""
    return tag_statistics.tag_rating_lift(_read_reviews(spark, data))


def tag_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Return co-occurring tag pairs and their associated ratings."""
    return tag_statistics.tag_pairs(_read_reviews(spark, data))


def professor_top_tags(spark: SparkSession, data: str) -> DataFrame:
    """Return each professor's five most frequent tags."""
    return tag_statistics.professor_top_tags(_read_reviews(spark, data))


def top_words(spark: SparkSession, data: str) -> DataFrame:
    """Return the 25 most frequent content words across all comments."""
    return words.top_words(
        ensure_min_partitions(_read_reviews(spark, data)),
        _load_english_stop_words(spark, data),
    )


def sampled_top_words(spark: SparkSession, data: str) -> DataFrame:
    """Return the 25 most frequent content words in a random sample of 50,000 reviews."""
    return words.sampled_top_words(
        _read_reviews(spark, data), _load_english_stop_words(spark, data)
    )


def professor_scorecard(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile collected reviews with professor listings to find unlisted professors and missing reviews."""
    return professors.professor_scorecard(
        _read_reviews(spark, data), read_table(spark, data, "professors")
    )


def school_department_ratings(spark: SparkSession, data: str) -> DataFrame:
    """Roll up mean ratings by school and department, with subtotals and a grand total."""
    return professors.school_department_ratings(
        _read_reviews(spark, data), read_table(spark, data, "professors")
    )
