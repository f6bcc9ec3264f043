"""Exploratory data analysis report for the raw reviews."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from lectern.operators import profile, tag_statistics, words
from lectern.session import run_concurrently
from lectern.sources.published import publishing, read_published
from lectern.sources.tables import REVIEW_COLUMNS, require_columns


def publish_review_report(
    reviews: DataFrame, stop_words: Collection[str], output: str
) -> DataFrame:
    """Publish all report tables as one version and return the ``headline_figures`` table."""
    require_columns(reviews, REVIEW_COLUMNS)
    spark, reviews = reviews.sparkSession, reviews.select(*REVIEW_COLUMNS)
    builders = {
        "dataset_profile": profile.dataset_profile,
        "missing_value_profile": profile.missing_value_profile,
        "rating_distribution": profile.rating_distribution,
        "tag_frequency": tag_statistics.tag_frequency,
        "tag_rating_summary": tag_statistics.tag_rating_summary,
        "top_tags_by_rating": tag_statistics.top_tags_by_rating,
        "tag_rating_lift": tag_statistics.tag_rating_lift,
        "sampled_top_words": partial(words.sampled_top_words, stop_words=stop_words),
        "headline_figures": profile.headline_figures,
    }
    with publishing(spark, output) as folder:
        run_concurrently(
            spark,
            lambda name: builders[name](reviews).write.parquet(f"{folder}/{name}"),
            builders,
        )
    return read_published(spark, output, "headline_figures")
