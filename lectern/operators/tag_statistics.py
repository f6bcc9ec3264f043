"""Tag frequency, co-occurrence and rating statistics.

A few distinct tag strings account for most reviews, so rows are pre-aggregated by tag string and only the aggregated
rows are split into tags and normalized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions.numbers import round_for_ranking, percent
from lectern.functions.ratings import (
    TARGETS,
    explode_targets,
    rating_column,
    valid_rating,
)
from lectern.functions.tags import display_tags
from lectern.operators.ranking import top_n_per_group, with_global_rank
from lectern.session import materialize, ensure_min_partitions

_TOTAL_COLUMNS = (
    "rows",
    *(f"{target}_{suffix}" for target in TARGETS for suffix in ("sum", "count")),
)


def _totals(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute the row count and each target's rating sum and count, grouped by ``keys``."""
    agg_exprs = [
        agg_func(rating_column(target))
        for target in TARGETS
        for agg_func in (F.sum, F.count)
    ]
    return reviews.groupBy(*keys).agg(
        *(
            expr.alias(name)
            for expr, name in zip([F.count("*"), *agg_exprs], _TOTAL_COLUMNS)
        )
    )


def _sum_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def _mean(target: str) -> Column:
    return F.try_divide(f"{target}_sum", f"{target}_count")


def _tags() -> Column:
    return display_tags(F.col("rating_tags"))


def _row_count(reviews: DataFrame) -> Column:
    return reviews.agg(F.count("*")).scalar()


def _tag_totals(reviews: DataFrame) -> DataFrame:
    return _sum_totals(
        _totals(reviews, "rating_tags").withColumn("tag", F.explode(_tags())), "tag"
    )


def most_used_tags(reviews: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent tags and their totals. Duplicate tags within a review are each counted."""
    return _tag_totals(reviews).orderBy(F.desc("rows"), "tag").limit(limit)


def tag_frequency(reviews: DataFrame) -> DataFrame:
    """Rank all tags by occurrence count, also reported as a percentage of the review count."""
    tag_counts_df = _tag_totals(reviews).select("tag", F.col("rows").alias("tag_uses"))
    return with_global_rank(
        tag_counts_df, [F.desc("tag_uses"), "tag"], "tag_rank"
    ).select(
        "tag",
        F.col("tag_rank").cast("int"),
        "tag_uses",
        percent(F.col("tag_uses"), _row_count(reviews)).alias("share_pct"),
    )


def tag_rating_summary(reviews: DataFrame, limit: int = 20) -> DataFrame:
    """Compute mean ratings for the most frequent tags."""
    means = (F.bround(_mean(target), 2).alias(f"avg_{target}") for target in TARGETS)
    return most_used_tags(reviews, limit).select(
        "tag", F.col("rows").alias("review_count"), *means
    )


def top_tags_by_rating(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Count occurrences of the overall most frequent tags by target and rating value."""
    counts_df = reviews.groupBy("rating_tags", *map(rating_column, TARGETS)).agg(
        F.count("*").alias("rows")
    )
    exploded_df = counts_df.withColumn("tag", F.explode(_tags())).select(
        "tag",
        "rows",
        explode_targets(lambda target: [F.col(rating_column(target)).alias("rating")]),
    )
    return (
        exploded_df.filter(F.col("rating").isNotNull())
        .join(
            F.broadcast(most_used_tags(reviews, limit).select("tag")),
            "tag",
            "left_semi",
        )
        .groupBy("target_col", "rating", "tag")
        .agg(F.sum("rows").alias("tag_uses"))
    )


def tag_rating_lift(
    reviews: DataFrame, min_uses: int = 75, rows_per_use: int = 50
) -> DataFrame:
    """Compare the mean rating of reviews with and without each frequent tag.

    A tag is frequent if it occurs at least ``min_uses`` times and at least once per ``rows_per_use`` reviews, which
    also bounds the number of tags in the ranking window. Totals without a tag are the overall totals minus the totals
    with it, so a single pass covers all tags.
    """
    tag = F.col("tag")
    tags = F.col("tags")
    grand_totals = F.col("everything")
    totals_df = _totals(reviews, "rating_tags").withColumn("tags", _tags())
    frequent_tags_df = (
        totals_df.withColumn("tag", F.explode(F.array_distinct(tags)))
        .groupBy("tag")
        .agg(
            F.sum(F.col("rows") * F.size(F.filter(tags, lambda x: x == tag))).alias(
                "uses"
            ),
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
        )
        .select(
            "*",
            _totals(reviews)
            .select(F.struct(*_TOTAL_COLUMNS))
            .scalar()
            .alias("everything"),
        )
        .filter(
            F.col("uses")
            >= F.greatest(F.lit(min_uses), F.floor(grand_totals["rows"] / rows_per_use))
        )
    )

    def build_lift_columns(target: str) -> list[Column]:
        mean_without_tag = F.try_divide(
            *(
                grand_totals[name] - F.col(name)
                for name in (f"{target}_sum", f"{target}_count")
            )
        )
        return [
            _mean(target).alias("mean_rating_when_present"),
            (_mean(target) - mean_without_tag).alias("rating_lift_vs_absent"),
        ]

    target_window = Window.partitionBy("target_col")
    lift_window = target_window.orderBy(
        round_for_ranking("rating_lift_vs_absent").desc_nulls_last(),
        F.desc("rows"),
        "tag",
    )
    rank = F.row_number().over(lift_window)
    return frequent_tags_df.select("*", explode_targets(build_lift_columns)).select(
        "target_col",
        "tag",
        F.col("rows").alias("support"),
        (F.col("rows") / grand_totals["rows"]).alias("share_of_reviews"),
        "mean_rating_when_present",
        "rating_lift_vs_absent",
        rank.alias("lift_rank"),
        (rank <= 5).alias("in_top_five"),
        (rank > F.count("*").over(target_window) - 5).alias("in_bottom_five"),
    )


def tag_pairs(reviews: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, lift and mean valid ratings for each pair of tags that share a review."""
    cleaned_df = reviews.withColumns(
        {name: valid_rating(F.col(name)) for name in map(rating_column, TARGETS)}
    )
    totals_df = _totals(cleaned_df, "rating_tags").withColumn(
        "tags", F.sort_array(F.array_distinct(_tags()))
    )
    exploded_df = materialize(_sum_totals(totals_df, "tags")).select(
        "*", F.posexplode("tags").alias("place", "tag_a")
    )
    subsequent_tags = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs_df = _sum_totals(
        exploded_df.withColumn("tag_b", F.explode(subsequent_tags)), "tag_a", "tag_b"
    )
    tag_counts_df = exploded_df.groupBy("tag_a").agg(F.sum("rows").cast("double"))
    for suffix in ("a", "b"):
        pairs_df = pairs_df.join(
            tag_counts_df.toDF(f"tag_{suffix}", f"rows_{suffix}"), f"tag_{suffix}"
        )
    return pairs_df.select(
        "tag_a",
        "tag_b",
        F.col("rows").alias("pair_rows"),
        (
            F.col("rows").cast("double")
            * _row_count(reviews)
            / (F.col("rows_a") * F.col("rows_b"))
        ).alias("lift"),
        *(_mean(target).alias(f"avg_{target}") for target in TARGETS),
    )


def professor_top_tags(reviews: DataFrame, limit: int = 5) -> DataFrame:
    """Return each professor's most frequent tags and the fraction of their reviews containing each tag."""
    professor_reviews_df = reviews.filter(F.col("prof_id").isNotNull())
    exploded_df = ensure_min_partitions(professor_reviews_df).select(
        "prof_id", F.explode(F.array_distinct(_tags())).alias("tag")
    )
    counts_df = exploded_df.groupBy("prof_id", "tag").agg(
        F.count("*").alias("tagged_rows")
    )
    top_tags_df = top_n_per_group(
        counts_df, ["prof_id"], [F.desc("tagged_rows"), "tag"], limit, "tag_rank"
    )
    return top_tags_df.join(
        professor_reviews_df.groupBy("prof_id").agg(F.count("*").alias("rows")),
        "prof_id",
    ).select(
        "prof_id",
        "tag_rank",
        "tag",
        "tagged_rows",
        (F.col("tagged_rows") / F.col("rows")).alias("row_share"),
    )
