"""Review aggregations by professor, department and school.

Reviews are aggregated per professor before any join, so professors with many reviews do not cause join skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.dates import posted_at
from lectern.functions.ratings import (
    TARGETS,
    mean_valid_ratings,
    rating_column,
    valid_rating,
)
from lectern.operators.ranking import first_per_group


def get_primary_listings(professors: DataFrame) -> DataFrame:
    """Return each professor's school and department from the listing with the most ratings."""
    order_by = [
        F.desc_nulls_last("num_ratings"),
        F.asc_nulls_last("school_name"),
        F.asc_nulls_last("department"),
    ]
    return first_per_group(professors, ["prof_id"], order_by).select(
        "prof_id", "school_name", "department"
    )


def professor_scorecard(reviews: DataFrame, professors: DataFrame) -> DataFrame:
    """Summarize each professor's collected reviews and reconcile them with the rating count listed on the site."""
    collected_df = (
        reviews.filter(F.col("prof_id").isNotNull())
        .groupBy("prof_id")
        .agg(
            F.count("*").alias("review_rows"),
            F.count_distinct("review_id").alias("distinct_reviews"),
            *mean_valid_ratings(),
            F.max(posted_at(F.col("date_text"))).alias("last_posted_at"),
        )
    )
    listed_df = professors.groupBy("prof_id").agg(
        F.max("num_ratings").alias("listed_ratings"), F.lit(True).alias("listed")
    )
    status = (
        F.when(F.isnull("review_rows"), "no_reviews")
        .when(F.isnull("listed"), "unlisted")
        .otherwise("both")
    )
    return (
        collected_df.join(listed_df, "prof_id", "full")
        .select(
            "prof_id",
            status.alias("status"),
            *collected_df.columns[1:],
            "listed_ratings",
        )
        .fillna(0, ["review_rows", "distinct_reviews"])
        .withColumn("uncollected", F.col("listed_ratings") - F.col("distinct_reviews"))
    )


def school_department_ratings(reviews: DataFrame, professors: DataFrame) -> DataFrame:
    """Compute mean ratings per school and department, with school subtotals and a grand total."""
    ratings = {target: valid_rating(F.col(rating_column(target))) for target in TARGETS}
    per_professor_df = reviews.groupBy("prof_id").agg(
        F.count("*").alias("rows"),
        *(F.sum(rating).alias(f"{target}_sum") for target, rating in ratings.items()),
        *(
            F.count(rating).alias(f"{target}_count")
            for target, rating in ratings.items()
        ),
    )
    sum_cols = per_professor_df.columns[1:]
    per_department_df = (
        per_professor_df.join(get_primary_listings(professors), "prof_id", "left")
        .groupBy("school_name", "department")
        .agg(
            F.count("prof_id").alias("professors"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )

    def aggregate_to_grain(grain: str, *keys: str) -> DataFrame:
        aggregated_df = per_department_df.groupBy(*keys).agg(
            F.zeroifnull(F.sum("rows")).alias("review_rows"),
            F.zeroifnull(F.sum("professors")).alias("professors"),
            *(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                    f"avg_{name}"
                )
                for name in TARGETS
            ),
        )
        return aggregated_df.select(F.lit(grain).alias("grain"), "*")

    return (
        aggregate_to_grain("department", "school_name", "department")
        .unionByName(
            aggregate_to_grain("school", "school_name"), allowMissingColumns=True
        )
        .unionByName(aggregate_to_grain("all"), allowMissingColumns=True)
    )
