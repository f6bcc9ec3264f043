"""Change detection between stored reviews and a new crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import sanitize
from lectern.operators.joins import lookup_join
from lectern.operators.ranking import first_per_group
from lectern.operators.walks import visited_pages
from lectern.session import materialize
from lectern.sources.pages import extract_review_records

_KEY = ["prof_id", "review_id"]
_COMPARED_COLUMNS = sorted(
    [
        "clarity_rating",
        "difficulty_rating",
        "class_name",
        "comment_text",
        "date_text",
        "rating_tags",
    ]
)


def _comparison_struct() -> Column:
    return F.struct(*_COMPARED_COLUMNS).withField(
        "rating_tags", F.coalesce("rating_tags", F.lit(""))
    )


def build_change_log(stored_reviews: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Classify each review of a fully recrawled professor as ``new``, ``removed``, ``unchanged`` or ``edited``.

    Only a complete pagination walk can confirm a deletion, so each professor's latest complete walk is used. Duplicate
    reviews within it resolve to the last occurrence. A review is unchanged if any of its ``stored_rows`` matches the
    crawled record. Otherwise ``changed_columns`` lists the columns that differ in any stored row. Null and empty tags
    compare equal.
    """
    visited = materialize(visited_pages(parsed_pages, ["walk_id", "prof_id"]))
    complete_walks = (
        visited.groupBy("walk_id", "prof_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.bool_or("is_last").alias("is_complete"),
        )
        .filter("is_complete")
    )
    latest_walks = first_per_group(
        complete_walks, ["prof_id"], [F.desc("fetched_at"), F.desc("walk_id")]
    )
    walk_keys = materialize(latest_walks.select("prof_id", "walk_id"))

    walk_steps = lookup_join(
        visited, walk_keys, ["prof_id", "walk_id"], "left_semi"
    ).select("fetch_id", "walk_id", "step")
    crawled_reviews = extract_review_records(parsed_pages).join(walk_steps, "fetch_id")
    deduplicated = first_per_group(
        crawled_reviews, _KEY, [F.desc("step"), F.desc("edge_no")]
    )
    current = materialize(
        deduplicated.select(*_KEY, "walk_id", _comparison_struct().alias("now"))
    )

    recrawled = lookup_join(
        stored_reviews.select(*_KEY, *_COMPARED_COLUMNS),
        walk_keys,
        ["prof_id"],
        "inner",
    )
    previous = recrawled.withColumn(
        "comment_text", sanitize(F.col("comment_text"))
    ).withColumn("then", _comparison_struct())
    column_diffs = (
        F.when(F.bool_or(~F.col("then")[name].eqNullSafe(F.col("now")[name])), name)
        for name in _COMPARED_COLUMNS
    )
    change_type = (
        F.when(F.bool_or(F.isnull("now")), "removed")
        .when(F.bool_or(F.col("then") == F.col("now")), "unchanged")
        .otherwise("edited")
    )
    compared = (
        lookup_join(previous, current.drop("walk_id"), _KEY)
        .groupBy(*_KEY, "walk_id")
        .agg(
            F.count("*").alias("stored_rows"),
            change_type.alias("change"),
            F.array(*column_diffs).alias("changed_columns"),
        )
    )
    changed_columns = F.filter("changed_columns", lambda name: name.isNotNull())
    return (
        compared.join(current.drop("now"), [*_KEY, "walk_id"], "full")
        .fillna({"stored_rows": 0, "change": "new"})
        .withColumn(
            "changed_columns",
            F.when(F.col("change") == "edited", changed_columns).otherwise(F.array()),
        )
    )
