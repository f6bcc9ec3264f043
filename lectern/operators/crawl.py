"""Parse crawl responses, plan review requests and report crawl coverage per school."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.operators.ranking import first_per_group
from lectern.sources import pages

# Number of reviews on a full page of the site.
PAGE_SIZE = 20


def parse_pages_for_schools(
    professor_pages: DataFrame, schools: DataFrame
) -> DataFrame:
    """Parse the search pages of the given schools."""
    school_ids = schools.select("school_id").distinct()
    return pages.parse_professor_pages(
        lookup_join(professor_pages, school_ids, ["school_id"], "left_semi")
    )


def parse_pages_for_professors(
    review_pages: DataFrame, professors: DataFrame
) -> DataFrame:
    """Parse the review pages of the given professors."""
    professor_ids = professors.select("prof_id").distinct()
    return pages.parse_review_pages(
        lookup_join(review_pages, professor_ids, ["prof_id"], "left_semi")
    )


def deduplicate_responses(parsed_pages: DataFrame) -> DataFrame:
    """Keep the first valid response per pagination walk and request cursor, dropping refetched pages."""
    return first_per_group(
        pages.filter_valid_pages(parsed_pages),
        ["walk_id", "request_cursor"],
        ["fetch_id"],
    )


def node_id(prof_id: Column) -> Column:
    """Encode a professor ID as the opaque node ID used by the site's API."""
    return F.base64(
        F.encode(F.concat(F.lit("Teacher-"), prof_id.cast("string")), "UTF-8")
    )


def review_request_list(professors: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Return each professor's API node ID, expected page count and whether any page has been requested."""
    page_count = F.ceil(F.max("num_ratings").cast("decimal(19,0)") / PAGE_SIZE).cast(
        "bigint"
    )
    requests = professors.groupBy("prof_id").agg(
        node_id(F.col("prof_id")).alias("node_id"),
        F.count("*").alias("listings"),
        F.greatest(page_count, F.lit(1)).alias("expected_pages"),
    )
    attempted = (
        review_pages.select("prof_id").distinct().withColumn("attempted", F.lit(True))
    )
    return requests.join(attempted, "prof_id", "left").fillna({"attempted": False})


def school_coverage(schools: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    """Compare the number of professors on each school's parsed search pages with the total reported by the site."""
    is_valid = F.col("failure").isNull()
    fetch_stats = parsed_pages.groupBy("school_id").agg(
        F.count_distinct("walk_id").alias("walks"),
        F.count("*").alias("fetches"),
        F.count("failure").alias("failed_fetches"),
        F.max(F.when(is_valid, F.struct("fetched_at", "fetch_id", "result_count")))[
            "result_count"
        ].alias("claimed_total"),
    )
    school_names = schools.select("school_id", F.col("school_name").alias("own_name"))
    is_other_school = ~F.col("school_name").isin(F.lit(""), F.col("own_name"))
    professor_counts = (
        lookup_join(
            pages.extract_professor_records(deduplicate_responses(parsed_pages)),
            school_names,
            ["school_id"],
            "inner",
        )
        .groupBy("school_id", "prof_id")
        .agg(F.bool_or(is_other_school).alias("is_foreign"))
        .groupBy("school_id")
        .agg(
            F.count("*").alias("professors_found"),
            F.count_if("is_foreign").alias("foreign_professors"),
        )
    )
    count_columns = [
        "walks",
        "fetches",
        "failed_fetches",
        "professors_found",
        "foreign_professors",
    ]
    return (
        schools.join(fetch_stats, "school_id", "left")
        .join(professor_counts, "school_id", "left")
        .fillna(0, count_columns)
        .select("school_id", "school_code", *count_columns, "claimed_total")
        .withColumn("shortfall", F.col("claimed_total") - F.col("professors_found"))
    )


def quarantine_summary(parsed_pages: DataFrame, crawl_name: str) -> DataFrame:
    """Count quarantined pages and edges by reason, along with the distinct fetches and walks affected."""
    by_reason = pages.extract_quarantine_records(parsed_pages).groupBy(
        F.lit(crawl_name).alias("crawl"), "reason"
    )
    return by_reason.agg(
        F.count("*").alias("rejected"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("walk_id").alias("walks"),
    )
