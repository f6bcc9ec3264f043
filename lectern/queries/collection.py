"""Queries that ingest crawled pages and CSV exports into the professor and review tables and report crawl status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.operators import crawl, walks
from lectern.plans import collection
from lectern.session import materialize, new_folder_path, ensure_min_partitions
from lectern.sources import exports, pages
from lectern.sources.tables import read_table


def professor_collection(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Extract professors from the crawled search pages of the listed schools."""
    raw_pages = read_table(spark, data, "professor_pages")
    schools = read_table(spark, data, "schools")
    return collection.collect_professors(
        raw_pages, schools, output or new_folder_path(spark, "professors")
    )


def review_collection(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Extract reviews from the crawled pages of the listed professors and sanitize their comments."""
    raw_pages = read_table(spark, data, "review_pages")
    professors = read_table(spark, data, "professors")
    return collection.collect_reviews(
        raw_pages, professors, output or new_folder_path(spark, "reviews")
    )


def review_csv_load(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Load exported CSV records as typed reviews, flagging and quarantining malformed records."""
    return collection.load_exports(
        read_table(spark, data, "review_csv"),
        output or new_folder_path(spark, "exports"),
    )


def first_rows_scan(spark: SparkSession, data: str, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` valid records of the export for a trial run."""
    return exports.first_records(read_table(spark, data, "review_csv"), limit)


def review_upsert(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest crawled version of each review into the existing reviews."""
    existing = read_table(spark, data, "reviews")
    raw_pages = read_table(spark, data, "review_pages")
    return collection.merge_reviews(
        existing, raw_pages, output or new_folder_path(spark, "merged-reviews")
    )


def professor_upsert(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest crawled listing of each professor into the existing professors."""
    existing, raw_pages, schools = (
        read_table(spark, data, name)
        for name in ("professors", "professor_pages", "schools")
    )
    return collection.merge_professors(
        existing,
        raw_pages,
        schools,
        output or new_folder_path(spark, "merged-professors"),
    )


def review_change_log(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Classify the reviews of fully recrawled professors as new, edited, removed or unchanged."""
    existing = read_table(spark, data, "reviews")
    raw_pages = read_table(spark, data, "review_pages")
    return collection.publish_change_log(
        existing, raw_pages, output or new_folder_path(spark, "change-log")
    )


def review_request_list(spark: SparkSession, data: str) -> DataFrame:
    """Build the review crawl's request list with each professor's API id and expected page count."""
    return crawl.review_request_list(
        read_table(spark, data, "professors"), read_table(spark, data, "review_pages")
    )


def crawl_resume_points(spark: SparkSession, data: str) -> DataFrame:
    """Return the status of each pagination walk over a professor's reviews, with a resume cursor if incomplete."""
    parsed = pages.parse_review_pages(
        ensure_min_partitions(read_table(spark, data, "review_pages"))
    )
    return walks.resume_points(parsed, ["walk_id", "prof_id"])


def school_walk_resume_points(spark: SparkSession, data: str) -> DataFrame:
    """Return the status of each pagination walk over a school's professors, with a resume cursor if incomplete."""
    parsed = pages.parse_professor_pages(
        ensure_min_partitions(read_table(spark, data, "professor_pages"))
    )
    return walks.resume_points(parsed, ["walk_id", "school_id"])


def school_crawl_coverage(spark: SparkSession, data: str) -> DataFrame:
    """Compare each school's crawled professor count with the total reported by the site."""
    schools = read_table(spark, data, "schools")
    parsed = crawl.parse_pages_for_schools(
        ensure_min_partitions(read_table(spark, data, "professor_pages")), schools
    )
    return crawl.school_coverage(schools, materialize(parsed.drop("body")))


def crawl_quarantine_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize quarantined pages and edges from both crawls by reason, counting affected fetches and walks."""
    reviews = pages.parse_review_pages(
        ensure_min_partitions(read_table(spark, data, "review_pages"))
    )
    professors = pages.parse_professor_pages(
        ensure_min_partitions(read_table(spark, data, "professor_pages"))
    )
    return crawl.quarantine_summary(reviews, "reviews").unionByName(
        crawl.quarantine_summary(professors, "professors")
    )
