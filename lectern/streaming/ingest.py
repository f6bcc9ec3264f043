"""Streaming jobs that ingest pages and CSV records into review tables and monitor crawl health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.ratings import rating_column, whole_rating
from lectern.functions.tags import typed_tags
from lectern.operators import cleaning
from lectern.operators.merge import VERSION_COLUMNS
from lectern.sources import exports, pages
from lectern.sources.incremental import LogTable, UpsertTable
from lectern.sources.tables import REVIEW_COLUMNS
from lectern.streaming.runtime import StreamJob, upserting


def _extract_review_versions(parsed: DataFrame) -> DataFrame:
    return pages.extract_review_records(parsed).select(
        "review_id",
        F.struct(*VERSION_COLUMNS, *REVIEW_COLUMNS[1:]).alias("newest"),
        F.lit(1).cast("bigint").alias("versions_seen"),
        F.col("fetched_at").alias("first_seen_at"),
    )


def _merge_review_versions(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("review_id").agg(
        F.max("newest").alias("newest"),
        F.sum("versions_seen").alias("versions_seen"),
        F.min("first_seen_at").alias("first_seen_at"),
    )


def review_ingest(review_pages: DataFrame, output: str) -> StreamJob:
    """Upsert each review's latest version, version count and first/last seen times; quarantine invalid pages.

    The merge is order-independent, so the stored table is the only state and late pages need no special handling.
    """
    spark = review_pages.sparkSession
    parsed = pages.parse_review_pages(review_pages)
    reviews_table = UpsertTable(
        spark,
        f"{output}/reviews",
        _extract_review_versions(parsed).schema,
        ["review_id"],
        _merge_review_versions,
    )
    quarantine_table = LogTable(
        spark, f"{output}/quarantine", pages.extract_quarantine_records(parsed).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        reviews_table.upsert(
            _merge_review_versions(_extract_review_versions(batch_df)), batch_id
        )
        quarantine_table.append(batch_id, pages.extract_quarantine_records(batch_df))
        batch_df.unpersist()

    def read_result() -> DataFrame:
        reviews = reviews_table.read().select("*", "newest.*")
        return reviews.select(
            *REVIEW_COLUMNS,
            "versions_seen",
            "first_seen_at",
            F.col("fetched_at").alias("last_seen_at"),
        )

    return StreamJob(parsed, output, "append", process_batch, read_result)


def review_cleaning(
    records: DataFrame, output: str, target: str = "clarity"
) -> StreamJob:
    """Parse, clean and validate CSV records, appending each to the ``clean`` or ``quarantine`` table."""
    spark = records.sparkSession
    is_valid = F.col("outcome") == cleaning.KEPT
    validated = cleaning.with_outcomes(
        exports.parse_records(records), [target]
    ).withColumns(
        {
            "outcome": F.when(F.col("status") == "ok", F.col("outcome")).otherwise(
                F.col("status")
            ),
            "rating": whole_rating(F.col(rating_column(target))),
            "tags": typed_tags(F.col("rating_tags")),
        }
    )
    common_columns = ["line_id", "outcome", "review_id", "prof_id"]
    clean_columns = ["rating", "comment_clean", "tags"]
    raw_columns = ["file_name", "line_text"]
    clean_table = LogTable(
        spark,
        f"{output}/clean",
        validated.select(*common_columns, *clean_columns).schema,
    )
    quarantine_table = LogTable(
        spark,
        f"{output}/quarantine",
        validated.select(*common_columns, *raw_columns).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        clean_table.append(batch_id, batch_df.filter(is_valid).drop(*raw_columns))
        quarantine_table.append(
            batch_id, batch_df.filter(~is_valid).drop(*clean_columns)
        )
        batch_df.unpersist()

    def read_result() -> DataFrame:
        return clean_table.read().unionByName(
            quarantine_table.read().drop(*raw_columns), allowMissingColumns=True
        )

    return StreamJob(
        validated.select(*common_columns, *clean_columns, *raw_columns),
        output,
        "append",
        process_batch,
        read_result,
    )


def fetch_health(
    review_pages: DataFrame, professor_pages: DataFrame, output: str
) -> StreamJob:
    """Count successful and failed requests per crawl and hour. Late rows update their event-time window."""
    crawls = {
        "reviews": pages.parse_review_pages(review_pages),
        "professors": pages.parse_professor_pages(professor_pages),
    }
    review_fetches, professor_fetches = (
        parsed.select(F.lit(name).alias("crawl"), "fetched_at", "failure")
        for name, parsed in crawls.items()
    )
    failure_by_metric = {
        "good_pages": None,
        "bad_bodies": "bad_body",
        "throttled": "throttled",
        "http_errors": "http_error",
        "connection_failures": "connection_failure",
    }
    hourly_counts = (
        review_fetches.unionByName(professor_fetches)
        .groupBy("crawl", F.window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("fetches"),
            *(
                F.count_if(F.col("failure").eqNullSafe(failure)).alias(name)
                for name, failure in failure_by_metric.items()
            ),
        )
    )
    return upserting(hourly_counts, ["crawl", "hour_start"], output)
