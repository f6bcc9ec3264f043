"""Jobs that ingest crawled pages and CSV exports into the professor and review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import crawl
from lectern.operators.changes import build_change_log
from lectern.operators.merge import upsert_latest
from lectern.session import materialize, scratch_scope, ensure_min_partitions
from lectern.sources import exports, pages
from lectern.sources.csv_records import read_records
from lectern.sources.published import (
    require_current_version,
    find_current_version,
    publishing,
    read_published,
    write_tables,
)
from lectern.sources.tables import PROFESSOR_COLUMNS, REVIEW_COLUMNS, column_names


def _publish_collection(
    parsed: DataFrame, records: DataFrame, table: str, output: str
) -> DataFrame:
    collected = materialize(records.select("fetch_id", "edge_no", *column_names(table)))
    with publishing(parsed.sparkSession, output) as folder:
        exports.write_export(collected, table, f"{folder}/{table}")
        pages.extract_quarantine_records(parsed).write.parquet(f"{folder}/quarantine")
    return collected


def collect_professors(
    professor_pages: DataFrame, schools: DataFrame, output: str
) -> DataFrame:
    """Parse the given schools' search pages and publish ``professors`` as CSV, plus a ``quarantine`` table."""
    parsed = materialize(
        crawl.parse_pages_for_schools(ensure_min_partitions(professor_pages), schools)
    )
    return _publish_collection(
        parsed,
        pages.extract_professor_records(crawl.deduplicate_responses(parsed)),
        "professors",
        output,
    )


def collect_reviews(
    review_pages: DataFrame, professors: DataFrame, output: str
) -> DataFrame:
    """Parse the given professors' review pages and publish ``reviews`` as CSV, plus a ``quarantine`` table."""
    parsed = materialize(
        crawl.parse_pages_for_professors(
            ensure_min_partitions(review_pages), professors
        )
    )
    return _publish_collection(
        parsed,
        pages.extract_review_records(crawl.deduplicate_responses(parsed)),
        "reviews",
        output,
    )


def read_collected(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Read the ``professors`` or ``reviews`` table published by a collection job and validate its schema."""
    return exports.read_export(
        spark, table, f"{require_current_version(spark, output)}/{table}"
    )


def load_exports(records: DataFrame, output: str) -> DataFrame:
    """Publish valid CSV records as typed ``reviews`` and the rest as ``quarantine``, and return all records."""
    exports.check_headers(records)
    parsed = materialize(exports.parse_records(ensure_min_partitions(records)))
    is_valid = F.col("status") == "ok"
    tables = {
        "reviews": parsed.filter(is_valid).select("line_id", *REVIEW_COLUMNS),
        "quarantine": parsed.filter(~is_valid).select(
            "line_id", "file_name", "line_text"
        ),
    }
    with publishing(records.sparkSession, output) as folder:
        write_tables(records.sparkSession, folder, tables)
    return parsed.select("line_id", "status", *REVIEW_COLUMNS)


def load_export_folder(
    spark: SparkSession, path: str, output: str, base: str | None = None
) -> DataFrame:
    """Load a CSV file or folder like :func:`load_exports`, parsing each file with its own header.

    A relative ``path`` is resolved against ``base``. Rows are identified by ``file_name`` and ``line_no``.
    """
    is_valid = F.col("status") == "ok"
    key_cols = ["file_name", "line_no"]
    with scratch_scope(), publishing(spark, output) as folder:
        parsed = materialize(exports.parse_by_header(read_records(spark, path, base)))
        tables = {
            "reviews": parsed.filter(is_valid).select(*key_cols, *REVIEW_COLUMNS),
            "quarantine": parsed.filter(~is_valid).select(*key_cols, "line_text"),
        }
        write_tables(spark, folder, tables)
    loaded = read_published(spark, output, "reviews").select(
        *key_cols, F.lit("ok").alias("status"), *REVIEW_COLUMNS
    )
    rejected = read_published(spark, output, "quarantine").select(
        *key_cols, F.lit("malformed").alias("status")
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _upsert_and_publish(
    existing: DataFrame,
    parsed: DataFrame,
    updates: DataFrame,
    table: str,
    key: str,
    output: str,
) -> DataFrame:
    spark = existing.sparkSession
    target = (
        read_published(spark, output, table)
        if find_current_version(spark, output)
        else existing
    )
    with publishing(spark, output) as folder:
        write_tables(
            spark,
            folder,
            {
                table: upsert_latest(target, updates, key),
                "quarantine": pages.extract_quarantine_records(parsed),
            },
        )
    return read_published(spark, output, table)


def merge_reviews(
    existing: DataFrame, review_pages: DataFrame, output: str
) -> DataFrame:
    """Upsert reviews from all valid pages into the table at ``output``, seeded from ``existing`` on the first run."""
    parsed = materialize(pages.parse_review_pages(ensure_min_partitions(review_pages)))
    merged = _upsert_and_publish(
        existing,
        parsed,
        pages.extract_review_records(parsed),
        "reviews",
        "review_id",
        output,
    )
    return merged.select(*REVIEW_COLUMNS, "change")


def merge_professors(
    existing: DataFrame, professor_pages: DataFrame, schools: DataFrame, output: str
) -> DataFrame:
    """Upsert newly crawled professors into the table at ``output``, seeded from ``existing`` on the first run."""
    parsed = materialize(
        crawl.parse_pages_for_schools(ensure_min_partitions(professor_pages), schools)
    )
    updates = pages.extract_professor_records(crawl.deduplicate_responses(parsed)).drop(
        "school_id"
    )
    merged = _upsert_and_publish(
        existing, parsed, updates, "professors", "prof_id", output
    )
    return merged.select(
        *PROFESSOR_COLUMNS, F.col("fetched_at").alias("refreshed_at"), "change"
    )


def publish_change_log(
    existing: DataFrame, review_pages: DataFrame, output: str
) -> DataFrame:
    """Publish and return the ``changes`` between existing reviews and a new crawl's completed pagination walks."""
    with scratch_scope(), publishing(existing.sparkSession, output) as folder:
        parsed = materialize(
            pages.parse_review_pages(ensure_min_partitions(review_pages))
        )
        build_change_log(existing, parsed).write.parquet(f"{folder}/changes")
    return read_published(existing.sparkSession, output, "changes")
