"""Input readers for Parquet, CSV files and the published output of other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.sources import exports, files
from lectern.sources.csv_records import read_records
from lectern.sources.published import find_current_version, read_csv
from lectern.sources.tables import REVIEW_COLUMNS, SCHEMAS


def resolve_table_path(spark: SparkSession, path: str, table: str) -> str:
    """Return the path of ``table`` in the current version under ``path``, or ``path`` itself if there is none."""
    version_path = find_current_version(spark, path)
    return f"{version_path}/{table}" if version_path else path


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a folder of CSV files, optionally compressed."""
    return any(
        ".csv" in name
        for name in [path.rpartition("/")[2], *files.children(spark, path)]
    )


def open_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. For reviews, use :func:`open_reviews`."""
    path = resolve_table_path(spark, path, table)
    if not is_csv(spark, path):
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    if table == "review_csv":
        return read_records(spark, path)
    if table == "professors":
        return exports.read_export(spark, table, path)
    return read_csv(spark, path, SCHEMAS[table])


def open_reviews(
    spark: SparkSession, path: str, max_rows: int | None = None
) -> DataFrame:
    """Read reviews, dropping malformed CSV records.

    For a trial run, ``max_rows`` keeps the first records of CSV files, or the lowest ids of a Parquet table.
    """
    path = resolve_table_path(spark, path, "reviews")
    if not is_csv(spark, path):
        reviews = spark.read.parquet(path)
        return (
            reviews
            if max_rows is None
            else reviews.orderBy("review_id").limit(max_rows)
        )
    records = read_records(spark, path)
    exports.check_headers(records)
    parsed = (
        exports.ok_records(records)
        if max_rows is None
        else exports.first_records(records, max_rows)
    )
    return parsed.select(*REVIEW_COLUMNS)
