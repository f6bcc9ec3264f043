"""Atomic publishing of versioned outputs.

A job writes its tables into a new numbered version under its output path (``v000001``, ``v000002``, ...) and then adds
a completion marker. Readers use the latest complete version. A rerun therefore replaces the output atomically, an
interrupted run leaves the previous output readable, and no user data is ever deleted or renamed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lectern.session import run_concurrently
from lectern.sources import files

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v\d+")
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker to ``folder``."""
    files.write_bytes(spark, f"{folder}/{_COMPLETION_MARKER}", b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    return files.exists(spark, f"{folder}/{_COMPLETION_MARKER}")


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in files.children(spark, path)
        if _VERSION_PATTERN.fullmatch(name)
    )


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the latest complete version under ``path``, or ``None`` if there is none."""
    folders = (
        f"{path}/v{version:06d}" for version in reversed(_list_versions(spark, path))
    )
    return next((folder for folder in folders if is_complete(spark, folder)), None)


def require_current_version(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest complete version under ``path``, or raise ``FileNotFoundError``."""
    folder = find_current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"Nothing has been published under {path}.")
    return folder


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version folder, which becomes the current version if the block exits without an error.

    Concurrent publishing to the same path is not supported.
    """
    folder = f"{path}/v{max(_list_versions(spark, path), default=0) + 1:06d}"
    yield folder
    mark_complete(spark, folder)


def read_published(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet table from the current version."""
    return spark.read.parquet(f"{require_current_version(spark, path)}/{table}")


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write several Parquet tables under ``folder`` concurrently."""
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
    )


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write RFC 4180 CSV files with a header, preserving text exactly, including surrounding whitespace."""
    writer = df.write.options(
        **_CSV_DIALECT,
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header or value that does not match ``schema``.

    Values may contain line breaks, so files are not splittable. Each is read by one task, just as one task wrote it.
    """
    # A non-default nullValue lets Spark distinguish a quoted empty string from null.
    options = {
        "nullValue": "\uffff",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_DIALECT, **options).csv(path)
