"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import configured, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of three to six letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return [
        "wo" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def replace_words(
    words: list[str], positions: Iterable[int], prefix: str = "other"
) -> str:
    """Join ``words`` into a string, replacing those at the given positions with new tokens."""
    positions = set(positions)
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with three partitions. Omitted trailing columns are null."""
    names = [field.split()[0] for field in schema.split(", ")]
    return make_df(spark, schema, (dict(zip(names, row)) for row in rows)).repartition(
        3
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def column(df: DataFrame, *names: str) -> list:
    """Collect one column as values, or several as tuples, ordered by the first column of ``df``."""
    sorted_rows = df.orderBy(df.columns[0], *names).select(*names).collect()
    return [tuple(row) if len(names) > 1 else row[0] for row in sorted_rows]


def disable_partition_coalescing(spark: SparkSession):
    """Temporarily disable AQE shuffle partition coalescing to mimic large inputs."""
    return configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def run_duckdb_sql(statement: str, **tables: DataFrame | pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the named tables and return the result."""
    with duckdb.connect() as connection:
        for name, data in tables.items():
            connection.register(
                name, data.toArrow() if isinstance(data, DataFrame) else data
            )
        return pa.table(connection.sql(statement))
