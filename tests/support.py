"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lectern.queries import sql
from lectern.sources.tables import SCHEMAS, table_path

NOON = datetime(2026, 3, 8, 12)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to their defaults, not their previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame using :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows))


def apply_column_function(
    spark: SparkSession, function, values: list, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark,
        f"place int, value {data_type}",
        ({"place": n, "value": value} for n, value in enumerate(values)),
    )
    result: Column = function(F.col("value"))
    return [
        row[1]
        for row in sorted(
            df.repartition(2).select("place", result).collect(), key=lambda row: row[0]
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_page_body(
    nodes: list,
    end_cursor: str | None = None,
    has_next: bool | None = None,
    crawl: str = "reviews",
    **extra_fields,
):
    """Build a synthetic JSON response body containing the given nodes."""
    page_info = {
        "hasNextPage": end_cursor is not None if has_next is None else has_next,
        "endCursor": end_cursor,
    }
    connection = {
        "edges": [{"node": node} for node in nodes],
        "pageInfo": page_info,
        **extra_fields,
    }
    return json.dumps(
        {
            "data": (
                {"node": {"ratings": connection}}
                if crawl == "reviews"
                else {"newSearch": {"teachers": connection}}
            )
        }
    )


def make_fetch_row(fetch_id: int, body: str | None, **overrides) -> dict:
    """Build a captured-page row, defaulting to a successful first request with ``walk_id`` 1."""
    defaults = {
        "walk_id": 1,
        "prof_id": 1,
        "school_id": 1,
        "fetched_at": NOON,
        "http_status": 200,
    }
    return defaults | {"fetch_id": fetch_id, "body": body} | overrides


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return pa.table(connection.sql(sql.build_statement(query_name)))


def _normalize_rows(table: pa.Table) -> list[list]:
    rows = [
        [
            item
            for value in row.values()
            for item in ([len(value), *value] if isinstance(value, list) else [value])
        ]
        for row in table.to_pylist()
    ]

    def sort_key(row: list) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        rows_match = actual_row == expected_row or all(
            actual_value
            == (
                pytest.approx(expected_value, rel=1e-9, abs=1e-11)
                if isinstance(expected_value, float)
                else expected_value
            )
            for actual_value, expected_value in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row!a} is not {expected_row!a}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
