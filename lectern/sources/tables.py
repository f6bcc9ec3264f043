"""The declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FETCH_SCHEMA = (
    "request_cursor string, fetched_at timestamp_ntz, http_status int, body string"
)

SCHEMAS = {
    "reviews": (
        "review_id bigint, prof_id bigint, clarity_rating double, difficulty_rating double, "
        "class_name string, comment_text string, date_text string, rating_tags string"
    ),
    "professors": (
        "prof_id bigint, first_name string, last_name string, school_name string, department string, "
        "avg_rating double, num_ratings bigint, would_take_again_pct double, avg_difficulty double"
    ),
    "schools": "school_id bigint, school_code string, school_name string",
    "review_pages": f"fetch_id bigint, walk_id bigint, prof_id bigint, {_FETCH_SCHEMA}",
    "professor_pages": f"fetch_id bigint, walk_id bigint, school_id bigint, {_FETCH_SCHEMA}",
    "review_csv": "line_id bigint, file_name string, line_text string",
    "stop_words": "word string, list_name string",
    "saved_topics": "term string, idf double, weights array<double>",
    "fold_scores": (
        "run_id bigint, target_col string, fold int, k int, model string, "
        "accuracy double, macro_f1 double, mae double, logged_at timestamp_ntz"
    ),
    "saved_results": (
        "row_id bigint, run_id bigint, target_col string, result_type string, k string, model string, "
        "mean_accuracy string, std_accuracy string, mean_macro_f1 string, std_macro_f1 string, "
        "mean_mae string, std_mae string, accuracy string, macro_f1 string, mae string"
    ),
    "predictions": (
        "run_id bigint, target_col string, model string, k int, review_id bigint, prof_id bigint, "
        "true_rating int, predicted_rating int, scored_at timestamp_ntz"
    ),
    "raw_scores": "score_id bigint, review_id bigint, model_family string, scores array<double>",
}


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


REVIEW_COLUMNS = column_names("reviews")
PROFESSOR_COLUMNS = column_names("professors")


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of a table in a data folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table from a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def read_with_inferred_schema(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate or adapt to that schema."""
    return spark.read.parquet(table_path(folder, table))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python workers."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise a ``KeyError`` listing any required columns missing from ``df``."""
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise KeyError(f"The input has no column {', '.join(missing)}.")
