"""Test published outputs, incremental tables and CSV files. The malformed records are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lectern.session import run_concurrently, materialize, scratch_scope, shared_folder
from lectern.sources import files, inputs
from lectern.sources.pages import REVIEW_FIELDS
from lectern.sources.published import (
    require_current_version,
    publishing,
    read_published,
)

HEADER = ",".join(REVIEW_FIELDS.values())


def inject_failure(df):
    return df.filter(F.assert_true(F.col("id") < 0).isNull())


def test_intermediate_tables_are_written_to_shared_folder(spark):
    [path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in path


def test_published_output_is_replaced_only_by_successful_runs(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        require_current_version(spark, output_dir)
    for row_count in (3, 2):
        with publishing(spark, output_dir) as version_dir:
            spark.range(row_count).write.parquet(f"{version_dir}/rows")
    with pytest.raises(KeyboardInterrupt), publishing(spark, output_dir) as version_dir:
        spark.range(9).write.parquet(f"{version_dir}/rows")
        raise KeyboardInterrupt
    assert read_published(spark, output_dir, "rows").count() == 2

    with publishing(spark, output_dir) as version_dir:
        spark.range(5).write.parquet(f"{version_dir}/rows")
    assert read_published(spark, output_dir, "rows").count() == 5


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/a.json", {"é": 1})
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{tmp_path}/a.json", {})
    assert files.read_json(spark, f"{tmp_path}/a.json") == {"é": 1}


@pytest.mark.parametrize(
    ("path", "resolved"),
    [("a/b", "/base/a/b"), ("/a", "/a"), ("hdfs://host/a", "hdfs://host/a")],
)
def test_only_relative_paths_are_resolved_against_base(path, resolved):
    assert files.resolve_path(path, "/base/") == resolved


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    first_file_lines = [
        HEADER,
        '5,A,"two\nlines",,1,1,,7',
        '3,B,"broke off, here',
        "4,C,plain,,2,2,,7",
        '2,D,"a, b",,2,3,,7',
        "1,E",
    ]
    (export_dir / "a.csv").write_bytes("\n".join(first_file_lines).encode())
    (export_dir / "b.csv").write_bytes(
        f"{HEADER}\r\nNA,N/A,too many,,1,4,,7,x\r\nfive,null,last,,1,5,,7\r\n".encode()
    )
    return export_dir


def test_max_rows_returns_first_valid_records(spark, csv_folder):
    reviews_df = inputs.open_reviews(spark, str(csv_folder), max_rows=3)
    assert sorted(row.review_id for row in reviews_df.collect()) == [1, 2, 3]


def test_scratch_scope_deletes_intermediate_tables_unless_retained(
    spark, tmp_path, monkeypatch
):
    # Use an isolated directory, since other applications may be writing to the session's shared folder.
    monkeypatch.setattr("lectern.session.shared_folder", lambda _: str(tmp_path))

    def list_tables():
        return set(tmp_path.glob("lectern/*"))

    initial_tables = list_tables()
    with scratch_scope() as retain:
        first_df, second_df = run_concurrently(
            spark, materialize, [spark.range(3), spark.range(4)]
        )
        retained_df = retain(first_df.union(second_df))
        assert len(list_tables() - initial_tables) == 3
    assert (len(list_tables() - initial_tables), retained_df.count()) == (1, 7)


def list_live_parts(table, table_dir):
    return [
        part
        for part in table_dir.iterdir()
        if part.name != "_markers" and str(part) not in table.obsolete()
    ]
