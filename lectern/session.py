"""Spark session setup and shared storage for intermediate tables."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lectern.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()
_scope: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    app_name: str = "lectern", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary folder that is deleted on application exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            files.make_temp_folder(
                spark,
                root := f"file:{tempfile.gettempdir()}/lectern-{uuid.uuid4().hex}",
            )
            sc.setCheckpointDir(root)
            folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/lectern/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in shared storage that is deleted when its :func:`scratch_scope` or the application exits."""
    folder = new_folder_path(spark, prefix)
    files.make_temp_folder(spark, folder)
    if (scope := _scope.get()) is not None:
        scope.append((spark, folder))
    return folder


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back.

    This truncates lineage, makes the result resilient to executor loss and enables column pruning downstream.
    """
    spark = rows.sparkSession
    path = f"{folder or scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the intermediate tables created inside the block and delete them on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, so it remains readable after the block.
    """
    outer_context = copy_context()
    scratch_folders = []
    token = _scope.set(scratch_folders)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scope.reset(token)
        for spark, folder in scratch_folders:
            files.remove(spark, folder)


class IterationCheckpoint:
    """Checkpoint for the state of an iterative job. Only the latest state is kept on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous checkpoint, which must not be read again."""
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, scratch_folder(spark, "state")
        state = materialize(rows, self._folder)
        if previous_folder:
            files.remove(spark, previous_folder)
        return state


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism so that expensive per-row work uses all cores.

    Streaming DataFrames and inputs that already have enough partitions are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parent
        if package.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(package.rglob("*.py")):
                    archive.writestr(
                        source.relative_to(package.parent).as_posix(),
                        source.read_bytes(),
                    )
            files.make_temp_folder(spark, folder := new_folder_path(spark, "package"))
            path = f"{folder}/lectern-{uuid.uuid4().hex}.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item, ``max_workers`` at a time, so short jobs use cores that long ones leave idle.

    If an action fails, any that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        try:
            wait(futures, return_when=FIRST_EXCEPTION)
        finally:
            pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]
