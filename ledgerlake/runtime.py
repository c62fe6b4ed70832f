"""Intermediate storage and concurrency helpers for jobs that run multiple Spark actions."""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Subdirectory of the shared directory for temporary data that is not needed after its session ends.
WORKING_FOLDER = "working"

T = TypeVar("T")

_folder_lock = threading.Lock()
_shipping_lock = threading.Lock()
_contexts_with_package = weakref.WeakSet()
_working_tables: ContextVar[list[str]] = ContextVar("working_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is shared by all executors.

    Only local sessions may leave it unset. They fall back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or create_temp_folder(sc.master))
        return configured_dir or sc.getCheckpointDir()


def create_temp_folder(master: str) -> str:
    """Create a local temporary directory, deleted at exit. Raise if ``master`` is not local."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="ledgerlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed.

    Skipped if the package was imported from an archive, as it was then submitted with the job.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_location = Location(
            spark,
            new_shared_path(spark, f"{WORKING_FOLDER}/{package_dir.name}") + ".zip",
        )
        zip_location.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_location.uri())
        _contexts_with_package.add(sc)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This gives Spark accurate size statistics, so joins broadcast the table if it is below the
    broadcast threshold and shuffle it otherwise. The table is deleted when the innermost enclosing
    ``working_tables`` block exits.
    """
    return _materialize_at(rows.sparkSession, rows, _new_table_path(rows.sparkSession))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that ``materialize`` creates in the block and delete them on exit."""
    table_paths = []
    token = _working_tables.set(table_paths)
    try:
        yield
    finally:
        _working_tables.reset(token)
        for path in table_paths:
            Location(spark, path).remove()


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = _new_table_path(spark)
    with working_tables(spark):
        return _materialize_at(spark, compute(), path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave executors idle.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _new_table_path(spark: SparkSession) -> str:
    path = new_shared_path(spark, f"{WORKING_FOLDER}/table")
    _working_tables.get([]).append(path)
    return path


def _materialize_at(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
