"""Temporary storage for intermediate results that must survive executor loss.

Data is written under the shared directory configured in ``spark.checkpoint.dir`` and is deleted
by the time the application exits.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playmart import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writers: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_active_writers_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, defaulting to one in the Spark warehouse."""
    configured = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    ).rstrip("/")


def create_temp_dir(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Create a unique directory, by default in the shared one, that is deleted on exit."""
    temp_dir = f"{parent_dir or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    hadoop_fs, path = filesystem.resolve_path(spark, temp_dir)
    hadoop_fs.mkdirs(path)
    hadoop_fs.deleteOnExit(path)
    return temp_dir


class ScratchSpace:
    """A private temporary directory for intermediate Parquet tables.

    Storing a table truncates its lineage, gives the planner accurate size statistics and enables
    column pruning downstream. When used as a context manager, the directory is deleted on leaving
    the block; otherwise it is kept until the application exits, so lazy DataFrames can read it.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None) -> None:
        self._spark = spark
        self._folder = create_temp_dir(spark, "scratch", parent_dir)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. Upstream shuffle files are cleaned up."""
        path = self.new_path()
        with _eager_shuffle_cleanup(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_fs, scratch_dir = filesystem.resolve_path(self._spark, self._folder)
        hadoop_fs.cancelDeleteOnExit(scratch_dir)
        hadoop_fs.delete(scratch_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so it can be reused without recomputation."""
    return ScratchSpace(df.sparkSession).store(df)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a write's shuffle files as soon as it finishes instead of at garbage collection.

    The setting is session-scoped, so the last concurrent write to finish restores its value.
    """
    with _active_writers_lock:
        previous_values = _active_writers.setdefault(spark, [])
        previous_values.append(spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY))
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        with _active_writers_lock:
            spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_values.pop())
