"""File system utilities backed by the Hadoop ``FileSystem`` for each path's URI scheme."""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    hadoop_path = _hadoop_class(spark, "Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def is_nonempty_dir(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists and is not empty."""
    fs, path = resolve_path(spark, folder)
    return fs.exists(path) and fs.listStatusIterator(path).hasNext()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parent directories."""
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a library-managed directory, or ``[]`` if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch all entries as a single string to avoid one JVM round trip per entry.
    paths = _hadoop_class(spark, "FileUtil").stat2Paths(fs.listStatus(path))
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return re.findall(r"/([^/]*?)(?:,[\w+.-]+:(?=/)|\}\Z)", listing)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    fs, path = resolve_path(spark, source)
    if not fs.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_files(
    spark: SparkSession, source: str, names: Iterable[str], target: str
) -> None:
    """Move the named files from ``source`` to a new directory on the same file system."""
    (fs, source_dir), (_, target_dir) = resolve_path(spark, source), resolve_path(
        spark, target
    )
    path_class = _hadoop_class(spark, "Path")
    fs.mkdirs(target_dir)
    for name in names:
        if not fs.rename(path_class(source_dir, name), path_class(target_dir, name)):
            raise OSError(f"could not move {name} from {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, streaming its contents through the driver."""
    copy_args = (*resolve_path(spark, source), *resolve_path(spark, target))
    _hadoop_class(spark, "FileUtil").copy(*copy_args, False, copy_args[0].getConf())


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file. Non-empty text goes via a temp file so readers never see partial data."""
    fs, final_path = resolve_path(spark, path)
    write_path = final_path.suffix(".draft") if text else final_path
    stream = fs.create(write_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if text and not fs.rename(write_path, final_path):
        raise OSError(f"could not write {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def dir_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength() if fs.exists(path) else 0


def _hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")
