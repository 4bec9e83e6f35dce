"""Distributed, breadth-first listing of the files under a path prefix.

Spark's built-in readers collect every file status on the driver and silently skip names that start
with ``_`` or ``.``. Here each level's directories are distributed across tasks and the results are
materialized, so no single process holds the full listing, recovering from executor loss takes only
a task retry, and hidden files are included.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playmart import filesystem
from playmart.operators.rows import union_all
from playmart.scratch import ScratchSpace
from playmart.sources.file_tasks import (
    FILE,
    FOLDER,
    UNREACHED,
    make_child_entry,
    list_folders,
)

log = logging.getLogger(__name__)

LISTING_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "file_path": pa.string(),
        "source": pa.string(),
        "n_bytes": pa.int64(),
        "delivered_at": pa.timestamp("us"),
    }
)
ENTRY_SCHEMA = pa.schema(
    [*LISTING_SCHEMA, ("kind", pa.string()), ("stem", pa.string())]
)
# Success markers, checksum files and in-progress output from Hadoop writers.
IGNORED_FILE_PATTERN = (
    r"(?:^|/)(?:_SUCCESS\z|\.[^/]*\.crc\z|_temporary/|[^/]*\._COPYING_\z)"
)
SKIPPED = "skipped"
FOLDERS_PER_TASK = 1000


def list_files(
    spark: SparkSession, prefix: str, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return one row per file whose path starts with ``prefix``, or no rows if none match.

    ``file_path`` is the file's URI, ``name`` its path starting at the prefix's last segment, and
    ``delivered_at`` its modification time in UTC. Only files matching ``IGNORED_FILE_PATTERN`` are
    skipped, and their count is logged. The listing is stored in ``scratch``, by default until the
    application exits.

    If Arrow cannot open a directory because the storage needs a Hadoop connector or credentials,
    the driver logs a warning and lists it through Hadoop. Its files have a null ``source``.
    """
    scratch = scratch or ScratchSpace(spark)
    kind = F.col("kind")
    kind_or_skipped = F.when(
        (kind == FILE) & F.col("name").rlike(IGNORED_FILE_PATTERN), SKIPPED
    ).otherwise(kind)
    pending_dfs = [
        _list_folders_distributed(
            _create_entries_df(spark, _get_root_folder_entries(spark, prefix)), 1
        )
    ]
    level_dfs = []
    while pending_dfs:
        level_df = scratch.store(pending_dfs.pop().withColumn("kind", kind_or_skipped))
        level_dfs.append(level_df)
        counts = dict(level_df.groupBy("kind").count().collect())
        if FOLDER in counts:
            pending_dfs.append(
                _list_folders_distributed(
                    level_df.where(kind == FOLDER), counts[FOLDER]
                )
            )
        if UNREACHED in counts:
            log.warning(
                "executors cannot list %d folders of %s", counts[UNREACHED], prefix
            )
            folders = level_df.where(kind == UNREACHED).toLocalIterator()
            entries = [
                entry
                for row in folders
                for entry in _through_hadoop(spark, row.asDict())
            ]
            pending_dfs.append(_create_entries_df(spark, entries))
        if SKIPPED in counts:
            log.info(
                "left out %d markers and unfinished files of %s",
                counts[SKIPPED],
                prefix,
            )
    return union_all(level_dfs).where(kind == FILE).select(*LISTING_SCHEMA.names)


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert an Arrow schema to a Spark schema, mapping naive timestamps to TIMESTAMP_NTZ."""
    return from_arrow_schema(schema, prefer_timestamp_ntz=True)


def _list_folders_distributed(folders_df: DataFrame, n_folders: int) -> DataFrame:
    n_cores = folders_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_folders, n_cores), math.ceil(n_folders / FOLDERS_PER_TASK))
    partitioned_df = (
        folders_df.repartition(n_tasks) if n_tasks > 1 else folders_df.coalesce(1)
    )
    return partitioned_df.mapInArrow(
        partial(list_folders, schema=ENTRY_SCHEMA), to_spark_schema(ENTRY_SCHEMA)
    )


def _create_entries_df(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(entries, ENTRY_SCHEMA), to_spark_schema(ENTRY_SCHEMA)
    )


def _get_root_folder_entries(spark: SparkSession, prefix: str) -> list[dict]:
    """Return the entry for the directory part of ``prefix``, or no entries if it does not exist."""
    name_prefix = prefix.rpartition("/")[2]
    hadoop_fs, path = filesystem.resolve_path(
        spark, prefix.removesuffix(name_prefix) or "."
    )
    if not hadoop_fs.exists(path):
        return []
    uri = hadoop_fs.makeQualified(path).toUri().toString()
    source = hadoop_fs.resolvePath(path).toString()
    entry = {
        "name": "" if name_prefix else path.getName(),
        "file_path": uri.replace(":///", ":/", 1),
    }
    return [{**entry, "source": source, "stem": name_prefix}]


def _through_hadoop(spark: SparkSession, folder: dict) -> Iterator[dict]:
    hadoop_fs, path = filesystem.resolve_path(spark, unquote(folder["file_path"]))
    for status in hadoop_fs.listStatus(path) if hadoop_fs.exists(path) else ():
        if (name := status.getPath().getName()).startswith(folder["stem"]):
            kind = FILE if status.isFile() else FOLDER
            modified_us = status.getModificationTime() * 1000
            entry = make_child_entry(folder, name, kind, status.getLen(), modified_us)
            resolved_path = (
                hadoop_fs.resolvePath(status.getPath()).toString()
                if kind == FOLDER
                else None
            )
            yield {**entry, "source": resolved_path}
