"""Compact many small files into an archive of a few large ones.

An archive is a Parquet table with one row per source file, partitioned by run and readable by
``ArchiveStore``. Archiving is idempotent and needs no separate state: each run adds only the paths
not yet in the table, so a rerun after a failure adds exactly what is missing. Source files and the
output of earlier runs are never modified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import filesystem
from playmart.scratch import ScratchSpace
from playmart.sources.listed_files import read_documents
from playmart.sources.listing import list_files
from playmart.sources.raw import ARCHIVED_FILES_SCHEMA, ArchiveStore

RUN_PARTITION_PREFIX = "run_no="
ARCHIVE_FILE_BYTES = 256 << 20
# Min and max source files per archive file. A run's first few files are exempt from the minimum.
FEWEST_SOURCES, MOST_SOURCES = 50_000, 500_000
HEAD_SAMPLE_SIZE = 8


def archive_files(spark: SparkSession, prefix: str, archive_path: str) -> int:
    """Append the files under ``prefix`` that are not yet archived, and return their count.

    Files are keyed by their path starting at the prefix's last segment, so a modified file is not
    archived again. Contents are decompressed but otherwise unchanged, even if empty or binary.
    """
    run_dirs = [
        name
        for name in filesystem.list_dir(spark, archive_path)
        if name.startswith(RUN_PARTITION_PREFIX)
    ]
    run_no = 1 + max(
        (int(name.removeprefix(RUN_PARTITION_PREFIX)) for name in run_dirs), default=0
    )
    output_dir = f"{archive_path}/{RUN_PARTITION_PREFIX}{run_no}"
    filesystem.make_dirs(spark, output_dir)
    archived_df = read_archive(spark, archive_path).select(
        F.col("file_path").alias("name")
    )
    with ScratchSpace(spark) as scratch:
        new_files_df = scratch.store(
            list_files(spark, prefix, scratch).join(archived_df, "name", "left_anti")
        )
        n_files, n_bytes, depth = new_files_df.agg(
            F.count("*"), F.sum("n_bytes"), F.max(_prefix_depth())
        ).first()
        if n_files:
            relative_path = F.regexp_replace("file_path", f"^(?:[^/]*/){{{depth}}}", "")
            name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
            (
                read_documents(new_files_df, scratch)
                .select(
                    name.alias("file_path"), "delivered_at", F.col("text").alias("body")
                )
                .repartition(archive_file_count(n_files, n_bytes), "file_path")
                .sortWithinPartitions("file_path")
                .write.parquet(output_dir, mode="append")
            )
    return n_files


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each archived file's path, ``body``, size, run number and containing Parquet file."""
    reader = spark.read.schema(f"{ARCHIVED_FILES_SCHEMA}, run_no int")
    return reader.parquet(filesystem.escape_glob(archive_path)).select(
        "file_path",
        "body",
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        "run_no",
        F.col("_metadata.file_name").alias("archive_file"),
    )


def read_archived_documents(
    spark: SparkSession, archive_path: str, prefix: str
) -> DataFrame:
    """Read the documents archived from ``prefix``. The source files need not still exist."""
    parent_dir = prefix.rstrip("/").rpartition("/")[0]
    store = ArchiveStore(
        lines_table="", files_table=filesystem.escape_glob(archive_path)
    )
    return store.documents(spark, prefix.removeprefix(f"{parent_dir}/"))


def split_into_lines(documents_df: DataFrame) -> DataFrame:
    """Explode each document into one record per line, with a 1-based ``line_no``."""
    lines = F.posexplode(F.split("text", r"\r?\n")).alias("line_no", "text")
    lines_df = documents_df.select("file_path", "delivered_at", lines)
    return lines_df.withColumn("line_no", F.col("line_no").cast("bigint") + 1)


def archive_file_count(n_files: int, n_bytes: int) -> int:
    """Return the number of archive files to write for ``n_files`` sources totaling ``n_bytes``."""
    count_by_size = min(
        math.ceil(n_bytes / ARCHIVE_FILE_BYTES),
        HEAD_SAMPLE_SIZE + n_files // FEWEST_SOURCES,
    )
    return max(count_by_size, math.ceil(n_files / MOST_SOURCES))


def _prefix_depth() -> Column:
    """Return the number of segments in a listed file's URI that precede its ``name``."""
    return F.size(F.split("file_path", "/")) - F.size(F.split("name", "/"))
