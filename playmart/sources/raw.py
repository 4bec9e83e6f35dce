"""Read raw records under a path prefix from a file system or from archive tables.

Both stores return rows with ``file_path``, ``delivered_at`` and ``text``. A prefix is matched as a
string, not as a directory: 'logs' also matches 'logs_retry/2021/a.json'.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playmart.filesystem import escape_glob, exists
from playmart.sources.listed_files import read_documents, read_lines
from playmart.sources.listing import list_files

ARCHIVED_LINES_SCHEMA = (
    "file_path string, line_no bigint, delivered_at timestamp_ntz, line string"
)
ARCHIVED_FILES_SCHEMA = "file_path string, delivered_at timestamp_ntz, body string"


class RawStore(Protocol):
    """Interface for reading raw data from a storage backend."""

    def lines(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Return one record per line of every file under ``prefix``."""

    def documents(self, spark: SparkSession, prefix: str) -> DataFrame:
        """Return one record per file under ``prefix``, with ``line_no`` set to 1."""


class FileStore:
    """Raw store for any Hadoop file system, including nested directories and hidden files.

    Files are listed (``listing``) and read (``listed_files``) on the executors. A prefix that matches
    no path raises an error. Lines are returned without line numbers; see ``with_line_numbers``.
    """

    def lines(self, spark: SparkSession, prefix: str) -> DataFrame:
        return read_lines(self.files(spark, prefix))

    def documents(self, spark: SparkSession, prefix: str) -> DataFrame:
        return read_documents(self.files(spark, prefix))

    @staticmethod
    def files(spark: SparkSession, prefix: str) -> DataFrame:
        """List the files under ``prefix``."""
        files = list_files(spark, prefix)
        if files.isEmpty() and not exists(spark, prefix):
            # Let Spark raise an error for a mistyped prefix; it accepts an empty directory.
            spark.read.text(escape_glob(prefix) + "*")
        return files


@dataclass(frozen=True)
class ArchiveStore:
    """Raw store for files packed into Parquet tables to avoid storing millions of small objects.

    ``lines_table`` has one row per line (``ARCHIVED_LINES_SCHEMA``) and ``files_table`` has one row
    per file (``ARCHIVED_FILES_SCHEMA``).
    """

    lines_table: str
    files_table: str

    def lines(self, spark: SparkSession, prefix: str) -> DataFrame:
        lines = self._lines(
            spark.read.schema(ARCHIVED_LINES_SCHEMA).parquet(self.lines_table), prefix
        )
        # Compressed JSON is small but expensive to parse, so too few partitions leave cores idle.
        n_cores = spark.sparkContext.defaultParallelism
        if 2 * lines.rdd.getNumPartitions() <= n_cores:
            return lines.repartition(n_cores, "file_path", "line_no")
        return lines

    def documents(self, spark: SparkSession, prefix: str) -> DataFrame:
        files = spark.read.schema(ARCHIVED_FILES_SCHEMA).parquet(self.files_table)
        return (
            files.filter(F.col("file_path").startswith(prefix))
            .withColumnRenamed("body", "text")
            .withColumn("line_no", F.lit(1).cast("bigint"))
        )

    def stream_lines(
        self, spark: SparkSession, prefix: str, files_per_batch: int
    ) -> DataFrame:
        """Stream the same records as ``lines``, picking up new table files as they arrive."""
        archive = stream_parquet(
            spark, [self.lines_table], ARCHIVED_LINES_SCHEMA, files_per_batch
        )
        return self._lines(archive, prefix)

    @staticmethod
    def _lines(archive: DataFrame, prefix: str) -> DataFrame:
        matching_lines = archive.filter(F.col("file_path").startswith(prefix))
        return matching_lines.withColumnRenamed("line", "text")


def stream_parquet(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str,
    files_per_batch: int,
) -> DataFrame:
    """Stream the Parquet files or directories at ``paths``, which must share a parent directory."""
    parents, names = zip(*(path.rstrip("/").rsplit("/", 1) for path in paths))
    if len(set(parents)) != 1:
        raise ValueError(f"streamed tables must lie side by side: {paths}")
    pattern = escape_glob(parents[0]) + "/{" + ",".join(map(escape_glob, names)) + "}"
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(pattern)


def with_line_numbers(subset: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``line_no`` to ``subset``, a subset of the materialized ``records``.

    Only the subset is joined, so numbering a few rejected lines does not shuffle the full delivery.
    """
    if "line_no" in records.columns:
        return subset
    split_key = ["file_path", "split_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = (
        records.groupBy(*split_key)
        .agg(F.count("*").alias("n_lines"), F.max("position").alias("last_position"))
        .select(*split_key, (cumulative_lines - F.col("last_position")).alias("shift"))
    )
    numbered = subset.join(offsets, split_key).withColumn(
        "line_no", F.col("position") + F.col("shift")
    )
    return numbered.drop("shift")


def _stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Build a stream reader that accepts old files; by default Spark skips those over a week old."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
