"""Read the files in a listing, line by line or as whole documents.

Small files are packed into evenly sized partitions, thousands per task, without collecting their
paths to the driver. Each partition holds a contiguous range of paths. Log files are named by date,
so each task's output covers only a few days, which enables data skipping on later date filters.

Large files use Spark's built-in text reader, which needs at most four paths per task. That reader
ignores hidden files, so large hidden files are split into byte ranges and packed like small files.
"""

from __future__ import annotations

import math
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import filesystem
from playmart.operators.joins import join_skewed
from playmart.operators.ordered import range_partition_by_weight
from playmart.operators.rows import union_all
from playmart.scratch import ScratchSpace, create_temp_dir
from playmart.sources import file_tasks
from playmart.sources.listing import LISTING_SCHEMA, to_spark_schema

DOCUMENT_SCHEMA = pa.schema(
    [*map(LISTING_SCHEMA.field, ("file_path", "delivered_at")), ("text", pa.binary())]
)
LINE_SCHEMA = pa.schema(
    [*DOCUMENT_SCHEMA, ("split_start", pa.int64()), ("position", pa.int64())]
)

HIDDEN_FILE_PATTERN = r"(?:^|/)[_.][^/]*\z"
ARROW_COMPRESSED_PATTERN = rf"\.(?:{'|'.join(file_tasks.ARROW_CODECS)})\z"
HADOOP_COMPRESSED_PATTERN = r"\.(?:deflate|lz4|snappy)\z"
# Estimated cost of opening a file, as the number of bytes read and parsed in the same time.
OPEN_COST_BYTES = 16 << 10
# Smaller inputs do not justify the overhead of a separate task, even when cores are idle.
MIN_TASK_BYTES = 1 << 20
LARGE_FILES_PER_TASK = 4


def read_lines(files: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Return the ``file_path``, ``delivered_at`` and ``text`` of every line in ``files``.

    Lines are delimited only by LF; a trailing CR is stripped. A task that starts mid-file cannot
    know its line numbers, so each line has its ``split_start`` and a ``position`` that increases
    within the split. Task assignments are stored in ``scratch``, by default until the application
    exits.
    """
    text = F.col("text")
    without_cr = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
    return _read(files, scratch, whole=False).withColumn(
        "text", without_cr.otherwise(text)
    )


def read_documents(files: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Return each file's ``file_path``, ``delivered_at`` and full ``text``, with ``line_no`` 1."""
    documents_df = _read(files, scratch, whole=True)
    return documents_df.withColumn("line_no", F.lit(1).cast("bigint"))


def _read(files: DataFrame, scratch: ScratchSpace | None, whole: bool) -> DataFrame:
    spark = files.sparkSession
    task_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    name, size = F.col("name"), F.col("n_bytes")
    needs_hadoop = F.col("source").isNull() | name.rlike(HADOOP_COMPRESSED_PATTERN)
    strategy = (
        F.when(size == 0, "empty")
        .when(
            name.rlike(HIDDEN_FILE_PATTERN),
            F.when(needs_hadoop, "copied").otherwise("packed"),
        )
        .when(needs_hadoop | (size * LARGE_FILES_PER_TASK > task_bytes), "spark")
        .otherwise("packed")
    )
    cost_by_strategy = dict(
        files.groupBy(strategy).agg(F.sum(size + OPEN_COST_BYTES)).collect()
    )

    packable_df = files.filter(strategy == "packed")
    splits_df = (
        packable_df.withColumn("split_start", F.lit(0))
        if whole
        else _compute_file_splits(packable_df, task_bytes)
    )
    read_fn, schema = (
        (file_tasks.read_whole, DOCUMENT_SCHEMA)
        if whole
        else (file_tasks.read_lines, LINE_SCHEMA)
    )
    partitioned_df = _pack_into_partitions(
        splits_df, cost_by_strategy.get("packed", 0), task_bytes, scratch
    )
    records_df = partitioned_df.mapInArrow(
        partial(read_fn, schema=schema), to_spark_schema(schema)
    )
    dfs = [records_df.withColumn("text", F.col("text").cast("string"))]
    if whole and "empty" in cost_by_strategy:
        dfs.append(files.filter(strategy == "empty").withColumn("text", F.lit("")))
    if "spark" in cost_by_strategy:
        uris = files.filter(strategy == "spark").select("file_path").toLocalIterator()
        dfs.append(_read_with_spark(spark, [unquote(uri) for (uri,) in uris], whole))
    if "copied" in cost_by_strategy:
        dfs.append(_read_from_temp_copies(files.filter(strategy == "copied"), whole))
    return union_all(df.select(*dfs[0].columns) for df in dfs)


def _pack_into_partitions(
    splits_df: DataFrame, total_cost: int, task_bytes: int, scratch: ScratchSpace | None
) -> DataFrame:
    """Range-partition file splits by read cost, deriving the task count from ``total_cost``."""
    n_cores = splits_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(total_cost / task_bytes), min(n_cores, total_cost // MIN_TASK_BYTES)
    )
    open_cost = F.when(F.col("split_start") == 0, OPEN_COST_BYTES).otherwise(0)
    weighted_df = splits_df.withColumn("cost", F.col("n_bytes") + open_cost).drop(
        "name", "n_bytes"
    )
    sort_cols = ["file_path", "split_start"]
    return range_partition_by_weight(
        weighted_df,
        sort_cols,
        "cost",
        min(n_tasks, total_cost // OPEN_COST_BYTES),
        scratch,
    )


def _compute_file_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into byte ranges, each with its own ``n_bytes``.

    Compressed files are not splittable. The last split of a file has a null ``split_end``.
    """
    last_byte = F.when(F.col("name").rlike(ARROW_COMPRESSED_PATTERN), 0).otherwise(
        F.col("n_bytes") - 1
    )
    start_offsets = F.explode(F.sequence(F.lit(0), last_byte, F.lit(split_bytes)))
    start = F.col("split_start")
    end = F.when(start + split_bytes <= last_byte, start + split_bytes)
    return files.withColumn("split_start", start_offsets).withColumns(
        {"split_end": end, "n_bytes": F.coalesce(end, "n_bytes") - start}
    )


def _read_with_spark(spark: SparkSession, paths: list[str], whole: bool) -> DataFrame:
    escaped_paths = [filesystem.escape_glob(path) for path in paths]
    modified_us = F.unix_micros("_metadata.file_modification_time")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return spark.read.text(
        escaped_paths, wholetext=whole, lineSep="\n", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        F.timestamp_add("MICROSECOND", modified_us, epoch).alias("delivered_at"),
        F.col("value").alias("text"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
    )


def _read_from_temp_copies(files: DataFrame, whole: bool) -> DataFrame:
    """Read hidden files that require Hadoop by copying them on the driver, as a last resort."""
    spark = files.sparkSession
    temp_dir = create_temp_dir(spark, "hidden-files")
    originals_df = files.select(
        F.sha2("file_path", 256).alias("key"), "file_path", "delivered_at"
    )
    for key, uri, _ in originals_df.toLocalIterator():
        filesystem.copy(
            spark, unquote(uri), f"{temp_dir}/{key}/copy{uri.rpartition('/')[2]}"
        )
    copies_df = _read_with_spark(spark, [temp_dir], whole)
    keyed_df = copies_df.withColumn("key", F.element_at(F.split("file_path", "/"), -2))
    return join_skewed(keyed_df.drop("file_path", "delivered_at"), originals_df, "key")
