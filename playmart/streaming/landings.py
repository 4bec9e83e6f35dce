"""Manifest-based streaming of the files under a prefix, regardless of their names or number.

Spark's file source skips hidden files and tracks every file on the driver. Here the executors list
the prefix instead, and new files are recorded in manifests of thousands of files each. The stream
reads the manifests, so Spark's checkpoint has one entry per manifest and still guarantees
exactly-once processing of each micro-batch.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import filesystem
from playmart.operators.rows import union_all
from playmart.plans.ledger import get_manifests_folder, filter_new_files
from playmart.plans.staging import stage_records
from playmart.scratch import ScratchSpace, create_temp_dir
from playmart.sources.dataset import FILES_PER_BATCH
from playmart.sources.listing import LISTING_SCHEMA, to_spark_schema, list_files
from playmart.sources.raw import stream_parquet
from playmart.streaming import runner
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import REJECT_TABLES

MANIFEST_SCHEMA = to_spark_schema(LISTING_SCHEMA)
FILES_PER_MANIFEST = 10_000


@dataclass(frozen=True)
class LandingZone:
    """A source ``prefix`` with its ``read`` function, staging ``table`` and JSON ``paths``."""

    table: TableSpec
    prefix: str
    read: Callable[[DataFrame, ScratchSpace], DataFrame]
    paths: Sequence[str]


def stage_batch(
    warehouse: Warehouse,
    table: TableSpec,
    records: DataFrame,
    json_paths: Sequence[str],
    load_id: str,
) -> None:
    """Compact the loads written by earlier micro-batches, then stage this one."""
    for target in (table, REJECT_TABLES[table.name]):
        warehouse.merge_loads(target, keep=load_id)
    stage_records(warehouse, table, records, json_paths, load_id)


def start_staging_stream(
    warehouse: Warehouse,
    zones: Sequence[LandingZone],
    interval: str | None = None,
    files_per_batch: int | None = None,
    then: Callable[[str], None] | None = None,
) -> StreamingQuery:
    """Start a stream that stages all files not yet staged since the last reset.

    Files are identified by path and must only appear there once fully written. The ``then`` callback
    receives each micro-batch's load id. If ``interval`` is set, the prefixes are polled that often.

    A batch contains all files that arrived since the last listing, unless ``files_per_batch`` limits
    it. Files are distributed across tasks by size, so a large batch needs no more memory than a
    small one, whereas the per-batch cost of ``then`` may grow with the size of the tables.
    """
    spark = warehouse.spark
    targets = [zone.table for zone in zones]
    warehouse.create(*targets, *(REJECT_TABLES[table.name] for table in targets))
    checkpoint_name = runner.get_checkpoint_name(warehouse, targets)
    manifest_dirs = [
        f"{get_manifests_folder(warehouse, table)}/{checkpoint_name}"
        for table in targets
    ]
    manifests_per_batch = 1 if files_per_batch else FILES_PER_BATCH

    def register_new_files() -> int:
        return sum(
            _write_manifests(warehouse, *pair, files_per_batch)
            for pair in zip(zones, manifest_dirs)
        )

    def write_batch(files: DataFrame, load_id: str) -> None:
        for index, zone in enumerate(zones):
            with ScratchSpace(spark) as scratch:
                records = zone.read(files.filter(F.col("landing") == index), scratch)
                stage_batch(warehouse, zone.table, records, zone.paths, load_id)
        if then:
            then(load_id)

    def start_manifest_stream() -> StreamingQuery:
        manifests = union_all(
            stream_parquet(
                spark, [manifest_dir], MANIFEST_SCHEMA, manifests_per_batch
            ).withColumn("landing", F.lit(index))
            for index, manifest_dir in enumerate(manifest_dirs)
        )
        return runner.start(warehouse, targets, manifests, write_batch, source="files")

    def on_tick(_: DataFrame, batch_id: int) -> None:
        if register_new_files() or not batch_id:
            query = start_manifest_stream()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    if not interval:
        register_new_files()
        return start_manifest_stream()
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    timer = ticks.writeStream.foreachBatch(on_tick).trigger(processingTime=interval)
    return timer.start(checkpointLocation=create_temp_dir(spark, "ticks"))


def _write_manifests(
    warehouse: Warehouse,
    zone: LandingZone,
    manifest_dir: str,
    files_per_batch: int | None,
) -> int:
    """Write manifests for newly discovered files and return the number of those files."""
    spark = warehouse.spark
    filesystem.make_dirs(spark, manifest_dir)
    with ScratchSpace(spark) as scratch:
        listed_files = list_files(spark, zone.prefix, scratch)
        new_files = scratch.store(filter_new_files(warehouse, zone.table, listed_files))
        if n_new_files := new_files.count():
            n_manifests = math.ceil(
                n_new_files / (files_per_batch or FILES_PER_MANIFEST)
            )
            manifests = new_files.repartitionByRange(
                n_manifests, "delivered_at", "file_path"
            )
            manifests.write.parquet(f"{manifest_dir}/{uuid.uuid4().hex}")
    return n_new_files
