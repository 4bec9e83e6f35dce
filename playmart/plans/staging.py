"""Bulk loads of raw JSON into the staging tables.

The JSON is parsed once and written once, partitioned by ``verdict``. The partition of valid rows
is then committed as the load, and only the few rejected records are read again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart import filesystem
from playmart.operators.joins import join_skewed
from playmart.plans.ledger import record_ingested_files, open_source
from playmart.scratch import ScratchSpace, materialize
from playmart.sources import json_records, raw
from playmart.sources.dataset import RawSource
from playmart.sources.json_records import is_rejected_record, is_valid_record
from playmart.tables import DELIVERY, LOAD_ID, TableSpec, Warehouse, new_load_id
from playmart.tables.schema import (
    REJECTED_LOG_LINES,
    REJECT_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.tables.warehouse import distinct_values

SONG_PATHS = tuple(json_records.default_json_paths(STAGING_SONGS.schema))
# Parquet v2 delta encoding stores consecutive line positions in almost no space.
DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


class BadRecordError(ValueError):
    """Raised when a strict load encounters an invalid record."""

    def __init__(self, table: str, record: Row) -> None:
        self.record = record
        column_detail = f" in column {record.column_name}" if record.column_name else ""
        super().__init__(
            f"nothing was loaded into {table}: {record.reason}{column_detail} "
            f"at {record.file_path}, line {record.line_no}"
        )


@dataclass(frozen=True)
class ParsedLoad:
    """A load's typed ``records``, written to a scratch ``folder`` partitioned by ``verdict``."""

    folder: str
    records: DataFrame

    @classmethod
    def write(
        cls,
        table: TableSpec,
        raw_df: DataFrame,
        json_paths: Sequence[str],
        load_id: str,
        scratch: ScratchSpace,
    ) -> ParsedLoad:
        """Parse ``raw_df`` with the schema of ``table`` and write the result to scratch space."""
        parsed = json_records.parse_records(
            raw_df.drop("delivered_at"), table.schema, json_paths
        )
        flat_df = parsed.select("row.*", "*", F.lit(load_id).alias(DELIVERY)).drop(
            "row"
        )
        folder = scratch.new_path()
        reader = raw_df.sparkSession.read.schema(flat_df.schema)
        flat_df.write.options(**DELTA_ENCODING_OPTIONS).parquet(
            folder, partitionBy="verdict"
        )
        return cls(folder, reader.parquet(filesystem.escape_glob(folder)))

    @property
    def good_folder(self) -> str:
        """The partition of valid records, whose Parquet files a staging table can use as is."""
        return f"{self.folder}/verdict={json_records.STATUS_VALID}"

    def rejects(self) -> DataFrame:
        """Return the load's ``bad_records``, skipping the scan if there are none."""
        dir_names = filesystem.list_dir(self.records.sparkSession, self.folder)
        has_errors = any(
            name.removeprefix("verdict=") in json_records.ERROR_STATUSES
            for name in dir_names
        )
        return bad_records(self.records if has_errors else self.records.limit(0))

    def census(self) -> DataFrame:
        """Count records per source file and ``part`` file of ``good_folder`` (null for rejects)."""
        part_file = F.when(is_valid_record(), F.col("_metadata.file_name")).alias(
            "part"
        )
        n_records = F.count_if(is_valid_record() | is_rejected_record()).alias(
            "n_records"
        )
        return self.records.groupBy("file_path", part_file).agg(n_records)

    def leave_out(self, excluded_df: DataFrame, scratch: ScratchSpace) -> None:
        """Remove the source files in ``excluded_df``, a subset of ``census``, from ``good_folder``.

        Only the affected part files are rewritten. There is one per task, so collecting their names
        costs no more than planning a scan. ``records`` cannot be read afterwards.
        """
        spark = self.records.sparkSession
        temp_dir = scratch.new_path()
        if part_files := distinct_values(excluded_df.dropna(subset="part"), "part"):
            filesystem.move_files(spark, self.good_folder, part_files, temp_dir)
            reader = spark.read.schema(self.records.drop("verdict").schema)
            affected_df = reader.parquet(filesystem.escape_glob(temp_dir))
            retained_df = join_skewed(
                affected_df, excluded_df.select("file_path"), "file_path", "left_anti"
            )
            retained_df.write.options(**DELTA_ENCODING_OPTIONS).parquet(
                self.good_folder, mode="append"
            )


def parse_log(raw_df: DataFrame, json_paths: Sequence[str]) -> DataFrame:
    """Parse and validate raw log lines, mapping fields to columns by ``json_paths``."""
    return json_records.parse_records(raw_df, STAGING_EVENTS.schema, json_paths)


def parse_songs(raw_df: DataFrame) -> DataFrame:
    """Parse and validate raw catalogue records, mapping JSON keys to columns by name."""
    return json_records.parse_records(raw_df, STAGING_SONGS.schema, SONG_PATHS)


def bad_records(parsed: DataFrame) -> DataFrame:
    """Return the location, rejection reason and raw text of each invalid record."""
    rejected_df = raw.with_line_numbers(parsed.filter(is_rejected_record()), parsed)
    return rejected_df.withColumnRenamed("verdict", "reason").select(
        *REJECTED_LOG_LINES.columns
    )


def load_log_events(
    warehouse: Warehouse,
    delivery: RawSource,
    load_id: str | None = None,
    strict: bool = False,
) -> None:
    """Append the log files under the source prefix to staging_events.

    Bad lines go to rejected_log_lines. With ``strict``, one bad line fails the whole load instead.
    """
    json_records.validate_json_paths(delivery.log_paths, STAGING_EVENTS.schema)
    raw_df, files_df = open_source(warehouse, STAGING_EVENTS, delivery)
    stage_records(
        warehouse, STAGING_EVENTS, raw_df, delivery.log_paths, load_id, strict, files_df
    )


def load_song_catalog(
    warehouse: Warehouse,
    delivery: RawSource,
    load_id: str | None = None,
    strict: bool = False,
) -> None:
    """Append the catalogue files under the source prefix to staging_songs.

    Bad files go to rejected_song_files. With ``strict``, one bad file fails the whole load instead.
    """
    raw_df, files_df = open_source(warehouse, STAGING_SONGS, delivery)
    stage_records(
        warehouse, STAGING_SONGS, raw_df, SONG_PATHS, load_id, strict, files_df
    )


def load_whole_files(
    warehouse: Warehouse, delivery: RawSource, load_id: str | None = None
) -> DataFrame:
    """Append only the log files with no bad lines, and return a per-file load report.

    All files are validated in one pass, so the job count does not grow with the number of files.
    Rows are written once, unless they share a task with rows from a failed file.
    """
    load_id = load_id or new_load_id()
    json_records.validate_json_paths(delivery.log_paths, STAGING_EVENTS.schema)
    raw_df, files_df = open_source(warehouse, STAGING_EVENTS, delivery)
    with warehouse.scratch() as scratch:
        parsed = ParsedLoad.write(
            STAGING_EVENTS, raw_df, delivery.log_paths, load_id, scratch
        )
        warehouse.replace_load(REJECTED_LOG_LINES, parsed.rejects(), load_id)
        failed_files = (
            warehouse.read_load(REJECTED_LOG_LINES, load_id)
            .groupBy("file_path")
            .agg(F.count("*").alias("n_bad"), F.min("line_no").alias("first_bad_line"))
        )
        part_counts = scratch.store(parsed.census())
        parsed.leave_out(
            scratch.store(part_counts.join(failed_files, "file_path", "left_semi")),
            scratch,
        )
        if files_df is not None:
            valid_files = files_df.join(failed_files, "file_path", "left_anti")
            record_ingested_files(warehouse, STAGING_EVENTS, valid_files, load_id)
        warehouse.adopt(STAGING_EVENTS, parsed.good_folder, load_id)

        record_counts = part_counts.groupBy("file_path").agg(
            F.sum("n_records").alias("n_records")
        )
        staged_df = warehouse.scan(STAGING_EVENTS).filter(F.col(DELIVERY) == load_id)
        loaded_counts = staged_df.groupBy("file_path").agg(
            F.count("*").alias("n_loaded")
        )
        is_loaded = F.col("n_bad").isNull()
        report = (
            record_counts.join(failed_files, "file_path", "left")
            .join(loaded_counts, "file_path", "left")
            .select(
                "file_path",
                "n_records",
                F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
                "first_bad_line",
                F.when(is_loaded, "loaded").otherwise("failed").alias("status"),
                F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"),
            )
        )
        return materialize(report)


def stage_records(
    warehouse: Warehouse,
    table: TableSpec,
    raw_df: DataFrame,
    json_paths: Sequence[str],
    load_id: str | None = None,
    strict: bool = False,
    files_df: DataFrame | None = None,
) -> None:
    """Append ``raw_df`` to a staging table as one load, routing bad records to its reject table.

    With ``strict``, a bad record raises ``BadRecordError`` and nothing is persisted. The source
    files in ``files_df``, if given, are recorded as ingested by this load.
    """
    load_id = load_id or new_load_id()
    if warehouse.holds(table, load_id):
        return
    with warehouse.scratch() as scratch:
        parsed = ParsedLoad.write(table, raw_df, json_paths, load_id, scratch)
        rejected_df = parsed.rejects()
        if not strict:
            write_rejects(warehouse, table, rejected_df, json_paths, load_id)
        elif (
            first_reject := rejected_df.drop("text")
            .orderBy("file_path", "line_no")
            .first()
        ):
            raise BadRecordError(table.name, first_reject)
        record_ingested_files(warehouse, table, files_df, load_id)
        warehouse.adopt(table, parsed.good_folder, load_id)


def write_rejects(
    warehouse: Warehouse,
    table: TableSpec,
    rejected_df: DataFrame,
    json_paths: Sequence[str],
    load_id: str,
) -> None:
    """Write a load's ``bad_records`` to the reject table of ``table``, with metadata for replay.

    Once the load is committed its rejects are not rewritten, as some may have been recovered.
    """
    if warehouse.holds(table, load_id):
        return
    replay_metadata = {
        "json_paths": json.dumps(list(json_paths)),
        "staging_life": warehouse.life_of(table),
    }
    annotated_df = rejected_df.withColumns(
        {name: F.lit(value) for name, value in replay_metadata.items()}
    )
    warehouse.replace_load(REJECT_TABLES[table.name], annotated_df, load_id)


def get_current_rejects(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Return the rejects of the loads committed to a staging table since its last reset."""
    reject_table = REJECT_TABLES[table.name]
    warehouse.create(reject_table)
    uncommitted_loads = warehouse.loads(reject_table) & warehouse.commits(
        reject_table
    ) - warehouse.commits(table)
    return warehouse.scan(reject_table).filter(
        (F.col("staging_life") == warehouse.life_of(table))
        & ~F.col(LOAD_ID).isin(list(uncommitted_loads))
    )
