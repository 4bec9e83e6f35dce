"""Job inputs: raw JSON sources and directories of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import is_nonempty_dir
from playmart.sources.packing import read_archived_documents, split_into_lines
from playmart.sources.raw import ArchiveStore, FileStore, RawStore, stream_parquet
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import SONGPLAYS, STAGING_EVENTS, STAGING_SONGS

LOG_PREFIX = "log_data"
SONG_PREFIX = "song_data"
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class RawSource:
    """The location of a load's raw JSON, and the mapping from log fields to columns.

    The log is in JSON Lines format. The song catalog has one object per file, or one per line if
    ``song_lines`` is set. Song files are read from ``song_archive`` if it is set.
    With ``only_new``, the load is incremental and skips files the warehouse has already ingested.
    """

    log_prefix: str
    log_paths: tuple[str, ...]
    song_prefix: str
    store: RawStore = FileStore()
    song_lines: bool = False
    song_archive: str | None = None
    only_new: bool = False

    def __post_init__(self) -> None:
        if self.only_new and (
            self.song_archive or not isinstance(self.store, FileStore)
        ):
            raise ValueError(
                "new files can be told from loaded ones only outside an archive"
            )

    def log_records(self, spark: SparkSession) -> DataFrame:
        """Read the raw log lines."""
        return self.store.lines(spark, self.log_prefix)

    def song_records(self, spark: SparkSession) -> DataFrame:
        """Read the raw song catalog records."""
        if self.song_archive:
            archived_df = read_archived_documents(
                spark, self.song_archive, self.song_prefix
            )
            return split_into_lines(archived_df) if self.song_lines else archived_df
        read_fn = self.store.lines if self.song_lines else self.store.documents
        return read_fn(spark, self.song_prefix)


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``folder``, each a file or directory named ``<table>.parquet``.

    A warehouse location also works as a dataset for jobs that read only staging and fact tables.
    """

    spark: SparkSession
    folder: str

    @property
    def events(self) -> DataFrame:
        """The staged history of the activity log."""
        return self._read("staging_events", STAGING_EVENTS)

    @property
    def songs(self) -> DataFrame:
        """The staged song catalog."""
        return self._read("staging_songs", STAGING_SONGS)

    @property
    def stored_facts(self) -> DataFrame | None:
        """The fact table if ``folder`` is a warehouse with loaded facts, otherwise None."""
        warehouse = self._warehouse
        if warehouse and warehouse.exists(SONGPLAYS) and warehouse.folders(SONGPLAYS):
            return warehouse.read(SONGPLAYS)
        return None

    @property
    def next_events(self) -> DataFrame:
        """The next incremental batch of log events, including late-arriving and duplicate rows."""
        return self._read("next_events", STAGING_EVENTS)

    @property
    def next_songs(self) -> DataFrame:
        """The next incremental batch of the song catalog."""
        return self._read("next_songs", STAGING_SONGS)

    @property
    def archive(self) -> ArchiveStore:
        """The raw JSON files, archived in the log_lines and song_files tables."""
        return ArchiveStore(self.path("log_lines"), self.path("song_files"))

    def log_paths(self) -> tuple[str, ...]:
        """Return the log's JSON paths, one per column."""
        reader = self.spark.read.schema("path_no bigint, json_path string")
        return tuple(
            path for _, path in sorted(reader.parquet(self.path("log_paths")).collect())
        )

    def delivery(self) -> RawSource:
        """Return a ``RawSource`` backed by the archived raw JSON."""
        return RawSource(LOG_PREFIX, self.log_paths(), SONG_PREFIX, self.archive)

    def stream_events(
        self, with_next: bool = False, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read the staged events, and optionally the next incremental batch, as a single stream."""
        tables = ["staging_events", "next_events"] if with_next else ["staging_events"]
        paths = [self.path(table) for table in tables]
        return stream_parquet(self.spark, paths, STAGING_EVENTS.schema, files_per_batch)

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        if self._warehouse and table == STAGING_EVENTS.name:
            return self._warehouse.folder_of(STAGING_EVENTS).path
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        is_staged = is_nonempty_dir(
            self.spark, f"{self.folder.rstrip('/')}/{STAGING_EVENTS.name}"
        )
        return Warehouse.at(self.spark, self.folder) if is_staged else None

    def _read(self, table: str, spec: TableSpec) -> DataFrame:
        if self._warehouse and table == spec.name and self._warehouse.exists(spec):
            return self._warehouse.read(spec)
        return self.spark.read.schema(spec.schema).parquet(self.path(table))
