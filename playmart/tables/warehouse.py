"""A database of Parquet tables in Spark's catalog.

Every write is a dynamic partition overwrite. Spark builds the new partitions in a private staging
directory and moves them into place only after the whole job succeeds, so a failed write exposes no
rows and writes are idempotent. A load is committed by a marker written after that move (see
``commits``). Each table assumes a single writer at a time.

Write cost is proportional to the size of the change: an upsert adds a revision and a retraction
adds tombstones, both applied at read time. Small partitions are merged once enough accumulate. Each
table is therefore exposed as a view of its current rows, backed by a table in ``<database>_stored``.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import filesystem
from playmart.operators.joins import join_skewed
from playmart.operators.keys import assign_sequential_ids, require_not_null
from playmart.operators.sieve import BloomFilter
from playmart.scratch import ScratchSpace, create_temp_dir
from playmart.tables import views
from playmart.tables.commits import Commit, TableFolder
from playmart.tables.spec import (
    LOAD_ID_PARTITION,
    DELIVERY,
    LOAD_ID,
    REVISION,
    TableSpec,
)
from playmart.tables.views import quoted

log = logging.getLogger(__name__)

# Table property holding the target load ID of a merge while the target and its sources coexist.
MERGE_TARGET_PROPERTY = "playmart.merging_into"
FOLDERS_PER_MERGE = 8
MERGED_LOAD_ID_PATTERN = re.compile(r"merged\.(\d+)\.\w+")
# Higher than any level that incremental merges reach, so they skip compacted loads.
COMPACTED_LEVEL = 99
DEFAULT_ROWS_PER_FILE = 2_000_000


class UnmanagedTableError(RuntimeError):
    """Raised when dropping or compacting a table whose directory this library does not own."""


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Creates, reads and writes declared tables in one database."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.database = database
        location_clause = f" LOCATION {quoted(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")
        location_clause = f" LOCATION {quoted(self.location)}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}_stored`{location_clause}")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        location = create_temp_dir(spark, "warehouse")
        log.info("writing to a temporary warehouse in %s", location)
        return cls.at(spark, location)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the warehouse at ``location`` under a unique, generated database name."""
        return cls(spark, f"playmart_{uuid.uuid4().hex}", location)

    @cached_property
    def location(self) -> str:
        """The database's root directory."""
        return unquote(
            self.spark.catalog.getDatabase(self.database).locationUri
        ).rstrip("/")

    def name_of(self, table: TableSpec) -> str:
        """Return the qualified name of the table's view, the SQL equivalent of ``read``."""
        return f"`{self.database}`.`{table.name}`"

    def folder_of(self, table: TableSpec) -> TableFolder:
        """Return the table's directory, which may not exist yet."""
        return TableFolder.current(self.spark, f"{self.location}/{table.name}")

    def exists(self, table: TableSpec) -> bool:
        """Return whether the table exists, re-registering it if only its files remain."""
        return self.spark.catalog.tableExists(
            self._stored_name(table)
        ) or self._reattach(table)

    def create(self, *tables: TableSpec) -> None:
        """Create any missing tables. Existing tables keep their data."""
        for table in tables:
            if self.exists(table):
                continue
            table_dir = self.folder_of(table)
            if table_dir.generation:
                table_dir.claim()
                self._reattach(table)
            else:
                self.spark.sql(
                    f"CREATE TABLE {self._stored_name(table)} {table.definition()}"
                )
                table_dir.claim()
                self._publish(table, self._stored_name(table))

    def life_of(self, table: TableSpec) -> str:
        """Return an ID that changes whenever the table is recreated. Creates the table if needed."""
        self.create(table)
        return self.folder_of(table).life()

    def drop(self, *tables: TableSpec) -> None:
        """Drop the tables and their data, ignoring tables that do not exist.

        Files are deleted only by the catalog, and only for managed tables. A table left by an
        earlier process is recreated in a new directory, and the old path is logged. If any external
        table's directory was not created by this library, nothing is dropped.
        """
        requested = [
            *tables,
            *(table.retractions for table in tables if table.identity),
        ]
        existing = [table for table in requested if self.exists(table)]
        external = [table for table in existing if not self._is_managed(table)]
        for table in external:
            if not self.folder_of(table).is_ours():
                raise UnmanagedTableError(
                    f"the catalog does not manage the files of {self.database}.{table.name}, "
                    "and this library did not create them; start again in a new location"
                )
        for table in existing:
            if table in external:
                table_dir = self.folder_of(table)
                table_dir.retire()
                log.info("the data folders in %s are no longer in use", table_dir.path)
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name_of(table)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._stored_name(table)}")

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table's declared columns."""
        return self.scan(table).select(*table.columns)

    def scan(self, table: TableSpec) -> DataFrame:
        """Read the table with its lineage and partition columns, allowing partition pruning."""
        self._require(table)
        return self._select(table, self._current(table))

    def sql(self, statement: str, *tables: TableSpec) -> DataFrame:
        """Run a SQL statement that refers to ``tables`` by their unqualified names.

        It runs in a new session with the same configuration, leaving the caller's unchanged.
        """
        for table in tables:
            self._require(table)
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(name, value)
        session.catalog.setCurrentDatabase(self.database)
        return session.sql(statement)

    def read_load(self, table: TableSpec, load_id: str) -> DataFrame:
        """Read the rows added by a single load."""
        return self.scan(table).filter(F.col(LOAD_ID) == load_id).select(*table.columns)

    def folders(self, table: TableSpec) -> list[dict[str, str]]:
        """List the table's committed partitions as column-to-value mappings."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self._stored_name(table)}"
        ).collect()
        return [
            dict(segment.split("=", 1) for segment in row[0].split("/"))
            for row in partitions
        ]

    def loads(self, table: TableSpec) -> set[str]:
        """Return the load IDs of the table's partitions."""
        return {partition[LOAD_ID] for partition in self.folders(table)}

    def holds(self, table: TableSpec, load_id: str) -> bool:
        """Return whether the load is committed. Creates the table if needed."""
        self.create(table)
        table_dir = self.folder_of(table)
        if table_dir.is_ours():
            return table_dir.is_committed(_validate_load_id(load_id))
        return _validate_load_id(load_id) in self.loads(table)

    def commits(self, table: TableSpec) -> set[str]:
        """Return the IDs of all appended loads, including those that have since been merged."""
        if not self.exists(table):
            return set()
        table_dir = self.folder_of(table)
        load_ids = table_dir.committed() if table_dir.is_ours() else self.loads(table)
        return {
            load_id
            for load_id in load_ids
            if not MERGED_LOAD_ID_PATTERN.fullmatch(load_id)
        }

    def append(
        self, table: TableSpec, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Append ``df`` as one load, matching columns by name. Creates the table if needed.

        Committed loads are skipped, so a retry with the same ``load_id`` never duplicates rows.
        The identity column, if any, continues from the highest value assigned so far.
        """
        load_id = load_id or new_load_id()
        if self.holds(table, load_id):
            return
        self._clear_load(table, load_id)
        lineage_cols = [name for name in table.lineage if name in df.columns]
        df = df.select(
            *(name for name in table.columns if name != table.identity), *lineage_cols
        )
        if not table.identity:
            self._write_load(table, _enforce_constraints(table, df), load_id)
            return
        last_id = self._last_identity(table)
        with ScratchSpace(self.spark) as scratch:
            df, n_rows = assign_sequential_ids(
                df, table.identity, last_id + 1, 1, scratch, table.not_null, table.name
            )
            self._write_load(table, df, load_id, Commit(last_id=last_id + n_rows))

    def scratch(self) -> ScratchSpace:
        """Return a scratch space inside the warehouse for staging files to ``adopt``."""
        return ScratchSpace(self.spark, f"{self.location}/_incoming")

    def draft(
        self, table: TableSpec, df: DataFrame, load_id: str, scratch: ScratchSpace
    ) -> str:
        """Stage a load in ``scratch`` and return its path. Readers cannot see it until ``adopt``."""
        staging_path = scratch.new_path()
        output_df = table.arrange(
            table.as_stored(_with_load_id(table, df, load_id)), []
        )
        output_df.drop(LOAD_ID).write.parquet(staging_path)
        return staging_path

    def adopt(self, table: TableSpec, staging_path: str, load_id: str) -> None:
        """Like ``append``, but move staged Parquet files into the table without reading them.

        The files must have the table's columns, lineage and sort order; extra columns are ignored.
        A missing directory is treated as an empty load. Only supports tables partitioned by load ID
        alone, with no buckets, identity column or not-null constraints.
        """
        if (
            table.buckets
            or table.identity
            or table.not_null
            or table.partitions != (LOAD_ID_PARTITION,)
        ):
            raise ValueError(f"rows reach {table.name} through append")
        if self.holds(table, load_id):
            return
        target_path = self._load_folder(table, load_id)
        if not filesystem.exists(self.spark, staging_path):
            self._clear_load(table, load_id)
        elif filesystem.exists(self.spark, target_path):
            self.append(
                table,
                self.spark.read.parquet(filesystem.escape_glob(staging_path)),
                load_id,
            )
            return
        else:
            filesystem.move(self.spark, staging_path, target_path)
        self._commit(table, load_id, Commit())

    def append_by_position(
        self,
        table: TableSpec,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        load_id: str | None = None,
    ) -> None:
        """Append ``df``, mapping its columns to ``columns`` by position like SQL ``INSERT``.

        ``columns`` defaults to all but the identity column. Omitted columns are set to null.
        """
        writable = [name for name in table.columns if name != table.identity]
        columns = list(writable if columns is None else columns)
        if len(columns) != len(df.columns) or not set(columns) <= set(writable):
            raise ValueError(
                f"cannot insert {df.columns} into {columns} of {table.name}"
            )
        omitted = {
            n: F.lit(None).cast(table.types[n]) for n in writable if n not in columns
        }
        self.append(table, df.toDF(*columns).withColumns(omitted), load_id)

    def replace_load(self, table: TableSpec, df: DataFrame, load_id: str) -> None:
        """Overwrite a load with ``df``, discarding the output of any earlier attempt.

        Intended for side tables, such as rejects, that are written before their main table commits.
        """
        self.create(table)
        self._clear_load(table, load_id)
        self._write_load(table, _enforce_constraints(table, df), load_id)

    def empty_load(self, table: TableSpec, load_id: str) -> None:
        """Truncate a load. It stays committed so that a retry cannot reinsert its rows."""
        self._clear_load(table, load_id)

    def replace_folders(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self.create(table)
        self._write(table, _enforce_constraints(table, df), table.partition_columns)

    def upsert(
        self, table: TableSpec, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, using null-safe equality.

        For tables partitioned by revision, only ``df`` is written. Otherwise the affected
        partitions are rewritten, so any row that moves to another partition or is deleted must be
        passed in ``removed`` with its previously stored values.
        """
        self.create(table)
        if table.is_revised:
            if removed is not None:
                raise ValueError(f"rows leave {table.name} through delete")
            self._revise(table, df)
        elif not self.folders(table):
            self.replace_folders(table, df)
        else:
            removed = None if removed is None else table.as_stored(removed)
            self._rewrite(table, df, table.key, removed)

    def retract(self, table: TableSpec, ids_df: DataFrame, load_id: str) -> None:
        """Soft-delete rows by identity value, hiding them from reads without rewriting files."""
        self.create(table, table.retractions)
        self._publish(table)
        self.append(table.retractions, ids_df, load_id)

    def delete(
        self,
        table: TableSpec,
        keys_df: DataFrame,
        nulls_match: bool = False,
        spare: str | None = None,
    ) -> None:
        """Physically delete all rows matching ``keys_df``, including superseded or retracted rows.

        Keys containing a null match nothing unless ``nulls_match`` is set. ``spare`` names a load
        to exclude from the delete.
        """
        self.create(table)
        stored_df = self._stored_rows(table)
        match_key = _match(keys_df.columns)
        if spare:
            stored_df = stored_df.filter(F.col(LOAD_ID) != spare)
        candidates_df = stored_df.select(
            *dict.fromkeys([*table.partition_columns, *keys_df.columns])
        ).distinct()
        if nulls_match:
            candidates_df = candidates_df.select("*", match_key)
            deletes_df = join_skewed(
                candidates_df, keys_df.select(match_key), "_match", "left_semi"
            ).drop("_match")
        else:
            deletes_df = join_skewed(
                candidates_df, keys_df, keys_df.columns, "left_semi"
            )
        self._rewrite(
            table, stored_df.filter(F.lit(False)), keys_df.columns, deletes_df
        )

    def purge(self, table: TableSpec) -> None:
        """Physically delete retracted rows so that reads no longer need to filter them out."""
        if self.exists(table.retractions):
            self.delete(table, self.read(table.retractions))
            self._forget_retractions(table)

    def merge_loads(self, table: TableSpec, keep: str | Iterable[str] = ()) -> None:
        """Merge load partitions once a level has eight or more, keeping their count logarithmic.

        Merged loads stay committed but can no longer be read individually, so pass any loads still
        being processed in ``keep``. Only supports tables partitioned by load ID alone.
        """
        table_dir = self.folder_of(table)
        if not (self.exists(table) and table_dir.is_ours()):
            return
        loads_by_level = defaultdict(list)
        excluded = {keep} if isinstance(keep, str) else set(keep)
        for load_id in sorted(self._settled_loads(table) - excluded):
            match = MERGED_LOAD_ID_PATTERN.fullmatch(load_id)
            loads_by_level[int(match[1]) if match else 0].append(load_id)
        for level, load_ids in loads_by_level.items():
            if len(load_ids) >= FOLDERS_PER_MERGE:
                df = (
                    self._stored_rows(table)
                    .filter(F.col(LOAD_ID).isin(load_ids))
                    .hint("rebalance")
                )
                self._merge(table, df, load_ids, level + 1)

    def compact(self, table: TableSpec) -> None:
        """Compact all loads into one, stored as a few large, globally sorted files.

        Visible rows are unchanged. Retracted rows are purged, so reads no longer need an anti-join.
        Files target half the table's row limit because range boundaries are estimated by sampling.
        An already compacted table is not rewritten. If interrupted at any point, readers still see
        each row exactly once. Only supports tables partitioned by load ID alone.
        """
        if table.partition_columns != [LOAD_ID]:
            raise ValueError(f"{table.name} is not stored by load alone")
        df = self.scan(table)
        if not self.folder_of(table).is_ours():
            raise UnmanagedTableError(
                f"this library did not create {self.database}.{table.name}"
            )
        load_ids = sorted(self._settled_loads(table))
        n_rows = df.count()
        is_compacted = all(
            load_id.startswith(f"merged.{COMPACTED_LEVEL}.") for load_id in load_ids
        )
        if not is_compacted or n_rows != self._stored_rows(table).count():
            n_files = math.ceil(
                2 * n_rows / (table.max_file_rows or DEFAULT_ROWS_PER_FILE)
            )
            self._merge(
                table, self.scan(table), load_ids, COMPACTED_LEVEL, max(n_files, 1)
            )
        if table.identity:
            self._forget_retractions(table)

    def _merge(
        self,
        table: TableSpec,
        df: DataFrame,
        load_ids: list[str],
        level: int,
        n_tasks: int | None = None,
    ) -> None:
        """Replace the given loads with ``df``. Readers switch over when the new load commits."""
        merged_id = f"merged.{level}.{uuid.uuid4().hex}"
        self._alter(
            table, f"SET TBLPROPERTIES ('{MERGE_TARGET_PROPERTY}' = '{merged_id}')"
        )
        self._publish(table)
        commit = Commit(
            load_ids, self._last_identity(table) if table.identity else None
        )
        self._write_load(table, df, merged_id, commit, n_tasks)
        self._publish(table)
        self._drop_merged(table, load_ids)
        self._alter(table, f"UNSET TBLPROPERTIES IF EXISTS ('{MERGE_TARGET_PROPERTY}')")
        self._publish(table)

    def _require(self, table: TableSpec) -> None:
        if not self.exists(table):
            raise LookupError(f"there is no table {table.name} in {self.location}")

    def _stored_name(self, table: TableSpec) -> str:
        return f"`{self.database}_stored`.`{table.name}`"

    def _stored(self, table: TableSpec) -> str:
        """Return SQL for all stored rows, excluding duplicates from an in-progress merge."""
        duplicate_loads = []
        if merged_id := self._properties(table).get(MERGE_TARGET_PROPERTY):
            table_dir = self.folder_of(table)
            duplicate_loads = (
                table_dir.commit_of(merged_id).replaces
                if table_dir.is_committed(merged_id)
                else [merged_id]
            )
        return views.exclude_loads(self._stored_name(table), duplicate_loads)

    def _current(self, table: TableSpec) -> str:
        """Return SQL for the stored rows that are neither superseded nor retracted."""
        if table.is_revised:
            return views.latest(table, self._stored_name(table), self._revisions(table))
        if table.identity and self.exists(table.retractions):
            retractions = self._stored_name(table.retractions)
            return views.exclude_retracted(table, self._stored(table), retractions)
        return self._stored(table)

    def _publish(self, table: TableSpec, relation: str | None = None) -> None:
        """Create or replace the table's view. Call before a change so the view cannot miss it."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(table)} "
            f"AS SELECT {views.format_select_list(table.columns)} FROM {relation or self._current(table)}"
        )

    def _forget_retractions(self, table: TableSpec) -> None:
        self._publish(table, self._stored(table))
        self.drop(table.retractions)

    def _select(self, table: TableSpec, relation: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._stored_name(table))
        return self.spark.sql(f"SELECT * FROM {relation}")

    def _stored_rows(self, table: TableSpec) -> DataFrame:
        return self._select(table, self._stored(table))

    def _properties(self, table: TableSpec) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._stored_name(table)}").collect()
        )

    def _is_managed(self, table: TableSpec) -> bool:
        return (
            self.spark.catalog.getTable(self._stored_name(table)).tableType == "MANAGED"
        )

    def _revisions(self, table: TableSpec) -> list[int]:
        return sorted(int(partition[REVISION]) for partition in self.folders(table))

    def _revise(self, table: TableSpec, df: DataFrame) -> None:
        """Write ``df`` as a new revision, first merging existing ones if there are too many.

        The base revision is included in a merge only once the deltas together reach its size.
        A merge overwrites its newest partition before dropping the others, oldest first, so reads
        stay consistent if it is interrupted.
        """
        revisions = self._revisions(table)
        if len(revisions) > FOLDERS_PER_MERGE:
            path = self.folder_of(table).path
            base_size, *delta_sizes = (
                filesystem.dir_size_bytes(self.spark, f"{path}/{REVISION}={n}")
                for n in revisions
            )
            to_merge = revisions if sum(delta_sizes) >= base_size else revisions[1:]
            latest_df = self._select(
                table, views.latest(table, self._stored_name(table), to_merge)
            )
            self.replace_folders(
                table, latest_df.withColumn(REVISION, F.lit(to_merge[-1]))
            )
            self._drop_merged(table, to_merge[:-1])
            revisions = self._revisions(table)
        revisions.append(max(revisions, default=0) + 1)
        self._publish(table, views.latest(table, self._stored_name(table), revisions))
        self.replace_folders(table, df.withColumn(REVISION, F.lit(revisions[-1])))

    def _rewrite(
        self,
        table: TableSpec,
        df: DataFrame,
        key_cols: Sequence[str],
        removed: DataFrame | None,
    ) -> None:
        """Rewrite the affected partitions, upserting ``df`` and deleting ``removed`` by key.

        ``removed`` only needs ``key_cols`` and the partition columns, with their stored values.
        """
        partition_cols = table.partition_columns
        match_key = _match(key_cols)
        changes_df = table.as_stored(df).withColumn("_keep", F.lit(True))
        if removed is not None:
            removed = removed.withColumn("_keep", F.lit(False))
            changes_df = changes_df.unionByName(removed, allowMissingColumns=True)
        with ScratchSpace(self.spark) as scratch:
            changes_df = scratch.store(changes_df)
            affected_partitions = (
                changes_df.groupBy(*partition_cols).agg(F.max("_keep")).collect()
            )
            if not affected_partitions:
                return
            current_df = self._stored_rows(table)
            for name in partition_cols:
                current_df = current_df.filter(
                    F.col(name).isin(list({row[name] for row in affected_partitions}))
                )
            changed_keys_df = changes_df.select(match_key).distinct()
            key_hash, current_df = F.xxhash64("_match"), current_df.select(
                "*", match_key
            )
            bloom_filter = BloomFilter(changed_keys_df, key_hash, scratch)
            candidates_df = bloom_filter.passing(current_df, key_hash)
            false_positives_df = join_skewed(
                candidates_df, changed_keys_df, "_match", "left_anti"
            )
            unchanged_df = bloom_filter.stopped(current_df, key_hash).unionByName(
                false_positives_df
            )
            empty_partitions = {
                tuple(values)
                for *values, has_upserts in affected_partitions
                if not has_upserts
            }
            if empty_partitions:
                empty_partitions -= set(
                    map(
                        tuple, unchanged_df.select(*partition_cols).distinct().collect()
                    )
                )
            upserts_df = changes_df.filter("_keep").drop("_keep")
            self.replace_folders(
                table, unchanged_df.drop("_match").unionByName(upserts_df)
            )
        for values in empty_partitions:
            self._empty_folder(table, *values)

    def _write(
        self,
        table: TableSpec,
        df: DataFrame,
        partition_cols: list[str],
        n_tasks: int | None = None,
    ) -> None:
        output_df = table.arrange(table.as_stored(df), partition_cols, n_tasks)
        output_df.write.insertInto(self._stored_name(table), overwrite=True)
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self._stored_name(table))

    def _write_load(
        self,
        table: TableSpec,
        df: DataFrame,
        load_id: str,
        commit: Commit = Commit(),
        n_tasks: int | None = None,
    ) -> None:
        partition_cols = [name for name in table.partition_columns if name != LOAD_ID]
        self._write(table, _with_load_id(table, df, load_id), partition_cols, n_tasks)
        self._commit(table, load_id, commit)

    def _commit(self, table: TableSpec, load_id: str, commit: Commit) -> None:
        """Commit a load. If partitioned by load ID alone, register the partition even when empty."""
        if table.partition_columns == [LOAD_ID]:
            self._alter(table, f"ADD IF NOT EXISTS {_load_partition_clause(load_id)}")
        if (table_dir := self.folder_of(table)).is_ours():
            table_dir.commit(load_id, commit)

    def _load_folder(self, table: TableSpec, load_id: str) -> str:
        return f"{self.folder_of(table).path}/{LOAD_ID}={_validate_load_id(load_id)}"

    def _clear_load(self, table: TableSpec, load_id: str) -> None:
        """Clear the output of an earlier attempt. Call before running any job that reads the table."""
        if filesystem.is_nonempty_dir(self.spark, self._load_folder(table, load_id)):
            self._empty_folder(table, load_id)

    def _settled_loads(self, table: TableSpec) -> set[str]:
        """Unregister uncommitted and already merged loads, and return the remaining load IDs."""
        table_dir = self.folder_of(table)
        load_ids = self.loads(table)
        active_ids = load_ids & table_dir.committed()
        for merged_id in list(filter(MERGED_LOAD_ID_PATTERN.fullmatch, active_ids)):
            active_ids -= set(table_dir.commit_of(merged_id).replaces)
        if load_ids - active_ids:
            self._publish(table)
            self._unregister(table, load_ids - active_ids)
        return active_ids

    def _last_identity(self, table: TableSpec) -> int:
        """Return the highest identity value, scanning only loads with none in a commit marker."""
        table_dir = self.folder_of(table)
        load_ids = self.loads(table)
        last_id_by_load = {
            load_id: table_dir.commit_of(load_id).last_id
            for load_id in load_ids & table_dir.committed()
        }
        last_ids = [last_id for last_id in last_id_by_load.values() if last_id]
        if loads_to_scan := [
            load_id for load_id in load_ids if last_id_by_load.get(load_id) is None
        ]:
            df = self._stored_rows(table).filter(F.col(LOAD_ID).isin(loads_to_scan))
            last_ids.append(df.agg(F.max(table.identity)).first()[0] or 0)
        return max(last_ids, default=0)

    def _alter(self, table: TableSpec, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._stored_name(table)} {clause}")

    def _drop_merged(self, table: TableSpec, values: Sequence) -> None:
        """Drop partitions, truncating external ones first as the catalog won't delete their files."""
        is_managed = self._is_managed(table)
        for value in values:
            if not is_managed:
                self._empty_folder(table, value)
            self._unregister(table, [value])

    def _unregister(self, table: TableSpec, values: Iterable) -> None:
        (column,) = table.partition_columns
        for value in values:
            self._alter(
                table, f"DROP IF EXISTS PARTITION ({column} = {quoted(str(value))})"
            )

    def _empty_folder(self, table: TableSpec, *values: object) -> None:
        """Truncate a partition, leaving it registered in the catalog.

        The partition is named explicitly because a dynamic overwrite skips those with no new rows.
        """
        partition_values = dict(zip(table.partition_columns, values, strict=True))
        partition_spec = ", ".join(
            f"{name} = {quoted(str(value))}" for name, value in partition_values.items()
        )
        nulls = ", ".join(
            "NULL" for name in table.stored_types if name not in partition_values
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self._stored_name(table)} "
            f"PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def _reattach(self, table: TableSpec) -> bool:
        """Re-register a table from its existing files, and return whether any were found.

        Without a persistent metastore, files outlive their catalog entries.
        """
        table_dir = self.folder_of(table)
        if not filesystem.is_nonempty_dir(self.spark, table_dir.path):
            return False
        name = self._stored_name(table)
        self.spark.sql(
            f"CREATE TABLE {name} {table.definition()} LOCATION {quoted(table_dir.path)}"
        )
        self.spark.catalog.recoverPartitions(name)
        if table.partition_columns == [LOAD_ID] and table_dir.is_ours():
            self._settled_loads(table)
        elif table.is_revised:
            paths = {
                n: f"{table_dir.path}/{REVISION}={n}" for n in self._revisions(table)
            }
            empty_revisions = (
                n
                for n, path in paths.items()
                if not filesystem.is_nonempty_dir(self.spark, path)
            )
            self._unregister(table, empty_revisions)
        self._publish(table)
        return True


def stored(table: TableSpec, df: DataFrame) -> DataFrame:
    """Append ``df`` to ``table`` in a new temporary warehouse and read it back."""
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.append(table, df)
    return warehouse.read(table)


def distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a partition key or date."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _with_load_id(table: TableSpec, df: DataFrame, load_id: str) -> DataFrame:
    is_first_load = DELIVERY in table.lineage and DELIVERY not in df.columns
    load_id_cols = (LOAD_ID, DELIVERY) if is_first_load else (LOAD_ID,)
    return df.withColumns(dict.fromkeys(load_id_cols, F.lit(load_id)))


def _match(key_cols: Sequence[str]) -> Column:
    return F.struct(*key_cols).alias("_match")


def _enforce_constraints(table: TableSpec, df: DataFrame) -> DataFrame:
    if table.not_null:
        require_not_null(df, table.not_null, table.name)
    return df


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
        raise ValueError(
            f"a load id may hold letters, digits, '_', '.' and '-': {load_id!r}"
        )
    return load_id


def _load_partition_clause(load_id: str) -> str:
    return f"PARTITION ({LOAD_ID} = '{_validate_load_id(load_id)}')"
