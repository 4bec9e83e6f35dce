"""Ledger of the files ingested into each staging table by a bulk load, merge or stream.

A source prefix usually retains all historical files. Without the ledger, every load would parse
them all again, and a stream that takes over from a bulk load would stage each file twice. The
ledger is a table joined with the file listing, so neither has to fit in one process's memory.
Entries last until the staging table is reset. Files from a rolled-back load stay in the ledger so
that they are not reingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import filesystem
from playmart.operators.rows import create_literal_df, union_all
from playmart.scratch import materialize
from playmart.sources.dataset import RawSource
from playmart.sources.listed_files import read_documents, read_lines
from playmart.sources.listing import list_files
from playmart.sources.raw import FileStore
from playmart.tables import DELIVERY, TableSpec, Warehouse
from playmart.tables.schema import LOADED_FILES, STAGING_EVENTS

STREAMS_FOLDER = "_streams"
# Placeholder load ID for files that a stream has assigned to one of its micro-batches.
STREAM_LABEL = "stream"


def open_source(
    warehouse: Warehouse, table: TableSpec, source: RawSource
) -> tuple[DataFrame, DataFrame | None]:
    """Return a staging table's raw records and their file listing (``None`` for archives).

    With ``source.only_new``, files whose paths are already in the ledger are never opened.
    """
    spark = warehouse.spark
    is_log = table is STAGING_EVENTS
    if not isinstance(source.store, FileStore) or (source.song_archive and not is_log):
        return source.log_records(spark) if is_log else source.song_records(spark), None
    files = source.store.files(
        spark, source.log_prefix if is_log else source.song_prefix
    )
    if source.only_new:
        files = materialize(filter_new_files(warehouse, table, files))
    read_files = read_lines if is_log or source.song_lines else read_documents
    return read_files(files), files


def record_ingested_files(
    warehouse: Warehouse, table: TableSpec, files: DataFrame | None, load_id: str
) -> None:
    """Record the files loaded into ``table``. The entries take effect once the load commits.

    Also compacts the ledger partitions of committed loads. An uncommitted load keeps its own
    partition, which a retry overwrites.
    """
    if files is not None and not warehouse.holds(table, load_id):
        ledger = LOADED_FILES[table.name]
        warehouse.merge_loads(
            ledger, keep=warehouse.commits(ledger) - warehouse.commits(table)
        )
        ledger_entries = files.withColumn(
            "staging_life", F.lit(warehouse.life_of(table))
        )
        warehouse.replace_load(ledger, ledger_entries, load_id)


def get_manifests_folder(warehouse: Warehouse, table: TableSpec) -> str:
    """Return the directory where streams write their file manifests for a staging table."""
    return f"{warehouse.location}/{STREAMS_FOLDER}/landed-{warehouse.life_of(table)}"


def get_ingested_files(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Return each file's path, size and timestamp as ingested, one row per file and load."""
    spark = warehouse.spark
    ledger = LOADED_FILES[table.name]
    dfs = [create_literal_df(spark, [], {**ledger.types, DELIVERY: "string"}).limit(0)]
    if filesystem.exists(
        spark, manifests_dir := get_manifests_folder(warehouse, table)
    ):
        reader = spark.read.schema(ledger.schema).option("recursiveFileLookup", True)
        streamed_files = reader.parquet(filesystem.escape_glob(manifests_dir))
        dfs.append(streamed_files.withColumn(DELIVERY, F.lit(STREAM_LABEL)))
    if warehouse.exists(ledger):
        uncommitted = sorted(warehouse.loads(ledger) - warehouse.commits(table))
        loaded_files = warehouse.scan(ledger).filter(
            (F.col("staging_life") == warehouse.life_of(table))
            & ~F.col(DELIVERY).isin(uncommitted)
        )
        dfs.append(loaded_files.select(*ledger.columns, DELIVERY))
    return union_all(dfs)


def filter_new_files(
    warehouse: Warehouse, table: TableSpec, files: DataFrame
) -> DataFrame:
    """Return the ``files`` whose paths have not been ingested yet."""
    return files.join(
        get_ingested_files(warehouse, table).select("file_path"),
        "file_path",
        "left_anti",
    )


def audit_files(warehouse: Warehouse, table: TableSpec, prefix: str) -> DataFrame:
    """Reconcile the files under ``prefix`` with the ingested files, without opening any.

    Returns one row per ``file_path``, with its ``n_loads`` and the first ``status`` that applies:

    - ``waiting``: not ingested yet.
    - ``absent``: ingested, but not currently under the prefix.
    - ``changed``: no load saw its current size and timestamp, so staging may be missing records.
    - ``repeated``: ingested by more than one load.
    - ``loaded``: ingested exactly once and unchanged since.
    """
    version = F.struct("n_bytes", "delivered_at")
    listed = list_files(warehouse.spark, prefix).select(
        "file_path", version.alias("now")
    )
    ingested = get_ingested_files(warehouse, table).select(
        "file_path", version.alias("then")
    )
    n_loads = F.count("then")
    status = (
        F.when(n_loads == 0, "waiting")
        .when(F.count("now") == 0, "absent")
        .when(F.count_if(F.col("now") == F.col("then")) == 0, "changed")
        .when(n_loads > 1, "repeated")
        .otherwise("loaded")
    )
    return (
        listed.join(ingested, "file_path", "full")
        .groupBy("file_path")
        .agg(n_loads.alias("n_loads"), status.alias("status"))
    )
