"""Helpers for building small tables and comparing results with SQL."""

from __future__ import annotations

import gzip
import io
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playmart.crosscheck import get_job_sql, load_statement
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import (
    CORE_TABLES,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
)

DAY = 86_400_000
HOUR = 3_600_000
MINUTE = 60_000
# 2020-12-01 00:00:00 UTC, a Tuesday.
T0 = 1_606_780_800_000

DEFAULT_PLAY = {
    "page": "NextSong",
    "user_id": "1",
    "level": "free",
    "ts": T0,
    "session_id": 1,
}


def data_dir(scale: str) -> str:
    """Return the path of the shared test dataset for ``scale``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def play(**values: object) -> dict:
    """Build a play event with a default user, session and timestamp, overridden by ``values``."""
    return {**DEFAULT_PLAY, **values}


def make_song_play(title: str, **values: object) -> dict:
    """Build a play event that matches the ``make_song`` record with the same title."""
    return play(song=title, artist="Band", length=100.0, **values)


def make_song(title: str, song_id: str | None, **values: object) -> dict:
    defaults = {
        "title": title,
        "artist_name": "Band",
        "duration": 100.0,
        "artist_id": "band",
    }
    return {**defaults, "song_id": song_id, **values}


def write(root: Path, files: Mapping[str, str | bytes]) -> None:
    """Write files under ``root``, gzipping those whose names end in ``.gz``."""
    for name, content in files.items():
        data = content.encode() if isinstance(content, str) else content
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(gzip.compress(data) if name.endswith(".gz") else data)


def make_arrow_table(table: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of ``table``; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_events_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(STAGING_EVENTS, rows), STAGING_EVENTS.schema
    )


def make_songs_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(STAGING_SONGS, rows), STAGING_SONGS.schema
    )


def frame(spark: SparkSession, **columns: list) -> DataFrame:
    """Build a DataFrame from one list per column."""
    return spark.createDataFrame(pa.table(columns))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(to_tuples((df.select(*columns) if columns else df).toArrow()))


def to_tuples(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in zip(*columns)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override the Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the physical plan as text; if ``run``, execute first to get the final AQE plan."""
    if run:
        df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


class InjectedFailure(Exception):
    """A failure that a test injects."""


@contextmanager
def crashing_after(method: str, table: TableSpec, calls: int = 1) -> Iterator[None]:
    """Fail as soon as the ``Warehouse`` method has completed ``calls`` writes to ``table``."""
    original_method = getattr(Warehouse, method)
    completed_writes = []

    def write_then_crash(
        warehouse: Warehouse, target: TableSpec, *args, **kwargs
    ) -> None:
        original_method(warehouse, target, *args, **kwargs)
        if target.name == table.name:
            completed_writes.append(target)
            if len(completed_writes) == calls:
                raise InjectedFailure(table.name)

    with mock.patch.object(Warehouse, method, write_then_crash):
        yield


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new process would, with its files but no catalog entries."""
    return Warehouse.at(warehouse.spark, warehouse.location)


def list_data_files(warehouse: Warehouse, table: TableSpec) -> set[str]:
    return set(warehouse.scan(table).inputFiles())


def snapshot_core_tables(warehouse: Warehouse) -> dict[str, Counter]:
    """Return the rows of each core table, excluding surrogate keys."""
    return {
        table.name: to_multiset(warehouse.read(table).drop("songplay_id"))
        for table in CORE_TABLES
    }


def assert_star_matches_staging(warehouse: Warehouse) -> None:
    """Assert that the star tables match the reference SQL run on staging, with unique fact ids."""
    with duckdb.connect() as connection:
        for table in STAGING_TABLES:
            connection.register(table.name, warehouse.read(table).toArrow())
        for table in STAR_TABLES:
            actual = warehouse.spark.table(warehouse.name_of(table)).toArrow()
            if table.identity:
                assert len(actual[table.identity].unique()) == actual.num_rows
                actual = actual.drop_columns(table.identity)
            sql = load_statement("facts" if table.identity else f"build_{table.name}")
            assert_same_table(actual, pa.table(connection.sql(sql)))


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result: pa.Table, job: Callable, dataset_dir: str) -> None:
    assert_same_table(result, run_sql(get_job_sql(job), dataset_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order.

    Doubles are compared with a tolerance because summation order can change them.
    """
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    is_double = [pa.types.is_float64(data_type) for data_type in actual.schema.types]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, double in zip(row, is_double) if not double
        ]
        return exact_values, [
            f"{value or 0:.6e}" for value, double in zip(row, is_double) if double
        ]

    for got, wanted in zip(
        sorted(to_tuples(actual), key=sort_key),
        sorted(to_tuples(expected), key=sort_key),
    ):
        assert all(map(_values_match, got, wanted, is_double)), f"{got} is not {wanted}"


def _values_match(got: object, wanted: object, is_double: bool) -> bool:
    if repr(got) == repr(wanted):
        return True
    return (
        is_double
        and None not in (got, wanted)
        and math.isclose(got, wanted, rel_tol=1e-9)
    )


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
