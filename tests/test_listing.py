"""Tests for listing, reading and archiving real files on executors. File contents are synthetic."""

from __future__ import annotations

import bz2
import os
import random
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import playmart
from playmart import filesystem
from playmart.plans import staging
from playmart.scratch import materialize
from playmart.sources import file_tasks, listing
from playmart.sources.dataset import RawSource
from playmart.sources.listed_files import OPEN_COST_BYTES
from playmart.sources.listing import list_files
from playmart.sources.packing import archive_file_count, archive_files, read_archive
from playmart.sources.raw import FileStore, with_line_numbers
from playmart.tables.schema import REJECTED_SONG_FILES, STAGING_EVENTS, STAGING_SONGS
from tests.odd_data import LOG_PATHS
from tests.support import to_multiset, list_data_files, physical_plan, settings, write

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
LOAD_WITHOUT_PACKAGE_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from playmart.session import build_session
from playmart.sources.raw import FileStore
spark = build_session(master="local[1]", settings={"spark.sql.shuffle.partitions": "1"})
for read in (FileStore().lines, FileStore().documents):
    print(*(row.text for row in read(spark, "log_data").collect()))
"""


def read_numbered_lines(spark, root: Path) -> Counter:
    lines_df = materialize(FileStore().lines(spark, f"{root}/"))
    rows = with_line_numbers(lines_df, lines_df).collect()
    return Counter(
        (Path(unquote(row.file_path)).name, row.line_no, row.text) for row in rows
    )


def test_wide_and_deep_directory_tree_is_listed_on_executors_only(spark, tmp_path):
    file_names = [
        f"song/{n % 3}/_{n}/.{n % 2}/{n}.json"
        for n in range(4 * file_tasks.SMALL_LISTING_MAX_FOLDERS)
    ]
    file_names += ["song.json", "songs/" + "deep/" * 30 + "a b+c%20#é.json"]
    write(
        tmp_path,
        {name: name for name in file_names} | {"son/x": "", "song/_SUCCESS": ""},
    )
    (tmp_path / "song/empty").mkdir()
    with mock.patch.object(listing, "_through_hadoop", side_effect=AssertionError):
        files = list_files(spark, f"{tmp_path}/song").collect()
    actual = [(file.name, unquote(file.file_path), file.n_bytes) for file in files]
    assert sorted(actual) == sorted(
        (n, f"file:{tmp_path}/{n}", len(n.encode())) for n in file_names
    )
    assert list_files(spark, f"{tmp_path}/no/such/folder").isEmpty()
    for empty_folder in ("song/empty", "song/empty/"):
        assert FileStore().lines(spark, f"{tmp_path}/{empty_folder}").isEmpty()


def test_workers_do_not_need_package_installed(tmp_path):
    write(tmp_path, {"log_data/_late.json": "found"})
    command = [
        sys.executable,
        "-c",
        LOAD_WITHOUT_PACKAGE_SCRIPT,
        Path(playmart.__file__).parents[1],
    ]
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command, cwd=tmp_path, env=clean_env, capture_output=True, timeout=300
    )
    assert result.stdout.split()[-2:] == [b"found"] * 2, result.stderr


def test_small_files_are_packed_into_balanced_partitions(spark, tmp_path):
    write(tmp_path, {f"song/{n}.json": str(n) for n in range(2000)})
    with settings(spark, {MAX_PARTITION_BYTES_KEY: 2 << 20}):
        documents_df = FileStore().documents(spark, f"{tmp_path}/song")
    files_per_partition = to_multiset(documents_df.select(F.spark_partition_id()))
    assert len(files_per_partition) == 16 and set(files_per_partition.values()) == {125}
    assert to_multiset(documents_df, "text") == {(str(n),): 1 for n in range(2000)}


def test_partitions_are_contiguous_and_balanced_with_skewed_file_sizes(spark, tmp_path):
    sizes = [200_000 if n < 40 or n % 97 == 0 else 1 + n % 50 for n in range(600)]
    write(tmp_path, {f"song/{n:03}": "x" * size for n, size in enumerate(sizes)})
    with settings(spark, {MAX_PARTITION_BYTES_KEY: 2 << 20}):
        documents_df = FileStore().documents(spark, f"{tmp_path}/song")
    files = sorted(
        to_multiset(
            documents_df.select("file_path", F.spark_partition_id(), F.length("text"))
        )
    )
    _, partition_ids, actual_sizes = map(list, zip(*files))
    costs = Counter()
    for partition_id, size in zip(partition_ids, actual_sizes):
        costs[partition_id] += size + OPEN_COST_BYTES
    assert (
        actual_sizes == sizes
        and partition_ids == sorted(partition_ids)
        and len(costs) == 10
    )
    assert max(costs.values()) <= costs.total() / 10 + max(sizes) + OPEN_COST_BYTES


def write_daily_logs(root: Path) -> RawSource:
    """Write eight single-record log files for each of 16 days, with `ts` set to the day number."""
    days = range(10, 26)
    write(
        root,
        {f"log/11-{day}-{n}": f'{{"ts": {day}}}' for day in days for n in range(8)},
    )
    return RawSource(f"{root}/log", LOG_PATHS, "")


def test_staged_files_are_clustered_by_day(spark, warehouse, tmp_path):
    with settings(spark, {MAX_PARTITION_BYTES_KEY: 17 * OPEN_COST_BYTES}):
        staging.load_log_events(warehouse, write_daily_logs(tmp_path))
    staged_tables = (
        pq.read_table(path, columns=["ts"])
        for path in list_data_files(warehouse, STAGING_EVENTS)
    )
    days_per_file = sorted(
        sorted(table["ts"].unique().to_pylist()) for table in staged_tables
    )
    assert days_per_file == [[day, day + 1] for day in range(10, 26, 2)]


@pytest.mark.parametrize(
    "spoilt", [{}, {"log/11-12-5": '{"ts": 12}\noops', "log/11-20-1": "[]"}]
)
def test_rewrites_only_part_files_with_rows_from_failed_files(
    spark, warehouse, tmp_path, spoilt
):
    source = write_daily_logs(tmp_path)
    write(tmp_path, spoilt)
    with (
        settings(spark, {MAX_PARTITION_BYTES_KEY: 17 * OPEN_COST_BYTES}),
        mock.patch.object(
            filesystem, "move_files", wraps=filesystem.move_files
        ) as move_files_spy,
        mock.patch.object(warehouse, "append", side_effect=AssertionError),
    ):
        report_df = staging.load_whole_files(warehouse, source)
    assert sum(len(call.args[2]) for call in move_files_spy.call_args_list) == bool(
        spoilt
    )
    expected_failed = Counter([("failed", 2, 0), ("failed", 1, 0)] if spoilt else [])
    expected_loaded = Counter({("loaded", 1, 1): 128 - len(spoilt)})
    assert (
        to_multiset(report_df, "status", "n_records", "n_loaded")
        == expected_loaded + expected_failed
    )
    staged_counts = to_multiset(warehouse.read(STAGING_EVENTS), "ts")
    assert staged_counts == {
        (day,): 8 - (bool(spoilt) and day in (12, 20)) for day in range(10, 26)
    }


@pytest.mark.parametrize("task_bytes", [700, 1 << 20])
@pytest.mark.parametrize(
    "arrow_scheme", ["file", "unknown"], ids=["by_arrow", "by_hadoop"]
)
def test_all_readers_and_codecs_return_same_lines(
    spark, tmp_path, task_bytes, arrow_scheme
):
    rng = random.Random(0)
    lines = ["é" * rng.choice([0, 0, 3, 31, 100]) + "\rx" * (n % 2) for n in range(60)]
    data = (
        b"\xef\xbb\xbf"
        + "".join(line + rng.choice(["\n", "\r\n"]) for line in lines).encode()
    )
    content_by_ext = {
        "": data,
        ".gz": data,
        ".bz2": bz2.compress(data),
        ".deflate": zlib.compress(data),
    }
    files = {
        f"{stem}{ext}": content
        for stem in ("a [1]", "_b")
        for ext, content in content_by_ext.items()
    }
    files["_unfinished"] = data.rstrip()
    write(tmp_path / "_nested", {**files, "empty.gz.json": ""})
    with (
        settings(spark, {MAX_PARTITION_BYTES_KEY: task_bytes}),
        mock.patch.dict(file_tasks.ARROW_SCHEMES, file=arrow_scheme),
    ):
        actual = read_numbered_lines(spark, tmp_path)
        documents_df = (
            FileStore()
            .documents(spark, f"{tmp_path}/")
            .select(F.col("text").cast("binary"))
        )
        assert to_multiset(documents_df) == {(data,): 8, (data.rstrip(),): 1, (b"",): 1}
    assert actual == Counter(
        (name, *line) for name in files for line in enumerate(lines, start=1)
    )


def test_large_files_use_native_spark_reader(spark, tmp_path):
    write(tmp_path, {"log.json": "line\n" * 100})
    for task_bytes, uses_native_reader in ((1000, True), (10_000, False)):
        with settings(spark, {MAX_PARTITION_BYTES_KEY: task_bytes}):
            plan = physical_plan(FileStore().lines(spark, f"{tmp_path}/log"))
        assert ("FileScan text" in plan) == uses_native_reader


def test_archiving_is_lossless_and_idempotent(spark, tmp_path):
    initial_files = {
        "song/a": b"{}",
        "song/_b/.c": b"{}",
        "song_2/+ %41é": b"\xff\x00\r\n ",
        "song/e": b"",
    }
    late_files = {"song/_late": "é\n".encode()}
    archive = tmp_path / "archive [1]"
    write(tmp_path, {**initial_files, "other/x": b""})
    assert archive_files(spark, f"{tmp_path}/song", str(archive)) == 4
    archive_snapshot = {path: path.read_bytes() for path in archive.rglob("*.parquet")}
    write(tmp_path, late_files)
    assert [
        archive_files(spark, f"{tmp_path}/song{suffix}", str(archive))
        for suffix in ("/", "")
    ] == [1, 0]

    archived_df = read_archive(spark, str(archive)).withColumn(
        "body", F.col("body").cast("binary")
    )
    assert to_multiset(archived_df.drop("archive_file")) == Counter(
        (name, body, len(body), run_no)
        for run_no, files in enumerate((initial_files, late_files), start=1)
        for name, body in files.items()
    )
    assert (
        len(to_multiset(archived_df, "archive_file"))
        == len(list(archive.rglob("*.parquet")))
        == 2
    )
    assert all(
        path.read_bytes() == content for path, content in archive_snapshot.items()
    )
    assert all(
        (tmp_path / name).read_bytes() == body for name, body in initial_files.items()
    )


@pytest.mark.parametrize("song_lines", [False, True])
def test_catalog_loads_identically_from_files_and_archive(
    spark, warehouse, tmp_path, song_lines
):
    bodies = [
        '{"year": 1}',
        '{\n"year": 2}',
        '{"year": 3}\r\n{"year": 4}\n',
        '{"year": "x"}',
        "",
    ]
    write(tmp_path, {f"song/_{n}.json": body for n, body in enumerate(bodies)})
    archive_files(spark, f"{tmp_path}/song", f"{tmp_path}/archive")
    for load_id, archive in (("files", None), ("packed", f"{tmp_path}/archive")):
        source = RawSource(
            "", (), f"{tmp_path}/song", song_lines=song_lines, song_archive=archive
        )
        staging.load_song_catalog(warehouse, source, load_id)
    for table in (STAGING_SONGS, REJECTED_SONG_FILES):
        load_dfs = [
            warehouse.read_load(table, name).drop("file_path")
            for name in ("files", "packed")
        ]
        assert to_multiset(load_dfs[0]) and to_multiset(load_dfs[0]) == to_multiset(
            load_dfs[1]
        )


@given(st.integers(1, 10**10), st.integers(0, 10**6))
def test_archive_file_count_is_within_bounds(n_files, file_bytes):
    n_archive_files = archive_file_count(n_files, n_files * file_bytes)
    assert n_files / 500_000 <= n_archive_files <= 8 + n_files / 50_000
