"""Tests for loading raw JSON from real files. The malformed records are synthetic."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from playmart.plans import staging
from playmart.sources import json_records
from playmart.sources.dataset import RawSource
from playmart.sources.raw import ArchiveStore, FileStore
from playmart.tables.commits import TableFolder
from playmart.tables.schema import (
    REJECTED_LOG_LINES,
    REJECTED_SONG_FILES,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from tests.odd_data import LOG_PATHS
from tests.support import (
    InjectedFailure,
    to_multiset,
    crashing_after,
    frame,
    simulate_restart,
    settings,
    write,
)

NOT_AN_OBJECT_RESULT = ("not_an_object", None)
# Maps each raw record to its values for the schema `a int, t string`, or to why it is not loaded.
PARSE_CASES = {
    '{"a": 7, "t": ""}': (7, ""),
    ' {"t": 39, "extra": {"a": "x"}, "a": "7"} ': (7, "39"),
    '{"a": "", "t": null}': (None, None),
    '{"A": 1, "T": "x"}': (None, None),
    "{}": (None, None),
    '{"a": 1.2E3, "t": "\\u00e9\\ud83c\\udfb6"}': (1200, "é\U0001f3b6"),
    '{"t": 123456789012345678901234567890}': (None, "123456789012345678901234567890"),
    '{"a": "x"}': ("bad_value", "a"),
    '{"a": 1.5}': ("bad_value", "a"),
    '{"a": 2147483648}': ("bad_value", "a"),
    '{"a": true}': ("bad_value", "a"),
    '{"a": [1]}': ("bad_value", "a"),
    '{"a": 1': NOT_AN_OBJECT_RESULT,
    '{"a": 1} trailing': NOT_AN_OBJECT_RESULT,
    '{"a": 1}{"a": 2}': NOT_AN_OBJECT_RESULT,
    '{"a": 1},{"a": 2}': NOT_AN_OBJECT_RESULT,
    '{"a": 1}]}': NOT_AN_OBJECT_RESULT,
    '{"a": 1}],"closed":true} junk': NOT_AN_OBJECT_RESULT,
    '{"a": 1}],"x":[1': NOT_AN_OBJECT_RESULT,
    '{"a": 1},{}]}': NOT_AN_OBJECT_RESULT,
    '{"a": 1},null],"values":[{"a": 2}': NOT_AN_OBJECT_RESULT,
    '{"a": 1.0000000000000000001}': ("bad_value", "a"),
    '{"t": ":1.0000000000000000001,", "a": 2.000000000000000000}': (
        2,
        ":1.0000000000000000001,",
    ),
    '{"a": 1e-400}': ("bad_value", "a"),
    '{"a": 01.0000000000000000000}': NOT_AN_OBJECT_RESULT,
    '{"a": "1e-30"}': ("bad_value", "a"),
    '{"a": "1200.000e-2"}': (12, None),
    '{"a": "-0.0e-7"}': (0, None),
    '{"a": 1,}': NOT_AN_OBJECT_RESULT,
    '{"t": "bad \\x escape"}': NOT_AN_OBJECT_RESULT,
    '{"other": "bad \\x escape"}': NOT_AN_OBJECT_RESULT,
    "{'a': 1}": NOT_AN_OBJECT_RESULT,
    '{"a": NaN}': NOT_AN_OBJECT_RESULT,
    '[{"a": 1}]': NOT_AN_OBJECT_RESULT,
    "null": NOT_AN_OBJECT_RESULT,
    '""': NOT_AN_OBJECT_RESULT,
    " \t": ("blank", None),
    "": ("blank", None),
}


def parse_json_texts(
    spark, texts: list[str], schema_ddl: str, json_paths: list[str]
) -> list[tuple]:
    parsed_df = json_records.parse_records(
        frame(spark, text=texts), StructType.fromDDL(schema_ddl), json_paths
    )
    return [
        (
            tuple(record.row)
            if record.verdict == "good"
            else (record.verdict, record.column_name)
        )
        for record in parsed_df.collect()
    ]


def make_raw_source(root: Path, **options) -> RawSource:
    return RawSource(f"{root}/log", LOG_PATHS, f"{root}/song", **options)


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_records_returns_values_or_rejection_reason(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        results = parse_json_texts(
            spark, list(PARSE_CASES), "a int, t string", ["$['a']", "$.t"]
        )
    assert dict(zip(PARSE_CASES, results)) == PARSE_CASES


def test_supports_nested_repeated_and_case_sensitive_json_paths(spark):
    json_paths = ["$['b']['c'][1]", "$.b.c[0]", "$['k']", "$['K']", "$['k']"]
    record = '{"b": {"c": [5, 6]}, "k": 1, "K": 2}'
    schema_ddl = "v int, w int, x int, y int, z string"
    assert parse_json_texts(spark, [record, "[]"], schema_ddl, json_paths) == [
        (6, 5, 1, 2, "1"),
        NOT_AN_OBJECT_RESULT,
    ]


def test_json_path_count_mismatch_fails_before_reading(warehouse):
    with pytest.raises(ValueError, match="17 entries for 18 columns"):
        staging.load_log_events(
            warehouse, RawSource("/no/such/log", LOG_PATHS[1:], "/no/such/song")
        )


def test_reads_json_paths_from_file(spark, tmp_path):
    write(tmp_path, {"paths.json": json.dumps({"jsonpaths": LOG_PATHS}, indent=4)})
    assert (
        tuple(json_records.read_json_paths(spark, f"{tmp_path}/paths.json"))
        == LOG_PATHS
    )


def test_prefix_matches_nested_folders_and_longer_names(spark, tmp_path):
    root = tmp_path / "with [brackets]"
    write(
        root,
        {
            "log/b.json": "b",
            "log/2018/a.json.gz": "a",
            "log2/c.json": "c",
            "other/d.json": "d",
        },
    )
    assert to_multiset(FileStore().lines(spark, f"{root}/log"), "text") == Counter(
        [("a",), ("b",), ("c",)]
    )


def test_rejected_line_numbers_are_correct_across_file_splits(
    spark, warehouse, tmp_path
):
    bad_line_numbers = {1, 77, 78, 400}
    lines = [
        "oops" if n in bad_line_numbers else "" if n % 50 == 0 else f'{{"ts": {n}}}'
        for n in range(1, 401)
    ]
    write(
        tmp_path,
        {"log/a.json": "\n".join(lines), "log/b.json": '{"ts": 0}\r\n{"ts": "x"}\r\n'},
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        staging.load_log_events(warehouse, make_raw_source(tmp_path))
    rejected_lines = {
        (Path(row.file_path).name, row.line_no, row.text)
        for row in warehouse.read(REJECTED_LOG_LINES).collect()
    }
    assert rejected_lines == {("a.json", n, "oops") for n in bad_line_numbers} | {
        ("b.json", 2, '{"ts": "x"}')
    }
    expected_timestamps = {0} | {
        n for n in range(1, 401) if n not in bad_line_numbers and n % 50
    }
    assert to_multiset(warehouse.read(STAGING_EVENTS), "ts") == {
        (n,): 1 for n in expected_timestamps
    }


def test_loads_songs_from_multiline_json_and_json_lines(warehouse, tmp_path):
    write(
        tmp_path / "one",
        {
            "song/A/a.json": '{\n "year": 1\n}',
            "song/b.json": '{"year": 40000}',
            "song/c": "",
        },
    )
    write(tmp_path / "many", {"song/all.json": '{"year": 2}\n{"year": 3}\n'})
    staging.load_song_catalog(warehouse, make_raw_source(tmp_path / "one"))
    staging.load_song_catalog(
        warehouse, make_raw_source(tmp_path / "many", song_lines=True)
    )
    assert to_multiset(warehouse.read(STAGING_SONGS), "year") == {
        (1,): 1,
        (2,): 1,
        (3,): 1,
    }
    assert to_multiset(
        warehouse.read(REJECTED_SONG_FILES), "line_no", "column_name"
    ) == {(1, "year"): 1}


def test_strict_load_fails_atomically_and_reports_bad_record(warehouse, tmp_path):
    write(tmp_path / "good", {"log/a.json": '{"ts": 1}\n\n'})
    write(
        tmp_path / "bad",
        {"log/a.json": '{"ts": 2}\n{"status": "OK"}\n', "song/a.json": "oops"},
    )
    staging.load_log_events(warehouse, make_raw_source(tmp_path / "good"), strict=True)
    with pytest.raises(
        staging.BadRecordError, match=r"bad_value in column status at .*a.json, line 2"
    ):
        staging.load_log_events(
            warehouse, make_raw_source(tmp_path / "bad"), strict=True
        )
    with pytest.raises(staging.BadRecordError, match="not_an_object"):
        staging.load_song_catalog(
            warehouse, make_raw_source(tmp_path / "bad"), strict=True
        )
    assert to_multiset(warehouse.read(STAGING_EVENTS), "ts") == {(1,): 1}


def test_load_whole_files_skips_files_with_bad_records(warehouse, tmp_path):
    write(
        tmp_path,
        {"log/a.json": '{"ts": 1}\n{"ts": 1}\n', "log/b.json": '{"ts": 2}\noops\n'},
    )
    report_df = staging.load_whole_files(warehouse, make_raw_source(tmp_path))
    assert to_multiset(report_df, "status", "first_bad_line", "n_loaded") == Counter(
        [("loaded", None, 2), ("failed", 2, 0)]
    )
    assert to_multiset(warehouse.read(STAGING_EVENTS), "ts") == {(1,): 2}


HIDDEN_FILE_PATHS = [
    "log_data/a.json",
    "log_data/_late.json",
    "log_data/.c.json.gz",
    "log_data/_retry/b.json",
    "log_data/_retry/.deep/_d.json",
    "log_data/_day=1/e.json",
    "log_data_more/2021/_f [1].json",
]


def test_file_and_archive_stores_read_all_data_files_under_prefix(
    spark, warehouse, tmp_path
):
    file_contents = {
        name: f'{{"ts":\r {n}}}\r\n\noops\n' for n, name in enumerate(HIDDEN_FILE_PATHS)
    }
    marker_files = dict.fromkeys(
        ("log_data/_SUCCESS", "log_data/_temporary/0/_x.json"), "{}"
    )
    write(tmp_path, {**file_contents, **marker_files, "_outside.json": "{}"})
    archive_rows = [
        {"file_path": name, "line_no": line_no, "line": line.removesuffix("\r")}
        for name, text in file_contents.items()
        for line_no, line in enumerate(text.split("\n")[:-1], start=1)
    ]
    pq.write_table(pa.Table.from_pylist(archive_rows), tmp_path / "lines.parquet")
    archived_df = ArchiveStore(str(tmp_path / "lines.parquet"), "").lines(
        spark, "log_data"
    )
    assert to_multiset(
        FileStore().lines(spark, f"{tmp_path}/log_data"), "text"
    ) == to_multiset(archived_df, "text")
    assert (
        FileStore().documents(spark, f"{tmp_path}/log_data/").count()
        == len(HIDDEN_FILE_PATHS) - 1
    )
    assert FileStore().lines(spark, f"{tmp_path}/log_data/_").count() == 3 * 4

    staging.load_log_events(
        warehouse, RawSource(f"{tmp_path}/log_data", tuple(LOG_PATHS), "")
    )
    path_by_ts = dict(
        warehouse.scan(STAGING_EVENTS).select("ts", "file_path").collect()
    )
    assert [unquote(path_by_ts[n]) for n in sorted(path_by_ts)] == [
        f"file:{tmp_path}/{n}" for n in HIDDEN_FILE_PATHS
    ]
    rejected_lines = to_multiset(
        warehouse.read(REJECTED_LOG_LINES), "file_path", "line_no"
    )
    assert rejected_lines == {(path, 3): 1 for path in path_by_ts.values()}


@pytest.mark.parametrize("mounted", [False, True])
def test_executors_read_hidden_files_without_listing_them_in_query_plan(
    spark, tmp_path, mounted
):
    file_names = ["log/_a.json", "log/.b.json.gz", "log/_c 100%25 #é?.json"]
    write(tmp_path, {name: f"{name}\n" for name in file_names})
    for name in file_names:
        os.utime(tmp_path / name, (86_400, 86_400))
    root = "viewfs://mounted/in" if mounted else f"file:{tmp_path}"
    with settings(
        spark, {"fs.viewfs.mounttable.mounted.link./in": f"file://{tmp_path}"}
    ):
        lines_df = FileStore().lines(spark, f"{root}/log")
        actual = {
            (unquote(r.file_path), r.delivered_at, r.text) for r in lines_df.collect()
        }
    assert actual == {
        (f"{root}/{name}", datetime(1970, 1, 2), name) for name in file_names
    }
    assert "_a.json" not in lines_df._jdf.queryExecution().analyzed().toString()
    assert all(uri.endswith(".parquet") for uri in lines_df.inputFiles())


def test_valid_rows_are_written_once_and_strict_failure_leaves_no_files(
    warehouse, tmp_path
):
    write(tmp_path, {"log/a.json": '{"ts": 1}\noops\n{"ts": 2}\n'})
    root = Path(warehouse.location.removeprefix("file:"))
    with pytest.raises(staging.BadRecordError):
        staging.load_log_events(warehouse, make_raw_source(tmp_path), strict=True)
    assert not list(root.rglob("*.parquet"))
    with crashing_after("_write", STAGING_EVENTS):
        staging.load_log_events(warehouse, make_raw_source(tmp_path), "day-1")
    staged_df = simulate_restart(warehouse).scan(STAGING_EVENTS)
    assert to_multiset(staged_df, "ts", "delivery") == {
        (1, "day-1"): 1,
        (2, "day-1"): 1,
    }
    assert not list((root / "_incoming").iterdir())


@pytest.mark.parametrize("resent", ['{"ts": 2}', ""])
def test_retry_replaces_uncommitted_files(warehouse, tmp_path, resent):
    write(tmp_path, {"log/a.json": '{"ts": 1}'})
    with mock.patch.object(
        TableFolder, "commit", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        staging.load_log_events(
            warehouse, make_raw_source(tmp_path), "day-1", strict=True
        )
    assert simulate_restart(warehouse).read(STAGING_EVENTS).isEmpty()
    write(tmp_path, {"log/a.json": resent})
    staging.load_log_events(
        simulate_restart(warehouse), make_raw_source(tmp_path), "day-1"
    )
    assert to_multiset(simulate_restart(warehouse).read(STAGING_EVENTS), "ts") == (
        {(2,): 1} if resent else {}
    )
