"""Test that table writes are atomic, idempotent and follow the declared storage layout."""

from __future__ import annotations

import os
from collections import Counter
from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from playmart import scratch
from playmart.operators.keys import NotNullViolation
from playmart.plans import layouts, star
from playmart.tables import BY_REVISION, Partition, TableSpec
from playmart.tables.schema import SONGPLAYS
from tests.support import (
    DAY,
    T0,
    InjectedFailure,
    to_multiset,
    crashing_after,
    list_data_files,
    make_events_df,
    frame,
    physical_plan,
    play,
    simulate_restart,
    settings,
    make_songs_df,
)

PAIRS_TABLE = TableSpec("pairs", {"k": "bigint", "v": "string"}, key=("k",))
IDENTITY_TABLE = TableSpec(
    "numbered",
    {"id": "bigint", "v": "string"},
    key=("id",),
    not_null=("v",),
    identity="id",
)
PARTITIONED_TABLE = replace(
    PAIRS_TABLE, partitions=(Partition("tens", "int", lambda: F.expr("k div 10")),)
)
REVISIONED_TABLE = replace(PAIRS_TABLE, name="revised", partitions=(BY_REVISION,))
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def build_facts(spark, plays):
    return star.build_songplays(make_events_df(spark, plays), make_songs_df(spark, []))


def test_create_preserves_rows_and_drop_removes_them(spark, warehouse):
    warehouse.append(PAIRS_TABLE, frame(spark, k=[1], v=["a"]))
    warehouse.create(PAIRS_TABLE)
    assert warehouse.read(PAIRS_TABLE).count() == 1
    warehouse.drop(PAIRS_TABLE, IDENTITY_TABLE)
    warehouse.drop(PAIRS_TABLE)
    warehouse.create(PAIRS_TABLE)
    assert warehouse.read(PAIRS_TABLE).count() == 0


def test_append_is_idempotent_per_load_id_including_empty_loads(spark, warehouse):
    df = frame(spark, v=["a"], k=[1])
    for load_id, load_df in [
        ("a", df),
        ("a", df),
        ("b", df),
        ("c", df.limit(0)),
        ("c", df),
    ]:
        warehouse.append(PAIRS_TABLE, load_df, load_id)
    assert to_multiset(warehouse.read(PAIRS_TABLE)) == {(1, "a"): 2}
    assert warehouse.loads(PAIRS_TABLE) == {"a", "b", "c"}


def test_failed_write_commits_no_rows(spark, warehouse):
    value = F.when(F.col("id") < 99, "fine").otherwise(F.raise_error("lost the source"))
    failing_df = spark.range(100, numPartitions=4).select(
        F.col("id").alias("k"), value.alias("v")
    )
    with pytest.raises(Exception, match="lost the source"):
        warehouse.append(PAIRS_TABLE, failing_df, "a")
    assert warehouse.read(PAIRS_TABLE).count() == 0 and not warehouse.loads(PAIRS_TABLE)
    warehouse.append(PAIRS_TABLE, failing_df.filter("k < 3"), "a")
    assert warehouse.read(PAIRS_TABLE).count() == 3


def test_append_continues_identity_and_enforces_not_null(spark, warehouse):
    warehouse.append(IDENTITY_TABLE, frame(spark, v=["a"] * 5).repartition(7))
    with pytest.raises(NotNullViolation, match=r"numbered: v \(2 rows\)"):
        warehouse.append(IDENTITY_TABLE, frame(spark, v=["x", None, None]))
    warehouse.append(IDENTITY_TABLE, frame(spark, v=["b"] * 2))
    assert sorted(to_multiset(warehouse.read(IDENTITY_TABLE))) == list(
        enumerate("aaaaabb", start=1)
    )


def test_identity_stays_gapless_after_task_retries(spark, warehouse):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost the machine")
            yield batch

    df = spark.range(400, numPartitions=4).select(F.col("id").cast("string").alias("v"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        warehouse.append(IDENTITY_TABLE, df.mapInArrow(fail_first_attempt, df.schema))
    assert to_multiset(warehouse.read(IDENTITY_TABLE), "id") == {
        (n,): 1 for n in range(1, 401)
    }
    assert to_multiset(warehouse.read(IDENTITY_TABLE), "v") == to_multiset(df)


def test_identity_continues_after_crash_between_data_and_metadata_writes(
    spark, warehouse
):
    warehouse.append(IDENTITY_TABLE, frame(spark, v=["a"]))
    with crashing_after("_write", IDENTITY_TABLE), pytest.raises(InjectedFailure):
        warehouse.append(IDENTITY_TABLE, frame(spark, v=["b"]))
    warehouse.append(IDENTITY_TABLE, frame(spark, v=["c"]))
    assert sorted(to_multiset(warehouse.read(IDENTITY_TABLE))) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_append_by_position_ignores_names_and_fills_missing_columns_with_null(
    spark, warehouse
):
    warehouse.append_by_position(PAIRS_TABLE, frame(spark, v=[1], k=["a"]))
    warehouse.append_by_position(PAIRS_TABLE, frame(spark, anything=["b"]), ["v"])
    assert to_multiset(warehouse.read(PAIRS_TABLE)) == Counter([(1, "a"), (None, "b")])
    with pytest.raises(ValueError, match="cannot insert"):
        warehouse.append_by_position(IDENTITY_TABLE, frame(spark, id=[1]), ["id"])


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.upsert(
        PARTITIONED_TABLE, frame(spark, k=[1, 2, 11, 21, 31, 32], v=list("abcdef"))
    )
    unaffected_files = {
        path
        for path in list_data_files(warehouse, PARTITIONED_TABLE)
        if "tens=1/" in path
    }
    removed_df = frame(spark, k=[21, 31], v=["d", "e"])
    warehouse.upsert(
        PARTITIONED_TABLE, frame(spark, k=[2, 3], v=["B", "C"]), removed=removed_df
    )
    assert sorted(to_multiset(warehouse.read(PARTITIONED_TABLE))) == [
        (1, "a"),
        (2, "B"),
        (3, "C"),
        (11, "c"),
        (32, "f"),
    ]
    assert unaffected_files and unaffected_files < list_data_files(
        warehouse, PARTITIONED_TABLE
    )


def test_load_stays_committed_after_all_its_rows_are_deleted(spark, warehouse):
    warehouse.append(PAIRS_TABLE, frame(spark, k=[1], v=["a"]), "a")
    warehouse.append(PAIRS_TABLE, frame(spark, k=[2, 3], v=["b", "c"]), "b")
    warehouse.delete(PAIRS_TABLE, frame(spark, k=[1, 2]))
    warehouse.append(PAIRS_TABLE, frame(spark, k=[1], v=["a"]), "a")
    assert to_multiset(warehouse.read(PAIRS_TABLE)) == {(3, "c"): 1}


def test_facts_are_sorted_by_user_and_time_with_hot_key_split_across_files(
    spark, warehouse
):
    plays = [
        play(user_id="417" if n % 4 else str(n), ts=T0 + n * 7919 % 1000 * 1000)
        for n in range(800)
    ]
    with settings(spark, NO_COALESCE_CONF):
        warehouse.append(SONGPLAYS, build_facts(spark, plays))
    files = [
        pq.read_table(urlparse(path).path)
        for path in sorted(list_data_files(warehouse, SONGPLAYS))
    ]
    sort_keys = [
        key
        for f in files
        for key in zip(f["user_id"].to_pylist(), f["start_time"].to_pylist())
    ]
    assert sort_keys == sorted(sort_keys)
    assert max(f.num_rows for f in files) < 400


def test_group_by_bucket_key_avoids_shuffle(spark, warehouse):
    table = replace(PAIRS_TABLE, order_by=("k", "v"), buckets=4)
    warehouse.append(table, frame(spark, k=[n % 9 for n in range(90)], v=["x"] * 90))
    counts_df = warehouse.read(table).groupBy("k").count()
    assert "Exchange" not in physical_plan(counts_df)
    assert to_multiset(counts_df) == {(k, 10): 1 for k in range(9)}


def test_read_period_prunes_partitions_outside_date_range(spark, warehouse):
    table = layouts.SONGPLAYS_BY_TIME
    warehouse.append(
        table, build_facts(spark, [play(ts=T0 + n * DAY) for n in range(6)])
    )
    (pruned_path,) = (
        path for path in list_data_files(warehouse, table) if "2020-12-06" in path
    )
    with open(urlparse(pruned_path).path, "wb") as corrupt_file:
        corrupt_file.write(b"not Parquet")
    period_df = layouts.read_period(
        warehouse, datetime(2020, 12, 2), datetime(2020, 12, 4)
    )
    assert sorted(row.start_time.day for row in period_df.collect()) == [2, 3]


def test_table_can_be_modified_and_dropped_after_restart(spark, warehouse):
    warehouse.append(IDENTITY_TABLE, frame(spark, v=["a"]), "a")
    for load_id in "ab":
        simulate_restart(warehouse).append(
            IDENTITY_TABLE, frame(spark, v=[load_id]), load_id
        )
    simulate_restart(warehouse).retract(IDENTITY_TABLE, frame(spark, id=[1]), "c")
    assert to_multiset(simulate_restart(warehouse).read(IDENTITY_TABLE)) == {
        (2, "b"): 1
    }
    for value in "xy":
        simulate_restart(warehouse).drop(IDENTITY_TABLE)
        assert not simulate_restart(warehouse).exists(IDENTITY_TABLE)
        simulate_restart(warehouse).append(IDENTITY_TABLE, frame(spark, v=[value]), "a")
        assert to_multiset(simulate_restart(warehouse).read(IDENTITY_TABLE)) == {
            (1, value): 1
        }


def test_unmanaged_table_directory_is_readable_but_cannot_be_dropped(spark, warehouse):
    frame(spark, k=[1], v=["a"]).write.parquet(f"{warehouse.location}/pairs/load_id=a")
    warehouse.append(PAIRS_TABLE, frame(spark, k=[1], v=["a"]), "a")
    with pytest.raises(RuntimeError, match="does not manage"):
        warehouse.drop(PAIRS_TABLE)
    assert to_multiset(warehouse.read(PAIRS_TABLE)) == {(1, "a"): 1}


def test_load_without_commit_marker_is_invisible_and_can_be_retried(spark, warehouse):
    with crashing_after("_write", PAIRS_TABLE), pytest.raises(InjectedFailure):
        warehouse.append(PAIRS_TABLE, frame(spark, k=[1], v=["half"]), "a")
    restarted = simulate_restart(warehouse)
    assert (
        not restarted.holds(PAIRS_TABLE, "a") and restarted.read(PAIRS_TABLE).isEmpty()
    )
    restarted.append(PAIRS_TABLE, frame(spark, k=[1, 2], v=["a", "b"]), "a")
    assert to_multiset(simulate_restart(warehouse).read(PAIRS_TABLE)) == {
        (1, "a"): 1,
        (2, "b"): 1,
    }


def test_small_changes_to_large_table_do_not_rewrite_existing_files(spark, warehouse):
    df = spark.range(200_000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    updates_df = df.filter("k % 2000 = 0").withColumn("v", F.lit("new"))
    warehouse.upsert(REVISIONED_TABLE, df)
    warehouse.append(IDENTITY_TABLE, df)
    files_before = {
        table.name: list_data_files(warehouse, table)
        for table in (REVISIONED_TABLE, IDENTITY_TABLE)
    }
    warehouse.upsert(REVISIONED_TABLE, updates_df)
    warehouse.retract(
        IDENTITY_TABLE, updates_df.select((F.col("k") + 1).alias("id")), "fix"
    )
    assert all(
        files_before[table.name] < list_data_files(warehouse, table)
        for table in (REVISIONED_TABLE, IDENTITY_TABLE)
    )
    assert to_multiset(warehouse.read(REVISIONED_TABLE), "v") == {
        ("old",): 199_900,
        ("new",): 100,
    }
    assert warehouse.read(IDENTITY_TABLE).count() == 199_900
    warehouse.purge(IDENTITY_TABLE)
    assert (
        spark.read.parquet(warehouse.folder_of(IDENTITY_TABLE).path).count() == 199_900
    )


def test_sql_returns_current_rows_and_needs_no_join_after_compaction(spark, warehouse):
    def read_via_sql(table: TableSpec):
        return spark.sql(f"SELECT * FROM {warehouse.database}.{table.name}")

    for n, value in enumerate("ab"):
        warehouse.upsert(REVISIONED_TABLE, frame(spark, k=[n, None], v=[value] * 2))
        warehouse.append(IDENTITY_TABLE, frame(spark, v=[value]))
    warehouse.retract(IDENTITY_TABLE, frame(spark, id=[2]), "fix")
    assert to_multiset(read_via_sql(REVISIONED_TABLE)) == Counter(
        [(0, "a"), (1, "b"), (None, "b")]
    )
    assert "Join" in physical_plan(read_via_sql(IDENTITY_TABLE))
    for method in ("_write", "_write_load"):
        with crashing_after(method, IDENTITY_TABLE), pytest.raises(InjectedFailure):
            warehouse.compact(IDENTITY_TABLE)
        assert (
            to_multiset(read_via_sql(IDENTITY_TABLE))
            == to_multiset(warehouse.read(IDENTITY_TABLE))
            == {(1, "a"): 1}
        )
    warehouse.compact(IDENTITY_TABLE)
    for df in (
        read_via_sql(IDENTITY_TABLE),
        simulate_restart(warehouse).read(IDENTITY_TABLE),
    ):
        assert "Join" not in physical_plan(df) and to_multiset(df) == {(1, "a"): 1}
    warehouse.drop(IDENTITY_TABLE)
    assert not spark.catalog.tableExists(warehouse.name_of(IDENTITY_TABLE))


def test_identity_continues_after_restart_without_scanning_data(spark, warehouse):
    warehouse.append(IDENTITY_TABLE, frame(spark, v=["a", "b", "c"]))
    warehouse.retract(IDENTITY_TABLE, frame(spark, id=[3]), "fix")
    simulate_restart(warehouse).compact(IDENTITY_TABLE)
    for path in list_data_files(simulate_restart(warehouse), IDENTITY_TABLE):
        with open(urlparse(path).path, "wb") as corrupt_file:
            corrupt_file.write(b"not Parquet")
    simulate_restart(warehouse).append(IDENTITY_TABLE, frame(spark, v=["d"]), "next")
    assert to_multiset(
        simulate_restart(warehouse).read_load(IDENTITY_TABLE, "next")
    ) == {(4, "d"): 1}


@pytest.mark.parametrize("same_process", [True, False])
def test_partition_count_stays_bounded_across_many_writes(
    spark, warehouse, same_process
):
    expected = {}
    for n in range(20):
        warehouse = warehouse if same_process else simulate_restart(warehouse)
        df = frame(spark, k=[n % 3, None], v=[str(n)] * 2)
        expected |= {n % 3: str(n), None: str(n)}
        warehouse.upsert(REVISIONED_TABLE, df)
        warehouse.create(PAIRS_TABLE)
        warehouse.merge_loads(PAIRS_TABLE, keep=str(n))
        warehouse.append(PAIRS_TABLE, df, str(n))
        assert (
            len(warehouse.folders(REVISIONED_TABLE)) <= 9
            and len(warehouse.folders(PAIRS_TABLE)) <= 10
        )
    warehouse.append(PAIRS_TABLE, df, "0")
    assert to_multiset(warehouse.read(REVISIONED_TABLE)) == dict.fromkeys(
        expected.items(), 1
    )
    assert to_multiset(warehouse.read(PAIRS_TABLE), "v") == {
        (str(n),): 2 for n in range(20)
    }


def test_interrupted_merge_does_not_duplicate_rows(spark, warehouse):
    for n in range(8):
        warehouse.append(PAIRS_TABLE, frame(spark, k=[n], v=["a"]), str(n))
    for method in ("_write", "_write_load"):
        with crashing_after(method, PAIRS_TABLE), pytest.raises(InjectedFailure):
            warehouse.merge_loads(PAIRS_TABLE)
        assert simulate_restart(warehouse).read(PAIRS_TABLE).count() == 8
    warehouse.merge_loads(PAIRS_TABLE)
    assert (
        warehouse.read(PAIRS_TABLE).count() == 8
        and len(warehouse.loads(PAIRS_TABLE)) == 1
    )
    assert spark.table(warehouse.name_of(PAIRS_TABLE)).count() == 8


@pytest.mark.parametrize("load_id", ["a/b", "it's", "../up"])
def test_append_rejects_load_id_with_unsafe_characters(spark, warehouse, load_id):
    with pytest.raises(ValueError, match="load id"):
        warehouse.append(PAIRS_TABLE, frame(spark, k=[1], v=["a"]), load_id)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with scratch.ScratchSpace(spark) as scratch_space:
        (path,) = (
            urlparse(uri).path
            for uri in scratch_space.store(spark.range(1, numPartitions=1)).inputFiles()
        )
        assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not os.path.exists(path)


def test_scratch_falls_back_to_warehouse_dir_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:/w"}
    )
    assert scratch.get_shared_dir(session) == "hdfs:/w/scratch"
