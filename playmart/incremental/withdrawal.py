"""Roll back one bad delivery after later ones have been loaded.

Every staged row records its delivery, even after merges and compaction. The star schema's history
lists the build results that it contains, and each of them is recomputed without the delivery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import SECOND_MS, start_time
from playmart.incremental.deliveries import (
    get_event_days,
    event_day_filter,
    start_time_day_filter,
)
from playmart.incremental.facts import PLAY_COLUMNS
from playmart.incremental.repair import build_expected_rows, reconcile_table
from playmart.incremental.waiting import invalidate_edition
from playmart.matching.exact import get_matched_plays_prefiltered
from playmart.operators.rows import create_literal_df, union_all
from playmart.operators.sieve import BloomFilter
from playmart.plans import star
from playmart.plans.history import StarHistory, record_rollback
from playmart.scratch import ScratchSpace
from playmart.tables import DELIVERY, TableSpec, Warehouse
from playmart.tables.schema import (
    CORE_TABLES,
    PLAY_SOURCE_COLUMNS,
    REJECT_TABLES,
    SONGPLAYS,
    STAGING_TABLES,
    STAR_TABLES,
)


class UnknownDeliveryError(LookupError):
    """Raised when withdrawing a delivery whose load id was never staged."""


def withdraw_delivery(warehouse: Warehouse, load_id: str) -> None:
    """Restore staging and the star schema to the state they would have without ``load_id``.

    If the load appended a full build result to the star schema, that result is removed too. Copies
    of a record staged by other loads are kept, a play that loses all its matches gets one fact with
    null ids, and retained facts keep their ids. The load's rejects are deleted so that a replay
    cannot restore them. The load id stays reserved, so a corrected delivery needs a new one.

    Staged rows are deleted last, since they determine the remaining work. The operation is
    idempotent: call it again to resume after a failure.
    """
    history = StarHistory.of(warehouse)
    if load_id not in history.staged:
        raise UnknownDeliveryError(f"no load called {load_id} has been staged")
    warehouse.create(*CORE_TABLES)
    events, songs = map(warehouse.scan, STAGING_TABLES)
    if load_id in history.runs:
        for table in STAR_TABLES:
            delivery_sets = _get_results_without_load(
                warehouse, history, table, load_id
            )
            reconcile_table(
                warehouse,
                table,
                _build_expected_table(table, events, songs, delivery_sets),
            )
        record_rollback(warehouse, load_id)
    elif not all(
        _filter_by_deliveries(df, [load_id]).isEmpty() for df in (events, songs)
    ):
        for table in filter(warehouse.commits, STAR_TABLES):
            delivery_sets = _get_results_without_load(
                warehouse, history, table, load_id
            )
            if table is SONGPLAYS:
                _reconcile_affected_facts(
                    warehouse, events, songs, delivery_sets, load_id
                )
            else:
                reconcile_table(
                    warehouse,
                    table,
                    _build_expected_table(table, events, songs, delivery_sets),
                )
    for table in filter(warehouse.exists, (*REJECT_TABLES.values(), *STAGING_TABLES)):
        _delete_load_rows(warehouse, table, load_id)


def _filter_by_deliveries(staged: DataFrame, deliveries: Iterable[str]) -> DataFrame:
    return staged.filter(F.col(DELIVERY).isin(sorted(deliveries)))


def _get_results_without_load(
    warehouse: Warehouse, history: StarHistory, table: TableSpec, load_id: str
) -> list[frozenset[str]]:
    """Return the set of deliveries behind each build result in ``table``, excluding ``load_id``.

    Runs that never committed to the table are ignored. If the history is unknown, all staged
    deliveries are treated as a single result.
    """
    excluded_runs = {load_id, *(history.runs.keys() - warehouse.commits(table))}
    delivery_sets = (
        history.without_runs(excluded_runs).results()
        if history.is_known
        else [history.staged]
    )
    return [deliveries - {load_id} for deliveries in delivery_sets]


def _build_expected_table(
    table: TableSpec,
    events: DataFrame,
    songs: DataFrame,
    delivery_sets: list[frozenset[str]],
) -> DataFrame:
    return union_all(
        build_expected_rows(
            table,
            _filter_by_deliveries(events, deliveries),
            _filter_by_deliveries(songs, deliveries),
        )
        for deliveries in delivery_sets or [()]
    )


def _reconcile_affected_facts(
    warehouse: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    delivery_sets: list[frozenset[str]],
    load_id: str,
) -> None:
    """Reconcile the facts for the load's plays and for plays matching its songs, on affected days.

    Facts do not store the song title, so every play with the same fingerprint as an affected play
    is matched again. A Bloom filter finds them without a shuffle. The same filter is applied to
    plays and facts, so false positives only cause extra plays to be checked.
    """
    fingerprint = F.xxhash64(*PLAY_COLUMNS)
    valid_plays = star.filter_valid_plays(events).select(
        *PLAY_SOURCE_COLUMNS,
        "page",
        DELIVERY,
        start_time(F.col("ts")).alias("start_time"),
    )
    with ScratchSpace(warehouse.spark) as scratch:
        hashed_plays = valid_plays.select(
            *star.PLAY_MATCH_COLUMNS, "ts", DELIVERY, fingerprint.alias("look")
        )
        matched_plays = get_matched_plays_prefiltered(
            hashed_plays, _filter_by_deliveries(songs, [load_id]), scratch
        )
        affected_plays = scratch.store(
            _filter_by_deliveries(hashed_plays, [load_id])
            .union(matched_plays)
            .select("ts", "look")
        )
        days = get_event_days(affected_plays)
        bloom_filter = BloomFilter(affected_plays, F.col("look"), scratch)
        day_filter = start_time_day_filter(days)
        candidate_plays = bloom_filter.passing(
            valid_plays.filter(event_day_filter(days, SECOND_MS)).filter(day_filter),
            fingerprint,
        )
        actual_facts = scratch.store(
            bloom_filter.passing(
                warehouse.read(SONGPLAYS).filter(day_filter), fingerprint
            )
        )
        candidate_plays = scratch.store(candidate_plays)
        reconcile_table(
            warehouse,
            SONGPLAYS,
            _build_expected_table(SONGPLAYS, candidate_plays, songs, delivery_sets),
            actual_facts,
        )


def _delete_load_rows(warehouse: Warehouse, table: TableSpec, load_id: str) -> None:
    """Delete a load's rows by emptying its own folder and rewriting any shared folders."""
    if _filter_by_deliveries(warehouse.scan(table), [load_id]).isEmpty():
        return
    invalidate_edition(warehouse)
    if load_id in warehouse.loads(table):
        warehouse.empty_load(table, load_id)
    if not _filter_by_deliveries(warehouse.scan(table), [load_id]).isEmpty():
        warehouse.delete(
            table,
            create_literal_df(warehouse.spark, [(load_id,)], {DELIVERY: "string"}),
        )
