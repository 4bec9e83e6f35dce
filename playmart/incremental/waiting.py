"""Track unmatched plays separately, so that late-arriving songs do not require a full event scan.

Each staged delivery is scanned once, lazily, when the pending plays are first requested. The table
is always a superset of the unmatched plays: a play that has since matched a song stays in it and is
checked again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.matching.exact import get_unmatched_plays_prefiltered
from playmart.plans import star
from playmart.scratch import ScratchSpace
from playmart.tables import DELIVERY, Warehouse, new_load_id
from playmart.tables.schema import (
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    PENDING_PLAYS,
)


def waiting_plays(warehouse: Warehouse) -> DataFrame:
    """Return all valid staged plays that match no staged song, plus some that have since matched."""
    warehouse.create(PENDING_PLAYS)
    folder = warehouse.folder_of(PENDING_PLAYS)
    committed = warehouse.commits(PENDING_PLAYS)
    log_entries = folder.remarks()
    n_invalidations = sum("ended" in entry for entry in log_entries)
    edition = "-".join([*map(warehouse.life_of, STAGING_TABLES), str(n_invalidations)])
    processed = [
        entry["covers"]
        for entry in log_entries
        if entry.get("edition") == edition and entry["load"] in committed
    ]
    is_current = F.col("edition") == edition
    if unprocessed := sorted(warehouse.commits(STAGING_EVENTS).difference(*processed)):
        if committed and not processed:
            stale_editions = (
                warehouse.read(PENDING_PLAYS)
                .filter(~is_current)
                .select("edition")
                .distinct()
            )
            warehouse.delete(PENDING_PLAYS, stale_editions)
        warehouse.merge_loads(PENDING_PLAYS)
        plays = star.filter_valid_plays(warehouse.scan(STAGING_EVENTS))
        plays = plays.filter(F.col(DELIVERY).isin(unprocessed))
        with ScratchSpace(warehouse.spark) as scratch:
            unmatched = get_unmatched_plays_prefiltered(
                plays, warehouse.read(STAGING_SONGS), scratch
            )
            load_id = new_load_id()
            folder.remark({"edition": edition, "load": load_id, "covers": unprocessed})
            warehouse.append(
                PENDING_PLAYS, unmatched.withColumn("edition", F.lit(edition)), load_id
            )
    return warehouse.read(PENDING_PLAYS).filter(is_current).drop("edition")


def invalidate_edition(warehouse: Warehouse) -> None:
    """Mark the pending plays as stale, so that they are rebuilt when next requested.

    Call this before adding rows of an earlier delivery to staging or removing them from it.
    """
    if warehouse.exists(PENDING_PLAYS):
        warehouse.folder_of(PENDING_PLAYS).remark({"ended": True})
