"""Erase user data from the warehouse, on request or after prolonged inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import has_listener, has_valid_ts
from playmart.incremental.dimensions import CURRENT_USERS, actions_table_spec
from playmart.incremental.facts import DAILY_EXPORT
from playmart.incremental.level_history import LEVEL_HISTORY, LEVEL_OBSERVATIONS
from playmart.learning.churn import CHURN_SCORES
from playmart.learning.recommendations import RECOMMENDATIONS
from playmart.plans.layouts import SONGPLAYS_BY_TIME
from playmart.plans.steps import SORTED_EVENTS
from playmart.quality.event_log import CLEAN_EVENTS
from playmart.scratch import ScratchSpace
from playmart.streaming.counters import LIVE_USERS
from playmart.streaming.ingest import DISTINCT_EVENTS
from playmart.streaming.journeys import (
    UPGRADE_ATTRIBUTIONS,
    UPGRADE_EVENTS,
    VISIT_CHANGES,
    VISITS,
)
from playmart.tables import Warehouse
from playmart.tables.schema import (
    REJECTED_PLAYS,
    SONGPLAYS,
    STAGING_EVENTS,
    USERS,
    PENDING_PLAYS,
)

# Staging is erased last, so that the users to erase can still be identified after a crash.
LOADED_TABLES = (USERS, SONGPLAYS, REJECTED_PLAYS, STAGING_EVENTS)
PII_TABLES = (
    *(
        CURRENT_USERS,
        actions_table_spec(CURRENT_USERS),
        LEVEL_HISTORY,
        LEVEL_OBSERVATIONS,
    ),
    PENDING_PLAYS,
    *(
        DAILY_EXPORT,
        SONGPLAYS_BY_TIME,
        SORTED_EVENTS,
        CLEAN_EVENTS,
        CHURN_SCORES,
        RECOMMENDATIONS,
    ),
    *(
        DISTINCT_EVENTS,
        LIVE_USERS,
        VISITS,
        VISIT_CHANGES,
        UPGRADE_EVENTS,
        UPGRADE_ATTRIBUTIONS,
    ),
    *LOADED_TABLES,
)


def find_inactive_users(events: DataFrame, since_ms: int) -> DataFrame:
    """Return the ``user_id`` of every listener last seen before ``since_ms``.

    Listeners with no valid event timestamp are excluded, since their last activity is unknown.
    """
    events_by_user = events.filter(has_listener() & has_valid_ts()).groupBy("user_id")
    last_seen = events_by_user.agg(F.max("ts").alias("ts"))
    return last_seen.filter(F.col("ts") < since_ms).select("user_id")


def erase_users(warehouse: Warehouse, users: DataFrame) -> None:
    """Delete the listeners in ``users`` from every table with a user id. Other rows keep their ids.

    Raw files, unparseable rejected lines and streaming checkpoints are not erased.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        user_ids = scratch.store(users.select("user_id").distinct())
        for table in filter(warehouse.exists, PII_TABLES):
            warehouse.delete(table, user_ids)
