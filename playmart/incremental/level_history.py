"""Type 2 slowly changing dimension of each user's free and paid periods, with late-event support.

The periods alone are not enough to apply a late event: when it splits a period, the second half
starts at the next event, which the periods do not record. A narrow table of level observations is
therefore stored as well.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import FREE, PAID, filter_listener_events
from playmart.functions.numbers import int_div
from playmart.functions.times import HOUR_MS, utc_epoch_day
from playmart.incremental.deliveries import coalesce_ranges
from playmart.operators.joins import join_skewed
from playmart.operators.ordered import with_row_number, with_lag
from playmart.operators.rows import union_all
from playmart.scratch import ScratchSpace
from playmart.tables import BY_REVISION, TableSpec, Warehouse, new_load_id

END_OF_TIME = (1 << 63) - 1

LEVEL_OBSERVATIONS = TableSpec(
    "level_observations", {"user_id": "string", "ts": "bigint", "level": "string"}
)
LEVEL_HISTORY = TableSpec(
    "level_history",
    {
        "user_id": "string",
        "version": "int",
        "level": "string",
        "valid_from": "bigint",
        "valid_to": "bigint",
        "is_current": "boolean",
    },
    key=("user_id", "version"),
    partitions=(BY_REVISION,),
    revised_by=("user_id",),
)


def get_level_observations(events: DataFrame) -> DataFrame:
    """Return the user, timestamp and level of each listener event that has a valid level."""
    valid_events = filter_listener_events(events).filter(
        F.col("level").isin(FREE, PAID)
    )
    return valid_events.select(*LEVEL_OBSERVATIONS.columns)


def build_level_periods(observations: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Collapse each user's consecutive same-level observations into periods.

    If both levels occur at the same timestamp, paid takes precedence.
    """
    user_key = ["user_id"]
    hour = int_div(F.col("ts"), HOUR_MS)
    levels_by_ts = observations.groupBy("user_id", "ts").agg(
        F.max(F.col("level") == PAID).alias("paid")
    )
    changes = scratch.store(
        with_lag(levels_by_ts, user_key, hour, ["ts"], ["paid"])
        .filter(~F.col("paid").eqNullSafe(F.col("previous.paid")))
        .drop("previous")
    )
    versioned = with_row_number(changes, user_key, hour, ["ts"], "version")
    return with_lag(versioned, user_key, hour, [F.desc("ts")], ["ts"], "next").select(
        "user_id",
        "version",
        F.when(F.col("paid"), PAID).otherwise(FREE).alias("level"),
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def merge_level_history(
    warehouse: Warehouse, events: DataFrame, load_id: str | None = None
) -> None:
    """Merge a delivery into level_history, recomputing only what its events can affect.

    Most users' events agree with their existing periods, so those users are skipped. For the rest,
    each period is represented by its start row, and stored observations are read only where the
    delivery conflicts with the period.
    """
    load_id = load_id or new_load_id()
    warehouse.create(LEVEL_HISTORY)
    warehouse.append(LEVEL_OBSERVATIONS, get_level_observations(events), load_id)
    observations = warehouse.read(LEVEL_OBSERVATIONS)
    history = warehouse.read(LEVEL_HISTORY)
    with ScratchSpace(warehouse.spark) as scratch:
        if warehouse.folders(LEVEL_HISTORY):
            incoming = warehouse.read_load(LEVEL_OBSERVATIONS, load_id)
            spans = scratch.store(find_affected_spans(incoming, history))
            affected_users = (
                spans.select("user_id")
                .union(_find_new_or_backdated_users(incoming, history))
                .distinct()
            )
            period_starts = history.withColumnRenamed("valid_from", "ts").select(
                *observations.columns
            )
            relevant_observations = union_all(
                [
                    period_starts,
                    incoming,
                    filter_observations_by_spans(observations, spans),
                ]
            )
            observations = join_skewed(
                relevant_observations, scratch.store(affected_users), "user_id"
            )
        warehouse.upsert(LEVEL_HISTORY, build_level_periods(observations, scratch))


def find_affected_spans(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the spans from a new conflicting event (``since``) to its period's end (``until``).

    Events are pre-aggregated by day to limit join fan-out for very active users.
    """
    daily_bounds = incoming.groupBy(
        "user_id", "level", utc_epoch_day(F.col("ts")).alias("day")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    since = F.greatest("first_ts", "valid_from")
    until = F.coalesce(F.col("valid_to") - 1, F.lit(END_OF_TIME))
    return (
        join_skewed(history.withColumnRenamed("level", "held"), daily_bounds, "user_id")
        .filter(
            (F.col("level") != F.col("held")) & (since <= F.least("last_ts", until))
        )
        .select("user_id", since.alias("since"), until.alias("until"))
    )


def filter_observations_by_spans(
    observations: DataFrame, spans: DataFrame
) -> DataFrame:
    """Filter observations to a few time ranges covering ``spans``, which enables file skipping."""
    daily_spans = spans.groupBy(utc_epoch_day(F.col("since"))).agg(
        F.min("since"), F.max("until")
    )
    ranges = coalesce_ranges(
        (since, until) for _, since, until in daily_spans.collect()
    )
    predicates = (F.col("ts").between(since, until) for since, until in ranges)
    return observations.filter(reduce(or_, predicates, F.lit(False)))


def _find_new_or_backdated_users(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the users who are new or have an event earlier than their first period."""
    earliest_events = incoming.groupBy("user_id").agg(F.min("ts").alias("ts"))
    first_periods = history.filter("version = 1").select("user_id", "valid_from")
    return (
        earliest_events.join(first_periods, "user_id", "left")
        .filter(F.col("valid_from").isNull() | (F.col("ts") < F.col("valid_from")))
        .select("user_id")
    )
