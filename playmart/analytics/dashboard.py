"""The weekly dashboard, built from the stored star schema without reading staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.events import has_listener
from playmart.functions.times import DAYS_PER_WEEK, week_start
from playmart.operators.joins import join_skewed
from playmart.operators.rows import count_duplicates
from playmart.plans.layouts import denormalize
from playmart.scratch import ScratchSpace
from playmart.tables import TableSpec, Warehouse
from playmart.tables.schema import ARTISTS, SONGPLAYS, SONGS, USERS

PANEL_DIMENSIONS = ("level", "gender", "year", "artist_name", "artist_location", "hour")
CELL_KEY = ("week_start", "panel", "member")
CURRENT_LOAD = "current"

DASHBOARD = TableSpec(
    "weekly_dashboard",
    {
        "week_start": "date",
        "panel": "string",
        "member": "string",
        "n_facts": "bigint",
        "n_users": "bigint",
        "share": "double",
        "previous_facts": "bigint",
    },
    key=CELL_KEY,
    order_by=CELL_KEY,
)


def refresh_dashboard(warehouse: Warehouse) -> None:
    """Overwrite ``weekly_dashboard`` with metrics from the current star schema tables."""
    denormalized_facts = denormalize(
        *map(warehouse.read, (SONGPLAYS, USERS, SONGS, ARTISTS))
    )
    with ScratchSpace(warehouse.spark) as scratch:
        cells = scratch.store(aggregate_panel_cells(denormalized_facts))
        warehouse.replace_load(DASHBOARD, with_trends(cells), CURRENT_LOAD)


def aggregate_panel_cells(denormalized_facts: DataFrame) -> DataFrame:
    """Count facts and distinct listeners per week and value of each panel dimension.

    ``denormalized_facts`` has one row per fact. Dimension values are cast to string as ``member``;
    null and '' remain distinct. All panels are computed in one pass, and each listener's facts are
    pre-aggregated before the shuffle.
    """
    panel_structs = (
        F.struct(F.lit(name).alias("panel"), F.col(name).cast("string").alias("member"))
        for name in PANEL_DIMENSIONS
    )
    unpivoted = denormalized_facts.select(
        week_start(F.col("start_time").cast("date")).alias("week_start"),
        F.when(has_listener(), F.col("user_id")).alias("listener"),
        F.inline(F.array(*panel_structs)),
    )
    return (
        count_duplicates(unpivoted, "n_facts")
        .groupBy(*CELL_KEY)
        .agg(F.sum("n_facts").alias("n_facts"), F.count("listener").alias("n_users"))
    )


def with_trends(cells: DataFrame) -> DataFrame:
    """Add each cell's ``share`` of the weekly total and its previous week's fact count (0 if none).

    A panel can have any number of members, so weekly totals use a join instead of a window. The
    lag window is partitioned by panel and member, so its size is bounded by the number of weeks.
    """
    first_panel = cells.filter(F.col("panel") == PANEL_DIMENSIONS[0])
    weekly_totals = first_panel.groupBy("week_start").agg(
        F.sum("n_facts").alias("n_week")
    )
    member_window = Window.partitionBy("panel", "member").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(member_window))
        == DAYS_PER_WEEK
    )
    return join_skewed(cells, weekly_totals, "week_start").select(
        *cells.columns,
        (F.col("n_facts") / F.col("n_week")).alias("share"),
        F.when(is_consecutive_week, F.lag("n_facts").over(member_window))
        .otherwise(0)
        .alias("previous_facts"),
    )
