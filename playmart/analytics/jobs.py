"""Job entry points that run the analytics reports on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.analytics import (
    breakdowns,
    catalogue,
    charts,
    dashboard,
    listeners,
    sessions,
    sketches,
    subscriptions,
)
from playmart.functions.events import has_valid_ts
from playmart.functions.times import week_start
from playmart.incremental import level_history
from playmart.plans import etl
from playmart.plans.star import get_weighted_facts, get_aggregated_facts
from playmart.scratch import ScratchSpace
from playmart.sources.dataset import Dataset
from playmart.tables import Warehouse
from playmart.tables.schema import STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most played catalogue songs."""
    dataset = Dataset(spark, data_dir)
    return charts.top_songs(get_weighted_facts(dataset), dataset.songs)


def weekly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's top 20 artists, with their rank in the previous week."""
    dataset = Dataset(spark, data_dir)
    week = week_start(F.col("start_time").cast("date"))
    return charts.weekly_artist_chart(get_aggregated_facts(dataset, start_time=week))


def top_songs_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's three most played songs, and their lift over the overall share."""
    dataset = Dataset(spark, data_dir)
    facts = get_aggregated_facts(dataset, location=F.col("location"))
    return charts.top_songs_by_location(facts)


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts and listeners by weekday and hour."""
    return breakdowns.plays_by_weekday_hour(
        get_weighted_facts(Dataset(spark, data_dir))
    )


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts, listeners and songs by day, month, year and overall."""
    return breakdowns.plays_calendar_rollup(
        get_weighted_facts(Dataset(spark, data_dir))
    )


def plays_by_level_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts by subscription level and gender, with all subtotals."""
    dataset = Dataset(spark, data_dir)
    return breakdowns.plays_by_level_gender(get_weighted_facts(dataset), dataset.events)


def plays_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by the device platform in the user agent."""
    return breakdowns.plays_by_platform(Dataset(spark, data_dir).events)


def plays_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue size with play counts by release decade."""
    dataset = Dataset(spark, data_dir)
    return catalogue.plays_by_release_decade(
        get_aggregated_facts(dataset), dataset.songs
    )


def artist_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays by artist location on a five-degree grid."""
    dataset = Dataset(spark, data_dir)
    return catalogue.artist_map_grid(get_aggregated_facts(dataset), dataset.songs)


def artist_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each artist's catalogue is played, and their top song's share of plays."""
    dataset = Dataset(spark, data_dir)
    return catalogue.artist_catalog_coverage(
        get_aggregated_facts(dataset), dataset.songs
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active listener counts."""
    return listeners.active_users_rolling(Dataset(spark, data_dir).events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new listeners."""
    return listeners.cohort_retention(Dataset(spark, data_dir).events)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure conversion at each step of the free-to-paid funnel."""
    return listeners.upgrade_funnel(Dataset(spark, data_dir).events)


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listener's longest streak of consecutive days with a play."""
    return listeners.listening_streaks(Dataset(spark, data_dir).events)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged session."""
    return sessions.session_summary(Dataset(spark, data_dir).events)


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each song's skip rate from the time until the next event."""
    return sessions.skip_rates(Dataset(spark, data_dir).events)


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent plays, for capacity planning."""
    return sessions.peak_concurrent_plays(Dataset(spark, data_dir).events)


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song-to-song transition probabilities."""
    return sessions.song_transitions(Dataset(spark, data_dir).events)


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listeners, upgrades, downgrades and paying listeners per day."""
    observations = level_history.get_level_observations(
        Dataset(spark, data_dir).events.filter(has_valid_ts())
    )
    periods = level_history.build_level_periods(observations, ScratchSpace(spark))
    return subscriptions.subscription_movements(periods)


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly pro-rata and user-centric shares of paid plays."""
    dataset = Dataset(spark, data_dir)
    return subscriptions.royalty_shares(dataset.events, dataset.songs)


def shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that have had concurrent sessions."""
    return subscriptions.shared_accounts(Dataset(spark, data_dir).events)


def star_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the star schema, drop staging, and aggregate weekly facts by six dimensions."""
    warehouse = Warehouse.temporary(spark)
    dataset = Dataset(spark, data_dir)
    warehouse.append(STAGING_EVENTS, dataset.events)
    warehouse.append(STAGING_SONGS, dataset.songs)
    etl.populate_star(warehouse, *map(warehouse.read, STAGING_TABLES))
    warehouse.drop(*STAGING_TABLES)
    dashboard.refresh_dashboard(warehouse)
    return warehouse.read(dashboard.DASHBOARD)


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners with bounded memory per artist."""
    return sketches.artist_listeners(Dataset(spark, data_dir).events)


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily listener sketches per location and merge them to estimate longer periods."""
    warehouse = Warehouse.temporary(spark)
    warehouse.upsert(
        sketches.DAILY_REACH, sketches.daily_reach(Dataset(spark, data_dir).events)
    )
    return sketches.reach_rollup(warehouse.read(sketches.DAILY_REACH))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of played song length per subscription level."""
    return sketches.length_quantiles(Dataset(spark, data_dir).events)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs with at least 0.5% of all plays, using memory independent of catalogue size."""
    return sketches.find_heavy_hitter_songs(Dataset(spark, data_dir).events)
