"""Data quality jobs that run on a dataset folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.rows import union_all
from playmart.plans import star
from playmart.quality import attribution, audits, event_log, profile, raw_files, rules
from playmart.sources.dataset import Dataset
from playmart.tables import Warehouse, stored
from playmart.tables.schema import STAGING_EVENTS, STAGING_SONGS

log = logging.getLogger(__name__)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event log with duplicate and retried records removed."""
    return stored(
        event_log.CLEAN_EVENTS, event_log.dedupe_events(Dataset(spark, data_dir).events)
    )


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anonymous event to a user, based on nearby events in the same session."""
    return attribution.attribute_anonymous_events(Dataset(spark, data_dir).events)


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected raw record with its location and reason, for the data producer."""
    warehouse = Warehouse.temporary(spark)
    raw_files.record_load_errors(warehouse, Dataset(spark, data_dir).delivery())
    return warehouse.read(raw_files.LOAD_ERRORS).drop("text")


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw JSON keys and value types to detect schema drift, such as unmapped fields."""
    return raw_files.detect_key_drift(spark, Dataset(spark, data_dir).delivery())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late log records arrive, which determines the lookback window for loads."""
    source = Dataset(spark, data_dir).delivery()
    return raw_files.count_late_arrivals(source.log_records(spark), source.log_paths)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both staging tables."""
    tables = _read_staging_tables(spark, data_dir)
    return union_all(profile.profile_columns(df, name) for name, df in tables.items())


def quality_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that violate each rule, and write those rows to rule_failures."""
    tables = _read_staging_tables(spark, data_dir)
    failures = (
        rules.collect_rule_failures(df, name, rules.RULES[name])
        for name, df in tables.items()
    )
    Warehouse.temporary(spark).append(rules.RULE_FAILURES, union_all(failures))
    return union_all(
        rules.check_rules(df, rules.RULES[name]) for name, df in tables.items()
    )


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate primary keys in the dimension tables."""
    dataset = Dataset(spark, data_dir)
    return audits.primary_key_audit(
        {
            "users": star.build_users(dataset.events),
            "songs": star.build_songs(dataset.songs),
            "artists": star.build_artists(dataset.songs),
            "time": star.get_distinct_event_times(dataset.events),
        }
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the next batch's facts that are not yet in the dimensions."""
    dataset = Dataset(spark, data_dir)
    facts = star.build_weighted_facts(
        dataset.next_events, dataset.songs.unionByName(dataset.next_songs)
    )
    return audits.find_orphan_keys(
        facts,
        {"users": dataset.events, "songs": dataset.songs, "artists": dataset.songs},
    )


def daily_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's logged plays with its fact rows."""
    dataset = Dataset(spark, data_dir)
    return audits.reconcile_daily(dataset.events, dataset.songs)


def session_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost log records from gaps in each session's item sequence."""
    return event_log.find_sequence_gaps(Dataset(spark, data_dir).events)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose volume suggests an outage or a partial load."""
    events = Dataset(spark, data_dir).events
    if (
        n_invalid_ts := event_log.untimed_events(events)
        .agg(F.sum("n_events"))
        .first()[0]
    ):
        log.warning(
            "%d records fall on no day; the job untimed_events describes them",
            n_invalid_ts,
        )
    return event_log.detect_volume_anomalies(events)


def untimed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events excluded from time-based reports due to a missing or out-of-range timestamp."""
    return event_log.untimed_events(Dataset(spark, data_dir).events)


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of songplays by user, songs by artist and the time dimension by year."""
    dataset = Dataset(spark, data_dir)
    facts = star.build_weighted_facts(dataset.events, dataset.songs)
    return union_all(
        [
            audits.measure_key_skew(
                facts, "songplays", "user_id", weight=F.col("n_facts")
            ),
            audits.measure_key_skew(
                star.build_songs(dataset.songs), "songs", "artist_id"
            ),
            audits.measure_key_skew(star.build_time(dataset.events), "time", "year"),
        ]
    )


def _read_staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return {STAGING_EVENTS.name: dataset.events, STAGING_SONGS.name: dataset.songs}
