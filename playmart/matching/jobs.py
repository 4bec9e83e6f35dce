"""Jobs that build play-to-catalogue matching reports from a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import exact, lenient
from playmart.sources.dataset import Dataset


def match_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays on title and artist only, reporting the difference between length and duration."""
    dataset = Dataset(spark, data_dir)
    return exact.match_by_name(dataset.events, dataset.songs)


def match_nearest_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the closest duration match per play, so reissues do not inflate play counts."""
    dataset = Dataset(spark, data_dir)
    return exact.match_nearest_duration(dataset.events, dataset.songs)


def match_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays whose names differ from the catalogue in case, whitespace or Unicode form."""
    dataset = Dataset(spark, data_dir)
    return lenient.match_folded_names(dataset.events, dataset.songs)


def match_fuzzy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue song for plays whose title is misspelt."""
    dataset = Dataset(spark, data_dir)
    return lenient.match_fuzzy_titles(dataset.events, dataset.songs)


def match_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duration tolerances by the number of matched plays and the join fan-out."""
    dataset = Dataset(spark, data_dir)
    return exact.sweep_tolerances(dataset.events, dataset.songs)


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why plays are unmatched: missing artist, missing title or duration mismatch."""
    dataset = Dataset(spark, data_dir)
    return exact.diagnose_unmatched_plays(dataset.events, dataset.songs)
