"""Row-level data quality rules for the staging tables, and reporting of rule failures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import FREE, PAID, has_listener, is_play
from playmart.functions.numbers import is_valid_coordinate, is_positive
from playmart.functions.text import is_nonempty
from playmart.tables import TableSpec
from playmart.tables.schema import STAGING_EVENTS, STAGING_SONGS

RULE_FAILURES = TableSpec(
    "rule_failures", {"rule_name": "string", "table_name": "string", "record": "string"}
)


@dataclass(frozen=True)
class Rule:
    """A predicate (``holds``) that rows matching ``among`` must satisfy. Null counts as failure."""

    name: str
    holds: Callable[[], Column]
    among: Callable[[], Column] = lambda: F.lit(True)

    def is_broken(self) -> Column:
        """Return whether the rule applies to the row and the row violates it."""
        return self.among() & ~F.coalesce(self.holds(), F.lit(False))


def _coordinates_valid() -> Column:
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    return (latitude.isNull() & longitude.isNull()) | is_valid_coordinate(
        latitude, longitude
    )


def _both_non_empty(first_col: str, second_col: str) -> Column:
    return is_nonempty(F.col(first_col)) & is_nonempty(F.col(second_col))


RULES = {
    STAGING_EVENTS.name: (
        Rule("level_valid", lambda: F.col("level").isin(FREE, PAID)),
        Rule("play_has_time", lambda: F.col("ts").isNotNull(), is_play),
        Rule("play_has_user", has_listener, is_play),
        Rule("play_has_names", lambda: _both_non_empty("song", "artist"), is_play),
        Rule("play_length_positive", lambda: is_positive(F.col("length")), is_play),
    ),
    STAGING_SONGS.name: (
        Rule("song_has_ids", lambda: _both_non_empty("song_id", "artist_id")),
        Rule("duration_positive", lambda: is_positive(F.col("duration"))),
        Rule("coordinates_valid", _coordinates_valid),
    ),
}


def check_rules(df: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Count the checked and failed rows for each rule in a single pass."""
    rule_counts = (
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(rule.among()).alias("n_checked"),
            F.count_if(rule.is_broken()).alias("n_failed"),
        )
        for rule in rules
    )
    counts_df = df.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )
    return counts_df.withColumn("passed", F.col("n_failed") == 0)


def collect_rule_failures(
    df: DataFrame, table_name: str, rules: tuple[Rule, ...]
) -> DataFrame:
    """Return one row per rule violation, with the full failing record serialized as JSON."""
    failures = F.array_compact(
        F.array(*(F.when(rule.is_broken(), rule.name) for rule in rules))
    )
    return df.withColumn("_rule", F.explode(failures)).select(
        F.col("_rule").alias("rule_name"),
        F.lit(table_name).alias("table_name"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"),
    )
