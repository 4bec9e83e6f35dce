"""Helpers to measure shuffle volume for a DataFrame or a block of writes, with auto-broadcast disabled."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.support import (
    T0,
    make_events_df,
    make_song_play,
    make_song,
    settings,
    make_songs_df,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
SHUFFLE_STAGE_PATTERN = re.compile(
    r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)"
)
BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}
N_PLAYS = 2_000
USER_AGENT_BYTES = 4_000
# Approximate bytes needed to shuffle every row of ``make_wide_plays_df`` once.
TOTAL_PLAY_BYTES = N_PLAYS * USER_AGENT_BYTES


class ShuffleStats(NamedTuple):
    n_bytes: float
    n_rows: float


def measure_shuffles(df: DataFrame) -> list[ShuffleStats]:
    """Execute ``df`` and return each shuffle's uncompressed size and row count from the final plan."""
    df = df.select("*")
    df.collect()
    execution = df._jdf.queryExecution()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
    return [
        ShuffleStats(float(size) * BYTES_PER_UNIT[unit], float(row_count))
        for size, unit, row_count in SHUFFLE_STAGE_PATTERN.findall(plan)
    ]


@contextmanager
def before_writes(look_at: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``look_at`` with the DataFrame before each ``parquet`` or ``insertInto`` write."""

    def wrap_write(write):
        def wrapper(writer: DataFrameWriter, *args, **options):
            look_at(writer._df)
            return write(writer, *args, **options)

        return wrapper

    with ExitStack() as stack:
        for method_name in ("parquet", "insertInto"):
            patched_write = wrap_write(getattr(DataFrameWriter, method_name))
            stack.enter_context(
                patch.object(DataFrameWriter, method_name, patched_write)
            )
        yield


@contextmanager
def watching_writes(spark: SparkSession) -> Iterator[list[ShuffleStats]]:
    """Yield a list that accumulates the shuffle stats of each write in the block."""
    shuffles: list[ShuffleStats] = []
    with settings(spark, NO_BROADCAST_CONF), before_writes(
        lambda df: shuffles.extend(measure_shuffles(df))
    ):
        yield shuffles


def n_bytes(shuffles: list[ShuffleStats]) -> float:
    return sum(shuffle.n_bytes for shuffle in shuffles)


def make_wide_plays_df(spark: SparkSession) -> DataFrame:
    """Build plays of songs "0" to "99" by 100 users, one second apart, padded with a long user agent."""
    plays = (
        make_song_play(str(n % 100), user_id=str(n // 20), ts=T0 + 1000 * n)
        for n in range(N_PLAYS)
    )
    return make_events_df(spark, plays).withColumn(
        "user_agent", F.repeat(F.lit("x"), USER_AGENT_BYTES)
    )


def make_numbered_songs_df(spark: SparkSession, song_numbers: range) -> DataFrame:
    return make_songs_df(spark, [make_song(str(n), f"S{n}") for n in song_numbers])
