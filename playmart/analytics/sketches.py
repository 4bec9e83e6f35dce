"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.events import (
    TRACK_KEY,
    has_listener,
    has_track,
    filter_listener_plays,
    filter_plays,
)
from playmart.functions.numbers import is_finite
from playmart.functions.text import is_nonempty
from playmart.functions.times import utc_date, week_start
from playmart.tables import Partition, TableSpec

# 2 ** 13 HyperLogLog registers use at most 8 KB, with about 1.2% error. Small sets are exact.
HLL_PRECISION = 13
QUANTILE_ACCURACY = 2_000
PERCENTILES = (1, 25, 50, 75, 95, 99)
# A frequent-items sketch with M counters over N rows has error at most COUNTER_ERROR * N / M.
COUNTER_ERROR = 3.5
SUMMARY_SHARDS = 16

DAILY_REACH = TableSpec(
    "daily_reach",
    {"play_date": "date", "location": "string", "listeners": "binary"},
    key=("play_date", "location"),
    partitions=(Partition.by_month("play_date"),),
)


def artist_listeners(events: DataFrame) -> DataFrame:
    """Return each artist's exact play count and approximate distinct listener count."""
    return (
        filter_plays(events)
        .filter(F.col("artist").isNotNull() & has_listener())
        .groupBy("artist")
        .agg(
            F.count("*").alias("n_plays"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_PRECISION)).alias(
                "approx_listeners"
            ),
        )
    )


def daily_reach(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of listeners for each date and location."""
    return (
        filter_listener_plays(events)
        .filter(is_nonempty(F.col("location")))
        .groupBy(utc_date(F.col("ts")).alias("play_date"), "location")
        .agg(F.hll_sketch_agg("user_id", HLL_PRECISION).alias("listeners"))
    )


def reach_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Merge ``daily_reach`` sketches into weekly, monthly and overall listeners per location."""
    period_starts = [
        week_start(F.col("play_date")),
        F.trunc("play_date", "month"),
        F.lit(None),
    ]
    start_by_grain = F.map_from_arrays(
        F.lit(["week", "month", "total"]), F.array(*period_starts)
    )
    return (
        daily_sketches.select(
            "location",
            "listeners",
            F.explode(start_by_grain).alias("grain", "period_start"),
        )
        .groupBy("location", "grain", "period_start")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("approx_users"),
        )
    )


def length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate played length percentiles per level, within a rank error of 1 / QUANTILE_ACCURACY."""
    estimates = F.percentile_approx(
        "length", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_plays(events)
        .filter(is_finite(F.col("length")))
        .groupBy("level")
        .agg(F.count("*").alias("n_plays"), estimates.alias("lengths"))
        .select("*", F.posexplode("lengths").alias("index", "approx_length"))
        .withColumn("pct", F.lit(list(percentiles))[F.col("index")])
        .select("level", "pct", "n_plays", "approx_length")
    )


def find_heavy_hitter_songs(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find every song with at least ``min_share`` of all plays, in one pass with fixed memory.

    Counts are off by at most ``max_error`` of all plays, regardless of row order, so no song below
    ``min_share - 2 * max_error`` is reported. Songs are sharded across several sketches so that
    merging the partial sketches does not bottleneck on a single task.
    """
    n_counters = math.ceil(COUNTER_ERROR / max_error)
    k = min(math.ceil(1 / (min_share - 2 * max_error)), n_counters)
    encoded_track = F.concat_ws(":", F.length("artist"), *TRACK_KEY)
    top_k = F.call_function("approx_top_k", encoded_track, F.lit(k), F.lit(n_counters))
    shard_results = (
        filter_plays(events)
        .filter(has_track())
        .groupBy(F.pmod(F.xxhash64(*TRACK_KEY), F.lit(SUMMARY_SHARDS)))
        .agg(F.count("*").alias("n_plays"), top_k.alias("top"))
    )
    merged = shard_results.agg(
        F.sum("n_plays").alias("total_plays"),
        F.flatten(F.collect_list("top")).alias("top"),
    )
    track_parts = F.split("item", ":", 2)
    artist_length = track_parts[0].cast("int")
    return (
        merged.select(F.inline("top"), "total_plays")
        .filter(F.col("count") >= (min_share - max_error) * F.col("total_plays"))
        .select(
            F.left(track_parts[1], artist_length).alias("artist"),
            F.substr(track_parts[1], artist_length + 2).alias("song"),
            F.col("count").alias("approx_plays"),
            "total_plays",
        )
    )
