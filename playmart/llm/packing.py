"""Pack documents into training sequences using an island-model genetic algorithm.

Chunks shorter than a sequence are distributed round-robin across bounded-size shards, so that all
shards have the same length distribution. Each shard is packed by several islands, one Spark group
each. After every epoch, each island's best packing migrates to the next island through the shuffle.
The search uses only lengths, so token data is not shuffled until the placements are known.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import sizes_to_offsets, run_offsets
from playmart.llm.batches import unique_column_name
from playmart.llm.grouping_ga import Island
from playmart.scratch import materialize

INDIVIDUAL_SCHEMA = (
    "shard long, island long, n_bins long, evenness long, sizes binary, packing binary"
)
PLACEMENT_SCHEMA = "item long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. An island stops early once it reaches the lower bound on bins."""

    shard_items: int = 16_384
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def pack_sequences(
    chunks: DataFrame,
    capacity: int,
    length_col: str = "length",
    search: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, using as few sequences as possible.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Within each shard, the
    result is never worse than best-fit decreasing. Duplicate rows are placed separately, and rows
    of equal length are interchangeable. Both columns are null for rows whose length is null, below
    1 or above ``capacity``.
    """
    item_col = unique_column_name(chunks, "item")
    length = F.col(length_col)
    unplaced = chunks.drop("sequence_id", "offset")
    chunks_with_ids = materialize(
        unplaced.withColumn(item_col, F.monotonically_increasing_id())
    )
    is_short = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    full_or_invalid_chunks = chunks_with_ids.filter(~is_short).withColumns(
        {
            "sequence_id": F.when(length == capacity, F.col(item_col)),
            "offset": F.when(length == capacity, F.lit(0).cast("long")),
        }
    )
    short_chunks = chunks_with_ids.filter(is_short)
    items = short_chunks.select(
        F.col(item_col).alias("item"), length.cast("long").alias("size")
    )
    placements = _places(items, capacity, search).withColumnRenamed("item", item_col)
    return (
        short_chunks.join(placements.hint("shuffle_hash"), item_col)
        .unionByName(full_or_invalid_chunks)
        .drop(item_col)
    )


def _places(items: DataFrame, capacity: int, search: EvolutionConfig) -> DataFrame:
    """Compute a ``PLACEMENT_SCHEMA`` row per item. A sequence's id is the id of its first item."""
    n_shards = max(1, math.ceil(items.count() / search.shard_items))
    round_robin_idx = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    sorted_items = items.sortWithinPartitions("size", "item")
    shards = materialize(
        sorted_items.withColumn("shard", F.pmod(round_robin_idx, F.lit(n_shards)))
    )
    population = shards.groupBy("shard").applyInArrow(
        lambda shard: _init_islands(shard, search), INDIVIDUAL_SCHEMA
    )
    for epoch in range(search.epochs):
        population = (
            population.withColumn("epoch", F.lit(epoch))
            .repartition(n_shards * search.islands, "shard", "island")
            .groupBy("shard", "island")
            .applyInArrow(
                lambda island: _run_epoch(island, capacity, search), INDIVIDUAL_SCHEMA
            )
        )
    best_packings = population.groupBy("shard").agg(
        F.min(F.struct("n_bins", "evenness", "packing"))["packing"].alias("packing")
    )
    return materialize(
        shards.groupBy("shard")
        .cogroup(best_packings.groupBy("shard"))
        .applyInArrow(_assign_placements, PLACEMENT_SCHEMA)
    )


def _init_islands(shard: pa.Table, search: EvolutionConfig) -> pa.Table:
    """Create one row per island with the shard's item sizes and an empty packing."""
    sizes = np.sort(shard["size"].to_numpy()).astype(np.int32).tobytes()
    shard_id = shard["shard"][0].as_py()
    return _individuals_to_table(
        [(shard_id, island_id, 0, 0, sizes, b"") for island_id in range(search.islands)]
    )


def _run_epoch(group: pa.Table, capacity: int, search: EvolutionConfig) -> pa.Table:
    """Evolve one island for an epoch and copy its best packing to the next island."""
    shard_id, island_id, epoch, sizes = (
        group[name][0].as_py() for name in ("shard", "island", "epoch", "sizes")
    )
    rng = np.random.default_rng([search.seed, shard_id, island_id, epoch])
    island = Island(np.frombuffer(sizes, np.int32).astype(np.int64), capacity, rng)
    initial_population = [
        np.frombuffer(p, np.int32) for p in sorted(group["packing"].to_pylist()) if p
    ]
    population = island.evolve(
        initial_population or island.founders(search.population),
        search.population,
        search.generations,
    )
    target_islands = [island_id] * len(population) + [(island_id + 1) % search.islands]
    return _individuals_to_table(
        [
            (
                shard_id,
                target_island,
                *island.cost(packing),
                sizes,
                packing.astype(np.int32).tobytes(),
            )
            for target_island, packing in zip(
                target_islands, [*population, population[0]]
            )
        ]
    )


def _individuals_to_table(rows: list[tuple]) -> pa.Table:
    names = [column.split()[0] for column in INDIVIDUAL_SCHEMA.split(", ")]
    return pa.table(list(map(list, zip(*rows))), names=names)


def _assign_placements(shard, finalist):
    shard = shard.sort_by([("size", "ascending"), ("item", "ascending")])
    packing = np.frombuffer(finalist["packing"][0].as_py(), np.int32)
    order = np.argsort(packing, kind="stable")
    items = shard["item"].to_numpy()[order]
    cumulative_sizes = sizes_to_offsets(shard["size"].to_numpy()[order])
    bin_starts = run_offsets(packing[order])[packing[order]]
    offsets = cumulative_sizes[:-1] - cumulative_sizes[bin_starts]
    return pa.table(
        {"item": items, "sequence_id": items[bin_starts], "offset": offsets}
    )
