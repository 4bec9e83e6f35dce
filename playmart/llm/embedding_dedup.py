"""Embedding deduplication: cross-polytope LSH generates candidates, exact cosines verify them.

Identical vectors are searched once, as is a tight block of near duplicates (see ``vector_blocks``).
Buckets hold only ids and short sketches and are processed a few hash tables at a time. When two
sketches are similar, both vectors are sent to the block with the smaller id. A vector is therefore
shuffled once per block that holds a candidate match, regardless of the number of tables, and each
pair is verified in one place.

Pairs are never shuffled. Large buckets and blocks are split into tiles, so every task multiplies
matrices of bounded size and returns only link counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import run_offsets
from playmart.llm.batches import rebatch_by_group
from playmart.llm.components import (
    assign_cells,
    label_components,
    link_components,
    tile_counts,
)
from playmart.llm.cross_polytope import CrossPolytopeHasher
from playmart.llm.sign_sketch import compute_min_agreement, unpack_signs
from playmart.llm.vector_blocks import (
    LshConfig,
    is_tight_block,
    get_search_key,
    assign_blocks,
)
from playmart.operators.joins import join_skewed
from playmart.operators.rows import union_all
from playmart.scratch import ScratchSpace, materialize

TILE_SIZE = 1024
ROWS_PER_STEP = 4096
TABLES_PER_PASS = 2
# Share of the false-negative budget given to the sketch filter; the hash tables get the rest.
SKETCH_FRACTION = 0.25


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    probes: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (smallest connected id) and ``kept`` flag.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    There are no false positives, and a pair exactly at the threshold is found with a probability of
    about ``recall``. Vectors are compared only if they have the same dimension and, when
    ``group_col`` is given, belong to the same non-null group.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Each
    row counts as a separate vector, so duplicate rows link to each other. Rows with a null id are
    compared, but never supply a component id and are not kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes > 0):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and probes positive"
        )
    vector = F.col(vector_col)
    group = F.col(group_col) if group_col else F.lit(0)
    is_valid = (
        group.isNotNull()
        & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.when(is_valid, F.xxhash64(group, vector)).alias("node"),
        F.xxhash64(group, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        points = scratch.store(
            rows.filter(F.col("node").isNotNull())
            .groupBy("node", "space")
            .agg(F.count("*"), F.min("id"), F.first("vector"))
            .toDF("node", "space", "copies", "id", "vector")
        )
        space_sizes = points.groupBy("space", F.size("vector").alias("length")).count()
        max_dim, n_vectors = space_sizes.agg(F.max("length"), F.max("count")).first()
        sketch_miss_rate = SKETCH_FRACTION * (1 - recall)
        hasher = CrossPolytopeHasher.for_recall(
            max_dim or 1,
            n_vectors or 0,
            threshold,
            recall + sketch_miss_rate,
            probes,
            seed,
        )
        geometry = LshConfig(hasher, threshold)
        node_blocks = assign_blocks(points, geometry, tile_size, scratch)
        node_hosts = _assign_host_blocks(
            node_blocks, geometry, sketch_miss_rate, tile_size, scratch
        )
        candidates = scratch.store(
            node_hosts.join(points.select("node", "copies", "vector"), "node")
        )
        links = scratch.store(
            _verified(candidates, geometry, tile_size).union(
                _tight_block_links(node_blocks)
            )
        )
        components = link_components(
            scratch.store(links.filter("node != root").select("node", "root"))
        )
        node_results = materialize(
            _build_node_results(points, links, scratch.store(components))
        )

    join_key = F.coalesce("node", F.xxhash64("id"))
    joined = join_skewed(
        rows.select("id", join_key.alias("node")), node_results, "node", "left"
    )
    component_id = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def _assign_host_blocks(
    node_blocks: DataFrame,
    geometry: LshConfig,
    miss_rate: float,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each candidate ``node``, its own ``block`` and every ``host`` block it is sent to."""
    # A tight block's centre can be up to half the angle further away than the matching member.
    floors = np.array(
        [
            compute_min_agreement(geometry.angle * scale, miss_rate)
            for scale in (1, 1.5, 2)
        ]
    )
    screen_cells = partial(_screen_cells, floors=floors)
    keyed_nodes = node_blocks.withColumn(
        "party", get_search_key(F.col("node"), F.col("block"))
    )
    assignments = []
    for first_table in range(0, geometry.hasher.tables, TABLES_PER_PASS):
        cells = _build_bucket_cells(
            keyed_nodes, first_table, geometry.hasher.probes, tile_size, scratch
        )
        assignments.append(
            scratch.store(
                cells.mapInArrow(screen_cells, "party long, host long").distinct()
            )
        )
    members = keyed_nodes.select("party", "node", "block")
    return scratch.store(
        join_skewed(members, union_all(assignments).distinct(), "party").drop("party")
    )


def _build_bucket_cells(
    keyed_nodes: DataFrame,
    first_table: int,
    probes: int,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign one pass's bucket entries to cells. A tight block has a single entry per bucket."""
    buckets = F.slice("buckets", first_table * probes + 1, TABLES_PER_PASS * probes)
    entry_cols = ["node", "block", "sketch"]
    probe_entries = (
        keyed_nodes.withColumn("node", F.col("party"))
        .select(*entry_cols, F.posexplode(buckets).alias("nth", "bucket"))
        .select(*entry_cols, "bucket", (F.col("nth") % probes == 0).alias("home"))
    )
    is_tight = is_tight_block(F.col("block"))
    tight_entries = (
        probe_entries.filter(is_tight)
        .groupBy(*entry_cols, "bucket")
        .agg(F.max("home").alias("home"))
    )
    entries = probe_entries.filter(~is_tight).union(tight_entries)

    n_home = F.greatest(F.count_if("home"), F.lit(1))
    n_total = F.count("*")
    bucket_tiles = entries.groupBy("bucket").agg(
        *tile_counts(n_home, n_total - n_home, tile_size)
    )
    tiled = join_skewed(
        entries, scratch.store(bucket_tiles.filter("tiles > 1")), "bucket", "left"
    )
    cells = assign_cells(tiled.fillna(1, ["active_tiles", "tiles"]), F.col("home"))
    return cells.drop("bucket", "home")


def _verified(called: DataFrame, geometry: LshConfig, tile_size: int) -> DataFrame:
    """Verify candidates and return rows of ``node``, a connected ``root`` and a partial ``links`` count.

    A block's own vectors (``resident``) are compared with each other and with those sent from other
    blocks. In a tight block, they are compared only with those sent from other blocks.
    """
    host = F.col("host")
    is_resident = F.col("host") == F.col("block")
    members = called.select(
        "node",
        "copies",
        "vector",
        host.alias("bucket"),
        is_resident.alias("resident"),
        (is_resident != is_tight_block(host)).alias("active"),
    )
    n_active = F.count_if("active")
    n_passive = F.count_if(~F.col("active"))
    bucket_tiles = members.groupBy("bucket").agg(
        *tile_counts(n_active, n_passive, tile_size)
    )
    tiled = join_skewed(members, bucket_tiles.filter("active_tiles > 0"), "bucket")
    verify_cells = partial(_verify_cells, geometry=geometry)
    return assign_cells(tiled, F.col("active")).mapInArrow(
        verify_cells, "node long, root long, links long"
    )


def _tight_block_links(node_blocks: DataFrame) -> DataFrame:
    """Derive the links within tight blocks from their sizes, in the same schema as ``_verified``."""
    members = node_blocks.filter(is_tight_block(F.col("block"))).select(
        "block", "node", "copies"
    )
    blocks = members.groupBy("block").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return join_skewed(members, blocks, "block").select("node", "root", link_count)


def _build_node_results(
    points: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        points.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "node",
            "id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids = nodes.groupBy("component").agg(F.min("id").alias("component_id"))
    return join_skewed(nodes, component_ids, "component").select(
        "node", "n_links", "component_id"
    )


def _screen_cells(
    batches: Iterable[pa.RecordBatch], floors: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Assign both search keys of each pair of similar sketches to the block with the smaller id."""
    for cells in rebatch_by_group(batches, "cell", ROWS_PER_STEP):
        search_keys = cells["node"].to_numpy()
        block = cells["block"].to_numpy()
        signs = unpack_signs(cells["sketch"])
        n_tight = is_tight_block(block).astype(np.int8)
        block_ids, block_idx = np.unique(block, return_inverse=True)
        assignments = []
        for left, right in _iter_cell_sides(cells):
            is_similar = (
                signs[left] @ signs[right].T
                >= floors[n_tight[left, None] + n_tight[right]]
            )
            a, b = _matching_pairs(is_similar, left, right)
            if len(a):
                host = np.minimum(block_idx[a], block_idx[b]) * len(search_keys)
                assignments.append(np.unique(np.append(host + a, host + b)))
        if assignments:
            host, row_idx = np.divmod(np.concatenate(assignments), len(search_keys))
            yield pa.record_batch(
                [search_keys[row_idx], block_ids[host]], names=["party", "host"]
            )


def _verify_cells(
    batches: Iterable[pa.RecordBatch], geometry: LshConfig
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_group(batches, "cell", ROWS_PER_STEP):
        unit_vectors = geometry.units(cells["vector"])
        node, copies, resident, active = (
            cells[name].to_numpy(zero_copy_only=False)
            for name in ("node", "copies", "resident", "active")
        )
        pairs = (
            _matching_pairs(
                unit_vectors[left] @ unit_vectors[right].T >= geometry.threshold,
                left,
                right,
            )
            for left, right in _iter_cell_sides(cells)
        )
        a, b = map(np.concatenate, zip(*pairs))
        owned_by_host = (resident[a] | resident[b]) & (active[a] | active[b])
        a, b = a[owned_by_host], b[owned_by_host]
        link_counts = np.bincount(np.append(a, b), copies[np.append(b, a)], len(node))
        columns = [
            node,
            node[label_components(len(node), a, b)],
            link_counts.astype(np.int64),
        ]
        yield pa.record_batch(
            [c[link_counts > 0] for c in columns], names=["node", "root", "links"]
        )


def _iter_cell_sides(cells: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the left and right row slices to compare for each cell."""
    side, diagonal = (
        cells[name].to_numpy(zero_copy_only=False) for name in ("side", "diagonal")
    )
    for start, stop in pairwise(run_offsets(cells["cell"].to_numpy()).tolist()):
        split = stop - np.count_nonzero(side[start:stop])
        yield slice(start, split), slice(start if diagonal[start] else split, stop)


def _matching_pairs(
    matches: np.ndarray, left: slice, right: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of matching pairs, listing each pair once."""
    a, b = np.divmod(np.flatnonzero(matches), max(matches.shape[1], 1))
    a, b = a + left.start, b + right.start
    return a[a < b], b[a < b]
