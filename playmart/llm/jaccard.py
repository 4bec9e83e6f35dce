"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

1. Each text becomes a point: its shingle count in each hash group. Identical sets are deduplicated.
2. A single tree over all points could only prune by size, so points are partitioned into many small
   trees, by routing keys that similar sets are guaranteed to share (see ``shingles``).
3. Each tree is self-joined, using the sum of coordinate-wise minima as an upper bound on overlap.
4. Candidate pairs are verified against their texts, and links are merged into connected components.

A cluster of a million near duplicates has too many pairs to enumerate, so steps 3 and 4 run in
rounds: each point emits only its top candidates, and the next round skips pairs that are already
connected. The quota grows until a round has emitted every remaining candidate. When the links
themselves are needed, ``join_similar_documents`` verifies all candidates in one round.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    flatten_list_array,
    run_offsets,
    run_start_mask,
    expand_runs,
    unpack_binary_array,
)
from playmart.llm.batches import (
    with_arrow_columns,
    document_key,
    sanitize_text,
    unique_column_name,
    rebatch_by_group,
)
from playmart.llm.components import assign_cells, link_components, tile_counts
from playmart.llm.count_rtree import CountForest
from playmart.llm.postings import Postings, find_duplicate_postings
from playmart.llm.shingles import (
    COMPARISON_SCHEMA,
    DIMENSIONS,
    SKETCH_SCHEMA,
    Shingling,
)
from playmart.operators.joins import join_skewed
from playmart.scratch import ScratchSpace, materialize

TILE_SIZE = 256
POINTS_PER_FOREST = 2048
INITIAL_QUOTA = 2
GROWTH_FACTOR = 32
HEAT_SLACK = 2


class SimilarityJoinResult(NamedTuple):
    """The ``members`` of each class of identical shingle sets, and the ``links`` between classes."""

    members: DataFrame
    links: DataFrame


def find_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the smallest connected id).

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, with A-Z
    lower-cased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. There are no false negatives; shingles and whole sets are
    compared by 64-bit hash.

    A null or blank text has no shingles and no links. Each row counts as a separate document, so
    rows that share an id may be in different components. Rows with a null id are compared, but
    never supply a component id.
    """
    clustered = _cluster_documents(
        docs, shingle_words, threshold, id_col, text_col, tile_size
    )
    return clustered.select(
        F.col("id").alias(id_col), "n_shingles", F.col("head.id").alias("component_id")
    )


def drop_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each ``find_similar_documents`` component."""
    clustered = _cluster_documents(
        docs, shingle_words, threshold, id_col, text_col, TILE_SIZE
    )
    key_col = unique_column_name(docs, "document")
    row_number_col = unique_column_name(docs, "copy")
    representatives = clustered.filter("document = head.document").select(
        F.col("document").alias(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    return (
        docs.withColumn(key_col, document_key(id_col, text_col))
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(representatives.distinct(), key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def join_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_size: int = TILE_SIZE,
) -> SimilarityJoinResult:
    """Return every link behind ``find_similar_documents``, counting duplicates instead of pairing them.

    Rows with the same shingle set form a class, whose ``class_id`` is their smallest id.
    ``members`` has each row's id, ``n_shingles``, ``class_id`` and ``n_links``: the number of other
    rows it is directly linked to. ``links`` has each linked pair of classes once, as ``class_id``
    and the larger ``partner_id``, with their ``similarity``. The cost grows with the number of those
    pairs, so prefer ``find_similar_documents`` when only the clusters are needed.

    A null or blank text forms its own class and has no links. Rows with a null id are compared, but
    never supply a class id.
    """
    shingling = _make_shingling(shingle_words, threshold)
    texts = _texts(docs, id_col, text_col)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches, members, points = _build_index(texts, shingling, scratch)
        unresolved = _unresolved_bucket_members(
            members.withColumn("label", F.col("node")), tile_size
        )
        candidates = _generate_candidate_pairs(
            unresolved, points, float(shingling.threshold), math.inf, None
        )
        links = scratch.store(
            _verified(candidates.drop("bound").distinct(), points, shingling)
        )

        copies = F.count_if(F.col("n_shingles") > 0).alias("copies")
        classes = scratch.store(
            sketches.groupBy("node").agg(F.min("id").alias("class_id"), copies)
        )
        partners = classes.toDF("partner", "partner_id", "partner_copies")
        class_links = scratch.store(
            join_skewed(join_skewed(links, classes, "node"), partners, "partner")
        )
        endpoints = F.stack(
            F.lit(2), "node", "partner_copies", "partner", "copies"
        ).alias("node", "n")
        intra_class_counts = classes.select(
            "node", F.greatest(F.col("copies") - 1, F.lit(0))
        )
        degrees = (
            class_links.select(endpoints)
            .union(intra_class_counts)
            .groupBy("node")
            .agg(F.sum("n").alias("n_links"))
        )
        member_rows = join_skewed(
            sketches, classes.join(degrees, "node"), "node"
        ).select(F.col("id").alias(id_col), "n_shingles", "class_id", "n_links")
        ids = F.array_sort(F.array("class_id", "partner_id"))
        pairs = class_links.select(
            ids[0].alias("class_id"), ids[1].alias("partner_id"), "similarity"
        )
        return SimilarityJoinResult(materialize(member_rows), materialize(pairs))


def _cluster_documents(
    docs: DataFrame,
    n_words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    tile_size: int,
) -> DataFrame:
    """Return each row's ``id``, ``document`` key, ``n_shingles`` and cluster representative ``head``."""
    shingling = _make_shingling(n_words, threshold)
    texts = _texts(docs, id_col, text_col)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches, members, points = _build_index(texts, shingling, scratch)
        components = _find_components(members, points, shingling, tile_size, scratch)

        labelled = _with_component_labels(
            sketches.select("id", "document", "n_shingles", "node"), components
        )
        representative = F.min(
            F.struct(F.isnull("id").alias("unnamed"), "id", "document")
        )
        representatives = labelled.groupBy("label").agg(representative.alias("head"))
        return materialize(
            join_skewed(labelled, representatives, "label").drop("label", "node")
        )


def _make_shingling(n_words: int, threshold: float) -> Shingling:
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must be in (0, 1]")
    return Shingling(n_words, Fraction(threshold).limit_denominator(1_000_000))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"),
        document_key(id_col, text_col).alias("document"),
        sanitize_text(text_col).alias("text"),
    )


def _build_index(
    texts: DataFrame, shingling: Shingling, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row sketches (with their set's ``node``), the bucket members and their points."""
    node = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(F.col("document"))
    sketched = with_arrow_columns(texts, shingling.sketch, SKETCH_SCHEMA, "text")
    sketches = scratch.store(sketched.withColumn("node", node).drop("text", "digest"))
    members = scratch.store(_bucket_members(sketches, scratch))
    return sketches, members, scratch.store(_build_points(sketches, members, texts))


def _bucket_members(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(bucket, node)`` rows for buckets with at least two nodes.

    Routing keys that have the same nodes are merged into one bucket.
    """
    n_routes = sketches.agg(F.sum(F.size("routes"))).first()[0] or 0
    routes = sketches.select("node", "routes").dropDuplicates(["node"])
    shared_routes = scratch.store(
        find_duplicate_postings(routes, _route_postings, n_routes, "key")
    )
    node_routes = shared_routes.select(
        F.col("document").alias("node"), F.explode("found").alias("route")
    )
    buckets = node_routes.groupBy("route").agg(
        F.bit_xor(F.xxhash64("node")).alias("bucket")
    )
    return (
        join_skewed(node_routes, buckets, "route").select("bucket", "node").distinct()
    )


def _route_postings(nodes: pa.Array, routes: pa.Array) -> Postings:
    keys, offsets = flatten_list_array(routes)
    node_ids = np.repeat(nodes.to_numpy(), np.diff(offsets))
    return keys.view(np.uint64), node_ids, np.zeros(len(keys), np.int64)


def _build_points(
    sketches: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the set size, count vector and one representative text for each bucketed node."""
    bucketed_nodes = (
        sketches.select("node", "document", "n_shingles", "counts")
        .dropDuplicates(["node"])
        .join(members.select("node").distinct(), "node", "left_semi")
    )
    return (
        texts.drop("id")
        .join(bucketed_nodes.hint("shuffle_hash"), "document")
        .dropDuplicates(["node"])
    )


def _find_components(
    members: DataFrame,
    points: DataFrame,
    shingling: Shingling,
    tile_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Generate and verify candidates in rounds until no cross-component pair is left unchecked."""
    spark = members.sparkSession
    components = spark.createDataFrame([], "node long, component long").limit(0)
    quota, tile_limit = INITIAL_QUOTA, 1
    while True:
        members = scratch.store(
            _unresolved_bucket_members(
                _with_component_labels(members, components), tile_size
            )
        )
        n_tiles = members.agg(F.max("tiles")).first()[0]
        if n_tiles is None:
            return components
        pairs = scratch.store(
            _top_candidates(
                members, points, float(shingling.threshold), quota, tile_limit
            )
        )
        n_pairs, hit_quota = pairs.agg(F.count("*"), F.max("last")).first()
        if n_pairs:
            links = _verified(pairs, points, shingling).drop("similarity")
            components = scratch.store(
                link_components(scratch.store(links.union(components)))
            )
        if not hit_quota and n_tiles <= tile_limit:
            return components
        members = members.select("bucket", "node")
        quota = quota * GROWTH_FACTOR
        tile_limit = tile_limit * GROWTH_FACTOR


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_skewed(df, components, "node", "left")
    return labelled.withColumn("label", F.coalesce("component", "node")).drop(
        "component"
    )


def _unresolved_bucket_members(members: DataFrame, tile_size: int) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members outside their bucket's largest component are marked ``active``.
    """
    n_largest = F.col("largest.count")
    n_total = F.col("total")
    buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "label")).alias("largest"),
            F.sum("count").alias("total"),
        )
        .filter(n_total > n_largest)
        .select(
            "bucket",
            F.col("largest.label").alias("main"),
            *tile_counts(n_total - n_largest, n_largest, tile_size),
        )
    )
    is_active = F.col("label") != F.col("main")
    return (
        join_skewed(members, buckets, "bucket")
        .withColumn("active", is_active)
        .drop("main")
    )


def _top_candidates(
    members: DataFrame, points: DataFrame, threshold: float, quota: int, tile_limit: int
) -> DataFrame:
    """Return about ``quota`` top ``partner``s per ``node``, from components with a smaller label.

    A node near a large cluster can have all its members as candidates, so the ranking window is
    salted to keep them from landing in one task. ``last`` marks a pair that reached a limit, which
    means more candidates may remain.
    """
    n_salts = math.isqrt(quota)
    limit_per_salt = min(quota, HEAT_SLACK * quota // n_salts)
    salted_window = Window.partitionBy("node", F.pmod("partner", F.lit(n_salts)))
    return (
        _generate_candidate_pairs(members, points, threshold, quota, tile_limit)
        .withColumn(
            "rank",
            F.dense_rank().over(salted_window.orderBy(F.desc("bound"), "partner")),
        )
        .filter(F.col("rank") <= limit_per_salt)
        .groupBy("node", "partner")
        .agg(F.max(F.col("last") | (F.col("rank") == limit_per_salt)).alias("last"))
    )


def _generate_candidate_pairs(
    members: DataFrame,
    points: DataFrame,
    threshold: float,
    quota: float,
    tile_limit: int | None,
) -> DataFrame:
    """Pair each ``node`` with smaller-labelled ``partner``s whose upper ``bound`` allows a link."""
    member_points = members.join(points.select("node", "n_shingles", "counts"), "node")
    return assign_cells(member_points, F.col("active"), tile_limit).mapInArrow(
        partial(_search_cells, threshold=threshold, quota=quota),
        "node long, partner long, bound double, last boolean",
    )


def _search_cells(batches, threshold: float, quota: float):
    for cells in rebatch_by_group(batches, "cell", POINTS_PER_FOREST):
        cells = cells.sort_by(
            [(name, "ascending") for name in ("cell", "side", "n_shingles")]
        )
        cell, side, node, label, sizes = (
            cells[name].to_numpy()
            for name in ("cell", "side", "node", "label", "n_shingles")
        )
        tree_ids = np.cumsum(run_start_mask(cell, side)) - 1
        counts = unpack_binary_array(cells["counts"], np.uint8).reshape(-1, DIMENSIONS)
        offsets = run_offsets(cell)
        left = tree_ids[offsets[:-1]]
        right = tree_ids[offsets[1:] - 1]
        should_join = (left != right) | cells["diagonal"].to_numpy(
            zero_copy_only=False
        )[offsets[:-1]]
        candidates = list(
            CountForest(tree_ids, counts, sizes, label).join(
                left[should_join], right[should_join], threshold
            )
        )
        if candidates:
            a, b, bound = map(np.concatenate, zip(*candidates))
            node_idx, partner_idx = np.where(label[a] > label[b], (a, b), (b, a))
            order = np.lexsort((node[partner_idx], -bound, node_idx))
            rank = expand_runs(np.diff(run_offsets(node_idx[order])))[1] + 1
            selected = order[rank <= quota]
            hit_quota = rank[rank <= quota] == quota
            columns = [
                node[node_idx[selected]],
                node[partner_idx[selected]],
                bound[selected],
                hit_quota,
            ]
            yield pa.record_batch(columns, names=["node", "partner", "bound", "last"])


def _verified(pairs: DataFrame, points: DataFrame, shingling: Shingling) -> DataFrame:
    node_texts = points.select("node", "text")
    partner_texts = node_texts.toDF("partner", "partner_text")
    text_pairs = join_skewed(
        join_skewed(pairs, node_texts, "node"), partner_texts, "partner"
    )
    compared = with_arrow_columns(
        text_pairs, shingling.compare, COMPARISON_SCHEMA, "text", "partner_text"
    )
    return compared.filter("linked").select("node", "partner", "similarity")
