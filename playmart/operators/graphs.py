"""Graph algorithms implemented with joins and aggregations.

No step collects a node's neighbours: sums and minima are partially aggregated before the shuffle,
and skew joins split the edges of high-degree nodes. Iterations are checkpointed to shared scratch
storage to truncate their lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import join_skewed
from playmart.operators.keys import with_ordered_identity
from playmart.scratch import ScratchSpace, materialize

ALL_NODES_ID = -1
ITERATIONS_PER_JOB = 5
INTEGRAL_DECIMAL_TYPE = "decimal(18, 0)"


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, starting from uniform scores.

    ``nodes`` has a non-negative ``node`` id and is returned with a ``score`` column; ``edges`` has
    ``source``, ``target`` and ``weight``. Both are read several times, so they should be
    materialised. Dangling nodes distribute their score evenly across all nodes.

    Each score is the sum of a per-node term and a base term common to all nodes. A virtual node
    holds the base term: it receives the uniformly distributed score, and its outgoing edges are the
    summed edges of all nodes. Each iteration is then a join and a sum with no global aggregate to
    wait for, so several can run as one job that shuffles the edges once.
    """
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.withColumn("score", F.lit(0.0))
    with ScratchSpace(nodes.sparkSession) as scratch:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
        edge_transitions = join_skewed(edges, out_weights, "source").select(
            "source",
            "target",
            (damping * F.col("weight") / F.col("total")).alias("share"),
        )
        teleport_prob = (
            F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping) / n_nodes
        )
        teleport_transitions = (
            nodes.select(F.col("node").alias("source"))
            .join(out_weights, "source", "left")
            .select(
                "source",
                F.lit(ALL_NODES_ID).alias("target"),
                teleport_prob.alias("share"),
            )
        )
        node_transitions = edge_transitions.unionByName(teleport_transitions)
        base_transitions = node_transitions.groupBy("target").agg(
            F.sum("share").alias("share")
        )
        transitions = scratch.store(
            node_transitions.unionByName(
                base_transitions.withColumn("source", F.lit(ALL_NODES_ID))
            )
        )

        partial_scores = nodes.sparkSession.range(
            ALL_NODES_ID, ALL_NODES_ID + 1, numPartitions=1
        ).select(F.col("id").alias("source"), F.lit(1 / n_nodes).alias("part"))
        for iteration in range(1, iterations + 1):
            partial_scores = (
                join_skewed(transitions, partial_scores, "source")
                .groupBy(F.col("target").alias("source"))
                .agg(F.sum(F.col("part") * F.col("share")).alias("part"))
            )
            if iteration % ITERATIONS_PER_JOB == 0 and iteration < iterations:
                partial_scores = scratch.store(partial_scores)
        partial_scores = materialize(partial_scores.withColumnRenamed("source", "node"))
    base_score = partial_scores.filter(F.col("node") == ALL_NODES_ID).first()["part"]
    return nodes.join(partial_scores, "node", "left").select(
        *nodes.columns, (F.coalesce("part", F.lit(0.0)) + base_score).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that node itself.

    ``edges`` has two columns of the same orderable type. Alternating large-star and small-star
    steps shorten every path by a constant factor, so the number of iterations is logarithmic in the
    longest path (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, 2014).
    """
    endpoint_cols = edges.columns
    ordered_edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        ordered_edges = scratch.store(ordered_edges.filter("high > low").distinct())
        while not _is_star_forest(ordered_edges):
            ordered_edges = scratch.store(_small_star(_large_star(ordered_edges)))
        return materialize(ordered_edges.toDF("node", "component"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("centre")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbourhoods = join_skewed(
        edges.withColumnRenamed("low", "centre"),
        _get_min_neighbours(edges),
        "centre",
        "left",
    )
    return neighbourhoods.select("high", F.coalesce("least", "centre").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbourhoods = join_skewed(
        edges.withColumnRenamed("high", "centre"), _get_min_neighbours(edges), "centre"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("centre")).otherwise(
        F.col("low")
    )
    return neighbourhoods.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(1), "low", F.lit(0)).alias("node", "is_high")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("n_lesser"), F.count("*").alias("n")
    )
    return degrees.filter("n_lesser > 0 AND n > 1").isEmpty()


@dataclass(frozen=True)
class Communities:
    """The ``community`` of each node on both sides of a bipartite graph, and the final modularity.

    Each node also has a ``loyalty``: the fraction of its edge weight within its own community.
    """

    left: DataFrame
    right: DataFrame
    modularity: float


def detect_bipartite_communities(
    edges: DataFrame, left_col: str, right_col: str, max_iterations: int = 1_000
) -> Communities:
    """Detect communities in a bipartite graph with integer edge ``weight`` by label propagation.

    The two sides are updated alternately. Each node joins the neighbouring community whose edge
    weight to it most exceeds the expected weight, which stops hubs from merging everything into one
    community (Barber and Clark, 2009). Nodes on the same side are not adjacent, so they can all be
    updated at once without oscillating. Each community is labelled with a right-side node, and the
    result does not depend on row order or partitioning.

    Iteration stops when no label changes. Convergence is guaranteed because every update increases
    modularity or, on an exact tie, lowers a label. Raises ``RuntimeError`` if it takes more than
    ``max_iterations``.

    Edges and labels compress so well that Spark would underestimate their size and collect them on
    the driver for a broadcast in every iteration, so all joins are forced to shuffle. To keep the
    shuffles cheap, node keys are replaced with order-preserving integer ids until the end.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        left_nodes, right_nodes = (
            _assign_node_ids(edges, key_col) for key_col in (left_col, right_col)
        )
        graph = _join_lookup(
            edges, left_nodes.toDF("left_node", left_col, "left_degree"), left_col
        )
        graph = _join_lookup(
            graph, right_nodes.toDF("right_node", right_col, "right_degree"), right_col
        )
        graph = scratch.store(graph.drop(left_col, right_col))
        edges_to_left = scratch.store(_orient_edges(graph, "right", "left"))
        edges_to_right = scratch.store(_orient_edges(graph, "left", "right"))
        total_weight = edges.agg(F.sum("weight")).first()[0] or 1

        right_labels = right_nodes.withColumn("community", F.col("node"))
        for _ in range(max_iterations):
            left_labels = scratch.store(
                _select_best_communities(edges_to_left, right_labels, total_weight)
            )
            previous_labels, right_labels = right_labels, scratch.store(
                _select_best_communities(edges_to_right, left_labels, total_weight)
            )
            if right_labels.join(
                previous_labels.hint("merge"), ["node", "community"], "left_anti"
            ).isEmpty():
                community_names = right_nodes.select("node", right_col).toDF(
                    "label", "community"
                )
                return Communities(
                    materialize(
                        _restore_node_keys(
                            left_labels, left_nodes, left_col, community_names
                        )
                    ),
                    materialize(
                        _restore_node_keys(
                            right_labels, right_nodes, right_col, community_names
                        )
                    ),
                    (right_labels.agg(F.sum("excess")).first()[0] or 0.0)
                    / total_weight,
                )
    raise RuntimeError(
        f"the communities still change after {max_iterations} iterations"
    )


def _join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    return join_skewed(df, lookup_df.hint("merge"), key)


def _assign_node_ids(edges: DataFrame, key_col: str) -> DataFrame:
    return with_ordered_identity(
        edges.groupBy(key_col).agg(F.sum("weight").alias("degree")), "node"
    )


def _orient_edges(graph: DataFrame, source_side: str, target_side: str) -> DataFrame:
    """Direct the edges towards ``target_side``, sorted by source for better shuffle compression."""
    edges = graph.select(
        f"{source_side}_node", f"{target_side}_node", f"{target_side}_degree", "weight"
    )
    return edges.toDF("source", "node", "degree", "weight").sortWithinPartitions(
        "source", "node"
    )


def _restore_node_keys(
    labels: DataFrame, nodes: DataFrame, key_col: str, community_names: DataFrame
) -> DataFrame:
    named_labels = _join_lookup(
        labels.withColumnRenamed("community", "label"), community_names, "label"
    )
    return _join_lookup(named_labels, nodes.select("node", key_col), "node").select(
        key_col, "community", "loyalty"
    )


def _select_best_communities(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Assign each target node the neighbouring community with the highest modularity gain."""
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    source_labels = labels.select(F.col("node").alias("source"), "community")
    # Scale by the total weight to compare expected and observed weights as integers, so ties are exact.
    expected_weight = F.col("degree").cast(INTEGRAL_DECIMAL_TYPE) * F.col(
        "volume"
    ).cast(INTEGRAL_DECIMAL_TYPE)
    deficit = expected_weight - F.col("tie").cast(INTEGRAL_DECIMAL_TYPE) * F.lit(
        total_weight
    ).cast(INTEGRAL_DECIMAL_TYPE)
    candidate = F.struct(deficit.alias("deficit"), "community", "tie")
    return (
        _join_lookup(edges, _join_lookup(source_labels, volumes, "community"), "source")
        .groupBy("node", "degree", "community", "volume")
        .agg(F.sum("weight").alias("tie"))
        .groupBy("node", "degree")
        .agg(F.min(candidate).alias("best"))
        .select(
            "node",
            "degree",
            "best.community",
            (F.col("best.tie") / F.col("degree")).alias("loyalty"),
            (-F.col("best.deficit").cast("double") / total_weight).alias("excess"),
        )
    )
