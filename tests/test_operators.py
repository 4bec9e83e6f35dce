"""Test generic operators against brute-force results, using skewed keys and small blocks."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div
from playmart.operators import graphs, joins, keys, ordered, rows
from playmart.operators.itemsets import find_frequent_itemsets
from playmart.operators.set_similarity import find_similar_sets
from playmart.operators.tiles import generate_pairs_within_groups
from tests.support import to_multiset, frame, physical_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
TINY_PARTITIONS_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(20_000, numPartitions=8).select(
        key.alias("k"), F.col("id").alias("v")
    )


def make_pairs_df(spark, pairs, first_col: str, second_col: str):
    return frame(spark, **dict(zip((first_col, second_col), map(list, zip(*pairs)))))


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, skewed):
    lookup_df = (
        spark.range(500).groupBy(F.col("id").alias("k")).agg(F.max("id").alias("w"))
    )

    def get_plan(joined_df) -> str:
        return physical_plan(
            joined_df.groupBy("k").agg(F.max(F.col("v") + F.col("w"))), run=True
        )

    with settings(spark, TINY_PARTITIONS_CONF):
        assert "skew=true" not in get_plan(skewed.join(lookup_df, "k", "left"))
        assert "skew=true" in get_plan(
            joins.join_skewed(skewed, lookup_df, "k", "left")
        )


@pytest.mark.parametrize("split_bytes", [10**9, 20_000])
def test_skew_join_bounds_hot_key_rows_per_task_by_input_split(
    spark, tmp_path, split_bytes
):
    """A key's rows within one input split stay together, so split size bounds task size."""
    key_values = [0] * 30_000 + list(range(1, 10_001))
    table = pa.table(
        {"k": key_values, "v": np.random.default_rng(0).random(len(key_values))}
    )
    pq.write_table(table, tmp_path / "rows.parquet", row_group_size=1_000)
    lookup_df = spark.range(10_001).toDF("k")
    with settings(
        spark,
        {**TINY_PARTITIONS_CONF, "spark.sql.files.maxPartitionBytes": split_bytes},
    ):
        left_df = spark.read.parquet(str(tmp_path)).withColumn(
            "split", F.spark_partition_id()
        )
        joined_df = joins.join_skewed(left_df, lookup_df, "k").withColumn(
            "task", F.spark_partition_id()
        )
        hot_rows = [(row.split, row.task) for row in joined_df.collect() if row.k == 0]
    split_counts, task_counts = (
        Counter(partition_ids) for partition_ids in zip(*hot_rows)
    )
    assert len(hot_rows) == 30_000 and max(task_counts.values()) <= max(
        split_counts.values()
    )
    assert (len(task_counts) > 5) == (split_bytes < 10**9)


def test_tolerance_join_splits_hot_key(spark, skewed):
    left_df = skewed.withColumn("x", F.lit(1.0))
    right_df = (
        spark.range(500)
        .select(F.col("id").alias("j"), F.lit(1.5).alias("y"))
        .distinct()
    )
    with settings(spark, TINY_PARTITIONS_CONF):
        joined_df = joins.join_within_tolerance(
            left_df, right_df, {"k": "j"}, ("x", "y"), 2, "left"
        )
        assert "skew=true" in physical_plan(joined_df, run=True)


@pytest.mark.parametrize("tolerance", [0.5, 2, 10])
def test_tolerance_join_finds_all_matches_across_bins(spark, rng, tolerance):
    left, right = (
        [(rng.choice("ab"), rng.randint(-80, 80) / 4) for _ in range(80)]
        for _ in range(2)
    )
    joined_df = joins.join_within_tolerance(
        make_pairs_df(spark, left, "k", "x"),
        make_pairs_df(spark, right, "j", "y"),
        {"k": "j"},
        (
            "x",
            "y",
        ),
        tolerance,
    )
    assert to_multiset(joined_df) == Counter(
        (k, x, j, y)
        for k, x in left
        for j, y in right
        if k == j and abs(x - y) < tolerance
    )


def test_dimension_is_broadcast_only_below_size_limit(spark):
    fact_df = frame(spark, k=[1, 2])
    dim_df = frame(spark, k=[1], name=["x" * 100])
    with settings(spark, NO_BROADCAST_CONF):
        broadcast_df, shuffled_df = (
            joins.broadcast_join_if_small(fact_df, dim_df, "k", limit)
            for limit in (1000, 100)
        )
        assert "BroadcastHashJoin" in physical_plan(broadcast_df)
        assert "Broadcast" not in physical_plan(shuffled_df, run=True)
    assert (
        to_multiset(broadcast_df)
        == to_multiset(shuffled_df)
        == Counter([(1, "x" * 100), (2, None)])
    )


def test_top_n_applies_limit_before_shuffle(skewed):
    top_df = rows.top_n_per_group(skewed, ["k"], [F.desc("v")], 2)
    plan = physical_plan(top_df)
    assert plan.index("Exchange") < plan.index("Partial")
    assert to_multiset(top_df.filter("k = 0"), "v", "rank") == {
        (19_998, 1): 1,
        (19_996, 2): 1,
    }


def test_explode_by_count_spans_multiple_chunks(spark):
    n_copies = 2 * rows.REPEAT_CHUNK_SIZE + 1
    exploded_df = rows.explode_by_count(frame(spark, n=[0, 1, n_copies]), "n", "i")
    assert to_multiset(exploded_df) == Counter(
        [(1, 1), *((n_copies, i) for i in range(1, n_copies + 1))]
    )


def test_repeat_rows_distributes_copies_evenly_across_tasks(spark):
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repeated_df = rows.repeat_rows(
        frame(spark, k=["hot"], n=[3 * n_tasks * rows.REPEAT_CHUNK_SIZE]), "n"
    )
    task_counts = repeated_df.groupBy(F.spark_partition_id()).count().collect()
    assert [row["count"] for row in task_counts] == [
        3 * rows.REPEAT_CHUNK_SIZE
    ] * n_tasks


def test_lag_and_running_total_cross_block_boundaries(spark, rng):
    groups = {
        key: sorted(rng.sample(range(-60, 60), n))
        for key, n in [("hot", 70), (None, 9), ("one", 1)]
    }
    df = make_pairs_df(
        spark, [(k, v) for k, values in groups.items() for v in values], "k", "v"
    )
    block = int_div(F.col("v"), 7)

    lagged_df = ordered.with_lag(df, ["k"], block, ["v"], ["v"])
    assert to_multiset(lagged_df, "k", "v", "previous.v") == Counter(
        (k, v, prev)
        for k, values in groups.items()
        for v, prev in zip(values, [None, *values])
    )
    totals_df = ordered.with_running_total(df, ["k"], block, ["v"], F.col("v"), "total")
    assert to_multiset(totals_df) == Counter(
        (k, v, total)
        for k, values in groups.items()
        for v, total in zip(values, accumulate(values))
    )


@pytest.mark.parametrize("n_rows", [0, 500])
def test_range_partitioning_follows_cumulative_weight(spark, n_rows):
    df = spark.range(n_rows).select(
        "id", (1 + F.col("id") * F.col("id") % 977).alias("weight")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partitioned_df = ordered.range_partition_by_weight(
            df.repartition(3), ["id"], "weight", 7
        )
    weights = [1 + n * n % 977 for n in range(n_rows)]
    midpoints_x2 = (
        2 * total - weight for total, weight in zip(accumulate(weights), weights)
    )
    expected = [
        (n, 7 * mid_x2 // (2 * sum(weights))) for n, mid_x2 in enumerate(midpoints_x2)
    ]
    assert partitioned_df.select("id", F.spark_partition_id()).collect() == expected


def test_medians_are_exact(spark, rng):
    value_pool = [0, 1, 1, 2, -(10**7), 10**7, 3 * 10**9]
    groups = {
        size: [rng.choice(value_pool) for _ in range(size)] for size in range(1, 30)
    }
    df = make_pairs_df(
        spark,
        [(k, v) for k, values in groups.items() for v in [*values, None]],
        "k",
        "v",
    )
    medians = dict(ordered.exact_median(df, "k", "v").collect())
    assert medians == {k: statistics.median(values) for k, values in groups.items()}


def test_identity_values_are_gapless_regardless_of_partitioning(spark):
    df = spark.range(50).select((F.col("id") % 3).alias("v")).repartition(11, "v")
    expected = list(range(10, 10 + 50 * 5, 5))
    assert (
        sorted(row.id for row in keys.with_identity(df, "id", 10, 5).collect())
        == expected
    )
    ordered_df = keys.with_ordered_identity(df, "id", 10, 5)
    assert sorted(to_multiset(ordered_df)) == list(
        zip(expected, sorted(n % 3 for n in range(50)))
    )


def test_pairs_within_groups_are_generated_exactly_once(spark):
    sizes = {"large": 23, "small": 3, "single": 1}
    members = [(group, m) for group, size in sizes.items() for m in range(size)]
    df = make_pairs_df(spark, members, "g", "m").withColumn("size", F.lit(23))
    pairs_df = generate_pairs_within_groups(df, ["g"], "m", F.col("size"), slice_size=5)
    assert to_multiset(pairs_df, "g", "left.m", "right.m") == Counter(
        (group, *pair)
        for group, size in sizes.items()
        for pair in combinations(range(size), 2)
    )


@pytest.mark.parametrize("large_basket", [1, 4, 1000])
def test_frequent_itemsets_are_exact_for_any_large_basket_threshold(
    spark, rng, large_basket
):
    baskets = [
        rng.sample(range(14), rng.choice([1, 2, 3, 5, 12, 14])) for _ in range(30)
    ]
    df = make_pairs_df(
        spark, [(b, i) for b, items in enumerate(baskets) for i in items * 2], "b", "i"
    )
    itemsets = find_frequent_itemsets(df, F.col("b"), F.col("i"), 8, 3, large_basket)
    assert itemsets.n_baskets == len(baskets)
    for size in (1, 2, 3):
        counts = Counter(
            subset for items in baskets for subset in combinations(sorted(items), size)
        )
        assert to_multiset(itemsets.by_size[size]) == {
            (*subset, n): 1 for subset, n in counts.items() if n >= 8
        }


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    """The ten large baskets contain 2 billion pairs, too many to enumerate in a test."""
    row_id = F.col("id")
    item = (row_id % 20_000 + int_div(row_id, 40_000) * 20_000).alias("i")
    large_df = spark.range(200_000).select(
        (-1 - int_div(row_id, 20_000)).alias("b"), item
    )
    singleton_df = spark.range(100_000).select(row_id.alias("b"), row_id.alias("i"))
    extra_df = frame(spark, b=[-11, -11, -3, -3], i=[1, 2, 3, 4])
    itemsets = find_frequent_itemsets(
        large_df.union(singleton_df).union(extra_df), F.col("b"), F.col("i"), 3, 2
    )
    assert itemsets.by_size[1].count() == 100_000
    assert to_multiset(itemsets.by_size[2]) == {(1, 2, 3): 1, (3, 4, 3): 1}


def test_hundreds_of_large_baskets_are_counted_without_enumerating_pairs(spark):
    """Enumerating the pairs in these 200 baskets would produce ten billion rows."""
    large_df = spark.range(200 * 10_000).selectExpr(
        "id div 10000 AS b", "id % 1000000 AS i"
    )
    singleton_df = spark.range(1_000_000).selectExpr("1000 + id AS b", "id AS i")
    shared_df = spark.range(200 * 20).selectExpr("id div 20 AS b", "-1 - id % 20 AS i")
    df = (
        large_df.union(singleton_df)
        .union(shared_df)
        .union(frame(spark, b=[500, 500], i=[1, 2]))
    )
    pairs_df = find_frequent_itemsets(df, F.col("b"), F.col("i"), 3, 2).by_size[2]
    shared_pairs = {(a, b, 200): 1 for a, b in combinations(range(-20, 0), 2)}
    assert to_multiset(pairs_df) == {**shared_pairs, (1, 2, 3): 1}


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_similar_sets_match_brute_force_jaccard(spark, rng, threshold):
    token_pools = [rng.sample(range(1, 60), 20) for _ in range(4)]
    sets = {
        o: {0, *rng.sample(rng.choice(token_pools), rng.choice([1, 3, 4, 9, 14, 18]))}
        for o in range(70)
    }
    df = make_pairs_df(
        spark, [(o, t) for o, tokens in sets.items() for t in tokens], "o", "t"
    )
    expected = {
        (a, b, len(sets[a] & sets[b])): 1
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 4
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert expected
    assert (
        to_multiset(
            find_similar_sets(df, "o", ["t"], threshold, 4),
            "first",
            "second",
            "n_shared",
        )
        == expected
    )


def test_connected_components_handles_long_shuffled_chain(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + n) for n in range(50)),
        (2000, 2000),
    ]
    components = dict(
        graphs.connected_components(make_pairs_df(spark, edges, "a", "b")).collect()
    )
    assert components == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1001, 1051), 1000
    )


def test_pagerank_matches_power_iteration(spark, rng):
    weights = Counter((rng.randrange(8), rng.randrange(10)) for _ in range(40))
    adjacency = np.zeros((12, 12))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )

    sources, targets = map(list, zip(*weights))
    edges_df = frame(
        spark, source=sources, target=targets, weight=list(weights.values())
    )
    ranked_df = graphs.pagerank(
        frame(spark, node=list(range(12))), edges_df, iterations=7
    )
    assert [row.score for row in ranked_df.orderBy("node").collect()] == pytest.approx(
        scores, rel=1e-12
    )


def test_communities_are_recovered_despite_hub_node(spark, rng):
    edges = [
        (fan, fan % 4 * 100 + band)
        for fan in range(80)
        for band in rng.sample(range(10), 6)
    ]
    edges += [(fan, 999) for fan in range(80)]
    edges_df = make_pairs_df(spark, edges, "fan", "band").withColumn("weight", F.lit(1))
    communities = graphs.detect_bipartite_communities(edges_df, "fan", "band")
    true_labels = defaultdict(set)
    for row in communities.right.filter("band != 999").collect():
        true_labels[row.community].add(row.band // 100)
    assert (
        all(len(labels) == 1 for labels in true_labels.values())
        and len(true_labels) <= 6
    )
    assert communities.modularity > 0.5


def test_community_detection_iterates_until_convergence(spark):
    """On a chain with increasing edge weights, a label propagates one hop per iteration."""
    chain = [(n, n + step, 2 * n + step + 1) for n in range(30) for step in (0, 1)]
    edges_df = spark.createDataFrame(
        [*chain, (99, 99, 10**9)], "fan long, band long, weight long"
    )
    with pytest.raises(RuntimeError, match="still change"):
        graphs.detect_bipartite_communities(edges_df, "fan", "band", max_iterations=2)
    communities = graphs.detect_bipartite_communities(
        edges_df.filter("fan >= 15"), "fan", "band"
    )
    assert len(to_multiset(communities.right.filter("band < 99"), "community")) == 1


def make_clustered_vectors(spark, n_vectors):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 8))[rng.integers(20, size=n_vectors)]
    points += rng.normal(size=points.shape) / 2
    return points, frame(spark, id=list(range(n_vectors)), vector=points.tolist())
