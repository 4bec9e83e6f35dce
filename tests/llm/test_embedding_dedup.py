from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart.llm import embedding_dedup, jobs
from playmart.llm.cross_polytope import (
    NO_COLLISION,
    CrossPolytopeHasher,
    first_collision,
    hadamard_transform,
    normalize_rows,
)
from playmart.llm.embedding_dedup import find_similar_vectors
from playmart.llm.sign_sketch import (
    compute_min_agreement,
    unpack_signs,
    compute_sketches,
)
from tests.llm.support import reference_connected_components, collect_sorted_rows
from tests.support import to_multiset

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    assert np.allclose(hadamard_transform(np.eye(16)), matrix)


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**8])
def test_hasher_meets_target_recall_across_dataset_sizes(n_vectors):
    hasher = CrossPolytopeHasher.for_recall(48, n_vectors, 0.93, 0.99, 3, seed=0)
    base, noise = np.random.default_rng(5).standard_normal((2, 1000, 48))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    near, far = (
        hasher.buckets(c * base + (1 - c * c) ** 0.5 * orthogonal) for c in (0.93, 0)
    )
    assert (first_collision(hasher.buckets(base), near) != NO_COLLISION).mean() >= 0.97
    assert (
        n_vectors == 100
        or (first_collision(hasher.buckets(base), far) != NO_COLLISION).mean() < 0.02
    )


def test_links_match_brute_force_with_skewed_buckets(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 24))[
        np.append(rng.integers(40, size=400), [0] * 200)
    ]
    vectors = (centres + 0.27 * rng.standard_normal(centres.shape)).astype(np.float32)
    vectors[-20:] = vectors[-21]
    labels = rng.integers(2, size=600)
    unit_vectors = normalize_rows(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    table = pa.table(
        {"vec_id": range(600), "embedding": list(vectors), "label": labels}
    )
    result_df = find_similar_vectors(
        spark.createDataFrame(table), recall=0.999999, group_col="label", tile_size=16
    )
    component_ids = reference_connected_components(600, zip(*np.nonzero(adjacency)))
    assert [
        tuple(row.values()) for row in collect_sorted_rows(result_df, "vec_id")
    ] == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]


def test_sketch_filter_keeps_similar_pairs_and_rejects_dissimilar_pairs():
    base, noise = np.random.default_rng(3).standard_normal((2, 20_000, 64))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    base_signs = unpack_signs(compute_sketches(base, 0))
    min_agreement = compute_min_agreement(np.arccos(0.93), 0.01)

    def pass_rate(cosine: float) -> float:
        other_signs = unpack_signs(
            compute_sketches(cosine * base + (1 - cosine**2) ** 0.5 * orthogonal, 0)
        )
        return ((base_signs * other_signs).sum(axis=1) >= min_agreement).mean()

    assert pass_rate(1) == 1 and pass_rate(0.93) >= 0.99 and pass_rate(0.5) < 0.001


def test_link_counts_match_brute_force_for_overlapping_dense_clusters(spark):
    """Three clusters are spaced 17 degrees apart, so adjacent clusters are only partially linked."""
    rng = np.random.default_rng(4)
    angles = np.radians(17) * rng.integers(3, size=(900, 1))
    x_axis, y_axis = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
    noise = rng.choice([0.01, 0.02, 0.05], (900, 1)) * rng.standard_normal((900, 32))
    vectors = np.cos(angles) * x_axis + np.sin(angles) * y_axis + noise
    vectors[:30] = vectors[30:60]
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & ~np.eye(
        900, dtype=bool
    )
    table = pa.table({"vec_id": range(900), "embedding": list(vectors)})
    result_df = find_similar_vectors(
        spark.createDataFrame(table), recall=0.999999, probes=1, tile_size=64
    )
    assert [
        row["n_links"] for row in collect_sorted_rows(result_df, "vec_id")
    ] == adjacency.sum(axis=1).tolist()


def test_dense_cluster_is_counted_without_pairwise_verification(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((21_000, 64))
    vectors[:20_000] = vectors[0] + 0.1 * rng.standard_normal((20_000, 64))
    table = pa.table({"vec_id": range(21_000), "embedding": list(vectors)})
    candidate_counts = []

    def verify_spy(candidates, *args, original=embedding_dedup._verified):
        candidate_counts.append(candidates.count())
        return original(candidates, *args)

    with mock.patch.object(embedding_dedup, "_verified", verify_spy):
        result_df = find_similar_vectors(spark.createDataFrame(table))
    singletons = {(0, n): 1 for n in range(20_000, 21_000)}
    assert to_multiset(result_df, "n_links", "component_id") == {
        (19_999, 0): 20_000,
        **singletons,
    }
    assert candidate_counts == [0]


def test_job_finds_synthetic_pairs_near_threshold(spark, tmp_path):
    base, noise = np.random.default_rng(1).standard_normal((2, 1000, 64))
    base = normalize_rows(base)
    cosines = np.linspace(0.92, 0.94, 1000)[:, None]
    orthogonal = normalize_rows(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack((base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal))
    table = pa.table(
        {"vec_id": range(2000), "embedding": list(vectors), "label": [1] * 2000}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    rows = collect_sorted_rows(
        jobs.similar_vector_groups(spark, str(tmp_path)), "vec_id"
    )
    actual = [row["n_links"] for row in rows]
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert all(actual <= expected) and sum(actual) >= 0.99 * expected.sum() > 0


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(23, [1.0, 2.0], 1), (23, [1.0, 2.0], 1), (None, [1e30, 2e30], 1)]
    vectors_df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    singletons = {(n, 0, n, True): 1 for n in (*range(12), 20, 21, 22)}
    assert to_multiset(find_similar_vectors(vectors_df, group_col="label")) == {
        **singletons,
        (23, 2, 23, True): 2,
        (None, 2, 23, False): 1,
    }


def test_empty_input(spark):
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
