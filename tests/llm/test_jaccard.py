from __future__ import annotations

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import jobs
from playmart.llm.components import link_components
from playmart.llm.count_rtree import CountForest
from playmart.llm.jaccard import (
    drop_similar_documents,
    join_similar_documents,
    find_similar_documents,
)
from playmart.llm.shingles import Shingling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    reference_connected_components,
    collect_sorted_rows,
    split_words,
)
from tests.support import assert_matches_sql, to_multiset, data_dir, frame

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingles(text, n):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs_brute_force(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def families(seed, word_counts, n_variants):
    """Generate near-duplicates by cumulative random edits, so many pairs lie near any threshold."""
    rng, texts = random.Random(seed), []
    for n_words in word_counts:
        variants = [generate_random_words(rng, n_words)]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + n_words // 40)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = generate_random_words(
                    rng, rng.randrange(3)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", ["3/10", "1/2", "4/5", "9/10", "1"])
def test_similar_sets_always_share_a_blocking_key(threshold):
    threshold, texts = Fraction(threshold), families(
        1, [*range(1, 60, 3), 90, 190, 380], 14
    )
    blocking_keys = [
        set(keys)
        for keys in Shingling(1, threshold).sketch(pa.array(texts))[3].to_pylist()
    ]
    links = find_similar_pairs_brute_force(
        [build_shingles(text, 1) for text in texts], threshold
    )
    assert links and all(blocking_keys[a] & blocking_keys[b] for a, b in links)


def test_count_forest_join_returns_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(0)
    counts = rng.poisson(
        rng.uniform(1, 30, (30, 6))[rng.integers(30, size=400)]
    ).astype(np.uint8)
    counts = counts[np.argsort(counts.sum(axis=1))]
    sizes = counts.sum(axis=1, dtype=np.int64)
    labels = rng.integers(50, size=400)
    forest = CountForest(np.zeros(400, int), counts, sizes, labels)
    pairs = [
        p
        for a, b, _ in forest.join(np.array([0]), np.array([0]), 0.8)
        for p in zip(a, b)
    ]
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    expected_mask = (5 * overlap >= 4 * (sizes[:, None] + sizes - overlap)) & (
        labels[:, None] != labels
    )
    assert pairs and sorted(pairs) == list(zip(*np.nonzero(np.triu(expected_mask))))


@pytest.mark.parametrize(
    ("n", "threshold", "tile_size"), [(3, "0.9", 256), (5, "0.8", 4)]
)
def test_components_match_brute_force(spark, n, threshold, tile_size):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\nB", "É", "é"]
    texts += families(n, [2, 12, 45, 130, 400], 50)
    # Long enough for the counts to saturate.
    long_doc_words = generate_random_words(random.Random(0), 80_000, 10**9)
    texts += [" ".join(long_doc_words), " ".join(long_doc_words[3000:])]
    shingle_sets = [build_shingles(text, n) for text in texts]
    expected = reference_connected_components(
        len(texts), find_similar_pairs_brute_force(shingle_sets, Fraction(threshold))
    )
    result_df = find_similar_documents(
        documents(spark, texts), n, float(threshold), tile_size=tile_size
    )
    assert to_multiset(result_df) == dict.fromkeys(
        zip(range(len(texts)), map(len, shingle_sets), expected), 1
    )


@pytest.mark.parametrize("tile_size", [256, 4])
def test_join_returns_links_between_representatives_and_counts_all_links(
    spark, tile_size
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *families(7, [2, 45, 130, 400], 30)]
    shingle_sets = [build_shingles(text, 5) for text in texts]
    links = find_similar_pairs_brute_force(shingle_sets, Fraction(4, 5))
    representatives = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    degrees = Counter(node for link in links for node in link)
    joined = join_similar_documents(documents(spark, texts), tile_size=tile_size)
    assert to_multiset(joined.members) == Counter(
        (n, len(shingles), representatives[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    )
    assert to_multiset(joined.links) == Counter(
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in links
        if (a, b) == (representatives[a], representatives[b])
    )


def test_join_counts_rows_with_null_and_duplicate_ids(spark):
    nine_words = " ".join("abcdefghi")
    ten_words = " ".join("abcdefghij")
    joined = join_similar_documents(
        documents(
            spark, [ten_words, nine_words, nine_words, "", ""], [None, 7, 7, 3, 3]
        ),
        1,
        0.9,
    )
    assert to_multiset(joined.members) == {
        (None, 10, None, 2): 1,
        (7, 9, 7, 2): 2,
        (3, 0, 3, 0): 2,
    }
    assert to_multiset(joined.links) == {(7, None, 0.9): 1}


def test_threshold_is_inclusive_and_ids_may_be_null_or_duplicated(spark):
    nine_words = " ".join("abcdefghi")
    ten_words = " ".join("abcdefghij")
    docs = documents(
        spark,
        [ten_words, nine_words, nine_words, nine_words[2:] + " z", "q", None],
        [None, 7, 7, 7, None, 3],
    )
    assert to_multiset(find_similar_documents(docs, 1, 0.9)) == {
        (None, 10, 7): 1,
        (7, 9, 7): 3,
        (None, 1, None): 1,
        (3, 0, 3): 1,
    }
    deduped_df = drop_similar_documents(docs, 1, 0.9)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df, "text") == {
        (nine_words,): 1,
        (nine_words[2:] + " z",): 1,
        ("q",): 1,
        (None,): 1,
    }


def test_merges_components_across_slices(spark):
    links = frame(spark, a=list(range(60)), b=list(range(1, 61)))
    rows = collect_sorted_rows(link_components(links, links_per_slice=16), "node")
    assert rows == [{"node": node, "component": 0} for node in range(1, 61)]


def test_empty_input(spark):
    assert find_similar_documents(documents(spark, [])).count() == 0
    assert [df.count() for df in join_similar_documents(documents(spark, []))] == [0, 0]


def test_job_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    job = jobs.similar_document_groups
    assert_matches_sql(job(spark, input_dir).toArrow(), job, input_dir)
