from __future__ import annotations

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from playmart.llm import hybrid_ranking, jobs
from playmart.llm.hybrid_ranking import ScoredPostings, top_k_documents
from playmart.llm.lexical_search import index_documents, open_index
from tests.llm.support import EDGE_CASE_TEXTS, documents, extract_terms
from tests.support import (
    assert_matches_sql,
    to_multiset,
    data_dir,
    physical_plan,
    settings,
)


def search_brute_force(docs: list[tuple], queries: list[tuple], k: int) -> Counter:
    term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def bm25_score(term: str, counts: Counter) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        length_norm = 75 + 25 * counts.total() * n_docs // n_terms
        return idf * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))

    results = Counter()
    for query_id, text in queries:
        scored = [
            (doc_id, sum(bm25_score(t, c) for t in extract_terms(text)))
            for doc_id, c in term_counts
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results.update(
            (query_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        )
    return results


@given(
    st.lists(
        st.dictionaries(st.integers(0, 30), st.integers(0, 6), min_size=1), max_size=7
    ),
    st.integers(1, 6),
    st.integers(0, 12),
    st.integers(1, 15),
)
def test_pruning_does_not_change_top_k(term_scores, k, short_length, min_score):
    totals = sum(map(Counter, term_scores), Counter())
    expected = sorted(
        ((score, doc) for doc, score in totals.items()), key=lambda h: (-h[0], h[1])
    )
    postings = [
        ScoredPostings(*map(np.array, zip(*sorted(scores.items()))))
        for scores in term_scores
    ]
    assert top_k_documents(postings, k, short_length) == expected[:k]
    assert top_k_documents(postings, k, short_length, min_score) == [
        h for h in expected[:k] if h[0] >= min_score
    ]


def test_long_posting_list_is_probed_only_for_candidate_documents():
    common_postings = ScoredPostings(np.arange(100_000), np.ones(100_000, np.int64))
    rare_postings = [
        ScoredPostings(np.array([n, 50_000 + n]), np.array([9, 10 + n]))
        for n in range(5)
    ]
    with mock.patch.object(
        hybrid_ranking, "bisect_left", wraps=hybrid_ranking.bisect_left
    ) as bisect_spy:
        assert top_k_documents([common_postings, *rare_postings], 2, 10) == [
            (15, 50_004),
            (14, 50_003),
        ]
    assert 0 < bisect_spy.call_count <= 10


@pytest.mark.parametrize(
    ("shard_bytes", "options"),
    [(1 << 20, {}), (6000, {"terms_per_block": 30, "broadcast_bytes": 0})],
)
def test_search_matches_brute_force_with_ties_and_edge_cases(
    spark, shard_bytes, options
):
    rng = random.Random(0)

    def generate_text(n_words: int) -> str:
        words = (
            f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(n_words)
        )
        return "".join(word + rng.choice(" ,_\n") for word in words)

    texts = (
        [generate_text(rng.randint(1, 60)) for _ in range(150)]
        + ["tied É copy"] * 9
        + EDGE_CASE_TEXTS
    )
    ids = rng.sample(range(-50, 500), len(texts))
    docs = [
        *zip(ids, texts),
        (None, "tied É copy"),
        (None, "x"),
        (-99, "copy"),
        (-99, "copy"),
    ]
    docs.append((2**62, generate_text(30_000) + "needle"))
    query_texts = [generate_text(8) for _ in range(15)] + [
        "TIED copy copy",
        "é",
        "needle",
        "unheard",
        *EDGE_CASE_TEXTS,
    ]
    queries = [
        *enumerate(query_texts),
        (None, "x w1"),
        (0, query_texts[0]),
        (0, "copy"),
    ]

    index = index_documents(
        documents(spark, *list(zip(*docs))[::-1]), shard_bytes=shard_bytes
    )
    queries_df = documents(spark, *list(zip(*queries))[::-1]).withColumnRenamed(
        "doc_id", "query"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = index.search(queries_df, k=5, id_col="query", **options)
        assert ("Broadcast" in physical_plan(result_df)) == (not options)
        assert to_multiset(result_df) == search_brute_force(docs, queries, 5)


def test_separate_indexes_rank_as_single_index_and_keep_ties_at_cutoff(spark, tmp_path):
    docs = [
        (n, f"tied w{n % 5}" if n % 4 else "w1 " * (n % 7) + "rare") for n in range(60)
    ]
    paths = [str(tmp_path / name) for name in ("monday [1]", "tuesday")]
    for path, batch in zip(paths, (docs[::2], docs[1::2])):
        ids, texts = zip(*batch)
        index_documents(documents(spark, texts, ids).coalesce(1), path=path)
    index = open_index(spark, *paths)
    query_texts = ["tied", "rare w1", "w3 tied"]
    assert (index.n_docs, index.n_shards) == (60, 2)
    queries_df = documents(spark, query_texts, [0, 1, 2]).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert to_multiset(index.search(queries_df, k=4)) == search_brute_force(
        docs, list(enumerate(query_texts)), 4
    )
    with pytest.raises(AnalysisException, match="already exists"):
        index_documents(documents(spark, ["other"]), path=paths[1])


@pytest.mark.parametrize(
    ("texts", "asked"), [([], ["a"]), ([None, "?!"], ["a"]), (["a"], [])]
)
def test_empty_index_or_queries_return_no_results(spark, texts, asked):
    queries_df = documents(spark, asked).withColumnRenamed("doc_id", "item_id")
    result_df = index_documents(documents(spark, texts)).search(queries_df)
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and not result_df.collect()
    )


def test_job_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    actual = jobs.benchmark_matches(spark, input_dir).toArrow()
    assert_matches_sql(actual, jobs.benchmark_matches, input_dir)
