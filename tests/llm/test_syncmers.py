from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from playmart.llm.syncmers import (
    CHARACTER_PATTERN,
    find_aligned_passages,
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    collect_sorted_rows,
)
from tests.support import to_multiset, frame, physical_plan


@pytest.mark.parametrize(("k", "s"), [(6, 1), (7, 3)])
def test_anchors_are_k_mers_with_min_s_mer_at_either_end(spark, k, s):
    words = generate_random_words(random.Random(k), 300, vocabulary=12)
    s_mers_df = frame(
        spark, n=range(301 - s), words=[words[i : i + s] for i in range(301 - s)]
    )
    word_hashes = F.transform("words", lambda word: F.xxhash64(word))
    s_mers = (
        s_mers_df.orderBy("n")
        .select(word_hashes[0] if s == 1 else F.xxhash64(word_hashes))
        .collect()
    )
    k_mers = [s_mers[i : i + k - s + 1] for i in range(301 - k)]
    expected = [
        i for i, k_mer in enumerate(k_mers) if min(k_mer) in (k_mer[0], k_mer[-1])
    ]
    anchors = (
        documents(spark, [" ".join(words)]).select(fingerprint("text", k, s)).first()[0]
    )
    interior_anchors = [anchor for anchor in anchors if 0 <= anchor.position <= 300 - k]
    assert [anchor.position for anchor in interior_anchors] == expected
    assert max(b - a for a, b in zip(expected, expected[1:])) <= k - s
    assert len({a.hash for a in interior_anchors}) == len(
        {tuple(words[i : i + k]) for i in expected}
    )


def test_locates_passage_regardless_of_context(spark):
    rng = random.Random(0)
    passage = generate_random_words(rng, 60)
    texts = [
        generate_random_words(rng, offset) + passage + generate_random_words(rng, 9)
        for offset in (0, 17, 400)
    ]
    corpus_df = documents(
        spark, [*map(" ".join, texts), " ".join(generate_random_words(rng, 500))]
    )
    query_df = documents(spark, [" ".join(passage)])
    matches_df = find_aligned_passages(
        *(df.select("doc_id", fingerprint("text")) for df in (query_df, corpus_df))
    )
    assert to_multiset(matches_df, "doc_id", "shift") == {
        (0, 0): 1,
        (1, 17): 1,
        (2, 400): 1,
    }


def test_passage_repeated_in_query_matches_at_both_offsets(spark):
    rng = random.Random(1)
    passage = generate_random_words(rng, 60)
    query_df = documents(
        spark, [" ".join(passage + generate_random_words(rng, 40) + passage)]
    )
    corpus_df = documents(
        spark, [" ".join(generate_random_words(rng, 7) + passage + ["end"])]
    )
    matches_df = find_aligned_passages(
        *(df.select("doc_id", fingerprint("text")) for df in (query_df, corpus_df))
    )
    assert to_multiset(matches_df, "shift") == {(7,): 1, (-93,): 1}


def test_repetitive_text_alignment_matches_brute_force(spark):
    rng = random.Random(2)
    phrase = "a b c d e f g h "
    texts = [
        None,
        "x",
        "a " * 40,
        "a b " * 25,
        phrase * 9,
        (phrase + "i ") * 12,
        phrase * 2,
    ]
    texts += [" ".join(generate_random_words(rng, 150, vocabulary=2)) for _ in range(3)]
    rows = documents(spark, texts).select("doc_id", fingerprint("text")).collect()
    positions_by_alignment = defaultdict(list)
    for (query_id, query_anchors), (doc_id, doc_anchors) in product(rows, rows):
        for (query_hash, query_pos), (doc_hash, doc_pos) in product(
            query_anchors, doc_anchors
        ):
            if query_hash == doc_hash:
                positions_by_alignment[query_id, doc_id, doc_pos - query_pos].append(
                    query_pos
                )
    expected = {
        (*key, len(positions), min(positions), max(positions)): 1
        for key, positions in positions_by_alignment.items()
    }
    fingerprints_df = documents(spark, texts).select("doc_id", fingerprint("text"))
    matches_df = find_aligned_passages(fingerprints_df, fingerprints_df, min_anchors=1)
    assert (
        to_multiset(
            matches_df, "query_id", "doc_id", "shift", "n_anchors", "first", "last"
        )
        == expected
    )


def test_long_periodic_text_aligns_at_every_shift(spark):
    fingerprints_df = documents(spark, ["a " * 50_000]).select(
        "doc_id", fingerprint("text")
    )
    assert (
        find_aligned_passages(fingerprints_df, fingerprints_df, min_anchors=1).count()
        == 2 * (50_000 - 6) + 1
    )


def test_fingerprint_and_similarity_handle_edge_cases_without_python_udfs(spark):
    texts = [*EDGE_CASE_TEXTS, "漢字かな" * 30]
    text_fingerprint = fingerprint("text")
    unrelated_fingerprint = fingerprint(F.lit("something unrelated"))
    result_df = documents(spark, texts).select(
        "doc_id",
        format_fingerprint(text_fingerprint).alias("shown"),
        fingerprint_similarity(text_fingerprint, text_fingerprint).alias("same"),
        fingerprint_similarity(text_fingerprint, unrelated_fingerprint).alias("other"),
        F.size(fingerprint("text", 12, 4, CHARACTER_PATTERN)).alias("n_by_character"),
    )
    rows = collect_sorted_rows(result_df)
    assert [bool(row["shown"]) for row in rows] == [False] * 3 + [True] * 6
    assert [bool(row["n_by_character"]) for row in rows] == [False] * 2 + [True] * 7
    assert {(row["same"], row["other"]) for row in rows} == {(1.0, 0.0)}
    assert "Python" not in physical_plan(result_df)
    assert documents(spark, []).select(text_fingerprint).count() == 0
