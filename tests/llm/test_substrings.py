from __future__ import annotations

import random
from collections import Counter

import pytest

from playmart.llm import jobs
from playmart.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    collect_sorted_rows,
    split_words,
)
from tests.support import assert_matches_sql, data_dir


def dedupe_substrings_brute_force(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_positions]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_shift(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 35, 50])
def test_removes_duplicates_of_at_least_window_length_at_every_shift(spark, window):
    rng = random.Random(window)
    texts = [*EDGE_CASE_TEXTS, "la " * 200, "a b c " * 14]
    for shift in range(45):
        for length in (window - 1, window, window + 9):
            passage = generate_random_words(rng, length, 10**9)
            for prefix_length in (shift, rng.randrange(30)):
                prefix, suffix = (
                    generate_random_words(rng, n, 10**9)
                    for n in (prefix_length, rng.randrange(3))
                )
                texts.append(
                    rng.choice([" ", "\n", " \t"]).join(prefix + passage + suffix)
                )
    rows = collect_sorted_rows(
        remove_repeated_passages(documents(spark, texts), window)
    )
    for row, text, expected_words in zip(
        rows, texts, dedupe_substrings_brute_force(texts, window), strict=True
    ):
        assert split_words(row["kept"]) == expected_words
        assert (
            row["n_words"]
            == len(split_words(text))
            == row["n_removed"] + len(expected_words)
        )
        assert (
            sum(span["end"] - span["start"] for span in row["removed"])
            == row["n_removed"]
        )
        assert row["n_removed"] or row["kept"] == (text or "")
        assert row["document"] == row["_found"] == "extra"


def test_preserves_whitespace_around_removed_passage(spark):
    texts = ["Title\n\na b c\nend.\n", "a  b\tc"]
    rows = collect_sorted_rows(remove_repeated_passages(documents(spark, texts), 3))
    assert [row["kept"] for row in rows] == ["Title\n\nend.\n", ""]
    assert rows[0]["removed"] == [{"start": 1, "end": 4}]


def test_removes_passages_across_rows_with_duplicate_or_null_ids(spark):
    texts = ["a b c", "a b c", "d e f g", "x d e f", "p q r"]
    deduped_df = remove_repeated_passages(
        documents(spark, texts, [1, 1, None, None, 1]), 3
    )
    assert sorted(row.kept for row in deduped_df.collect()) == [
        "",
        "",
        "g",
        "p q r",
        "x ",
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_job_matches_sql(spark):
    input_dir = data_dir("sf0.01")
    job = jobs.passage_removals
    assert_matches_sql(job(spark, input_dir).toArrow(), job, input_dir)
