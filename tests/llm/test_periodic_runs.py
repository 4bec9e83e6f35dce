from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmart.llm.maximal_pairs import build_suffix_array
from playmart.llm.periodic_runs import collapse_runs, find_runs
from playmart.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    remove_repeated_runs,
    find_runs_brute_force,
    collect_sorted_rows,
    split_words,
)

NESTED_REPEAT_TEXTS = st.recursive(
    st.text("abc", max_size=3),
    lambda inner: st.builds(
        lambda unit, repeats, suffix: unit * repeats + suffix,
        inner,
        st.integers(1, 6),
        inner,
    ),
    max_leaves=8,
)


def detect_runs(text: str, min_words: int = 6, min_repeats: int = 4) -> list[tuple]:
    return list(zip(*find_runs(Words(pa.array([text])), min_words, min_repeats)))


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(max_examples=600, deadline=None)
@given(st.lists(NESTED_REPEAT_TEXTS, max_size=4), st.integers(1, 9), st.integers(2, 5))
def test_runs_match_brute_force(parts, min_words, min_repeats):
    words = list("".join(parts))
    actual = detect_runs(" ".join(words), min_words, min_repeats)
    assert actual == find_runs_brute_force(words, min_words, min_repeats)


def test_fibonacci_word_runs_match_brute_force():
    previous, word = "b", "a"
    while len(word) < 900:
        previous, word = word, word + previous
    assert detect_runs(" ".join(word), 2, 2) == find_runs_brute_force(list(word), 2, 2)


def test_handles_long_texts_with_one_or_many_runs():
    assert detect_runs("intro " + "la " * 200_000) == [(1, 200_000, 1)]
    table_text = " ".join(f"row{n} 0 0 0 0 0 0" for n in range(20_000))
    assert detect_runs(f"{table_text} {table_text}") == [
        (7 * n + 1, 6, 1) for n in range(40_000)
    ]


def test_collapses_each_document_independently(spark):
    rng = random.Random(0)
    texts = [
        "a  b\nc c c\tc c c.\nc c\nc c c c\n d ",
        "go " * 5,
        "go " * 5,
        *EDGE_CASE_TEXTS,
    ]
    for _ in range(60):
        segments = (
            rng.choices("aé漢", k=rng.randint(1, 3)) * rng.randint(1, 7)
            for _ in range(4)
        )
        texts += [" ".join(word for segment in segments for word in segment)] * 2
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(("runs", "collapsed"), F.lit(1))
    )
    rows = collect_sorted_rows(collapse_runs(docs_df))
    assert rows[0]["collapsed"] == "a  b\nc c c\tc c c.\nc\n d "
    for row, text in zip(rows, texts, strict=True):
        words = split_words(text)
        runs = find_runs_brute_force(split_words(text))
        expected_words = remove_repeated_runs(words, runs)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert (
            split_words(row["collapsed"]) == expected_words and row["node"] == "extra"
        )
        assert runs or row["collapsed"] == (text or "")


def test_handles_empty_input_null_ids_and_invalid_min_repeats(spark):
    assert not collapse_runs(documents(spark, [])).collect()
    collapsed_df = collapse_runs(documents(spark, ["a " * 6] * 2, [None] * 2))
    assert [row.collapsed for row in collapsed_df.collect()] == ["a "] * 2
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(documents(spark, []), min_repeats=1)
