from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm import jobs
from playmart.llm.quality import fit_bradley_terry, train_quality_model
from playmart.llm.text_features import (
    BYTE_CLASSES,
    LONG_WORD,
    SHORT_WORD,
    extract_text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    collect_sorted_rows,
)
from tests.support import to_multiset, data_dir, frame


def reference_features(text: bytes) -> list[float]:
    def count_byte_classes(data) -> list[int]:
        counts = [
            sum(chr(byte) in byte_class for byte in data) for byte_class in BYTE_CLASSES
        ]
        return [*counts, len(data) - sum(counts)]

    words = text.split()
    word_level_counts = [
        *count_byte_classes([word[-1] for word in words]),
        sum(len(word) <= SHORT_WORD for word in words),
        sum(len(word) >= LONG_WORD for word in words),
        sum(word == next_word for word, next_word in pairwise(words)),
        len(words) - len(set(words)),
        max(Counter(words).values(), default=1) - 1,
    ]
    ratios = [n / max(len(words), 1) for n in word_level_counts]
    ratios += [n / max(len(text), 1) for n in count_byte_classes(text)]
    mean_length = sum(map(len, words)) / max(len(words), 1)
    length_features = [
        math.log1p(len(words)),
        math.log1p(mean_length),
        1 / (1 + len(words)),
    ]
    return [*ratios, *map(math.sqrt, ratios), *length_features]


def test_features_match_reference_implementation():
    rng = random.Random(1)
    fragments = [
        "the",
        "the",
        "BUY!!",
        "a.",
        "(x)",
        "é",
        "9",
        "z" * 25,
        "|",
        "$",
        " ",
        " ",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(80)] + EDGE_CASE_TEXTS[
        1:
    ]
    expected = [reference_features(text.encode()) for text in texts]
    assert np.allclose(extract_text_features(pa.array(texts)), expected)


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-differences @ true_weights))
    fitted_weights = fit_bradley_terry(
        differences * np.where(first_wins, 1, -1)[:, None]
    )
    assert np.allclose(fitted_weights, true_weights, atol=0.06)


def test_bradley_terry_matches_gradient_descent():
    differences = np.random.default_rng(1).normal(0.3, size=(40, 2)).tolist()
    weights = [0.0, 0.0]
    for _ in range(500):
        residuals = [
            1 / (1 + math.exp(a * weights[0] + b * weights[1])) for a, b in differences
        ]
        gradients = [
            sum(r * row[i] for r, row in zip(residuals, differences)) / 40
            for i in range(2)
        ]
        weights = [
            weight + gradient - 0.1 * weight
            for weight, gradient in zip(weights, gradients)
        ]
    assert np.allclose(fit_bradley_terry(np.array(differences), ridge=0.1), weights)


@pytest.mark.parametrize("copied", [0, 200], ids=["good", "junk"])
def test_duplicate_texts_count_as_one_training_example(spark, tmp_path, copied):
    rng = random.Random(0)
    texts = [" ".join(generate_random_words(rng, 12)) for _ in range(200)]
    texts += [f"BUY{n}!! " * 9 for n in range(3)]
    duplicates_df = spark.range(1000, 601_000).select("id", F.lit(texts[copied]))
    docs_df = documents(spark, texts).select("doc_id", "text").union(duplicates_df)
    labels_df = docs_df.select("doc_id", F.expr("int(text NOT LIKE 'BUY%') AS quality"))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs_df, str(tmp_path))
    expected = {
        (text, 600_001 if n == copied else 1): 1 for n, text in enumerate(texts[:200])
    }
    assert to_multiset(filtered_df.groupBy("text").count()) == expected


def test_raises_when_class_has_no_sampled_examples(spark):
    labels_df = frame(spark, doc_id=[0, 1], quality=[0, 1])
    with pytest.raises(ValueError, match="none of the 1 examples"):
        train_quality_model(
            documents(spark, ["!!!", "some words"]), labels_df, max_per_class=0
        )


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.1")
    labels_df = jobs.read_table(spark, input_dir, "labels")
    scores_df = jobs.quality_scores(spark, input_dir).join(labels_df, "doc_id")
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy_by_label = dict(
        scores_df.filter("held_out").groupBy("quality").agg(accuracy).collect()
    )
    assert accuracy_by_label[1] >= 0.99 and accuracy_by_label[0] >= 0.93


def test_threshold_is_corpus_quantile_and_edge_cases_are_scored(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_random_words(rng, 200 - 2 * n) + ["buy!!"] * 2 * n)
        for n in range(100)
    ]
    labels_df = frame(
        spark, doc_id=[0, 1, 1, 1, 2, None, 98, 99], quality=[1, 1, 1, 0, None, 0, 0, 0]
    )
    model = train_quality_model(documents(spark, texts), labels_df, reject_share=0.25)
    rows = collect_sorted_rows(model.score(documents(spark, texts + EDGE_CASE_TEXTS)))
    rejected_ids = [row["doc_id"] for row in rows[:100] if not row["predicted"]]
    assert len(rejected_ids) == 25 == 100 * model.quantile and min(rejected_ids) >= 70
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows
    )
    assert rows[100]["score"] == rows[101]["score"]


def test_accepts_all_documents_when_a_class_is_missing(spark):
    labels_df = frame(spark, doc_id=[0], quality=[0])
    for texts in (["some words", None], []):
        docs_df = documents(spark, texts)
        scored_df = train_quality_model(docs_df, labels_df).score(docs_df)
        assert scored_df.filter("predicted = 1").count() == len(texts)
