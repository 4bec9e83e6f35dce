from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs
from playmart.llm.byte_cnn import STRIDE, FILTER_WIDTHS, WINDOW_BYTES, ByteCNN
from playmart.llm.language import LanguageModel, train_language_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted_rows
from tests.support import data_dir, frame


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCNN(
        *(w.astype(float) for w in vars(ByteCNN.random(3, 2, rng)).values())
    )
    windows = rng.integers(256, size=(5, WINDOW_BYTES))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for weight, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        idx = np.unravel_index(np.abs(gradient).argmax(), weight.shape)
        base_loss = compute_loss()
        weight[idx] += 1e-3
        assert abs((compute_loss() - base_loss) / 1e-3 - gradient[idx]) < 0.02 * abs(
            gradient[idx]
        )


def test_forward_pass_matches_naive_implementation():
    rng = np.random.default_rng(0)
    network = ByteCNN.random(3, 2, rng)
    window = rng.integers(256, size=WINDOW_BYTES)
    max_pooled = []
    for weights in network.filters.T:
        ngrams = (window[start : start + max(FILTER_WIDTHS)] for start in range(STRIDE))
        max_pooled.append(
            max(0, *(network.embedding[ngram].ravel() @ weights for ngram in ngrams))
        )
    exp_logits = np.exp(np.array(max_pooled) @ network.output)
    assert np.allclose(
        network.probabilities(window[None]), exp_logits / exp_logits.sum(), atol=1e-5
    )


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    labelled_df = jobs.read_table(spark, input_dir, "documents")
    held_out_df = (
        jobs.document_languages(spark, input_dir)
        .join(labelled_df, "doc_id")
        .filter("held_out")
    )
    accuracy, n = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "count(*)"
    ).first()
    assert accuracy >= 0.96 and 200 < n < 300


def test_prediction_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    texts = ["aba abba baab " * 9, "xyz zyx yzzy " * 9, "unlabelled", None]
    model = train_language_model(
        frame(spark, text=texts, lang=["ab", "xy", None, "zz"]), steps=80
    )
    assert model.languages == ("ab", "xy")
    test_texts = ["abba " * 400 + "zyx " * 2000, "ABBA", "12 34 !?", *EDGE_CASE_TEXTS]
    predictions = collect_sorted_rows(model.identify(documents(spark, test_texts)))
    assert [row["lang_pred"] for row in predictions[:6]] == [
        "xy",
        "ab",
        "und",
        "und",
        "und",
        "und",
    ]
    for row in predictions:
        assert 0 <= row["score"] <= 1 and (row["score"] == 0) == (
            row["lang_pred"] == "und"
        )


@pytest.mark.parametrize("filler", ["'aba 0'", "string(id)"])
def test_duplicates_and_texts_without_letters_do_not_affect_sampling(spark, filler):
    texts = [f"{word} {n}" for word in ("aba", "xyz") for n in range(50)]
    clean_df = frame(spark, text=texts, lang=["ab"] * 50 + ["xy"] * 50)
    noisy_df = clean_df.union(spark.range(100_000).selectExpr(filler, "'ab'"))
    expected = train_language_model(clean_df, max_per_language=20, steps=5)
    actual = train_language_model(noisy_df, max_per_language=20, steps=5)
    assert actual.languages == ("ab", "xy")
    np.testing.assert_equal(vars(actual.network), vars(expected.network))


def test_training_samples_all_sections_of_long_text(spark):
    vocabularies = {
        "ab": ["aba ", "cdc ", "efe ", "ghg "],
        "xy": ["xyx ", "uvu ", "sts ", "qrq "],
    }
    texts = ["".join(word * 5000 for word in words) for words in vocabularies.values()]
    model = train_language_model(
        frame(spark, text=texts, lang=list(vocabularies)), steps=120
    )
    test_texts = [word * 30 for words in vocabularies.values() for word in words]
    predictions = collect_sorted_rows(model.identify(documents(spark, test_texts)))
    assert [row["lang_pred"] for row in predictions] == ["ab"] * 4 + ["xy"] * 4
    assert min(row["score"] for row in predictions) > 0.9


def test_ties_are_broken_alphabetically(spark):
    weights = vars(ByteCNN.random(2, 2, np.random.default_rng(0))).values()
    uniform_model = LanguageModel(("ab", "xy"), ByteCNN(*map(np.zeros_like, weights)))
    row = uniform_model.identify(documents(spark, ["words"])).first()
    assert (row.lang_pred, row.score) == ("ab", 0.5)


def test_empty_training_set(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("en"))
    model = train_language_model(empty_df)
    assert model.identify(documents(spark, ["words"])).first().lang_pred == "und"
    assert model.identify(empty_df).count() == 0
