"""A quality filter that learns to rank documents from preference pairs (Bradley and Terry, 1952).

A document's raw score is a weighted sum of its features. The probability that one document is
preferred to another is the sigmoid of the difference in their raw scores. A ranking does not define
a pass threshold, so the cutoff is a quantile of the raw scores across the whole corpus.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.arrays import to_binary_array, unpack_binary_array
from playmart.llm.batches import with_arrow_columns, sanitize_text
from playmart.llm.sampling import uniform_hash, is_sample_candidate
from playmart.llm.text_features import extract_text_features
from playmart.operators.joins import join_skewed
from playmart.scratch import ScratchSpace

log = logging.getLogger(__name__)

PASS_SCORE = 0.3
RIDGE_PENALTY = 1e-3
NEWTON_STEPS = 25
MAX_RAW_SCORE = 100
BINS_PER_UNIT = 100


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, the raw score cutoff (``cut``) and its ``quantile`` in the corpus."""

    weights: np.ndarray | None = None
    offset: float = 0.0
    cut: float = -1.0
    quantile: float = 0.0

    def merits(self, features: np.ndarray) -> np.ndarray:
        """Return the raw score (Bradley-Terry log-strength) of each feature row."""
        if self.weights is None:
            return np.zeros(len(features))
        return np.clip(
            (features * self.weights).sum(axis=1) + self.offset,
            -MAX_RAW_SCORE,
            MAX_RAW_SCORE,
        )

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``, which is 1 if ``score >= PASS_SCORE``, else 0.

        The score is the sigmoid of the raw score, shifted so that the cutoff maps to
        ``PASS_SCORE``. It depends only on the text. Null texts are scored as empty strings.
        """
        shift = math.log(PASS_SCORE / (1 - PASS_SCORE)) - self.cut

        def score_slice(texts):
            return [_sigmoid(self.merits(extract_text_features(texts)) + shift)]

        scored_df = with_arrow_columns(
            docs, score_slice, "score double", sanitize_text(text_col)
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= PASS_SCORE).cast("int")
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_class: int = 10_000,
    n_pairs: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    seed: int = 0,
) -> QualityModel:
    """Train a model that ranks documents labeled 1 above those labeled 0, and select its cutoff.

    The weights are fitted on ``n_pairs`` pairs drawn from a hash-based sample of at most
    ``max_per_class`` examples per label. The cutoff is computed over all of ``docs``: it rejects
    the lowest-scoring ``reject_share`` of them or, by default, the quantile that best fits all
    labeled examples. Documents with equal raw scores fall on the same side of the cutoff.

    Examples with the same text and label are deduplicated, so duplicates affect neither the weights
    nor the default cutoff. Null labels and IDs are ignored. Multiple labels for a document are
    resolved by majority vote, with ties going to 1. If either class is missing, a warning is logged
    and every document passes. Raises ``ValueError`` if a class exists but its sample is empty.
    """
    majority_labels_df = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg((F.avg(F.col(label_col).cast("double")) >= 0.5).alias("good"))
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    features_df = with_arrow_columns(
        texts, _extract_packed_features, "features binary", "text"
    ).drop("text")
    with ScratchSpace(docs.sparkSession) as scratch:
        corpus = scratch.store(
            join_skewed(features_df, majority_labels_df, "id", "left")
        )
        examples = scratch.store(corpus.select("features", "good").dropna().distinct())
        class_counts = dict(examples.groupBy("good").count().collect())
        if len(class_counts) < 2:
            log.warning(
                "the documents do not have both quality labels, so all of them pass"
            )
            return QualityModel()
        positives, negatives = (
            _sample_features(examples, label, class_counts[label], max_per_class, seed)
            for label in (True, False)
        )
        rng = np.random.default_rng(seed)
        chosen, rejected = (
            sample[rng.integers(len(sample), size=n_pairs)]
            for sample in (positives, negatives)
        )
        scale = np.vstack((positives, negatives)).std(axis=0, dtype=np.float64) + 0.05
        weights = fit_bradley_terry((chosen - rejected) / scale) / scale
        ranker = QualityModel(
            weights,
            -float((positives.mean(axis=0) + negatives.mean(axis=0)) @ weights) / 2,
        )
        return QualityModel(
            weights,
            ranker.offset,
            *_compute_cutoff(corpus, examples, ranker, reject_share),
        )


def fit_bradley_terry(
    feature_diffs: np.ndarray, ridge: float = RIDGE_PENALTY
) -> np.ndarray:
    """Fit weights minimizing ridge-penalized logistic loss on chosen-minus-rejected features."""
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(NEWTON_STEPS):
        error_prob = _sigmoid(-feature_diffs @ weights)
        gradient = ridge * weights - feature_diffs.T @ error_prob / len(error_prob)
        hessian = (
            (feature_diffs.T * (error_prob * (1 - error_prob)))
            @ feature_diffs
            / len(error_prob)
        )
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _compute_cutoff(
    corpus: DataFrame,
    examples: DataFrame,
    ranker: QualityModel,
    reject_share: float | None,
) -> tuple[float, float]:
    """Return the raw score cutoff and its quantile, using a bounded histogram of all documents."""

    def bin_raw_scores(packed):
        raw_scores = ranker.merits(_unpack_matrix(packed))
        return [np.floor(raw_scores * BINS_PER_UNIT).astype(np.int64)]

    combined_df = corpus.select("features").unionByName(
        examples, allowMissingColumns=True
    )
    histogram = (
        with_arrow_columns(combined_df, bin_raw_scores, "bin long", "features")
        .groupBy("bin")
        .agg(
            F.count_if(F.isnull("good")), F.count_if("good"), F.count_if(~F.col("good"))
        )
        .collect()
    )
    bins, *counts = np.array(sorted(histogram)).T
    cum_docs, cum_positives, cum_negatives = (
        np.append(0, np.cumsum(count)) for count in counts
    )
    cutoffs = (
        np.concatenate((bins[:1], (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 1))
        / BINS_PER_UNIT
    )
    if reject_share is None:
        loss = (1 - PASS_SCORE) * cum_positives + PASS_SCORE * (
            cum_negatives[-1] - cum_negatives
        )
    else:
        loss = np.abs(cum_docs / cum_docs[-1] - reject_share)
    minima = np.flatnonzero(loss <= loss.min() + 1e-9)
    best_idx = minima[
        np.abs(
            cutoffs[minima] - (cutoffs[minima[0]] + cutoffs[minima[-1]]) / 2
        ).argmin()
    ]
    return float(cutoffs[best_idx]), float(cum_docs[best_idx] / cum_docs[-1])


def _sample_features(
    examples: DataFrame, label: bool, n_rows: int, sample_size: int, seed: int
) -> np.ndarray:
    class_df = examples.filter(F.col("good") == label).select("features")
    sample_key = uniform_hash(F.col("features"), seed)
    sample = (
        class_df.filter(is_sample_candidate(sample_key, sample_size, n_rows))
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        raise ValueError(
            f"none of the {n_rows} examples of label {label:d} was drawn for training"
        )
    return _unpack_matrix(sample["features"])


def _extract_packed_features(texts: pa.Array) -> list:
    features = extract_text_features(texts)
    return [to_binary_array(features, np.arange(len(features) + 1) * features.shape[1])]


def _unpack_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return unpack_binary_array(packed, np.float32).reshape(len(packed), -1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
