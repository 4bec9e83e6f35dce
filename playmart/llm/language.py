"""Language identification with a byte-level CNN applied to every window of a text."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.arrays import (
    to_binary_array,
    mix64,
    sizes_to_offsets,
    expand_runs,
    unpack_binary_array,
    to_byte_buffer,
)
from playmart.llm.batches import with_arrow_columns, sanitize_text
from playmart.llm.byte_cnn import STRIDE, WINDOW_BYTES, ByteCNN, extract_windows
from playmart.llm.sampling import uniform_hash, is_sample_candidate

UNDETERMINED = "und"
LETTER = r"\p{L}"
BATCH_WINDOWS = 96
TRUNCATED_FRACTION = 0.25


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its ``languages`` and the network that predicts them."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the mean probability over all bytes of the text.

        Only the text column is used. A text that is null or has no letters gets ``und`` with score
        0, as does every text if the model has no languages. Ties go to the language that sorts first.
        """
        return with_arrow_columns(
            docs,
            self._predict,
            "lang_pred string, score double",
            sanitize_text(text_col),
        )

    def _predict(self, texts: pa.Array) -> list:
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, LETTER))
        if self.languages and len(valid_idx):
            data, offsets = to_byte_buffer(pc.utf8_lower(texts.take(valid_idx)))
            n_windows = -(-np.diff(offsets) // STRIDE)
            text_idx, window_idx = expand_runs(n_windows)
            starts = offsets[text_idx] + window_idx * STRIDE
            ends = offsets[text_idx + 1]
            window_scores = self.network.probabilities(
                extract_windows(data, starts, ends)
            ).astype(np.float64)
            window_scores *= np.minimum(ends - starts, STRIDE)[:, None]
            totals = np.add.reduceat(window_scores, sizes_to_offsets(n_windows)[:-1])
            lang_idx[valid_idx] = totals.argmax(axis=1)
            score[valid_idx] = (totals.max(axis=1) / totals.sum(axis=1)).round(5)
        return [pa.array([*self.languages, UNDETERMINED]).take(lang_idx), score]


def train_language_model(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_per_language: int = 1000,
    max_documents: int = 20_000,
    windows_per_text: int = 32,
    filters_per_width: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample of the rows that have a language label and at least one letter.

    The sample has ``windows_per_text`` windows from each of at most ``max_per_language`` distinct
    texts per language, and at most ``max_documents`` texts in total. Windows are spread across the
    whole text. Sampling is hash-based, so the model is independent of ids, row order and partitioning.
    """
    text = sanitize_text(text_col)
    lang = F.col(lang_col).cast("string")
    texts = (
        labelled.filter(lang.isNotNull() & text.rlike(LETTER))
        .select(lang.alias("lang"), text.alias("text"))
        .withColumn("lot", uniform_hash(F.col("text"), seed))
    )
    # Duplicate texts share a sampling hash (``lot``), so they are counted once.
    counts = texts.select("lang", "lot").distinct().groupBy("lang").count()
    top_counts = counts.orderBy(F.desc("count"), "lang").take(max_documents)
    n_texts = F.from_json(F.lit(json.dumps(dict(top_counts))), "map<string, long>")[
        F.col("lang")
    ]
    candidates = texts.filter(
        is_sample_candidate(F.col("lot"), max_per_language, n_texts)
    )
    sample_windows = partial(_sample_training_windows, count=windows_per_text)
    sample = (
        with_arrow_columns(candidates, sample_windows, "windows binary", "text", "lot")
        .select("lang", "lot", "windows")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("rank") <= max_per_language)
        .orderBy("rank", "lang")
        .limit(max_documents)
        .toArrow()
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows = unpack_binary_array(sample["windows"], np.uint8).reshape(-1, WINDOW_BYTES)
    rng = np.random.default_rng(seed)

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample a batch of random windows, truncating some to simulate short texts."""
        indices = rng.integers(len(windows), size=BATCH_WINDOWS)
        is_truncated = rng.random(BATCH_WINDOWS) < TRUNCATED_FRACTION
        lengths = np.where(
            is_truncated, rng.integers(4, WINDOW_BYTES, BATCH_WINDOWS), WINDOW_BYTES
        )
        return (
            windows[indices] * (np.arange(WINDOW_BYTES) < lengths[:, None]),
            classes[indices // windows_per_text],
        )

    network = ByteCNN.random(len(languages), filters_per_width, rng)
    network.train(next_batch, steps)
    return LanguageModel(tuple(languages), network)


def _sample_training_windows(texts: pa.Array, lots: pa.Array, count: int) -> list:
    """Sample one zero-padded window from each of ``count`` equal segments of every text."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    segment_idx = np.arange(count, dtype=np.uint64)
    jitter = (mix64(lots.to_numpy().view(np.uint64)[:, None] + segment_idx) >> 32) / (
        1 << 32
    )
    n_starts = np.maximum(np.diff(offsets) - WINDOW_BYTES, 0)[:, None] + 1
    starts = offsets[:-1, None] + ((segment_idx + jitter) / count * n_starts).astype(
        np.int64
    )
    positions = starts[:, :, None] + np.arange(WINDOW_BYTES)
    windows = data.take(positions, mode="clip") * (positions < offsets[1:, None, None])
    return [to_binary_array(windows, np.arange(len(texts) + 1) * count * WINDOW_BYTES)]
