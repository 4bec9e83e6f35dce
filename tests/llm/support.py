"""Small synthetic corpora and brute-force reference implementations for corpus operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "no\u00a0break\u2003spaces \x1f stay\x0bin\x0cwords",
    "naïve Ünïcode 😀 漢字かな ſK",
    "nul\x00inside",
    "w" * 70_000,
]
# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = [
    "_result",
    "_document",
    "_found",
    "_item",
    "_row",
    "_key_hash",
    "document",
    "node",
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and conflicting extra columns."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs_df = spark.createDataFrame(table).repartition(3)
    return docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_sorted_rows(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key] or 0)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def find_runs_brute_force(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple]:
    """Return the (start, length, period) of each repeated run by testing every possible period."""
    word_ids = np.unique([repr(word) for word in words], return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, p) for span, p in periods.items()), key=lambda run: (run[0], run[2])
    )


def remove_repeated_runs(words: list[str], runs: list[tuple]) -> list[str]:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in drop_indices]


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels, edges = list(range(n_nodes)), list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
