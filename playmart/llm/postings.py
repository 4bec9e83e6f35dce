"""Duplicate detection across billions of mostly unique hashes.

A posting is a (hash, document, position) tuple. Postings are shuffled as packed arrays, with one
row per task and bucket, at a tenth of the cost of shuffling one row per posting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    run_offsets,
    run_start_mask,
    unpack_binary_array,
)
from playmart.llm.batches import arrow_schema, iter_slices, make_record_batch

POSTINGS_PER_BUCKET = 500_000
POSTINGS_PER_BATCH = 500_000
KEY_BUCKET_SCHEMA = (
    "bucket long, key binary, document binary, position binary, repeated binary"
)
DOCUMENT_BUCKET_SCHEMA = "bucket long, document binary, value binary"

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_duplicate_postings(
    df: DataFrame,
    extract_postings: Callable[..., Postings],
    max_postings: int,
    value_col: Literal["key", "position"],
) -> DataFrame:
    """Return the sorted keys or positions (``found``) of duplicate-key postings per ``document``.

    ``extract_postings`` takes the columns of a slice of ``df`` and returns keys, documents and
    positions. The first column identifies the document: rows with the same value must produce the
    same postings. ``max_postings`` is an upper bound on the total number of postings, used only to
    choose the bucket count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, math.ceil(max_postings / POSTINGS_PER_BUCKET))
    value_dtype, sql_type = (
        (np.int64, "long") if value_col == "key" else (np.int32, "int")
    )
    result_ddl = f"document long, found array<{sql_type}>"
    bucket_schema, result_schema = map(
        arrow_schema, (DOCUMENT_BUCKET_SCHEMA, result_ddl)
    )

    def find_duplicates(bucket):
        key = unpack_binary_array(bucket["key"], np.int64)
        order = np.argsort(key)
        duplicate_idx = order[
            _is_duplicate_key(key[order])
            | unpack_binary_array(bucket["repeated"], bool)[order]
        ]
        document = unpack_binary_array(bucket["document"], np.int64)[duplicate_idx]
        value = unpack_binary_array(bucket[value_col], value_dtype)[duplicate_idx]
        batch = _pack_by_bucket(
            bucket_schema, n_buckets, mix64(document), document, value
        )
        return pa.Table.from_batches([batch])

    def collect_by_document(bucket):
        document = unpack_binary_array(bucket["document"], np.int64)
        value = unpack_binary_array(bucket["value"], value_dtype)
        order = np.lexsort((value, document))
        order = order[run_start_mask(document[order], value[order])]
        offsets = run_offsets(document[order])
        columns = [document[order[offsets[:-1]]], to_list_array(value[order], offsets)]
        return pa.Table.from_batches([make_record_batch(result_schema, columns)])

    return (
        pack_postings(df, extract_postings, n_buckets)
        .groupBy("bucket")
        .applyInArrow(find_duplicates, DOCUMENT_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(collect_by_document, result_ddl)
    )


def pack_postings(
    df: DataFrame, extract_postings: Callable[..., Postings], n_buckets: int
) -> DataFrame:
    """Pack the postings of ``df`` into ``KEY_BUCKET_SCHEMA`` rows for the shuffle.

    When a key repeats within a task, only one posting goes to the key's bucket, flagged as
    repeated. The rest are already known duplicates and need not be co-located, so they are spread
    evenly across buckets to avoid skew from hot keys.

    Which posting goes to the key's bucket depends on row order, so partitions are sorted first to
    make retries deterministic. After an executor loss, some buckets read a task's first attempt and
    others its retry. If the attempts differed, a posting could be missing from both of its buckets.
    """
    schema = arrow_schema(KEY_BUCKET_SCHEMA)

    def pack_partition(batches):
        for key, document, position in _batch_postings(
            extract_postings(*c) for c in iter_slices(batches)
        ):
            order = np.argsort(key)
            key = key[order]
            document = document[order]
            position = position[order]
            is_first = run_start_mask(key)
            is_repeated = _is_duplicate_key(key)
            partition_key = np.where(is_first, key, mix64(document + position))
            columns = (
                partition_key,
                key,
                document,
                position.astype(np.int32),
                is_repeated,
            )
            dedup_mask = run_start_mask(key, document, position)
            yield _pack_by_bucket(
                schema, n_buckets, *(column[dedup_mask] for column in columns)
            )

    return df.sortWithinPartitions(df.columns[0]).mapInArrow(
        pack_partition, KEY_BUCKET_SCHEMA
    )


def _batch_postings(parts: Iterable[Postings]) -> Iterator[Postings]:
    buffer: list[Postings] = []
    for part in parts:
        buffer.append(part)
        if sum(len(key) for key, _, _ in buffer) >= POSTINGS_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _is_duplicate_key(sorted_keys: np.ndarray) -> np.ndarray:
    equals_previous = ~run_start_mask(sorted_keys)
    return equals_previous | np.roll(equals_previous, -1)


def _pack_by_bucket(
    schema: pa.Schema, n_buckets: int, partition_key: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Bucket ``columns`` by ``partition_key`` and pack them into one row per non-empty bucket."""
    bucket = (partition_key % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])
    packed_columns = [to_binary_array(column[order], offsets) for column in columns]
    return make_record_batch(
        schema, [bucket[order[offsets[:-1]]].astype(np.int64), *packed_columns]
    )
