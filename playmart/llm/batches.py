"""Helpers for running vectorized code on Spark DataFrames in size-bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.arrays import run_offsets, slice_by_size

SLICE_BYTES = 1 << 20
ROW_BYTES = 256
VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def sanitize_text(column: str) -> Column:
    """Cast the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a key that distinguishes documents with null or duplicate ids."""
    return F.xxhash64(id_col, text_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield the columns of each slice of about ``slice_bytes``. Oversized rows are never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 8 * column.value_lengths().fill_null(0).to_numpy().astype(
                    np.int64
                )
            elif column.type in VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in slice_by_size(row_sizes, slice_bytes):
            yield [column[row_slice] for column in batch.columns]
        pa.default_memory_pool().release_unused()


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_ddl: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` to ``df``, computing them with ``func``.

    ``func`` takes one Arrow array per input and returns one array per output column. Only the
    inputs are sent to Python, so other columns may have any type.
    """
    schema = arrow_schema(output_ddl)

    def compute_columns(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        tuples = (batch if isinstance(batch, tuple) else (batch,) for batch in batches)
        record_batches = (
            pa.record_batch(list(t), names=list(map(str, range(len(t)))))
            for t in tuples
        )
        for columns in iter_slices(record_batches, slice_bytes):
            yield make_record_batch(schema, func(*columns)).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it once per reference.
    udf = F.arrow_udf(compute_columns, StructType.fromDDL(output_ddl))
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, udf.asNondeterministic()(*inputs))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``target_rows`` rows without splitting a group."""
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        if batch.num_rows:
            offsets = run_offsets(batch[key].to_numpy())
            for group_slice in slice_by_size(np.diff(offsets[:-1]), target_rows):
                yield batch[offsets[group_slice.start] : offsets[group_slice.stop]]
            pending_group = batch[offsets[-2] :]
    if pending_group is not None:
        yield pending_group
