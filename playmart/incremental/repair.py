"""Reconcile the stored star schema with staging and repair any differences in place.

Tables are compared as multisets of whole rows. Actual and expected rows go through one aggregation,
so duplicates are combined before the shuffle and nulls compare equal. Only differences are written.
The fact table is large and wide, so its rows are compared by a 128-bit digest. Each step depends
only on the stored rows, so rerunning after a failure completes the repair.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import int_div, sum_or_zero
from playmart.operators.ordered import VALUES_PER_BLOCK, with_row_number
from playmart.operators.rows import create_literal_df, repeat_rows
from playmart.operators.sieve import BloomFilter
from playmart.plans import etl, history, star
from playmart.scratch import ScratchSpace
from playmart.tables import TableSpec, Warehouse, new_load_id
from playmart.tables.schema import SONGPLAYS, STAGING_TABLES, STAR_TABLES

REPORT_SCHEMA = {
    "table_name": "string",
    **dict.fromkeys(("n_before", "n_surplus", "n_missing", "n_after"), "bigint"),
}
DIGEST_COLUMNS = ("digest_high", "digest_low")


class MismatchCounts(NamedTuple):
    """The number of surplus and missing rows in a table, counting duplicates."""

    n_surplus: int
    n_missing: int


def repair_star(warehouse: Warehouse, dry_run: bool = False) -> DataFrame:
    """Make the star schema match a single build over all staged data; return a per-table report.

    Differences are repaired regardless of their cause. Staging is never modified, retained facts
    keep their ids, and tables that are already correct are not written to. With ``dry_run``,
    differences are reported but not repaired.
    """
    events, catalogue = map(warehouse.read, STAGING_TABLES)
    warehouse.create(*STAR_TABLES)
    counts_before = dict(etl.count_table_rows(warehouse, STAR_TABLES).collect())
    mismatches = {
        table.name: reconcile_table(
            warehouse,
            table,
            build_expected_rows(table, events, catalogue),
            dry_run=dry_run,
        )
        for table in STAR_TABLES
    }
    if not dry_run:
        history.record_repair(warehouse)
    counts_after = dict(etl.count_table_rows(warehouse, STAR_TABLES).collect())
    rows = [
        (name, counts_before[name], *mismatch, counts_after[name])
        for name, mismatch in mismatches.items()
    ]
    return create_literal_df(warehouse.spark, rows, REPORT_SCHEMA)


def build_expected_rows(
    table: TableSpec, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the rows that one build produces for a star table, with multiplicity in ``n_due``."""
    if table.name == SONGPLAYS.name:
        return star.build_weighted_facts(events, catalogue).withColumnRenamed(
            "n_facts", "n_due"
        )
    return star.build_dimension(table, events, catalogue).withColumn("n_due", F.lit(1))


def diff_row_counts(
    actual: DataFrame, expected: DataFrame, id_column: str | None = None
) -> DataFrame:
    """Return the distinct rows whose actual (``n_held``) and expected (``n_due``) counts differ.

    ``id_column`` is excluded from the comparison. Its minimum is returned as ``first_id``.
    """
    combined = actual.withColumn("n_held", F.lit(1)).unionByName(
        expected, allowMissingColumns=True
    )
    aggregates = [sum_or_zero(F.col(name)).alias(name) for name in ("n_held", "n_due")]
    aggregates += [F.min(id_column).alias("first_id")] if id_column else []
    compare_columns = (name for name in actual.columns if name != id_column)
    return (
        combined.groupBy(*compare_columns)
        .agg(*aggregates)
        .filter(F.col("n_held") != F.col("n_due"))
    )


def reconcile_table(
    warehouse: Warehouse,
    table: TableSpec,
    expected: DataFrame,
    actual: DataFrame | None = None,
    dry_run: bool = False,
) -> MismatchCounts:
    """Make the table, or the subset of it given as ``actual``, match the ``expected`` rows.

    Inserts run before deletes, so readers never miss a row. Among duplicates with ids, the oldest
    are kept. Duplicates without ids are indistinguishable, so all are replaced by the expected
    number of copies.
    """
    actual = warehouse.read(table) if actual is None else actual
    columns = [name for name in table.columns if name != table.identity]
    excess = F.col("n_held") - F.col("n_due")
    n_added = F.when(excess < 0, -excess).otherwise(
        0 if table.identity else F.col("n_due")
    )
    with ScratchSpace(warehouse.spark) as scratch:
        if table.identity:
            typed_columns = (F.col(name).cast(table.types[name]) for name in columns)
            expected, digest = scratch.store(
                expected.select(*typed_columns, "n_due")
            ), _hash_row(columns)
            actual = actual.select(*digest, table.identity)
            mismatches = scratch.store(
                diff_row_counts(
                    actual, expected.select(*digest, "n_due"), table.identity
                )
            )
        else:
            mismatches = scratch.store(
                diff_row_counts(actual.select(*columns), expected)
            )
        totals = (
            sum_or_zero(F.greatest(delta, F.lit(0))) for delta in (excess, -excess)
        )
        n_surplus, n_missing, max_added = mismatches.agg(
            *totals, F.max(n_added)
        ).first()
        load_id = f"mend-{new_load_id()}"
        surplus = mismatches.filter(excess > 0)
        if max_added and not dry_run:
            inserts = mismatches.withColumn("n_added", n_added).filter(
                F.col("n_added") > 0
            )
            if table.identity:
                inserts = _resolve_digests(
                    inserts, expected.select(*columns, *digest), scratch
                )
            inserts = inserts.select(*columns, "n_added")
            warehouse.append(table, repeat_rows(inserts, "n_added", max_added), load_id)
        if n_surplus and not dry_run:
            if table.identity:
                surplus_ids = _find_surplus_ids(
                    actual, surplus, table.identity, scratch
                )
                warehouse.retract(table, surplus_ids, load_id)
            else:
                warehouse.delete(
                    table, surplus.select(*columns), nulls_match=True, spare=load_id
                )
    return MismatchCounts(n_surplus, n_missing)


def _hash_row(columns: list[str]) -> list[Column]:
    """Return two 64-bit row hashes. xxhash64 skips nulls, so null flags are hashed as well."""
    null_flags = [F.isnull(name) for name in columns]
    return [
        F.xxhash64(F.lit(digest_name), *null_flags, *columns).alias(digest_name)
        for digest_name in DIGEST_COLUMNS
    ]


def _resolve_digests(
    digests: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join ``digests`` back to ``rows`` to recover the original column values."""
    filter_key = F.col(DIGEST_COLUMNS[0])
    return digests.join(
        BloomFilter(digests, filter_key, scratch).passing(rows, filter_key).distinct(),
        list(DIGEST_COLUMNS),
    )


def _find_surplus_ids(
    actual: DataFrame, surplus: DataFrame, id_column: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the ids of all but the first ``n_due`` copies of each ``surplus`` row.

    Row numbers are computed, block by block, only where more than one copy is expected.
    """
    n_due = F.col("n_due")
    copies = actual.join(
        surplus.select(*DIGEST_COLUMNS, "first_id", "n_due").hint("merge"),
        list(DIGEST_COLUMNS),
    )
    candidates = copies.filter((n_due == 0) | (F.col(id_column) != F.col("first_id")))
    candidates = scratch.store(
        candidates.select(
            id_column, "n_due", F.when(n_due > 1, F.col("first_id")).alias("first_id")
        )
    )
    block = int_div(F.col(id_column), VALUES_PER_BLOCK)
    numbered = with_row_number(
        candidates.filter(n_due > 1), ["first_id"], block, [id_column], "position"
    )
    extra_copies = numbered.filter(F.col("position") >= n_due)
    return (
        candidates.filter(n_due <= 1)
        .select(id_column)
        .union(extra_copies.select(id_column))
    )
