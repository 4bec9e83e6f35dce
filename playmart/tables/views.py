"""SQL builders that derive a table's current rows from its stored rows.

The catalog view and ``Warehouse.scan`` use the same SQL, so their results are consistent.
Each row filter takes and returns a relation that can be used in a ``FROM`` clause.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from playmart.tables.spec import LOAD_ID, REVISION, TableSpec


def quoted(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_select_list(columns: Iterable[str]) -> str:
    """Format column names as a backtick-quoted select list."""
    return ", ".join(f"`{name}`" for name in columns)


def exclude_loads(relation: str, load_ids: Sequence[str]) -> str:
    """Return SQL that excludes the ``load_ids`` partitions from ``relation``."""
    filtered = f"(SELECT * FROM {relation} WHERE {LOAD_ID} NOT IN ({', '.join(map(quoted, load_ids))}))"
    return filtered if load_ids else relation


def exclude_retracted(table: TableSpec, relation: str, retractions: str) -> str:
    """Return SQL that anti-joins ``relation`` with ``retractions`` on the identity column."""
    return f"(SELECT * FROM {relation} LEFT ANTI JOIN {retractions} USING (`{table.identity}`))"


def latest(table: TableSpec, relation: str, revisions: Sequence[int]) -> str:
    """Return SQL for the rows in ``revisions`` that no later revision supersedes.

    The large base revision is only used as the probe side of a join.
    """
    if len(revisions) < 2:
        return relation
    columns = format_select_list(table.stored_types)
    key = format_select_list(table.revised_by or table.key)
    return f"""(
        WITH keyed AS (SELECT *, struct({key}) AS _match FROM {relation}),
        later AS (SELECT * FROM keyed WHERE {REVISION} > {revisions[0]}),
        newest AS (SELECT _match, max({REVISION}) AS {REVISION} FROM later GROUP BY _match)
        SELECT {columns} FROM keyed LEFT ANTI JOIN newest USING (_match)
        WHERE {REVISION} = {revisions[0]}
        UNION ALL SELECT {columns} FROM later LEFT SEMI JOIN newest USING (_match, {REVISION})
    )"""
