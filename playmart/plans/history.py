"""Lineage of the star schema: which staged loads it was built from, and how many times.

A full run appends one result over all staged data, so the star schema can hold several results. A
merge, stream or replay instead applies one load incrementally to the latest result, and commits it
to songplays under that load's own ID. Runs, rollbacks and repairs each write a metadata entry
alongside songplays, so the history has the same lifetime as that table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

from playmart.tables import Warehouse
from playmart.tables.schema import SONGPLAYS, STAGING_TABLES


@dataclass(frozen=True)
class StarHistory:
    """The staged loads and how they were applied to the star schema.

    Attributes:
        staged: IDs of all staged loads.
        runs: The loads covered by each full run.
        carried: Loads applied incrementally, one at a time.
        restated: Loads applied all at once by a repair.
        is_known: False if the star schema was only ever populated by appending rows directly.
    """

    staged: frozenset[str]
    runs: Mapping[str, frozenset[str]]
    carried: frozenset[str]
    restated: frozenset[str]
    is_known: bool = True

    @classmethod
    def of(cls, warehouse: Warehouse) -> StarHistory:
        """Reconstruct the history from the warehouse's metadata entries."""
        runs, voided, restated = {}, set(), set()
        for entry in warehouse.folder_of(SONGPLAYS).remarks():
            if "run" in entry:
                runs[entry["run"]] = runs.get(entry["run"], frozenset()).union(
                    entry["covers"]
                )
            voided.update(entry.get("voids", ()))
            restated.update(entry.get("restates", ()))
        staged = get_staged_load_ids(warehouse)
        committed = warehouse.commits(SONGPLAYS)
        active_runs = {
            run_id: runs[run_id] for run_id in (committed - voided).intersection(runs)
        }
        incremental = (staged & committed).difference(runs)
        is_known = bool(runs or incremental or restated)
        return cls(staged, active_runs, incremental, frozenset(restated), is_known)

    def without_runs(self, run_ids: Iterable[str]) -> StarHistory:
        """Return a copy of the history that excludes the given runs."""
        return replace(
            self,
            runs={run_id: self.runs[run_id] for run_id in self.runs.keys() - run_ids},
        )

    def results(self) -> list[frozenset[str]]:
        """Return the load IDs covered by each result in the star schema, oldest first."""
        snapshots = [frozenset(), *sorted(self.runs.values(), key=len), self.staged]
        applied = self.carried | self.restated
        return [
            covered
            for start, end in pairwise(snapshots)
            if (covered := start | (applied & end))
        ]

    def lacks_only(self, load_id: str) -> bool:
        """Check whether the star schema is a single result over all staged loads but ``load_id``.

        That load may already be partially applied.
        """
        other_loads = self.staged - {load_id}
        prior_history = replace(self, carried=self.carried - {load_id})
        return prior_history.results() == ([other_loads] if other_loads else [])


def get_staged_load_ids(warehouse: Warehouse) -> frozenset[str]:
    """Return the IDs of all loads committed to either staging table."""
    return frozenset().union(*map(warehouse.commits, STAGING_TABLES))


def record_star_run(warehouse: Warehouse, load_id: str) -> None:
    """Record a full run over all staged data. The entry takes effect once the load commits."""
    _note(warehouse, run=load_id, covers=sorted(get_staged_load_ids(warehouse)))


def record_rollback(warehouse: Warehouse, load_id: str) -> None:
    """Record that a run's result has been rolled back."""
    _note(warehouse, voids=[load_id])


def record_repair(warehouse: Warehouse) -> None:
    """Record that the star schema is now one result over all staged data, if not yet recorded."""
    history = StarHistory.of(warehouse)
    if history.runs or history.restated != history.staged:
        _note(warehouse, voids=sorted(history.runs), restates=sorted(history.staged))


def _note(warehouse: Warehouse, **entry: object) -> None:
    warehouse.create(SONGPLAYS)
    warehouse.folder_of(SONGPLAYS).remark(entry)
