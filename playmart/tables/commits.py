"""Commit log and ownership metadata stored alongside a table's data files.

This metadata persists independently of the catalog. A ``_loads`` subdirectory marks a directory as
created by this library, and a load is committed only once its commit marker, which is written last,
exists. A table dropped by a later process moves to a new directory (``<table>.1``, ``<table>.2``
and so on), because a process never deletes files that the catalog does not own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from playmart import filesystem

COMMIT_LOG_DIR = "_loads"
PROPERTIES_DIR = "_remarks"
RETIRED_MARKER = "_retired"
INCARNATION_KEY = "life"
DONE_SUFFIX = ".done"


@dataclass(frozen=True)
class Commit:
    """Commit metadata for a load: the loads it ``replaces`` and the last id assigned so far."""

    replaces: Sequence[str] = ()
    last_id: int | None = None


@dataclass(frozen=True)
class TableFolder:
    """One ``generation`` of a table's directory, where ``home`` is the table's original path."""

    spark: SparkSession
    home: str
    generation: int = 0

    @classmethod
    def current(cls, spark: SparkSession, base_path: str) -> TableFolder:
        """Return the latest generation of the table directory."""
        folder = cls(spark, base_path)
        while filesystem.exists(spark, f"{folder.path}/{RETIRED_MARKER}"):
            folder = cls(spark, base_path, folder.generation + 1)
        return folder

    @property
    def path(self) -> str:
        """The directory containing this generation's files."""
        return f"{self.home}.{self.generation}" if self.generation else self.home

    def retire(self) -> None:
        """Make the next generation current. Only the retired marker needs to be kept afterwards."""
        filesystem.write_text_file(self.spark, f"{self.path}/{RETIRED_MARKER}")

    def claim(self) -> None:
        """Mark the directory as created by this library and assign a new incarnation id."""
        filesystem.write_text_file(
            self.spark,
            f"{self.path}/{COMMIT_LOG_DIR}/{INCARNATION_KEY}",
            uuid.uuid4().hex,
        )

    def is_ours(self) -> bool:
        """Return whether this library created the directory."""
        return filesystem.exists(self.spark, f"{self.path}/{COMMIT_LOG_DIR}")

    def life(self) -> str:
        """Return the incarnation id, which is stable from table creation until it is dropped."""
        incarnation_path = f"{self.path}/{COMMIT_LOG_DIR}/{INCARNATION_KEY}"
        if filesystem.exists(self.spark, incarnation_path):
            return filesystem.read_text_file(self.spark, incarnation_path)
        return self.path.rpartition("/")[2]

    def commit(self, load_id: str, commit: Commit) -> None:
        """Write the commit marker for a completed load."""
        text = "" if commit == Commit() else json.dumps(asdict(commit))
        filesystem.write_text_file(self.spark, self._note(load_id), text)

    def is_committed(self, load_id: str) -> bool:
        """Return whether the load was committed, even if it has since been replaced."""
        return filesystem.exists(self.spark, self._note(load_id))

    def committed(self) -> set[str]:
        """Return the ids of all committed loads."""
        names = filesystem.list_dir(self.spark, f"{self.path}/{COMMIT_LOG_DIR}")
        return {
            name.removesuffix(DONE_SUFFIX)
            for name in names
            if name.endswith(DONE_SUFFIX)
        }

    def commit_of(self, load_id: str) -> Commit:
        """Read the commit metadata of a committed load."""
        text = filesystem.read_text_file(self.spark, self._note(load_id))
        return (
            Commit(**json.loads(text)) if text.startswith("{") else Commit(text.split())
        )

    def remark(self, properties: dict) -> None:
        """Store a small record of table properties, retained until the table is dropped."""
        path = f"{self.path}/{PROPERTIES_DIR}/{uuid.uuid4().hex}{DONE_SUFFIX}"
        filesystem.write_text_file(self.spark, path, json.dumps(properties))

    def remarks(self) -> list[dict]:
        """Return all table property records, in no particular order."""
        properties_dir = f"{self.path}/{PROPERTIES_DIR}"
        names = (
            name
            for name in filesystem.list_dir(self.spark, properties_dir)
            if name.endswith(DONE_SUFFIX)
        )
        return [
            json.loads(
                filesystem.read_text_file(self.spark, f"{properties_dir}/{name}")
            )
            for name in names
        ]

    def _note(self, load_id: str) -> str:
        return f"{self.path}/{COMMIT_LOG_DIR}/{load_id}{DONE_SUFFIX}"
