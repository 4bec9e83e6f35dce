"""Load the DuckDB reference queries used to test job output.

A job's query is stored as ``sql/<job name>.sql`` in the job's package and references the dataset's
tables by name. A first line such as ``-- uses: facts, plays`` includes other queries as CTEs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

USES_DIRECTIVE = re.compile(r"-- uses: (.*)")


def has_sql(job: Callable) -> bool:
    """Return whether ``job`` has a reference query for its full result."""
    return job.__name__ in _find_sql_files()


def get_job_sql(job: Callable) -> str:
    """Return the self-contained reference query for ``job``."""
    return load_statement(job.__name__)


def load_statement(name: str) -> str:
    """Load the named SQL statement with its dependencies expanded."""
    return expand_dependencies(_find_sql_files()[name].read_text())


def expand_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions."""
    dependencies = _collect_dependencies(sql, {})
    ctes = ",\n".join(
        f"{name} AS (\n{dependency_sql})"
        for name, dependency_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql


def _collect_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    directive = USES_DIRECTIVE.match(sql)
    for name in directive[1].split(", ") if directive else ():
        if name not in resolved:
            dependency_sql = _find_sql_files()[name].read_text()
            _collect_dependencies(dependency_sql, resolved)
            resolved[name] = dependency_sql
    return resolved


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
