"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in the ``sql`` folder of its query's package. They are written for clarity rather than scale,
and the tests validate the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies that are read
as tables, and ``{{name}}`` inlines another statement, evaluated against the tables in scope at that point.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@functools.cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )


def build_sql_definition(name: str) -> str:
    """Build a complete SQL statement over views named after the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: build_sql_definition(match[1]),
        f"WITH {ctes}\nSELECT * FROM {name}",
    )
