"""Identifier and literal quoting for SQL expression strings.

The panel has dozens of generated columns. Building each from a SQL string takes one JVM call,
whereas the equivalent tree of ``Column`` operators takes one call per node.
"""

from __future__ import annotations

import datetime as dt


def identifier(name: str) -> str:
    """Quote and escape a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | bool | dt.date | list | None) -> str:
    """Format a Python value as a SQL literal. Floats become full-precision doubles."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Unicode-escape the dollar sign to prevent Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, list):
        return f"array({', '.join(map(literal, value))})"
    return str(value)
