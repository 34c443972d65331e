"""Aggregates that return 0 for empty input, and pivots over a fixed list of categories.

A pivot written as filtered aggregates shares one scan and one shuffle with the other aggregates in
its ``groupBy``, and produces a column of zeros for a category that never occurs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.functions.quoting import identifier, literal


def _filter_clause(filters: dict[str, str]) -> str:
    conditions = " AND ".join(
        f"{identifier(col_name)} = {literal(value)}"
        for col_name, value in filters.items()
    )
    return f" FILTER (WHERE {conditions})" if conditions else ""


def total(col_name: str, alias: str, /, **filters: str) -> Column:
    """Sum a column over the rows matching the equality filters."""
    return F.expr(
        f"coalesce(sum({identifier(col_name)}){_filter_clause(filters)}, 0) AS {identifier(alias)}"
    )


def count_where(col_name: str, alias: str, /, **filters: str) -> Column:
    """Count a column's non-null values in the rows matching the equality filters."""
    return F.expr(
        f"count({identifier(col_name)}){_filter_clause(filters)} AS {identifier(alias)}"
    )


def sums_by_category(
    col_name: str, pivot_col: str, levels: Iterable[str], aliases: Iterable[str]
) -> list[Column]:
    """Build one ``total`` aggregate per category level."""
    return [
        total(col_name, alias, **{pivot_col: level})
        for level, alias in zip(levels, aliases, strict=True)
    ]


def counts_by_category(
    col_name: str, pivot_col: str, levels: Iterable[str], aliases: Iterable[str]
) -> list[Column]:
    """Build one ``count_where`` aggregate per category level."""
    return [
        count_where(col_name, alias, **{pivot_col: level})
        for level, alias in zip(levels, aliases, strict=True)
    ]
