"""Row-wise arithmetic and lookup expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.functions.quoting import identifier, literal


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, even if downstream filters reference it.

    Catalyst's predicate pushdown inlines projected expressions into filters, which repeats
    expensive parsing. A generator acts as an optimization barrier.
    """
    return F.explode(F.array(expr))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns in double precision, returning null if the denominator is 0."""
    return F.expr(
        f"try_divide(double({identifier(numerator)}), double({identifier(denominator)}))"
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns, added left to right, or null if any column is null."""
    return F.expr(
        " + ".join(
            f"{literal(float(weight))} * {identifier(name)}"
            for name, weight in weights.items()
        )
    )


def row_sum(col_names: Sequence[str]) -> Column:
    """Sum the columns without casting, returning null if any column is null."""
    return F.expr(" + ".join(map(identifier, col_names)))


def row_mean(col_names: Sequence[str]) -> Column:
    """Return the mean of the non-null columns, or null if all are null."""
    columns = [identifier(name) for name in col_names]
    sum_sql = " + ".join(f"coalesce({column}, 0D)" for column in columns)
    count_sql = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    return F.expr(f"try_divide({sum_sql}, {count_sql})")


def arg_max(col_names: Sequence[str], labels: Sequence[str]) -> Column:
    """Return the label of the first column with the largest non-null value, or null if all are null."""
    columns = [identifier(name) for name in col_names]
    branches = " ".join(
        f"WHEN {column} THEN {literal(label)}"
        for column, label in zip(columns, labels, strict=True)
    )
    return F.expr(f"CASE greatest(NULL, {', '.join(columns)}) {branches} END")


def lookup(col_name: str, mapping: Mapping) -> Column:
    """Look up the column's value in a small static mapping, returning null for unmatched keys."""
    if not mapping:
        return F.lit(None)
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return F.expr(f"CASE {identifier(col_name)} {branches} END")


def category_index(col_name: str, levels: Sequence[str]) -> Column:
    """Return the value's zero-based index in ``levels``, or null if not found. Supports any number of levels."""
    levels_sql = f"CAST({literal(list(levels))} AS ARRAY<STRING>)"
    return F.expr(
        f"nullif(array_position({levels_sql}, {identifier(col_name)}), 0) - 1"
    )


def select_by_value(key_col: str, columns_by_key: Mapping[str, str]) -> Column:
    """For each row, select the column that ``columns_by_key`` specifies for the value of ``key_col``."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {identifier(column)}"
        for key, column in columns_by_key.items()
    )
    return F.expr(f"CASE {identifier(key_col)} {branches} END")


def bucketize(col_name: str, inner_edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the value's bucket. Upper bounds are inclusive."""
    col_sql = identifier(col_name)
    *lower_labels, top_label = labels
    branches = " ".join(
        f"WHEN {col_sql} <= {literal(edge)} THEN {literal(label)}"
        for edge, label in zip(inner_edges, lower_labels, strict=True)
    )
    return F.expr(
        f"CASE {branches} WHEN {col_sql} IS NOT NULL THEN {literal(top_label)} END"
    )


def one_hot(col_name: str, levels: Mapping[str, str]) -> dict[str, Column]:
    """One-hot encode a column as boolean flags keyed by output column name. All flags are false for null."""
    return {
        column: F.expr(f"{identifier(col_name)} <=> {literal(level)}")
        for column, level in levels.items()
    }


def seeded_uniform(col_names: Sequence[str], seed: int) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1), deterministic regardless of row order or retries."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, {', '.join(map(identifier, col_names))}), 11) / pow(2, 53)"
    )
