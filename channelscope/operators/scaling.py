"""Min-max scaling, with separate fit and transform steps so that bounds can be persisted and reused."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.quoting import identifier, literal
from channelscope.operators.sizing import collect_at_most

MAX_SCALED_COLUMNS = 10_000


class ColumnRange(NamedTuple):
    """The minimum and maximum of a column; both are None if the column has no values."""

    low: float | None
    high: float | None

    @property
    def width(self) -> float:
        """The scaling denominator: ``high - low``, or 1 if the bounds are equal."""
        return 1.0 if self.low == self.high else self.high - self.low


Bounds = Mapping[str, ColumnRange]


def bounds_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, minimum and maximum of each column in a single pass, ignoring null and NaN."""
    structs = []
    for name in columns:
        value_expr = f"nanvl(double({identifier(name)}), NULL)"
        structs.append(
            f"struct({literal(name)} AS column_name, count({value_expr}) AS value_count,"
            f" min({value_expr}) AS min_value, max({value_expr}) AS max_value)"
        )
    return df.selectExpr(f"array({', '.join(structs)}) AS entries").selectExpr(
        "inline(entries)"
    )


def load_bounds(bounds_df: DataFrame) -> dict[str, ColumnRange]:
    """Collect a computed or persisted ``bounds_table`` result into a dict keyed by column name."""
    rows = collect_at_most(bounds_df, MAX_SCALED_COLUMNS, "scaled columns")
    return {row.column_name: ColumnRange(row.min_value, row.max_value) for row in rows}


def fit_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnRange]:
    return load_bounds(bounds_table(df, columns))


def min_max_scale(column: str, bounds: ColumnRange) -> Column:
    """Return ``(x - low) / (high - low)`` without clipping. Constant columns scale to 0; missing values propagate."""
    if bounds.low is None:
        return F.expr("double(NULL)")
    return F.expr(
        f"(double({identifier(column)}) - {literal(bounds.low)}) / {literal(bounds.width)}"
    )


def with_scaled_columns(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add a ``scaled_<name>`` column for every column in ``bounds``."""
    return df.withColumns(
        {
            f"scaled_{name}": min_max_scale(name, col_range)
            for name, col_range in bounds.items()
        }
    )
