"""Date truncation helpers and gap-aware lag/lead for weekly time series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from channelscope.functions.quoting import literal


def date_literal(date: dt.date) -> Column:
    """Build a literal column from a collected date. ``lit`` fails on sentinel dates such as 0001-01-01."""
    return F.expr(literal(date))


def start_of_week(col_name: str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(col_name), "week")


def start_of_month(col_name: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(F.to_date(col_name), "month")


def start_of_quarter(col_name: str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(F.to_date(col_name), "quarter")


def start_of_half_year(col_name: str) -> Column:
    """Truncate a date to the first day of its half-year (1 January or 1 July)."""
    return F.add_months(
        F.trunc(col_name, "year"), F.when(F.month(col_name) > 6, 6).otherwise(0)
    )


def value_at_week_offset(col_name: str, offset: int, window: WindowSpec) -> Column:
    """Return the column's value exactly one week later (``1``) or earlier (``-1``), or null if that week is missing.

    ``window`` must be ordered by ``week_start``, with at most one row per week in each partition.
    """
    is_adjacent = (
        F.datediff(F.lead("week_start", offset).over(window), "week_start")
        == 7 * offset
    )
    return F.when(is_adjacent, F.lead(col_name, offset).over(window))
