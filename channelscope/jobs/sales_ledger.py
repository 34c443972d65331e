"""Incremental weekly sales totals that ingest each new row exactly once, regardless of its arrival timestamp.

For each ``received_at`` day, the ledger tracks the input's row count, a file fingerprint, and hashes of the first
and last rows. Change detection reads only that column; sales are read and aggregated only for the changed days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, ScoringRules
from channelscope.errors import InputError
from channelscope.functions.quoting import literal
from channelscope.operators.sizing import (
    MAX_DATES,
    collect_at_most,
    create_local_dataframe,
    repartition_for_aggregation,
)
from channelscope.plans.sales import (
    combine_weekly_sales,
    channel_totals,
    filter_valid_sales,
)
from channelscope.sources.store import StoredTable
from channelscope.sources.workspace import stage


class _DayState(NamedTuple):
    """Input state for one arrival day.

    ``first`` and ``last`` are row hashes. Totals written from table version ``since`` onward cover these rows.
    """

    rows: int
    files: str
    first: int
    last: int
    since: int


def _is_day_in(days: Iterable[dt.date]) -> Column:
    return F.expr(f"day IN ({', '.join(['NULL', *map(literal, days)])})")


def _find_changed_days(
    sales_df: DataFrame, stored_states: dict[dt.date, _DayState]
) -> dict[dt.date, tuple[int, str]]:
    file_fingerprint = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time)"
    fingerprints_df = sales_df.selectExpr(
        "day", f"CAST({file_fingerprint} AS DECIMAL(20)) AS file_stamp"
    )
    daily_stats_df = fingerprints_df.groupBy("day").agg(
        F.count("*"), F.sum("file_stamp").cast("string")
    )
    current_stats = {
        day: (row_count, fingerprint)
        for day, row_count, fingerprint in collect_at_most(
            daily_stats_df, MAX_DATES, "days of arrival"
        )
    }
    return {
        day: stats
        for day, stats in current_stats.items()
        if day not in stored_states or stored_states[day][:2] != stats
    }


def _compute_changed_day_states(
    sales_df: DataFrame, stored_states: dict[dt.date, _DayState], next_version: int
) -> dict[dt.date, _DayState]:
    """Return the current state of each changed day.

    A changed day must contain either all of its previously ingested rows or, once archived, none of them.
    """
    changed_days = _find_changed_days(sales_df, stored_states)
    stored_boundaries = [
        (day, state.first, state.last) for day, state in stored_states.items()
    ]
    stored_boundaries_df = create_local_dataframe(
        sales_df.sparkSession, stored_boundaries, "day date, first long, last long"
    )
    hashed_df = sales_df.filter(_is_day_in(changed_days)).selectExpr(
        "day", "received_at", "xxhash64(*) AS row"
    )
    boundaries_df = (
        hashed_df.join(F.broadcast(stored_boundaries_df), "day", "left")
        .groupBy("day")
        .agg(
            F.expr("min(struct(received_at, row)).row"),
            F.expr("max(struct(received_at, row)).row"),
            F.expr("bool_or(row <=> first)"),
            F.expr("bool_or(row <=> last)"),
        )
    )
    changed_states = {}
    for day, first_hash, last_hash, has_first, has_last in collect_at_most(
        boundaries_df, MAX_DATES, "days of arrival"
    ):
        row_count, fingerprint = changed_days[day]
        if has_first != has_last or (has_first and row_count < stored_states[day].rows):
            raise InputError(
                f"some of the sales received on {day} are gone; archive whole days only"
            )
        changed_states[day] = _DayState(
            row_count,
            fingerprint,
            first_hash,
            last_hash,
            stored_states[day].since if has_first else next_version,
        )
    return changed_states


def update_sales_ledger(
    table: StoredTable, retail_sales: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Ingest new sales rows into the ledger and return weekly sales for all rows ingested so far.

    New rows may have any arrival time, and input files may be rewritten. Ingested rows can be archived, but only
    in whole arrival days. Only deltas against the stored totals are written.
    """
    sales_df = retail_sales.withColumn("day", F.to_date("received_at"))
    stored_states = {
        dt.date.fromisoformat(day): _DayState(*state)
        for day, state in table.notes().items()
    }
    changed_states = _compute_changed_day_states(
        sales_df, stored_states, table.version() + 1
    )
    if changed_states or not table.exists():
        keys = [*CITY_WEEK, "day", "since"]
        measures = ["row_count", *rules.columns("sales"), *rules.columns("units")]
        days_df = create_local_dataframe(
            table.spark,
            [(day, state.since) for day, state in changed_states.items()],
            "day date, since long",
        )
        valid_df = filter_valid_sales(
            sales_df.filter(_is_day_in(changed_states)), rules
        ).join(F.broadcast(days_df), "day")
        totals_df = (
            repartition_for_aggregation(valid_df, *keys)
            .groupBy(*keys)
            .agg(F.count("*").alias("row_count"), *channel_totals(rules))
        )
        if changed_states.keys() & stored_states.keys():
            stored_df = table.read().join(F.broadcast(days_df), days_df.columns)
            signed_totals_df = totals_df.union(
                stored_df.selectExpr(*keys, *(f"-{name}" for name in measures))
            )
            sums = (
                F.sum(name).cast(totals_df.schema[name].dataType).alias(name)
                for name in measures
            )
            has_delta = " OR ".join(f"{name} != 0" for name in measures)
            totals_df = (
                repartition_for_aggregation(stage(signed_totals_df), *keys)
                .groupBy(*keys)
                .agg(*sums)
                .filter(has_delta)
            )
        table.append(
            totals_df, {day.isoformat(): state for day, state in changed_states.items()}
        )
    return stage(combine_weekly_sales(table.read(), rules))
