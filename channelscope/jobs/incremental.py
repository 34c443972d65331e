"""Incremental jobs that merge deliveries into stored tables without a full rebuild.

A table's rows and its metadata on applied deliveries are committed atomically, so a job can be
safely rerun after an interruption at any point.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, LABEL, ScoringRules
from channelscope.errors import InputError
from channelscope.functions.dates import date_literal, start_of_quarter
from channelscope.jobs.sales_ledger import update_sales_ledger
from channelscope.operators.joins import left_join
from channelscope.operators.ranking import top_per_group
from channelscope.operators.sizing import (
    MAX_DATES,
    collect_at_most,
    collect_distinct_dates,
)
from channelscope.plans.panel import MarketContext, clean_market_factors
from channelscope.plans.sales import (
    MONEY_TOTAL_TYPE,
    overall_totals,
    find_invalid_date_sales,
    filter_valid_sales,
)
from channelscope.plans.scores import FIRST_PUBLICATION, score_weekly_sales
from channelscope.session import run_concurrently
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import RawInputs, read_table
from channelscope.sources.workspace import resolve_output_folder, stage

SALES_KEY = (*CITY_WEEK, "channel")
FACTOR_VALUES = ("avg_temp_c", "rainfall_mm", "festival", "bulletin")


def _with_delivery(rows: DataFrame) -> DataFrame:
    """Add a ``delivery`` column that identifies each batch by the start date of the quarter it was received in."""
    return rows.withColumn("delivery", start_of_quarter("received_at"))


def _get_applied_deliveries(table: StoredTable) -> list[str]:
    return table.notes().get("deliveries", [])


def _filter_pending_deliveries(rows: DataFrame, table: StoredTable) -> DataFrame:
    return rows.filter(
        ~F.col("delivery").isin(
            [
                date_literal(dt.date.fromisoformat(date))
                for date in _get_applied_deliveries(table)
            ]
        )
    )


def count_delivery_rows(table: StoredTable, rows: DataFrame) -> dict[str, int]:
    """Count rows per delivery. Raise ``InputError`` if an applied delivery has grown, as its new rows would be lost."""
    count_rows = collect_at_most(
        rows.groupBy("delivery").count(), MAX_DATES, "deliveries"
    )
    row_counts = {date.isoformat(): count for date, count in count_rows}
    applied_counts = table.notes().get("delivery_sizes", {})
    for date, applied_count in sorted(applied_counts.items()):
        if row_counts.get(date, 0) > applied_count:
            raise InputError(
                f"the delivery of {date} has grown from {applied_count} to {row_counts[date]} rows since it was applied;"
                " send the further rows with a later delivery, or rebuild the table in a new location"
            )
    return row_counts | applied_counts


def merge_deliveries(
    table: StoredTable,
    changes_df: DataFrame,
    row_counts: Mapping[str, int],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert pending deliveries into a weekly table, oldest first with one commit each, and return its contents.

    ``changes_df`` has one row per delivery and key. Rows after the table's latest week cannot match an
    existing key and are inserted directly. Only late-arriving rows are looked up, within the weeks they
    span, and ``merge_fn`` reduces the existing and incoming rows to one row per key.
    """
    pending_df = stage(
        _filter_pending_deliveries(changes_df, table), partition_by="delivery"
    )
    week = F.col("week_start")
    week_ranges_df = pending_df.groupBy("delivery").agg(F.min(week), F.max(week))
    for delivery, first_week, last_week in sorted(
        collect_at_most(week_ranges_df, MAX_DATES, "deliveries")
    ):
        batch_df = pending_df.filter(F.col("delivery") == date_literal(delivery)).drop(
            "delivery"
        )
        metadata = table.notes()
        if "last_week" in metadata:
            high_watermark = dt.date.fromisoformat(metadata["last_week"])
            is_late = week <= date_literal(high_watermark)
            late_df = batch_df.filter(is_late)
            existing_df = table.read(matching=late_df).filter(
                week.between(date_literal(first_week), date_literal(last_week))
            )
            batch_df = batch_df.filter(~is_late).unionByName(
                merge_fn(existing_df.unionByName(late_df))
            )
            last_week = max(last_week, high_watermark)
        applied = [*metadata.get("deliveries", []), delivery.isoformat()]
        commit_metadata = {
            "deliveries": applied,
            "delivery_sizes": {
                date: row_counts[date] for date in applied if date in row_counts
            },
        }
        table.upsert(batch_df, commit_metadata | {"last_week": last_week.isoformat()})
    return (
        table if table.exists() else table.replace(pending_df.drop("delivery"))
    ).read()


def quarantine_deliveries(table: StoredTable, rows: DataFrame) -> None:
    """Append invalid rows to the quarantine table, skipping deliveries it already contains."""
    pending_df = stage(_filter_pending_deliveries(rows, table))
    deliveries = [
        date.isoformat() for date in collect_distinct_dates(pending_df, "delivery")
    ]
    if deliveries or not table.exists():
        table.append(
            pending_df, {"deliveries": [*_get_applied_deliveries(table), *deliveries]}
        )


def _aggregate_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SALES_KEY).agg(
        F.sum("total_sales").cast(MONEY_TOTAL_TYPE).alias("total_sales"),
        F.sum("total_units").alias("total_units"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_received_at").alias("last_received_at"),
    )


def weekly_sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert quarterly sales deliveries into ``merged_weekly_sales``; late-arriving rows update earlier weeks.

    Each delivery is applied once, so submit it only when complete; the job fails if an applied delivery has grown.
    Rows without a valid date are written to ``quarantined_sales``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sales_df = _with_delivery(read_table(spark, data_dir, "retail_sales"))
    changes_df = (
        filter_valid_sales(sales_df)
        .groupBy(*SALES_KEY, "delivery")
        .agg(
            *overall_totals(),
            F.expr("1L AS deliveries"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    table = StoredTable(spark, f"{output_path}/merged_weekly_sales", SALES_KEY)
    row_counts = count_delivery_rows(table, sales_df)
    merged_df, _ = run_concurrently(
        spark,
        lambda: merge_deliveries(table, changes_df, row_counts, _aggregate_sales),
        lambda: quarantine_deliveries(
            StoredTable(spark, f"{output_path}/quarantined_sales"),
            find_invalid_date_sales(sales_df),
        ),
    )
    return merged_df


def _get_latest_revisions(
    rows: DataFrame, keys: Sequence[str] = CITY_WEEK
) -> DataFrame:
    order_by = [F.desc_nulls_last(name) for name in ("received_at", *FACTOR_VALUES)]
    return top_per_group(rows, keys, order_by, 1).select(
        *keys, *FACTOR_VALUES, "received_at"
    )


def market_factor_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert revised market factors into ``current_factors``, keyed by week and city.

    The most recently received row is kept in full, with ties broken by the highest values. Rows with a null key
    are written to ``quarantined_factors``. The job fails if a delivery has grown since it was applied.
    """
    output_path = resolve_output_folder(spark, output_dir)
    factors_df = _with_delivery(read_table(spark, data_dir, "market_factors"))
    has_key = F.expr("week_start IS NOT NULL AND city_id IS NOT NULL")
    changes_df = _get_latest_revisions(
        clean_market_factors(factors_df.filter(has_key)), [*CITY_WEEK, "delivery"]
    )
    table = StoredTable(spark, f"{output_path}/current_factors", CITY_WEEK)
    row_counts = count_delivery_rows(table, factors_df)
    merged_df, _ = run_concurrently(
        spark,
        lambda: merge_deliveries(table, changes_df, row_counts, _get_latest_revisions),
        lambda: quarantine_deliveries(
            StoredTable(spark, f"{output_path}/quarantined_factors"),
            factors_df.filter(~has_key),
        ),
    )
    return merged_df


def refresh_labels(
    inputs: RawInputs,
    output_path: str,
    refresh_name: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Update ``published_labels`` and return it with each row's change type for this refresh.

    Processed sales rows are no longer needed and can be archived by arrival date. All weeks are still rescored,
    since a new minimum or maximum rescales every score. Only new and changed labels are written, in one commit.
    """
    spark = inputs.spark
    weekly_sales_df, market_context = run_concurrently(
        spark,
        lambda: update_sales_ledger(
            StoredTable(spark, f"{output_path}/stored_weekly_sales"),
            inputs.retail_sales,
            rules,
        ),
        lambda: MarketContext.prepare(inputs, rules),
    )
    labels_df = score_weekly_sales(weekly_sales_df, market_context).select(
        *CITY_WEEK, LABEL
    )
    published_table = StoredTable(spark, f"{output_path}/published_labels", CITY_WEEK)
    existing_df = (
        published_table.read() if published_table.exists() else labels_df.limit(0)
    )
    changes_df = (
        left_join(
            labels_df,
            existing_df.selectExpr(
                *CITY_WEEK, f"{LABEL} AS old_label", "true AS was_published"
            ),
            CITY_WEEK,
        )
        .filter(f"was_published IS NULL OR {LABEL} IS DISTINCT FROM old_label")
        .selectExpr(
            *CITY_WEEK, LABEL, "IF(was_published, 'updated', 'inserted') AS change_kind"
        )
        .withColumn("changed_in", F.lit(refresh_name))
    )
    change_kind = F.when(
        F.col("changed_in") == refresh_name, F.col("change_kind")
    ).otherwise("unchanged")
    return (
        published_table.upsert(changes_df)
        .read()
        .select(*CITY_WEEK, LABEL, change_kind.alias("change_kind"))
    )


def channel_scores_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_cutoff: dt.datetime = FIRST_PUBLICATION,
    refresh_name: str = "refresh",
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Refresh the published recommendations and mark each as inserted, updated or unchanged.

    If nothing is published yet, an initial load uses the rows received before ``first_cutoff``. Use a
    unique ``refresh_name`` for each later refresh, or reuse a name to resume an interrupted one.
    """
    output_path = resolve_output_folder(spark, output_dir)
    inputs = RawInputs.read(spark, data_dir)
    if not StoredTable(spark, f"{output_path}/published_labels").exists():
        refresh_labels(
            inputs.as_of(first_cutoff), output_path, "first publication", rules
        )
    return refresh_labels(inputs, output_path, refresh_name, rules)
