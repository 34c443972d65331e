"""Streaming sales jobs: weekly aggregates, the join with market factors, and current recommendations per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, ScoringRules
from channelscope.operators.reshape import replicate_rows
from channelscope.plans.panel import MarketContext, clean_market_factors
from channelscope.plans.recommendations import get_latest_recommendations
from channelscope.plans.sales import (
    channel_totals,
    overall_totals,
    pivot_weekly_sales,
    filter_valid_sales,
)
from channelscope.plans.scores import score_weekly_sales
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import RawInputs
from channelscope.sources.workspace import resolve_output_folder, stage
from channelscope.streaming.runner import (
    StreamSettings,
    upsert_stream,
    run_stream,
    read_table_stream,
)

# A sale is late if it arrives at least this many days after the start of its week.
LATE_AFTER_DAYS = 8
JOINED_FACTORS = ("avg_temp_c", "rainfall_mm", "festival")


def stream_weekly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert sales and units per week, city and channel into ``live_weekly_sales``, with counts of late rows."""
    totals_df = (
        filter_valid_sales(
            read_table_stream(spark, data_dir, "retail_sales", pace), rules
        )
        .groupBy(*CITY_WEEK)
        .agg(
            *channel_totals(rules),
            F.count("*").alias("row_count"),
            F.count_if(
                F.datediff("received_at", "week_start") >= LATE_AFTER_DAYS
            ).alias("late_rows"),
        )
    )
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/live_weekly_sales",
        CITY_WEEK,
    )
    return upsert_stream(totals_df, table, pace)


def _summarize_for_scaling(weekly_df: DataFrame, rules: ScoringRules) -> DataFrame:
    """Reduce complete weeks to per-week min/max rows and distinct cities, preserving the scaling bounds."""
    sales_cols = rules.columns("sales")
    min_max_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            *(agg_fn(name).alias(name) for name in sales_cols),
        )
        for kind, agg_fn in (("lowest", F.min), ("highest", F.max))
    )
    min_max_df = (
        weekly_df.groupBy("week_start")
        .agg(F.array(*min_max_structs).alias("ends"))
        .selectExpr("week_start", "inline(ends)")
    )
    return min_max_df.unionByName(
        weekly_df.select("city_id").distinct(), allowMissingColumns=True
    )


def stream_current_recommendation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Keep ``current_recommendations`` current: each city's latest best channel, the one before, and its lead.

    A batch rescores only the cities it has sales for, unless it moves a minimum or maximum; then all
    cities are rescored. To tell which, the extremes are kept per week and renewed only for the weeks that
    the batch touches. The other inputs are read once, when the job starts.
    """
    output_path = resolve_output_folder(spark, output_dir)
    market = MarketContext.prepare(RawInputs.read(spark, data_dir), rules)
    weekly_table = StoredTable(spark, f"{output_path}/recommendation_sales", CITY_WEEK)
    summary_table = StoredTable(
        spark, f"{output_path}/recommendation_outline", [*CITY_WEEK, "kind"]
    )
    recommendations_table = StoredTable(
        spark, f"{output_path}/current_recommendations", ["city_id"]
    )
    previous_bounds = None

    def rescore_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal previous_bounds
        summary_table.upsert(
            _summarize_for_scaling(
                weekly_table.upsert(batch_df).read_touched(["week_start"]), rules
            )
        )
        bounds = market.bounds(stage(summary_table.read()))
        rescore_all = bounds != previous_bounds
        sales_df = (
            weekly_table.read()
            if rescore_all
            else weekly_table.read_touched(["city_id"])
        )
        latest_df = get_latest_recommendations(
            score_weekly_sales(sales_df, market, bounds), rules
        )
        (
            recommendations_table.replace
            if rescore_all
            else recommendations_table.upsert
        )(latest_df)
        previous_bounds = bounds

    totals_df = pivot_weekly_sales(
        read_table_stream(spark, data_dir, "retail_sales", pace), rules
    )
    return run_stream(
        totals_df.drop(*rules.columns("units")),
        "update",
        rescore_batch,
        recommendations_table,
        pace,
    )


def _join_with_multiplicity(combined_df: DataFrame) -> DataFrame:
    """Left-join sales to market factors, recording each row's multiplicity in ``copies``.

    Each city-week that has factors also gets a tombstone (``copies = 0``) to retract any earlier unmatched row.
    """
    sales_df = combined_df.filter("NOT is_factor").select(
        *CITY_WEEK, "total_sales", "total_units"
    )
    factors_df = combined_df.filter("is_factor").selectExpr(
        *CITY_WEEK, *JOINED_FACTORS, "true AS has_factors", "copies"
    )
    factor_keys_df = factors_df.select(*CITY_WEEK).distinct()
    unmatched_df = sales_df.join(factor_keys_df, list(CITY_WEEK), "anti").selectExpr(
        "*", "false AS has_factors", "1L AS copies"
    )
    tombstones_df = factor_keys_df.selectExpr(
        "*", "false AS has_factors", "0L AS copies"
    )
    # Unlike a left join, an inner join can split a skewed partition when one city-week has many factor rows.
    matched_df = sales_df.join(factors_df, list(CITY_WEEK))
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True).unionByName(
        tombstones_df, allowMissingColumns=True
    )


def stream_sales_with_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Incrementally join weekly sales to market factors. Either may arrive first, and factors may never arrive.

    Spark's stream-stream outer join requires a watermark and cannot retract an unmatched row.
    Instead, both streams are unioned into one aggregation, and each micro-batch rejoins the affected city-weeks.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sales_df = filter_valid_sales(
        read_table_stream(spark, data_dir, "retail_sales", pace)
    )
    factors_df = clean_market_factors(
        read_table_stream(spark, data_dir, "market_factors", pace)
    ).dropna(subset=list(CITY_WEEK))
    state_table = StoredTable(
        spark,
        f"{output_path}/sales_and_factors",
        [*CITY_WEEK, "is_factor", *JOINED_FACTORS],
    )
    joined_table = StoredTable(
        spark,
        f"{output_path}/sales_with_factors",
        [*CITY_WEEK, "has_factors", *JOINED_FACTORS],
    )
    totals_df = (
        sales_df.withColumn("is_factor", F.lit(False))
        .unionByName(
            factors_df.withColumn("is_factor", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*state_table.keys)
        .agg(*overall_totals(), F.count("*").alias("copies"))
    )

    def rejoin_batch(batch_df: DataFrame, _: int) -> None:
        joined_table.upsert(
            _join_with_multiplicity(
                state_table.upsert(batch_df).read_touched(CITY_WEEK)
            )
        )

    return replicate_rows(
        run_stream(totals_df, "update", rejoin_batch, joined_table, pace), "copies"
    )
