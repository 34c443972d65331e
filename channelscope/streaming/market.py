"""Streaming aggregations of consumer responses and competitor reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_RULES, HIGH_PRICE_SENSITIVITY, ScoringRules
from channelscope.functions.aggregates import counts_by_category, count_where, total
from channelscope.functions.parsing import nan_to_null
from channelscope.functions.rowwise import safe_divide
from channelscope.operators.reshape import unpivot
from channelscope.operators.scaling import Bounds, fit_bounds, min_max_scale
from channelscope.plans.competitors import MEASURES, REPORT_KEY, filter_keyed_reports
from channelscope.plans.consumers import filter_consumers_with_city
from channelscope.sources.store import StoredTable
from channelscope.sources.workspace import resolve_output_folder
from channelscope.streaming.runner import (
    StreamSettings,
    upsert_stream,
    run_stream,
    read_table_stream,
)

SENTIMENT = "sentiment_score"
INTENSITY_MEASURES = ("mentions_count", "share_of_voice")
# Impacts within this tolerance of 0 are treated as rounding error.
NEGLIGIBLE_IMPACT = 1e-9


def stream_consumer_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``consumer_counts``: exact distinct customer counts, preferences and price sensitivity per city.

    Streaming aggregations do not support distinct counts. Instead, customers are deduplicated using state
    partitioned by city and customer, then counted in the same aggregation as the responses.
    """
    responses = filter_consumers_with_city(
        read_table_stream(spark, data_dir, "consumer_behavior", pace)
    )
    city_customers = responses.filter("customer_id IS NOT NULL").selectExpr(
        "city_id", "customer_id AS new_customer"
    )
    counts = (
        responses.unionByName(city_customers.dropDuplicates(), allowMissingColumns=True)
        .groupBy("city_id")
        .agg(
            count_where("new_customer", "unique_customers"),
            *counts_by_category(
                "customer_id",
                "preferred_channel",
                rules.consumer_names,
                rules.columns("customers"),
            ),
            total("purchase_frequency", "total_frequency"),
            count_where(
                "customer_id",
                "high_price_answers",
                price_sensitivity=HIGH_PRICE_SENSITIVITY,
            ),
        )
        .withColumn(
            "high_price_share", safe_divide("high_price_answers", "unique_customers")
        )
        .drop("high_price_answers")
    )
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/consumer_counts",
        ["city_id"],
    )
    return upsert_stream(counts, table, pace)


def summarize_reports(reports: DataFrame) -> DataFrame:
    """Aggregate by week, channel and brand: min/max per measure, plus means and covariances of complete reports."""
    complete_filter = (
        f"FILTER (WHERE {' AND '.join(f'{name} IS NOT NULL' for name in MEASURES)})"
    )
    agg_exprs = [
        "count(*) AS reports",
        f"count(*) {complete_filter} AS complete_reports",
        *(
            f"{agg_func}({name}) AS {agg_func}_{name}"
            for name in MEASURES
            for agg_func in ("min", "max")
        ),
        *(f"avg({name}) {complete_filter} AS mean_{name}" for name in MEASURES),
        *(
            f"covar_pop({SENTIMENT}, {name}) {complete_filter} AS covariance_{name}"
            for name in INTENSITY_MEASURES
        ),
    ]
    cleaned_df = reports.withColumns({name: nan_to_null(name) for name in MEASURES})
    return cleaned_df.groupBy(*REPORT_KEY).agg(*map(F.expr, agg_exprs))


def _mean_scaled_product(measure: str, bounds: Bounds) -> Column:
    """Compute the mean of scaled sentiment times a scaled measure, using E[XY] = E[X]E[Y] + Cov(X, Y)."""
    product_of_means = min_max_scale(
        f"mean_{SENTIMENT}", bounds[SENTIMENT]
    ) * min_max_scale(f"mean_{measure}", bounds[measure])
    return product_of_means + F.col(f"covariance_{measure}") / (
        bounds[SENTIMENT].width * bounds[measure].width
    )


def compute_impacts_from_summaries(summaries: DataFrame) -> DataFrame:
    """Compute total impacts with min-max scaling across all summaries, without reading individual reports."""
    min_max_columns = {name: [f"min_{name}", f"max_{name}"] for name in MEASURES}
    bounds = fit_bounds(
        unpivot(summaries, [], "end", ["min", "max"], min_max_columns), list(MEASURES)
    )
    impact = F.col("complete_reports") * sum(
        _mean_scaled_product(name, bounds) for name in INTENSITY_MEASURES
    )
    return filter_keyed_reports(summaries).select(
        *REPORT_KEY,
        "reports",
        "complete_reports",
        F.when(impact > NEGLIGIBLE_IMPACT, impact).otherwise(0.0).alias("impact"),
    )


def stream_brand_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain ``brand_impacts``, rescaling all earlier weeks whenever a new minimum or maximum arrives.

    The state holds unscaled moments per week, channel and brand, so impacts can be recomputed for any bounds.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    summaries = StoredTable(spark, f"{output_folder}/report_summaries", REPORT_KEY)
    impacts = StoredTable(spark, f"{output_folder}/brand_impacts")

    def update_impacts(batch_df: DataFrame, _: int) -> None:
        impacts.replace(
            compute_impacts_from_summaries(summaries.upsert(batch_df).read())
        )

    summary_stream = summarize_reports(
        read_table_stream(spark, data_dir, "competitor_signals", pace)
    )
    return run_stream(summary_stream, "update", update_impacts, impacts, pace)
