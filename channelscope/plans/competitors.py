"""Mention volume and sentiment metrics for competitor brands, by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_RULES, ScoringRules
from channelscope.functions.aggregates import total
from channelscope.functions.dates import value_at_week_offset
from channelscope.functions.parsing import nan_to_null
from channelscope.functions.rowwise import safe_divide
from channelscope.operators.joins import left_join
from channelscope.operators.reshape import complete_grid
from channelscope.operators.scaling import fit_bounds, min_max_scale
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import stage

REPORT_KEY = ("week_start", "channel", "brand")
# Maps each report measure to its scaled column name.
MEASURES = {
    "mentions_count": "scaled_mentions",
    "share_of_voice": "scaled_voice",
    "sentiment_score": "scaled_sentiment",
}


def filter_keyed_reports(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null week, channel and brand."""
    return reports.filter(" AND ".join(f"{name} IS NOT NULL" for name in REPORT_KEY))


def with_impact(reports: DataFrame) -> DataFrame:
    """Add the scaled measures, ``intensity`` and ``impact``. Bounds are fitted on all reports, even with null keys."""
    bounds = fit_bounds(reports, list(MEASURES))
    return (
        reports.withColumns({name: nan_to_null(name) for name in MEASURES})
        .withColumns(
            {
                alias: min_max_scale(name, bounds[name])
                for name, alias in MEASURES.items()
            }
        )
        .withColumn("intensity", F.col("scaled_mentions") + F.col("scaled_voice"))
        .withColumn("impact", F.col("scaled_sentiment") * F.col("intensity"))
    )


def sum_brand_impacts(reports: DataFrame) -> DataFrame:
    """Sum the impact for each observed combination of week, channel and brand."""
    return (
        filter_keyed_reports(with_impact(reports))
        .groupBy(*REPORT_KEY)
        .agg(total("impact", "impact"))
    )


def pivot_brand_impacts(
    reports: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot impact to one row per reported week and one column per tracked channel and brand, filling gaps with 0."""
    impact_aggs = [
        total("impact", column, channel=channel.retail_name, brand=brand)
        for channel in rules.channels
        for column, brand in channel.impact_columns.items()
    ]
    return (
        filter_keyed_reports(with_impact(reports))
        .groupBy("week_start")
        .agg(*impact_aggs)
    )


def competitor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every competitor report with its intensity and sentiment impact, both between 0 and 2."""
    reports = with_impact(read_table(spark, data_dir, "competitor_signals"))
    return reports.select(
        *REPORT_KEY, "feed_id", *MEASURES.values(), "intensity", "impact"
    )


def weekly_brand_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of every channel-brand pair in every reported week, filling gaps with 0."""
    impacts = stage(
        sum_brand_impacts(read_table(spark, data_dir, "competitor_signals"))
    )
    grid = complete_grid(
        impacts.select("week_start").distinct(),
        impacts.select("channel", "brand").distinct(),
    )
    return left_join(grid, impacts, REPORT_KEY).fillna({"impact": 0.0})


def competitor_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most mentioned brand per channel and week, and whether it changed from seven days earlier."""
    reports = filter_keyed_reports(
        read_table(spark, data_dir, "competitor_signals")
    ).filter("mentions_count IS NOT NULL")
    brand_stats = reports.groupBy(*REPORT_KEY).agg(
        F.sum("mentions_count").alias("mentions"),
        F.avg(nan_to_null("sentiment_score")).alias("sentiment"),
    )
    leaders = (
        brand_stats.groupBy("week_start", "channel")
        .agg(
            F.min(F.struct(-F.col("mentions"), "brand", "mentions", "sentiment")).alias(
                "top"
            ),
            F.sum("mentions").alias("all_mentions"),
            F.count("*").alias("brand_count"),
        )
        .select("*", "top.brand", "top.mentions", "top.sentiment")
    )
    # Reports are not always dated on a Monday, so partition the window by weekday as well.
    weekly_window = Window.partitionBy("channel", F.weekday("week_start")).orderBy(
        "week_start"
    )
    return leaders.select(
        "week_start",
        "channel",
        F.col("brand").alias("leader"),
        F.col("mentions").alias("leader_mentions"),
        safe_divide("mentions", "all_mentions").alias("mention_share"),
        "brand_count",
        F.col("sentiment").alias("leader_sentiment"),
        (value_at_week_offset("brand", -1, weekly_window) != F.col("brand")).alias(
            "lead_changed"
        ),
    )
