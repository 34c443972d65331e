"""Summaries of the weekly channel recommendations over time.

Each query starts from one label per week and city, so the size of a city's window partition is
bounded by the number of calendar weeks.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, LABEL, ScoringRules
from channelscope.functions.aggregates import counts_by_category, total
from channelscope.functions.dates import start_of_quarter, value_at_week_offset
from channelscope.functions.rowwise import (
    arg_max,
    select_by_value,
    safe_divide,
    row_sum,
)
from channelscope.operators.sizing import create_local_dataframe
from channelscope.plans.cities import with_city_tier
from channelscope.plans.scores import filter_labelled_rows, score_city_weeks
from channelscope.sources.tables import RawInputs


def _city_week_window() -> WindowSpec:
    return Window.partitionBy("city_id").orderBy("week_start")


def compute_weekly_labels(
    inputs: RawInputs, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the best channel for each week and city, excluding unlabelled rows."""
    return filter_labelled_rows(score_city_weeks(inputs, rules)).select(
        *CITY_WEEK, LABEL
    )


def get_latest_recommendations(
    scored: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return each city's latest labelled week, with the previous week's label and the lead over the runner-up."""
    scores_desc = F.sort_array(F.array(*rules.columns("combined")), asc=False)
    weeks = filter_labelled_rows(scored).select(
        "city_id",
        "week_start",
        LABEL,
        (F.get(scores_desc, 0) - F.get(scores_desc, 1)).alias("score_lead"),
    )
    return (
        weeks.withColumn(
            "previous_channel", value_at_week_offset(LABEL, -1, _city_week_window())
        )
        .withColumn("later_week", F.lead("week_start").over(_city_week_window()))
        .filter("later_week IS NULL")
        .select("city_id", "week_start", LABEL, "previous_channel", "score_lead")
    )


def city_best_channel(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return one overall recommendation per city: the channel that won the most weeks, plus the latest winner."""
    win_columns = rules.columns("wins")
    city_stats = (
        compute_weekly_labels(RawInputs.read(spark, data_dir), rules)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("labelled_weeks"),
            *counts_by_category("week_start", LABEL, rules.labels, win_columns),
            F.max("week_start").alias("latest_week"),
            F.max_by(LABEL, "week_start").alias("latest_channel"),
        )
        .withColumn("weeks_won", F.array_max(F.array(*win_columns)))
    )
    return city_stats.select(
        "city_id",
        "labelled_weeks",
        sum((F.col(name) > 0).cast("bigint") for name in win_columns).alias(
            "distinct_winners"
        ),
        arg_max(win_columns, rules.labels).alias("best_channel"),
        "weeks_won",
        safe_divide("weeks_won", "labelled_weeks").alias("win_share"),
        "latest_week",
        "latest_channel",
    )


def channel_streaks(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Find each city's streaks of consecutive weeks with the same best channel. An unlabelled week ends a streak."""
    window = _city_week_window()
    is_streak_start = ~value_at_week_offset(LABEL, -1, window).eqNullSafe(F.col(LABEL))
    return (
        compute_weekly_labels(RawInputs.read(spark, data_dir), rules)
        .withColumn("opened", F.when(is_streak_start, F.col("week_start")))
        .withColumn("next_channel", value_at_week_offset(LABEL, 1, window))
        .withColumn("first_week", F.max("opened").over(window))
        .filter(~F.col("next_channel").eqNullSafe(F.col(LABEL)))
        .selectExpr(
            "city_id",
            "first_week",
            "week_start AS last_week",
            LABEL,
            "datediff(week_start, first_week) div 7 + 1 AS weeks",
            "next_channel",
        )
    )


def channel_transitions(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count week-to-week transitions between best channels, including self-transitions and zero-count pairs."""
    transition_keys = ("from_channel", "to_channel")
    per_city = (
        compute_weekly_labels(RawInputs.read(spark, data_dir), rules)
        .select(
            "city_id",
            F.col(LABEL).alias("from_channel"),
            value_at_week_offset(LABEL, 1, _city_week_window()).alias("to_channel"),
        )
        .filter("to_channel IS NOT NULL")
        .groupBy("city_id", *transition_keys)
        .agg(F.count("*").alias("transitions"))
        .select(*transition_keys, "transitions", F.lit(1).alias("city_count"))
    )
    zero_counts = create_local_dataframe(
        spark,
        [(*pair, 0, 0) for pair in itertools.product(rules.labels, repeat=2)],
        per_city.schema,
    )
    return (
        per_city.union(zero_counts)
        .groupBy(*transition_keys)
        .agg(total("transitions", "transitions"), total("city_count", "city_count"))
        .withColumn(
            "departures", F.sum("transitions").over(Window.partitionBy("from_channel"))
        )
        .withColumn("probability", safe_divide("transitions", "departures"))
        .drop("departures")
    )


def winner_share_by_tier(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each channel's win share by quarter and city tier. A null quarter or tier marks a subtotal."""
    inputs = RawInputs.read(spark, data_dir)
    per_city = (
        compute_weekly_labels(inputs, rules)
        .groupBy(
            "city_id", start_of_quarter("week_start").alias("quarter_start"), LABEL
        )
        .agg(F.count("*").alias("wins"))
    )
    grouping_sets = [
        ["quarter_start", "city_tier", LABEL],
        ["city_tier", LABEL],
        ["quarter_start", LABEL],
        [LABEL],
    ]
    return (
        with_city_tier(per_city, inputs.cities)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.sum("wins").alias("wins"), F.count_distinct("city_id").alias("city_count")
        )
        .withColumn(
            "all_wins",
            F.sum("wins").over(Window.partitionBy("quarter_start", "city_tier")),
        )
        .withColumn("win_share", safe_divide("wins", "all_wins"))
        .drop("all_wins")
    )


def recommended_vs_top_selling(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count how often each recommended channel was the top seller in the same week and in the next."""
    sales_columns = rules.columns("sales")
    weeks = score_city_weeks(RawInputs.read(spark, data_dir), rules).select(
        *CITY_WEEK,
        LABEL,
        *sales_columns,
        arg_max(sales_columns, rules.labels).alias("top_seller"),
        row_sum(sales_columns).alias("all_sales"),
    )
    next_week_exprs = {
        f"next_{name}": value_at_week_offset(name, 1, _city_week_window())
        for name in (*sales_columns, "top_seller", "all_sales")
    }
    next_recommended_sales = select_by_value(
        LABEL, dict(zip(rules.labels, rules.columns("next_sales"), strict=True))
    )
    return (
        filter_labelled_rows(weeks.withColumns(next_week_exprs))
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("recommendations"),
            F.count_if(F.col("top_seller") == F.col(LABEL)).alias("same_week_hits"),
            F.count("next_top_seller").alias("followed"),
            F.count_if(F.col("next_top_seller") == F.col(LABEL)).alias(
                "next_week_hits"
            ),
            F.sum(next_recommended_sales).alias("own_sales"),
            F.sum("next_all_sales").alias("all_sales"),
        )
        .withColumn("next_week_sales_share", safe_divide("own_sales", "all_sales"))
        .drop("own_sales", "all_sales")
    )
