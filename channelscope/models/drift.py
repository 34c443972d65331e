"""Measure feature drift and prediction drift against a baseline period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.functions.dates import start_of_month
from channelscope.functions.parsing import nan_to_null
from channelscope.functions.rowwise import safe_divide
from channelscope.models.evaluation import deduplicate_predictions
from channelscope.operators.distribution import with_running_totals
from channelscope.operators.joins import left_join
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources.schemas import FEATURES
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import stage

BASELINE_END = dt.date(2022, 1, 1)
PERIODS = ("baseline", "current")


def compare_distributions(
    df: DataFrame, features: Sequence[str], is_baseline: Column
) -> DataFrame:
    """Compute each feature's counts and means per period, and the exact Kolmogorov-Smirnov distance between periods."""
    values_df = df.select(
        is_baseline.alias("is_baseline"),
        F.posexplode(F.array(*features)).alias("position", "value"),
    )
    counts_df = stage(
        values_df.groupBy("position", nan_to_null("value").alias("value")).agg(
            F.expr("count_if(is_baseline) AS baseline"),
            F.expr("count_if(NOT is_baseline) AS current"),
        )
    )
    count_exprs = {
        f"{period}_count": f"sum({period}) FILTER (WHERE value IS NOT NULL)"
        for period in PERIODS
    }
    count_exprs |= {
        f"{period}_missing": f"sum({period}) FILTER (WHERE value IS NULL)"
        for period in PERIODS
    }
    mean_exprs = {
        f"{period}_mean": f"try_divide(sum(value * {period}), {count_exprs[f'{period}_count']})"
        for period in PERIODS
    }
    summary_df = counts_df.groupBy("position").agg(
        *(
            F.expr(f"{sql} AS {name}")
            for name, sql in (count_exprs | mean_exprs).items()
        )
    )

    cdf_diff = F.abs(
        safe_divide("baseline_so_far", "baseline_total")
        - safe_divide("current_so_far", "current_total")
    )
    cumulative_df = with_running_totals(
        counts_df.filter("value IS NOT NULL"), ["position"], "value", PERIODS
    )
    distances_df = cumulative_df.groupBy("position").agg(
        F.max(cdf_diff).alias("ks_distance")
    )

    feature_names_df = create_local_dataframe(
        df.sparkSession, enumerate(features), "position int, feature string"
    )
    comparison_df = left_join(
        left_join(feature_names_df, summary_df, ["position"]),
        distances_df,
        ["position"],
    )
    return comparison_df.fillna(0, list(count_exprs)).drop("position")


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: dt.date = BASELINE_END
) -> DataFrame:
    """Measure each model feature's drift between the weeks before ``baseline_end`` and the remaining weeks."""
    features_df = read_table(spark, data_dir, "feature_rows")
    return compare_distributions(
        features_df, FEATURES, F.col("week_start") < baseline_end
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version's monthly distribution of predicted channels with that of its first month.

    ``shift`` is the total variation distance: the share of predictions that would have to change to match the baseline.
    """
    log_df = read_table(spark, data_dir, "prediction_log").filter(
        "predicted_label IS NOT NULL"
    )
    predictions_df = deduplicate_predictions(
        log_df.withColumn("month_start", start_of_month("scored_at")),
        "month_start",
        "predicted_label",
    )
    month_window = Window.partitionBy("version_id", "month_start")
    label_window = Window.partitionBy("version_id", "predicted_label")
    return (
        predictions_df.groupBy("version_id", "month_start", "predicted_label")
        .agg(F.count("*").alias("cases"))
        .withColumn(
            "baseline_month",
            F.min("month_start").over(Window.partitionBy("version_id")),
        )
        .withColumn("share", F.col("cases") / F.sum("cases").over(month_window))
        .withColumn(
            "baseline_share",
            F.max(F.expr("IF(month_start = baseline_month, share, 0)")).over(
                label_window
            ),
        )
        .groupBy("version_id", "month_start")
        .agg(
            F.sum("cases").alias("cases"),
            F.min("baseline_month").alias("baseline_month"),
            # Share differences sum to zero, so the positive ones add up to half the total absolute difference.
            F.expr("sum(greatest(share - baseline_share, 0)) AS shift"),
            F.expr("min(struct(-cases, predicted_label)).predicted_label AS top_label"),
        )
    )
