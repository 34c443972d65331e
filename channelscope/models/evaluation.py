"""Evaluate deployed model versions using the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.functions.rowwise import safe_divide
from channelscope.models.metrics import (
    confusion_counts,
    full_confusion_matrix,
    metric_rows,
    report_rows,
)
from channelscope.operators.joins import left_join
from channelscope.operators.sizing import broadcast_if_small
from channelscope.plans.cities import with_city_tier
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import read_table, read_tables
from channelscope.sources.workspace import resolve_output_folder, stage

IS_EVALUABLE = "actual_label IS NOT NULL AND predicted_label IS NOT NULL"
IS_CORRECT = "actual_label = predicted_label"


def deduplicate_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return one prediction per case and version. Duplicates are exact, so only the required columns are shuffled."""
    return log_df.selectExpr("case_id", "version_id", *columns).distinct()


def _confusion_counts_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "prediction_log").filter(IS_EVALUABLE)
    return confusion_counts(
        deduplicate_predictions(log_df, "actual_label", "predicted_label"),
        ["version_id"],
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model version's confusion matrix of actual and predicted channels, including zero-count cells."""
    return full_confusion_matrix(
        stage(_confusion_counts_by_version(spark, data_dir)), ["version_id"]
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model version's per-class precision, recall, F1 and support, along with accuracy and both averages."""
    return report_rows(_confusion_counts_by_version(spark, data_dir), ["version_id"])


def evaluation_metric_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each version's evaluation results into ``version_metrics`` as the named metrics used for run selection."""
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/version_metrics",
        ["version_id", "metric_name"],
    )
    return table.upsert(
        metric_rows(classification_report(spark, data_dir), ["version_id"])
    ).read()


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's accuracy per city tier alongside its overall accuracy."""
    log_df, cities_df = read_tables(spark, data_dir, "prediction_log", "cities")
    city_counts_df = (
        deduplicate_predictions(
            log_df.filter(IS_EVALUABLE), "city_id", f"{IS_CORRECT} AS is_right"
        )
        .groupBy("version_id", "city_id")
        .agg(F.count("*").alias("cases"), F.count_if("is_right").alias("correct"))
    )
    version_window = Window.partitionBy("version_id")
    return (
        with_city_tier(city_counts_df, cities_df)
        .groupBy("version_id", "city_tier")
        .agg(F.sum("cases").alias("cases"), F.sum("correct").alias("correct"))
        .withColumn("accuracy", safe_divide("correct", "cases"))
        .withColumn(
            "version_accuracy",
            F.sum("correct").over(version_window) / F.sum("cases").over(version_window),
        )
    )


def paired_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version with its predecessor on the logged cases that both scored."""
    log_df, versions_df = read_tables(
        spark, data_dir, "prediction_log", "model_versions"
    )
    history_window = Window.partitionBy("model_name").orderBy(
        "created_at", "version_no"
    )
    pairs_df = versions_df.select(
        F.col("version_id").alias("candidate_id"),
        F.lag("version_id").over(history_window).alias("champion_id"),
        "model_name",
        F.col("version_no").alias("candidate_version"),
        F.lag("version_no").over(history_window).alias("champion_version"),
    ).filter("champion_id IS NOT NULL")
    # A version is in at most two pairs. Grouping by pair and case aligns and deduplicates predictions in one step.
    pair_members_df = pairs_df.selectExpr(
        "candidate_id", "explode(array(candidate_id, champion_id)) AS version_id"
    )
    outcomes_df = (
        log_df.filter(IS_EVALUABLE)
        .join(broadcast_if_small(pair_members_df), "version_id")
        .groupBy("candidate_id", "case_id")
        .agg(
            F.expr(
                f"bool_or({IS_CORRECT}) FILTER (WHERE version_id = candidate_id) AS candidate_right"
            ),
            F.expr(
                f"bool_or({IS_CORRECT}) FILTER (WHERE version_id != candidate_id) AS champion_right"
            ),
        )
        .filter("candidate_right IS NOT NULL AND champion_right IS NOT NULL")
        .groupBy("candidate_id")
        .agg(
            F.expr("count(*) AS shared_cases"),
            F.expr(
                "count_if(candidate_right AND NOT champion_right) AS only_candidate_right"
            ),
            F.expr(
                "count_if(champion_right AND NOT candidate_right) AS only_champion_right"
            ),
            F.expr("avg(int(candidate_right)) AS candidate_accuracy"),
            F.expr("avg(int(champion_right)) AS champion_accuracy"),
        )
    )
    return (
        left_join(pairs_df, outcomes_df, ["candidate_id"])
        .fillna(0, ["shared_cases", "only_candidate_right", "only_champion_right"])
        .withColumn("promote", F.expr("only_candidate_right > only_champion_right"))
        .drop("candidate_id", "champion_id")
    )
