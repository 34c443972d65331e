"""Streaming jobs for the deployed model: file scoring and accuracy monitoring from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import MAIN_MODEL
from channelscope.functions.dates import start_of_week
from channelscope.functions.rowwise import safe_divide
from channelscope.jobs.scoring import score_records, with_outcome
from channelscope.models.ensemble import TreeEnsemble
from channelscope.models.evaluation import IS_EVALUABLE, IS_CORRECT
from channelscope.models.tracking import Tracker, find_model
from channelscope.operators.joins import left_join
from channelscope.operators.sizing import broadcast_if_small, ensure_min_parallelism
from channelscope.sources.schemas import SCORING_DATASET
from channelscope.sources.store import StoredTable
from channelscope.sources.uploads import open_files
from channelscope.sources.workspace import resolve_output_folder, stage
from channelscope.streaming.runner import StreamSettings, run_stream, read_table_stream


def predict_per_file(files_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Return each file's outcome and, if it was scored, its predicted labels in record order.

    Collecting the labels is safe because each array is smaller than its source file.
    """
    validated_df = with_outcome(stage(open_files(files_df)), model)
    ordered_labels = F.sort_array(
        F.collect_list(F.struct("record_no", "predicted_label"))
    )["predicted_label"]
    labels_df = (
        score_records(validated_df, model)
        .groupBy("file_path")
        .agg(ordered_labels.alias("labels"))
    )
    return left_join(validated_df, labels_df, ["file_path"]).selectExpr(
        "file_path",
        "outcome",
        "IF(outcome = 'scored', coalesce(labels, array()), NULL) AS predictions",
    )


def stream_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
    model_name: str = MAIN_MODEL,
) -> DataFrame:
    """Score feature files as they arrive, and append each file's result to ``scored_files`` exactly once.

    A file that is empty, malformed or missing a feature is recorded with that outcome and does not stop the stream.
    """
    tracker = Tracker(spark, resolve_output_folder(spark, output_dir), data_dir)
    _, model = find_model(tracker.read("model_versions"), model_name)
    table = StoredTable(spark, f"{tracker.location}/scored_files")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes().get("batch_id", -1):
            table.append(
                predict_per_file(ensure_min_parallelism(batch_df, "file_path"), model),
                {"batch_id": batch_id},
            )

    files_df = read_table_stream(spark, data_dir, "landing_files", pace).filter(
        F.col("dataset") == SCORING_DATASET
    )
    return run_stream(files_df, "append", score_batch, table, pace)


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Deduplicate predictions and upsert each version's weekly cases, failures and accuracy into ``model_accuracy``."""
    count_exprs = {
        "cases": "count(*)",
        "failed": "count_if(predicted_label IS NULL)",
        "judged": f"count_if({IS_EVALUABLE})",
        "correct": f"count_if({IS_CORRECT})",
    }
    weekly_counts_df = (
        read_table_stream(spark, data_dir, "prediction_log", pace)
        .dropDuplicates(["case_id", "version_id"])
        .groupBy("version_id", start_of_week("scored_at").alias("week_start"))
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()))
    )
    tracker = Tracker(spark, resolve_output_folder(spark, output_dir), data_dir)
    table = StoredTable(
        spark, f"{tracker.location}/model_accuracy", ["version_id", "week_start"]
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Reload the registry for each micro-batch to resolve the names of newly registered versions.
        versions_df = tracker.read("model_versions")
        enriched_df = left_join(
            batch_df,
            broadcast_if_small(
                versions_df.select("version_id", "model_name", "version_no")
            ),
            ["version_id"],
        )
        accuracy = safe_divide("correct", "judged").alias("accuracy")
        table.upsert(
            enriched_df.select(
                *table.keys, "model_name", "version_no", *count_exprs, accuracy
            )
        )

    return run_stream(weekly_counts_df, "update", upsert_batch, table, pace)
