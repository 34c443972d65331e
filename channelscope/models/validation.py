"""Out-of-sample evaluation: cross-validation, backtesting, hyperparameter tuning and next-week forecasting.

These jobs fit several models each for comparison only, so they use fewer boosting rounds than the
production model. Independent models are fitted concurrently.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, LABEL
from channelscope.errors import NoTrainingRows
from channelscope.functions.dates import start_of_half_year
from channelscope.models.binning import level_counts
from channelscope.models.boosting import BinnedRows, fit_boosted_trees
from channelscope.models.features import (
    MODEL_INPUTS,
    VALIDATION_START,
    read_labelled_feature_rows,
)
from channelscope.models.growth import BoostingParams
from channelscope.models.inference import with_prediction
from channelscope.models.metrics import collect_metrics, confusion_counts, report_rows
from channelscope.models.tracking import Run, Tracker, utc_now
from channelscope.operators.sizing import collect_distinct_dates, create_local_dataframe
from channelscope.operators.splitting import with_fold
from channelscope.plans.scores import filter_labelled_rows
from channelscope.session import run_concurrently
from channelscope.sources.store import StoredTable, publish
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import resolve_output_folder, stage

TRIAL_ROUNDS = 20
TRIAL_DEPTHS = (3, 6)
TRIAL_RATE_PERCENTS = (10, 30)
FOLDS = 3
BACKTEST_START = dt.date(2022, 1, 1)
FORECAST_PARAMS = BoostingParams(rounds=TRIAL_ROUNDS, max_depth=4, learning_rate=0.3)
RECENT_WEEKS = 4


def _fit_and_predict(
    training: DataFrame, held_out: DataFrame, params: BoostingParams
) -> DataFrame:
    """Fit a model and add ``predicted_label`` (null without training data) and ``train_rows`` to the held-out rows."""
    try:
        model = fit_boosted_trees(training, MODEL_INPUTS, LABEL, params)
    except NoTrainingRows:
        return held_out.selectExpr(
            "*", "string(NULL) AS predicted_label", "0L AS train_rows"
        )
    return with_prediction(held_out, model.ensemble()).selectExpr(
        "*", f"{model.training_rows}L AS train_rows"
    )


def _predict_out_of_fold(
    df: DataFrame, splits: Sequence[tuple[Column, Column]], params: BoostingParams
) -> DataFrame:
    """Fit a model for each (training filter, held-out filter) split and union the held-out predictions."""
    fit_jobs = [
        functools.partial(
            _fit_and_predict, df.filter(is_training), df.filter(is_held_out), params
        )
        for is_training, is_held_out in splits or [(F.lit(False), F.lit(False))]
    ]
    predictions_df = functools.reduce(
        DataFrame.union, run_concurrently(df.sparkSession, *fit_jobs)
    )
    return predictions_df.withColumnRenamed(LABEL, "actual_label")


def cross_validate_model(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, rounds: int = TRIAL_ROUNDS
) -> DataFrame:
    """Return out-of-fold predictions for all labelled rows, using k-fold cross-validation grouped by city."""
    params = BoostingParams(rounds=rounds)
    labelled_df = with_fold(
        read_labelled_feature_rows(spark, data_dir), ["city_id"], folds, params.seed
    )
    splits = [(F.col("fold") != fold, F.col("fold") == fold) for fold in range(folds)]
    return _predict_out_of_fold(labelled_df, splits, params).select(
        "row_id", "city_id", "fold", "actual_label", "predicted_label"
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: dt.date = BACKTEST_START,
    rounds: int = TRIAL_ROUNDS,
) -> DataFrame:
    """Run an expanding-window backtest, predicting each half-year with a model trained on all earlier weeks.

    Writes the predictions to ``backtest_predictions`` and each period's accuracy to ``backtest_accuracy``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    labelled_df = read_labelled_feature_rows(spark, data_dir).withColumn(
        "period_start", start_of_half_year("week_start")
    )
    week = F.col("week_start")
    periods = collect_distinct_dates(labelled_df.filter(week >= start), "period_start")
    splits = [
        (
            week < period,
            (week >= max(start, period)) & (F.col("period_start") == period),
        )
        for period in periods
    ]
    predictions_df = _predict_out_of_fold(
        labelled_df, splits, BoostingParams(rounds=rounds)
    ).select("row_id", "period_start", "train_rows", "actual_label", "predicted_label")
    published_df = publish(predictions_df, f"{output_path}/backtest_predictions")
    accuracy_df = published_df.groupBy("period_start", "train_rows").agg(
        F.expr("count(*) AS cases"),
        F.expr("avg(int(actual_label = predicted_label)) AS accuracy"),
    )
    publish(accuracy_df, f"{output_path}/backtest_accuracy")
    return published_df


def tune_channel_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_start: dt.date = VALIDATION_START,
    rounds: int = TRIAL_ROUNDS,
) -> DataFrame:
    """Grid search tree depth and learning rate on a time-based split, flagging the best trial by weighted F1.

    Each trial is logged with its saved model as a run of one new experiment, so that the
    registration job picks up the best. That model is also published as ``best_model``.
    """
    tracker = Tracker(
        spark, resolve_output_folder(spark, output_dir), data_dir, inputs_optional=True
    )
    experiment_name = f"tuning-{uuid.uuid4().hex[:12]}"
    labelled_df = read_labelled_feature_rows(spark, data_dir)
    is_training = F.col("week_start") < validation_start
    training = BinnedRows.prepare(labelled_df.filter(is_training), MODEL_INPUTS, LABEL)
    validation_df = labelled_df.filter(~is_training).withColumnRenamed(
        LABEL, "actual_label"
    )

    def run_trial(depth: int, rate_percent: int) -> Run:
        started_at = utc_now()
        artifact_uri = tracker.artifact_uri(
            experiment_name, f"depth{depth}-rate{rate_percent}"
        )
        params = BoostingParams(
            rounds=rounds, max_depth=depth, learning_rate=rate_percent / 100
        )
        model = training.fit(params)
        model.save(spark, f"{artifact_uri}/model")
        predictions_df = with_prediction(validation_df, model.ensemble()).withColumn(
            "split", F.lit("validation")
        )
        metrics = collect_metrics(
            report_rows(confusion_counts(predictions_df, ["split"]), ["split"])
        )
        return Run(artifact_uri, started_at, params.as_run_params(), metrics)

    param_grid = list(itertools.product(TRIAL_DEPTHS, TRIAL_RATE_PERCENTS))
    trials = (
        functools.partial(run_trial, *trial_params) for trial_params in param_grid
    )
    train_count, (*runs, validation_count) = training.row_count, run_concurrently(
        spark, *trials, validation_df.count
    )
    tracker.record_runs(experiment_name, runs)
    best_run = max(runs, key=lambda run: run.metrics.get("f1_score", 0.0))
    publish(
        StoredTable(spark, f"{best_run.artifact_uri}/model").read(),
        f"{tracker.location}/best_model",
    )
    return create_local_dataframe(
        spark,
        [
            (
                *trial_params,
                train_count,
                validation_count,
                *map(run.metrics.get, ("accuracy", "f1_score")),
                run is best_run,
            )
            for trial_params, run in zip(param_grid, runs, strict=True)
        ],
        "max_depth int, learning_rate_pct int, train_rows bigint, validation_rows bigint,"
        " accuracy double, f1_score double, is_best boolean",
    )


def _build_city_history_features(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build lag features per city and week (last non-null values and channel win rates) from strictly earlier weeks."""
    measure_cols = [
        *DEFAULT_RULES.columns("sales"),
        *DEFAULT_RULES.columns("frequency"),
    ]
    win_rates = {
        f"won_{code}": F.avg((F.col(LABEL) == label).cast("int"))
        for code, label in enumerate(labels)
    }
    # Aggregate to one row per week so each city's window partition is bounded by the number of weeks.
    weekly_df = df.groupBy(*CITY_WEEK).agg(
        *(F.expr(f"max(nanvl({name}, NULL)) AS {name}") for name in measure_cols),
        *(win_rate.alias(name) for name, win_rate in win_rates.items()),
    )

    def lookback_window(weeks_back: int | str = "UNBOUNDED") -> str:
        return f"OVER (PARTITION BY city_id ORDER BY week_start ROWS BETWEEN {weeks_back} PRECEDING AND 1 PRECEDING)"

    return weekly_df.selectExpr(
        *CITY_WEEK,
        f"count(*) {lookback_window()} AS history_weeks",
        *(
            f"last({name}, true) {lookback_window()} AS last_{name}"
            for name in (*measure_cols, *win_rates)
        ),
        *(
            f"avg({name}) {lookback_window(RECENT_WEEKS)} AS recent_{name}"
            for name in win_rates
        ),
        *(f"avg({name}) {lookback_window()} AS overall_{name}" for name in win_rates),
    )


def next_week_channel_forecast(
    spark: SparkSession, data_dir: str, forecast_start: dt.date = VALIDATION_START
) -> DataFrame:
    """Forecast each city's best channel one week ahead, for labelled weeks on or after ``forecast_start``."""
    features_df = read_table(spark, data_dir, "feature_rows")
    is_training = F.col("week_start") < forecast_start
    history_df = _build_city_history_features(
        features_df, sorted(level_counts(features_df.filter(is_training), LABEL))
    )
    feature_cols = [name for name in history_df.columns if name not in CITY_WEEK]
    labelled_df = stage(
        filter_labelled_rows(features_df)
        .select("row_id", *CITY_WEEK, LABEL)
        .join(history_df, list(CITY_WEEK))
    )
    model = fit_boosted_trees(
        labelled_df.filter(is_training), feature_cols, LABEL, FORECAST_PARAMS
    )
    return with_prediction(
        labelled_df.filter(~is_training), model.ensemble()
    ).selectExpr(
        "row_id",
        "city_id",
        "week_start",
        "history_weeks",
        f"{LABEL} AS actual_label",
        "predicted_label",
    )
