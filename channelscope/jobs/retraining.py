"""Drift-triggered model retraining."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from channelscope.config import MAIN_MODEL
from channelscope.errors import NoTrainingRows
from channelscope.functions.dates import date_literal
from channelscope.jobs.promotion import Verdict, challenge_serving_version
from channelscope.jobs.registration import register_run
from channelscope.jobs.training import run_training
from channelscope.models.drift import compare_distributions
from channelscope.models.growth import BoostingParams
from channelscope.models.tracking import Tracker
from channelscope.operators.sizing import collect_distinct_dates, create_local_dataframe
from channelscope.operators.splitting import held_out
from channelscope.plans.scores import filter_labelled_rows
from channelscope.sources.schemas import FEATURES
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import resolve_output_folder

WEEKS_PER_CHECK = 26
# A feature has drifted if its KS distance reaches this minimum and is statistically significant at this level.
MIN_DRIFT_DISTANCE = 0.1
SIGNIFICANCE = 0.001

CHECK_SCHEMA = (
    "period_start date, period_end date, baseline_start date, drifted_features array<string>, max_distance double,"
    " decision string, serving_version bigint, candidate_version bigint, candidate_accuracy double,"
    " champion_accuracy double"
)


class DriftResponse(NamedTuple):
    """The action taken after a drift check. Candidate fields are set only if a model was retrained."""

    decision: str
    serving_version: int | None
    candidate_version: int | None = None
    candidate_accuracy: float | None = None
    champion_accuracy: float | None = None


def has_drifted(comparison: Row, min_distance: float) -> bool:
    """Return whether a feature has drifted according to the two-sample Kolmogorov-Smirnov test."""
    sample_size_factor = 1 / comparison.baseline_count + 1 / comparison.current_count
    return comparison.ks_distance >= max(
        min_distance, math.sqrt(-math.log(SIGNIFICANCE / 2) / 2 * sample_size_factor)
    )


@dataclass(frozen=True)
class DriftMonitor:
    """Checks successive periods of feature rows for drift and retrains when it is detected."""

    rows: DataFrame
    tracker: Tracker
    model_name: str
    watched: Sequence[str]
    length: dt.timedelta
    min_distance: float
    params: BoostingParams

    def last_day(self, start: dt.date) -> dt.date:
        return start + (self.length - dt.timedelta(days=1))

    def known_by_end_of(self, start: dt.date) -> DataFrame:
        return self.rows.filter(
            F.col("week_start") <= date_literal(self.last_day(start))
        )

    def period(self, start: dt.date) -> DataFrame:
        return self.known_by_end_of(start).filter(
            F.col("week_start") >= date_literal(start)
        )

    def compare(
        self, baseline_start: dt.date, start: dt.date
    ) -> tuple[list[str], float | None]:
        """Return the features that drifted between two periods and the maximum KS distance of any watched feature."""
        combined_df = self.period(baseline_start).union(self.period(start))
        in_baseline = F.col("week_start") < date_literal(start)
        comparisons = (
            compare_distributions(combined_df, self.watched, in_baseline)
            .dropna()
            .collect()
        )
        drifted_features = sorted(
            row.feature for row in comparisons if has_drifted(row, self.min_distance)
        )
        return drifted_features, max(
            (row.ks_distance for row in comparisons), default=None
        )

    def retrain(self, start: dt.date) -> Verdict:
        """Train on all weeks up to the period's end, then challenge the serving model on the period's holdout rows."""
        tracker = self.tracker
        experiment = f"drift-{start}"
        labelled_df = filter_labelled_rows(self.known_by_end_of(start))
        run_training(
            labelled_df, ["row_id"], FEATURES, self.params, tracker, experiment, "run"
        )
        candidate_version = register_run(
            tracker, tracker.best_run_of(experiment), self.model_name
        ).version_no
        holdout_df = held_out(
            filter_labelled_rows(self.period(start)), ["row_id"], self.params.seed
        )
        report_location = f"{tracker.artifact_uri(experiment, 'run')}/promotion_report"
        return challenge_serving_version(
            tracker, holdout_df, self.model_name, candidate_version, report_location
        )

    def react(self, start: dt.date, drift_detected: bool) -> DriftResponse:
        if not drift_detected:
            return DriftResponse(
                "no_drift", self.tracker.serving_version(self.model_name)
            )
        try:
            verdict = self.retrain(start)
        except NoTrainingRows:
            return DriftResponse(
                "no_labels", self.tracker.serving_version(self.model_name)
            )
        return DriftResponse(
            *(getattr(verdict, name) for name in DriftResponse._fields)
        )


def get_due_periods(
    weeks: Sequence[dt.date], last_checked: dt.date, period_length: dt.timedelta
) -> list[dt.date]:
    """Return the start dates of non-empty periods after ``last_checked`` whose final week has been reached."""
    starts = {week - (week - last_checked) % period_length for week in weeks}
    last_week_offset = period_length - dt.timedelta(weeks=1)
    return sorted(
        start
        for start in starts
        if start > last_checked and max(weeks) - start >= last_week_offset
    )


def drift_triggered_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MAIN_MODEL,
    first_week: dt.date | None = None,
    weeks_per_check: int = WEEKS_PER_CHECK,
    min_distance: float = MIN_DRIFT_DISTANCE,
    unwatched: Sequence[str] = (),
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Check each new period of feature weeks for drift, retrain on drift, and promote the model only if it is better.

    The initial baseline is the period starting at ``first_week`` (default: the earliest week). A period that leads
    to retraining becomes the new baseline. A period is checked once its last week has arrived. Returns
    ``drift_log``, with one row per check; a later run with the same output location resumes after the last check.

    All features are monitored except those in ``unwatched``, which is useful for seasonal features such as weather.
    Candidates are trained with the same settings as a release.
    """
    output_path = resolve_output_folder(spark, output_dir)
    features_df = read_table(spark, data_dir, "feature_rows")
    period_length = dt.timedelta(weeks=weeks_per_check)
    monitored_features = [name for name in FEATURES if name not in unwatched]
    monitor = DriftMonitor(
        features_df,
        Tracker(spark, output_path, data_dir),
        model_name,
        monitored_features,
        period_length,
        min_distance,
        params,
    )
    weeks = collect_distinct_dates(features_df, "week_start")
    drift_log = StoredTable(spark, f"{output_path}/drift_log")
    if weeks:
        checkpoint = {
            name: dt.date.fromisoformat(day) for name, day in drift_log.notes().items()
        }
        baseline_start = checkpoint.get("baseline", first_week or weeks[0])
        for start in get_due_periods(
            weeks, checkpoint.get("last_checked", baseline_start), period_length
        ):
            drifted_features, max_distance = monitor.compare(baseline_start, start)
            response = monitor.react(start, bool(drifted_features))
            entry = (
                start,
                monitor.last_day(start),
                baseline_start,
                drifted_features,
                max_distance,
                *response,
            )
            baseline_start = (
                baseline_start if response.candidate_version is None else start
            )
            new_checkpoint = {
                "baseline": baseline_start.isoformat(),
                "last_checked": start.isoformat(),
            }
            drift_log.append(
                create_local_dataframe(spark, [entry], CHECK_SCHEMA), new_checkpoint
            )
    return (
        drift_log.read().orderBy("period_start")
        if drift_log.exists()
        else create_local_dataframe(spark, [], CHECK_SCHEMA)
    )
