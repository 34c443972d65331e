"""Table-backed experiment tracking and model registry, with queries for selecting runs and model versions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from channelscope.errors import ModelError
from channelscope.functions.quoting import literal
from channelscope.functions.rowwise import evaluate_once
from channelscope.models.deployments import serving_periods
from channelscope.models.ensemble import TreeEnsemble
from channelscope.models.persistence import load_model
from channelscope.operators.ranking import top_per_group
from channelscope.operators.sizing import collect_at_most, create_local_dataframe
from channelscope.session import run_concurrently
from channelscope.sources import filesystem
from channelscope.sources.schemas import TABLE_SCHEMAS
from channelscope.sources.store import CommitMetadata, StoredTable
from channelscope.sources.tables import has_table, read_table, read_tables

SELECTION_METRIC = "f1_score"
LEADERBOARD_PLACES = 3
MAX_MODELS = 10_000


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, matching the tables' timestamps."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A finished training run. Its model is saved under ``<artifact_uri>/model``."""

    artifact_uri: str
    started_at: dt.datetime
    params: Mapping[str, str]
    metrics: Mapping[str, float]


class Tracker:
    """Read and write the tracking tables under ``location``, with reads falling back to the input in ``data_dir``.

    Inputs are never modified. The first write to a table copies the input and upserts into the copy, so
    jobs that share an output location see each other's runs and versions, and new ids continue from the input's.
    With ``inputs_optional``, a missing input table is treated as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        data_dir: str | None = None,
        inputs_optional: bool = False,
    ):
        self.spark = spark
        self.location = location
        self.data_dir = data_dir
        self.inputs_optional = inputs_optional or data_dir is None

    def _has_input(self, table_name: str) -> bool:
        return self.data_dir is not None and has_table(
            self.spark, self.data_dir, table_name
        )

    def stored(self, table_name: str) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.location}/{table_name}",
            keys=TABLE_SCHEMAS[table_name].names[:1],
        )

    def read(self, table_name: str) -> DataFrame:
        if self.stored(table_name).exists():
            return self.stored(table_name).read()
        if self.inputs_optional and not self._has_input(table_name):
            return create_local_dataframe(self.spark, [], TABLE_SCHEMAS[table_name])
        return read_table(self.spark, self.data_dir, table_name)

    def write(
        self,
        table_name: str,
        rows: Sequence[Sequence],
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Upsert rows by id."""
        table = self.stored(table_name)
        updates_df = create_local_dataframe(self.spark, rows, TABLE_SCHEMAS[table_name])
        if self._has_input(table_name) and not table.exists():
            unchanged_df = self.read(table_name).join(updates_df, table.keys, "anti")
            updates_df = updates_df.unionByName(
                unchanged_df.select(*updates_df.columns)
            )
        table.upsert(updates_df, metadata)

    def artifact_uri(self, experiment_name: str, run_name: str) -> str:
        """Return a run's artifact URI, fully qualified because other jobs read it from the runs table."""
        return f"{filesystem.qualify_path(self.spark, self.location)}/artifacts/{experiment_name}/{run_name}"

    def has_run(self, experiment_name: str, run_name: str) -> bool:
        runs_df = self.read("training_runs")
        return not runs_df.filter(
            F.col("artifact_uri") == self.artifact_uri(experiment_name, run_name)
        ).isEmpty()

    def best_run_of(self, experiment_name: str) -> Row:
        experiments_df = self.read("experiments").filter(
            F.col("experiment_name") == experiment_name
        )
        return get_best_run(
            self.read("training_runs"), get_latest_experiment(experiments_df)
        )

    def record_runs(self, experiment_name: str, runs: Sequence[Run]) -> None:
        """Upsert an experiment's runs, matching on artifact URI. Create the experiment if it does not exist."""
        now = utc_now()
        experiments_df = self.read("experiments")
        existing_runs_df = self.read("training_runs")
        matched_runs_df = existing_runs_df.filter(
            F.col("artifact_uri").isin([run.artifact_uri for run in runs])
        )
        experiment, next_experiment_id, next_run_id, run_ids_by_uri = run_concurrently(
            self.spark,
            experiments_df.filter(F.col("experiment_name") == experiment_name).first,
            lambda: _next_id(experiments_df, "experiment_id"),
            lambda: _next_id(existing_runs_df, "run_id"),
            lambda: dict(
                matched_runs_df.groupBy("artifact_uri").agg(F.min("run_id")).collect()
            ),
        )
        experiment_id = experiment.experiment_id if experiment else next_experiment_id
        rows = [
            (
                run_ids_by_uri.get(run.artifact_uri, new_id),
                experiment_id,
                "FINISHED",
                run.started_at,
                now,
                run.artifact_uri,
                list(run.params.items()),
                list(run.metrics.items()),
            )
            for new_id, run in enumerate(runs, start=next_run_id)
        ]
        self.write(
            "experiments",
            [
                (
                    experiment_id,
                    experiment_name,
                    experiment.created_at if experiment else now,
                    now,
                )
            ],
        )
        self.write("training_runs", rows)

    @property
    def deployments(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.location}/deployments", keys=["model_name"]
        )

    def _deployed_here(self) -> dict[str, int]:
        return (
            _get_serving_versions(self.deployments.read())
            if self.deployments.exists()
            else {}
        )

    def deployed_versions(self) -> dict[str, int]:
        """Map each model to its version deployed under ``location``, or else the input's latest valid deployment."""
        if not self._has_input("deployments"):
            return self._deployed_here()
        periods_df = serving_periods(
            *read_tables(self.spark, self.data_dir, "deployments", "model_versions")
        )
        return (
            _get_serving_versions(periods_df.filter("replaced_at IS NULL"))
            | self._deployed_here()
        )

    def deploy(self, versions: Mapping[str, int]) -> None:
        """Set the serving version of each given model. Unchanged rows are left untouched."""
        updates = [
            (*version, utc_now())
            for version in sorted(versions.items() - self._deployed_here().items())
        ]
        if updates:
            schema = "model_name string, version_no bigint, deployed_at timestamp_ntz"
            self.deployments.upsert(create_local_dataframe(self.spark, updates, schema))

    def serving_version(
        self, model_name: str, challenger_version: int | None = None
    ) -> int | None:
        """Return the deployed version or, if none is deployed, the latest version excluding ``challenger_version``."""
        deployed = self.deployed_versions()
        if model_name in deployed:
            return deployed[model_name]
        versions_df = self.read("model_versions").filter(
            F.col("model_name") == model_name
        )
        latest_df = get_latest_versions(
            versions_df.filter(~F.col("version_no").eqNullSafe(challenger_version)), 1
        ).select("version_no")
        return next((row.version_no for row in latest_df.collect()), None)


def _get_serving_versions(deployments_df: DataFrame) -> dict[str, int]:
    return dict(
        collect_at_most(
            deployments_df.select("model_name", "version_no"), MAX_MODELS, "models"
        )
    )


def _next_id(df: DataFrame, id_col: str) -> int:
    return (df.agg(F.max(id_col)).first()[0] or 0) + 1


def last_metric(name: str) -> Column:
    """Return a run's last logged value for a metric, or null if it is missing or NaN."""
    entry_sql = f"try_element_at(filter(metrics, entry -> entry.metric_name = {literal(name)}), -1)"
    return F.expr(f"nanvl({entry_sql}.metric_value, NULL)")


def last_param(name: str) -> Column:
    """Return a run's last logged string value for a parameter."""
    return F.expr(
        f"try_element_at(filter(params, entry -> entry.param_name = {literal(name)}), -1).param_value"
    )


def with_run_score(runs_df: DataFrame, metric: str) -> DataFrame:
    """Add the metric's value as ``score`` and drop runs without one."""
    return runs_df.withColumn("score", evaluate_once(last_metric(metric))).filter(
        "score IS NOT NULL"
    )


def get_latest_experiment(experiments_df: DataFrame) -> Row:
    """Return the most recently updated experiment, breaking ties by lowest id."""
    latest = experiments_df.orderBy(
        F.desc_nulls_last("last_updated_at"), "experiment_id"
    ).first()
    if latest is None:
        raise ModelError("there is no experiment")
    return latest


def get_best_run(
    runs_df: DataFrame, experiment: Row, metric: str = SELECTION_METRIC
) -> Row:
    """Return the experiment's run with the highest ``score`` for the metric, breaking ties by lowest id."""
    candidates_df = with_run_score(
        runs_df.filter(F.col("experiment_id") == experiment.experiment_id), metric
    )
    best_run = (
        candidates_df.select("run_id", "artifact_uri", "score")
        .orderBy(F.desc("score"), "run_id")
        .first()
    )
    if best_run is None:
        raise ModelError(
            f"no run of experiment {experiment.experiment_name} has the metric {metric}"
        )
    return best_run


def get_latest_versions(versions_df: DataFrame, places: int) -> DataFrame:
    """Return each model's latest versions, ranked from 1 in ``place``, breaking ties by highest version number."""
    return top_per_group(
        versions_df,
        ["model_name"],
        [F.desc("created_at"), F.desc("version_no")],
        places,
    )


def _load_version_model(spark: SparkSession, version: Mapping) -> TreeEnsemble:
    """Load a model from a registry row's inline trees, falling back to its ``source_uri``."""
    if version["trees"]:
        return TreeEnsemble.from_trees(version["signature"], version["trees"])
    return load_model(spark, version["source_uri"])


def load_versions(
    versions_df: DataFrame, version_keys: Sequence[tuple[str, int]]
) -> dict[tuple[str, int], TreeEnsemble]:
    """Load the models for a small set of (model name, version number) keys."""
    condition = " OR ".join(
        f"(model_name = {literal(name)} AND version_no = {version_no})"
        for name, version_no in version_keys
    )
    return {
        (version["model_name"], version["version_no"]): _load_version_model(
            versions_df.sparkSession, version
        )
        for version in versions_df.filter(condition).toArrow().to_pylist()
    }


def find_model(
    versions_df: DataFrame, model_name: str, version_no: int | None = None
) -> tuple[int, TreeEnsemble]:
    """Return the version number and loaded model for the given version, defaulting to the latest."""
    matching_df = versions_df.filter(F.col("model_name") == model_name)
    if version_no is not None:
        matching_df = matching_df.filter(F.col("version_no") == version_no)
    rows = (
        matching_df.orderBy(F.desc("created_at"), F.desc("version_no"))
        .limit(1)
        .toArrow()
        .to_pylist()
    )
    if not rows:
        version_description = (
            "version" if version_no is None else f"version {version_no}"
        )
        raise ModelError(f"the registry has no {version_description} of {model_name}")
    return rows[0]["version_no"], _load_version_model(versions_df.sparkSession, rows[0])


def run_leaderboard(
    spark: SparkSession, data_dir: str, places: int = LEADERBOARD_PLACES
) -> DataFrame:
    """Return each experiment's top runs by F1 score, with their accuracy and main hyperparameters."""
    experiments_df, runs_df = read_tables(
        spark, data_dir, "experiments", "training_runs"
    )
    detail_cols = {
        "f1_score": F.col("score"),
        "accuracy": last_metric("accuracy"),
        "max_depth": last_param("max_depth"),
        "learning_rate": last_param("learning_rate"),
    }
    candidates_df = with_run_score(runs_df, SELECTION_METRIC).withColumns(detail_cols)
    top_runs_df = top_per_group(
        candidates_df, ["experiment_id"], [F.desc("f1_score"), "run_id"], places
    )
    return top_runs_df.join(experiments_df, "experiment_id").select(
        "experiment_id", "place", "experiment_name", "run_id", *detail_cols
    )
