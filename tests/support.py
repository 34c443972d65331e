"""Test helpers for building input tables and comparing results."""

import math
import os
import shutil
import time
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from channelscope.sources.schemas import TABLE_SCHEMAS
from channelscope.sources.store import StoredTable

FIRST_PART_MTIME = time.time() - 3_600


class SimulatedCrash(Exception):
    """Raised to simulate a crash in the middle of a job."""


def write_table(data_dir, name, rows, part=None):
    """Write dicts as an input table, or as an additional numbered ``part`` file. Missing keys become nulls."""
    path = Path(data_dir) / f"{name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name])), path
    )
    if part is not None:
        # The streaming file source orders files by modification time, which can tie for files written back to back.
        os.utime(path, (FIRST_PART_MTIME + part, FIRST_PART_MTIME + part))
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def copy_tables(source_dir, target_dir, without=()):
    Path(target_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS.keys() - set(without):
        shutil.copyfile(
            Path(source_dir) / f"{name}.parquet", Path(target_dir) / f"{name}.parquet"
        )
    return str(target_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def read_stored_rows(spark, location):
    return collect_dicts(StoredTable(spark, location).read())


def get_latest_training_run(spark, location):
    return (
        StoredTable(spark, f"{location}/training_runs")
        .read()
        .orderBy("run_id", ascending=False)
        .first()
    )


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.7g}") if abs(value) > 1e-9 else 0.0
    return _sort_key(value) if isinstance(value, list) else value


def _sort_key(values):
    return [(value is not None, _to_comparable(value)) for value in values]


def _values_match(actual, expected):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(df, expected):
    """Assert that ``df`` matches the expected dicts, ignoring row order. Column names and order must match."""
    assert all(list(row) == df.columns for row in expected[:1]), (
        df.columns,
        list(expected[0]),
    )
    actual, expected = (
        sorted((list(row.values()) for row in rows), key=_sort_key)
        for rows in (collect_dicts(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    expected = run_sql(data_dir, query)
    assert_same_rows(df, expected.to_pylist())
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema, strict=True
    ):
        assert actual_field.name == expected_field.name
        assert (
            actual_field.type == expected_field.type
            or actual_field.type.value_type == expected_field.type.value_type
        ), actual_field.name


def inject_write_failure(monkeypatch, table_name, attempt=1, after=False):
    """Make one write to the named stored table raise ``SimulatedCrash``, before it starts or after it commits."""
    original_write, attempts = StoredTable._write, []

    def failing_write(table, *args):
        if not table.location.endswith(f"/{table_name}"):
            return original_write(table, *args)
        attempts.append(table)
        if len(attempts) != attempt:
            return original_write(table, *args)
        if after:
            original_write(table, *args)
        raise SimulatedCrash(table_name)

    monkeypatch.setattr(StoredTable, "_write", failing_write)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Run ``action`` and return Spark's metrics for each stage it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
