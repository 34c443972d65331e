import os
import types
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from channelscope.errors import InputError, StorageError
from channelscope.operators.sizing import create_local_dataframe
from channelscope.session import run_concurrently
from channelscope.sources import store
from channelscope.sources.schemas import TABLE_SCHEMAS
from channelscope.sources.store import StoredTable, publish
from channelscope.sources.tables import conform_to_schema, read_table
from channelscope.sources.workspace import get_shared_folder, stage, staging_scope
from tests.awkward_tables import TEXTS
from tests.support import get_physical_plan, collect_sorted_tuples


def test_replace_and_append(spark, output):
    table = StoredTable(spark, output)
    with pytest.raises(InputError, match="no table"):
        table.read()
    table.replace(spark.range(5), {"a": 1}).replace(spark.range(2), {"b": 2}).append(
        spark.range(1), {"a": 3}
    )
    reopened = StoredTable(spark, output)
    assert collect_sorted_tuples(reopened.read()) == [(0,), (0,), (1,)]
    assert (reopened.version(), reopened.notes()) == (3, {"a": 3, "b": 2})


def test_upsert_keeps_latest_row_per_key_and_compacts_old_changes(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "MAX_MERGED_FOLDERS", 3)
    table = StoredTable(spark, output, ["key"])
    expected = {}
    for version in range(1, 10):
        changes = {None: version, version % 4: version}
        expected |= changes
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, value int")
        )
        assert table.version() == version and len(table.folders()) <= 3
        assert dict(StoredTable(spark, output).read().collect()) == expected


def test_small_upserts_do_not_rewrite_or_shuffle_base_table(spark, output, monkeypatch):
    monkeypatch.setattr(store, "MAX_MERGED_FOLDERS", 3)
    table = StoredTable(spark, output, ["id"]).upsert(
        spark.range(100).selectExpr("id", "0 AS value")
    )
    (base_dir,) = table.folders()
    for value in range(1, 5):
        table.upsert(spark.range(2).selectExpr("id", f"{value} AS value"))
    assert (
        table.folders()[0] == base_dir
        and get_physical_plan(table.read()).count("hashpartitioning") == 1
    )
    assert dict(table.read().collect()) == dict.fromkeys(range(100), 0) | {0: 4, 1: 4}


def test_failed_write_raises_and_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output).replace(spark.range(2), {"done": 1})
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(50).selectExpr("IF(id = 49, raise_error('broken'), id) AS id"),
            {"done": 2},
        )
    assert (collect_sorted_tuples(table.read()), table.notes()) == (
        [(0,), (1,)],
        {"done": 1},
    )


def test_cleanup_removes_only_directories_from_current_run(spark, output):
    (previous_run_dir,) = StoredTable(spark, output).replace(spark.range(1)).folders()
    table = StoredTable(spark, output)
    current_run_dirs = [
        table.replace(spark.range(size)).folders()[0] for size in (2, 3, 4)
    ]
    assert [os.path.exists(path) for path in (previous_run_dir, *current_run_dirs)] == [
        True,
        False,
        True,
        True,
    ]


def test_csv_round_trip_preserves_values_except_empty_strings(spark, output):
    texts = [
        *TEXTS,
        "\r",
        "\n",
        "a\rb",
        "\r\n",
        '""',
        '\\"',
        "#note",
        " ",
        "NA",
        "null",
        "\t",
        "x" * 50_000,
        "a\0b",
    ]
    rows = [(index, text, 0.1 * index, text) for index, text in enumerate(texts)]
    stored = publish(
        create_local_dataframe(
            spark, rows, "n int, first string, x double, last string"
        ),
        output,
        "csv",
    )
    assert collect_sorted_tuples(stored) == [
        (index, text or None, x, text or None) for index, text, x, _ in rows
    ]


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_staging_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = stage(spark.range(2))
    with staging_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_staging_dir(stage(spark.range(2)))
        )
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert get_staging_dir(outer_df).exists() and not scoped_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = types.SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(types.SimpleNamespace(sparkContext=context, conf={}))


def test_inputs_are_validated_against_schema(spark, small_dir, tmp_path):
    cities = read_table(spark, small_dir, "cities")
    schema = TABLE_SCHEMAS["cities"]
    with pytest.raises(InputError, match="cannot read cities"):
        read_table(spark, str(tmp_path), "cities")
    with pytest.raises(InputError, match="lacks the columns city_tier"):
        conform_to_schema(cities.drop("city_tier"), schema, "cities")
    with pytest.raises(InputError, match="population_density is string"):
        conform_to_schema(
            cities.withColumn("population_density", cities.city_name), schema, "cities"
        )
    compatible_df = cities.withColumn("city_id", cities.city_id.cast("int")).withColumn(
        "extra", cities.city_name
    )
    assert conform_to_schema(compatible_df, schema, "cities").dtypes == [
        *cities.dtypes,
        ("extra", "string"),
    ]
