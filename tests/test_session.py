import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from channelscope.session import SHUFFLE_CLEANUP_KEY, single_use_shuffles
from channelscope.sources.workspace import stage


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def wait_until(condition, timeout_seconds=20):
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.1)
    return condition()


def test_staged_table_is_readable_after_shuffle_cleanup(spark):
    existing_files = list_shuffle_files(spark)
    with single_use_shuffles(spark):
        counts = stage(
            spark.range(1_000).groupBy((F.col("id") % 10).alias("digit")).count()
        )
    assert wait_until(lambda: list_shuffle_files(spark) <= existing_files)
    assert sorted(counts.collect()) == [(digit, 100) for digit in range(10)]


def test_query_can_finish_while_unused_shuffle_is_being_written(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    slow_df = spark.range(1, numPartitions=1).selectExpr(
        "id", "reflect('java.lang.Thread', 'sleep', 2000L) AS pause"
    )
    empty_df = spark.range(5, numPartitions=1).filter("id < 0")
    with single_use_shuffles(spark):
        joined = stage(slow_df.join(empty_df, "id"))
    assert wait_until(lambda: not spark.sparkContext.statusTracker().getActiveJobsIds())
    assert joined.count() == 0


def test_shuffle_cleanup_config_is_restored_after_error(spark):
    with pytest.raises(KeyError), single_use_shuffles(spark):
        raise KeyError
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
