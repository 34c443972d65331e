"""Shared storage for intermediate tables and for results with no explicit output location."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from channelscope.errors import StorageError
from channelscope.sources import filesystem

# zstd compresses text about twice as well. Row groups are kept small because readers decompress each one in full.
_TEXT_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

_setup_lock = threading.Lock()
_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


@functools.cache
def _get_process_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="channelscope-", ignore_cleanup_errors=True
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session in a single JVM may leave it unset. It then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise StorageError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _get_process_temp_folder().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _generate_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/channelscope/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared folder."""
    return (
        output_dir.rstrip("/") if output_dir else _generate_folder_path(spark, "output")
    )


def stage(
    frame: DataFrame, partition_by: str | None = None, mostly_text: bool = False
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    The staged copy survives executor loss, allows column pruning downstream, and gives Spark accurate
    size statistics for join planning. It is deleted when the enclosing ``staging_scope`` exits, or on
    application exit if there is no scope.
    """
    spark = frame.sparkSession
    folder = _generate_folder_path(spark, "staged")
    frame.write.options(**(_TEXT_OPTIONS if mostly_text else {})).parquet(
        folder, partitionBy=partition_by
    )
    if (staged_folders := _staged_in_scope.get(None)) is None:
        filesystem.remove_owned_folder_at_exit(spark, folder)
    else:
        staged_folders.append(folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Intended for long-running applications."""
    staged_folders: list[str] = []
    token = _staged_in_scope.set(staged_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in staged_folders:
            filesystem.remove_owned_folder(spark, folder)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the DataFrame returned by ``build`` and delete any intermediate tables it staged."""
    outer_context = copy_context()
    with staging_scope(spark):
        return outer_context.run(stage, build())
