"""Helpers for reading input tables as streams and writing streams to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from channelscope.sources import filesystem
from channelscope.sources.schemas import TABLE_SCHEMAS
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import read_table, table_path
from channelscope.sources.workspace import staging_scope


@dataclass(frozen=True)
class StreamSettings:
    """Batch size and trigger settings. Without ``poll_seconds``, the stream processes the available files and stops."""

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, settings: StreamSettings
) -> DataFrame:
    """Read an input table as a file stream, after validating the existing files against the declared schema."""
    read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if not filesystem.is_folder(spark, path):
        # The file source accepts a folder or a glob pattern, but not the literal path of a single file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    return reader.parquet(path)


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    on_batch: Callable[[DataFrame, int], object],
    target: StoredTable,
    settings: StreamSettings,
) -> DataFrame:
    """Call ``on_batch`` for each micro-batch and return the target table's rows when the stream terminates.

    Spark replays the unfinished batch after a restart, so ``on_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(target.spark):
            on_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{settings.poll_seconds} seconds"}
        if settings.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{target.location}/_stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return target.read()


def upsert_stream(
    aggregated_df: DataFrame, target: StoredTable, settings: StreamSettings
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a table. They are running totals, so replay is idempotent."""
    return run_stream(
        aggregated_df,
        "update",
        lambda batch_df, _: target.upsert(batch_df),
        target,
        settings,
    )
