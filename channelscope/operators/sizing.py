"""Size-aware helpers for collecting, broadcasting and repartitioning DataFrames."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelscope.errors import InputError
from channelscope.sources.workspace import stage

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 16 << 20
MAX_DATES = 100_000
MAX_GROUPS_PER_TASK = 500_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it does not start a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's classes; raise ``InputError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise InputError(f"more than {limit} {description}")
    return rows


def collect_distinct_dates(df: DataFrame, column: str) -> list[dt.date]:
    """Collect a column's sorted, distinct non-null dates. Cardinality is bounded by date range, not table size."""
    dates = df.select(column).dropna().distinct()
    return sorted(
        row[column] for row in collect_at_most(dates, MAX_DATES, f"dates in {column}")
    )


def collect_arrow_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Return an Arrow table, or None if over the broadcast row or byte limit. Both are checked before collecting."""
    packed_df = df.limit(max_rows + 1).selectExpr("collect_list(struct(*)) AS rows")
    is_small = f"size(rows) <= {max_rows} AND octet_length(string(rows)) <= {MAX_BROADCAST_BYTES}"
    collected = packed_df.where(is_small).toArrow()["rows"]
    return pa.Table.from_struct_array(collected[0].values) if len(collected) else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a lookup table once and broadcast it if small; otherwise return it staged for a shuffle join."""
    staged_df = stage(df)
    arrow_table = collect_arrow_if_small(staged_df, max_rows)
    return (
        staged_df
        if arrow_table is None
        else F.broadcast(df.sparkSession.createDataFrame(arrow_table, staged_df.schema))
    )


def broadcast_if_few_rows(staged_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if it has at most ``max_rows`` rows."""
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses all cores, for shuffles that Spark must not coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores by a unique key, ahead of expensive per-row work.

    A scan that already has more partitions than cores is returned unchanged, avoiding a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *keys)
    )


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by its grouping keys if needed, to bound the groups per task at any table size.

    Key cardinality is estimated first. Low-cardinality input is left to Spark's partial aggregation.
    """
    (num_groups,) = df.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()
    if num_groups <= MAX_GROUPS_PER_TASK:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, math.ceil(num_groups / MAX_GROUPS_PER_TASK)), *keys
    )
