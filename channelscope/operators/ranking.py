"""Top-N rows per group and ordinal encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.operators.sizing import (
    MAX_BROADCAST_ROWS,
    collect_arrow_if_small,
    create_local_dataframe,
)
from channelscope.sources.schemas import INT, TEXT, record
from channelscope.sources.workspace import stage


def top_per_group(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in ``place``.

    Spark applies the limit in every input task before the shuffle, so even a very large group shuffles
    only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def most_frequent(
    counts_df: DataFrame, keys: Sequence[str], category_col: str, count_col: str
) -> DataFrame:
    """Return each group's mode (the lowest category on ties), with the number of top categories in ``tied``."""
    by_count_df = counts_df.groupBy(*keys, count_col).agg(
        F.min(category_col).alias(category_col), F.count("*").alias("tied")
    )
    return (
        by_count_df.groupBy(*keys)
        .agg(F.max(F.struct(count_col, category_col, "tied")).alias("top"))
        .select(*keys, "top.*")
    )


def build_ordinal_codes(
    df: DataFrame, value_col: str, code_col: str, max_rows: int = MAX_BROADCAST_ROWS
) -> tuple[DataFrame, int]:
    """Map a string column's distinct values to zero-based codes in code point order; return the mapping and its size.

    A small mapping is returned with a broadcast hint. A large one is sorted and indexed across the cluster.
    """
    distinct_df = df.select(value_col).dropna().distinct()
    arrow_table = collect_arrow_if_small(distinct_df, max_rows)
    if arrow_table is not None:
        code_rows = [
            (value, code)
            for code, value in enumerate(sorted(arrow_table[value_col].to_pylist()))
        ]
        return F.broadcast(
            create_local_dataframe(
                df.sparkSession, code_rows, record(**{value_col: TEXT, code_col: INT})
            )
        ), len(code_rows)

    partitioned_df = stage(
        distinct_df.repartitionByRange(value_col).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("_range")
        .count()
        .select("_range", offset.alias("_before"))
    )
    code = (
        F.col("_before")
        + F.row_number().over(Window.partitionBy("_range").orderBy(value_col))
        - 1
    )
    return (
        partitioned_df.join(offsets_df, "_range").select(
            value_col, code.cast("int").alias(code_col)
        ),
        partitioned_df.count(),
    )
