"""Aggregation and join helpers for heavily skewed groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.columns import (
    quoted_col,
    unused_column_names,
    hash_bucket,
    row_key,
)
from channelscope.operators.sizing import get_target_parallelism

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Aggregate = tuple[Callable[[Column], Column], Column]


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column that spreads each group's rows over as many buckets as there are tasks."""
    return df.withColumn(
        "salt", hash_bucket(F.col(salt_by), get_target_parallelism(df.sparkSession))
    )


def salted_aggregates(
    salted_df: DataFrame, key: str, **aggregates: Aggregate
) -> DataFrame:
    """Return each group's aggregates once per salt value in that group, so that joining them back avoids skew."""
    partials_df = salted_df.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(key)
    return partials_df.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Aggregate
) -> DataFrame:
    """Add each group's aggregates to its rows without shuffling them to one partition. The key must not be null."""
    salted_df = with_salt(df, salt_by)
    return salted_df.join(
        salted_aggregates(salted_df, key, **aggregates), [key, "salt"]
    ).drop("salt")


def attach_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str, *content_cols: str
) -> DataFrame:
    """Return one document per row of ``decisions``, joined with that row's non-key columns.

    ``decisions`` must have a unique ``row_key`` built from the same columns. Documents that share a key are
    deduplicated by keeping the one whose non-content columns sort first.
    """
    key_col, row_number_col = unused_column_names(docs, "row_key", "place")
    keyed_df = docs.withColumn(key_col, row_key(id_col, *content_cols))
    tiebreaker = F.struct(
        *(quoted_col(name) for name in docs.columns if name not in content_cols)
    )
    row_number = F.row_number().over(
        Window.partitionBy(key_col).orderBy(tiebreaker.cast("string"))
    )
    joined_df = keyed_df.join(decisions.withColumnRenamed("row_key", key_col), key_col)
    return (
        joined_df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
