"""Reshaping operators: unpivoting, grid completion and row replication."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.functions.quoting import identifier, literal
from channelscope.operators.sizing import collect_arrow_if_small, get_target_parallelism
from channelscope.sources.workspace import stage

# Target number of rows from each side in one tile of a cross join.
TILE_SIDE = 2_000
# Maximum number of copies generated by exploding a single row.
COPIES_PER_BUNDLE = 10_000


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    labels: Sequence,
    measures: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Unpivot parallel lists of columns into one row per label, with one column per measure."""
    structs = []
    for index, label in enumerate(labels):
        fields = [
            f"{identifier(columns[index])} AS {identifier(name)}"
            for name, columns in measures.items()
        ]
        structs.append(
            f"struct({literal(label)} AS {identifier(label_column)}, {', '.join(fields)})"
        )
    return df.selectExpr(
        *map(identifier, id_columns), f"inline(array({', '.join(structs)}))"
    )


def complete_grid(
    df: DataFrame, categories: DataFrame, tile_size: int = TILE_SIDE
) -> DataFrame:
    """Cross join ``df`` with ``categories`` to produce every crosstab cell, including empty ones.

    A small set of categories is inlined as literals and exploded without a shuffle. Otherwise the
    cross join is split into tiles of bounded size, which are distributed across the cluster.
    """
    local_categories = collect_arrow_if_small(categories, tile_size)
    if local_categories is not None:
        array_exprs = (
            f"CAST(array({', '.join(map(literal, local_categories[name].to_pylist()))}) AS ARRAY<{dtype}>)"
            for name, dtype in categories.dtypes
        )
        aliases = ", ".join(map(identifier, categories.columns))
        return df.selectExpr(
            "*", f"inline(arrays_zip({', '.join(array_exprs)})) AS ({aliases})"
        )

    df, categories = stage(df), stage(categories)
    row_tiles, column_tiles = (
        max(1, math.ceil(side.count() / tile_size)) for side in (df, categories)
    )

    def with_tile_keys(
        side: DataFrame,
        hash_key: str,
        num_buckets: int,
        replica_key: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = side.withColumn(
            hash_key, F.pmod(F.hash(*side.columns), F.lit(num_buckets))
        )
        return bucketed.selectExpr(
            "*", f"explode(sequence(0, {num_replicas - 1})) AS {replica_key}"
        )

    # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
    num_partitions = min(
        row_tiles * column_tiles, get_target_parallelism(df.sparkSession)
    )
    left = with_tile_keys(df, "_down", row_tiles, "_across", column_tiles).repartition(
        num_partitions, "_down", "_across"
    )
    right = with_tile_keys(
        categories, "_across", column_tiles, "_down", row_tiles
    ).repartition(num_partitions, "_down", "_across")
    return left.join(right, ["_down", "_across"]).drop("_down", "_across")


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column.

    To avoid skew, rows with large counts are split into batches and repartitioned before being exploded.
    """
    count = F.col(count_column)
    batches = (
        df.filter(count > COPIES_PER_BUNDLE)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_BUNDLE))),
        )
        .repartition(get_target_parallelism(df.sparkSession), *df.columns, "_first")
        .withColumn(
            count_column, F.least(count - F.col("_first"), F.lit(COPIES_PER_BUNDLE))
        )
        .drop("_first")
    )
    bounded_df = df.filter(count.between(1, COPIES_PER_BUNDLE)).unionByName(batches)
    return bounded_df.withColumn("_copy", F.explode(F.sequence(F.lit(1), count))).drop(
        "_copy", count_column
    )
