"""Left joins with input validation and handling for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.errors import InputError
from channelscope.operators.sizing import broadcast_if_small, get_target_parallelism
from channelscope.session import run_concurrently, session_setting

# A lookup key with more rows than this is a hot key and is joined across multiple tasks.
MAX_ROWS_PER_KEY = 100
# Above this mean row count per lookup key, the left side is repartitioned before the join.
MAX_MEAN_ROWS_PER_KEY = 3
# A numeric cell takes about 8 bytes.
MAX_BROADCAST_CELLS = 4_000_000
MIN_CELLS_PER_SORT = 250_000
MAX_CELLS_PER_SORT = 16_000_000


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row ``count`` per key, ignoring rows with a null in any key column."""
    return df.select(*keys).dropna().groupBy(*keys).count()


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = 1
) -> DataFrame:
    """Return the non-null keys that occur in more than ``threshold`` rows."""
    return count_rows_per_key(df, keys).filter(F.col("count") > threshold).drop("count")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the result of ``find_duplicate_keys``, computed once and broadcast if small, or None if it is empty."""
    hot_keys_df = broadcast_if_small(find_duplicate_keys(df, keys, threshold))
    return None if hot_keys_df.isEmpty() else hot_keys_df


def require_unique_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise ``InputError`` on duplicate keys, which would cause join fan-out."""
    if duplicate_key := find_duplicate_keys(df, keys).first():
        raise InputError(
            f"{table_name} has the key {duplicate_key.asDict()} more than once"
        )


def left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``; raise ``InputError`` if a non-key column name appears on both sides."""
    conflicting_cols = {name.lower() for name in left_df.columns} & {
        name.lower() for name in right_df.columns if name not in keys
    }
    if conflicting_cols:
        raise InputError(
            f"both sides of the join have the columns {', '.join(sorted(conflicting_cols))}"
        )
    return left_df.join(right_df, list(keys), "left")


@dataclass(frozen=True)
class SkewAwareLookup:
    """The right side of a left join, whose join keys may be duplicated or skewed.

    Spark sizes tasks by their input, and splits skewed partitions only on the left side of a left join.
    Duplicate keys cause two problems, so rows are counted per key first:

    - Fan-out: if most keys are duplicated, even a small left side gives a large result, so it is repartitioned first.
    - Skew: a hot key always has a match, so it uses an inner join instead. Its lookup rows are repartitioned
      evenly and the matching left rows are broadcast; if there are too many to broadcast, Spark can split either side.
    """

    rows: DataFrame
    keys: Sequence[str]
    multiplies: bool
    crowded: DataFrame | None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        max_rows_per_key: int = MAX_ROWS_PER_KEY,
    ) -> SkewAwareLookup:
        non_skewed_mean = F.avg(
            F.when(F.col("count") <= max_rows_per_key, F.col("count"))
        )
        mean_count, max_count = (
            count_rows_per_key(df, keys)
            .agg(non_skewed_mean, F.max("count"))
            .fillna(0)
            .first()
        )
        hot_keys_df = (
            find_hot_keys(df, keys, max_rows_per_key)
            if max_count > max_rows_per_key
            else None
        )
        return cls(df, keys, mean_count > MAX_MEAN_ROWS_PER_KEY, hot_keys_df)

    def attach_to(self, left_df: DataFrame) -> DataFrame:
        """Left join the lookup to ``left_df``, returning one row per matching pair and nulls for unmatched rows."""
        keys = list(self.keys)
        hot_keys_df = self.crowded
        num_partitions = get_target_parallelism(left_df.sparkSession)
        partitioned_df = (
            left_df.repartition(num_partitions, *keys) if self.multiplies else left_df
        )
        if hot_keys_df is None:
            return left_join(partitioned_df, self.rows, keys)
        non_skewed_df = left_join(
            partitioned_df.join(hot_keys_df, keys, "anti"),
            self.rows.join(hot_keys_df, keys, "anti"),
            keys,
        )
        hot_left_df = broadcast_if_small(left_df.join(hot_keys_df, keys, "semi"))
        return non_skewed_df.unionByName(
            self.rows.join(hot_keys_df, keys, "semi")
            .repartition(num_partitions)
            .join(hot_left_df, keys)
        )


def sized_shuffle_partitions(
    spark: SparkSession, cell_count: int
) -> AbstractContextManager[None]:
    """Temporarily set enough shuffle partitions for joins to hold ``cell_count`` output cells without spilling.

    Unlike repartitioning, this lets adaptive query execution coalesce small partitions and split skewed ones.
    """
    conf_key = "spark.sql.shuffle.partitions"
    return session_setting(
        spark,
        conf_key,
        str(
            max(
                int(spark.conf.get(conf_key)),
                math.ceil(cell_count / MAX_CELLS_PER_SORT),
            )
        ),
    )


def sort_with_lookups(
    df: DataFrame,
    row_count: int,
    sort_cols: Sequence[str],
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Sort a materialized DataFrame and left join numeric lookup tables, each given with its unique join keys.

    Small lookups are broadcast joined after the sort's shuffle, to avoid shuffling a copy of their values with
    every row. The partition count is chosen so that each partition can be sorted in memory.
    """
    spark = df.sparkSession
    # Join coarser-grained lookups last: their values repeat more often, so they should go through fewer shuffles.
    lookups = sorted(lookups, key=lambda lookup: -len(lookup[1]))
    lookup_counts = run_concurrently(
        spark, *(lookup_df.count for lookup_df, _ in lookups)
    )
    result_df, broadcast_lookups = df, []
    for (lookup_df, keys), lookup_count in zip(lookups, lookup_counts, strict=True):
        if lookup_count * len(lookup_df.columns) <= MAX_BROADCAST_CELLS:
            broadcast_lookups.append((F.broadcast(lookup_df), keys))
        else:
            result_df = left_join(result_df, lookup_df, keys)

    cell_count = row_count * (
        len(df.columns) + sum(len(lookup_df.columns) for lookup_df, _ in lookups)
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism, cell_count // MIN_CELLS_PER_SORT + 1
    )
    result_df = result_df.repartitionByRange(
        max(min_partitions, math.ceil(cell_count / MAX_CELLS_PER_SORT)), *sort_cols
    )
    for lookup_df, keys in broadcast_lookups:
        result_df = left_join(result_df, lookup_df, keys)
    return result_df.sortWithinPartitions(*sort_cols)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add group sums to each row. ``totals`` maps output names to the columns to sum; keys must be non-null.

    Unlike a window function, an aggregate and join can distribute a group of any size across many tasks.
    """
    totals_df = df.groupBy(*keys).agg(
        *(F.sum(name).alias(alias) for alias, name in totals.items())
    )
    return df.join(totals_df, list(keys))
