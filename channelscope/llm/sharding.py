"""Balanced sharding that keeps groups intact, using minimax contiguous partitioning.

Groups are ordered by key, and each shard holds a contiguous range of them. A binary search finds the minimum
capacity at which greedy packing fits in the available shards, and that capacity determines the shard boundaries.

There are too many groups to collect, so the search runs on key ranges with aggregated sizes. It assumes that a
multi-group range can be split anywhere, which gives a lower bound on the capacity. Spark then subdivides the ranges
that contain a boundary, and the search repeats. The result is exact once every boundary falls between two ranges.
The number of ranges held on the driver scales with the number of shards, not the number of groups.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.columns import (
    quoted_col,
    count_at_most,
    unused_column_names,
    hash_bucket,
    long_array,
)
from channelscope.operators.sizing import get_target_parallelism
from channelscope.sources.workspace import stage

RANGES_PER_PASS = 4_096
MIN_SPLITS_PER_RANGE = 8
# Approximate maximum size of the hash buckets used to number a shard's rows in parallel tasks.
PIECE_SIZE = 128 << 20


class _KeyRange(NamedTuple):
    first_key: int
    last_key: int
    size: int

    @property
    def is_one_group(self) -> bool:
        return self.first_key == self.last_key


@dataclass(frozen=True)
class ShardPlan:
    """Shard boundaries: ``cut_keys`` start each shard after the first; ``lone_keys`` get dedicated trailing shards."""

    capacity: int
    cut_keys: Sequence[int]
    lone_keys: Sequence[int]

    def shard_of(self, key: Column) -> Column:
        isolated_rank = count_at_most(self.lone_keys, key)
        is_isolated = F.get(long_array(self.lone_keys), isolated_rank - 1) == key
        return F.when(is_isolated, len(self.cut_keys) + isolated_rank).otherwise(
            count_at_most(self.cut_keys, key)
        )


class _CumulativeRanges:
    """Prefix sums of key range sizes, so a shard boundary is an offset between 0 and the total size."""

    def __init__(self, key_ranges: Sequence[_KeyRange]) -> None:
        self.cells = key_ranges
        self.starts = list(
            accumulate((key_range.size for key_range in key_ranges), initial=0)
        )
        self.total = self.starts[-1]

    def cell_at(self, offset: int) -> int:
        return bisect_right(self.starts, offset) - 1

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int] | None:
        """Greedily fill shards to capacity and return the boundary offsets, or None if the data does not fit."""
        boundaries, offset = [], 0
        while offset + capacity < self.total:
            if len(boundaries) == num_shards - 1:
                return None
            index = self.cell_at(offset + capacity)
            offset = (
                self.starts[index]
                if self.cells[index].is_one_group
                else offset + capacity
            )
            boundaries.append(offset)
        return boundaries

    def smallest_capacity(self, num_shards: int) -> int:
        return bisect_left(
            range(self.total),
            True,
            key=lambda capacity: self.greedy_cuts(capacity, num_shards) is not None,
        )

    def halve_until(
        self, num_shards: int, boundary_indices: Sequence[int]
    ) -> list[int]:
        """Bisect the largest shards to populate those left empty by greedy packing."""
        shard_heap = [
            (self.starts[a] - self.starts[b], a, b)
            for a, b in pairwise([0, *boundary_indices, len(self.cells)])
        ]
        heapq.heapify(shard_heap)
        boundary_indices = list(boundary_indices)
        while shard_heap and len(boundary_indices) < num_shards - 1:
            _, start, end = heapq.heappop(shard_heap)
            if end - start > 1:
                middle = bisect_left(
                    self.starts,
                    (self.starts[start] + self.starts[end]) // 2,
                    start + 1,
                    end - 1,
                )
                boundary_indices.append(middle)
                for a, b in ((start, middle), (middle, end)):
                    heapq.heappush(shard_heap, (self.starts[a] - self.starts[b], a, b))
        return sorted(boundary_indices)


def _split_key_ranges(
    sizes_df: DataFrame, key_ranges: Sequence[_KeyRange], cells_per_pass: int
) -> list[_KeyRange]:
    """Split each key range into equal-width subranges and return the non-empty ones with their sizes."""
    num_splits = max(cells_per_pass // len(key_ranges), MIN_SPLITS_PER_RANGE)
    last_keys = long_array([key_range.last_key for key_range in key_ranges])
    widths = long_array(
        [
            (key_range.last_key - key_range.first_key) // num_splits + 1
            for key_range in key_ranges
        ]
    )
    indexed_df = sizes_df.withColumn(
        "cell",
        count_at_most([key_range.first_key for key_range in key_ranges], F.col("key"))
        - 1,
    )
    in_range_df = indexed_df.filter(
        F.col("key") <= F.get(last_keys, "cell")
    ).withColumn("width", F.get(widths, "cell"))
    subranges_df = in_range_df.groupBy("cell", F.expr("key DIV width")).agg(
        F.min("key"), F.max("key"), F.sum("size")
    )
    return [_KeyRange(*row[2:]) for row in subranges_df.collect()]


def _find_oversized_ranges(
    key_ranges: Sequence[_KeyRange], num_shards: int
) -> set[_KeyRange]:
    """Return the key ranges that exceed the average shard size once larger ranges have been isolated."""
    oversized = set()
    remaining_size = sum(key_range.size for key_range in key_ranges)
    for key_range in heapq.nlargest(
        min(num_shards, len(key_ranges)) - 1,
        key_ranges,
        key=lambda r: (r.size, r.first_key),
    ):
        if key_range.size * (num_shards - len(oversized)) <= remaining_size:
            break
        oversized.add(key_range)
        remaining_size -= key_range.size
    return oversized


def plan_shards(
    sizes_df: DataFrame,
    num_shards: int,
    isolate_outsized: bool = True,
    cells_per_pass: int = RANGES_PER_PASS,
) -> ShardPlan:
    """Compute shard boundaries from a materialized table of ``key`` and ``size``, grouping rows by key."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_ranges = sorted(
        _split_key_ranges(
            sizes_df, [_KeyRange(-(1 << 63), (1 << 63) - 1, 0)], cells_per_pass
        )
    )
    while True:
        isolated = (
            _find_oversized_ranges(key_ranges, num_shards)
            if isolate_outsized
            else set()
        )
        cumulative, num_shared_shards = _CumulativeRanges(
            [r for r in key_ranges if r not in isolated]
        ), num_shards - len(isolated)
        capacity = cumulative.smallest_capacity(num_shared_shards)
        boundaries = cumulative.greedy_cuts(capacity, num_shared_shards)
        boundary_indices = [cumulative.cell_at(boundary) for boundary in boundaries]
        if all(r.is_one_group for r in isolated) and boundaries == [
            cumulative.starts[i] for i in boundary_indices
        ]:
            return ShardPlan(
                max([capacity, *(r.size for r in isolated)]),
                [
                    cumulative.cells[i].first_key
                    for i in cumulative.halve_until(num_shared_shards, boundary_indices)
                ],
                sorted(r.first_key for r in isolated),
            )
        # Boundaries shift slightly after refinement, so also split neighbouring ranges to save passes.
        boundary_ranges = (
            r for i in boundary_indices for r in cumulative.cells[max(i - 2, 0) : i + 3]
        )
        ranges_to_split = {
            r for r in (*isolated, *boundary_ranges) if not r.is_one_group
        }
        key_ranges = sorted(
            [
                *(set(key_ranges) - ranges_to_split),
                *_split_key_ranges(sizes_df, sorted(ranges_to_split), cells_per_pass),
            ]
        )


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    group_key: Column,
    size: Column,
    id_col: str = "doc_id",
    isolate_outsized: bool = True,
) -> DataFrame:
    """Add consecutive 0-based ``shard`` and ``slot`` indices, minimizing the largest shard subject to key order.

    ``group_key`` is a long sort key, such as a hash of the text; rows with the same key share a shard.
    A group larger than the average shard would raise the capacity of all shards and leave some empty. With
    ``isolate_outsized``, it gets a dedicated trailing shard and the other groups are balanced across the rest.

    Slots are ordered by a hash of the id, which randomizes row order within each shard and spreads the numbering
    of a large group across tasks.

    All rows are preserved, and duplicates get distinct slots. Null group keys and null or negative sizes are treated
    as 0; ids may be null. If there are fewer groups than shards, the trailing shards are empty. Empty input returns
    no rows. Existing ``shard`` and ``slot`` columns are overwritten; all other columns are preserved.
    """
    key_col, size_col, hash_col, shard_col, bucket_col, offset_col = (
        unused_column_names(rows, "key", "size", "draw", "shard", "piece", "before")
    )
    keyed_df = rows.withColumns(
        {
            key_col: F.coalesce(group_key.cast("long"), F.lit(0)),
            size_col: F.greatest(size, F.lit(0)),
        }
    )
    keyed_df = keyed_df.withColumn(hash_col, F.xxhash64(quoted_col(id_col), key_col))
    sizes_df = stage(
        keyed_df.select(key_col, F.col(size_col).cast("long").alias(size_col), hash_col)
    )
    plan = plan_shards(
        sizes_df.select(key_col, size_col).toDF("key", "size"),
        num_shards,
        isolate_outsized,
    )

    num_buckets = max(
        math.ceil(plan.capacity / PIECE_SIZE),
        math.ceil(4 * get_target_parallelism(rows.sparkSession) / num_shards),
    )
    partition_exprs = {
        shard_col: plan.shard_of(F.col(key_col)),
        bucket_col: hash_bucket(F.col(hash_col), num_buckets),
    }
    counts_df = (
        sizes_df.withColumns(partition_exprs).groupBy(shard_col, bucket_col).count()
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = counts_df.select(
        shard_col, bucket_col, bucket_offset.alias(offset_col)
    )
    assigned_df = keyed_df.withColumns(partition_exprs).join(
        offsets_df, [shard_col, bucket_col], "left"
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(
            Window.partitionBy(shard_col, bucket_col).orderBy(hash_col)
        )
        - 1
    )
    return assigned_df.withColumns({"shard": F.col(shard_col), "slot": slot}).drop(
        key_col, size_col, hash_col, shard_col, bucket_col, offset_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by shard with files sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
