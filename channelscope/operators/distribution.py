"""Exact order statistics that avoid processing a large group in a single task.

Spark's exact ``percentile`` keeps all of a group's values in one buffer, and a window sorts them in
one task. This module first counts each distinct value, then buckets the values into evenly sized ranges.
Each range is sorted independently, and only the per-range totals are combined for each group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions.parsing import nan_to_null
from channelscope.functions.quoting import identifier, literal
from channelscope.operators.joins import count_rows_per_key
from channelscope.operators.sizing import broadcast_if_small
from channelscope.sources.workspace import stage

MAX_VALUES_IN_MEMORY = 50_000
RANGES_PER_CORE = 4
MIN_RANGES = 64
MAX_RANGES = 4_096


def with_value_range(df: DataFrame, value_col: str) -> DataFrame:
    """Add ``_range``, a bucket index that is non-decreasing in ``value_col`` and splits the rows roughly evenly."""
    num_ranges = min(
        max(
            RANGES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
            MIN_RANGES,
        ),
        MAX_RANGES,
    )
    boundaries = df.approxQuantile(
        value_col, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    return Bucketizer(splits=splits, inputCol=value_col, outputCol="_range").transform(
        df
    )


def with_running_totals(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add each weight's inclusive cumulative sum by value, ``<weight>_so_far``, and group total, ``<weight>_total``.

    ``counts_df`` must be materialized, with one row per group and non-null value. Range boundaries
    affect only load balancing, not the result.
    """
    counts_df = with_value_range(counts_df, value_col)
    group_window = Window.partitionBy(*keys)
    range_totals_df = counts_df.groupBy(*keys, "_range").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = range_totals_df.select(
        *keys,
        "_range",
        *(
            (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(
                f"{name}_so_far"
            )
            for name in weight_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in weight_cols
        ),
    )
    range_window = Window.partitionBy(*keys, "_range").orderBy(value_col)
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(range_window)
        for name in weight_cols
    }
    return (
        counts_df.join(offsets_df, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def _quantiles_in_memory(
    values: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    quantiles_df = values.groupBy(*keys).agg(
        F.percentile("value", list(map(float, fractions.values()))).alias("quantiles")
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {identifier(name)}"
        for index, name in enumerate(fractions)
    )
    return quantiles_df.selectExpr(*keys, *quantile_exprs)


def _quantiles_by_range(
    values: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    counts_df = stage(values.groupBy(*keys, "value").agg(F.expr("count(*) AS copies")))
    cumulative_df = with_running_totals(counts_df, keys, "value", ["copies"])
    neighbour_conditions, quantile_exprs = [], []
    for name, fraction in fractions.items():
        position = f"({literal(float(fraction))} * (copies_total - 1))"
        is_neighbour = f"(copies_so_far > floor({position}) AND copies_so_far - copies <= ceil({position}))"
        lower, upper = (
            f"{agg_func}(value) FILTER (WHERE {is_neighbour})"
            for agg_func in ("min", "max")
        )
        neighbour_conditions.append(is_neighbour)
        quantile_exprs.append(
            F.expr(
                f"{lower} + ({upper} - {lower}) * max({position} % 1) AS {identifier(name)}"
            )
        )
    return (
        cumulative_df.filter(" OR ".join(neighbour_conditions))
        .groupBy(*keys)
        .agg(*quantile_exprs)
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    fractions: Mapping[str, float],
    keys: Sequence[str] = (),
    max_in_memory: int = MAX_VALUES_IN_MEMORY,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quantiles with linear interpolation, returning a row per group and a column per named fraction.

    Group sizes are computed first. Small groups use Spark's ``percentile``, which needs a single
    shuffle, while large groups are sorted by range. Pass ``group_sizes``, a materialized DataFrame with every
    group's keys and row ``count``, to skip the counting scan.

    Null and NaN values are ignored. Groups with no values or a null key are omitted; with no keys
    the result always has one row.
    """
    values = df.select(*keys, nan_to_null(value_col).alias("value")).dropna()
    if not keys:
        compute_quantiles = (
            _quantiles_in_memory
            if values.count() <= max_in_memory
            else _quantiles_by_range
        )
        return compute_quantiles(values, keys, fractions)
    sizes_df = (
        stage(count_rows_per_key(values, keys)) if group_sizes is None else group_sizes
    )
    large_groups_df = sizes_df.filter(F.col("count") > max_in_memory).select(*keys)
    if large_groups_df.isEmpty():
        return _quantiles_in_memory(values, keys, fractions)
    large_groups_df = broadcast_if_small(large_groups_df)
    small_group_quantiles_df = _quantiles_in_memory(
        values.join(large_groups_df, list(keys), "anti"), keys, fractions
    )
    return small_group_quantiles_df.union(
        _quantiles_by_range(
            values.join(large_groups_df, list(keys), "semi"), keys, fractions
        )
    )
