"""Size-limited stratified sampling for training classifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.columns import unit_hash
from channelscope.operators.sizing import collect_at_most, create_local_dataframe
from channelscope.sources.workspace import stage

# Oversampling margin, in standard deviations, so the approximate pre-filter keeps enough keys to fill the quota.
_OVERSAMPLING = 6


def balanced_sample(
    df: DataFrame, key: Column, stratum_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows with an equal quota per non-null stratum, adding a 1-based ``draw`` rank.

    Selects the keys with the lowest hashes, so the sample is independent of partitioning. Rows are deduplicated by
    key within each stratum, so duplicates cannot exhaust a quota. Only sampled rows are shuffled with all columns.
    """
    hashed_df = df.filter(F.col(stratum_col).isNotNull()).withColumn(
        "chance", unit_hash(key, seed=seed)
    )
    key_hashes_df = stage(hashed_df.select(stratum_col, "chance").distinct())
    counts_df = key_hashes_df.groupBy(stratum_col).agg(
        F.count("*").alias("stratum_keys")
    )
    strata = collect_at_most(
        counts_df, max_rows, f"values of {stratum_col} for a sample of that many rows"
    )
    quota = max_rows // max(len(strata), 1)
    with_counts_df = key_hashes_df.join(
        F.broadcast(create_local_dataframe(df.sparkSession, strata, counts_df.schema)),
        stratum_col,
    )
    candidates_df = with_counts_df.filter(
        F.col("chance") * F.col("stratum_keys")
        < quota + _OVERSAMPLING * (math.sqrt(quota) + _OVERSAMPLING)
    )
    sample_rank = F.row_number().over(Window.partitionBy(stratum_col).orderBy("chance"))
    sampled_keys_df = candidates_df.select(
        stratum_col, "chance", sample_rank.alias("draw")
    ).filter(F.col("draw") <= quota)
    sampled_df = hashed_df.join(F.broadcast(sampled_keys_df), [stratum_col, "chance"])
    return sampled_df.dropDuplicates([stratum_col, "draw"]).drop("chance")
