"""K-means segmentation of cities by channel mix."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_RULES, ScoringRules
from channelscope.errors import ModelError
from channelscope.functions.aggregates import sums_by_category
from channelscope.functions.quoting import literal
from channelscope.functions.rowwise import lookup, safe_divide, row_sum
from channelscope.operators.splitting import DEFAULT_SEED
from channelscope.plans.sales import filter_known_channel_sales
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import stage

SEGMENTS = 5
MIN_TASKS = 8
CITIES_PER_TASK = 200_000
MAX_ITERATIONS = 300
# Clustering has converged when no centroid moves further than this.
TOLERANCE = 1e-4

Point = Sequence[float]


def _distances_sql(share_cols: Sequence[str], centres: Sequence[Point]) -> str:
    """Build a SQL array expression of a city's Euclidean distance to each cluster centre."""
    squared_distances = (
        " + ".join(
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(share_cols, centre, strict=True)
        )
        for centre in centres
    )
    return f"array({', '.join(f'sqrt({squared_distance})' for squared_distance in squared_distances)})"


def _assign_clusters(
    shares_df: DataFrame, share_cols: Sequence[str], centres: Sequence[Point]
) -> DataFrame:
    """Add the index of the nearest centre as ``cluster`` and the distance to it as ``gap``."""
    return (
        shares_df.withColumn("gaps", F.expr(_distances_sql(share_cols, centres)))
        .withColumn("gap", F.array_min("gaps"))
        .withColumn("cluster", F.expr("int(array_position(gaps, gap)) - 1"))
    )


def _fit_initial_centres(
    shares_df: DataFrame,
    share_cols: Sequence[str],
    segments: int,
    seed: int,
    city_count: int,
) -> list[Point]:
    # Spark ML samples initial centres per partition, so partition and sort deterministically for reproducibility.
    num_partitions = max(MIN_TASKS, math.ceil(city_count / CITIES_PER_TASK))
    sorted_df = shares_df.repartition(num_partitions, "city_id").sortWithinPartitions(
        "city_id"
    )
    features_df = sorted_df.select(
        array_to_vector(F.array(*share_cols)).alias("features")
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE / 2
    ).fit(features_df)
    return [centre.tolist() for centre in model.clusterCenters()]


def cluster_cities(
    shares_df: DataFrame, share_cols: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add ``segment``, numbered in order of lowest city id, and the ``distance`` to the segment's centroid.

    Spark ML may leave a cluster empty. It is then reseeded with the city farthest from its centre, and the
    centroids are updated until convergence.
    """
    city_count = shares_df.count()
    if not city_count:
        return shares_df.selectExpr(
            "*", "int(NULL) AS segment", "double(NULL) AS distance"
        )
    centres = _fit_initial_centres(shares_df, share_cols, segments, seed, city_count)
    for _ in range(MAX_ITERATIONS):
        assigned_df = _assign_clusters(shares_df, share_cols, centres)
        summary_df = assigned_df.groupBy("cluster").agg(
            F.min("city_id").alias("first_city"),
            F.array(*map(F.avg, share_cols)).alias("mean"),
            F.max(F.struct("gap", F.array(*share_cols).alias("point"))).alias(
                "farthest"
            ),
            (F.min(F.array(*share_cols)) != F.max(F.array(*share_cols))).alias(
                "is_mixed"
            ),
        )
        clusters = sorted(summary_df.collect(), key=lambda cluster: cluster.first_city)
        new_centres = [cluster.mean for cluster in clusters]
        reseed_candidates = [
            cluster.farthest for cluster in clusters if cluster.is_mixed
        ]
        if len(clusters) < segments and reseed_candidates:
            new_centres.append(max(reseed_candidates).point)
        elif all(
            math.dist(cluster.mean, centres[cluster.cluster]) <= TOLERANCE
            for cluster in clusters
        ):
            segment = lookup(
                "cluster",
                {cluster.cluster: index for index, cluster in enumerate(clusters)},
            )
            return assigned_df.withColumn("segment", segment).selectExpr(
                *shares_df.columns,
                "segment",
                f"{_distances_sql(share_cols, new_centres)}[segment] AS distance",
            )
        centres = new_centres
    raise ModelError(f"the segments did not settle in {MAX_ITERATIONS} iterations")


def city_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = SEGMENTS,
    seed: int = DEFAULT_SEED,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster cities with positive sales by k-means on their channel shares, so one plan can serve each segment."""
    sales_cols = rules.columns("sales")
    share_cols = rules.columns("share")
    shares_df = (
        filter_known_channel_sales(read_table(spark, data_dir, "retail_sales"), rules)
        .groupBy("city_id")
        .agg(
            *sums_by_category("sales_amount", "channel", rules.retail_names, sales_cols)
        )
        .withColumn("all_sales", row_sum(sales_cols))
        .filter("all_sales > 0")
        .withColumns(
            {
                share_col: safe_divide(sales_col, "all_sales")
                for share_col, sales_col in zip(share_cols, sales_cols, strict=True)
            }
        )
    )
    return cluster_cities(
        stage(shares_df.select("city_id", *share_cols)), share_cols, segments, seed
    )
