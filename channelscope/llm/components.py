"""Connected components of an edge list, computed by iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.sources.workspace import stage

MAX_EDGES_PER_TASK = 200_000


def _choose_parents(edges_df: DataFrame, sort_key: Column) -> DataFrame:
    """Choose each node's parent: the node with the smallest sort key among itself and its neighbours."""
    candidates_df = edges_df.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("neighbour", sort_key).alias("component")
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    for endpoint, other in ("ab", "ba"):
        edges_df = edges_df.join(
            parents_df.withColumnRenamed("node", endpoint), endpoint
        ).select(F.col("component").alias(endpoint), other)
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if nodes := list(parent):
        yield pa.record_batch(
            {"node": nodes, "component": [find_root(node) for node in nodes]}
        )


def connected_components(
    edges_df: DataFrame, max_links_in_one_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (long columns ``a``, ``b``) with its ``component``, a representative node id.

    Each iteration merges every node into its lowest-ranked neighbour. The first iteration ranks nodes by value,
    which immediately collapses stars centred on their smallest node. Later iterations rank by a reseeded hash,
    which shrinks any graph by a constant factor, so even a chain takes a logarithmic number of iterations. Once at
    most ``max_links_in_one_task`` edges remain, a single task resolves them with union-find. Every iteration is
    materialised to avoid recomputation.
    """
    edges_df, parent_mappings = stage(edges_df), []
    for iteration in itertools.count():
        parent_mappings.append(
            stage(
                _choose_parents(
                    edges_df,
                    (
                        F.xxhash64("neighbour", F.lit(iteration))
                        if iteration
                        else F.col("neighbour")
                    ),
                )
            )
        )
        edges_df = stage(_contract_edges(edges_df, parent_mappings[-1]))
        if edges_df.count() <= max_links_in_one_task:
            break
    labels_df = edges_df.coalesce(1).mapInArrow(
        _union_find, "node long, component long"
    )
    for parents_df in reversed(parent_mappings):
        merged_df = parents_df.join(
            labels_df.toDF("component", "merged_into"), "component", "left"
        )
        labels_df = stage(
            merged_df.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
        )
    return labels_df
