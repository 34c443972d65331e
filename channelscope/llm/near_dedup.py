"""Near-duplicate clustering with MinHash LSH, an odd-sketch prefilter and exact Jaccard verification.

Documents with the same shingle set collapse into one *node*. Nodes that share a band key are in the same *bucket*.
Every pair in a bucket is compared, pruned by a bound, or already in the same connected component, without ever
materializing all of the bucket's pairs:

1. Compare each member with the bucket's leader, its smallest node. This is linear and merges a near-duplicate group.
2. Prune *hot buckets*, which have many members outside their largest component, as is typical of templated text.
   Drop members with too few shingles in other components to reach the threshold, and compare the rest with the
   member that has the fewest shingles exclusive to its component. This is also linear and loses no edges.
3. Split buckets that still span several components into blocks, and search block pairs (*tiles*) for members of
   different components with similar sketches. Blocks of a bucket's largest component are never compared with each
   other. A task verifies the candidates in its two blocks and returns only the edges needed to connect them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.llm.columns import quoted_col, hash_bucket, row_key, utf8_bytes
from channelscope.llm.components import connected_components
from channelscope.llm.groups import attach_decisions, with_group_aggregates
from channelscope.llm.odd_sketch import SimilaritySettings
from channelscope.operators.sizing import broadcast_if_few_rows, get_target_parallelism
from channelscope.session import single_use_shuffles
from channelscope.sources.workspace import stage, stage_result

# Target block size in shingles. Each member adds its shingle count plus a fixed overhead of MEMBER_WEIGHT.
BLOCK_WEIGHT = 1 << 19
MEMBER_WEIGHT = 1 << 10
# Buckets with more members than this outside their largest component are pruned before the block search.
HOT_BUCKET_SIZE = 2_048
# Broadcast limit for the keys (24 bytes each) used to look up candidate texts in the corpus.
MAX_BROADCAST_KEYS = 500_000


def _build_nodes(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct, non-empty shingle set, with the ``first`` document that has it."""
    summary_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")
    )
    sets = (
        summaries.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("document").alias("first"), *summary_aggs)
    )
    return sets.withColumn("node", F.col("first.number"))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's ``leader`` and ``bucket_size``."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("bucket_size")
    )
    # Staging the aggregate lets Spark split skewed partitions in this join.
    return members.join(stage(buckets.filter("bucket_size > 1")), "bucket")


def _build_shingle_profiles(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    resemblance: SimilaritySettings,
) -> DataFrame:
    """Return the sketch and shingle set of every node that shares a bucket. Other nodes' sets are never stored."""
    candidates = stage(
        nodes.join(members, "node", "semi").select(
            "node", "first.row_key", "n_shingles", "sketch"
        )
    )
    keys = broadcast_if_few_rows(
        candidates.select("node", "row_key"), MAX_BROADCAST_KEYS
    )
    matched = (
        texts.join(keys, "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
        .join(candidates, "node")
    )
    return matched.select(
        "node",
        "n_shingles",
        "sketch",
        resemblance.shingles(F.col("text")).alias("shingles"),
    )


def _find_leader_edges(
    members: DataFrame, profiles: DataFrame, resemblance: SimilaritySettings
) -> DataFrame:
    def join_profiles(pairs: DataFrame, col_name: str) -> DataFrame:
        for side in "ba":
            pairs = pairs.join(
                profiles.select("node", col_name).toDF(side, f"{side}_{col_name}"), side
            )
        return pairs

    pairs = (
        members.filter("node != leader")
        .selectExpr("leader AS a", "node AS b")
        .distinct()
    )
    candidates = join_profiles(pairs, "sketch").filter(
        resemblance.sketches_agree("a_sketch", "b_sketch")
    )
    overlaps = join_profiles(candidates.select("a", "b"), "shingles").selectExpr(
        "a",
        "b",
        "bigint(size(array_intersect(a_shingles, b_shingles))) AS shared",
        "bigint(size(a_shingles)) + size(b_shingles) AS both_sizes",
    )
    return overlaps.filter(
        resemblance.is_link(F.col("shared"), F.col("both_sizes"))
    ).select("a", "b")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_hot_buckets(
    members: DataFrame, components: DataFrame, crowd_size: int
) -> DataFrame:
    """Return the buckets with more than ``crowd_size`` members outside their largest component."""
    labelled = _with_component(
        members.filter(F.col("bucket_size") > crowd_size), components
    )
    component_sizes = labelled.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        (F.sum("count") - F.max("count")).alias("outsiders")
    )
    return buckets.filter(F.col("outsiders") > crowd_size).select("bucket")


def _count_common_shingles(profiles: DataFrame) -> DataFrame:
    """Count cross-component (``common``) and other (``own``) shingles per node, omitting nodes with none in common."""
    exploded = profiles.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("is_common")
    )
    common = stage(shingle_flags.filter("is_common").select("shingle"))
    counts = (
        exploded.join(common, "shingle")
        .groupBy("node", "n_shingles")
        .agg(F.count("*").alias("common"))
    )
    return counts.selectExpr("node", "common", "n_shingles - common AS own")


def _find_hot_bucket_candidates(
    hot_members: DataFrame,
    profiles: DataFrame,
    components: DataFrame,
    resemblance: SimilaritySettings,
) -> DataFrame:
    """Return the hot-bucket members that could match a node in another component.

    The member with the fewest ``own`` shingles becomes the bucket's leader. For a cross-component pair, the
    intersection is at most one node's ``common`` shingles, and the union includes all of that node's shingles plus
    the other's ``own``. The leader's ``own`` count therefore gives an upper bound on a member's Jaccard similarity.
    """
    common, own = F.col("common"), F.col("own")
    counts = _count_common_shingles(
        _with_component(profiles.join(hot_members, "node", "semi"), components)
    )
    eligible_nodes = counts.filter(resemblance.is_link(common, 2 * common + own))
    eligible_members = stage(hot_members.drop("leader").join(eligible_nodes, "node"))
    leaders = stage(
        eligible_members.groupBy("bucket").agg(
            F.min(F.struct("own", "node")).alias("best")
        )
    )
    could_match = resemblance.is_link(common, 2 * common + own + F.col("best.own"))
    candidates = eligible_members.join(leaders, "bucket").filter(could_match)
    return candidates.withColumn("leader", F.col("best.node")).select(
        hot_members.columns
    )


def _assign_block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members of multi-component buckets to a ``block``, with one row per block to compare (``facing``)."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum(F.col("n_shingles") + MEMBER_WEIGHT).alias("weight")
    )
    buckets = weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component")).component.alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("largest_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias(
            "other_blocks"
        ),
    )
    is_largest = F.col("component") == F.col("largest")
    other_blocks = F.col("other_blocks")
    block_in_largest = other_blocks + hash_bucket(
        F.col("node"), F.col("largest_blocks")
    )
    block = F.when(is_largest, block_in_largest).otherwise(
        hash_bucket(F.col("node"), other_blocks)
    )
    n_paired_blocks = F.when(is_largest, other_blocks).otherwise(
        other_blocks + F.col("largest_blocks")
    )
    unresolved = members.join(stage(buckets.filter("other_blocks > 0")), "bucket")
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    return unresolved.select(
        "bucket",
        block.alias("block"),
        paired_block.alias("facing"),
        "node",
        "component",
        "sketch",
    )


def _suspects(blocks: DataFrame, resemblance: SimilaritySettings) -> DataFrame:
    """Return the rows whose paired block has a member of another component with a similar sketch."""
    keys = ["bucket", "block", "facing"]
    n_partitions = get_target_parallelism(blocks.sparkSession)
    mirrored = blocks.selectExpr(
        "bucket", "facing AS block", "block AS facing", "component", "sketch"
    )
    left = blocks.repartition(n_partitions, *keys).alias("own")
    right = mirrored.repartition(n_partitions, *keys).alias("other")
    join_condition = " AND ".join(
        [
            *(f"own.{name} = other.{name}" for name in keys),
            "own.component != other.component",
        ]
    )
    return left.join(
        right,
        F.expr(join_condition)
        & resemblance.sketches_agree("own.sketch", "other.sketch"),
        "semi",
    )


def _find_spanning_edges(tile: pa.Table, resemblance: SimilaritySettings) -> pa.Table:
    """Verify a tile's candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    nodes = tile["node"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    sketches = (
        tile["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(nodes), -1)
    )
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    encoded = shingle_sets.flatten().dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), sizes.cumsum()[:-1])
    in_member_set = np.zeros(len(encoded.dictionary), bool)
    max_distance = resemblance.max_sketch_distance
    edges = []
    for member in range(1, len(nodes)):
        distances = np.bitwise_count(sketches[:member] ^ sketches[member]).sum(axis=1)
        candidates = np.flatnonzero(
            (distances <= max_distance) & (labels[:member] != labels[member])
        )
        if not len(candidates):
            continue
        in_member_set[codes[member]] = True
        hits = in_member_set[
            np.concatenate([codes[candidate] for candidate in candidates])
        ]
        in_member_set[codes[member]] = False
        intersection_sizes = np.add.reduceat(
            hits, sizes[candidates].cumsum() - sizes[candidates], dtype=np.int64
        )
        for neighbor in candidates[
            resemblance.is_link(intersection_sizes, sizes[candidates] + sizes[member])
        ]:
            if labels[neighbor] != labels[member]:
                labels[labels == labels[neighbor]] = labels[member]
                edges.append((nodes[neighbor], nodes[member]))
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_remaining_edges(
    members: DataFrame,
    profiles: DataFrame,
    components: DataFrame,
    resemblance: SimilaritySettings,
    block_weight: int,
) -> DataFrame:
    # The leader comparison has already covered the only pair in a two-member bucket.
    unresolved = members.filter("bucket_size > 2").select("bucket", "node")
    labelled = stage(
        unresolved.join(_with_component(profiles.drop("shingles"), components), "node")
    )
    candidates = _suspects(_assign_block_pairs(labelled, block_weight), resemblance)
    tile_key = F.expr(
        "struct(bucket, least(block, facing) AS first, greatest(block, facing) AS second)"
    )
    with_shingles = candidates.join(
        profiles.select("node", "shingles"), "node"
    ).withColumn("tile", F.xxhash64(tile_key))
    tile_members = with_shingles.select(
        "tile", "node", "component", "sketch", "shingles"
    )
    tiles = tile_members.repartition(
        get_target_parallelism(members.sparkSession), "tile"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda rows: _find_spanning_edges(rows, resemblance), "a long, b long"
    )


def _cluster_documents(
    texts: DataFrame,
    resemblance: SimilaritySettings,
    block_weight: int,
    crowd_size: int,
) -> DataFrame:
    # Documents sort by id, nulls last. The number only identifies a staged row and does not affect the result.
    document = F.expr(
        "struct(id IS NULL AS no_id, id, row_key, monotonically_increasing_id() AS number)"
    )
    summarised = texts.select(
        document.alias("document"), resemblance.summary(F.col("text")).alias("summary")
    )
    summaries = stage(summarised.select("document", "summary.*"))
    nodes = stage(_build_nodes(summaries))
    members = stage(_get_bucket_members(nodes))
    profiles = stage(_build_shingle_profiles(texts, nodes, members, resemblance))

    components = connected_components(
        _find_leader_edges(members, profiles, resemblance)
    )
    hot_buckets = stage(_find_hot_buckets(members, components, crowd_size))
    if not hot_buckets.isEmpty():
        candidates = stage(
            _find_hot_bucket_candidates(
                members.join(hot_buckets, "bucket", "semi"),
                profiles,
                components,
                resemblance,
            )
        )
        members = members.join(hot_buckets, "bucket", "anti").unionByName(candidates)
        if not candidates.isEmpty():
            components = connected_components(
                _find_leader_edges(candidates, profiles, resemblance).union(components)
            )
    remaining_edges = stage(
        _find_remaining_edges(members, profiles, components, resemblance, block_weight)
    )
    if not remaining_edges.isEmpty():
        components = connected_components(remaining_edges.union(components))

    labelled = _with_component(nodes.select("node", "fingerprint", "first"), components)
    representatives = with_group_aggregates(
        labelled, "component", "node", winner=(F.min, F.col("first"))
    )
    clustered = summaries.join(
        representatives.select("fingerprint", "winner"), "fingerprint", "left"
    )
    return clustered.withColumn("winner", F.coalesce("winner", "document")).selectExpr(
        "document.id",
        "n_shingles",
        "winner.id AS component_id",
        "winner.number = document.number AS kept",
        "document.row_key",
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    resemblance: SimilaritySettings = SimilaritySettings(),
    block_weight: int = BLOCK_WEIGHT,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Return one row per document: ``id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key``.

    Two documents match if the Jaccard similarity of their full shingle sets reaches the threshold. Each connected
    component of matches is identified by its smallest id, and that row is kept. ``block_weight`` bounds task
    memory, and ``crowd_size`` is the threshold for hot-bucket pruning; neither changes the result.

    A text that is null or has no words has no shingles and matches nothing. Null ids sort last.
    Exactly one row per component is kept, even if rows have the same id and text; a shared id alone is not a match.
    Empty input returns no rows, and other columns are ignored.
    """
    keys = quoted_col(id_col).alias("id"), row_key(id_col, text_col).alias("row_key")
    texts = docs.select(*keys, utf8_bytes(text_col).alias("text"))
    with single_use_shuffles(docs.sparkSession):
        return stage_result(
            docs.sparkSession,
            lambda: _cluster_documents(texts, resemblance, block_weight, crowd_size),
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    resemblance: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` component, preserving all input columns regardless of name.

    Documents without words are only deduplicated when both id and text are identical.
    """
    representatives = find_near_duplicates(docs, id_col, text_col, resemblance).filter(
        "kept"
    )
    return attach_decisions(
        docs, representatives.select("row_key").distinct(), id_col, text_col
    )
