"""Exact top-k inner product search, using histograms to find each query's kth highest score.

Queries and candidates are grouped into blocks, and each tile (a query block paired with a candidate block) is scored
by matrix multiplication. The full set of scores is never materialized or sorted. Each pass builds per-tile histograms,
Spark aggregates them, and the bin containing a query's kth score becomes its search range for the next pass. Once
the bin width is 1, a final pass keeps the candidates at or above that score. Neither side is broadcast or collected.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.errors import InputError
from channelscope.llm.columns import quoted_col, hash_bucket
from channelscope.operators.sizing import get_target_parallelism
from channelscope.sources.workspace import stage

QUERIES_PER_MATMUL = 128
TILES_PER_TASK = 32
# Exclusive limit on score magnitude, so the difference between any two scores fits in 64 bits.
MAX_SCORE = 1 << 62
_INTEGER_LIMITS = {"byte": 1 << 7, "short": 1 << 15, "int": 1 << 31, "long": 1 << 63}


@dataclass(frozen=True)
class SearchLayout:
    """Block and histogram sizes, which do not affect the result. Each histogram has ``2 ** bin_bits`` bins."""

    query_block_rows: int = 4_096
    candidate_block_rows: int = 4_096
    bin_bits: int = 8


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to a long as ``floor(scale * x)``. Non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def _prepare_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Stage the rows with no null id, vector or component, adding a unique ``row_no`` since ids may repeat."""
    vectors_df = df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = vectors_df.filter(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return stage(valid_df.withColumn("row_no", F.monotonically_increasing_id()))


def _downcast_vectors(vectors_df: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the vectors cast to the narrowest integer type that fits, with the row count and maximum norm."""
    num_rows, max_norm, min_value, max_value = vectors_df.selectExpr(
        "count(*)",
        "coalesce(max(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))), 0)",
        "coalesce(min(array_min(vector)), 0)",
        "coalesce(max(array_max(vector)), 0)",
    ).first()
    element_type = next(
        name
        for name, limit in _INTEGER_LIMITS.items()
        if -limit <= min_value and max_value < limit
    )
    return (
        vectors_df.withColumn("vector", F.col("vector").cast(f"array<{element_type}>")),
        num_rows,
        max_norm,
    )


def _build_blocks(
    vectors_df: DataFrame,
    side: str,
    num_blocks: int,
    other_side: str,
    num_other_blocks: int,
) -> DataFrame:
    """Group one side's vectors into blocks sorted by id, replicating each block for every block on the other side."""
    block_id = hash_bucket(F.col("row_no"), num_blocks).alias(f"{side}_block")
    blocks_df = vectors_df.groupBy(block_id).agg(
        F.sort_array(F.collect_list(F.struct(*vectors_df.columns))).alias(side)
    )
    other_block_ids = F.explode(F.expr(f"sequence(0L, {num_other_blocks - 1}L)"))
    num_partitions = max(
        get_target_parallelism(vectors_df.sparkSession),
        num_blocks * num_other_blocks // TILES_PER_TASK,
    )
    return blocks_df.withColumn(f"{other_side}_block", other_block_ids).repartition(
        num_partitions, "queries_block", "candidates_block"
    )


def _build_tiles(
    queries: DataFrame, query_blocks: int, candidates: DataFrame, candidate_blocks: int
) -> DataFrame:
    left_df = _build_blocks(
        queries, "queries", query_blocks, "candidates", candidate_blocks
    )
    right_df = _build_blocks(
        candidates, "candidates", candidate_blocks, "queries", query_blocks
    )
    return left_df.join(
        right_df.hint("merge"), ["queries_block", "candidates_block"]
    ).select("queries", "candidates")


def _to_matrix(vectors: pa.ListArray, dtype: type) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True)
class _Scorer:
    """Scores tiles on the executors. Each query's ``low`` field is a lower bound on its kth score."""

    k: int
    score_bound: int
    skip_own_id: bool

    def _excesses(
        self, tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query row numbers, their lower bounds, sorted candidate ids and the margins ``score - low``."""
        # Use the fastest dtype that represents every partial sum exactly.
        dtype = (
            np.float32
            if self.score_bound < 1 << 24
            else np.float64 if self.score_bound < 1 << 53 else np.int64
        )
        for batch in tiles:
            for tile in zip(batch["queries"], batch["candidates"], strict=True):
                queries, candidates = (block.values for block in tile)
                query_matrix, candidate_matrix = (
                    _to_matrix(side.field("vector"), dtype)
                    for side in (queries, candidates)
                )
                num_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
                query_ids, row_numbers, lower_bounds = (
                    queries.field(name).to_numpy() for name in ("id", "row_no", "low")
                )
                candidate_ids = candidates.field("id").to_numpy()
                for start in range(0, len(query_matrix), QUERIES_PER_MATMUL):
                    chunk = slice(start, start + QUERIES_PER_MATMUL)
                    margins = (
                        query_matrix[chunk, :num_dims]
                        @ candidate_matrix[:, :num_dims].T
                    ).astype(np.int64) - lower_bounds[chunk, None]
                    if self.skip_own_id:
                        margins[query_ids[chunk, None] == candidate_ids] = -1
                    yield row_numbers[chunk], lower_bounds[
                        chunk
                    ], candidate_ids, margins

    def histograms(
        self, tiles: Iterator[pa.RecordBatch], bins: int, shift: int
    ) -> Iterator[pa.RecordBatch]:
        """Count scores at or above ``low`` in bins of width ``2 ** shift``. The last bin is open-ended."""
        for row_numbers, lower_bounds, _, margins in self._excesses(tiles):
            flat_indices = (
                np.clip(margins >> shift, -1, bins - 1)
                + (np.arange(len(lower_bounds)) * (bins + 1) + 1)[:, None]
            )
            counts = np.bincount(
                flat_indices.ravel(), minlength=len(lower_bounds) * (bins + 1)
            ).reshape(len(lower_bounds), -1)[:, 1:]
            # Prune bins with at least k higher scores in this tile: they cannot contain the global kth score.
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            query_indices, bin_indices = np.nonzero(
                (counts > 0) & (counts_above < self.k)
            )
            bin_edges = lower_bounds[query_indices] + (bin_indices << shift)
            yield pa.record_batch(
                {
                    "row_no": row_numbers[query_indices],
                    "low": bin_edges,
                    "n": counts[query_indices, bin_indices],
                }
            )

    def finalists(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidates scoring above ``low`` (the exact kth score), plus up to k ties per tile by smallest id."""
        for row_numbers, lower_bounds, candidate_ids, margins in self._excesses(tiles):
            is_tied = margins == 0
            query_indices, candidate_indices = np.nonzero(
                (margins > 0)
                | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= self.k))
            )
            scores = (
                lower_bounds[query_indices] + margins[query_indices, candidate_indices]
            )
            yield pa.record_batch(
                {
                    "row_no": row_numbers[query_indices],
                    "candidate_id": candidate_ids[candidate_indices],
                    "score": scores,
                }
            )


def _find_kth_score_bins(histograms_df: DataFrame, k: int) -> DataFrame:
    """For each query, return the lower edge of the lowest bin with fewer than k scores above it."""
    totals_df = histograms_df.groupBy("row_no", "low").agg(F.sum("n").alias("n"))
    count_above = F.sum("n").over(
        Window.partitionBy("row_no").orderBy(F.desc("low"))
    ) - F.col("n")
    return (
        totals_df.withColumn("above", count_above)
        .filter(F.col("above") < k)
        .groupBy("row_no")
        .agg(F.min("low").alias("low"))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return each query's top k candidates as ``query_id``, 1-based ``rank``, ``candidate_id`` and exact ``score``.

    Ids and vector components must be integers; see ``quantize``. Ties are always broken by the smaller candidate id.
    If a query has fewer than k candidates, all are returned. If either input is empty, the result is empty.

    Rows with a null id, vector or component are dropped. Ids are not deduplicated: each candidate row is scored and
    each query row is ranked separately. ``skip_own_id`` excludes all candidates with the query's id. Short and empty
    vectors are treated as zero-padded, and other columns are ignored. Raises ``InputError`` if the vector norms are
    large enough for a score to overflow 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_queries, max_query_norm = _downcast_vectors(
        _prepare_valid_vectors(queries, id_col, vector_col)
    )
    candidates, num_candidates, max_candidate_norm = _downcast_vectors(
        _prepare_valid_vectors(candidates, id_col, vector_col)
    )
    # The product of the norms bounds the inner product (Cauchy-Schwarz); the tolerance covers rounding error.
    score_bound = math.ceil(max_query_norm * max_candidate_norm * (1 + 1e-9)) + 1
    if score_bound >= MAX_SCORE:
        raise InputError(
            "the inner products may not fit 64 bits; quantize with a smaller scale"
        )
    build_tiles = functools.partial(
        _build_tiles,
        query_blocks=num_queries // layout.query_block_rows + 1,
        candidates=candidates,
        candidate_blocks=num_candidates // layout.candidate_block_rows + 1,
    )

    scorer = _Scorer(k, score_bound, skip_own_id)
    bounded_queries_df = queries.withColumn("low", F.lit(-score_bound).cast("long"))
    remaining_bits = (2 * score_bound).bit_length()
    while remaining_bits:
        remaining_bits = max(remaining_bits - layout.bin_bits, 0)
        compute_histograms = functools.partial(
            scorer.histograms, bins=1 << layout.bin_bits, shift=remaining_bits
        )
        histograms_df = build_tiles(bounded_queries_df).mapInArrow(
            compute_histograms, "row_no long, low long, n long"
        )
        bounded_queries_df = queries.join(
            stage(_find_kth_score_bins(histograms_df, k)), "row_no"
        )

    scored_df = build_tiles(bounded_queries_df).mapInArrow(
        scorer.finalists, "row_no long, candidate_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("row_no").orderBy(F.desc("score"), "candidate_id")
    )
    top_k_df = scored_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k_df.join(queries, "row_no").selectExpr(
        "id AS query_id", "rank", "candidate_id", "score"
    )
