"""Source mixing to target weights, with word-level precision.

Each source gets a word budget, filled first with as many full epochs as fit. For the remainder, its documents
are ordered by hash and selected until their cumulative word count reaches the budget.

Hashes are uniform, so equal-width hash ranges are balanced. Each range is sorted and summed in its own task, and
only the per-range totals are collected to the driver. Larger sources are split into more ranges.
"""

from __future__ import annotations

import collections
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelscope.llm.columns import (
    NOT_SPACE,
    SPACE,
    quoted_col,
    unused_column_names,
    row_key,
    text_or_empty,
    unit_hash,
    word_count,
)
from channelscope.llm.groups import attach_decisions
from channelscope.operators.sizing import (
    collect_at_most,
    get_target_parallelism,
    create_local_dataframe,
)
from channelscope.sources.workspace import stage

MAX_SOURCES = 100_000
MAX_RANGE_ROWS = 1_000_000
# Enough for roughly 900 billion documents.
MAX_RANGES = 1_000_000

Source = str | None
# Per-source weights, or a function that computes them from the corpus's sources (sorted by code point, null last).
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def repeating_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights to sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap proportionally among the other shares."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            total * weights[index] / remaining_weight, Fraction(caps[index])
        )
        total -= shares[index]
        remaining_weight -= weights[index]
    return shares


def _compute_source_budgets(
    sizes_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Return one budget row per source. Targets are rounded cumulatively so that the budgets preserve their total."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    source_stats = sorted(
        collect_at_most(totals_df, MAX_SOURCES, "sources"),
        key=lambda row: (row.source is None, row.source),
    )
    source_weights = (
        weights([row.source for row in source_stats]) if callable(weights) else weights
    )
    if any(value < 0 for value in (share, max_epochs, *source_weights.values())):
        raise ValueError("weights, share and epochs must not be negative")
    targets = allocate_capped_shares(
        Fraction(str(share)) * sum(row.size for row in source_stats),
        [Fraction(str(source_weights.get(row.source, 0))) for row in source_stats],
        [max_epochs * row.size for row in source_stats],
    )
    budgets = (
        math.floor(end) - math.floor(start)
        for start, end in pairwise(accumulate(targets, initial=0))
    )
    rows_per_range = min(
        sum(row.rows for row in source_stats)
        / (4 * get_target_parallelism(sizes_df.sparkSession)),
        MAX_RANGE_ROWS,
    )
    records = (
        (
            row.source,
            source_no,
            row.size,
            float(target),
            budget,
            math.ceil(row.rows / rows_per_range),
        )
        for source_no, (row, target, budget) in enumerate(
            zip(source_stats, targets, budgets, strict=True)
        )
    )
    schema = "name string, source_no int, source_size long, target double, budget long, ranges long"
    return create_local_dataframe(sizes_df.sparkSession, records, schema)


def _compute_range_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return each range's starting word offset within its source. There is roughly one range per source or task."""
    totals_df = bucketed_df.groupBy("source_no", "range").agg(F.sum("size"))
    running_totals = collections.Counter()
    offsets = []
    for source_no, range_no, size in sorted(
        collect_at_most(totals_df, MAX_RANGES, "ranges")
    ):
        offsets.append((source_no, range_no, running_totals[source_no]))
        running_totals[source_no] += size
    return create_local_dataframe(
        bucketed_df.sparkSession, offsets, "source_no int, range long, range_start long"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per document: ``id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``row_key``.

    Sizes are word counts of the full text. The mix has ``share`` times the corpus's word count, allocated by weight
    and capped at ``max_epochs`` epochs per source. ``taken`` is the number of words a document contributes, including
    repeats; its sum per source is within one word of the target. The plan is deterministic for a given seed.

    Null is treated as its own source, and sources without a weight get no budget. Null or empty text has size 0. Ids
    may be null, and duplicate rows count separately. Empty input returns no rows, and other columns are ignored.
    Sources are treated as mix configuration and collected to the driver; more than ``MAX_SOURCES`` raises
    ``InputError``.
    """
    word_counts_df = docs.select(
        quoted_col(id_col).alias("id"),
        quoted_col(source_col).cast("string").alias("source"),
        word_count(text_or_empty(text_col)).alias("size"),
        row_key(id_col, text_col, source_col).alias("row_key"),
    )
    sizes_df = stage(word_counts_df)
    budgeted_df = sizes_df.join(
        F.broadcast(_compute_source_budgets(sizes_df, weights, share, max_epochs)),
        F.expr("source <=> name"),
    )
    sample_hash = unit_hash(F.col("row_key"), seed=seed)
    bucketed_df = budgeted_df.withColumns(
        {"draw": sample_hash, "range": F.floor(sample_hash * F.col("ranges"))}
    )

    range_window = Window.partitionBy("source_no", "range").orderBy("draw", "row_key")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    word_offset = (
        F.col("range_start") + F.sum("size").over(cumulative_window) - F.col("size")
    )
    offsets_df = bucketed_df.join(
        F.broadcast(_compute_range_offsets(bucketed_df)), ["source_no", "range"]
    ).withColumn("before", word_offset)

    partial_epoch_expr = "least(greatest(budget % source_size - before, 0), size)"
    taken_expr = f"if(size = 0, 0, budget DIV source_size * size + {partial_epoch_expr}) AS taken"
    return offsets_df.selectExpr(
        "id", "source", "size", "source_size", "target", taken_expr, "row_key"
    )


def _truncate_to_words(text: Column, num_words: Column) -> Column:
    pattern = F.format_string(f"^(?:{SPACE}*+{NOT_SPACE}++){{%d}}+", num_words)
    return F.regexp_substr(text, pattern)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mixed corpus from a ``plan_mix`` plan, emitting each document once per repeat with its original id.

    The document that exhausts a source's budget is truncated after its last selected word. Documents that are not
    selected or have no words are dropped. All other columns are preserved, regardless of their names.
    """
    size_col, taken_col, offset_col = unused_column_names(
        docs, "size", "taken", "start"
    )
    selected_df = (
        plan.filter("taken > 0")
        .groupBy("row_key")
        .agg(F.max("size").alias(size_col), F.sum("taken").alias(taken_col))
    )
    mixed_df = attach_decisions(docs, selected_df, id_col, text_col, source_col)
    mixed_df = mixed_df.withColumn(
        offset_col,
        F.explode(F.sequence(F.lit(0), F.col(taken_col) - 1, F.col(size_col))),
    )
    remaining_words = F.col(taken_col) - F.col(offset_col)
    text = quoted_col(text_col)
    truncated_text = F.when(
        remaining_words < F.col(size_col), _truncate_to_words(text, remaining_words)
    ).otherwise(text)
    return mixed_df.withColumn(text_col, truncated_text).drop(
        size_col, taken_col, offset_col
    )
