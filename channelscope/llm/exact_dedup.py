"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled boundaries (splitters), Spark's external sort makes equal texts
adjacent, and each text is compared in full with its neighbour. Equality never relies on a hash alone.

A splitter consists of a text's prefix, its hash, and the row's rank among its duplicates. It stays small
regardless of text length and can fall inside a large duplicate group, spreading that group over many tasks. Runs
that touch a batch boundary are merged afterwards, again by comparing their full content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.llm.columns import SPACE, quoted_col, row_key, text_or_empty
from channelscope.llm.groups import attach_decisions, with_group_aggregates
from channelscope.sources.workspace import stage

SPLITTER_BYTES = 32
_PASSTHROUGH_COLUMNS = ["id", "row_key", "demerit", "text_sha256"]

TextFunction = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, f"{SPACE}+", "")


def _mark_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal content in each sorted batch; the first row of a run is the preferred one.

    A run that may continue in another batch gets an id in ``open_run``, and its first row retains the content.
    """
    run_id_offset = TaskContext.get().partitionId() << 40
    for batch in batches:
        content = batch["content"]
        hashes = batch["content_hash"].to_numpy()
        is_first = np.r_[
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        ]
        run_starts = np.flatnonzero(is_first)
        run_lengths = np.diff(run_starts, append=len(content))
        first_indices = np.repeat(run_starts, run_lengths)
        is_open = (hashes == hashes[0]) | (hashes == hashes[-1])
        run_columns = {
            "keep_id": batch["id"].take(first_indices),
            "group_size": np.repeat(run_lengths, run_lengths),
            "kept": is_first,
            "open_run": pa.array(run_id_offset + first_indices, mask=~is_open),
            "content": content.take(
                pa.array(first_indices, mask=~(is_open & is_first))
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in _PASSTHROUGH_COLUMNS} | run_columns
        )
        run_id_offset += len(content)


def _find_duplicate_runs(rows: DataFrame) -> DataFrame:
    content_keys = [F.substring("content", 1, SPLITTER_BYTES), F.col("content_hash")]
    rank_keys = [F.col("demerit"), F.col("id").asc_nulls_last(), F.col("row_key")]
    sorted_df = rows.repartitionByRange(*content_keys, *rank_keys).sortWithinPartitions(
        *content_keys, "content", *rank_keys
    )
    hashed_df = sorted_df.withColumn("text_sha256", F.sha2("content", 256))
    run_columns = [
        "id AS keep_id",
        "0L AS group_size",
        "true AS kept",
        "bigint(NULL) AS open_run",
        "binary(NULL) AS content",
    ]
    return hashed_df.mapInArrow(
        _mark_duplicate_runs,
        hashed_df.selectExpr(*_PASSTHROUGH_COLUMNS, *run_columns).schema,
    )


def _merge_open_runs(runs_df: DataFrame) -> DataFrame:
    """Merge open runs across batches and return their rows with the results for the whole duplicate group."""
    rank_key = F.expr("struct(demerit, id IS NULL, id, row_key, open_run)")
    first_rows_df = runs_df.filter("content IS NOT NULL")
    aggregates = {"best": (F.min, rank_key), "copies": (F.sum, F.col("group_size"))}
    groups_df = with_group_aggregates(
        first_rows_df, "content", "open_run", **aggregates
    )
    result_columns = {
        "keep_id": F.col("best.id"),
        "group_size": F.col("copies"),
        "kept": F.expr("kept AND open_run = best.open_run"),
    }
    return (
        runs_df.join(groups_df.select("open_run", "best", "copies"), "open_run")
        .withColumns(result_columns)
        .select(runs_df.columns)
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: TextFunction = without_whitespace,
    prefer: TextFunction | None = F.length,
) -> DataFrame:
    """Return one row per document: ``id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key``.

    Texts of any length are duplicates if they are identical after ``normalise``; the digest is of the normalised
    text. Each group keeps the row whose original text has the highest ``prefer`` value, with ties broken by
    smallest id.

    Null text is treated as empty, and null ids sort last. Exactly one row per group is kept, even if rows share
    both id and text. Empty input returns no rows, and other columns are ignored.
    """
    text = text_or_empty(text_col)
    normalised_df = docs.select(
        quoted_col(id_col).alias("id"),
        row_key(id_col, text_col).alias("row_key"),
        (-prefer(text) if prefer else F.lit(0)).alias("demerit"),
        F.coalesce(normalise(text), F.lit("")).cast("binary").alias("content"),
    )
    runs_df = stage(
        _find_duplicate_runs(
            normalised_df.withColumn("content_hash", F.xxhash64("content"))
        )
    )
    resolved_df = runs_df.filter("open_run IS NULL").union(_merge_open_runs(runs_df))
    return resolved_df.select(
        "id", "keep_id", "group_size", "kept", "text_sha256", "row_key"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: TextFunction = without_whitespace,
    prefer: TextFunction | None = F.length,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all input columns regardless of their names."""
    kept_df = find_exact_duplicates(docs, id_col, text_col, normalise, prefer).filter(
        "kept"
    )
    return attach_decisions(docs, kept_df.select("row_key"), id_col, text_col)
