"""Split files of any size into line-aligned chunks, so that many tasks can process one file in parallel.

A chunk has a ``file_path``, a sort key within the file (``place``) and binary ``content``. Every chunk except
a file's last ends with a line feed, so multi-byte characters are never split. An empty file has an empty chunk.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.errors import InputError
from channelscope.operators.sizing import create_local_dataframe
from channelscope.session import session_setting
from channelscope.sources import filesystem
from channelscope.sources.workspace import stage

CHUNK_BYTES = 256 << 10
# Limit the batch size, since a Python worker holds several copies of the batch it is splitting.
BATCH_BYTES = 1 << 20


def _concat_adjacent_content(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], int, bytes]]:
    """Concatenate the ``content`` of adjacent rows with the same ``file_path`` and ``run`` within each batch."""
    for batch in batches:
        paths, runs = batch["file_path"], batch["run"]
        key_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(runs[1:], runs[:-1])
        )
        offsets = np.flatnonzero(
            np.r_[True, key_changed.to_numpy(zero_copy_only=False), True]
        )
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["content"]), b""
        )
        for start, content in zip(offsets, concatenated, strict=False):
            yield (paths[start].as_py(), runs[start].as_py()), batch["position"][
                start
            ].as_py(), content.as_py()


def _split_at_line_boundaries(
    segments: Iterable[bytes], chunk_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Split a byte stream into a ``head`` through the first line feed, ``lines``, and a ``tail`` after the last."""
    buffer, kind, min_bytes = bytearray(), "head", 0
    for segment in segments:
        search_start = len(buffer)
        buffer += segment
        while end := buffer.find(b"\n", max(min_bytes, search_start)) + 1:
            yield kind, bytes(buffer[:end])
            del buffer[:end]
            kind = "lines"
            min_bytes = chunk_bytes
            search_start = 0
    if end := buffer.rfind(b"\n") + 1:
        yield kind, bytes(buffer[:end])
    yield "tail", bytes(buffer[end:])


def _rechunk_by_line(segments: DataFrame, chunk_bytes: int) -> DataFrame:
    """Apply ``_split_at_line_boundaries`` to each run of segments, which must be consecutive in their partition."""

    def rechunk_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (path, _), run in itertools.groupby(
            _concat_adjacent_content(batches), key=operator.itemgetter(0)
        ):
            _, position, first = next(run)
            parts = _split_at_line_boundaries(
                itertools.chain([first], map(operator.itemgetter(2), run)), chunk_bytes
            )
            for index, (kind, content) in enumerate(parts):
                row = {
                    "file_path": path,
                    "position": position,
                    "number": index,
                    "kind": kind,
                    "content": content,
                }
                yield pa.RecordBatch.from_pylist([row])

    parts = segments.mapInArrow(
        rechunk_partition,
        "file_path string, position long, number long, kind string, content binary",
    )
    return parts.selectExpr(
        "file_path", "struct(position, number) AS place", "content", "kind"
    )


def _slice_large_segments(segments: DataFrame) -> DataFrame:
    """Split large segments into ordered slices, so that no batch has to hold an entire large upload."""
    starts = F.expr(
        f"explode(sequence(1, greatest(length(content), 1), {BATCH_BYTES}))"
    )
    content_slice = F.expr(f"substring(content, start, {BATCH_BYTES})")
    return (
        segments.withColumn("start", starts)
        .withColumn("content", content_slice)
        .drop("start")
    )


def blocks_to_chunks(blocks: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Convert file blocks (``block_bytes``, ordered by ``block_no``) to chunks. A block may end at any byte.

    Blocks are range-partitioned. Lines that span partitions are reassembled from the partitions' tails and heads.
    """
    content = "coalesce(block_bytes, X'') AS content"
    segments = blocks.selectExpr(
        "file_path", "0L AS run", "block_no AS position", content
    )
    ordered = segments.repartitionByRange("file_path", "position").sortWithinPartitions(
        "file_path", "position"
    )
    with session_setting(
        blocks.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(BATCH_BYTES),
    ):
        parts = stage(
            _rechunk_by_line(_slice_large_segments(ordered), chunk_bytes),
            mostly_text=True,
        )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sorted_fragments = "sort_array(collect_list(struct(place, content))).content"
    boundary_lines = (
        parts.filter("kind != 'lines'")
        .withColumn("seam", F.count_if(F.col("kind") == "head").over(preceding_window))
        .groupBy("file_path", "seam")
        .agg(
            F.min("place"),
            F.expr(
                f"aggregate({sorted_fragments}, X'', (line, part) -> concat(line, part))"
            ),
        )
    )
    return (
        parts.filter("kind = 'lines'").drop("kind").union(boundary_lines.drop("seam"))
    )


def read_file_chunks(
    spark: SparkSession, *paths: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the given files, and all files under the given folders, as chunks using Spark's input splits.

    Spark's text reader drops a leading byte-order mark, and a line feed is appended to the last line if missing.
    Spark treats names starting with ``_`` or ``.`` as hidden: they are skipped in folders, and passing one is an error.
    """
    if hidden_paths := [
        path for path in paths if PurePosixPath(path).name.startswith(("_", "."))
    ]:
        raise InputError(
            f"cannot read {', '.join(hidden_paths)}: Spark takes such names for hidden"
        )
    try:
        lines = spark.read.text(
            list(dict.fromkeys(paths)), lineSep="\n", recursiveFileLookup=True
        )
    except AnalysisException as error:
        raise InputError(
            f"cannot read {', '.join(paths)}: {error.getCondition()}"
        ) from error
    segments = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS run",
        "_metadata.file_block_start AS position",
        "concat(binary(value), X'0A') AS content",
    )
    decoded_path = F.expr(
        "regexp_replace(url_decode(replace(file_path, '+', '%2B')), '^([^/]*):///', '$1:/')"
    )
    chunks = (
        _rechunk_by_line(segments, chunk_bytes)
        .filter("kind != 'tail'")
        .drop("kind")
        .withColumn("file_path", decoded_path)
    )
    # Spark lists zero-byte files but returns no rows for them, so add an empty chunk for every file.
    empty_chunks = (
        (filesystem.from_uri(uri), (-1, 0), b"") for uri in lines.inputFiles()
    )
    return stage(
        chunks.union(create_local_dataframe(spark, empty_chunks, chunks.schema)),
        mostly_text=True,
    )
