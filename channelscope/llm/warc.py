"""Write WARC archives and read them by index lookup instead of a full scan.

Writing produces an index with the file, offset, length, URL and digest of every record. To read, filter the index
like any other table. The selected byte ranges are sorted, nearby ranges are coalesced into one read, and only the
selected records are decompressed. This splits a large archive across many tasks and keeps selective reads cheap.

Tasks access the archives through PyArrow, so the folder can be on a shared mount, HDFS, S3 or any supported store.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from channelscope.llm.columns import quoted_col, utf8_bytes
from channelscope.llm.groups import salted_aggregates, with_group_aggregates, with_salt
from channelscope.llm.warc_format import (
    Record,
    decode_record,
    encode_record,
    payload_digest,
)
from channelscope.operators.sizing import get_target_parallelism
from channelscope.sources import filesystem
from channelscope.sources.workspace import stage

BYTES_PER_READING_TASK = 128 << 20
MAX_FILE_RECORDS = 100_000

_METADATA_FIELDS = {"page_id": pa.int64()} | dict.fromkeys(
    Record._fields[1:-1], pa.string()
)
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"offset": pa.int64(), "length": pa.int64(), "file": pa.string()}
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer options. Payloads shorter than ``min_revisit_bytes`` are never deduplicated. ``captured_at`` is in UTC."""

    min_revisit_bytes: int = 0
    max_file_bytes: int = 1 << 30
    compression_level: int = 4
    content_type: str = "text/html; charset=utf-8"
    captured_at: dt.datetime = dt.datetime(1970, 1, 1)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe=":/@")
    )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    def to_urn(hex_digest: str) -> str:
        return f"<{uuid.UUID(hex_digest, version=3).urn}>"

    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            page_id, url, record_hash, original_hash, payload = (
                value.as_py() for value in row
            )
            record_type, refers_to = (
                ("response", None)
                if original_hash in (None, record_hash)
                else ("revisit", to_urn(original_hash))
            )
            yield Record(
                page_id,
                url,
                record_type,
                to_urn(record_hash),
                refers_to,
                payload_digest(payload),
                payload,
            )


def _write_files(
    records: Iterator[Record], location: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    """Write a task's records and yield their index rows.

    Each file is written to a temporary path and moved to a content-addressed name once complete, so a task retry
    never changes the bytes that a committed index row points to.
    """
    arrow_fs, folder = _resolve_filesystem(location)
    date = settings.captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    for first_record in records:
        temp_path, hasher, entries, offset = (
            f"{folder}/_{uuid.uuid4().hex}.draft",
            hashlib.sha256(),
            [],
            0,
        )
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record in itertools.chain([first_record], records):
                member = encode_record(
                    record, date, settings.content_type, settings.compression_level
                )
                stream.write(member)
                hasher.update(member)
                entries.append((*record[:-1], offset, len(member)))
                offset += len(member)
                if (
                    offset >= settings.max_file_bytes
                    or len(entries) == MAX_FILE_RECORDS
                ):
                    break
        file_name = f"part-{TaskContext.get().partitionId():05}-{hasher.hexdigest()[:16]}.warc.gz"
        arrow_fs.move(temp_path, f"{folder}/{file_name}")
        yield _to_record_batch(
            ((*entry, file_name) for entry in entries), _INDEX_SCHEMA
        )


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each record's hash as ``name`` and, for duplicate payloads, the canonical record's hash as ``original``."""
    hashed_df = pages_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    salted_df = with_salt(
        hashed_df.withColumn(
            "name", F.md5(F.to_json(F.struct("page_id", "url", "content")))
        ),
        "name",
    )
    groups_df = salted_aggregates(
        salted_df.where(F.octet_length("payload") >= min_revisit_bytes),
        "content",
        first=(F.min, F.expr("struct(page_id IS NULL, page_id, name)")),
        copies=(F.sum, F.lit(1)),
    )
    originals_df = stage(
        groups_df.where("copies > 1").selectExpr(
            "content", "salt", "first.name AS original"
        )
    )
    return salted_df.join(originals_df, ["content", "salt"], "left")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per row to ``*.warc.gz`` files and return the index. The folder must not have an index yet.

    Among rows with identical payloads, the smallest integer id becomes the response and the rest become revisits.
    Null payloads are written as empty, and payloads are never truncated. Null ids sort last, and null ids and URLs
    round-trip as null. Spaces and control characters in a URL are percent-encoded in the record.
    Rows with the same id, URL and payload produce duplicate records. Empty input produces an empty index, and
    other columns are ignored.
    """
    spark = pages_df.sparkSession
    input_df = pages_df.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        quoted_col(url_col).alias("url"),
        utf8_bytes(payload_col).alias("payload"),
    )
    records_df = _with_originals(input_df, settings.min_revisit_bytes).select(
        "page_id", "url", "name", "original", "payload"
    )
    location = filesystem.qualify_path(spark, folder)
    index_df = records_df.mapInArrow(
        lambda batches: _write_files(_iter_records(batches), location, settings),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index_df.write.parquet(f"{location}/index")
    return read_index(spark, location)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: the ``Record`` fields except the payload, then ``offset``, ``length`` and ``file``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int
) -> list[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges into reads, starting a new read when a gap exceeds ``max_gap``."""
    range_groups: list[list[tuple[int, int]]] = []
    for start, end in ranges:
        if not range_groups or start - range_groups[-1][-1][1] > max_gap:
            range_groups.append([])
        range_groups[-1].append((start, end))
    return range_groups


def _read_spans(
    batches: Iterator[pa.RecordBatch], location: str, max_gap: int
) -> Iterator[pa.RecordBatch]:
    arrow_fs, folder = _resolve_filesystem(location)
    for batch in batches:
        for file_name, span in zip(batch["file"], batch["ranges"], strict=True):
            ranges = zip(
                *(field.to_pylist() for field in span.values.flatten()), strict=True
            )
            records = []
            with arrow_fs.open_input_file(f"{folder}/{file_name.as_py()}") as archive:
                for range_group in coalesce_ranges(ranges, max_gap):
                    read_start, read_end = range_group[0][0], range_group[-1][1]
                    buffer = archive.read_at(read_end - read_start, read_start)
                    records += (
                        decode_record(buffer[start - read_start : end - read_start])
                        for start, end in range_group
                    )
            yield _to_record_batch(records, _RECORD_SCHEMA)


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = 64 << 10, span_bytes: int = 2 << 20
) -> DataFrame:
    """Read the ``Record`` for each row of ``index_df``, parsing every field from the archive.

    Each file is split into spans of ``span_bytes``, which limit the read size and are the unit of work. Ranges within
    a span that are at most ``max_gap`` bytes apart are fetched together. An empty selection returns no rows.
    """
    spark = index_df.sparkSession
    span_expr = f"offset DIV {span_bytes} AS span"
    ranges_df = index_df.selectExpr(
        "file", span_expr, "offset AS start", "offset + length AS end"
    )
    total_bytes = ranges_df.selectExpr("coalesce(sum(end - start), 0)").first()[0]
    partitioned_df = ranges_df.repartition(
        max(get_target_parallelism(spark), total_bytes // BYTES_PER_READING_TASK),
        "file",
        "span",
    )
    spans_df = partitioned_df.groupBy("file", "span").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
    )
    location = filesystem.qualify_path(spark, folder)
    return spans_df.mapInArrow(
        lambda batches: _read_spans(batches, location, max_gap),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def with_response(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``response`` struct of ``columns``, taken from the record itself or the response that a revisit refers to.

    The struct is null if that response is not in the input. The input is read twice, so materialize it first.
    """
    response_struct = F.when(F.col("refers_to").isNull(), F.struct(*columns))
    keyed_df = records_df.withColumn(
        "response_id", F.coalesce("refers_to", "record_id")
    )
    return with_group_aggregates(
        keyed_df, "response_id", "record_id", response=(F.max, response_struct)
    ).drop("response_id")
