"""Distributed parsing of CSV files of any size, using the same rules as for uploads.

A chunk of lines can only be parsed once it is known whether it starts inside a quoted field. Each task therefore
computes the ending quote state and record count of its chunks for both cases. A cumulative window over these small
summaries resolves each chunk's starting state and first record number, then all chunks are parsed in parallel.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.errors import InputError
from channelscope.functions.csv_text import (
    CLOSED_QUOTES_PATTERN,
    RECORD_PATTERN,
    field_count_sql,
    fields_sql,
)
from channelscope.functions.parsing import (
    ISO_DATE,
    parse_as,
    parse_date,
    parse_integer,
    parse_number,
)
from channelscope.functions.quoting import identifier, literal
from channelscope.operators.joins import left_join
from channelscope.operators.sizing import broadcast_if_few_rows, broadcast_if_small
from channelscope.session import run_concurrently
from channelscope.sources.csv_chunks import read_file_chunks
from channelscope.sources.schemas import CSV_DATASETS, CsvLayout
from channelscope.sources.uploads import (
    LOADED,
    NO_HEADER,
    OPEN_QUOTE,
    SURPLUS_FIELDS,
    decoded,
    named_fields,
)
from channelscope.sources.workspace import stage

# Broadcast the chunk states up to this many chunks (about 25 GB of text) to avoid shuffling the text.
MAX_BROADCAST_CHUNKS = 100_000
_DATE_COLUMNS = ("sale_date", "week_start")


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    """Decode chunks as UTF-8 if their entire file is valid UTF-8, otherwise as ISO-8859-1."""
    file_metadata = chunks.groupBy("file_path").agg(
        F.expr(
            "IF(bool_and(is_valid_utf8(string(content))), 'UTF-8', 'ISO-8859-1') AS charset"
        ),
        F.expr("min(place) FILTER (WHERE length(content) > 0) AS first_place"),
    )
    text = decoded("content", starts_file="place = first_place")
    chunks_with_metadata = chunks.join(broadcast_if_small(file_metadata), "file_path")
    return chunks_with_metadata.select(
        "file_path", "place", "charset", text.alias("text")
    )


def _compute_chunk_states(decoded_chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (``starts_inside``, ``ends_inside``) and record number range.

    A chunk either ends in a fixed state regardless of how it starts, or it preserves or flips the state. The state
    after any chunk is therefore that of the last fixed-state chunk, with all subsequent flips applied.
    """
    quoted_text = """('"' || text)"""
    closed_pattern = literal(CLOSED_QUOTES_PATTERN)
    record_pattern = literal(RECORD_PATTERN)
    window_sql = "OVER (PARTITION BY file_path ORDER BY place)"
    transitions = decoded_chunks.selectExpr(
        "file_path",
        "place",
        "charset",
        f"NOT text RLIKE {closed_pattern} AS open_from_outside",
        f"NOT {quoted_text} RLIKE {closed_pattern} AS open_from_inside",
        f"regexp_count(text, {record_pattern}) AS begun_from_outside",
        f"regexp_count({quoted_text}, {record_pattern}) - 1 AS begun_from_inside",
    )
    fixed_state_sql = (
        "IF(open_from_outside = open_from_inside, open_from_outside != flipped, NULL)"
    )
    return (
        transitions.selectExpr(
            "*",
            f"count_if(open_from_outside > open_from_inside) {window_sql} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"coalesce(last({fixed_state_sql}, true) {window_sql}, false) != flipped AS ends_inside",
        )
        .selectExpr("*", f"lag(ends_inside, 1, false) {window_sql} AS starts_inside")
        .selectExpr(
            "*", "IF(starts_inside, begun_from_inside, begun_from_outside) AS begun"
        )
        .selectExpr("*", f"sum(begun) {window_sql} - 1 AS last_record")
        .selectExpr(
            "file_path",
            "place",
            "charset",
            "starts_inside",
            "ends_inside",
            "last_record - begun + int(NOT starts_inside) AS first_record",
            "last_record",
            "max_by(ends_inside, place) OVER (PARTITION BY file_path) AS is_unclosed",
        )
    )


def _assemble_records(decoded_chunks: DataFrame, states: DataFrame) -> DataFrame:
    """Return the text of each ``record``, numbered from 0 (the header). Only records spanning chunks are shuffled."""

    def explode_records(chunks: DataFrame) -> DataFrame:
        matches_sql = f"""regexp_extract_all(IF(starts_inside, '"', '') || text, {literal(RECORD_PATTERN)}, 0)"""
        return chunks.selectExpr(
            "*", f"posexplode({matches_sql}) AS (position, part)"
        ).selectExpr(
            "file_path",
            "place",
            "first_record + position AS record_no",
            "starts_inside AND position = 0 AS continues",
            "continues OR (ends_inside AND record_no = last_record) AS is_fragment",
            "IF(continues, substr(part, 2), part) AS record",
        )

    chunks = decoded_chunks.join(
        states.filter("NOT is_unclosed"), ["file_path", "place"]
    )
    complete_records = (
        explode_records(chunks)
        .filter("NOT is_fragment")
        .select("file_path", "record_no", "record")
    )
    fragments = explode_records(chunks.filter("starts_inside OR ends_inside")).filter(
        "is_fragment"
    )
    merged_record = F.expr(
        "array_join(sort_array(collect_list(struct(place, record))).record, '')"
    )
    return complete_records.union(
        fragments.groupBy("file_path", "record_no").agg(merged_record)
    )


def _build_load_report(states: DataFrame, records: DataFrame) -> DataFrame:
    files = states.groupBy("file_path", "charset", "is_unclosed").agg(
        F.max("last_record").alias("record_count")
    )
    field_stats = records.groupBy("file_path").agg(
        F.expr("max(record) FILTER (WHERE record_no = 0) AS header"),
        F.expr(f"max({field_count_sql('record')}) AS most_fields"),
    )
    skip_reason_sql = f"""CASE WHEN is_unclosed THEN '{OPEN_QUOTE}' WHEN header IS NULL THEN '{NO_HEADER}'
                      WHEN most_fields > size(header) THEN '{SURPLUS_FIELDS}' END"""
    return (
        left_join(
            files,
            field_stats.withColumn("header", F.expr(fields_sql("header"))),
            ["file_path"],
        )
        .withColumn("skip_reason", F.expr(skip_reason_sql))
        .selectExpr(
            "file_path",
            "charset",
            f"decode(skip_reason, NULL, '{LOADED}', '{NO_HEADER}', 'empty', 'malformed') AS load_status",
            "skip_reason",
            "IF(skip_reason IS NULL, header, NULL) AS header",
            "IF(skip_reason IS NULL, record_count, NULL) AS record_count",
        )
    )


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files. Like the upload load report, ``report`` has one row per file; errors are isolated per file."""

    report: DataFrame
    records: DataFrame

    @classmethod
    def parse(cls, chunks: DataFrame) -> CsvFiles:
        decoded_chunks = _decode_chunks(chunks)
        states = stage(_compute_chunk_states(decoded_chunks))
        records = stage(
            _assemble_records(
                decoded_chunks, broadcast_if_few_rows(states, MAX_BROADCAST_CHUNKS)
            ),
            mostly_text=True,
        )
        return cls(
            stage(_build_load_report(states, records)), records.filter("record_no > 0")
        )

    def only(self, condition: Column) -> CsvFiles:
        """Filter the files by a condition on ``file_path``."""
        return CsvFiles(self.report.filter(condition), self.records.filter(condition))

    def column_names(self) -> list[str]:
        """Return the column names of the loaded files in header order. Raise ``InputError`` if no file loaded."""
        name_positions = (
            self.report.selectExpr("posexplode(header) AS (position, name)")
            .groupBy("name")
            .min("position")
        )
        if sorted_rows := sorted(name_positions.collect(), key=lambda row: row[::-1]):
            return [row.name for row in sorted_rows]
        skipped = self.report.first()
        if skipped is None:
            raise InputError("there is no such file")
        raise InputError(f"cannot read {skipped.file_path}: {skipped.skip_reason}")

    def split_records(self, files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per record, split into ``fields``, for the loaded files among the given report rows."""
        loaded_files = broadcast_if_small(
            files.filter(F.col("load_status") == LOADED).select("file_path", *keep)
        )
        fields = f"{fields_sql('record')} AS fields"
        return self.records.join(loaded_files, "file_path").selectExpr(
            "file_path", *keep, "record_no", fields
        )

    def named_fields(
        self, headers: Mapping[str, str], numbers: Sequence[str] = ()
    ) -> DataFrame:
        """Extract fields by header name, as in ``uploads.named_fields``. Duplicate names use the first occurrence."""
        return named_fields(
            self.report, headers, numbers=numbers, split=self.split_records
        )


def require_distinct_names(names: Iterable[str], reserved: Iterable[str] = ()) -> None:
    """Raise ``InputError`` on duplicate or reserved column names, comparing case-insensitively as Spark does."""
    used_names = {"file_path", "record_no", "fields", *reserved}
    for name in names:
        if name.lower() in used_names:
            raise InputError(
                f"the column {name} clashes with another; rename or exclude it"
            )
        used_names.add(name.lower())


def read_csv_text(spark: SparkSession, *paths: str) -> DataFrame:
    """Read CSV files into string columns named by their headers, preceded by ``file_path`` and ``record_no``.

    Missing-value markers and columns absent from a file become null. Empty files are skipped. A malformed file
    raises ``InputError``; use ``CsvFiles`` to report and skip it instead.
    """
    files = CsvFiles.parse(read_file_chunks(spark, *paths))
    if malformed := files.report.filter("load_status = 'malformed'").first():
        raise InputError(f"cannot read {malformed.file_path}: {malformed.skip_reason}")
    require_distinct_names(names := files.column_names())
    return files.named_fields({name: name for name in names}).drop("fields")


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to ``bigint`` if all values are integers, or ``double`` if all are numeric."""
    if not columns:
        return df
    parsers = (parse_integer, parse_number)
    cells = df.selectExpr(
        f"posexplode(array({', '.join(map(identifier, columns))})) AS (position, value)"
    )
    type_checks = cells.groupBy("position").agg(
        *(F.count(parse("value")) == F.count("value") for parse in parsers)
    )
    column_parsers = {
        columns[position]: parsers[parseable.index(True)]
        for position, *parseable in type_checks.collect()
        if any(parseable)
    }
    return df.withColumns({name: parse(name) for name, parse in column_parsers.items()})


@dataclass(frozen=True)
class Dataset:
    """The ``rows`` of a dataset, the load ``report`` for its files, and the ``unreadable_dates`` found in them."""

    rows: DataFrame
    report: DataFrame
    unreadable_dates: DataFrame


def read_dataset(
    files: CsvFiles, layout: CsvLayout, date_format: str = ISO_DATE
) -> Dataset:
    """Apply the table's column names and types to parsed files. Extra columns keep their names, with inferred types."""
    header_names = files.column_names()
    column_mapping = {
        name: header
        for name, header in layout.headers.items()
        if header in header_names
    }
    if missing_headers := [
        header
        for name, header in layout.headers.items()
        if name not in (*column_mapping, *layout.optional)
    ]:
        raise InputError(
            f"{layout.table} lacks the columns {', '.join(missing_headers)}"
        )
    extra_columns = [
        name for name in header_names if name not in column_mapping.values()
    ]
    require_distinct_names(extra_columns, column_mapping)
    raw_df = files.named_fields(column_mapping | {name: name for name in extra_columns})

    typed_columns = {
        name: parse_as(name, layout.schema[name].dataType) for name in column_mapping
    }
    invalid_date = F.lit(None).cast("string")
    for name in column_mapping.keys() & _DATE_COLUMNS:
        parsed_date = parse_date(name, date_format)
        typed_columns[name], invalid_date = parsed_date.cast(
            layout.schema[name].dataType
        ), F.when(parsed_date.isNull(), F.col(name))
    typed_df = (
        infer_types(raw_df, extra_columns)
        .withColumns(typed_columns)
        .select(*typed_columns, *map(identifier, extra_columns))
    )
    return Dataset(
        typed_df,
        files.report,
        raw_df.select("file_path", "record_no", invalid_date.alias("text")).dropna(),
    )


def load_datasets(
    spark: SparkSession,
    sources: Mapping[str, str | CsvFiles],
    date_formats: Mapping[str, str] | None = None,
) -> tuple[dict[str, Dataset], dict[str, str]]:
    """Load each named dataset from a path or parsed files. Return the loaded datasets and errors for the rest."""

    def try_load(name: str, source: str | CsvFiles) -> Dataset | str:
        try:
            files = (
                CsvFiles.parse(read_file_chunks(spark, source))
                if isinstance(source, str)
                else source
            )
            return read_dataset(
                files, CSV_DATASETS[name], (date_formats or {}).get(name, ISO_DATE)
            )
        except InputError as error:
            return str(error)

    results = run_concurrently(
        spark, *(functools.partial(try_load, *item) for item in sources.items())
    )
    results_by_name = dict(zip(sources, results, strict=True))
    failures = {
        name: result
        for name, result in results_by_name.items()
        if isinstance(result, str)
    }
    return {
        name: result for name, result in results_by_name.items() if name not in failures
    }, failures
