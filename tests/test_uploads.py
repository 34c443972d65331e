"""Test the file ingestion and scoring jobs against a character-by-character reference parser."""

import collections
import random

import pytest

from channelscope.jobs import ingestion
from channelscope.sources.schemas import CSV_DATASETS
from channelscope.streaming.serving import stream_score_files
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    collect_dicts,
    inject_write_failure,
    read_stored_rows,
    read_table_rows,
    write_table,
)


def write_landing_files(folder, contents, dataset="retail"):
    rows = [
        {"file_path": f"{n}.csv", "dataset": dataset, "file_bytes": content}
        for n, content in enumerate(contents)
    ]
    return write_table(folder, "landing_files", rows)


def parse_typed_rows(folder, dataset, schema):
    headers = CSV_DATASETS[dataset].headers
    for upload in brute_force.load_uploads(folder, dataset):
        for record_no, record in enumerate(upload.records, start=1):
            raw_values = {
                name: upload.value(record, header) for name, header in headers.items()
            }
            values = {
                name: brute_force.PARSERS[schema[name].dataType.simpleString()](
                    raw_values[name]
                )
                for name in raw_values
            }
            cast_failed = any(
                raw_values[name] is not None and values[name] is None
                for name in raw_values
            )
            yield {
                "file_path": upload.path,
                "record_no": record_no,
                **values,
            }, cast_failed


def expected_sales(folder):
    return [
        row | {"is_rejected": cast_failed}
        for row, cast_failed in parse_typed_rows(
            folder, "retail", ingestion.SALES_RECORD
        )
    ]


def test_directory_source_matches_table_source(spark, awkward_dir, tmp_path):
    folder = tmp_path / "drop box"
    for row in read_table_rows(awkward_dir, "landing_files"):
        (folder / row["file_path"]).parent.mkdir(exist_ok=True, parents=True)
        (folder / row["file_path"]).write_bytes(row["file_bytes"])
    expected = collect_dicts(ingestion.landing_file_status(spark, awkward_dir))
    assert_same_rows(ingestion.landing_file_status(spark, str(folder)), expected)


def test_file_status(spark, data_dir, output):
    expected = [
        {
            "file_path": upload.path,
            "dataset": upload.dataset,
            "charset": upload.charset,
            "load_status": upload.status,
            "header": upload.header,
            "record_count": upload.header and len(upload.records),
            "missing_cells": upload.header
            and sum(
                len(upload.header) - sum(f not in brute_force.NULL_MARKERS for f in r)
                for r in upload.records
            ),
        }
        for upload in brute_force.load_uploads(data_dir)
    ]
    assert_same_rows(ingestion.landing_file_status(spark, data_dir, output), expected)
    report = read_stored_rows(spark, f"{output}/load_report")
    assert all(
        (row["skip_reason"] is None) == (row["load_status"] == "loaded")
        for row in report
    )


def test_column_types(spark, data_dir):
    file_counts = collections.Counter()
    column_values = collections.defaultdict(list)
    for upload in brute_force.load_uploads(data_dir):
        for name in set(upload.header or []):
            file_counts[upload.dataset, name] += 1
            column_values[upload.dataset, name] += [
                upload.value(record, name) for record in upload.records
            ]
    expected = []
    for (dataset, name), file_count in file_counts.items():
        values = [value for value in column_values[dataset, name] if value is not None]
        non_numeric_count = sum(
            brute_force.to_number(value) is None for value in values
        )
        all_integers = values and all(
            brute_force.to_integer(value) is not None for value in values
        )
        expected.append(
            {
                "dataset": dataset,
                "column_name": name,
                "file_count": file_count,
                "value_count": len(values),
                "missing_count": column_values[dataset, name].count(None),
                "non_numeric_count": non_numeric_count,
                "inferred_type": (
                    "string"
                    if non_numeric_count
                    else "bigint" if all_integers else "double"
                ),
            }
        )
    assert_same_rows(ingestion.landing_column_types(spark, data_dir), expected)


def test_city_ingestion_overwrites_existing_output(spark, data_dir, output):
    ingestion.ingest_city_files(spark, data_dir, output)
    expected = [
        row for row, _ in parse_typed_rows(data_dir, "city", ingestion.CITY_RECORD)
    ]
    assert_same_rows(ingestion.ingest_city_files(spark, data_dir, output), expected)


def test_retail_records_are_cast_or_quarantined(spark, data_dir, output):
    expected = expected_sales(data_dir)
    assert_same_rows(ingestion.ingest_retail_files(spark, data_dir, output), expected)
    records_by_path = {
        upload.path: upload.records for upload in brute_force.load_uploads(data_dir)
    }
    rejected = read_stored_rows(spark, f"{output}/rejected_sales")
    assert len(rejected) == sum(row["is_rejected"] for row in expected) > 0
    assert all(
        row["raw_fields"] == records_by_path[row["file_path"]][row["record_no"] - 1]
        for row in rejected
    )


@pytest.mark.parametrize("table", ["rejected_sales", "retail_load_report"])
def test_retail_ingestion_is_idempotent_across_crashes_and_reruns(
    spark, awkward_dir, tmp_path, output, monkeypatch, table
):
    files = [
        row
        for row in read_table_rows(awkward_dir, "landing_files")
        if row["dataset"] == "retail"
    ]
    ingestion.ingest_retail_files(
        spark, write_table(tmp_path, "landing_files", files[:1], part=1), output
    )
    inject_write_failure(monkeypatch, table)
    with pytest.raises(SimulatedCrash):
        ingestion.ingest_retail_files(
            spark, write_table(tmp_path, "landing_files", files[1:3], part=2), output
        )
    folder = write_table(tmp_path, "landing_files", files[3:], part=3)
    for _ in range(2):
        assert_same_rows(
            ingestion.ingest_retail_files(spark, folder, output),
            expected_sales(awkward_dir),
        )
    assert len(read_stored_rows(spark, f"{output}/retail_load_report")) == len(files)


def test_stream_scoring(spark, data_dir):
    version = brute_force.get_latest_model_version(data_dir)
    results = {
        upload.path: brute_force.predict_file(upload, version)
        for upload in brute_force.load_uploads(data_dir, "scoring")
    }
    expected = [
        {"file_path": path, "outcome": outcome, "predictions": labels}
        for path, (outcome, labels) in results.items()
    ]
    assert_same_rows(stream_score_files(spark, data_dir), expected)
