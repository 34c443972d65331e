"""Test chunked parsing of large CSV files against a character-by-character reference parser."""

import collections
import datetime as dt
import random

import pytest

from channelscope.errors import InputError
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources.csv_chunks import blocks_to_chunks, read_file_chunks
from channelscope.sources.csv_files import (
    CsvFiles,
    infer_types,
    load_datasets,
    read_csv_text,
)
from channelscope.sources.tables import read_table
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_FILES, split_into_blocks
from tests.support import collect_sorted_tuples, write_table


def assert_matches_reference_parser(files, contents):
    records = collections.defaultdict(list)
    for path, record_no, fields in sorted(files.split_records(files.report).collect()):
        records[path].append(fields)
        assert record_no == len(records[path])
    report_by_path = {row.file_path: row for row in files.report.collect()}
    assert report_by_path.keys() == contents.keys()
    for path, row in report_by_path.items():
        upload = brute_force.parse_upload(
            {"file_path": path, "dataset": None, "file_bytes": contents[path]}
        )
        expected = (
            upload.charset,
            upload.status,
            upload.header,
            upload.header and len(upload.records),
            upload.records,
        )
        assert (
            row.charset,
            row.load_status,
            row.header,
            row.record_count,
            records[path],
        ) == expected, contents[path]


def test_parsing_is_independent_of_block_chunk_and_task_boundaries(
    spark, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Random input built from characters that affect CSV parsing.
    rng = random.Random(4)
    fragments = [
        b'"',
        b'"',
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b" ",
        "é😀".encode(),
    ]
    headers = [b"", b"a,b,c,d\n", b"\xe9,b,c\r\n", b'\xef\xbb\xbf"a\n",b,c\n']
    random_files = [
        rng.choice(headers) + b"".join(rng.choices(fragments, k=rng.randrange(30)))
        for _ in range(600)
    ]
    # Both files are large enough to span several tasks; the second has no line feed to split on.
    large_files = [
        b"," * 50 + b"\n" + b"".join(rng.choices(fragments, k=12_000)) + b'x",\n',
        "é😀".encode() * 4_000,
    ]
    contents = {
        f"{number}.csv": content
        for number, content in enumerate(
            [*EDGE_CASE_FILES, *random_files, *large_files]
        )
    }
    blocks_df = read_table(
        spark,
        write_table(tmp_path, "export_blocks", split_into_blocks(contents, 9)),
        "export_blocks",
    )
    assert_matches_reference_parser(
        CsvFiles.parse(blocks_to_chunks(blocks_df, chunk_bytes=2)), contents
    )


def test_file_with_stray_quotes_and_quoted_newlines_is_parsed_in_parallel(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "8k")
    # Synthetic input: a quoted field that looks like a record, and a final byte that makes the file invalid UTF-8.
    content = (
        b"id,note\r\n"
        + '1,5" pack\r\n2,"é\r\n3,x\r\n"\r\n'.encode() * 2_000
        + b"4,\xe9"
    )
    (tmp_path / "large.csv").write_bytes(content)
    files = CsvFiles.parse(read_file_chunks(spark, str(tmp_path), chunk_bytes=1_000))
    assert len(files.records.inputFiles()) > 4
    assert_matches_reference_parser(files, {f"file:{tmp_path}/large.csv": content})


def test_charset_and_column_order_are_detected_per_file(spark, tmp_path):
    text = 'id,km²\n1,café\n2,NA\n3,"a ""b"", c"\n'
    charsets = {
        "plain.csv": "utf-8",
        "with mark [1].csv": "utf-8-sig",
        "latin 100%+.csv": "iso-8859-1",
    }
    for name, charset in charsets.items():
        (tmp_path / name).write_bytes(text.encode(charset))
    (tmp_path / "turned.csv").write_bytes(
        'km²,id,id\r\n"two\r\nlinés",4,ignored\r\n"1,5"'.encode("iso-8859-1")
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    records_df = read_csv_text(spark, str(tmp_path))
    expected = [
        (None, "1,5"),
        *sorted([("1", "café"), ("2", None), ("3", 'a "b", c')] * 3),
        ("4", "two\r\nlinés"),
    ]
    assert collect_sorted_tuples(records_df.drop("file_path", "record_no")) == expected
    assert records_df.select("file_path").distinct().count() == 4


def test_read_csv_text_raises_when_record_has_more_fields_than_header(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n1,250.00,3\n")
    with pytest.raises(InputError, match="more fields than the header"):
        read_csv_text(spark, f"{tmp_path}/long.csv")


def test_explicit_path_to_hidden_file_raises(spark, tmp_path):
    (tmp_path / "_draft.csv").write_text("a\n1\n")
    with pytest.raises(InputError, match="hidden"):
        read_file_chunks(spark, f"{tmp_path}/_draft.csv")


def test_types_are_inferred_from_all_values(spark):
    rows = [("1", "1", "1"), (None, "2.5", "7d"), ("-2", None, "3")]
    raw_df = create_local_dataframe(spark, rows, "`a.b` string, `c d` string, e string")
    assert infer_types(raw_df, raw_df.columns).dtypes == [
        ("a.b", "bigint"),
        ("c d", "double"),
        ("e", "string"),
    ]


def test_failed_files_and_datasets_are_reported_and_skipped(spark, tmp_path):
    header = "SKU_ID,Product_Name,Flavor,Pack_Size_ML,List_Price,Stock"
    (tmp_path / "products.csv").write_text(f"{header}\n1,A,Lime,x,2.5,4\n")
    (tmp_path / "products cut off.csv").write_text('SKU_ID,Product_Name\n2,"B')
    (tmp_path / "city.csv").write_text("City_ID\n1\n")
    paths = {name: f"{tmp_path}/{name}*.csv" for name in ("products", "city", "retail")}
    datasets, failures = load_datasets(spark, paths)
    assert list(datasets) == ["products"] and collect_sorted_tuples(
        datasets["products"].rows
    ) == [(1, "A", "Lime", None, 2.5, 4)]
    assert collect_sorted_tuples(datasets["products"].report.select("load_status")) == [
        ("loaded",),
        ("malformed",),
    ]
    assert (
        "lacks the columns" in failures["city"] and "cannot read" in failures["retail"]
    )


def test_parses_dates_with_given_format_and_reports_invalid_dates(spark, tmp_path):
    invalid_dates = ["2023-01-09", "1/9/2023", "02/30/2023", "01/09/2023 noon"]
    (tmp_path / "external.csv").write_text(
        "\n".join(["Week_Start_Date,City_ID", "01/09/2023", "NA", *invalid_dates])
    )
    datasets, _ = load_datasets(
        spark, {"external": str(tmp_path)}, {"external": "MM/dd/yyyy"}
    )
    assert collect_sorted_tuples(
        datasets["external"].rows.select("week_start").dropna()
    ) == [(dt.date(2023, 1, 9),)]
    assert collect_sorted_tuples(
        datasets["external"].unreadable_dates.drop("file_path")
    ) == list(enumerate(invalid_dates, 3))
