"""Jobs that ingest uploaded CSV files into typed tables and profile their contents."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.functions.parsing import parse_as, parse_integer, parse_number
from channelscope.session import run_concurrently
from channelscope.sources.schemas import (
    CSV_DATASETS,
    DATE,
    DOUBLE,
    LONG,
    MONEY,
    TEXT,
    record,
)
from channelscope.sources.store import StoredTable, publish
from channelscope.sources.uploads import (
    load_report,
    named_fields,
    open_files,
    read_uploads,
    split_cells,
    typed_records,
    with_missing_cells,
)
from channelscope.sources.workspace import resolve_output_folder, stage

SALES_RECORD = record(
    sale_date=DATE,
    city_id=LONG,
    sku_id=LONG,
    channel=TEXT,
    sales_amount=MONEY,
    units_sold=LONG,
)
CITY_RECORD = record(
    city_id=LONG,
    city_name=TEXT,
    city_tier=TEXT,
    population_density=DOUBLE,
    per_capita_income=DOUBLE,
)


def landing_file_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each upload's encoding and load status, plus its header, record count and null count if loaded.

    The stored ``load_report`` also includes the skip reason for each skipped file.
    """
    report_df = with_missing_cells(open_files(read_uploads(spark, data_dir)))
    return publish(
        report_df, f"{resolve_output_folder(spark, output_dir)}/load_report"
    ).drop("file_size", "skip_reason")


def landing_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's column types from all its uploads and count the files containing each column."""
    cells_df = split_cells(open_files(read_uploads(spark, data_dir)))
    counts_df = cells_df.groupBy("dataset", "column_name").agg(
        F.expr("count_if(coalesce(record_no, 1) = 1) AS file_count"),
        F.count("record_no").alias("cells"),
        F.count("value").alias("value_count"),
        F.count(parse_number("value")).alias("numbers"),
        F.count(parse_integer("value")).alias("integers"),
    )
    return counts_df.selectExpr(
        "dataset",
        "column_name",
        "file_count",
        "value_count",
        "cells - value_count AS missing_count",
        "value_count - numbers AS non_numeric_count",
        """CASE WHEN numbers < value_count THEN 'string'
                WHEN value_count > 0 AND integers = value_count THEN 'bigint'
                ELSE 'double' END AS inferred_type""",
    )


def ingest_city_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploaded city files into ``cities``, with numeric income and source lineage for each record."""
    output_path = resolve_output_folder(spark, output_dir)
    decoded_df = stage(open_files(read_uploads(spark, data_dir, "city")))
    cities_df, _ = run_concurrently(
        spark,
        lambda: publish(
            typed_records(decoded_df, CSV_DATASETS["city"].headers, CITY_RECORD),
            f"{output_path}/cities",
        ),
        lambda: publish(load_report(decoded_df), f"{output_path}/city_load_report"),
    )
    return cities_df


def _invalid_column_names() -> Column:
    """Return the comma-separated names of columns whose non-null raw value failed to parse."""
    checks = (
        f"IF(raw_{name} IS NOT NULL AND {name} IS NULL, '{name}', NULL)"
        for name in SALES_RECORD.names
    )
    return F.expr(f"concat_ws(',', {', '.join(checks)})")


def _validate_sales(decoded_df: DataFrame) -> DataFrame:
    """Parse sales records and add an ``is_rejected`` flag. Rejected records retain the file header and raw fields."""
    headers = {
        f"raw_{name}": header for name, header in CSV_DATASETS["retail"].headers.items()
    }
    return (
        named_fields(decoded_df, headers, keep=["header"])
        .withColumns(
            {
                field.name: parse_as(f"raw_{field.name}", field.dataType)
                for field in SALES_RECORD
            }
        )
        .withColumn("misfits", _invalid_column_names())
        .selectExpr(
            "file_path",
            "record_no",
            *SALES_RECORD.names,
            "misfits != '' AS is_rejected",
            "IF(misfits != '', split(misfits, ','), NULL) AS misfit_columns",
            "IF(misfits != '', header, NULL) AS header",
            "IF(misfits != '', fields, NULL) AS raw_fields",
        )
    )


def _append_idempotently(
    table: StoredTable, records: DataFrame, load_no: int
) -> DataFrame:
    """Append records, skipping files already written by an interrupted attempt at the same load."""
    if table.notes().get("load_no") == load_no:
        records = records.join(
            table.read().select("file_path").distinct(), "file_path", "anti"
        )
    return table.append(records, {"load_no": load_no}).read()


def ingest_retail_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new sales files into ``accepted_sales`` and ``rejected_sales``, and return the union of both tables.

    A record is rejected if a field fails type validation; missing values are allowed. A file counts as
    loaded once it is in ``retail_load_report``, which is written last, so reruns never load a path twice.
    """
    output_path = resolve_output_folder(spark, output_dir)
    report_table = StoredTable(spark, f"{output_path}/retail_load_report")
    load_no = report_table.notes().get("load_no", 0) + 1
    files_df = read_uploads(spark, data_dir, "retail")
    if report_table.exists():
        files_df = files_df.join(
            report_table.read().select("file_path"), "file_path", "anti"
        )
    decoded_df = stage(open_files(files_df))
    validated_df = stage(_validate_sales(decoded_df))
    columns = ["file_path", "record_no", *SALES_RECORD.names, "is_rejected"]
    records_by_table = {
        "accepted_sales": validated_df.filter("NOT is_rejected").select(*columns),
        "rejected_sales": validated_df.filter("is_rejected"),
    }
    accepted_df, rejected_df = run_concurrently(
        spark,
        *(
            functools.partial(
                _append_idempotently,
                StoredTable(spark, f"{output_path}/{table_name}"),
                df,
                load_no,
            )
            for table_name, df in records_by_table.items()
        ),
    )
    report_table.append(load_report(decoded_df), {"load_no": load_no})
    return accepted_df.union(rejected_df.select(*columns))
