"""Tests that incremental and streaming jobs match a full batch run regardless of input order, batching or restarts."""

import datetime as dt
import random
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from channelscope.catalog import QUERIES
from channelscope.config import DEFAULT_RULES
from channelscope.errors import InputError
from channelscope.jobs import incremental
from channelscope.jobs.sales_ledger import update_sales_ledger
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import read_table
from channelscope.sql_definitions import build_sql_definition
from channelscope.streaming.runner import StreamSettings
from channelscope.streaming.sales import (
    stream_current_recommendation,
    stream_sales_with_factors,
)
from channelscope.streaming.serving import stream_score_files
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    collect_dicts,
    run_sql,
    inject_write_failure,
    read_stored_rows,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)

MERGE_CASES = [
    (
        "weekly_sales_upsert",
        "retail_sales",
        "merged_weekly_sales",
        "quarantined_sales",
        "merged_weekly_sales",
    ),
    (
        "market_factor_upsert",
        "market_factors",
        "current_factors",
        "quarantined_factors",
        "current_factors",
    ),
]
STREAM_CASES = [
    ("stream_weekly_sales", ["retail_sales"], "live_weekly_sales", "live_weekly_sales"),
    (
        "stream_current_recommendation",
        ["retail_sales"],
        "recommendation_sales",
        "current_recommendations",
    ),
    (
        "stream_sales_with_factors",
        ["retail_sales", "market_factors"],
        "sales_and_factors",
        "sales_with_factors",
    ),
    (
        "stream_consumer_counts",
        ["consumer_behavior"],
        "consumer_counts",
        "consumer_counts",
    ),
    (
        "stream_brand_impact",
        ["competitor_signals"],
        "report_summaries",
        "reported_brand_impact",
    ),
    ("stream_model_accuracy", ["prediction_log"], "model_accuracy", "model_accuracy"),
]


@pytest.mark.parametrize(
    ("job", "source", "table", "quarantine", "statement"),
    MERGE_CASES,
    ids=[row[0] for row in MERGE_CASES],
)
def test_batches_are_applied_exactly_once_in_any_order(
    spark,
    awkward_dir,
    tmp_path,
    output,
    monkeypatch,
    job,
    source,
    table,
    quarantine,
    statement,
):
    run_job = QUERIES[job]
    rows = read_table_rows(awkward_dir, source)
    run_job(
        spark,
        write_table(
            tmp_path,
            source,
            [row for row in rows if row["received_at"] >= dt.datetime(2024, 7, 1)],
        ),
        output,
    )
    for fail_after_write in (False, True):
        inject_write_failure(monkeypatch, table, attempt=2, after=fail_after_write)
        with pytest.raises(SimulatedCrash):
            run_job(spark, awkward_dir, output)
    assert_matches_sql(
        run_job(spark, awkward_dir, output),
        awkward_dir,
        build_sql_definition(statement),
    )

    version_before_rerun = StoredTable(spark, f"{output}/{table}").version()
    assert_matches_sql(
        run_job(spark, awkward_dir, output),
        awkward_dir,
        build_sql_definition(statement),
    )
    assert StoredTable(spark, f"{output}/{table}").version() == version_before_rerun
    run_job(spark, awkward_dir, f"{output}-undisturbed")
    expected_quarantined = read_stored_rows(spark, f"{output}-undisturbed/{quarantine}")
    assert (
        len(read_stored_rows(spark, f"{output}/{quarantine}"))
        == len(expected_quarantined)
        > 0
    )


def test_upsert_treats_sentinel_dates_as_regular_dates(spark, tmp_path):
    sales = [
        {
            "sale_date": day,
            "city_id": 1,
            "channel": "any",
            "units_sold": 1,
            "received_at": dt.datetime(2023, month, 1),
        }
        for day in ("0001-01-01", "2023-03-01", "9999-12-31")
        for month in (3, 4)
    ]
    data_dir = write_table(tmp_path, "retail_sales", sales)
    assert_matches_sql(
        incremental.weekly_sales_upsert(spark, data_dir),
        data_dir,
        build_sql_definition("merged_weekly_sales"),
    )


@pytest.mark.parametrize(("job", "source"), [row[:2] for row in MERGE_CASES])
def test_new_rows_in_already_applied_batch_raise(spark, tmp_path, output, job, source):
    row = {
        "sale_date": "2024-01-01",
        "week_start": dt.date(2024, 1, 1),
        "city_id": 1,
        "channel": "any",
    }
    QUERIES[job](
        spark,
        write_table(
            tmp_path, source, [row | {"received_at": dt.datetime(2024, 1, 2)}], 1
        ),
        output,
    )
    with pytest.raises(InputError, match="2024-01-01 has grown from 1 to 2 rows"):
        QUERIES[job](
            spark,
            write_table(
                tmp_path, source, [row | {"received_at": dt.datetime(2024, 3, 9)}], 2
            ),
            output,
        )


def test_sales_ledger_ingests_each_row_once_regardless_of_arrival_time(
    spark, tmp_path, output
):
    ledger = StoredTable(spark, output)

    def make_sale(units, day, hour=12, city_id=1):
        received_at = dt.datetime(2024, 5, day, hour)
        sale = {
            "sale_date": "2024-05-01",
            "city_id": city_id,
            "channel": "HoReCa",
            "units_sold": units,
        }
        return sale | {"received_at": received_at}

    def ingest_and_get_units(subdir, rows, part=None):
        sales = read_table(
            spark,
            write_table(tmp_path / subdir, "retail_sales", rows, part),
            "retail_sales",
        )
        return dict(
            update_sales_ledger(ledger, sales, DEFAULT_RULES)
            .select("city_id", "units_horeca")
            .collect()
        )

    initial_sales = [make_sale(1, 9), make_sale(7, 9, hour=13, city_id=2)]
    late_sales = [make_sale(1, 9), make_sale(10, 2)]
    assert ingest_and_get_units("parts", initial_sales, 1) == {1: 1, 2: 7}
    assert ingest_and_get_units("parts", late_sales, 2) == {1: 12, 2: 7}
    assert ingest_and_get_units(
        "compacted", [*initial_sales, *late_sales, make_sale(100, 9, hour=1)]
    ) == {1: 112, 2: 7}
    assert spark.read.parquet(ledger.folders()[-1]).count() == 1
    with pytest.raises(InputError, match="archive whole days"):
        ingest_and_get_units("half archived", initial_sales[1:])
    for _ in range(2):
        assert ingest_and_get_units("archived", [make_sale(1_000, 9)]) == {
            1: 1_112,
            2: 7,
        }


def test_metrics_merge_is_idempotent(spark, awkward_dir, output):
    for _ in range(2):
        metrics = QUERIES["evaluation_metric_rows"](spark, awkward_dir, output)
        assert_matches_sql(
            metrics, awkward_dir, build_sql_definition("evaluation_metric_rows")
        )


def test_failed_refresh_preserves_old_labels_and_resumes_without_historical_sales(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    inject_write_failure(monkeypatch, "published_labels", attempt=2)
    with pytest.raises(SimulatedCrash):
        incremental.channel_scores_refresh(spark, awkward_dir, output)
    published = StoredTable(spark, f"{output}/published_labels").read()
    labels = published.selectExpr(
        "week_start", "city_id", "optimal_channel AS old_channel"
    )
    assert_matches_sql(
        labels, awkward_dir, build_sql_definition("first_published_labels")
    )

    recent_sales = [
        row
        for row in read_table_rows(awkward_dir, "retail_sales")
        if row["received_at"] >= incremental.FIRST_PUBLICATION
    ]
    data_dir = write_table(
        copy_tables(awkward_dir, tmp_path), "retail_sales", recent_sales
    )
    for _ in range(2):
        refreshed = incremental.channel_scores_refresh(spark, data_dir, output)
        assert_matches_sql(
            refreshed, awkward_dir, build_sql_definition("refreshed_labels")
        )
    next_refresh = incremental.channel_scores_refresh(
        spark, data_dir, output, refresh_name="later"
    )
    assert {row.change_kind for row in next_refresh.collect()} == {"unchanged"}


@pytest.mark.parametrize(
    ("job", "sources", "table", "statement"),
    STREAM_CASES,
    ids=[row[0] for row in STREAM_CASES],
)
def test_stream_results_are_independent_of_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, output, monkeypatch, job, sources, table, statement
):
    data_dir = copy_tables(awkward_dir, tmp_path / "input", without=sources)

    def write_part_files(*parts):
        for source in sources:
            rows = read_table_rows(awkward_dir, source)
            random.Random(2).shuffle(rows)
            for part in parts:
                write_table(
                    data_dir, source, [rows[:5], rows[5:90], rows[90:]][part], part
                )

    write_part_files(0, 1)
    # Fail after the batch is written but before Spark commits it to the checkpoint, so it is replayed on restart.
    inject_write_failure(monkeypatch, table, attempt=2, after=True)
    with pytest.raises(StreamingQueryException):
        QUERIES[job](spark, data_dir, output, StreamSettings(files_per_batch=1))
    write_part_files(2)
    assert_matches_sql(
        QUERIES[job](spark, data_dir, output),
        awkward_dir,
        build_sql_definition(statement),
    )


def test_new_sale_rescores_only_its_city_unless_scaling_bounds_change(
    spark, awkward_dir, tmp_path, output
):
    data_dir = copy_tables(awkward_dir, tmp_path / "input", without=["retail_sales"])
    sale = {"sale_date": "2024-04-09", "city_id": 2, "channel": "HoReCa"}
    table = StoredTable(spark, f"{output}/current_recommendations", ["city_id"])
    batches = [
        read_table_rows(awkward_dir, "retail_sales"),
        *([sale | {"sales_amount": Decimal(n)}] for n in (1, 1, 10**6)),
    ]
    for first_part, expect_full_rescore in [(0, False), (2, True)]:
        for part in (first_part, first_part + 1):
            write_table(data_dir, "retail_sales", batches[part], part)
        recommendations = stream_current_recommendation(
            spark, data_dir, output, StreamSettings(files_per_batch=1)
        )
        assert_matches_sql(
            recommendations, data_dir, build_sql_definition("current_recommendations")
        )
        assert table.read_touched(["city_id"]).count() == (
            recommendations.count() if expect_full_rescore else 1
        )
        latest_changes = spark.read.parquet(
            StoredTable(spark, f"{output}/recommendation_outline").folders()[-1]
        )
        assert {row.week_start for row in latest_changes.collect()} == {
            dt.date(2024, 4, 8),
            None,
        }


def test_polling_stream_ingests_files_until_stopped(spark, tmp_path, output):
    sale = {"sale_date": "2024-01-03", "city_id": 1, "channel": "HoReCa"}
    data_dir = write_table(tmp_path, "retail_sales", [sale], 1)
    table = StoredTable(spark, f"{output}/live_weekly_sales")

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while (
            table.version() < version
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            QUERIES["stream_weekly_sales"],
            spark,
            data_dir,
            output,
            StreamSettings(poll_seconds=1),
        )
        wait_for_version(1)
        # A running stream must never see a partial file, so write the second file elsewhere and then hard-link it.
        write_table(tmp_path / "draft", "retail_sales", [sale, sale])
        (tmp_path / "retail_sales.parquet" / "part-2.parquet").hardlink_to(
            tmp_path / "draft" / "retail_sales.parquet"
        )
        wait_for_version(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert future.result().first().row_count == 3


def test_late_arriving_factors_replace_unmatched_row(spark, tmp_path, output):
    factor_row = {"week_start": dt.date(2024, 1, 1), "city_id": 1}
    write_table(
        tmp_path,
        "retail_sales",
        [{"sale_date": "2024-01-03", "city_id": 1, "channel": "any"}],
        1,
    )
    data_dir = write_table(tmp_path, "market_factors", [factor_row | {"city_id": 2}], 1)
    assert collect_sorted_tuples(
        stream_sales_with_factors(spark, data_dir, output).select(
            "festival", "has_factors"
        )
    ) == [(None, False)]
    write_table(
        tmp_path,
        "market_factors",
        [factor_row, factor_row, factor_row | {"festival": "Harvest"}],
        2,
    )
    joined = stream_sales_with_factors(spark, data_dir, output)
    assert collect_sorted_tuples(joined.select("festival", "has_factors")) == [
        (None, True),
        (None, True),
        ("Harvest", True),
    ]


def test_each_landing_file_is_scored_exactly_once(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    files = read_table_rows(awkward_dir, "landing_files")
    data_dir = copy_tables(awkward_dir, tmp_path / "input", without=["landing_files"])
    for part, fail_after_write in enumerate([False, True]):
        write_table(data_dir, "landing_files", files[part::3], part)
        inject_write_failure(monkeypatch, "scored_files", after=fail_after_write)
        with pytest.raises(StreamingQueryException):
            stream_score_files(spark, data_dir, output)
    write_table(data_dir, "landing_files", files[2::3], 2)
    expected = collect_dicts(stream_score_files(spark, awkward_dir))
    assert (
        len(expected)
        == run_sql(awkward_dir, "FROM landing_files WHERE dataset = 'scoring'").num_rows
    )
    assert_same_rows(stream_score_files(spark, data_dir, output), expected)
