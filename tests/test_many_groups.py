"""Tests that high-cardinality aggregations scale by task count rather than task size."""

import datetime as dt
from decimal import Decimal

import pytest

from channelscope.config import DEFAULT_RULES
from channelscope.jobs.sales_ledger import update_sales_ledger
from channelscope.operators import sizing
from channelscope.plans.demand import top_skus_per_channel
from channelscope.sources.store import StoredTable
from channelscope.sources.tables import read_table
from tests.support import collect_stage_metrics, collect_sorted_tuples, write_table


@pytest.fixture
def sales_dir(tmp_path, monkeypatch):
    """Limit tasks to 10 groups and write two sales per city and SKU (100 cities, 4 SKUs, one SKU per week)."""
    monkeypatch.setattr(sizing, "MAX_GROUPS_PER_TASK", 10)
    sales = [
        {
            "sale_date": f"2024-01-{7 * sku:02d}",
            "city_id": city,
            "sku_id": sku,
            "channel": "HoReCa",
        }
        | {
            "sales_amount": Decimal(sku),
            "units_sold": 1,
            "received_at": dt.datetime(2024, 2, 1),
        }
        for city in range(100)
        for sku in range(1, 5)
    ]
    write_table(tmp_path, "products", [])
    return write_table(tmp_path, "retail_sales", sales * 2)


def test_low_cardinality_aggregation_skips_repartition(spark):
    df = spark.range(1_000).selectExpr("id % 3 AS key")
    assert sizing.repartition_for_aggregation(df, "key") is df


def test_ledger_repartitions_daily_and_weekly_aggregations(spark, sales_dir, output):
    ledger = StoredTable(spark, output)
    sales = read_table(spark, sales_dir, "retail_sales")
    weekly_results = []
    stages = collect_stage_metrics(
        spark,
        lambda: weekly_results.append(
            update_sales_ledger(ledger, sales, DEFAULT_RULES)
        ),
    )
    assert [stage.numTasks() > 30 for stage in stages if stage.outputRecords()] == [
        True,
        True,
    ]
    totals = weekly_results[0].select("city_id", "sales_horeca", "units_horeca")
    assert collect_sorted_tuples(totals) == [
        (city, 2 * sku, 2) for city in range(100) for sku in range(1, 5)
    ]


def test_top_skus_repartitions_sku_aggregation(spark, sales_dir):
    top_skus = top_skus_per_channel(spark, sales_dir).select(
        "city_id", "place", "sku_id", "total_sales"
    )
    actual = []
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(collect_sorted_tuples(top_skus))
    )
    assert max(stage.numTasks() for stage in stages) > 30
    assert actual == [
        (city, rank, 5 - rank, 10 - 2 * rank)
        for city in range(100)
        for rank in (1, 2, 3)
    ]
