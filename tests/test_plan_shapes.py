"""Tests for the physical plan properties that the jobs rely on at scale."""

import datetime as dt
import re

from channelscope.models.diagnostics import predict_with_probabilities
from channelscope.models.evaluation import classification_report
from channelscope.models.tracking import run_leaderboard
from channelscope.plans.consumers import profile_cities
from channelscope.plans.demand import top_skus_per_channel
from channelscope.plans.recommendations import channel_streaks
from channelscope.plans.sales import pivot_weekly_sales
from channelscope.plans.scores import channel_ranking, channel_scores
from channelscope.sources.tables import RawInputs, read_table
from tests.support import get_physical_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_weekly_sales_plan_has_one_pruned_scan_one_date_check_and_one_shuffle(
    spark, small_dir
):
    sales = RawInputs.read(spark, small_dir).as_of(dt.datetime(2024, 1, 1)).retail_sales
    plan = get_physical_plan(
        pivot_weekly_sales(sales).select("week_start", "sales_horeca")
    )
    assert get_scanned_columns(plan) == [
        {"sale_date", "city_id", "channel", "sales_amount", "received_at"}
    ]
    assert (plan.count("Exchange"), plan.count("RLIKE")) == (1, 1)
    assert "partial_sum" in plan and "LessThan(received_at" in plan


def test_consumer_profile_scans_once_and_partitions_by_city_and_customer(
    spark, small_dir
):
    plan = get_physical_plan(
        profile_cities(read_table(spark, small_dir, "consumer_behavior"))
    )
    assert len(get_scanned_columns(plan)) == 1
    assert re.search(r"hashpartitioning\(city_id#\w+, customer_id", plan)


def test_classification_report_scans_prediction_log_once(spark, small_dir):
    plan = get_physical_plan(classification_report(spark, small_dir))
    assert get_scanned_columns(plan) == [
        {"case_id", "version_id", "predicted_label", "actual_label"}
    ]


def test_top_k_applies_window_group_limit_before_shuffle(spark, small_dir):
    for query in (run_leaderboard, top_skus_per_channel):
        assert re.search(
            r"WindowGroupLimit .*, 3, Partial",
            get_physical_plan(query(spark, small_dir)),
        )


def test_scoring_does_not_rescan_sales_or_partition_by_week_only(spark, small_dir):
    for query in (channel_ranking, channel_streaks):
        plan = get_physical_plan(query(spark, small_dir))
        assert not any("sale_date" in columns for columns in get_scanned_columns(plan))
        assert not re.search(
            r"hashpartitioning\(week_start#\d+, \d|SinglePartition", plan
        )


def test_scoring_joins_only_duplicate_market_factor_keys(spark, medium_dir):
    plan = get_physical_plan(channel_scores(spark, medium_dir))
    assert "market_factors" not in plan and "SortMergeJoin" not in plan
    assert not re.search(r"hashpartitioning\(week_start#\d+, city_id#\w+, \d", plan)


def test_model_is_applied_once_per_row(spark, small_dir):
    assert (
        get_physical_plan(predict_with_probabilities(spark, small_dir)).count("rank(")
        == 1
    )
