"""Tests that queries expressible in SQL match their SQL definitions on sample and edge-case data."""

import re

import pytest

from channelscope.catalog import QUERIES
from channelscope.sources.schemas import TABLE_SCHEMAS
from channelscope.sql_definitions import build_sql_definition
from tests.support import assert_matches_sql, copy_tables, write_table

SAME_NAME_DEFINITIONS = """
    input_quality_report join_key_audit channel_spelling_audit panel_coverage_gaps
    weekly_sales_panel weekly_channel_sales weekly_sales_trend income_quartiles city_income_brackets
    consumer_profile channel_affinity flavor_shares top_flavor price_sensitivity_crosstab
    competitor_impact weekly_brand_impact competitor_leaders panel_features panel_scaling_bounds
    channel_scores channel_ranking weight_sensitivity frozen_bounds_scoring label_restatements
    city_best_channel channel_streaks channel_transitions winner_share_by_tier recommended_vs_top_selling
    preference_vs_sales_share flavor_demand_gap top_skus_per_channel market_factor_correlation
    label_codes feature_matrix run_leaderboard predict_with_probabilities boosting_round_accuracy prediction_reasons
    confusion_matrix classification_report evaluation_metric_rows paired_version_comparison accuracy_by_segment
    feature_drift prediction_drift deployment_track_record
""".split()
FIXED_ROW_COUNTS = {
    "input_quality_report": 32,
    "panel_scaling_bounds": 25,
    "weight_sensitivity": 45,
    "channel_transitions": 25,
    "feature_drift": 29,
    "boosting_round_accuracy": 20,
}


@pytest.mark.parametrize("name", FIXED_ROW_COUNTS)
def test_fixed_size_reports_keep_row_count_on_empty_input(
    spark, small_dir, tmp_path, name
):
    data_dir = copy_tables(small_dir, tmp_path)
    for table in TABLE_SCHEMAS.keys() - {"model_versions"}:
        write_table(data_dir, table, [])
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, build_sql_definition(name))
    assert result.count() == FIXED_ROW_COUNTS[name]
