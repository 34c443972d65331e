"""Tests that reports match hand-computed results and are consistent with one another."""

import datetime as dt
import math

import pytest

from channelscope.config import DEFAULT_RULES
from channelscope.models.diagnostics import prediction_reasons
from channelscope.models.drift import feature_drift, prediction_drift
from channelscope.operators.scaling import ColumnRange
from channelscope.operators.sizing import create_local_dataframe
from channelscope.plans import audits, recommendations
from channelscope.plans.competitors import weekly_brand_impact
from channelscope.plans.consumers import channel_affinity
from channelscope.plans.estimates import approx_unique_customers
from channelscope.plans.panel import columns_to_scale
from channelscope.plans.scores import (
    FIRST_PUBLICATION,
    channel_scores,
    frozen_bounds_scoring,
    label_restatements,
    rank_channels,
    with_scores,
)
from tests.support import (
    copy_tables,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)
from tests.test_panel import write_rows


def nth_week_start(week_index):
    return dt.date(2024, 3, 11) + dt.timedelta(weeks=week_index)


def collect_labels(scores):
    return {
        (row["week_start"], row["city_id"]): row["optimal_channel"]
        for row in collect_dicts(scores)
    }


@pytest.fixture(scope="module")
def labels(spark, awkward_dir):
    return collect_labels(channel_scores(spark, awkward_dir))


def test_affinity_is_weighted_sum_of_scaled_share_and_frequency(spark, tmp_path):
    # The HoReCa shares of the three cities are 0, 1/2 and 1, and the frequencies are 0, 8 and 2.
    responses = [
        (1, 1, "E-commerce", 5),
        (2, 1, "HoReCa", 8),
        (2, 2, "E-commerce", 1),
        (3, 1, "HoReCa", 2),
    ]
    columns = "city_id customer_id preferred_channel purchase_frequency price_sensitivity age_group preferred_flavor"
    data_dir = write_rows(
        tmp_path,
        "consumer_behavior",
        columns,
        [(*row, "Low", "55+", "Lime") for row in responses],
    )
    horeca = channel_affinity(spark, data_dir).filter("channel_key = 'horeca'")
    actual = dict(horeca.select("city_id", "affinity").collect())
    assert actual == pytest.approx({1: 0, 2: 0.3 * 0.5 + 0.7, 3: 0.3 + 0.7 * 0.25})


def test_brand_impact_sums_per_week_and_zero_fills_missing_brands(spark, tmp_path):
    signals = [
        (nth_week_start(0), "A", 10, 1.0, -1.0),
        (nth_week_start(0), "A", 20, 3.0, 0.0),
        *[(nth_week_start(1), "B", 30, 5.0, 1.0)] * 2,
    ]
    columns = "week_start brand mentions_count share_of_voice sentiment_score channel"
    data_dir = write_rows(
        tmp_path,
        "competitor_signals",
        columns,
        [(*signal, "HoReCa") for signal in signals],
    )
    impacts = collect_sorted_tuples(
        weekly_brand_impact(spark, data_dir).select("week_start", "brand", "impact")
    )
    assert impacts == [
        (nth_week_start(0), "A", 0.5),
        (nth_week_start(0), "B", 0),
        (nth_week_start(1), "A", 0),
        (nth_week_start(1), "B", 4),
    ]


def test_top_rank_matches_optimal_channel_on_floating_point_near_tie(spark):
    row = dict.fromkeys(
        [
            "week_start",
            "city_id",
            *columns_to_scale(),
            *DEFAULT_RULES.columns("affinity"),
        ],
        0.0,
    )
    row |= dict.fromkeys(DEFAULT_RULES.impact_columns, 0.5)
    row |= {
        "sales_e_commerce": 1.0,
        "affinity_general_trade": 1.0,
        "sales_general_trade": 0.2,
    }
    df = create_local_dataframe(
        spark, [row.values()], ", ".join(f"{name} double" for name in row)
    )
    scored = with_scores(df, dict.fromkeys(columns_to_scale(), ColumnRange(0.0, 1.0)))
    first, second, *others = rank_channels(scored).orderBy("place").collect()
    assert first.channel_score == second.channel_score == pytest.approx(0.38)
    assert first.channel_label == scored.first().optimal_channel == "General_Trade"
    assert [row.channel_label for row in others] == DEFAULT_RULES.labels[2:]


def test_restatements_match_diff_between_two_full_runs(
    spark, awkward_dir, tmp_path, labels
):
    data_dir = copy_tables(awkward_dir, tmp_path)
    for name in (
        "retail_sales",
        "consumer_behavior",
        "competitor_signals",
        "market_factors",
    ):
        write_table(
            data_dir,
            name,
            [
                row
                for row in read_table_rows(data_dir, name)
                if row["received_at"] < FIRST_PUBLICATION
            ],
        )
    old_labels = collect_labels(channel_scores(spark, data_dir))
    expected = {
        (*key, old_label, labels[key])
        for key, old_label in old_labels.items()
        if old_label != labels[key]
    }
    assert (
        expected
        and set(
            collect_sorted_tuples(
                label_restatements(spark, awkward_dir).drop("had_late_sales")
            )
        )
        == expected
    )


def test_outlier_sale_does_not_affect_other_rows_with_frozen_bounds(
    spark, awkward_dir, tmp_path
):
    outlier_sale = {
        "sale_date": "2024-04-09",
        "city_id": 99,
        "channel": "HoReCa",
        "sales_amount": 10**6,
    }
    outlier_dir = copy_tables(awkward_dir, tmp_path)
    write_table(
        outlier_dir,
        "retail_sales",
        [*read_table_rows(awkward_dir, "retail_sales"), outlier_sale],
    )
    before, after = (
        collect_sorted_tuples(frozen_bounds_scoring(spark, data_dir))
        for data_dir in (awkward_dir, outlier_dir)
    )
    assert [row for row in after if row[1] != 99] == before
    assert [row[-1] for row in after if row[1] == 99] == [1]


def test_coverage_gaps_flag_exactly_the_unlabelled_rows(spark, awkward_dir, labels):
    unlabelled = (
        audits.panel_coverage_gaps(spark, awkward_dir)
        .filter("is_unlabelled")
        .select("week_start", "city_id")
    )
    assert (
        set(collect_sorted_tuples(unlabelled))
        == {key for key, label in labels.items() if label is None}
        != set()
    )


def test_input_audits(spark, tmp_path):
    sales = [
        ("2024-01-01", "HoReCa"),
        ("2024-1-1", "Ho-Re-Ca"),
        (None, "Kiosk"),
        (None, None),
    ]
    write_rows(tmp_path, "retail_sales", "sale_date channel", sales)
    write_rows(
        tmp_path,
        "cities",
        "city_id city_tier",
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (2, "b"), (3, "a")],
    )
    factors = [(nth_week_start(0), 1, math.nan), (nth_week_start(0), 1, None)]
    write_rows(tmp_path, "market_factors", "week_start city_id rainfall_mm", factors)
    write_rows(
        tmp_path,
        "consumer_behavior",
        "preferred_channel",
        [("E Commerce",), ("E-commerce",)],
    )
    data_dir = write_table(tmp_path, "competitor_signals", [])
    quality = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(audits.input_quality_report(spark, data_dir))
    }
    assert (
        quality["retail_sales", "sale_date"],
        quality["retail_sales", "channel"],
    ) == ((4, 2, 1), (4, 1, 2))
    assert quality["market_factors", "rainfall_mm"] == (2, 2, 0)
    assert collect_sorted_tuples(audits.join_key_audit(spark, data_dir)) == [
        ("cities", 1, None, 2, 1, False),
        ("cities", 2, None, 3, 2, True),
        ("market_factors", 1, nth_week_start(0), 2, 1, False),
    ]
    assert collect_sorted_tuples(
        audits.channel_spelling_audit(spark, data_dir).select(
            "spelling", "is_known", "suggested_key"
        )
    ) == [
        ("E Commerce", False, "e_commerce"),
        ("E-commerce", True, "e_commerce"),
        ("Ho-Re-Ca", False, "horeca"),
        ("HoReCa", True, "horeca"),
        ("Kiosk", False, None),
    ]


def test_recommendation_reports_on_known_label_sequence(
    spark, awkward_dir, tmp_path, monkeypatch
):
    # Week 3 has no row. HoReCa sales are 3 every week, and Q Commerce sales equal the week index.
    labels_by_week = {
        0: "HoReCa",
        1: "HoReCa",
        2: "Q_Commerce",
        4: "Q_Commerce",
        5: "HoReCa",
    }
    sales_schema = ", ".join(f"{name} long" for name in DEFAULT_RULES.columns("sales"))
    rows = [
        (nth_week_start(week_index), 1, label, 0, 0, 3, 0, week_index)
        for week_index, label in labels_by_week.items()
    ]
    scored = create_local_dataframe(
        spark,
        rows,
        f"week_start date, city_id long, optimal_channel string, {sales_schema}",
    )
    monkeypatch.setattr(recommendations, "score_city_weeks", lambda *_: scored)
    data_dir = write_rows(
        copy_tables(awkward_dir, tmp_path),
        "cities",
        "city_id city_tier",
        [(1, "Tier 2")],
    )

    expected_summary = (1, 5, 2, "HoReCa", 3, 0.6, nth_week_start(5), "HoReCa")
    assert collect_sorted_tuples(
        recommendations.city_best_channel(spark, data_dir)
    ) == [expected_summary]
    assert collect_sorted_tuples(
        recommendations.channel_streaks(spark, data_dir).drop("city_id", "last_week")
    ) == [
        (nth_week_start(0), "HoReCa", 2, "Q_Commerce"),
        (nth_week_start(2), "Q_Commerce", 1, None),
        (nth_week_start(4), "Q_Commerce", 1, "HoReCa"),
        (nth_week_start(5), "HoReCa", 1, None),
    ]
    assert collect_sorted_tuples(
        recommendations.channel_transitions(spark, data_dir).filter("transitions > 0")
    ) == [
        ("HoReCa", "HoReCa", 1, 1, 0.5),
        ("HoReCa", "Q_Commerce", 1, 1, 0.5),
        ("Q_Commerce", "HoReCa", 1, 1, 1.0),
    ]
    shares = recommendations.winner_share_by_tier(spark, data_dir)
    shares = shares.filter("city_tier = 'Tier 2' AND optimal_channel = 'HoReCa'")
    expected_shares = {
        None: 3 / 5,
        dt.date(2024, 1, 1): 2 / 3,
        dt.date(2024, 4, 1): 1 / 2,
    }
    assert (
        dict(shares.select("quarter_start", "win_share").collect()) == expected_shares
    )
    assert collect_sorted_tuples(
        recommendations.recommended_vs_top_selling(spark, data_dir)
    ) == [
        ("HoReCa", 3, 2, 2, 2, 6 / 9),
        ("Q_Commerce", 2, 1, 1, 1, 5 / 8),
    ]


def test_approx_unique_customers_returns_total_row_for_empty_input(spark, tmp_path):
    data_dir = write_table(tmp_path, "consumer_behavior", [])
    assert collect_sorted_tuples(approx_unique_customers(spark, data_dir)) == [
        (None, None, 0, 0)
    ]


def test_feature_and_prediction_drift(spark, tmp_path):
    rainfall = [
        (2021, 1.0),
        (2021, 2.0),
        (2021, 3.0),
        (2021, 4.0),
        (2022, 3.0),
        (2022, 5.0),
        (2022, math.nan),
    ]
    write_rows(
        tmp_path,
        "feature_rows",
        "week_start rainfall_mm",
        [(dt.date(year, 3, 1), mm) for year, mm in rainfall],
    )
    predictions = [(1, "a"), (1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, "c")]
    log_rows = [
        (case_id, 1, dt.datetime(2024, month, 9), label)
        for case_id, (month, label) in enumerate(predictions)
    ]
    data_dir = write_rows(
        tmp_path,
        "prediction_log",
        "case_id version_id scored_at predicted_label",
        log_rows,
    )
    assert collect_sorted_tuples(feature_drift(spark, data_dir).dropna()) == [
        ("rainfall_mm", 4, 2, 0, 1, 2.5, 4.0, 0.5)
    ]
    monthly_drift = prediction_drift(spark, data_dir).select(
        "cases", "shift", "top_label"
    )
    assert collect_sorted_tuples(monthly_drift) == [(2, 0.75, "b"), (4, 0, "a")]


def test_prediction_reasons_are_positive_contributions_to_predicted_class_margin(
    spark, tmp_path
):
    def make_split_node(feature, value, left_child, right_child):
        branches = {
            "if_below": left_child,
            "if_not_below": right_child,
            "if_missing": left_child,
        }
        return {"feature": feature, "threshold": 0.5, "node_value": value} | branches

    leaves = [{"node_value": 0.0}, {"node_value": 5.0}]
    nodes = [
        make_split_node("sales_horeca", 1.0, 2, 1),
        make_split_node("rainfall_mm", 2.0, 2, 3),
        *leaves,
    ]
    trees = [{"round_no": 1, "class_label": "HoReCa", "nodes": nodes}]
    version = ("channel_picker", 1, ["sales_horeca", "rainfall_mm"], trees)
    write_rows(
        tmp_path, "model_versions", "model_name version_no signature trees", [version]
    )
    rows = [(1, 1.0, 1.0), (2, 1.0, None), (3, 0.0, 1.0)]
    reasons = prediction_reasons(
        spark,
        write_rows(tmp_path, "feature_rows", "row_id sales_horeca rainfall_mm", rows),
    )
    expected = [
        (1, 1, "rainfall_mm", 3.0),
        (1, 2, "sales_horeca", 1.0),
        (2, 1, "sales_horeca", 1.0),
    ]
    assert collect_sorted_tuples(reasons.drop("predicted_label")) == expected
