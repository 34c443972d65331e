"""Tests for the scoring rules, using inputs small enough to verify by hand."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from channelscope.config import (
    AGE_GROUPS,
    CHANNELS,
    DEFAULT_RULES,
    Channel,
    ScoringRules,
    ScoreWeights,
)
from channelscope.errors import InputError
from channelscope.operators.scaling import ColumnRange
from channelscope.operators.sizing import create_local_dataframe
from channelscope.plans.cities import city_income_brackets
from channelscope.plans.competitors import competitor_impact
from channelscope.plans.consumers import (
    consumer_profile,
    price_sensitivity_crosstab,
    top_flavor,
)
from channelscope.plans.panel import build_panel, panel_scaling_bounds, columns_to_scale
from channelscope.plans.sales import weekly_sales_panel
from channelscope.plans.scores import channel_scores, weight_sensitivity, with_scores
from channelscope.sources.tables import RawInputs
from channelscope.sql_definitions import build_sql_definition
from tests.support import (
    assert_matches_sql,
    copy_tables,
    collect_dicts,
    read_stored_rows,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)


def write_rows(data_dir, table_name, columns, rows):
    return write_table(
        data_dir,
        table_name,
        [dict(zip(columns.split(), row, strict=True)) for row in rows],
    )


def test_weekly_pivot(spark, tmp_path, output):
    sales = [
        ("2023-01-01", 1, "HoReCa", 9, Decimal(900)),
        ("2023-01-02", 1, "HoReCa", 1, Decimal(10)),
        ("2023-01-08", 1, "HoReCa", 2, Decimal(20)),
        ("2023-01-08", 1, "E Commerce", 3, None),
        ("2023-01-09", 1, "E Commerce", 4, Decimal(40)),
        ("2023-01-09", None, "HoReCa", 5, Decimal(50)),
        ("2023-01-09", 2, None, 6, Decimal(60)),
        ("2023-01-09", 3, "Vending", 7, Decimal(70)),
        ("2023-1-9", 1, "HoReCa", 8, Decimal(80)),
        (None, 1, "HoReCa", 9, Decimal(90)),
    ]
    data_dir = write_rows(
        tmp_path,
        "retail_sales",
        "sale_date city_id channel units_sold sales_amount",
        sales,
    )
    weekly = weekly_sales_panel(spark, data_dir, output)
    assert collect_sorted_tuples(
        weekly.select(
            "week_start", "city_id", weekly.colRegex("`.*_(e_commerce|horeca)`")
        )
    ) == [
        (dt.date(2023, 1, 2), 1, 0, 30, 3, 3),
        (dt.date(2023, 1, 9), 1, 40, 0, 4, 0),
        (dt.date(2023, 1, 9), 3, 0, 0, 0, 0),
    ]
    rejection_reasons = {
        row["units_sold"]: row["reason"]
        for row in read_stored_rows(spark, f"{output}/undated_sales")
    }
    assert rejection_reasons == {8: "invalid_date", 9: "missing_date"}


def test_income_on_boundary_falls_in_lower_bracket(spark, tmp_path):
    data_dir = write_rows(
        tmp_path,
        "cities",
        "city_id per_capita_income",
        enumerate(["10", "20", "30", "40", "50", "x"]),
    )
    brackets = city_income_brackets(spark, data_dir)
    assert collect_sorted_tuples(
        brackets.select("city_id", "income_bracket", "bracket_upper", "income_low")
    ) == [
        (0, "Low", 20, True),
        (1, "Low", 20, True),
        (2, "Lower Middle", 30, False),
        (3, "Upper Middle", 40, False),
        (4, "High", 50, False),
        (5, None, None, False),
    ]


def test_duplicate_quartile_boundaries_raise(spark, tmp_path):
    with pytest.raises(InputError, match="not all different"):
        city_income_brackets(
            spark,
            write_rows(
                tmp_path, "cities", "city_id per_capita_income", enumerate("11112")
            ),
        )


def test_consumer_profile_divides_response_counts_by_distinct_customers(
    spark, tmp_path
):
    columns = "customer_id preferred_channel purchase_frequency price_sensitivity income_level preferred_flavor"
    responses = [
        (1, "HoReCa", 2, "High", 100.0, "Mango"),
        (1, "HoReCa", 3, "High", 100.0, "Mango"),
        (2, "HoReCa", 1, "Low", 200.0, "Apple"),
        (2, "E-commerce", 4, "Low", 400.0, "Apple"),
    ]
    rows = [
        (*response, city, age)
        for city, age in [(1, "55+"), (2, None)]
        for response in responses
    ]
    data_dir = write_rows(
        tmp_path, "consumer_behavior", f"{columns} city_id age_group", rows
    )
    (profile,) = collect_dicts(consumer_profile(spark, data_dir))
    assert {name: value for name, value in profile.items() if value} == {
        "city_id": 1,
        "unique_customers": 2,
        "customers_e_commerce": 1,
        "customers_horeca": 3,
        "frequency_e_commerce": 4,
        "frequency_horeca": 6,
        "total_frequency": 10,
        "high_price_share": 1.0,
        "median_income": 150.0,
        "age_55_plus": 2.0,
    }
    assert collect_sorted_tuples(top_flavor(spark, data_dir)) == [
        (1, "Apple", 2, 2),
        (2, "Apple", 2, 2),
    ]


def test_price_sensitivity_crosstab_includes_high_with_zero_count(spark, tmp_path):
    data_dir = write_rows(
        tmp_path,
        "consumer_behavior",
        "customer_id city_id price_sensitivity",
        [(1, 1, "Low")],
    )
    assert collect_sorted_tuples(price_sensitivity_crosstab(spark, data_dir)) == [
        (1, "High", 0, 0),
        (1, "Low", 1, 1),
    ]


def test_impact_is_sentiment_times_intensity(spark, tmp_path):
    signals = [(10, 1.0, -1.0), (20, 3.0, 0.0), (30, 5.0, 1.0)]
    data_dir = write_rows(
        tmp_path,
        "competitor_signals",
        "mentions_count share_of_voice sentiment_score",
        signals,
    )
    assert collect_sorted_tuples(
        competitor_impact(spark, data_dir).select("intensity", "impact")
    ) == [(0, 0), (1, 0.5), (2, 2)]


def test_with_scores_computes_intermediate_scores_and_optimal_channel(spark):
    row = dict.fromkeys([*columns_to_scale(), *DEFAULT_RULES.columns("affinity")], 0.0)
    row |= dict(zip(AGE_GROUPS, [1.0, 0.5, 0.0, 0.0, 0.0], strict=True))
    row |= dict(zip(CHANNELS[2].impact_columns, [0.2, None, 0.4], strict=True))
    row |= {"income_high": 1.0, "affinity_horeca": 0.5, "sales_horeca": 1.0}
    df = create_local_dataframe(
        spark, [row.values()], ", ".join(f"{name} double" for name in row)
    )
    scored = with_scores(
        df, dict.fromkeys(columns_to_scale(), ColumnRange(0.0, 1.0))
    ).first()
    assert (
        scored.demographic_score,
        scored.market_horeca,
        scored.combined_horeca,
    ) == pytest.approx((0.6, 0.42, 0.648))
    assert scored.optimal_channel == "HoReCa"


def test_label_counts_with_custom_weights_match_sensitivity_report(spark, small_dir):
    rules = ScoringRules(
        weights=ScoreWeights(affinity=0.8, sentiment=0.2, market=0.2, sales=0.5)
    )
    labels = channel_scores(spark, small_dir, rules).select(
        "week_start", "city_id", "optimal_channel"
    )
    wins = labels.dropna().distinct().groupBy("optimal_channel").count()
    report = weight_sensitivity(spark, small_dir, [50], [80]).filter("wins > 0")
    assert collect_sorted_tuples(wins) == collect_sorted_tuples(
        report.select("channel_label", "wins")
    )


def test_stored_bounds_keep_scores_stable_when_new_sales_arrive(
    spark, awkward_dir, tmp_path, output
):
    panel_scaling_bounds(spark, awkward_dir, output)
    outlier_sale = {
        "sale_date": "2024-04-09",
        "city_id": 99,
        "channel": "HoReCa",
        "sales_amount": Decimal(10**6),
    }
    data_dir = copy_tables(awkward_dir, tmp_path / "later")
    write_table(
        data_dir,
        "retail_sales",
        [*read_table_rows(awkward_dir, "retail_sales"), outlier_sale],
    )
    scores = channel_scores(spark, data_dir, stored_bounds=f"{output}/scaling_bounds")
    assert_matches_sql(
        scores.filter("city_id != 99"),
        awkward_dir,
        build_sql_definition("channel_scores"),
    )


def test_channels_and_excluded_dates_are_configurable(spark, awkward_dir):
    kiosk = Channel("kiosk", "HORECA", "E Commerce", "Kiosk", ("Other",))
    scores = channel_scores(
        spark,
        awkward_dir,
        ScoringRules(channels=(CHANNELS[0], kiosk), excluded_dates=()),
    )
    assert {row.optimal_channel for row in scores.collect()} == {
        "E-commerce_Channel",
        "Kiosk",
        None,
    }
    assert scores.agg(F.min("week_start")).first()[0] == dt.date(2022, 12, 26)


def test_duplicate_keys_raise_when_unique_keys_is_enabled(spark, awkward_dir):
    with pytest.raises(InputError, match="cities has the key"):
        channel_scores(spark, awkward_dir, ScoringRules(unique_keys=True))


def test_extra_market_factors_pass_through_unless_column_names_collide(
    spark, awkward_dir
):
    inputs = RawInputs.read(spark, awkward_dir)

    def with_factor(name):
        return dataclasses.replace(
            inputs, market_factors=inputs.market_factors.withColumn(name, F.lit(1.5))
        )

    assert build_panel(with_factor("Fuel Price (avg.)")).rows.dtypes[-1] == (
        "Fuel Price (avg.)",
        "double",
    )
    with pytest.raises(InputError, match="city_tier"):
        build_panel(with_factor("city_tier"))
