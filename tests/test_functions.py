import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from channelscope.functions import dates, parsing, rowwise
from channelscope.functions.aggregates import counts_by_category, sums_by_category
from channelscope.functions.quoting import identifier, literal
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources.schemas import DATE, DOUBLE, LONG, MONEY
from tests import brute_force
from tests.awkward_tables import EDGE_CASE_FIELDS, TEXTS
from tests.support import collect_sorted_tuples


def evaluate_column(spark, column, rows, schema):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("target", [DATE, DOUBLE, LONG, MONEY], ids=str)
def test_parsers_match_reference_implementation(spark, target):
    texts = [
        *EDGE_CASE_FIELDS,
        None,
        "2024-02-29",
        "2023-02-29",
        "20240105",
        "2023-12-11\n",
        "١٢",
        "-",
        ".",
        "1e",
        "1.8450e+05",
    ]
    parsed = evaluate_column(
        spark,
        parsing.parse_as("text", target),
        [(text,) for text in texts],
        "text string",
    )
    reference_parser = brute_force.PARSERS[target.simpleString()]
    assert dict(zip(texts, parsed, strict=True)) == {
        text: reference_parser(text) for text in texts
    }


def test_parser_does_not_hang_on_extreme_numbers(spark):
    texts = [("1e-999999999",), ("1e999999999",), ("1" * 200_000 + "x",)]
    assert evaluate_column(
        spark, parsing.parse_as("text", MONEY), texts, "text string"
    ) == [0, None, None]


def test_marker_to_null_requires_exact_match(spark):
    texts = [("NA",), ("",), ("1.#QNAN",), (" NA",), ("na",)]
    assert evaluate_column(
        spark, parsing.marker_to_null("text"), texts, "text string"
    ) == [None, None, None, " NA", "na"]


def test_quoted_literals_and_identifiers_round_trip(spark):
    values = [
        *TEXTS,
        "${env:HOME}",
        "100%\\_",
        0.1 + 0.2,
        -1e-300,
        float("inf"),
        -3,
        True,
        dt.date(2024, 2, 29),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert (
        spark.range(1).toDF("a`b.c (d)").selectExpr(identifier("a`b.c (d)")).first()[0]
        == 0
    )


def test_dates_truncate_to_period_start(spark):
    days = [(dt.date(2023, 1, 1),), (dt.date(2023, 7, 3),), (dt.date(2024, 6, 30),)]
    period_starts = F.array(
        dates.start_of_week("day"),
        dates.start_of_month("day"),
        dates.start_of_quarter("day"),
        dates.start_of_half_year("day"),
    )
    assert evaluate_column(
        spark, period_starts.cast("array<string>"), days, "day date"
    ) == [
        ["2022-12-26", "2023-01-01", "2023-01-01", "2023-01-01"],
        ["2023-07-03", "2023-07-01", "2023-07-01", "2023-07-01"],
        ["2024-06-24", "2024-06-01", "2024-04-01", "2024-01-01"],
    ]


def test_value_at_week_offset_is_null_for_missing_weeks(spark):
    rows = [(dt.date(2024, 1, day), day) for day in (1, 8, 22)]
    window = Window.partitionBy(F.year("week_start")).orderBy("week_start")
    adjacent_values = F.array(
        dates.value_at_week_offset("x", -1, window),
        dates.value_at_week_offset("x", 1, window),
    )
    assert evaluate_column(spark, adjacent_values, rows, "week_start date, x int") == [
        [None, 8],
        [1, None],
        [None, None],
    ]


def test_arg_max_breaks_ties_by_column_order_and_skips_nulls(spark):
    rows = [(0.5, 0.7, 0.7), (0.2, 0.2, 0.2), (None, None, -1.0), (None, None, None)]
    best_label = rowwise.arg_max("abc", "ABC")
    assert evaluate_column(spark, best_label, rows, "a double, b double, c double") == [
        "B",
        "A",
        "C",
        None,
    ]


def test_row_mean_skips_nulls_and_weighted_sum_propagates_them(spark):
    rows = [(0.25, None), (0.25, 0.75), (None, None)]
    mean_and_sum = F.array(
        rowwise.row_mean("ab"), rowwise.weighted_sum({"a": 2, "b": 4})
    )
    assert evaluate_column(spark, mean_and_sum, rows, "a double, b double") == [
        [0.25, None],
        [0.5, 3.5],
        [None, None],
    ]


def test_pivots_return_zero_for_missing_categories(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", None), ("b", None), (None, 5)], "kind string, x bigint"
    )
    totals = df.agg(
        *sums_by_category("x", "kind", "abc", "ABC"),
        *counts_by_category("x", "kind", "abc", "DEF"),
    )
    assert collect_sorted_tuples(totals) == [(1, 0, 0, 1, 0, 0)]
