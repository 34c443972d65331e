"""Weekly sales aggregations, which form the base table of the panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, ScoringRules
from channelscope.functions.aggregates import total, sums_by_category
from channelscope.functions.dates import start_of_week
from channelscope.functions.parsing import parse_date
from channelscope.functions.rowwise import evaluate_once, safe_divide
from channelscope.operators.reshape import unpivot
from channelscope.operators.sizing import repartition_for_aggregation
from channelscope.session import run_concurrently
from channelscope.sources.store import publish
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import resolve_output_folder

# Data type for monetary totals. Sums stay decimal, so they do not depend on row order.
MONEY_TOTAL_TYPE = "decimal(28,2)"


def filter_valid_sales(
    retail_sales: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Keep rows with a city, a channel and a valid, non-excluded date, and add ``sale_day`` and ``week_start``."""
    sale_day = F.col("sale_day")
    return (
        retail_sales.filter("city_id IS NOT NULL AND channel IS NOT NULL")
        .withColumn("sale_day", evaluate_once(parse_date("sale_date")))
        .filter(sale_day.isNotNull() & ~sale_day.isin(*rules.excluded_dates))
        .withColumn("week_start", start_of_week("sale_day"))
    )


def filter_known_channel_sales(
    retail_sales: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Keep valid rows whose channel exactly matches a configured channel name."""
    return filter_valid_sales(
        retail_sales.filter(F.col("channel").isin(rules.retail_names)), rules
    )


def find_invalid_date_sales(retail_sales: DataFrame) -> DataFrame:
    """Return rows with a missing or invalid sale date, with the rejection reason."""
    reason = F.when(F.col("sale_date").isNull(), "missing_date").otherwise(
        "invalid_date"
    )
    return retail_sales.filter(parse_date("sale_date").isNull()).withColumn(
        "reason", reason
    )


def channel_totals(rules: ScoringRules = DEFAULT_RULES) -> list[Column]:
    """Return the ``sales_<channel>`` and ``units_<channel>`` aggregates. Unknown channel names are ignored."""
    return [
        *sums_by_category(
            "sales_amount", "channel", rules.retail_names, rules.columns("sales")
        ),
        *sums_by_category(
            "units_sold", "channel", rules.retail_names, rules.columns("units")
        ),
    ]


def overall_totals() -> list[Column]:
    """Return the ``total_sales`` and ``total_units`` aggregates."""
    return [total("sales_amount", "total_sales"), total("units_sold", "total_units")]


def pivot_weekly_sales(
    retail_sales: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Pivot sales by channel to one row per week and city, using one scan and one shuffle of partial sums."""
    return (
        filter_valid_sales(retail_sales, rules)
        .groupBy(*CITY_WEEK)
        .agg(*channel_totals(rules))
    )


def combine_weekly_sales(
    partial_totals: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Merge the stored pivots of separate sales batches into a single weekly pivot."""
    return (
        repartition_for_aggregation(partial_totals, *CITY_WEEK)
        .groupBy(*CITY_WEEK)
        .agg(
            *(
                F.sum(name).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in rules.columns("sales")
            ),
            *(total(name, name) for name in rules.columns("units")),
        )
    )


def weekly_sales_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weekly sales and units per city, with a pair of columns per channel.

    Weeks start on Monday and gaps are not filled. Product returns and duplicate rows are included. The
    result is written to ``weekly_sales``, and rows with a missing or invalid date to ``undated_sales``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    retail_sales = read_table(spark, data_dir, "retail_sales")
    weekly_sales, _ = run_concurrently(
        spark,
        lambda: publish(
            pivot_weekly_sales(retail_sales), f"{output_folder}/weekly_sales"
        ),
        lambda: publish(
            find_invalid_date_sales(retail_sales), f"{output_folder}/undated_sales"
        ),
    )
    return weekly_sales


def weekly_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales and units per city and raw channel name, with its share of the city's weekly sales."""
    return (
        filter_valid_sales(read_table(spark, data_dir, "retail_sales"))
        .groupBy(*CITY_WEEK, "channel")
        .agg(F.count("*").alias("row_count"), *overall_totals())
        .withColumn(
            "week_sales", F.sum("total_sales").over(Window.partitionBy(*CITY_WEEK))
        )
        .withColumn("sales_share", safe_divide("total_sales", "week_sales"))
        .drop("week_sales")
    )


def fill_week_gaps(weekly_df: DataFrame, measures: list[str]) -> DataFrame:
    """Add a zero-filled row for each missing week between a city's first and last week."""
    next_week = F.lead("week_start").over(
        Window.partitionBy("city_id").orderBy("week_start")
    )
    last_offset = F.coalesce(F.datediff(next_week, "week_start") - 7, F.lit(0))
    return (
        weekly_df.withColumn("last_offset", last_offset)
        .withColumn("days_later", F.expr("explode(sequence(0, last_offset, 7))"))
        .selectExpr(
            "city_id",
            "date_add(week_start, days_later) AS week_start",
            *(f"IF(days_later = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def weekly_sales_trend(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return gap-filled weekly sales per city and channel, with week-over-week growth and a four-week rolling mean.

    Growth is null unless the previous week's sales are positive.
    """
    sales_columns = rules.columns("sales")
    weekly_sales = fill_week_gaps(
        pivot_weekly_sales(read_table(spark, data_dir, "retail_sales"), rules),
        sales_columns,
    )
    # Apply the window functions before unpivoting the channels, so a fifth as many rows are sorted.
    city_window = "PARTITION BY city_id ORDER BY week_start"
    rolling_window = f"{city_window} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW"
    windowed = weekly_sales.selectExpr(
        "*",
        f"count(*) OVER ({rolling_window}) AS recent_weeks",
        *(
            f"lag({name}) OVER ({city_window}) AS previous_{name}"
            for name in sales_columns
        ),
        *(
            f"sum({name}) OVER ({rolling_window}) AS recent_{name}"
            for name in sales_columns
        ),
    )
    measures = {"total_sales": sales_columns} | {
        name: rules.columns(name) for name in ("previous_sales", "recent_sales")
    }
    return unpivot(
        windowed, [*CITY_WEEK, "recent_weeks"], "channel_key", rules.keys, measures
    ).selectExpr(
        "city_id",
        "channel_key",
        "week_start",
        "total_sales",
        "previous_sales",
        "IF(previous_sales > 0, double(total_sales - previous_sales) / previous_sales, NULL) AS growth",
        "double(recent_sales) / recent_weeks AS mean_4_weeks",
    )
