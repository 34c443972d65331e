"""Demand analysis that joins sales with consumer preferences, products and market factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, ScoringRules
from channelscope.functions.aggregates import (
    counts_by_category,
    total,
    sums_by_category,
)
from channelscope.functions.parsing import nan_to_null
from channelscope.functions.rowwise import safe_divide, row_sum
from channelscope.operators.joins import left_join, with_group_totals
from channelscope.operators.ranking import top_per_group
from channelscope.operators.reshape import unpivot
from channelscope.operators.sizing import (
    broadcast_if_small,
    repartition_for_aggregation,
)
from channelscope.plans.consumers import filter_consumers_with_city
from channelscope.plans.sales import (
    filter_known_channel_sales,
    overall_totals,
    pivot_weekly_sales,
    filter_valid_sales,
)
from channelscope.sources.tables import read_tables

TOP_SKUS = 3
# Correlations within this tolerance of 0 are treated as floating-point error.
NEGLIGIBLE_CORRELATION = 1e-9


def get_attribute_per_sku(products: DataFrame, column: str) -> DataFrame:
    """Return each SKU's first non-null value in code point order, so duplicate products do not fan out joins."""
    non_null_df = products.filter(F.col(column).isNotNull())
    return broadcast_if_small(
        non_null_df.groupBy("sku_id").agg(F.min(column).alias(column))
    )


def preference_vs_sales_share(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compare each channel's share of a city's sales with its share of stated preferences.

    A ``sales_index`` above 1 means that the channel's sales share exceeds its preference share.
    """
    retail_sales, consumers = read_tables(
        spark, data_dir, "retail_sales", "consumer_behavior"
    )
    sales_columns = rules.columns("sales")
    answer_columns = rules.columns("answers")
    sales_by_city = (
        filter_known_channel_sales(retail_sales, rules)
        .groupBy("city_id")
        .agg(
            *sums_by_category(
                "sales_amount", "channel", rules.retail_names, sales_columns
            )
        )
    )
    preferences_by_city = (
        filter_consumers_with_city(consumers)
        .filter(
            F.col("customer_id").isNotNull()
            & F.col("preferred_channel").isin(rules.consumer_names)
        )
        .groupBy("city_id")
        .agg(
            *counts_by_category(
                "customer_id", "preferred_channel", rules.consumer_names, answer_columns
            )
        )
    )
    cities = (
        sales_by_city.join(preferences_by_city, "city_id", "full")
        .fillna(0, [*sales_columns, *answer_columns])
        .withColumns(
            {
                "city_sales": row_sum(sales_columns),
                "city_answers": row_sum(answer_columns),
            }
        )
    )
    id_columns = ["city_id", "city_sales", "city_answers"]
    return (
        unpivot(
            cities,
            id_columns,
            "channel_key",
            rules.keys,
            {"total_sales": sales_columns, "answers": answer_columns},
        )
        .withColumn("sales_share", safe_divide("total_sales", "city_sales"))
        .withColumn("answer_share", safe_divide("answers", "city_answers"))
        .withColumn("sales_index", safe_divide("sales_share", "answer_share"))
        .drop("city_sales", "city_answers")
    )


def flavor_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flavor's share of units sold in a city with its share of the city's stated preferences."""
    retail_sales, products, consumers = read_tables(
        spark, data_dir, "retail_sales", "products", "consumer_behavior"
    )
    sales = filter_valid_sales(retail_sales).join(
        get_attribute_per_sku(products, "flavor"), "sku_id"
    )
    preferences = filter_consumers_with_city(consumers).filter(
        "customer_id IS NOT NULL AND preferred_flavor IS NOT NULL"
    )
    flavor_totals = (
        sales.selectExpr("city_id", "flavor", "units_sold", "0 AS answers")
        .union(
            preferences.selectExpr(
                "city_id", "preferred_flavor", "0 AS units_sold", "1 AS answers"
            )
        )
        .groupBy("city_id", "flavor")
        .agg(total("units_sold", "total_units"), total("answers", "answers"))
    )
    return (
        with_group_totals(
            flavor_totals,
            ["city_id"],
            {"city_units": "total_units", "city_answers": "answers"},
        )
        .withColumn("unit_share", safe_divide("total_units", "city_units"))
        .withColumn("answer_share", safe_divide("answers", "city_answers"))
        .drop("city_units", "city_answers")
    )


def top_skus_per_channel(
    spark: SparkSession, data_dir: str, places: int = TOP_SKUS
) -> DataFrame:
    """Return the top SKUs by sales per city and channel, to guide stocking where that channel is recommended."""
    retail_sales, products = read_tables(spark, data_dir, "retail_sales", "products")
    keys = ("city_id", "channel", "sku_id")
    grouped = repartition_for_aggregation(
        filter_known_channel_sales(retail_sales).filter("sku_id IS NOT NULL"), *keys
    ).groupBy(*keys)
    top_skus = top_per_group(
        grouped.agg(*overall_totals()),
        ["city_id", "channel"],
        [F.desc("total_sales"), "sku_id"],
        places,
    )
    return left_join(
        top_skus, get_attribute_per_sku(products, "product_name"), ["sku_id"]
    ).select(
        "city_id",
        "channel",
        "place",
        "sku_id",
        "product_name",
        "total_sales",
        "total_units",
    )


def _safe_correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``corr`` fails in ANSI mode)."""
    return F.expr(
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}),"
        f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
    )


def market_factor_correlation(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Correlate temperature, rainfall and festivals with weekly units sold, per city and channel.

    Duplicate market-factor rows for a city-week are resolved by taking the maximum of each factor.
    """
    retail_sales, market_factors = read_tables(
        spark, data_dir, "retail_sales", "market_factors"
    )
    factor_columns = ["avg_temp_c", "rainfall_mm", "festival"]
    factors = market_factors.groupBy(*CITY_WEEK).agg(
        F.max(nan_to_null("avg_temp_c")).alias("avg_temp_c"),
        F.max(nan_to_null("rainfall_mm")).alias("rainfall_mm"),
        F.max(F.col("festival").isNotNull().cast("double")).alias("festival"),
    )
    city_weeks = pivot_weekly_sales(retail_sales, rules).join(factors, list(CITY_WEEK))
    unit_columns = rules.columns("units")
    correlations = (
        unpivot(
            city_weeks,
            ["city_id", *unit_columns],
            "factor",
            factor_columns,
            {"value": factor_columns},
        )
        .withColumns(
            {name: F.expr(f"IF(value IS NULL, NULL, {name})") for name in unit_columns}
        )
        .groupBy("city_id", "factor")
        .agg(
            F.count("value").alias("weeks"),
            *(_safe_correlation("value", name).alias(name) for name in unit_columns),
        )
    )
    correlation = F.when(F.abs("correlation") <= NEGLIGIBLE_CORRELATION, 0.0).otherwise(
        F.col("correlation")
    )
    per_channel = unpivot(
        correlations,
        ["city_id", "factor", "weeks"],
        "channel_key",
        rules.keys,
        {"correlation": unit_columns},
    )
    return per_channel.select(
        "city_id", "channel_key", "factor", "weeks", correlation.alias("correlation")
    )
