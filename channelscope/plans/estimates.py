"""Sketch-based approximate distinct counts and quantiles, for when exact computation is too expensive.

Each sketch has a fixed size and is built map-side, so only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.config import DEFAULT_RULES, ScoringRules
from channelscope.functions.dates import start_of_month
from channelscope.functions.parsing import nan_to_null
from channelscope.functions.rowwise import lookup
from channelscope.operators.reshape import unpivot
from channelscope.operators.sizing import create_local_dataframe
from channelscope.plans.consumers import filter_consumers_with_city
from channelscope.plans.sales import filter_known_channel_sales
from channelscope.sources.schemas import FEATURES
from channelscope.sources.tables import read_table

# A theta sketch keeps the 2^13 smallest hashes: exact up to that many distinct values, then 1.1% standard error.
# Its estimate depends only on the set of values, not on their order or duplicates.
SKETCH_LOG_SIZE = 13
# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PERCENT_STEP = 5


def approx_unique_customers(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct customers by city and preferred channel; a null city or channel marks a subtotal."""
    consumers = filter_consumers_with_city(
        read_table(spark, data_dir, "consumer_behavior")
    ).filter("customer_id IS NOT NULL")
    channel_key = lookup(
        "preferred_channel", dict(zip(rules.consumer_names, rules.keys, strict=True))
    )
    sketches = consumers.groupBy(
        "city_id", F.coalesce(channel_key, F.lit("other")).alias("channel_key")
    ).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("customers"),
    )
    cube_df = sketches.cube("city_id", "channel_key").agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("customers", SKETCH_LOG_SIZE)).alias(
            "unique_customers"
        ),
    )
    # A cube over empty input has no grand total row, so add a zero row as a fallback.
    with_total = cube_df.union(
        create_local_dataframe(spark, [(None, None, 0, 0)], cube_df.schema.toNullable())
    )
    return with_total.groupBy("city_id", "channel_key").agg(
        *(F.max(name).alias(name) for name in cube_df.columns[2:])
    )


def approx_sku_reach(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct cities with sales, per SKU and channel."""
    sales = filter_known_channel_sales(
        read_table(spark, data_dir, "retail_sales"), rules
    )
    monthly_sketches = (
        sales.filter("sku_id IS NOT NULL AND units_sold > 0")
        .groupBy("sku_id", "channel", start_of_month("sale_day").alias("month_start"))
        .agg(
            F.sum("units_sold").alias("total_units"),
            F.theta_sketch_agg("city_id", SKETCH_LOG_SIZE).alias("cities"),
        )
    )
    running_window = Window.partitionBy("sku_id", "channel").orderBy("month_start")
    return monthly_sketches.withColumns(
        {
            "cities_in_month": F.theta_sketch_estimate("cities"),
            "cities_so_far": F.theta_sketch_estimate(
                F.theta_union_agg("cities", SKETCH_LOG_SIZE).over(running_window)
            ),
        }
    ).drop("cities")


def approx_median_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and quartiles of consumer income in each city."""
    income = nan_to_null("income_level")
    return (
        filter_consumers_with_city(read_table(spark, data_dir, "consumer_behavior"))
        .groupBy("city_id")
        .agg(
            F.count(income).alias("value_count"),
            F.percentile_approx(income, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        )
        .selectExpr(
            "city_id",
            "value_count",
            "quartiles[0] AS income_p25",
            "quartiles[1] AS median_income",
            "quartiles[2] AS income_p75",
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every fifth percentile of each model feature as bin edges; the minimum and maximum are exact."""
    fractions = ", ".join(
        f"{percent / 100}D" for percent in range(PERCENT_STEP, 100, PERCENT_STEP)
    )
    features_df = read_table(spark, data_dir, "feature_rows").withColumns(
        {name: nan_to_null(name) for name in FEATURES}
    )
    count_columns = [f"count_{name}" for name in FEATURES]
    edge_columns = [f"edges_{name}" for name in FEATURES]
    summary = features_df.selectExpr(
        *(f"count({name}) AS count_{name}" for name in FEATURES),
        *(
            f"array(min({name})) || percentile_approx({name}, array({fractions}), {QUANTILE_ACCURACY})"
            f" || array(max({name})) AS edges_{name}"
            for name in FEATURES
        ),
    )
    return (
        unpivot(
            summary,
            [],
            "feature",
            FEATURES,
            {"value_count": count_columns, "edges": edge_columns},
        )
        .selectExpr(
            "*", f"posexplode(sequence(0, 100, {PERCENT_STEP})) AS (position, pct)"
        )
        .selectExpr("feature", "pct", "value_count", "edges[position] AS edge")
    )
