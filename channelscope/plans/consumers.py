"""Consumer survey responses aggregated by city.

Shares are answer counts divided by distinct customers. A customer may answer many times, so a share can exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import (
    AGE_GROUPS,
    DEFAULT_RULES,
    HIGH_PRICE_SENSITIVITY,
    ScoringRules,
)
from channelscope.functions.aggregates import (
    counts_by_category,
    count_where,
    total,
    sums_by_category,
)
from channelscope.functions.rowwise import safe_divide, weighted_sum
from channelscope.operators.distribution import exact_quantiles
from channelscope.operators.joins import left_join
from channelscope.operators.ranking import most_frequent
from channelscope.operators.reshape import complete_grid, unpivot
from channelscope.operators.scaling import fit_bounds, with_scaled_columns
from channelscope.operators.sizing import create_local_dataframe
from channelscope.sources.tables import read_table
from channelscope.sources.workspace import stage

# A city is profiled only if it has at least one non-null value in each of these columns.
PROFILE_QUESTIONS = (
    "preferred_channel",
    "price_sensitivity",
    "age_group",
    "preferred_flavor",
)


def filter_consumers_with_city(consumers: DataFrame) -> DataFrame:
    return consumers.filter("city_id IS NOT NULL")


def all_questions_answered(questions: Sequence[str]) -> Column:
    """Return an aggregate that is true if every question has a non-null answer, not necessarily in the same row."""
    return F.expr(" AND ".join(f"count({question}) > 0" for question in questions))


def count_customers(consumers: DataFrame) -> DataFrame:
    """Count distinct customers per city. Spark shuffles by city and customer, so large cities do not cause skew."""
    return (
        filter_consumers_with_city(consumers)
        .groupBy("city_id")
        .agg(F.count_distinct("customer_id").alias("unique_customers"))
    )


def count_answers(consumers: DataFrame, question: str) -> DataFrame:
    """Count the rows with a non-null ``customer_id`` for each observed city and answer."""
    responses = filter_consumers_with_city(consumers).filter(
        F.col(question).isNotNull()
    )
    return responses.groupBy("city_id", question).agg(
        count_where("customer_id", "answers")
    )


def profile_columns(rules: ScoringRules = DEFAULT_RULES) -> list[str]:
    return [
        "unique_customers",
        *rules.columns("customers"),
        *rules.columns("frequency"),
        "total_frequency",
        "high_price_share",
        "median_income",
        *AGE_GROUPS,
    ]


def profile_cities(
    consumers: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute every profile column except median income in a single aggregation.

    All cities are returned with their ``consumer_rows`` count; ``is_profiled`` flags those that have a profile.
    """
    counts = (
        filter_consumers_with_city(consumers)
        .groupBy("city_id")
        .agg(
            F.count_distinct("customer_id").alias("unique_customers"),
            *counts_by_category(
                "customer_id",
                "preferred_channel",
                rules.consumer_names,
                rules.columns("customers"),
            ),
            *sums_by_category(
                "purchase_frequency",
                "preferred_channel",
                rules.consumer_names,
                rules.columns("frequency"),
            ),
            total("purchase_frequency", "total_frequency"),
            count_where(
                "customer_id",
                "high_price_share",
                price_sensitivity=HIGH_PRICE_SENSITIVITY,
            ),
            *counts_by_category(
                "customer_id", "age_group", AGE_GROUPS.values(), AGE_GROUPS
            ),
            all_questions_answered(PROFILE_QUESTIONS).alias("is_profiled"),
            F.count("*").alias("consumer_rows"),
        )
    )
    shares = {
        name: safe_divide(name, "unique_customers")
        for name in ("high_price_share", *AGE_GROUPS)
    }
    return counts.withColumns(shares)


def compute_median_incomes(consumers: DataFrame, city_stats: DataFrame) -> DataFrame:
    """Compute the exact median for cities with income data. ``city_stats`` is the staged ``profile_cities`` output."""
    group_sizes = city_stats.selectExpr("city_id", "consumer_rows AS count")
    return exact_quantiles(
        consumers,
        "income_level",
        {"median_income": 0.5},
        ["city_id"],
        group_sizes=group_sizes,
    )


def with_affinity(
    city_stats: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the profiled cities in staged ``profile_cities`` output, with ``affinity_<channel>`` and its components.

    Each component is min-max scaled per channel across all profiled cities.
    """
    shares = {
        f"share_{key}": safe_divide(f"customers_{key}", "unique_customers")
        for key in rules.keys
    }
    profiles = city_stats.filter("is_profiled").withColumns(shares)
    bounds = fit_bounds(profiles, [*shares, *rules.columns("frequency")])
    weights = rules.weights
    affinities = {
        f"affinity_{key}": weighted_sum(
            {
                f"scaled_share_{key}": weights.customer_share,
                f"scaled_frequency_{key}": weights.purchase_frequency,
            }
        )
        for key in rules.keys
    }
    return with_scaled_columns(profiles, bounds).withColumns(affinities)


def crosstab_answers(
    consumers: DataFrame, question: str, always: Sequence[str] = ()
) -> DataFrame:
    """Cross-tabulate the cities that answered ``question`` against all observed answers, including zero counts.

    Answers listed in ``always`` are included even if they do not appear in the data.
    """
    counts = stage(count_answers(consumers, question))
    levels = counts.select(question)
    levels = levels.union(
        create_local_dataframe(
            counts.sparkSession, [(level,) for level in always], levels.schema
        )
    ).distinct()
    cities = count_customers(consumers).join(
        counts.select("city_id").distinct(), "city_id", "semi"
    )
    crosstab = left_join(
        complete_grid(cities, levels), counts, ["city_id", question]
    ).fillna({"answers": 0})
    return crosstab.withColumn(
        "customer_share", safe_divide("answers", "unique_customers")
    )


def consumer_profile(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per city: customers, channel preference, purchase frequency, price sensitivity, income, age."""
    consumers = read_table(spark, data_dir, "consumer_behavior")
    city_stats = stage(profile_cities(consumers, rules))
    profiles = left_join(
        city_stats.filter("is_profiled"),
        compute_median_incomes(consumers, city_stats),
        ["city_id"],
    )
    return profiles.select("city_id", *profile_columns(rules))


def channel_affinity(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score each profiled city's affinity for each channel from 0 to 1, using customer share and purchase frequency."""
    profiles = with_affinity(
        stage(profile_cities(read_table(spark, data_dir, "consumer_behavior"), rules)),
        rules,
    )
    measures = {
        "customer_share": rules.columns("share"),
        "frequency": rules.columns("frequency"),
        "scaled_share": rules.columns("scaled_share"),
        "scaled_frequency": rules.columns("scaled_frequency"),
        "affinity": rules.columns("affinity"),
    }
    return unpivot(profiles, ["city_id"], "channel_key", rules.keys, measures)


def flavor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's customer share for every flavor observed in any city; flavor names are matched exactly."""
    crosstab = crosstab_answers(
        read_table(spark, data_dir, "consumer_behavior"), "preferred_flavor"
    )
    return crosstab.selectExpr(
        "city_id",
        "preferred_flavor AS flavor",
        "answers",
        "unique_customers",
        "customer_share AS flavor_share",
    )


def price_sensitivity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate cities against all observed price-sensitivity levels, always including ``High``."""
    consumers = read_table(spark, data_dir, "consumer_behavior")
    crosstab = crosstab_answers(
        consumers, "price_sensitivity", always=[HIGH_PRICE_SENSITIVITY]
    )
    return crosstab.select("city_id", "price_sensitivity", "answers", "customer_share")


def top_flavor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's most preferred flavor and the number of tied flavors, breaking ties in code point order."""
    counts = count_answers(
        read_table(spark, data_dir, "consumer_behavior"), "preferred_flavor"
    )
    return most_frequent(counts, ["city_id"], "preferred_flavor", "answers").selectExpr(
        "city_id", "preferred_flavor AS top_flavor", "answers", "tied AS tied_flavors"
    )
