"""Input data quality checks for diagnosing incorrect or missing recommendations for a city-week."""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import AGE_GROUPS, CITY_WEEK, DEFAULT_RULES, ScoringRules
from channelscope.functions.parsing import nan_to_null, parse_date, parse_number
from channelscope.functions.rowwise import lookup
from channelscope.operators.joins import left_join
from channelscope.operators.reshape import unpivot
from channelscope.operators.sizing import broadcast_if_small
from channelscope.plans.competitors import filter_keyed_reports
from channelscope.plans.consumers import PROFILE_QUESTIONS, all_questions_answered
from channelscope.plans.sales import filter_valid_sales
from channelscope.sources.tables import RawInputs, read_tables


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _normalize_for_audit(df: DataFrame) -> DataFrame:
    """Drop the ``received_at`` timestamp and replace NaN with null."""
    double_columns = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.drop("received_at").withColumns(double_columns)


def _build_validity_checks(rules: ScoringRules) -> dict[str, Column]:
    """Return validation predicates keyed by column name; unlisted columns accept any value."""
    return {
        "sale_date": parse_date("sale_date").isNotNull(),
        "per_capita_income": parse_number("per_capita_income").isNotNull(),
        "week_start": F.weekday("week_start") == 0,
        "channel": F.col("channel").isin(rules.retail_names),
        "preferred_channel": F.col("preferred_channel").isin(rules.consumer_names),
        "age_group": F.col("age_group").isin(*AGE_GROUPS.values()),
    }


def _compute_column_quality(
    table_name: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    normalized_df = _normalize_for_audit(df)
    columns = normalized_df.columns
    missing = {f"missing_{name}": F.count_if(F.isnull(name)) for name in columns}
    invalid = {
        f"invalid_{name}": (
            F.count_if(F.isnotnull(name) & ~checks[name])
            if name in checks
            else F.expr("0L")
        )
        for name in columns
    }
    counts = normalized_df.agg(
        F.count("*").alias("row_count"),
        *(count.alias(alias) for alias, count in (missing | invalid).items()),
    )
    measures = {"missing_count": list(missing), "invalid_count": list(invalid)}
    return unpivot(counts, ["row_count"], "column_name", columns, measures).select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", *measures
    )


def input_quality_report(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count missing and invalid values in every column of the five input tables, scanning each table once."""
    names = RawInputs.names()
    checks = _build_validity_checks(rules)
    tables = read_tables(spark, data_dir, *names)
    return _union_by_name(
        [
            _compute_column_quality(name, df, checks)
            for name, df in zip(names, tables, strict=True)
        ]
    )


def _find_duplicate_keys(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    normalized_df = _normalize_for_audit(df).dropna(subset=keys)
    variants = normalized_df.groupBy(*normalized_df.columns).count()
    return (
        variants.groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter("row_count > 1")
        .withColumn("table_name", F.lit(table_name))
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate city and market-factor join keys that fan out panel rows, and flag conflicting values."""
    cities, factors = read_tables(spark, data_dir, "cities", "market_factors")
    duplicates = [
        _find_duplicate_keys("cities", cities, ["city_id"]),
        _find_duplicate_keys("market_factors", factors, list(CITY_WEEK)),
    ]
    return _union_by_name(duplicates).selectExpr(
        "table_name",
        "city_id",
        "week_start",
        "row_count",
        "variant_count",
        "variant_count > 1 AS is_conflict",
    )


def channel_spelling_audit(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Map each channel spelling in the three sources to its key, suggesting keys for unrecognized spellings."""
    sources = {
        "retail_sales": ("channel", rules.retail_names),
        "competitor_signals": ("channel", rules.retail_names),
        "consumer_behavior": ("preferred_channel", rules.consumer_names),
    }
    spellings = []
    for table_name, df in zip(
        sources, read_tables(spark, data_dir, *sources), strict=True
    ):
        column, known_names = sources[table_name]
        spellings.append(
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("spelling"))
            .agg(F.count("*").alias("row_count"))
            .withColumn("table_name", F.lit(table_name))
            .withColumn(
                "known_key",
                lookup("spelling", dict(zip(known_names, rules.keys, strict=True))),
            )
        )
    letters_only = F.regexp_replace("spelling", "[^A-Za-z]", "")
    return (
        _union_by_name(spellings)
        .withColumn(
            "letters",
            F.translate(letters_only, string.ascii_uppercase, string.ascii_lowercase),
        )
        .select(
            "table_name",
            "spelling",
            "row_count",
            F.isnotnull("known_key").alias("is_known"),
            F.coalesce("known_key", "spelling").alias("channel_key"),
            lookup("letters", {key.replace("_", ""): key for key in rules.keys}).alias(
                "suggested_key"
            ),
        )
    )


def panel_coverage_gaps(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Find city-weeks that have sales but lack another input, and flag those left unlabelled as a result."""
    inputs = RawInputs.read(spark, data_dir)
    all_answered = all_questions_answered([*PROFILE_QUESTIONS, "customer_id"]).alias(
        "answered"
    )
    keys_by_flag = {
        "has_factors": inputs.market_factors.select(*CITY_WEEK).distinct(),
        "has_competitor_week": broadcast_if_small(
            filter_keyed_reports(inputs.competitor_signals)
            .select("week_start")
            .distinct()
        ),
        "has_city": inputs.cities.select("city_id").distinct(),
        "has_profile": inputs.consumer_behavior.groupBy("city_id")
        .agg(all_answered)
        .filter("answered")
        .select("city_id"),
    }
    city_weeks = (
        filter_valid_sales(inputs.retail_sales, rules).select(*CITY_WEEK).distinct()
    )
    for flag, keys_df in keys_by_flag.items():
        city_weeks = left_join(
            city_weeks, keys_df.withColumn(flag, F.lit(True)), keys_df.columns
        )
    return (
        city_weeks.fillna(False, list(keys_by_flag))
        .withColumn(
            "is_unlabelled",
            F.expr("NOT (has_city AND has_profile AND has_competitor_week)"),
        )
        .filter("is_unlabelled OR NOT has_factors")
        .select(
            *CITY_WEEK,
            "has_city",
            "has_profile",
            "has_competitor_week",
            "has_factors",
            "is_unlabelled",
        )
    )
