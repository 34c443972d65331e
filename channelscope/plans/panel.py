"""Build the panel: one row per week and city with sales, enriched with features from the other inputs.

Each input is aggregated to the panel's grain before any join, so high-volume cities do not skew
the joins.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import (
    AGE_GROUPS,
    CITY_WEEK,
    DEFAULT_RULES,
    INCOME_BRACKETS,
    ScoringRules,
)
from channelscope.functions.parsing import nan_to_null
from channelscope.functions.quoting import identifier
from channelscope.operators.joins import (
    SkewAwareLookup,
    count_rows_per_key,
    left_join,
    require_unique_keys,
)
from channelscope.operators.reshape import replicate_rows
from channelscope.operators.scaling import Bounds, bounds_table, load_bounds
from channelscope.operators.sizing import broadcast_if_small
from channelscope.plans.cities import assign_income_brackets
from channelscope.plans.competitors import pivot_brand_impacts
from channelscope.plans.consumers import (
    compute_median_incomes,
    profile_cities,
    profile_columns,
    with_affinity,
)
from channelscope.plans.sales import pivot_weekly_sales
from channelscope.session import run_concurrently
from channelscope.sources.store import publish
from channelscope.sources.tables import RawInputs
from channelscope.sources.workspace import resolve_output_folder, stage

CITY_COLUMNS = ("city_name", "city_tier", *INCOME_BRACKETS)


def panel_columns(
    market_factors: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> list[str]:
    """Return the panel's column names in order, ending with the market factor value columns."""
    return [
        *CITY_WEEK,
        *rules.columns("sales"),
        *rules.columns("units"),
        *CITY_COLUMNS,
        *profile_columns(rules),
        *rules.columns("affinity"),
        *rules.impact_columns,
        *(
            name
            for name in market_factors.columns
            if name not in (*CITY_WEEK, "received_at")
        ),
    ]


def columns_to_scale(rules: ScoringRules = DEFAULT_RULES) -> list[str]:
    """Return the columns that are min-max scaled across the panel's rows during scoring."""
    return [
        *rules.columns("sales"),
        *dict(rules.weights.demographic_terms),
        *rules.impact_columns,
    ]


def clean_market_factors(market_factors: DataFrame) -> DataFrame:
    """Replace NaN with null in the market factors. Columns outside the declared schema are kept."""
    return market_factors.withColumns(
        {
            name: nan_to_null(name)
            for name, dtype in market_factors.dtypes
            if dtype == "double"
        }
    )


def _build_city_profiles(
    consumers: DataFrame, rules: ScoringRules, with_medians: bool
) -> DataFrame:
    """Build the panel's per-city consumer columns, with scaled frequencies."""
    cities = stage(profile_cities(consumers, rules))
    profiles, medians = run_concurrently(
        consumers.sparkSession,
        lambda: with_affinity(cities, rules),
        lambda: (
            stage(compute_median_incomes(consumers, cities)) if with_medians else None
        ),
    )
    profiles = profiles.selectExpr(
        "city_id",
        "unique_customers",
        *rules.columns("customers"),
        *(f"scaled_{name} AS {name}" for name in rules.columns("frequency")),
        "total_frequency",
        "high_price_share",
        *AGE_GROUPS,
        *rules.columns("affinity"),
    )
    return left_join(profiles, medians, ["city_id"]) if with_medians else profiles


@dataclass(frozen=True)
class MarketContext:
    """Non-sales scoring inputs, computed once: income brackets, consumer profiles and competitor impacts."""

    cities: DataFrame
    profiles: DataFrame
    impacts: DataFrame
    rules: ScoringRules

    @classmethod
    def prepare(
        cls,
        inputs: RawInputs,
        rules: ScoringRules = DEFAULT_RULES,
        with_medians: bool = False,
    ) -> MarketContext:
        is_monday = "weekday(week_start) = 0"
        brackets, profiles, impacts = run_concurrently(
            inputs.spark,
            lambda: assign_income_brackets(inputs.cities).select(
                "city_id", *CITY_COLUMNS
            ),
            lambda: _build_city_profiles(inputs.consumer_behavior, rules, with_medians),
            lambda: broadcast_if_small(
                pivot_brand_impacts(inputs.competitor_signals, rules).filter(is_monday)
            ),
        )
        return cls(brackets, profiles, impacts, rules)

    def attach_once(self, weekly_sales: DataFrame) -> DataFrame:
        """Join the scoring inputs to weekly sales, keeping one row per week and city.

        Duplicate city rows are deduplicated to one set of income flags. The flags affect all channels
        equally, so the row chosen cannot change the best channel.
        """
        flags = self.cities.groupBy("city_id").agg(
            F.max(F.struct(*INCOME_BRACKETS)).alias("flags")
        )
        with_flags = left_join(
            weekly_sales, flags.select("city_id", "flags.*"), ["city_id"]
        )
        return left_join(
            left_join(with_flags, self.profiles, ["city_id"]),
            self.impacts,
            ["week_start"],
        )

    def bounds_table(self, weekly_sales: DataFrame) -> DataFrame:
        """Compute the minimum and maximum of each scaled panel column for the given sales.

        Duplicates do not affect either bound, so this avoids building the panel and only filters each
        lookup table to the cities or weeks that have sales.
        """
        cities = weekly_sales.select("city_id").distinct()
        weeks = weekly_sales.select("week_start").distinct()
        values = weekly_sales
        for lookup_df, keys_df in (
            (self.cities, cities),
            (self.profiles, cities),
            (self.impacts, weeks),
        ):
            values = values.unionByName(
                lookup_df.join(keys_df, keys_df.columns), allowMissingColumns=True
            )
        return bounds_table(values, columns_to_scale(self.rules)).drop("value_count")

    def bounds(self, weekly_sales: DataFrame) -> Bounds:
        return load_bounds(self.bounds_table(weekly_sales))


@dataclass(frozen=True)
class Panel:
    """The joined panel rows, with the weekly sales and market context used to build them."""

    rows: DataFrame
    weekly_sales: DataFrame
    market: MarketContext


def _prepare_factors_for_join(
    market_factors: DataFrame, scoring_only: bool
) -> DataFrame:
    """Return the market factors to join. ``scoring_only`` keeps just the duplicate keys, which fan out rows."""
    if scoring_only:
        return replicate_rows(
            stage(count_rows_per_key(market_factors, CITY_WEEK).filter("count > 1")),
            "count",
        )
    return clean_market_factors(market_factors).drop("received_at")


@dataclass(frozen=True)
class PanelParts:
    """The five inputs, pre-aggregated and ready to join."""

    weekly_sales: DataFrame
    market: MarketContext
    cities: SkewAwareLookup
    factors: SkewAwareLookup

    @classmethod
    def prepare(
        cls,
        inputs: RawInputs,
        rules: ScoringRules = DEFAULT_RULES,
        scoring_only: bool = False,
    ) -> PanelParts:
        if rules.unique_keys:
            require_unique_keys(inputs.cities, ["city_id"], "cities")
            require_unique_keys(inputs.market_factors, CITY_WEEK, "market_factors")
        weekly_sales, market, cities, factors = run_concurrently(
            inputs.spark,
            lambda: stage(pivot_weekly_sales(inputs.retail_sales, rules)),
            lambda: MarketContext.prepare(inputs, rules, with_medians=not scoring_only),
            lambda: SkewAwareLookup.prepare(inputs.cities, ["city_id"]),
            lambda: SkewAwareLookup.prepare(
                _prepare_factors_for_join(inputs.market_factors, scoring_only),
                CITY_WEEK,
            ),
        )
        return cls(weekly_sales, market, replace(cities, rows=market.cities), factors)

    def with_cities_and_factors(self, df: DataFrame) -> DataFrame:
        """Join cities and market factors, the two joins that can fan out rows."""
        return self.factors.attach_to(self.cities.attach_to(df))


def build_panel(
    inputs: RawInputs, rules: ScoringRules = DEFAULT_RULES, scoring_only: bool = False
) -> Panel:
    """Join all five inputs. Duplicate join keys in cities or market factors fan out rows.

    ``scoring_only`` returns the same rows without the median income and market factor columns, which
    are the most expensive to compute and are not used in scoring.
    """
    parts = PanelParts.prepare(inputs, rules, scoring_only)
    joined = parts.with_cities_and_factors(
        left_join(parts.weekly_sales, parts.market.profiles, ["city_id"])
    )
    joined = left_join(joined, parts.market.impacts, ["week_start"])
    columns = [
        name
        for name in panel_columns(parts.factors.rows, rules)
        if name in joined.columns
    ]
    return Panel(
        joined.selectExpr(*map(identifier, columns)), parts.weekly_sales, parts.market
    )


def panel_features(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return weekly sales with city, consumer, competitor and market columns, before the final scaling.

    If a source has no matching row for the week or city, its columns are null, never 0.
    """
    return build_panel(RawInputs.read(spark, data_dir), rules).rows


def panel_scaling_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the count, minimum and maximum of each column to scale, and write them to ``scaling_bounds``."""
    panel = build_panel(RawInputs.read(spark, data_dir), rules, scoring_only=True)
    bounds = bounds_table(panel.rows, columns_to_scale(rules))
    return publish(bounds, f"{resolve_output_folder(spark, output_dir)}/scaling_bounds")
