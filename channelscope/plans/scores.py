"""Score the channels for each week and city, and label each row with the best channel."""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.config import CITY_WEEK, DEFAULT_RULES, LABEL, ScoringRules
from channelscope.functions.aggregates import total
from channelscope.functions.rowwise import (
    arg_max,
    evaluate_once,
    row_mean,
    row_sum,
    weighted_sum,
)
from channelscope.operators.reshape import unpivot
from channelscope.operators.scaling import Bounds, load_bounds, with_scaled_columns
from channelscope.operators.sizing import create_local_dataframe
from channelscope.plans.panel import MarketContext, Panel, build_panel
from channelscope.plans.sales import (
    combine_weekly_sales,
    channel_totals,
    pivot_weekly_sales,
    filter_valid_sales,
)
from channelscope.session import run_concurrently
from channelscope.sources.store import StoredTable, publish
from channelscope.sources.tables import RawInputs, received_before
from channelscope.sources.workspace import resolve_output_folder, stage

HISTORY_END = dt.date(2024, 1, 1)
FIRST_PUBLICATION = dt.datetime(2024, 4, 1)
SALES_WEIGHT_PERCENTS = (10, 30, 50)
AFFINITY_WEIGHT_PERCENTS = (40, 60, 80)


def with_scores(
    df: DataFrame, bounds: Bounds, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add the scaled inputs, all scores and the best channel to panel rows, keeping the raw values.

    A null input makes a score null. Ties go to the first channel, and the best channel is null when
    all scores are null.
    """
    weights = rules.weights
    demographic = weighted_sum(
        {f"scaled_{name}": weight for name, weight in weights.demographic_terms}
    )
    sentiment, market, combined = {}, {}, {}
    for channel in rules.channels:
        key = channel.key
        sentiment[f"sentiment_{key}"] = row_mean(
            [f"scaled_{name}" for name in channel.impact_columns]
        )
        market[f"market_{key}"] = weighted_sum(
            {f"affinity_{key}": weights.affinity, f"sentiment_{key}": weights.sentiment}
        )
        combined[f"combined_{key}"] = weighted_sum(
            {
                f"market_{key}": weights.market,
                "demographic_score": weights.demographic,
                f"scaled_sales_{key}": weights.sales,
            }
        )
    return (
        with_scaled_columns(df, bounds)
        .withColumns({"demographic_score": demographic, **sentiment})
        .withColumns(market)
        .withColumns(combined)
        .withColumn(LABEL, evaluate_once(arg_max(list(combined), rules.labels)))
    )


def score_columns(rules: ScoringRules = DEFAULT_RULES) -> list[str]:
    return [
        "demographic_score",
        *rules.columns("market"),
        *rules.columns("combined"),
        LABEL,
    ]


def score_panel(panel: Panel, bounds: Bounds | None = None) -> DataFrame:
    """Score every panel row. Scaling bounds are computed from the panel unless provided."""
    return with_scores(
        panel.rows,
        bounds or panel.market.bounds(panel.weekly_sales),
        panel.market.rules,
    )


def score_weekly_sales(
    weekly_sales: DataFrame, market: MarketContext, bounds: Bounds | None = None
) -> DataFrame:
    """Score a stored sales table, one row per week and city. Scaling bounds are computed from it unless provided."""
    return with_scores(
        market.attach_once(weekly_sales),
        bounds or market.bounds(weekly_sales),
        market.rules,
    )


def score_city_weeks(
    inputs: RawInputs, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score the raw inputs, one row per week and city. Market factors do not affect scores and are not read."""
    weekly_sales, market = run_concurrently(
        inputs.spark,
        lambda: stage(
            pivot_weekly_sales(inputs.retail_sales, rules).drop(*rules.columns("units"))
        ),
        lambda: MarketContext.prepare(inputs, rules),
    )
    return score_weekly_sales(weekly_sales, market)


def filter_labelled_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null best channel."""
    return df.filter(F.col(LABEL).isNotNull())


def channel_scores(
    spark: SparkSession,
    data_dir: str,
    rules: ScoringRules = DEFAULT_RULES,
    stored_bounds: str | None = None,
) -> DataFrame:
    """Compute the demographic, market and combined scores and the best channel for every panel row.

    ``stored_bounds`` is the path to an earlier run's ``scaling_bounds``, used to score on that run's scale.
    """
    bounds = (
        load_bounds(StoredTable(spark, stored_bounds).read()) if stored_bounds else None
    )
    panel = build_panel(RawInputs.read(spark, data_dir), rules, scoring_only=True)
    return score_panel(panel, bounds).select(*CITY_WEEK, *score_columns(rules))


def rank_channels(scored: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Unpivot each scored row to one row per channel, with its score components and rank (``place``).

    The demographic score is the same for every channel and is omitted. Ranks use the combined scores,
    which have the same rounding as the label calculation, so rank 1 is always the best channel.
    """
    weights = rules.weights
    components = {
        "affinity_part": ("affinity", weights.market * weights.affinity),
        "sentiment_part": ("sentiment", weights.market * weights.sentiment),
        "sales_part": ("scaled_sales", weights.sales),
    }
    scores = rules.columns("combined")
    component_exprs = {}
    score_exprs = {}
    rank_exprs = {}
    for index, key in enumerate(rules.keys):
        for component, (source, weight) in components.items():
            component_exprs[f"{component}_{key}"] = weighted_sum(
                {f"{source}_{key}": weight}
            )
        score_exprs[f"channel_score_{key}"] = row_sum(
            [f"{component}_{key}" for component in components]
        )
        current_score = scores[index]
        # Rank by counting the higher-ranked channels within the row to avoid a shuffle.
        outranked_by = [f"int({other} >= {current_score})" for other in scores[:index]]
        outranked_by += [
            f"int({other} > {current_score})" for other in scores[index + 1 :]
        ]
        rank_exprs[f"place_{key}"] = F.expr(" + ".join(["1", *outranked_by]))
    ranked = (
        scored.withColumns(component_exprs)
        .withColumns(score_exprs)
        .withColumns(rank_exprs)
    )
    measures = {
        name: rules.columns(name) for name in (*components, "channel_score", "place")
    }
    return unpivot(ranked, CITY_WEEK, "channel_label", rules.labels, measures)


def channel_ranking(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all channels for each labelled week and city, with their affinity, sentiment and sales contributions."""
    return rank_channels(
        filter_labelled_rows(score_city_weeks(RawInputs.read(spark, data_dir), rules)),
        rules,
    )


def weight_sensitivity(
    spark: SparkSession,
    data_dir: str,
    sales_percents: Sequence[int] = SALES_WEIGHT_PERCENTS,
    affinity_percents: Sequence[int] = AFFINITY_WEIGHT_PERCENTS,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the recommendations each channel would win, gain and lose under alternative weights.

    Raising the sales weight lowers the market weight by the same amount; likewise for affinity and sentiment.
    """
    weight_columns = ("sales_weight_pct", "affinity_weight_pct")
    weight_grid = list(itertools.product(sales_percents, affinity_percents))
    # Subtract integer percentages before dividing, so the current weights are reproduced bit for bit.
    shared_percent = round(100 * (rules.weights.market + rules.weights.sales))
    trial_scores = {
        f"trial_{key}": F.expr(
            f"({shared_percent} - sales_weight_pct) / 100"
            f" * (affinity_weight_pct / 100 * affinity_{key} + (100 - affinity_weight_pct) / 100 * sentiment_{key})"
            f" + demographic_part + sales_weight_pct / 100 * scaled_sales_{key}"
        )
        for key in rules.keys
    }
    transitions = (
        filter_labelled_rows(score_city_weeks(RawInputs.read(spark, data_dir), rules))
        .withColumn(
            "demographic_part",
            weighted_sum({"demographic_score": rules.weights.demographic}),
        )
        .select(
            "*",
            F.inline(F.array(*(F.expr(f"struct{pair}") for pair in weight_grid))).alias(
                *weight_columns
            ),
        )
        .withColumns(trial_scores)
        .groupBy(
            *weight_columns,
            LABEL,
            arg_max(list(trial_scores), rules.labels).alias("winner"),
        )
        .agg(F.count("*").alias("cases"))
        .withColumn(
            "moved",
            F.when(F.col("winner") != F.col(LABEL), F.col("cases")).otherwise(0),
        )
    )
    measures = {
        "channel_label": ["winner", LABEL],
        "wins": ["cases", "none"],
        "gained": ["moved", "none"],
        "lost": ["none", "moved"],
    }
    channel_counts = unpivot(
        transitions.withColumn("none", F.lit(0)),
        weight_columns,
        "side",
        ["new", "current"],
        measures,
    ).drop("side")
    zero_counts = create_local_dataframe(
        spark,
        [(*pair, label, 0, 0, 0) for pair in weight_grid for label in rules.labels],
        channel_counts.schema,
    )
    aggregates = [total(name, name) for name in ("wins", "gained", "lost")]
    return (
        channel_counts.union(zero_counts)
        .groupBy(*weight_columns, "channel_label")
        .agg(*aggregates)
    )


def frozen_bounds_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: dt.date = HISTORY_END,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Score the weeks from ``history_end`` onward using stored bounds fitted on earlier weeks.

    This prevents new sales from changing the scale. Scaled values are not clipped; ``sales_out_of_range``
    counts the channels whose sales fall outside the stored bounds.
    """
    panel = build_panel(RawInputs.read(spark, data_dir), rules, scoring_only=True)
    is_history = F.col("week_start") < history_end
    fitted_bounds = panel.market.bounds_table(panel.weekly_sales.filter(is_history))
    bounds = load_bounds(
        publish(
            fitted_bounds, f"{resolve_output_folder(spark, output_dir)}/scaling_bounds"
        )
    )
    out_of_range_count = sum(
        F.when(~F.col(name).cast("double").between(*bounds[name]), 1).otherwise(0)
        for name in rules.columns("sales")
    )
    return with_scores(panel.rows.filter(~is_history), bounds, rules).select(
        *CITY_WEEK,
        *rules.columns("combined"),
        LABEL,
        out_of_range_count.alias("sales_out_of_range"),
    )


def label_restatements(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.datetime = FIRST_PUBLICATION,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Find recommendations as of the cutoff that late-arriving rows changed, flagging those with late sales.

    A label can change without late sales of its own, since a new minimum or maximum rescales every week.
    """
    inputs = RawInputs.read(spark, data_dir)
    # Scan the sales once for both scoring runs.
    sales_by_arrival = (
        filter_valid_sales(inputs.retail_sales, rules)
        .groupBy(*CITY_WEEK, received_before(cutoff).alias("in_time"))
        .agg(*channel_totals(rules))
    )
    partial_totals, old_market, new_market = run_concurrently(
        spark,
        lambda: stage(sales_by_arrival),
        lambda: MarketContext.prepare(inputs.as_of(cutoff), rules),
        lambda: MarketContext.prepare(inputs, rules),
    )
    old_scores, new_scores = run_concurrently(
        spark,
        lambda: score_weekly_sales(partial_totals.filter("in_time"), old_market),
        lambda: score_weekly_sales(
            stage(combine_weekly_sales(partial_totals, rules)), new_market
        ),
    )
    late_sales_flags = partial_totals.filter("NOT in_time").select(
        *CITY_WEEK, F.lit(True).alias("had_late_sales")
    )
    return (
        old_scores.select(*CITY_WEEK, F.col(LABEL).alias("old_channel"))
        .join(
            new_scores.select(*CITY_WEEK, F.col(LABEL).alias("new_channel")),
            list(CITY_WEEK),
        )
        .filter("old_channel IS DISTINCT FROM new_channel")
        .join(late_sales_flags, list(CITY_WEEK), "left")
        .fillna({"had_late_sales": False})
    )
